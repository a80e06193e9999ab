"""Parsing and routing of the raw JSON-lines feed.

Each received line is parsed once into a VARIANT value. A line is readable when
it is exactly one JSON object. Its ``type`` routes it to an entity table whose
schema is declared below; every field is converted only when its JSON kind
matches the declared type, otherwise it becomes null (a review's ``stars`` also
accepts an integral number such as ``4.0``). Unreadable lines and lines of other
types go to a quarantine with their raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.sources import tables

CHECKINS = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("checkin_info", T.MapType(T.StringType(), T.IntegerType())),
        T.StructField("type", T.StringType()),
    ]
)

# Declared schema of each entity type carried by the feed.
ENTITY_SCHEMAS: dict[str, T.StructType] = {
    "business": tables.BUSINESSES,
    "user": tables.REVIEWERS,
    "review": tables.REVIEWS,
    "tip": tables.TIPS,
    "checkin": CHECKINS,
}

# Entity types routed to tables; anything else is quarantined as unknown.
ROUTED_TYPES = ("business", "user", "review", "tip")

# Field that identifies a record of each type.
ENTITY_KEYS = {
    "review": "review_id",
    "business": "business_id",
    "checkin": "business_id",
    "user": "user_id",
    "tip": "user_id",
}

STATUS_SCHEMA = "line_id bigint, type string, entity_id string, status string"

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_integer_kind(k: Column) -> Column:
    return k.isin(*_INTEGER_KINDS)


def _is_number_kind(k: Column) -> Column:
    return _is_integer_kind(k) | k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT")


def _convert(v: Column, dtype: T.DataType) -> Column:
    """Typed value of variant ``v`` if its JSON kind fits ``dtype``, else null."""
    k = _kind(v)
    if isinstance(dtype, T.StringType):
        return F.when(k == "STRING", F.try_variant_get(v, "$", "string"))
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return F.when(_is_integer_kind(k), F.try_variant_get(v, "$", dtype.simpleString()))
    if isinstance(dtype, T.DoubleType):
        return F.when(_is_number_kind(k), F.try_variant_get(v, "$", "double"))
    if isinstance(dtype, T.BooleanType):
        return F.when(k == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
    if isinstance(dtype, T.ArrayType):
        items = F.try_variant_get(v, "$", "array<variant>")
        return F.when(k.startswith("ARRAY"), F.transform(items, lambda e: _convert(e, dtype.elementType)))
    if isinstance(dtype, T.MapType):
        entries = F.try_variant_get(v, "$", "map<string,variant>")
        return F.when(k.startswith("OBJECT"), F.transform_values(entries, lambda _, e: _convert(e, dtype.valueType)))
    if isinstance(dtype, T.StructType):
        fields = [_convert(F.try_variant_get(v, f"$.{f.name}", "variant"), f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(k.startswith("OBJECT"), F.struct(*fields))
    raise TypeError(f"no JSON conversion for {dtype.simpleString()}")


def _review_stars(v: Column) -> Column:
    """A review's rating: an integer, or a number with an integral value such as 4.0."""
    k = _kind(v)
    as_double = F.try_variant_get(v, "$", "double")
    integral = _is_number_kind(k) & (as_double == F.floor(as_double))
    return F.when(integral, as_double.try_cast("int"))


def _field(v: Column, entity: str, field: T.StructField) -> Column:
    sub = F.try_variant_get(v, f"$.{field.name}", "variant")
    if entity == "review" and field.name == "stars":
        return _review_stars(sub).alias(field.name)
    return _convert(sub, field.dataType).alias(field.name)


def parse_feed(raw: DataFrame) -> DataFrame:
    """Parse raw lines; adds ``doc`` (variant), ``type``, ``entity_id`` and ``status``.

    ``raw`` needs ``line_id``, ``received_at`` and ``line``. Each input line gives
    exactly one output row; repeated lines are not merged here.

    The JSON parser ignores what follows a complete value. So each line is parsed as the
    first of two array elements, the second being the line's own hash: only if both come
    back and nothing else, the line is one value. Where a line repeats a key within an
    object, the last value counts; this sets the session's option that allows it.
    """
    raw.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    line_hash = F.xxhash64("line")
    pair = F.try_parse_json(F.concat(F.lit("["), F.col("line"), F.lit(","), line_hash.cast("string"), F.lit("]")))
    whole = (F.try_variant_get(pair, "$[1]", "bigint") == line_hash) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    doc = F.try_variant_get(pair, "$[0]", "variant")
    parsed = raw.withColumn("doc", F.when(whole & _kind(doc).startswith("OBJECT"), doc))
    type_value = F.try_variant_get(F.col("doc"), "$.type", "variant")
    with_type = parsed.withColumn("type", F.when(_kind(type_value) == "STRING", F.try_variant_get(type_value, "$", "string")))
    entity_id = F.lit(None).cast("string")
    for entity, key in ENTITY_KEYS.items():
        key_value = F.try_variant_get(F.col("doc"), f"$.{key}", "variant")
        entity_id = F.when(
            F.col("type") == entity, F.when(_kind(key_value) == "STRING", F.try_variant_get(key_value, "$", "string"))
        ).otherwise(entity_id)
    status = (
        F.when(F.col("doc").isNull() | F.col("type").isNull(), F.lit("malformed"))
        .when(F.col("type").isin(*ROUTED_TYPES), F.lit("ok"))
        .otherwise(F.lit("unknown_type"))
    )
    return with_type.withColumn("entity_id", entity_id).withColumn("status", status)


def feed_status(parsed: DataFrame) -> DataFrame:
    """``(line_id, type, entity_id, status)``: one row per received line."""
    return parsed.select("line_id", "type", "entity_id", "status")


def entity_rows(parsed: DataFrame, entity: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The ``ok`` lines of one entity type, typed by its declared schema.

    ``keep`` carries extra feed columns (such as ``line_id``) in front.
    """
    schema = ENTITY_SCHEMAS[entity]
    rows = parsed.where((F.col("status") == "ok") & (F.col("type") == entity))
    return rows.select(*keep, *[_field(F.col("doc"), entity, f) for f in schema.fields])


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """Lines that cannot be routed, with their raw text."""
    return parsed.where(F.col("status") != "ok").select("line_id", "received_at", "status", "line")


def split_by_type(parsed: DataFrame) -> dict[str, DataFrame]:
    """Entity tables of a parsed feed, keyed by type; other types are left out."""
    return {entity: entity_rows(parsed, entity) for entity in ROUTED_TYPES}


def routed_lines(parsed: DataFrame) -> DataFrame:
    """One row per line with its ``route``: an entity type, or ``quarantine``.

    An ``ok`` line has its typed record in the column named after its type; a
    quarantined one keeps its raw text. Written partitioned by ``route``, this is the
    whole result of an ingest; ``routed_table`` reads a single table from it.
    """
    ok = F.col("status") == "ok"
    records = [
        F.when(ok & (F.col("type") == entity), F.struct(*[_field(F.col("doc"), entity, f) for f in ENTITY_SCHEMAS[entity].fields])).alias(entity)
        for entity in ROUTED_TYPES
    ]
    route = F.when(ok, F.col("type")).otherwise("quarantine").alias("route")
    line = F.when(~ok, F.col("line")).alias("line")
    return parsed.select("line_id", "received_at", "type", "entity_id", "status", line, *records, route)


def routed_table(lines: DataFrame, name: str) -> DataFrame:
    """``status``, ``quarantine`` or an entity's table from ``routed_lines``."""
    if name == "status":
        return feed_status(lines)
    rows = lines.where(F.col("route") == name)
    return quarantine_rows(rows) if name == "quarantine" else rows.select(f"{name}.*")


def read_routed(spark: SparkSession, path: str) -> DataFrame:
    """The written ``routed_lines``; works for an empty feed too."""
    schema = routed_lines(parse_feed(spark.createDataFrame([], tables.RAW_LINES))).schema
    return spark.read.schema(schema).parquet(path)


def checkin_counts(parsed: DataFrame) -> DataFrame:
    """``(business_id, weekday, hour, n)``: check-ins summed over the distinct check-in lines of a parsed feed.

    A record holds its counts by ``hour-weekday``. Entries with another key, or a value
    that is no whole number from 1 to a million, are left out.
    """
    info = F.try_variant_get("doc", "$.checkin_info", "variant")
    records = parsed.where((F.col("type") == "checkin") & F.col("entity_id").isNotNull() & _kind(info).startswith("OBJECT"))
    records = records.select("line", F.col("entity_id").alias("business_id"), F.try_variant_get(info, "$", "map<string,variant>").alias("info"))
    entries = records.dropDuplicates(["line"]).select("business_id", F.explode("info").alias("slot", "value"))
    amount = F.when(_is_number_kind(_kind(F.col("value"))), F.try_variant_get("value", "$", "double"))
    parts = F.split("slot", "-")
    return (
        entries.select("business_id", "slot", amount.alias("amount"))
        .where(F.col("slot").rlike(r"\A(1?[0-9]|2[0-3])-[0-6]\z") & F.col("amount").between(1, 1_000_000) & (F.col("amount") == F.floor("amount")))
        .groupBy("business_id", F.get(parts, 1).try_cast("int").alias("weekday"), F.get(parts, 0).try_cast("int").alias("hour"))
        .agg(F.sum(F.col("amount").cast("long")).alias("n"))
    )
