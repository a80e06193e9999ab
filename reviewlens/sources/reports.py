"""Report sinks: headerless UTF-8 TSV, JSON lines and one-value-per-line lists.

The TSV options are chosen so that a report reads back exactly: no trimming of
spaces, nulls written as ``\\N`` so that an empty string stays an empty string,
quoting for values with tabs or newlines and multi-line reading. Writes never
overwrite; every path is a fresh run folder from ``storage.run_dir``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TOKEN = "\\N"
PARTITION_COLUMN = "report"

_TSV_OPTIONS = {
    "sep": "\t",
    "header": "false",
    "encoding": "UTF-8",
    "nullValue": NULL_TOKEN,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "escape": '"',
}

# On reading, a quoted empty field is the empty string; only \N is null.
_TSV_READ_OPTIONS = {**_TSV_OPTIONS, "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}


def write_tsv_report(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column | str] | None = None,
    partition_by: Column | None = None,
    columns: Sequence[str] | None = None,
    sep: str = "\t",
) -> str:
    """Write ``df`` as headerless delimited text (tab by default) in report order.

    ``order_by`` sorts the rows globally (a range shuffle, so part files follow
    one another in report order). ``partition_by`` gives one folder per value,
    named by a copy of the expression; the original columns stay in the rows.
    Rows are range-partitioned on the folder value and the report order, so a
    large report spreads over several tasks whose part files, in name order,
    keep the report order. ``columns`` selects what is written, after sorting.
    """
    out = df
    keep = list(columns) if columns is not None else list(df.columns)
    if partition_by is not None:
        out = out.withColumn(PARTITION_COLUMN, partition_by)
        order = [F.col(PARTITION_COLUMN), *[F.col(c) if isinstance(c, str) else c for c in (order_by or [])]]
        out = out.repartitionByRange(*order).sortWithinPartitions(*order)
        writer = out.select(PARTITION_COLUMN, *keep).write.partitionBy(PARTITION_COLUMN)
    else:
        if order_by:
            out = out.orderBy(*order_by)
        writer = out.select(*keep).write
    writer.mode("errorifexists").options(**{**_TSV_OPTIONS, "sep": sep}).csv(path)
    return path


def read_tsv_report(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t") -> DataFrame:
    """Read a report written by ``write_tsv_report`` back with a declared schema."""
    df = (
        spark.read.schema(schema)
        .options(**{**_TSV_READ_OPTIONS, "sep": sep})
        .option("recursiveFileLookup", "true")
        .csv(path)
    )
    return df.select(*schema.fieldNames())


def write_report_and_reload(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column | str] | None = None,
    partition_by: Column | None = None,
) -> DataFrame:
    """Write a report, then return it as read back from the written files.

    The returned frame no longer depends on the computation that made it, so a
    caller that collects it does not run the job a second time.
    """
    write_tsv_report(df, path, order_by=order_by, partition_by=partition_by)
    return read_tsv_report(df.sparkSession, path, df.schema)


def partition_label(c: Column | str, prefix: str) -> Column:
    """A folder-safe, never-empty label for per-value report folders."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNull(), F.lit(f"{prefix}-null")).otherwise(F.concat(F.lit(f"{prefix}-"), col))


def write_json_lines(df: DataFrame, path: str) -> str:
    """Write whole records as JSON lines, keeping fields whose value is null."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return path


def write_lines(df: DataFrame, column: str, path: str, order_by: Sequence[Column | str] | None = None) -> str:
    """Write one value per line (for word lists)."""
    out = df.select(F.col(column).cast("string").alias("value"))
    if order_by:
        out = df.orderBy(*order_by).select(F.col(column).cast("string").alias("value"))
    out.write.mode("errorifexists").text(path)
    return path


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t") -> DataFrame:
    """Read a headerless delimited table; ``sep=None`` splits on runs of whitespace."""
    if sep is not None:
        return spark.read.schema(schema).options(**{**_TSV_READ_OPTIONS, "sep": sep}).csv(path)
    parts = F.split(F.btrim(F.col("value")), r"\s+")
    cols = [parts.getItem(i).cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    return spark.read.text(path).where(F.btrim(F.col("value")) != "").select(*cols)
