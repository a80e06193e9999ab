"""Exact search for the highest inner products with two cover trees.

Rows near each other form blocks of limited size, and each block is a small cover tree.
So are the queries, in groups. A pair of nodes, one of queries and one of data, is
skipped if not even the best inner product that their centres and covering radii allow
reaches the worst k-th score in the group of queries. A tree of regions lies over the
blocks: Spark goes down it level by level and drops such pairs of a group and a region
with all that lies below, then pairs of a group and a block before the block is read.
The same rule holds inside the two small trees.

Scores are integers: components count in steps of 1/1024, rounded down.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.common import saved

STEPS = 1024
#: Rows of a block of data, queries of a group, and rows of a leaf of a tree.
BLOCK, GROUP, LEAF = 4096, 512, 256
#: Children of a region or node at most.
FAN = 8
#: The tree of regions is laid out by a sample of this many rows for each of its leaves, and has this many levels at most.
#: Every row is placed in it, and regions that are too full have several blocks.
DRAWN, LEVELS = 8, 5
#: Rows of a block.
ROWS = "octet_length(ids) / 8"


def matrix(packed: bytes, n: int) -> np.ndarray:
    """``n`` vectors from their bytes."""
    return np.frombuffer(packed, np.int64).reshape(n, -1)


def ball(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mean of the vectors and each one's distance from it."""
    centre = x.mean(axis=0)
    return centre, np.linalg.norm(x - centre, axis=1)


def nearest_of_few(x: np.ndarray, start: int, enough: float) -> np.ndarray:
    """Which of a few rows that lie far apart is nearest to each row.

    Farthest first: each new one is the row that the others cover worst. There are as many
    as it takes to cover all rows within ``enough``, ``FAN`` at most.
    """
    near, owner = np.full(len(x), np.inf), np.zeros(len(x), np.int64)
    for i in range(FAN):
        d = np.linalg.norm(x - x[start], axis=1)
        owner[d < near], near = i, np.minimum(d, near)
        start = int(near.argmax())
        if near[start] <= enough:
            break
    return owner


def cover_tree(x: np.ndarray, rows: np.ndarray) -> tuple:
    """A node of ``rows`` of ``x``: (rows, centre, covering radius, children).

    Children cover half the radius where ``FAN`` are enough. Small nodes and equal vectors aren't split.
    """
    own = x[rows].astype(np.float64)
    centre, away = ball(own)
    radius, children = float(away.max(initial=0.0)), []
    if len(rows) > LEAF and radius > 0:
        owner = nearest_of_few(own, int(away.argmax()), radius / 2)
        children = [cover_tree(x, rows[owner == i]) for i in np.unique(owner)]
    return rows, centre, radius, children


def regions(x: np.ndarray, levels: int, name: str = "") -> tuple:
    """A region laid out by sample ``x``: (name, centre, the regions in it); all leaves lie ``levels`` down."""
    centre, away = ball(x)
    if not levels:
        return name, centre, []
    owner = nearest_of_few(x, int(away.argmax()), 0.0)
    return name, centre, [regions(x[owner == i], levels - 1, f"{name}.{i}") for i in np.unique(owner)]


def place(x: np.ndarray, region: tuple, levels: int) -> np.ndarray:
    """The name of each row's region ``levels`` down: from every region, rows go to the nearest centre below."""
    if not levels:
        return np.full(len(x), region[0], object)
    below = np.array([r[1] for r in region[2]])
    nearest = ((below**2).sum(axis=1) - 2 * x @ below.T).argmin(axis=1)
    names = np.empty(len(x), object)
    for i in np.unique(nearest):
        names[nearest == i] = place(x[nearest == i], region[2][i], levels - 1)
    return names


@lru_cache(maxsize=2)
def tree(packed: bytes, n: int) -> tuple:
    """The cover tree of packed vectors; the last two are kept, as pairs come in the order of their blocks."""
    return cover_tree(matrix(packed, n), np.arange(n))


def bound(a: tuple, b: tuple) -> float:
    """No inner product between the two nodes' vectors is higher; allows for rounding."""
    best = a[1] @ b[1] + a[2] * np.linalg.norm(b[1]) + b[2] * np.linalg.norm(a[1]) + a[2] * b[2]
    return best + 1e-9 * (abs(best) + 1)


class Best:
    """The k highest scores of each query so far; equal scores go to the smaller id."""

    def __init__(self, ids: np.ndarray, floor: np.ndarray, k: int) -> None:
        self.ids, self.k, self.floor = ids, k, floor.astype(np.float64)
        self.score = [np.empty(0, np.int64)] * len(ids)
        self.id = [np.empty(0, np.int64)] * len(ids)

    def offer(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        fit = (scores >= self.floor[query]) & (ids != self.ids[query])
        if fit.any():
            i, s = np.concatenate([self.id[query], ids[fit]]), np.concatenate([self.score[query], scores[fit]])
            top = np.lexsort((i, -s))[: self.k]
            self.id[query], self.score[query] = i[top], s[top]
            if len(top) == self.k:
                self.floor[query] = max(self.floor[query], s[top[-1]])


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows, exact: by floating point only where that holds every sum."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64) if most < 2**53 else a @ b.T


def search(queries: bytes, vectors: bytes, ids: np.ndarray, best: Best) -> None:
    """Offer ``best`` all of the packed ``vectors`` that could be among a query's k highest."""
    q, x = matrix(queries, len(best.ids)), matrix(vectors, len(ids))
    pairs = [(tree(queries, len(q)), tree(vectors, len(x)))]
    while pairs:
        a, b = pairs.pop()
        if bound(a, b) < best.floor[a[0]].min():
            continue
        if not a[3] and not b[3]:
            for query, scores in zip(a[0], products(q[a[0]], x[b[0]])):
                best.offer(query, ids[b[0]], scores)
        elif b[3] and (not a[3] or b[2] >= a[2]):
            pairs += sorted(((a, child) for child in b[3]), key=lambda p: bound(*p))  # the most promising is next
        else:
            pairs += [(child, b) for child in a[3]]


def scaled(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``v``, the components in whole steps, of the rows that can take part."""
    usable = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(F.lit(float(STEPS)) * x.cast("double")))
    return vectors.filter(usable & F.coalesce(finite, F.lit(False))).select("vec_id", steps.alias("v"))


def padded(vectors: Iterable, n: int, width: int) -> np.ndarray:
    """``n`` vectors as rows of equal width, filled up with zeros."""
    x = np.zeros((n, width), np.int64)
    for i, v in enumerate(vectors):
        x[i, : len(v)] = v
    return x


def levels_for(n: int, size: int) -> int:
    """Levels of regions, so that a leaf holds about ``size`` of ``n`` rows."""
    return min(LEVELS, max(1, math.ceil(math.log(max(n, 1) / size, FAN))))


def blocks(rows: DataFrame, top: tuple, levels: int, size: int, width: int) -> DataFrame:
    """``rows`` in blocks of about ``size``: region, block, ids and vectors as bytes, centre and radius."""

    def region(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(place(padded(batch, len(batch), width).astype(np.float64), top, levels))

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("vec_id")
        x = padded(part["v"], len(part), width)
        ids, (centre, away) = part["vec_id"].to_numpy(np.int64), ball(x.astype(np.float64))
        row = (part["region"].iloc[0], part["block"].iloc[0], ids.tobytes(), x.tobytes(), centre.tolist(), away.max())
        return pd.DataFrame([row], columns=["region", "block", "ids", "vectors", "centre", "radius"])

    placed = rows.withColumn("region", F.pandas_udf(region, "string")("v"))
    placed = saved(placed)
    parts = placed.groupBy("region").agg(F.ceil(F.count("*") / size).alias("parts"))
    # There are FAN**LEVELS regions at most. Broadcast, as a join by region would gather a full one in one task.
    split = placed.join(F.broadcast(parts), "region").withColumn("block", F.pmod(F.xxhash64("vec_id"), "parts"))
    schema = "region string, block long, ids binary, vectors binary, centre array<double>, radius double"
    return saved(split.drop("parts").groupBy("region", "block").applyInPandas(pack, schema))


def region_table(data_blocks: DataFrame, top: tuple, levels: int) -> DataFrame:
    """The regions that hold blocks: ``region``, its ``parent`` and ``level``, centre, covering radius and the rows of the ``largest`` block."""
    rows, below = [], [(top, 0)]
    while below:
        (name, centre, inner), level = below.pop()
        rows.append((name, name.rpartition(".")[0], level, centre.tolist()))
        below += [(r, level + 1) for r in inner]
    centres = data_blocks.sparkSession.createDataFrame(rows, "region string, parent string, level int, centre array<double>")
    around = F.explode(F.array(*[F.substring_index("region", ".", i + 1) for i in range(1, levels + 1)])).alias("region")
    held = data_blocks.select(around, F.col("centre").alias("q_centre"), "radius", F.expr(ROWS).alias("largest")).join(centres, "region")
    away = F.sqrt(F.aggregate(F.zip_with("centre", "q_centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, x: total + x))
    radii = held.groupBy("region").agg((F.max(away + F.col("radius")) * (1 + 1e-9)).alias("radius"), F.max("largest").alias("largest"))
    return saved(centres.join(radii, "region"))


def meetings(groups: DataFrame, table: DataFrame, data_blocks: DataFrame, levels: int, k: int) -> DataFrame:
    """``group``, ``region`` and ``block`` of the pairs that can matter.

    ``groups`` has ``group``, ``q_centre`` and ``q_radius``. If it has ``worst``, these are all blocks with a
    chance to reach that score; else it is one promising block for each group, with more than ``k`` rows if there
    is one, so that every query finds ``k`` scores to start from.
    """
    known = [c for c in groups.columns if c != "group"]
    steps = [table.where(F.col("level") == i).select("parent", "region", F.lit(0).cast("long").alias("block"), "centre", "radius", "largest") for i in range(1, levels + 1)]
    steps.append(data_blocks.select(F.col("region").alias("parent"), "region", "block", "centre", "radius", F.expr(ROWS).alias("largest")))
    at = groups.withColumns({"region": F.lit(""), "block": F.lit(0).cast("long")})
    for below in steps:
        at = at.withColumnRenamed("region", "parent").drop("block").join(below, "parent")
        if "worst" in known:
            at = at.where(highest() >= F.col("worst")).select("group", *known, "region", "block")
        else:
            best = F.max_by(F.struct("region", "block", *known), F.struct(F.col("largest") > k, dot("q_centre", "centre"))).alias("best")
            at = at.groupBy("group").agg(best).select("group", "best.*")
    return at.select("group", "region", "block")


def top_products(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each of ``queries``.

    Both have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``. Equal scores go to the smaller id. A row with the query's own
    id is no candidate. Rows that are null or have a null or non-finite component take no
    part; missing components of shorter vectors count as 0. Scores must fit 64 bits.
    """
    data, asked = saved(scaled(vectors)), saved(scaled(queries))
    width = max(d.agg(F.max(F.array_size("v"))).first()[0] or 1 for d in (data, asked))
    levels = levels_for(data.count(), BLOCK)
    drawn = data.orderBy(F.xxhash64("vec_id")).limit(DRAWN * FAN**levels).select("v").toPandas()["v"]
    top = regions(padded(drawn, max(len(drawn), 1), width).astype(np.float64), levels)
    data_blocks = blocks(data, top, levels, BLOCK, width)
    table = region_table(data_blocks, top, levels)
    groups = blocks(asked, top, min(levels, levels_for(asked.count(), GROUP)), GROUP, width).select(
        F.struct("region", "block").alias("group"),
        *[F.col(c).alias(f"q_{c}") for c in ("ids", "vectors", "centre", "radius")],
    )

    balls = groups.select("group", "q_centre", "q_radius")
    nearest = saved(meetings(balls, table, data_blocks, levels, k))
    first = saved(searched(nearest.withColumn("floors", F.lit(None).cast("binary")), groups, data_blocks, k))
    others = meetings(balls.join(first.select("group", "worst"), "group"), table, data_blocks, levels, k)
    others = others.join(nearest, ["group", "region", "block"], "left_anti").join(first.select("group", "floors"), "group")
    rest = searched(others, groups, data_blocks, k)

    found = first.select(F.explode("found").alias("f")).unionByName(rest.select(F.explode("found").alias("f"))).select("f.*")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def dot(a: str, b: str) -> Column:
    """The inner product of two columns of equally long vectors."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def highest() -> Column:
    """The bound on inner products between a group and a block or region, from their centres and radii."""
    centres, q, x = dot("q_centre", "centre"), F.col("q_radius"), F.col("radius")
    best = centres + q * F.sqrt(dot("centre", "centre")) + x * F.sqrt(dot("q_centre", "q_centre")) + q * x
    return best + 1e-9 * (F.abs(best) + 1)


def searched(pairs: DataFrame, groups: DataFrame, data_blocks: DataFrame, k: int) -> DataFrame:
    """For each pair of ``group`` and block what was ``found``, the queries' k-th scores (``floors``) and the ``worst``.

    ``floors`` of ``pairs`` holds scores that are known to be reached; lower ones aren't returned.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.itertuples():
                queries, ids = np.frombuffer(r.q_ids, np.int64), np.frombuffer(r.ids, np.int64)
                floors = np.full(len(queries), -np.inf) if r.floors is None else np.frombuffer(r.floors).copy()
                best = Best(queries, floors, k)
                search(r.q_vectors, r.vectors, ids, best)
                found = [
                    {"query_id": q, "vec_id": i, "score": s}
                    for q, some, scores in zip(queries.tolist(), best.id, best.score)
                    for i, s in zip(some.tolist(), scores.tolist())
                ]
                rows.append((r.g_region, r.g_block, best.floor.tobytes(), float(best.floor.min()), found))
            yield pd.DataFrame(rows, columns=["region", "block", "floors", "worst", "found"])

    whole = pairs.join(groups.drop("q_centre", "q_radius"), "group").join(data_blocks.drop("centre", "radius"), ["region", "block"])
    whole = whole.select("q_ids", "q_vectors", "ids", "vectors", "floors", F.col("group.region").alias("g_region"), F.col("group.block").alias("g_block"))
    schema = "region string, block long, floors binary, worst double, found array<struct<query_id:long,vec_id:long,score:long>>"
    return whole.mapInPandas(run, schema).select(F.struct("region", "block").alias("group"), "floors", "worst", "found")


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten nearest of all embeddings for each whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return top_products(vectors.filter("vec_id % 100 = 0"), vectors, k)
