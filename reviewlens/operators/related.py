"""Businesses that belong together: those that share reviewers, and the competitors nearby."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.sources.storage import ensure_checkpoint_dir

EARTH_KM = 6371.0
#: How far neighbours are looked for, on a sphere of radius 1: from 12 m on the ground up to all of it.
REACHES = tuple(2 / 2**k for k in range(20, -1, -1))
#: Reviewed businesses of all users in one block, and the least number of blocks.
BLOCK, LEAST_BLOCKS = 4_000_000, 12


def most_alike(rows: pd.DataFrame, others: pd.DataFrame, n: int, by_share: bool) -> pd.DataFrame:
    """Of each business of ``rows`` the ``n`` of ``others`` that share most users with it, or the greatest part of the users of either."""
    others = others.sort_values("user")
    codes, place = np.unique(others["business"], return_inverse=True)
    sizes = np.zeros(len(codes), np.int64)
    sizes[place] = others["n_users"]
    first, last = (np.searchsorted(others["user"], rows["user"], side) for side in ("left", "right"))
    rows = rows.assign(first=first, last=last)[first < last].sort_values("business")
    first, last, own_users = (rows[c].to_numpy() for c in ("first", "last", "n_users"))
    own, begins = np.unique(rows["business"], return_index=True)
    found = []
    for business, begin, end in zip(own, begins, [*begins, len(rows)][1:], strict=True):
        met = np.concatenate([place[i:j] for i, j in zip(first[begin:end], last[begin:end], strict=True)])
        shared = np.bincount(met, minlength=len(codes)) if len(met) > len(codes) / 8 else None
        at, shared = np.unique(met, return_counts=True) if shared is None else ((x := np.flatnonzero(shared)), shared[x])
        if (codes[at] == business).any():
            at, shared = at[codes[at] != business], shared[codes[at] != business]
        score = shared / (own_users[begin] + sizes[at] - shared) if by_share else shared
        if len(at) > n:
            kept = np.flatnonzero(score >= np.partition(score, -n)[-n])
            kept = kept[np.argsort(-score[kept], kind="stable")[:n]]
            at, shared = at[kept], shared[kept]
            score = score[kept]
        found.append((np.full(len(at), business), codes[at], shared, score))
    columns = ("business", "other", "shared", "score")
    return pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*found, strict=True)), strict=True)) if found else {c: np.zeros(0, np.int64) for c in columns})


def sharing_users(seen: DataFrame, n: int, by_share: bool = True) -> DataFrame:
    """``(business_id, other_id, shared, n_users, other_users, rank)``: for each business the ``n`` others most alike by their users.

    The order is that of the users who know both, divided ``by_share`` by those who know either; ties go to the smaller id.
    ``seen`` has distinct ``(business_id, user_id)``. The pairs of businesses grow with the squares of
    the users' lists, so they are never rows: the businesses are cut into blocks, and each two blocks meet in
    one place, where a business at a time is compared with the other block and only its best ones are kept.
    """
    ensure_checkpoint_dir(seen.sparkSession)
    # One of the row numbers of a user stands for the user.
    of_user = Window.partitionBy("user_id")
    seen = seen.withColumn("row", F.monotonically_increasing_id()).select(
        "business_id", "user_id", F.min("row").over(of_user).alias("user"), F.count("*").over(of_user).alias("known")
    ).checkpoint(eager=True)
    # Ids in this order get ascending numbers, so ties can be settled by number.
    businesses = seen.groupBy("business_id").agg(F.count("*").alias("n_users")).dropna().orderBy("business_id")
    businesses = businesses.withColumn("business", F.monotonically_increasing_id()).checkpoint(eager=True)
    rows = seen.where("known > 1 AND user_id IS NOT NULL").join(businesses, "business_id").select("user", "business", "n_users").checkpoint(eager=True)
    blocks = max(LEAST_BLOCKS, -(-rows.count() // BLOCK))
    block = F.pmod(F.xxhash64("business"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("with")
    placed = rows.withColumn("block", block).select("*", every).withColumn("pair", F.least("block", "with") * blocks + F.greatest("block", "with"))

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        a, b = divmod(int(pair["pair"].iloc[0]), blocks)
        if a == b:
            return most_alike(pair, pair, n, by_share)
        one, two = pair[pair["block"] == a], pair[pair["block"] == b]
        return pd.concat([most_alike(one, two, n, by_share), most_alike(two, one, n, by_share)])

    best = placed.drop("with").groupBy("pair").applyInPandas(compare, "business long, other long, shared long, score double")
    order = Window.partitionBy("business").orderBy(F.desc("score"), "other")
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    others = businesses.select(F.col("business").alias("other"), F.col("business_id").alias("other_id"), F.col("n_users").alias("other_users"))
    named = best.join(businesses, "business").join(others, "other")
    return named.select("business_id", "other_id", "shared", "n_users", "other_users", "rank")


def sharing_reviewers(reviews: DataFrame, n: int = 10) -> DataFrame:
    """``(business_id, other_id, shared, similarity, rank)``: the ``n`` most similar others of each business.

    ``shared`` counts the users who reviewed both, ``similarity`` divides it by those who reviewed either.
    """
    ensure_checkpoint_dir(reviews.sparkSession)
    # Dealt out by user, the rows are in place for all that follows about users.
    alike = sharing_users(reviews.select("business_id", "user_id").repartition("user_id").distinct(), n)
    similarity = F.col("shared") / (F.col("n_users") + F.col("other_users") - F.col("shared"))
    return alike.select("business_id", "other_id", "shared", similarity.alias("similarity"), "rank")


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance of two points given in radians, rounded to 6 decimals."""
    across = F.pow(F.sin((other_lat - lat) / 2), 2) + F.cos(lat) * F.cos(other_lat) * F.pow(F.sin((other_lon - lon) / 2), 2)
    return F.round(2 * EARTH_KM * F.asin(F.least(F.sqrt(across), F.lit(1.0))), 6)


def nearest_competitors(businesses: DataFrame, n: int = 10) -> DataFrame:
    """``(business_id, other_id, rank, distance_km, other_stars)``: each business's ``n`` nearest of its main category.

    Points on the globe are sorted into cubic cells, which know neither poles nor a date line.
    A business looks for others within a reach, short ones first, and is done when ``n`` are that near.
    It doesn't start before its own cell holds more than ``n``, so most look once. Cells are twice as wide as the reach,
    so all that is near lies in two cells along each axis. Of many businesses at one spot, only the first by id can be in a list.
    """
    ensure_checkpoint_dir(businesses.sparkSession)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    spot = [(F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")]
    sites = businesses.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)).select(
        "business_id", F.get("categories", F.lit(0)).alias("category"), lat.alias("lat"), lon.alias("lon"), *spot, "stars"
    )
    sites = sites.where(F.col("category").isNotNull()).checkpoint(eager=True)
    by_id = Window.partitionBy("category", "x", "y", "z").orderBy("business_id")
    others = sites.withColumn("at_spot", F.row_number().over(by_id)).where(F.col("at_spot") <= n + 1)
    others = others.select("category", "x", "y", "z", *[F.col(c).alias(f"other_{c}") for c in ("lat", "lon", "stars")], F.col("business_id").alias("other_id"))
    others = others.checkpoint(eager=True)

    place = ["category", "cell_x", "cell_y", "cell_z"]

    def in_cells(rows: DataFrame, reach: float | Column) -> DataFrame:
        # With the half, an edge of small cells is never one of larger cells too, so it parts neighbours at one size only.
        return rows.withColumns({f"cell_{c}": F.floor(F.col(c) / (2 * reach) + 0.5) for c in "xyz"})

    every = others.select("category", "x", "y", "z", F.explode(F.array(*map(F.lit, REACHES[:-1]))).alias("reach"))
    crowded = in_cells(every, F.col("reach")).groupBy("reach", *place).count().where(F.col("count") > n).checkpoint(eager=True)
    near = Window.partitionBy("business_id")
    waiting, found = sites.drop("stars"), []
    for reach in [*sorted(r.reach for r in crowded.select("reach").distinct().collect()), REACHES[-1]]:
        last, asking = reach == REACHES[-1], waiting
        if not last:
            asking = in_cells(waiting, reach).join(crowded.where(F.col("reach") == reach), place, "left_semi").checkpoint(eager=True)
        for c in "xyz":
            first = F.floor(F.col(c) / (2 * reach))
            asking = asking.withColumn(f"cell_{c}", F.explode(F.array(first, first + 1)))
        # Each business asks in eight cells, which is too much to send to every task.
        met = asking.drop("x", "y", "z").join(in_cells(others, reach).hint("merge"), place).where("business_id != other_id")
        met = met.withColumn("distance_km", distance_km(*[F.col(c) for c in ("lat", "lon", "other_lat", "other_lon")]))
        if not last:
            met = met.where(F.col("distance_km") < reach * EARTH_KM - 1e-5)
        ranked = met.withColumn("rank", F.row_number().over(near.orderBy("distance_km", "other_id"))).where(F.col("rank") <= n)
        if not last:
            ranked = ranked.withColumn("found", F.max("rank").over(near)).where(F.col("found") == n)
        found.append(ranked.select("business_id", "other_id", "rank", "distance_km", "other_stars").checkpoint(eager=True))
        if not last:
            waiting = waiting.join(found[-1].where("rank = 1"), "business_id", "left_anti").checkpoint(eager=True)
            if waiting.isEmpty():
                break
    return reduce(DataFrame.unionByName, found)
