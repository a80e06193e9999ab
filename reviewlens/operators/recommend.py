"""Businesses to suggest to each user, and ratings freed of their reviewers' habits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.dates import valid_date
from reviewlens.operators.related import sharing_users
from reviewlens.operators.reviews import distinct_reviews
from reviewlens.sources.storage import ensure_checkpoint_dir

#: A business speaks for others by the users it shares with them, and as much as this many average users besides.
AVERAGE_USERS = 20
#: Others that a business speaks for: those that it shares most users with.
NEIGHBOURS = 20
#: Weight of the squared offsets beside that of the squared errors.
PENALTY = 5.0


def hold_out_last(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(user_id, business_id)`` to learn from, and every user with the business ``held_out``.

    That is the one reviewed last (undated ones come first; ties: the greatest id), and null
    for users of a single business. Reviews without a user or a business are left out.
    """
    day = F.when(valid_date("date").isNotNull(), F.col("date")).otherwise("")
    seen = reviews.dropna(subset=["user_id", "business_id"]).groupBy("user_id", "business_id").agg(F.max(day).alias("day"))
    last = F.max(F.struct("day", "business_id"))["business_id"]
    users = seen.groupBy("user_id").agg(F.when(F.count("*") > 1, last).alias("held_out"))
    learned = seen.join(users, "user_id").where("held_out IS NULL OR held_out != business_id")
    return learned.select("user_id", "business_id"), users


def most_reviewed(learned: DataFrame, users: DataFrame, counts: DataFrame, n: int) -> DataFrame:
    """``(user_id, place, business_id)``: for each user the ``n`` businesses of most users that aren't their own.

    Who knows m of the first businesses finds n others among the first m + n, so only as many are ranked
    as the longest list of a user demands. A user's j-th new business stands j places down, plus one for each
    own business that has fewer than j new ones before it; so no user's list is ever collected.
    """
    longest = learned.groupBy("user_id").count().agg(F.max("count")).first()[0] or 0
    ranked = counts.orderBy(F.desc("n_users"), "business_id").limit(longest + n)
    ranked = ranked.select("business_id", F.row_number().over(Window.orderBy(F.desc("n_users"), "business_id")).alias("at"))
    ranked = ranked.checkpoint(eager=True)
    new_before = F.col("at") - F.row_number().over(Window.partitionBy("user_id").orderBy("at"))
    own = learned.join(ranked, "business_id").withColumn("new_before", new_before).where(F.col("new_before") < n)
    passed = own.groupBy("user_id").agg(F.array(*[F.count_if(F.col("new_before") < j) for j in range(1, n + 1)]).alias("passed"))
    none = F.array(*[F.lit(0).cast("long")] * n)
    places = users.select("user_id").join(passed, "user_id", "left").select("user_id", F.posexplode(F.coalesce("passed", none)).alias("i", "passed"))
    at = (F.col("i") + 1 + F.col("passed")).cast("int").alias("at")
    return places.select("user_id", (F.col("i") + 1).alias("place"), at).join(ranked, "at").drop("at")


def suggest(learned: DataFrame, users: DataFrame, n: int = 10) -> tuple[DataFrame, DataFrame]:
    """``(user_id, rank, business_id, hit)``: the ``n`` best new businesses of each user; and the hit shares.

    A business scores by the users that it shares with the user's own ones, each of which also
    counts ``AVERAGE_USERS`` average users. So with few reviews the list is near that of the most
    reviewed businesses. Only these and the ``NEIGHBOURS`` of a user's own ones are scored. The second
    result has the share of held-out businesses that the lists hit, beside that of the most reviewed ones.
    """
    ensure_checkpoint_dir(learned.sparkSession)
    learned, users = learned.checkpoint(eager=True), users.withColumn("user", F.monotonically_increasing_id()).checkpoint(eager=True)
    # Numbers in the order of the ids stand for them in the many rows below.
    counts = learned.groupBy("business_id").agg(F.count("*").alias("n_users")).orderBy("business_id")
    counts = counts.withColumn("business", F.monotonically_increasing_id()).checkpoint(eager=True)
    popular = most_reviewed(learned, users, counts, n).checkpoint(eager=True)

    def numbered(rows: DataFrame, own: bool) -> DataFrame:
        named = rows.select("user_id", "business_id").join(users.select("user_id", "user"), "user_id").join(counts, "business_id")
        return named.select("user", "business", "n_users", F.lit(0.0).alias("share"), F.lit(own).alias("own"))

    known = numbered(learned, True).checkpoint(eager=True)
    near = sharing_users(known.select(F.col("business").alias("business_id"), F.col("user").alias("user_id")), NEIGHBOURS, by_share=False)
    near = near.select(F.col("business_id").alias("business"), "other_id", "other_users", (F.col("shared") / (F.col("n_users") + AVERAGE_USERS)).alias("share"))
    spoken = known.select("user", "business").join(near.checkpoint(eager=True), "business")
    spoken = spoken.select("user", F.col("other_id").alias("business"), F.col("other_users").alias("n_users"), "share", F.lit(False).alias("own"))
    # All that concerns a user is brought together once, for the sums, the average and the order.
    offered = spoken.unionByName(known).unionByName(numbered(popular, False)).repartition("user").groupBy("user", "business", "n_users")
    offered = offered.agg(F.sum("share").alias("share"), F.max("own").alias("own"))
    average = F.sum(F.when(F.col("own"), AVERAGE_USERS / (F.col("n_users") + AVERAGE_USERS))).over(Window.partitionBy("user"))
    score = F.col("share") + average * F.col("n_users") / F.lit(max(users.count(), 1))
    order = Window.partitionBy("user").orderBy(F.desc("score"), "business")
    best = offered.withColumn("score", score).where("NOT own").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    best = best.join(counts.select("business", "business_id"), "business")

    hit = F.coalesce(F.col("business_id") == F.col("held_out"), F.lit(False)).alias("hit")
    listed = best.join(users, "user").select("user_id", "rank", "business_id", hit).checkpoint(eager=True)
    asked = users.agg(F.count("held_out").alias("n_users"))
    hits = listed.agg(F.lit("suggested").alias("list"), F.count_if("hit").alias("hits")).unionByName(
        popular.join(users, "user_id").agg(F.lit("most_reviewed").alias("list"), F.count_if(hit).alias("hits"))
    )
    return listed, hits.join(F.broadcast(asked)).withColumn("share", F.try_divide("hits", "n_users"))


def ratings_without_reviewer_bias(reviews: DataFrame, enough: float = 1e-10, most_steps: int = 200) -> DataFrame:
    """``(business_id, n_reviews, avg_stars, adjusted_stars)``: ratings as if no reviewer were harsh or generous.

    A rating is the mean of all plus an offset of its business and one of its user. The offsets
    make the squared errors plus ``PENALTY`` times the squared offsets least. Given the businesses' offsets,
    those of the users follow, so conjugate gradients solve for the businesses only. Each step is two
    aggregations over the pairs of business and user; only three sums reach the driver.
    """
    ensure_checkpoint_dir(reviews.sparkSession)
    rated = distinct_reviews(reviews, ["business_id", "user_id", "stars"]).where("stars BETWEEN 1 AND 5").dropna(subset=["business_id", "user_id"])
    met = rated.groupBy("business_id", "user_id").agg(F.count("*").alias("n"), F.sum("stars").alias("stars")).checkpoint(eager=True)
    mean = met.agg(F.try_divide(F.sum("stars"), F.sum("n"))).first()[0] or 0.0
    above = F.sum(F.col("stars") - mean * F.col("n"))
    users = met.groupBy("user_id").agg((F.sum("n") + PENALTY).alias("user_weight"), above.alias("user_above"))
    met = met.join(users, "user_id").checkpoint(eager=True)

    def by_business(value: Column) -> Column:
        return F.sum(F.col("n") * value / F.col("user_weight"))

    sums = [F.sum("n").alias("n_reviews"), (F.sum("stars") / F.sum("n")).alias("avg_stars"), (above - by_business(F.col("user_above"))).alias("rest")]
    state = met.groupBy("business_id").agg(*sums).withColumns({"weight": F.col("n_reviews") + PENALTY, "offset": F.lit(0.0)})
    state = state.withColumn("way", F.col("rest") / F.col("weight")).checkpoint(eager=True)
    size = F.coalesce(F.sum(F.col("rest") * F.col("rest") / F.col("weight")), F.lit(0.0))
    left = first = state.agg(size).first()[0]
    for _ in range(most_steps):
        if left <= enough**2 * max(first, 1.0):
            break
        of_users = met.join(state.select("business_id", "way"), "business_id").groupBy("user_id").agg(F.sum(F.col("n") * F.col("way")).alias("met_way"))
        back = met.join(of_users, "user_id").groupBy("business_id").agg(by_business(F.col("met_way")).alias("back"))
        moved = state.join(back, "business_id").withColumn("turn", F.col("weight") * F.col("way") - F.col("back")).drop("back").checkpoint(eager=True)
        step = left / moved.agg(F.sum(F.col("way") * F.col("turn"))).first()[0]
        moved = moved.withColumns({"offset": F.col("offset") + step * F.col("way"), "rest": F.col("rest") - step * F.col("turn")}).drop("turn")
        before, left = left, moved.agg(size).first()[0]
        state = moved.withColumn("way", F.col("rest") / F.col("weight") + left / before * F.col("way"))
    return state.select("business_id", "n_reviews", "avg_stars", (mean + F.col("offset")).alias("adjusted_stars"))
