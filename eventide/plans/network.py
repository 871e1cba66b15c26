"""Standing of people in the friend network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.profiles import load_profiles
from eventide.session import cut_lineage

# Weight of a listing against the share that everyone has alike.
DAMPING = 0.85


def friend_rank(spark: SparkSession, data_dir: str, tolerance: float = 5e-5) -> DataFrame:
    """People by their standing: being listed by people who are much listed themselves counts more.

    The latest line of each user counts. Everyone named in it takes part.
    """
    latest = load_profiles(spark, data_dir).groupBy("uid").agg(F.max_by("friends.uid", "line_id").alias("friends"))
    friends = F.array_distinct(F.filter("friends", lambda x: x.isNotNull() & (x != F.col("uid"))))
    return standing(latest.select("uid", friends.alias("friends")), tolerance)


def standing(lists: DataFrame, tolerance: float = 5e-5) -> DataFrame:
    """``uid, listed_by, standing`` of all people in ``lists``, which has one row ``uid, friends`` per user.

    Standing passes along the lists in steps until no one's changes by more than
    ``tolerance`` of its value; it adds up to 1. Each step joins and adds up by person, and
    its result is written, so that lost executors cost one step. People who list nobody
    give their standing to all alike.
    """
    lists = cut_lineage(lists)
    people = lists.select("uid", F.lit(0).cast("long").alias("listed_by")).unionByName(
        lists.select(F.explode("friends").alias("uid"), F.lit(1).cast("long").alias("listed_by")))
    people = cut_lineage(people.groupBy("uid").agg(F.sum("listed_by").alias("listed_by")))
    everyone = people.count()
    if not everyone:
        return people.withColumn("standing", F.lit(0.0))
    now, nothing = people.select("*", F.lit(1 / everyone).alias("standing")), F.lit(0.0)
    while True:
        given = passed_on(lists, now).select("uid", F.lit(0).cast("long").alias("listed_by"), nothing.alias("before"), "received")
        kept = now.select("uid", "listed_by", F.col("standing").alias("before"), nothing.alias("received"))
        step = cut_lineage(kept.unionByName(given).groupBy("uid").agg(
            *[F.sum(c).alias(c) for c in ("listed_by", "before", "received")]))
        alike = (1 - step.agg(F.sum("received")).first()[0]) / everyone
        step = step.withColumn("standing", F.col("received") + F.lit(alike))
        now = step.select("uid", "listed_by", "standing")
        if step.agg(F.max(F.abs(F.col("standing") - F.col("before")) / F.col("standing"))).first()[0] <= tolerance:
            return now


def passed_on(lists: DataFrame, now: DataFrame) -> DataFrame:
    """``uid, received``: what each person of a list gets of its owner's ``standing`` in ``now``.

    Lists are unfolded after the join, which is merged: neither table goes through the driver,
    however small its estimated size.
    """
    share = F.col("standing") * F.try_divide(F.lit(DAMPING), F.size("friends"))
    return (lists.join(now.select("uid", "standing").hint("merge"), "uid")
            .select(F.explode("friends").alias("uid"), share.alias("received")))
