"""Stored review pages to one row per distinct review, and review tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOP_TIER = 100
SECOND_TIER_END = 20000
TOP_CAP = 1000
OTHER_CAP = 10


def rank_tiers(launch: DataFrame, top: int = TOP_TIER, end: int = SECOND_TIER_END) -> DataFrame:
    """Items by launch-window total, descending: ranks 1-top are ``top``, up to ``end`` ``rest``.

    A global top-``end`` (``TakeOrderedAndProject``: per-task top-k, then one
    bounded merge) replaces a sort of the whole table; ranks are then numbered
    on that bounded result.
    """
    best = launch.select("appid", "total").orderBy(F.col("total").desc_nulls_last(), F.col("appid")).limit(end)
    w = Window.orderBy(F.col("total").desc_nulls_last(), F.col("appid"))
    ranked = best.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select("appid", "rank",
                         F.when(F.col("rank") <= top, "top").otherwise("rest").alias("tier"), "total")


def distinct_reviews(pages: DataFrame) -> DataFrame:
    """One row per distinct review with the place of its first occurrence.

    Repeated pages hold the same reviews, so keeping each review id once also
    removes them, and the texts are shuffled a single time.
    """
    rows = pages.select("appid", "page", F.posexplode("reviews").alias("pos", "r"))
    rows = rows.select(
        F.col("r.recommendationid").alias("review_id"), "appid", "page", "pos",
        F.col("r.author.authorid").alias("author_id"),
        F.col("r.voted_up").alias("is_positive"),
        F.col("r.weighted_vote_score").try_cast("double").alias("weight"),
        F.col("r.written_during_early_access").alias("early_access"),
        F.regexp_replace(F.col("r.review"), r"(?U)^\s+|\s+$", "").alias("text"))
    fields = ["appid", "page", "pos", "author_id", "is_positive", "weight", "early_access", "text"]
    return (rows.where(F.col("review_id").isNotNull()).groupBy("review_id")
            .agg(F.min_by(F.struct(*fields), F.struct("appid", "page", "pos")).alias("_r"))
            .select("review_id", "_r.*"))


def explode_reviews(pages: DataFrame, tiers: DataFrame, top: int = TOP_TIER,
                    top_cap: int = TOP_CAP, other_cap: int = OTHER_CAP) -> DataFrame:
    """One row per distinct review, capped per item in page order.

    Stored pages repeat, so each ``(appid, page)`` counts once.  A review id
    keeps its first occurrence in ``(appid, page, position)`` order across
    all items (a partial ``min_by`` aggregate).  Items ranked 1-``top`` keep
    their first ``top_cap`` reviews and others ``other_cap``.  The cap is a
    ranking filter with a literal bound, which Spark applies per task before
    the shuffle, so an item holding a large share of all pages sends at most
    ``top_cap`` rows per task.
    """
    firsts = distinct_reviews(pages)
    w = Window.partitionBy("appid").orderBy("page", "pos")
    limited = firsts.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= max(top_cap, other_cap))
    ranks = tiers.select("appid", "rank")
    capped = limited.join(ranks, "appid", "left").where(
        F.col("_n") <= F.when(F.col("rank") <= top, F.lit(top_cap)).otherwise(F.lit(other_cap)))
    return capped.select("review_id", "appid", "author_id", "is_positive", "weight", "early_access", "text")
