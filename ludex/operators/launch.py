"""Launch-window review counts from stored review histograms.

The histogram is an array of time buckets per item.  All work is done with
higher-order array functions on the item's own row, so it needs no shuffle
beyond picking the latest stored histogram per item.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions.catalog import epoch_seconds_to_date, ratio_half_up
from ludex.operators.ingest import latest_per_key

WINDOW_DAYS = 30


def latest_histogram(hist: DataFrame) -> DataFrame:
    """One stored histogram per item: the latest fetch."""
    return latest_per_key(hist.select("appid", "fetched_at", "results"), "appid", ["fetched_at"])


def launch_window(hist: DataFrame, catalog: DataFrame, calendar_days: bool = False) -> DataFrame:
    """Votes over each item's launch window.

    The anchor bucket is the one before the first bucket dated after release
    (the last bucket when none is after, the first when the first is after).
    Weekly histograms take the anchor and up to three following buckets, with
    ``days = 7*n - (dom(release) - dom(anchor))``.  Monthly ones take the
    anchor (``days = 30 - dom(release)``), plus the next bucket when release
    falls after the 15th (``days = 60 - dom(release)``).  Other rollup types
    count nothing.  ``days`` is at least 1.  ``calendar_days=True`` counts
    weekly days from the anchor date instead of days of the month.
    """
    h = latest_histogram(hist)
    rel = catalog.select("appid", "release_date")
    h = h.join(rel, "appid", "inner")
    r = F.col("results")
    buckets = F.transform(r["rollups"], lambda b: F.struct(
        epoch_seconds_to_date(b["date"]).alias("d"),
        F.coalesce(b["recommendations_up"], F.lit(0)).alias("up"),
        F.coalesce(b["recommendations_down"], F.lit(0)).alias("down")))
    h = h.where(r.isNotNull() & (F.size(r["rollups"]) > 0)).select(
        "appid", "release_date", r["rollup_type"].alias("rtype"), buckets.alias("b"))
    n = F.size("b")
    first_after = F.array_position(F.transform("b", lambda x: x["d"] > F.col("release_date")), True)
    anchor = (F.when(first_after == 0, n).when(first_after == 1, F.lit(1))
              .otherwise(first_after - 1)).cast("int")
    h = h.withColumn("anchor", anchor)
    dom_rel = F.dayofmonth("release_date")
    anchor_b = F.element_at("b", F.col("anchor"))
    dom_anchor = F.dayofmonth(anchor_b["d"])
    follows = F.col("anchor") < n
    week_take = F.least(F.lit(4), n - F.col("anchor") + 1)
    month_take = F.when((dom_rel > 15) & follows, F.lit(2)).otherwise(F.lit(1))
    take = (F.when(F.col("rtype") == "week", week_take)
            .when(F.col("rtype") == "month", month_take).otherwise(F.lit(0))).cast("int")
    if calendar_days:
        week_days = F.datediff(F.date_add(anchor_b["d"], 7 * week_take), F.col("release_date"))
    else:
        week_days = F.lit(7) * week_take - (dom_rel - dom_anchor)
    days = (F.when(F.col("rtype") == "week", week_days)
            .when(F.col("rtype") == "month",
                  F.when(month_take == 2, F.lit(60) - dom_rel).otherwise(F.lit(30) - dom_rel))
            .otherwise(F.lit(0)))
    h = h.withColumn("take", take).withColumn("days", F.greatest(days, F.lit(1)).cast("int"))
    window = F.when(F.col("take") > 0, F.slice("b", F.col("anchor"), F.greatest(F.col("take"), F.lit(1)))) \
        .otherwise(F.array().cast("array<struct<d:date,up:bigint,down:bigint>>"))
    up = F.aggregate(window, F.lit(0).cast("long"), lambda acc, x: acc + x["up"])
    down = F.aggregate(window, F.lit(0).cast("long"), lambda acc, x: acc + x["down"])
    out = h.select("appid", anchor_b["d"].alias("anchor_date"), up.alias("up"), down.alias("down"), "days")
    out = out.withColumn("total", F.col("up") + F.col("down"))
    return out.select(
        "appid", "anchor_date", "up", "down", "total", "days",
        ratio_half_up("up", "days").alias("up_per_day"),
        ratio_half_up("down", "days").alias("down_per_day"),
        ratio_half_up("total", "days").alias("total_per_day"))


def horizon_normalize(total, days, horizon: int = WINDOW_DAYS):
    """``floor(total * (ln(1+horizon) / ln(1+days)))``, the ratio computed first."""
    t = F.col(total) if isinstance(total, str) else total
    d = F.col(days) if isinstance(days, str) else days
    ratio = F.lit(math.log1p(horizon)) / F.log1p(d.cast("double"))
    return F.when(d.isNull(), t).otherwise(F.floor(t * ratio)).cast("long")


def reviews_30d(launch: DataFrame) -> DataFrame:
    """The popularity target: launch-window total normalised to 30 days."""
    return launch.select("appid", "total", "days",
                         horizon_normalize("total", "days").alias("reviews_30d"))
