"""Which items compete for attention at launch: released close together, with a common genre."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.session import scratch_path


def _strongest(rows: DataFrame, *by: str) -> DataFrame:
    """The two items with the most reviews of each group: one of them is always another item than the one that asks."""
    place = F.row_number().over(Window.partitionBy(*by).orderBy(F.col("reviews").desc(), "appid"))
    return rows.withColumn("place", place).where(F.col("place") <= 2)


def launch_rivals(items: DataFrame, genres: list[str], days: int = 30) -> DataFrame:
    """Per item, the number of its rivals, their launch reviews and the one with most of these.

    ``items`` has ``appid``, ``release_date``, ``genres`` and ``reviews_30d``.  Items are
    summed up by release date and combination of ``genres`` first, so that what is compared
    grows with the calendar and not with the pairs of items.
    """
    code = sum((F.when(F.array_contains("genres", g), 1 << i).otherwise(0) for i, g in enumerate(genres)), F.lit(0))
    placed = items.select("appid", F.col("release_date").alias("day"), code.alias("kinds"), F.col("reviews_30d").alias("reviews"))
    path = scratch_path(items.sparkSession, "launches")
    placed.where("day is not null and kinds > 0").write.parquet(path)
    placed = items.sparkSession.read.parquet(path)
    around = F.explode(F.sequence(F.date_sub("day", days), F.date_add("day", days))).alias("day")
    asked = placed.select("day", F.col("kinds").alias("own")).distinct()

    def shared(groups: DataFrame) -> DataFrame:
        return asked.join(groups, "day").where(F.col("own").bitwiseAND(F.col("kinds")) != 0)

    daily = placed.groupBy("day", "kinds").agg(F.count("*").alias("items"), F.coalesce(F.sum("reviews"), F.lit(0)).alias("reviews"))
    near = daily.select(around, "kinds", "items", "reviews").groupBy("day", "kinds").agg(F.sum("items").alias("items"), F.sum("reviews").alias("reviews"))
    totals = shared(near).groupBy("day", "own").agg(F.sum("items").alias("near_items"), F.sum("reviews").alias("near_reviews"))
    leaders = _strongest(placed.where("reviews is not null"), "day", "kinds").select(around, "kinds", "appid", "reviews")
    leaders = _strongest(shared(_strongest(leaders, "day", "kinds").drop("place")), "day", "own")
    leaders = leaders.groupBy("day", "own").agg(F.sort_array(F.collect_list(F.struct("place", "appid"))).alias("leaders"))
    found = placed.withColumnRenamed("kinds", "own").join(totals, ["day", "own"]).join(leaders, ["day", "own"], "left").select(
        "appid", (F.col("near_items") - 1).alias("rivals"), (F.col("near_reviews") - F.coalesce("reviews", F.lit(0))).alias("rival_reviews"),
        F.get(F.filter("leaders.appid", lambda other: other != F.col("appid")), F.lit(0)).alias("strongest_rival"))
    return items.select("appid").join(found, "appid", "left").select(
        "appid", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rivals", "rival_reviews")], "strongest_rival")
