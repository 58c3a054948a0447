"""Review totals per item, kept current as review pages land.

Every micro-batch stores where it found each of its reviews first, in a folder
of its own that a replayed batch overwrites.  Totals are taken over the first
place of each review in all batches, so pages may arrive in any order, and a
late page moves a review to the item where it belongs.  No batch rewrites what
an earlier one stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.streaming.ingest import _fs, file_stream

PAGE_SCHEMA = "appid string, page int, reviews array<struct<recommendationid: string, voted_up: boolean>>"
PLACES = "review_id string, place struct<appid: string, page: int, position: int>, positive boolean"


def first_places(pages: DataFrame) -> DataFrame:
    """One row per review id: the item, page and position where it is found first, and its verdict there."""
    rows = pages.select("appid", "page", F.posexplode("reviews").alias("position", "r")).select(
        F.col("r.recommendationid").alias("review_id"), F.struct("appid", "page", "position").alias("place"),
        F.coalesce("r.voted_up", F.lit(False)).alias("positive"))
    return _earliest(rows.where("review_id is not null"))


def _earliest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("review_id").agg(F.min("place").alias("place"), F.min_by("positive", "place").alias("positive"))


def totals(places: DataFrame) -> DataFrame:
    """Reviews and positive ones per item, each review counted at its first place."""
    counted = _earliest(places).groupBy("place.appid").agg(F.count("*").alias("reviews"), F.count_if("positive").alias("positive"))
    return counted.select("appid", "reviews", "positive", (F.col("positive") / F.col("reviews")).alias("positive_share"))


def update_totals(spark: SparkSession, source: str, state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the pages in ``source`` that ``state_dir`` has not seen, then return the totals of all."""
    places = os.path.join(state_dir, "places")
    stream = file_stream(spark, source, PAGE_SCHEMA, max_files_per_trigger).writeStream.foreachBatch(
        lambda pages, batch: first_places(pages).write.mode("overwrite").parquet(os.path.join(places, f"batch={batch}")))
    stream.option("checkpointLocation", os.path.join(state_dir, "checkpoint")).trigger(availableNow=True).start().awaitTermination()
    store, path = _fs(spark, places)
    return totals(spark.read.schema(PLACES).parquet(places) if store.exists(path) else spark.createDataFrame([], PLACES))
