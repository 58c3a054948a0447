"""Item id lists built from listing batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clean_listings(listings: DataFrame) -> DataFrame:
    """Ids trimmed of white space; rows left empty are dropped."""
    ids = F.regexp_replace(F.col("appid"), r"(?U)^\s+|\s+$", "")
    return listings.withColumn("appid", ids).where(F.col("appid") != "")


def first_sightings(batch: DataFrame) -> DataFrame:
    """One row per id of a batch: earliest listing (listed_at, then listing_id)."""
    first = F.min(F.struct("batch_no", "listed_at", "listing_id")).alias("_f")
    return batch.groupBy("appid").agg(first).select(
        "appid", F.col("_f.batch_no").cast("int").alias("first_batch"),
        F.col("_f.listed_at").alias("first_listed_at"),
        F.col("_f.listing_id").cast("long").alias("first_listing_id"))


def append_new_keys(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of ``batch`` whose id is not in ``stored`` (a left anti join)."""
    return first_sightings(batch).join(stored.select("appid"), "appid", "left_anti")


def all_first_sightings(listings: DataFrame) -> DataFrame:
    """The id list in one pass: equal to appending batch after batch in order,
    because the smallest (batch, listed_at, listing_id) is each id's first."""
    return first_sightings(clean_listings(listings))
