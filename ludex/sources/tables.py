"""Access to the raw catalogue tables stored as Parquet, one folder per dataset."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "app_listings", "app_details", "review_histograms", "review_pages", "launch_review_pages",
    "video_searches", "video_lists", "image_vectors", "cover_bitmaps",
    "word_lexicon", "language_samples",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table.  Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))
