"""Review extraction jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludex.operators import reviews
from ludex.plans.catalog import launch_windows
from ludex.sources.tables import load


def review_tiers(spark: SparkSession, root: str) -> DataFrame:
    return reviews.rank_tiers(launch_windows(spark, root))


def explode_reviews(spark: SparkSession, root: str) -> DataFrame:
    return reviews.explode_reviews(load(spark, root, "review_pages"), review_tiers(spark, root))
