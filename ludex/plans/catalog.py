"""Catalogue jobs: ingest, quarantine, price bands, launch windows, targets,
label flags and creator histories."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.catalog import PRICE_BANDS, price_band
from ludex.operators import history, ingest, labels, launch
from ludex.plans.store import persist_table
from ludex.session import scratch_path
from ludex.sources.tables import load, table_path
from ludex.streaming.ingest import committed_versions, current_catalog, ingest_until_caught_up
from ludex.streaming.reviews import update_totals


def parsed_details(spark: SparkSession, root: str) -> DataFrame:
    return ingest.parse_app_details(load(spark, root, "app_details"))


def catalog(spark: SparkSession, root: str) -> DataFrame:
    """Accepted catalogue: one current row per item."""
    return ingest.accepted_catalog(parsed_details(spark, root))


def ingest_app_details(spark: SparkSession, root: str, catalog_path: str | None = None,
                       quarantine_path: str | None = None) -> DataFrame:
    """Batch ingest: responses parsed once with the declared payload schema,
    rejects appended to the quarantine table (a fetch already there is not
    written again), accepted rows upserted into the catalogue table by appid
    (latest fetch wins) and the catalogue written as Parquet.

    ``catalog_path`` holds one folder per version; the latest finished one is
    merged with the accepted rows and written as the next.  Without it, and
    without ``quarantine_path``, the tables go to fresh shared folders.
    """
    parsed = persist_table(spark, parsed_details(spark, root), "parsed_details")
    qpath = quarantine_path or scratch_path(spark, "quarantine")
    rejects = ingest.quarantine(parsed)
    if _exists(spark, qpath):
        rejects = rejects.join(spark.read.parquet(qpath).select("fetch_id"), "fetch_id", "left_anti")
    rejects.write.mode("append").parquet(qpath)
    accepted = parsed.where(F.col("reject_reason").isNull()).select(*ingest.CATALOG_COLUMNS, "fetch_id")
    latest = ingest.latest_per_key(accepted, "appid", ["fetched_at", "fetch_id"])
    catalog_path = catalog_path or scratch_path(spark, "catalog")
    versions = committed_versions(spark, catalog_path)
    if versions:
        latest = ingest.upsert_latest(current_catalog(spark, catalog_path), latest)
    version = versions[-1] + 1 if versions else 0
    stored = persist_table(spark, latest, "catalog", path=os.path.join(catalog_path, f"batch={version}"))
    return stored.select(*ingest.CATALOG_COLUMNS)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def incremental_catalog_ingest(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Streaming ingest of the item-detail responses until caught up; rerunning
    with the same ``state_dir`` resumes from its checkpoint."""
    return ingest_until_caught_up(spark, table_path(root, "app_details"), state_dir or scratch_path(spark, "catalog_stream"))


def incremental_review_totals(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Review totals per item from all pages landed so far; rerunning with the
    same ``state_dir`` reads only new files."""
    return update_totals(spark, table_path(root, "review_pages"), state_dir or scratch_path(spark, "review_totals"))


def quarantine_app_details(spark: SparkSession, root: str) -> DataFrame:
    return ingest.quarantine(parsed_details(spark, root))


def price_bands(spark: SparkSession, root: str) -> DataFrame:
    return catalog(spark, root).select("appid", "price", price_band("price").alias("price_band"))


def price_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Items and share per band, in band order, empty bands included."""
    bands = price_bands(spark, root).where(F.col("price_band").isNotNull())
    counts = bands.groupBy("price_band").agg(F.count(F.lit(1)).alias("items"))
    domain = spark.createDataFrame([(b, i + 1) for i, b in enumerate(PRICE_BANDS)],
                                   "price_band string, band_order int")
    total = counts.agg(F.sum("items").alias("_n"))
    out = domain.join(F.broadcast(counts), "price_band", "left").crossJoin(F.broadcast(total))
    items = F.coalesce(F.col("items"), F.lit(0)).cast("long")
    return out.select("price_band", "band_order", items.alias("items"),
                      F.try_divide(items.cast("double"), F.col("_n").cast("double")).alias("share"))


def launch_windows(spark: SparkSession, root: str) -> DataFrame:
    return launch.launch_window(load(spark, root, "review_histograms"), catalog(spark, root))


def reviews_30d_target(spark: SparkSession, root: str) -> DataFrame:
    return launch.reviews_30d(launch_windows(spark, root))


def catalog_with_target(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue rows with ``reviews_30d`` (null when the item has no window)."""
    cat = catalog(spark, root)
    tgt = launch.reviews_30d(launch.launch_window(load(spark, root, "review_histograms"), cat))
    return cat.join(tgt.select("appid", "total", "reviews_30d"), "appid", "left")


def creator_history(spark: SparkSession, root: str) -> DataFrame:
    return history.creator_history(catalog_with_target(spark, root), "reviews_30d")


def creator_price_history(spark: SparkSession, root: str) -> DataFrame:
    return history.creator_history(catalog(spark, root), "price")


def mutual_fill_history(spark: SparkSession, root: str) -> DataFrame:
    return history.mutual_fill(history.history_wide(creator_history(spark, root)))


def lookup_history(spark: SparkSession, root: str) -> DataFrame:
    """Stored price history fetched for the items to score (here: the catalogue)."""
    stored = history.history_wide(creator_price_history(spark, root))
    ids = catalog(spark, root).select("appid")
    return history.lookup_history(ids, stored).select(
        "appid", "dev_prior_count", "dev_is_first", "dev_prior_ema", "dev_prior_max",
        "pub_prior_count", "pub_is_first", "pub_prior_ema", "pub_prior_max")


def label_flags(spark: SparkSession, root: str) -> DataFrame:
    cat = catalog(spark, root)
    model = labels.LabelVocabulary(min_share=0.05).fit(cat)
    return model.flags_long(cat)
