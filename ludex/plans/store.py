"""Writing intermediate tables to the shared checkpoint folder.

Jobs that must persist a table (feature tables, splits, predictions) write
Parquet under ``spark.checkpoint.dir`` and read it back, which also cuts
lineage for the steps that follow.
"""

from __future__ import annotations

import hashlib
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.session import checkpoint_dir, scratch_path


def persist_table(spark: SparkSession, df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet (to ``path`` or a fresh shared folder) and read it back."""
    target = path or scratch_path(spark, name)
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def path_exists(spark: SparkSession, path: str) -> bool:
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def save_settings(spark: SparkSession, path: str, settings: dict) -> None:
    """Write a model's settings beside it, after all its other parts: without them it was never finished."""
    spark.createDataFrame([(json.dumps(settings),)], "value string").coalesce(1).write.mode("overwrite").text(os.path.join(path, "settings"))


def saved_settings(spark: SparkSession, path: str) -> dict | None:
    """The settings of the model at ``path``, or None where no finished model is."""
    if not path_exists(spark, os.path.join(path, "settings", "_SUCCESS")):
        return None
    return json.loads(spark.read.text(os.path.join(path, "settings")).first().value)


def model_path(spark: SparkSession, root: str, name: str) -> str:
    """Where a model fitted on the present version of the input below ``root`` is kept."""
    version = hashlib.sha1((root + input_version(spark, root)).encode()).hexdigest()[:16]
    return os.path.join(checkpoint_dir(spark), "models", f"{name}-{version}")


def input_version(spark: SparkSession, root: str) -> str:
    """Changes whenever a Parquet file below ``root`` is added, removed or rewritten.

    Only the files' listing is read, never their content.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
             .load(root).select(F.xxhash64("path", "length", "modificationTime").alias("file")))
    found = files.agg(F.count("*").alias("n"), F.bit_xor("file").alias("files")).first()
    return f"{found.n}-{found.files}"


_STORED: dict = {}


def stored_once(spark: SparkSession, root: str, name: str, build) -> DataFrame:
    """A table built by ``build()`` and written once per application and version
    of the input; later calls read the stored copy.  Splits and shared model
    tables go through here so every model of a task sees the same stored rows."""
    key = (spark.sparkContext.applicationId, root, input_version(spark, root), name)
    path = _STORED.get(key)
    if path is None:
        path = scratch_path(spark, name)
        build().write.mode("overwrite").parquet(path)
        _STORED[key] = path
    return spark.read.parquet(path)
