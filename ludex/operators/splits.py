"""Repeatable stratified splits, folds, strata and class weights.

Rows are ordered inside their stratum by a seeded hash of the key, so the
assignment does not depend on row order or partitioning.  The rank inside a
stratum is computed without gathering a stratum in one task: rows are range
partitioned on (stratum, hash), numbered inside each partition, and shifted
by the counts of the earlier partitions of the same stratum (a table of at
most partitions x strata rows).
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludex.session import checkpoint_dir

SEED = 42
TEST_SHARE = 0.2
FOLDS = 5


def _local_numbers(by: str):
    def number(batches):
        seen: dict = defaultdict(int)
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(_local=pd.Series([], dtype="int64"))
                continue
            local = pdf.groupby(by, dropna=False, sort=False).cumcount()
            base = pdf[by].map(lambda k: seen[k])
            counts = pdf[by].value_counts(dropna=False)
            for k, c in counts.items():
                seen[k] += int(c)
            yield pdf.assign(_local=(local + base).astype("int64"))
    return number


def rank_within(df: DataFrame, by: str, key: str, seed: int = SEED, partitions: int | None = None) -> DataFrame:
    """Adds ``_rank`` (0-based) inside each ``by`` group, ordered by a seeded
    hash of ``key`` and then ``key``.  Meant for a few strata of any size."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    h = F.xxhash64(F.col(key), F.lit(seed))
    ordered = (df.withColumn("_h", h).repartitionByRange(parts, F.col(by).asc_nulls_first(), "_h", key)
               .sortWithinPartitions(F.col(by).asc_nulls_first(), "_h", key))
    # A reliable checkpoint keeps the partitions and their order, so the
    # partition ids seen by the numbering and by the counts are the same.
    ordered = ordered.checkpoint(eager=True).withColumn("_pid", F.spark_partition_id())
    schema = T.StructType(ordered.schema.fields + [T.StructField("_local", T.LongType())])
    numbered = ordered.mapInPandas(_local_numbers(by), schema)
    counts = ordered.groupBy("_pid", by).agg(F.count(F.lit(1)).alias("_c")).collect()
    offsets, running = [], defaultdict(int)
    for r in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((r["_pid"], r[by], running[r[by]]))
        running[r[by]] += r["_c"]
    off_schema = T.StructType([T.StructField("_opid", T.IntegerType()), T.StructField("_oby", df.schema[by].dataType),
                               T.StructField("_off", T.LongType())])
    off = spark.createDataFrame(offsets, off_schema)
    cond = (F.col("_pid") == F.col("_opid")) & F.col(by).eqNullSafe(F.col("_oby"))
    j = numbered.join(F.broadcast(off), cond, "left")
    return j.select(*df.columns, (F.col("_local") + F.coalesce(F.col("_off"), F.lit(0))).alias("_rank"))


def half_up(x: Column) -> Column:
    return F.floor(x + F.lit(0.5))


def stratified_split(df: DataFrame, stratum: str, key: str = "appid", test_share: float = TEST_SHARE,
                     seed: int = SEED) -> DataFrame:
    """Adds ``split``: per stratum of n rows, round(test_share*n) half up are 'test'."""
    sizes = df.groupBy(F.col(stratum).alias("_s")).agg(F.count(F.lit(1)).alias("_n"))
    ranked = rank_within(df, stratum, key, seed)
    j = ranked.join(F.broadcast(sizes), F.col(stratum).eqNullSafe(F.col("_s")), "left")
    n_test = half_up(F.col("_n") * test_share)
    return j.select(*df.columns, F.when(F.col("_rank") < n_test, "test").otherwise("train").alias("split"))


def stratified_folds(df: DataFrame, stratum: str, key: str = "appid", folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Adds ``fold``: the rank inside the stratum modulo ``folds``, so fold
    sizes in a stratum differ by at most one."""
    ranked = rank_within(df, stratum, key, seed + 1)
    return ranked.select(*df.columns, (F.col("_rank") % folds).cast("int").alias("fold"))


# Edges of the 30-day target strata (bins closed on the right).
TARGET_EDGES = [6, 23, 106, 320]


def target_stratum(c: Column, edges=TARGET_EDGES) -> Column:
    return sum([F.when(c > e, 1).otherwise(0) for e in edges], F.lit(0)).cast("int")


def balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """Adds ``weight`` = N / (C * n_label) over the rows given."""
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nb"))
    tot = sizes.agg(F.sum("_nb").alias("_N"), F.count(F.lit(1)).alias("_C"))
    w = sizes.crossJoin(F.broadcast(tot)).select(label, (F.col("_N") / (F.col("_C") * F.col("_nb"))).alias("weight"))
    return df.join(F.broadcast(w), label, "left")


def hash_split(key: Column, test_share: float = TEST_SHARE, seed: int = SEED) -> Column:
    """'train' or 'test' from a seeded hash of the key (repeatable, about the share)."""
    bucket = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1000))
    return F.when(bucket < int(round(test_share * 1000)), "test").otherwise("train")


def restrict_to(df: DataFrame, sample: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in ``sample``, after features were
    computed on the whole table; a left-semi join, so ``sample`` only filters
    and never multiplies rows."""
    return df.join(sample.select(key), key, "left_semi")
