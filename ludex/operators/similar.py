"""The most similar items of each item, without comparing all with all.

Random hyperplanes cut the vectors' directions into cells, several times over,
and only vectors that share a cell are compared.  The lists found that way are
then improved: the neighbours of an item are compared with each other, until
hardly any list changes.  All distances are exact; a list may miss a neighbour.

- Equal vectors are compared once and share their result, so that any number of
  copies costs no more than one.
- A cell that holds too many vectors is sliced along a further direction, so
  that no task compares more than about two cells' worth of rows.
- Whoever finds fewer than ``k`` others this way is compared with all.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.operators import neighbors
from ludex.session import scratch_path

LINKS = "vec long, near long, distance double"
#: Lists that are improved in one call of Python.
BATCH = 64


def _stored(spark: SparkSession, rows: DataFrame) -> DataFrame:
    path = scratch_path(spark, "similar")
    rows.write.parquet(path)
    return spark.read.parquet(path)


def _among(ids: np.ndarray, unit: np.ndarray, far: np.ndarray, width: int):
    """Links from each vector of a group to its ``width`` nearest there that are nearer than its ``far``."""
    take = min(width, len(ids) - 1)
    if take < 1:
        return ids[:0], ids[:0], far[:0]
    distance = 1.0 - unit @ unit.T
    np.fill_diagonal(distance, np.inf)
    best = np.argpartition(distance, take - 1, axis=1)[:, :take]
    found = np.take_along_axis(distance, best, axis=1)
    keep = found < far[:, None]
    return np.repeat(ids, keep.sum(axis=1)), ids[best][keep], found[keep]


def _compare(width: int):
    """Compares the rows of each ``centre`` with each other; a task gets many small centres or one large."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["centre", "vec"])
        unit = np.vstack(rows["v"].to_numpy()).astype("float64")
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        ids, far, centre = (rows[c].to_numpy() for c in ("vec", "far", "centre"))
        starts = np.flatnonzero(np.r_[True, centre[1:] != centre[:-1], True])
        found = [_among(ids[a:b], unit[a:b], far[a:b], width) for a, b in zip(starts[:-1], starts[1:])]
        return pd.DataFrame({name: np.concatenate(part) for name, part in zip(("vec", "near", "distance"), zip(*found))})
    return compare


def _nearest_links(links: DataFrame, width: int) -> DataFrame:
    once = links.groupBy("vec", "near").agg(F.min("distance").alias("distance"))
    place = F.row_number().over(Window.partitionBy("vec").orderBy("distance", "near"))
    return once.withColumn("_place", place).where(F.col("_place") <= width).drop("_place")


def _in_cells(vectors: DataFrame, count: int, tables: int, cell_rows: int, seed: int) -> DataFrame:
    """Each vector once per table, with its ``cell`` there and the ``slice`` of that cell."""
    bits = max(0, math.ceil(math.log2(max(1, count) / cell_rows)))
    if not bits:
        return vectors.withColumn("cell", F.lit(0)).withColumn("slice", F.lit(0))
    directions = Normalizer(inputCol="_x", outputCol="_unit").transform(
        vectors.select(array_to_vector(F.col("v").cast("array<double>")).alias("_x")))
    centre = directions.agg(Summarizer.mean(F.col("_unit"))).first()[0].toArray()

    @F.pandas_udf("array<struct<cell: long, along: double>>")
    def cells(v: pd.Series) -> pd.Series:
        x = np.vstack(v.to_numpy()).astype("float64")
        x = x / np.linalg.norm(x, axis=1, keepdims=True) - centre
        planes = np.random.default_rng(seed).normal(size=(tables, x.shape[1], bits + 1))
        codes = []
        for table in range(tables):
            side = x @ planes[table]
            code = (side[:, :bits] > 0) @ (1 << np.arange(bits, dtype="int64")) + (table << bits)
            codes.append([{"cell": c, "along": a} for c, a in zip(code.tolist(), side[:, bits].tolist())])
        return pd.Series([list(row) for row in zip(*codes)])

    spark = vectors.sparkSession
    places = _stored(spark, vectors.select("vec", F.inline(cells("v"))))
    sizes = _stored(spark, places.groupBy("cell").agg(F.count("*").alias("rows")).where(F.col("rows") > 2 * cell_rows))
    most = sizes.agg(F.max("rows")).first()[0]
    piece = F.lit(0)
    if most:
        # Cuts fine enough for the largest cell; a smaller one joins several of them to a slice.
        cuts = math.ceil(most / cell_rows)
        large = places.join(sizes, "cell").groupBy("cell").agg(
            F.percentile_approx("along", [i / cuts for i in range(1, cuts)], max(10_000, 10 * cuts)).alias("cuts"),
            F.ceil(F.first("rows") / cell_rows).alias("slices"))
        places = places.join(_stored(spark, large), "cell", "left")
        below = F.size(F.filter("cuts", lambda c: c < F.col("along")))
        piece = F.when(F.col("cuts").isNotNull(), F.floor(below * F.col("slices") / cuts)).otherwise(0)
    return places.select("vec", "cell", piece.alias("slice")).join(vectors, "vec")


def _improved(links: DataFrame, vectors: DataFrame, width: int) -> DataFrame:
    """``links`` after comparing the neighbours of each vector with each other."""
    far = links.groupBy("vec").agg(F.when(F.count("*") == width, F.max("distance")).alias("far"))
    rows = vectors.join(far, "vec", "left").withColumn("far", F.coalesce("far", F.lit(math.inf)))
    groups = links.select(F.col("vec").alias("centre"), F.col("near").alias("vec")).unionByName(
        vectors.select(F.col("vec").alias("centre"), "vec"))
    batch = F.pmod("centre", F.lit(math.ceil(vectors.count() / BATCH)))
    found = groups.join(rows, "vec").groupBy(batch).applyInPandas(_compare(width), LINKS)
    return _nearest_links(links.unionByName(found), width)


def most_similar(items: DataFrame, key: str, vector: str, k: int, tables: int = 8, cell_rows: int = 512,
                 settled: float = 0.01, seed: int = 1) -> DataFrame:
    """The ``k`` other items nearest to each by cosine distance, ties by key: ``key``, ``neighbor``, ``rank``, ``distance``.

    ``tables`` is the number of times that directions are cut into cells of about
    ``cell_rows`` vectors; up to that many vectors, the result is exact.  Lists are
    improved until a round changes less than the share ``settled`` of their links.
    ``key`` must be unique.  Vectors that are null, zero or hold a null or
    non-finite component take no part.  Equal vectors are told by a 64-bit hash.
    """
    spark = items.sparkSession
    width = max(2 * k, 16)
    squares = F.aggregate(F.col(vector), F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    usable = items.where((squares > 0) & (squares < math.inf)).select(
        F.col(key).alias("id"), F.xxhash64(vector).alias("vec"), F.col(vector).alias("v"))
    owners = _stored(spark, usable.select("id", "vec"))
    vectors = _stored(spark, usable.select("vec", "v").dropDuplicates(["vec"]))
    count = vectors.count()
    cells = _in_cells(vectors, count, tables, cell_rows, seed).withColumn("far", F.lit(math.inf)).withColumn("centre", F.lit(0))
    links = _stored(spark, _nearest_links(cells.groupBy("cell", "slice").applyInPandas(_compare(width), LINKS), width))
    changed = count > cell_rows
    while changed:
        better = _stored(spark, _improved(links, vectors, width))
        new = better.join(links, ["vec", "near"], "left_anti").count()
        links, changed = better, new > settled * better.count()
    full = links.groupBy("vec").count().where(F.col("count") >= min(k, count - 1))
    short = _stored(spark, vectors.join(full, "vec", "left_anti"))
    if count > 1 and short.head(1):
        rest = neighbors.nearest(short, vectors, "vec", "v", k, metric="cosine", exclude_self=True)
        links = _nearest_links(links.unionByName(rest.select("vec", F.col("neighbor").alias("near"), "distance")), width)
    return _shared_with_copies(owners, links, k).withColumnRenamed("id", key)


def _shared_with_copies(owners: DataFrame, links: DataFrame, k: int) -> DataFrame:
    """The items behind each vector's links, its own copies first."""
    first = F.row_number().over(Window.partitionBy("vec").orderBy("id"))
    named = owners.withColumn("_place", first).where(F.col("_place") <= k + 1).select(F.col("vec").alias("near"), F.col("id").alias("neighbor"))
    own = named.select(F.col("near").alias("vec"), "neighbor", F.lit(0.0).alias("distance"))
    known = links.join(named, "near").select("vec", "neighbor", "distance").unionByName(own)
    place = F.row_number().over(Window.partitionBy("vec").orderBy("distance", "neighbor"))
    lists = (known.withColumn("_place", place).where(F.col("_place") <= k + 1)
             .groupBy("vec").agg(F.sort_array(F.collect_list(F.struct("distance", "neighbor"))).alias("near")))
    others = F.slice(F.filter("near", lambda n: n["neighbor"] != F.col("id")), 1, k)
    return (owners.join(lists, "vec").select("id", F.posexplode(others).alias("_at", "_near"))
            .select("id", "_near.neighbor", (F.col("_at") + 1).alias("rank"), "_near.distance"))
