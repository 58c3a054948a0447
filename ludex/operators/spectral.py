"""Coordinates from the leading eigenvectors of a neighbour graph.

The graph is a table of links.  A step multiplies its normalised adjacency
matrix with a block of columns: one join and one grouped sum.  The steps follow
the recurrence of Chebyshev polynomials, whose results stay independent enough
that one small matrix of inner products at the end gives the eigenvectors that
the whole sequence spans (a block Krylov method).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.session import scratch_path


def _stored(spark: SparkSession, rows: DataFrame) -> DataFrame:
    path = scratch_path(spark, "spectral")
    rows.write.parquet(path)
    return spark.read.parquet(path)


def _products(rows: DataFrame, width: int) -> np.ndarray:
    """Inner products of the ``width`` columns that the array ``x`` holds; each task sends its own sums on."""
    def partial(batches):
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                x = np.vstack(batch["x"].to_numpy())
                total += x.T @ x
        yield pd.DataFrame({"sums": [total.ravel()]})

    sums = rows.select("x").mapInPandas(partial, "sums array<double>").select(F.posexplode("sums").alias("at", "sum"))
    found = sums.groupBy("at").agg(F.sum("sum").alias("sum")).toPandas().sort_values("at")
    return found["sum"].to_numpy().reshape(width, width) if len(found) else np.zeros((width, width))


def _leading(products: np.ndarray, block: int, dims: int) -> np.ndarray:
    """Weights of all but the last block's columns that give the leading eigenvectors, each of length 1."""
    known = len(products) - block
    # The matrix times block j is the mean of blocks j - 1 and j + 1, and block 1 for block 0.
    times = np.zeros((len(products), known))
    for j in range(known):
        if j < block:
            times[j + block, j] = 1.0
        else:
            times[j + block, j] = times[j - block, j] = 0.5
    inner, image = products[:known, :known], products[:known] @ times
    sizes, axes = np.linalg.eigh(inner)
    keep = sizes > 1e-11 * max(sizes.max(), 1e-300)
    base = axes[:, keep] / np.sqrt(sizes[keep])
    values, turned = np.linalg.eigh(base.T @ (image + image.T) @ base / 2)
    weights = (base @ turned[:, np.argsort(-values)])[:, :dims]
    # An eigenvector may point either way: let it agree with the first column.
    weights = weights * np.where(inner[0] @ weights < 0, -1.0, 1.0)
    return np.pad(weights, ((0, 0), (0, dims - weights.shape[1])))


def graph_coordinates(links: DataFrame, dims: int, steps: int = 10, extra: int = 8) -> DataFrame:
    """``id`` and ``coords`` (``dims`` numbers) of every node in ``links``, whose columns are ``a`` and ``b``.

    A link counts in both directions, twice where both are listed.  Coordinates are
    the leading eigenvectors of the random walk on the graph, without the constant
    one, with a mean square of 1 over the links' ends.  More ``steps`` and ``extra`` columns
    bring them closer to the exact ones.  Where the graph has fewer eigenvectors, the
    last coordinates are 0.
    """
    spark = links.sparkSession
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = _stored(spark, both.groupBy("a", "b").agg(F.count("*").cast("double").alias("weight")))
    degrees = _stored(spark, both.groupBy(F.col("a").alias("id")).agg(F.sum("weight").alias("degree")))
    scale = F.col("weight") / F.sqrt(F.col("da") * F.col("db"))
    ends = [degrees.select(F.col("id").alias(e), F.col("degree").alias(f"d{e}")) for e in "ab"]
    matrix = _stored(spark, both.join(ends[0], "a").join(ends[1], "b").select("a", "b", scale.alias("weight")))

    block = dims + extra
    x = [f"x{i}" for i in range(block)]
    noise = degrees.select("id", "degree", *[(F.xxhash64("id", F.lit(i)) / F.lit(2.0 ** 63)).alias(c) for i, c in enumerate(x)])
    # The first eigenvector, the root of the degrees, would only give every node the same coordinate.
    constant = noise.agg(F.sum("degree").alias("total"), *[F.sum(F.col(c) * F.sqrt("degree")).alias(c) for c in x]).first()
    total = constant["total"] or 1.0
    start = noise.select("id", *[(F.col(c) - F.sqrt("degree") * F.lit((constant[c] or 0.0) / total)).alias(c) for c in x])
    blocks = [_stored(spark, start)]
    for step in range(steps):
        times = 2.0 if step else 1.0
        terms = matrix.join(blocks[-1].withColumnRenamed("id", "b"), "b").select(
            F.col("a").alias("id"), *[(F.col(c) * F.col("weight") * times).alias(c) for c in x])
        if step:
            terms = terms.unionByName(blocks[-2].select("id", *[(-F.col(c)).alias(c) for c in x]))
        blocks.append(_stored(spark, terms.groupBy("id").agg(*[F.sum(c).alias(c) for c in x])))

    parts = None
    for step, found in enumerate(blocks):
        part = found.select("id", F.struct(F.lit(step).alias("step"), F.array(*x).alias("x")).alias("part"))
        parts = part if parts is None else parts.unionByName(part)
    rows = _stored(spark, parts.groupBy("id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
                   .select("id", F.flatten("parts.x").alias("x")))
    weights = _leading(_products(rows, block * len(blocks)), block, dims) * np.sqrt(total)

    @F.pandas_udf("array<double>")
    def place(x: pd.Series, degree: pd.Series) -> pd.Series:
        found = np.vstack(x.to_numpy())[:, :len(weights)] @ weights
        return pd.Series(list(found / np.sqrt(degree.to_numpy())[:, None]))

    return rows.join(degrees, "id").select("id", place("x", "degree").alias("coords"))
