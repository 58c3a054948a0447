"""Sums of squares and products of vector columns, one pass over the rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def grouped_products(df: DataFrame, group: str, vector: str, width: int) -> dict[int, np.ndarray]:
    """Per value of the integer column ``group``, the sum of v'v over its vectors, a matrix of ``width`` squared.

    Tasks add up their rows batch by batch and send on one matrix per group, so
    what is shuffled does not grow with the rows.  Null numbers count as 0.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            x = np.nan_to_num(batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, width))
            for key in np.unique(keys):
                own = x[keys == key]
                sums[int(key)] = sums.get(int(key), 0) + own.T @ own
        for key, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(width, key)), pa.array(np.arange(width)), pa.array(total.tolist(), pa.list_(pa.float64()))],
                                             ["key", "row", "sums"])
    rows = df.where(F.col(group).isNotNull() & (F.size(vector) == width)).select(F.col(group).cast("long"), F.col(vector).cast("array<double>"))
    columns = [F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(width)]
    out: dict[int, np.ndarray] = {}
    for r in rows.mapInArrow(add_up, "key long, row long, sums array<double>").groupBy("key", "row").agg(*columns).collect():
        out.setdefault(r.key, np.zeros((width, width)))[r.row] = r[2:]
    return out
