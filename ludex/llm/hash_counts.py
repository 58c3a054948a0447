"""Counting 64-bit keys over a corpus.

Every task adds up its own keys first and sends them on as sorted arrays, one
row per range of the key space, so a key that fills a third of the corpus costs
no more than any other.  Each range is then added up by one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ludex.llm.shared_arrays import shard_of

#: Keys that a task holds before it sends them on.
HELD = 1 << 22
PARTS = "shard int, keys binary, counts binary"


def shards_for(keys: int, per_shard: int = 1 << 22) -> int:
    """A power of two, so that a shard has about ``per_shard`` of the keys at most."""
    return 1 << max(0, -(-keys // per_shard) - 1).bit_length()


def split_counts(keys: np.ndarray, counts: np.ndarray, shards: int) -> pa.RecordBatch:
    """Ascending keys and their counts as one row per shard."""
    cuts = np.r_[0, np.searchsorted(shard_of(keys, shards), np.arange(1, shards)), len(keys)]
    some = np.flatnonzero(np.diff(cuts))
    return pa.RecordBatch.from_arrays([
        pa.array(some.astype(np.int32)), pa.array([keys[cuts[i]: cuts[i + 1]].tobytes() for i in some], pa.binary()),
        pa.array([counts[cuts[i]: cuts[i + 1]].astype(np.uint32).tobytes() for i in some], pa.binary())], ["shard", "keys", "counts"])


def count_keys(docs: DataFrame, keys_of: Callable[[], Callable[[pa.RecordBatch], Iterator[np.ndarray]]], shards: int) -> DataFrame:
    """``keys_of()`` is called once per task and turns each batch into arrays of keys."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, held, size = keys_of(), [], 0
        for batch in batches:
            for keys in of(batch):
                held.append(keys)
                size += len(keys)
                if size >= HELD:
                    yield split_counts(*np.unique(np.concatenate(held), return_counts=True), shards)
                    held, size = [], 0
        if size:
            yield split_counts(*np.unique(np.concatenate(held), return_counts=True), shards)
    return docs.mapInArrow(count, PARTS)


def add_up(keys: pa.ChunkedArray, counts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The sum of sorted arrays of keys with counts."""
    parts = [(np.frombuffer(k.as_buffer(), np.uint64), np.frombuffer(c.as_buffer(), np.uint32)) for k, c in zip(keys, counts)]
    every = np.sort(np.concatenate([k for k, _ in parts]))
    every = every[np.r_[True, every[1:] != every[:-1]]]
    total = np.zeros(len(every), np.uint64)
    for k, c in parts:
        total[np.searchsorted(every, k)] += c
    return every, total
