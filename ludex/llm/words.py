"""Words of Arrow text columns as arrays of 64-bit hashes.

Python tasks that look at every word of a corpus work on these arrays: one
numpy pass over the bytes finds the words and their hashes, without a Python
object per word.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes handled at once; longer runs of one word are taken whole.
BLOCK = 1 << 15
#: Bytes of text per piece that ``pieces`` yields; a longer document is one piece.
PIECE = 2 << 20

_BASE = 0x9E3779B97F4A7C15


def give_back() -> None:
    """Return memory that this process no longer uses to the machine."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tidy(task: Callable[..., Iterator[pa.RecordBatch]]) -> Callable[..., Iterator[pa.RecordBatch]]:
    """``task`` gives its memory back to the machine when it ends; the process that ran it lives on for other tasks."""
    @wraps(task)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        give_back()
    return run


class Words(NamedTuple):
    """``hashes`` of all words; document ``i`` owns those from ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    size = max(BLOCK, 1 << (n - 1).bit_length())
    if size not in _powers:
        with np.errstate(over="ignore"):
            _powers[size] = tuple(np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, b, np.uint64)])
                                  for b in (_BASE, pow(_BASE, -1, 1 << 64)))
    return _powers[size]


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values, so that all their bits can be used."""
    with np.errstate(over="ignore"):
        x = x ^ (x >> np.uint64(32))
        x = x * np.uint64(0xD6E8FEB86659FD93)
        x = x ^ (x >> np.uint64(32))
        x = x * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]] if data is not None and len(texts) else np.zeros(0, np.uint8)
    return offsets - (offsets[0] if len(offsets) else 0), data


def words(texts: pa.Array, lower: bool = True) -> Words:
    """Words are runs of other characters than blank and tab to carriage return; ``lower`` folds A-Z."""
    if not len(texts):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), np.zeros(1, np.int64), none, none, none.astype(np.uint8))
    offsets, data = _buffers(texts)
    if lower:
        data = data + ((data >= 65) & (data <= 90)).view(np.uint8) * np.uint8(32)
    word = (data != 32) & ((data < 9) | (data > 13))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.r_[False, word[:-1]] & ~edge[:-1]
    after = np.r_[word[1:], False] & ~edge[1:]
    starts, ends = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    with np.errstate(over="ignore"):
        while i < len(starts):
            j = max(i + 1, int(np.searchsorted(ends, starts[i] + BLOCK, "right")))
            low, high = starts[i], ends[j - 1]
            power, inverse = powers(int(high - low))
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum((data[low:high] + np.uint64(1)) * power[: high - low], out=sums[1:])
            s = starts[i:j] - low
            hashes[i:j] = (sums[ends[i:j] - low] - sums[s]) * inverse[s]
            i = j
    return Words(mix(hashes), np.searchsorted(starts, offsets), starts, ends, data)


def pieces(batch: pa.RecordBatch, text: str = "text", size: int = PIECE) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with at most ``size`` bytes of text, or one document."""
    if not batch.num_rows:
        return
    offsets, _ = _buffers(batch.column(text))
    i = 0
    while i < batch.num_rows:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        yield batch.slice(i, j - i)
        i = j


def strings(w: Words, chosen: np.ndarray) -> pa.Array:
    """The texts of the chosen words."""
    lengths = w.ends[chosen] - w.starts[chosen]
    offsets = np.r_[0, np.cumsum(lengths)]
    at = np.repeat(w.starts[chosen] - offsets[:-1], lengths) + np.arange(offsets[-1])
    return pa.LargeStringArray.from_buffers(len(chosen), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(w.data[at])))
