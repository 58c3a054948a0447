"""Sorted hash arrays in the shared folder, written by tasks and memory-mapped by others.

Keys are unsigned 64-bit hashes.  Shard ``i`` of ``n`` holds the i-th n-th of
the hash range in ascending order, with further arrays in the same order.
"""

from __future__ import annotations

import os
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def _files(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{os.path.abspath(folder)}")


def write_arrays(folder: str, shard: int, **arrays: np.ndarray) -> None:
    """Write each array as one file; a repeated task puts the same file in its place."""
    store, path = _files(folder)
    store.create_dir(path, recursive=True)
    for name, array in arrays.items():
        part = f"{path}/.{name}-{shard}-{uuid.uuid4().hex}"
        with store.open_output_stream(part) as out:
            out.write(np.ascontiguousarray(array).data)
        store.move(part, f"{path}/{name}-{shard}")


def map_array(folder: str, name: str, shard: int, dtype) -> np.ndarray:
    """The array as a read-only mapping; from a store without local paths it is copied to an unnamed file first."""
    store, path = _files(folder)
    path = f"{path}/{name}-{shard}"
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r") if os.path.getsize(path) else np.zeros(0, dtype)
    with tempfile.TemporaryFile() as copy, store.open_input_stream(path) as source:
        while block := source.read(1 << 22):
            copy.write(block)
        copy.flush()
        return np.memmap(copy, dtype, "r") if copy.tell() else np.zeros(0, dtype)


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """The place of each hash among ``shards``, a power of two."""
    bits = shards.bit_length() - 1
    return (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)


class HashIndex:
    """Finds hashes among all shards of a folder: their place in the whole order, or -1.

    Hashes are spread evenly, so their first bits lead to within a few entries
    of the right place; ``write_keys`` stores where each value of those begins.
    """

    def __init__(self, folder: str, shards: int):
        self.keys = [map_array(folder, "keys", i, np.uint64) for i in range(shards)]
        self.begins = [map_array(folder, "begins", i, np.uint32) for i in range(shards)]
        self.first = np.r_[0, np.cumsum([len(k) for k in self.keys])]
        self.bits = shards.bit_length() - 1

    def find(self, hashes: np.ndarray) -> np.ndarray:
        if len(self.keys) == 1:
            return self._find(hashes, 0)
        shard = shard_of(hashes, len(self.keys)).astype(np.uint16)
        order = np.argsort(shard, kind="stable")
        cuts = np.r_[0, np.cumsum(np.bincount(shard, minlength=len(self.keys)))]
        out = np.empty(len(hashes), np.int64)
        for i in np.flatnonzero(np.diff(cuts)):
            rows = order[cuts[i]: cuts[i + 1]]
            out[rows] = self._find(hashes[rows], i)
        return out

    def _find(self, hashes: np.ndarray, shard: int) -> np.ndarray:
        keys, begins = self.keys[shard], self.begins[shard]
        out = np.full(len(hashes), -1, np.int64)
        if not len(keys):
            return out
        left = np.arange(len(hashes))
        at = begins[_first_bits(hashes, self.bits, len(begins) - 1)].astype(np.int64)
        while len(left):
            found = keys[np.minimum(at, len(keys) - 1)]
            hit = found == hashes[left]
            out[left[hit]] = at[hit] + self.first[shard]
            on = (found < hashes[left]) & (at + 1 < len(keys))
            left, at = left[on], at[on] + 1
        return out


def _first_bits(hashes: np.ndarray, skip: int, buckets: int) -> np.ndarray:
    bits = buckets.bit_length() - 1
    return ((hashes << np.uint64(skip)) >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)


def write_keys(folder: str, shard: int, shards: int, keys: np.ndarray, **columns: np.ndarray) -> None:
    """Write ascending ``keys`` of one shard, their index and further arrays in the same order."""
    buckets = 1 << max(0, len(keys).bit_length() - 2)
    begins = np.searchsorted(_first_bits(keys, shards.bit_length() - 1, buckets), np.arange(buckets + 1)).astype(np.uint32)
    write_arrays(folder, shard, keys=keys, begins=begins, **columns)


class Column:
    """An array over all shards, read by place."""

    def __init__(self, folder: str, name: str, shards: int, dtype):
        self.parts = [map_array(folder, name, i, dtype) for i in range(shards)]
        self.first = np.r_[0, np.cumsum([len(p) for p in self.parts])]
        self.dtype = dtype

    def take(self, places: np.ndarray) -> np.ndarray:
        """Values at ascending or unordered ``places``, all of which must exist."""
        out = np.empty(len(places), self.dtype)
        shard = np.searchsorted(self.first, places, "right") - 1
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(len(self.parts) + 1))
        for i, part in enumerate(self.parts):
            rows = order[cuts[i]: cuts[i + 1]]
            if len(rows):
                out[rows] = part[places[rows] - self.first[i]]
        return out
