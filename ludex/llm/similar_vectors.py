"""Groups of near-duplicate vectors, by a comparison of all with all in tiles.

Vectors are turned onto their principal axes, the leading ones first, and dealt
to blocks that lie as flat arrays in the shared folder.  A tile of two times
2048 vectors adds up their products axis by axis, a few at a time.  What the
remaining axes can still add is at most the product of the lengths that both
vectors have left there; once no pair of a tile can reach the threshold, its
remaining axes are never looked at, and where few pairs can, only those go on.
The axes come from a bounded sample of the vectors: they decide how early a
comparison ends, never how it ends.

The products are in single precision with room for its rounding.  Whatever lies
within that room of the threshold is decided in double precision on the
original numbers.

The work grows with the square of the number of distinct vectors.  Tasks send on
the number of links and one link of each vector, not all pairs.

Vectors that are null or zero, or hold a null or a number that is not finite,
link with nothing; nor do vectors of different lengths.  Rows without an id are
left out.  Repeated rows are vectors of their own, and copies are compared once.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.near_duplicates import components
from ludex.llm.nearest import usable
from ludex.llm.shared_arrays import map_array, write_arrays
from ludex.plans.store import persist_table
from ludex.session import scratch_path

#: Axes added at once, and vectors on each side of a tile.
STEP, TILE = 16, 2048
#: Numbers in a block, and in the sample that the axes come from.
BLOCK_NUMBERS, SAMPLE_NUMBERS = 1 << 20, 1 << 22
#: Pairs go on one by one when no more than one in so many is left.
FEW = 32
MOST_TASKS = 20_000


class Block(NamedTuple):
    """Vectors with their ids, on the principal axes, and the length that each has left from every STEP axes on."""

    ids: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    turned: np.ndarray
    rest: np.ndarray

    def part(self, start: int) -> Block:
        return Block(*(x[start: start + TILE] for x in self))


def make_block(ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, axes: np.ndarray) -> Block:
    # A power of two takes out the size without rounding, so that no square is too large.
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1))[1][:, None])
    turned = vectors / np.sqrt((vectors * vectors).sum(1))[:, None] @ axes
    left = np.cumsum((turned * turned)[:, ::-1], 1)[:, ::-1]
    rest = np.c_[left[:, ::STEP], np.zeros(len(left))]
    return Block(ids, copies, vectors, turned.astype(np.float32), np.sqrt(rest).astype(np.float32))


def principal_axes(vectors: np.ndarray) -> np.ndarray:
    """Orthogonal axes as columns, those along which unit vectors are longest first."""
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1))[1][:, None])
    unit = vectors / np.sqrt((vectors * vectors).sum(1))[:, None]
    return np.linalg.eigh(unit.T @ unit)[1][:, ::-1]


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In double precision, row by row."""
    return (a * b).sum(1) / np.sqrt((a * a).sum(1) * (b * b).sum(1))


def compare_tile(a: Block, b: Block, threshold: float) -> tuple[np.ndarray, np.ndarray] | np.ndarray:
    """The pairs that reach ``threshold``, as two arrays of places, or as a table of truth values if they may be many."""
    slack = np.float32(2e-7 * (a.turned.shape[1] + 16))
    least = np.float32(threshold) - slack
    sums = np.zeros((len(a.ids), len(b.ids)), np.float32)
    steps = a.rest.shape[1] - 1
    for k in range(steps):
        own = slice(k * STEP, (k + 1) * STEP)
        sums += a.turned[:, own] @ b.turned[:, own].T
        possible = sums + a.rest[:, k + 1, None] * b.rest[None, :, k + 1] >= least
        if np.count_nonzero(possible) * FEW <= possible.size:
            break
    else:
        i, j = np.nonzero(possible & (sums < np.float32(threshold) + slack))
        for at in range(0, len(i), 1 << 16):
            p, q = i[at: at + (1 << 16)], j[at: at + (1 << 16)]
            possible[p, q] = cosines(a.vectors[p], b.vectors[q]) >= threshold
        return possible
    i, j = np.nonzero(possible)
    sums = sums[i, j]
    for k in range(k + 1, steps):
        own = slice(k * STEP, (k + 1) * STEP)
        sums += (a.turned[i, own] * b.turned[j, own]).sum(1)
        on = sums + a.rest[i, k + 1] * b.rest[j, k + 1] >= least
        i, j, sums = i[on], j[on], sums[on]
    close = np.flatnonzero(sums < np.float32(threshold) + slack)
    out = np.ones(len(i), bool)
    out[close] = cosines(a.vectors[i[close]], b.vectors[j[close]]) >= threshold
    return i[out], j[out]


def connect(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give all that the links a-b connect the smallest label among them; labels are places in ``label`` itself."""
    while len(a):
        a, b = label[a], label[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label[:] = label[label]


def spanning_pairs(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """So many of the pairs in a table of truth values that they connect all that it connects."""
    n, found = len(linked), [(np.zeros(0, np.int64),) * 2]
    label = np.arange(n + linked.shape[1])
    while linked.any():
        row, column = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
        found.append((np.r_[row, linked.argmax(0)[column]], np.r_[linked.argmax(1)[row], column]))
        connect(label, found[-1][0], n + found[-1][1])
        linked = linked & (label[:n, None] != label[None, n:])
    return tuple(map(np.concatenate, zip(*found)))


def compare_blocks(a: Block, b: Block, same: bool, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all vectors with a link between two blocks (or within one): id, number of links, and an id they are connected with."""
    n = 0 if same else len(a.ids)
    ids = a.ids if same else np.r_[a.ids, b.ids]
    label, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    for p in range(0, len(a.ids), TILE):
        for q in range(p if same else 0, len(b.ids), TILE):
            left, right = a.part(p), b.part(q)
            found = compare_tile(left, right, threshold)
            if isinstance(found, tuple):
                i, j = found
                if same and p == q:
                    i, j = i[i < j], j[i < j]
                np.add.at(links, p + i, right.copies[j])
                np.add.at(links, n + q + j, left.copies[i])
            else:
                if same and p == q:
                    found = np.triu(found, 1)
                # Sums of whole numbers below 2^53 are exact.
                links[p: p + len(left.ids)] += (found @ right.copies.astype(float)).astype(np.int64)
                links[n + q: n + q + len(right.ids)] += (left.copies.astype(float) @ found).astype(np.int64)
                i, j = spanning_pairs(found)
            connect(label, p + i, n + q + j)
    some = np.flatnonzero(links)
    return ids[some], links[some], ids[label[some]]


def link_vectors(spark: SparkSession, vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding): ``n_links``, other rows whose cosine with it is ``threshold`` or
    more, and ``component_id``, the smallest id that links lead to, its own included."""
    rows = vectors.where("vec_id is not null").select("vec_id", F.when(usable(F.col("embedding")), F.col("embedding").cast("array<double>")).alias("v"))
    distinct = persist_table(spark, rows.where("v is not null").groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    size = F.size("v")
    sizes = {r.size: r.n for r in distinct.groupBy(size.alias("size")).agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    of_size = lambda values: F.element_at(F.create_map(*[F.lit(x) for item in values.items() for x in item]), size)

    def find_axes(table: pa.Table) -> pa.Table:
        width = table["size"][0].as_py()
        return pa.table({"size": table["size"][:1], "axes": [principal_axes(table["v"].combine_chunks().flatten().to_numpy().reshape(-1, width)).tobytes()]})
    # At least one vector of each length gets into the sample: the one with the smallest hash.
    place = F.pmod(F.xxhash64("v"), F.lit(1 << 30))
    first = {r.size: r.place for r in distinct.groupBy(size.alias("size")).agg(F.min(place).alias("place")).collect()}
    limits = {d: max(first[d], int(min(1.0, SAMPLE_NUMBERS / d / n) * (1 << 30))) for d, n in sizes.items()}
    axes = {r["size"]: np.frombuffer(r.axes).reshape(r["size"], -1) for r in distinct.where(place <= of_size(limits)).select(size.alias("size"), "v")
            .groupBy("size").applyInArrow(find_axes, "size int, axes binary").collect()}
    folder = scratch_path(spark, "vector-blocks")

    def store(table: pa.Table) -> pa.Table:
        width, number = table["size"][0].as_py(), table["block"][0].as_py()
        x = table["v"].combine_chunks().flatten().to_numpy().reshape(-1, width)
        order = np.argsort(table["id"].to_numpy())
        block = make_block(table["id"].to_numpy()[order], table["copies"].to_numpy()[order], x[order], axes[width])
        write_arrays(f"{folder}/{width}", number, **block._asdict())
        return table.select(["size", "block"])[:1]
    blocks = of_size({d: -(-n * d // BLOCK_NUMBERS) for d, n in sizes.items()})
    stored = sorted((r["size"], r.block) for r in distinct.select(size.alias("size"), F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block"), "id", "copies", "v")
                    .groupBy("size", "block").applyInArrow(store, "size int, block int").collect())
    there = {d: [b for s, b in stored if s == d] for d in sizes}
    # Every pair of blocks of one length is one unit of work; units that follow each other share a block.
    ends = np.cumsum([len(b) * (len(b) + 1) // 2 for b in there.values()])

    def load(width: int, number: int) -> Block:
        read = lambda name, dtype, *shape: map_array(f"{folder}/{width}", name, number, dtype).reshape(-1, *shape)
        return Block(read("ids", np.int64), read("copies", np.int64), read("vectors", np.float64, width), read("turned", np.float32, width),
                     read("rest", np.float32, -(-width // STEP) + 1))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, a = None, None
        for batch in batches:
            for unit in batch.column(0).to_pylist():
                k = int(np.searchsorted(ends, unit, "right"))
                width, numbers = list(there.items())[k]
                unit -= int(ends[k - 1]) if k else 0
                i = (isqrt(8 * unit + 1) - 1) // 2
                j = unit - i * (i + 1) // 2
                if last != (k, i):
                    last, a = (k, i), load(width, numbers[i])
                found = compare_blocks(a, a if i == j else load(width, numbers[j]), i == j, threshold)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["doc_id", "links", "first"])
    units = int(ends[-1])
    found = persist_table(spark, spark.range(0, units, 1, min(units, MOST_TASKS)).mapInArrow(compare, "doc_id long, links long, first long"), "vector-links")
    classes = components(spark, found.select("doc_id", "first"))
    links = found.groupBy(F.col("doc_id").alias("id")).agg(F.sum("links").alias("links"))
    linked = (distinct.join(links, "id", "left").join(classes.withColumnRenamed("doc_id", "id"), "id", "left").where("copies > 1 or links > 0")
              .select("v", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("class_id", "id").alias("component_id")))
    return rows.join(persist_table(spark, linked, "linked-vectors"), "v", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
