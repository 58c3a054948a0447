"""Short codes for vectors: each of their parts is replaced by the number of a typical part.

Components become whole numbers first (256 times their value, rounded down), so
codebooks and errors are exact and the same on every machine and in any order
of rows.  A codebook for each place starts from the vectors with the smallest
ids and is improved a few times: every part goes to its nearest entry, and each
entry becomes the mean of its parts.

The nearest entry is found in a geometric near-neighbour access tree.  Its nodes
hold split points, and for each of these the least and the greatest distance to
the entries below every other one.  A part whose distance to a split point lies
outside such a range by more than its best distance so far cannot have its
nearest entry there, and the whole subtree is left out.  Those bounds are rounded
to the safe side and must be passed, not just reached; distances are compared as
whole numbers, of equal ones the smaller entry wins.

Vectors that are null or hold a null or a number that is not finite have no
code, nor do those of another length than the first one that can be cut into
equal parts.  Components of more than 65,536 in size count as 65,536.  Repeated
rows are coded alike, each for itself.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE, LARGEST = 256, 1 << 24
#: Split points of a node, and the most entries that are compared without further splits.
SPLITS = 8
#: Share by which bounds are widened, far more than rounding can make of them.
ROUNDING = 1e-12
#: Parts looked up at once.
BATCH = 1 << 15


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all rows of ``b``, whole numbers."""
    out = np.zeros((len(a), len(b)), np.int64)
    for x, y in zip(a.T, b.T):
        out += (x[:, None] - y) ** 2
    return out


@dataclass
class Node:
    """Split points by their entry number, the subtrees below them, and ranges of distance (split point, subtree)."""

    numbers: np.ndarray
    points: np.ndarray
    below: list[Node | None]
    low: np.ndarray
    high: np.ndarray


def build_tree(entries: np.ndarray, numbers: np.ndarray | None = None) -> Node:
    """A tree over the rows of ``entries``, of which ``numbers`` are left to place."""
    numbers = np.arange(len(entries)) if numbers is None else numbers
    if len(numbers) <= SPLITS:
        return Node(numbers, entries[numbers], [None] * len(numbers), np.zeros((0, 0)), np.zeros((0, 0)))
    # Each further split point is the entry farthest from those before it.
    chosen, away = [0], squared(entries[numbers], entries[numbers[:1]])[:, 0]
    while len(chosen) < SPLITS:
        away[chosen] = -1
        chosen.append(int(away.argmax()))
        away = np.minimum(away, squared(entries[numbers], entries[numbers[chosen[-1:]]])[:, 0])
    chosen = np.sort(chosen)
    rest = np.delete(numbers, chosen)
    away = squared(entries[rest], entries[numbers[chosen]])
    owner, away = away.argmin(1), np.sqrt(away.astype(float))
    low, high = np.zeros((SPLITS, SPLITS)), np.zeros((SPLITS, SPLITS))
    below: list[Node | None] = [None] * SPLITS
    for j in np.unique(owner):
        own = away[owner == j]
        low[:, j], high[:, j] = own.min(0) * (1 - ROUNDING), own.max(0) * (1 + ROUNDING)
        below[j] = build_tree(entries, rest[owner == j])
    return Node(numbers[chosen], entries[numbers[chosen]], below, low, high)


def nearest_entries(tree: Node, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest entry of each part, the smaller of equals, and its squared distance."""
    best, number = np.full(len(parts), np.iinfo(np.int64).max), np.full(len(parts), np.iinfo(np.int64).max)

    def visit(node: Node, rows: np.ndarray) -> None:
        away = squared(parts[rows], node.points)
        first = away.argmin(1)
        least, own = away[np.arange(len(rows)), first], node.numbers[first]
        better = (least < best[rows]) | ((least == best[rows]) & (own < number[rows]))
        best[rows[better]], number[rows[better]] = least[better], own[better]
        away = np.sqrt(away.astype(float))
        for j, subtree in enumerate(node.below):
            if subtree is not None:
                reach = np.sqrt(best[rows].astype(float))[:, None] * (1 + ROUNDING)
                left_out = (away * (1 - ROUNDING) - node.high[:, j] > reach) | (node.low[:, j] - away * (1 + ROUNDING) > reach)
                on = rows[~left_out.any(1)]
                if len(on):
                    visit(subtree, on)
    visit(tree, np.arange(len(parts)))
    return number, best


def _finite(vector: Column) -> Column:
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v)), F.lit(False))


def _integers(vectors: pa.Array, width: int) -> np.ndarray:
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    return np.clip(np.floor(x * SCALE), -LARGEST, LARGEST).astype(np.int64)


def _codeable(vectors: DataFrame, width: int) -> DataFrame:
    return vectors.where(_finite(F.col("embedding")) & (F.size("embedding") == width))


def fit_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray | None:
    """Whole numbers by part, entry and position within the part; None if no vector can be coded.

    ``vectors`` has vec_id and embedding.  With fewer than ``entries`` vectors there are as many entries as vectors.
    """
    widths = vectors.where(_finite(F.col("embedding")) & (F.size("embedding") % parts == 0))
    width = widths.agg(F.min(F.struct("vec_id", F.size("embedding").alias("width"))).alias("first")).first().first
    if width is None:
        return None
    width = width.width
    vectors = _codeable(vectors, width)
    first = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).orderBy("vec_id", "v").limit(entries).collect()
    books = _integers(pa.array([r.v for r in first], pa.list_(pa.float64())), width).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        old = books

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trees, sums, counts = [build_tree(b) for b in old], np.zeros_like(old), np.zeros(old.shape[:2], np.int64)
            for batch in batches:
                for at in range(0, batch.num_rows, BATCH):
                    x = _integers(batch.column(0).slice(at, BATCH), width).reshape(-1, parts, old.shape[2])
                    for p, tree in enumerate(trees):
                        number, _ = nearest_entries(tree, x[:, p])
                        np.add.at(sums[p], number, x[:, p])
                        counts[p] += np.bincount(number, minlength=old.shape[1])
            used = np.argwhere(counts[..., None] * np.ones(old.shape[2], np.int64) > 0)
            yield pa.RecordBatch.from_arrays([*[pa.array(c) for c in used.T], pa.array(sums[tuple(used.T)]), pa.array(counts[tuple(used.T[:2])])],
                                             ["part", "entry", "position", "total", "n"])
        totals = vectors.select("embedding").mapInArrow(add_up, "part long, entry long, position long, total long, n long")
        # As many rows as the codebooks have numbers.
        found = totals.groupBy("part", "entry", "position").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow()
        books = old.copy()
        part, entry, position, total, n = (found[c].to_numpy() for c in found.column_names)
        books[part, entry, position] = total // n
    return books


def encode(vectors: DataFrame, books: np.ndarray, keep: tuple[str, ...] = ("vec_id",)) -> DataFrame:
    """The ``keep`` columns of all vectors that can be coded, with ``code``, one byte per part, and ``error``, the
    squared distance of the whole numbers to those that the code stands for."""
    schema = ", ".join(f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in keep)
    parts, width = len(books), books.shape[0] * books.shape[2]
    if books.shape[1] > 256:
        raise ValueError("a byte can number 256 entries at most")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [build_tree(b) for b in books]
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                piece = batch.slice(at, BATCH)
                x = _integers(piece.column(len(keep)), width).reshape(-1, parts, books.shape[2])
                numbers, errors = zip(*(nearest_entries(tree, x[:, p]) for p, tree in enumerate(trees)))
                codes = np.stack(numbers, 1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([*piece.columns[: len(keep)], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(sum(errors))],
                                                 [*keep, "code", "error"])
    return _codeable(vectors, width).select(*keep, F.col("embedding").alias("_vector")).mapInArrow(code, f"{schema}, code binary, error long")


def decode(code: bytes, books: np.ndarray) -> np.ndarray:
    """The vector that a code stands for, each component at the middle of its step."""
    return (np.concatenate([b[n] for b, n in zip(books, code)]) + 0.5) / SCALE
