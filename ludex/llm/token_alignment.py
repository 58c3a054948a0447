"""Which tokens of two tokenizers stand for the same stretch of text.

The tokenizers are a byte-level BPE (A) and a sentence-piece BPE (B), which both
see a blank before the text.  Their tokens fall into groups at the places where
tokens of both end.  The ends are compared at the current shift between the two
sequences, over stretches of double the length each time as long as all agree;
such a stretch is one-to-one and skipped as a whole.  Where it ends, the shorter
side moves on until both end at one place again, which gives an irregular group
and the next shift.

No token of either crosses from a letter or sign to a blank, tab or line feed, so
texts are looked up by pieces cut there.  Only pieces that a task has not met are tokenized
and aligned, all of a batch as one long text.

Two tokens are linked when they share a byte.  How many documents link a pair of
ids is counted over the whole corpus and kept as sorted hash arrays in the shared
folder, where tasks look up the counts.

Null and empty texts, and texts that one of the tokenizers does not give back
byte for byte, have no tokens.  Special tokens written in a text are plain text.
Repeated rows are documents of their own.  An empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm import words as W
from ludex.llm.hash_counts import add_up, count_keys, shards_for
from ludex.llm.shared_arrays import Column, HashIndex, write_keys
from ludex.session import scratch_path

#: Pieces of text tokenized as one, and pieces that a task remembers.
TOGETHER, REMEMBERED = 4000, 1 << 20
#: Spreads the numbers of pairs over all 64 bits, and takes that back.
_SPREAD = 0x9E3779B97F4A7C15
_GATHER = pow(_SPREAD, -1, 1 << 64)


def align_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Align two ascending arrays of token ends that end alike.

    Returns for each token of ``a`` and of ``b`` whether a group ends with it, and the links as places in
    ``a`` and ``b``, both ascending.
    """
    last_a, last_b = np.ones(len(a), bool), np.ones(len(b), bool)
    alone_a, alone_b = last_a.copy(), last_b.copy()
    links_a, links_b = [], []
    i = j = 0
    while i < len(a):
        width = 1
        while i < len(a):
            n = min(width, len(a) - i, len(b) - j)
            same = a[i: i + n] == b[j: j + n]
            if not same.all():
                n = int(same.argmin())
                i, j = i + n, j + n
                break
            i, j, width = i + n, j + n, 2 * width
        else:
            break
        p, q = i, j
        while True:
            links_a.append(p)
            links_b.append(q)
            if a[p] == b[q]:
                break
            if a[p] < b[q]:
                p += 1
            else:
                q += 1
        last_a[i:p] = last_b[j:q] = False
        alone_a[i: p + 1] = alone_b[j: q + 1] = False
        i, j = p + 1, q + 1
    # Tokens outside irregular groups pair off in order.
    links_a = np.concatenate([np.flatnonzero(alone_a), np.array(links_a, np.int64)])
    links_b = np.concatenate([np.flatnonzero(alone_b), np.array(links_b, np.int64)])
    order = np.argsort(links_a, kind="stable")
    return last_a, last_b, links_a[order], links_b[order]


def _bytes_of_levels() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones stand for themselves, others follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass(frozen=True)
class PairNumbers:
    """One number for a pair of ids, in as few bytes as the vocabularies allow."""

    a_size: int
    b_size: int

    @property
    def dtype(self) -> type:
        return np.uint32 if self.a_size * self.b_size <= 1 << 32 else np.uint64

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a.astype(np.uint64) * np.uint64(self.b_size) + b.astype(np.uint64)


class Ragged:
    """Rows of different lengths in one array."""

    def __init__(self, dtype: type):
        self.values, self.first = np.zeros(0, dtype), np.zeros(2, np.int64)

    def add(self, values: np.ndarray, sizes: np.ndarray) -> None:
        self.values = np.concatenate([self.values, values.astype(self.values.dtype)])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(sizes)])

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of all ``rows`` behind each other, and where each row ends."""
        sizes = self.first[rows + 1] - self.first[rows]
        ends = np.cumsum(sizes)
        return self.values[np.repeat(self.first[rows] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)], ends


class PieceAligner:
    """Aligned pieces of text; piece 0 is empty."""

    def __init__(self, a_json: str, b_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(a_json), SentencePieceProcessor(model_proto=b_model)
        self.a.encode_special_tokens = True
        levels = _bytes_of_levels()
        a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            a_bytes[i] = bytes(levels[c] for c in token if c in levels)
        b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in enumerate(self.b.id_to_piece(list(range(self.b.vocab_size()))))]
        if any(re.search(rb"[^ \t\r\n][ \t\n]", p) for p in b_bytes):
            raise ValueError("a vocabulary that joins words with the white space behind them can't be looked up by pieces")
        self.bytes = pa.array(a_bytes, pa.large_binary()), pa.array(b_bytes, pa.large_binary())
        self.sizes = [pc.binary_length(x).to_numpy() for x in self.bytes]
        self.pairs = PairNumbers(len(a_bytes), len(b_bytes))
        # How ids are written within a group and at the end of their side of it, those of A first.
        self.written = pa.array([f"{i}{end}" for n, ends in ((len(a_bytes), ",|"), (len(b_bytes), ",;")) for i in range(n) for end in ends], pa.large_string())
        self._forget()

    def _forget(self) -> None:
        self.place: dict[bytes, int] = {}
        #: Per piece: ids as places in ``written``, in order; numbers of linked pairs; tokens of A and B and groups; whether both give it back.
        self.text, self.links = Ragged(np.int32), Ragged(self.pairs.dtype)
        self.counts, self.right = np.zeros((1, 3), np.int64), np.ones(1, bool)

    def _tokens(self, text: bytes) -> list[tuple[np.ndarray, np.ndarray]] | None:
        """Ids and ends of both tokenizers for a text that begins with white space; None if one of them does not give it back."""
        # Two bytes go before it, so that B always has a word to put its blank before.
        text, out = b" a" + text, []
        string = text.decode()
        for ids, table, size in zip((self.a.encode(string, add_special_tokens=False).ids, self.b.encode(string[1:])), self.bytes, self.sizes):
            ids = np.array(ids, np.int64)
            ends = np.cumsum(size[ids]) - 2
            if ends[-1] + 2 != len(text) or table.take(pa.array(ids)).buffers()[2].to_pybytes()[: len(text)] != text:
                return None
            first = int(np.searchsorted(ends, 0, "right"))
            out.append((ids[first:], ends[first:]))
        return out

    def _learn(self, pieces: list[bytes]) -> None:
        found = self._tokens(b"".join(pieces))
        if found is None and len(pieces) > 1:
            self._learn(pieces[: len(pieces) // 2])
            self._learn(pieces[len(pieces) // 2:])
            return
        start = len(self.right)
        self.place.update(zip(pieces, range(start, start + len(pieces))))
        self.right = np.r_[self.right, np.full(len(pieces), found is not None)]
        (a, a_ends), (b, b_ends) = found or [(np.zeros(0, np.int64),) * 2] * 2
        last_a, last_b, link_a, link_b = align_ends(a_ends, b_ends)
        piece_ends = np.cumsum([len(p) for p in pieces])
        owner = [np.searchsorted(piece_ends, e) for e in (a_ends, b_ends)]
        tally = lambda x: np.bincount(x, minlength=len(pieces))
        self.counts = np.concatenate([self.counts, np.stack([tally(owner[0]), tally(owner[1]), tally(owner[0][last_a])], 1)])
        self.links.add(self.pairs(a[link_a], b[link_b]), tally(owner[0][link_a]))
        # A's tokens of a group go before those of B.
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        order = np.argsort(np.r_[2 * group_a, 2 * group_b + 1], kind="stable")
        self.text.add(np.r_[2 * a + last_a, 2 * self.pairs.a_size + 2 * b + last_b][order], tally(np.r_[owner[0], owner[1]]))

    def places(self, distinct: list[bytes]) -> np.ndarray:
        if len(self.right) > REMEMBERED:
            self._forget()
        new = [p for p in distinct if p not in self.place]
        # Only a text's last piece can end in white space, which would run on into the next piece.
        joined = [p for p in new if _SOLID_END.search(p)]
        for i in range(0, len(joined), TOGETHER):
            self._learn(joined[i: i + TOGETHER])
        for p in new:
            if p not in self.place:
                self._learn([p])
        return np.array([self.place[p] for p in distinct], np.int64)


#: A last character that is certainly no white space: printable ASCII, or one of two bytes after U+00BF.
_SOLID_END = re.compile(rb"(?:[!-~]|[\xc3-\xdf][\x80-\xbf])$")


def cut(texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Texts with a blank before them in pieces that begin with white space, and where each text's pieces begin and end."""
    offsets, data = W._buffers(pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts.cast(pa.large_string()).fill_null(""), pa.scalar("", pa.large_string())))
    before, earlier = np.r_[np.uint8(0), data[:-1]], np.r_[np.zeros(2, np.uint8), data[:-2]][: len(data)]
    solid = ((before > 32) & (before < 127)) | ((before >= 128) & (earlier >= 0xC3) & (earlier < 0xE0))
    starts = np.flatnonzero(solid & ((data == 32) | (data == 9) | (data == 10)))
    starts = np.union1d(starts, offsets)
    pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
    return pieces, np.searchsorted(starts, offsets)


@lru_cache(maxsize=1)
def piece_aligner(a_json: str, b_model: bytes) -> PieceAligner:
    """Kept by the worker process, so that its next task knows the pieces of the last one."""
    return PieceAligner(a_json, b_model)


def align_texts(docs: DataFrame, a_json: str, b_model: bytes, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with the aligned tokens of ``text``.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and links.  ``groups`` lists the ids of
    each group, as in ``a1,a2|b1;a3|b2,b3``.  ``pairs`` holds the distinct numbers of linked pairs, ``times`` how
    often each is linked (unsigned 32-bit).  The arguments are the contents of the tokenizers' files.
    """
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    names = ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = piece_aligner(a_json, b_model)
        for batch in batches:
            for at in range(0, batch.num_rows, 1 << 16):
                for part in W.pieces(batch.slice(at, 1 << 16)):
                    yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], *describe(known, part.column("text"))], [*keep, *names])

    def describe(known: PieceAligner, texts: pa.Array) -> list[pa.Array]:
        pieces, bounds = cut(texts)
        pieces = pieces.dictionary_encode()
        place = known.places(pieces.dictionary.to_pylist())[pieces.indices.to_numpy()]
        doc = np.repeat(np.arange(len(texts)), np.diff(bounds))
        none = pc.equal(pc.binary_length(texts.fill_null("")), 0).to_numpy(zero_copy_only=False).copy()
        none[doc[~known.right[place]]] = True
        place[none[doc]] = 0
        counts = np.add.reduceat(known.counts[place], bounds[:-1], 0)
        ids, ends = known.text.take(place)
        written = known.written.take(pa.array(ids))
        offsets, data = W._buffers(written)
        ends = offsets[np.r_[0, ends][bounds]]
        # The mark behind the last group goes.
        groups = pa.array([data[a: max(a, b - 1)].tobytes().decode() for a, b in zip(ends, ends[1:])], pa.string())
        links, ends = known.links.take(place)
        n_links = np.diff(np.r_[0, ends][bounds])
        per_doc = [np.unique(x, return_counts=True) for x in np.split(links, np.cumsum(n_links)[:-1])]
        return [*map(pa.array, (*counts.T, n_links)), groups, pa.array([k.tobytes() for k, _ in per_doc], pa.binary()),
                pa.array([n.astype(np.uint32).tobytes() for _, n in per_doc], pa.binary())]
    numbers = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary"
    return docs.select(*keep, "text").mapInArrow(align, f"{schema}, {numbers}")


def pair_numbers(a_json: str, b_model: bytes) -> PairNumbers:
    return PieceAligner(a_json, b_model).pairs


def _flat(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in a column of binary values, and where each value's end."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]].copy().view(dtype) if data else np.zeros(0, dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize


@dataclass(frozen=True)
class PairCounts:
    """In how many documents each pair is linked, in ``folder``, and the highest of these counts for each id of A."""

    folder: str
    shards: int
    numbers: PairNumbers
    best: np.ndarray


def count_pairs(spark: SparkSession, aligned: DataFrame, numbers: PairNumbers) -> PairCounts:
    """Count the documents of ``aligned`` (see ``align_texts``) that link each pair."""
    folder = scratch_path(spark, "pair-counts")
    shards = shards_for(aligned.agg(F.sum("n_links")).first()[0] or 0)

    def keys():
        return lambda batch: [_flat(batch.column("pairs"), numbers.dtype)[0].astype(np.uint64) * np.uint64(_SPREAD)]

    def store(table: pa.Table) -> pa.Table:
        keys, counts = add_up(table["keys"], table["counts"])
        write_keys(folder, table["shard"][0].as_py(), shards, keys, count=counts)
        a = (keys * np.uint64(_GATHER) // np.uint64(numbers.b_size)).astype(np.int64)
        best = np.zeros(numbers.a_size, np.int64)
        np.maximum.at(best, a, counts.astype(np.int64))
        return pa.table({"shard": np.full(np.count_nonzero(best), table["shard"][0].as_py()), "a": np.flatnonzero(best), "best": best[best > 0]})
    stored = count_keys(aligned.select("pairs"), keys, shards).groupBy("shard").applyInArrow(store, "shard long, a long, best long")
    # No more rows than A has ids, and the shards that hold something.
    found = stored.groupBy("a").agg(F.max("best").alias("best"), F.collect_set("shard").alias("shards")).collect()
    for shard in set(range(shards)) - {s for r in found for s in r.shards}:
        write_keys(folder, shard, shards, np.zeros(0, np.uint64), count=np.zeros(0, np.uint64))
    best = np.zeros(numbers.a_size, np.int64)
    for r in found:
        best[r.a] = r.best
    return PairCounts(folder, shards, numbers, best)


def weigh_links(aligned: DataFrame, counts: PairCounts, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``n_best``, links whose pair is linked in as many documents as any with that id of A,
    and ``count_sum``, the documents that link each pair, added up over all links."""
    schema = ", ".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in keep)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, column = HashIndex(counts.folder, counts.shards), Column(counts.folder, "count", counts.shards, np.uint64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                pairs, ends = _flat(part.column("pairs"), counts.numbers.dtype)
                times = _flat(part.column("times"), np.uint32)[0].astype(np.int64)
                n = column.take(index.find(pairs.astype(np.uint64) * np.uint64(_SPREAD))).astype(np.int64)
                best = n == counts.best[pairs // counts.numbers.b_size]
                sums = [np.r_[0, np.cumsum(x)] for x in (best * times, n * times)]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], *[pa.array(np.diff(s[ends])) for s in sums]], [*keep, "n_best", "count_sum"])
    return aligned.select(*keep, "pairs", "times").mapInArrow(weigh, f"{schema}, n_best long, count_sum long")
