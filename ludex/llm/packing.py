"""Packing tokenized documents into training sequences of a fixed length.

Tasks pack a few million tokens at a time.  Whatever fills a window by itself
becomes a sequence of its own.  For the remainders, all combinations of two or
three lengths that fill the window exactly are enumerated, and non-negative
least squares finds how often to repeat each so that together they use up the
histogram of lengths.  The repeats are rounded to what is there; what is left
is packed greedily, longest first, and cut where that fills a gap.

Each document ends in one id of its own, so null and empty texts have one
token.  Repeated rows are packed as often as they occur.  An empty table gives
an empty result.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ludex.llm import words as W

#: Text tokenized at once, and tokens packed together, by one task.
TEXT_BYTES = 4 << 20
GROUP_TOKENS = 1 << 22


class WordTokenizer:
    """Tokenizes texts by their distinct words, of which it remembers the latest ``remembered``.

    For tokenizers that never join what white space parts and, if they mark the
    ends of words, never join letters and the punctuation behind them.
    """

    #: Words by their number of runs: letters only, and letters with punctuation behind them.
    FORMS = {1: r"^\p{L}+$", 2: r"^\p{L}+[.,:;!?)]+$"}

    def __init__(self, tokenizer, end_id: int, remembered: int = 1 << 21):
        self.tokenizer, self.end_id, self.remembered = tokenizer, end_id, remembered
        suffix, vocabulary = getattr(tokenizer.model, "end_of_word_suffix", None), tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        # The first entry stands for the end of a document; no word holds a blank.
        self.known = pa.array([" "], pa.large_string())
        self.size, self.ids = np.ones(1, np.int64), np.array([self.end_id], np.uint32)

    def _one_by_one(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each word has, and the ids of all in a row."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.fromiter(map(len, found), np.int64, len(found)), np.fromiter(chain.from_iterable(found), np.uint32)

    def _in_rows(self, words: list[str], runs: int, row: int = 50) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The same for words of ``runs`` runs of letters or punctuation, ``row`` of them as one text, which takes half the time.

        Each run has at least one id that ends a word, so as many of those as
        runs means that they part the runs.  Other rows are tokenized one by one.
        """
        rows = [words[i: i + row] for i in range(0, len(words), row)]
        for own, found in zip(rows, self.tokenizer.encode_batch_fast([" ".join(r) for r in rows], add_special_tokens=False)):
            ids = np.array(found.ids, np.uint32)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            yield (np.diff(ends[runs - 1:: runs], prepend=0), ids) if len(ends) == runs * len(own) else self._one_by_one(own)

    def _learn(self, distinct: pa.Array) -> np.ndarray:
        """Places of the words among the known ones."""
        if len(self.known) > self.remembered:
            self._forget()
        place = pc.fill_null(pc.index_in(distinct, value_set=self.known), -1).to_numpy().astype(np.int64)
        new = np.flatnonzero(place < 0)
        words = distinct.take(pa.array(new))
        runs = sum(pc.match_substring_regex(words, form).to_numpy(zero_copy_only=False) * n for n, form in self.FORMS.items())
        coded, order = [(self.size, self.ids)], [np.flatnonzero(runs == n) for n in (0, *self.FORMS)]
        for n, alike in enumerate(order):
            for i in range(0, len(alike), 20_000):
                some = words.take(pa.array(alike[i: i + 20_000])).to_pylist()
                coded += self._in_rows(some, n) if n else [self._one_by_one(some)]
        order = np.concatenate(order)
        place[new[order]] = len(self.known) + np.arange(len(new))
        self.known = pa.concat_arrays([self.known, words.take(pa.array(order))])
        self.size, self.ids = (np.concatenate(part) for part in zip(*coded))
        return place

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin and end."""
        lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        coded = lists.flatten().dictionary_encode()
        place = self._learn(coded.dictionary)
        first = np.r_[0, np.cumsum(self.size)[:-1]]
        bounds = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
        word = np.insert(place[coded.indices.to_numpy()], bounds[1:], 0)
        begins = np.r_[0, np.cumsum(self.size[word])]
        ids = self.ids[np.repeat(first[word] - begins[:-1], self.size[word]) + np.arange(begins[-1])]
        return ids, begins[np.r_[0, bounds[1:] + np.arange(1, len(texts) + 1)]]


@lru_cache(maxsize=1)
def word_tokenizer(tokenizer_json: str, end_id: int) -> WordTokenizer:
    """Kept by the worker process, so that its next task knows the words of the last one."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return WordTokenizer(Tokenizer.from_str(tokenizer_json), end_id)


def combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """Pairs and triples of the given lengths that add up to ``window``, in ascending order, pairs led by 0."""
    there = np.zeros(window + 1, bool)
    there[lengths] = True
    pairs = lengths[(lengths <= window - lengths) & there[window - lengths]]
    found = [np.stack([np.zeros_like(pairs), pairs, window - pairs], 1)]
    for a in lengths[lengths <= window // 3]:
        b = lengths[(lengths >= a) & (lengths <= (window - a) // 2)]
        b = b[there[window - a - b]]
        found.append(np.stack([np.full_like(b, a), b, window - a - b], 1))
    return np.concatenate(found)


def solve_repeats(parts: np.ndarray, histogram: np.ndarray, steps: int = 30) -> np.ndarray:
    """How often to repeat each combination: least squares against the histogram, no repeat below zero.

    Accelerated projected gradient steps; an entry of ``histogram`` per length, of which 0 is ignored.
    """
    wanted = histogram.astype(float)
    wanted[0] = 0
    use = lambda x: np.bincount(parts.ravel(), np.repeat(x, 3), len(histogram)) * (np.arange(len(histogram)) > 0)
    # The largest eigenvalue of the normal equations is at most three times the most frequent length's uses.
    rate = 1.0 / (3 * max(1, np.bincount(parts.ravel(), minlength=len(histogram))[1:].max()))
    x = y = np.zeros(len(parts))
    momentum = 1.0
    for _ in range(steps):
        left = use(y) - wanted
        left[0] = 0
        after = np.maximum(0, y - rate * left[parts].sum(1))
        faster = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        y, x, momentum = after + (momentum - 1) / faster * (after - x), after, faster
    return x


def plan_sequences(lengths: np.ndarray, window: int, least_piece: int = 32) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of (document, start, length) over documents of the given lengths."""
    out = [[(int(d), k * window, window)] for d in np.flatnonzero(lengths >= window) for k in range(lengths[d] // window)]
    rest = lengths % window
    by_length: dict[int, list[int]] = {}
    for d in np.flatnonzero(rest):
        by_length.setdefault(int(rest[d]), []).append(int(d))
    piece = lambda d, size: (d, int(lengths[d]) - size, size)
    histogram = np.bincount(rest, minlength=window + 1)
    histogram[0] = 0
    parts = combinations(np.flatnonzero(histogram), window)
    if len(parts):
        repeats = solve_repeats(parts, histogram)
        # Fractions are taken from the largest down, each rounded up as long as its lengths last.
        for i in np.argsort(-repeats, kind="stable"):
            if repeats[i] <= 0:
                break
            sizes = [int(s) for s in parts[i] if s]
            for _ in range(int(np.ceil(repeats[i]))):
                if any(len(by_length[s]) < sizes.count(s) for s in sizes):
                    break
                out.append([piece(by_length[s].pop(), s) for s in sizes])
    left = sorted((s, d) for s, docs in by_length.items() for d in docs)
    while left:
        size, d = left.pop()
        row, room = [piece(d, size)], window - size
        while left and room:
            at = bisect_right(left, (room, len(lengths)))
            if at:
                size, d = left.pop(at - 1)
                row.append(piece(d, size))
                room -= size
            elif room >= least_piece:
                # Nothing fits: the longest is cut, and its end goes on waiting.
                size, d = left.pop()
                row.append((d, int(lengths[d]) - size, room))
                waiting = (size - room, d)
                left.insert(bisect_right(left, waiting), waiting)
                room = 0
            else:
                break
        out.append(row)
    return out


def pack(docs: DataFrame, tokenizer_json: str, window: int = 2048, end_id: int = 1, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per piece: the ``keep`` columns of its document, where it lies there and in its sequence, and its ids.

    ``ids`` are little-endian unsigned 32-bit numbers; ``tokenizer_json`` is the text of a tokenizer file.
    """
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    names = ["start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = word_tokenizer(tokenizer_json, end_id)
        sequence = TaskContext.get().partitionId() << 33
        held: list[tuple[pa.RecordBatch, np.ndarray, np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            ids = np.concatenate([i for _, i, _ in held])
            lengths = np.concatenate([np.diff(b) for _, _, b in held])
            first = np.r_[0, np.cumsum(lengths)]
            columns = pa.Table.from_batches([t for t, _, _ in held])
            rows = plan_sequences(lengths, window)
            doc, start, length = np.array([p for row in rows for p in row], np.int64).reshape(-1, 3).T
            count = np.array([len(row) for row in rows])
            ends = np.cumsum(length)
            opening = np.repeat((ends - length)[np.r_[0, np.cumsum(count)[:-1]]], count)
            blobs = pa.array([ids[i: i + n].tobytes() for i, n in zip(first[doc] + start, length)], pa.binary())
            numbers = [start, length, lengths[doc], sequence + np.repeat(np.arange(len(rows)), count), ends - length - opening]
            table = columns.take(pa.array(doc))
            sequence += len(rows)
            for name, values in zip(names, [*map(pa.array, numbers), blobs]):
                table = table.append_column(name, values)
            yield from table.combine_chunks().to_batches(max_chunksize=10_000)

        for batch in batches:
            for piece in W.pieces(batch, size=TEXT_BYTES):
                held.append((piece.select(list(keep)), *tokenize(piece.column("text"))))
                if sum(len(i) for _, i, _ in held) >= GROUP_TOKENS:
                    yield from flush()
                    held = []
        if held:
            yield from flush()
    return docs.select(*keep, "text").mapInArrow(W.tidy(packed), f"{schema}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
