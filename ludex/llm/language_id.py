"""The language of a text from its words, or failing that from parts of them.

Each known word speaks for every language by how often it occurs there.  A word
that no training text held is split into runs of five characters, its edges
marked; if none of those is known either, into runs of four, and so on down to
single characters.  The language with the largest sum over all words wins.

The model is fitted on a hashed sample of ``sample`` documents per language and
keeps the ``kept`` most frequent entries of each kind, which bounds its size;
texts to be labelled are read whole.  Null texts and texts without a letter are
``und`` (undetermined), and so is everything if no training text has a language.
Repeated rows are labelled alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.llm import words as W

#: Characters in a run, longest first; 0 stands for whole words.
LEVELS = (0, 5, 4, 3, 2, 1)


def character_runs(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` characters in words edged with blanks, and the word that each lies in."""
    points = np.frombuffer((" " + " ".join(texts.to_pylist()) + " ").encode("utf-32-le"), np.uint32)
    blank = points == 32
    size = len(points) - n + 1
    if size <= 0 or not len(texts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes, inside = np.zeros(size, np.uint64), np.ones(size, bool)
    with np.errstate(over="ignore"):
        for j in range(n):
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + points[j: j + size] + np.uint64(1)
            if 0 < j < n - 1 or n == 1:
                inside &= ~blank[j: j + size]
    at = np.flatnonzero(inside)
    # A run that starts on the blank before a word belongs to that word.
    word = np.cumsum(blank)[at] - 1
    return W.mix(hashes[at]), np.minimum(word, len(texts) - 1)


@dataclass(frozen=True)
class Languages:
    """Per level, ascending keys and for each key a log frequency per language."""

    names: list[str]
    keys: list[np.ndarray]
    logs: list[np.ndarray]

    def _known(self, level: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = self.keys[level]
        if not len(keys):
            return np.zeros(len(hashes), bool), np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        return keys[at] == hashes, at

    def word_scores(self, w: W.Words) -> np.ndarray:
        """Log frequencies per word and language; all zero for words of which no character is known."""
        known, at = self._known(0, w.hashes)
        scores = np.where(known[:, None], self.logs[0][at], np.float32(0)) if len(self.keys[0]) else np.zeros((len(known), len(self.names)), np.float32)
        unseen = np.flatnonzero(~known)
        hashes, first, back = np.unique(w.hashes[unseen], return_index=True, return_inverse=True)
        texts = W.strings(w, unseen[first])
        parts = np.zeros((len(hashes), len(self.names)), np.float32)
        open_ = np.arange(len(hashes))
        for level, n in enumerate(LEVELS[1:], 1):
            if not len(open_):
                break
            runs, word = character_runs(texts.take(pa.array(open_)), n)
            hit, at = self._known(level, runs)
            count = np.bincount(word[hit], minlength=len(open_))
            for k in range(len(self.names) if len(self.keys[level]) else 0):
                parts[open_, k] = np.bincount(word[hit], self.logs[level][at[hit], k], len(open_)) / np.maximum(count, 1)
            open_ = open_[count == 0]
        scores[unseen] = parts[back]
        return scores

    def predict(self, w: W.Words) -> tuple[np.ndarray, np.ndarray]:
        """The place of the likeliest language of each document and its probability given an even start."""
        sums = np.concatenate([np.zeros((1, len(self.names))), np.cumsum(self.word_scores(w), 0, dtype=float)])
        total = sums[w.bounds[1:]] - sums[w.bounds[:-1]]
        odds = np.exp(total - total.max(1, keepdims=True))
        return total.argmax(1), odds.max(1) / odds.sum(1)


def fit(docs: DataFrame, sample: int = 2000, kept: int = 200_000) -> Languages:
    """Learn from ``docs`` (doc_id, text, lang); rows without text or language are left out."""
    docs = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    names = sorted(sizes)
    if not names:
        return Languages([], [np.zeros(0, np.uint64)] * len(LEVELS), [np.zeros((0, 0), np.float32)] * len(LEVELS))
    share = F.element_at(F.create_map(*[F.lit(x) for n in names for x in (n, min(1.0, sample / sizes[n]))]), F.col("lang"))
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in W.pieces(batch):
                w = W.words(piece.column("text"))
                lang = np.repeat(np.searchsorted(names, piece.column("lang").to_pylist()), np.diff(w.bounds))
                for k in np.unique(lang):
                    own = np.flatnonzero(lang == k)
                    hashes, first, n = np.unique(w.hashes[own], return_index=True, return_counts=True)
                    texts = W.strings(w, own[first])
                    for level, size in enumerate(LEVELS):
                        keys, counts = hashes, n
                        if size:
                            runs, word = character_runs(texts, size)
                            keys, back = np.unique(runs, return_inverse=True)
                            counts = np.bincount(back, n[word], len(keys)).astype(np.int64)
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), x, np.int32)) for x in (k, level)]
                                                         + [pa.array(keys.view(np.int64)), pa.array(counts)], ["lang", "level", "key", "n"])
    counted = chosen.mapInArrow(W.tidy(count), "lang int, level int, key long, n long").groupBy("lang", "level", "key").agg(F.sum("n").alias("n"))
    best = F.row_number().over(Window.partitionBy("lang", "level").orderBy(F.desc("n"), "key"))
    table = counted.withColumn("place", best).where(F.col("place") <= max(1000, kept // len(names))).drop("place").toArrow()
    lang, level, key, n = (table[c].to_numpy() for c in ("lang", "level", "key", "n"))
    keys, logs = [], []
    for i in range(len(LEVELS)):
        own = level == i
        found, back = np.unique(key[own].view(np.uint64), return_inverse=True)
        counts = np.zeros((len(found), len(names)))
        counts[back, lang[own]] = n[own]
        keys.append(found)
        logs.append(np.log((counts + 0.1) / (counts.sum(0) + 0.1 * max(1, len(found)))).astype(np.float32))
    return Languages(names, keys, logs)


def label(docs: DataFrame, languages: Languages, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``lang_pred`` and ``score``, the probability of that language (0 for ``und``)."""
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in W.pieces(batch):
                place, sure = languages.predict(W.words(piece.column("text")))
                yield pa.RecordBatch.from_arrays([*[piece.column(c) for c in keep], piece.column("_letter"), pa.array(languages.names).take(pa.array(place)), pa.array(sure)],
                                                 [*keep, "_letter", "lang_pred", "score"])
    docs = docs.select(*keep, "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_letter"))
    if not languages.names:
        return docs.select(*keep, F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    found = docs.mapInArrow(W.tidy(of), f"{schema}, _letter boolean, lang_pred string, score double")
    return found.select(*keep, F.when(F.col("_letter"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
                        F.when(F.col("_letter"), F.col("score")).otherwise(0.0).alias("score"))
