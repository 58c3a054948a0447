"""Language identification from character n-gram statistics.

Each text becomes the bag of its character 1- to 3-grams (letters and single
spaces only, padded), and a multinomial naive Bayes model is fitted on texts of
known language: one grouped count.  The model is a table of the grams seen in
those texts, so scoring adds up table rows in Arrow batches.  Texts without
letters are 'unknown'.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions.catalog import col_

UNKNOWN = "unknown"
#: Number of different grams that a language is taken to have.
FEATURES = 1 << 18
LONGEST = 3
#: Characters scored at once; each takes some 200 bytes meanwhile.
SCORED = 1 << 18


def letters_only(c) -> Column:
    x = F.lower(F.coalesce(col_(c), F.lit("")))
    # Single spaces stay as they are.
    x = F.regexp_replace(x, r"(?U)[^\p{L} ][^\p{L}]*| [^\p{L}]+", " ")
    return F.trim(x)


def grams(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Per length, the number of the gram that begins at each character of the padded ``texts``, and where each text begins.

    A gram's number holds its characters, 21 bits each; 0 stands where the text ends before the gram does.
    """
    codes = np.frombuffer("".join(f" {t} " for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    size = np.fromiter(map(len, texts), np.int64, len(texts)) + 2
    ends, found = np.cumsum(size), [codes]
    for n in range(1, LONGEST):
        longer = np.zeros_like(codes)
        longer[:-n] = (found[-1][:-n] << 21) | codes[n:]
        for back in range(1, n + 1):
            longer[ends - back] = 0
        found.append(longer)
    return found, ends - size


@dataclass
class LanguageModel:
    """Log probabilities of ``labels`` and, for each of them, of every known gram; the last row is for all others."""

    labels: list[str]
    prior: np.ndarray
    known: np.ndarray
    weights: np.ndarray

    def of(self, gram: np.ndarray) -> np.ndarray:
        """The rows of ``weights`` for grams given by their numbers."""
        at = np.minimum(np.searchsorted(self.known, gram), len(self.known) - 1)
        return self.weights[np.where(self.known[at] == gram, at, len(self.known))]

    def add_up(self, texts: list[str]) -> np.ndarray:
        """Per text, the sums over its grams."""
        found, begins = grams(texts)
        total = np.zeros((len(found[0]), len(self.labels)))
        for own in found:
            rows = self.of(own)
            rows[own == 0] = 0
            total += rows
        return np.add.reduceat(total, begins)

    def predict(self, texts: list[str]) -> np.ndarray:
        """The place in ``labels`` of the likeliest language of each text of words with single spaces between them.

        Each different word is looked up once, with the spaces around it.  Where two words meet, their
        common space counts once, and the gram from the last letter to the next word's first is added.
        """
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        begins = split.offsets.to_numpy()[:-1]
        words = split.flatten().dictionary_encode()
        at, words = words.indices.to_numpy(), words.dictionary.to_pylist()
        total = self.add_up(words)[at]
        first, last = (np.array([ord(w[i]) if w else ord(" ") for w in words], np.int64)[at] for i in (0, -1))
        meet = np.delete(np.arange(len(at)), begins)
        across = pa.array((last[meet - 1] << 42) | (ord(" ") << 21) | first[meet]).dictionary_encode()
        total[meet] += (self.of(across.dictionary.to_numpy()) - self.of(np.array([ord(" ")])))[across.indices.to_numpy()]
        return (np.add.reduceat(total, begins) + self.prior).argmax(1)


def fit_language_model(samples: DataFrame, text: str = "text", label: str = "lang") -> LanguageModel:
    @F.pandas_udf("array<long>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([np.concatenate([g[g != 0] for g in grams([t])[0]]) for t in texts])

    prepared = samples.select(letters_only(text).alias("letters"), F.col(label).alias("lang")).where("letters != '' and lang is not null")
    texts = {r.lang: r["count"] for r in prepared.groupBy("lang").count().collect()}
    # Bounded by the grams that languages use, however many samples there are.
    counts = prepared.select("lang", F.explode(found("letters")).alias("gram")).groupBy("lang", "gram").count().toPandas()
    labels = sorted(texts)
    known, place = np.unique(counts["gram"].to_numpy(np.int64), return_inverse=True)
    seen = np.zeros((len(known) + 1, len(labels)))
    seen[place, np.searchsorted(labels, counts["lang"].to_numpy(str))] = counts["count"]
    documents = np.array([texts[x] for x in labels], float)
    return LanguageModel(labels, np.log(documents + 1) - np.log(documents.sum() + len(labels)), known,
                         np.log(seen + 1) - np.log(seen.sum(0) + FEATURES))


def detect(model: LanguageModel, df: DataFrame, text: str, key: str = "review_id", keep=None) -> DataFrame:
    """``key`` (or the ``keep`` columns) with ``language``: the fitted label,
    or 'unknown' when no letters remain.  Rows pass through without a join."""
    cols = list(keep) if keep else [key]

    @F.pandas_udf("string")
    def language(letters: pd.Series) -> pd.Series:
        texts, out = letters.to_numpy(object), np.full(len(letters), UNKNOWN, object)
        at = np.flatnonzero(texts != "")
        piece = np.cumsum([len(t) + 2 for t in texts[at]]) // SCORED
        for own in np.split(at, np.flatnonzero(np.diff(piece)) + 1) if len(at) else []:
            out[own] = np.array(model.labels, object)[model.predict(list(texts[own]))]
        return pd.Series(out)

    # A filter on the language must not make Spark tell it twice, which it may do with what it takes for repeatable.
    return df.select(*cols, language.asNondeterministic()(letters_only(text)).alias("language"))
