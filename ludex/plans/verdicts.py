"""A saved model that tells a positive from a negative review by its words.

Words of a-z and pairs of neighbouring words are known by a number each, so that
tasks find the known ones among those of many texts at once.  Every text is taken
apart once for the vocabulary and once for the vectors that the fit reads.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ludex.plans.store import persist_table, save_settings, saved_settings
from ludex.session import scratch_path

#: Bytes of text taken apart at once; each takes some 100 bytes meanwhile.
PIECE = 1 << 20
BASE = 0x9E3779B97F4A7C15
VECTOR = "struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread numbers over all 64 bits, each to one of its own."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(x: np.ndarray) -> np.ndarray:
    """The different numbers in ascending order; most come once or twice, which a sort finds fastest."""
    x = np.sort(x)
    return x[np.r_[True, x[1:] != x[:-1]][:len(x)]]


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all words and word pairs of ``texts``, and the place of the text that each is in."""
    texts = texts.cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    letter = np.r_[False, (data >= ord("a")) & (data <= ord("z")), False]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(letter[1:] & (~letter[:-1] | edge))
    ends = np.flatnonzero(letter[:-1] & (~letter[1:] | edge))
    # Sums of letters times powers of an odd number; dividing by the power at its start makes a word the same everywhere.
    powers, inverse = (np.cumprod(np.full(len(data) + 1, x, np.uint64)) for x in (BASE, pow(BASE, -1, 1 << 64)))
    sums = np.r_[np.uint64(0), np.cumsum(data * powers[:-1], dtype=np.uint64)]
    words = mix((sums[ends] - sums[starts]) * inverse[starts])
    of = np.searchsorted(bounds, starts, "right") - 1
    near = np.flatnonzero(of[1:] == of[:-1])
    pairs = mix(words[near] * np.uint64(3) + words[near + 1])
    return np.concatenate([words, pairs]), np.concatenate([of, of[near]])


def pieces(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The batches' rows, with ``PIECE`` bytes of ``column`` at a time or one longer text."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)) // PIECE
        cuts = np.r_[0, np.flatnonzero(np.diff(size)) + 1, batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


@dataclass
class Vocabulary:
    """Known terms, by ascending number, and how much each counts for its rarity."""

    known: np.ndarray
    weights: np.ndarray

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Texts and the places of the known terms in them, in order and each once."""
        if not len(self.known):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        every, of = terms(texts)
        at = pc.fill_null(pc.index_in(pa.array(every), pa.array(self.known)), -1).to_numpy()
        return np.divmod(distinct(of[at >= 0] * len(self.known) + at[at >= 0]), len(self.known))


def fit_vocabulary(texts: DataFrame, text: str, most: int, least: int) -> Vocabulary:
    """The ``most`` frequent terms of those in ``least`` texts or more, weighted by the logarithm of their rarity."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text):
            every, of = terms(piece.column(0))
            found = pa.array(every.view(np.int64)).dictionary_encode()
            size, place = len(found.dictionary), found.indices.to_numpy()
            once = distinct(of * size + place) % max(size, 1)
            yield pa.RecordBatch.from_arrays([found.dictionary, *[pa.array(np.bincount(x, minlength=size)) for x in (place, once)]], ["term", "n", "texts"])

    counts = texts.select(text).mapInArrow(count, "term long, n long, texts long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))
    found = counts.where(F.col("texts") >= least).orderBy(F.col("n").desc(), "term").limit(most).toArrow()
    known = found["term"].to_numpy().view(np.uint64)
    order = np.argsort(known)
    return Vocabulary(known[order], np.log((texts.count() + 1) / (found["texts"].to_numpy()[order] + 1)))


def vectors(texts: DataFrame, text: str, label: str, vocabulary: Vocabulary) -> DataFrame:
    """``label`` and ``features``, stored, since a fit reads them many times."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text):
            of, at = vocabulary.find(piece.column(1))
            bounds = pa.array(np.searchsorted(of, np.arange(piece.num_rows + 1)), pa.int32())
            parts = [pa.array(np.zeros(piece.num_rows, np.int8)), pa.array(np.full(piece.num_rows, max(len(vocabulary.known), 1), np.int32)),
                     pa.ListArray.from_arrays(bounds, pa.array(at.astype(np.int32))), pa.ListArray.from_arrays(bounds, pa.array(vocabulary.weights[at]))]
            yield pa.RecordBatch.from_arrays([piece.column(0), pa.StructArray.from_arrays(parts, ["type", "size", "indices", "values"])], ["label", "features"])

    path = scratch_path(texts.sparkSession, "verdict-vectors")
    texts.select(F.col(label).cast("double").alias("label"), text).mapInArrow(make, f"label double, features {VECTOR}").write.parquet(path)
    return texts.sparkSession.read.schema(StructType([StructField("label", DoubleType()), StructField("features", VectorUDT())])).parquet(path)


@dataclass
class VerdictModel:
    """What each known term adds to the log odds of a positive verdict."""

    vocabulary: Vocabulary
    intercept: float

    def positive(self, text: str) -> Column:
        """Whether a text reads as positive; one without a known term has the commonest verdict."""
        @F.pandas_udf("boolean")
        def positive(texts: pd.Series) -> pd.Series:
            out = []
            for piece in pieces([pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], ["text"])], "text"):
                of, at = self.vocabulary.find(piece.column(0))
                out.append(np.bincount(of, self.vocabulary.weights[at], piece.num_rows) + self.intercept > 0)
            return pd.Series(np.concatenate(out) if out else np.zeros(0, bool))
        return positive(text)


def fit_verdicts(reviews: DataFrame, path: str, text: str = "folded", label: str = "is_positive", most: int = 1 << 17, least: int = 3) -> VerdictModel:
    """Fit a logistic regression on all ``reviews`` with a verdict, and save it to ``path``.

    Verdicts are not balanced: the shares predicted are to match those of the verdicts.
    """
    spark, labelled = reviews.sparkSession, reviews.where(F.col(label).isNotNull())
    vocabulary = fit_vocabulary(labelled, text, most, least)
    fitted = LogisticRegression(regParam=0.05, maxIter=50).fit(vectors(labelled, text, label, vocabulary))
    weights = fitted.coefficients.toArray()[:len(vocabulary.known)] * vocabulary.weights
    table = spark.createDataFrame(pa.table({"term": vocabulary.known.view(np.int64), "weight": weights}))
    persist_table(spark, table.coalesce(1), "terms", path=os.path.join(path, "terms"))
    save_settings(spark, path, {"vocabulary": len(weights), "intercept": fitted.intercept})
    return load_verdicts(path)


def load_verdicts(path: str) -> VerdictModel:
    """The model saved at ``path``; refused if it was saved in another form."""
    spark = SparkSession.getActiveSession()
    settings = saved_settings(spark, path)
    if "intercept" not in settings:
        raise ValueError(f"the model saved at {path} has no table of terms; fit it again")
    terms = spark.read.parquet(os.path.join(path, "terms")).toArrow()
    known = terms["term"].to_numpy().view(np.uint64)
    order = np.argsort(known)
    return VerdictModel(Vocabulary(known[order], terms["weight"].to_numpy()[order]), settings["intercept"])
