"""An interpolated modified Kneser-Ney bigram model of a whole corpus.

Words and word pairs are counted in Spark and stored as sorted hash arrays in
the shared folder.  Scoring tasks map those files into memory and look up what
their documents need.  A word's probability after another is its discounted
share of what followed that word, plus what the discounts leave over times the
share of all distinct words that it followed; that, in turn, is discounted and
interpolated with an even share for each known word and one for all others.

Texts are lower-cased in A-Z and split at ASCII white space; each ends in a
token of its own, which also is the context of its first word.  Null and empty
texts hold that token only.  Repeated rows count as often as they occur.  With
no training documents every token gets the even share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm import words as W
from ludex.llm.hash_counts import add_up, count_keys, shards_for
from ludex.llm.shared_arrays import Column, HashIndex, write_arrays, write_keys
from ludex.session import scratch_path

END = np.uint64(0x5BD1E995_1B873593)
LINKS = np.dtype([("once", "<u4"), ("twice", "<u4"), ("more", "<u4"), ("before", "<u4")])
_SCRAMBLE = 0xD6E8FEB86659FD93
_UNSCRAMBLE = np.uint64(pow(_SCRAMBLE, -1, 1 << 64))


@dataclass(frozen=True)
class Model:
    """Where the arrays lie, and the sums and discounts over all of them."""

    folder: str
    word_shards: int
    pair_shards: int
    tokens: int
    vocabulary: int
    pairs: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    word_left: float


def _tokens(batch: pa.RecordBatch, find=None) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Pieces of a batch with the hashes (or places) of their tokens, and where each document ends."""
    for piece in W.pieces(batch):
        w = W.words(piece.column("text"))
        yield piece, np.insert(w.hashes, w.bounds[1:], END), w.bounds[1:] + np.arange(1, piece.num_rows + 1)


def _pair_keys(places: np.ndarray, ends: np.ndarray, end_place: int) -> np.ndarray:
    """Scrambled pairs of a token and the one before it; the first of a text follows the end token."""
    before = np.r_[end_place, places[:-1]]
    before[ends[:-1]] = end_place
    return W.mix((before.astype(np.uint64) << np.uint64(32)) | places.astype(np.uint64))


def _unmix(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        for _ in range(2):
            x = (x ^ (x >> np.uint64(32))) * _UNSCRAMBLE
        return x ^ (x >> np.uint64(32))


def _discounts(n: list[int]) -> tuple[float, float, float]:
    """Discounts for counts of one, two and more from how many counts are 1, 2, 3 and 4."""
    if not all(n[:3]):
        return 0.5, 1.0, 1.5
    y = n[0] / (n[0] + 2 * n[1])
    return tuple(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), float(k)) for k in (1, 2, 3))


def _discount(counts: np.ndarray, d: tuple[float, float, float]) -> np.ndarray:
    return np.array([0.0, *d])[np.minimum(counts, 3)]


def fit(spark: SparkSession, docs: DataFrame) -> Model:
    """Count the words and word pairs of ``docs.text``."""
    folder = scratch_path(spark, "language-model")
    texts = docs.select("text")
    word_shards = max(1, shards_for(texts.rdd.getNumPartitions(), 4))

    def word_keys():
        return lambda batch: (tokens for _, tokens, _ in _tokens(batch))

    def store_words(table: pa.Table) -> pa.Table:
        keys, counts = add_up(table["keys"], table["counts"])
        shard = table["shard"][0].as_py()
        write_keys(folder, shard, word_shards, keys, count=counts)
        return pa.table({"shard": [shard], "size": [len(keys)], "tokens": [int(counts.sum())]})
    found = {r.shard: r for r in count_keys(texts, word_keys, word_shards).groupBy("shard").applyInArrow(
        store_words, "shard long, size long, tokens long").collect()}
    for shard in set(range(word_shards)) - set(found):
        write_keys(folder, shard, word_shards, np.zeros(0, np.uint64), count=np.zeros(0, np.uint64))
    sizes = [found[i].size if i in found else 0 for i in range(word_shards)]
    tokens, vocabulary = sum(r.tokens for r in found.values()), sum(sizes)
    if vocabulary >= 1 << 32:
        raise ValueError("more than 2^32 distinct words; split the corpus by language first")
    first = np.r_[0, np.cumsum(sizes)]
    pair_shards = shards_for(tokens)

    def pair_keys():
        index = HashIndex(folder, word_shards)
        end = int(index.find(np.array([END]))[0])

        def of(batch):
            for _, hashes, ends in _tokens(batch):
                yield _pair_keys(index.find(hashes), ends, end)
        return of

    def store_pairs(table: pa.Table) -> pa.Table:
        keys, counts = add_up(table["keys"], table["counts"])
        shard = table["shard"][0].as_py()
        write_keys(f"{folder}/pairs", shard, pair_shards, keys, count=counts.astype(np.uint32))
        pairs = _unmix(keys)
        # Per word: after it, how many pairs occur once, twice and more; before it, how many distinct words.
        after = np.minimum(counts, 3).astype(np.uint64) - np.uint64(1)
        linked = np.concatenate([((pairs >> np.uint64(32)) << np.uint64(2)) | after, (pairs << np.uint64(32) >> np.uint64(30)) | np.uint64(3)])
        links, n = np.unique(linked, return_counts=True)
        cuts = np.searchsorted(links, (first.astype(np.uint64) << np.uint64(2)))
        of_counts = [int((counts == k).sum()) for k in (1, 2, 3, 4)]
        some = [i for i in range(word_shards) if cuts[i] < cuts[i + 1]]
        return pa.table({"shard": pa.array(some, pa.int32()), "keys": [links[cuts[i]: cuts[i + 1]].tobytes() for i in some],
                         "counts": [n[cuts[i]: cuts[i + 1]].astype(np.uint32).tobytes() for i in some],
                         "sizes": [of_counts if j == 0 else [0] * 4 for j in range(len(some))]})

    def store_links(table: pa.Table) -> pa.Table:
        keys, counts = add_up(table["keys"], table["counts"])
        shard = table["shard"][0].as_py()
        links = np.zeros((sizes[shard], 4), np.uint32)
        links[(keys >> np.uint64(2)).astype(np.int64) - first[shard], (keys & np.uint64(3)).astype(np.int64)] = counts
        write_arrays(folder, shard, links=links)
        before = links[:, 3]
        return pa.table({"pairs": [int(before.sum())], "pair_sizes": [np.sum(table["sizes"].to_pylist(), axis=0).tolist()],
                         "word_sizes": [[int((before == k).sum()) for k in (1, 2, 3, 4)]], "more": [int((before > 2).sum())]})
    sums = (count_keys(texts, pair_keys, pair_shards).groupBy("shard").applyInArrow(store_pairs, "shard int, keys binary, counts binary, sizes array<long>")
            .groupBy("shard").applyInArrow(store_links, "pairs long, pair_sizes array<long>, word_sizes array<long>, more long").collect()) if tokens else []
    pairs = sum(r.pairs for r in sums)
    pair_sizes, word_sizes = (np.sum([r[c] for r in sums], axis=0).tolist() if sums else [0] * 4 for c in ("pair_sizes", "word_sizes"))
    d = _discounts(word_sizes)
    left = (d[0] * word_sizes[0] + d[1] * word_sizes[1] + d[2] * sum(r.more for r in sums)) / pairs if pairs else 1.0
    return Model(folder, word_shards, pair_shards, tokens, vocabulary, pairs, _discounts(pair_sizes), d, left)


def score(docs: DataFrame, model: Model, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per document: tokens, those known, and log10 probabilities by this model and by single words with one added."""
    m = model
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs = (HashIndex(m.folder, m.word_shards), HashIndex(f"{m.folder}/pairs", m.pair_shards)) if m.tokens else (None, None)
        if words:
            counts, links = Column(m.folder, "count", m.word_shards, np.uint64), Column(m.folder, "links", m.word_shards, LINKS)
            pair_counts = Column(f"{m.folder}/pairs", "count", m.pair_shards, np.uint32)
            end = int(words.find(np.array([END]))[0])
        even = 1.0 / (m.vocabulary + 1)
        for batch in batches:
            for piece, hashes, ends in _tokens(batch):
                starts = np.r_[0, ends[:-1]]
                c, p = np.zeros(len(hashes)), np.full(len(hashes), m.word_left * even)
                if words:
                    place = words.find(hashes)
                    known = np.flatnonzero(place >= 0)
                    link = np.zeros(len(hashes), LINKS)
                    link[known], c[known] = links.take(place[known]), counts.take(place[known])
                    p += (link["before"] - _discount(link["before"], m.word_discounts)) / m.pairs
                    # The first token of a text follows the end token, which occurs once in each text.
                    prior = np.r_[0, np.arange(len(hashes) - 1)]
                    prior[starts] = ends - 1
                    seen = np.flatnonzero(place[prior] >= 0)
                    total, after = c[prior][seen], link[prior][seen]
                    d = m.pair_discounts
                    p[seen] *= (d[0] * after["once"] + d[1] * after["twice"] + d[2] * after["more"]) / total
                    both = np.flatnonzero((place >= 0) & (place[prior] >= 0))
                    at = pairs.find(_pair_keys(place, ends, end)[both])
                    both, at = both[at >= 0], at[at >= 0]
                    n = pair_counts.take(at)
                    p[both] += (n - _discount(n, d)) / c[prior][both]
                base = np.log10((c + 1) / (m.tokens + m.vocabulary + 1))
                yield pa.RecordBatch.from_arrays([*[piece.column(k) for k in keep], *map(pa.array, (
                    (ends - starts).astype(np.int64), np.add.reduceat(c > 0, starts, dtype=np.int64),
                    np.add.reduceat(base, starts), np.add.reduceat(np.log10(p), starts)))],
                    [*keep, "n_tokens", "n_known", "base_score", "score"])
    return docs.select(*keep, "text").mapInArrow(of, f"{schema}, n_tokens long, n_known long, base_score double, score double")
