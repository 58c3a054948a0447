"""Groups of near-duplicate texts.

A text is the weighted set of its runs of five words.  A run weighs more the
rarer it is among all documents, but only a little, since runs of a widely
copied text are frequent for no other reason than the copies.  Improved
consistent weighted sampling draws a signature from each set; texts that agree
in a whole band of it are candidates, and their weighted Jaccard similarity,
computed from the full texts, decides.  So that no weighting parts texts whose
runs are the same to that degree, the plain similarity counts where it is larger.

Within a band, all texts are compared with one of them, not with each other.
Those that turn out different from it are put together anew by pairs and then
triples of bands, which separates texts that have only a passage in common.
What the bands miss is found without chance: two similar texts must share one of
their rarest runs, so texts of different groups that do are compared as well.
Groups are the connected components of all links.

Letter case of A-Z and white space do not matter.  Texts of one to four words
are one run.  Null texts and texts without a word are in no group with others.
Exact copies are grouped by a hash of all their words and compared once.  Rows
that repeat an id are one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm import words as W
from ludex.plans.store import persist_table

RUN = 5
BANDS, ROWS = 12, 4
#: Counters of the document frequency sketch; a run's count is that of all runs with the same first bits.
SKETCH_BITS = 20
#: How much more than a run in every document a run in hardly any weighs.
RARE_BONUS = 0.25
#: Ids that are sent to every task at most; more are joined by a shuffle.
SENT_IDS = 2_000_000
#: By how much sums of weights may be off.
ROUNDING = 1e-2


def runs(w: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """Ascending distinct runs as document number (16 bits) and hash (48 bits), and how often each occurs."""
    n = np.diff(w.bounds)
    doc = np.repeat(np.arange(len(n)), n)
    left = w.bounds[1:][doc] - np.arange(len(doc))
    hashes = np.zeros(len(doc), np.uint64)
    padded = np.r_[w.hashes, np.zeros(RUN, np.uint64)]
    with np.errstate(over="ignore"):
        for j in range(RUN):
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + np.where(left > j, padded[j: j + len(doc)], np.uint64(0))
    whole = (left >= RUN) | (np.arange(len(doc)) == w.bounds[:-1][doc])
    keys = (doc[whole].astype(np.uint64) << np.uint64(48)) | (W.mix(hashes[whole]) >> np.uint64(16))
    return np.unique(keys, return_counts=True)


def weights(keys: np.ndarray, counts: np.ndarray, sketch: np.ndarray, documents: int) -> np.ndarray:
    """Term frequency, damped, times inverse document frequency, both as logarithms' gentle growth."""
    df = np.clip(sketch[_counter(keys)], 1, documents)
    rare = np.log(documents / df) / np.log(max(documents, 2))
    return ((1 + np.log(counts)) * (1 + RARE_BONUS * rare)).astype(np.float32)


def _counter(keys: np.ndarray) -> np.ndarray:
    return ((keys << np.uint64(16)) >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for i in range(0, batch.num_rows, 1 << 16):
        yield from W.pieces(batch.slice(i, 1 << 16), size=1 << 19)


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many documents each counter's runs occur; its size does not depend on the corpus."""
    parts = 16

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            for piece in _slices(batch):
                np.add.at(total, _counter(runs(W.words(piece.column("text")))[0]), 1)
        yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), pa.array([x.tobytes() for x in np.split(total, parts)])], ["part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_buffer(), np.int64) for c in table["counts"])
        return pa.table({"part": table["part"][:1], "counts": pa.array([total.tobytes()])})
    schema = "part int, counts binary"
    found = {r.part: np.frombuffer(r.counts, np.int64) for r in texts.mapInArrow(W.tidy(count), schema).groupBy("part").applyInArrow(add, schema).collect()}
    return np.concatenate([found[i] for i in range(parts)]) if found else np.zeros(1 << SKETCH_BITS, np.int64)


class WeightedSampler:
    """Improved consistent weighted sampling, its random draws read from small tables by parts of a hash."""

    def __init__(self, samples: int, seed: int = 11):
        random = np.random.default_rng(seed)
        at = (np.arange(4096) + 0.5) / 4096
        self.factors = random.integers(0, 1 << 63, samples, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        gamma = lambda: np.sort(random.gamma(2, 1, 4096 * 64)).reshape(4096, 64).mean(1).astype(np.float32)
        self.r, self.log_c, self.beta = gamma(), np.log(gamma()), at.astype(np.float32)

    def __call__(self, keys: np.ndarray, weight: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Per set and sample, the least draw; two sets agree in it as often as they are similar."""
        out = np.empty((len(starts), len(self.factors)), np.float32)
        log_w, low = np.log(weight), np.uint64(4095)
        hashes = W.mix(keys & np.uint64((1 << 48) - 1))
        with np.errstate(over="ignore"):
            for k, factor in enumerate(self.factors):
                h = hashes * factor
                r, beta = self.r[(h >> np.uint64(52)).view(np.int64)], self.beta[((h >> np.uint64(40)) & low).view(np.int64)]
                t = np.floor(log_w / r + beta)
                out[:, k] = np.minimum.reduceat(self.log_c[((h >> np.uint64(28)) & low).view(np.int64)] - r * (t - beta + 1), starts)
        return out


def signatures(docs: DataFrame, sketch: np.ndarray, documents: int) -> DataFrame:
    """Per document with a word: a hash of all its words, their number, and its signature."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = WeightedSampler(BANDS * ROWS)
        for batch in batches:
            for piece in _slices(batch):
                w = W.words(piece.column("text"))
                n = np.diff(w.bounds)
                some = np.flatnonzero(n)
                if not len(some):
                    continue
                place = np.arange(len(w.hashes)) - np.repeat(w.bounds[:-1], n)
                content = np.add.reduceat(W.mix(w.hashes + W.mix(place.astype(np.uint64))), w.bounds[:-1][some])
                keys, counts = runs(w)
                starts = np.flatnonzero(np.r_[True, np.diff(keys >> np.uint64(48)) > 0])
                drawn = np.concatenate([sample(keys[a:b], weights(keys[a:b], counts[a:b], sketch, documents), starts[i: i + 64] - a)
                                        for i in range(0, len(starts), 64)
                                        for a, b in [(starts[i], starts[i + 64] if i + 64 < len(starts) else len(keys))]])
                yield pa.RecordBatch.from_arrays([piece.column("doc_id").take(pa.array(some)), pa.array(content.view(np.int64)), pa.array(n[some]),
                                                  pa.ListArray.from_arrays(np.arange(0, drawn.size + 1, drawn.shape[1], dtype=np.int32), drawn.view(np.int32).ravel())],
                                                 ["doc_id", "content", "n_words", "signature"])
    return docs.select("doc_id", "text").mapInArrow(W.tidy(sign), "doc_id long, content long, n_words long, signature array<int>")


def candidates(signed: DataFrame, together: int) -> DataFrame:
    """Pairs of a document and the first one that agrees with it in ``together`` bands, alike enough by their signatures."""
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(F.slice("signature", i * ROWS + 1, ROWS)))
    chosen = F.array(*[F.array(*map(F.lit, c)) for c in combinations(range(BANDS), together)])
    keys = F.transform(chosen, lambda c: F.xxhash64(c, F.transform(c, lambda i: F.get("bands", i))))
    members = signed.select("doc_id", bands.alias("bands")).select("doc_id", F.explode(keys).alias("key"))
    first = members.groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    pairs = members.join(first, "key").where("doc_id > first").select("doc_id", "first").distinct()
    own = signed.select("doc_id", "signature")
    same = F.size(F.filter(F.zip_with("signature", "other", lambda a, b: a == b), lambda x: x))
    return (pairs.join(own, "doc_id").join(own.select(F.col("doc_id").alias("first"), F.col("signature").alias("other")), "first")
            .where(same >= BANDS * ROWS // 2).select("doc_id", "first"))


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two ascending sets with weights, or the plain one where that is larger."""
    at = np.minimum(np.searchsorted(b[0], a[0]), len(b[0]) - 1)
    both = b[0][at] == a[0]
    shared = float(np.minimum(a[1][both], b[1][at[both]]).sum())
    union = float(a[1].sum()) + float(b[1].sum()) - float((a[1][both] + b[1][at[both]]).sum()) + float(np.maximum(a[1][both], b[1][at[both]]).sum())
    return max(shared / union, both.sum() / (len(a[0]) + len(b[0]) - both.sum()))


def verify(pairs: DataFrame, texts: DataFrame, sketch: np.ndarray, documents: int) -> DataFrame:
    """``pairs`` with the similarity of their texts."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple[str | None, tuple] = (None, ())

        def weighed(text: str) -> tuple[np.ndarray, np.ndarray]:
            keys, counts = runs(W.words(pa.array([text])))
            return keys, weights(keys, counts, sketch, documents)
        for batch in batches:
            found = []
            for a, b in zip(batch.column("text"), batch.column("other")):
                b = b.as_py()
                if b != last[0]:
                    last = (b, weighed(b))
                found.append(similarity(weighed(a.as_py()), last[1]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("first"), pa.array(found, pa.float64())], ["doc_id", "first", "similarity"])
    joined = pairs.join(texts, "doc_id").join(texts.select(F.col("doc_id").alias("first"), F.col("text").alias("other")), "first")
    return joined.select("doc_id", "first", "text", "other").mapInArrow(W.tidy(compare), "doc_id long, first long, similarity double")


def rare_runs(texts: DataFrame, sketch: np.ndarray, documents: int, threshold: float) -> DataFrame:
    """The runs of every text that can be the rarest one it shares with a text of at least ``threshold`` similarity.

    Runs are ordered from rare to frequent, alike in all texts.  ``size`` and ``weight`` are those of the whole
    text, ``size_left`` and ``weight_left`` those of the run and all after it, the most that can be shared from there on.
    """
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in _slices(batch):
                keys, counts = runs(W.words(piece.column("text")))
                if not len(keys):
                    continue
                doc = keys >> np.uint64(48)
                order = np.argsort((doc << np.uint64(48)) | sketch[_counter(keys)].astype(np.uint64), kind="stable")
                weight = weights(keys, counts, sketch, documents)[order].astype(np.float64)
                starts = np.flatnonzero(np.r_[True, np.diff(doc) > 0])
                size = np.diff(np.r_[starts, len(keys)])
                total = np.add.reduceat(weight, starts)
                before = np.cumsum(weight) - weight
                weight_left = np.repeat(total + before[starts], size) - before
                size_left = np.repeat(starts + size, size) - np.arange(len(keys))
                size, total = np.repeat(size, size), np.repeat(total, size)
                at = np.flatnonzero((size_left >= threshold * size - ROUNDING) | (weight_left >= threshold * total - ROUNDING))
                row = pa.array(doc[at].astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id").take(row), piece.column("class_id").take(row), pa.array((keys[order][at] << np.uint64(16)).view(np.int64)),
                     *[pa.array(x[at].astype(np.float64)) for x in (size, size_left, total, weight_left)]],
                    ["doc_id", "class_id", "run", "size", "size_left", "weight", "weight_left"])
    return texts.select("doc_id", "class_id", "text").mapInArrow(
        W.tidy(select), "doc_id long, class_id long, run long, size double, size_left double, weight double, weight_left double")


def missed_pairs(spark: SparkSession, texts: DataFrame, sketch: np.ndarray, documents: int, threshold: float) -> DataFrame:
    """All pairs of ``texts`` with different ``class_id`` that can be similar by the rare runs they share."""
    rare = persist_table(spark, rare_runs(texts, sketch, documents, threshold), "rare-runs")
    across = rare.groupBy("run").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low < high").select("run")
    shared = persist_table(spark, rare.join(across, "run", "left_semi"), "shared-runs")
    a, b = shared.alias("a"), shared.alias("b")
    # Similar to a degree t means to share t / (1 + t) of both sizes together.
    enough = [F.least(f"a.{x}_left", f"b.{x}_left") >= threshold / (1 + threshold) * (F.col(f"a.{x}") + F.col(f"b.{x}")) - ROUNDING for x in ("size", "weight")]
    pairs = a.join(b, (F.col("a.run") == F.col("b.run")) & (F.col("a.class_id") < F.col("b.class_id")) & (enough[0] | enough[1]))
    return pairs.select(F.greatest("a.doc_id", "b.doc_id").alias("doc_id"), F.least("a.doc_id", "b.doc_id").alias("first")).distinct()


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest id (``class_id``) that each linked ``doc_id`` is connected with.

    Every round points all neighbours of a document at the smallest of them, first the larger, then the
    smaller ones, until nothing changes; the number of rounds grows with the logarithm of a chain's length.
    """
    def star(edges: DataFrame, larger: bool) -> DataFrame:
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        least = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        moved = near.join(least, "a")
        if larger:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b"))).where("a > b").distinct()
    edges = persist_table(spark, links.select(F.greatest("doc_id", "first").alias("a"), F.least("doc_id", "first").alias("b")).where("a > b").distinct(), "links")
    state = None
    while True:
        edges = persist_table(spark, star(star(edges, True), False), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("class_id"))
        state = now


def compare_pairs(spark: SparkSession, pairs: DataFrame, docs: DataFrame, sketch: np.ndarray, documents: int) -> DataFrame:
    """``pairs`` with the similarity of their texts, which are looked up in ``docs``."""
    ids = pairs.select("doc_id").unionByName(pairs.select(F.col("first").alias("doc_id"))).distinct()
    ids = persist_table(spark, ids, "candidate-ids")
    wanted = F.broadcast(ids) if ids.count() <= SENT_IDS else ids
    texts = persist_table(spark, docs.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "candidate-texts")
    return persist_table(spark, verify(pairs, texts, sketch, documents), "similarities")


def group_near_duplicates(spark: SparkSession, docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per document: ``class_id``, the smallest id of its group, and ``n_links``, links found to other texts."""
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    documents = docs.count()
    sketch = document_frequencies(docs.select("text"))
    signed = persist_table(spark, signatures(docs, sketch, documents), "signatures")
    copies = persist_table(spark, signed.groupBy("content", "n_words").agg(F.min("doc_id").alias("first")), "copies")
    single = persist_table(spark, signed.join(copies.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "distinct-texts")
    links, open_ = None, single
    for together in (1, 2, 3):
        pairs = persist_table(spark, candidates(open_, together), "candidates")
        if links is not None:
            pairs = pairs.join(links, ["doc_id", "first"], "left_anti")
        found = compare_pairs(spark, pairs, docs, sketch, documents)
        links = found if links is None else links.unionByName(found)
        # What differs from the first of its band may still be like others there.
        failed = found.where(F.col("similarity") < threshold).select("doc_id").distinct()
        if not failed.head(1):
            break
        open_ = single.join(failed, "doc_id", "left_semi")
    links = links.where(F.col("similarity") >= threshold)
    classes = components(spark, links)
    grouped = single.select("doc_id").join(classes, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
    grouped = persist_table(spark, grouped, "text-groups")
    grouped = F.broadcast(grouped) if grouped.count() <= SENT_IDS else grouped
    pairs = persist_table(spark, missed_pairs(spark, docs.join(grouped, "doc_id"), sketch, documents, threshold), "candidates")
    if pairs.head(1):
        found = compare_pairs(spark, pairs, docs, sketch, documents)
        found = found.where(F.col("similarity") >= threshold)
        links = links.unionByName(found)
        classes = components(spark, classes.withColumnRenamed("class_id", "first").unionByName(found.drop("similarity")))
    degree = links.select("doc_id").unionByName(links.select(F.col("first").alias("doc_id"))).groupBy("doc_id").agg(F.count("*").alias("n_links"))
    texts = persist_table(spark, copies.join(classes.withColumnRenamed("doc_id", "first"), "first", "left").join(degree.withColumnRenamed("doc_id", "first"), "first", "left")
                          .select("content", "n_words", F.coalesce("class_id", "first").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")), "text-classes")
    placed = signed.select("doc_id", "content", "n_words").join(texts, ["content", "n_words"]).groupBy("doc_id").agg(F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links"))
    return docs.select("doc_id").distinct().join(placed, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
