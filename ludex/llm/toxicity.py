"""A convolutional classifier for toxic texts.

Words are embedded by hashing: the rows of a fixed table that a word, its first
four and its first six bytes lead to are added up, so inflected forms share
most of their embedding.  Filters over one, two and three words slide over the
whole text, and the largest value of each goes into a logistic output.  Tasks
train the network on all labelled documents, each on a part of them, and put
their changes together after every round.  Its scores are then calibrated for
each language, as told from the text itself: the threshold that parts the
classes best there becomes ``THRESHOLD``.

Null and empty texts get the score of a text without any known word.  Repeated
rows are scored alike.  Documents with several labels are toxic if one says so.
Without labels of both kinds, or any word that occurs in several labelled texts,
every score is 0.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm import language_id
from ludex.llm import words as W
from ludex.plans.store import persist_table

THRESHOLD = 0.3
WIDTHS = (1, 2, 3)
PREFIXES = (4, 6)
ROWS, DIM, FILTERS = 1 << 18, 8, 4
PAD = max(WIDTHS)
#: Bytes of text scored at once; each word takes some 300 bytes meanwhile.
SCORED = 1 << 19
#: Slope of the activation below zero.
LEAK = np.float32(0.1)
#: Keys of words and their beginnings that a network knows.
KNOWN = 1 << 19
#: Documents that one network is trained on before it is put together with the others.
PART = 6000
#: The numbers of a network are added up in so many blocks.
BLOCKS = 16
CHANGES = "block int, moved binary, parts binary"


def features(w: W.Words) -> np.ndarray:
    """Per word, the keys of the whole word and of its first bytes; 0 where it is too short."""
    out = [w.hashes]
    length = w.ends - w.starts
    data = np.r_[w.data, np.zeros(max(PREFIXES), np.uint8)]
    for i, n in enumerate(PREFIXES, 1):
        key = np.full(len(length), i, np.uint64)
        for j in range(n):
            key = (key << np.uint64(8)) | data[w.starts + j]
        out.append(np.where(length >= n, W.mix(key), np.uint64(0)))
    return np.stack(out, 1)


@dataclass
class Network:
    known: np.ndarray
    table: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    offset: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)
    default: float = 0.0

    def embed(self, keys: np.ndarray) -> np.ndarray:
        """Sums of the table's rows; keys that training did not meet often enough add nothing."""
        return self.vectors()[self.places(keys)].sum(1)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Where the keys are among the known ones; -1 for others."""
        if not len(self.known):
            return np.full(keys.shape, -1, np.int32)
        at = np.minimum(np.searchsorted(self.known, keys), len(self.known) - 1)
        return np.where(self.known[at] == keys, at, -1).astype(np.int32)

    def numbers(self) -> np.ndarray:
        """All that training changes, in one row."""
        return np.concatenate([self.table.ravel(), *[f.ravel() for f in self.filters], self.bias, self.out, [self.offset]]).astype(np.float32)

    def with_numbers(self, numbers: np.ndarray) -> Network:
        shapes = [self.table.shape, *[f.shape for f in self.filters], self.bias.shape, self.out.shape]
        table, *filters, bias, out = (x.reshape(shape) for x, shape in zip(np.split(numbers, np.cumsum([np.prod(shape) for shape in shapes])), shapes))
        return Network(self.known, table, filters, bias, out, float(numbers[-1]))

    def rows(self) -> tuple[np.ndarray, np.ndarray]:
        """Two rows per known key, so that keys which share one still differ."""
        return (self.known % np.uint64(ROWS)).astype(np.int64), (self.known >> np.uint64(40)).astype(np.int64) % ROWS

    def vectors(self) -> np.ndarray:
        if not hasattr(self, "_vectors"):
            a, b = self.rows()
            self._vectors = np.concatenate([self.table[a] + self.table[b], np.zeros((1, DIM), np.float32)])
        return self._vectors

    def convolve(self, x: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Values of all filters at all places of padded documents, the padding's last places excluded."""
        values = []
        for width, f in zip(WIDTHS, self.filters):
            part = x @ f[0]
            for j in range(1, width):
                part[:-j] += x[j:] @ f[j]
            values.append(part)
        values = np.concatenate(values, 1)
        for j in range(1, PAD):
            values[bounds[1:] - j] = -np.inf
        return values

    def logits(self, keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        x, bounds = padded(self.embed(keys), bounds)
        top = np.maximum.reduceat(self.convolve(x, bounds), bounds[:-1], 0)
        return leaky(top + self.bias) @ self.out + self.offset


def leaky(x: np.ndarray) -> np.ndarray:
    return np.where(x > 0, x, LEAK * x)


def padded(x: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every document followed by PAD empty places."""
    n = len(bounds) - 1
    out = np.zeros((len(x) + PAD * n, x.shape[1]), x.dtype)
    out[np.arange(len(x)) + PAD * np.repeat(np.arange(n), np.diff(bounds))] = x
    return out, bounds + PAD * np.arange(n + 1)


def begin(keys: np.ndarray, texts: np.ndarray, toxic: np.ndarray, totals: tuple[int, int], seed: int = 5) -> Network:
    """An untrained network that knows ``keys`` (ascending), each in so many ``texts``, ``toxic`` ones among them.

    ``totals`` are the numbers of clean and of toxic texts.
    """
    random = np.random.default_rng(seed)
    net = Network(keys, random.normal(0, 0.02, (ROWS, DIM)).astype(np.float32),
                  [random.normal(0, 0.2, (w, DIM, FILTERS)).astype(np.float32) for w in WIDTHS],
                  np.full(FILTERS * len(WIDTHS), -1, np.float32), np.full(FILTERS * len(WIDTHS), 0.5, np.float32), -1.0)
    # The first dimension starts as the log odds of meeting a word in toxic texts.
    odds = np.log((toxic + 0.5) / (totals[1] + 1)) - np.log((texts - toxic + 0.5) / (totals[0] + 1))
    np.add.at(net.table[:, 0], np.stack(net.rows(), 1).ravel(), np.repeat(np.clip(odds, -3, 3) / 4, 2).astype(np.float32))
    for f in net.filters:
        f[:, 0] = 0.5
    return net


def train(net: Network, places: list[np.ndarray], labels: np.ndarray, epochs: int, batch: int = 32, rate: float = 0.02, seed: int = 5) -> None:
    """Improve ``net`` by documents given as the places of their words' keys among the known ones, -1 for others."""
    random, rows = np.random.default_rng(seed), np.stack(net.rows(), 1)
    moments = {i: [np.zeros_like(a), np.zeros_like(a)] for i, a in enumerate((*net.filters, net.bias, net.out))}
    squares, step = np.full(ROWS, 1e-4, np.float32), 0
    for _ in range(epochs):
        order = random.permutation(len(places))
        for i in range(0, len(order), batch):
            own = order[i: i + batch]
            y = labels[own]
            ids = np.concatenate([places[d] for d in own])
            bounds = np.r_[0, np.cumsum([len(places[d]) for d in own])]
            used = np.where(ids[..., None] >= 0, rows[ids], ROWS)
            table = net.table
            x = np.where((ids >= 0)[..., None], table[rows[ids, 0]] + table[rows[ids, 1]], np.float32(0)).sum(1)
            x, ends = padded(x, bounds)
            used, _ = padded(used.reshape(len(ids), -1) + 1, bounds)
            values = net.convolve(x, ends)
            top = np.stack([a + values[a:b].argmax(0) for a, b in zip(ends[:-1], ends[1:])])
            hidden = leaky(np.take_along_axis(values, top, 0) + net.bias)
            error = (1 / (1 + np.exp(-(hidden @ net.out + net.offset))) - y).astype(np.float32) / len(own)
            back = np.where(hidden > 0, np.float32(1), LEAK) * error[:, None] * net.out
            grads = []
            touched, change = [], []
            for k, (width, f) in enumerate(zip(WIDTHS, net.filters)):
                part = slice(k * FILTERS, (k + 1) * FILTERS)
                g = np.zeros_like(f)
                for j in range(width):
                    at = top[:, part] + j
                    g[j] = np.einsum("bfd,bf->df", x[at], back[:, part])
                    touched.append(used[at].reshape(-1, used.shape[1]))
                    change.append((back[:, part, None] * f[j].T).reshape(-1, DIM))
                grads.append(g)
            grads += [back.sum(0), hidden.T @ error]
            step += 1
            for k, (a, g) in enumerate(zip((*net.filters, net.bias, net.out), grads)):
                m = moments[k]
                m[0][...] = 0.9 * m[0] + 0.1 * g
                m[1][...] = 0.999 * m[1] + 0.001 * g * g
                a -= rate * 0.5 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-6)
            net.offset -= rate * float(error.sum())
            touched, change = np.concatenate(touched), np.concatenate(change)
            row = touched.ravel() - 1
            change = np.repeat(change, touched.shape[1], 0)[(row >= 0) & (row < ROWS)]
            row = row[(row >= 0) & (row < ROWS)]
            np.add.at(squares, row, (change**2).mean(1))
            np.add.at(net.table, row, -rate * change / np.sqrt(squares[row])[:, None])


def best_threshold(values: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the gap between neighbouring ``values`` that leaves the fewest errors, the widest of equals.

    Each value was the score of so many clean and toxic texts.
    """
    order = np.argsort(values)
    s, clean, toxic = values[order], clean[order], toxic[order]
    if len(s) < 2:
        return float(s[0])
    errors = np.cumsum(toxic)[:-1] + np.cumsum(clean[::-1])[::-1][1:]
    best = min(range(len(s) - 1), key=lambda i: (errors[i], s[i] - s[i + 1]))
    return float((s[best] + s[best + 1]) / 2)


def known_keys(texts: DataFrame, totals: tuple[int, int], least: int = 3) -> Network:
    """An untrained network that knows the ``KNOWN`` keys, of those in ``least`` texts or more, that tell most about the label."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in W.pieces(batch):
                w = W.words(piece.column("text"))
                keys = features(w)
                seen = [np.unique(keys[a:b]) for a, b in zip(w.bounds, w.bounds[1:])]
                every, place, n = np.unique(np.concatenate(seen), return_inverse=True, return_counts=True)
                toxic = np.bincount(place, np.repeat(piece.column("toxic").to_numpy(), [len(k) for k in seen]), len(every))
                yield pa.RecordBatch.from_arrays([pa.array(every.view(np.int64)), pa.array(n), pa.array(toxic.astype(np.int64))], ["key", "texts", "toxic"])
    share = totals[1] / sum(totals)
    found = (texts.select("toxic", "text").mapInArrow(W.tidy(count), "key long, texts long, toxic long").where("key <> 0")
             .groupBy("key").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")).where(F.col("texts") >= least)
             .orderBy((F.pow(F.col("toxic") - F.col("texts") * share, F.lit(2)) / F.col("texts")).desc(), "key").limit(KNOWN).toArrow())
    keys = found["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return begin(keys[order], found["texts"].to_numpy()[order], found["toxic"].to_numpy()[order], totals)


def train_together(texts: DataFrame, net: Network, epochs: int) -> Network:
    """``net`` after ``epochs`` passes over all ``texts``, which tasks make over ``PART`` of them at a time.

    Every part starts from ``net``; each number then moves by the mean of the changes that parts made to it.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, labels = [], []

        def change() -> Iterator[pa.RecordBatch]:
            own = pickle.loads(pickle.dumps(net))
            train(own, places, np.array(labels, np.float32), epochs)
            moved = own.numbers() - net.numbers()
            yield _blocks(range(BLOCKS), np.array_split(moved, BLOCKS), np.array_split((moved != 0).astype(np.float32), BLOCKS))

        for batch in batches:
            for piece in W.pieces(batch):
                w = W.words(piece.column("text"))
                at = net.places(features(w))
                places += [at[a:b].copy() for a, b in zip(w.bounds, w.bounds[1:])]
                labels += piece.column("toxic").to_pylist()
                if len(labels) >= PART:
                    yield from change()
                    places, labels = [], []
        if labels:
            yield from change()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, moved, parts in zip(*(c.to_pylist() for c in batch.columns)):
                total[block] = total.get(block, 0) + np.stack([np.frombuffer(x, np.float32) for x in (moved, parts)])
        if total:
            yield _blocks(total, *zip(*total.values()))

    found = texts.select("toxic", "text").mapInArrow(W.tidy(learn), CHANGES).repartition("block").mapInArrow(add, CHANGES).collect()
    moved, parts = (np.concatenate([np.frombuffer(r[i], np.float32) for r in sorted(found)]) for i in (1, 2))
    return net.with_numbers(net.numbers() + moved / np.maximum(parts, 1))


def _blocks(blocks, moved, parts) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(blocks), pa.int32()), *[pa.array([x.tobytes() for x in of], pa.binary()) for of in (moved, parts)]], ["block", "moved", "parts"])


def calibrate(texts: DataFrame, net: Network, languages: language_id.Languages) -> None:
    """Set the thresholds of ``net`` by its scores of all ``texts``, counted in steps of a thousandth."""
    names = languages.names

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in W.pieces(batch, size=SCORED):
                w = W.words(piece.column("text"))
                place = languages.predict(w)[0] if names else np.zeros(piece.num_rows, np.int64)
                logit = np.round(net.logits(features(w), w.bounds).astype(float), 3)
                yield pa.RecordBatch.from_arrays([pa.array(place.astype(np.int64)), pa.array(logit), piece.column("toxic")], ["lang", "logit", "toxic"])
    found = (texts.select("toxic", "text").mapInArrow(W.tidy(scored), "lang long, logit double, toxic int").groupBy("lang", "logit")
             .agg(F.count_if(F.col("toxic") == 0).alias("clean"), F.count_if(F.col("toxic") == 1).alias("toxic")).toPandas())
    every = found.groupby("logit", as_index=False)[["clean", "toxic"]].sum()
    net.default = best_threshold(*every.to_numpy().T)
    for k, own in found.groupby("lang"):
        if names and own[["clean", "toxic"]].sum().min() >= 20:
            net.thresholds[names[k]] = best_threshold(*own[["logit", "clean", "toxic"]].to_numpy().T)


def fit(docs: DataFrame, labels: DataFrame, languages: language_id.Languages, epochs: int = 6, rounds: int = 3) -> Network | None:
    """Train on all documents with a label in ``labels`` (doc_id, toxic); a fifth of them sets the thresholds instead."""
    labels = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    held = F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(5)) == 0
    spark, rows = docs.sparkSession, docs.select("doc_id", "text").join(labels, "doc_id").select("toxic", held.alias("held"), "text")
    # Dealt out evenly, so that each part has texts of all kinds.
    parts = max(1, round(labels.count() / PART))
    texts = persist_table(spark, rows.repartition(parts), "labelled-texts")
    sizes = {(r.held, r.toxic): r["count"] for r in texts.groupBy("held", "toxic").count().collect()}
    if {toxic for _, toxic in sizes} != {0, 1}:
        return None
    learned = tested = texts
    if len(sizes) == 4:
        learned, tested = texts.where("not held"), texts.where("held")
    else:
        sizes = {(False, y): sum(n for (_, toxic), n in sizes.items() if toxic == y) for y in (0, 1)}
    net = known_keys(learned, (sizes[False, 0], sizes[False, 1]))
    if not len(net.known):
        return None
    # A single part has nobody to agree with.
    for _ in range(rounds if parts > 1 else 1):
        net = train_together(learned, net, epochs // rounds if parts > 1 else epochs)
    calibrate(tested, net, languages)
    return net


def score(docs: DataFrame, net: Network | None, languages: language_id.Languages, keep: tuple[str, ...] = ("doc_id",), name: str = "score") -> DataFrame:
    """The ``keep`` columns with a score from 0 to 1 called ``name``; toxic from THRESHOLD on."""
    if net is None:
        return docs.select(*keep, F.lit(0.0).alias(name))
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    limits = np.array([net.thresholds.get(n, net.default) for n in languages.names] or [net.default])
    shift = np.log(THRESHOLD / (1 - THRESHOLD))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in W.pieces(batch, size=SCORED):
                w = W.words(piece.column("text"))
                place = languages.predict(w)[0] if languages.names else np.zeros(piece.num_rows, np.int64)
                logit = net.logits(features(w), w.bounds) - limits[place] + shift
                yield pa.RecordBatch.from_arrays([*[piece.column(c) for c in keep], pa.array(1 / (1 + np.exp(-logit.clip(-500, 500).astype(float))))], [*keep, name])
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(W.tidy(of), f"{schema}, `{name}` double")
