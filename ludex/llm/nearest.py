"""Approximate nearest neighbours by inner product.

Distinct vectors are dealt to shards by a hash.  Each shard gets a hierarchical
navigable small-world graph, stored as flat neighbour arrays in the shared
folder.  Queries go to every shard in blocks and the shards' results are merged.
The graphs are walked in single precision; results are scored in double
precision on the original vectors.

Vectors that are null or zero, or hold a null or a number that is not finite,
take no part; nor do vectors meet others of another length.  Of copies, only
the smallest ids can be among the nearest, and just those are kept.  An empty
table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.llm.shared_arrays import map_array, write_arrays
from ludex.plans.store import persist_table
from ludex.session import scratch_path

#: Neighbours per node above the lowest layer (twice as many there), and the nodes of a layer per node of the next.
LINKS, FANOUT = 16, 16
#: Nodes whose neighbourhoods are open at once while a graph is built and searched.
BUILD_BEAM, SEARCH_BEAM = 64, 128
BATCH = 512


def select(near: np.ndarray, likeness: np.ndarray, x: np.ndarray, width: int) -> np.ndarray:
    """Of candidates in falling likeness, those nearer to the node than to one already taken; the rest fill up."""
    v = x[np.maximum(near, 0)]
    among = v @ v.transpose(0, 2, 1)
    valid, taken = near >= 0, np.zeros(near.shape, bool)
    nearest = np.full(near.shape, -np.inf, np.float32)
    for j in range(near.shape[1]):
        keep = valid[:, j] & (taken.sum(1) < width) & (nearest[:, j] < likeness[:, j])
        taken[:, j] = keep
        nearest = np.where(keep[:, None], np.maximum(nearest, among[:, j]), nearest)
    order = np.argsort(np.where(taken, 0, np.where(valid, 1, 2)), 1, kind="stable")[:, :width]
    out = np.take_along_axis(near, order, 1)
    return np.pad(out, ((0, 0), (0, width - out.shape[1])), constant_values=-1)


def walk(x: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Beam search of many queries at once: the ``beam`` best nodes found, best first, -1 where there are fewer."""
    q = np.arange(len(queries))
    nodes = np.full((len(q), beam), -1, np.int64)
    likeness = np.full((len(q), beam), -np.inf, np.float32)
    nodes[:, 0], likeness[:, 0] = entry, np.einsum("qd,qd->q", x[entry], queries)
    closed = np.zeros((len(q), beam), bool)
    seen = np.zeros((len(q), len(links) + 1), bool)
    seen[q, entry] = True
    step = min(4, beam)
    while len(q):
        open_ = np.where(closed | (nodes[q] < 0), np.inf, np.arange(beam))
        pick = np.argsort(open_, 1)[:, :step]
        live = np.take_along_axis(open_, pick, 1) < np.inf
        going = live.any(1)
        q, closed, seen, pick, live = q[going], closed[going], seen[going], pick[going], live[going]
        if not len(q):
            break
        np.put_along_axis(closed, pick, np.take_along_axis(closed, pick, 1) | live, 1)
        near = np.where(live[..., None], links[np.take_along_axis(nodes[q], pick, 1)], -1).reshape(len(q), -1)
        rows = np.arange(len(q))[:, None]
        near = np.where(seen[rows, near], -1, near)
        seen[rows, near] = True
        seen[:, -1] = False
        # A node reached from two sides is kept once.
        near.sort(1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        found = np.where(near >= 0, np.einsum("qmd,qd->qm", x[np.maximum(near, 0)], queries[q]), -np.inf).astype(np.float32)
        every, score = np.concatenate([nodes[q], near], 1), np.concatenate([likeness[q], found], 1)
        order = np.argsort(-score, 1, kind="stable")[:, :beam]
        nodes[q], likeness[q] = np.take_along_axis(every, order, 1), np.take_along_axis(score, order, 1)
        closed = np.take_along_axis(np.concatenate([closed, np.zeros(near.shape, bool)], 1), order, 1)
    return nodes, likeness


def descend(x: np.ndarray, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """The node from which to enter the layer below ``layers``, which are given from the top."""
    entry = np.zeros(len(queries), np.int64)
    for links in layers:
        entry = walk(x, links, queries, entry, 4)[0][:, 0]
    return entry


def build(x: np.ndarray) -> list[np.ndarray]:
    """Neighbour arrays of all layers, from the top; each layer holds the first nodes of the one below.

    ``x`` must be in random order, which makes those nodes a random choice.
    """
    sizes = [len(x)]
    while sizes[-1] > FANOUT * 4:
        sizes.append(-(-sizes[-1] // FANOUT))
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        width = LINKS * 2 if size == len(x) else LINKS
        links, done = np.full((size, width), -1, np.int32), 0
        while done < size:
            new = np.arange(done, min(size, done + max(BATCH // 4, min(BATCH, done))))
            own = x[new]
            likeness = own @ own.T
            # Within a batch, nodes see only earlier ones; later ones link back.
            likeness[np.triu_indices(len(new))] = -np.inf
            top = np.argsort(-likeness, 1)[:, :BUILD_BEAM // 2]
            score = np.take_along_axis(likeness, top, 1)
            near = np.where(score > -np.inf, new[top], -1)
            if done:
                entry = descend(x, layers, own)
                found, value = walk(x, links[:done], own, np.where(entry < done, entry, 0), BUILD_BEAM)
                near, score = np.concatenate([near, found], 1), np.concatenate([score, value], 1)
                order = np.argsort(-score, 1, kind="stable")
                near, score = np.take_along_axis(near, order, 1), np.take_along_axis(score, order, 1)
            chosen = select(near, score, x, LINKS)
            links[new, :LINKS] = chosen
            _link_back(x, links, np.repeat(new, LINKS)[chosen.ravel() >= 0], chosen.ravel()[chosen.ravel() >= 0])
            done = int(new[-1]) + 1
        layers.append(links)
    return layers


def _link_back(x: np.ndarray, links: np.ndarray, source: np.ndarray, target: np.ndarray) -> None:
    """Offer each source to its target, which keeps a varied choice of all it knows."""
    value = np.einsum("nd,nd->n", x[source], x[target])
    order = np.lexsort((-value, target))
    source, target = source[order], target[order]
    nodes, first, count = np.unique(target, return_index=True, return_counts=True)
    width = links.shape[1]
    place = np.arange(len(target)) - np.repeat(first, count)
    offered = np.full((len(nodes), min(width, int(count.max(initial=1)))), -1, np.int64)
    row = np.repeat(np.arange(len(nodes)), count)
    some = place < offered.shape[1]
    offered[row[some], place[some]] = source[some]
    for i in range(0, len(nodes), BATCH):
        part = nodes[i: i + BATCH]
        near = np.concatenate([links[part], offered[i: i + BATCH]], 1)
        score = np.where(near >= 0, np.einsum("nmd,nd->nm", x[np.maximum(near, 0)], x[part]), -np.inf).astype(np.float32)
        order = np.argsort(-score, 1, kind="stable")
        links[part] = select(np.take_along_axis(near, order, 1), np.take_along_axis(score, order, 1), x, width)


def usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def search(spark: SparkSession, vectors: DataFrame, queries: Column, k: int = 20, shard_size: int = 200_000, least_shards: int = 6) -> DataFrame:
    """The ``k`` nearest others of the rows for which ``queries`` holds: query_id, rank, vec_id and score."""
    vectors = persist_table(spark, vectors.where(usable(F.col("embedding"))).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("v"), F.coalesce(queries, F.lit(False)).alias("asks")), "vectors")
    copy = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    distinct = persist_table(spark, vectors.withColumn("copy", copy).where(F.col("copy") <= k + 1)
                             .groupBy("v").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "distinct-vectors")
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, v: a + v * v))
    sizes = {r.size: r for r in distinct.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n"), F.max(norm).alias("norm")).collect()}
    folder = scratch_path(spark, "vector-graphs")
    shards = {d: max(least_shards, -(-r.n // shard_size)) for d, r in sizes.items()}
    count = F.element_at(F.create_map(*[F.lit(x) for item in shards.items() for x in item]), F.size("v")) if shards else F.lit(1)

    def store(table: pa.Table) -> pa.Table:
        size, shard = table["size"][0].as_py(), table["shard"][0].as_py()
        x = table["v"].combine_chunks().flatten().to_numpy().reshape(-1, size)
        ids = np.full((len(x), k + 1), -1, np.int64)
        for i, own in enumerate(table["ids"].to_pylist()):
            ids[i, : len(own)] = own
        order = np.random.default_rng(3).permutation(np.argsort(ids[:, 0]))
        x, ids = x[order], ids[order]
        # One more dimension gives all vectors the same length, so that the nearest by angle has the largest product.
        even = np.c_[x, np.sqrt(np.maximum(0, sizes[size].norm ** 2 - (x * x).sum(1)))].astype(np.float32)
        layers = build(even / np.float32(sizes[size].norm))
        write_arrays(f"{folder}/{size}", shard, vectors=x, ids=ids, **{f"layer{i}": a for i, a in enumerate(layers)})
        return pa.table({"size": [size], "shard": [shard], "rows": [len(x)], "layers": [len(layers)]})
    shard = F.pmod(F.xxhash64(F.element_at("ids", 1)), count).cast("int")
    graphs = {(r["size"], r.shard): r for r in distinct.select(F.size("v").alias("size"), shard.alias("shard"), "v", "ids")
              .groupBy("size", "shard").applyInArrow(store, "size long, shard long, rows long, layers long").collect()}

    def find(table: pa.Table) -> pa.Table:
        size, shard = table["size"][0].as_py(), table["shard"][0].as_py()
        graph, path = graphs[size, shard], f"{folder}/{size}"
        x = map_array(path, "vectors", shard, np.float64).reshape(-1, size)
        ids = map_array(path, "ids", shard, np.int64).reshape(-1, k + 1)
        layers = [map_array(path, f"layer{i}", shard, np.int32).reshape(-1, LINKS * (2 if i == graph.layers - 1 else 1)) for i in range(graph.layers)]
        asked = table["vec_id"].to_numpy()
        wanted = table["v"].combine_chunks().flatten().to_numpy().reshape(-1, size)
        even = np.c_[x, np.sqrt(np.maximum(0, sizes[size].norm ** 2 - (x * x).sum(1)))].astype(np.float32)
        out = []
        block = max(1, min(BATCH, (64 << 20) // len(x)))
        for i in range(0, len(asked), block):
            q = np.c_[wanted[i: i + block], np.zeros(len(wanted[i: i + block]))].astype(np.float32)
            near, _ = walk(even, layers[-1], q, descend(even, layers[:-1], q), max(SEARCH_BEAM, 2 * k))
            row, place = np.nonzero(near >= 0)
            node = near[row, place]
            score = (x[node] * wanted[i + row]).sum(1)
            copies = ids[node]
            row, score = np.repeat(row, k + 1), np.repeat(score, k + 1)
            other = (copies.ravel() >= 0) & (copies.ravel() != asked[i + row])
            row, score, vec = row[other], score[other], copies.ravel()[other]
            order = np.lexsort((vec, -score, row))
            row, score, vec = row[order], score[order], vec[order]
            best = np.arange(len(row)) - np.searchsorted(row, row) < k
            out.append((asked[i + row[best]], vec[best], score[best]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))
    if not graphs:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    asks = vectors.where("asks").select("vec_id", "v", F.size("v").alias("size"), F.explode(F.sequence(F.lit(0), (count - 1).cast("int"))).alias("shard"))
    there = F.array(*[F.struct(F.lit(int(a)).alias("size"), F.lit(int(b)).alias("shard")) for a, b in graphs])
    asks = asks.where(F.array_contains(there, F.struct("size", "shard")))
    merged = asks.groupBy("size", "shard", F.pmod(F.xxhash64("vec_id"), F.lit(_blocks(vectors))).alias("block")).applyInArrow(find, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return merged.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _blocks(vectors: DataFrame, size: int = 4096) -> int:
    """So many blocks that a task has about ``size`` queries."""
    return max(1, vectors.where("asks").count() // size)
