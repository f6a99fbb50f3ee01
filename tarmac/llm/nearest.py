"""Approximate nearest neighbours by inner product, with one navigable graph per shard.

Distinct vectors are dealt to shards of bounded size. Each shard becomes a hierarchical navigable
small-world graph, stored in one row as flat arrays: layer by layer, every node's neighbours.
Queries are sent to all shards, a bounded number at a time, descend from the sparse top layer to
the full bottom one, and the shards' best results are merged.

Inner products are turned into distances by giving every vector one more component that brings
all of them to the same length, so long vectors do not distort the graph.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.words import mix
from tarmac.workspace import materialize

SHARD_VECTORS = 5_000
# Queries sent to the shards at a time, in components of their vectors.
QUERY_COMPONENTS = 16_000_000
# Neighbours kept per node, and candidates kept while building and while searching.
LINKS = 32
BUILD_WIDTH, SEARCH_WIDTH = 96, 256
# Each layer holds one node in so many of the layer below.
THINNING = 16
_STEP = 4
_BATCH = 512


def _search_layer(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-first search of one layer for many queries at once.

    ``entries`` holds some start nodes per query. Returns the ``width`` best nodes found per query
    and their inner products, best first; missing ones are -1 with product -inf.
    """
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, -1] = True  # the place of "no neighbour"
    seen[rows, entries] = True
    ids = np.full((len(queries), width), -1, np.int64)
    scores = np.full((len(queries), width), -np.inf, np.float32)
    k = min(width, entries.shape[1])
    ids[:, :k] = entries[:, :k]
    scores[:, :k] = np.where(entries[:, :k] >= 0, np.einsum("qkd,qd->qk", vectors[entries[:, :k]], queries), -np.inf)
    done = np.zeros((len(queries), width), bool)
    while True:
        waiting = np.where(done | (ids < 0), -np.inf, scores)
        active = np.flatnonzero(waiting.max(axis=1) > -np.inf)
        if not len(active):
            order = np.argsort(-scores, axis=1, kind="stable")
            return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)
        step = min(_STEP, width)
        pick = np.argpartition(-waiting[active], step - 1, axis=1)[:, :step]
        open_ = np.take_along_axis(waiting[active], pick, 1) > -np.inf
        done[active[:, None], pick] = True
        chosen = np.where(open_, np.take_along_axis(ids[active], pick, 1), -1)
        near = np.where(chosen[:, :, None] >= 0, links[chosen], -1).reshape(len(active), -1)
        # Two expanded nodes may share a neighbour: keep its first mention.
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near = np.where(seen[active[:, None], near], -1, near)
        seen[active[:, None], near] = True
        found = np.where(near >= 0, np.einsum("qkd,qd->qk", vectors[near], queries[active]), -np.inf)
        all_ids, all_scores = np.hstack([ids[active], near]), np.hstack([scores[active], found])
        all_done = np.hstack([done[active], np.zeros(near.shape, bool)])
        best = np.argpartition(-all_scores, width - 1, axis=1)[:, :width]
        ids[active], scores[active], done[active] = (np.take_along_axis(x, best, 1) for x in (all_ids, all_scores, all_done))


def _spread_out(vectors: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Pick up to ``LINKS`` neighbours per node, best first, that are closer to the node than to
    one another; free places go to the best of the rest."""
    n, k = ids.shape
    between = np.einsum("nid,njd->nij", vectors[ids], vectors[ids])
    kept = np.zeros((n, k), bool)
    for j in range(k):
        covered = (kept[:, :j] & (between[:, j, :j] > scores[:, j, None])).any(axis=1)
        kept[:, j] = ~covered & (ids[:, j] >= 0) & (kept.sum(axis=1) < LINKS)
    order = np.argsort(np.where(kept, 0, 1) + np.where(ids < 0, 2, 0), axis=1, kind="stable")[:, :LINKS]
    out = np.full((n, LINKS), -1, np.int64)
    out[:, : order.shape[1]] = np.take_along_axis(ids, order, 1)
    return out


def _connect(vectors: np.ndarray, links: np.ndarray, new: np.ndarray, chosen: np.ndarray) -> None:
    """Link ``new`` nodes to their ``chosen`` neighbours in both directions."""
    links[new] = chosen
    to, source = chosen.reshape(-1), np.repeat(new, chosen.shape[1])
    to, source = to[to >= 0], source[to >= 0]
    order = np.argsort(to, kind="stable")
    to, source = to[order], source[order]
    nodes, first, count = np.unique(to, return_index=True, return_counts=True)
    for at in range(0, len(nodes), _BATCH):
        own, begin, n = nodes[at : at + _BATCH], first[at : at + _BATCH], count[at : at + _BATCH]
        more = np.full((len(own), n.max()), -1, np.int64)
        column = np.arange(n.max())
        more[column < n[:, None]] = np.concatenate([source[b : b + c] for b, c in zip(begin, n)])
        options = np.hstack([links[own], more])
        options.sort(axis=1)
        options[:, 1:][options[:, 1:] == options[:, :-1]] = -1
        scores = np.where(options >= 0, np.einsum("nkd,nd->nk", vectors[options], vectors[own]), -np.inf)
        best = np.argsort(-scores, axis=1, kind="stable")[:, : 2 * LINKS]
        links[own] = _spread_out(vectors, np.take_along_axis(options, best, 1), np.take_along_axis(scores, best, 1))


def _descend(vectors: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray) -> np.ndarray:
    """Start nodes for the layer below ``layers``, found from the top down."""
    entries = np.zeros((len(queries), 1), np.int64)
    for nodes, links in layers:
        found, _ = _search_layer(vectors[: len(nodes)], links, queries, entries, 8)
        entries = np.where(found >= 0, found, found[:, :1])
    return entries


def build_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """The layers' links from the top down, one row of ``LINKS`` node numbers (or -1) per node.

    A layer holds the first nodes of the layer below, so a node has one number in all layers.
    """
    lengths = np.einsum("nd,nd->n", vectors, vectors)
    level = np.hstack([vectors, np.sqrt(np.maximum(0, lengths.max() - lengths))[:, None]]).astype(np.float32)
    sizes = [len(level)]
    while sizes[0] > THINNING * 4:
        sizes.insert(0, sizes[0] // THINNING)
    layers: list[tuple[np.ndarray, np.ndarray]] = []
    for size in sizes:
        own = level[:size]
        links = np.full((size, LINKS), -1, np.int64)
        at = 0
        while at < size:
            new = np.arange(at, min(size, at + max(64, min(_BATCH, at))))
            # Nodes that arrive together also see one another.
            peers = own[new] @ own[new].T
            np.fill_diagonal(peers, -np.inf)
            ids, scores = np.broadcast_to(new, peers.shape), peers
            if at:
                entries = np.minimum(_descend(level, layers, own[new]), at - 1)
                ids_old, scores_old = _search_layer(own[:at], links[:at], own[new], entries, BUILD_WIDTH)
                ids, scores = np.hstack([ids_old, ids]), np.hstack([scores_old, scores])
            order = np.argsort(-scores, axis=1, kind="stable")[:, :BUILD_WIDTH]
            ids, scores = np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)
            _connect(own, links, new, _spread_out(own, np.where(scores > -np.inf, ids, -1), scores))
            at = int(new[-1]) + 1
        layers.append((np.arange(size), links))
    return [links for _, links in layers]


def search_graph(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` nodes of largest inner product found per query, and those products."""
    upper = [(np.arange(len(links)), links) for links in layers[:-1]]
    ids, scores = [], []
    for at in range(0, len(queries), _BATCH):
        block = queries[at : at + _BATCH]
        found = _search_layer(vectors, layers[-1], block, _descend(vectors, upper, block), max(SEARCH_WIDTH, 2 * k))
        ids.append(found[0][:, :k])
        scores.append(found[1][:, :k])
    return np.vstack(ids), np.vstack(scores)


def _index_shard(shard: pa.Table) -> pa.Table:
    members = shard.column("id").to_numpy()
    # The first nodes make up the upper layers. They must not depend on the ids, which may follow
    # the vectors' clusters.
    order = np.argsort(mix(members.astype(np.int64).view(np.uint64)))
    vectors = np.array(shard.column("vector").to_pylist(), np.float32)[order]
    layers = [links.astype(np.int32).reshape(-1) for links in build_graph(vectors)]
    return pa.table({
        "size": pa.array([shard.column("size")[0].as_py()], pa.int32()),
        "shard": pa.array([shard.column("shard")[0].as_py()], pa.int64()),
        "members": pa.array([members[order]], pa.list_(pa.int64())),
        "vectors": pa.array([vectors.reshape(-1)], pa.list_(pa.float32())),
        "layers": pa.array([layers], pa.list_(pa.list_(pa.int32()))),
    })


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def build_index(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", k: int = 20) -> tuple[DataFrame, DataFrame]:
    """The graphs, one row per shard, and (id, ids): the ids of each distinct vector.

    Equal vectors are one node, named by its smallest id. Only its ``k`` + 1 smallest ids are
    listed, as no result of ``k`` neighbours can hold more. Null and zero vectors, and those with
    null or non-finite components, take no part. Vectors of different lengths never meet.
    """
    usable = vectors.where(_usable(F.col(vector)) & F.col(id).isNotNull()).select(F.col(id).alias("id"), F.col(vector).cast("array<float>").alias("vector"))
    nth = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    first = usable.withColumn("nth", nth).where(F.col("nth") <= k + 1)
    nodes = materialize(first.groupBy("vector").agg(F.min("id").alias("id"), F.array_sort(F.collect_list("id")).alias("ids")))
    shards = max(1, -(-nodes.count() // SHARD_VECTORS))
    dealt = nodes.select("id", "vector", F.size("vector").alias("size"), F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"))
    schema = "size int, shard bigint, members array<bigint>, vectors array<float>, layers array<array<int>>"
    return materialize(dealt.groupBy("size", "shard").applyInArrow(_index_shard, schema)), nodes.select("id", "ids")


def _search_shards(index: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """(query_id, id, score): the best ``k`` nodes of every shard for the queries ``asked``
    (query_id, query), which must be few enough to send to every task."""
    found = asked.toArrow()
    queries: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    if len(found):
        ids, vectors = found.column("query_id").to_numpy(), found.column("query").combine_chunks()
        sizes, values = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy()
        for size in np.unique(sizes):
            queries[int(size)] = ids[sizes == size], values[np.repeat(sizes == size, sizes)].reshape(-1, size)
    shared = index.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                size = batch.column("size")[i].as_py()
                if size not in shared.value:
                    continue
                members, vectors, layers = (batch.column(name)[i].values for name in ("members", "vectors", "layers"))
                members, vectors = members.to_numpy(), vectors.to_numpy().reshape(len(members), -1)
                layers = [x.values.to_numpy().reshape(-1, LINKS).astype(np.int64) for x in layers]
                ids, asked = shared.value[size]
                found, _ = search_graph(vectors, layers, asked, k)
                query, place = np.nonzero(found >= 0)
                node = found[query, place]
                score = np.einsum("nd,nd->n", vectors[node].astype(np.float64), asked[query].astype(np.float64))
                yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(members[node]), pa.array(score)], names=["query_id", "id", "score"])

    return index.mapInArrow(search, "query_id bigint, id bigint, score double")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors of largest inner product per query.

    A query never finds the row of its own id. Ranks start at 1; ties go to the smaller id. The
    score is the inner product in double precision. Queries follow the rules for vectors.
    """
    index, nodes = build_index(vectors, id, vector, k)
    asked = queries.where(_usable(F.col(vector)) & F.col(id).isNotNull()).select(F.col(id).alias("query_id"), F.col(vector).cast("array<float>").alias("query"))
    asked = materialize(asked)
    components = asked.agg(F.coalesce(F.sum(F.size("query")), F.lit(0))).first()[0]
    blocks = max(1, -(-components // QUERY_COMPONENTS))
    index = index.repartition(max(1, index.count()), "shard", "size")
    if blocks > 1:
        index = materialize(index)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    out = []
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block)
        rows = _search_shards(index, own, k + 1).join(nodes, "id").select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id <> query_id")
        best = rows.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
        out.append(materialize(best) if blocks > 1 else best)
    return reduce(DataFrame.union, out)
