"""Near-duplicate embeddings by hierarchical navigable small-world graphs, one per shard.

Every shard holds a graph over its vectors, built and searched for many vectors
at a time. Every vector is a query to every shard. Beams are widened until an
audit finds nearly all links of queries with one partner, of those with several
and of points moved as far as a link allows. A query whose whole beam links is
answered by a product with the shard, so large groups lose nothing; so are all
queries once the beam they need would cost more than that. Equal vectors stand
in the graphs once, with their number. Cosines are checked in double precision.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.llm.graph import components
from delayscope.llm.store import stored

#: Shards at least, and vectors that one shard holds about at most.
SHARDS = 8
SHARD_VECTORS = 32_768
NEIGHBOURS = 12
BUILD_BEAM = 32
#: One vector in LAYER_SHARE is also in the layer above.
LAYER_SHARE = 24
QUERY_BLOCK = 2048
#: Points that a product compares in the time in which a beam grows by one.
BEAM_COST = 512
#: Tasks that share the queries to one shard; each holds its graph.
GRAPH_COPIES = 4
AUDIT = 64
RECALL = 0.98


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaling by the largest part first keeps squares within range.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _beam(graph: np.ndarray, points: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Best `width` nodes per query, best first (-1 where fewer were reached), and their cosines."""
    n = len(queries)
    nodes = np.full((n, width), -1)
    near = np.full((n, width), -2.0, np.float32)
    nodes[:, 0] = entry
    near[:, 0] = np.einsum("qd,qd->q", points[entry], queries)
    done = np.ones((n, width), bool)
    done[:, 0] = False
    live = np.arange(n)
    while len(live):
        at = np.argmin(done[live], axis=1)
        live, at = live[~done[live, at]], at[~done[live, at]]
        if not len(live):
            break
        done[live, at] = True
        new = graph[nodes[live, at]]
        close = np.einsum("qmd,qd->qm", points[new], queries[live])
        close[(new < 0) | (new[:, :, None] == nodes[live][:, None, :]).any(axis=2)] = -2
        both = np.concatenate([near[live], close], axis=1)
        order = np.argsort(-both, axis=1, kind="stable")[:, :width]
        near[live] = np.take_along_axis(both, order, axis=1)
        nodes[live] = np.take_along_axis(np.concatenate([nodes[live], new], axis=1), order, axis=1)
        seen = np.concatenate([done[live], close <= -2], axis=1)
        done[live] = np.take_along_axis(seen, order, axis=1)
    return np.where(near > -2, nodes, -1), near


def _diverse(points: np.ndarray, own: np.ndarray, options: np.ndarray, most: int) -> np.ndarray:
    """Pick up to `most` near options per node, none nearer to a picked one than to the node."""
    options = np.where(options == own[:, None], -1, options)
    near = np.where(options >= 0, np.einsum("qmd,qd->qm", points[options], points[own]), -2)
    order = np.argsort(-near, axis=1, kind="stable")
    options, near = np.take_along_axis(options, order, axis=1), np.take_along_axis(near, order, axis=1)
    picked = np.full((len(own), most), -1)
    count = np.zeros(len(own), int)
    worst = np.full(options.shape, -2.0, np.float32)
    for k in range(options.shape[1]):
        take = np.flatnonzero((options[:, k] >= 0) & (count < most) & (worst[:, k] < near[:, k]))
        picked[take, count[take]] = options[take, k]
        count[take] += 1
        to = np.einsum("qmd,qd->qm", points[options[take]], points[options[take, k]])
        worst[take] = np.maximum(worst[take], to)
    return picked


def _layer(points: np.ndarray, size: int) -> np.ndarray:
    """Graph over the first `size` points, inserted in batches that search what is there."""
    graph = np.full((size, 2 * NEIGHBOURS), -1)
    ready = 0
    while ready < size:
        batch = np.arange(ready, min(size, max(2 * ready, 64), ready + 1024))
        close = points[batch] @ points[batch].T
        np.fill_diagonal(close, -2)
        inside = batch[np.argsort(-close, axis=1)[:, :BUILD_BEAM]]
        inside = np.where(inside == batch[:, None], -1, inside)
        if ready:
            found, _ = _beam(graph, points, points[batch], np.zeros(len(batch), int), BUILD_BEAM)
            inside = np.concatenate([inside, found], axis=1)
        links = _diverse(points, batch, inside, NEIGHBOURS)
        graph[batch, :NEIGHBOURS] = links
        # Links back, at most as many per node as the graph holds; the nearest and most diverse stay.
        source, target = np.repeat(batch, NEIGHBOURS), links.ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.lexsort((-np.einsum("nd,nd->n", points[source], points[target]), target))
        source, target = source[order], target[order]
        first = np.searchsorted(target, target)
        place = np.arange(len(target)) - first
        source, target, place = source[place < 48], target[place < 48], place[place < 48]
        touched, row = np.unique(target, return_inverse=True)
        back = np.full((len(touched), 48), -1)
        back[row, place] = source
        graph[touched] = _diverse(points, touched, np.concatenate([graph[touched], back], axis=1), 2 * NEIGHBOURS)
        ready = batch[-1] + 1
    return graph


def build_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """Layers from the top down; each holds the first points of the one below."""
    points = _unit(vectors).astype(np.float32)
    sizes = [len(points)]
    while sizes[-1] > LAYER_SHARE:
        sizes.append(-(-sizes[-1] // LAYER_SHARE))
    return [_layer(points, size) for size in reversed(sizes)]


def _moved(points: np.ndarray, least: float) -> np.ndarray:
    """Each point turned in a random direction until its cosine with the old place is just above `least`."""
    aside = np.random.default_rng(len(points)).standard_normal(points.shape).astype(np.float32)
    aside -= np.einsum("nd,nd->n", aside, points)[:, None] * points
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-6)
    cosine = min(least + 1e-3, 1.0)
    return cosine * points + np.float32((1 - cosine ** 2) ** 0.5) * aside


def linked(layers: list[np.ndarray], vectors: np.ndarray, queries: np.ndarray, least: float,
           own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(query, point) pairs with a cosine of at least `least`; `own` is the point that a query itself is, or -1."""
    exact, asked = _unit(vectors), _unit(queries)
    points, ask = exact.astype(np.float32), asked.astype(np.float32)
    near = least - 1e-5

    def search(queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        entry = np.zeros(len(queries), int)
        for layer in layers[:-1]:
            entry = _beam(layer, points, queries, entry, 4)[0][:, 0]
        return _beam(layers[-1], points, queries, entry, width)

    sample = np.unique(np.linspace(0, len(ask) - 1, min(len(ask), 8 * AUDIT)).astype(int))
    truth = ask[sample] @ points.T >= near
    if own is not None:
        at = np.flatnonzero(own[sample] >= 0)
        truth[at, own[sample][at]] = False
    partners = truth.sum(axis=1)
    audits = [(ask[sample[some]], truth[some]) for some in (np.flatnonzero(partners == 1)[:AUDIT], np.flatnonzero(partners > 1)[:AUDIT])]
    # Points whose moved copies must find them stand in where the sample has few links.
    some = np.unique(np.linspace(0, len(points) - 1, min(len(points), 4 * AUDIT)).astype(int))
    audits.append((_moved(points[some], least), some[:, None] == np.arange(len(points))))

    def enough(queries: np.ndarray, truth: np.ndarray, width: int) -> bool:
        nodes, close = search(queries, width)
        full = (close >= near).all(axis=1)
        hits = (np.take_along_axis(truth, np.maximum(nodes, 0), axis=1) & (nodes >= 0)).sum(axis=1)
        return np.where(full, truth.sum(axis=1), hits).sum() >= RECALL * truth.sum()

    width, widest = min(8, len(points)), max(8, len(points) // BEAM_COST)
    for queries, truth in audits:
        while len(queries) and width <= widest and not enough(queries, truth, width):
            width *= 2
    nodes, good = np.zeros((len(ask), 0), int), np.ones((len(ask), 0), bool)
    if width <= widest:
        nodes, close = search(ask, width)
        good = close >= near
    scan = good.all(axis=1)
    query, place = np.nonzero(good & ~scan[:, None])
    found = [(query, nodes[query, place])]
    for lo in range(0, int(scan.sum()), 256):
        rows = np.flatnonzero(scan)[lo:lo + 256]
        q, p = np.nonzero(ask[rows] @ points.T >= near)
        found.append((rows[q], p))
    query, point = (np.concatenate(x) for x in zip(*found))
    sure = np.concatenate([np.einsum("nd,nd->n", asked[query[k:k + 65536]], exact[point[k:k + 65536]]) >= least
                           for k in range(0, len(query), 65536)] or [np.zeros(0, bool)])
    return query[sure], point[sure]


def _vectors(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    column = rows.column("vector")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _graphs(table: pa.Table) -> pa.Table:
    """The graph of one shard as a single row."""
    ids, size, vectors = table.column("id").to_numpy(), table.column("size").to_numpy(), _vectors(table)
    # Insertion order must not follow the ids, which may follow the content.
    order = np.argsort((ids * 0x9E3779B1) & 0xFFFFFFFF, kind="stable")
    layers = [x.astype(np.int32) for x in build_graph(vectors[order])]
    data = pickle.dumps((ids[order], size[order], vectors[order], layers))
    return pa.table({"dims": table.column("dims")[:1], "part": table.column("part")[:1], "graph": pa.array([data], pa.binary())})


def _stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node that links join, with the smallest node it is joined to."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = place[:len(a)], place[len(a):]
    label = np.arange(len(nodes))
    while (label[x] != label[y]).any():
        low = np.minimum(label[x], label[y])
        np.minimum.at(label, label[x].copy(), low)
        np.minimum.at(label, label[y].copy(), low)
        while (label[label] != label).any():
            label = label[label]
    return nodes, nodes[label]


def _compared(least: float):
    """Let the queries to a shard stream past its graph, which comes first in every group."""
    def answer(graph: tuple, rows: pa.RecordBatch) -> pa.RecordBatch:
        ids, size, vectors, layers = graph
        asked, queries = rows.column("id").to_numpy(), _vectors(rows)
        order = np.argsort(ids)
        own = order[np.minimum(np.searchsorted(ids, asked, sorter=order), len(ids) - 1)]
        query, point = linked(layers, vectors, queries, least, np.where(ids[own] == asked, own, -1))
        other = asked[query] != ids[point]
        query, point = query[other], point[other]
        count = np.bincount(query, weights=size[point], minlength=len(asked)).astype(np.int64)
        node, star = _stars(asked[query], ids[point])
        some = np.flatnonzero(count)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([asked[some], node])), pa.array(np.concatenate([asked[some], star])),
             pa.array(np.concatenate([count[some], np.zeros(len(node), np.int64)]))], names=["a", "b", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph, shard = None, None
        for batch in batches:
            groups = np.stack([batch.column(c).to_numpy() for c in ("dims", "part", "copy")], axis=1)
            starts = np.flatnonzero(np.concatenate([[True], (groups[1:] != groups[:-1]).any(axis=1)])[:len(groups)])
            for a, b in zip(starts, [*starts[1:], len(groups)]):
                rows = batch.slice(a, b - a)
                if tuple(groups[a]) != shard:
                    graph, shard = None, tuple(groups[a])
                if rows.column("graph")[0].is_valid:
                    graph, rows = pickle.loads(rows.column("graph")[0].as_py()), rows.slice(1)
                for first in range(0, rows.num_rows if graph else 0, QUERY_BLOCK):
                    yield answer(graph, rows.slice(first, QUERY_BLOCK))

    return run


def similar_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    least: float = 0.95, shards: int | None = None) -> DataFrame:
    """One row per vector: id, n_links, component_id, kept.

    Vectors of equal length with a cosine of at least `least` are linked;
    `n_links` counts the others linked directly, `component_id` is the smallest
    id reachable and `kept` marks it. Null, empty and zero vectors and those
    with null or non-finite parts link with nothing. Ids must be unique whole
    numbers. By default there are as many shards as keep each within SHARD_VECTORS.
    """
    vectors = table.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    good = vectors.filter(usable).select("id", "vector", F.xxhash64("vector").alias("key"), F.xxhash64(F.lit(1), "vector").alias("check"))
    copies = good.groupBy("key", "check").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("size"))
    copies = stored(copies, "copies")
    classes = stored(good.join(copies.select(F.col("first").alias("id"), "size"), "id")
                         .select("id", "size", "vector", F.size("vector").alias("dims")), "classes")
    count = classes.count()
    shards = shards or max(SHARDS, -(-count // SHARD_VECTORS))
    index = stored(classes.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(shards)))
                          .groupBy("dims", "part").applyInArrow(_graphs, "dims int, part bigint, graph binary"), "graphs")

    def each(n: int):
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))

    asked = classes.select("dims", each(shards).alias("part"), F.pmod(F.xxhash64("id", F.lit("query")), F.lit(GRAPH_COPIES)).alias("copy"),
                           "id", "vector")
    both = index.select("dims", "part", each(GRAPH_COPIES).alias("copy"), "graph").unionByName(asked, True)
    found = stored(both.repartition(shards * GRAPH_COPIES, "dims", "part", "copy")
                       .sortWithinPartitions("dims", "part", "copy", F.col("graph").isNull())
                       .select("dims", "part", "copy", "id", "vector", "graph")
                       .mapInArrow(_compared(least), "a bigint, b bigint, n bigint"), "links")
    counts = found.filter("n > 0").groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n_links"))
    labels = components(found.filter("n = 0")).withColumnRenamed("node", "first")
    named = copies.join(counts, "first", "left").join(labels, "first", "left").select(
        "key", "check", (F.coalesce("n_links", F.lit(0)) + F.col("size") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"))
    linked_ids = good.select("id", "key", "check").join(named, ["key", "check"]).drop("key", "check")
    component = F.coalesce("component_id", "id")
    return vectors.select("id").join(linked_ids, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"))
