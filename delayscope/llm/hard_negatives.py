"""Hard negatives for contrastive training, found in R-trees packed by sort-tile-recursive.

Every shard of the vectors is one tree. Its leaves hold neighbouring vectors and
a bounding box, which bounds the inner product of a query with all of them from
below and above. A query takes leaves from a queue, the one that promises most
first, leaves out those outside its score window and stops once the next could
only hold scores below the worst it has found. All anchors ask all shards; a
task holds one tree at a time and lets the anchors stream past it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delayscope.llm.store import stored

SHARD_VECTORS = 8192
LEAF_VECTORS = 64
#: Leaves that a query takes from its queue at a time, and anchors searched together.
TAKEN = 4
ANCHOR_BLOCK = 256
#: Scaled components beyond this could overflow an inner product.
LARGEST = 1 << 28
FAR = 1 << 62

_ROWS = "dims int, shard bigint, query int, id bigint, label bigint, vector array<bigint>, windows array<struct<positive:bigint,score:bigint>>"


class Tree(NamedTuple):
    """Vectors in leaf order, the first of each leaf, and the corners of the leaves' boxes."""

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    starts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


def tiles(points: np.ndarray, leaf: int = LEAF_VECTORS) -> list[np.ndarray]:
    """Rows of each leaf: sorted and cut into slabs along one coordinate after the other, the widest first."""
    spread = points.max(axis=0) - points.min(axis=0)
    axes = np.argsort(-spread, kind="stable")
    out = []

    def cut(rows: np.ndarray, depth: int) -> None:
        leaves = -(-len(rows) // leaf)
        if leaves <= 1:
            out.append(rows)
            return
        slabs = leaves
        if depth < len(axes):
            rows = rows[np.argsort(points[rows, axes[depth]], kind="stable")]
            slabs = int(np.ceil(leaves ** (1 / (len(axes) - depth)) - 1e-9))
        size = -(-leaves // max(slabs, 2)) * leaf
        for first in range(0, len(rows), size):
            cut(rows[first:first + size], depth + 1)

    cut(np.arange(len(points)), 0)
    return out


def build_tree(ids: np.ndarray, labels: np.ndarray, points: np.ndarray) -> Tree:
    leaves = tiles(points)
    order = np.concatenate(leaves)
    starts = np.cumsum([0, *map(len, leaves)])
    points = points[order]
    return Tree(ids[order], labels[order], points, starts,
                np.minimum.reduceat(points, starts[:-1], axis=0), np.maximum.reduceat(points, starts[:-1], axis=0))


def _exact(queries: np.ndarray, points: np.ndarray) -> type:
    """The fastest number type in which every inner product, and every part of it, is exact."""
    most = queries.shape[1] * int(np.abs(queries).max(initial=0)) * int(np.abs(points).max(initial=0))
    return np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64


def best_in_windows(tree: Tree, own: np.ndarray, labels: np.ndarray, queries: np.ndarray, anchor: np.ndarray,
                    low: np.ndarray, high: np.ndarray, most: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(window, id, score) of the `most` best vectors with a score in each window.

    Window k belongs to the query `anchor[k]`, which never finds itself. Higher
    scores come first, then smaller ids.
    """
    kind = _exact(queries, tree.points)
    points, ask = tree.points.astype(kind), queries.astype(kind)
    up, down = np.maximum(ask, 0), np.minimum(ask, 0)
    lows, highs = tree.lows.astype(kind).T, tree.highs.astype(kind).T
    top = (up @ highs + down @ lows).astype(np.int64)[anchor]
    bottom = (up @ lows + down @ highs).astype(np.int64)[anchor]
    reach = np.where((top >= low[:, None]) & (bottom <= high[:, None]), np.minimum(top, high[:, None]), -FAR)
    queue = np.argsort(-reach, axis=1, kind="stable")
    reach = np.take_along_axis(reach, queue, axis=1)
    window = ident = score = np.zeros(0, np.int64)
    worst = np.full(len(anchor), 1 - FAR)
    sizes = np.diff(tree.starts)
    for first in range(0, len(sizes), TAKEN):
        live = np.flatnonzero(reach[:, first] >= worst)
        if not len(live):
            break
        leaf = queue[live, first:first + TAKEN].ravel()
        asked = np.repeat(live, queue[:, first:first + TAKEN].shape[1])
        use = reach[live, first:first + TAKEN].ravel() >= worst[asked]
        order = np.argsort(leaf[use], kind="stable")
        leaf, asked = leaf[use][order], asked[use][order]
        new = [(window, ident, score)]
        for group in np.split(np.arange(len(leaf)), np.flatnonzero(np.diff(leaf)) + 1):
            held = slice(tree.starts[leaf[group[0]]], tree.starts[leaf[group[0]] + 1])
            who = asked[group]
            found = (ask[anchor[who]] @ points[held].T).astype(np.int64)
            good = (found >= np.maximum(low, worst)[who, None]) & (found <= high[who, None])
            good &= (tree.labels[held] == labels[anchor[who], None]) == same_label
            good &= tree.ids[held] != own[anchor[who], None]
            row, place = np.nonzero(good)
            new.append((who[row], tree.ids[held][place], found[row, place]))
        window, ident, score = (np.concatenate(x) for x in zip(*new))
        order = np.lexsort((ident, -score, window))
        window, ident, score = window[order], ident[order], score[order]
        rank = np.arange(len(window)) - np.searchsorted(window, window)
        keep = rank < most
        last = rank == most - 1
        worst[window[last]] = score[last]
        window, ident, score = window[keep], ident[keep], score[keep]
    return window, ident, score


def _searched(most: int, same_label: bool, share: tuple[int, int] | None):
    """Stream the anchors of each shard past its tree; trees come first in every group."""
    def vectors(rows: pa.RecordBatch) -> np.ndarray:
        column = rows.column("vector")
        return column.flatten().to_numpy().reshape(len(column), rows.column("dims")[0].as_py())

    def answers(tree: Tree, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        own, labels = rows.column("id").to_numpy(), rows.column("label").to_numpy()
        windows = rows.column("windows")
        anchor = np.repeat(np.arange(rows.num_rows), np.diff(windows.offsets.to_numpy()))
        positive = windows.flatten().field("positive").to_numpy()
        about = windows.flatten().field("score").to_numpy()
        low, high = np.full(len(about), 1 - FAR), np.full(len(about), FAR)
        if share:
            low, high = -(-share[0] * about // 100), share[1] * about // 100
        window, ident, score = best_in_windows(tree, own, labels, vectors(rows), anchor, low, high, most, same_label)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (own[anchor[window]], positive[window], about[window], ident, score)],
                                         names=["anchor_id", "positive_id", "positive_score", "id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts, tree = None, [], None
        for batch in batches:
            groups = np.stack([batch.column(c).to_numpy() for c in ("dims", "shard", "query")], axis=1)
            bounds = [0, *(np.flatnonzero((groups[1:] != groups[:-1]).any(axis=1)) + 1), len(groups)]
            for a, b in zip(bounds[:-1], bounds[1:]):
                if a == b:
                    continue
                dims, shard, query = groups[a].tolist()
                if now != (dims, shard):
                    now, parts, tree = (dims, shard), [], None
                rows = batch.slice(a, b - a)
                if not query:
                    parts.append((rows.column("id").to_numpy(), rows.column("label").to_numpy(), vectors(rows)))
                    continue
                if parts:
                    tree, parts = build_tree(*(np.concatenate(x) for x in zip(*parts))), []
                for first in range(0, b - a if tree else 0, ANCHOR_BLOCK):
                    yield from answers(tree, rows.slice(first, ANCHOR_BLOCK))

    return run


def _nearest(rows: DataFrame, anchors: DataFrame, shards: int, most: int, same_label: bool,
             share: tuple[int, int] | None) -> DataFrame:
    """The `most` best rows for every window of every anchor, over all shards, with their rank."""
    trees = rows.select("dims", F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"), F.lit(0).alias("query"), "id", "label",
                        "vector", F.lit(None).cast("array<struct<positive:bigint,score:bigint>>").alias("windows"))
    asked = anchors.select("dims", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shards - 1).cast("bigint"))).alias("shard"),
                           F.lit(1).alias("query"), "id", "label", "vector", "windows")
    found = (trees.unionByName(asked).repartition(shards, "dims", "shard").sortWithinPartitions("dims", "shard", "query")
                  .mapInArrow(_searched(most, same_label, share),
                              "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def hard_negatives(table: DataFrame, anchors: Column, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding", positives: int = 5, negatives: int = 10,
                   share: tuple[int, int] = (30, 90), scale: int = 256, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """Rows of other labels that score almost as high as an anchor's positives.

    One row per negative: anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score. Components are scaled and rounded down to
    whole numbers, so scores, their inner products, are exact. An anchor's
    positives are the `positives` best other rows of its label. Its negatives for
    each are the `negatives` best rows of another label whose score is between
    `share` percent of the positive's. Equal scores are ordered by id.

    Rows with a null id, label or vector, with a null or non-finite component, or with
    one beyond LARGEST after scaling take no part, nor do rows of another length
    than the anchor's. Ids must be unique whole numbers, labels whole numbers.
    An anchor without positives, or a positive with a negative score, gives no row.
    """
    raw = table.withColumn("_anchor", F.coalesce(anchors, F.lit(False))).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
        F.col(vector_col).cast("array<double>").alias("raw"), F.col("_anchor").alias("anchor"))
    usable = F.forall("raw", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * scale <= LARGEST))
    rows = stored(raw.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & usable & (F.size("raw") > 0)).select(
        "id", "label", "anchor", F.size("raw").alias("dims"), F.transform("raw", lambda x: F.floor(x * scale)).alias("vector")), "vectors")
    shards = max(1, -(-rows.count() // shard_vectors))
    chosen = rows.filter("anchor")
    everything = F.array(F.struct(F.lit(0).cast("bigint").alias("positive"), F.lit(0).cast("bigint").alias("score")))
    best = stored(_nearest(rows, chosen.withColumn("windows", everything), shards, positives, True, None), "positives")
    windows = best.groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("id").alias("positive"), "score")).alias("windows"))
    asked = chosen.join(windows, chosen["id"] == windows["anchor_id"]).drop("anchor_id")
    return _nearest(rows, asked, shards, negatives, False, share).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
