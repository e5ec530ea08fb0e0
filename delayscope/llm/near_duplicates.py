"""Near-duplicate documents by min-max hashing, confirmed on full shingle sets.

Each permutation of the shingle hashes yields two signature values, the
smallest and the largest, so half the permutations give a full signature.
Values are banded; documents that agree in a band are candidates, and a link
is kept only if the full shingle sets are similar enough. Band groups are not
turned into pairs: each group first compares its members with one leader,
which settles nearly all of them. Groups that still hold several components
are then compared in tiles of bounded size, which return only the links that
join components, so no link between different texts is lost in a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.llm import text as tx
from delayscope.llm.graph import components
from delayscope.llm.store import stored
from delayscope.operators.ordered import materialise

PERMUTATIONS = 48
BAND_ROWS = 4
#: Members of a band group that one tile compares with each other.
TILE = 256


def _signatures(size: int, permutations: int, band_rows: int):
    factors = tx.mix(np.arange(1, permutations + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    n_bands = 2 * permutations // band_rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tx.blocks(batches):
            n_docs = rows.num_rows
            doc, value = tx.distinct_by_doc(*tx.shingles(tx.words(tx.lower(data), offsets), n_docs, size))
            counts = np.bincount(doc, minlength=n_docs)
            full = np.flatnonzero(counts)
            starts = tx.segment_starts(doc)
            values = np.empty((2 * permutations, len(full)), np.uint64)
            digest = np.zeros((2, n_docs), np.uint64)
            if len(full):
                mixed = tx.mix(value)
                digest[0, full] = np.add.reduceat(mixed, starts)
                digest[1, full] = np.add.reduceat(tx.mix(mixed + np.uint64(1)), starts)
                short = (mixed >> np.uint64(32)).astype(np.uint32)
                for k, factor in enumerate(factors):
                    order = short * factor
                    order ^= order >> np.uint32(15)
                    order *= np.uint32(0x2C1B3C6D)
                    values[2 * k] = np.minimum.reduceat(order, starts)
                    values[2 * k + 1] = np.maximum.reduceat(order, starts)
            bands = np.zeros((n_bands, len(full)), np.uint64)
            # A band mixes distinct permutations: minima first, then maxima.
            ordered = np.concatenate([values[0::2], values[1::2]])
            for k in range(n_bands):
                bands[k] = np.uint64(k)
                for row in range(band_rows):
                    bands[k] = tx.mix(bands[k] + ordered[k * band_rows + row])
            ends = np.concatenate(([0], np.cumsum(np.where(counts > 0, n_bands, 0)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                rows.column("id"), pa.array(counts.astype(np.int64)),
                pa.array(digest[0].view(np.int64)), pa.array(digest[1].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.T.ravel().view(np.int64)))],
                names=["id", "n_shingles", "digest_a", "digest_b", "bands"])

    return run


def _shingle_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tx.blocks(batches):
            doc, value = tx.distinct_by_doc(*tx.shingles(tx.words(tx.lower(data), offsets), rows.num_rows, size))
            ends = np.searchsorted(doc, np.arange(rows.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(value.view(np.int64)))],
                names=["id", "shingles"])

    return run


def _confirmed(percent: int):
    """Keep the pairs of a batch whose sorted shingle sets are similar enough."""
    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500)
                sides = []
                for name in ("set_a", "set_b"):
                    column = rows.column(name)
                    count = np.diff(column.offsets.to_numpy())
                    pair = np.repeat(np.arange(rows.num_rows, dtype=np.uint64), count) << np.uint64(48)
                    sides.append((count, pair | column.flatten().to_numpy().view(np.uint64)))
                (n_a, a), (n_b, b) = sides
                both = np.sort(np.concatenate([a, b]))
                same = both[1:][both[1:] == both[:-1]] >> np.uint64(48)
                shared = np.bincount(same.astype(np.int64), minlength=rows.num_rows)
                good = 100 * shared >= percent * (n_a + n_b - shared)
                yield rows.select(["a", "b"]).append_column("similar", pa.array(good))

    return sizes


def _joined(percent: int):
    """Pairs of components that a link within one tile of a band group joins."""
    def run(table: pa.Table) -> pa.Table:
        parent = {c: c for c in table.column("component").to_pylist()}
        component = table.column("component").to_numpy()
        column = table.column("shingles").combine_chunks()
        count = np.diff(column.offsets.to_numpy())
        owner = np.repeat(np.arange(len(component)), count)
        _, place, seen = np.unique(column.flatten().to_numpy(), return_inverse=True, return_counts=True)
        common = np.cumsum(seen > 1) - 1
        keep = seen[place] > 1
        owner, place = owner[keep], common[place[keep]]
        shared = np.zeros((len(component), len(component)), np.float64)
        order = np.argsort(place, kind="stable")
        owner, place = owner[order], place[order]
        for first in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):
            lo, hi = np.searchsorted(place, [first, first + 4096])
            part = np.zeros((len(component), 4096), np.float32)
            part[owner[lo:hi], place[lo:hi] - first] = 1
            shared += part @ part.T
        good = np.triu(100 * shared >= percent * (count[:, None] + count[None, :] - shared), 1)
        good &= component[:, None] != component[None, :]

        def root(c: int) -> int:
            while parent[c] != c:
                parent[c] = parent[parent[c]]
                c = parent[c]
            return c

        links = []
        for i, j in zip(*np.nonzero(good)):
            x, y = root(int(component[i])), root(int(component[j]))
            if x != y:
                parent[max(x, y)] = min(x, y)
                links.append((int(component[i]), int(component[j])))
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: id, n_shingles, component_id, kept.

    Words are what stands between ASCII white space, with A-Z lower-cased. A
    document's set holds its distinct `shingle_words`-word shingles, or its
    whole word sequence if it is shorter. Documents whose sets share at least
    `percent` of their union are linked; `component_id` is the smallest id
    reachable over links and `kept` marks that document. Null, empty and
    blank texts have an empty set and stand alone. Ids must be unique; other
    columns are ignored.
    """
    source = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    signed = stored(source.mapInArrow(
        _signatures(shingle_words, PERMUTATIONS, BAND_ROWS),
        "id bigint, n_shingles bigint, digest_a bigint, digest_b bigint, bands array<bigint>"), "signatures")
    filled = signed.filter("n_shingles > 0")
    # Documents with equal sets form one class; only its smallest id goes on.
    classes = materialise(filled.groupBy("n_shingles", "digest_a", "digest_b").agg(
        F.min("id").alias("rep"), F.count(F.lit(1)).alias("n")))
    reps = classes.select(F.col("rep").alias("id"))
    banded = (filled.join(reps, "id", "left_semi")
                    .select("id", "n_shingles", F.explode("bands").alias("band")))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("band")
    members = stored(banded.join(shared, "band"), "bands")
    sets = stored(source.join(members.select("id").distinct(), "id", "left_semi")
                        .mapInArrow(_shingle_sets(shingle_words), "id bigint, shingles array<bigint>"), "shingles")

    def similar(pairs: DataFrame) -> DataFrame:
        return (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
                     .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b")
                     .select("a", "b", "set_a", "set_b")
                     .mapInArrow(_confirmed(percent), "a bigint, b bigint, similar boolean"))

    leaders = members.groupBy("band").agg(
        F.min_by(F.struct(F.col("id").alias("b"), F.col("n_shingles").alias("n_b")), "id").alias("leader"))
    pairs = (members.join(leaders.select("band", "leader.*"), "band").filter("id <> b")
                    .filter(100 * F.least("n_shingles", "n_b") >= percent * F.greatest("n_shingles", "n_b"))
                    .select(F.col("id").alias("a"), "b").distinct())
    led = materialise(similar(pairs).filter("similar").select("a", "b"))
    linked = components(led)

    # Band groups that are not yet one component, each set of members once.
    labelled = members.join(linked.withColumnRenamed("node", "id"), "id", "left").select(
        "band", "id", F.coalesce("component", "id").alias("component"))
    shares = labelled.groupBy("band", "component").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("members"))
    open_groups = (shares.groupBy("band").agg(
        F.count(F.lit(1)).alias("n_components"), F.sum("n").alias("n"), F.max("n").alias("n_main"),
        F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("members").alias("members"))
        .filter("n_components > 1").groupBy("n", "members").agg(F.min(F.struct("band", "main", "n_main")).alias("g")))
    # Members outside a group's main component meet all its members, tile by tile.
    sides = labelled.join(open_groups.select(
        "g.band", "g.main", F.ceil(F.col("n") / TILE).alias("cols"),
        F.ceil((F.col("n") - F.col("g.n_main")) / TILE).alias("rows")), "band")
    whole = sides.withColumn("col", F.expr("pmod(xxhash64(id, 1), cols)")).withColumn("row", F.explode(F.expr("sequence(0L, rows - 1)")))
    outside = (sides.filter("component <> main").withColumn("row", F.expr("pmod(xxhash64(id, 2), rows)"))
                    .withColumn("col", F.explode(F.expr("sequence(0L, cols - 1)")))
                    .filter("col <> pmod(xxhash64(id, 1), cols) or rows > 1"))
    tiled = whole.unionByName(outside).select("id", "component", "band", "row", "col").distinct()
    rest = materialise(tiled.join(sets, "id").groupBy("band", "row", "col")
                            .applyInArrow(_joined(percent), "a bigint, b bigint"))
    joined = components(rest).select(F.col("node").alias("found"), F.col("component").alias("higher"))
    names = (classes.select("n_shingles", "digest_a", "digest_b", F.col("rep").alias("node"))
                    .join(linked, "node", "left").withColumn("found", F.coalesce("component", "node"))
                    .join(joined, "found", "left")
                    .select("n_shingles", "digest_a", "digest_b", F.coalesce("higher", "found").alias("found")))
    out = signed.join(names, ["n_shingles", "digest_a", "digest_b"], "left")
    component = F.coalesce("found", "id")
    return out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                      (component == F.col("id")).alias("kept"))
