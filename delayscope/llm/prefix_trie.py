"""The trie of conversation prefixes, measured by an Euler tour.

A node is a distinct sequence of first turns. It is named by the smallest
conversation that starts with it, and its depth. The tour enters and leaves
every node once; sums over the arcs between both give what its subtree holds.
Finding the place of each arc in the tour is list ranking: arcs of neighbouring
conversations are chained within tasks first, and only the chains that are left
are ranked by following ever longer links over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delayscope.llm import text as tx
from delayscope.llm.store import stored

#: Arcs that one task chains at a time.
ARCS = 1 << 18
#: Conversation ids that go into one row on the way to a fingerprint.
IDS = 1 << 16
#: Characters of a text that order turns with the same number and role.
HEAD = 64
SECOND_BASE = 0xD6E8FEB86659FD93

_SUMS = ("arcs", "leaves", "saved")
_ARC = "conv bigint, code bigint, next_conv bigint, next_code bigint, arcs bigint, leaves bigint, saved bigint"


def _signed(value: int) -> int:
    return (value + (1 << 63)) % (1 << 64) - (1 << 63)


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the sorted turns of a task per conversation and add up their hashes, position by position."""
    task = TaskContext.get().partitionId()
    now, count, sums = None, 0, [0, 0]
    for batch in batches:
        conv = batch.column("conv").to_numpy()
        if not len(conv):
            continue
        if conv[0] != now:
            count, sums = 0, [0, 0]
        starts = tx.segment_starts(np.unique(conv, return_inverse=True)[1])
        owner = np.repeat(np.arange(len(starts)), np.diff([*starts, len(conv)]))
        place = np.arange(len(conv)) - starts[owner]
        columns = {}
        for k, (name, base) in enumerate((("a", tx.BASE), ("b", SECOND_BASE))):
            value = batch.column(name).to_numpy().view(np.uint64) * tx.powers(len(conv), base)[place]
            value[:starts[1] if len(starts) > 1 else None] *= np.uint64(pow(base, count, 1 << 64))
            total = np.cumsum(value)
            total -= (total - value)[starts][owner]
            total[owner == 0] += np.uint64(sums[k])
            sums[k] = int(total[-1])
            columns[name], columns[f"{name}_above"] = total.view(np.int64), (total - value).view(np.int64)
        place = place + 1 + np.where(owner == 0, count, 0)
        now, count = int(conv[-1]), int(place[-1])
        kept = [c for c in batch.schema.names if c not in ("a", "b")]
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(c) for c in kept], pa.array(np.full(len(conv), task, np.int32)), pa.array(place),
             *[pa.array(columns[c]) for c in ("a", "b", "a_above", "b_above")]],
            names=[*kept, "task", "position", "a", "b", "a_above", "b_above"])


def _carried(before: dict[int, tuple[int, int, int, int]]):
    """Go on from what earlier tasks numbered, where a conversation lies in several."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch.column(name) for name in batch.schema.names}
            tasks = batch.column("task").to_numpy()
            for task in np.unique(tasks).tolist():
                conv, count, *sums = before.get(task, (0, 0, 0, 0))
                here = (tasks == task) & (batch.column("conv").to_numpy() == conv)
                if not count or not here.any():
                    continue
                columns["position"] = pa.array(columns["position"].to_numpy() + np.where(here, count, 0))
                for name, base, total in (("a", tx.BASE, sums[0]), ("b", SECOND_BASE, sums[1])):
                    for column in (name, f"{name}_above"):
                        value = columns[column].to_numpy().view(np.uint64)
                        moved = value * np.uint64(pow(base, count, 1 << 64)) + np.uint64(total)
                        columns[column] = pa.array(np.where(here, moved, value).view(np.int64))
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return run


def numbered_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text", with_text: bool = True) -> DataFrame:
    """(conv, position, a, b, a_above, b_above, words, role, text): every turn with its place and prefix.

    Turns are ordered by number, null first, then by role, the first HEAD
    characters of the text and a hash of it; positions start at 1. `a` and `b`
    name the sequence of turns up to this one, `a_above` and `b_above` that
    before it, `words` counts the words of the text. Null roles and texts are
    empty. A conversation may lie in several tasks. Turns without a conversation are left out.
    """
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    rows = turns.filter(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("bigint").alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"),
        F.substring(text, 1, HEAD).alias("head"), F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words"), *[text.alias("text")] * with_text)
    order = [F.col("conv"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("head"), F.col("a")]
    kept = ["conv", "words", *["role", "text"] * with_text]
    kind = ", ".join(f"{c} {'string' if c in ('role', 'text') else 'bigint'}" for c in kept)
    kind += ", task int, position bigint, a bigint, b bigint, a_above bigint, b_above bigint"
    found = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                       .select(*kept, "a", "b").mapInArrow(_numbered, kind), "turns")
    # One row per task: what its last conversation has come to, for the next task to go on from.
    ends = found.groupBy("task").agg(F.min("conv").alias("first"), F.max(F.struct("conv", "position", "a", "b")).alias("last"))
    before, open_conv, so_far = {}, None, (0, 0, 0)
    for row in sorted(ends.collect()):
        conv, count, *sums = row["last"]
        if row["first"] == open_conv:
            before[row["task"]] = (open_conv, *so_far)
        if conv == open_conv:
            sums = [(so_far[k + 1] + s * pow(base, so_far[0], 1 << 64)) % (1 << 64)
                    for k, (s, base) in enumerate(zip(sums, (tx.BASE, SECOND_BASE)))]
            count += so_far[0]
        open_conv, so_far = conv, (count, *[s % (1 << 64) for s in sums])
    return found.mapInArrow(_carried(before), kind).drop("task")


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of sorted (depth, a, b, conv) rows as text, many of a node in one row."""
    for batch in batches:
        node = np.stack([batch.column(c).to_numpy() for c in ("depth", "a", "b")], axis=1)
        conv = batch.column("conv").to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], (node[1:] != node[:-1]).any(axis=1)])[:len(node)])
        starts = np.unique(np.concatenate([starts, np.arange(0, len(node), IDS)]).astype(int))
        text = [",".join(map(str, part)) for part in np.split(conv, starts[1:])] if len(starts) else []
        yield pa.RecordBatch.from_arrays([*[pa.array(node[starts, k]) for k in range(3)], pa.array(conv[starts]), pa.array(text, pa.string())],
                                         names=["depth", "a", "b", "first", "ids"])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node, whose rows follow one another in order."""
    now, digest, out = None, None, []
    for batch in batches:
        for *node, ids in zip(*[batch.column(c).to_pylist() for c in ("depth", "a", "b", "ids")]):
            if node != now:
                if now:
                    out.append((*now, digest.hexdigest()))
                now, digest = node, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], names=["depth", "a", "b", "ends_sha256"])
            out = []
    if now:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*now, digest.hexdigest())], names=["depth", "a", "b", "ends_sha256"])


def _with_sibling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the row before, in a task sorted so that it is the next child of the same parent."""
    task = TaskContext.get().partitionId()
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.stack([batch.column(c).to_numpy() for c in ("depth", "parent", "conv")], axis=1)
        before = np.concatenate([[key[0] if last is None else last], key[:-1]])
        same = (before[:, :2] == key[:, :2]).all(axis=1)
        first = np.zeros(len(key), bool)
        if last is None:
            same[0], first[0] = False, True
        last = key[-1]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(key), task, np.int32)), pa.array(first), pa.array(before[:, 2], mask=~same)],
            names=[*batch.schema.names, "task", "first", "sibling"])


def _next_siblings(nodes: DataFrame) -> DataFrame:
    """Add `sibling`: the child of the same parent with the next greater name, or null."""
    order = [F.col("depth"), F.col("parent"), F.desc("conv")]
    kind = ", ".join(f"{c} {t}" for c, t in nodes.dtypes) + ", task int, first boolean, sibling bigint"
    found = stored(nodes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_with_sibling, kind), "siblings")
    # The first row of a task follows the last one of the task before: one row per task.
    edge = F.max(F.struct("depth", "parent", F.bitwise_not("conv").alias("turned"))).alias("edge")
    ends = found.groupBy("task").agg(edge).select("task", "edge.*")
    before = Window.orderBy("task")
    ends = ends.select("task", *[F.lag(c).over(before).alias(f"last_{c}") for c in ("depth", "parent", "turned")])
    follows = F.col("first") & (F.col("last_depth") == F.col("depth")) & (F.col("last_parent") == F.col("parent"))
    return (found.join(F.broadcast(ends), "task")
                 .withColumn("sibling", F.when(follows, F.bitwise_not("last_turned")).otherwise(F.col("sibling")))
                 .select(*nodes.columns, "sibling"))


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow the arcs of a task to where each leaves it, adding up what lies on the way."""
    table = pa.Table.from_batches(list(batches))
    if not table.num_rows:
        return
    columns = {c: table.column(c).to_numpy() for c in ("conv", "code", *_SUMS)}
    to_conv, to_code = (table.column(c).fill_null(-1).to_numpy() for c in ("next_conv", "next_code"))
    names, conv = np.unique(columns["conv"], return_inverse=True)
    key = (conv.astype(np.int64) << 36) | columns["code"]
    order = np.argsort(key)
    at = np.minimum(np.searchsorted(names, to_conv), len(names) - 1)
    wanted = (at << 36) | to_code
    place = np.minimum(np.searchsorted(key[order], wanted), len(key) - 1)
    here = (names[at] == to_conv) & (to_code >= 0) & (key[order][place] == wanted)
    to = np.where(here, order[place], np.arange(len(key)))
    head = np.ones(len(key), bool)
    head[to[here]] = False
    # Sums over the way to the last arc in this task, doubled in length each time.
    sums = {c: np.where(here, columns[c], 0) for c in _SUMS}
    while (to[to] != to).any():
        for c in _SUMS:
            sums[c] = sums[c] + sums[c][to]
        to = to[to]
    open_end = pa.array(to_code[to] < 0)
    yield from pa.table({
        "conv": columns["conv"], "code": columns["code"],
        "next_conv": pa.array(to_conv[to], mask=np.asarray(open_end)), "next_code": pa.array(to_code[to], mask=np.asarray(open_end)),
        **{c: sums[c] + columns[c][to] for c in _SUMS}, "head": head}).to_batches()


def _linked(arcs: DataFrame, onto: DataFrame) -> DataFrame:
    """Let every arc go on to where the arc that it leads to has come."""
    up = onto.select(F.col("conv").alias("next_conv"), F.col("code").alias("next_code"), F.col("next_conv").alias("far_conv"),
                     F.col("next_code").alias("far_code"), *[F.col(c).alias(f"far_{c}") for c in _SUMS])
    return arcs.join(up, ["next_conv", "next_code"], "left").select(
        "conv", "code", F.col("far_conv").alias("next_conv"), F.col("far_code").alias("next_code"),
        *[(F.col(c) + F.coalesce(f"far_{c}", F.lit(0))).alias(c) for c in _SUMS])


def rank_list(arcs: DataFrame, per_task: int = ARCS) -> DataFrame:
    """(conv, code, arcs, leaves, saved): sums from each arc to the end of the list, itself included.

    `arcs` names each arc by (conv, code) and the one after it by (next_conv,
    next_code), null at the end. Tasks of bounded size chain what they hold; the
    chains are a shorter list, chained again while that helps and then ranked by
    doubling their links.
    """
    levels, count = [], arcs.count()
    while count:
        tasks = -(-count // per_task)
        level = stored(arcs.repartitionByRange(tasks, "conv", "code").mapInArrow(_chained, f"{_ARC}, head boolean"), "chains")
        levels.append(level.drop("head"))
        arcs, before = level.filter("head").drop("head"), count
        count = arcs.count()
        if tasks == 1 or 2 * count > before:
            break
    while not arcs.filter("next_conv is not null").isEmpty():
        arcs = stored(_linked(arcs, arcs), "links")
    for level in reversed(levels):
        arcs = _linked(level, arcs)
    return arcs.select("conv", "code", *_SUMS)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text", arcs_per_task: int = ARCS) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one (depth 0) included.

    conv_id is the smallest conversation that starts with it and parent_conv_id
    that of the sequence one turn shorter, null at the root. n_convs counts the
    conversations that start with it, n_children the nodes one turn longer,
    n_leaves the childless nodes of its subtree. saved_tokens are the words
    that its subtree need not hold again: words of a node's last turn for every
    conversation but one. ends_sha256 fingerprints the conversations that end
    here: their ids in order, joined by commas. tour_start is the node's place in
    the tour, so that a subtree is a range of it.

    Turns are equal if role and text are; null counts as empty. Their order is that of
    `numbered_turns`, and repeated rows are turns of their own. `conversations`
    may name further conversations, without turns. Rows with a null conversation are left out. An
    empty table gives no rows.
    """
    prefixes = numbered_turns(turns, conv_col, turn_col, role_col, text_col, with_text=False).withColumnRenamed("position", "depth")
    last = prefixes.groupBy("conv").agg(F.max(F.struct("depth", "a", "b")).alias("end")).select("conv", "end.*")
    if conversations is not None:
        every = conversations.select(F.col(conv_col).cast("bigint").alias("conv")).filter("conv is not null").distinct()
        last = every.join(last, "conv", "full").fillna(0)
    last = stored(last, "ends")
    root = last.agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0")

    ids = last.repartitionByRange("depth", "a", "b", "conv").sortWithinPartitions("depth", "a", "b", "conv")
    ids = ids.select("depth", "a", "b", "conv").mapInArrow(_joined_ids, "depth bigint, a bigint, b bigint, first bigint, ids string")
    ends = (ids.repartition("depth", "a", "b").sortWithinPartitions("depth", "a", "b", "first")
               .mapInArrow(_fingerprints, "depth bigint, a bigint, b bigint, ends_sha256 string"))

    nodes = prefixes.groupBy("depth", "a", "b").agg(
        F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs"), F.min("words").alias("words"),
        F.min("a_above").alias("a_above"), F.min("b_above").alias("b_above"))
    zero = [F.lit(0).cast("bigint").alias(c) for c in ("depth", "a", "b")]
    nodes = nodes.unionByName(root.select(*zero, "conv", "n_convs", zero[0].alias("words"),
                                          F.lit(None).cast("bigint").alias("a_above"), F.lit(None).cast("bigint").alias("b_above")))
    nodes = stored(nodes.join(ends, ["depth", "a", "b"], "left"), "nodes")
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("a_above"), F.col("b").alias("b_above"),
                         F.col("conv").alias("parent"))
    named = nodes.join(above, ["depth", "a_above", "b_above"], "left")
    placed = _next_siblings(named.filter("depth > 0").select("depth", "parent", "conv", "n_convs", "words", "ends_sha256"))
    placed = placed.unionByName(nodes.filter("depth = 0").select("depth", "conv", "n_convs", "words", "ends_sha256"), True)
    placed = stored(placed, "placed")
    children = placed.filter("depth > 0").groupBy(F.col("parent").alias("conv"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children"), F.min("conv").alias("child"))
    tree = stored(placed.join(children, ["conv", "depth"], "left").fillna(0, ["n_children"]).withColumn(
        "saved", (F.col("n_convs") - 1) * F.col("words")), "tree")

    # An even code enters the node of that depth, an odd one leaves it.
    enter, leave = 2 * F.col("depth"), 2 * F.col("depth") + 1
    none = F.lit(0).cast("bigint")
    leaf = F.col("n_children") == 0
    arcs = tree.select(F.explode(F.array(
        F.struct(F.col("conv"), enter.alias("code"), F.coalesce("child", "conv").alias("next_conv"),
                 F.when(leaf, leave).otherwise(enter + 2).alias("next_code"), F.lit(1).cast("bigint").alias("arcs"),
                 leaf.cast("bigint").alias("leaves"), F.col("saved")),
        F.struct(F.col("conv"), leave.alias("code"), F.coalesce("sibling", "parent").alias("next_conv"),
                 F.when(F.col("sibling").isNotNull(), enter).when(F.col("depth") > 0, leave - 2).alias("next_code"),
                 F.lit(1).cast("bigint").alias("arcs"), none.alias("leaves"), none.alias("saved")))).alias("arc")).select("arc.*")
    ranked = rank_list(arcs, arcs_per_task)
    entered = F.col("code") % 2 == 0

    def inside(name: str) -> Column:
        return F.sum(F.when(entered, F.col(name)).otherwise(-F.col(name)))

    subtrees = ranked.groupBy("conv", F.expr("code div 2").alias("depth")).agg(
        inside("leaves").alias("n_leaves"), inside("saved").alias("saved_tokens"), F.max("arcs").alias("left"))
    length = 2 * tree.count()
    return tree.join(subtrees, ["conv", "depth"]).select(
        F.col("conv").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        (F.lit(length) - F.col("left")).alias("tour_start"))
