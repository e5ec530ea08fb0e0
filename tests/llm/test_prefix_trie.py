"""The prefix trie against one built in memory; all turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from delayscope.llm.prefix_trie import numbered_turns, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, conv string, depth long"


@pytest.fixture(autouse=True)
def many_small_tasks(spark):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


def brute_force(rows, ids=()):
    turns = defaultdict(list, {c: [] for c in ids})
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: tuple((role, text) for _, _, role, text in sorted(t)) for c, t in turns.items()}
    members = defaultdict(list)
    for conv, sequence in sorted(whole.items()):
        for depth in range(len(sequence) + 1):
            members[sequence[:depth]].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out = {}
    for node in sorted(members, key=len, reverse=True):
        below = [out[child] for child in children[node]]
        ends = ",".join(str(c) for c in members[node] if len(whole[c]) == len(node))
        saved = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        out[node] = (members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(below),
                     sum(x[5] for x in below) or 1, saved + sum(x[6] for x in below), hashlib.sha256(ends.encode()).hexdigest())
    return sorted(out.values(), key=str)


def made_up(seed: int, conversations: int):
    rng = random.Random(seed)
    rows = []
    for conv in range(conversations):
        texts = [rng.choice(["hi there", "hello", "", None, "one two  three"]) for _ in range(rng.choice([1, 2, 3, 8]))]
        rows += [(conv * 7 - 20, k, "user" if k % 2 else None, t, "clash", 1) for k, t in enumerate(texts)]
    rows += [(5000 + c, k, "user", "a b", None, None) for c in range(30) for k in range(4)]
    rows += [(9000, k, "r", f"turn {k % 9}", None, None) for k in range(700)]
    rows += [(8, None, "x", "null turn"), (8, 3, "b", "same turn"), (8, 3, "a", "same turn"), (8, 3, "a", "same turn"), (None, 1, "a", "lost")]
    return [(*r, None, None)[:6] for r in rows]


@pytest.mark.parametrize("arcs", [1 << 18, 100])
def test_equal_brute_force(spark, arcs):
    rows = made_up(arcs, 300)
    df = spark.createDataFrame(rows, SCHEMA).repartition(6)
    ids = spark.createDataFrame([(7000,), (8,), (None,), (7001,)], "conv_id long")
    got = prefix_trie(df, ids, arcs_per_task=arcs).collect()
    assert sorted((tuple(r)[:8] for r in got), key=str) == brute_force(rows, [7000, 7001])
    # Every subtree is a range of the tour.
    place = {(r.conv_id, r.depth): r.tour_start for r in got}
    assert sorted(place.values())[0] == 0 and len(set(place.values())) == len(got)
    assert all(place[r.parent_conv_id, r.depth - 1] < r.tour_start for r in got if r.depth)


def test_positions_go_on_over_tasks(spark):
    rows = made_up(1, 20)
    got = numbered_turns(spark.createDataFrame(rows, SCHEMA).repartition(3))
    long = sorted((r.position, r.text) for r in got.filter("conv = 9000").collect())
    assert long == [(k + 1, f"turn {k % 9}") for k in range(700)]


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
