"""Packed sequences against the tokenizer itself; all texts are made up for the test."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from delayscope.llm.packing import pack_documents, packing_plan, sequences, tokenizer_path

CAPACITY = 64


@pytest.fixture(scope="module")
def packed(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "Don't STOP", "Éá  x y <|endoftext|> z", "a" * 3000, "ß\x1cǅ 12,5 \x85",
             "J̌ J̌. x<|ENDOFTEXT|>. Σας, İ. á! ab.'S é!! 中文。. ..."]
    texts += [" ".join("".join(rng.choices("abcdeé'1 ", k=5)) for _ in range(rng.randint(0, 90))) for _ in range(150)]
    rows = [(None if k == 9 else k // 2 * 2, t, "clash") for k, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(5)
    return rows, pack_documents(df, tokenizer_path(), CAPACITY)


def test_pieces_are_the_documents(packed):
    from tokenizers import Tokenizer

    rows, df = packed
    plain = Tokenizer.from_file(tokenizer_path())
    want = Counter()
    for doc_id, text, _ in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        for k, start in enumerate(range(0, len(ids), CAPACITY)):
            want[doc_id, k, start, tuple(ids[start:start + CAPACITY])] += 1
    got = df.collect()
    assert Counter((r.doc_id, r.piece, r.start, tuple(r.ids)) for r in got) == want
    assert all(r.length == len(r.ids) and r.checksum == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in got)


def test_sequences_are_gapless_and_nearly_full(packed):
    _, df = packed
    pieces = df.collect()
    whole = {r.sequence_id: r.ids for r in sequences(df).collect()}
    assert sum(map(len, whole.values())) == sum(r.length for r in pieces)
    for r in pieces:
        assert whole[r.sequence_id][r.offset:r.offset + r.length] == r.ids
    assert max(map(len, whole.values())) <= CAPACITY
    assert len(whole) <= 1.05 * sum(r.length for r in pieces) / CAPACITY + 1


def fewest(sizes: list[int], capacity: int) -> int:
    """Fewest sequences by trying everything."""
    best = len(sizes)

    def put(k: int, bins: list[int]) -> None:
        nonlocal best
        if len(bins) >= best:
            return
        if k == len(sizes):
            best = len(bins)
            return
        for i in range(len(bins)):
            if bins[i] + sizes[k] <= capacity and bins[i] not in bins[:i]:
                put(k + 1, [*bins[:i], bins[i] + sizes[k], *bins[i + 1:]])
        put(k + 1, [*bins, sizes[k]])

    put(0, [])
    return best


@pytest.mark.parametrize("seed", range(40))
def test_plan_is_whole_and_close_to_the_best(seed):
    rng = random.Random(seed)
    capacity = 30
    sizes = sorted((rng.randint(11 if seed % 2 else 1, capacity) for _ in range(9)), reverse=True)
    plan = packing_plan(Counter(sizes), capacity).tolist()
    used = Counter()
    for size, n in Counter(sizes).items():
        rows = [r for r in plan if r[0] == size]
        for k in range(n):
            _, first, sequence, per, offset = max(r for r in rows if r[1] <= k)
            at = sequence + (k - first) // per, offset + (k - first) % per * size
            for place in range(at[1], at[1] + size):
                assert place < capacity
                used[at[0], place] += 1
    assert set(used.values()) == {1} and len(used) == sum(sizes)
    # Two large pieces a sequence: matching them greedily is the best there is.
    assert len({s for s, _ in used}) <= fewest(sizes, capacity) + (0 if seed % 2 else 1)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path()).count() == 0
    assert os.path.isfile(tokenizer_path())
