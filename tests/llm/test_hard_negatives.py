"""Hard negatives against a comparison of all rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from delayscope.llm.hard_negatives import hard_negatives, tiles

SCHEMA = "vec_id long, label long, embedding array<double>, id long, rank string"


def brute_force(rows):
    good = [(i, y, [math.floor(256 * x) for x in v]) for i, y, v in rows
            if i is not None and y is not None and v and all(x is not None and math.isfinite(x) and abs(x) < 1e6 for x in v)]
    for anchor, label, v in good:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, y) for i, y, w in good if i != anchor and len(w) == len(v))
        for p, positive, _ in [x for x in scored if x[2] == label][:5]:
            near = [(i, -s) for s, i, y in scored if y != label and 30 * -p <= -100 * s <= 90 * -p]
            for rank, (negative, s) in enumerate(near[:10], 1):
                yield anchor, positive, rank, negative, -p, s


@pytest.mark.parametrize("size,shard", [(1.0, 8192), (1.0, 100), (2e5, 90)])
def test_equal_brute_force(spark, size, shard):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, 8))
    rows = [(k, int(rng.integers(4)), (size * (centres[k % 6] + 0.4 * rng.standard_normal(8))).tolist()) for k in range(400)]
    rows += [(k, 1, rows[k % 7][2]) for k in range(400, 520)]
    rows += [(600, None, rows[0][2]), (610, 1, None), (620, 1, [None] * 8), (630, 1, [math.nan] * 8), (640, 1, [math.inf] * 8),
             (650, 1, [0.0] * 8), (660, 1, [1e300] * 8), (670, 1, []), (680, 2, [1.0, 2.0]), (681, 2, [1.0, 2.0]), (682, 3, [0.5, 1.0]),
             (None, 1, [0.1] * 8), (690, 9, rows[1][2])]
    df = spark.createDataFrame([(*r, 7, "clash") for r in rows], SCHEMA).repartition(4)
    got = [tuple(r) for r in hard_negatives(df, F.col("vec_id") % 10 == 0, shard_vectors=shard).collect()]
    want = sorted(brute_force(rows))
    assert sorted(got) == want and len(want) > 500


def test_tiles_hold_every_row_once():
    for n, dims in ((1, 3), (1000, 1), (1000, 2), (5000, 40)):
        leaves = tiles(np.random.default_rng(n).integers(0, 50, (n, dims)))
        assert sorted(np.concatenate(leaves)) == list(range(n)) and max(map(len, leaves)) <= 64
        assert len(leaves) <= 2 * -(-n // 64)


def test_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
