"""Jobs that say what to act on, which formats arrive, and how the model does on later quarters."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest

from delayscope.operators import model as MD
from delayscope.operators.lanes import lane_lateness
from delayscope.operators.watch import open_risks
from delayscope.plans import training


def test_newest_prediction_decides(spark):
    rows = [(1, "2024-02-01T10:00:00", 1, 0.9, "a", "m"), (1, "2024-02-02T10:00:00", 0, 0.2, "a", "m"),
            (2, None, 9, 0.9, "a", "m"), (2, "2024-02-01T10:00:00", 0, 0.6, None, "m"), (2, "2024-02-01T10:00:00", 0, 0.6, "b", None),
            (3, "2024-02-01T10:00:00", 1, float("nan"), "a", "m"), (4, "x", 1, 0.71, "a", "m"), (4, "x", 1, float("nan"), "a", "m"),
            (5, "2024-02-01T10:00:00", 1, 0.9, "a", "m"), (None, "2024-02-01T10:00:00", 1, 0.9, "a", "m")]
    preds = spark.createDataFrame(rows, "order_item_id bigint, event_ts string, ingest_batch_id int, late_prob double, market string, shipping_mode string")
    done = spark.createDataFrame([(5,), (5,)], "order_item_id bigint")
    got = {r.order_item_id: (r.market, r.late_prob, r.action) for r in open_risks(preds, done).collect()}
    assert got == {2: ("b", 0.6, "monitor"), 4: ("a", 0.71, "escalate")}


def test_own_order_and_the_ends_of_the_period(spark):
    t = dt.datetime(2024, 6, 1)
    day = dt.timedelta(days=1)
    rows = [(1, 1, 0, t, t + day), (2, 1, 1, t, t - day),           # one order, a line of it shipped before
            (3, 2, 1, t - 99 * day, t - 90 * day), (4, 3, 0, t - 99 * day, t),   # at either end
            (5, 4, 1, None, t - 91 * day), (6, 5, 1, t - 99 * day, None)]
    lines = spark.createDataFrame([(*r, None, "m") for r in rows],
                                  "order_item_id bigint, order_id bigint, label int, order_ts timestamp, ship_ts timestamp, order_region string, shipping_mode string")
    got = {r.order_item_id: (r.n_known, r.late_rate_known) for r in lane_lateness(lines).collect()}
    assert got[1] == got[2] == (1, 1.0)
    assert got[5] == got[6] == (0, None) and len(got) == 6
    assert lane_lateness(lines.limit(0)).count() == 0


def test_model_can_learn_from_lane_history(spark, odd_dir, sf_dir):
    lines = training.split_lines(spark, sf_dir, training.LANE_SPEC)
    assert lines.count() == training.split_lines(spark, sf_dir).count()
    assert training.train_delay_model(spark, sf_dir, spec=training.LANE_SPEC, params=MD.ForestParams(num_trees=5)).first()["auc"] > 0.6


def _json_type(v) -> str:
    if isinstance(v, tuple):
        return v[0]
    return {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}[type(v)]


def _counted(rows) -> dict:
    """Types of the fields of each line by the standard JSON parser."""
    want = defaultdict(int)
    for value in rows:
        line = json.loads(value, parse_int=lambda _: ("integer",), parse_float=lambda _: ("decimal",))
        for field, v in line.items():
            want[field, _json_type(v)] += 1
    return dict(want)


def test_quarters_learn_only_from_what_was_known(spark, sf_dir):
    rows = training.forward_validation(spark, sf_dir, MD.ForestParams(num_trees=5, max_depth=4)).orderBy("quarter_start").collect()
    lines = training.order_lines(spark, sf_dir).select("order_ts", "ship_ts").collect()
    assert sum(r.n_test for r in rows) == sum(o is not None for o, _ in lines)
    for r in rows:
        start = dt.datetime.combine(r.quarter_start, dt.time())
        assert r.n_train == sum(o is not None and s is not None and o < start and s < start for o, s in lines)
        assert (r.auc is None) if r.n_train == 0 else 0 <= r.auc <= 1
    assert rows[0].n_train == 0 and max(r.auc or 0 for r in rows) > 0.55
