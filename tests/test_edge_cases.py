"""Hand-written rows with the awkward cases: padding, impossible dates, bad JSON, ties, NaN."""

from __future__ import annotations

import math
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from delayscope.functions.dates import parse_iso_ts, parse_order_ts, time_parts
from delayscope.functions.ratios import discount_ratio, profit_margin
from delayscope.functions.scores import action_for, margin_for, predicted_late, risk_level_for
from delayscope.operators import evaluate as E
from delayscope.operators import monitor as M
from delayscope.operators import prepare as R
from delayscope.operators import profile as P
from delayscope.operators.ordered import exact_roc_auc, lower_medians, running_totals
from delayscope.spec import FeatureSpec


def test_order_dates_trim_and_reject(spark):
    rows = [("1/31/2018 22:56",), ("  1/31/2018 22:56 ",), ("2/30/2018 1:00",), ("x",), (None,), ("n/a",)]
    df = spark.createDataFrame(rows, "raw string").select(
        "raw", parse_order_ts("raw").alias("ts")).select("raw", "ts", *time_parts("ts"))
    got = [tuple(r) for r in df.collect()]
    assert got[0][1:] == (datetime(2018, 1, 31, 22, 56), 22, 4, 1)
    assert got[1][1:] == got[0][1:]
    assert all(r[1] is None for r in got[2:])
    failures = df.filter(F.col("raw").isNotNull() & F.col("ts").isNull()).count()
    assert failures == 3  # impossible date, junk and 'n/a'; null text is not a failure


def test_iso_times(spark):
    rows = [("2024-03-01T17:31:58.378350",), ("2024-03-01T17:31:58",), ("NaT",), ("",),
            ("2024-02-30T00:00:00",), ("03/01/2024 23:59",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_iso_ts("s")).collect()]
    assert got[0] == datetime(2024, 3, 1, 17, 31, 58, 378350)
    assert got[1] == datetime(2024, 3, 1, 17, 31, 58)
    assert got[2:] == [None] * 5


def test_discount_ratio_and_margin(spark):
    rows = [(20.0, 100.0), (5.0, 0.0), (5.0, None), (None, 10.0), (50.0, 5.0), (1.0, -2.0)]
    df = spark.createDataFrame(rows, "discount double, price double")
    got = [r[0] for r in df.select(discount_ratio("discount", "price")).collect()]
    assert got == [0.2, 0.0, 0.0, None, 10.0, 0.0]
    m = spark.createDataFrame([(-5.0, 10.0), (3.0, 0.0), (None, 2.0), (1.0, None)], "profit double, sales double")
    assert [r[0] for r in m.select(profit_margin("profit", "sales")).collect()] == [-0.5, 0.0, None, 0.0]


# Event lines made up for the test, covering each way a line can be unusable.
EVENT_LINES = [
    (1, '{"order_item_id": 7, "event_ts": "2024-03-01T00:00:59.999", "Market": "Europe", "Department Id": 3, '
        '"Order Item Product Price": 10, "Order Item Discount": 2.5}'),
    (2, '{"Market": "Europe", "extra": [1, 2], "Department Id": 4.0}'),
    (3, '{"Market": 5, "Order Item Quantity": "two"}'),
    (4, '{"order_item_id": 8, "event_ts": "2024-03-01T00:00:00"'),
    (5, 'ping'),
    (6, 'null'),
    (7, '{}'),
    (8, '[{"Market": "Europe"}]'),
    (9, ''),
    (10, '{"Market": null, "discount_ratio": 0.25, "Order Item Product Price": 8.0, "Order Item Discount": 1.0}'),
]


def test_lower_median_and_nulls(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0), ("a", None), ("b", float("nan")), ("c", 5.0)]
    df = spark.createDataFrame(rows, "column_name string, value double")
    got = {r["column_name"]: (r["median"], r["n_values"]) for r in lower_medians(df).collect()}
    assert got == {"a": (2.0, 4), "c": (5.0, 1)}


def test_running_totals_match_brute_force(spark):
    rnd = random.Random(7)
    rows = [(g, float(v), rnd.randint(0, 5)) for g in ("x", "y") for v in rnd.sample(range(1000), 300)]
    df = spark.createDataFrame(rows, "g string, v double, w long")
    got = {(r["g"], r["v"]): (r["w_before"], r["w_total"]) for r in
           running_totals(df, ["g"], "v", ["w"]).collect()}
    for g in ("x", "y"):
        mine = sorted((v, w) for gg, v, w in rows if gg == g)
        total = sum(w for _, w in mine)
        acc = 0
        for v, w in mine:
            assert got[(g, v)] == (acc, total)
            acc += w


def test_exact_auc_matches_pair_count(spark):
    rnd = random.Random(3)
    rows = [(round(rnd.random(), 2), rnd.randint(0, 1)) for _ in range(400)]  # rounding makes ties
    got = exact_roc_auc(spark.createDataFrame(rows, "score double, label int")).first()
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    want = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    assert got["n_pos"] == len(pos) and got["n_neg"] == len(neg)
    assert math.isclose(got["auc"], want, rel_tol=1e-12)
    one_class = exact_roc_auc(spark.createDataFrame([(0.3, 1), (0.6, 1)], "score double, label int")).first()
    assert one_class["auc"] is None and one_class["n_neg"] == 0


def test_class_weights(spark):
    df = spark.createDataFrame([(1, 0), (2, 0), (3, 0), (4, 1)], "order_item_id long, label int")
    got = {r["order_item_id"]: r["weight"] for r in R.class_weights(df).collect()}
    assert got == {1: 1.0, 2: 1.0, 3: 1.0, 4: 3.0}
    none = spark.createDataFrame([(1, 0), (2, 0)], "order_item_id long, label int")
    assert [r["weight"] for r in R.class_weights(none).collect()] == [1.0, 1.0]


def test_category_index_ties_and_null(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "v string")
    got = {(r["value"]): (r["frequency"], r["index"]) for r in R.category_indexes(df, ["v"]).collect()}
    assert got == {"c": (2, 0), "a": (1, 1), "b": (1, 2), None: (1, 3)}


def test_cardinality_counts_null(spark):
    vals = [(i,) for i in range(50)]
    df = spark.createDataFrame(vals + [(None,)], "v int")
    plan_a = R.encoding_plan(spark.createDataFrame(vals, "v int"), ["v"]).first()
    plan_b = R.encoding_plan(df, ["v"]).first()
    assert (plan_a["distinct_values"], plan_a["encoding"]) == (50, "one_hot")
    assert (plan_b["distinct_values"], plan_b["encoding"]) == (51, "index")


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, None)], "a double, b double")
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in P.correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "b")] is None and got[("b", "a")] is None and got[("a", "a")] is None
    assert got[("b", "b")] == pytest.approx(1.0)


def test_thresholds_and_tiers(spark):
    df = spark.createDataFrame([(0.5, 1.0), (0.7, 1.0), (0.71, 1.0), (0.2, 0.0), (float("nan"), 0.0)],
                               "late_prob double, prediction double")
    got = df.select(predicted_late("late_prob").alias("p"), action_for("late_prob").alias("a"),
                    risk_level_for("prediction").alias("r"), margin_for("late_prob", "prediction").alias("m")).collect()
    assert [r["p"] for r in got] == [1, 1, 1, 0, None]
    assert [r["a"] for r in got] == ["normal", "monitor", "escalate", "normal", None]
    assert [r["r"] for r in got] == ["HIGH", "HIGH", "HIGH", "LOW", "LOW"]
    assert got[3]["m"] == pytest.approx(0.3) and got[4]["m"] is None


def test_confusion_cells_and_zero_denominators(spark):
    pairs = spark.createDataFrame([(0, 0), (1, 0), (0, 0)], "label int, predicted int")
    counts = E.confusion_counts(pairs)
    cells = {(r["label"], r["predicted"]): r["n"] for r in E.confusion_long(counts).collect()}
    assert cells == {(0, 0): 2, (0, 1): 0, (1, 0): 1, (1, 1): 0}
    m = E.binary_metrics(counts).first()
    assert (m["precision"], m["recall"], m["f1"]) == (0.0, 0.0, 0.0)
    w = E.weighted_metrics(counts).first()
    assert w["recall"] == pytest.approx(w["accuracy"])


def test_alignment_does_not_fan_out(spark):
    preds = spark.createDataFrame([(1, 0.9), (1, 0.4), (2, 0.3), (None, 0.8)], "order_item_id long, late_prob double")
    outs = spark.createDataFrame([(1, 1, "X"), (3, 0, "Y")], "order_item_id long, actual_late int, market string")
    aligned = E.align_outcomes(preds, outs)
    assert aligned.count() == 2
    u = E.unmatched_counts(preds, outs).first()
    assert (u["unmatched_predictions"], u["unmatched_outcomes"]) == (2, 1)


def test_window_revisions_and_freshness(spark):
    docs = spark.createDataFrame([
        ("d1", datetime(2024, 2, 1, 5, 0), datetime(2024, 2, 1, 5, 1), "Europe", 0.4, 2, 1),
        ("d2", datetime(2024, 2, 1, 5, 0), datetime(2024, 2, 1, 5, 1), "Europe", 0.5, 3, 2),
        ("d3", datetime(2024, 2, 1, 5, 0), datetime(2024, 2, 1, 5, 1), "Europe", 0.5, 3, 2),
        ("d4", datetime(2024, 2, 1, 5, 0), datetime(2024, 2, 1, 5, 1), None, 0.9, 1, 1),
        ("d5", None, None, "Africa", 0.1, 1, 3),
    ], "doc_id string, window_start timestamp, window_end timestamp, market string, "
       "avg_late_prob double, events int, batch_id int")
    cur = {r["market"]: (r["avg_late_prob"], r["events"], r["batch_id"]) for r in M.current_windows(docs).collect()}
    assert cur == {"Europe": (0.5, 3, 2), None: (0.9, 1, 1)}
    fresh = M.aggregate_freshness(docs, datetime(2024, 2, 1, 5, 10), 10).first()
    assert (fresh["total_aggregates"], fresh["recent_aggregates"]) == (5, 4)  # exactly 10 minutes is recent
    preds = spark.createDataFrame([("2024-02-01T05:05:00",), ("2024-02-01T05:05:01",), ("bad",)], "event_ts string")
    pf = M.prediction_freshness(preds, datetime(2024, 2, 1, 5, 10), 5).first()
    assert pf["recent_predictions"] == 1  # exactly 5 minutes old is not recent
    assert pf["latest_event_ts"] == datetime(2024, 2, 1, 5, 5, 1)


def test_barred_feature_rejected():
    with pytest.raises(ValueError):
        FeatureSpec(numeric=("days_scheduled", "days_real"))


def test_trend_without_dedupe_counts_every_revision(spark, odd_dir):
    from delayscope.plans import live as L
    current = {r["window_start"]: r["n_markets"] for r in L.market_risk_trend(spark, odd_dir).collect()}
    raw = {r["window_start"]: r["n_markets"] for r in L.market_risk_trend(spark, odd_dir, dedupe=False).collect()}
    assert set(current) == set(raw) and all(raw[w] >= current[w] for w in current)
    assert sum(raw.values()) > sum(current.values())


def test_positions_within_groups_match_a_sort(spark):
    from delayscope.operators.ordered import positions_within
    rnd = random.Random(11)
    rows = [(g, rnd.randint(1, 5), f"v{rnd.randint(0, 10**6)}") for g in ("a", "b", "c") for _ in range(500)]
    df = spark.createDataFrame(rows, "g string, f int, v string").repartition(7)
    got = positions_within(df, "g", [F.desc("f"), F.asc("v")]).collect()
    for g in ("a", "b", "c"):
        mine = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        seen = sorted((r["position"], r["f"], r["v"]) for r in got if r["g"] == g)
        assert [(p, f, v) for p, f, v in seen] == [(i, r[1], r[2]) for i, r in enumerate(mine)]
