"""Jobs without expected-result SQL, checked against brute-force Python over the same tables."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime

import pytest

from delayscope.plans import history as H
from delayscope.plans import live as L
from delayscope.plans import training as T
from delayscope.spec import EVENT_FIELDS
from tests.conftest import duck

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$")


def _fits(value, t):
    if t in ("int", "bigint"):
        return isinstance(value, int) and not isinstance(value, bool) and (
            t == "bigint" or -2**31 <= value < 2**31)
    if t == "double":
        return isinstance(value, (int, float)) and not isinstance(value, bool)
    return isinstance(value, str)


def _parse_line(text):
    """(fields, reason) for one event line, by the stream rules."""
    try:
        obj = json.loads(text)
    except (ValueError, TypeError):
        return None, "not_object"
    if not isinstance(obj, dict):
        return None, "not_object"
    fields, bad = {}, False
    for key, name, t in EVENT_FIELDS:
        v = obj.get(key)
        if v is None:
            fields[name] = None
        elif _fits(v, t):
            fields[name] = float(v) if t == "double" else v
        else:
            fields[name], bad = None, True
    return fields, ("bad_field" if bad else None)


def _iso(text):
    if text is None or not ISO.match(text):
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def test_binned_auc_is_close_to_exact(spark, sf_dir):
    exact = L.roc_auc_exact(spark, sf_dir).first()
    binned = L.roc_auc_binned(spark, sf_dir).first()
    assert (binned["n_pos"], binned["n_neg"]) == (exact["n_pos"], exact["n_neg"])
    assert abs(binned["auc"] - exact["auc"]) <= 0.01


def test_market_shares_match_unrounded_means(spark, sf_dir):
    con = duck(sf_dir)
    preds = dict((m, (p, n, s)) for m, p, n, s in con.execute(
        "SELECT market, avg(late_prob), count(*), avg(CASE WHEN late_prob >= 0.5 THEN 1.0 ELSE 0.0 END) "
        "FROM (SELECT DISTINCT * FROM risk_predictions) WHERE market IS NOT NULL "
        "AND (isfinite(late_prob) OR isinf(late_prob)) GROUP BY market").fetchall())
    outs = dict((m, (a, n)) for m, a, n in con.execute(
        "SELECT market, avg(actual_late), count(*) FROM (SELECT DISTINCT * FROM delivery_outcomes) "
        "WHERE market IS NOT NULL GROUP BY market").fetchall())
    for r in L.predictions_by_market(spark, sf_dir).collect():
        p, n, s = preds[r["market"]]
        assert r["n"] == n and abs(r["mean_late_prob"] - p) <= 5e-4 + 1e-12 and abs(r["pred_late_share"] - s) <= 5e-4 + 1e-12
    for r in L.outcomes_by_market(spark, sf_dir).collect():
        a, n = outs[r["market"]]
        assert r["n"] == n and abs(r["actual_late_rate"] - a) <= 5e-4 + 1e-12
    both = {r["market"]: r for r in L.market_predicted_vs_actual(spark, sf_dir).collect()}
    assert set(both) == set(preds) | set(outs)
    for m, r in both.items():
        assert (r["n_predictions"] is None) == (m not in preds) and (r["n_outcomes"] is None) == (m not in outs)


def test_profile_report_sections(spark, sf_dir):
    rows = H.profile_order_history(spark, sf_dir).collect()
    sections = {r["section"] for r in rows}
    assert sections == {"rows", "parse_failures", "discount_audit", "label_balance", "nulls",
                        "late_rate_shipping_mode", "late_rate_order_region", "cardinality",
                        "label_correlation"}
    counts = {r["metric"]: r["value"] for r in rows if r["section"] == "rows"}
    con = duck(sf_dir)
    total, lines = con.execute("SELECT count(*), count(DISTINCT order_item_id) FROM order_items").fetchone()
    assert counts == {"export_rows": total, "distinct_lines": lines, "repeated_rows": total - lines}
    failures = [r["value"] for r in rows if r["section"] == "parse_failures"]
    assert failures == [float(H.order_date_parse_failures(spark, sf_dir, report=False).count())]


def test_dashboard_feed_panels(spark, sf_dir):
    feed = L.risk_dashboard_feed(spark, sf_dir).collect()
    recent = [r for r in feed if r["panel"] == "recent"]
    assert len(recent) == L.recent_risk_windows(spark, sf_dir).count()
    latest = {r["market"] for r in feed if r["panel"] == "latest"}
    assert latest == {r["market"] for r in L.latest_window_risk(spark, sf_dir).collect()}
    trend = [r for r in feed if r["panel"] == "trend"]
    assert len(trend) == L.market_risk_trend(spark, sf_dir).count()


def test_assembled_vectors_have_one_slot_per_name(spark, sf_dir):
    n_slots = T.feature_slot_names(spark, sf_dir).count()
    sizes = {len(r["features"]) for r in T.assembled_features(spark, sf_dir).select("features").collect()}
    assert sizes == {n_slots}
