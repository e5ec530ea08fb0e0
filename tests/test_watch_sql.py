"""Alerts, calibration and drift against DuckDB statements of their expected results."""

from __future__ import annotations

import datetime as dt

import pytest

from delayscope.operators import watch


def test_alerts_do_not_depend_on_how_a_market_is_cut(spark, monkeypatch):
    start = dt.datetime(2024, 2, 1)
    rows = [(start + dt.timedelta(minutes=k), start, m, (k * 37 % 101) / 101, 1)
            for k in range(60) for m in ("Europe", None)]
    windows = spark.createDataFrame(rows, "window_start timestamp, window_end timestamp, market string, avg_late_prob double, events int")
    whole = sorted(map(str, watch.window_alerts(windows, span=5).collect()))
    monkeypatch.setattr(watch, "WINDOWS_PER_TASK_GROUP", 7)
    assert whole and sorted(map(str, watch.window_alerts(windows, span=5).collect())) == whole


def test_empty_sides_have_no_distance(spark):
    some = spark.createDataFrame([("x", 1.0)], "kind string, size double")
    got = {r.feature: r for r in watch.feature_drift(some, some.limit(0), ("kind",), ("size",)).collect()}
    assert (got["kind"].n_history, got["kind"].n_live, got["kind"].distance) == (1, 0, None)
    assert (got["size"].n_history, got["size"].n_live, got["size"].distance) == (1, 0, None)
