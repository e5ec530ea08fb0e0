"""What jobs must do besides returning rows: write their tables, fail or warn on bad sources."""

from __future__ import annotations

import os
import tempfile
import warnings

import pytest

from delayscope.plans import history as H
from delayscope.plans import live as L
from delayscope.plans import training as T


def _scratch(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), name)


def test_missing_tables_fail(spark):
    empty = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(FileNotFoundError):
        L.monitor_stream_health(spark, empty)
    with pytest.raises(FileNotFoundError):
        L.prediction_freshness(spark, empty)


def test_empty_window_log_is_an_error_but_degrades_health(spark, sf_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("risk_predictions", "risk_windows"):
        df = spark.read.parquet(f"{sf_dir}/{name}.parquet")
        (df.limit(0) if name == "risk_windows" else df).write.parquet(f"{folder}/{name}.parquet")
    with pytest.raises(RuntimeError):
        L.aggregate_freshness(spark, folder)
    report = L.monitor_stream_health(spark, folder).first()
    assert report["status"] == "DEGRADED" and report["total_aggregates"] == 0


def test_no_recent_prediction_warns(spark, sf_dir):
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        row = L.prediction_freshness(spark, sf_dir, as_of="2030-01-01 00:00:00").first()
    assert row["recent_predictions"] == 0 and row["latest_event_ts"] is None
    assert any("no prediction" in str(w.message) for w in caught)


def test_caller_paths_are_never_replaced(spark, sf_dir):
    taken = _scratch("taken")
    os.makedirs(taken)
    with open(os.path.join(taken, "keep.txt"), "w") as fh:
        fh.write("mine")
    with pytest.raises(Exception):
        H.ingest_order_history(spark, sf_dir, output_path=taken)
    assert open(os.path.join(taken, "keep.txt")).read() == "mine"


def test_training_saves_metrics_next_to_the_model(spark):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    model_dir = _scratch("model")
    metrics = T.train_delay_model(spark, small, model_dir=model_dir).first()
    from delayscope.sources.model_io import load_metrics
    saved = load_metrics(spark, model_dir).first()
    assert saved.asDict() == metrics.asDict()
    assert os.path.isdir(os.path.join(model_dir, "pipeline"))
