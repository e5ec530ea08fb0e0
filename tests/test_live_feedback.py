"""Acting on the stream, its archive, and models that learn from delivered orders."""

from __future__ import annotations

import os
import shutil
import tempfile
from datetime import datetime

import pytest

from delayscope.operators import evaluate as E
from delayscope.operators import model as MD
from delayscope.operators.prepare import exact_medians
from delayscope.plans import live as L
from delayscope.plans import training as T
from delayscope.spec import DEFAULT_SPEC


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return T.fitted_model(spark, small_dir)[0]


def test_backtest_measures_both_models_on_the_same_pairs(spark, small_dir, sf_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(FileNotFoundError):
        T.backtest_saved_model(spark, sf_dir, folder)
    T.fit_model(spark, small_dir, folder)
    row = T.backtest_saved_model(spark, sf_dir, folder).first()
    assert row == T.backtest_saved_model(spark, sf_dir, folder).first()
    exact, counts = L.roc_auc_exact(spark, sf_dir).first(), L.validate_live_predictions(spark, sf_dir, report=False).first()
    assert row.n_pairs == counts.n_pairs and row.logged_auc == pytest.approx(exact.auc)
    assert (row.logged_precision, row.logged_recall, row.logged_f1) == pytest.approx((counts.precision, counts.recall, counts.f1))
    assert all(0 <= x <= 1 for x in row[1:]) and row.saved_auc != row.logged_auc


def test_retraining_keeps_the_holdout_out(spark, sf_dir, monkeypatch):
    seen, folder = [], tempfile.mkdtemp(prefix="run-", dir="/tmp")
    fit = MD.fit_forest

    def watched(train, *args):
        seen.append(train.select("order_item_id").distinct())
        return fit(train, *args)

    monkeypatch.setattr(MD, "fit_forest", watched)
    row = T.retrain_with_outcomes(spark, sf_dir, folder, MD.ForestParams(num_trees=5, max_depth=3)).first()
    live = T._live_rows(spark, sf_dir, DEFAULT_SPEC)
    holdout = live.filter("split = 'test'").select("order_item_id")
    assert len(seen) == 2 and all(train.join(holdout, "order_item_id").isEmpty() for train in seen)
    assert (row.n_live_train + row.n_holdout, row.n_holdout) == (live.count(), holdout.count())
    assert 0 <= row.auc_before <= 1 and 0 <= row.auc_after <= 1
    assert T.scoring_model(spark, sf_dir, folder).stages


def test_fractions_are_nested(spark, small_dir):
    params = MD.ForestParams(num_trees=5, max_depth=3)
    rows = T.training_fraction_curve(spark, small_dir, (0.25, 1.0), params).collect()
    assert [r.fraction for r in rows] == [0.25, 1.0] and rows[0].n_test == rows[1].n_test
    small, whole = (T.training_lines(spark, small_dir, fraction=f).select("order_item_id") for f in (0.25, 1.0))
    assert [r.n_train for r in rows] == [small.count(), whole.count()] and small.exceptAll(whole).isEmpty()


def test_model_fills_nulls_with_exact_medians(spark, small_dir):
    train = T.training_lines(spark, small_dir)
    surrogate = MD.fit_imputer(train, DEFAULT_SPEC).surrogateDF.first().asDict()
    want = {f"{r.column_name}__num": r.median for r in exact_medians(train, list(DEFAULT_SPEC.numeric)).collect()}
    assert surrogate == want


@pytest.mark.parametrize("scores", [
    [(0.5001, 0), (0.5005, 1)] * 40,
    [(0.3, 0)] * 500 + [(0.3001, 1)] * 300 + [(0.2999, 1)] * 200 + [(0.3, 1)] * 50,
    [((k * 7919 % 10007) / 1e7, k % 3 % 2) for k in range(5000)]])
def test_binned_auc_is_close_wherever_scores_crowd(spark, scores):
    pairs = spark.createDataFrame(scores, "late_prob double, actual_late int")
    exact, binned = E.roc_auc(pairs).first(), E.roc_auc_binned(pairs).first()
    assert abs(exact.auc - binned.auc) <= 0.001 and exact[1:] == binned[1:]
    assert E.roc_auc_binned(pairs.filter("actual_late = 1")).first().auc is None
