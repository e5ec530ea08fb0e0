"""Prediction-log, outcome and window-log jobs against DuckDB statements of their expected results."""

from __future__ import annotations

import pytest

from delayscope.plans import live as L
from tests.conftest import assert_same_rows

CASES = [
    (L.align_predictions_outcomes, L.ALIGN_PREDICTIONS_OUTCOMES_SQL),
    (L.unmatched_predictions, L.UNMATCHED_PREDICTIONS_SQL),
    (L.confusion_matrix, L.CONFUSION_MATRIX_SQL),
    (L.validate_live_predictions, L.VALIDATE_LIVE_PREDICTIONS_SQL),
    (L.roc_auc_exact, L.ROC_AUC_EXACT_SQL),
    (L.outcome_distribution, L.OUTCOME_DISTRIBUTION_SQL),
    (L.prediction_distribution, L.PREDICTION_DISTRIBUTION_SQL),
    (L.threshold_predictions, L.THRESHOLD_PREDICTIONS_SQL),
    (L.risk_tiers, L.RISK_TIERS_SQL),
    (L.parse_risk_windows, L.PARSE_RISK_WINDOWS_SQL),
    (L.current_risk_windows, L.CURRENT_RISK_WINDOWS_SQL),
    (L.latest_window_risk, L.LATEST_WINDOW_RISK_SQL),
    (L.market_risk_trend, L.MARKET_RISK_TREND_SQL),
    (L.market_risk_trend_weighted, L.MARKET_RISK_TREND_WEIGHTED_SQL),
    (L.latest_predictions, L.LATEST_PREDICTIONS_SQL),
    (L.prediction_window_risk, L.PREDICTION_WINDOW_RISK_SQL),
    (L.recent_risk_windows, L.RECENT_RISK_WINDOWS_SQL),
    (L.support_weighted_metrics, L.SUPPORT_WEIGHTED_METRICS_SQL),
    (L.classification_report, L.CLASSIFICATION_REPORT_SQL),
    (L.prediction_freshness, L.PREDICTION_FRESHNESS_SQL),
    (L.aggregate_freshness, L.AGGREGATE_FRESHNESS_SQL),
    (L.monitor_stream_health, L.MONITOR_STREAM_HEALTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_expected_sql(spark, sf_dir, odd_dir, job, sql, which):
    d = sf_dir if which == "sf" else odd_dir
    assert_same_rows(job(spark, d), sql, d)


def test_drift_matches_expected_sql(spark, sf_dir):
    assert_same_rows(L.prediction_drift_by_market(spark, sf_dir), L.PREDICTION_DRIFT_BY_MARKET_SQL, sf_dir)
