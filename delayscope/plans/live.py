"""Jobs over the live logs: predictions, delivered outcomes and window-risk documents."""

from __future__ import annotations

import warnings
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.functions.scores import action_for, margin_for, risk_level_for
from delayscope.operators import evaluate as E
from delayscope.operators import monitor as M
from delayscope.operators.ordered import materialise
from delayscope.plans.common import distinct_outcomes, distinct_predictions, log, table
from delayscope.sources.windows import parse_window_docs

# DuckDB: the shared CTEs of the expected-result SQL below.
_PAIRS_SQL = """
WITH preds AS (SELECT DISTINCT * FROM risk_predictions),
outs AS (SELECT DISTINCT * FROM delivery_outcomes),
aligned AS (
  SELECT p.order_item_id, p.ingest_batch_id, p.late_prob, p.prediction,
         CASE WHEN (NOT isfinite(p.late_prob) AND NOT isinf(p.late_prob)) THEN NULL WHEN p.late_prob >= 0.5 THEN 1 ELSE 0 END AS predicted_late,
         o.actual_late, p.market, o.market AS outcome_market
  FROM preds p JOIN outs o ON p.order_item_id = o.order_item_id),
pairs AS (SELECT * FROM aligned WHERE NOT (NOT isfinite(late_prob) AND NOT isinf(late_prob)))
"""

_WINDOWS_SQL = """
WITH docs AS (
  SELECT doc_id, try_strptime(window_start, ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f']) AS window_start,
         try_strptime(window_end, ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f']) AS window_end,
         market, avg_late_prob, events, batch_id FROM risk_windows),
cur AS (
  SELECT window_start, arg_max(window_end, (batch_id, window_end, avg_late_prob, events)) AS window_end, market,
         arg_max(avg_late_prob, (batch_id, window_end, avg_late_prob, events)) AS avg_late_prob,
         arg_max(events, (batch_id, window_end, avg_late_prob, events)) AS events, max(batch_id) AS batch_id
  FROM docs WHERE window_start IS NOT NULL GROUP BY window_start, market)
"""


def _aligned(spark: SparkSession, tables_dir: str) -> DataFrame:
    preds = distinct_predictions(spark, tables_dir)
    return E.with_predicted_late(E.align_outcomes(preds, distinct_outcomes(spark, tables_dir)))


def _pair_counts(spark: SparkSession, tables_dir: str, use_logged_class: bool) -> DataFrame:
    pairs = E.pairs_for_metrics(_aligned(spark, tables_dir))
    predicted = (F.col("prediction") == 1.0) if use_logged_class else (F.col("predicted_late") == 1)
    pairs = pairs.select(F.col("actual_late").alias("label"), predicted.cast("int").alias("predicted"))
    return E.confusion_counts(pairs)


def align_predictions_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct logged prediction paired with the outcome of its order line."""
    return _aligned(spark, tables_dir).select(
        "order_item_id", "ingest_batch_id", "late_prob", "predicted_late", "actual_late", "market",
        "outcome_market")


ALIGN_PREDICTIONS_OUTCOMES_SQL = _PAIRS_SQL + """
SELECT order_item_id, ingest_batch_id, late_prob, CAST(predicted_late AS INTEGER) AS predicted_late,
       actual_late, market, outcome_market FROM aligned
"""


def unmatched_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions without an outcome and outcomes without a prediction."""
    return E.unmatched_counts(distinct_predictions(spark, tables_dir), distinct_outcomes(spark, tables_dir))


UNMATCHED_PREDICTIONS_SQL = """
WITH preds AS (SELECT DISTINCT * FROM risk_predictions),
outs AS (SELECT DISTINCT * FROM delivery_outcomes)
SELECT (SELECT count(*) FROM preds p WHERE p.order_item_id IS NULL
          OR NOT EXISTS (SELECT 1 FROM outs o WHERE o.order_item_id = p.order_item_id)) AS unmatched_predictions,
       (SELECT count(*) FROM outs o WHERE NOT EXISTS
          (SELECT 1 FROM preds p WHERE p.order_item_id = o.order_item_id)) AS unmatched_outcomes
"""


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paired predictions per (actual, logged predicted class); all four cells present."""
    return E.confusion_long(_pair_counts(spark, tables_dir, use_logged_class=True))


CONFUSION_MATRIX_SQL = _PAIRS_SQL + """,
grid AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(label, predicted))
SELECT g.label, g.predicted,
       CAST((SELECT count(*) FROM pairs WHERE actual_late = g.label
             AND CAST(prediction = 1.0 AS INTEGER) = g.predicted) AS BIGINT) AS n
FROM grid g
"""


def support_weighted_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 of the logged predictions."""
    return E.weighted_metrics(_pair_counts(spark, tables_dir, use_logged_class=True))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and averages."""
    return E.classification_report(_pair_counts(spark, tables_dir, use_logged_class=True))


def validate_live_predictions(spark: SparkSession, tables_dir: str, report: bool = True) -> DataFrame:
    """Pair logged predictions with outcomes and measure the late class.

    Also reports, through the log, the late shares by market, the unmatched
    counts and the per-class table.
    """
    counts = _pair_counts(spark, tables_dir, use_logged_class=False)
    if report:
        for name, df in (("late share by market", market_predicted_vs_actual(spark, tables_dir)),
                         ("unmatched", unmatched_predictions(spark, tables_dir)),
                         ("per-class report", E.classification_report(counts))):
            for row in df.toLocalIterator():
                log.warning("%s: %s", name, row.asDict())
    return E.binary_metrics(counts)


VALIDATE_LIVE_PREDICTIONS_SQL = _PAIRS_SQL + """,
c AS (SELECT count(*) AS n,
        count(*) FILTER (WHERE predicted_late = 1 AND actual_late = 1) AS tp,
        count(*) FILTER (WHERE predicted_late = 1 AND actual_late = 0) AS fp,
        count(*) FILTER (WHERE predicted_late = 0 AND actual_late = 1) AS fn,
        count(*) FILTER (WHERE predicted_late = 0 AND actual_late = 0) AS tn FROM pairs),
m AS (SELECT *, CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0.0 END AS accuracy,
        CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
        CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall FROM c)
SELECT n AS n_pairs, tp, fp, fn, tn, CAST(accuracy AS DOUBLE) AS accuracy,
       CAST(precision AS DOUBLE) AS precision, CAST(recall AS DOUBLE) AS recall,
       CAST(CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
            ELSE 0.0 END AS DOUBLE) AS f1 FROM m
"""


def roc_auc_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of logged late probabilities against outcomes."""
    return E.roc_auc(E.pairs_for_metrics(_aligned(spark, tables_dir)))


ROC_AUC_EXACT_SQL = _PAIRS_SQL + """
SELECT CASE WHEN (SELECT count(*) FROM pairs WHERE actual_late = 1) > 0
             AND (SELECT count(*) FROM pairs WHERE actual_late = 0) > 0 THEN
  (SELECT sum(CASE WHEN a.late_prob > b.late_prob THEN 1.0 WHEN a.late_prob = b.late_prob THEN 0.5 ELSE 0 END)
   FROM pairs a JOIN pairs b ON a.actual_late = 1 AND b.actual_late = 0)
  / ((SELECT count(*) FROM pairs WHERE actual_late = 1) * (SELECT count(*) FROM pairs WHERE actual_late = 0))
  END AS auc,
  (SELECT count(*) FROM pairs WHERE actual_late = 1) AS n_pos,
  (SELECT count(*) FROM pairs WHERE actual_late = 0) AS n_neg
"""


def roc_auc_binned(spark: SparkSession, tables_dir: str, num_bins: int = 1000) -> DataFrame:
    """ROC AUC from at most `num_bins` score thresholds (MLlib evaluator)."""
    return E.roc_auc_binned(E.pairs_for_metrics(_aligned(spark, tables_dir)), num_bins=num_bins)


def market_predicted_vs_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted and actual late shares per market, side by side."""
    return E.compare_by_market(distinct_predictions(spark, tables_dir), distinct_outcomes(spark, tables_dir))


def outcome_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, late and on-time outcomes with percentages."""
    return E.share_counts(distinct_outcomes(spark, tables_dir), "actual_late", "total", "n_late",
                          "n_on_time", "pct_late", "pct_on_time")


OUTCOME_DISTRIBUTION_SQL = """
WITH outs AS (SELECT DISTINCT * FROM delivery_outcomes WHERE actual_late IS NOT NULL)
SELECT count(*) AS total, count(*) FILTER (WHERE actual_late = 1) AS n_late,
       count(*) FILTER (WHERE actual_late = 0) AS n_on_time,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE actual_late = 1) / count(*) END AS pct_late,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE actual_late = 0) / count(*) END AS pct_on_time
FROM outs
"""


def prediction_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, predicted-late and predicted-on-time logged predictions with percentages."""
    preds = distinct_predictions(spark, tables_dir).filter(~F.isnan("late_prob"))
    flagged = preds.select((F.col("late_prob") >= 0.5).cast("int").alias("flag"))
    return E.share_counts(flagged, "flag", "total", "n_pred_late", "n_pred_on_time",
                          "pct_pred_late", "pct_pred_on_time")


PREDICTION_DISTRIBUTION_SQL = """
WITH preds AS (SELECT DISTINCT * FROM risk_predictions), ok AS (SELECT * FROM preds WHERE NOT (NOT isfinite(late_prob) AND NOT isinf(late_prob)))
SELECT count(*) AS total, count(*) FILTER (WHERE late_prob >= 0.5) AS n_pred_late,
       count(*) FILTER (WHERE late_prob < 0.5) AS n_pred_on_time,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE late_prob >= 0.5) / count(*) END AS pct_pred_late,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE late_prob < 0.5) / count(*) END AS pct_pred_on_time
FROM ok
"""


def predictions_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean late probability, count and predicted-late share per market."""
    return E.predictions_by_market(distinct_predictions(spark, tables_dir))


def outcomes_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual late share and count of outcomes per market."""
    return E.outcomes_by_market(distinct_outcomes(spark, tables_dir))


def threshold_predictions(spark: SparkSession, tables_dir: str, t: float = 0.5) -> DataFrame:
    """Late (1) or on-time (0) call per logged prediction at threshold t; NaN gives null."""
    preds = E.with_predicted_late(distinct_predictions(spark, tables_dir), t)
    return preds.select("order_item_id", "ingest_batch_id", "event_ts", "late_prob", "predicted_late")


THRESHOLD_PREDICTIONS_SQL = """
SELECT order_item_id, ingest_batch_id, event_ts, late_prob,
       CAST(CASE WHEN (NOT isfinite(late_prob) AND NOT isinf(late_prob)) THEN NULL WHEN late_prob >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS predicted_late
FROM (SELECT DISTINCT * FROM risk_predictions)
"""


def risk_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk level, margin over one half and recommended action per logged prediction."""
    preds = distinct_predictions(spark, tables_dir)
    return preds.select("order_item_id", "ingest_batch_id", "event_ts", "late_prob", "prediction",
                        risk_level_for("prediction").alias("risk_level"),
                        margin_for("late_prob", "prediction").alias("margin"),
                        action_for("late_prob").alias("action"))


RISK_TIERS_SQL = """
SELECT order_item_id, ingest_batch_id, event_ts, late_prob, prediction,
       CASE WHEN prediction = 1.0 THEN 'HIGH' ELSE 'LOW' END AS risk_level,
       CASE WHEN (NOT isfinite(late_prob) AND NOT isinf(late_prob)) THEN NULL WHEN prediction = 1.0 THEN late_prob - 0.5
            ELSE (1 - late_prob) - 0.5 END AS margin,
       CASE WHEN (NOT isfinite(late_prob) AND NOT isinf(late_prob)) THEN NULL WHEN late_prob > 0.7 THEN 'escalate'
            WHEN late_prob > 0.5 THEN 'monitor' ELSE 'normal' END AS action
FROM (SELECT DISTINCT * FROM risk_predictions)
"""


def latest_predictions(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The n newest logged predictions by event time (unreadable times left out)."""
    preds = M.with_event_time(distinct_predictions(spark, tables_dir)).filter(F.col("event_time").isNotNull())
    return (preds.orderBy(F.desc("event_time"), F.desc("ingest_batch_id"),
                          F.asc_nulls_last("order_item_id"), F.desc("late_prob"))
                 .limit(n)
                 .select("event_time", "order_item_id", "market", "late_prob", "prediction", "ingest_batch_id"))


def prediction_window_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute, per-market mean late probability recomputed from the prediction log."""
    preds = M.with_event_time(distinct_predictions(spark, tables_dir))
    ok = preds.filter(F.col("event_time").isNotNull() & ~F.isnan("late_prob"))
    start = F.date_trunc("minute", "event_time")
    return (ok.groupBy(start.alias("window_start"), "market")
              .agg(F.avg("late_prob").alias("avg_late_prob"), F.count(F.lit(1)).alias("events"))
              .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("window_end"),
                      "market", "avg_late_prob", "events"))


# ----- window-risk log ---------------------------------------------------------------

def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_window_docs(table(spark, tables_dir, "risk_windows"))


def _windows(spark: SparkSession, tables_dir: str, dedupe: bool) -> DataFrame:
    """Current revisions (default), or every logged revision with a readable start."""
    docs = _docs(spark, tables_dir)
    if dedupe:
        return M.current_windows(docs)
    return docs.filter(F.col("window_start").isNotNull()).drop("doc_id")


def parse_risk_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window-risk documents with typed bounds (unreadable bounds become null)."""
    return _docs(spark, tables_dir)


PARSE_RISK_WINDOWS_SQL = _WINDOWS_SQL + "SELECT * FROM docs"


def current_risk_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest revision of each (window, market) in the change log."""
    return M.current_windows(_docs(spark, tables_dir))


CURRENT_RISK_WINDOWS_SQL = _WINDOWS_SQL + "SELECT * FROM cur"


def recent_risk_windows(spark: SparkSession, tables_dir: str, n: int = 500, dedupe: bool = True) -> DataFrame:
    """The n newest current window rows, ranked, for the dashboard table.

    dedupe=False ranks every logged revision instead of the latest per window.
    """
    return M.recent_windows(_windows(spark, tables_dir, dedupe), n)


def latest_window_risk(spark: SparkSession, tables_dir: str, dedupe: bool = True) -> DataFrame:
    """Per-market risk in the most recent window (every revision with dedupe=False)."""
    return M.latest_window(_windows(spark, tables_dir, dedupe))


LATEST_WINDOW_RISK_SQL = _WINDOWS_SQL + "SELECT * FROM cur WHERE window_start = (SELECT max(window_start) FROM cur)"


def market_risk_trend(spark: SparkSession, tables_dir: str, dedupe: bool = True) -> DataFrame:
    """Unweighted mean risk across markets per window, in time order.

    dedupe=False averages every logged revision, as a reader of the raw log would.
    """
    return M.risk_trend(_windows(spark, tables_dir, dedupe))


MARKET_RISK_TREND_SQL = _WINDOWS_SQL + """
SELECT window_start, avg(avg_late_prob) AS avg_risk, count(*) AS n_markets FROM cur GROUP BY window_start
"""


def market_risk_trend_weighted(spark: SparkSession, tables_dir: str, dedupe: bool = True) -> DataFrame:
    """Event-weighted mean risk per window, in time order."""
    return M.risk_trend(_windows(spark, tables_dir, dedupe), weighted=True)


MARKET_RISK_TREND_WEIGHTED_SQL = _WINDOWS_SQL + """
SELECT window_start, CASE WHEN sum(events) <> 0 THEN sum(avg_late_prob * events) / sum(events) END AS avg_risk,
       CAST(sum(events) AS BIGINT) AS events FROM cur GROUP BY window_start
"""


def risk_dashboard_feed(spark: SparkSession, tables_dir: str, n: int = 500) -> DataFrame:
    """Everything the risk dashboard shows, as one tagged table.

    panel 'recent': the n newest current windows; 'latest': per-market risk of
    the newest window; 'trend': mean risk per window over time (unweighted,
    with the event-weighted value beside it).
    """
    # The current revisions feed three panels; checkpointing them avoids
    # recomputing the reduction of the change log for each.
    current = materialise(M.current_windows(_docs(spark, tables_dir)))
    recent = M.recent_windows(current, n).select(
        F.lit("recent").alias("panel"), "rank", "window_start", "market", "avg_late_prob",
        F.col("events").cast("bigint").alias("events"), "batch_id")
    latest = M.latest_window(current).select(
        F.lit("latest").alias("panel"), F.lit(None).cast("int").alias("rank"), "window_start", "market",
        "avg_late_prob", F.col("events").cast("bigint").alias("events"), "batch_id")
    plain = M.risk_trend(current)
    weighted = M.risk_trend(current, weighted=True).select(
        "window_start", F.col("avg_risk").alias("weighted_risk"), "events")
    trend = plain.join(weighted, "window_start").select(
        F.lit("trend").alias("panel"), F.lit(None).cast("int").alias("rank"), "window_start",
        F.lit(None).cast("string").alias("market"), F.col("avg_risk").alias("avg_late_prob"),
        "events", F.lit(None).cast("int").alias("batch_id"))
    return recent.unionByName(latest).unionByName(trend)


# ----- freshness ------------------------------------------------------------------------

def _newest_prediction_time(spark: SparkSession, tables_dir: str) -> Column:
    """Newest readable event time of the log, as a scalar subquery (repeats do not change a maximum)."""
    raw = table(spark, tables_dir, "risk_predictions").select("event_ts")
    return M.with_event_time(raw).select(F.max("event_time")).scalar()


def prediction_freshness(spark: SparkSession, tables_dir: str, as_of: datetime | str | None = None,
                         minutes: int = 5) -> DataFrame:
    """Predictions newer than as_of - minutes and the newest event time.

    as_of defaults to the newest readable event time in the log. A missing
    table raises; no recent row only warns.
    """
    preds = distinct_predictions(spark, tables_dir)
    instant = _newest_prediction_time(spark, tables_dir) if as_of is None else as_of
    out = materialise(M.prediction_freshness(preds, instant, minutes))
    row = out.first()
    if row["recent_predictions"] == 0:
        warnings.warn(f"no prediction newer than {minutes} minutes before {as_of or 'the newest event'}")
    return out


def aggregate_freshness(spark: SparkSession, tables_dir: str, as_of: datetime | str | None = None,
                        minutes: int = 10) -> DataFrame:
    """All window documents and those at most `minutes` old at as_of.

    as_of defaults to the newest readable window start. An empty log is an error.
    """
    docs = _docs(spark, tables_dir)
    instant = docs.select(F.max("window_start")).scalar() if as_of is None else as_of
    out = materialise(M.aggregate_freshness(docs, instant, minutes))
    if out.first()["total_aggregates"] == 0:
        raise RuntimeError("the window-risk log is empty")
    return out


def monitor_stream_health(spark: SparkSession, tables_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """HEALTHY or DEGRADED at as_of, with the freshness figures of both logs.

    as_of defaults to the newest readable prediction time. A missing source
    table raises; an empty log only makes the report DEGRADED.
    """
    preds = distinct_predictions(spark, tables_dir)
    docs = _docs(spark, tables_dir)
    instant = _newest_prediction_time(spark, tables_dir) if as_of is None else as_of
    return M.health_report(M.prediction_freshness(preds, instant, 5),
                           M.aggregate_freshness(docs, instant, 10), instant)


# ----- expected results (DuckDB SQL) for the jobs above that have exact results -----------

_PRED_TIME_SQL = """
WITH preds AS (SELECT DISTINCT * FROM risk_predictions),
timed AS (SELECT *, try_strptime(event_ts, ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f']) AS event_time FROM preds)
"""

LATEST_PREDICTIONS_SQL = _PRED_TIME_SQL + """
SELECT event_time, order_item_id, market, late_prob, prediction, ingest_batch_id FROM timed
WHERE event_time IS NOT NULL
ORDER BY event_time DESC, ingest_batch_id DESC, order_item_id ASC NULLS LAST, late_prob DESC LIMIT 100
"""

PREDICTION_WINDOW_RISK_SQL = _PRED_TIME_SQL + """
SELECT date_trunc('minute', event_time) AS window_start,
       date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end, market,
       avg(late_prob) AS avg_late_prob, count(*) AS events
FROM timed WHERE event_time IS NOT NULL AND (isfinite(late_prob) OR isinf(late_prob))
GROUP BY 1, 2, market
"""

RECENT_RISK_WINDOWS_SQL = _WINDOWS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY window_start DESC, market ASC NULLS LAST) AS INTEGER) AS rank, *
FROM cur ORDER BY window_start DESC, market ASC NULLS LAST LIMIT 500
"""

_METRIC_COUNTS_SQL = _PAIRS_SQL + """,
c AS (SELECT count(*) AS n,
        count(*) FILTER (WHERE prediction = 1.0 AND actual_late = 1) AS tp,
        count(*) FILTER (WHERE prediction = 1.0 AND actual_late = 0) AS fp,
        count(*) FILTER (WHERE prediction <> 1.0 AND actual_late = 1) AS fn,
        count(*) FILTER (WHERE prediction <> 1.0 AND actual_late = 0) AS tn FROM pairs),
k AS (SELECT n, tn + fp AS s0, tp + fn AS s1, tp, tn,
        CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS p1,
        CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS r1,
        CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0.0 END AS p0,
        CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS r0 FROM c),
m AS (SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0.0 END AS f1,
        CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0.0 END AS f0,
        CASE WHEN n > 0 THEN s0 / n ELSE 0.0 END AS w0, CASE WHEN n > 0 THEN s1 / n ELSE 0.0 END AS w1,
        CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0.0 END AS acc FROM k)
"""

SUPPORT_WEIGHTED_METRICS_SQL = _METRIC_COUNTS_SQL + """
SELECT CAST(acc AS DOUBLE) AS accuracy, CAST(p0 * w0 + p1 * w1 AS DOUBLE) AS precision,
       CAST(r0 * w0 + r1 * w1 AS DOUBLE) AS recall, CAST(f0 * w0 + f1 * w1 AS DOUBLE) AS f1 FROM m
"""

CLASSIFICATION_REPORT_SQL = _METRIC_COUNTS_SQL + """
SELECT '0' AS row_name, CAST(p0 AS DOUBLE) AS precision, CAST(r0 AS DOUBLE) AS recall, CAST(f0 AS DOUBLE) AS f1, s0 AS support FROM m
UNION ALL SELECT '1', p1, r1, f1, s1 FROM m
UNION ALL SELECT 'accuracy', NULL, NULL, acc, n FROM m
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM m
UNION ALL SELECT 'weighted avg', p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, n FROM m
"""

_AS_OF_SQL = """
as_of AS (SELECT max(try_strptime(event_ts, ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f'])) AS t FROM risk_predictions)
"""

PREDICTION_FRESHNESS_SQL = _PRED_TIME_SQL + "," + _AS_OF_SQL + """
SELECT count(*) AS recent_predictions, max(event_time) AS latest_event_ts
FROM timed, as_of WHERE event_time > as_of.t - INTERVAL 5 MINUTE
"""

AGGREGATE_FRESHNESS_SQL = _WINDOWS_SQL + """,
as_of AS (SELECT max(window_start) AS t FROM docs)
SELECT count(*) AS total_aggregates, count(*) FILTER (WHERE window_start >= as_of.t - INTERVAL 10 MINUTE) AS recent_aggregates
FROM docs, as_of
"""

MONITOR_STREAM_HEALTH_SQL = _PRED_TIME_SQL + "," + _AS_OF_SQL + """,
docs AS (SELECT try_strptime(window_start, ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f']) AS window_start FROM risk_windows),
p AS (SELECT count(*) AS recent_predictions, max(event_time) AS latest_event_ts
      FROM timed, as_of WHERE event_time > as_of.t - INTERVAL 5 MINUTE),
a AS (SELECT count(*) AS total_aggregates,
             count(*) FILTER (WHERE window_start >= as_of.t - INTERVAL 10 MINUTE) AS recent_aggregates FROM docs, as_of)
SELECT as_of.t AS as_of,
       CASE WHEN recent_predictions > 0 AND total_aggregates > 0 THEN 'HEALTHY' ELSE 'DEGRADED' END AS status,
       recent_predictions, latest_event_ts, total_aggregates, recent_aggregates
FROM as_of, p, a
"""


def prediction_drift_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily predicted risk per market against the market's historical late rate.

    For each day and market of the prediction log (distinct rows, readable
    event time, non-NaN late_prob, non-null market): n, mean_late_prob,
    pred_late_share (late_prob >= 0.5), the market's late rate over the
    distinct order lines of the history (null for a market the history does
    not know) and drift = mean_late_prob - history_late_rate. A steady drift
    signals that the scorer's inputs no longer look like its training data.
    """
    from delayscope.plans.common import order_lines

    preds = M.with_event_time(distinct_predictions(spark, tables_dir)).filter(
        F.col("event_time").isNotNull() & ~F.isnan("late_prob") & F.col("market").isNotNull())
    daily = preds.groupBy(F.to_date("event_time").alias("day"), "market").agg(
        F.count(F.lit(1)).alias("n"), F.avg("late_prob").alias("mean_late_prob"),
        F.avg((F.col("late_prob") >= 0.5).cast("double")).alias("pred_late_share"))
    history = (order_lines(spark, tables_dir).filter(F.col("market").isNotNull())
               .groupBy("market").agg(F.avg(F.col("label").cast("double")).alias("history_late_rate")))
    return (daily.join(history, "market", "left")
                 .select("day", "market", "n", "mean_late_prob", "pred_late_share", "history_late_rate",
                         (F.col("mean_late_prob") - F.col("history_late_rate")).alias("drift")))


PREDICTION_DRIFT_BY_MARKET_SQL = _PRED_TIME_SQL + """,
hist AS (SELECT market, avg(CAST(late_delivery_risk AS DOUBLE)) AS history_late_rate
         FROM (SELECT DISTINCT * FROM order_items) WHERE market IS NOT NULL GROUP BY market),
daily AS (SELECT CAST(event_time AS DATE) AS day, market, count(*) AS n, avg(late_prob) AS mean_late_prob,
                 avg(CASE WHEN late_prob >= 0.5 THEN 1.0 ELSE 0.0 END) AS pred_late_share
          FROM timed WHERE event_time IS NOT NULL AND (isfinite(late_prob) OR isinf(late_prob)) AND market IS NOT NULL
          GROUP BY 1, 2)
SELECT d.day, d.market, d.n, d.mean_late_prob, d.pred_late_share, h.history_late_rate,
       d.mean_late_prob - h.history_late_rate AS drift
FROM daily d LEFT JOIN hist h ON h.market = d.market
"""
