"""Read-side queries over the prediction log and the window-risk log, and freshness checks."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delayscope.functions.dates import parse_iso_ts

REVISION_FIELDS = ["batch_id", "window_end", "avg_late_prob", "events"]


def current_windows(parsed_docs: DataFrame) -> DataFrame:
    """Latest revision per (window_start, market) of the window-risk change log.

    Rows with an unreadable start are left out; a null market is its own group.
    The revision with the highest batch_id wins (documents repeated under new
    ids collapse); a partial aggregate keeps the shuffle small however many
    revisions one window has.
    """
    latest = F.max(F.struct(*[F.col(c) for c in REVISION_FIELDS])).alias("r")
    return (parsed_docs.filter(F.col("window_start").isNotNull())
            .groupBy("window_start", "market").agg(latest)
            .select("window_start", "r.window_end", "market", "r.avg_late_prob", "r.events",
                    "r.batch_id"))


def recent_windows(current: DataFrame, n: int = 500) -> DataFrame:
    """The n newest current rows (window_start desc, market asc, nulls last) with their rank.

    A top-n: each task keeps n rows before the merge, and the ranking window
    then runs over those n rows only.
    """
    top = current.orderBy(F.desc("window_start"), F.asc_nulls_last("market")).limit(n)
    order = Window.orderBy(F.desc("window_start"), F.asc_nulls_last("market"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), *current.columns)


def latest_window(current: DataFrame) -> DataFrame:
    """Current rows of the greatest window_start (one row per market in it)."""
    newest = current.agg(F.max("window_start").alias("window_start"))
    return current.join(F.broadcast(newest), "window_start", "left_semi")


def risk_trend(current: DataFrame, weighted: bool = False) -> DataFrame:
    """Risk per window_start across markets: plain mean, or weighted by events."""
    if not weighted:
        return (current.groupBy("window_start")
                .agg(F.avg("avg_late_prob").alias("avg_risk"), F.count(F.lit(1)).alias("n_markets"))
                .orderBy("window_start"))
    return (current.groupBy("window_start")
            .agg(F.sum(F.col("avg_late_prob") * F.col("events")).alias("_w"),
                 F.sum("events").cast("bigint").alias("events"))
            .select("window_start",
                    F.when(F.col("events") != 0, F.col("_w") / F.col("events")).alias("avg_risk"),
                    "events")
            .orderBy("window_start"))


def _instant(as_of: datetime | str | Column) -> Column:
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, datetime):
        # Without a zone it is UTC, whatever zone this machine is in.
        as_of = (as_of.astimezone(timezone.utc) if as_of.tzinfo else as_of).replace(tzinfo=None).isoformat(" ")
    return F.to_timestamp(F.lit(as_of))


def with_event_time(preds: DataFrame) -> DataFrame:
    return preds.withColumn("event_time", parse_iso_ts("event_ts"))


def prediction_freshness(preds: DataFrame, as_of: datetime | str | Column, minutes: int = 5) -> DataFrame:
    """recent_predictions strictly after as_of - minutes (no upper bound) and their newest time."""
    cutoff = _instant(as_of) - F.expr(f"INTERVAL {int(minutes)} MINUTES")
    recent = with_event_time(preds).filter(F.col("event_time") > cutoff)
    return recent.agg(F.count(F.lit(1)).alias("recent_predictions"),
                      F.max("event_time").alias("latest_event_ts"))


def aggregate_freshness(parsed_docs: DataFrame, as_of: datetime | str | Column, minutes: int = 10) -> DataFrame:
    """All documents, and those whose window started at or after as_of - minutes."""
    cutoff = _instant(as_of) - F.expr(f"INTERVAL {int(minutes)} MINUTES")
    return parsed_docs.agg(
        F.count(F.lit(1)).alias("total_aggregates"),
        F.count_if(F.col("window_start") >= cutoff).alias("recent_aggregates"))


def health_report(pred_fresh: DataFrame, agg_fresh: DataFrame, as_of: datetime | str | Column) -> DataFrame:
    """HEALTHY when recent predictions exist and the window log is not empty, else DEGRADED."""
    both = pred_fresh.withColumn("_k", F.lit(0)).join(agg_fresh.withColumn("_k", F.lit(0)), "_k")
    status = F.when((F.col("recent_predictions") > 0) & (F.col("total_aggregates") > 0),
                    F.lit("HEALTHY")).otherwise(F.lit("DEGRADED"))
    return both.select(_instant(as_of).alias("as_of"), status.alias("status"), "recent_predictions",
                       "latest_event_ts", "total_aggregates", "recent_aggregates")
