"""Watching a running model: window alerts, calibration of scores, drift of features, open orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delayscope.functions.dates import parse_iso_ts
from delayscope.functions.scores import action_for
from delayscope.operators.ordered import materialise, positions_within, running_totals

#: Windows of one market that a task looks at together.
WINDOWS_PER_TASK_GROUP = 10_000


def window_alerts(current: DataFrame, span: int = 30, margin: float = 0.05) -> DataFrame:
    """Windows whose risk exceeds the mean of the market's `span` windows before by more than `margin`.

    `current` holds one row per (window_start, market). Windows without a
    readable risk neither alert nor count; null is a market of its own. A
    market's windows are numbered and cut into runs, each with the last `span`
    windows of the run before, so that no task holds a whole market.
    """
    run = max(WINDOWS_PER_TASK_GROUP, span)
    key = F.coalesce(F.concat(F.lit("="), "market"), F.lit(""))
    rows = positions_within(current.filter(~F.isnan("avg_late_prob")).withColumn("_market", key),
                            "_market", [F.col("window_start")])
    own = F.floor(F.col("position") / run)
    runs = rows.withColumn("_run", F.explode(
        F.when(F.col("position") % run >= run - span, F.array(own, own + 1)).otherwise(F.array(own))))
    before = Window.partitionBy("_market", "_run").orderBy("position").rowsBetween(-span, -1)
    excess = F.col("avg_late_prob") - F.col("trailing_mean")
    return (runs.withColumn("trailing_mean", F.avg("avg_late_prob").over(before))
                .filter((F.col("_run") == own) & (excess > margin))
                .select("window_start", "window_end", "market", "avg_late_prob", "events", "trailing_mean",
                        excess.alias("excess")))


def calibration(pairs: DataFrame, bands: int = 10) -> DataFrame:
    """Mean late probability and real late share per band of late_prob, always all bands.

    `precision_from` and `recall_from` say what an alert threshold at the
    band's lower end catches. Probabilities outside 0 to 1 are left out.
    """
    band = F.least(F.floor(F.col("late_prob") * bands), F.lit(bands - 1)).cast("int")
    found = pairs.filter(F.col("late_prob").between(0, 1)).groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("late_prob").alias("mean_late_prob"), F.sum("actual_late").alias("late"))
    every = pairs.sparkSession.range(bands).select(F.col("id").cast("int").alias("band")).join(found, "band", "left")
    every = every.withColumn("n", F.coalesce("n", F.lit(0))).withColumn("late", F.coalesce("late", F.lit(0)))
    # One row per band from here on.
    upwards = Window.orderBy(F.desc("band"))
    called, caught, late = F.sum("n").over(upwards), F.sum("late").over(upwards), F.sum("late").over(Window.partitionBy())
    return every.select(
        "band", "n", "mean_late_prob", F.when(F.col("n") > 0, F.col("late") / F.col("n")).alias("actual_late_rate"),
        F.when(called > 0, caught / called).otherwise(0.0).alias("precision_from"),
        F.when(late > 0, caught / late).otherwise(0.0).alias("recall_from"))


def _value_counts(history: DataFrame, live: DataFrame, columns: tuple[str, ...], kind: str) -> DataFrame:
    """(feature, value, h, l): how often each value occurs on either side; null and NaN do not count."""
    def long(df: DataFrame, h: int, l: int) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast(kind).alias("value")) for c in columns])
        return df.select(F.inline(pairs)).select("*", F.lit(h).alias("h"), F.lit(l).alias("l"))

    both = long(history, 1, 0).unionByName(long(live, 0, 1)).filter(F.col("value").isNotNull())
    if kind == "double":
        both = both.filter(~F.isnan("value"))
    return both.groupBy("feature", "value").agg(F.sum("h").alias("h"), F.sum("l").alias("l"))


def feature_drift(history: DataFrame, live: DataFrame, categorical: tuple[str, ...], numeric: tuple[str, ...]) -> DataFrame:
    """Distance between the distributions of each feature in `history` and in `live`.

    Categorical features: half the summed differences of the shares of every
    value, and the share of live values that the history lacks. Numeric ones:
    the greatest difference of the cumulative shares. Exact; null when either
    side has no values.
    """
    values = materialise(_value_counts(history, live, categorical, "string"))
    sizes = values.groupBy("feature").agg(F.sum("h").alias("n_history"), F.sum("l").alias("n_live"))
    gap = F.abs(F.col("h") / F.col("n_history") - F.col("l") / F.col("n_live"))
    # One row per feature.
    shares = values.join(F.broadcast(sizes.filter("n_history > 0 and n_live > 0")), "feature").groupBy("feature").agg(
        (F.sum(gap) / 2).alias("distance"),
        (F.sum(F.when(F.col("h") == 0, F.col("l")).otherwise(0)) / F.first("n_live")).alias("unseen_share"))
    ranked = running_totals(_value_counts(history, live, numeric, "double"), ["feature"], "value", ["h", "l"])
    step = F.abs(F.try_divide(F.col("h_before") + F.col("h"), "h_total") - F.try_divide(F.col("l_before") + F.col("l"), "l_total"))
    curves = ranked.groupBy("feature").agg(F.first("h_total").alias("n_history"), F.first("l_total").alias("n_live"),
                                           F.max(step).alias("distance"))
    found = sizes.join(shares, "feature", "left").unionByName(curves, allowMissingColumns=True)
    names = history.sparkSession.createDataFrame([(c,) for c in categorical + numeric], "feature string")
    none = F.lit(0).cast("bigint")
    return names.join(found, "feature", "left").select(
        "feature", F.coalesce("n_history", none).alias("n_history"), F.coalesce("n_live", none).alias("n_live"),
        "distance", "unseen_share")


def open_risks(predictions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Order lines without an outcome whose newest prediction calls for action, with that action.

    Newest is the latest event time (unreadable counts as oldest), then the
    highest micro-batch, then the highest late probability (NaN lowest), then
    market and shipping mode by text. Only the newest counts: an older high risk
    says nothing once a newer score is low. Predictions without a line key are
    left out.
    """
    time, prob = F.unix_micros("event_time"), F.col("late_prob")
    # The newest prediction is the smallest struct, so that rows of one line
    # collapse to one on the map side.
    newest = F.struct(
        time.isNull().alias("untimed"), (-time).alias("time"), (-F.col("ingest_batch_id")).alias("batch"),
        F.isnan(prob).alias("unscored"), (-prob).alias("score"), F.col("market").isNull().alias("no_market"), "market",
        F.col("shipping_mode").isNull().alias("no_mode"), "shipping_mode", "event_time", "late_prob")
    last = (predictions.filter(F.col("order_item_id").isNotNull()).withColumn("event_time", parse_iso_ts("event_ts"))
                       .groupBy("order_item_id").agg(F.min(newest).alias("p")))
    return (last.join(outcomes.select("order_item_id"), "order_item_id", "left_anti")
                .select("order_item_id", "p.event_time", "p.market", "p.shipping_mode", "p.late_prob", action_for("p.late_prob").alias("action"))
                .filter(F.col("action").isin("monitor", "escalate")))
