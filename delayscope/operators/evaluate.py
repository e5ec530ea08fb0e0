"""Comparing predictions with outcomes: pairing, confusion counts, metrics, AUC."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.functions.scores import predicted_late
from delayscope.operators.ordered import exact_roc_auc


def align_outcomes(preds: DataFrame, outcomes: DataFrame, key: str = "order_item_id") -> DataFrame:
    """Pair each prediction with the outcome of the same order line (inner join on the key).

    `outcomes` must hold one row per key, so no prediction fans out. Adds
    actual_late and outcome_market; predictions with a null key never pair.
    """
    right = outcomes.select(key, F.col("actual_late").cast("int").alias("actual_late"),
                            F.col("market").alias("outcome_market"))
    return preds.filter(F.col(key).isNotNull()).join(right, key, "inner")


def unmatched_counts(preds: DataFrame, outcomes: DataFrame, key: str = "order_item_id") -> DataFrame:
    """One row: predictions without an outcome, outcomes without a prediction.

    Both sides are reduced to a count per key, then matched in one full outer
    join; a null prediction key never matches, so those predictions count as
    unmatched.
    """
    p = preds.groupBy(key).agg(F.count(F.lit(1)).alias("_n_pred"))
    o = outcomes.groupBy(key).agg(F.count(F.lit(1)).alias("_n_out"))
    both = p.join(o, p[key].eqNullSafe(o[key]) & p[key].isNotNull(), "full")
    return both.agg(
        F.coalesce(F.sum(F.when(F.col("_n_out").isNull(), F.col("_n_pred"))), F.lit(0)).cast("bigint")
         .alias("unmatched_predictions"),
        F.coalesce(F.sum(F.when(F.col("_n_pred").isNull(), F.col("_n_out"))), F.lit(0)).cast("bigint")
         .alias("unmatched_outcomes"))


def pairs_for_metrics(aligned: DataFrame) -> DataFrame:
    """Aligned rows with a usable probability (NaN left out)."""
    return aligned.filter(~F.isnan("late_prob"))


def confusion_counts(pairs: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """One row: tp, fp, fn, tn and n (1 = late is positive)."""
    y, p = F.col(label), F.col(predicted)
    return pairs.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count(F.lit(1)).alias("n"))


def confusion_long(counts: DataFrame) -> DataFrame:
    """The four (label, predicted, n) cells from a one-row count, always all four."""
    return counts.select(F.explode(F.array(
        F.struct(F.lit(0).alias("label"), F.lit(0).alias("predicted"), F.col("tn").alias("n")),
        F.struct(F.lit(0).alias("label"), F.lit(1).alias("predicted"), F.col("fp").alias("n")),
        F.struct(F.lit(1).alias("label"), F.lit(0).alias("predicted"), F.col("fn").alias("n")),
        F.struct(F.lit(1).alias("label"), F.lit(1).alias("predicted"), F.col("tp").alias("n")),
    )).alias("c")).select(F.col("c.label").cast("int").alias("label"),
                          F.col("c.predicted").cast("int").alias("predicted"),
                          F.col("c.n").cast("bigint").alias("n"))


def _ratio(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def _f1(p, r):
    return F.coalesce(F.try_divide(F.lit(2.0) * p * r, p + r), F.lit(0.0))


def per_class_columns() -> dict[str, object]:
    """Per-class precision, recall and F1 expressions over tp/fp/fn/tn columns."""
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    return {"p0": p0, "r0": r0, "f0": _f1(p0, r0), "s0": tn + fp,
            "p1": p1, "r1": r1, "f1": _f1(p1, r1), "s1": tp + fn}


def weighted_metrics(counts: DataFrame) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 (recall equals accuracy)."""
    c = per_class_columns()
    n = F.col("n").cast("double")
    w0, w1 = _ratio(c["s0"], F.col("n")), _ratio(c["s1"], F.col("n"))
    return counts.select(
        _ratio(F.col("tp") + F.col("tn"), F.col("n")).alias("accuracy"),
        (c["p0"] * w0 + c["p1"] * w1).alias("precision"),
        (c["r0"] * w0 + c["r1"] * w1).alias("recall"),
        (c["f0"] * w0 + c["f1"] * w1).alias("f1"))


def binary_metrics(counts: DataFrame) -> DataFrame:
    """n_pairs, the four cells, accuracy and late-class precision, recall, F1 (0 on empty)."""
    c = per_class_columns()
    return counts.select(
        F.col("n").cast("bigint").alias("n_pairs"),
        *[F.col(k).cast("bigint").alias(k) for k in ("tp", "fp", "fn", "tn")],
        _ratio(F.col("tp") + F.col("tn"), F.col("n")).alias("accuracy"),
        c["p1"].alias("precision"), c["r1"].alias("recall"), c["f1"].alias("f1"))


def classification_report(counts: DataFrame) -> DataFrame:
    """Rows '0', '1', 'accuracy', 'macro avg', 'weighted avg' (precision, recall, f1, support)."""
    c = per_class_columns()
    n = F.col("n")
    w0, w1 = _ratio(c["s0"], n), _ratio(c["s1"], n)
    acc = _ratio(F.col("tp") + F.col("tn"), n)

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("row_name"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("bigint").alias("support"))

    none = F.lit(None).cast("double")
    return counts.select(F.explode(F.array(
        row("0", c["p0"], c["r0"], c["f0"], c["s0"]),
        row("1", c["p1"], c["r1"], c["f1"], c["s1"]),
        row("accuracy", none, none, acc, n),
        row("macro avg", (c["p0"] + c["p1"]) / 2, (c["r0"] + c["r1"]) / 2, (c["f0"] + c["f1"]) / 2, n),
        row("weighted avg", c["p0"] * w0 + c["p1"] * w1, c["r0"] * w0 + c["r1"] * w1,
            c["f0"] * w0 + c["f1"] * w1, n),
    )).alias("r")).select("r.*")


def roc_auc(pairs: DataFrame, score: str = "late_prob", label: str = "actual_late") -> DataFrame:
    """Exact ROC AUC (ties one half): auc, n_pos, n_neg."""
    return exact_roc_auc(pairs.select(F.col(score).alias("score"), F.col(label).alias("label")))


def roc_auc_binned(pairs: DataFrame, score: str = "late_prob", label: str = "actual_late",
                   num_bins: int = 1000) -> DataFrame:
    """ROC AUC from at most `num_bins` thresholds, within 1 / `num_bins` of the exact one; exact class counts.

    Thresholds stand at quantiles of the negatives' scores: each of these scores
    is a bin of its own, and so is what lies between two of them, which holds
    few negatives. So scores may crowd anywhere. Only the bins are shuffled.
    """
    from pyspark.ml.feature import Bucketizer

    data = pairs.select(F.col(score).cast("double").alias("score"), F.col(label).alias("label"))
    steps = num_bins // 2 - 1
    cuts = data.filter("label = 0").approxQuantile("score", [k / steps for k in range(steps)], 0.1 / num_bins)
    cuts = sorted(set(cuts)) or [0.0]
    splits = [float("-inf"), *cuts, float("inf")]
    binned = Bucketizer(splits=splits, inputCol="score", outputCol="bin").transform(data)
    at = F.element_at(F.lit(splits), (F.col("bin") + 1).cast("int"))
    return exact_roc_auc(binned.select((2 * F.col("bin") + (F.col("score") > at).cast("int")).alias("score"), "label"))


def share_counts(df: DataFrame, flag: str, count_name: str, pos_name: str, neg_name: str,
                 pct_pos: str, pct_neg: str) -> DataFrame:
    """Total, positive and negative counts of a 0/1 column with percentages (null on empty)."""
    f = F.col(flag)
    agg = df.filter(f.isNotNull()).agg(F.count(F.lit(1)).alias(count_name),
                                       F.count_if(f == 1).alias(pos_name),
                                       F.count_if(f == 0).alias(neg_name))
    total = F.col(count_name).cast("double")
    return agg.select(
        count_name, pos_name, neg_name,
        F.when(total > 0, F.lit(100.0) * F.col(pos_name) / total).alias(pct_pos),
        F.when(total > 0, F.lit(100.0) * F.col(neg_name) / total).alias(pct_neg))


def predictions_by_market(preds: DataFrame, digits: int | None = 3) -> DataFrame:
    """Mean late_prob, count and predicted-late share per market (NaN and null market left out)."""
    ok = preds.filter(~F.isnan("late_prob") & F.col("market").isNotNull())
    out = ok.groupBy("market").agg(
        F.avg("late_prob").alias("mean_late_prob"), F.count(F.lit(1)).alias("n"),
        F.avg((F.col("late_prob") >= 0.5).cast("double")).alias("pred_late_share"))
    if digits is not None:
        out = out.select("market", F.bround("mean_late_prob", digits).alias("mean_late_prob"), "n",
                         F.bround("pred_late_share", digits).alias("pred_late_share"))
    return out


def outcomes_by_market(outcomes: DataFrame, digits: int | None = 3) -> DataFrame:
    """Actual late share and count per market (null market left out)."""
    out = outcomes.filter(F.col("market").isNotNull()).groupBy("market").agg(
        F.avg(F.col("actual_late").cast("double")).alias("actual_late_rate"),
        F.count(F.lit(1)).alias("n"))
    if digits is not None:
        out = out.select("market", F.bround("actual_late_rate", digits).alias("actual_late_rate"), "n")
    return out


def compare_by_market(preds: DataFrame, outcomes: DataFrame, digits: int | None = 3) -> DataFrame:
    """Predicted against actual late share per market, for rows that cannot be paired."""
    p = predictions_by_market(preds, digits=None).select(
        "market", F.col("pred_late_share").alias("predicted_late_rate"),
        F.col("n").alias("n_predictions"))
    o = outcomes_by_market(outcomes, digits=None).select(
        "market", "actual_late_rate", F.col("n").alias("n_outcomes"))
    out = p.join(o, "market", "full")
    if digits is not None:
        out = out.withColumn("predicted_late_rate", F.bround("predicted_late_rate", digits)) \
                 .withColumn("actual_late_rate", F.bround("actual_late_rate", digits))
    return out.select("market", "predicted_late_rate", "n_predictions", "actual_late_rate", "n_outcomes")


def with_predicted_late(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    return df.withColumn("predicted_late", predicted_late("late_prob", threshold))
