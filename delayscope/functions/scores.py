"""Expressions over model output: late probability, thresholds, risk tiers."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def late_probability(probability: Column | str = "probability", default: float | None = 0.0) -> Column:
    """Element 1 (the late class) of an MLlib probability vector, as a double.

    Runs in the JVM (no Python evaluation). A missing element gives `default`.
    """
    p = F.try_element_at(vector_to_array(_col(probability)), F.lit(2))
    return p if default is None else F.coalesce(p, F.lit(float(default)))


def predicted_late(late_prob: Column | str = "late_prob", threshold: float = 0.5) -> Column:
    """1 when late_prob >= threshold, 0 below it, null for NaN or null."""
    p = _col(late_prob)
    return (F.when(F.isnan(p) | p.isNull(), F.lit(None))
            .when(p >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0))).cast("int")


def risk_level_for(prediction: Column | str = "prediction") -> Column:
    """HIGH for a predicted late order, LOW otherwise."""
    return F.when(_col(prediction) == 1.0, F.lit("HIGH")).otherwise(F.lit("LOW"))


def margin_for(late_prob: Column | str = "late_prob", prediction: Column | str = "prediction") -> Column:
    """Probability of the predicted class minus one half; null for NaN."""
    p, pred = _col(late_prob), _col(prediction)
    return (F.when(F.isnan(p), F.lit(None))
            .when(pred == 1.0, p - F.lit(0.5))
            .otherwise((F.lit(1.0) - p) - F.lit(0.5))).cast("double")


def action_for(late_prob: Column | str = "late_prob", escalate: float = 0.7, monitor: float = 0.5) -> Column:
    """escalate above 0.7, monitor above 0.5, normal otherwise; null for NaN."""
    p = _col(late_prob)
    return (F.when(F.isnan(p) | p.isNull(), F.lit(None).cast("string"))
            .when(p > F.lit(escalate), F.lit("escalate"))
            .when(p > F.lit(monitor), F.lit("monitor"))
            .otherwise(F.lit("normal")))
