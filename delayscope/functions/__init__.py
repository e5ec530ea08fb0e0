"""Column expressions shared by batch, stream and what-if paths (all JVM built-ins)."""

from delayscope.functions.dates import parse_iso_ts, parse_order_ts, time_parts
from delayscope.functions.ratios import discount_ratio, profit_margin, recomputed_ratio
from delayscope.functions.hashing import hash_bucket
from delayscope.functions.scores import (
    action_for, late_probability, margin_for, predicted_late, risk_level_for,
)

__all__ = [
    "parse_iso_ts", "parse_order_ts", "time_parts", "discount_ratio", "profit_margin",
    "recomputed_ratio", "hash_bucket", "late_probability", "predicted_late",
    "risk_level_for", "margin_for", "action_for",
]
