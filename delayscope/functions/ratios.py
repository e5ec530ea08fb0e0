"""Ratios that are defined safely for missing or non-positive denominators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def discount_ratio(discount: Column | str = "discount", price: Column | str = "price") -> Column:
    """discount / price when price > 0, else 0.0 (also for a null price).

    A null discount with a positive price stays null. Not rounded, not clamped.
    """
    d, p = _col(discount), _col(price)
    return F.when(p > 0, d / p).otherwise(F.lit(0.0))


def recomputed_ratio(discount: Column | str = "discount", price: Column | str = "price") -> Column:
    """discount / price when price > 0, else null: the audit's view of the ratio."""
    d, p = _col(discount), _col(price)
    return F.when(p > 0, d / p)


def profit_margin(profit: Column | str = "profit", sales: Column | str = "sales") -> Column:
    """profit / sales when sales > 0, else 0.0; negative margins are kept."""
    pr, s = _col(profit), _col(sales)
    return F.when(s > 0, pr / s).otherwise(F.lit(0.0))
