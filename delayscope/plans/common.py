"""Loading helpers shared by the jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from delayscope.operators.history import distinct_lines, typed_orders
from delayscope.session import ensure_settings
from delayscope.sources.orders import read_order_export
from delayscope.sources.tables import read_table

log = logging.getLogger("delayscope")


def order_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All order_items rows as exported, repeats included."""
    ensure_settings(spark)
    return read_order_export(spark, tables_dir)


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct order lines, typed (see operators.history.typed_orders)."""
    return typed_orders(distinct_lines(order_export(spark, tables_dir)))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ensure_settings(spark)
    return read_table(spark, tables_dir, name)


def distinct_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prediction log with retried (identical) rows counted once."""
    return table(spark, tables_dir, "risk_predictions").distinct()


def distinct_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered outcomes, one per order line (rows sharing a key are copies)."""
    return distinct_lines(table(spark, tables_dir, "delivery_outcomes"))
