"""Readers and writers: order export, event lines, prediction and window logs, models."""

from delayscope.sources.tables import read_table, table_path, write_table
from delayscope.sources.orders import ORDER_EXPORT_SCHEMA, read_order_export, read_orders_csv

__all__ = ["read_table", "table_path", "write_table", "ORDER_EXPORT_SCHEMA",
           "read_order_export", "read_orders_csv"]
