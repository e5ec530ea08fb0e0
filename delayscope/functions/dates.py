"""Timestamp parsing that yields null, never an error, on unreadable text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of order and ship dates in the order export (24-hour clock, UTC).
ORDER_DATE_FORMAT = "M/d/yyyy H:mm"
# ISO-8601 without zone, with an optional fraction of a second.
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_order_ts(c: Column | str, fmt: str = ORDER_DATE_FORMAT) -> Column:
    """Order-export date text to timestamp; surrounding spaces are ignored.

    'n/a', impossible dates such as 2/30 and any other unreadable text give null.
    """
    return F.try_to_timestamp(F.trim(_col(c)), F.lit(fmt))


def parse_iso_ts(c: Column | str) -> Column:
    """ISO-8601 text (yyyy-MM-ddTHH:mm:ss, optional fraction, UTC) to timestamp, else null.

    Timestamps hold microseconds; further digits of the fraction are cut off.
    """
    return F.try_to_timestamp(F.regexp_replace(_col(c), r"(\.\d{6})\d+$", "$1"), F.lit(ISO_FORMAT))


def time_parts(ts: Column | str) -> list[Column]:
    """order_hour 0-23, order_dow 1 = Sunday .. 7 = Saturday, order_month 1-12."""
    t = _col(ts)
    return [
        F.hour(t).cast("int").alias("order_hour"),
        F.dayofweek(t).cast("int").alias("order_dow"),
        F.month(t).cast("int").alias("order_month"),
    ]
