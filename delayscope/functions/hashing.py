"""Repeatable hash buckets that do not depend on partitioning or row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(key: Column | str, prefix: str, modulus: int) -> Column:
    """First 8 hex digits of md5(prefix || key) as an unsigned integer, modulo `modulus`.

    The same key always lands in the same bucket, on any cluster and at any
    partitioning, which keeps splits and samples stable between runs.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(prefix), k.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(modulus)).cast("int")
