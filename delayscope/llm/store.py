"""Bulky intermediates as Parquet tables in the shared folder of the session."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from delayscope.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new table below the shared checkpoint folder and read it back.

    The written copy cuts the lineage: a lost executor re-reads it. Columnar
    and compressed, it takes a fraction of the room of a checkpoint.
    """
    path = work_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
