"""Locating and reading the Parquet tables of one data folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` exists on the file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def table_version(spark: SparkSession, path: str) -> str:
    """Digest of a table's file names, sizes and times; it changes when a file is added or replaced."""
    if not table_exists(spark, path):
        raise FileNotFoundError(f"no table at {path}")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    row = files.agg(F.count(F.lit(1)).alias("n"),
                    F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("digest")).first()
    return f"{row['n']}-{(row['digest'] or 0) & (2 ** 64 - 1):016x}"


def write_whole(spark: SparkSession, target: str, write: Callable[[str], None]) -> bool:
    """Let `write` fill a new folder, then rename it to `target`; False if `target` exists already.

    Readers see `target` complete or not at all, and nothing is ever deleted:
    what a failed attempt wrote stays in the hidden folder `_unfinished`.
    Needs a file system that renames folders atomically.
    """
    if table_exists(spark, target):
        return False
    parent = target.rstrip("/").rsplit("/", 1)[0]
    attempt = f"{parent}/_unfinished/{uuid.uuid4().hex}"
    write(attempt)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(path(attempt), path(target)):
        raise OSError(f"could not rename {attempt} to {target}")
    return True


def newest_child(spark: SparkSession, folder: str) -> str:
    """The visible entry of `folder` whose name sorts last."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    names = [n for n in names if not n.startswith(("_", "."))]
    if not names:
        raise FileNotFoundError(f"nothing saved in {folder}")
    return f"{folder}/{max(names)}"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: str | None = None,
               require: bool = True) -> DataFrame:
    """Read table `name` from `tables_dir`; a missing table raises FileNotFoundError."""
    path = table_path(tables_dir, name)
    if require and not table_exists(spark, path):
        raise FileNotFoundError(f"table {name!r} not found at {path}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> None:
    """Write `df` as Parquet (by default refusing to replace an existing table)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
