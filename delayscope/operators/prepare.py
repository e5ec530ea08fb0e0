"""Feature preparation: encoding plan, category indexes, medians, scale factors, weights, splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.functions.hashing import hash_bucket
from delayscope.operators.ordered import lower_medians, materialise, positions_within
from delayscope.operators.profile import cardinality, value_frequencies

ONE_HOT = "one_hot"
INDEX = "index"


def vocabulary(features: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, frequency) of the categorical columns, checkpointed.

    The encoding plan, the indexes and the one-hot slots are all read from
    this one compact table, so the feature rows are scanned once for them.
    """
    return materialise(value_frequencies(features, columns))


def plan_from_vocabulary(freq: DataFrame, threshold: int = 50) -> DataFrame:
    """Encoding plan from value frequencies: null counts as one more value."""
    card = freq.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    return card.withColumn("encoding", F.when(F.col("distinct_values") <= threshold, F.lit(ONE_HOT))
                           .otherwise(F.lit(INDEX)))


def encoding_plan(features: DataFrame, columns: list[str], threshold: int = 50) -> DataFrame:
    """(column_name, distinct_values, encoding): one-hot up to `threshold` values, else index."""
    return (cardinality(features, columns)
            .withColumn("encoding", F.when(F.col("distinct_values") <= threshold, F.lit(ONE_HOT))
                        .otherwise(F.lit(INDEX))))


def category_indexes(features: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, frequency, index) as a frequency-ordered indexer numbers them."""
    return indexes_from_vocabulary(vocabulary(features, columns), columns)


def indexes_from_vocabulary(freq: DataFrame, columns: list[str]) -> DataFrame:
    """Index the values of each column by falling frequency, ties by text.

    Non-null values get 0, 1, ... ; null (and any value unseen later) maps to
    k, the number of non-null values. The numbering is distributed: no task
    holds a whole column's vocabulary.
    """
    ranked = (positions_within(freq.filter(F.col("value").isNotNull()), "column_name",
                               [F.desc("frequency"), F.asc("value")])
              .withColumn("index", F.col("position").cast("int")).drop("position"))
    names = freq.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    k = names.join(freq, "column_name", "left").groupBy("column_name").agg(F.count("value").cast("int").alias("k"))
    nulls = (freq.filter(F.col("value").isNull()).select("column_name", "frequency"))
    # Every column gets its null row, with frequency 0 when it holds no null.
    null_rows = (k.join(nulls, "column_name", "left")
                  .select("column_name", F.lit(None).cast("string").alias("value"),
                          F.coalesce("frequency", F.lit(0)).cast("bigint").alias("frequency"),
                          F.col("k").alias("index")))
    return ranked.select("column_name", "value", "frequency", "index").unionByName(null_rows)


def one_hot_slots(features: DataFrame, indexes: DataFrame, plan: DataFrame,
                  key: str = "order_item_id") -> DataFrame:
    """(key, column_name, slot, size) for every one-hot column of every line.

    size is k, the number of non-null training values; unseen and null values
    take no slot (slot null). The broadcast side holds only one-hot columns,
    which have at most `threshold` values each.
    """
    hot_cols = plan.filter(F.col("encoding") == ONE_HOT).select("column_name")
    hot_idx = indexes.join(F.broadcast(hot_cols), "column_name", "left_semi")
    sizes = hot_idx.groupBy("column_name").agg(F.count("value").cast("int").alias("size"))
    slots = hot_idx.filter(F.col("value").isNotNull()).select("column_name", "value", F.col("index").alias("slot"))
    cols = [r for r in features.columns if r != key]
    long = (features.select(key, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("p")).select(key, "p.column_name", "p.value"))
    return (long.join(F.broadcast(sizes), "column_name")
                .join(F.broadcast(slots), ["column_name", "value"], "left")
                .select(key, "column_name", F.col("slot").cast("int"), "size"))


def numeric_long(features: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) rows for numeric columns, as doubles."""
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
             for c in columns]
    return features.select(F.explode(F.array(*pairs)).alias("p")).select("p.column_name", "p.value")


def exact_medians(features: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, median, n_values): exact lower median ignoring null and NaN."""
    found = lower_medians(numeric_long(features, columns))
    names = features.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (names.join(found, "column_name", "left")
                 .select("column_name", "median",
                         F.coalesce("n_values", F.lit(0)).cast("bigint").alias("n_values")))


def approx_medians(features: DataFrame, columns: list[str], relative_error: float = 0.001) -> DataFrame:
    """(column_name, median, n_values) from a mergeable quantile sketch, one pass for all columns."""
    accuracy = max(1, int(round(1.0 / relative_error))) * 10
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        ok = F.when(v.isNotNull() & ~F.isnan(v), v)
        aggs.append(F.struct(F.lit(c).alias("column_name"),
                             F.percentile_approx(ok, 0.5, accuracy).alias("median"),
                             F.count(ok).alias("n_values")).alias(c))
    wide = features.agg(*aggs)
    return wide.select(F.explode(F.array(*columns)).alias("m")).select(
        "m.column_name", "m.median", "m.n_values")


def scale_factors(features: DataFrame, columns: list[str], medians: DataFrame) -> DataFrame:
    """(column_name, std): sample standard deviation after replacing null/NaN by the median.

    One row per column, null where it has fewer than two values.
    """
    long = numeric_long(features, columns)
    filled = (long.join(F.broadcast(medians.select("column_name", "median")), "column_name")
                  .withColumn("v", F.when(F.col("value").isNull() | F.isnan("value"), F.col("median"))
                              .otherwise(F.col("value"))))
    found = filled.groupBy("column_name").agg(F.stddev_samp("v").alias("std"))
    return medians.select("column_name").join(found, "column_name", "left")


def class_weights(df: DataFrame, label: str = "label", key: str = "order_item_id") -> DataFrame:
    """Add `weight`: n_neg / n_pos for positives, 1.0 otherwise (1.0 when no positives).

    The two counts come from one aggregate row, joined back by broadcast.
    """
    counts = df.agg(F.count_if(F.col(label) == 0).alias("_n_neg"),
                    F.count_if(F.col(label) == 1).alias("_n_pos")).withColumn("_k", F.lit(0))
    w = F.when((F.col(label) == 1) & (F.col("_n_pos") > 0),
               F.col("_n_neg").cast("double") / F.col("_n_pos")).otherwise(F.lit(1.0))
    return (df.withColumn("_k", F.lit(0)).join(F.broadcast(counts), "_k")
              .withColumn("weight", w).drop("_k", "_n_neg", "_n_pos"))


def split_buckets(df: DataFrame, key: str = "order_item_id", seed: int = 42,
                  train_share: int = 80) -> DataFrame:
    """Add bucket (0-99) and split ('train' below `train_share`, else 'test') from a key hash."""
    bucket = hash_bucket(key, f"{seed}:", 100)
    return (df.withColumn("bucket", bucket)
              .withColumn("split", F.when(F.col("bucket") < train_share, F.lit("train"))
                          .otherwise(F.lit("test"))))


def sample_lines(df: DataFrame, fraction: float, key: str = "order_item_id", seed: int = 42) -> DataFrame:
    """Keep lines whose key hash (mod 1000) falls below 1000 x fraction; adds sample_bucket."""
    bucket = hash_bucket(key, f"sample:{seed}:", 1000)
    return df.withColumn("sample_bucket", bucket).filter(F.col("sample_bucket") < F.lit(1000 * fraction))
