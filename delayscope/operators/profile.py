"""Profiling aggregates over the order history.

Each report is one aggregate pass (partial aggregation on the map side, so a
category holding a large share of rows costs no more than any other) followed
by a reshaping of at most a few hundred result rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delayscope.operators.ordered import materialise


def _unpivot_row(df: DataFrame, names: list[str], value_name: str) -> DataFrame:
    """One-row frame with one column per name -> (column_name, value) rows."""
    return df.unpivot([], names, "column_name", value_name)


def class_balance(df: DataFrame, label: str = "late_delivery_risk") -> DataFrame:
    """Rows per label value (null is its own row)."""
    return (df.groupBy(F.col(label).cast("int").alias("label"))
              .agg(F.count(F.lit(1)).alias("n")).orderBy("label"))


def null_profile(df: DataFrame, top: int = 15) -> DataFrame:
    """Null count per column, largest first, ties by name; NaN and '' are not null."""
    names = df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in names])
    return rank_nulls(_unpivot_row(counts, names, "null_count"), top)


def rank_nulls(long: DataFrame, top: int = 15) -> DataFrame:
    """The `top` rows of (column_name, null_count), largest first, ties by name."""
    order = Window.orderBy(F.desc("null_count"), F.asc("column_name"))
    # The window runs over one row per input column, a bounded set.
    return (long.withColumn("rank", F.row_number().over(order).cast("int"))
                .filter(F.col("rank") <= top)
                .select("rank", "column_name", "null_count"))


def late_rate_by(df: DataFrame, column: str | list[str], label: str = "late_delivery_risk") -> DataFrame:
    """n, n_late and late_rate (mean label over non-null labels) per value of `column`.

    `column` may be a list, for a cross-tab of several categories.
    """
    keys = [column] if isinstance(column, str) else list(column)
    return (df.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("n"),
                   F.count_if(F.col(label) == 1).cast("bigint").alias("n_late"),
                   F.avg(F.col(label).cast("double")).alias("late_rate"))
              .orderBy(F.desc_nulls_last("late_rate"), *[F.asc(k) for k in keys]))


def values_as_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) rows with every value written as text; nulls kept."""
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
             for c in columns]
    return df.select(F.explode(F.array(*pairs)).alias("p")).select("p.column_name", "p.value")


def value_frequencies(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, frequency) for every distinct value of each column, null included.

    One scan; duplicates collapse in the map-side partial aggregate.
    """
    return (values_as_text(df, columns)
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency")))


def cardinality(df: DataFrame, columns: list[str]) -> DataFrame:
    """Exact distinct values per column, counting null as one more value; 0 for a table without rows."""
    counts = value_frequencies(df, columns).groupBy("column_name").agg(F.count(F.lit(1)).alias("n"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(counts, "column_name", "left").select(
        "column_name", F.coalesce("n", F.lit(0).cast("bigint")).alias("distinct_values"))


def tallies(df: DataFrame, columns: list[str], key: str, flags: list, label: str = "late_delivery_risk") -> DataFrame:
    """One scan for many counts: (kind, item, value, n, n_late, n_labelled), stored.

    kind 'value' counts each value of `columns` and of the label as text, 'null'
    the nulls of every column that has any, and 'line' the rows of each `key`;
    the item of a line is one character per condition in `flags`, 1 where it holds.
    Repeated rows collapse on the map side.
    """
    def entry(kind: str, item, value):
        return F.struct(F.lit(kind).alias("kind"), item.alias("item"), value.cast("string").alias("value"))

    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), entry("null", F.lit(c), F.lit(None))) for c in df.columns]))
    held = F.concat(*[F.when(flag, "1").otherwise("0") for flag in flags])
    entries = F.concat(F.array(*[entry("value", F.lit(c), F.col(c)) for c in [*columns, label]], entry("line", held, F.col(key))), missing)
    return materialise(df.select(F.col(label).alias("_label"), F.inline(entries)).groupBy("kind", "item", "value").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("_label") == 1).alias("n_late"), F.count("_label").alias("n_labelled")))


def _pearson(x: str, y: str):
    """Pearson correlation over rows where both are non-null; null if undefined."""
    sxy = F.regr_sxy(F.col(y), F.col(x))
    sxx = F.regr_sxx(F.col(y), F.col(x))
    syy = F.regr_syy(F.col(y), F.col(x))
    return F.try_divide(sxy, F.sqrt(sxx * syy))


_MOMENTS = ["n", "mean_a", "mean_b", "m2_a", "m2_b", "c_ab", "min_a", "max_a", "min_b", "max_b"]
_MOMENT_SCHEMA = "col_a string, col_b string, n long, " + ", ".join(f"{m} double" for m in _MOMENTS[1:])


def _partition_moments(columns: list[str], names: list[str]):
    """mapInArrow function: centred co-moments of every column pair in one partition.

    For each pair it keeps rows where both values are present (a NaN is a
    value) and emits the fields `names`: n, both means, both sums of squared
    deviations, the sum of cross deviations and both ranges. Centring on each
    batch's own means keeps the sums numerically stable. Everything the
    function needs is defined inside it, so it is shipped to the executors by
    value.
    """
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]

    def run(batches):
        import numpy as np
        import pyarrow as pa

        def merge(p, q):
            n = p[0] + q[0]
            da, db = q[1] - p[1], q[2] - p[2]
            f = p[0] * q[0] / n
            return [n, p[1] + da * q[0] / n, p[2] + db * q[0] / n,
                    p[3] + q[3] + da * da * f, p[4] + q[4] + db * db * f, p[5] + q[5] + da * db * f,
                    np.fmin(p[6], q[6]), np.maximum(p[7], q[7]), np.fmin(p[8], q[8]), np.maximum(p[9], q[9])]

        acc = {}
        for batch in batches:
            x = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            present = [c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns]
            for i, j in pairs:
                m = present[i] & present[j]
                if not m.any():
                    continue
                a, b = x[i][m], x[j][m]
                ma, mb = a.mean(), b.mean()
                da, db = a - ma, b - mb
                # As in Spark, NaN is above every number: it can be a maximum only.
                part = [int(a.size), ma, mb, da @ da, db @ db, da @ db,
                        np.fmin.reduce(a), a.max(), np.fmin.reduce(b), b.max()]
                acc[(i, j)] = merge(acc[(i, j)], part) if (i, j) in acc else part
        fields = {"col_a": pa.array([columns[i] for i, _ in acc], pa.string()),
                  "col_b": pa.array([columns[j] for _, j in acc], pa.string())}
        for k, name in enumerate(names):
            fields[name] = pa.array([v[k] for v in acc.values()], pa.int64() if k == 0 else pa.float64())
        yield pa.RecordBatch.from_pydict(fields)

    return run


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """All ordered pairs (col_a, col_b) with their Pearson correlation, in one scan.

    Pairwise deletion of nulls; null when fewer than two rows or when either
    side is constant; NaN when a NaN takes part. Each task reduces its rows to
    co-moments per pair (numpy, vectorised), which are stored; Spark then
    merges them exactly, so the result does not depend on partitioning and
    only (tasks x pairs) rows are shuffled.
    """
    data = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    parts = materialise(data.mapInArrow(_partition_moments(columns, _MOMENTS), _MOMENT_SCHEMA))
    totals = parts.groupBy("col_a", "col_b").agg(
        F.sum("n").alias("n_all"),
        ((F.max("max_a") > F.min("min_a")) & (F.max("max_b") > F.min("min_b"))).alias("varies"),
        (F.sum(F.col("n") * F.col("mean_a")) / F.sum("n")).alias("mean_a_all"),
        (F.sum(F.col("n") * F.col("mean_b")) / F.sum("n")).alias("mean_b_all"))
    merged = (parts.join(F.broadcast(totals), ["col_a", "col_b"])
                   .groupBy("col_a", "col_b", "n_all", "varies").agg(
                       F.sum(F.col("m2_a") + F.col("n") * (F.col("mean_a") - F.col("mean_a_all")) ** 2).alias("ss_a"),
                       F.sum(F.col("m2_b") + F.col("n") * (F.col("mean_b") - F.col("mean_b_all")) ** 2).alias("ss_b"),
                       F.sum(F.col("c_ab") + F.col("n") * (F.col("mean_a") - F.col("mean_a_all"))
                             * (F.col("mean_b") - F.col("mean_b_all"))).alias("cross")))
    ratio = F.try_divide("cross", F.sqrt(F.col("ss_a") * F.col("ss_b")))
    defined = (F.col("n_all") >= 2) & F.col("varies") & ratio.isNotNull()
    corr = (F.when(defined & F.isnan(ratio), F.lit(float("nan")))
             .when(defined & (F.col("col_a") == F.col("col_b")), F.lit(1.0))
             .when(defined, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), ratio))))
    found = merged.select("col_a", "col_b", corr.alias("corr"))
    both = found.unionByName(found.filter(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "corr"))
    grid = df.sparkSession.createDataFrame(
        [(a, b) for a in columns for b in columns], "col_a string, col_b string")
    return grid.join(both, ["col_a", "col_b"], "left").select(
        "col_a", "col_b", F.col("corr").cast("double").alias("corr"))


def market_sales(df: DataFrame) -> DataFrame:
    """Mean sales and count of lines with an order id, per market (null is a group)."""
    return df.groupBy("market").agg(F.avg("sales").alias("avg_sales"),
                                    F.count("order_id").alias("n_orders"))


def describe_column(df: DataFrame, column: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of a numeric column."""
    c = F.col(column).cast("double")
    return df.agg(F.count(c).alias("n"), F.avg(c).alias("mean"),
                  F.stddev_samp(c).alias("stddev"),
                  F.min(c).alias("min"), F.max(c).alias("max"))


def delay_summary(df: DataFrame, delay: str = "shipping_delay_days",
                  ratio: str = "discount_ratio") -> DataFrame:
    """Mean shipping delay and its correlation with the discount ratio."""
    return df.agg(F.avg(F.col(delay).cast("double")).alias("mean_delay"),
                  _pearson(delay, ratio).alias("corr_delay_discount"))


def status_counts(df: DataFrame, column: str = "delivery_status") -> DataFrame:
    """Rows per non-null status, largest first."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.asc(column)))


def preview(df: DataFrame, columns: list[str], n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first n rows by `order_by` (a top-k: each task keeps n rows, then they merge)."""
    out = df.select(*columns)
    if order_by:
        out = out.orderBy(*order_by)
    return out.limit(n)
