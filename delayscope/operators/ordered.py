"""Exact order statistics without funnelling a column through one task.

A running total over a sorted column is normally a window with no partition
key, which Spark evaluates in a single task. Here the rows are sorted once over
many tasks, running totals are taken within each task's range, and the totals
of earlier tasks (one row per task and group) are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_G = "_grp"


def _with_group(df: DataFrame, group: list[str]) -> tuple[DataFrame, list[str]]:
    if group:
        return df, group
    return df.withColumn(_G, F.lit(0)), [_G]


def materialise(df: DataFrame) -> DataFrame:
    """Write `df` to the shared checkpoint folder and continue from the written copy.

    Used where a compact intermediate feeds several branches of one plan: the
    branches then read the written rows instead of recomputing the shuffles
    behind them, and a lost executor does not send the job back to the scan.
    """
    from delayscope.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def running_totals(counts: DataFrame, group: list[str], value: str, weights: list[str]) -> DataFrame:
    """Add `<w>_before` for each weight column: its sum over smaller values in the group.

    `counts` must hold one row per (group, value) with non-null `value`.
    Also adds `<w>_total`, the group's total of each weight. The sorted rows
    are checkpointed with the number of their task, which fixes the ranges.
    """
    df, keys = _with_group(counts, list(group))
    ranges = materialise(df.orderBy(*keys, value).withColumn("_range", F.spark_partition_id()))
    per_range = ranges.groupBy(*keys, "_range").agg(*[F.sum(w).alias(f"_{w}_range") for w in weights])
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = per_range.select(
        *keys, "_range",
        *[F.coalesce(F.sum(f"_{w}_range").over(earlier), F.lit(0)).alias(f"_{w}_offset") for w in weights],
        *[F.sum(f"_{w}_range").over(whole).alias(f"{w}_total") for w in weights])
    inside = Window.partitionBy(*keys, "_range").orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1)
    out = ranges.select("*", *[F.coalesce(F.sum(w).over(inside), F.lit(0)).alias(f"_{w}_inside")
                               for w in weights]).join(offsets, [*keys, "_range"])
    for w in weights:
        out = out.withColumn(f"{w}_before", F.col(f"_{w}_offset") + F.col(f"_{w}_inside"))
    drop = ["_range", *[f"_{w}_{part}" for w in weights for part in ("offset", "inside")]]
    return out.drop(*drop) if group else out.drop(*drop, _G)


def lower_medians(long: DataFrame, group: str = "column_name", value: str = "value") -> DataFrame:
    """Exact lower median per group: the smallest v with at least half the values <= v.

    `long` holds (group, value) rows; nulls and NaN are ignored. Returns
    (group, median, n_values); a group without values gets no row.
    """
    vals = long.filter(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
    counts = vals.groupBy(group, value).agg(F.count(F.lit(1)).alias("n"))
    ranked = running_totals(counts, [group], value, ["n"])
    target = F.ceil(F.col("n_total") / F.lit(2.0))
    return (ranked.filter((F.col("n_before") < target) & (F.col("n_before") + F.col("n") >= target))
                  .select(group, F.col(value).cast("double").alias("median"),
                          F.col("n_total").cast("bigint").alias("n_values")))


def exact_roc_auc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Exact area under the ROC curve, ties counted one half, no binning.

    One row: auc (null when a class is absent), n_pos, n_neg. Work is spread
    over ranges of the sorted scores (see running_totals); only per-score counts are shuffled.
    """
    per_score = scored.groupBy(score).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).cast("bigint").alias("neg"))
    ranked = running_totals(per_score, [], score, ["neg"])
    both = ranked.agg(
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / F.lit(2.0))).alias("_area"),
        F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("n_neg"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.coalesce(F.col("_area"), F.lit(0.0))
                 / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))
    return both.select(auc.alias("auc"), "n_pos", "n_neg")


def positions_within(df: DataFrame, group: str, order: list) -> DataFrame:
    """Add `position` (0, 1, ...) of each row within its `group`, in `order`.

    A row_number() window would hold a whole group in one task. Here the rows
    are sorted globally (range-partitioned over many tasks), each row is
    tagged with its task and its place in the task, and the tagged rows are
    checkpointed so the numbering is fixed. Task offsets (one row per task)
    and group starts (one row per group) are then broadcast back.
    """
    tagged = materialise(
        df.orderBy(F.col(group), *order)
          .select("*", F.spark_partition_id().alias("_pid"),
                  F.monotonically_increasing_id().alias("_mid")))
    per_task = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per task: a bounded window.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    numbered = (tagged.join(F.broadcast(offsets), "_pid")
                      .withColumn("_global", F.col("_offset") + local))
    starts = numbered.groupBy(group).agg(F.min("_global").alias("_start"))
    return (numbered.join(F.broadcast(starts), group)
                    .withColumn("position", F.col("_global") - F.col("_start"))
                    .drop("_pid", "_mid", "_offset", "_global", "_start"))
