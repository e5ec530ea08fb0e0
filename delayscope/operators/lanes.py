"""How late a lane (order region and shipping mode) ran recently, as known when an order was placed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delayscope.operators.ordered import running_totals


def _value_key(column: str) -> Column:
    """Text in which null is a value of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("")).alias(f"_{column}")


def _known_between(lines: DataFrame, keys: list[str], days: int, prefix: str) -> DataFrame:
    """Per key and order time: outcomes and late ones shipped in the `days` before it.

    A window over a range of times would hold a whole lane in one task. The
    count inside a period is the difference of two running totals, so the
    order times and the starts of their periods take part in the totals as
    points that weigh nothing.
    """
    start = F.col("order_ts") - F.make_dt_interval(F.lit(days))
    none = F.lit(0).cast("bigint")
    shipped = lines.filter("ship_ts is not null").select(
        *keys, F.col("ship_ts").alias("at"), F.lit(1).cast("bigint").alias("n"), (F.col("label") == 1).cast("bigint").alias("late"))
    asked = lines.filter("order_ts is not null").select(
        *keys, F.explode(F.array(start, "order_ts")).alias("at"), none.alias("n"), none.alias("late"))
    points = shipped.unionByName(asked).groupBy(*keys, "at").agg(F.sum("n").alias("n"), F.sum("late").alias("late"))
    totals = running_totals(points, keys, "at", ["n", "late"]).select(*keys, "at", "n_before", "late_before")
    times = lines.filter("order_ts is not null").select(*keys, "order_ts").distinct()
    until = totals.select(*keys, F.col("at").alias("order_ts"), F.col("n_before").alias("_n"), F.col("late_before").alias("_late"))
    return (times.join(until, [*keys, "order_ts"])
                 .withColumn("at", start).join(totals, [*keys, "at"])
                 .select(*keys, "order_ts", (F.col("_n") - F.col("n_before")).alias(f"{prefix}_n"),
                         (F.col("_late") - F.col("late_before")).alias(f"{prefix}_late")))


def lane_lateness(lines: DataFrame, days: int = 90) -> DataFrame:
    """(order_item_id, n_known, late_rate_known) for each line of the typed order table.

    Counts the lines of other orders in the same region and shipping mode that
    shipped before this line was ordered, by `days` days at most. Text compares
    exactly, null is a value of its own. n_known is 0 for a line without
    order_ts; late_rate_known is null where n_known is 0.
    """
    lane = ["_order_region", "_shipping_mode"]
    keyed = lines.select("order_item_id", "order_id", "label", "order_ts", "ship_ts", _value_key("order_region"), _value_key("shipping_mode"))
    # An order's own lines only count against it where one shipped before another was ordered.
    mixed = keyed.groupBy("order_id").agg(F.min("ship_ts").alias("first"), F.max("order_ts").alias("last")).filter("first < last")
    own = _known_between(keyed.join(mixed.select("order_id"), "order_id", "left_semi"), [*lane, "order_id"], days, "own")
    every = _known_between(keyed, lane, days, "lane")
    n = F.coalesce("lane_n", F.lit(0)) - F.coalesce("own_n", F.lit(0))
    late = F.coalesce("lane_late", F.lit(0)) - F.coalesce("own_late", F.lit(0))
    return (keyed.join(every, [*lane, "order_ts"], "left").join(own, [*lane, "order_id", "order_ts"], "left")
                 .select("order_item_id", n.cast("bigint").alias("n_known"), F.try_divide(late.cast("double"), n).alias("late_rate_known")))
