"""Mixing sources to target weights by hash thresholds, without sorting documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delayscope.operators.ordered import materialise, positions_within

WORD = r"[^\x20\x09-\x0D]+"
#: Source weights by their order, repeating.
WEIGHTS = (5, 2, 1)
#: A source gives at most this many times its own size.
MOST_REPEATS = 3
LEVEL_BITS = 14
LEVELS = 2


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   most: float = MOST_REPEATS) -> DataFrame:
    """Add `target` to (source, source_size): its share of the total size by weight.

    Sources in code-point order, null last, take the weights in turn. A target
    stops at `most` times the source's size; the excess is shared again by
    weight among the others until none is above. Only three sums reach the
    driver each time.
    """
    ranked = positions_within(sizes.withColumn("_all", F.lit(0)), "_all",
                              [F.col("source").isNull(), F.col("source")]).drop("_all")
    ranked = materialise(ranked.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.col("position") % len(weights) + 1).cast("int"))))
    limit, rate, full = most * F.col("source_size"), 0.0, -1
    while True:
        capped = limit <= F.lit(rate) * F.col("weight")
        total, given, free, n = ranked.agg(
            F.sum("source_size"), F.sum(F.when(capped, limit)), F.sum(F.when(~capped, F.col("weight"))),
            F.count(F.when(capped, 1))).first()
        if not free or n == full:
            break
        rate, full = (total - (given or 0.0)) / free, n
    return ranked.select("source", "source_size",
                         F.least(limit, F.lit(rate) * F.col("weight")).cast("double").alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """One row per document: id, size (words), source, source_size, target, copies, taken.

    Every document is taken whole, `copies` times: as often as its source's
    target holds the source's full size, and once more if the hash of its id
    lies below the source's threshold. The threshold comes from histograms of
    words by source and hash bucket; only the bucket that the budget cuts is
    refined. Rows that share an id are taken alike, so reruns and other
    partitionings agree. Null texts have size 0; null is a source of its own.
    """
    bits = LEVEL_BITS * LEVELS
    light = materialise(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit("mix")), 64 - bits).alias("hash")))
    totals = materialise(light.groupBy("source").agg(F.sum("size").alias("source_size")))
    plan = source_targets(totals, weights, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = materialise(
        plan.withColumn("whole", whole)
            .withColumn("left", F.col("target") - F.col("whole") * F.col("source_size"))
            .withColumn("prefix", F.lit(0).cast("bigint")))
    for level in range(LEVELS):
        shift = bits - LEVEL_BITS * (level + 1)
        bucket = F.shiftright("hash", shift)
        cut = light.alias("d").join(plan.select(F.col("source").alias("s"), "prefix").alias("p"),
                                    F.col("source").eqNullSafe(F.col("s")))
        histogram = (cut.filter(F.shiftright("hash", shift + LEVEL_BITS) == F.col("prefix"))
                        .groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words")))
        # At most 2^LEVEL_BITS rows per source.
        upto = Window.partitionBy("source").orderBy("bucket")
        running = histogram.withColumn("upto", F.sum("words").over(upto))
        edge = (running.join(plan.select(F.col("source").alias("s"), "left"), F.col("source").eqNullSafe(F.col("s")))
                       .filter(F.col("upto") > F.col("left"))
                       .groupBy("source").agg(F.min(F.struct("bucket", "upto", "words")).alias("edge"))
                       .select(F.col("source").alias("s"), "edge"))
        past = (F.col("prefix") + 1) * (1 << LEVEL_BITS)
        plan = materialise(
            plan.join(edge, F.col("source").eqNullSafe(F.col("s")), "left").select(
                "source", "source_size", "target", "whole",
                F.when(F.col("edge").isNull(), F.lit(0.0))
                 .otherwise(F.col("left") - F.col("edge.upto") + F.col("edge.words")).alias("left"),
                F.coalesce("edge.bucket", past).alias("prefix"),
                F.coalesce("edge.words", F.lit(0)).alias("words")))
    # The last bucket holds about one document: take it if that comes nearer.
    threshold = F.col("prefix") + F.when(2 * F.col("left") > F.col("words"), 1).otherwise(0)
    plan = plan.select(F.col("source").alias("s"), "source_size", "target", "whole", threshold.alias("threshold"))
    copies = F.col("whole") + F.when(F.col("hash") < F.col("threshold"), 1).otherwise(0)
    return (light.join(plan, F.col("source").eqNullSafe(F.col("s")))
                 .select(F.col("id").alias(id_col), "size", "source", "source_size", "target",
                         copies.cast("bigint").alias("copies"), (copies * F.col("size")).cast("bigint").alias("taken")))
