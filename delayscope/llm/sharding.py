"""Shards along a Hilbert curve over metadata, for file pruning in several dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delayscope.operators.ordered import materialise, positions_within, running_totals

CELL_BITS = 5


def hilbert_index(coordinates: list[Column], bits: int) -> Column:
    """Position on the Hilbert curve of a cell given by `bits`-bit coordinates.

    Level by level, the coordinate bits name a sub-cube; its place on the curve
    depends on where the curve enters (`entry`) and along which axis it runs
    (`axis`), which both follow from the sub-cube before.
    """
    n = len(coordinates)
    cubes = range(1 << n)

    def gray(w: int) -> int:
        return w ^ (w >> 1)

    def ones(w: int) -> int:
        return (~w & (w + 1)).bit_length() - 1

    def table(values: list[int], at: Column) -> Column:
        return F.element_at(F.array(*[F.lit(v) for v in values]), (at + 1).cast("int"))

    order = [0] * len(cubes)
    for w in cubes:
        order[gray(w)] = w
    entries = [0 if w == 0 else gray(2 * ((w - 1) // 2)) for w in cubes]
    axes = [0 if w == 0 else ones(w - 1 if w % 2 == 0 else w) % n for w in cubes]

    def rotated(value: Column, by: Column) -> Column:
        """Rotate the n low bits to the left by 0 .. n-1 places (a lookup)."""
        full = (1 << n) - 1
        values = [((v << k) | (v >> (n - k))) & full for k in range(n) for v in cubes]
        return table(values, by * len(cubes) + value)

    def step(state: Column, level: Column) -> Column:
        corner = F.lit(0)
        for k, c in enumerate(coordinates):
            corner = corner.bitwiseOR(F.shiftleft(F.call_function("getbit", c.cast("bigint"), level).cast("int"), k))
        turn = (state["axis"] + 1) % n
        place = table(order, rotated(corner.bitwiseXOR(state["entry"]), (n - turn) % n))
        return F.struct(
            (state["index"] * len(cubes) + place).alias("index"),
            state["entry"].bitwiseXOR(rotated(table(entries, place), turn)).alias("entry"),
            ((state["axis"] + table(axes, place) + 1) % n).alias("axis"))

    start = F.struct(F.lit(0).cast("bigint").alias("index"), F.lit(0).alias("entry"), F.lit(0).alias("axis"))
    return F.aggregate(F.array(*[F.lit(k) for k in reversed(range(bits))]), start, step, lambda s: s["index"])


def _cells(docs: DataFrame, dimensions: list[str], bits: int) -> DataFrame:
    """Add `cell_<dimension>`: values in order, cut so that cells hold about equal row counts."""
    values = docs.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions])).alias("v"))
    counts = (values.select("v.*").filter("value is not null").groupBy("dimension", "value")
                    .agg(F.count(F.lit(1)).alias("n")))
    middle = (F.col("n_before") + F.col("n") / 2) / F.col("n_total")
    cells = materialise(running_totals(counts, ["dimension"], "value", ["n"]).select(
        "dimension", "value", F.floor(middle * ((1 << bits) - 1)).cast("int").alias("cell")))
    for d in dimensions:
        own = cells.filter(F.col("dimension") == d).select(F.col("value").alias(f"value_{d}"), F.col("cell").alias(f"cell_{d}"))
        docs = docs.join(own, F.col(d).cast("string") == F.col(f"value_{d}"), "left").drop(f"value_{d}")
    return docs.fillna((1 << bits) - 1, [f"cell_{d}" for d in dimensions])


def shard_plan(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
               dimensions: tuple[str, ...] = ("lang", "source"), bits: int = CELL_BITS) -> DataFrame:
    """One row per document: id, size, text_crc32, curve, shard, slot.

    Text length and the metadata columns `dimensions` are cut into cells, rows
    are ordered along the Hilbert curve through the cells (ties by a hash of
    the id, so a cell of any weight spreads over tasks), and the order is cut
    into `shards` runs whose row counts differ by one at most. `slot` numbers
    the rows of a shard from 0. Size is the UTF-8 length plus 8. A null text
    counts as empty; null metadata has the last cell.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    light = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), *[F.col(d).alias(f"by_{d}") for d in dimensions],
        # Lengths in steps of a quarter power of two, as text that sorts by length.
        F.lpad(F.floor(4 * F.log2(F.octet_length(text) + 1.0)).cast("string"), 4, "0").alias("by_length"))
    names = [*[f"by_{d}" for d in dimensions], "by_length"]
    light = materialise(light)
    placed = _cells(light, names, bits).select(
        "id", "size", "text_crc32", hilbert_index([F.col(f"cell_{d}") for d in names], bits).alias("curve"), F.lit(0).alias("_all"))
    ordered = positions_within(placed, "_all", [F.col("curve"), F.xxhash64("id"), F.col("id")]).drop("_all")
    total = light.count()
    shard = F.expr(f"((position + 1) * {shards} - 1) div {max(total, 1)}")
    return (ordered.withColumn("shard", shard.cast("int"))
                   .withColumn("slot", F.col("position") - F.expr(f"(cast(shard as bigint) * {total}) div {shards}"))
                   .select(F.col("id").alias(id_col), "size", "text_crc32", "curve", "shard", "slot"))


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                    dimensions: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """All rows and columns of `docs` with `shard` and `slot`, laid out shard by shard.

    Rows that share an id, such as copies taken by a mix, each get a place of
    their own. Existing columns named shard or slot are replaced.
    """
    from pyspark.sql import Window

    docs = docs.drop("shard", "slot")
    # The input's columns stay in one struct, so they may have any names.
    rows = docs.select(F.col(id_col).alias("id"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    rows = rows.withColumn("copy", F.row_number().over(Window.partitionBy("id").orderBy("id")))
    plan = shard_plan(docs, shards, id_col, text_col, dimensions).select(F.col(id_col).alias("id"), "shard", "slot")
    plan = plan.withColumn("copy", F.row_number().over(Window.partitionBy("id").orderBy("shard", "slot")))
    on = F.col("r.id").eqNullSafe(F.col("p.id")) & (F.col("r.copy") == F.col("p.copy"))
    return (rows.alias("r").join(plan.alias("p"), on).select("r.doc.*", "p.shard", "p.slot")
                .repartitionByRange(shards, "shard", "slot").sortWithinPartitions("shard", "slot"))
