"""Order history: de-duplication, typing and the order-time feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.functions.dates import parse_order_ts, time_parts
from delayscope.functions.ratios import discount_ratio
from delayscope.spec import CATEGORICAL, KEY, NUMERIC, ORDER_RENAMES, SAFE_TYPES, FeatureSpec


def distinct_lines(orders: DataFrame, key: str = KEY) -> DataFrame:
    """One row per order line.

    Rows that share a line key are identical copies in the export, so keeping
    one per key equals a whole-row distinct but hashes a single column. Spark
    plans it as a partial aggregate, so copies collapse before the shuffle even
    when one line is repeated very often.
    """
    return orders.dropDuplicates([key])


def typed_orders(export: DataFrame) -> DataFrame:
    """Raw export rows -> the typed order table (one row per input row).

    Renames the label and money columns, parses order and ship dates (trimmed,
    M/d/yyyy H:mm, null when unreadable), derives time parts and the discount
    ratio. Text columns are kept exactly as stored.
    """
    df = export
    for old, new in ORDER_RENAMES.items():
        df = df.withColumnRenamed(old, new)
    df = (df.withColumn("order_ts", parse_order_ts("order_date_raw"))
            .withColumn("ship_ts", parse_order_ts("ship_date_raw"))
            .withColumn("discount_ratio", discount_ratio("discount", "price")))
    return df.select("*", *time_parts("order_ts"))


ORDER_TABLE_COLUMNS = [
    "order_item_id", "order_id", "label", "shipping_mode", "market", "order_region",
    "customer_segment", "department_id", "category_id", "product_category_id",
    "days_scheduled", "quantity", "price", "discount", "discount_ratio", "latitude",
    "longitude", "order_hour", "order_dow", "order_month", "discount_rate", "sales",
    "profit", "days_real", "delivery_status", "order_status", "order_ts", "ship_ts",
]


def order_table(export: DataFrame) -> DataFrame:
    """Distinct order lines, typed, with the columns of the stored order table."""
    return typed_orders(distinct_lines(export)).select(*ORDER_TABLE_COLUMNS)


def safe_features(orders: DataFrame, spec: FeatureSpec | None = None, key: str = KEY, extra: tuple[str, ...] = ()) -> DataFrame:
    """Key, integer label and the order-time features of `spec`; besides them only the columns `extra`.

    `orders` is the typed order table. Building a FeatureSpec rejects barred
    columns, so a leaking column can never reach this projection.
    """
    spec = spec or FeatureSpec()
    cols = [F.col(key)]
    cols.append(F.col(spec.label).cast("int").alias(spec.label))
    for c in spec.categorical + spec.numeric:
        cols.append(F.col(c).cast(SAFE_TYPES.get(c, "double")).alias(c))
    return orders.select(*cols, *extra)


def complete_rows(features: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Rows in which none of `columns` (default: label and the 17 features) is null or NaN."""
    columns = columns or ("label",) + CATEGORICAL + NUMERIC
    cond = F.lit(True)
    types = dict(features.dtypes)
    for c in columns:
        ok = F.col(c).isNotNull()
        if types.get(c) in ("double", "float"):
            ok = ok & ~F.isnan(F.col(c))
        cond = cond & ok
    return features.filter(cond)


def order_date_failures(orders: DataFrame) -> DataFrame:
    """Lines whose order date text is present but unreadable."""
    return orders.filter(F.col("order_date_raw").isNotNull() & F.col("order_ts").isNull())


def shipping_delay(orders: DataFrame) -> DataFrame:
    """ship_ts and shipping_delay_days = days_real - days_scheduled (analysis only: leaks the label)."""
    return orders.withColumn("shipping_delay_days",
                             (F.col("days_real") - F.col("days_scheduled")).cast("int"))
