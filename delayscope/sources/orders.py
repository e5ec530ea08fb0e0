"""The raw order-line export: explicit schema, Parquet or Latin-1 CSV."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from delayscope.sources.tables import read_table

# The 52 columns of the order-line export, in export order, with their types.
ORDER_EXPORT_SCHEMA = ", ".join([
    "order_item_id bigint", "order_id bigint", "order_customer_id bigint", "customer_id bigint",
    "type string", "days_real int", "days_scheduled int", "benefit_per_order double",
    "sales_per_customer double", "delivery_status string", "late_delivery_risk int",
    "category_id int", "category_name string", "customer_city string", "customer_country string",
    "customer_email string", "customer_fname string", "customer_lname string",
    "customer_password string", "customer_segment string", "customer_state string",
    "customer_street string", "customer_zipcode int", "department_id int",
    "department_name string", "latitude double", "longitude double", "market string",
    "order_city string", "order_country string", "order_date_raw string",
    "order_item_cardprod_id bigint", "order_item_discount double",
    "order_item_discount_rate double", "order_item_product_price double",
    "order_item_profit_ratio double", "order_item_quantity int", "sales double",
    "order_item_total double", "order_profit_per_order double", "order_region string",
    "order_state string", "order_status string", "product_card_id bigint",
    "product_category_id int", "product_description string", "product_image string",
    "product_name string", "product_price double", "product_status int",
    "ship_date_raw string", "shipping_mode string",
])

ORDER_EXPORT_COLUMNS = [c.split(" ")[0] for c in ORDER_EXPORT_SCHEMA.split(", ")]


def read_order_export(spark: SparkSession, tables_dir: str, name: str = "order_items") -> DataFrame:
    """Read the order export with the fixed schema above (no inference scan)."""
    return read_table(spark, tables_dir, name, schema=ORDER_EXPORT_SCHEMA)


# Headers of the original export that say more than the column name does.
EXPORT_HEADERS = {
    "days_for_shipping_real": "days_real",
    "days_for_shipment_scheduled": "days_scheduled",
    "order_date_dateorders": "order_date_raw",
    "shipping_date_dateorders": "ship_date_raw",
}


def column_for_header(header: str) -> str:
    """Column name for a CSV header, whatever its case, spaces and brackets."""
    name = re.sub(r"[^a-z0-9]+", "_", header.lower()).strip("_")
    return EXPORT_HEADERS.get(name, name)


def read_orders_csv(spark: SparkSession, path: str, schema: str | None = ORDER_EXPORT_SCHEMA,
                    encoding: str = "ISO-8859-1", infer: bool = False,
                    columns: list[str] | None = None, limit: int | None = None,
                    multi_line: bool = True) -> DataFrame:
    """Read a header CSV export in Latin-1; columns are found by header, in any order.

    With an explicit schema (the default) no inference scan runs: its columns
    are cast to their types, an unreadable value is null and a missing column
    an error. `infer=True` (or schema=None) infers types with an extra pass.
    `columns` keeps only the named columns and `limit` a bounded sample for a
    quick look. Quoted fields may hold line breaks, which makes each file one
    task; `multi_line=False` splits large files that have none.
    """
    infer = infer or schema is None
    raw = (spark.read.option("header", True).option("encoding", encoding).option("escape", '"')
           .option("multiLine", multi_line).option("inferSchema", infer).csv(path))
    df = raw.toDF(*[column_for_header(c) for c in raw.columns])
    if not infer:
        fields = StructType.fromDDL(schema).fields
        missing = [f.name for f in fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"{path} has no column for: {', '.join(missing)}")
        df = df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in fields])
    if columns:
        df = df.select(*columns)
    return df.limit(limit) if limit is not None else df
