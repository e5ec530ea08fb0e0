"""Jobs over the order history: typing, derived columns and data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.functions.dates import parse_order_ts
from delayscope.functions.ratios import profit_margin as margin_expr
from delayscope.functions.ratios import recomputed_ratio
from delayscope.operators import history as H
from delayscope.operators import profile as P
from delayscope.operators.lanes import lane_lateness
from delayscope.operators.ordered import materialise
from delayscope.plans.common import log, order_export, order_lines
from delayscope.session import new_work_path
from delayscope.sources.tables import write_table
from delayscope.spec import NUMERIC

# DuckDB: distinct lines with the parsed order date.
_LINES_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_items),
parsed AS (
  SELECT *, try_strptime(trim(order_date_raw), '%m/%d/%Y %H:%M') AS order_ts,
         try_strptime(trim(ship_date_raw), '%m/%d/%Y %H:%M') AS ship_ts,
         CASE WHEN order_item_product_price > 0
              THEN order_item_discount / order_item_product_price ELSE 0.0 END AS discount_ratio
  FROM lines)
"""


def order_time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each line's order date and derive hour, weekday (1 = Sunday) and month."""
    return order_lines(spark, tables_dir).select(
        "order_item_id", "order_ts", "order_hour", "order_dow", "order_month")


ORDER_TIME_PARTS_SQL = _LINES_SQL + """
SELECT order_item_id, order_ts,
       CAST(hour(order_ts) AS INTEGER) AS order_hour,
       CAST(dayofweek(order_ts) + 1 AS INTEGER) AS order_dow,
       CAST(month(order_ts) AS INTEGER) AS order_month
FROM parsed
"""


def order_date_parse_failures(spark: SparkSession, tables_dir: str, report: bool = True) -> DataFrame:
    """Lines whose order date text is present but cannot be read; logs their count."""
    out = H.order_date_failures(order_lines(spark, tables_dir)).select("order_item_id", "order_date_raw")
    if report:
        out = materialise(out)
        log.warning("order date parse failures: %d", out.count())
    return out


ORDER_DATE_PARSE_FAILURES_SQL = _LINES_SQL + """
SELECT order_item_id, order_date_raw FROM parsed
WHERE order_date_raw IS NOT NULL AND order_ts IS NULL
"""


def discount_ratio_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """discount / price per line; 0.0 for a missing or non-positive price."""
    return order_lines(spark, tables_dir).select("order_item_id", "discount_ratio")


DISCOUNT_RATIO_VALUES_SQL = _LINES_SQL + "SELECT order_item_id, discount_ratio FROM parsed"


def discount_rate_audit(spark: SparkSession, tables_dir: str, tol: float = 1e-6,
                        report: bool = True) -> DataFrame:
    """Lines whose stored discount rate differs from discount / price by more than `tol`."""
    lines = order_lines(spark, tables_dir)
    out = (lines.select("order_item_id", "discount_rate",
                        recomputed_ratio("discount", "price").alias("recomputed_ratio"))
                .withColumn("abs_diff", F.abs(F.col("recomputed_ratio") - F.col("discount_rate")))
                .filter(F.col("abs_diff") > F.lit(tol)))
    if report:
        out = materialise(out)
        log.warning("discount rate mismatches (tol %g): %d", tol, out.count())
    return out


DISCOUNT_RATE_AUDIT_SQL = _LINES_SQL + """
SELECT * FROM (
  SELECT order_item_id, order_item_discount_rate AS discount_rate,
         CASE WHEN order_item_product_price > 0
              THEN order_item_discount / order_item_product_price END AS recomputed_ratio,
         abs(recomputed_ratio - order_item_discount_rate) AS abs_diff
  FROM parsed) WHERE abs_diff > 1e-6
"""


def safe_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, label and the 17 order-time features of each line; no leaking column."""
    return H.safe_features(order_lines(spark, tables_dir))


SAFE_FEATURE_TABLE_SQL = _LINES_SQL + """
SELECT order_item_id, CAST(late_delivery_risk AS INTEGER) AS label, shipping_mode, market,
       order_region, customer_segment, department_id, category_id, product_category_id,
       days_scheduled, order_item_quantity AS quantity, order_item_product_price AS price,
       order_item_discount AS discount, discount_ratio, latitude, longitude,
       CAST(hour(order_ts) AS INTEGER) AS order_hour,
       CAST(dayofweek(order_ts) + 1 AS INTEGER) AS order_dow,
       CAST(month(order_ts) AS INTEGER) AS order_month
FROM parsed
"""


def complete_modelling_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows with no null or NaN among the label and the 17 features."""
    return H.complete_rows(safe_feature_table(spark, tables_dir))


COMPLETE_MODELLING_ROWS_SQL = "WITH safe AS (" + SAFE_FEATURE_TABLE_SQL + """)
SELECT * FROM safe WHERE label IS NOT NULL AND shipping_mode IS NOT NULL AND market IS NOT NULL
  AND order_region IS NOT NULL AND customer_segment IS NOT NULL AND department_id IS NOT NULL
  AND category_id IS NOT NULL AND product_category_id IS NOT NULL AND days_scheduled IS NOT NULL
  AND quantity IS NOT NULL AND price IS NOT NULL AND NOT (NOT isfinite(price) AND NOT isinf(price))
  AND discount IS NOT NULL AND NOT (NOT isfinite(discount) AND NOT isinf(discount))
  AND discount_ratio IS NOT NULL AND NOT (NOT isfinite(discount_ratio) AND NOT isinf(discount_ratio))
  AND latitude IS NOT NULL AND NOT (NOT isfinite(latitude) AND NOT isinf(latitude)) AND longitude IS NOT NULL AND NOT (NOT isfinite(longitude) AND NOT isinf(longitude))
  AND order_hour IS NOT NULL AND order_dow IS NOT NULL AND order_month IS NOT NULL
"""


def shipping_delay_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed ship date and actual minus scheduled shipping days (analysis only)."""
    return H.shipping_delay(order_lines(spark, tables_dir)).select(
        "order_item_id", "ship_ts", "shipping_delay_days")


SHIPPING_DELAY_DAYS_SQL = _LINES_SQL + """
SELECT order_item_id, ship_ts, CAST(days_real - days_scheduled AS INTEGER) AS shipping_delay_days
FROM parsed
"""


def profit_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit per sales dollar of each line; 0.0 when sales are not positive."""
    return order_lines(spark, tables_dir).select(
        "order_item_id", margin_expr("profit", "sales").alias("profit_margin"))


PROFIT_MARGIN_SQL = _LINES_SQL + """
SELECT order_item_id,
       CASE WHEN sales > 0 THEN order_profit_per_order / sales ELSE 0.0 END AS profit_margin
FROM parsed
"""


def ingest_order_history(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                         report: bool = True) -> DataFrame:
    """Raw export -> typed, de-duplicated order table, written as Parquet.

    Reads with the fixed export schema, reports repeated rows dropped and
    unreadable order dates, writes the table to `output_path` (default: below
    the shared checkpoint folder) and returns the written table.
    """
    export = order_export(spark, tables_dir)
    typed = H.typed_orders(H.distinct_lines(export))
    table = typed.select(*H.ORDER_TABLE_COLUMNS)
    if report:
        counts = export.agg(F.count(F.lit(1)).alias("rows"),
                            F.count_distinct("order_item_id").alias("lines")).first()
        log.warning("order export: %d rows, %d repeated rows dropped",
                    counts["rows"], counts["rows"] - counts["lines"])
        log.warning("order dates that failed to parse: %d", H.order_date_failures(typed).count())
    output_path = output_path or new_work_path(spark, "tables", "order_history")
    write_table(table, output_path)
    return spark.read.parquet(output_path)


INGEST_ORDER_HISTORY_SQL = _LINES_SQL + """
SELECT order_item_id, order_id, late_delivery_risk AS label, shipping_mode, market, order_region,
       customer_segment, department_id, category_id, product_category_id, days_scheduled,
       order_item_quantity AS quantity, order_item_product_price AS price,
       order_item_discount AS discount, discount_ratio, latitude, longitude,
       CAST(hour(order_ts) AS INTEGER) AS order_hour,
       CAST(dayofweek(order_ts) + 1 AS INTEGER) AS order_dow,
       CAST(month(order_ts) AS INTEGER) AS order_month,
       order_item_discount_rate AS discount_rate, sales, order_profit_per_order AS profit,
       days_real, delivery_status, order_status, order_ts, ship_ts
FROM parsed
"""


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per label value over the export as it stands."""
    return P.class_balance(order_export(spark, tables_dir))


LABEL_BALANCE_SQL = """
SELECT CAST(late_delivery_risk AS INTEGER) AS label, count(*) AS n FROM order_items GROUP BY 1
"""


def column_null_profile(spark: SparkSession, tables_dir: str, top: int = 15) -> DataFrame:
    """The `top` columns with the most nulls, ranked."""
    return P.null_profile(order_export(spark, tables_dir), top=top)


def late_rate_by_shipping_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of late lines per shipping mode as stored."""
    return P.late_rate_by(order_export(spark, tables_dir), "shipping_mode")


LATE_RATE_BY_SHIPPING_MODE_SQL = """
SELECT shipping_mode, count(*) AS n,
       CAST(count(*) FILTER (WHERE late_delivery_risk = 1) AS BIGINT) AS n_late,
       avg(CAST(late_delivery_risk AS DOUBLE)) AS late_rate
FROM order_items GROUP BY shipping_mode
"""


def late_rate_by_order_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of late lines per order region as stored."""
    return P.late_rate_by(order_export(spark, tables_dir), "order_region")


LATE_RATE_BY_ORDER_REGION_SQL = LATE_RATE_BY_SHIPPING_MODE_SQL.replace("shipping_mode", "order_region")


def late_rate_by_segment_and_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of late lines per (customer segment, shipping mode), to see which pairs drive lateness."""
    return P.late_rate_by(order_export(spark, tables_dir), ["customer_segment", "shipping_mode"])


LATE_RATE_BY_SEGMENT_AND_MODE_SQL = """
SELECT customer_segment, shipping_mode, count(*) AS n,
       CAST(count(*) FILTER (WHERE late_delivery_risk = 1) AS BIGINT) AS n_late,
       avg(CAST(late_delivery_risk AS DOUBLE)) AS late_rate
FROM order_items GROUP BY customer_segment, shipping_mode
"""


def column_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values of each categorical feature, null counted as a value."""
    from delayscope.spec import CATEGORICAL
    return P.cardinality(order_export(spark, tables_dir), list(CATEGORICAL))


COLUMN_CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values FROM order_items"
    for c in ("shipping_mode", "market", "order_region", "customer_segment",
              "department_id", "category_id", "product_category_id"))


def numeric_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlations among the 10 numeric features and the label (121 pairs)."""
    rows = H.typed_orders(order_export(spark, tables_dir))
    return P.correlation_matrix(rows, list(NUMERIC) + ["label"])


def market_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sales per line and number of lines per market."""
    return P.market_sales(order_export(spark, tables_dir))


MARKET_SALES_SUMMARY_SQL = """
SELECT market, avg(sales) AS avg_sales, count(order_id) AS n_orders FROM order_items GROUP BY market
"""


def profit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of order profit."""
    return P.describe_column(order_export(spark, tables_dir), "order_profit_per_order")


PROFIT_SUMMARY_SQL = """
SELECT count(order_profit_per_order) AS n, avg(order_profit_per_order) AS mean,
       stddev_samp(order_profit_per_order) AS stddev,
       CAST(min(order_profit_per_order) AS DOUBLE) AS min, CAST(max(order_profit_per_order) AS DOUBLE) AS max
FROM order_items
"""


def shipping_delay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean shipping delay and its correlation with the discount ratio, over all rows."""
    rows = H.shipping_delay(H.typed_orders(order_export(spark, tables_dir)))
    return P.delay_summary(rows)


def delivery_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per delivery status, largest first."""
    return P.status_counts(order_export(spark, tables_dir))


DELIVERY_STATUS_COUNTS_SQL = """
SELECT delivery_status, count(*) AS n FROM order_items WHERE delivery_status IS NOT NULL
GROUP BY delivery_status
"""


def order_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The n lines with the smallest keys, a few columns as stored."""
    lines = H.distinct_lines(order_export(spark, tables_dir))
    return P.preview(lines, ["order_item_id", "order_date_raw", "shipping_mode", "market",
                             "late_delivery_risk"], n=n, order_by=["order_item_id"])


ORDER_PREVIEW_SQL = """
SELECT DISTINCT order_item_id, order_date_raw, shipping_mode, market, late_delivery_risk
FROM order_items ORDER BY order_item_id LIMIT 20
"""


def export_ground_truth(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Delivered outcome per order line, written as header CSV and read back.

    `output_path` defaults to a new folder below the shared checkpoint folder.
    Text is kept exactly, line breaks included; a null is an empty field, an
    empty text a quoted one.
    """
    lines = H.distinct_lines(order_export(spark, tables_dir))
    truth = lines.select("order_item_id", "order_id",
                         F.col("late_delivery_risk").cast("int").alias("actual_late"),
                         "market", "delivery_status")
    output_path = output_path or new_work_path(spark, "tables", "ground_truth")
    write_ground_truth(truth, output_path)
    return read_ground_truth(spark, output_path)


# Header CSV that keeps text exactly: no whitespace trimming, quotes doubled
# inside quotes, line breaks allowed (so each file is read by one task).
_CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false", "escape": '"', "multiLine": "true"}
GROUND_TRUTH_SCHEMA = ("order_item_id bigint, order_id bigint, actual_late int, market string, "
                       "delivery_status string")


def write_ground_truth(truth: DataFrame, path: str) -> None:
    truth.write.options(**_CSV_OPTIONS).csv(path)


def read_ground_truth(spark: SparkSession, path: str) -> DataFrame:
    # The reader takes "" for null, so a quoted empty text is read as a mark first.
    mark = "\0empty\0"
    rows = spark.read.options(**_CSV_OPTIONS).option("emptyValue", mark).schema(GROUND_TRUTH_SCHEMA).csv(path)
    return rows.select(*[F.when(F.col(c) != mark, F.col(c)).when(F.col(c) == mark, "").alias(c)
                         if t == "string" else c for c, t in rows.dtypes])


EXPORT_GROUND_TRUTH_SQL = """
SELECT DISTINCT order_item_id, order_id, CAST(late_delivery_risk AS INTEGER) AS actual_late,
       market, delivery_status FROM order_items
"""


def profile_order_history(spark: SparkSession, tables_dir: str, tol: float = 1e-6) -> DataFrame:
    """The data-quality and profiling report of the order history, as one long table.

    Columns: section, item, metric, value (double). Sections: rows (export
    rows, distinct lines, repeated rows), parse_failures, discount_audit,
    label_balance, nulls (top 15), late_rate_shipping_mode,
    late_rate_order_region, cardinality and label_correlation (each numeric
    feature against the label). The export is scanned twice: for all counts, and
    for the correlations.
    """
    from delayscope.spec import CATEGORICAL

    export = order_export(spark, tables_dir)

    def long(df: DataFrame, section: str, item, metrics: list[str]) -> DataFrame:
        entries = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                   for m in metrics]
        return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"),
                         F.explode(F.array(*entries)).alias("e")).select("section", "item", "e.*")

    unread = F.col("order_date_raw").isNotNull() & parse_order_ts("order_date_raw").isNull()
    differs = F.abs(recomputed_ratio("order_item_discount", "order_item_product_price") - F.col("order_item_discount_rate")) > tol
    tallied = P.tallies(export, list(CATEGORICAL), "order_item_id", [unread, differs])
    per_line = tallied.filter("kind = 'line'")
    counts = per_line.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("export_rows"), F.count(F.lit(1)).alias("distinct_lines")).withColumn(
        "repeated_rows", F.col("export_rows") - F.col("distinct_lines"))
    failures = per_line.agg(F.count_if(F.col("item").startswith("1")).alias("failures"))
    audit = per_line.agg(F.count_if(F.col("item").endswith("1")).alias("mismatches"))
    values = tallied.filter("kind = 'value'")
    balance = values.filter("item = 'late_delivery_risk'").select(F.col("value").alias("label"), "n")
    names = spark.createDataFrame([(c,) for c in export.columns], "column_name string")
    missing = tallied.filter("kind = 'null'").select(F.col("item").alias("column_name"), F.col("n").alias("null_count"))
    nulls = P.rank_nulls(names.join(missing, "column_name", "left").fillna(0, "null_count"))
    rates = values.withColumn("late_rate", F.try_divide("n_late", "n_labelled"))
    ship, region = [rates.filter(F.col("item") == c).withColumn(c, F.col("value")) for c in ("shipping_mode", "order_region")]
    known = values.groupBy(F.col("item").alias("column_name")).agg(F.count(F.lit(1)).alias("distinct_values"))
    card = names.filter(F.col("column_name").isin(*CATEGORICAL)).join(known, "column_name", "left").fillna(0, "distinct_values")
    corr = P.correlation_matrix(H.typed_orders(export), list(NUMERIC) + ["label"]).filter(
        (F.col("col_b") == "label") & (F.col("col_a") != "label"))
    parts = [
        long(counts, "rows", F.lit(None), ["export_rows", "distinct_lines", "repeated_rows"]),
        long(failures, "parse_failures", F.lit("order_date_raw"), ["failures"]),
        long(audit, "discount_audit", F.lit("discount_rate"), ["mismatches"]),
        long(balance, "label_balance", F.col("label"), ["n"]),
        long(nulls, "nulls", F.col("column_name"), ["rank", "null_count"]),
        long(ship, "late_rate_shipping_mode", F.col("shipping_mode"), ["n", "n_late", "late_rate"]),
        long(region, "late_rate_order_region", F.col("order_region"), ["n", "n_late", "late_rate"]),
        long(card, "cardinality", F.col("column_name"), ["distinct_values"]),
        long(corr, "label_correlation", F.col("col_a"), ["corr"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ----- expected results (DuckDB SQL) generated from the column lists -----------------------

def _null_profile_sql() -> str:
    from delayscope.sources.orders import ORDER_EXPORT_COLUMNS
    counts = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM order_items"
        for c in ORDER_EXPORT_COLUMNS)
    return (f"WITH c AS ({counts})\nSELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY null_count DESC, "
            "column_name) AS INTEGER) AS rank, column_name, null_count FROM c) WHERE rank <= 15")


COLUMN_NULL_PROFILE_SQL = _null_profile_sql()

# Numeric features of every export row, typed as in the order table.
_ROW_FEATURES_SQL = """
WITH r AS (
  SELECT CAST(days_scheduled AS DOUBLE) AS days_scheduled, CAST(order_item_quantity AS DOUBLE) AS quantity,
         order_item_product_price AS price, order_item_discount AS discount,
         CASE WHEN order_item_product_price > 0 THEN order_item_discount / order_item_product_price ELSE 0.0 END AS discount_ratio,
         latitude, longitude,
         CAST(hour(try_strptime(trim(order_date_raw), '%m/%d/%Y %H:%M')) AS DOUBLE) AS order_hour,
         CAST(dayofweek(try_strptime(trim(order_date_raw), '%m/%d/%Y %H:%M')) + 1 AS DOUBLE) AS order_dow,
         CAST(month(try_strptime(trim(order_date_raw), '%m/%d/%Y %H:%M')) AS DOUBLE) AS order_month,
         CAST(late_delivery_risk AS DOUBLE) AS label,
         CAST(days_real - days_scheduled AS DOUBLE) AS shipping_delay_days
  FROM order_items)
"""


def _correlation_sql() -> str:
    cols = list(NUMERIC) + ["label"]
    parts = []
    for a in cols:
        for b in cols:
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN count({a} + {b}) >= 2 "
                f"AND var_samp(CASE WHEN {b} IS NOT NULL THEN {a} END) > 0 "
                f"AND var_samp(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0 "
                f"THEN {'1.0' if a == b else f'corr({a}, {b})'} END AS corr FROM r")
    return _ROW_FEATURES_SQL + "\nUNION ALL\n".join(parts)


NUMERIC_CORRELATION_MATRIX_SQL = _correlation_sql()

SHIPPING_DELAY_SUMMARY_SQL = _ROW_FEATURES_SQL + """
SELECT avg(shipping_delay_days) AS mean_delay,
       CASE WHEN count(shipping_delay_days + discount_ratio) >= 2
             AND var_samp(CASE WHEN discount_ratio IS NOT NULL THEN shipping_delay_days END) > 0
             AND var_samp(CASE WHEN shipping_delay_days IS NOT NULL THEN discount_ratio END) > 0
            THEN corr(shipping_delay_days, discount_ratio) END AS corr_delay_discount
FROM r
"""


def lane_lateness_history(spark: SparkSession, tables_dir: str, days: int = 90) -> DataFrame:
    """Recent late share of each line's region and shipping mode, as known when it was ordered."""
    return lane_lateness(order_lines(spark, tables_dir), days)


LANE_LATENESS_HISTORY_SQL = _LINES_SQL + """
SELECT l.order_item_id, count(k.order_item_id) AS n_known, avg(CAST(k.late_delivery_risk = 1 AS INTEGER)) AS late_rate_known
FROM parsed l LEFT JOIN parsed k ON k.order_id <> l.order_id AND k.order_region IS NOT DISTINCT FROM l.order_region
 AND k.shipping_mode IS NOT DISTINCT FROM l.shipping_mode AND k.ship_ts < l.order_ts AND k.ship_ts >= l.order_ts - INTERVAL 90 DAY
GROUP BY l.order_item_id
"""
