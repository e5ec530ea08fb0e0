"""Order-history jobs against DuckDB statements of their expected results on the sample tables."""

from __future__ import annotations

import pytest

from delayscope.plans import history as H
from tests.conftest import assert_same_rows

CASES = [
    (H.order_time_parts, H.ORDER_TIME_PARTS_SQL),
    (H.order_date_parse_failures, H.ORDER_DATE_PARSE_FAILURES_SQL),
    (H.discount_ratio_values, H.DISCOUNT_RATIO_VALUES_SQL),
    (H.discount_rate_audit, H.DISCOUNT_RATE_AUDIT_SQL),
    (H.safe_feature_table, H.SAFE_FEATURE_TABLE_SQL),
    (H.complete_modelling_rows, H.COMPLETE_MODELLING_ROWS_SQL),
    (H.shipping_delay_days, H.SHIPPING_DELAY_DAYS_SQL),
    (H.profit_margin, H.PROFIT_MARGIN_SQL),
    (H.ingest_order_history, H.INGEST_ORDER_HISTORY_SQL),
    (H.label_balance, H.LABEL_BALANCE_SQL),
    (H.late_rate_by_shipping_mode, H.LATE_RATE_BY_SHIPPING_MODE_SQL),
    (H.late_rate_by_order_region, H.LATE_RATE_BY_ORDER_REGION_SQL),
    (H.late_rate_by_segment_and_mode, H.LATE_RATE_BY_SEGMENT_AND_MODE_SQL),
    (H.column_cardinality, H.COLUMN_CARDINALITY_SQL),
    (H.market_sales_summary, H.MARKET_SALES_SUMMARY_SQL),
    (H.profit_summary, H.PROFIT_SUMMARY_SQL),
    (H.delivery_status_counts, H.DELIVERY_STATUS_COUNTS_SQL),
    (H.order_preview, H.ORDER_PREVIEW_SQL),
    (H.export_ground_truth, H.EXPORT_GROUND_TRUTH_SQL),
    (H.column_null_profile, H.COLUMN_NULL_PROFILE_SQL),
    (H.numeric_correlation_matrix, H.NUMERIC_CORRELATION_MATRIX_SQL),
    (H.shipping_delay_summary, H.SHIPPING_DELAY_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_expected_sql(spark, sf_dir, odd_dir, job, sql, which):
    d = sf_dir if which == "sf" else odd_dir
    assert_same_rows(job(spark, d), sql, d)
