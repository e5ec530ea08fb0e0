"""Physical plans: pruned scans, pushed filters, bounded broadcasts, no Python in hot paths."""

from __future__ import annotations

import re

from delayscope.plans import history as H
from delayscope.plans import live as L


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_group_by_reads_only_its_columns(spark, sf_dir):
    schemas = _read_schemas(_plan(H.late_rate_by_shipping_mode(spark, sf_dir)))
    assert schemas == ["late_delivery_risk:int,shipping_mode:string"]


def test_null_filter_reaches_the_scan(spark, sf_dir):
    plan = _plan(H.delivery_status_counts(spark, sf_dir))
    assert "IsNotNull(delivery_status)" in plan
    assert _read_schemas(plan) == ["delivery_status:string"]


def test_top_n_is_bounded(spark, sf_dir):
    plan = _plan(L.latest_predictions(spark, sf_dir))
    assert "TakeOrderedAndProject" in plan or "limit=100" in plan.replace(" ", "")
