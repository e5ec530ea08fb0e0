"""Values at the edge of what the jobs promise."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from delayscope.functions.dates import parse_iso_ts
from delayscope.operators import monitor as M
from delayscope.operators import prepare as P
from delayscope.operators.profile import cardinality, correlation_matrix
from delayscope.plans.training import require_values


@pytest.mark.parametrize("partitions", [1, 4, 16])
def test_correlations_of_constant_and_nan_columns(spark, partitions):
    df = spark.range(1000).select(
        F.col("id").cast("double").alias("x"), (F.col("id") * -2.0).alias("y"), F.lit(0.1).alias("c"),
        F.when(F.col("id") == 500, F.lit(float("nan"))).otherwise(F.col("id")).alias("n")).repartition(partitions)
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in correlation_matrix(df, ["x", "y", "c", "n"]).collect()}
    assert got["x", "x"] == 1.0 and got["x", "y"] == pytest.approx(-1.0)
    assert all(got[k] is None for k in got if "c" in k)
    assert all(math.isnan(got[k]) for k in got if "n" in k and "c" not in k)


def test_all_null_category_and_empty_table(spark):
    df = spark.createDataFrame([(1, "x", None), (2, "y", None)], "order_item_id long, a string, b string")
    index = P.category_indexes(df, ["a", "b"])
    assert [tuple(r) for r in index.filter("column_name = 'b'").collect()] == [("b", None, 2, 0)]
    slots = P.one_hot_slots(df, index, P.encoding_plan(df, ["a", "b"]))
    assert sorted(tuple(r) for r in slots.filter("column_name = 'b'").collect()) == [(1, "b", None, 0), (2, "b", None, 0)]
    assert sorted(tuple(r) for r in cardinality(df.limit(0), ["a", "b"]).collect()) == [("a", 0), ("b", 0)]


def test_iso_times_with_long_fractions(spark):
    df = spark.createDataFrame([("2024-03-01T00:00:01.123456789",), ("2024-03-01T00:00:01.5",)], "t string")
    assert [r[0].microsecond for r in df.select(parse_iso_ts("t")).collect()] == [123456, 500000]


def test_as_of_means_utc(spark):
    preds = spark.createDataFrame([("2024-03-01T12:00:00",)], "event_ts string")
    for as_of in (datetime(2024, 3, 1, 12, 1), datetime(2024, 3, 1, 7, 1, tzinfo=timezone(timedelta(hours=-5)))):
        assert M.prediction_freshness(preds, as_of, minutes=2).first()["recent_predictions"] == 1
        shown = spark.range(1).select(M._instant(as_of).cast("string")).first()[0]
        assert shown == "2024-03-01 12:01:00"


def test_feature_without_values_is_named(spark):
    with pytest.raises(ValueError, match="price"):
        require_values(spark.createDataFrame([(1.0, None)], "quantity double, price double"), ("quantity", "price"))
