"""Properties of the fitted model: probabilities, slots, importances, persistence, plans."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from delayscope.operators import model as MD
from delayscope.plans import training as T
from delayscope.spec import BARRED, DEFAULT_SPEC


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_scores_are_probabilities(spark, small_dir):
    scored = T.batch_score_order_history(spark, small_dir)
    n_lines = spark.read.parquet(f"{small_dir}/order_items.parquet").select("order_item_id").distinct().count()
    assert scored.count() == n_lines
    bad = scored.filter((F.col("late_prob") < 0) | (F.col("late_prob") > 1)
                        | (F.col("prediction") != (F.col("late_prob") > 0.5).cast("double")))
    assert bad.count() == 0


def test_metrics_laws(spark, small_dir):
    m = T.train_delay_model(spark, small_dir).first()
    for c in ("auc", "accuracy", "f1", "precision", "recall"):
        assert 0.0 <= m[c] <= 1.0
    assert math.isclose(m["recall"], m["accuracy"], rel_tol=1e-12)


def test_slots_and_importances(spark, small_dir):
    slots = T.feature_slot_names(spark, small_dir).collect()
    model, _ = T.fitted_model(spark, small_dir)
    assert len(slots) == model.stages[-1].numFeatures
    assert {r["feature"] for r in slots} <= set(DEFAULT_SPEC.features)
    assert not ({r["feature"] for r in slots} & set(BARRED))
    grouped = T.grouped_feature_importance(spark, small_dir, top=50).collect()
    assert math.isclose(sum(r["importance"] for r in grouped), 1.0, abs_tol=1e-9)
    assert all(r["importance"] >= 0 for r in grouped)
    breakdown = T.importance_breakdown(spark, small_dir).collect()
    by_feature: dict[str, float] = {}
    for r in breakdown:
        by_feature[r["feature"]] = by_feature.get(r["feature"], 0.0) + r["share"]
    assert len(by_feature) <= 3 and all(math.isclose(v, 1.0, abs_tol=1e-9) for v in by_feature.values())


def test_reloaded_model_scores_identically(spark, small_dir):
    model_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = T.model_save_load(spark, small_dir, model_dir=model_dir).collect()
    assert rows and all(r["late_prob_before"] == r["late_prob_after"] for r in rows)
    assert os.path.isdir(os.path.join(model_dir, "metrics"))


def test_scoring_stays_in_the_jvm(spark, small_dir):
    model, _ = T.fitted_model(spark, small_dir)
    lines = T.split_lines(spark, small_dir)
    plan = MD.score(model, lines)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_unseen_values_are_scored(spark, small_dir):
    got = T.score_what_if_scenarios(spark, small_dir).collect()
    n = spark.read.parquet(f"{small_dir}/order_scenarios.parquet").count()
    assert len(got) == n
    for r in got:
        assert math.isclose(r["late_prob"] + r["on_time_prob"], 1.0, abs_tol=1e-12)
        assert r["risk_level"] == ("HIGH" if r["prediction"] == 1.0 else "LOW")


def _observe_something(spark):
    # An Observation object makes the session hold an unserializable helper;
    # models used in later tasks must not drag the session along.
    from pyspark.sql import Observation
    from pyspark.sql import functions as F
    seen = Observation("probe")
    spark.range(5).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 5


def test_scoring_after_an_observed_query(spark, small_dir):
    _observe_something(spark)
    assert T.batch_score_order_history(spark, small_dir).count() > 0


def test_tuning_grid(spark, small_dir):
    model_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tuned"
    rows = T.tune_delay_model(spark, small_dir, model_dir=model_dir).collect()
    assert sorted((r["num_trees"], r["max_depth"]) for r in rows) == [(50, 5), (50, 10), (100, 5), (100, 10)]
    assert sum(r["chosen"] for r in rows) == 1
    assert all(0.0 <= r["mean_auc"] <= 1.0 for r in rows)
    best = max(rows, key=lambda r: (r["mean_auc"], -r["num_trees"], -r["max_depth"]))
    assert best["chosen"]
    assert os.path.isdir(os.path.join(model_dir, "pipeline"))


def test_tuning_after_an_observed_query(spark, small_dir):
    _observe_something(spark)
    rows = T.tune_delay_model(spark, small_dir, model_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/m").collect()
    assert len(rows) == 4


def test_scenario_sensitivity_picks_the_lowest_risk_mode(spark, small_dir):
    from delayscope.operators import model as MD
    from pyspark.sql import functions as F
    got = {r["scenario_id"]: r for r in T.scenario_sensitivity(spark, small_dir).collect()}
    scenarios = spark.read.parquet(f"{small_dir}/order_scenarios.parquet")
    assert set(got) == {r["scenario_id"] for r in scenarios.select("scenario_id").collect()}
    model, _ = T.fitted_model(spark, small_dir)
    for mode in T.SHIPPING_MODES:
        probs = MD.score(model, scenarios.withColumn("shipping_mode", F.lit(mode))
                         .withColumn("discount_ratio", F.when(F.col("price") > 0, F.col("discount") / F.col("price"))
                                     .otherwise(0.0))).select("scenario_id", "late_prob").collect()
        for r in probs:
            assert got[r["scenario_id"]]["best_late_prob"] <= r["late_prob"] + 1e-12
    for r in got.values():
        assert r["best_mode"] in T.SHIPPING_MODES
        assert math.isclose(r["reduction"], r["entered_late_prob"] - r["best_late_prob"], abs_tol=1e-12)


def test_tasks_of_a_forest_follow_its_rows(spark, monkeypatch):
    lines = spark.range(1000).withColumnRenamed("id", "order_item_id").repartition(16)
    assert MD.spread_rows(lines).rdd.getNumPartitions() == 1
    assert MD.spread_rows(lines.limit(0)).rdd.getNumPartitions() == 1
    monkeypatch.setattr(MD, "MOST_TASK_ROWS", 10)
    many = MD.spread_rows(lines)
    assert many.rdd.getNumPartitions() == 100 and many.count() == 1000
