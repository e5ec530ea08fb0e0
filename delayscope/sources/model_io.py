"""Saving and loading the fitted pipeline and its metrics, side by side.

Each save adds a version; loading takes the newest. So a model folder can be
saved to again and again, and a job that is reading the version before is not
disturbed.
"""

from __future__ import annotations

import time

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from delayscope.sources.tables import newest_child, write_whole

METRIC_COLUMNS = ["auc", "accuracy", "f1", "precision", "recall"]


def _new_version(folder: str) -> str:
    return f"{folder}/{time.time_ns():020d}"


def model_path(model_dir: str) -> str:
    return f"{model_dir.rstrip('/')}/pipeline"


def metrics_path(model_dir: str) -> str:
    return f"{model_dir.rstrip('/')}/metrics"


def save_model(model: PipelineModel, model_dir: str) -> None:
    """Write the pipeline as the newest version in `model_dir`."""
    write_whole(SparkSession.active(), _new_version(model_path(model_dir)), model.save)


def load_model(model_dir: str) -> PipelineModel:
    return PipelineModel.load(newest_child(SparkSession.active(), model_path(model_dir)))


def save_metrics(metrics: DataFrame, model_dir: str) -> None:
    """Write the one-row metrics table next to the model, as JSON."""
    write_whole(metrics.sparkSession, _new_version(metrics_path(model_dir)), metrics.coalesce(1).write.json)


def load_metrics(spark: SparkSession, model_dir: str) -> DataFrame:
    newest = newest_child(spark, metrics_path(model_dir))
    return spark.read.schema(", ".join(f"{c} double" for c in METRIC_COLUMNS)).json(newest)
