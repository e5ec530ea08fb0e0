"""Laws that tie jobs together: evaluators agree, stream equals batch, replay round-trips."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from delayscope.operators import evaluate as E
from delayscope.plans import training as T


def test_metrics_agree_with_mllib(spark, sf_dir):
    scored = T.batch_score_order_history(spark, sf_dir).select(
        F.col("label").alias("actual_late"), "late_prob", "prediction").persist()
    mine = E.roc_auc(scored).first()["auc"]
    data = scored.select(F.col("late_prob").alias("score"), F.col("actual_late").cast("double").alias("label"))
    theirs = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(data)
    assert math.isclose(mine, theirs, rel_tol=1e-9)
    counts = E.confusion_counts(scored.select(F.col("actual_late").alias("label"),
                                              F.col("prediction").cast("int").alias("predicted")))
    w = E.weighted_metrics(counts).first()
    mc = scored.select(F.col("actual_late").cast("double").alias("label"), "prediction")
    for name, metric in (("precision", "weightedPrecision"), ("recall", "weightedRecall"),
                         ("f1", "weightedFMeasure"), ("accuracy", "accuracy")):
        ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName=metric)
        assert math.isclose(w[name], ev.evaluate(mc), rel_tol=1e-9), name
    scored.unpersist()
