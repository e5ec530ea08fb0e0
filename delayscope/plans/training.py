"""Jobs that train, tune, save, apply and explain the late-delivery model."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delayscope.functions.hashing import hash_bucket
from delayscope.functions.ratios import discount_ratio
from delayscope.functions.scores import action_for, margin_for, risk_level_for
from delayscope.operators import evaluate as E
from delayscope.operators import model as MD
from delayscope.operators.prepare import class_weights, sample_lines, split_buckets
from delayscope.operators.history import safe_features
from delayscope.operators.lanes import lane_lateness
from delayscope.operators.ordered import materialise
from delayscope.plans.common import distinct_outcomes, distinct_predictions, log, order_lines, table
from delayscope.plans.history import safe_feature_table
from delayscope.session import new_work_path
from delayscope.sources.model_io import load_model, save_metrics, save_model
from delayscope.sources.tables import table_path, table_version
from delayscope.spec import DEFAULT_SPEC, FeatureSpec

# Fitted models of this process, keyed by application, data files and settings,
# so that the jobs explaining or applying a model do not refit it.
_FITTED: dict[tuple, tuple[PipelineModel, dict[str, str]]] = {}

LANE_RATE = "late_rate_known"
# The usual features and the recent late share of the lane, for `spec` of the training jobs.
LANE_SPEC = replace(DEFAULT_SPEC, numeric=(*DEFAULT_SPEC.numeric, LANE_RATE))


def split_lines(spark: SparkSession, tables_dir: str, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct order lines with the features of `spec` and a hashed 80/20 train/test split.

    `late_rate_known`, the recent late share of the line's region and shipping
    mode, is only worked out when `spec` names it: see LANE_SPEC.
    """
    lines = order_lines(spark, tables_dir)
    if LANE_RATE in spec.numeric:
        lines = lines.join(lane_lateness(lines), "order_item_id")
    return split_buckets(safe_features(lines, spec))


def training_lines(spark: SparkSession, tables_dir: str, spec: FeatureSpec = DEFAULT_SPEC, fraction: float = 1.0) -> DataFrame:
    """Training lines, or a repeatable fraction of them; a smaller fraction is part of every larger one."""
    train = split_lines(spark, tables_dir, spec).filter(F.col("split") == "train")
    return sample_lines(train, fraction).drop("sample_bucket") if fraction < 1 else train


def require_values(train: DataFrame, columns: tuple[str, ...]) -> None:
    """Fail with the names of the columns that hold no value at all: they have no median."""
    counts = train.agg(*[F.count(F.nanvl(F.col(c).cast("double"), F.lit(None))).alias(c) for c in columns]).first()
    empty = [c for c in columns if not counts[c]]
    if empty:
        raise ValueError(f"no training line has a value in: {', '.join(empty)}")


def _model_key(spark: SparkSession, tables_dir: str, params: MD.ForestParams, spec: FeatureSpec, fraction: float) -> tuple:
    version = table_version(spark, table_path(tables_dir, "order_items"))
    return spark.sparkContext.applicationId, tables_dir.rstrip("/"), version, params, spec, fraction


def fit_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
              params: MD.ForestParams = MD.ForestParams(), spec: FeatureSpec = DEFAULT_SPEC,
              fraction: float = 1.0) -> tuple[PipelineModel, dict[str, str]]:
    """Fit the pipeline on the training lines, save it to `model_dir` and load it back.

    Scoring always uses the saved model: it is what the stream scorer and
    other processes load, and unlike the object just fitted it carries no
    training summary tied to this session.
    """
    key = _model_key(spark, tables_dir, params, spec, fraction)
    model_dir = model_dir or new_work_path(spark, "models", "delay_model")
    # Every step below reads the lines again.
    lines = training_lines(spark, tables_dir, spec, fraction).persist()
    try:
        require_values(lines, spec.numeric)
        encodings = MD.decide_encodings(lines, spec)
        save_model(MD.fit_forest(class_weights(lines, spec.label), spec, params, encodings), model_dir)
    finally:
        lines.unpersist()
    _FITTED[key] = (load_model(model_dir), encodings)
    return _FITTED[key]


def fitted_model(spark: SparkSession, tables_dir: str, params: MD.ForestParams = MD.ForestParams(),
                 spec: FeatureSpec = DEFAULT_SPEC, fraction: float = 1.0) -> tuple[PipelineModel, dict[str, str]]:
    """The model this process fitted last on the present files of `tables_dir`; fits one if there is none."""
    found = _FITTED.get(_model_key(spark, tables_dir, params, spec, fraction))
    return found or fit_model(spark, tables_dir, params=params, spec=spec, fraction=fraction)


def scoring_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                  params: MD.ForestParams = MD.ForestParams()) -> PipelineModel:
    """The newest model saved in `model_dir`; without a folder, one fitted on `tables_dir`."""
    return load_model(model_dir) if model_dir else fitted_model(spark, tables_dir, params)[0]


def holdout_metrics(model: PipelineModel, test: DataFrame, label: str = "label") -> DataFrame:
    """One row: exact ROC AUC, accuracy and support-weighted precision, recall, F1."""
    scored = MD.score(model, test).select(F.col(label).alias("actual_late"), "late_prob",
                                          F.col("prediction"))
    scored = scored.persist()
    try:
        auc = E.roc_auc(scored).select("auc").first()["auc"]
        counts = E.confusion_counts(scored.select(F.col("actual_late").alias("label"),
                                                  F.col("prediction").cast("int").alias("predicted")))
        m = E.weighted_metrics(counts).first()
    finally:
        scored.unpersist()
    return test.sparkSession.createDataFrame(
        [(auc, m["accuracy"], m["f1"], m["precision"], m["recall"])],
        "auc double, accuracy double, f1 double, precision double, recall double")


def train_delay_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                      params: MD.ForestParams = MD.ForestParams(),
                      spec: FeatureSpec = DEFAULT_SPEC, fraction: float = 1.0) -> DataFrame:
    """Fit the weighted forest on 80% of the lines, evaluate on the other 20%, save both.

    For a prototype on a very large history, `fraction` trains on a repeatable
    part of the training lines; the hold-out stays whole.

    Returns the one-row hold-out metrics (auc, accuracy, f1, precision,
    recall). Every call fits anew and writes model and metrics to `model_dir`
    (default: a new folder below the shared checkpoint folder) as the version
    that later jobs load.
    """
    model_dir = model_dir or new_work_path(spark, "models", "delay_model")
    model, _ = fit_model(spark, tables_dir, model_dir, params, spec, fraction)
    test = split_lines(spark, tables_dir, spec).filter(F.col("split") == "test")
    metrics = holdout_metrics(model, test, spec.label)
    save_metrics(metrics, model_dir)
    log.warning("delay model saved to %s: %s", model_dir, metrics.first().asDict())
    return metrics


def tune_delay_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                     num_trees: tuple[int, ...] = (50, 100), max_depth: tuple[int, ...] = (5, 10),
                     folds: int = 3, seed: int = 42, parallelism: int = 8,
                     spec: FeatureSpec = DEFAULT_SPEC, fraction: float = 1.0) -> DataFrame:
    """Pick forest size and depth by k-fold ROC AUC on the training lines, refit and save.

    Folds come from a key hash, so they do not depend on partitioning. For each
    fold, the feature stages are fitted once on the other folds and the
    features are cached. The forests of all folds and grid points are fitted
    `parallelism` at a time (each fit is a series of Spark jobs) and
    scored by unweighted ROC AUC on the held-out fold. Ties go to fewer trees,
    then smaller depth. The chosen point is refitted on all training lines and
    saved. `fraction` tunes and refits on a repeatable part of the training
    lines. Returns one row per grid point.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.ml import Pipeline
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    lines = training_lines(spark, tables_dir, spec, fraction).persist()
    train = class_weights(lines, spec.label)
    encodings = MD.decide_encodings(lines, spec)
    base = MD.ForestParams(seed=seed, cache_node_ids=True)
    evaluator = BinaryClassificationEvaluator(labelCol="label_d", rawPredictionCol="rawPrediction",
                                              metricName="areaUnderROC")
    points = [(t, d) for t in sorted(num_trees) for d in sorted(max_depth)]
    data = MD.with_label(MD.spread_rows(train)).withColumn("fold", hash_bucket("order_item_id", f"fold:{seed}:", folds)).persist()

    def fold_auc(forest: RandomForestClassifier, fit_part: DataFrame, held_out: DataFrame, point: tuple[int, int]) -> float:
        fitted = forest.copy({forest.numTrees: point[0], forest.maxDepth: point[1]}).fit(fit_part)
        # A copy carries the trees without the training summary, which
        # holds the session and need not travel with the scoring tasks.
        return float(evaluator.evaluate(fitted.copy().transform(held_out)))

    aucs, running = [], []
    pool = ThreadPoolExecutor(max_workers=max(1, parallelism))
    try:
        for k in range(folds):
            others = data.filter(F.col("fold") != k)
            *prep_stages, forest = MD.build_pipeline(spec, encodings, base, MD.fit_imputer(others, spec)).getStages()
            prep = Pipeline(stages=prep_stages).fit(others)
            fit_part = prep.transform(others).select("features", "label_d", "weight").persist()
            held_out = prep.transform(data.filter(F.col("fold") == k)).select("features", "label_d").persist()
            running.append((fit_part, held_out, [pool.submit(fold_auc, forest, fit_part, held_out, p) for p in points]))
        for fit_part, held_out, scores in running:
            aucs.append([score.result() for score in scores])
            fit_part.unpersist()
            held_out.unpersist()
        mean_auc = [sum(scores) / folds for scores in zip(*aucs)]
        best = max(range(len(points)), key=lambda i: (mean_auc[i], -i))
        chosen = replace(base, num_trees=points[best][0], max_depth=points[best][1])
        save_model(MD.fit_forest(train, spec, chosen, encodings), model_dir or new_work_path(spark, "models", "delay_model_tuned"))
    finally:
        pool.shutdown(cancel_futures=True)
        for kept in (lines, data, *[part for fold in running for part in fold[:2]]):
            kept.unpersist()
    rows = [(t, d, mean_auc[i], i == best) for i, (t, d) in enumerate(points)]
    return spark.createDataFrame(rows, "num_trees int, max_depth int, mean_auc double, chosen boolean")


def _live_rows(spark: SparkSession, tables_dir: str, spec: FeatureSpec) -> DataFrame:
    """Logged predictions with a delivered outcome: features as logged, `label`, and the logged late_prob."""
    pairs = E.align_outcomes(distinct_predictions(spark, tables_dir), distinct_outcomes(spark, tables_dir))
    rows = pairs.withColumn(spec.label, F.col("actual_late"))
    return split_buckets(safe_features(rows.withColumn("logged_late_prob", F.col("late_prob")), spec, extra=("logged_late_prob",)))


def backtest_saved_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """A saved model and the logged scores, measured on the same live orders.

    The newest model in `model_dir` scores the features that were logged with
    each delivered order; nothing is fitted, and a folder without a model fails.
    (Without a folder, the model is the one trained on the order history.) One
    row: n_pairs, then exact ROC AUC, precision, recall and F1 of the late class for
    the logged and the saved model.
    """
    model = scoring_model(spark, tables_dir, model_dir)
    logged = _live_rows(spark, tables_dir, DEFAULT_SPEC).filter(~F.isnan("logged_late_prob"))
    scored = materialise(MD.score(model, logged).select("label", "logged_late_prob", F.col("late_prob").alias("saved_late_prob")))
    values, schema = [], ["n_pairs bigint"]
    by_name = {}
    for name in ("logged", "saved"):
        late = (F.col(f"{name}_late_prob") >= 0.5).cast("int").alias("predicted")
        found = E.binary_metrics(E.confusion_counts(scored.select("label", late))).first()
        by_name[name] = [E.roc_auc(scored, f"{name}_late_prob", "label").first()["auc"], found["precision"], found["recall"], found["f1"]]
        n_pairs = found["n_pairs"]
    for k, metric in enumerate(("auc", "precision", "recall", "f1")):
        for name in by_name:
            values.append(by_name[name][k])
            schema.append(f"{name}_{metric} double")
    return spark.createDataFrame([(n_pairs, *values)], ", ".join(schema))


def _fit_and_measure(train: DataFrame, holdout: DataFrame, model_dir: str, spec: FeatureSpec, params: MD.ForestParams) -> float | None:
    """Fit on `train`, save to `model_dir` and return the exact ROC AUC on `holdout`."""
    weighted = class_weights(train, spec.label)
    require_values(weighted, spec.numeric)
    save_model(MD.fit_forest(weighted, spec, params), model_dir)
    return E.roc_auc(MD.score(load_model(model_dir), holdout), "late_prob", spec.label).first()["auc"]


def retrain_with_outcomes(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                          params: MD.ForestParams = MD.ForestParams(), spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Retrain on the order history and delivered live orders; the gain on live orders held out.

    A fifth of the live order lines, chosen by their key, is held out of both
    models, in the history too. The retrained model is saved to `model_dir`
    (default: a new folder below the shared checkpoint folder). One row:
    n_history, n_live_train, n_holdout, and the exact ROC AUC on the hold-out of a model
    of the history alone and of the retrained one.
    """
    live = materialise(_live_rows(spark, tables_dir, spec).drop("logged_late_prob"))
    holdout, live_train = live.filter(F.col("split") == "test"), live.filter(F.col("split") == "train")
    history = materialise(split_lines(spark, tables_dir, spec).join(
        holdout.select("order_item_id").distinct(), "order_item_id", "left_anti"))
    before = _fit_and_measure(history, holdout, new_work_path(spark, "models", "history_model"), spec, params)
    after = _fit_and_measure(history.unionByName(live_train), holdout,
                             model_dir or new_work_path(spark, "models", "retrained_model"), spec, params)
    return spark.createDataFrame([(history.count(), live_train.count(), holdout.count(), before, after)],
                                 "n_history bigint, n_live_train bigint, n_holdout bigint, auc_before double, auc_after double")


def training_fraction_curve(spark: SparkSession, tables_dir: str, fractions: tuple[float, ...] = (0.1, 0.25, 0.5, 1.0),
                            params: MD.ForestParams = MD.ForestParams(), spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """How well the delay model does when trained on growing parts of the training lines.

    One row per fraction: n_train, n_test and the exact ROC AUC on the whole
    hold-out, null when the training or test lines lack a class.
    """
    test = materialise(split_lines(spark, tables_dir, spec).filter(F.col("split") == "test"))
    n_test, rows = test.count(), []
    for fraction in fractions:
        labels = training_lines(spark, tables_dir, spec, fraction).groupBy(spec.label).count().collect()
        auc = None
        if len([r for r in labels if r[0] is not None]) == 2:
            model, _ = fitted_model(spark, tables_dir, params, spec, fraction)
            auc = E.roc_auc(MD.score(model, test), "late_prob", spec.label).first()["auc"]
        rows.append((float(fraction), sum(r["count"] for r in labels), n_test, auc))
    return spark.createDataFrame(rows, "fraction double, n_train bigint, n_test bigint, auc double")


def _quarters(lines: DataFrame, spec: FeatureSpec) -> list[dict]:
    """Per quarter with orders: start, numbers of test and earlier known lines, and what a fit on them can use."""
    def per_quarter(at: str) -> dict:
        counts = lines.filter(F.col(at).isNotNull()).groupBy(F.trunc(at, "quarter").alias("q")).agg(
            *[F.count_if(F.col(spec.label) == k).alias(f"n{k}") for k in (0, 1)],
            *[F.count(F.nanvl(F.col(c).cast("double"), F.lit(None))).alias(c) for c in spec.numeric])
        return {r["q"]: r.asDict() for r in counts.collect()}

    ordered, known = per_quarter("order_ts"), per_quarter("known_at")
    out = []
    for start in sorted(ordered):
        before = [r for q, r in known.items() if q < start]
        train, test = [[sum(r[n] for r in rows) for n in ("n0", "n1")] for rows in (before, [ordered[start]])]
        out.append({"start": start, "n_train": sum(train), "n_test": sum(test), "both": all(train + test),
                    "numeric": tuple(c for c in spec.numeric if any(r[c] for r in before))})
    return out


def forward_validation(spark: SparkSession, tables_dir: str, params: MD.ForestParams = MD.ForestParams(),
                       spec: FeatureSpec = DEFAULT_SPEC, parallelism: int = 4) -> DataFrame:
    """The delay model as it is used: trained on what was known, tested on the quarter that follows.

    One row per calendar quarter with orders: quarter_start, n_train, n_test
    and the exact ROC AUC. A quarter's model learns from the lines that were
    ordered and shipped before it; medians, encodings and class weights come
    from them too, and a numeric feature without any value yet is left out. auc is
    null when training or test lines lack a class. `parallelism` quarters are
    fitted at a time.
    """
    from concurrent.futures import ThreadPoolExecutor

    typed = order_lines(spark, tables_dir).filter(F.col("order_ts").isNotNull()).withColumn(
        "known_at", F.when(F.col("ship_ts").isNotNull(), F.greatest("order_ts", "ship_ts")))
    lines = materialise(safe_features(typed, spec, extra=("order_ts", "known_at")))

    def measured(quarter: dict) -> tuple:
        auc, start = None, F.lit(quarter["start"])
        if quarter["both"]:
            auc = _fit_and_measure(lines.filter(F.col("known_at") < start), lines.filter(F.trunc("order_ts", "quarter") == start),
                                   new_work_path(spark, "models", "quarter_model"), replace(spec, numeric=quarter["numeric"]), params)
        return quarter["start"], quarter["n_train"], quarter["n_test"], auc

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = list(pool.map(measured, _quarters(lines, spec)))
    return spark.createDataFrame(rows, "quarter_start date, n_train bigint, n_test bigint, auc double")


def batch_score_order_history(spark: SparkSession, tables_dir: str,
                              params: MD.ForestParams = MD.ForestParams(),
                              model_dir: str | None = None) -> DataFrame:
    """Class and late probability for every distinct order line."""
    model = scoring_model(spark, tables_dir, model_dir, params)
    return MD.score(model, safe_feature_table(spark, tables_dir)).select(
        "order_item_id", "label", "prediction", "late_prob")


def score_what_if_scenarios(spark: SparkSession, tables_dir: str,
                            params: MD.ForestParams = MD.ForestParams(),
                            model_dir: str | None = None) -> DataFrame:
    """Score entered order scenarios; risk level, margin and action for each."""
    model = scoring_model(spark, tables_dir, model_dir, params)
    scenarios = table(spark, tables_dir, "order_scenarios").withColumn(
        "discount_ratio", discount_ratio("discount", "price"))
    scored = MD.score(model, scenarios).withColumn("on_time_prob", F.lit(1.0) - F.col("late_prob"))
    return scored.select("scenario_id", "discount_ratio", "prediction", "late_prob", "on_time_prob",
                         risk_level_for("prediction").alias("risk_level"),
                         margin_for("late_prob", "prediction").alias("margin"),
                         action_for("late_prob").alias("action"))


def assembled_features(spark: SparkSession, tables_dir: str,
                       params: MD.ForestParams = MD.ForestParams()) -> DataFrame:
    """The model's unscaled feature vector per line (one-hot blocks, indexes, imputed numerics)."""
    model, _ = fitted_model(spark, tables_dir, params)
    prep = PipelineModel(stages=model.stages[:-2])
    lines = split_lines(spark, tables_dir)
    return prep.transform(lines).select(
        "order_item_id", "label", "split", vector_to_array("raw_features").alias("features"))


def _slots(spark: SparkSession, model: PipelineModel) -> DataFrame:
    rows = MD.slot_table(model, DEFAULT_SPEC)
    return spark.createDataFrame(rows, "slot int, slot_name string, feature string, encoding string")


def feature_slot_names(spark: SparkSession, tables_dir: str,
                       params: MD.ForestParams = MD.ForestParams()) -> DataFrame:
    """Name and source feature of every slot of the fitted model's feature vector."""
    model, _ = fitted_model(spark, tables_dir, params)
    return _slots(spark, model)


def _slot_importances(spark: SparkSession, tables_dir: str, params: MD.ForestParams) -> DataFrame:
    model, _ = fitted_model(spark, tables_dir, params)
    imp = spark.createDataFrame(MD.slot_importances(model), "slot int, importance double")
    return imp.join(_slots(spark, model), "slot")


def grouped_feature_importance(spark: SparkSession, tables_dir: str, top: int = 15,
                               params: MD.ForestParams = MD.ForestParams()) -> DataFrame:
    """The `top` source features by summed slot importance of the fitted forest."""
    per_feature = _slot_importances(spark, tables_dir, params).groupBy("feature").agg(
        F.sum("importance").alias("importance"))
    order = Window.orderBy(F.desc("importance"), F.asc("feature"))
    # One row per source feature (17 at most): a bounded ranking window.
    return (per_feature.withColumn("rank", F.row_number().over(order).cast("int"))
                       .filter(F.col("rank") <= top).select("rank", "feature", "importance"))


def importance_breakdown(spark: SparkSession, tables_dir: str, top: int = 3,
                         params: MD.ForestParams = MD.ForestParams()) -> DataFrame:
    """Slot importances inside the `top` most important source features, with shares."""
    slots = _slot_importances(spark, tables_dir, params)
    leaders = grouped_feature_importance(spark, tables_dir, top, params).select(
        "feature", F.col("importance").alias("total"))
    return (slots.join(F.broadcast(leaders), "feature")
                 .select("feature", "slot_name", "importance",
                         (F.col("importance") / F.col("total")).alias("share")))


def model_save_load(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                    params: MD.ForestParams = MD.ForestParams()) -> DataFrame:
    """Save the model (and its metrics), load it back and score the hold-out with both."""
    model, _ = fitted_model(spark, tables_dir, params)
    model_dir = model_dir or new_work_path(spark, "models", "delay_model")
    test = split_lines(spark, tables_dir).filter(F.col("split") == "test")
    save_model(model, model_dir)
    save_metrics(holdout_metrics(model, test), model_dir)
    reloaded = load_model(model_dir)
    before = MD.score(model, test).select("order_item_id", F.col("late_prob").alias("late_prob_before"))
    after = MD.score(reloaded, test).select("order_item_id", F.col("late_prob").alias("late_prob_after"))
    return before.join(after, "order_item_id")


# The four shipping modes of the order history, fastest last.
SHIPPING_MODES = ("Standard Class", "Second Class", "First Class", "Same Day")


def scenario_sensitivity(spark: SparkSession, tables_dir: str,
                         modes: tuple[str, ...] = SHIPPING_MODES,
                         params: MD.ForestParams = MD.ForestParams()) -> DataFrame:
    """How each entered scenario's late probability changes when only its shipping mode changes.

    Every scenario is scored as entered and once per mode in `modes` (each
    scenario row becomes len(modes) rows; no join). Returns the entered mode
    and probability, the mode with the lowest late probability (ties to the
    earlier mode in `modes`), that probability and the reduction it offers.
    """
    model, _ = fitted_model(spark, tables_dir, params)
    scenarios = table(spark, tables_dir, "order_scenarios").withColumn(
        "discount_ratio", discount_ratio("discount", "price"))
    entered = MD.score(model, scenarios).select(
        "scenario_id", F.col("shipping_mode").alias("entered_mode"),
        F.col("late_prob").alias("entered_late_prob"))
    options = F.array(*[F.struct(F.lit(i).alias("rank"), F.lit(m).alias("mode")) for i, m in enumerate(modes)])
    variants = (scenarios.withColumn("option", F.explode(options))
                         .withColumn("shipping_mode", F.col("option.mode")))
    scored = MD.score(model, variants).select("scenario_id", "option", "late_prob")
    best = scored.groupBy("scenario_id").agg(
        F.min(F.struct("late_prob", F.col("option.rank").alias("rank"), F.col("option.mode").alias("mode")))
         .alias("b"))
    return (entered.join(best, "scenario_id")
                   .select("scenario_id", "entered_mode", "entered_late_prob",
                           F.col("b.mode").alias("best_mode"), F.col("b.late_prob").alias("best_late_prob"),
                           (F.col("entered_late_prob") - F.col("b.late_prob")).alias("reduction")))
