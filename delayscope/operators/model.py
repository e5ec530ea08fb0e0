"""The late-delivery model: an MLlib pipeline of imputer, indexers, one-hot
encoders, assembler, scaler and a class-weighted random forest.

The encoding of each categorical feature (one-hot or index only) is decided
from its cardinality on the training rows, a seven-row result. Everything
else is fitted and applied by MLlib on the cluster; scoring stays inside the
JVM (the late-class probability is read with `vector_to_array`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import (Imputer, ImputerModel, OneHotEncoder, SQLTransformer, StandardScaler,
                                StringIndexer, VectorAssembler)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.functions.scores import late_probability
from delayscope.operators.prepare import ONE_HOT, encoding_plan, exact_medians
from delayscope.spec import KEY, FeatureSpec

# Training rows that are worth a task of their own, and the most of one task.
TASK_ROWS, MOST_TASK_ROWS = 1 << 15, 1 << 17

@dataclass(frozen=True)
class ForestParams:
    """Random forest settings of the delay model."""

    num_trees: int = 50
    max_depth: int = 6
    subsampling_rate: float = 0.7
    feature_subset_strategy: str = "sqrt"
    min_instances_per_node: int = 10
    max_bins: int = 32
    impurity: str = "gini"
    seed: int = 42
    # Execution settings: memory for split statistics per pass (fewer passes
    # over the data for deep trees). Cached node ids, checkpointed every 10
    # iterations into the session's checkpoint folder, save time with deep trees
    # but more than double the memory per row.
    max_memory_mb: int = 1024
    cache_node_ids: bool = False
    checkpoint_interval: int = 10


def _txt(c: str) -> str:
    return f"{c}__txt"


def _idx(c: str) -> str:
    return f"{c}__idx"


def _oh(c: str) -> str:
    return f"{c}__oh"


def _num(c: str) -> str:
    return f"{c}__num"


def _imp(c: str) -> str:
    return f"{c}__imp"


def decide_encodings(train: DataFrame, spec: FeatureSpec) -> dict[str, str]:
    """{column: 'one_hot' | 'index'} from cardinality on the training rows (7 rows to the driver)."""
    plan = encoding_plan(train, list(spec.categorical), spec.one_hot_threshold).collect()
    found = {r["column_name"]: r["encoding"] for r in plan}
    return {c: found.get(c, ONE_HOT) for c in spec.categorical}


def fit_imputer(train: DataFrame, spec: FeatureSpec) -> ImputerModel:
    """The stage that fills nulls with the exact medians of the training rows.

    MLlib's own medians are approximate. Its imputer is therefore fitted on a
    single row that holds the exact ones.
    """
    medians = {r["column_name"]: r["median"] for r in exact_medians(train, list(spec.numeric)).collect()}
    row = train.sparkSession.createDataFrame([tuple(medians[c] for c in spec.numeric)], ", ".join(f"{_num(c)} double" for c in spec.numeric))
    return Imputer(inputCols=[_num(c) for c in spec.numeric], outputCols=[_imp(c) for c in spec.numeric], strategy="median").fit(row)


def build_pipeline(spec: FeatureSpec, encodings: dict[str, str], params: ForestParams, imputer: ImputerModel,
                   weight_col: str | None = "weight") -> Pipeline:
    cats, nums = list(spec.categorical), list(spec.numeric)
    casts = ", ".join([f"CAST({c} AS STRING) AS {_txt(c)}" for c in cats]
                      + [f"CAST({c} AS DOUBLE) AS {_num(c)}" for c in nums])
    prep = SQLTransformer(statement=f"SELECT *, {casts} FROM __THIS__")
    indexer = StringIndexer(inputCols=[_txt(c) for c in cats], outputCols=[_idx(c) for c in cats],
                            handleInvalid="keep", stringOrderType="frequencyDesc")
    hot = [c for c in cats if encodings[c] == ONE_HOT]
    plain = [c for c in cats if encodings[c] != ONE_HOT]
    stages = [prep, imputer, indexer]
    if hot:
        stages.append(OneHotEncoder(inputCols=[_idx(c) for c in hot], outputCols=[_oh(c) for c in hot],
                                    dropLast=True))
    assembler = VectorAssembler(
        inputCols=[_oh(c) for c in hot] + [_idx(c) for c in plain] + [_imp(c) for c in nums],
        outputCol="raw_features")
    # Scaling does not change a forest's splits; it also drops the nominal
    # attributes, so an index-only column with more values than bins is split
    # as an ordered number instead of failing the bins check.
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withStd=True, withMean=False)
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label_d", numTrees=params.num_trees,
        maxDepth=params.max_depth, subsamplingRate=params.subsampling_rate,
        featureSubsetStrategy=params.feature_subset_strategy,
        minInstancesPerNode=params.min_instances_per_node, maxBins=params.max_bins,
        impurity=params.impurity, seed=params.seed, maxMemoryInMB=params.max_memory_mb,
        cacheNodeIds=params.cache_node_ids, checkpointInterval=params.checkpoint_interval)
    if weight_col:
        forest.setWeightCol(weight_col)
    stages += [assembler, scaler, forest]
    return Pipeline(stages=stages)


def with_label(df: DataFrame, label: str = "label") -> DataFrame:
    return df.withColumn("label_d", F.col(label).cast("double"))


def spread_rows(df: DataFrame) -> DataFrame:
    """`df` over as many tasks as its rows ask for.

    In every pass each task of a forest holds statistics of all open nodes, so
    few rows in many tasks cost more than the rows themselves, and many rows
    in few tasks outgrow memory. The rows are counted first, so `df` should be
    cheap to read twice.
    """
    rows = df.count()
    tasks = max(1, -(-rows // MOST_TASK_ROWS), min(df.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS)))
    return df.repartition(tasks, KEY)


def fit_forest(train: DataFrame, spec: FeatureSpec, params: ForestParams,
               encodings: dict[str, str] | None = None) -> PipelineModel:
    """Fit the pipeline on weighted training rows (needs `label` and `weight`)."""
    encodings = encodings or decide_encodings(train, spec)
    data = with_label(spread_rows(train)).persist()
    try:
        return build_pipeline(spec, encodings, params, fit_imputer(data, spec)).fit(data)
    finally:
        data.unpersist()


def score(model: PipelineModel, df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add late_prob (probability of the late class) and prediction (1.0 above threshold)."""
    out = model.transform(df).withColumn("late_prob", late_probability("probability"))
    return out.withColumn("prediction", F.when(F.col("late_prob") > threshold, 1.0).otherwise(0.0))


def feature_contributions(model: PipelineModel, scored: DataFrame, typical: dict[str, object], key: str, top: int = 3) -> DataFrame:
    """(key, rank, feature, contribution): what drives the late probability of each row.

    `scored` holds the model's inputs and late_prob. Each row is scored again
    once per feature of `typical`, with only that feature set to its typical
    value; the contribution is how much late_prob falls. Only the `top` greatest
    above 1e-9 are kept, ties by feature name.
    """
    # Spread by key before the rows multiply, so that they are scored in parallel and their drivers are grouped in place.
    spread = scored.repartition(int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)
    variants = spread.select(key, F.col("late_prob").alias("_full"), *typical, F.explode(F.array(*[F.lit(c) for c in typical])).alias("_feature"))
    types = dict(scored.dtypes)
    changed = variants.select(key, "_full", "_feature", *[
        F.when(F.col("_feature") == c, F.lit(v).cast(types[c])).otherwise(F.col(c)).alias(c) for c, v in typical.items()])
    fall = F.col("_full") - F.col("late_prob")
    # At most one entry per feature and key.
    drivers = (score(model, changed).select(key, fall.alias("fall"), "_feature").filter("fall > 1e-9")
               .groupBy(key).agg(F.sort_array(F.collect_list(F.struct((-F.col("fall")).alias("minus"), F.col("_feature").alias("feature")))).alias("all")))
    return (drivers.select(key, F.posexplode(F.slice("all", 1, top)).alias("place", "driver"))
                   .select(key, (F.col("place") + 1).cast("int").alias("rank"), "driver.feature", (-F.col("driver.minus")).alias("contribution")))


def _stage(model: PipelineModel, kind: type):
    for s in model.stages:
        if isinstance(s, kind):
            return s
    return None


def slot_table(model: PipelineModel, spec: FeatureSpec) -> list[tuple[int, str, str, str]]:
    """(slot, slot_name, feature, encoding) for every slot of the feature vector.

    Read from the fitted stages: the assembler's inputs in order, the indexer's
    labels for each one-hot block (k labels give k slots).
    """
    from pyspark.ml.feature import StringIndexerModel, VectorAssembler as VA
    indexer = _stage(model, StringIndexerModel)
    labels = dict(zip(indexer.getInputCols(), indexer.labelsArray))
    assembler = _stage(model, VA)
    rows, slot = [], 0
    for col in assembler.getInputCols():
        base = col.rsplit("__", 1)[0]
        if col.endswith("__oh"):
            for value in labels[_txt(base)]:
                rows.append((slot, value, base, "one_hot"))
                slot += 1
        elif col.endswith("__idx"):
            rows.append((slot, base, base, "index"))
            slot += 1
        else:
            rows.append((slot, base, base, "numeric"))
            slot += 1
    forest = model.stages[-1]
    if forest.numFeatures != slot:
        raise ValueError(f"slot table has {slot} slots, forest has {forest.numFeatures}")
    return rows


def slot_importances(model: PipelineModel) -> list[tuple[int, float]]:
    """(slot, importance) for slots with non-zero importance."""
    imp = model.stages[-1].featureImportances
    return [(int(i), float(v)) for i, v in zip(imp.indices, imp.values) if v != 0.0] \
        if hasattr(imp, "indices") else [(i, float(v)) for i, v in enumerate(imp) if v != 0.0]
