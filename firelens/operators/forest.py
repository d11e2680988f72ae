"""Random-forest training, prediction and evaluation with MLlib.

Training data is prepared the same way for every model: the clean rows are
split (seeded, by row values), positives of the training side are repeated
towards a 1:5 ratio, and the rows are laid out in seeded-hash order in a number
of partitions that follows from the number of rows. MLlib's bootstrap sampling
depends on partition contents, so a fixed layout makes a seed give the same
forest on any cluster size. Every level of the trees costs two tasks a partition,
each with its own statistics of all open nodes, so few rows get few partitions;
many get as many as the session's shuffle setting allows.
"""

from __future__ import annotations

import math
import time
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firelens.operators import metrics
from firelens.operators.samples import FEATURES, LABEL, row_weights
from firelens.operators.sampling import SEED, oversample, shuffle_key, train_test_split

MAX_DEPTH = 12
WEIGHT = "weight"
# Training rows of a partition, until there are as many partitions as the session's shuffles have.
PARTITION_ROWS = 4_000


@dataclass
class PreparedData:
    train: DataFrame
    test: DataFrame


def seeded_layout(train: DataFrame, seed: int = SEED, partitions: int | None = None) -> DataFrame:
    """Deal training rows to a fixed number of partitions and order them, both by a seeded hash of their values."""
    if not partitions:
        most = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partitions = min(most, max(1, math.ceil(train.count() / PARTITION_ROWS)))
    return shuffle_key(train, seed).repartition(partitions, "shuffle_key").sortWithinPartitions("shuffle_key")


def prepare(clean: DataFrame, seed: int = SEED, partitions: int | None = None,
            split=train_test_split, weighted: bool = False) -> PreparedData:
    """Split, then rebalance the training side only, then lay it out in seeded order.

    Splitting happens before oversampling, so no test row (or copy of one) can
    reach training. The layout uses ``partitions`` hash partitions of the
    seeded key (default: by the number of rows), so one configuration always
    yields the same forest, whatever the cluster size.
    ``weighted`` balances the classes by a ``weight`` per row instead of copies.
    """
    split_df = split(clean, seed=seed)
    train = split_df.where(~F.col("is_test")).drop("is_test")
    train = seeded_layout(row_weights(train) if weighted else oversample(train), seed, partitions)
    test = split_df.where(F.col("is_test")).drop("is_test")
    return PreparedData(train, test)


def forest_pipeline(num_trees: int, max_depth: int = MAX_DEPTH, seed: int = SEED,
                    weight_col: str | None = None, features=FEATURES, label: str = LABEL) -> Pipeline:
    """Float32 features assembled into a vector, then a binary random forest."""
    rf = RandomForestClassifier(
        featuresCol="_features", labelCol=label, numTrees=num_trees, maxDepth=max_depth, seed=seed,
        featureSubsetStrategy="sqrt", maxBins=32, cacheNodeIds=True, maxMemoryInMB=1024,
        checkpointInterval=10)
    if weight_col:
        rf.setWeightCol(weight_col)
    return Pipeline(stages=[VectorAssembler(inputCols=[f"_f_{c}" for c in features], outputCol="_features"), rf])


def model_inputs(df: DataFrame, features=FEATURES, label: str = LABEL) -> DataFrame:
    """Adds the float32 feature columns the pipeline consumes and a double label."""
    cols = {f"_f_{c}": F.col(c).cast("float") for c in features}
    if label in df.columns:
        cols[label] = F.col(label).cast("double")
    return df.withColumns(cols)


def forest_train(train: DataFrame, num_trees: int = 10, max_depth: int = MAX_DEPTH, seed: int = SEED,
                 weight_col: str | None = None, features=FEATURES) -> PipelineModel:
    """Fits the forest; split statistics are computed by the executors, the trees live on the driver.

    The fit reads its rows more than once, so they are kept while it runs unless the caller keeps them already.
    """
    held = train.is_cached
    if not held:
        train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return forest_pipeline(num_trees, max_depth, seed, weight_col, features).fit(model_inputs(train, features))
    finally:
        if not held:
            train.unpersist()


def tree_summary(model: PipelineModel) -> list[tuple[int, int, int]]:
    """``(tree_index, depth, nodes)`` of each tree."""
    forest = model.stages[-1]
    return [(i, t.depth, t.numNodes) for i, t in enumerate(forest.trees)]


def feature_importance(model: PipelineModel, features=FEATURES) -> list[tuple[str, float, int]]:
    """``(feature, importance, rank)`` from the forest's impurity importances, largest first."""
    weights = model.stages[-1].featureImportances.toArray()
    order = sorted(range(len(features)), key=lambda i: (-weights[i], i))
    return [(features[i], float(weights[i]), rank) for rank, i in enumerate(order, start=1)]


def _drop_model_columns(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_f_")], "_features", "rawPrediction", "probability")


def model_features(model: PipelineModel) -> tuple[str, ...]:
    """The features that a forest was trained on, in its own order."""
    return tuple(c.removeprefix("_f_") for c in model.stages[0].getInputCols())


def load_forest(folder: str, features=FEATURES) -> PipelineModel:
    """A saved forest, for scoring without training. One that expects other features, or another order, is an error."""
    model = PipelineModel.load(folder)
    if model_features(model) != tuple(features):
        raise ValueError(f"the forest in {folder} was trained on {', '.join(model_features(model))}, not on {', '.join(features)}")
    return model


def forest_predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds the hard 0/1 ``prediction`` and the class-1 ``fire_probability`` (double)."""
    scored = model.transform(model_inputs(df, model_features(model), label="__none__"))
    return _drop_model_columns(scored.withColumns({
        "prediction": F.col("prediction").cast("int"),
        # A forest that saw one class only has one probability.
        "fire_probability": F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))}))


def evaluate(model: PipelineModel, test: DataFrame, label: str = LABEL) -> dict:
    """Class-1 F1 and the AUC of hard predictions on held-out rows (one aggregate job)."""
    return scores(forest_predict(model, test), label)


def scores(predicted: DataFrame, label: str = LABEL) -> dict:
    """Confusion counts of hard predictions, with class-1 F1 and AUC."""
    k = metrics.confusion(predicted, label).first()
    tp, fp, fn, tn = k["tp"], k["fp"], k["fn"], k["tn"]
    f1 = 2 * tp / (2 * tp + fp + fn) if (2 * tp + fp + fn) else 0.0
    tpr = tp / (tp + fn) if tp + fn else None
    tnr = tn / (tn + fp) if tn + fp else None
    auc = (tpr + tnr) / 2 if tpr is not None and tnr is not None else None
    return {"tp": tp, "fp": fp, "fn": fn, "tn": tn, "f1": f1, "auc": auc, "test_rows": tp + fp + fn + tn}


def sweep(prepared: PreparedData, tree_counts=(10, 50, 100, 200, 500), max_depth: int = MAX_DEPTH,
          seed: int = SEED) -> list[dict]:
    """Fits and evaluates one forest per tree count on the same cached split; times fit plus prediction."""
    out = []
    for n in tree_counts:
        t0 = time.perf_counter()
        model = forest_train(prepared.train, n, max_depth, seed)
        ev = evaluate(model, prepared.test)
        seconds = time.perf_counter() - t0
        out.append({"num_trees": int(n), "seconds": round(seconds, 2), "f1": round(ev["f1"], 4),
                    "auc": None if ev["auc"] is None else round(ev["auc"], 4)})
    return out
