"""Model jobs: train and evaluate forests, sweep tree counts, and map fire risk under a what-if scenario.

All jobs clean the sample table, split it, rebalance the training side only,
and train MLlib random forests (depth 12, seed 42). None has an exact SQL
statement; tests check them against laws (row counts, probability ranges,
held-out F1 against the always-no-fire baseline, no test row in training).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firelens.functions import heat_band
from firelens.grid import inside_box, tile_id_of
from firelens.operators import forest, metrics, risk
from firelens.operators.samples import clean_samples
from firelens.operators.sampling import spatial_holdout_split
from firelens.plans import extraction
from firelens.session import new_output_dir
from firelens.sources.csv_io import write_csv
from firelens.sources.layers import load_table

DEFAULT_TREES = 10
SWEEP_TREE_COUNTS = (10, 50, 100, 200, 500)
SCENARIO_NAME = "dry_season"
ROW_ID = ("period", "longitude", "latitude", "fire")


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_samples(load_table(spark, data_dir, "fire_samples"))


def prepared(spark: SparkSession, data_dir: str) -> forest.PreparedData:
    return forest.prepare(clean_rows(spark, data_dir))


def forest_train(spark: SparkSession, data_dir: str, num_trees: int = DEFAULT_TREES,
                 model_dir: str | None = None) -> DataFrame:
    """Fits the forest on the rebalanced training rows, saves it, and lists each tree's depth and size."""
    model = forest.forest_train(prepared(spark, data_dir).train, num_trees)
    model.write().overwrite().save(model_dir or new_output_dir(spark, "forest-model"))
    schema = T.StructType([T.StructField("tree_index", T.IntegerType()), T.StructField("depth", T.IntegerType()),
                           T.StructField("nodes", T.IntegerType())])
    return spark.createDataFrame(forest.tree_summary(model), schema)


def held_out_predictions(spark: SparkSession, data_dir: str, num_trees: int = DEFAULT_TREES) -> DataFrame:
    """Test-side rows of the split with the trained forest's hard prediction and class-1 probability."""
    data = prepared(spark, data_dir)
    return forest.forest_predict(forest.forest_train(data.train, num_trees), data.test)


def forest_predict(spark: SparkSession, data_dir: str, num_trees: int = DEFAULT_TREES) -> DataFrame:
    """Hard predictions of the trained forest for every held-out row."""
    return held_out_predictions(spark, data_dir, num_trees).select(*ROW_ID, "prediction")


def forest_probability(spark: SparkSession, data_dir: str, num_trees: int = DEFAULT_TREES) -> DataFrame:
    """Class-1 probability of the trained forest for every clean row."""
    clean = clean_rows(spark, data_dir)
    model = forest.forest_train(forest.prepare(clean).train, num_trees)
    return forest.forest_predict(model, clean).select(*ROW_ID, "fire_probability")


_EVALUATION_SCHEMA = T.StructType([
    T.StructField("num_trees", T.IntegerType()), T.StructField("train_rows", T.LongType()),
    T.StructField("test_rows", T.LongType()), T.StructField("f1", T.DoubleType()),
    T.StructField("auc", T.DoubleType())])


def _train_and_evaluate(spark: SparkSession, data: forest.PreparedData, num_trees: int,
                        weight_col: str | None = None) -> DataFrame:
    """One row of sizes and held-out scores; without training rows there is no forest, and the scores are NULL."""
    train = data.train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train_rows = train.count()
        if not train_rows:
            return spark.createDataFrame([(num_trees, 0, data.test.count(), None, None)], _EVALUATION_SCHEMA)
        model = forest.forest_train(train, num_trees, weight_col=weight_col)
        ev = forest.evaluate(model, data.test)
    finally:
        train.unpersist()
    return spark.createDataFrame([(num_trees, train_rows, ev["test_rows"], float(ev["f1"]),
                                   None if ev["auc"] is None else float(ev["auc"]))], _EVALUATION_SCHEMA)


def train_evaluate(spark: SparkSession, data_dir: str, num_trees: int = DEFAULT_TREES) -> DataFrame:
    """One row: tree count, training rows after rebalancing, test rows, held-out F1 and hard-prediction AUC."""
    return _train_and_evaluate(spark, prepared(spark, data_dir), num_trees)


def spatial_train_evaluate(spark: SparkSession, data_dir: str, num_trees: int = DEFAULT_TREES) -> DataFrame:
    """Like ``train_evaluate``, but test places never appear in training.

    The same pixels are sampled every month, so a row-level split lets the
    forest see other months of every test place. Splitting by place (all
    months of a pixel on one side) measures how well the model carries over to
    places it has not seen, which is what a risk map over the region needs.
    """
    data = forest.prepare(clean_rows(spark, data_dir), split=spatial_holdout_split)
    return _train_and_evaluate(spark, data, num_trees)


def weighted_train_evaluate(spark: SparkSession, data_dir: str, num_trees: int = DEFAULT_TREES) -> DataFrame:
    """Like ``train_evaluate``, but the classes are balanced by row weights instead of repeated fire rows."""
    data = forest.prepare(clean_rows(spark, data_dir), weighted=True)
    return _train_and_evaluate(spark, data, num_trees, forest.WEIGHT)


def built_train_evaluate(spark: SparkSession, data_dir: str, num_trees: int = DEFAULT_TREES,
                         out_dir: str | None = None) -> DataFrame:
    """From raw layers to a model: build and store the sample table, clean it, train on it and evaluate."""
    built = extraction.build_samples(spark, data_dir, out_dir)
    return _train_and_evaluate(spark, forest.prepare(clean_samples(built)), num_trees)


def forest_class_report(spark: SparkSession, data_dir: str, num_trees: int = DEFAULT_TREES) -> DataFrame:
    """Per-class precision, recall, F1 and support of the forest's held-out predictions, with averages.

    The same table as ``class_report``, for the trained forest's predictions
    on the test side of the split.
    """
    return metrics.class_report(held_out_predictions(spark, data_dir, num_trees))


def forest_roc_auc(spark: SparkSession, data_dir: str, num_trees: int = DEFAULT_TREES) -> DataFrame:
    """Held-out ROC AUC of the forest's class-1 probability, and of its hard predictions.

    ``auc`` ranks by probability (ties count half); ``auc_hard`` ranks by the
    hard 0/1 predictions, which makes it equal to balanced accuracy.
    """
    return metrics.auc_pair(held_out_predictions(spark, data_dir, num_trees), "fire_probability")


_IMPORTANCE_SCHEMA = T.StructType([T.StructField("feature", T.StringType()),
                                   T.StructField("importance", T.DoubleType()),
                                   T.StructField("rank", T.IntegerType())])


def forest_feature_importance(spark: SparkSession, data_dir: str, num_trees: int = DEFAULT_TREES) -> DataFrame:
    """Impurity-based importance of each feature in the trained forest, largest first.

    Importances are normalised to sum to 1 over the features. The table has
    one row per feature, so building it on the driver from the fitted model
    is bounded by the feature list, not by the data.
    """
    model = forest.forest_train(prepared(spark, data_dir).train, num_trees)
    return spark.createDataFrame(forest.feature_importance(model), _IMPORTANCE_SCHEMA)


def forest_sweep(spark: SparkSession, data_dir: str, tree_counts=SWEEP_TREE_COUNTS,
                 out_dir: str | None = None) -> DataFrame:
    """Times, F1 and AUC per tree count on one shared split; the table is also written as headed CSV."""
    data = prepared(spark, data_dir)
    train = data.train.persist(StorageLevel.MEMORY_AND_DISK)
    # Scoring by hundreds of trees is slow for the few bytes of a row, so the test rows are dealt to all cores.
    test = data.test.repartition(spark.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train.count()
        test.count()
        rows = forest.sweep(forest.PreparedData(train, test), tree_counts)
    finally:
        train.unpersist()
        test.unpersist()
    schema = T.StructType([T.StructField("num_trees", T.IntegerType()), T.StructField("seconds", T.DoubleType()),
                           T.StructField("f1", T.DoubleType()), T.StructField("auc", T.DoubleType())])
    table = spark.createDataFrame([(r["num_trees"], float(r["seconds"]), float(r["f1"]),
                                    None if r["auc"] is None else float(r["auc"])) for r in rows], schema)
    write_csv(table, out_dir or new_output_dir(spark, "forest-sweep"), single_file=True)
    return table


@dataclass
class ScenarioRisk:
    points: DataFrame
    summary: DataFrame
    heat: DataFrame


def scenario_values(scenarios: DataFrame, name: str = SCENARIO_NAME) -> dict:
    """The named scenario's weather constants (NULL keeps the observed value)."""
    rows = scenarios.where(F.col("name") == name).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected exactly one scenario named {name!r}, found {len(rows)}")
    return {c: rows[0][c] for c in risk.WEATHER_OVERRIDES}


def scenario_points(model: PipelineModel, clean: DataFrame, scenario: dict, threshold: float = risk.RISK_THRESHOLD) -> DataFrame:
    """Imposes the scenario on every clean row, scores it and keeps likely-fire places, in one stage without a shuffle."""
    return risk.risk_filter(forest.forest_predict(model, risk.scenario_override(clean, scenario)), threshold=threshold)


def scenario_risk_map(clean: DataFrame, scenario: dict, num_trees: int = DEFAULT_TREES,
                      threshold: float = risk.RISK_THRESHOLD, model: PipelineModel | None = None,
                      out_dir: str | None = None) -> ScenarioRisk:
    """Risk map of a scenario: the kept places, their count and maximum, and the heat grid.

    Scores with ``model`` if one is given (a saved forest, loaded again), else
    with a newly trained forest. Places and summary are stored below ``out_dir``
    and read back, so callers neither score again nor see other rows than the
    summary counted.
    """
    spark = clean.sparkSession
    out_dir = out_dir or new_output_dir(spark, "risk-map")
    model = model or forest.forest_train(forest.prepare(clean).train, num_trees)
    scenario_points(model, clean, scenario, threshold).write.parquet(f"{out_dir}/points")
    points = spark.read.parquet(f"{out_dir}/points")
    risk.risk_summary(points).write.parquet(f"{out_dir}/summary")
    return ScenarioRisk(points, spark.read.parquet(f"{out_dir}/summary"), risk.heat_grid(points))


def scenario_risk(spark: SparkSession, data_dir: str, name: str = SCENARIO_NAME) -> DataFrame:
    """Flagship: places whose fire probability exceeds 0.1 under the dry-season scenario."""
    return _scenario_map(spark, data_dir, name).points


def _scenario_map(spark: SparkSession, data_dir: str, name: str = SCENARIO_NAME) -> ScenarioRisk:
    scenarios = load_table(spark, data_dir, "risk_scenarios", nan_as_null=True)
    return scenario_risk_map(clean_rows(spark, data_dir), scenario_values(scenarios, name))


def scenario_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and maximum fire probability of the forest's dry-season risk places."""
    return _scenario_map(spark, data_dir).summary


def scenario_heat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat-map cells (0.05 degree, radius 1) of the forest's dry-season risk places, with colour bands."""
    heat = _scenario_map(spark, data_dir).heat
    return heat.withColumn("band", heat_band("intensity"))


def scenario_risk_by_scenario(spark: SparkSession, data_dir: str, num_trees: int = DEFAULT_TREES,
                              threshold: float = risk.RISK_THRESHOLD) -> DataFrame:
    """Risk-map place count and maximum probability for every what-if scenario, from one trained forest.

    One forest is trained; every scenario of ``risk_scenarios`` is imposed on
    every clean row (NULL values keep the observed weather) and scored in the
    same pass. Each scenario is one aggregation group holding as many rows as
    the clean table, so the per-scenario counts and maxima are combined on the
    map side before the shuffle. Scenarios without any place above the
    threshold report 0 and a NULL maximum.
    """
    scenarios = load_table(spark, data_dir, "risk_scenarios", nan_as_null=True)
    clean = clean_rows(spark, data_dir)
    model = forest.forest_train(forest.prepare(clean).train, num_trees)
    scored = forest.forest_predict(model, risk.expand_scenarios(clean, scenarios))
    above = F.col("fire_probability") > F.lit(threshold)
    per = scored.groupBy("scenario_id").agg(
        F.count_if(above).cast("long").alias("points"),
        F.max(F.when(above, F.col("fire_probability"))).alias("max_probability"))
    return (scenarios.select("scenario_id", "name").join(per, "scenario_id", "left")
            .select("scenario_id", "name", F.coalesce("points", F.lit(0)).cast("long").alias("points"),
                    "max_probability"))


def risk_map_by_tile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's dry-season risk places per sampling tile: count, mean and maximum probability.

    Ranks tiles for monitoring. Places without coordinates, or outside the
    study box, report a NULL tile. One aggregation over the kept places, at
    most one group per tile.
    """
    points = _scenario_map(spark, data_dir).points
    tile = F.when(inside_box("longitude", "latitude"), tile_id_of("longitude", "latitude"))
    return (points.withColumn("tile_id", tile).groupBy("tile_id")
            .agg(F.count(F.lit(1)).cast("long").alias("points"), F.avg("fire_probability").alias("mean_probability"),
                 F.max("fire_probability").alias("max_probability")))
