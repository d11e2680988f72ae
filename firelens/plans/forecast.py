"""Jobs that put a forest to use: scoring new data, forecasting the next month, and the whole way from layers to a risk map.

Training follows the same steps everywhere: complete rows only, a seeded layout, and forests of depth 12 with seed 42.
"""

from __future__ import annotations

from functools import partial, reduce
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firelens.functions import period_label
from firelens.grid import FIRST_YEAR, LAST_YEAR
from firelens.operators import forest, metrics, risk
from firelens.operators.history import HISTORY
from firelens.operators.precursors import month_index
from firelens.operators.samples import CLEAN_COLUMNS, FEATURES, LABEL, complete_rows, row_weights
from firelens.operators.sampling import oversample, spatial_holdout_split, train_test_split
from firelens.plans import extraction, training
from firelens.session import ensure_checkpoint_dir, new_output_dir
from firelens.sources import responses as resp
from firelens.sources.layers import load_table

# What is known at the end of a month about fire in the next one.
FORECAST_FEATURES = (*FEATURES, "fire_now", "target_month")
# Months since the last fire of a place that has none on record: the length of the record.
NEVER_BURNED = (LAST_YEAR - FIRST_YEAR + 1) * 12
# Years of the backtest that are worked on at a time: each is a chain of many short jobs, which leave most cores idle.
YEARS_AT_A_TIME = 6


def score_responses(responses: DataFrame, model: PipelineModel) -> DataFrame:
    """Fire probability of every point of the newest usable responses whose features are all present."""
    rows, _ = resp.responses_to_samples(responses)
    return forest.forest_predict(model, complete_rows(rows)).select(
        "tile_id", "period", "feature_index", "longitude", "latitude", "fire", "fire_probability")


def score_new_responses(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score the sampling responses of ``data_dir`` with the forest saved in ``model_dir``.

    Without ``model_dir``, a forest is first trained on the sample table and saved; the scoring then loads it, as any later run would.
    """
    if model_dir is None:
        model_dir = new_output_dir(spark, "forest-model")
        training.forest_train(spark, data_dir, model_dir=model_dir)
    return score_responses(load_table(spark, data_dir, "sample_responses"), forest.load_forest(model_dir))


def with_next_month(samples: DataFrame) -> DataFrame:
    """Add ``target`` (index of the next month), ``target_month`` (1 to 12), ``fire_now`` and ``fire_next`` to sample rows.

    ``fire_next`` is NULL where the pixel has no row for the next month. A pixel has one row a month, which bounds the window.
    """
    at = Window.partitionBy("x", "y").orderBy("year", "month")
    follows = F.lead(month_index()).over(at) == month_index() + 1
    return samples.withColumns({
        "target": month_index() + 1, "target_month": (F.col("month") % 12 + 1).cast("int"), "fire_now": F.col("fire"),
        "fire_next": F.when(follows, F.lead("fire").over(at))})


def forecast_next_month(samples: DataFrame, first_year: int, num_trees: int = training.DEFAULT_TREES) -> DataFrame:
    """Forecast the fires of each month from ``first_year`` on, with a forest that saw only earlier target months.

    ``samples`` has a row per pixel and month. Returns ``x``, ``y``, ``period`` (the month that is forecast), coordinates,
    ``fire`` (what came, NULL if not known yet) and ``fire_probability``, which is NULL if there was nothing to learn from.
    """
    rows = complete_rows(with_next_month(samples))
    past = rows.where((F.col("target") < first_year * 12) & F.col("fire_next").isNotNull()).select(
        "x", "y", "target", *FORECAST_FEATURES, F.col("fire_next").alias(LABEL))
    ahead = rows.where(F.col("target") >= first_year * 12)
    if past.isEmpty():
        scored = ahead.withColumn("fire_probability", F.lit(None).cast("double"))
    else:
        model = forest.forest_train(forest.seeded_layout(past), num_trees, features=FORECAST_FEATURES)
        scored = forest.forest_predict(model, ahead)
    return scored.select("x", "y", period_label((F.floor(F.col("target") / 12)).cast("int"), "target_month").alias("period"),
                         "latitude", "longitude", F.col("fire_next").alias("fire"), "fire_probability")


def next_month_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fire probability of every pixel one month ahead, for the latest year and the month after it."""
    return forecast_next_month(extraction.build_samples(spark, data_dir, out_dir), LAST_YEAR)


def layers_to_risk_map(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       num_trees: int = training.DEFAULT_TREES) -> DataFrame:
    """From the raster layers to the dry-season risk map in one job.

    Stores the sample table, the forest (``model``), its held-out scores (``evaluation``), the scored rows and the
    map's count and maximum (``summary``) below ``out_dir``, and returns the scored rows.
    """
    out_dir = out_dir or new_output_dir(spark, "layers-to-risk-map")
    clean = complete_rows(extraction.build_samples(spark, data_dir, f"{out_dir}/samples")).where(F.col(LABEL).isNotNull())
    rows = train_test_split(clean, keys=list(CLEAN_COLUMNS))
    train = rows.where("not is_test").drop("is_test")
    columns = ["x", "y", "year", "month", "latitude", "longitude", "fire", "is_test"]
    if train.isEmpty():
        unknown = F.lit(None).cast("double")
        return rows.select(*columns, unknown.alias("fire_probability"), unknown.alias("scenario_probability"), F.lit(False).alias("on_map"))
    forest.forest_train(forest.seeded_layout(oversample(train)), num_trees).write().save(f"{out_dir}/model")
    model = forest.load_forest(f"{out_dir}/model")
    observed = forest.forest_predict(model, rows).withColumnsRenamed({"fire_probability": "observed", "prediction": "predicted"})
    imposed = forest.forest_predict(model, risk.scenario_override(observed, risk.DRY_SEASON))
    (imposed.select(*columns, F.col("observed").alias("fire_probability"), F.col("fire_probability").alias("scenario_probability"),
                    (F.col("fire_probability") > risk.RISK_THRESHOLD).alias("on_map"), "predicted")
     .write.parquet(f"{out_dir}/scored"))
    scored = spark.read.parquet(f"{out_dir}/scored")
    scores = forest.scores(scored.where("is_test").withColumnRenamed("predicted", "prediction"))
    spark.createDataFrame([(scores["test_rows"], scores["f1"], scores["auc"])], "test_rows long, f1 double, auc double").write.parquet(
        f"{out_dir}/evaluation")
    risk.risk_summary(scored.where("on_map").select(F.col("scenario_probability").alias("fire_probability"))).write.parquet(f"{out_dir}/summary")
    return scored.drop("predicted")


def imbalance_comparison(spark: SparkSession, data_dir: str, num_trees: int = training.DEFAULT_TREES) -> DataFrame:
    """Held-out scores of three forests on one split: rows as they are, weighted by class, and with repeated fires."""
    split = train_test_split(training.clean_rows(spark, data_dir))
    train, test = (split.where(F.col("is_test") == side).drop("is_test") for side in (False, True))
    plain = F.lit(1.0)
    methods = {"plain": (train.withColumn("copy_index", F.lit(1)), plain), "weighted": (row_weights(train), F.col(forest.WEIGHT)),
               "oversampled": (oversample(train), plain)}
    out = []
    for method, (rows, weight) in methods.items():
        total = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(weight).alias("all"), F.sum(F.when(F.col(LABEL) == 1, weight)).alias("fires")).first()
        k = {"tp": 0, "fp": 0, "fn": 0, "auc": None, "f1": 0.0, "test_rows": test.count()} if not total.n else forest.evaluate(
            forest.forest_train(forest.seeded_layout(rows), num_trees, weight_col=forest.WEIGHT if method == "weighted" else None), test)
        share = lambda part, whole: part / whole if whole else 0.0
        out.append((method, total.n, share(total.fires or 0.0, total["all"]), k["test_rows"], share(k["tp"], k["tp"] + k["fp"]),
                    share(k["tp"], k["tp"] + k["fn"]), float(k["f1"]), k["auc"]))
    return spark.createDataFrame(out, "method string, train_rows long, fire_share double, test_rows long, precision double, "
                                      "recall double, f1 double, auc double")


def compare_feature_sets(rows: DataFrame, feature_sets: dict[str, tuple[str, ...]],
                         num_trees: int = training.DEFAULT_TREES) -> DataFrame:
    """Held-out scores of one forest per set of features; all learn from the same rows and are judged on the same places.

    ``rows`` have a pixel (``x``, ``y``), ``fire`` and every feature. All months of a pixel fall on one side of the split, so no
    forest has seen a place that it is judged on. ``auc`` ranks by probability, ``auc_hard`` by the 0/1 predictions. Scores are
    NULL if there is nothing to learn from.
    """
    data = forest.prepare(rows, split=partial(spatial_holdout_split, place=("x", "y")))
    train, test = (side.persist(StorageLevel.MEMORY_AND_DISK) for side in (data.train, data.test))
    out = []
    try:
        train_rows, test_rows = train.count(), test.count()
        for name, features in feature_sets.items():
            scores = (None, None, None)
            if train_rows:
                predicted = forest.forest_predict(forest.forest_train(train, num_trees, features=features), test)
                scores = (float(forest.scores(predicted)["f1"]), *metrics.auc_pair(predicted, "fire_probability").first())
            out.append((name, len(features), train_rows, test_rows, *scores))
    finally:
        train.unpersist()
        test.unpersist()
    return rows.sparkSession.createDataFrame(
        out, "feature_set string, features int, train_rows long, test_rows long, f1 double, auc double, auc_hard double")


def history_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a forest finds more fires when it also knows each place's past: fires, fires next to it and recent rain."""
    ensure_checkpoint_dir(spark)
    known = complete_rows(extraction.history_samples(spark, data_dir)).fillna({"months_since_fire": NEVER_BURNED}).checkpoint()
    return compare_feature_sets(known, {"month": FEATURES, "month and history": (*FEATURES, *HISTORY)})


def risk_calibration(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Real fire rates behind the forest's probabilities, and what an alert at each level catches.

    The forest learns from repeated fires, so its probabilities are too high. The AUC of the bins and its largest
    possible error are stored in ``auc`` below ``out_dir``.
    """
    histogram = metrics.probability_bins(training.held_out_predictions(spark, data_dir))
    table, auc = metrics.calibration(histogram)
    auc.write.parquet(f"{out_dir or new_output_dir(spark, 'risk-calibration')}/auc")
    return table


def risk_map_tiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The dry-season risk map as smoothed heat per screen pixel, for a web viewer that reads one map tile at a time."""
    return risk.heat_pixels(training.scenario_risk(spark, data_dir), out_dir or new_output_dir(spark, "risk-map-tiles"))


def backtest_year(clean: DataFrame, year: int, scenario: dict, num_trees: int = training.DEFAULT_TREES) -> tuple | None:
    """How the risk map made from the years before ``year`` compares with where that year burned.

    Returns ``year, train_rows, places, burned_places, mapped_places, mapped_burned, auc``, or None if the earlier rows lack a class.
    """
    place = ["latitude", "longitude"]
    earlier = clean.where(F.col("year") < year)
    seen = earlier.agg(F.min(LABEL).alias("low"), F.max(LABEL).alias("high")).first()
    if seen.low == seen.high:
        return None
    train = forest.seeded_layout(oversample(earlier)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train_rows, model = train.count(), forest.forest_train(train, num_trees)
    finally:
        train.unpersist()
    scored = forest.forest_predict(model, risk.scenario_override(earlier, scenario))
    risks = scored.groupBy(*place).agg(F.avg("fire_probability").alias("risk"))
    burned = clean.where(F.col("year") == year).groupBy(*place).agg(F.max(LABEL).alias(LABEL))
    compared = risks.join(burned, place).checkpoint()
    mapped = F.col("risk") > risk.RISK_THRESHOLD
    k = compared.agg(F.count(F.lit(1)).alias("places"), F.count_if(F.col(LABEL) == 1).alias("burned"), F.count_if(mapped).alias("mapped"),
                     F.count_if(mapped & (F.col(LABEL) == 1)).alias("both")).first()
    auc = metrics.roc_auc(compared, score="risk").first().auc if 0 < k.burned < k.places else None
    return year, train_rows, *k, auc


def risk_map_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's risk map, made from earlier years alone, against the fires that came."""
    ensure_checkpoint_dir(spark)
    scenario = training.scenario_values(load_table(spark, data_dir, "risk_scenarios", nan_as_null=True))
    located = reduce(lambda df, c: df.where(F.col(c).isNotNull() & ~F.isnan(c)), ("latitude", "longitude"), training.clean_rows(spark, data_dir))
    located = located.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # One forest a year; the list of years is bounded by the calendar. The latest years have the most rows, so they begin.
        years = sorted((r.year for r in located.select("year").distinct().collect()), reverse=True)
        with ThreadPool(YEARS_AT_A_TIME) as pool:
            found = pool.map(inheritable_thread_target(spark)(lambda year: backtest_year(located, year, scenario)), years, chunksize=1)
    finally:
        located.unpersist()
    rows = [row for row in reversed(found) if row]
    return spark.createDataFrame(rows, "year int, train_rows long, places long, burned_places long, mapped_places long, mapped_burned long, auc double")
