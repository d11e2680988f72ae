"""Jobs that use forests: saved models, forecasts that never look ahead, and comparisons on one split."""

import pytest
from pyspark.sql import functions as F

from firelens.operators import forest
from firelens.operators.samples import FEATURES, complete_rows
from firelens.plans import detections, extraction, forecast, training
from firelens.sources.layers import load_table, table_path

# Rows above which the mean probability must be higher where it burned.
ENOUGH = 1000


def higher_where_it_burned(rows):
    means = {r.fire: (r.n, r.p) for r in rows.where("fire is not null").groupBy("fire").agg(
        F.count(F.lit(1)).alias("n"), F.avg("fire_probability").alias("p")).collect()}
    return len(means) < 2 or sum(n for n, _ in means.values()) < ENOUGH or means[1][1] > means[0][1]


@pytest.fixture(scope="module")
def model_dir(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("forest") / "model")
    training.forest_train(spark, sf001, model_dir=folder)
    return folder


def test_scoring_needs_the_saved_model_only(spark, sf001, model_dir, tmp_path):
    alone = tmp_path / "tables"
    alone.mkdir()
    (alone / "sample_responses.parquet").symlink_to(table_path(sf001, "sample_responses"))
    scored = forecast.score_new_responses(spark, str(alone), model_dir)
    rows = scored.collect()
    assert len(rows) == complete_rows(detections.responses_to_samples(spark, sf001)).count() > 0
    assert all(0 <= r.fire_probability <= 1 for r in rows) and higher_where_it_burned(scored)
    some = load_table(spark, sf001, "sample_responses").where("tile_id % 2 = 0")
    part = {tuple(r) for r in forecast.score_responses(some, forest.load_forest(model_dir)).collect()}
    assert part == {tuple(r) for r in rows if r.tile_id % 2 == 0}


def test_a_forest_with_other_features_is_refused(spark, model_dir):
    with pytest.raises(ValueError, match="trained on"):
        forest.load_forest(model_dir, FEATURES[::-1])


def test_forecast_does_not_depend_on_later_data(spark, sf001, tmp_path):
    samples = extraction.build_samples(spark, sf001, str(tmp_path / "samples"))
    first = forecast.forecast_next_month(samples, 2025)
    rows = {(r.x, r.y, r.period): r for r in first.collect()}
    assert {p for _, _, p in rows} == {f"2025-{m:02d}" for m in range(1, 13)} | {"2026-01"}
    assert higher_where_it_burned(first) and all(r.fire is None for (_, _, p), r in rows.items() if p == "2026-01")
    labels = {(r.x, r.y, r.period): r.fire for r in samples.where("year = 2025").collect()}
    assert all(r.fire == labels[key] for key, r in rows.items() if key[2] != "2026-01")
    # From June 2025 on, everything is changed.
    later = F.col("period") >= "2025-06"
    changed = samples.withColumns({"fire": F.when(later, 1 - F.col("fire")).otherwise(F.col("fire")),
                                   "ndvi": F.when(later, -0.2).otherwise(F.col("ndvi"))})
    again = {(r.x, r.y, r.period): r.fire_probability for r in forecast.forecast_next_month(changed, 2025).collect()}
    early = [key for key in rows if key[2] <= "2025-06"]
    assert early and all(again[key] == rows[key].fire_probability for key in early)


def test_forecast_without_samples(spark, sf0001):
    assert forecast.next_month_forecast(spark, sf0001).count() == 0


def test_imbalance_comparison(spark, sf001):
    rows = {r.method: r for r in forecast.imbalance_comparison(spark, sf001).collect()}
    data = training.prepared(spark, sf001)
    assert rows["plain"].train_rows == rows["weighted"].train_rows < rows["oversampled"].train_rows == data.train.count()
    assert {r.test_rows for r in rows.values()} == {data.test.count()}
    assert abs(rows["weighted"].fire_share - 0.5) < 1e-9 and rows["plain"].fire_share < rows["oversampled"].fire_share < 0.5
    assert rows["weighted"].recall >= rows["plain"].recall
    assert all(0 <= v <= 1 for r in rows.values() for v in (r.precision, r.recall, r.f1, r.auc))


def test_history_comparison(spark, sf001, sf0001):
    plain, history = forecast.history_train_evaluate(spark, sf001).collect()
    assert (plain.features, history.features) == (8, 12)
    assert plain.train_rows == history.train_rows > 0 and plain.test_rows == history.test_rows > 0
    assert all(0 <= v <= 1 for r in (plain, history) for v in (r.f1, r.auc, r.auc_hard))
    empty = forecast.history_train_evaluate(spark, sf0001).collect()
    assert [(r.train_rows, r.f1, r.auc) for r in empty] == [(0, None, None)] * 2


def test_a_telling_feature_shows_on_unseen_places(spark):
    # Made up for the test: fire follows "hint" alone, and "noise" says nothing.
    rows = spark.range(6000).selectExpr("int(id % 300) AS x", "int(id % 7) AS y", "int(id) AS month", "double(hash(id, 1) % 100) AS noise",
                                        "double(abs(hash(id, 2)) % 100) AS hint").withColumn("fire", (F.col("hint") < 10).cast("int"))
    blind, told = forecast.compare_feature_sets(rows, {"blind": ("noise",), "told": ("noise", "hint")}, 5).collect()
    assert told.auc > 0.99 and told.f1 > 0.95 and blind.auc < 0.65
    held = forest.prepare(rows, split=lambda df, seed: forecast.spatial_holdout_split(df, seed=seed, place=("x", "y")))
    assert held.test.join(held.train, ["x", "y"], "semi").count() == 0 and told.test_rows == held.test.count()
