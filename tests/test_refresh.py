"""Stored tables that take in new data: merged results equal those built from everything."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from firelens.operators import monthly_state
from firelens.operators.composite import WEATHER_BANDS, weather_composite
from firelens.plans import extraction, forecast, merge, training
from firelens.sources.layers import load_table
from tests.conftest import assert_same_bag


def test_observations_that_come_twice_count_once(spark):
    rng = random.Random(6)
    days = [dt.date(2024, 2, 1) + dt.timedelta(d) for d in range(60)]
    rows = [(x, 0, day, *[rng.choice([None, rng.random(), rng.random()]) for _ in WEATHER_BANDS]) for x in range(3) for day in days]
    schema = "x int, y int, obs_date date, " + ", ".join(f"{b} double" for b in WEATHER_BANDS)
    state = None
    for part in (rows[:100] + rows[:5], rows[60:150], rows[20:]):
        state = monthly_state.merged_sums(spark.createDataFrame(part, schema), WEATHER_BANDS, state)
    key = lambda r: tuple(r)[:4]
    got, full = (sorted(df.na.fill(-9999.0).collect(), key=key) for df in (
        monthly_state.weather_of(state), weather_composite(spark.createDataFrame(rows, schema))))
    assert [key(r) for r in got] == [key(r) for r in full]
    assert all(a[4:] == pytest.approx(b[4:]) for a, b in zip(got, full))


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_merged_responses(spark, request, folder, tmp_path):
    data_dir, store = request.getfixturevalue(folder), str(tmp_path / "store")
    merged = merge.merge_new_responses(spark, data_dir, store)
    assert_same_bag(merged, merge.MERGE_NEW_RESPONSES_SQL, data_dir)
    merge.merge_responses(spark, store, load_table(spark, data_dir, "sample_responses").orderBy(F.rand(1)))
    assert_same_bag(merge.read_store(spark, store), merge.MERGE_NEW_RESPONSES_SQL, data_dir)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_history_samples(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_bag(extraction.history_samples(spark, data_dir), extraction.HISTORY_SAMPLES_SQL, data_dir)


def test_backtest_uses_earlier_years_only(spark, sf001):
    clean = training.clean_rows(spark, sf001).where("longitude is not null and year <= 2005").persist()
    scenario = {"temperature": 305.0, "precipitation": None, "wind_u": 3.5, "wind_v": 1.2}
    changed = clean.withColumn("ndvi", F.when(F.col("year") >= 2004, 0.0).otherwise(F.col("ndvi")))
    row = forecast.backtest_year(clean, 2004, scenario)
    assert row == forecast.backtest_year(changed, 2004, scenario)
    year, train_rows, places, burned, mapped, both, auc = row
    assert year == 2004 and train_rows >= clean.where("year < 2004").count() and places >= burned >= both and places >= mapped >= both
    assert auc is None or 0 <= auc <= 1
    assert forecast.backtest_year(clean, 2002, scenario) is None
