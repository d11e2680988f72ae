"""Smoothed heat, calibrated probabilities and coarser samples, against brute force on small made-up points."""

import math
import random

import pytest

from firelens.operators import metrics
from firelens.plans import extraction, forecast, training
from tests.conftest import assert_same_bag


def made_up_points(n, nulls=True):
    rng = random.Random(n)
    points = [(rng.uniform(9, 9.2), rng.uniform(-84.2, -84), rng.random()) for _ in range(n)]
    return points + points[:3] + [(None, -84.0, 0.5), (9.0, float("nan"), 0.5)] * nulls


def test_risk_map_tiles(spark, sf0001):
    rows = forecast.risk_map_tiles(spark, sf0001)
    for r in rows.groupBy("zoom").agg({"heat": "sum", "sum_probability": "sum", "intensity": "max"}).collect():
        assert r["sum(heat)"] == pytest.approx(441 * r["sum(sum_probability)"]) and r["max(intensity)"] == 1


def test_rates_never_fall_and_are_the_closest():
    rng = random.Random(0)
    for _ in range(200):
        rows = [rng.randrange(1, 9) for _ in range(rng.randrange(1, 12))]
        fires = [rng.randrange(n + 1) for n in rows]
        mean = lambda a, b: sum(fires[a:b + 1]) / sum(rows[a:b + 1])
        expected = [max(min(mean(j, k) for k in range(i, len(rows))) for j in range(i + 1)) for i in range(len(rows))]
        assert metrics.rising_rates(rows, fires) == pytest.approx(expected)


def test_calibration_of_the_forest(spark, sf001, tmp_path):
    rows = forecast.risk_calibration(spark, sf001, str(tmp_path)).orderBy("bin").collect()
    report = training.train_evaluate(spark, sf001).first()
    fires = sum(r.fires for r in rows)
    assert sum(r.rows for r in rows) == report.test_rows == rows[0].alerts
    assert sum(r.rows * r.calibrated_rate for r in rows) == pytest.approx(fires)
    assert all(a.calibrated_rate <= b.calibrated_rate for a, b in zip(rows, rows[1:])) and rows[0].recall == 1
    auc, exact = spark.read.parquet(str(tmp_path / "auc")).first(), training.forest_roc_auc(spark, sf001).first().auc
    assert abs(auc.auc - exact) <= auc.largest_error < 0.1


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_samples_pyramid(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_bag(extraction.samples_pyramid(spark, data_dir), extraction.SAMPLES_PYRAMID_SQL, data_dir)
