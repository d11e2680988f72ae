"""What precedes fire and what follows it: against SQL that compares every pixel-month, and against plain loops."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from firelens.plans import precursors as jobs
from firelens.sources.layers import load_table
from tests.conftest import assert_same_bag

CASES = [
    (jobs.fire_rate_by_dry_days, jobs.FIRE_RATE_BY_DRY_DAYS_SQL),
    (jobs.ndvi_fire_precursor, jobs.NDVI_FIRE_PRECURSOR_SQL),
    (jobs.burned_landcover_change, jobs.BURNED_LANDCOVER_CHANGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_bag(job(spark, data_dir), sql, data_dir)


def test_sums_of_the_change_table(spark, sf001):
    change = jobs.burned_landcover_change(spark, sf001).collect()
    shares = {}
    for r in change:
        shares[r.burned, r.from_class] = shares.get((r.burned, r.from_class), 0) + r.share
    assert all(abs(s - 1) < 1e-9 for s in shares.values())
    mapped = (load_table(spark, sf001, "landcover_px").where("edition in (2020, 2021) and land_cover is not null")
              .groupBy("x", "y").agg(F.count_distinct("edition").alias("n")).where("n = 2").count())
    assert sum(r.pixels for r in change) == mapped
