"""Extraction queries against their reference SQL on the sf0.01 tables and the odd-rows copy."""

import pytest

from firelens.plans import extraction as ex
from tests.conftest import assert_same_bag

CASES = [
    (ex.fire_composite, ex.FIRE_COMPOSITE_SQL),
    (ex.ndvi_composite, ex.NDVI_COMPOSITE_SQL),
    (ex.weather_composite, ex.WEATHER_COMPOSITE_SQL),
    (ex.month_coverage, ex.MONTH_COVERAGE_SQL),
    (ex.terrain_slope, ex.TERRAIN_SLOPE_SQL),
    (ex.first_edition, ex.FIRST_EDITION_SQL),
    (ex.grid_align, ex.GRID_ALIGN_SQL),
    (ex.empty_month_fill, ex.EMPTY_MONTH_FILL_SQL),
    (ex.band_stack, ex.BAND_STACK_SQL),
    (ex.drop_masked, ex.DROP_MASKED_SQL),
    (ex.pixel_coords, ex.PIXEL_COORDS_SQL),
    (ex.bbox_pixels, ex.BBOX_PIXELS_SQL),
    (ex.tile_assign, ex.TILE_ASSIGN_SQL),
    (ex.pending_months, ex.PENDING_MONTHS_SQL),
    (ex.ledger_state, ex.LEDGER_STATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_bag(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES[:10], ids=[c[0].__name__ for c in CASES[:10]])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_bag(job(spark, odd_dir), sql, odd_dir)


def test_build_samples_matches_sql(spark, sf001):
    assert_same_bag(ex.build_samples(spark, sf001), ex.BUILD_SAMPLES_SQL, sf001)
