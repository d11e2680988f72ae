"""Detection, climate and response jobs against their reference SQL on sf0.01 and the odd-rows copy."""

import pytest

from firelens.plans import detections as dp
from tests.conftest import assert_same_bag

CASES = [
    (dp.fire_obs_ingest, dp.FIRE_OBS_INGEST_SQL),
    (dp.period_stamp, dp.PERIOD_STAMP_SQL),
    (dp.detection_weather, dp.DETECTION_WEATHER_SQL),
    (dp.persistent_hot_spots, dp.PERSISTENT_HOT_SPOTS_SQL),
    (dp.late_fire_months, dp.LATE_FIRE_MONTHS_SQL),
    (dp.ndvi_anomaly, dp.NDVI_ANOMALY_SQL),
    (dp.weather_climatology, dp.WEATHER_CLIMATOLOGY_SQL),
    (dp.dry_spells, dp.DRY_SPELLS_SQL),
    (dp.responses_to_samples, dp.RESPONSES_TO_SAMPLES_SQL),
    (dp.response_retry_audit, dp.RESPONSE_RETRY_AUDIT_SQL),
    (dp.fire_season_profile, dp.FIRE_SEASON_PROFILE_SQL),
    (dp.extraction_gaps, dp.EXTRACTION_GAPS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, job, sql):
    assert_same_bag(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_bag(job(spark, odd_dir), sql, odd_dir)
