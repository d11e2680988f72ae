"""Sample-table jobs against their reference SQL on sf0.01 and on the odd-rows copy."""

import pytest

from firelens.plans import samples as sp
from tests.conftest import assert_same_bag

CASES = [
    (sp.clean_samples, sp.CLEAN_SAMPLES_SQL),
    (sp.dataset_summary, sp.DATASET_SUMMARY_SQL),
    (sp.class_counts, sp.CLASS_COUNTS_SQL),
    (sp.class_weights, sp.CLASS_WEIGHTS_SQL),
    (sp.row_weights, sp.ROW_WEIGHTS_SQL),
    (sp.monthly_totals, sp.MONTHLY_TOTALS_SQL),
    (sp.samples_quality_report, sp.SAMPLES_QUALITY_REPORT_SQL),
    (sp.sample_duplicates_audit, sp.SAMPLE_DUPLICATES_AUDIT_SQL),
    (sp.fire_rate_by_landcover, sp.FIRE_RATE_BY_LANDCOVER_SQL),
    (sp.feature_drift_by_year, sp.FEATURE_DRIFT_BY_YEAR_SQL),
    (sp.feature_matrix, sp.FEATURE_MATRIX_SQL),
    (sp.scenario_override, sp.SCENARIO_OVERRIDE_SQL),
    (sp.f1_binary, sp.F1_BINARY_SQL),
    (sp.roc_auc, sp.ROC_AUC_SQL),
    (sp.class_report, sp.CLASS_REPORT_SQL),
    (sp.risk_filter, sp.RISK_FILTER_SQL),
    (sp.risk_summary, sp.RISK_SUMMARY_SQL),
    (sp.heat_grid, sp.HEAT_GRID_SQL),
    (sp.heat_band, sp.HEAT_BAND_SQL),
    (sp.export_dataset, sp.EXPORT_DATASET_SQL),
    (sp.sample_yield_by_tile, sp.SAMPLE_YIELD_BY_TILE_SQL),
    (sp.fire_weather_profile, sp.FIRE_WEATHER_PROFILE_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, job, sql):
    assert_same_bag(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_bag(job(spark, odd_dir), sql, odd_dir)
