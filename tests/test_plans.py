"""Physical-plan checks: filters and column pruning reach the Parquet scans, and no row-at-a-time Python runs.

Row-at-a-time Python UDFs show up as ``BatchEvalPython`` nodes. Arrow-batched
steps (``mapInPandas``) are allowed where they are the documented design.
"""

import contextlib
import io
import re

import pytest

from firelens.grid import calendar_months
from firelens.operators import raster
from firelens.plans import detections as dp
from firelens.plans import extraction as ex
from firelens.plans import samples as sp
from firelens.plans import training as tr


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def scan_lines(plan: str, table: str) -> list[str]:
    """The ``PushedFilters`` and ``ReadSchema`` lines of every scan of one table."""
    blocks = re.split(r"\n\(\d+\) ", plan)
    return [b for b in blocks if b.startswith("Scan parquet") and f"/{table}.parquet" in b]


def test_sample_build_pushes_month_range_into_dated_scans(spark, sf001):
    layers = ex.load_layers(spark, sf001)
    months = [(2010, m) for m in range(1, 13)]
    plan = plan_text(ex.sample_rows(layers, months))
    for table in ("fire_obs", "veg_obs", "weather_obs"):
        scans = scan_lines(plan, table)
        assert scans, table
        for scan in scans:
            assert "GreaterThanOrEqual(obs_date,2010-01-01)" in scan, scan
            assert "LessThan(obs_date,2011-01-01)" in scan, scan


def test_fire_composite_reads_only_needed_columns(spark, sf001):
    plan = plan_text(ex.fire_composite(spark, sf001))
    (scan,) = scan_lines(plan, "fire_obs")
    schema = re.search(r"ReadSchema: struct<(.*)>", scan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["obs_date", "t21", "x", "y"]


def test_season_profile_pushes_calendar_bounds(spark, sf001):
    plan = plan_text(dp.fire_season_profile(spark, sf001))
    (scan,) = scan_lines(plan, "fire_obs")
    assert "GreaterThanOrEqual(obs_date,2002-01-01)" in scan and "LessThan(obs_date,2026-01-01)" in scan


@pytest.mark.parametrize("job", [
    ex.band_stack, ex.terrain_slope, ex.tile_sample, dp.fire_obs_ingest, dp.detection_weather, dp.dry_spells,
    dp.responses_to_samples, sp.clean_samples, sp.oversample, sp.class_report, sp.heat_grid,
    sp.feature_matrix, sp.scenario_override,
], ids=lambda f: f.__name__)
def test_no_row_at_a_time_python(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scenario_scoring_is_one_narrow_stage(spark, sf0001):
    """Override, assemble, predict and filter run in one narrow stage over the clean rows."""
    from firelens.operators import forest
    clean = tr.clean_rows(spark, sf0001)
    model = forest.forest_train(forest.prepare(clean).train, 2)
    plan = plan_text(tr.scenario_points(model, clean, {"temperature": 305.0}))
    assert "Exchange" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("job", [sp.row_weights, sp.risk_filter], ids=lambda f: f.__name__)
def test_rows_are_not_shuffled_for_a_few_groups(spark, sf001, job):
    """With automatic broadcasts off, as for large tables, the clean rows still meet the small side by a broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(job(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("job", [ex.ndvi_composite, ex.weather_composite], ids=lambda f: f.__name__)
def test_composites_shuffle_once(spark, sf001, job):
    assert len(re.findall(r"\n\(\d+\) Exchange", plan_text(job(spark, sf001)))) == 1


def test_response_bodies_are_not_shuffled(spark, sf001):
    from firelens.sources.layers import load_table
    from firelens.sources.responses import responses_to_samples
    for part in responses_to_samples(load_table(spark, sf001, "sample_responses")):
        for exchange in re.findall(r"\n\(\d+\) Exchange\s*\nInput[^\n]*", plan_text(part)):
            assert "body" not in exchange


def test_rectangle_reaches_the_scan(spark, sf001):
    plan = plan_text(ex.bbox_pixels(spark, sf001))
    assert "GreaterThanOrEqual(x," in plan and "LessThanOrEqual(y," in plan


def test_month_spine_is_generated_without_a_join(spark, sf001):
    layers = ex.load_layers(spark, sf001)
    static = ex.sampled_static(layers)
    spine = plan_text(raster.month_spine(static, calendar_months()))
    assert "CartesianProduct" not in spine and "BroadcastNestedLoopJoin" not in spine
    assert "Generate" in spine


def test_pixel_filter_keeps_all_rows(spark, sf001):
    layers = ex.load_layers(spark, sf001)
    static = ex.sampled_static(layers)
    months = [(2010, m) for m in range(1, 13)]

    def stack(only_pixels):
        return raster.band_stack(static, layers.fire_obs, layers.veg_obs, layers.weather_obs, months, only_pixels)

    assert sorted(stack(True).collect()) == sorted(stack(False).collect()) != []
