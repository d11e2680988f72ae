"""Hand-sized cases for the operators, built in the test."""

import datetime as dt
import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firelens import functions as fx
from firelens import grid
from firelens.operators import composite, metrics, ordered, raster, sampling
from firelens.operators import samples as sops
from firelens.sources import ledger, responses
from firelens.sources.layers import ELEVATION_PX, LANDCOVER_PX, SchemaMismatch, read_declared

D = dt.date


def test_tile_grid_covers_box(spark):
    tiles = grid.tile_grid(spark).orderBy("tile_id").collect()
    assert len(tiles) == 48
    assert tuple(tiles[0])[1:] == (-92.5, 7.0, -90.5, 9.0)
    assert tuple(tiles[-1])[1:] == (-78.5, 17.0, -77.0, 18.5)


def test_month_calendar_counts_whole_years(spark):
    cal = grid.month_calendar(spark, 2002, 2003)
    assert cal.count() == 24
    assert cal.orderBy("year", "month").first()["period"] == "2002-01"


def test_month_bounds_roll_over_december(spark):
    start, end = fx.month_bounds(F.lit(2002), F.lit(12))
    r = spark.range(1).select(start.alias("s"), end.alias("e")).first()
    assert (r["s"], r["e"]) == (D(2002, 12, 1), D(2003, 1, 1))


def test_date_filter_end_is_exclusive(spark):
    df = spark.createDataFrame([(D(2002, 1, 1),), (D(2002, 1, 31),), (D(2002, 2, 1),)], "obs_date date")
    kept = composite.date_filter(df, "2002-01-01", "2002-02-01").collect()
    assert [r[0] for r in kept] == [D(2002, 1, 1), D(2002, 1, 31)]


def test_fire_flag_is_strict_and_masks_nan(spark):
    df = spark.createDataFrame([(324.9,), (325.0,), (325.1,), (None,), (float("nan"),)], "t21 double")
    assert [r[0] for r in df.select(fx.fire_flag("t21")).collect()] == [0, 0, 1, None, None]


def test_ndvi_composite_fills_all_masked_month(spark):
    df = spark.createDataFrame([(1, 1, D(2002, 1, 1), 4000), (1, 1, D(2002, 1, 17), 6000),
                                (1, 1, D(2002, 1, 30), None), (2, 2, D(2002, 1, 1), None),
                                (1, 1, D(2002, 1, 1), 4000)], "x int, y int, obs_date date, ndvi_raw int")
    got = {(r.x, r.y): (r.ndvi, r.n_images) for r in composite.ndvi_composite(df).collect()}
    assert got[(1, 1)][0] == pytest.approx(0.5) and got[(1, 1)][1] == 2
    assert got[(2, 2)] == (-9999.0, 0)


def test_weather_precipitation_is_mean_of_daily_sums(spark):
    df = spark.createDataFrame([(0, 0, D(2002, 1, 1), 300.0, 0.002, 1.0, 1.0),
                                (0, 0, D(2002, 1, 2), None, 0.004, 1.0, 1.0)],
                               "x int, y int, obs_date date, temperature double, precipitation double, "
                               "wind_u double, wind_v double")
    r = composite.weather_composite(df).first()
    assert r.precipitation == pytest.approx(0.003) and r.temperature == 300.0


def _px(spark, rows):
    return spark.createDataFrame(rows, ELEVATION_PX)


def test_terrain_slope_flat_plane_and_edge(spark):
    flat = _px(spark, [(x, y, 100) for x in range(3) for y in range(3)])
    got = {(r.x, r.y): r.slope for r in raster.terrain_slope(flat).collect()}
    assert got[(1, 1)] == pytest.approx(0.0) and got[(0, 1)] is None
    step_m = grid.TARGET_STEP * grid.METRES_PER_DEGREE
    plane = _px(spark, [(x, y, int(round(0.5 * y * step_m))) for x in range(3) for y in range(3)])
    centre = [r for r in raster.terrain_slope(plane).collect() if (r.x, r.y) == (1, 1)][0]
    assert centre.slope == pytest.approx(26.565051, abs=1e-3)
    void = _px(spark, [(x, y, None if (x, y) == (1, 1) else 100) for x in range(3) for y in range(3)])
    assert [r.slope for r in raster.terrain_slope(void).collect() if (r.x, r.y) == (1, 1)] == [None]


def test_first_edition_keeps_its_holes(spark):
    lc = spark.createDataFrame([(3, 3, 2020, None), (3, 3, 2021, 10), (5, 5, 2020, 20)], LANDCOVER_PX)
    got = {(r.x, r.y): r.land_cover for r in raster.first_edition(lc).collect()}
    assert got == {(3, 3): None, (5, 5): 20}


def test_band_stack_fills_empty_month_and_drop_masked(spark):
    elev = _px(spark, [(x, y, None if (x, y) == (0, 0) else 100) for x in range(3) for y in range(3)])
    lc = spark.createDataFrame([(2 * x + 1, 2 * y + 1, 2020, 10) for x in range(3) for y in range(3)],
                               LANDCOVER_PX)
    fire = spark.createDataFrame([(1, 1, D(2002, 1, 5), 330.0)], "x int, y int, obs_date date, t21 double")
    veg = spark.createDataFrame([(1, 1, D(2002, 1, 1), 5000)], "x int, y int, obs_date date, ndvi_raw int")
    weather = spark.createDataFrame([(0, 0, D(2002, 1, 1), 300.0, 0.001, 1.0, 2.0)],
                                    "x int, y int, obs_date date, temperature double, precipitation double, "
                                    "wind_u double, wind_v double")
    static = raster.static_pixels(elev.select("x", "y"), elev, lc)
    stack = raster.band_stack(static, fire, veg, weather, [(2002, 1), (2002, 2)])
    rows = {(r.x, r.y, r.month): r for r in stack.collect()}
    assert len(rows) == 18
    assert rows[(1, 1, 1)].fire == 1 and rows[(1, 1, 1)].ndvi == pytest.approx(0.5)
    feb = rows[(1, 1, 2)]
    assert (feb.fire, feb.ndvi, feb.temperature) == (0, -9999.0, -9999.0)
    kept = {(r.x, r.y) for r in raster.drop_masked(stack).collect()}
    assert kept == {(1, 1)}  # only the centre has all four neighbours and a value


def test_tile_sample_caps_each_tile(spark):
    # 3 pixels near the origin (tile 0) and 16 in the next tile north (tile 1).
    rows = [(x, y, 1) for x, y in ((0, 0), (1, 0), (2, 0))]
    y0 = int(2.0 / grid.TARGET_STEP) + 1
    rows += [(x, y0 + y, 1) for x in range(4) for y in range(4)]
    got = raster.tile_sample(_px(spark, rows), n=5).groupBy("tile_id").count().collect()
    assert {r.tile_id: r["count"] for r in got} == {0: 3, 1: 5}

    def chosen(parts):
        return sorted(tuple(r) for r in raster.tile_sample(_px(spark, rows).repartition(parts), n=5).collect())

    assert chosen(1) == chosen(7)


def test_pending_months_trims_labels(spark):
    led = spark.createDataFrame([(1, "2002-01", None), (2, "2002-01 ", "done"), (3, "\t2002-02\r", "failed")],
                                "line_no long, period string, status string")
    pend = ledger.pending_months(grid.month_calendar(spark, 2002, 2002), led)
    assert pend.count() == 11
    assert pend.where("period = '2002-02'").count() == 1


def test_class_filter_keeps_one_class(spark):
    df = spark.createDataFrame([(0, "a"), (1, "b"), (None, "c"), (1, "d")], "fire int, name string")
    assert sorted(r.name for r in sops.class_filter(df, 1).collect()) == ["b", "d"]
    assert [r.name for r in sops.class_filter(df, 0).collect()] == ["a"]


def test_class_weights_and_row_weights_sum(spark):
    df = spark.createDataFrame([(0,)] * 90 + [(1,)] * 10, "fire int")
    w = {r.fire: r.weight for r in sops.class_weights(df).collect()}
    assert w[0] == pytest.approx(0.555556, abs=1e-6) and w[1] == pytest.approx(5.0)
    assert sops.row_weights(df).agg(F.sum("weight")).first()[0] == pytest.approx(100.0)
    assert {r.fire: r.rows for r in sops.class_counts(df.where("fire = 0")).collect()} == {0: 90, 1: 0}


@pytest.mark.parametrize("pos,copies,total", [(3, 6, 118), (30, 1, 130), (0, 1, 100)])
def test_oversample_ratio(spark, pos, copies, total):
    df = spark.createDataFrame([(0, i) for i in range(100)] + [(1, i) for i in range(pos)], "fire int, k int")
    out = sampling.oversample(df)
    assert out.count() == total
    if pos:
        assert out.where("fire = 1").agg(F.max("copy_index")).first()[0] == copies


def test_f1_and_hard_auc(spark):
    rows = [(1, 1)] * 2 + [(1, 0)] * 2 + [(0, 1)] + [(0, 0)] * 5
    df = spark.createDataFrame(rows, "fire int, prediction int")
    assert metrics.f1_binary(df).first().f1 == pytest.approx(0.571429, abs=1e-6)
    k = metrics.confusion(df)
    hard = k.select(metrics.balanced_accuracy(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))).first()[0]
    assert hard == pytest.approx(0.666667, abs=1e-6)
    assert metrics.roc_auc(df, score="prediction").first().auc == pytest.approx(0.666667, abs=1e-6)


def test_roc_auc_counts_ties_half(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "fire int, score double")
    assert metrics.roc_auc(df).first().auc == pytest.approx(0.875)
    assert metrics.roc_auc(df.where("fire = 1")).first().auc is None


def test_class_report_rows(spark):
    rows = [(1, 1)] * 2 + [(1, 0)] * 2 + [(0, 1)] + [(0, 0)] * 5
    rep = {r.class_name: r for r in metrics.class_report(spark.createDataFrame(rows, "fire int, prediction int"))
           .collect()}
    assert rep["fire"].support == 4 and rep["no_fire"].support == 6
    assert rep["accuracy"].precision == pytest.approx(0.7)
    assert rep["macro avg"].recall == pytest.approx((0.5 + 5 / 6) / 2)


def test_heat_band_stops(spark):
    df = spark.createDataFrame([(0.2,), (0.21,), (1.0,)], "intensity double")
    assert [r[0] for r in df.select(fx.heat_band("intensity")).collect()] == ["blue", "cyan", "red"]


def test_responses_flatten_edge_cases(spark):
    # Response bodies made up for the test: an empty collection, a feature without geometry,
    # an error object, and a newer response that supersedes an older one.
    body_a = ('{"type":"FeatureCollection","features":[{"type":"Feature","properties":{"fuego":1,"ndvi":-9999,'
              '"elevation":12}},{"type":"Feature","properties":{"fuego":0},'
              '"geometry":{"type":"Point","coordinates":[-90.0,10.0]}}]}')
    rows = [(1, 0, "2002-01", dt.datetime(2030, 1, 1), 200, '{"type":"FeatureCollection","features":[]}'),
            (2, 0, "2002-02", dt.datetime(2030, 1, 1), 200, '{"type":"FeatureCollection","features":[]}'),
            (3, 0, "2002-02", dt.datetime(2030, 1, 2), 200, body_a),
            (4, 1, "2002-01", dt.datetime(2030, 1, 1), 500, '{"error":{"code":500}}'),
            (5, 1, "2002-01", dt.datetime(2030, 1, 2), 200, "not json")]
    df = spark.createDataFrame(rows, "response_id long, tile_id int, period string, fetched_at timestamp, "
                                     "status int, body string")
    out, quarantine = responses.responses_to_samples(df)
    got = sorted((r.period, r.feature_index, r.longitude, r.fire, r.ndvi, r.elevation) for r in out.collect())
    assert got == [("2002-02", 0, None, 1, -9999.0, 12), ("2002-02", 1, -90.0, 0, None, None)]
    assert [r.response_id for r in quarantine.collect()] == [5]
    audit = {(r.tile_id, r.period): r for r in responses.retry_audit(df).collect()}
    assert audit[(1, "2002-01")].failures == 1 and audit[(1, "2002-01")].succeeded
    assert audit[(1, "2002-01")].features == 0 and audit[(0, "2002-02")].features == 2


def test_schema_mismatch_raises(spark, tmp_path):
    path = str(tmp_path / "elev")
    spark.createDataFrame([(1, 1, "high")], "x int, y int, elevation string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, path, ELEVATION_PX)


def test_running_sum_matches_python(spark):
    vals = [(i, (i * 7919) % 13) for i in range(500)]
    df = spark.createDataFrame(vals, "k int, v long").repartition(7)
    got = {r.k: r.c for r in ordered.running_sum(df, ["k"], "v", "c", num_partitions=5).collect()}
    acc = 0
    for k, v in vals:
        acc += v
        assert got[k] == acc


def test_seeded_shuffle_is_a_stable_permutation(spark):
    rows = [Row(fire=i % 2, k=i % 50, copy_index=1) for i in range(300)]
    df = spark.createDataFrame(rows)
    a = sampling.seeded_shuffle(df.repartition(3))
    b = sampling.seeded_shuffle(df.repartition(11))
    ra = sorted(r.shuffle_rank for r in a.collect())
    assert ra == list(range(1, 301))
    def ranked(d):
        return sorted((r.shuffle_rank, r.fire, r.k) for r in d.collect())

    assert ranked(a) == ranked(b)


def test_splits_do_not_depend_on_partitioning(spark):
    df = spark.range(20000).select((F.col("id") % 977).cast("double").alias("longitude"),
                                   (F.col("id") % 13).cast("double").alias("latitude"),
                                   F.col("id").alias("k"))
    a = {r.k: r.is_test for r in sampling.train_test_split(df.repartition(3)).collect()}
    b = {r.k: r.is_test for r in sampling.train_test_split(df.repartition(9)).collect()}
    assert a == b
    assert abs(sum(a.values()) / len(a) - 0.2) < 0.01
    sp = sampling.spatial_holdout_split(df)
    sides = sp.groupBy("longitude", "latitude").agg(F.countDistinct("is_test").alias("n"))
    assert sides.where("n > 1").count() == 0


def test_normalise_satellite(spark):
    df = spark.createDataFrame([(" AQUA ",), ("terra",), ("Terra\t",)], "satellite string")
    assert [r[0] for r in df.select(fx.normalise_satellite("satellite")).collect()] == ["Aqua", "Terra", "Terra"]


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Costa_Rica")
    try:
        df = spark.createDataFrame([(1_000_000 * 3600,)], "us long").select(F.timestamp_micros("us").alias("t"))
        assert df.select(fx.utc_date("t")).first()[0] == D(1970, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_seeded_unit_is_in_unit_interval(spark):
    vals = [r[0] for r in spark.range(1000).select(fx.seeded_unit(42, "id")).collect()]
    assert all(0.0 <= v < 1.0 for v in vals) and not any(math.isnan(v) for v in vals)


def test_month_restriction_respects_gaps_and_contiguous_runs(spark):
    days = spark.createDataFrame([(D(2010, m, 15),) for m in range(1, 6)] + [(D(2009, 12, 31),)], "obs_date date")

    def kept(months):
        return sorted(r.obs_date.month for r in raster._in_months(days, months).collect())

    assert kept([(2010, 1), (2010, 3), (2010, 5)]) == [1, 3, 5]
    assert kept([(2010, 2), (2010, 3), (2010, 4)]) == [2, 3, 4]
    assert kept([(2009, 12), (2010, 1)]) == [1, 12]
    spine = raster.month_spine(spark.createDataFrame([(7, 8)], "x int, y int"), [(2009, 12), (2010, 1)])
    assert spine.columns == ["x", "y", "year", "month"]
    assert sorted((r.year, r.month) for r in spine.collect()) == [(2009, 12), (2010, 1)]
