"""Jobs without an exact SQL statement, checked by laws, brute force or exact round trips on sf0.01."""

import glob
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from firelens.functions import heat_band
from firelens.operators import forest
from firelens.plans import detections as dp
from firelens.plans import extraction as ex
from firelens.plans import samples as sp
from firelens.plans import training as tr
from firelens.sources.layers import load_table
from firelens.streaming.fire_feed import compact_fire_state, read_fire_state, run_fire_stream, start_fire_stream
from tests.conftest import assert_same_bag, data_root, duck_rows


def _duck(sql, data_dir):
    return duck_rows(sql, data_dir)[1]


# ---------------------------------------------------------------- models

def test_forest_train_law(spark, sf001, tmp_path):
    trees = tr.forest_train(spark, sf001, model_dir=str(tmp_path / "model")).collect()
    assert [t.tree_index for t in trees] == list(range(10))
    assert all(t.depth <= 12 and t.nodes >= 1 for t in trees)
    assert os.path.isdir(str(tmp_path / "model" / "stages"))


def test_training_has_no_test_rows_and_recall(spark, sf001):
    data = tr.prepared(spark, sf001)
    keys = ["period", "longitude", "latitude", "ndvi", "temperature"]
    assert data.train.join(data.test, keys, "left_semi").count() == 0
    model = forest.forest_train(data.train, 10)
    k = forest.forest_predict(model, data.train).agg(
        F.count_if((F.col("fire") == 1) & (F.col("prediction") == 1)).alias("tp"),
        F.count_if(F.col("fire") == 1).alias("pos")).first()
    assert k.tp / k.pos > 0.5


def test_forest_predict_and_probability_laws(spark, sf001):
    pred = tr.forest_predict(spark, sf001)
    test_rows = tr.prepared(spark, sf001).test.count()
    assert pred.count() == test_rows
    f1 = sp.metrics.f1_binary(pred).first().f1
    assert f1 > 0
    prob = tr.forest_probability(spark, sf001)
    assert prob.count() == sp.clean(spark, sf001).count()
    stats = prob.groupBy("fire").agg(F.avg("fire_probability").alias("m"), F.min("fire_probability").alias("lo"),
                                     F.max("fire_probability").alias("hi")).collect()
    means = {r.fire: r.m for r in stats}
    assert means[1] > means[0]
    assert all(0.0 <= r.lo and r.hi <= 1.0 for r in stats)


def test_train_evaluate_counts_follow_split(spark, sf001):
    r = tr.train_evaluate(spark, sf001).first()
    clean = sp.clean(spark, sf001)
    split = sp.split_rows(clean)
    test_rows = split.where("is_test").count()
    train = split.where("not is_test")
    n_pos, n_neg = train.where("fire = 1").count(), train.where("fire = 0").count()
    k = max(1, n_neg // (5 * n_pos))
    assert (r.test_rows, r.train_rows) == (test_rows, n_neg + k * n_pos)
    assert 0.5 < r.auc <= 1.0 and 0.0 < r.f1 <= 1.0


def test_scenario_risk_law(spark, sf001):
    pts = tr.scenario_risk(spark, sf001)
    assert pts.columns == ["latitude", "longitude", "fire_probability"]
    s = pts.agg(F.min("fire_probability"), F.max("fire_probability"), F.count(F.lit(1))).first()
    assert s[2] > 0 and s[0] > 0.1 and s[1] <= 1.0


def test_spatial_train_evaluate_keeps_places_apart(spark, sf001):
    r = tr.spatial_train_evaluate(spark, sf001).first()
    data = forest.prepare(sp.clean(spark, sf001), split=sp.spatial_split)
    place = ["longitude", "latitude"]
    assert data.train.join(data.test, place, "left_semi").count() == 0
    assert r.test_rows == data.test.count() > 0
    assert r.train_rows == data.train.count()
    assert 0.0 <= r.f1 <= 1.0 and 0.0 <= r.auc <= 1.0


def test_feature_importance_is_a_ranked_distribution(spark, sf001):
    rows = tr.forest_feature_importance(spark, sf001).collect()
    assert sorted(r.feature for r in rows) == sorted(forest.FEATURES)
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    weights = [r.importance for r in rows]
    assert all(w >= 0 for w in weights) and weights == sorted(weights, reverse=True)
    assert abs(sum(weights) - 1.0) < 1e-9


def test_risk_by_scenario_agrees_with_single_scenario_map(spark, sf001):
    rows = {r.name: r for r in tr.scenario_risk_by_scenario(spark, sf001).collect()}
    scenarios = load_table(spark, sf001, "risk_scenarios")
    assert len(rows) == scenarios.count()
    summary = tr.scenario_risk_summary(spark, sf001).first()
    dry = rows["dry_season"]
    assert (dry.points, dry.max_probability) == (summary.points, summary.max_probability)
    # Two scenarios with equal values under different names score the same.
    copy = rows["Dry Season (copy)"]
    assert (copy.points, copy.max_probability) == (dry.points, dry.max_probability)
    clean_rows = sp.clean(spark, sf001).count()
    assert all(0 <= r.points <= clean_rows for r in rows.values())
    assert all(r.max_probability is None or 0.1 < r.max_probability <= 1.0 for r in rows.values())


def test_forest_class_report_and_auc_agree_with_evaluation(spark, sf001):
    ev = tr.train_evaluate(spark, sf001).first()
    report = {r.class_name: r for r in tr.forest_class_report(spark, sf001).collect()}
    assert report["no_fire"].support + report["fire"].support == report["accuracy"].support == ev.test_rows
    assert abs(report["fire"].f1 - ev.f1) < 1e-12
    auc = tr.forest_roc_auc(spark, sf001).first()
    assert abs(auc.auc_hard - ev.auc) < 1e-12
    # Brute force over every positive-negative pair of held-out rows, ties counting half.
    scored = tr.held_out_predictions(spark, sf001, tr.DEFAULT_TREES).select("fire", "fire_probability").collect()
    pos = np.array([r.fire_probability for r in scored if r.fire == 1])
    neg = np.array([r.fire_probability for r in scored if r.fire == 0])
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    assert abs(auc.auc - wins / (len(pos) * len(neg))) < 1e-9


def test_risk_map_by_tile_adds_up_to_the_map(spark, sf001):
    tiles = tr.risk_map_by_tile(spark, sf001).collect()
    summary = tr.scenario_risk_summary(spark, sf001).first()
    assert sum(r.points for r in tiles) == summary.points
    assert max(r.max_probability for r in tiles) == summary.max_probability
    assert len({r.tile_id for r in tiles}) == len(tiles)
    assert all(0.1 < r.mean_probability <= r.max_probability for r in tiles)


def test_forest_sweep_writes_csv(spark, sf001, tmp_path):
    out = str(tmp_path / "sweep")
    rows = tr.forest_sweep(spark, sf001, tree_counts=(5, 10), out_dir=out).collect()
    assert [r.num_trees for r in rows] == [5, 10]
    assert all(r.seconds > 0 and 0 <= r.f1 <= 1 and 0 <= r.auc <= 1 for r in rows)
    text = open(glob.glob(f"{out}/*.csv")[0]).read().splitlines()
    assert text[0] == "num_trees,seconds,f1,auc" and len(text) == 3


# ---------------------------------------------------------------- components, by brute force

def _union_find(nodes, neighbours):
    parent = {n: n for n in nodes}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for n in nodes:
        for m in neighbours(n):
            if m in parent:
                ra, rb = find(n), find(m)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_burned_clusters_brute_force(spark, sf001):
    rows = _duck(ex.FIRE_COMPOSITE_SQL, sf001)
    nodes = {(y * 12 + m - 1, x, yy) for x, yy, y, m, f in rows if f == 1}
    roots = _union_find(nodes, lambda n: [(n[0], n[1] + dx, n[2] + dy)
                                          for dx in (-1, 0, 1) for dy in (-1, 0, 1) if dx or dy])
    cid = {}
    for n, r in roots.items():
        cid.setdefault(r, []).append(n[1] * 100000 + n[2])
    expect = {(n[1], n[2], f"{n[0] // 12:04d}-{n[0] % 12 + 1:02d}"): (min(cid[r]), len(cid[r]))
              for n, r in roots.items()}
    got = {(r.x, r.y, r.period): (r.cluster_id, r.cluster_size) for r in dp.burned_clusters(spark, sf001).collect()}
    assert got == expect


def test_fire_events_brute_force(spark, sf001):
    rows = _duck("SELECT x, y, date_diff('day', DATE '1970-01-01', obs_date) AS d, MIN(detection_id) "
                 "FROM fire_obs WHERE t21 > 325 AND lower(CAST(t21 AS VARCHAR)) <> 'nan' GROUP BY 1, 2, 3", sf001)
    ids = {(x, y, d): i for x, y, d, i in rows}
    roots = _union_find(set(ids), lambda n: [(n[0] + a, n[1] + b, n[2] + c) for a in (-1, 0, 1)
                                             for b in (-1, 0, 1) for c in (-1, 0, 1) if a or b or c])
    groups = {}
    for n, r in roots.items():
        groups.setdefault(r, []).append(n)
    expect = {min(ids[n] for n in g): (min(n[2] for n in g), max(n[2] for n in g), len({n[:2] for n in g}), len(g))
              for g in groups.values()}
    got = {r.event_id: (r.start_date.toordinal() - 719163, r.end_date.toordinal() - 719163, r.pixels,
                        r.detections) for r in dp.fire_events(spark, sf001).collect()}
    assert got == expect


# ---------------------------------------------------------------- approximations

def test_latency_quantiles_within_one_percent_rank(spark, sf001):
    got = {r.satellite: r for r in dp.detection_latency_quantiles(spark, sf001).collect()}
    rows = _duck("SELECT lower(regexp_replace(satellite, '^\\s+|\\s+$', '', 'g')) AS s, "
                 "(epoch_us(ingested_at) - epoch_us(acq_time)) / 3600000000e0 AS h FROM fire_obs", sf001)
    by = {}
    for s, h in rows:
        by.setdefault(s, []).append(h)
    assert set(got) == set(by)
    for s, hs in by.items():
        hs = np.sort(np.array(hs))
        assert got[s].rows == len(hs)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = np.searchsorted(hs, got[s][name], "left")
            hi = np.searchsorted(hs, got[s][name], "right")
            target = q * len(hs)
            assert lo - 0.01 * len(hs) <= target <= hi + 0.01 * len(hs)


def test_burned_pixels_within_five_percent(spark, sf001):
    exact = dict(_duck("SELECT CAST(year(obs_date) AS INT), COUNT(DISTINCT CASE WHEN t21 > 325 AND "
                       "lower(CAST(t21 AS VARCHAR)) <> 'nan' THEN x * 100000 + y END) FROM fire_obs GROUP BY 1", sf001))
    for r in dp.burned_pixels_approx(spark, sf001).collect():
        assert abs(r.approx_pixels - exact[r.year]) <= 0.05 * max(exact[r.year], 1)


# ---------------------------------------------------------------- persistence


def test_saved_forest_gives_the_same_map_and_a_true_summary(spark, sf0001, tmp_path):
    from pyspark.ml import PipelineModel
    from firelens.operators import forest
    clean = tr.clean_rows(spark, sf0001)
    scenario = {"temperature": 305.0, "precipitation": 0.001, "wind_u": 3.5, "wind_v": None}
    model = forest.forest_train(forest.prepare(clean).train, 5)
    model.write().save(str(tmp_path / "model"))
    one = tr.scenario_risk_map(clean, scenario, model=model)
    two = tr.scenario_risk_map(clean, scenario, model=PipelineModel.load(str(tmp_path / "model")), out_dir=str(tmp_path / "map"))
    points = [r.fire_probability for r in one.points.collect()]
    assert sorted(one.points.collect()) == sorted(two.points.collect())
    for summary in (one.summary.first(), spark.read.parquet(str(tmp_path / "map/summary")).first()):
        assert (summary.points, summary.max_probability) == (len(points), max(points))


def test_scenario_heat_grid_matches_the_places(spark, sf0001):
    sums = {}
    for p in tr.scenario_risk(spark, sf0001).where("longitude IS NOT NULL").collect():
        cell = math.floor((p.longitude + 92.5) / 0.05), math.floor((p.latitude - 7.0) / 0.05)
        sums.setdefault(cell, []).append(p.fire_probability)
    smooth = {(x, y): sum((2 - abs(i)) * (2 - abs(j)) * sum(sums.get((x + i, y + j), [])) for i in (-1, 0, 1) for j in (-1, 0, 1))
              for x, y in sums}
    cells = {(r.cell_x, r.cell_y): r for r in tr.scenario_heat_grid(spark, sf0001).collect()}
    assert cells.keys() == sums.keys() and cells
    for cell, r in cells.items():
        assert (r.points, r.max_probability) == (len(sums[cell]), max(sums[cell]))
        assert r.intensity == pytest.approx(smooth[cell] / max(smooth.values()))
    assert {r.band for r in cells.values() if r.intensity == 1.0} == {heat_band_of(1.0, spark)}


def heat_band_of(value, spark):
    return spark.range(1).select(heat_band(F.lit(value))).first()[0]


def test_weights_balance_the_classes_in_training(spark, sf001):
    data = forest.prepare(tr.clean_rows(spark, sf001), weighted=True)
    totals = {r.fire: r.total for r in data.train.groupBy("fire").agg(F.sum("weight").alias("total")).collect()}
    assert totals[0] == pytest.approx(totals[1])
    row = tr.weighted_train_evaluate(spark, sf001, 5).first()
    assert (row.train_rows, row.test_rows) == (data.train.count(), data.test.count())
    assert row.f1 > 0 and row.auc > 0.5


def test_export_twice_leaves_one_copy(spark, sf001, tmp_path):
    out = str(tmp_path / "export")
    sp.export_dataset(spark, sf001, out)
    back = sp.export_dataset(spark, sf001, out)
    assert back.count() == sp.clean(spark, sf001).count()
    assert open(glob.glob(f"{out}/*.csv")[0]).readline().startswith("fire,ndvi,")


def test_ingest_quarantines_invalid_rows(spark, sf001, tmp_path):
    q = str(tmp_path / "q")
    kept = dp.fire_obs_ingest(spark, sf001, quarantine_dir=q)
    bad = spark.read.parquet(q)
    raw = load_table(spark, sf001, "fire_obs").count()
    assert bad.where(F.col("reason").isNull()).count() == 0
    assert kept.count() + bad.count() <= raw
    assert kept.select("detection_id").distinct().count() == kept.count()


def test_earliest_delivery_wins_without_a_sort(spark):
    # Made up for the test: one detection delivered several times, with ids at both ends of their range and a far date.
    ids = [(7, 5), (-3, 5), (2**63 - 1, 4), (-2**63, 6)]
    rows = " UNION ALL ".join(
        f"SELECT {pixel} AS x, 1 AS y, CAST('{i}' AS BIGINT) AS detection_id, DATE '2020-01-02' AS obs_date, "
        f"TIMESTAMP '2020-01-02 03:00:00' AS acq_time, ' terra' AS satellite, CAST(NULL AS DOUBLE) AS t21, 50 AS confidence, "
        f"TIMESTAMP '{year}-01-0{day} 00:00:00.000001' AS ingested_at"
        for pixel, year, part in ((1, 2021, ids), (2, 2021, ids[:2]), (3, 9999, ids[3:])) for i, day in part)
    kept, _ = dp.det.ingest_detections(spark.sql(rows))
    got = {r.x: (r.detection_id, str(r.ingested_at), str(r.obs_date), r.satellite)
           for r in kept.withColumn("ingested_at", F.col("ingested_at").cast("string")).collect()}
    assert got == {1: (2**63 - 1, "2021-01-04 00:00:00.000001", "2020-01-02", "Terra"),
                   2: (-3, "2021-01-05 00:00:00.000001", "2020-01-02", "Terra"),
                   3: (-2**63, "9999-01-06 00:00:00.000001", "2020-01-02", "Terra")}
    plan = kept._jdf.queryExecution().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_stream_restart_does_not_double_count(spark, sf001, tmp_path):
    obs = load_table(spark, sf001, "fire_obs", nan_as_null=False)
    t = F.unix_micros("ingested_at")
    cut = obs.select(t.alias("t")).approxQuantile("t", [0.5], 0.001)[0]
    feed, ck, state = str(tmp_path / "feed"), str(tmp_path / "ck"), str(tmp_path / "state")
    obs.where(t <= cut).write.parquet(f"{feed}/a")
    start_fire_stream(spark, feed, ck, state).awaitTermination()
    half = read_fire_state(spark, state).count()
    compact_fire_state(spark, state, str(tmp_path / "compact-1"))
    obs.where(t > cut).write.parquet(f"{feed}/b")
    result = run_fire_stream(spark, feed, ck, state)
    assert half <= result.count()
    sql = ("SELECT x, y, strftime(obs_date, '%Y-%m') AS period, COUNT(DISTINCT CAST(epoch_us(acq_time) AS VARCHAR)"
           " || '|' || lower(regexp_replace(satellite, '^\\s+|\\s+$', '', 'g'))) AS detections, CAST(MAX(CASE WHEN "
           "t21 > 325 AND lower(CAST(t21 AS VARCHAR)) <> 'nan' THEN 1 ELSE 0 END) AS INT) AS fire, "
           "MAX(ingested_at) AS last_ingested_at FROM fire_obs GROUP BY 1, 2, 3")
    assert_same_bag(result, sql, sf001)
    assert_same_bag(read_fire_state(spark, state, str(tmp_path / "compact-1")), sql, sf001)
    compact_fire_state(spark, state, str(tmp_path / "compact-2"), earlier=str(tmp_path / "compact-1"))
    assert_same_bag(read_fire_state(spark, state, str(tmp_path / "compact-2")), sql, sf001)


def test_small_files_of_the_feed_share_a_batch(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/fire_obs.parquet").repartition(6).write.parquet(str(tmp_path / "feed"))
    feed = str(tmp_path / "feed")
    together = run_fire_stream(spark, feed, str(tmp_path / "ck-1"), str(tmp_path / "state-1"))
    alone = run_fire_stream(spark, feed, str(tmp_path / "ck-2"), str(tmp_path / "state-2"), batch_bytes=1)
    assert [len(list((tmp_path / s).glob("batch_id=*"))) for s in ("state-1", "state-2")] == [1, 6]
    assert sorted(together.collect()) == sorted(alone.collect())


def test_split_shares_are_near_one_fifth(spark):
    clean = sp.clean(spark, f"{data_root()}/sf0.1")
    row = sp.split_rows(clean).agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("is_test").cast("double")).alias("s")).first()
    assert row.n >= 10_000 and abs(row.s - 0.2) <= 0.01
    # Made-up places on a grid, each with three months.
    places = spark.range(5000).select((F.col("id") % 100 * 0.01).alias("longitude"),
                                      (F.floor(F.col("id") / 100) * 0.01).alias("latitude"),
                                      F.explode(F.array(F.lit("2010-01"), F.lit("2010-02"), F.lit("2010-03")))
                                      .alias("period"))
    split = sp.spatial_split(places)
    per_place = split.groupBy("longitude", "latitude").agg(F.countDistinct("is_test").alias("sides"),
                                                           F.max(F.col("is_test").cast("int")).alias("t"))
    stats = per_place.agg(F.count(F.lit(1)).alias("n"), F.avg("t").alias("s"), F.max("sides").alias("m")).first()
    assert stats.n == 5000 and stats.m == 1 and abs(stats.s - 0.2) <= 0.02
