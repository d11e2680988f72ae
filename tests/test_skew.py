"""Hot keys: one pixel, or one group of identical rows, holding a third of all rows.

Results are compared with a plain pandas computation, and the plans must
reduce the hot key on the map side (a partial aggregate before the shuffle).
"""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from firelens.operators import components, composite, forest, sampling
from firelens.operators import detections as det
from tests.test_plans import plan_text

N = 3000


def _detections(spark):
    """Made-up detections: pixel (5, 5) holds a third of the rows, re-delivered copies included."""
    rows = []
    for i in range(N):
        hot = i % 3 == 0
        x, y = (5, 5) if hot else (i % 17, i % 13)
        acq = dt.datetime(2010, 1, 1) + dt.timedelta(minutes=191 * i)
        day = acq.date()
        t21 = 300.0 + (i * 7) % 60
        rows.append((i, x, y, day, acq, "Terra" if i % 2 else " aqua", t21, 50, acq + dt.timedelta(hours=3)))
        if hot and i % 9 == 0:
            rows.append((N + i, x, y, day, acq, "Terra" if i % 2 else " aqua", t21, 50, acq + dt.timedelta(days=5)))
    schema = ("detection_id long, x int, y int, obs_date date, acq_time timestamp, satellite string, t21 double, "
              "confidence int, ingested_at timestamp")
    return spark.createDataFrame(rows, schema), pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])


def test_fire_composite_with_a_hot_pixel(spark):
    df, pdf = _detections(spark)
    got = {(r.x, r.y, r.year, r.month): r.fire for r in composite.fire_composite(df).collect()}
    pdf["year"] = pd.to_datetime(pdf.obs_date).dt.year
    pdf["month"] = pd.to_datetime(pdf.obs_date).dt.month
    pdf["flag"] = (pdf.t21 > 325).astype(int)
    want = pdf.groupby(["x", "y", "year", "month"]).flag.max().to_dict()
    assert got == want
    plan = plan_text(composite.fire_composite(df))
    assert "partial_max" in plan


def test_ingest_dedup_with_a_hot_pixel(spark):
    df, pdf = _detections(spark)
    kept, quarantine = det.ingest_detections(df)
    assert quarantine.count() == 0
    ids = sorted(r.detection_id for r in kept.collect())
    # Re-deliveries carry ids >= N and a later ingestion time, so the first delivery wins.
    assert ids == list(range(N))
    assert "partial_min_by" in plan_text(kept)


def test_shuffle_ranks_split_a_large_group_of_identical_rows(spark):
    rows = [(1, 0.5)] * (N // 3) + [(i, float(i)) for i in range(2, N - N // 3 + 2)]
    df = spark.createDataFrame(rows, "fire int, ndvi double").repartition(4)
    ranks = [r.shuffle_rank for r in sampling.seeded_shuffle(df).collect()]
    assert sorted(ranks) == list(range(1, N + 1))


def test_links_of_a_large_star_are_split(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        # One centre, 0, has every link: once to each of 60,000 others.
        links = spark.range(1, 60_001, 1, 16).select(F.lit(0).cast("long").alias("lo"), F.col("id").alias("hi"))
        star = components._large_star(links, split_hubs=True)
        assert {tuple(r) for r in star.collect()} == {(0, i) for i in range(1, 60_001)}
        assert "skew=true" in plan_text(star)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_few_training_rows_are_laid_out_in_few_partitions(spark):
    rows = spark.range(0, 9_000, 1, 8)
    assert forest.seeded_layout(rows.where("id < 100")).rdd.getNumPartitions() == 1
    assert forest.seeded_layout(rows).rdd.getNumPartitions() == 3


def test_links_between_pixel_days_cross_blocks_and_are_not_shuffled_one_by_one(spark):
    cells = {(x, y, d) for x in range(-3, 20) for y in range(13, 19) for d in range(30, 35) if (x * 7 + y * 5 + d * 3) % 4 == 0}
    ids = {c: i for i, c in enumerate(sorted(cells))}
    links = components._spacetime_links(spark.createDataFrame([(*c, i) for c, i in ids.items()] + [(None, 1, 1, -1), (None, 1, 2, -2)],
                                                              "x int, y int, d int, rid long"))
    near = {frozenset((i, j)) for a, i in ids.items() for b, j in ids.items()
            if a[:2] != b[:2] and all(abs(p - q) <= 1 for p, q in zip(a, b))}
    got = [frozenset(r) for r in links.collect()]
    assert len(got) == len(near) and set(got) == near
    assert plan_text(links).count("Exchange hashpartitioning") <= 2
