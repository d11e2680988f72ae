"""Jobs over the extracted sample table: cleaning, balance, audits, splits, baseline scoring and risk maps.

Each public function takes a session and the folder holding the tables and
returns a DataFrame. ``*_SQL`` constants state the same result in SQL over the
tables (as views under their names) where the result is fully determined.

The "baseline" jobs score rows with the climatological fire share of their
land-cover class and calendar month (see ``metrics.climatology_score``): a
model-free baseline that every metric and map can be checked against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firelens.grid import POINTS_PER_TILE, inside_box, tile_id_of
from firelens.operators import metrics, risk
from firelens.operators import samples as ops
from firelens.operators.sampling import oversample as oversample_rows
from firelens.operators.sampling import seeded_shuffle as shuffle_rows
from firelens.operators.sampling import spatial_holdout_split as spatial_split
from firelens.operators.sampling import train_test_split as split_rows
from firelens.session import new_output_dir
from firelens.sources.csv_io import read_csv, write_csv
from firelens.sources.layers import load_table

ROW_ID = ("period", "longitude", "latitude", "fire")


def raw_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sample table as the extraction wrote it (NaN kept, sentinels kept)."""
    return load_table(spark, data_dir, "fire_samples")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.clean_samples(raw_samples(spark, data_dir))


# ----------------------------------------------------------------------------------------------
# Reference SQL.

# NaN test written so that DuckDB cannot turn it into a Parquet statistics filter (which skips NaN).
_IS_NAN = "lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan')"
_DOUBLE_FEATURES = ("ndvi", "temperature", "precipitation", "wind_u", "wind_v", "slope")
_INT_FEATURES = ("elevation", "land_cover")
_CLEAN_WHERE = " AND ".join(
    ["fire IS NOT NULL"]
    + [f"{c} IS NOT NULL AND NOT ({_IS_NAN.format(c=c)}) AND {c} <> -9999e0" for c in _DOUBLE_FEATURES]
    + [f"{c} IS NOT NULL AND {c} <> -9999" for c in _INT_FEATURES])

CLEAN_SAMPLES_SQL = f"""
SELECT {", ".join(ops.CLEAN_COLUMNS)} FROM fire_samples WHERE {_CLEAN_WHERE}
"""

DATASET_SUMMARY_SQL = f"""
SELECT 'raw' AS dataset, COUNT(*) AS rows, CAST(16 AS INT) AS columns,
       'system_index,fire,ndvi,temperature,precipitation,wind_u,wind_v,elevation,slope,land_cover,longitude,latitude,year,month,period,geo' AS column_names
FROM fire_samples
UNION ALL
SELECT 'clean', COUNT(*), CAST(14 AS INT), '{",".join(ops.CLEAN_COLUMNS)}' FROM ({CLEAN_SAMPLES_SQL}) c
"""

CLASS_COUNTS_SQL = f"""
WITH c AS ({CLEAN_SAMPLES_SQL})
SELECT CAST(v.f AS INT) AS fire, (SELECT COUNT(*) FROM c WHERE c.fire = v.f) AS rows
FROM (VALUES (0), (1)) v(f)
"""

CLASS_WEIGHTS_SQL = f"""
WITH c AS ({CLEAN_SAMPLES_SQL})
SELECT fire, COUNT(*) AS rows, (SELECT COUNT(*) FROM c) / (2e0 * COUNT(*)) AS weight FROM c GROUP BY fire
"""

ROW_WEIGHTS_SQL = f"""
WITH c AS ({CLEAN_SAMPLES_SQL}), w AS ({CLASS_WEIGHTS_SQL})
SELECT c.period, c.longitude, c.latitude, c.fire, w.weight FROM c JOIN w ON w.fire = c.fire
"""

MONTHLY_TOTALS_SQL = """
SELECT period, rows, fires, CAST(SUM(rows) OVER (ORDER BY period) AS BIGINT) AS cumulative_rows
FROM (SELECT period, COUNT(*) AS rows, CAST(SUM(fire) AS BIGINT) AS fires FROM fire_samples GROUP BY period) p
"""

SAMPLES_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"COUNT(*) FILTER (WHERE {c} = -9999) AS sentinels, "
    + (f"COUNT(*) FILTER (WHERE {_IS_NAN.format(c=c)}) AS nans " if c not in ("fire", "elevation", "land_cover")
       else "CAST(0 AS BIGINT) AS nans ")
    + "FROM fire_samples"
    for c in ops.NUMERIC_SAMPLE_COLUMNS)

_ALL_SAMPLE_COLUMNS = ("system_index, fire, ndvi, temperature, precipitation, wind_u, wind_v, elevation, slope, "
                       "land_cover, longitude, latitude, year, month, period, geo")

SAMPLE_DUPLICATES_AUDIT_SQL = f"""
WITH g AS (SELECT period, COUNT(*) AS n FROM fire_samples GROUP BY {_ALL_SAMPLE_COLUMNS})
SELECT period, CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) AS distinct_rows, CAST(SUM(n) - COUNT(*) AS BIGINT) AS repeated
FROM g GROUP BY period HAVING SUM(n) > COUNT(*)
"""

FIRE_RATE_BY_LANDCOVER_SQL = f"""
SELECT land_cover, month, COUNT(*) AS rows, CAST(SUM(fire) AS BIGINT) AS fires, SUM(fire) / COUNT(*) AS rate
FROM ({CLEAN_SAMPLES_SQL}) c GROUP BY land_cover, month
"""

FEATURE_DRIFT_BY_YEAR_SQL = "\nUNION ALL\n".join(
    f"SELECT year, '{f}' AS feature, COUNT(*) AS rows, AVG(CAST({f} AS DOUBLE)) AS mean, "
    f"STDDEV_SAMP(CAST({f} AS DOUBLE)) AS stddev, MIN(CAST({f} AS DOUBLE)) AS min, MAX(CAST({f} AS DOUBLE)) AS max "
    f"FROM ({CLEAN_SAMPLES_SQL}) c GROUP BY year"
    for f in ops.FEATURES)

FEATURE_MATRIX_SQL = f"""
SELECT [{", ".join(f"CAST({f} AS FLOAT)" for f in ops.FEATURES)}] AS features, fire AS label, longitude, latitude
FROM ({CLEAN_SAMPLES_SQL}) c
"""

SCENARIO_OVERRIDE_SQL = f"""
SELECT s.scenario_id, c.longitude, c.latitude, c.ndvi,
       COALESCE(s.temperature, c.temperature) AS temperature,
       COALESCE(s.precipitation, c.precipitation) AS precipitation,
       COALESCE(s.wind_u, c.wind_u) AS wind_u, COALESCE(s.wind_v, c.wind_v) AS wind_v,
       c.elevation, c.slope, c.land_cover
FROM risk_scenarios s CROSS JOIN ({CLEAN_SAMPLES_SQL}) c
"""

_BASELINE_SQL = f"""
WITH c AS ({CLEAN_SAMPLES_SQL}),
r AS (SELECT land_cover, month, AVG(CAST(fire AS DOUBLE)) AS score FROM c GROUP BY land_cover, month)
SELECT c.*, r.score, CASE WHEN r.score >= 0.1e0 THEN 1 ELSE 0 END AS prediction
FROM c JOIN r ON r.land_cover = c.land_cover AND r.month = c.month
"""

_CONFUSION_SQL = f"""
SELECT COUNT(*) FILTER (WHERE fire = 1 AND prediction = 1) AS tp,
       COUNT(*) FILTER (WHERE fire = 0 AND prediction = 1) AS fp,
       COUNT(*) FILTER (WHERE fire = 1 AND prediction = 0) AS fn,
       COUNT(*) FILTER (WHERE fire = 0 AND prediction = 0) AS tn
FROM ({_BASELINE_SQL}) b
"""

F1_BINARY_SQL = f"""
SELECT tp, fp, fn, tn,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0e0 ELSE 2e0 * tp / (2 * tp + fp + fn) END AS f1
FROM ({_CONFUSION_SQL}) k
"""

ROC_AUC_SQL = f"""
WITH b AS ({_BASELINE_SQL}),
g AS (SELECT score, COUNT(*) FILTER (WHERE fire = 1) AS pos, COUNT(*) FILTER (WHERE fire = 0) AS neg
      FROM b GROUP BY score),
cum AS (SELECT score, pos, neg,
               COALESCE(SUM(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
        FROM g),
t AS (SELECT SUM(pos) AS p, SUM(neg) AS n, SUM(pos * (below + 0.5e0 * neg)) AS num FROM cum),
k AS ({_CONFUSION_SQL})
SELECT CASE WHEN t.p > 0 AND t.n > 0 THEN t.num / (t.p * t.n) END AS auc,
       CASE WHEN t.p > 0 AND t.n > 0 THEN (k.tp / (k.tp + k.fn) + k.tn / (k.tn + k.fp)) / 2e0 END AS auc_hard
FROM t, k
"""

CLASS_REPORT_SQL = f"""
WITH k AS ({_CONFUSION_SQL}),
m AS (SELECT
        CASE WHEN tn + fn = 0 THEN 0e0 ELSE tn / (tn + fn) END AS p0,
        CASE WHEN tn + fp = 0 THEN 0e0 ELSE tn / (tn + fp) END AS r0,
        CASE WHEN tp + fp = 0 THEN 0e0 ELSE tp / (tp + fp) END AS p1,
        CASE WHEN tp + fn = 0 THEN 0e0 ELSE tp / (tp + fn) END AS r1,
        tn + fp AS s0, tp + fn AS s1, tp + fp + fn + tn AS n,
        CASE WHEN tp + fp + fn + tn = 0 THEN 0e0 ELSE (tp + tn) / (tp + fp + fn + tn) END AS acc
      FROM k),
f AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0e0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
                CASE WHEN p1 + r1 = 0 THEN 0e0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1 FROM m)
SELECT 'no_fire' AS class_name, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT 'fire', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n, (f0 * s0 + f1 * s1) / n,
                 CAST(n AS BIGINT) FROM f
"""

RISK_FILTER_SQL = f"""
SELECT latitude, longitude, score AS fire_probability FROM ({_BASELINE_SQL}) b WHERE score > 0.1e0
"""

RISK_SUMMARY_SQL = f"""
SELECT COUNT(*) AS points, MAX(fire_probability) AS max_probability FROM ({RISK_FILTER_SQL}) r
"""

HEAT_GRID_SQL = f"""
WITH c AS (SELECT CAST(floor((longitude + 92.5e0) / 0.05e0) AS INT) AS cell_x,
                  CAST(floor((latitude - 7e0) / 0.05e0) AS INT) AS cell_y,
                  COUNT(*) AS points, SUM(fire_probability) AS sum_probability,
                  MAX(fire_probability) AS max_probability
           FROM ({RISK_FILTER_SQL}) r WHERE longitude IS NOT NULL AND latitude IS NOT NULL GROUP BY 1, 2),
sm AS (SELECT a.cell_x, a.cell_y,
              SUM((2 - abs(b.cell_x - a.cell_x)) * (2 - abs(b.cell_y - a.cell_y)) * b.sum_probability) AS smoothed
       FROM c a JOIN c b ON abs(b.cell_x - a.cell_x) <= 1 AND abs(b.cell_y - a.cell_y) <= 1
       GROUP BY a.cell_x, a.cell_y)
SELECT c.cell_x, c.cell_y, c.points, c.sum_probability, c.max_probability,
       sm.smoothed / (SELECT MAX(smoothed) FROM sm) AS intensity
FROM c JOIN sm ON sm.cell_x = c.cell_x AND sm.cell_y = c.cell_y
"""

HEAT_BAND_SQL = f"""
SELECT cell_x, cell_y, intensity,
       CASE WHEN intensity <= 0.2e0 THEN 'blue' WHEN intensity <= 0.4e0 THEN 'cyan'
            WHEN intensity <= 0.6e0 THEN 'yellow' WHEN intensity <= 0.8e0 THEN 'orange' ELSE 'red' END AS band
FROM ({HEAT_GRID_SQL}) h
"""

EXPORT_DATASET_SQL = CLEAN_SAMPLES_SQL

SAMPLE_YIELD_BY_TILE_SQL = """
SELECT CASE WHEN longitude BETWEEN -92.5e0 AND -77e0 AND latitude BETWEEN 7e0 AND 18.5e0
            THEN CAST(LEAST(floor((longitude + 92.5e0) / 2e0), 7) * 6 + LEAST(floor((latitude - 7e0) / 2e0), 5) AS INT)
       END AS tile_id,
       period, COUNT(*) AS rows, CAST(SUM(fire) AS BIGINT) AS fires, COUNT(*) / 4500e0 AS yield_share
FROM fire_samples GROUP BY 1, 2
"""

FIRE_WEATHER_PROFILE_SQL = f"""
SELECT fire, month, COUNT(*) AS rows, AVG(ndvi) AS ndvi, AVG(temperature) AS temperature,
       AVG(precipitation) AS precipitation, AVG(sqrt(wind_u * wind_u + wind_v * wind_v)) AS wind_speed
FROM ({CLEAN_SAMPLES_SQL}) c GROUP BY fire, month
"""

# ----------------------------------------------------------------------------------------------
# Jobs.


def clean_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean training dataset."""
    return clean(spark, data_dir)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, column count and column names of the raw and the clean sample table."""
    raw = raw_samples(spark, data_dir)
    return ops.dataset_summary({"raw": raw, "clean": ops.clean_samples(raw)})


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows per fire class, both classes always present."""
    return ops.class_counts(clean(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of the clean dataset."""
    return ops.class_weights(clean(spark, data_dir))


def row_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean row with its class weight."""
    return ops.row_weights(clean(spark, data_dir)).select(*ROW_ID, "weight")


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extraction progress: rows, fires and running row total per sampled month."""
    return ops.monthly_totals(raw_samples(spark, data_dir))


def samples_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, sentinel and NaN counts per numeric column of the raw sample table."""
    return ops.quality_report(raw_samples(spark, data_dir))


def sample_duplicates_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months delivered more than once (whole repeated rows) in the raw sample table."""
    return ops.duplicates_audit(raw_samples(spark, data_dir))


def fire_rate_by_landcover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fire rate of clean samples per land-cover class and calendar month."""
    return ops.fire_rate_by(clean(spark, data_dir), ("land_cover", "month"))


def feature_drift_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean, spread and range of each feature in the clean samples."""
    return ops.feature_drift(clean(spark, data_dir), "year")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Float32 feature vector and integer label per clean row."""
    return ops.feature_vector(clean(spark, data_dir)).select(
        "features", F.col("fire").alias("label"), "longitude", "latitude")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded row-level split of the clean dataset, about one fifth test."""
    return split_rows(clean(spark, data_dir)).select(*ROW_ID, "is_test")


def spatial_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded place-level split: all months of a place on one side."""
    return spatial_split(clean(spark, data_dir)).select(*ROW_ID, "is_test")


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training side of the row-level split, before rebalancing."""
    return split_rows(clean(spark, data_dir)).where(~F.col("is_test")).drop("is_test")


def oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with positives repeated towards a 1:5 class ratio."""
    return oversample_rows(training_rows(spark, data_dir)).select(*ROW_ID, "copy_index")


def seeded_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible permutation rank of the rebalanced training rows."""
    return shuffle_rows(oversample_rows(training_rows(spark, data_dir)), keep=(*ROW_ID, "copy_index"))


def scenario_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every what-if scenario imposed on every clean row."""
    scenarios = load_table(spark, data_dir, "risk_scenarios", nan_as_null=True)
    return risk.expand_scenarios(clean(spark, data_dir), scenarios).select(
        "scenario_id", "longitude", "latitude", *ops.FEATURES)


def baseline_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with the climatological baseline score and prediction."""
    return metrics.climatology_score(clean(spark, data_dir))


def f1_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and class-1 F1 of the baseline predictions."""
    return metrics.f1_binary(baseline_scored(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the baseline score, and of its hard predictions."""
    return metrics.auc_pair(baseline_scored(spark, data_dir), "score")


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the baseline predictions, with averages."""
    return metrics.class_report(baseline_scored(spark, data_dir))


def risk_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places whose baseline fire probability is above 0.1."""
    return risk.risk_filter(baseline_scored(spark, data_dir).withColumnRenamed("score", "fire_probability"))


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and maximum probability of the risk-map places."""
    return risk.risk_summary(risk_filter(spark, data_dir))


def heat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat-map cells of the risk-map places."""
    return risk.heat_grid(risk_filter(spark, data_dir))


def heat_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour band per heat-map cell."""
    return risk.heat_bands(heat_grid(spark, data_dir))


def export_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the clean dataset as headed CSV (replacing earlier output) and reads it back."""
    out_dir = out_dir or new_output_dir(spark, "export")
    rows = clean(spark, data_dir)
    write_csv(rows, out_dir)
    return read_csv(spark, out_dir, rows.schema)


def sample_yield_by_tile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered per tile and month against the 4,500-point ceiling, as extracted (repeats counted).

    The extraction's own expected-count check: a tile whose terrain is
    partly masked yields fewer rows, and a month delivered twice shows a
    share above what its tile can hold. Rows without coordinates, or outside
    the study box, report a NULL tile.
    """
    tile = F.when(inside_box("longitude", "latitude"), tile_id_of("longitude", "latitude"))
    return ops.sample_yield(raw_samples(spark, data_dir), POINTS_PER_TILE, tile)


def fire_weather_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean vegetation and weather at fire and non-fire pixel-months, per calendar month.

    Shows the conditions under which the samples burned, so the what-if
    scenarios imposed on the risk map can be compared with observed fire
    weather.
    """
    return ops.fire_weather_profile(clean(spark, data_dir))
