"""Jobs over detections, climate layers and raw sampling responses.

Each public function takes a session and the folder holding the tables and
returns a DataFrame; ``*_SQL`` constants state exact results in SQL over the
tables (as views under their names).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firelens.grid import FIRST_YEAR, LAST_YEAR, month_calendar, tile_counts
from firelens.operators import climate, components, composite, raster
from firelens.operators import detections as det
from firelens.plans.extraction import (CALENDAR_SQL, FIRE_COMPOSITE_SQL, FIRST_EDITION_SQL, NDVI_COMPOSITE_SQL,
                                       PENDING_MONTHS_SQL, WEATHER_COMPOSITE_SQL, _WCELL, _pixels, load_layers, sample_rows)
from firelens.session import ensure_checkpoint_dir, new_output_dir
from firelens.sources import ledger as ledger_ops
from firelens.sources import responses as resp
from firelens.sources.layers import load_table
from firelens.sources.samples_store import write_month_partitions

# Detections ingested at or after this instant count as late (2025-07-01 00:00:00 UTC).
LATE_CUTOFF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def _micros(t: dt.datetime) -> int:
    return int((t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds()) * 1_000_000


# ----------------------------------------------------------------------------------------------
# Reference SQL.

_NAN = "lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan')"
_FLAG = f"CASE WHEN t21 > 325e0 AND NOT ({_NAN.format(c='t21')}) THEN 1 ELSE 0 END"

FIRE_OBS_INGEST_SQL = rf"""
WITH n AS (
  SELECT detection_id, x, y, obs_date, acq_time,
         upper(substr(lower(regexp_replace(satellite, '^\s+|\s+$', '', 'g')), 1, 1))
           || substr(lower(regexp_replace(satellite, '^\s+|\s+$', '', 'g')), 2) AS satellite,
         CASE WHEN {_NAN.format(c='t21')} THEN NULL ELSE t21 END AS t21, confidence, ingested_at
  FROM fire_obs),
v AS (
  SELECT * FROM n
  WHERE date_diff('day', DATE '1970-01-01', obs_date) = floor(epoch_us(acq_time) / 86400000000e0)
    AND ingested_at >= acq_time
    AND (confidence IS NULL OR confidence BETWEEN 0 AND 100))
SELECT detection_id, x, y, obs_date, acq_time, satellite, t21, confidence, ingested_at FROM v
QUALIFY row_number() OVER (PARTITION BY x, y, acq_time, satellite, t21, confidence
                           ORDER BY ingested_at, detection_id) = 1
"""

PERIOD_STAMP_SQL = """
SELECT detection_id, CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month,
       strftime(obs_date, '%Y-%m') AS period
FROM fire_obs
"""

_DAILY_WEATHER_SQL = f"""
SELECT DISTINCT x, y, obs_date,
       {", ".join(f"CASE WHEN {_NAN.format(c=b)} THEN NULL ELSE {b} END AS {b}"
                  for b in ("temperature", "precipitation", "wind_u", "wind_v"))}
FROM weather_obs
"""

DETECTION_WEATHER_SQL = f"""
WITH w AS ({_DAILY_WEATHER_SQL})
SELECT f.detection_id, f.obs_date, w.temperature, w.precipitation, w.wind_u, w.wind_v
FROM fire_obs f
LEFT JOIN w ON w.x = {_WCELL.format(c='f.x')} AND w.y = {_WCELL.format(c='f.y')} AND w.obs_date = f.obs_date
"""

PERSISTENT_HOT_SPOTS_SQL = f"""
WITH m AS (SELECT x, y, year(obs_date) AS yy, MAX({_FLAG}) AS fire, COUNT(*) AS n
           FROM fire_obs GROUP BY x, y, year(obs_date), month(obs_date)),
p AS (SELECT x, y, CAST(SUM(CASE WHEN fire = 1 AND yy BETWEEN 2002 AND 2025 THEN 1 ELSE 0 END) AS BIGINT) AS fire_months,
             CAST(SUM(n) AS BIGINT) AS detections FROM m GROUP BY x, y)
SELECT x, y, fire_months, fire_months / 288e0 AS share, detections FROM p WHERE fire_months / 288e0 >= 0.5e0
"""

LATE_FIRE_MONTHS_SQL = f"""
WITH r AS (SELECT x, y, year(obs_date) AS yy, month(obs_date) AS mm, {_FLAG} AS flag,
                  epoch_us(ingested_at) < {_micros(LATE_CUTOFF)} AS early FROM fire_obs),
p AS (SELECT yy, mm, MAX(flag) AS after, MAX(CASE WHEN early THEN flag END) AS before,
             COUNT(*) FILTER (WHERE NOT early) AS late FROM r GROUP BY x, y, yy, mm),
g AS (SELECT yy, mm, COUNT(*) FILTER (WHERE before IS NULL OR before <> after) AS changed_pixels,
             CAST(SUM(late) AS BIGINT) AS late_rows FROM p GROUP BY yy, mm)
SELECT printf('%04d-%02d', yy, mm) AS period, changed_pixels, late_rows FROM g WHERE changed_pixels > 0
"""

NDVI_ANOMALY_SQL = f"""
SELECT x, y, year, month, ndvi, ndvi - AVG(ndvi) OVER (PARTITION BY x, y, month) AS anomaly
FROM ({NDVI_COMPOSITE_SQL}) n WHERE ndvi <> -9999e0
"""

WEATHER_CLIMATOLOGY_SQL = f"""
SELECT x, y, month,
       AVG(NULLIF(temperature, -9999e0)) AS temperature, AVG(NULLIF(precipitation, -9999e0)) AS precipitation,
       AVG(NULLIF(wind_u, -9999e0)) AS wind_u, AVG(NULLIF(wind_v, -9999e0)) AS wind_v,
       COUNT(NULLIF(temperature, -9999e0)) AS years
FROM ({WEATHER_COMPOSITE_SQL}) w GROUP BY x, y, month
"""

DRY_SPELLS_SQL = f"""
WITH d AS ({_DAILY_WEATHER_SQL}),
cy AS (SELECT DISTINCT x, y, CAST(year(obs_date) AS INT) AS year FROM d),
dry AS (SELECT x, y, CAST(year(obs_date) AS INT) AS year, obs_date FROM d WHERE precipitation < 0.001e0),
g AS (SELECT x, y, year, obs_date,
             date_diff('day', DATE '1970-01-01', obs_date)
               - row_number() OVER (PARTITION BY x, y, year ORDER BY obs_date) AS grp FROM dry),
r AS (SELECT x, y, year, COUNT(*) AS len, MIN(obs_date) AS start FROM g GROUP BY x, y, year, grp),
b AS (SELECT x, y, year, MAX(len) AS m FROM r GROUP BY x, y, year),
s AS (SELECT r.x, r.y, r.year, b.m, MIN(r.start) AS start FROM r JOIN b USING (x, y, year)
      WHERE r.len = b.m GROUP BY r.x, r.y, r.year, b.m)
SELECT cy.x, cy.y, cy.year, CAST(COALESCE(s.m, 0) AS INT) AS longest_dry_run, s.start AS run_start
FROM cy LEFT JOIN s USING (x, y, year)
"""

# Brute force over the dense pixel-month table: every target pixel in every calendar month.
FIRE_SEASON_PROFILE_SQL = f"""
WITH cal AS ({CALENDAR_SQL}),
px AS (SELECT DISTINCT x, y FROM elevation_px),
lc AS ({FIRST_EDITION_SQL}),
pc AS (SELECT px.x, px.y, lc.land_cover FROM px LEFT JOIN lc ON lc.x = 2 * px.x + 1 AND lc.y = 2 * px.y + 1),
f AS ({FIRE_COMPOSITE_SQL})
SELECT pc.land_cover, cal.month, COUNT(*) AS pixel_months, CAST(SUM(COALESCE(f.fire, 0)) AS BIGINT) AS fire_months,
       SUM(COALESCE(f.fire, 0)) / COUNT(*) AS fire_share
FROM pc CROSS JOIN cal
LEFT JOIN f ON f.x = pc.x AND f.y = pc.y AND f.year = cal.year AND f.month = cal.month
GROUP BY pc.land_cover, cal.month
"""

_USABLE = ("status = 200 AND body IS NOT NULL AND json_valid(body) "
           "AND json_extract_string(body, '$.type') = 'FeatureCollection' "
           "AND json_type(json_extract(body, '$.features')) = 'ARRAY'")

_WINNERS_SQL = f"""
SELECT * FROM (SELECT response_id, tile_id, period, fetched_at, body,
                      CASE WHEN {_USABLE} THEN true ELSE false END AS usable FROM sample_responses) a
WHERE usable
QUALIFY row_number() OVER (PARTITION BY tile_id, period ORDER BY fetched_at DESC, response_id DESC) = 1
"""

_PROPS = ", ".join(
    (f"CAST(CAST(json_extract_string(feat, '$.properties.{p}') AS DOUBLE) AS INT) AS {c}"
     if c in resp.INTEGER_COLUMNS else f"CAST(json_extract_string(feat, '$.properties.{p}') AS DOUBLE) AS {c}")
    for p, c in resp.PROPERTY_COLUMNS)

RESPONSES_TO_SAMPLES_SQL = f"""
WITH w AS ({_WINNERS_SQL}),
f AS (SELECT w.tile_id, w.period, CAST(u.i AS INT) AS feature_index,
             json_extract(w.body, '$.features[' || u.i || ']') AS feat
      FROM w, LATERAL (SELECT unnest(range(0, CAST(json_array_length(json_extract(w.body, '$.features')) AS BIGINT))) AS i) u)
SELECT tile_id, period, CAST(substr(period, 1, 4) AS INT) AS year, CAST(substr(period, 6, 2) AS INT) AS month,
       feature_index,
       CAST(json_extract_string(feat, '$.geometry.coordinates[0]') AS DOUBLE) AS longitude,
       CAST(json_extract_string(feat, '$.geometry.coordinates[1]') AS DOUBLE) AS latitude,
       {_PROPS}
FROM f
"""

RESPONSE_RETRY_AUDIT_SQL = f"""
WITH w AS ({_WINNERS_SQL})
SELECT r.tile_id, r.period, COUNT(*) AS attempts, COUNT(*) FILTER (WHERE r.status <> 200) AS failures,
       bool_or(r.status = 200) AS succeeded,
       CAST(COALESCE(MAX(json_array_length(json_extract(w.body, '$.features'))), 0) AS BIGINT) AS features
FROM sample_responses r
LEFT JOIN w ON w.tile_id = r.tile_id AND w.period = r.period AND w.response_id = r.response_id
GROUP BY r.tile_id, r.period
"""

EXTRACTION_GAPS_SQL = f"""
WITH e AS (SELECT CAST(t AS INT) AS tile_id, period FROM ({CALENDAR_SQL}) c, range(0, 48) r(t)),
s AS (SELECT tile_id, period, COUNT(*) AS attempts, arg_max(status, ROW(fetched_at, response_id)) AS last_status,
             COUNT(*) FILTER (WHERE {_USABLE}) AS usable FROM sample_responses GROUP BY tile_id, period)
SELECT e.tile_id, e.period, COALESCE(s.attempts, 0) AS attempts, s.last_status,
       e.period NOT IN (SELECT period FROM ({PENDING_MONTHS_SQL}) p) AS recorded_done
FROM e LEFT JOIN s USING (tile_id, period) WHERE COALESCE(s.usable, 0) = 0
"""

# ----------------------------------------------------------------------------------------------
# Jobs.


def _fire_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "fire_obs")


def fire_obs_ingest(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Validated, normalised and deduplicated detections; rejected rows are written to a quarantine table."""
    kept, quarantine = det.ingest_detections(_fire_obs(spark, data_dir))
    quarantine.write.mode("overwrite").parquet(quarantine_dir or new_output_dir(spark, "fire-obs-quarantine"))
    return kept


def period_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month and period label of every detection."""
    return det.period_stamp(_fire_obs(spark, data_dir))


def detection_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-day weather of the covering cell for every detection."""
    return det.detection_weather(_fire_obs(spark, data_dir), load_table(spark, data_dir, "weather_obs"))


def detection_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ingestion-delay quantiles per satellite."""
    return det.latency_quantiles(_fire_obs(spark, data_dir))


def burned_pixels_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct burning pixels and exact hot detections per year."""
    return det.burned_pixels_approx(_fire_obs(spark, data_dir))


def persistent_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pixels burning in at least half of the calendar months."""
    return det.persistent_hot_spots(_fire_obs(spark, data_dir))


def late_fire_months(spark: SparkSession, data_dir: str, store: str | None = None,
                     cutoff: dt.datetime = LATE_CUTOFF) -> DataFrame:
    """Months whose fire labels change after the cutoff; their sample partitions are rebuilt in ``store``.

    Only the changed months are rebuilt (dynamic partition overwrite), so the
    other months of an existing sample table are left untouched.
    """
    layers = load_layers(spark, data_dir)
    # The report is tiny (at most one row per month) and is both read here and returned; the checkpoint
    # keeps the detection table from being aggregated a second time.
    ensure_checkpoint_dir(spark)
    report = det.late_fire_months(layers.fire_obs, _micros(cutoff)).checkpoint(eager=True)
    # The changed months are a calendar-bounded list; it schedules the rebuild.
    months = [(r["year"], r["month"]) for r in report.select("year", "month").collect()]
    if months:
        write_month_partitions(sample_rows(layers, sorted(months)),
                               f"{store or new_output_dir(spark, 'late-rebuild')}/samples", months)
    return report.drop("year", "month")


def ndvi_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly NDVI anomaly against the pixel's calendar-month mean."""
    return climate.ndvi_anomaly(composite.ndvi_composite(load_table(spark, data_dir, "veg_obs")))


def weather_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-term monthly weather normals per cell."""
    return climate.weather_climatology(composite.weather_composite(load_table(spark, data_dir, "weather_obs")))


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest dry-day run per weather cell and year."""
    return climate.dry_spells(load_table(spark, data_dir, "weather_obs"))


def fire_season_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of pixel-months with fire per land-cover class and calendar month, 2002..2025.

    The seasonality check for the sample table: the same label the samples
    carry (any detection above 325 K in the month), counted over every target
    pixel rather than the sampled ones.
    """
    layers = load_layers(spark, data_dir)
    classes = raster.pixel_land_cover(_pixels(layers), layers.landcover_px)
    detections = composite.date_filter(layers.fire_obs, f"{FIRST_YEAR}-01-01", f"{LAST_YEAR + 1}-01-01")
    return climate.fire_season_profile(composite.fire_composite(detections), classes,
                                       range(FIRST_YEAR, LAST_YEAR + 1))


def burned_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """8-connected clusters of fire pixels per month."""
    return components.burned_clusters(_fire_obs(spark, data_dir))


def fire_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fire events linked across neighbouring pixels and consecutive days."""
    return components.fire_events(_fire_obs(spark, data_dir))


def responses_to_samples(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Sample rows flattened from the newest usable response per tile and month; bad bodies quarantined."""
    rows, quarantine = resp.responses_to_samples(load_table(spark, data_dir, "sample_responses"))
    quarantine.write.mode("overwrite").parquet(quarantine_dir or new_output_dir(spark, "response-quarantine"))
    return rows


def response_retry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, failures, success and delivered features per tile and month."""
    return resp.retry_audit(load_table(spark, data_dir, "sample_responses"))



def extraction_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tile and month that the extraction still owes, also where the ledger records the month as done.

    A month is recorded as done when its batch ends, whatever became of its single requests.
    """
    nx, ny = tile_counts()
    calendar = month_calendar(spark)
    done = ledger_ops.done_months(load_table(spark, data_dir, "extract_ledger")).withColumn("recorded_done", F.lit(True))
    months = calendar.join(done, "period", "left").select("period", F.coalesce("recorded_done", F.lit(False)).alias("recorded_done"))
    expected = months.select(F.explode(F.sequence(F.lit(0), F.lit(nx * ny - 1))).alias("tile_id"), "period", "recorded_done")
    return resp.undelivered(expected, load_table(spark, data_dir, "sample_responses")).select(
        "tile_id", "period", "attempts", "last_status", "recorded_done")
