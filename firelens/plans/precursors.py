"""Jobs on what precedes fire and what follows it, with their results stated in SQL.

The SQL compares every pixel-month and cell-day one by one; the jobs never build those tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firelens.grid import FIRST_YEAR, LAST_YEAR
from firelens.operators import climate, composite, precursors
from firelens.plans.detections import _DAILY_WEATHER_SQL, _FLAG, NDVI_ANOMALY_SQL
from firelens.plans.extraction import _WCELL, EMPTY_MONTH_FILL_SQL
from firelens.sources.layers import load_table

# The years of the two land-cover editions.
EDITIONS = (2020, 2021)

FIRE_RATE_BY_DRY_DAYS_SQL = f"""
WITH w AS (SELECT x, y, obs_date, max(precipitation) AS p FROM ({_DAILY_WEATHER_SQL}) d GROUP BY x, y, obs_date),
dry AS (SELECT x, y, obs_date,
               date_diff('day', DATE '1970-01-01', obs_date) - row_number() OVER (PARTITION BY x, y ORDER BY obs_date) AS run
        FROM w WHERE p < 0.001e0),
run AS (SELECT x, y, obs_date, row_number() OVER (PARTITION BY x, y, run ORDER BY obs_date) AS days FROM dry),
f AS (SELECT {_WCELL.format(c='x')} AS x, {_WCELL.format(c='y')} AS y, obs_date, COUNT(*) AS n
      FROM (SELECT DISTINCT x, y, obs_date FROM fire_obs WHERE {_FLAG} = 1) h GROUP BY 1, 2, 3)
SELECT CAST(COALESCE(run.days, 0) AS INT) AS dry_days, COUNT(*) AS cell_days,
       CAST(COALESCE(SUM(f.n), 0) AS BIGINT) AS fire_pixels, COALESCE(SUM(f.n), 0) / COUNT(*) AS fires_per_cell_day
FROM w
LEFT JOIN run ON run.x = w.x AND run.y = w.y AND run.obs_date = w.obs_date - 1
LEFT JOIN f ON f.x = w.x AND f.y = w.y AND f.obs_date = w.obs_date
WHERE strftime(w.obs_date, '%Y-%m') IN (SELECT strftime(obs_date, '%Y-%m') FROM fire_obs)
GROUP BY 1
"""

NDVI_FIRE_PRECURSOR_SQL = f"""
WITH a AS (SELECT x, y, year * 12 + month AS mi, anomaly FROM ({NDVI_ANOMALY_SQL}) n),
f AS (SELECT x, y, year * 12 + month AS mi, fire FROM ({EMPTY_MONTH_FILL_SQL}) e),
p AS (SELECT lag, f.mi, f.fire, a.anomaly FROM f CROSS JOIN (VALUES (1), (2), (3)) l(lag)
      JOIN a ON a.x = f.x AND a.y = f.y AND a.mi = f.mi - lag),
m AS (SELECT lag, mi, COUNT(*) FILTER (WHERE fire = 1) AS fires, COUNT(*) FILTER (WHERE fire = 0) AS others,
             SUM(anomaly) FILTER (WHERE fire = 1) AS fire_sum, AVG(anomaly) FILTER (WHERE fire = 0) AS control
      FROM p GROUP BY lag, mi),
r AS (SELECT lag, COUNT(*) AS months, CAST(SUM(fires) AS BIGINT) AS fire_pairs, CAST(SUM(others) AS BIGINT) AS other_pairs,
             SUM(fire_sum) / SUM(fires) AS fire_anomaly, SUM(control * fires) / SUM(fires) AS other_anomaly
      FROM m WHERE fires > 0 AND others > 0 GROUP BY lag)
SELECT *, fire_anomaly - other_anomaly AS difference FROM r
"""

BURNED_LANDCOVER_CHANGE_SQL = f"""
WITH h AS (SELECT DISTINCT x, y FROM fire_obs WHERE {_FLAG} = 1 AND year(obs_date) IN (2020, 2021)),
c AS (SELECT h.x IS NOT NULL AS burned, a.land_cover AS from_class, b.land_cover AS to_class
      FROM landcover_px a JOIN landcover_px b ON a.x = b.x AND a.y = b.y AND a.edition = 2020 AND b.edition = 2021
      LEFT JOIN h ON h.x = floor(a.x / 2) AND h.y = floor(a.y / 2)
      WHERE a.land_cover IS NOT NULL AND b.land_cover IS NOT NULL)
SELECT burned, from_class, to_class, COUNT(*) AS pixels,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY burned, from_class) AS share
FROM c GROUP BY burned, from_class, to_class
"""


def fire_rate_by_dry_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fire activity grows with the number of dry days just before, to set warning levels."""
    return precursors.fire_rate_by_dry_days(load_table(spark, data_dir, "fire_obs"), load_table(spark, data_dir, "weather_obs"))


def ndvi_fire_precursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether vegetation was drier than usual one to three months before fires."""
    anomalies = climate.ndvi_anomaly(composite.ndvi_composite(load_table(spark, data_dir, "veg_obs")))
    return precursors.ndvi_before_fire(
        load_table(spark, data_dir, "elevation_px").select("x", "y"), composite.fire_composite(load_table(spark, data_dir, "fire_obs")),
        anomalies, range(FIRST_YEAR, LAST_YEAR + 1))


def burned_landcover_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which land-cover classes turned into which between the two editions, where it burned and elsewhere."""
    return precursors.landcover_change(load_table(spark, data_dir, "fire_obs"), load_table(spark, data_dir, "landcover_px"), *EDITIONS)
