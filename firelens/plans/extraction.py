"""Extraction jobs: from raster layers to the monthly sample table.

Each public function takes a session and the folder holding the tables
(``<name>.parquet``) and returns a DataFrame. Jobs that persist data write
below the session's output root (see ``firelens.session``).

The ``*_SQL`` constants state the same results in plain SQL over the tables
(registered as views under their names); tests run them on DuckDB and compare.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firelens import grid
from firelens.grid import (BOX, FIRST_YEAR, LAST_YEAR, POINTS_PER_TILE, calendar_months, month_calendar,
                           with_pixel_coords)
from firelens.operators import composite, history, pyramid, raster
from firelens.session import ensure_checkpoint_dir, new_output_dir
from firelens.sources import ledger as ledger_ops
from firelens.sources.layers import layer_scan_report, load_table
from firelens.sources.samples_store import read_if_present, read_months, read_sample_table, write_month_partitions

# Query rectangle of the bbox_pixels report: lon -92.2..-90.5, lat 7.5..9.0, bounds inclusive.
BBOX_QUERY = (-92.2, 7.5, -90.5, 9.0)
# Points kept per tile in the tile_sample report.
TILE_SAMPLE_N = 5
SEED = 42


@dataclass
class Layers:
    fire_obs: DataFrame
    veg_obs: DataFrame
    weather_obs: DataFrame
    elevation_px: DataFrame
    landcover_px: DataFrame


def load_layers(spark: SparkSession, data_dir: str) -> Layers:
    """Reads the five raster layers with their declared schemas (NaN read as NULL)."""
    return Layers(*[load_table(spark, data_dir, n) for n in
                    ("fire_obs", "veg_obs", "weather_obs", "elevation_px", "landcover_px")])


def _pixels(layers: Layers) -> DataFrame:
    return layers.elevation_px.select("x", "y").distinct()


# ----------------------------------------------------------------------------------------------
# Reference SQL pieces (DuckDB dialect; literals typed as DOUBLE with e-notation).

CALENDAR_SQL = """
SELECT CAST(y AS INT) AS year, CAST(m AS INT) AS month, printf('%04d-%02d', y, m) AS period
FROM range(2002, 2026) t(y), range(1, 13) s(m)
"""

FIRE_COMPOSITE_SQL = """
SELECT x, y, CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month,
       CAST(MAX(CASE WHEN t21 > 325e0 AND lower(CAST(t21 AS VARCHAR)) NOT IN ('nan', '-nan') THEN 1 ELSE 0 END) AS INT) AS fire
FROM fire_obs GROUP BY 1, 2, 3, 4
"""

NDVI_COMPOSITE_SQL = """
SELECT x, y, CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month,
       COALESCE(AVG(ndvi_raw) * 0.0001e0, -9999e0) AS ndvi, COUNT(ndvi_raw) AS n_images
FROM (SELECT DISTINCT x, y, obs_date, ndvi_raw FROM veg_obs) v GROUP BY 1, 2, 3, 4
"""

_NN = "CASE WHEN lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE {c} END AS {c}"

WEATHER_COMPOSITE_SQL = f"""
SELECT x, y, CAST(year(obs_date) AS INT) AS year, CAST(month(obs_date) AS INT) AS month,
       COALESCE(AVG(temperature), -9999e0) AS temperature,
       COALESCE(AVG(precipitation), -9999e0) AS precipitation,
       COALESCE(AVG(wind_u), -9999e0) AS wind_u,
       COALESCE(AVG(wind_v), -9999e0) AS wind_v
FROM (SELECT DISTINCT x, y, obs_date, {_NN.format(c='temperature')}, {_NN.format(c='precipitation')},
             {_NN.format(c='wind_u')}, {_NN.format(c='wind_v')} FROM weather_obs) w
GROUP BY 1, 2, 3, 4
"""

MONTH_COVERAGE_SQL = f"""
WITH cal AS ({CALENDAR_SQL}),
lay AS (SELECT 'fire' AS layer, obs_date FROM fire_obs
        UNION ALL SELECT 'vegetation', obs_date FROM veg_obs
        UNION ALL SELECT 'weather', obs_date FROM weather_obs),
per AS (SELECT layer, year(obs_date) AS y, month(obs_date) AS m, COUNT(DISTINCT obs_date) AS images
        FROM lay GROUP BY 1, 2, 3),
names AS (SELECT * FROM (VALUES ('fire'), ('vegetation'), ('weather')) v(layer))
SELECT n.layer, c.period, CAST(COALESCE(p.images, 0) AS BIGINT) AS images,
       COALESCE(p.images, 0) > 0 AS has_images
FROM names n CROSS JOIN cal c
LEFT JOIN per p ON p.layer = n.layer AND p.y = c.year AND p.m = c.month
"""

TERRAIN_SLOPE_SQL = """
SELECT p.x, p.y, p.elevation,
       CASE WHEN p.elevation IS NOT NULL THEN degrees(atan(sqrt(
           power((e.elevation - w.elevation) / (2e0 * (0.008983e0 * 111320e0)
                 * cos(radians(7e0 + (p.y + 0.5e0) * 0.008983e0))), 2)
         + power((n.elevation - s.elevation) / (2e0 * (0.008983e0 * 111320e0)), 2)))) END AS slope
FROM elevation_px p
LEFT JOIN elevation_px e ON e.x = p.x + 1 AND e.y = p.y
LEFT JOIN elevation_px w ON w.x = p.x - 1 AND w.y = p.y
LEFT JOIN elevation_px n ON n.x = p.x AND n.y = p.y + 1
LEFT JOIN elevation_px s ON s.x = p.x AND s.y = p.y - 1
"""

FIRST_EDITION_SQL = """
SELECT x, y, land_cover FROM landcover_px WHERE edition = (SELECT MIN(edition) FROM landcover_px)
"""

_WCELL = "CAST(floor((({c} + 0.5e0) * 0.008983e0) / 0.1e0) AS INT)"

GRID_ALIGN_SQL = f"""
WITH lc AS ({FIRST_EDITION_SQL}),
cells AS (SELECT DISTINCT x, y FROM weather_obs),
px AS (SELECT x, y, {_WCELL.format(c='x')} AS weather_x, {_WCELL.format(c='y')} AS weather_y FROM elevation_px)
SELECT px.x, px.y, px.weather_x, px.weather_y, c.x IS NOT NULL AS has_weather, lc.land_cover
FROM px
LEFT JOIN cells c ON c.x = px.weather_x AND c.y = px.weather_y
LEFT JOIN lc ON lc.x = 2 * px.x + 1 AND lc.y = 2 * px.y + 1
"""

EMPTY_MONTH_FILL_SQL = f"""
WITH cal AS ({CALENDAR_SQL}),
px AS (SELECT DISTINCT x, y FROM elevation_px),
f AS ({FIRE_COMPOSITE_SQL}),
n AS ({NDVI_COMPOSITE_SQL})
SELECT px.x, px.y, cal.year, cal.month, COALESCE(f.fire, 0) AS fire, COALESCE(n.ndvi, -9999e0) AS ndvi
FROM px CROSS JOIN cal
LEFT JOIN f ON f.x = px.x AND f.y = px.y AND f.year = cal.year AND f.month = cal.month
LEFT JOIN n ON n.x = px.x AND n.y = px.y AND n.year = cal.year AND n.month = cal.month
"""

BAND_STACK_SQL = f"""
WITH cal AS ({CALENDAR_SQL}),
px AS (SELECT DISTINCT x, y FROM elevation_px),
f AS ({FIRE_COMPOSITE_SQL}),
n AS ({NDVI_COMPOSITE_SQL}),
w AS ({WEATHER_COMPOSITE_SQL}),
sl AS ({TERRAIN_SLOPE_SQL}),
lc AS ({FIRST_EDITION_SQL})
SELECT px.x, px.y, cal.year, cal.month,
       COALESCE(f.fire, 0) AS fire, COALESCE(n.ndvi, -9999e0) AS ndvi,
       COALESCE(w.temperature, -9999e0) AS temperature, COALESCE(w.precipitation, -9999e0) AS precipitation,
       COALESCE(w.wind_u, -9999e0) AS wind_u, COALESCE(w.wind_v, -9999e0) AS wind_v,
       sl.elevation, sl.slope, lc.land_cover
FROM px CROSS JOIN cal
LEFT JOIN f ON f.x = px.x AND f.y = px.y AND f.year = cal.year AND f.month = cal.month
LEFT JOIN n ON n.x = px.x AND n.y = px.y AND n.year = cal.year AND n.month = cal.month
LEFT JOIN w ON w.x = {_WCELL.format(c='px.x')} AND w.y = {_WCELL.format(c='px.y')}
           AND w.year = cal.year AND w.month = cal.month
LEFT JOIN sl ON sl.x = px.x AND sl.y = px.y
LEFT JOIN lc ON lc.x = 2 * px.x + 1 AND lc.y = 2 * px.y + 1
"""

DROP_MASKED_SQL = f"""
SELECT * FROM ({BAND_STACK_SQL}) b
WHERE elevation IS NOT NULL AND slope IS NOT NULL AND land_cover IS NOT NULL
"""

BUILD_SAMPLES_SQL = f"""
SELECT x, y, year, month, printf('%04d-%02d', year, month) AS period, fire, ndvi, temperature, precipitation,
       wind_u, wind_v, elevation, slope, land_cover,
       -92.5e0 + (x + 0.5e0) * 0.008983e0 AS longitude, 7e0 + (y + 0.5e0) * 0.008983e0 AS latitude
FROM ({DROP_MASKED_SQL}) d
"""

PIXEL_COORDS_SQL = """
SELECT x, y, -92.5e0 + (x + 0.5e0) * 0.008983e0 AS longitude, 7e0 + (y + 0.5e0) * 0.008983e0 AS latitude
FROM elevation_px
"""

BBOX_PIXELS_SQL = f"""
SELECT x, y, elevation FROM elevation_px
WHERE -92.5e0 + (x + 0.5e0) * 0.008983e0 BETWEEN -92.2e0 AND -90.5e0
  AND 7e0 + (y + 0.5e0) * 0.008983e0 BETWEEN 7.5e0 AND 9e0
"""

TILE_ASSIGN_SQL = """
SELECT x, y, CAST(LEAST(floor((lon + 92.5e0) / 2e0), 7) * 6 + LEAST(floor((lat - 7e0) / 2e0), 5) AS INT) AS tile_id
FROM (SELECT x, y, -92.5e0 + (x + 0.5e0) * 0.008983e0 AS lon, 7e0 + (y + 0.5e0) * 0.008983e0 AS lat
      FROM elevation_px) p
WHERE lon BETWEEN -92.5e0 AND -77e0 AND lat BETWEEN 7e0 AND 18.5e0
"""

_LEDGER_NORM = r"""
SELECT line_no, regexp_replace(period, '^\s+|\s+$', '', 'g') AS period, COALESCE(status, 'done') AS status,
       written_at
FROM extract_ledger
"""

PENDING_MONTHS_SQL = f"""
WITH cal AS ({CALENDAR_SQL}),
done AS (SELECT DISTINCT period FROM ({_LEDGER_NORM}) l WHERE status = 'done')
SELECT c.period, c.year, c.month, CAST(216000 AS BIGINT) AS max_rows
FROM cal c WHERE c.period NOT IN (SELECT period FROM done)
"""

LEDGER_STATE_SQL = f"""
SELECT period, arg_max(status, line_no) AS status, COUNT(*) AS lines,
       MIN(written_at) AS first_written, MAX(written_at) AS last_written
FROM ({_LEDGER_NORM}) l GROUP BY period
"""

_PYRAMID_MEANS = ", ".join(f"COALESCE(AVG(NULLIF({b}, -9999e0)), -9999e0) AS {b}" for b in ("ndvi", "temperature", "precipitation", "wind_u", "wind_v"))

SAMPLES_PYRAMID_SQL = f"""
WITH c AS (SELECT CAST(level AS INT) AS level, CAST(floor(x / 2 ** level) AS INT) AS cell_x, CAST(floor(y / 2 ** level) AS INT) AS cell_y, s.*
           FROM ({BUILD_SAMPLES_SQL}) s, range(1, 7) l(level)),
k AS (SELECT level, cell_x, cell_y, year, month, land_cover, COUNT(*) AS n FROM c GROUP BY ALL),
m AS (SELECT level, cell_x, cell_y, year, month, land_cover FROM k
      QUALIFY row_number() OVER (PARTITION BY level, cell_x, cell_y, year, month ORDER BY n DESC, land_cover) = 1)
SELECT level, cell_x, cell_y, year, month, COUNT(*) AS pixels, CAST(SUM(fire) AS BIGINT) AS fire_pixels, {_PYRAMID_MEANS},
       AVG(elevation) AS elevation, AVG(slope) AS slope, MAX(m.land_cover) AS land_cover
FROM c JOIN m USING (level, cell_x, cell_y, year, month)
GROUP BY level, cell_x, cell_y, year, month
"""

HISTORY_SAMPLES_SQL = f"""
WITH s AS (SELECT *, year * 12 + month AS mi FROM ({BUILD_SAMPLES_SQL}) b),
f AS (SELECT x, y, year * 12 + month AS mi FROM ({FIRE_COMPOSITE_SQL}) c WHERE fire = 1),
own AS (SELECT s.x, s.y, s.mi, MIN(s.mi - f.mi) AS since, COUNT(*) FILTER (WHERE s.mi - f.mi <= 12) AS recent
        FROM s JOIN f ON f.x = s.x AND f.y = s.y AND f.mi < s.mi GROUP BY ALL),
near AS (SELECT s.x, s.y, s.mi, COUNT(*) AS n FROM s JOIN f ON f.mi = s.mi - 1 AND f.x BETWEEN s.x - 1 AND s.x + 1
         AND f.y BETWEEN s.y - 1 AND s.y + 1 AND (f.x <> s.x OR f.y <> s.y) GROUP BY ALL),
rain AS (SELECT s.x, s.y, s.mi, AVG(b.precipitation) AS p FROM s JOIN s b ON b.x = s.x AND b.y = s.y AND b.mi BETWEEN s.mi - 3 AND s.mi - 1
         WHERE b.precipitation <> -9999e0 GROUP BY ALL)
SELECT x, y, year, month, fire, ndvi, temperature, precipitation, wind_u, wind_v, elevation, slope, land_cover,
       CAST(since AS INT) AS months_since_fire, CAST(COALESCE(recent, 0) AS INT) AS fire_months_12,
       CAST(COALESCE(near.n, 0) AS INT) AS neighbour_fires, COALESCE(rain.p, -9999e0) AS rain_3
FROM s LEFT JOIN own USING (x, y, mi) LEFT JOIN near USING (x, y, mi) LEFT JOIN rain USING (x, y, mi)
"""

INCREMENTAL_BUILD_SQL = f"""
WITH pend AS ({PENDING_MONTHS_SQL}),
s AS ({BUILD_SAMPLES_SQL})
SELECT p.period, COUNT(s.x) AS rows, CAST(COALESCE(SUM(s.fire), 0) AS BIGINT) AS fires
FROM pend p LEFT JOIN s ON s.period = p.period GROUP BY p.period
"""

_LAYER_COLUMNS = {
    "veg_obs": (("x", "y", "obs_date"), ("ndvi_raw",), ()),
    "weather_obs": (("x", "y", "obs_date"), ("temperature", "precipitation", "wind_u", "wind_v"),
                    ("temperature", "precipitation", "wind_u", "wind_v")),
    "elevation_px": (("x", "y"), ("elevation",), ()),
    "landcover_px": (("x", "y", "edition"), ("land_cover",), ()),
}


def _layer_scan_part(name: str) -> str:
    keys, values, doubles = _LAYER_COLUMNS[name]
    cols = ", ".join(list(keys) + [
        f"CASE WHEN lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE {c} END AS {c}"
        if c in doubles else c for c in values])
    nulls = " + ".join(f"CAST({c} IS NULL AS INT)" for c in values)
    return (f"SELECT '{name}' AS layer, (SELECT COUNT(*) FROM {name}) AS rows_read, COUNT(*) AS rows_kept, "
            f"CAST(COALESCE(SUM({nulls}), 0) AS BIGINT) AS null_values FROM (SELECT DISTINCT {cols} FROM {name}) k")


LAYER_SCAN_SQL = "\nUNION ALL\n".join(_layer_scan_part(n) for n in _LAYER_COLUMNS)

# ----------------------------------------------------------------------------------------------
# Jobs.


def layer_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads four layers with declared schemas and reports rows read, distinct rows kept and NULL cells."""
    names = ("veg_obs", "weather_obs", "elevation_px", "landcover_px")
    return layer_scan_report({n: load_table(spark, data_dir, n) for n in names})


def fire_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly fire label per pixel-month that has detections."""
    return composite.fire_composite(load_table(spark, data_dir, "fire_obs"))


def ndvi_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly scaled mean NDVI per pixel-month with composites."""
    return composite.ndvi_composite(load_table(spark, data_dir, "veg_obs"))


def weather_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean of each weather band per weather cell."""
    return composite.weather_composite(load_table(spark, data_dir, "weather_obs"))


def month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct image dates per layer and calendar month, 2002-01..2025-12."""
    layers = {"fire": load_table(spark, data_dir, "fire_obs"),
              "vegetation": load_table(spark, data_dir, "veg_obs"),
              "weather": load_table(spark, data_dir, "weather_obs")}
    return composite.month_coverage(layers, month_calendar(spark))


def empty_month_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense pixel-month fire and NDVI with fills for months and pixels without data."""
    layers = load_layers(spark, data_dir)
    return raster.empty_month_fill(_pixels(layers), layers.fire_obs, layers.veg_obs, calendar_months())


def terrain_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slope in degrees for every elevation pixel."""
    return raster.terrain_slope(load_table(spark, data_dir, "elevation_px"))


def first_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land cover of the first edition, holes kept."""
    return raster.first_edition(load_table(spark, data_dir, "landcover_px"))


def grid_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather cell and land cover read at each target pixel centre."""
    layers = load_layers(spark, data_dir)
    return raster.grid_align(layers.elevation_px, layers.weather_obs, layers.landcover_px)


def _stack(layers: Layers, pixels: DataFrame, months) -> DataFrame:
    static = raster.static_pixels(pixels, layers.elevation_px, layers.landcover_px)
    return raster.band_stack(static, layers.fire_obs, layers.veg_obs, layers.weather_obs, months)


def band_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every band on one row per elevation pixel and month, before any row is dropped."""
    layers = load_layers(spark, data_dir)
    return _stack(layers, _pixels(layers), calendar_months())


def drop_masked(spark: SparkSession, data_dir: str) -> DataFrame:
    """The band stack without rows whose elevation, slope or land cover is missing."""
    layers = load_layers(spark, data_dir)
    return raster.drop_masked(_stack(layers, _pixels(layers), calendar_months()))


def sampled_static(layers: Layers, n: int = POINTS_PER_TILE, seed: int = SEED) -> DataFrame:
    """Static bands of the sampled pixels: the part of a build that is the same for every month.

    Sampling comes first because its choice depends on position only, so at
    most ``tiles x n`` pixels (a bound set by the parameters) reach the joins.
    """
    sampled = raster.tile_sample(_pixels(layers), n=n, seed=seed).select("x", "y")
    return raster.static_pixels(sampled, layers.elevation_px, layers.landcover_px)


def rows_from_static(layers: Layers, static: DataFrame, months) -> DataFrame:
    """Sample rows of some months from precomputed static bands: stack, drop masked rows, label."""
    stacked = raster.band_stack(static, layers.fire_obs, layers.veg_obs, layers.weather_obs, months,
                                only_pixels=True)
    return raster.finish_samples(raster.drop_masked(stacked))


def sample_rows(layers: Layers, months, n: int = POINTS_PER_TILE, seed: int = SEED) -> DataFrame:
    """The sample table for some months: sample tile positions, stack the bands, drop and label.

    The sampled static bands feed the month spine and both layer prefilters,
    so they are computed once and kept as a reliable checkpoint in the shared
    checkpoint folder instead of being planned three times.
    """
    ensure_checkpoint_dir(layers.elevation_px.sparkSession)
    static = sampled_static(layers, n, seed).checkpoint(eager=True)
    return rows_from_static(layers, static, months)


def build_samples(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  n: int = POINTS_PER_TILE, seed: int = SEED) -> DataFrame:
    """Builds the sample table for 2002-01..2025-12, writes it partitioned by year and month, reads it back."""
    out_dir = out_dir or new_output_dir(spark, "samples")
    rows = sample_rows(load_layers(spark, data_dir), calendar_months(), n=n, seed=seed)
    write_month_partitions(rows, out_dir, calendar_months())
    return read_sample_table(spark, out_dir)


def samples_pyramid(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The sample table at six coarser scales, from about 2 to 64 km, each stored for later reading."""
    out_dir = out_dir or new_output_dir(spark, "samples-pyramid")
    return pyramid.build_pyramid(build_samples(spark, data_dir, f"{out_dir}/samples"), f"{out_dir}/levels")


def history_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sample table with each place's fire history, fires next to it and recent rain, for forests that look back."""
    fires = composite.fire_composite(load_table(spark, data_dir, "fire_obs"))
    return history.with_history(build_samples(spark, data_dir), fires).select(
        *raster.STACK_COLUMNS, *history.HISTORY)


def pixel_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longitude and latitude of every elevation pixel centre."""
    return with_pixel_coords(load_table(spark, data_dir, "elevation_px").select("x", "y"))


def tile_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tile of every elevation pixel whose centre lies in the study box."""
    return grid.tile_assign(load_table(spark, data_dir, "elevation_px").select("x", "y"), BOX)


def bbox_pixels(spark: SparkSession, data_dir: str, box=BBOX_QUERY) -> DataFrame:
    """Elevation pixels whose centre lies in a query rectangle (bounds inclusive)."""
    px = load_table(spark, data_dir, "elevation_px").where(grid.index_range(box))
    return grid.bbox_filter(with_pixel_coords(px), box).select("x", "y", "elevation")


def tile_sample(spark: SparkSession, data_dir: str, n: int = TILE_SAMPLE_N, seed: int = SEED) -> DataFrame:
    """Seeded sample of at most ``n`` elevation pixels per tile."""
    return raster.tile_sample(load_table(spark, data_dir, "elevation_px"), n=n, seed=seed)


def pending_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar months not recorded as done in the extraction ledger."""
    return ledger_ops.pending_months(month_calendar(spark), load_table(spark, data_dir, "extract_ledger"))


def ledger_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest status, line count and write times per normalised ledger month."""
    return ledger_ops.ledger_state(load_table(spark, data_dir, "extract_ledger"))


# ----------------------------------------------------------------------------------------------
# Resumable backfill.

LEDGER_SCHEMA_DDL = "period STRING, status STRING, written_at TIMESTAMP"


def record_done(calendar: DataFrame, periods: list[str], ledger_path: str) -> None:
    """Appends one ledger line per finished month."""
    (calendar.where(F.col("period").isin(periods))
     .select("period", F.lit(ledger_ops.DONE).alias("status"), F.current_timestamp().alias("written_at"))
     .coalesce(1).write.mode("append").parquet(ledger_path))


def incremental_build(spark: SparkSession, layers: Layers, base_ledger: DataFrame, store: str,
                      batch_months: int = 10, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR,
                      n: int = POINTS_PER_TILE, seed: int = SEED) -> DataFrame:
    """Builds only the months not done yet, batch by batch, and records each batch after its data write.

    ``base_ledger`` holds the lines of earlier extractions; this job appends its
    own lines to ``<store>/ledger``. A batch's months are written as year/month
    partitions with dynamic overwrite, so a rerun after a crash between the
    data write and the ledger write rewrites exactly those partitions and ends
    equal to an uninterrupted run. A failing task fails the batch, which is then
    never recorded as done. Returns one row per month built in this run.
    """
    data_path, ledger_path = f"{store}/samples", f"{store}/ledger"
    calendar = month_calendar(spark, first_year, last_year)
    ledger = base_ledger.select("period", "status")
    own = read_if_present(spark, ledger_path, LEDGER_SCHEMA_DDL)
    if own is not None:
        ledger = ledger.unionByName(own.select("period", "status"))
    # The pending list is bounded by the calendar (at most 12 per year), so it is
    # fine to bring it to the driver to schedule the batches.
    pending = [(r["year"], r["month"]) for r in
               ledger_ops.pending_months(calendar, ledger).orderBy("year", "month").select("year", "month").collect()]
    built = []
    static = None
    if pending:
        # The static bands are computed once per run and kept as a table, so every
        # batch reads them instead of recomputing slope, land cover and sampling.
        static_path = f"{store}/static"
        sampled_static(layers, n, seed).write.mode("overwrite").parquet(static_path)
        static = spark.read.parquet(static_path)
    for i in range(0, len(pending), batch_months):
        batch = pending[i:i + batch_months]
        write_month_partitions(rows_from_static(layers, static, batch), data_path, batch)
        labels = [f"{y:04d}-{m:02d}" for y, m in batch]
        record_done(calendar, labels, ledger_path)
        built.extend(labels)
    months = calendar.where(F.col("period").isin(built)).select("period")
    if not built:
        return months.select("period", F.lit(0).cast("long").alias("rows"), F.lit(0).cast("long").alias("fires"))
    stored = read_months(spark, data_path, [(int(p[:4]), int(p[5:])) for p in built])
    counts = stored.groupBy("period").agg(F.count(F.lit(1)).alias("rows"), F.sum("fire").alias("fires"))
    return (months.join(counts, "period", "left")
            .select("period", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    F.coalesce("fires", F.lit(0)).cast("long").alias("fires")))


def incremental_build_job(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Resumable backfill of every month the extraction ledger does not record as done.

    ``store`` keeps the built months and their ledger; a restart with the same
    folder goes on where the last run stopped.
    """
    return incremental_build(spark, load_layers(spark, data_dir), load_table(spark, data_dir, "extract_ledger"),
                             store)

