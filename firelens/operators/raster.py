"""Raster operators: terrain slope, grid alignment, band stacking and tile sampling.

Rasters are long tables ``(x, y, [date], value...)``. Neighbourhood reads are
done by letting each pixel emit its value to the few pixels that need it and
aggregating by the receiving pixel (one shuffle, bounded fan-out, no window over
a whole grid row); reads across grids are equi-joins on computed indices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firelens.functions import SENTINEL, period_label, seeded_key
from firelens.grid import (METRES_PER_DEGREE, POINTS_PER_TILE, TARGET_GRID, Grid, landcover_index,
                           tile_assign, weather_cell, with_pixel_coords)
from firelens.operators.composite import WEATHER_BANDS, fire_composite, ndvi_composite, weather_composite

STACK_COLUMNS = ("x", "y", "year", "month", "fire", "ndvi", "temperature", "precipitation", "wind_u",
                 "wind_v", "elevation", "slope", "land_cover")
STATIC_BANDS = ("elevation", "slope", "land_cover")
# Fill values of the dated layers where a pixel-month has no value: no fire, and -9999 for the rest.
LAYER_FILLS = {"fire": 0, "ndvi": SENTINEL, **{b: SENTINEL for b in WEATHER_BANDS}}

# Offsets at which a pixel is the east, west, north and south neighbour of another pixel.
_NEIGHBOUR_ROLES = (("c", 0, 0), ("e", -1, 0), ("w", 1, 0), ("n", 0, -1), ("s", 0, 1))


def terrain_slope(elevation_px: DataFrame, grid: Grid = TARGET_GRID) -> DataFrame:
    """Slope in degrees from the four adjacent pixels; NULL at edges, voids and absent neighbours.

    ``dy = step * 111320`` m, ``dx = dy * cos(latitude)``, and
    ``slope = degrees(atan(hypot((e - w) / 2dx, (n - s) / 2dy)))``.
    Each pixel sends its elevation to itself and to the four pixels it borders,
    and one aggregation by the receiving pixel collects the five values.
    """
    roles = F.array(*[F.struct(F.lit(r).alias("role"), (F.col("x") + F.lit(dx)).alias("tx"),
                               (F.col("y") + F.lit(dy)).alias("ty"))
                      for r, dx, dy in _NEIGHBOUR_ROLES])
    sent = elevation_px.select("elevation", F.inline(roles))

    def band(role):
        return F.max(F.when(F.col("role") == role, F.col("elevation")))

    got = (sent.groupBy("tx", "ty")
           .agg(F.max(F.col("role") == "c").alias("_own"),
                *[band(r).alias(r) for r, _, _ in _NEIGHBOUR_ROLES])
           .where("_own"))
    lat = grid.centre_lat("ty")
    dy = F.lit(grid.step * METRES_PER_DEGREE)
    dx = dy * F.cos(F.radians(lat))
    gx = (F.col("e") - F.col("w")) / (F.lit(2.0) * dx)
    gy = (F.col("n") - F.col("s")) / (F.lit(2.0) * dy)
    slope = F.when(F.col("c").isNotNull(), F.degrees(F.atan(F.sqrt(gx * gx + gy * gy))))
    return got.select(F.col("tx").alias("x"), F.col("ty").alias("y"), F.col("c").alias("elevation"),
                      slope.alias("slope"))


def first_edition(landcover_px: DataFrame, edition_col: str = "edition") -> DataFrame:
    """Land cover of the first (smallest) edition only; its holes stay NULL.

    The smallest edition is a scalar subquery, so only one small aggregate runs
    before the filtered scan.
    """
    first = landcover_px.select(F.min(edition_col)).scalar()
    return landcover_px.where(F.col(edition_col) == first).select("x", "y", "land_cover")


def grid_align(pixels: DataFrame, weather_obs: DataFrame, landcover_px: DataFrame) -> DataFrame:
    """Reads the weather and land-cover grids at each target pixel centre by nearest neighbour.

    ``weather_x/y`` is the weather cell holding the centre, ``has_weather`` says
    whether that cell has any observation, and ``land_cover`` is the first
    edition's value at land-cover pixel ``(2x + 1, 2y + 1)``.
    """
    cells = weather_obs.select(F.col("x").alias("weather_x"), F.col("y").alias("weather_y")).distinct() \
        .withColumn("has_weather", F.lit(True))
    lc = first_edition(landcover_px).select(F.col("x").alias("lc_x"), F.col("y").alias("lc_y"), "land_cover")
    base = pixels.select("x", "y").withColumns({
        "weather_x": weather_cell("x"), "weather_y": weather_cell("y"),
        "lc_x": landcover_index("x"), "lc_y": landcover_index("y")})
    return (base.join(cells, ["weather_x", "weather_y"], "left")
            .join(lc, ["lc_x", "lc_y"], "left")
            .select("x", "y", "weather_x", "weather_y",
                    F.coalesce("has_weather", F.lit(False)).alias("has_weather"), "land_cover"))


def pixel_land_cover(pixels: DataFrame, landcover_px: DataFrame) -> DataFrame:
    """First-edition land cover read at each target pixel centre (NULL where masked or absent)."""
    lc = first_edition(landcover_px).select(F.col("x").alias("lc_x"), F.col("y").alias("lc_y"), "land_cover")
    base = pixels.select("x", "y", landcover_index("x").alias("lc_x"), landcover_index("y").alias("lc_y"))
    return base.join(lc, ["lc_x", "lc_y"], "left").select("x", "y", "land_cover")


def static_pixels(pixels: DataFrame, elevation_px: DataFrame, landcover_px: DataFrame) -> DataFrame:
    """Per target pixel: elevation, slope, first-edition land cover and its weather cell.

    Computed once per build and shared by every month, since none of it changes
    over time.
    """
    slope = terrain_slope(elevation_px)
    lc = first_edition(landcover_px).select(F.col("x").alias("lc_x"), F.col("y").alias("lc_y"), "land_cover")
    base = pixels.select("x", "y").withColumns({
        "weather_x": weather_cell("x"), "weather_y": weather_cell("y"),
        "lc_x": landcover_index("x"), "lc_y": landcover_index("y")})
    return (base.join(slope, ["x", "y"], "left")
            .join(lc, ["lc_x", "lc_y"], "left")
            .select("x", "y", "weather_x", "weather_y", "elevation", "slope", "land_cover"))


def month_spine(pixels: DataFrame, months: list[tuple[int, int]]) -> DataFrame:
    """Every pixel in every listed month, generated in place with ``explode`` (no join, no shuffle).

    The months travel as one array of integer month indices
    (``year * 12 + month - 1``) and year and month are derived from the index:
    an array of a few hundred structs would cost seconds of plan analysis on
    the driver, a flat integer array almost none.
    """
    indices = F.array(*[F.lit(y * 12 + m - 1) for y, m in months])
    return (pixels.select("*", F.explode(indices).alias("_mi"))
            .withColumns({"year": F.expr("CAST(_mi DIV 12 AS INT)"), "month": F.expr("CAST(_mi % 12 + 1 AS INT)")})
            .drop("_mi"))


def _month_range(months: list[tuple[int, int]]):
    (y0, m0), (y1, m1) = min(months), max(months)
    start = f"{y0:04d}-{m0:02d}-01"
    ny, nm = (y1 + 1, 1) if m1 == 12 else (y1, m1 + 1)
    return start, f"{ny:04d}-{nm:02d}-01"


def _in_months(df: DataFrame, months: list[tuple[int, int]], date_col: str = "obs_date") -> DataFrame:
    """Restricts a dated layer to the listed months; the date range reaches the Parquet scan.

    A list with gaps also gets a month-membership test; a contiguous run of
    months is exactly the date range.
    """
    start, end = _month_range(months)
    cond = (F.col(date_col) >= F.lit(start).cast("date")) & (F.col(date_col) < F.lit(end).cast("date"))
    indices = {y * 12 + m - 1 for y, m in months}
    if len(indices) < max(indices) - min(indices) + 1:
        keep = F.year(date_col) * 100 + F.month(date_col)
        cond = cond & keep.isin(sorted(y * 100 + m for y, m in months))
    return df.where(cond)


def fill_masked(df: DataFrame, fills: dict) -> DataFrame:
    """Replaces NULL (masked or never observed) values per band with that band's fill value, keeping its type."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in fills.items()})


def band_stack(static: DataFrame, fire_obs: DataFrame, veg_obs: DataFrame, weather_obs: DataFrame,
               months: list[tuple[int, int]], only_pixels: bool = False) -> DataFrame:
    """All bands on one row per pixel and month, before any row is dropped.

    Empty months and pixels without data get fire 0 and -9999 for NDVI and the
    weather bands (the left joins from the dense spine supply them). The fire
    and NDVI composites join on the same keys, so the spine is shuffled once
    for both.

    With ``only_pixels``, observations of pixels outside ``static`` are dropped
    before the composites by a broadcast semi-join. The pixel set is bounded by
    geometry, not by the data: the study box holds at most 1,726 x 1,281 = 2.2
    million target pixels of two integers each.
    """
    fire_obs, veg_obs = _in_months(fire_obs, months), _in_months(veg_obs, months)
    weather_obs = _in_months(weather_obs, months)
    if only_pixels:
        px = F.broadcast(static.select("x", "y"))
        cells = F.broadcast(static.select(F.col("weather_x").alias("x"), F.col("weather_y").alias("y")).distinct())
        fire_obs = fire_obs.join(px, ["x", "y"], "left_semi")
        veg_obs = veg_obs.join(px, ["x", "y"], "left_semi")
        weather_obs = weather_obs.join(cells, ["x", "y"], "left_semi")
    fire = fire_composite(fire_obs)
    ndvi = ndvi_composite(veg_obs).drop("n_images")
    return stack_months(static, fire, ndvi, weather_composite(weather_obs), months)


def stack_months(static: DataFrame, fire: DataFrame, ndvi: DataFrame, weather: DataFrame, months: list[tuple[int, int]]) -> DataFrame:
    """The band stack from monthly composites of each layer."""
    weather = weather.withColumnsRenamed({"x": "weather_x", "y": "weather_y"})
    spine = month_spine(static, months)
    stacked = (spine.join(fire, ["x", "y", "year", "month"], "left")
               .join(ndvi, ["x", "y", "year", "month"], "left")
               .join(weather, ["weather_x", "weather_y", "year", "month"], "left"))
    return fill_masked(stacked, LAYER_FILLS).select(*[F.col(c) for c in STACK_COLUMNS])


def empty_month_fill(pixels: DataFrame, fire_obs: DataFrame, veg_obs: DataFrame,
                     months: list[tuple[int, int]]) -> DataFrame:
    """Dense pixel-month table of fire and NDVI: fire 0 and NDVI -9999 where nothing was observed."""
    fire = fire_composite(_in_months(fire_obs, months))
    ndvi = ndvi_composite(_in_months(veg_obs, months)).drop("n_images")
    spine = month_spine(pixels.select("x", "y"), months)
    stacked = (spine.join(fire, ["x", "y", "year", "month"], "left")
               .join(ndvi, ["x", "y", "year", "month"], "left"))
    return fill_masked(stacked, {"fire": LAYER_FILLS["fire"], "ndvi": LAYER_FILLS["ndvi"]}).select(
        "x", "y", "year", "month", "fire", "ndvi")


def drop_masked(stacked: DataFrame, bands=STATIC_BANDS) -> DataFrame:
    """Drops a row when any static band is NULL; the -9999 sentinel is a value and survives."""
    return stacked.dropna(how="any", subset=list(bands))


def finish_samples(stacked: DataFrame) -> DataFrame:
    """Adds pixel-centre coordinates and the ``yyyy-MM`` label: the sample-table layout."""
    return (with_pixel_coords(stacked).withColumn("period", period_label("year", "month"))
            .select("x", "y", "year", "month", "period", "fire", "ndvi", "temperature", "precipitation",
                    "wind_u", "wind_v", "elevation", "slope", "land_cover", "longitude", "latitude"))


def tile_sample(pixels: DataFrame, n: int = POINTS_PER_TILE, seed: int = 42) -> DataFrame:
    """Seeded sample of at most ``n`` pixels per tile, the same positions every month.

    The order is a hash of ``(seed, x, y)``, so the choice depends neither on
    row order nor on partitioning. A tile holds at most (tile size / pixel
    size)^2 pixels, so each window group has a geometric bound, and with the
    row-number filter Spark applies a partial per-group limit before the
    shuffle.
    """
    tiled = tile_assign(pixels.select("x", "y"))
    w = Window.partitionBy("tile_id").orderBy(seeded_key(seed, "x", "y"), "x", "y")
    return (tiled.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") <= n)
            .select("tile_id", "x", "y"))
