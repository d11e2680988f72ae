"""Geometry of the study area: pixel grids, tiles and the month calendar.

All grids share the origin (-92.5, 7.0); index ``x`` grows east and ``y``
north, and a pixel's centre is ``origin + (index + 0.5) * step``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firelens.functions import col_of, period_label

# Study box: lon -92.5..-77.0, lat 7.0..18.5 (degrees).
BOX = (-92.5, 7.0, -77.0, 18.5)
ORIGIN_LON, ORIGIN_LAT = BOX[0], BOX[1]
# Target grid step, about 1 km at the equator.
TARGET_STEP = 0.008983
# Weather reanalysis grid step.
WEATHER_STEP = 0.1
# Land-cover grid step: half a target pixel, so target (x, y) has centre at (2x+1, 2y+1).
LANDCOVER_STEP = 0.0044915
# Sampling tiles are 2 x 2 degrees, longitude-major.
TILE_STEP = 2.0
# Metres per degree of latitude, used for terrain slope.
METRES_PER_DEGREE = 111320.0
# Months covered by the extraction.
FIRST_YEAR, LAST_YEAR = 2002, 2025
# Points requested per tile and month.
POINTS_PER_TILE = 4500


@dataclass(frozen=True)
class Grid:
    origin_lon: float
    origin_lat: float
    step: float

    def centre_lon(self, x: str | Column) -> Column:
        return F.lit(self.origin_lon) + (col_of(x) + F.lit(0.5)) * F.lit(self.step)

    def centre_lat(self, y: str | Column) -> Column:
        return F.lit(self.origin_lat) + (col_of(y) + F.lit(0.5)) * F.lit(self.step)


TARGET_GRID = Grid(ORIGIN_LON, ORIGIN_LAT, TARGET_STEP)
WEATHER_GRID = Grid(ORIGIN_LON, ORIGIN_LAT, WEATHER_STEP)
LANDCOVER_GRID = Grid(ORIGIN_LON, ORIGIN_LAT, LANDCOVER_STEP)


def tile_counts(box=BOX, step: float = TILE_STEP) -> tuple[int, int]:
    lon0, lat0, lon1, lat1 = box
    return math.ceil((lon1 - lon0) / step), math.ceil((lat1 - lat0) / step)


def with_pixel_coords(df: DataFrame, grid: Grid = TARGET_GRID, x: str = "x", y: str = "y") -> DataFrame:
    """Adds ``longitude`` and ``latitude`` of each pixel centre."""
    return df.withColumns({"longitude": grid.centre_lon(x), "latitude": grid.centre_lat(y)})


def weather_cell(index: str | Column, grid: Grid = TARGET_GRID, cell_step: float = WEATHER_STEP) -> Column:
    """Index of the coarse cell holding a target pixel centre (nearest-neighbour read)."""
    return F.floor(((col_of(index) + F.lit(0.5)) * F.lit(grid.step)) / F.lit(cell_step)).cast("int")


def landcover_index(index: str | Column) -> Column:
    """Land-cover pixel whose centre is the target pixel centre."""
    return (F.lit(2) * col_of(index) + F.lit(1)).cast("int")


def inside_box(lon: str | Column, lat: str | Column, box=BOX) -> Column:
    """Centre lies in the rectangle, bounds inclusive."""
    lon0, lat0, lon1, lat1 = box
    lon, lat = col_of(lon), col_of(lat)
    return lon.between(F.lit(lon0), F.lit(lon1)) & lat.between(F.lit(lat0), F.lit(lat1))


def bbox_filter(df: DataFrame, box, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """Keeps rows whose point lies inside ``box = (lon_min, lat_min, lon_max, lat_max)``, bounds inclusive."""
    return df.where(inside_box(lon, lat, box))


def index_range(box, grid: Grid = TARGET_GRID, x: str = "x", y: str = "y") -> Column:
    """Pixel indices that can lie in ``box``, one more on each side: plain ranges that a scan can skip by.

    Rounding of the coordinates is left to the exact test on them.
    """
    def between(index, origin, low, high):
        return F.col(index).between(math.floor((low - origin) / grid.step) - 1, math.ceil((high - origin) / grid.step) + 1)

    return between(x, grid.origin_lon, box[0], box[2]) & between(y, grid.origin_lat, box[1], box[3])


def tile_id_of(lon: str | Column, lat: str | Column, box=BOX, step: float = TILE_STEP) -> Column:
    """Tile holding a point: tiles are half-open, except the box's own east and north edges are closed.

    ``tile_id = ix * ny + iy``; the index is clamped so that a point exactly on the
    closed outer edge falls into the last (clipped) column or row.
    """
    lon0, lat0, _, _ = box
    nx, ny = tile_counts(box, step)
    ix = F.least(F.floor((col_of(lon) - F.lit(lon0)) / F.lit(step)), F.lit(nx - 1))
    iy = F.least(F.floor((col_of(lat) - F.lit(lat0)) / F.lit(step)), F.lit(ny - 1))
    return (ix * F.lit(ny) + iy).cast("int")


def tile_assign(pixels: DataFrame, box=BOX, step: float = TILE_STEP, grid: Grid = TARGET_GRID) -> DataFrame:
    """Gives each target pixel the tile containing its centre; pixels outside the box are dropped.

    This is a point-in-rectangle join solved arithmetically, so it needs no join
    and no shuffle.
    """
    lon, lat = grid.centre_lon("x"), grid.centre_lat("y")
    return pixels.where(inside_box(lon, lat, box)).withColumn("tile_id", tile_id_of(lon, lat, box, step))


def tile_grid(spark: SparkSession, box=BOX, step: float = TILE_STEP) -> DataFrame:
    """The tiles covering the box, longitude-major, last row and column clipped to the box."""
    lon0, lat0, lon1, lat1 = box
    nx, ny = tile_counts(box, step)
    ix = F.floor(F.col("id") / F.lit(ny))
    iy = F.col("id") % F.lit(ny)
    return spark.range(nx * ny).select(
        F.col("id").cast("int").alias("tile_id"),
        (F.lit(lon0) + ix * F.lit(step)).alias("lon_min"),
        (F.lit(lat0) + iy * F.lit(step)).alias("lat_min"),
        F.least(F.lit(lon0) + (ix + 1) * F.lit(step), F.lit(lon1)).alias("lon_max"),
        F.least(F.lit(lat0) + (iy + 1) * F.lit(step), F.lit(lat1)).alias("lat_max"),
    )


def month_calendar(spark: SparkSession, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR,
                   months=range(1, 13)) -> DataFrame:
    """Every listed month of every year in range: ``year, month, period`` (a few hundred rows)."""
    months = sorted(set(months))
    years = last_year - first_year + 1
    idx = F.col("id")
    month_col = F.element_at(F.array(*[F.lit(m) for m in months]), (idx % len(months) + 1).cast("int"))
    return spark.range(years * len(months)).select(
        (F.lit(first_year) + F.floor(idx / F.lit(len(months)))).cast("int").alias("year"),
        month_col.cast("int").alias("month"),
    ).withColumn("period", period_label("year", "month"))


def calendar_months(first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> list[tuple[int, int]]:
    """The calendar as plain (year, month) pairs, for building month sequences inside plans."""
    return [(y, m) for y in range(first_year, last_year + 1) for m in range(1, 13)]

