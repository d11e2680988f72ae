"""Climatologies and anomalies of the vegetation and weather composites, and dry spells.

Windows here are partitioned by pixel (or cell) and calendar month or year, so
each window group is bounded by the length of the record (years, or days in a
year), never by the size of the dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firelens.functions import SENTINEL
from firelens.operators.composite import WEATHER_BANDS

DRY_DAY_METRES = 0.001


def ndvi_anomaly(ndvi_monthly: DataFrame) -> DataFrame:
    """Monthly NDVI minus the pixel's mean NDVI for the same calendar month over all years."""
    valid = ndvi_monthly.where(F.col("ndvi") != F.lit(SENTINEL))
    clim = F.avg("ndvi").over(Window.partitionBy("x", "y", "month"))
    return valid.select("x", "y", "year", "month", "ndvi", (F.col("ndvi") - clim).alias("anomaly"))


def weather_climatology(weather_monthly: DataFrame) -> DataFrame:
    """Per cell and calendar month: mean over years of each band (ignoring -9999 months) and the years with temperature."""
    def present(b):
        return F.when(F.col(b) != F.lit(SENTINEL), F.col(b))

    return (weather_monthly.groupBy("x", "y", "month")
            .agg(*[F.avg(present(b)).alias(b) for b in WEATHER_BANDS],
                 F.count(present("temperature")).cast("long").alias("years")))


def dry_spells(weather_obs: DataFrame, threshold: float = DRY_DAY_METRES) -> DataFrame:
    """Longest run of consecutive dry days per weather cell and calendar year, with its first date.

    A day is dry when its precipitation is below the threshold; missing days and
    NULL precipitation break a run. Consecutive dry dates share
    ``day_number - row_number``, so runs are groups of that key; the earliest
    start wins a tie. Cell-years without a dry day report 0 and NULL.
    """
    days = (weather_obs.groupBy("x", "y", "obs_date").agg(F.max("precipitation").alias("p"))
            .withColumn("year", F.year("obs_date").cast("int")))
    dry = days.where(F.col("p") < F.lit(threshold))
    w = Window.partitionBy("x", "y", "year").orderBy("obs_date")
    runs = (dry.withColumn("_run", F.unix_date("obs_date") - F.row_number().over(w))
            .groupBy("x", "y", "year", "_run")
            .agg(F.count(F.lit(1)).alias("len"), F.min("obs_date").alias("start")))
    best = (runs.groupBy("x", "y", "year")
            .agg(F.max(F.struct(F.col("len"), (-F.unix_date("start")).alias("neg_start"))).alias("b"))
            .select("x", "y", "year", F.col("b.len").alias("len"),
                    F.date_from_unix_date(-F.col("b.neg_start")).alias("start")))
    cell_years = days.select("x", "y", "year").distinct()
    return (cell_years.join(best, ["x", "y", "year"], "left")
            .select("x", "y", "year", F.coalesce("len", F.lit(0)).cast("int").alias("longest_dry_run"),
                    F.col("start").alias("run_start")))


def fire_season_profile(fire_monthly: DataFrame, pixel_classes: DataFrame, years: range) -> DataFrame:
    """Per land-cover class and calendar month: pixel-months, pixel-months with fire and their share.

    ``fire_monthly`` is the monthly fire composite ``(x, y, year, month, fire)``
    and ``pixel_classes`` holds one ``(x, y, land_cover)`` row per target pixel
    (NULL land cover is its own group). Every pixel counts once for each year
    of ``years``, so the denominator is a per-class pixel count times the number
    of years; the dense pixel-month table is never built. Both sides are
    reduced to ``(land_cover, month)`` partial counts in the same aggregation,
    which combines on the map side before the shuffle.
    """
    n_years = len(years)
    months = F.array(*[F.lit(m) for m in range(1, 13)])
    denominators = pixel_classes.select(
        "land_cover", F.explode(months).alias("month"),
        F.lit(n_years).cast("long").alias("_pixel_months"), F.lit(0).cast("long").alias("_fire_months"))
    burning = (fire_monthly.where((F.col("fire") == 1) & F.col("year").between(years.start, years.stop - 1))
               .join(pixel_classes, ["x", "y"])
               .select("land_cover", "month", F.lit(0).cast("long").alias("_pixel_months"),
                       F.lit(1).cast("long").alias("_fire_months")))
    return (denominators.unionByName(burning)
            .groupBy("land_cover", "month")
            .agg(F.sum("_pixel_months").alias("pixel_months"), F.sum("_fire_months").alias("fire_months"))
            .select("land_cover", F.col("month").cast("int"), "pixel_months", "fire_months",
                    (F.col("fire_months") / F.col("pixel_months")).alias("fire_share")))
