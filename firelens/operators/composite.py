"""Monthly composites of the dated layers, and their coverage.

Each composite is a ``groupBy`` on pixel and calendar month, so Spark runs a
map-side partial aggregate before the shuffle: a hot pixel that holds a large
share of the detections is reduced to one partial row per map task before it
reaches the reducer, and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firelens.functions import FIRE_T21_KELVIN, NDVI_SCALE, SENTINEL, fire_flag

WEATHER_BANDS = ("temperature", "precipitation", "wind_u", "wind_v")


def with_month(df: DataFrame, date_col: str = "obs_date") -> DataFrame:
    """Adds integer ``year`` and ``month`` of a date column."""
    return df.withColumns({"year": F.year(date_col).cast("int"), "month": F.month(date_col).cast("int")})


def date_filter(df: DataFrame, start, end, date_col: str = "obs_date") -> DataFrame:
    """Keeps observations dated in ``[start, end)``; Parquet scans receive it as a pushed filter."""
    return df.where((F.col(date_col) >= F.lit(start).cast("date")) & (F.col(date_col) < F.lit(end).cast("date")))


def fire_composite(fire_obs: DataFrame, threshold: float = FIRE_T21_KELVIN) -> DataFrame:
    """Monthly fire label per pixel: 1 if any detection that month is strictly hotter than the threshold.

    NULL and NaN temperatures never count. The maximum is insensitive to
    repeated and re-delivered rows, so no deduplication pass is needed.
    """
    return (with_month(fire_obs)
            .groupBy("x", "y", "year", "month")
            .agg(F.max(F.coalesce(fire_flag("t21", threshold), F.lit(0))).cast("int").alias("fire")))


def ndvi_composite(veg_obs: DataFrame, scale: float = NDVI_SCALE) -> DataFrame:
    """Monthly mean NDVI per pixel from 16-day composites, scaled; -9999 when every value is masked.

    Whole repeated rows count once: copies share ``(x, y, obs_date)``, so the
    first aggregate keeps one value per image date, and the second averages
    those per month. Both work on one shuffle by pixel and month. ``n_images``
    counts dates with a value.
    """
    by_month = with_month(veg_obs.select("x", "y", "obs_date", "ndvi_raw")).repartition("x", "y", "year", "month")
    per_image = (by_month.groupBy("x", "y", "year", "month", "obs_date")
                 .agg(F.max("ndvi_raw").alias("ndvi_raw")))
    return (per_image
            .groupBy("x", "y", "year", "month")
            .agg(F.avg("ndvi_raw").alias("_mean"), F.count("ndvi_raw").alias("n_images"))
            .select("x", "y", "year", "month",
                    F.coalesce(F.col("_mean") * F.lit(scale), F.lit(SENTINEL)).alias("ndvi"),
                    F.col("n_images").cast("long")))


def weather_composite(weather_obs: DataFrame, bands=WEATHER_BANDS) -> DataFrame:
    """Monthly mean of each daily weather band per cell, each band independently; -9999 when all NULL.

    Precipitation stays the mean of daily sums, not a monthly total. Whole
    repeated rows count once (copies share ``(x, y, obs_date)``). Days and
    months are aggregated on one shuffle by cell and month.
    """
    by_month = with_month(weather_obs.select("x", "y", "obs_date", *bands)).repartition("x", "y", "year", "month")
    per_day = by_month.groupBy("x", "y", "year", "month", "obs_date").agg(*[F.max(b).alias(b) for b in bands])
    return (per_day
            .groupBy("x", "y", "year", "month")
            .agg(*[F.coalesce(F.avg(b), F.lit(SENTINEL)).alias(b) for b in bands]))


def month_coverage(layers: dict[str, DataFrame], calendar: DataFrame, date_col: str = "obs_date") -> DataFrame:
    """Per layer and calendar month: distinct image dates and whether there are any.

    Each layer is first reduced to its distinct dates (at most one row per day,
    a bound set by the calendar, not by the data volume); the calendar then
    drives a left join so empty months report 0.
    """
    cal = calendar.select("year", "month", "period")
    out = None
    for name, df in layers.items():
        dates = with_month(df.select(date_col).distinct())
        per_month = dates.groupBy("year", "month").agg(F.count(F.lit(1)).alias("images"))
        rows = (cal.join(per_month, ["year", "month"], "left")
                .select(F.lit(name).alias("layer"), "period",
                        F.coalesce("images", F.lit(0)).cast("long").alias("images")))
        out = rows if out is None else out.unionByName(rows)
    return out.withColumn("has_images", F.col("images") > 0)

