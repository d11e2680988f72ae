"""Operators on raw fire detections: validation, deduplication, stamping and per-pixel summaries.

The detection table is skewed: one persistent hot-spot pixel can hold a large
share of all rows. Every grouping here either includes a fine key (acquisition
time, date or month) or runs as a map-side partial aggregate, so the hot pixel
is reduced inside each map task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firelens.functions import (FIRE_T21_KELVIN, fire_flag, hours_between, nan_to_null, normalise_satellite,
                                period_label, trim_space, utc_date)
from firelens.grid import FIRST_YEAR, LAST_YEAR, weather_cell
from firelens.operators.composite import WEATHER_BANDS, with_month

INGEST_COLUMNS = ("detection_id", "x", "y", "obs_date", "acq_time", "satellite", "t21", "confidence", "ingested_at")
# Fields that identify one physical detection across re-deliveries.
DETECTION_IDENTITY = ("x", "y", "acq_time", "satellite", "t21", "confidence")
# Step between two delivery times in a delivery's rank: wider than the range of 64-bit ids.
_ID_RANGE = "CAST(18446744073709551616 AS DECIMAL(20, 0))"


def rejection_reason(df: DataFrame) -> F.Column:
    """Why a detection is invalid, or NULL when it is valid."""
    return (F.when(F.col("obs_date") != utc_date("acq_time"), F.lit("obs_date is not the UTC date of acq_time"))
            .when(F.col("ingested_at") < F.col("acq_time"), F.lit("ingested before acquisition"))
            .when(~F.col("confidence").between(0, 100), F.lit("confidence outside 0..100")))


def normalise_detections(fire_obs: DataFrame) -> DataFrame:
    """Satellite names fixed ('Terra'/'Aqua') and NaN temperatures turned into NULL."""
    return fire_obs.withColumns({"satellite": normalise_satellite("satellite"), "t21": nan_to_null("t21")})


def delivery_rank() -> F.Column:
    """``ingested_at`` and then ``detection_id`` as one decimal. Unlike a struct, its minimum can be taken by hash aggregation."""
    return F.expr(f"CAST(unix_micros(ingested_at) AS DECIMAL(18, 0)) * {_ID_RANGE} + detection_id")


def ingest_detections(fire_obs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validates and deduplicates raw detections.

    Returns ``(kept, quarantine)``. Invalid rows go to the quarantine with a
    reason. Valid rows describing the same detection (same pixel, acquisition
    time, satellite, temperature and confidence; NULLs equal) keep the earliest
    delivery, ties broken by the smaller id. The choice is a minimum, which
    combines partially on the map side and needs no sort. The date of a valid
    row is that of its acquisition time, so it is derived again, not carried.
    """
    norm = normalise_detections(fire_obs).withColumn("reason", rejection_reason(fire_obs))
    quarantine = norm.where(F.col("reason").isNotNull())
    valid = norm.where(F.col("reason").isNull())
    first = valid.groupBy(*DETECTION_IDENTITY).agg(*[F.min_by(c, delivery_rank()).alias(c) for c in ("detection_id", "ingested_at")])
    kept = first.withColumn("obs_date", utc_date("acq_time")).select(*INGEST_COLUMNS)
    return kept, quarantine


def period_stamp(fire_obs: DataFrame) -> DataFrame:
    """Year, month and ``yyyy-MM`` label of each detection's date."""
    return with_month(fire_obs.select("detection_id", "obs_date")).select(
        "detection_id", "year", "month", period_label("year", "month").alias("period"))


def daily_weather(weather_obs: DataFrame) -> DataFrame:
    """One row per weather cell and day (whole repeated rows collapse)."""
    return weather_obs.groupBy("x", "y", "obs_date").agg(*[F.max(b).alias(b) for b in WEATHER_BANDS])


def detection_weather(fire_obs: DataFrame, weather_obs: DataFrame) -> DataFrame:
    """Same-day weather of the covering weather cell for every detection (NULL when there is none).

    The join key includes the date, so the detections of a hot pixel spread over
    as many keys as it has days.
    """
    det = fire_obs.select("detection_id", "obs_date",
                          weather_cell("x").alias("wx"), weather_cell("y").alias("wy"))
    wx = daily_weather(weather_obs).withColumnsRenamed({"x": "wx", "y": "wy"})
    return det.join(wx, ["wx", "wy", "obs_date"], "left").select(
        "detection_id", "obs_date", *WEATHER_BANDS)


def latency_quantiles(fire_obs: DataFrame, probabilities=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate ingestion-delay quantiles (hours) per satellite, with an exact row count.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so two
    satellite groups over billions of rows still aggregate in parallel; the
    rank error is at most 1/accuracy of the rows.
    """
    sat = F.lower(trim_space("satellite"))
    delay = hours_between("ingested_at", "acq_time")
    q = F.percentile_approx(delay, list(probabilities), accuracy)
    names = [f"p{int(round(p * 100))}" for p in probabilities]
    out = fire_obs.groupBy(sat.alias("satellite")).agg(F.count(F.lit(1)).cast("long").alias("rows"), q.alias("_q"))
    return out.select("satellite", "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def burned_pixels_approx(fire_obs: DataFrame, rsd: float = 0.01, threshold: float = FIRE_T21_KELVIN) -> DataFrame:
    """Per year: approximate distinct pixels with a hot detection (HyperLogLog++) and exact hot detections."""
    hot = fire_flag("t21", threshold) == 1
    pixel = F.when(hot, F.xxhash64("x", "y"))
    return (fire_obs.groupBy(F.year("obs_date").cast("int").alias("year"))
            .agg(F.approx_count_distinct(pixel, rsd).cast("long").alias("approx_pixels"),
                 F.count_if(hot).cast("long").alias("hot_detections")))


def persistent_hot_spots(fire_obs: DataFrame, min_share: float = 0.5, first_year: int = FIRST_YEAR,
                         last_year: int = LAST_YEAR) -> DataFrame:
    """Pixels that burn in at least ``min_share`` of the calendar months (flares, volcanoes).

    ``detections`` counts every row of the pixel, repeats included.
    """
    months = (last_year - first_year + 1) * 12
    per_month = (with_month(fire_obs).groupBy("x", "y", "year", "month")
                 .agg(F.max(F.coalesce(fire_flag("t21"), F.lit(0))).alias("fire"), F.count(F.lit(1)).alias("n")))
    in_cal = F.col("year").between(first_year, last_year)
    return (per_month.groupBy("x", "y")
            .agg(F.sum(F.when(in_cal & (F.col("fire") == 1), 1).otherwise(0)).cast("long").alias("fire_months"),
                 F.sum("n").cast("long").alias("detections"))
            .withColumn("share", F.col("fire_months") / F.lit(float(months)))
            .where(F.col("share") >= F.lit(min_share))
            .select("x", "y", "fire_months", "share", "detections"))


def late_fire_months(fire_obs: DataFrame, cutoff_micros: int) -> DataFrame:
    """Months whose fire labels change once detections ingested at or after a cutoff are added.

    One pass: per pixel-month the label over all rows, the label over rows
    ingested before the cutoff (NULL if none) and the late row count; then per
    month the changed pixels and late rows.
    """
    cutoff = F.timestamp_micros(F.lit(cutoff_micros))
    flag = F.coalesce(fire_flag("t21"), F.lit(0))
    early = F.col("ingested_at") < cutoff
    per_pixel = (with_month(fire_obs).groupBy("x", "y", "year", "month")
                 .agg(F.max(flag).alias("after"), F.max(F.when(early, flag)).alias("before"),
                      F.count_if(~early).alias("late")))
    changed = F.col("before").isNull() | (F.col("before") != F.col("after"))
    return (per_pixel.groupBy("year", "month")
            .agg(F.count_if(changed).cast("long").alias("changed_pixels"),
                 F.sum("late").cast("long").alias("late_rows"))
            .where(F.col("changed_pixels") > 0)
            .select(period_label("year", "month").alias("period"), "changed_pixels", "late_rows", "year", "month"))
