"""Monthly composites that take in later deliveries without the earlier observations.

The state of a pixel's month is the sum and number of its daily values and the set
of days they came from, as bits. A delivery may repeat observations: days that the
state already holds are left out, so every observation counts once in every mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firelens.functions import NDVI_SCALE
from firelens.operators.composite import WEATHER_BANDS, with_month

KEYS = ["x", "y", "year", "month"]
NDVI_BANDS = ("ndvi_raw",)


def _sums(rows: DataFrame, bands: tuple[str, ...]) -> DataFrame:
    return rows.groupBy(*KEYS).agg(F.bit_or("days").alias("days"), *[F.sum(c).alias(c) for b in bands for c in (f"total_{b}", f"n_{b}")])


def merged_sums(obs: DataFrame, bands: tuple[str, ...], state: DataFrame | None = None) -> DataFrame:
    """State of the months of ``state`` after the dated observations ``obs`` came in; without a state, of these alone."""
    days = (with_month(obs.select("x", "y", "obs_date", *bands)).groupBy(*KEYS, "obs_date").agg(*[F.max(b).alias(b) for b in bands])
            .withColumn("day", F.expr("shiftleft(1L, day(obs_date))")))
    if state is not None:
        days = days.join(state.select(*KEYS, "days"), KEYS, "left").where(F.coalesce("days", F.lit(0)).bitwiseAND(F.col("day")) == 0)
    fresh = days.select(*KEYS, F.col("day").alias("days"), *[c for b in bands for c in (
        F.col(b).alias(f"total_{b}"), F.col(b).isNotNull().cast("long").alias(f"n_{b}"))])
    return _sums(fresh if state is None else _sums(fresh, bands).unionByName(state), bands)


def _mean(band: str):
    return F.try_divide(f"total_{band}", f"n_{band}")


def ndvi_of(state: DataFrame) -> DataFrame:
    """Monthly mean NDVI, NULL where every value is masked."""
    return state.select(*KEYS, (_mean(*NDVI_BANDS) * NDVI_SCALE).alias("ndvi"))


def weather_of(state: DataFrame) -> DataFrame:
    """Monthly mean of each weather band, NULL where it has no value."""
    return state.select(*KEYS, *[_mean(b).alias(b) for b in WEATHER_BANDS])


def merged_fires(fire: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Monthly fire labels of ``state`` and of a delivery's composite; a label never falls back to 0."""
    return fire if state is None else fire.unionByName(state).groupBy(*KEYS).agg(F.max("fire").alias("fire"))
