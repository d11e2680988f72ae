"""A stored sample table that is kept up to date from deliveries alone.

Next to the samples, a store holds the monthly state of every dated layer and the static bands
of the sampled pixels. A delivery changes the state of the months it has observations for. Their
sample rows are built again from the state, compared with the stored ones, and only months with
a changed row are written. The state is written last: a run that stops half-way can be repeated.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firelens.grid import POINTS_PER_TILE, calendar_months
from firelens.operators import monthly_state, raster
from firelens.operators.composite import WEATHER_BANDS, fire_composite, with_month
from firelens.operators.sampling import SEED
from firelens.plans.extraction import Layers, sampled_static
from firelens.sources.samples_store import read_months, write_month_partitions

# Relative difference up to which two means are the same but for rounding.
TOLERANCE = 1e-9
DATED = ("fire", "ndvi", *WEATHER_BANDS)
_LAYERS = ("fire", "ndvi", "weather")


def _states(observations: dict[str, DataFrame], before: dict[str, DataFrame | None]) -> dict[str, DataFrame]:
    return {"fire": monthly_state.merged_fires(fire_composite(observations["fire"]), before["fire"]),
            "ndvi": monthly_state.merged_sums(observations["ndvi"], monthly_state.NDVI_BANDS, before["ndvi"]),
            "weather": monthly_state.merged_sums(observations["weather"], WEATHER_BANDS, before["weather"])}


def _rows(static: DataFrame, states: dict[str, DataFrame], months: list[tuple[int, int]]) -> DataFrame:
    stacked = raster.stack_months(static, states["fire"], monthly_state.ndvi_of(states["ndvi"]), monthly_state.weather_of(states["weather"]), months)
    return raster.finish_samples(raster.drop_masked(stacked))


def _write_state(states: dict[str, DataFrame], store: str) -> None:
    for name, state in states.items():
        (state.repartition("year", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("year", "month").parquet(f"{store}/state/{name}"))


def start_store(layers: Layers, store: str, n: int = POINTS_PER_TILE, seed: int = SEED) -> None:
    """Build the sample table of ``layers`` below ``store``, with the state that later deliveries need."""
    spark = layers.elevation_px.sparkSession
    sampled_static(layers, n, seed).write.parquet(f"{store}/static")
    _write_state(_states({"fire": layers.fire_obs, "ndvi": layers.veg_obs, "weather": layers.weather_obs}, dict.fromkeys(_LAYERS)), store)
    states = {name: spark.read.parquet(f"{store}/state/{name}") for name in _LAYERS}
    write_month_partitions(_rows(spark.read.parquet(f"{store}/static"), states, calendar_months()), f"{store}/samples", calendar_months())


def _in(months: list[tuple[int, int]]) -> Column:
    """Rows of the months, by the partition columns alone."""
    return (F.col("year") * 100 + F.col("month")).isin([y * 100 + m for y, m in months])


def _differs(column: str) -> Column:
    old, new = F.col(f"old.{column}"), F.col(f"new.{column}")
    return F.abs(old - new) > TOLERANCE * F.greatest(F.abs(old), F.abs(new))


def take_in(spark: SparkSession, store: str, fire_obs: DataFrame, veg_obs: DataFrame, weather_obs: DataFrame) -> DataFrame:
    """Bring the sample table in ``store`` up to date with newly delivered observations.

    Returns the rows that changed: ``x, y, year, month``, ``fire_before`` and the new values of the dated bands. An
    observation that was delivered before changes nothing.
    """
    delivered = {"fire": fire_obs, "ndvi": veg_obs, "weather": weather_obs}
    dates = reduce(DataFrame.union, [o.select("obs_date").distinct() for o in delivered.values()])
    # At most one row per month of the calendar.
    months = sorted((r.year, r.month) for r in with_month(dates).select("year", "month").distinct().collect())
    run = f"{store}/deliveries/{uuid.uuid4().hex}"
    stored = {name: spark.read.parquet(f"{store}/state/{name}").where(_in(months)) for name in _LAYERS}
    for name, state in _states(delivered, stored).items():
        state.write.parquet(f"{run}/{name}")
    states = {name: spark.read.parquet(f"{run}/{name}") for name in _LAYERS}

    sampled = [m for m in months if m in set(calendar_months())]
    if sampled:
        _rows(spark.read.parquet(f"{store}/static"), states, sampled).write.parquet(f"{run}/samples")
        rows = spark.read.parquet(f"{run}/samples")
        pairs = rows.alias("new").join(read_months(spark, f"{store}/samples", sampled).alias("old"), monthly_state.KEYS)
        changed = pairs.where(reduce(Column.__or__, map(_differs, DATED))).select(
            *monthly_state.KEYS, F.col("old.fire").alias("fire_before"), *[F.col(f"new.{c}").alias(c) for c in DATED])
    else:
        changed = spark.createDataFrame([], "x int, y int, year int, month int, fire_before int, fire int, "
                                            "ndvi double, temperature double, precipitation double, wind_u double, wind_v double")
    changed.write.parquet(f"{run}/changed")
    changed = spark.read.parquet(f"{run}/changed")
    stale = sorted((r.year, r.month) for r in changed.select("year", "month").distinct().collect())
    if stale:
        write_month_partitions(rows.where(_in(stale)), f"{store}/samples", stale)
    _write_state(states, store)
    return changed
