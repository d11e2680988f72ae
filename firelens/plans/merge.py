"""A stored sample table that takes in newly extracted responses, tile-month by tile-month.

New points replace what the table holds of their tile and month, so extracting a month again never doubles its
rows. Only months with new points are written; the others keep their files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firelens.plans.detections import RESPONSES_TO_SAMPLES_SQL
from firelens.session import new_output_dir
from firelens.sources import responses as resp
from firelens.sources.layers import load_table

COLUMNS = ("system_index", "fire", "ndvi", "temperature", "precipitation", "wind_u", "wind_v", "elevation", "slope", "land_cover",
           "longitude", "latitude", "year", "month", "period", "is_new")

_DELIVERED = ", ".join(COLUMNS[1:-1])

MERGE_NEW_RESPONSES_SQL = rf"""
WITH n AS ({RESPONSES_TO_SAMPLES_SQL}),
s AS (SELECT *, TRY_CAST(regexp_extract(system_index, '^([0-9]+)_', 1) AS INT) AS tile_id FROM fire_samples)
SELECT system_index, {_DELIVERED}, false AS is_new FROM s
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.tile_id = s.tile_id AND n.period = s.period)
UNION ALL SELECT tile_id || '_' || feature_index, {_DELIVERED}, true FROM n
"""


def _write(rows: DataFrame, store: str) -> None:
    (rows.repartition("year", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month").parquet(f"{store}/samples"))


def start_store(samples: DataFrame, store: str) -> None:
    """Store a sample table by month below ``store``."""
    _write(samples.withColumn("is_new", F.lit(False)).select(*COLUMNS), store)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The stored table; ``is_new`` marks rows that came from responses."""
    return spark.read.parquet(f"{store}/samples").select(*COLUMNS)


def merge_responses(spark: SparkSession, store: str, responses: DataFrame) -> None:
    """Replace the stored rows of every tile and month for which ``responses`` has points.

    A stored row belongs to the tile before the first ``_`` of its ``system_index``; a row without one stays. The result is
    complete below ``store`` before the first month is replaced, so a run that stops half-way can be repeated.
    """
    points, _ = resp.responses_to_samples(responses)
    run = f"{store}/merges/{uuid.uuid4().hex}"
    points.withColumns({"system_index": F.concat_ws("_", "tile_id", "feature_index"), "is_new": F.lit(True)}).write.parquet(f"{run}/points")
    points = spark.read.parquet(f"{run}/points")
    # Both lists are bounded: months of the calendar, and tiles times months.
    months = [r.year * 100 + r.month for r in points.select("year", "month").distinct().collect()]
    covered = F.broadcast(points.select("tile_id", "period").distinct())
    tile = F.regexp_extract("system_index", "^([0-9]+)_", 1).try_cast("int")
    kept = (read_store(spark, store).where((F.col("year") * 100 + F.col("month")).isin(months)).withColumn("tile_id", tile)
            .join(covered, ["tile_id", "period"], "left_anti"))
    kept.select(*COLUMNS).unionByName(points.select(*COLUMNS)).write.parquet(f"{run}/merged")
    if months:
        _write(spark.read.parquet(f"{run}/merged"), store)


def merge_new_responses(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The sample table after the sampling responses of ``data_dir`` were merged into it."""
    store = store or new_output_dir(spark, "merged-samples")
    start_store(load_table(spark, data_dir, "fire_samples"), store)
    merge_responses(spark, store, load_table(spark, data_dir, "sample_responses"))
    return read_store(spark, store)
