"""Coarser levels of the sample table, averaged from its pixels instead of picked.

A level is stored as sums, so the next one adds up four cells and never reads the
pixels again, and any mean, at any level, is that of the pixels themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firelens.functions import SENTINEL
from firelens.operators.composite import WEATHER_BANDS

LEVELS = 6
DATED = ("ndvi", *WEATHER_BANDS)
TERRAIN = ("elevation", "slope")
_CELL = ["cell_x", "cell_y", "year", "month"]


def build_pyramid(samples: DataFrame, out_dir: str, levels: int = LEVELS) -> DataFrame:
    """Store the sums of level 1 to ``levels`` below ``out_dir``, one folder per level, and return all levels' cells.

    A cell of level k covers ``2^k`` by ``2^k`` pixels. Sums are kept per land-cover class, of which a cell has a few.
    """
    spark = samples.sparkSession
    present = {c: F.col(c) != F.lit(SENTINEL) for c in DATED}
    sums = samples.select(
        F.col("x").alias("cell_x"), F.col("y").alias("cell_y"), "year", "month", "land_cover", F.lit(1).cast("long").alias("pixels"),
        F.col("fire").cast("long").alias("fire_pixels"), *[F.col(c).cast("double").alias(c) for c in TERRAIN],
        *[F.when(p, F.col(c)).otherwise(0.0).alias(c) for c, p in present.items()],
        *[p.cast("long").alias(f"n_{c}") for c, p in present.items()])
    added = [c for c in sums.columns if c not in (*_CELL, "land_cover")]
    for level in range(1, levels + 1):
        halved = sums.withColumns({c: F.floor(F.col(c) / 2).cast("int") for c in ("cell_x", "cell_y")})
        halved.groupBy(*_CELL, "land_cover").agg(*[F.sum(c).alias(c) for c in added]).write.parquet(f"{out_dir}/level={level}")
        sums = spark.read.parquet(f"{out_dir}/level={level}")
    return read_pyramid(spark.read.parquet(out_dir))


def read_pyramid(sums: DataFrame) -> DataFrame:
    """Means, fire counts and the most frequent land cover (the smaller code on ties) of stored cells.

    A filter on ``level`` reads that level's folder alone.
    """
    total = {c: F.sum(c) for c in ("pixels", "fire_pixels", *TERRAIN, *DATED)}
    common = F.max(F.struct(F.col("pixels"), (-F.col("land_cover")).alias("code")))["code"]
    return sums.groupBy("level", *_CELL).agg(
        total["pixels"].alias("pixels"), total["fire_pixels"].alias("fire_pixels"),
        *[F.coalesce(F.try_divide(total[c], F.sum(f"n_{c}")), F.lit(SENTINEL)).alias(c) for c in DATED],
        *[(total[c] / total["pixels"]).alias(c) for c in TERRAIN], (-common).alias("land_cover"))
