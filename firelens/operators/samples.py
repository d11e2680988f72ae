"""Operators on the sample table: cleaning, class balance, quality and drift reports.

Reports are single aggregations (Spark combines partial aggregates on the
map side), unpivoted afterwards with ``stack`` so the shuffle carries one
partial row per group and task, not one row per feature and sample.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firelens.functions import SENTINEL

FEATURES = ("ndvi", "temperature", "precipitation", "wind_u", "wind_v", "elevation", "slope", "land_cover")
LABEL = "fire"
METADATA_COLUMNS = ("system_index", "geo", "system:index", ".geo", "system:time_start")
CLEAN_COLUMNS = ("fire", "ndvi", "temperature", "precipitation", "wind_u", "wind_v", "elevation", "slope",
                 "land_cover", "longitude", "latitude", "year", "month", "period")
NUMERIC_SAMPLE_COLUMNS = ("fire", "ndvi", "temperature", "precipitation", "wind_u", "wind_v", "elevation",
                          "slope", "land_cover", "longitude", "latitude")


def drop_metadata(df: DataFrame) -> DataFrame:
    """Removes the sampler's bookkeeping columns when present (``drop`` ignores absent names)."""
    return df.drop(*METADATA_COLUMNS)


def _is_double(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def usable(df: DataFrame, c: str, sentinel: float = SENTINEL) -> Column:
    """The value is present: not NULL, not NaN and not the -9999 fill value."""
    cond = F.col(c).isNotNull() & (F.col(c) != F.lit(sentinel))
    if _is_double(df, c):
        cond = cond & ~F.isnan(c)
    return cond


def complete_rows(df: DataFrame, features=FEATURES) -> DataFrame:
    """Rows in which every feature is present."""
    return df.where(reduce(lambda a, b: a & b, [usable(df, c) for c in features]))


def clean_samples(samples: DataFrame, features=FEATURES, label: str = LABEL) -> DataFrame:
    """The training dataset: metadata dropped, rows with a missing feature or label dropped.

    No imputation and no deduplication: repeated rows and NULL coordinates stay.
    """
    df = drop_metadata(samples)
    return complete_rows(df, features).where(F.col(label).isNotNull()).select(*[c for c in CLEAN_COLUMNS if c in df.columns])


def class_filter(df: DataFrame, value: int, label: str = LABEL) -> DataFrame:
    """Rows of one class."""
    return df.where(F.col(label) == F.lit(value))


def class_counts(clean: DataFrame, label: str = LABEL, classes=(0, 1)) -> DataFrame:
    """Rows per class, always one row per listed class (0 when absent), from one global aggregate."""
    counts = clean.agg(*[F.count_if(F.col(label) == F.lit(c)).alias(f"c{i}") for i, c in enumerate(classes)])
    pairs = ", ".join(f"{c}, c{i}" for i, c in enumerate(classes))
    return counts.select(F.expr(f"stack({len(classes)}, {pairs}) AS ({label}, rows)")) \
        .select(F.col(label).cast("int"), F.col("rows").cast("long"))


def class_weights(clean: DataFrame, label: str = LABEL) -> DataFrame:
    """Balanced weights ``n / (2 * n_class)`` for each class present; weights times rows sum to n."""
    per_class = clean.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    # The total is summed over the per-class counts (one row per class), not by a second scan.
    total = F.sum("rows").over(Window.partitionBy())
    return per_class.select(F.col(label).cast("int"), F.col("rows").cast("long"),
                            (total.cast("double") / (F.lit(2.0) * F.col("rows"))).alias("weight"))


def row_weights(clean: DataFrame, label: str = LABEL) -> DataFrame:
    """Attaches each row's class weight.

    The weights table has one row per class, whatever the data, so it is
    broadcast and the rows are not shuffled.
    """
    return clean.join(F.broadcast(class_weights(clean, label).select(label, "weight")), label)


def dataset_summary(named: dict[str, DataFrame]) -> DataFrame:
    """Row count, column count and comma-joined column names per named dataset."""
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
        F.lit(name).alias("dataset"), "rows", F.lit(len(df.columns)).cast("int").alias("columns"),
        F.lit(",".join(df.columns)).alias("column_names")) for name, df in named.items()]
    return reduce(DataFrame.unionByName, parts)


def monthly_totals(samples: DataFrame) -> DataFrame:
    """Per period: rows, fires and the running row total, in period order.

    The running total is a window over the per-month aggregate, whose size is
    bounded by the calendar (twelve rows a year), so one ordered partition is
    enough.
    """
    per = samples.groupBy("period").agg(F.count(F.lit(1)).cast("long").alias("rows"),
                                        F.sum("fire").cast("long").alias("fires"))
    w = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.withColumn("cumulative_rows", F.sum("rows").over(w).cast("long")).orderBy("period")


def quality_report(samples: DataFrame, columns=NUMERIC_SAMPLE_COLUMNS, sentinel: float = SENTINEL) -> DataFrame:
    """Per numeric column: NULL, -9999 and NaN counts and total rows, from one global aggregate."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        aggs.append(F.count_if(F.col(c) == F.lit(sentinel)).alias(f"{c}__sentinels"))
        nan = F.isnan(c) if _is_double(samples, c) else F.lit(False)
        aggs.append(F.count_if(nan).alias(f"{c}__nans"))
    wide = samples.agg(*aggs)
    pairs = ", ".join(f"'{c}', `{c}__nulls`, `{c}__sentinels`, `{c}__nans`" for c in columns)
    return wide.select(F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, nulls, sentinels, nans)"),
                       "_rows").select("column_name", F.col("_rows").cast("long").alias("rows"),
                                       F.col("nulls").cast("long"), F.col("sentinels").cast("long"),
                                       F.col("nans").cast("long"))


def duplicates_audit(samples: DataFrame) -> DataFrame:
    """Periods holding repeated whole rows (NULLs and NaNs compare equal, as in grouping)."""
    groups = samples.groupBy(*samples.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (groups.groupBy("period")
            .agg(F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("distinct_rows"))
            .withColumn("repeated", F.col("rows") - F.col("distinct_rows"))
            .where(F.col("repeated") > 0))


def fire_rate_by(clean: DataFrame, keys=("land_cover", "month"), label: str = LABEL) -> DataFrame:
    """Rows, fires and fire rate per group."""
    return (clean.groupBy(*keys)
            .agg(F.count(F.lit(1)).cast("long").alias("rows"), F.sum(label).cast("long").alias("fires"))
            .withColumn("rate", F.col("fires") / F.col("rows")))


def feature_drift(clean: DataFrame, by: str = "year", features=FEATURES) -> DataFrame:
    """Per group and feature: rows, mean, sample standard deviation, minimum and maximum."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in features:
        c = F.col(f).cast("double")
        aggs += [F.avg(c).alias(f"{f}__mean"), F.stddev_samp(c).alias(f"{f}__sd"),
                 F.min(c).alias(f"{f}__min"), F.max(c).alias(f"{f}__max")]
    wide = clean.groupBy(by).agg(*aggs)
    pairs = ", ".join(f"'{f}', `{f}__mean`, `{f}__sd`, `{f}__min`, `{f}__max`" for f in features)
    return wide.select(by, F.col("_rows").cast("long").alias("rows"),
                       F.expr(f"stack({len(features)}, {pairs}) AS (feature, mean, stddev, min, max)")) \
        .select(by, "feature", "rows", "mean", "stddev", "min", "max")


def feature_vector(df: DataFrame, features=FEATURES, out: str = "features") -> DataFrame:
    """Adds the ordered float32 feature array consumed by the model."""
    return df.withColumn(out, F.array(*[F.col(f).cast("float") for f in features]))


def sample_yield(samples: DataFrame, points_per_tile: int, tile_of: Column) -> DataFrame:
    """Per tile and period: rows delivered, fire rows and their share of the per-tile point ceiling.

    Masked terrain makes a tile yield fewer rows than requested, and a month
    delivered twice yields more, so the share shows both at a glance.
    ``tile_of`` maps a row to its tile (NULL when it has no usable position).
    """
    return (samples.withColumn("tile_id", tile_of)
            .groupBy("tile_id", "period")
            .agg(F.count(F.lit(1)).cast("long").alias("rows"), F.sum(LABEL).cast("long").alias("fires"))
            .withColumn("yield_share", F.col("rows") / F.lit(float(points_per_tile))))


def fire_weather_profile(clean: DataFrame, label: str = LABEL) -> DataFrame:
    """Per fire class and calendar month: rows and the mean NDVI, temperature, precipitation and wind speed.

    Wind speed is the length of the (u, v) wind vector of each row. One
    aggregation with map-side partial sums; at most 24 groups.
    """
    speed = F.sqrt(F.col("wind_u") * F.col("wind_u") + F.col("wind_v") * F.col("wind_v"))
    return (clean.groupBy(label, "month")
            .agg(F.count(F.lit(1)).cast("long").alias("rows"), F.avg("ndvi").alias("ndvi"),
                 F.avg("temperature").alias("temperature"), F.avg("precipitation").alias("precipitation"),
                 F.avg(speed).alias("wind_speed")))
