"""Declared schemas and readers for the raster layers and sample tables.

Every table is read with a declared ``StructType``. Before reading, the file
schema (Parquet footers only) is compared with the declaration and a mismatch
raises, so a renamed or retyped column fails loudly instead of turning into
NULLs. Double columns of raster layers get NaN turned into NULL at the scan, so
no later comparison can mistake NaN for a value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firelens.functions import nan_to_null

I, L, D, S = T.IntegerType(), T.LongType(), T.DoubleType(), T.StringType()
DATE, TS, B = T.DateType(), T.TimestampType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FIRE_OBS = _schema(("detection_id", L), ("x", I), ("y", I), ("obs_date", DATE), ("acq_time", TS),
                   ("satellite", S), ("t21", D), ("confidence", I), ("ingested_at", TS))
VEG_OBS = _schema(("x", I), ("y", I), ("obs_date", DATE), ("ndvi_raw", I))
WEATHER_OBS = _schema(("x", I), ("y", I), ("obs_date", DATE), ("temperature", D), ("precipitation", D),
                      ("wind_u", D), ("wind_v", D))
ELEVATION_PX = _schema(("x", I), ("y", I), ("elevation", I))
LANDCOVER_PX = _schema(("x", I), ("y", I), ("edition", I), ("land_cover", I))
FIRE_SAMPLES = _schema(("system_index", S), ("fire", I), ("ndvi", D), ("temperature", D), ("precipitation", D),
                       ("wind_u", D), ("wind_v", D), ("elevation", I), ("slope", D), ("land_cover", I),
                       ("longitude", D), ("latitude", D), ("year", I), ("month", I), ("period", S), ("geo", S))
SAMPLE_RESPONSES = _schema(("response_id", L), ("tile_id", I), ("period", S), ("fetched_at", TS),
                           ("status", I), ("body", S))
EXTRACT_LEDGER = _schema(("line_no", L), ("period", S), ("status", S), ("written_at", TS))
RISK_SCENARIOS = _schema(("scenario_id", I), ("name", S), ("temperature", D), ("precipitation", D),
                         ("wind_u", D), ("wind_v", D))

SCHEMAS: dict[str, T.StructType] = {
    "fire_obs": FIRE_OBS,
    "veg_obs": VEG_OBS,
    "weather_obs": WEATHER_OBS,
    "elevation_px": ELEVATION_PX,
    "landcover_px": LANDCOVER_PX,
    "fire_samples": FIRE_SAMPLES,
    "sample_responses": SAMPLE_RESPONSES,
    "extract_ledger": EXTRACT_LEDGER,
    "risk_scenarios": RISK_SCENARIOS,
}

# Layers whose double columns carry measurements (NaN there means "no value").
RASTER_LAYERS = ("fire_obs", "veg_obs", "weather_obs", "elevation_px", "landcover_px")
# Columns that identify a pixel (and a date or edition) rather than measure it.
KEY_COLUMNS = ("x", "y", "obs_date", "edition")


class SchemaMismatch(ValueError):
    """A table's stored schema does not match its declaration."""


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Raises if a declared column is missing or stored with another type."""
    stored = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(f"{field.name} is {stored[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                  nan_as_null: bool = False) -> DataFrame:
    """Reads a table with a declared schema after checking the stored schema against it."""
    check_schema(spark.read.format(fmt).load(path).schema, schema, path)
    df = spark.read.format(fmt).schema(schema).load(path)
    if nan_as_null:
        doubles = [f.name for f in schema.fields if isinstance(f.dataType, T.DoubleType)]
        if doubles:
            df = df.withColumns({c: nan_to_null(c) for c in doubles})
    return df


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str, nan_as_null: bool | None = None) -> DataFrame:
    """Loads one named table from a folder of ``<name>.parquet`` tables.

    Raster layers get NaN turned into NULL by default; the sample table keeps
    NaN because cleaning and quality reports must see it.
    """
    if nan_as_null is None:
        nan_as_null = name in RASTER_LAYERS
    return read_declared(spark, table_path(data_dir, name), SCHEMAS[name], nan_as_null=nan_as_null)


def layer_scan_report(layers: dict[str, DataFrame]) -> DataFrame:
    """Per layer: rows read, distinct rows kept after NaN conversion, NULL cells in value columns.

    Each layer needs one aggregation by all columns (which collapses whole
    repeated rows with a map-side partial aggregate) and one global sum.
    """
    out = None
    for name, df in layers.items():
        cols = df.columns
        value_cols = [c for c in cols if c not in KEY_COLUMNS]
        grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        nulls = sum((F.col(c).isNull().cast("long") for c in value_cols), F.lit(0).cast("long"))
        report = grouped.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_read"),
            F.count(F.lit(1)).cast("long").alias("rows_kept"),
            F.coalesce(F.sum(nulls), F.lit(0)).cast("long").alias("null_values"),
        ).select(F.lit(name).alias("layer"), "rows_read", "rows_kept", "null_values")
        out = report if out is None else out.unionByName(report)
    return out
