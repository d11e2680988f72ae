"""Raw sampling responses: GeoJSON FeatureCollections, one row per request attempt.

A response is usable when its status is 200 and its body parses as a
FeatureCollection. The newest usable response of each tile and month wins;
its features become sample rows. Bodies are large, so the winner is chosen on
narrow columns first and only the winning bodies are exploded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Property names in the responses and the sample-table columns they become.
PROPERTY_COLUMNS = (("fuego", "fire"), ("ndvi", "ndvi"), ("temperatura", "temperature"),
                    ("precipitacion", "precipitation"), ("viento_u", "wind_u"), ("viento_v", "wind_v"),
                    ("elevation", "elevation"), ("pendiente", "slope"), ("cobertura", "land_cover"))
INTEGER_COLUMNS = ("fire", "elevation", "land_cover")

BODY_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("properties", T.StructType([T.StructField(p, T.DoubleType()) for p, _ in PROPERTY_COLUMNS])),
        T.StructField("geometry", T.StructType([
            T.StructField("type", T.StringType()),
            T.StructField("coordinates", T.ArrayType(T.DoubleType())),
        ])),
    ]))),
])

SAMPLE_COLUMNS = ("tile_id", "period", "year", "month", "feature_index", "longitude", "latitude",
                  *[c for _, c in PROPERTY_COLUMNS])


def parsed_body(body: str = "body") -> F.Column:
    return F.from_json(F.col(body), BODY_SCHEMA, {"mode": "PERMISSIVE"})


def is_collection(parsed: F.Column) -> F.Column:
    """The body parsed as a FeatureCollection with a feature list (possibly empty)."""
    return F.coalesce((parsed["type"] == "FeatureCollection") & parsed["features"].isNotNull(), F.lit(False))


def with_validity(responses: DataFrame) -> DataFrame:
    """Adds ``usable`` and ``n_features`` (NULL unless usable), keeping the body out of later shuffles."""
    p = parsed_body()
    return responses.withColumn("_p", p).select(
        "response_id", "tile_id", "period", "fetched_at", "status",
        ((F.col("status") == 200) & is_collection(F.col("_p"))).alias("usable"),
        F.when(is_collection(F.col("_p")), F.size(F.col("_p.features"))).alias("n_features"))


def latest_usable(meta: DataFrame) -> DataFrame:
    """Winning response per tile and month: newest ``fetched_at``, then larger ``response_id``."""
    return (meta.where("usable").groupBy("tile_id", "period")
            .agg(F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("response_id")))


def features_flatten(df: DataFrame, body: str = "body", keep=(), properties=PROPERTY_COLUMNS) -> DataFrame:
    """One row per GeoJSON point of a FeatureCollection body: kept columns, position, coordinates, properties.

    Longitude is coordinate 0 and latitude coordinate 1. A collection without
    features gives no rows, a feature without geometry gives NULL coordinates,
    and a missing or null property is NULL. Properties are renamed to their
    sample-table columns; integer columns are cast.
    """
    feats = df.select(*keep, F.posexplode(parsed_body(body)["features"]).alias("feature_index", "f"))
    props = {c: F.col(f"f.properties.{p}") for p, c in properties}
    return feats.select(
        *keep, F.col("feature_index").cast("int"),
        F.get(F.col("f.geometry.coordinates"), 0).alias("longitude"),
        F.get(F.col("f.geometry.coordinates"), 1).alias("latitude"),
        *[(v.cast("int") if c in INTEGER_COLUMNS else v).alias(c) for c, v in props.items()])


def responses_to_samples(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flattens the winning responses into sample rows; returns ``(rows, quarantine)``.

    One row per feature (features without geometry included, with NULL
    coordinates); missing or null properties are NULL and -9999 stays. The
    quarantine holds status-200 responses whose body is not a FeatureCollection.
    """
    # Bodies are by far the widest column and are never shuffled: there is at most one winner per tile
    # and month of the calendar (48 x 288 ids), which is broadcast, and the quarantine is a plain filter.
    winners = latest_usable(with_validity(responses))
    chosen = responses.join(F.broadcast(winners.select("response_id")), "response_id", "left_semi")
    points = features_flatten(chosen, keep=("tile_id", "period"))
    rows = points.select(
        "tile_id", "period",
        F.substring("period", 1, 4).cast("int").alias("year"),
        F.substring("period", 6, 2).cast("int").alias("month"),
        *[c for c in SAMPLE_COLUMNS if c not in ("tile_id", "period", "year", "month")])
    quarantine = (responses.where((F.col("status") == 200) & ~is_collection(parsed_body()))
                  .withColumn("reason", F.lit("body is not a FeatureCollection")))
    return rows, quarantine


def retry_audit(responses: DataFrame) -> DataFrame:
    """Per tile and month: attempts, failures, whether any succeeded, and the winner's feature count."""
    meta = with_validity(responses)
    order = F.when(F.col("usable"), F.struct("fetched_at", "response_id"))
    return (meta.groupBy("tile_id", "period")
            .agg(F.count(F.lit(1)).cast("long").alias("attempts"),
                 F.count_if(F.col("status") != 200).cast("long").alias("failures"),
                 F.bool_or(F.col("status") == 200).alias("succeeded"),
                 F.max_by(F.when(F.col("usable"), F.col("n_features")), order).alias("_nf"))
            .select("tile_id", "period", "attempts", "failures", "succeeded",
                    F.coalesce("_nf", F.lit(0)).cast("long").alias("features")))


def undelivered(expected: DataFrame, responses: DataFrame) -> DataFrame:
    """Rows of ``expected`` (``tile_id``, ``period``) without a usable response, with their attempts and latest status.

    An empty feature list is a delivery, and a failed attempt after a usable one changes nothing.
    """
    seen = with_validity(responses).groupBy("tile_id", "period").agg(
        F.bool_or("usable").alias("delivered"), F.count(F.lit(1)).alias("attempts"),
        F.max_by("status", F.struct("fetched_at", "response_id")).alias("last_status"))
    return (expected.join(seen, ["tile_id", "period"], "left").where(~F.coalesce("delivered", F.lit(False)))
            .withColumn("attempts", F.coalesce("attempts", F.lit(0))).drop("delivered"))
