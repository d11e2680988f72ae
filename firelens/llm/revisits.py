"""Web-archive revisit records resolved to the responses they refer to.

A crawler that is told "304 Not Modified" stores a revisit record without a
body. Its content is that of the latest earlier full response for the same
page. This is an as-of join by canonical address and time. A single address may
hold a large part of all records, so records are ordered over addresses *and*
time and cut into pieces of equal size; each piece is resolved by itself, and
the last response of earlier pieces is carried over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firelens.session import new_output_dir

# Headers that a 304 response may update in the stored one (RFC 9110, section 15.4.5).
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "vary")


def canonical_url(url: Column | str) -> Column:
    """Address without fragment, default port, leading ``www.`` or trailing slash; host in lower case, query sorted."""
    url = F.trim(F.col(url) if isinstance(url, str) else url)
    part = lambda i: F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)\??([^#]*)", i)
    host = F.regexp_replace(F.regexp_replace(F.lower(part(2)), r":(80|443)$", ""), r"^www\.", "")
    query = F.array_join(F.array_sort(F.filter(F.split(part(4), "&"), lambda x: x != "")), "&")
    whole = F.concat(host, F.regexp_replace(part(3), r"/+$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))
    return F.when(part(1) == "", url).otherwise(whole)


def _headers(column: str) -> Column:
    """Headers with names in lower case; of two that become equal, the one whose own spelling sorts first stays."""
    entries = F.transform(F.array_sort(F.map_entries(F.coalesce(column, F.create_map().cast("map<string,string>")))),
                          lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    return F.map_from_entries(F.filter(
        entries, lambda e, i: F.array_position(F.transform(entries, lambda x: x["key"]), e["key"]) == i + 1))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Find the response behind every record.

    ``records`` has ``record_id``, ``url``, ``captured_at``, ``kind`` (``response`` or
    ``revisit``), ``headers`` (a map) and ``digest`` (of the body). Returns one row per
    record: ``record_id``, ``page`` (the canonical address), ``captured_at``, ``kind``,
    ``outcome``, ``payload_id`` (the record with the body) and ``headers``. Outcomes are

    * ``response``: the record has its own body;
    * ``resolved``: entity tag, else modification date, else digest agree with the
      latest earlier response, whose headers are merged with those that a "not
      modified" answer may update;
    * ``changed``: they disagree, so the response is not the content;
    * ``unverified``: the two records have no validator in common;
    * ``missing``: there is no earlier response, or address or time is null.

    Of records with equal time, the smaller ``record_id`` is the earlier. Only
    ``resolved`` and ``response`` records have a ``payload_id``.
    """
    spark = records.sparkSession
    rows = records.select("record_id", canonical_url("url").alias("page"), "captured_at", "kind", _headers("headers").alias("headers"), "digest")
    folder = new_output_dir(spark, "revisits")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (rows.repartitionByRange(parts, "page", "captured_at", "record_id").withColumn("piece", F.spark_partition_id())
     .write.parquet(folder))
    pieces = spark.read.parquet(folder)
    usable = (F.col("kind") == "response") & F.col("page").isNotNull() & F.col("captured_at").isNotNull()
    full = F.when(usable, F.struct("record_id", "headers", "digest"))
    order = F.struct("captured_at", "record_id")
    last = pieces.where(usable).groupBy("page", "piece").agg(F.max_by(full, order).alias("last"))
    ends = pieces.select("page", "piece").distinct().join(last, ["page", "piece"], "left")
    carried = ends.withColumn("carried", F.last("last", ignorenulls=True).over(
        Window.partitionBy("page").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1))).drop("last").where("carried is not null")
    before = Window.partitionBy("page", "piece").orderBy("captured_at", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    found = (pieces.withColumn("near", F.last(full, ignorenulls=True).over(before)).join(carried, ["page", "piece"], "left")
             .withColumn("source", F.when(F.col("captured_at").isNotNull(), F.coalesce("near", "carried"))))
    tag = lambda c: F.regexp_replace(F.col(c)["etag"], "^W/", "")
    agrees = F.coalesce(tag("headers") == tag("source.headers"),
                        F.col("headers")["last-modified"] == F.col("source.headers")["last-modified"],
                        F.col("digest") == F.col("source.digest"))
    outcome = (F.when(F.col("kind") == "response", "response").when(F.col("source").isNull(), "missing")
               .when(agrees, "resolved").when(~agrees, "changed").otherwise("unverified"))
    updates = F.map_filter("headers", lambda k, _: k.isin(*UPDATED_HEADERS))
    merged = F.map_concat(F.map_filter("source.headers", lambda k, _: ~F.array_contains(F.map_keys(updates), k)), updates)
    done = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id", "page", "captured_at", "kind", "outcome",
        F.when(F.col("outcome") == "response", F.col("record_id")).when(done, F.col("source.record_id")).alias("payload_id"),
        F.when(done, merged).otherwise(F.col("headers")).alias("headers"))
