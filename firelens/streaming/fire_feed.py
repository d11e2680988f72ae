"""Streaming detection feed: running per-pixel monthly fire state as records arrive.

Detections land as Parquet files in a folder, in ingestion order. A
Structured Streaming aggregation keeps, per pixel and month, the set of
distinct (acquisition time, satellite) pairs, the fire flag and the latest
ingestion time in Spark's fault-tolerant state store. Late and repeated rows
are counted like any other: there is no watermark, because a month's label
must reflect every detection ever delivered for it. The state per key is
bounded by the number of satellite overpasses in a month.

Each micro-batch emits the keys it changed with their absolute values; the
sink writes them to ``<table>/batch_id=N`` with overwrite, so a replayed batch
rewrites the same folder and the table stays exactly-once. Readers take the
newest version of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firelens.functions import fire_flag, nan_to_null, period_of_date, trim_space
from firelens.sources.layers import FIRE_OBS

# Every micro-batch commits the state of all partitions, so it should be large enough to keep the whole cluster busy.
BATCH_BYTES = 1 << 30
RESULT_COLUMNS = ("x", "y", "period", "detections", "fire", "last_ingested_at")
STATE_VERSIONS = "x int, y int, period string, detections long, fire int, last_ingested_at timestamp, batch_id long"


def monthly_state(detections: DataFrame) -> DataFrame:
    """The streaming aggregation: one running row per pixel and month."""
    d = detections.withColumns({"t21": nan_to_null("t21"), "period": period_of_date("obs_date"),
                                "sat": F.lower(trim_space("satellite"))})
    return (d.groupBy("x", "y", "period")
            .agg(F.size(F.collect_set(F.struct("acq_time", "sat"))).cast("long").alias("detections"),
                 F.max(F.coalesce(fire_flag("t21"), F.lit(0))).cast("int").alias("fire"),
                 F.max("ingested_at").alias("last_ingested_at")))


def _versioned_sink(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")
    return write


def start_fire_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str, table_dir: str,
                      batch_bytes: int = BATCH_BYTES, available_now: bool = True) -> StreamingQuery:
    """Starts the monthly fire-state stream over the Parquet files in ``source_dir``.

    ``available_now`` processes what is there (in micro-batches of about
    ``batch_bytes`` of files, oldest first) and stops; otherwise the query
    keeps running and picks up new files as they land. Restarting with the
    same ``checkpoint_dir`` resumes from the last committed batch without
    counting any file twice.
    """
    stream = (spark.readStream.schema(FIRE_OBS).option("maxBytesPerTrigger", batch_bytes)
              .option("recursiveFileLookup", "true").parquet(source_dir))
    writer = (monthly_state(stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_versioned_sink(table_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _newest_versions(spark: SparkSession, table_dir: str, compact_dir: str | None) -> DataFrame:
    versions = spark.read.schema(STATE_VERSIONS).parquet(table_dir)
    if compact_dir:
        base = spark.read.schema(STATE_VERSIONS).parquet(compact_dir)
        merged = base.agg(F.max("batch_id")).first()[0]
        versions = base.unionByName(versions.where(F.col("batch_id") > F.lit(-1 if merged is None else merged)))
    latest = F.max_by(F.struct(*RESULT_COLUMNS[3:], "batch_id"), "batch_id").alias("v")
    return versions.groupBy("x", "y", "period").agg(latest).select("x", "y", "period", "v.*")


def read_fire_state(spark: SparkSession, table_dir: str, compact_dir: str | None = None) -> DataFrame:
    """Current state: the newest version of every pixel-month key.

    With the folder of a ``compact_fire_state`` run, only that and the batches after it are read.
    """
    return _newest_versions(spark, table_dir, compact_dir).select(*RESULT_COLUMNS)


def compact_fire_state(spark: SparkSession, table_dir: str, out_dir: str, earlier: str | None = None) -> None:
    """Write the newest version of every key to the new folder ``out_dir``, starting from an ``earlier`` one if given.

    The stream goes on undisturbed. Batch folders up to the newest one merged are no longer
    needed by readers that pass ``out_dir``; removing them is left to the owner of the table.
    """
    _newest_versions(spark, table_dir, earlier).write.parquet(out_dir)


def run_fire_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str, table_dir: str,
                    batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Processes every file available now, then returns the current state table."""
    query = start_fire_stream(spark, source_dir, checkpoint_dir, table_dir, batch_bytes)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_fire_state(spark, table_dir)
