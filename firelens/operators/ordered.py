"""Running sums in a global order without a single-partition window.

A window ordered over the whole table runs in one task, which does not scale.
Instead the rows are range-partitioned and sorted on the order key, the layout
is pinned with a reliable checkpoint (so that both passes below see the same
partitions), each partition computes its local running sum in one Arrow pass,
and the per-partition totals -- one row per partition, a bound set by the
partition count -- become offsets that are broadcast back.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firelens.session import ensure_checkpoint_dir


def running_sum(df: DataFrame, order_cols: list[str], value_col: str, out_col: str,
                num_partitions: int | None = None) -> DataFrame:
    """Adds ``out_col``: the inclusive running sum of ``value_col`` in the order of ``order_cols``.

    ``order_cols`` should give a total order (ties are summed in an arbitrary
    but consistent order). ``value_col`` must be an integral column.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = (df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
            .withColumn("_pid", F.spark_partition_id()))
    laid = laid.checkpoint(eager=True)

    schema = T.StructType(laid.schema.fields + [T.StructField("_local", T.LongType(), False)])

    def local_cumsum(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = 0
        for pdf in batches:
            sums = pdf[value_col].fillna(0).astype("int64").cumsum() + carry
            if len(sums):
                carry = int(sums.iloc[-1])
            pdf["_local"] = sums
            yield pdf

    local = laid.mapInPandas(local_cumsum, schema)
    totals = laid.groupBy("_pid").agg(F.sum(value_col).cast("long").alias("_total"))
    offsets = totals.withColumn(
        "_offset", F.coalesce(F.sum("_total").over(
            Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("long")
    ).select("_pid", "_offset")
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(out_col, F.col("_local") + F.col("_offset"))
            .drop("_pid", "_local", "_offset"))


def global_rank(df: DataFrame, order_cols: list[str], out_col: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Adds a 1-based rank in the order of ``order_cols`` (a permutation of 1..N)."""
    return running_sum(df.withColumn("_one", F.lit(1).cast("long")), order_cols, "_one", out_col,
                       num_partitions).drop("_one")
