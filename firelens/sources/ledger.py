"""The extraction ledger: which months are finished.

A ledger line holds a ``yyyy-MM`` label (old writers left stray spaces,
tabs and carriage returns around it), a status (``done``/``failed``; NULL on old
lines means done) and the time it was written. Repeated lines are harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firelens.functions import trim_space
from firelens.grid import POINTS_PER_TILE, tile_counts

DONE = "done"
FAILED = "failed"


def normalise_ledger(ledger: DataFrame) -> DataFrame:
    """Trims the label and reads a NULL status as done."""
    return ledger.withColumns({"period": trim_space("period"),
                               "status": F.coalesce(F.col("status"), F.lit(DONE))})


def done_months(ledger: DataFrame) -> DataFrame:
    """Distinct labels of months recorded as done (status compared exactly)."""
    return normalise_ledger(ledger).where(F.col("status") == DONE).select("period").distinct()


def pending_months(calendar: DataFrame, ledger: DataFrame, points_per_tile: int = POINTS_PER_TILE) -> DataFrame:
    """Calendar months not done yet, with each month's row ceiling (tiles x points per tile)."""
    nx, ny = tile_counts()
    return (calendar.join(done_months(ledger), "period", "left_anti")
            .select("period", "year", "month",
                    F.lit(nx * ny * points_per_tile).cast("long").alias("max_rows")))


def ledger_state(ledger: DataFrame) -> DataFrame:
    """One row per normalised month: status of its latest line, line count, first and last write."""
    return (normalise_ledger(ledger).groupBy("period")
            .agg(F.max_by("status", "line_no").alias("status"),
                 F.count(F.lit(1)).cast("long").alias("lines"),
                 F.min("written_at").alias("first_written"),
                 F.max("written_at").alias("last_written")))
