"""Reproducible splits, oversampling and shuffling of training rows.

Every random choice is a hash of a seed and the row's own values, so results
do not depend on row order, partitioning or retries of lost tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firelens.functions import seeded_key, seeded_unit
from firelens.operators.ordered import global_rank

SEED = 42
TEST_FRACTION = 0.2
POSITIVE_RATIO = 5


def train_test_split(clean: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED,
                     keys: list[str] | None = None) -> DataFrame:
    """Adds ``is_test``: a seeded function of the row's values (or of ``keys``), about ``test_fraction`` true.

    Identical rows land on the same side, and the split needs no shuffle.
    """
    cols = keys or clean.columns
    return clean.withColumn("is_test", seeded_unit(seed, *cols) < F.lit(test_fraction))


def spatial_holdout_split(clean: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED,
                          place=("longitude", "latitude")) -> DataFrame:
    """Adds ``is_test`` from the place only, so every month of a place falls on one side.

    Rows without coordinates have no place and stay in training.
    """
    known = F.col(place[0]).isNotNull() & F.col(place[1]).isNotNull()
    return clean.withColumn("is_test", known & (seeded_unit(seed, *place) < F.lit(test_fraction)))


def oversample(train: DataFrame, label: str = "fire", ratio: int = POSITIVE_RATIO) -> DataFrame:
    """Repeats each positive row ``k = max(1, n_neg // (ratio * n_pos))`` times; negatives stay once.

    ``copy_index`` numbers the copies from 1. The class counts come from one
    global aggregate used as a scalar, and the copies are generated in place
    with ``explode``, so no row moves between tasks. With one class only the
    input comes back unchanged (k = 1).
    """
    counts = train.agg(F.count_if(F.col(label) == 0).alias("n_neg"), F.count_if(F.col(label) == 1).alias("n_pos"))
    k = counts.select(
        F.greatest(F.lit(1), F.coalesce(
            F.floor(F.try_divide(F.col("n_neg"), F.lit(ratio) * F.col("n_pos"))), F.lit(1))).cast("int")
    ).scalar()
    copies = F.when(F.col(label) == 1, k).otherwise(F.lit(1))
    return train.withColumn("copy_index", F.explode(F.sequence(F.lit(1), copies)))


def shuffle_key(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Adds ``shuffle_key``: a seeded hash of all the row's values (copies differ by ``copy_index``)."""
    return df.withColumn("shuffle_key", seeded_key(seed, *df.columns))


def seeded_shuffle(df: DataFrame, seed: int = SEED, keep=None) -> DataFrame:
    """Adds ``shuffle_rank`` 1..N: a reproducible permutation ordered by the seeded row hash.

    The hash covers all columns; only those in ``keep`` (default: all) are then sorted and returned.

    Rows with equal hashes are identical rows, so their relative order cannot
    change the result; a row id breaks those ties only so that a large group of
    identical rows can still be split across range partitions. The rank is
    computed with a distributed running count, not a single-partition window.
    """
    keyed = (shuffle_key(df, seed).select(*(keep or df.columns), "shuffle_key")
             .withColumn("_tie", F.monotonically_increasing_id()))
    ranked = global_rank(keyed, ["shuffle_key", "_tie"], "shuffle_rank")
    return ranked.drop("shuffle_key", "_tie")
