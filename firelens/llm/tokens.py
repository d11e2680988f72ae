"""Reading texts in tasks: bounded slices of Arrow batches, words and their 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

SLICE_BYTES = 6 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` (binary) has about ``limit`` bytes in each; a longer text stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(at, stop - at)
            at = stop


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (an invertible finaliser)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` word hashes, by joining runs of doubled length."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    base = 0x9E3779B97F4A7C15
    total, offset, run, size = np.zeros(n, np.uint64), 0, words, 1
    while True:
        if length & size:
            total = total * np.uint64(pow(base, size, 1 << 64)) + run[offset:offset + n]
            offset += size
        if offset == length:
            return mix(total)
        run = run[:-size] * np.uint64(pow(base, size, 1 << 64)) + run[size:]
        size *= 2


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to differ from all columns of ``docs``."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def set_aside(docs: DataFrame, names: tuple[str, ...]) -> tuple[DataFrame, dict[str, str]]:
    """Rename the columns of ``docs`` that an operator would replace; the second result renames them back."""
    back: dict[str, str] = {}
    for column in docs.columns:
        if column.lower() in names:
            free = free_name(docs, f"_{column}")
            docs, back[free] = docs.withColumnRenamed(column, free), column
    return docs, back
