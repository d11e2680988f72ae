"""Sorted 64-bit hash tables on shared storage, built by Spark tasks and memory-mapped by workers.

A table is cut into shards by the high bits of the key. Producers pre-aggregate
their rows and send one packed block per shard, so a frequent key costs one
entry per block however often it occurs, and the shuffle moves few large rows.
One task per shard merges its blocks and writes one file; the file's name
depends on nothing but the shard, and its content on nothing but the data, so a
task that runs again after a lost executor replaces it by the same bytes.
Readers keep no table in memory: they sort their keys and map one shard after
the other.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

BLOCK_SCHEMA = "shard int, data binary"


def shard_count(spark: SparkSession) -> int:
    """Shards follow the session's shuffle partitions, the setting that is sized to the data."""
    return max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))


def shard_of(keys: np.ndarray, shards: int, bits: int = 32) -> np.ndarray:
    """Shard of each key, from its first ``bits`` bits; grows with the key, so sorted keys stay sorted by shard."""
    return (((keys >> np.uint64(64 - bits)) * np.uint64(shards)) >> np.uint64(bits)).astype(np.int64)


def pack(*columns: np.ndarray) -> bytes:
    """Columns as compressed bytes; the first one as differences, which are small where it is sorted."""
    first = np.diff(columns[0], prepend=columns[0].dtype.type(0))
    raw = b"".join(c.tobytes() for c in (first, *columns[1:]))
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def unpack(data: bytes, *dtypes) -> list[np.ndarray]:
    raw = pa.decompress(data[8:], decompressed_size=int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    columns = _columns_of(raw, dtypes)
    return [np.cumsum(columns[0], dtype=columns[0].dtype), *columns[1:]]


def _columns_of(data, dtypes) -> list[np.ndarray]:
    n = len(data) // sum(np.dtype(t).itemsize for t in dtypes)
    out, at = [], 0
    for t in dtypes:
        out.append(np.frombuffer(data, t, n, at))
        at += out[-1].nbytes
    return out


def blocks(owner: np.ndarray, columns: list[np.ndarray]) -> Iterator[tuple[int, bytes]]:
    """Cut columns that are sorted by the shard that owns each entry into one packed block per shard."""
    cuts = np.flatnonzero(np.diff(owner)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(owner)]):
        if b > a:
            yield int(owner[a]), pack(*(c[a:b] for c in columns))


def block_batch(rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())],
                           names=["shard", "data"])


def summed(keys: np.ndarray, columns: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Distinct keys in order, with the sum of each column over equal keys."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
    return keys[first], [np.add.reduceat(c[order], first) if len(first) else c[:0] for c in columns]


@dataclass(frozen=True)
class HashTable:
    """Where a table lies and what its values are; small enough to travel with every task."""

    folder: str
    shards: int
    dtypes: tuple[str, ...] = ()
    shard_bits: int = 32

    def _file(self, shard: int) -> tuple[pafs.FileSystem, str]:
        uri = self.folder if urlparse(self.folder).scheme else f"file://{self.folder}"
        filesystem, path = pafs.FileSystem.from_uri(uri)
        return filesystem, f"{path}/shard-{shard:06d}"

    def write(self, shard: int, keys: np.ndarray, *values: np.ndarray) -> None:
        """Write one shard (keys sorted and distinct); readers only ever see a finished file."""
        self._store(shard, keys.astype(np.uint64), *(v.astype(t) for v, t in zip(values, self.dtypes, strict=True)))

    def _store(self, shard: int, *columns: np.ndarray) -> None:
        filesystem, path = self._file(shard)
        filesystem.create_dir(os.path.dirname(path), recursive=True)
        part = f"{path}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(part) as out:
            for column in columns:
                out.write(memoryview(np.ascontiguousarray(column)).cast("B") if len(column) else b"")
        filesystem.move(part, path)

    def _bytes(self, shard: int) -> np.ndarray | None:
        filesystem, path = self._file(shard)
        if isinstance(filesystem, pafs.LocalFileSystem):
            if not os.path.exists(path) or not os.path.getsize(path):
                return None
            data = np.memmap(path, np.uint8, "r")
        else:  # storage that cannot be mapped: one shard at a time is read instead
            if filesystem.get_file_info(path).type == pafs.FileType.NotFound:
                return None
            with filesystem.open_input_file(path) as file:
                data = np.frombuffer(file.read(), np.uint8)
        return data if len(data) else None

    def _look_up(self, data: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """For each key a place in one shard and whether it stands there, and the shard's values."""
        known, *values = _columns_of(data, (np.uint64, *self.dtypes))
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        return at, known[at] == keys, values

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """For sorted keys: whether each is in the table, and its values (0 where it is not)."""
        found = np.zeros(len(keys), bool)
        values = [np.zeros(len(keys), t) for t in self.dtypes]
        owner = shard_of(keys, self.shards, self.shard_bits)
        cuts = np.flatnonzero(np.diff(owner)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(keys)]):
            data = self._bytes(int(owner[a])) if b > a else None
            if data is None:
                continue
            at, found[a:b], columns = self._look_up(data, keys[a:b])
            for value, column in zip(values, columns):
                value[a:b] = np.where(found[a:b], column[at], 0)
        return found, values


@dataclass(frozen=True)
class StoredKeys:
    """The values of a column as a table of hashes, by which tasks choose rows without a join.

    The rows are those of a left semi join, so a null is never among them, but none moves between machines.
    """

    table: HashTable
    column: str
    dtype: DataType

    @classmethod
    def of(cls, values: DataFrame, column: str, dtype: DataType, folder: str) -> StoredKeys:
        """Store the values of ``column``, as ``dtype``, in the new ``folder``."""
        keys = cls(HashTable(folder, shard_count(values.sparkSession)), column, dtype)

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = np.unique(batch.column("key").drop_null().to_numpy().view(np.uint64))
                if len(found):
                    yield block_batch(list(blocks(shard_of(found, keys.table.shards), [found])))

        def store(group: pa.Table) -> pa.Table:
            found = np.unique(np.concatenate([unpack(d, np.uint64)[0] for d in group.column("data").to_pylist()]))
            keys.table.write(group.column("shard")[0].as_py(), found)
            return pa.table({"n": [len(found)]})

        (values.select(keys.key()).mapInArrow(cut, BLOCK_SCHEMA)
         .groupBy("shard").applyInArrow(store, "n long").agg(F.sum("n")).collect())
        return keys

    def key(self) -> Column:
        """What ``choose`` looks up, as the column ``key``; null for null."""
        value = F.col(self.column).cast(self.dtype)
        return F.when(value.isNotNull(), F.xxhash64(value)).alias("key")

    def choose(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows of each batch whose ``key`` is stored."""
        for batch in batches:
            batch = batch.filter(batch.column("key").is_valid())
            distinct, back = np.unique(batch.column("key").to_numpy().view(np.uint64), return_inverse=True)
            yield batch.filter(pa.array(self.table.find(distinct)[0][back], pa.bool_()))


@dataclass(frozen=True)
class ShortKeyTable(HashTable):
    """A table that stores 32 bits of each key, and the bits before them as the key's place.

    Inside a shard, keys are ordered by the bits that did not choose it. A directory says where the keys with the same
    first bits begin; it has an entry for 8 to 16 keys, whatever their number. So a key costs less than 5 bytes instead of 8, and
    one that is not in the table is taken for one that is with a chance of about 3 in a billion, at any size of the table.
    """

    def _turned(self, keys: np.ndarray) -> np.ndarray:
        bits = np.uint64(self.shard_bits)
        return (keys << bits) | (keys >> (np.uint64(64) - bits))

    @staticmethod
    def _cut(turned: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """The directory's entry of each key, and the 32 bits behind those that it stands for."""
        return (turned >> np.uint64(64 - bits)).astype(np.int64), (turned << np.uint64(bits) >> np.uint64(32)).astype("<u4")

    def write(self, shard: int, keys: np.ndarray, *values: np.ndarray) -> None:
        if not len(keys):
            return self._store(shard)
        turned = self._turned(keys)
        order = np.argsort(turned)
        bits = max(1, len(keys).bit_length() - 4)
        entry, rest = self._cut(turned[order], bits)
        directory = np.r_[0, np.cumsum(np.bincount(entry, minlength=1 << bits))].astype("<u4")
        self._store(shard, np.array([bits], "<u4"), directory, rest, *(v[order].astype(t) for v, t in zip(values, self.dtypes, strict=True)))

    def _look_up(self, data: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        bits = int(data[:4].view("<u4")[0])
        start = 4 * ((1 << bits) + 2)
        directory = data[4:start].view("<u4")
        known, *values = _columns_of(data[start:], ("<u4", *self.dtypes))
        turned = self._turned(keys)
        order = np.argsort(turned)  # so that the file is read from front to back
        entry, rest = self._cut(turned[order], bits)
        low, end = directory[entry].astype(np.int64), directory[entry + 1].astype(np.int64)
        high = end.copy()
        while (low < high).any():
            middle = (low + high) >> 1
            below = (low < high) & (known[np.minimum(middle, len(known) - 1)] < rest)
            high = np.where(below, high, np.minimum(middle, high))
            low = np.where(below, middle + 1, low)
        at, found = np.empty(len(keys), np.int64), np.empty(len(keys), bool)
        at[order] = np.minimum(low, len(known) - 1)
        found[order] = (low < end) & (known[at[order]] == rest)
        return at, found, values
