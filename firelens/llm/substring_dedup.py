"""Removal of long passages that occur more than once in a corpus.

Two occurrences of a passage start at unrelated word positions, so hashing
every ``k``-th window would miss most of them. A *difference cover* of a period
``v`` is a small set of residues such that any two positions reach it together
after the same shift of less than ``v``. Hashing short anchors only at those
positions (5 of 21) still gives two equal passages a common anchor:

1. hash the anchors of all texts and keep those that occur twice or more;
2. around those anchors only, extend to windows of the full length, and keep
   the windows that occur twice or more;
3. remove every word that such a window covers.

Steps 1 and 2 count pre-aggregated hashes; no pair of occurrences is ever
formed, so a passage shared by a third of all documents costs no more than any
other text. Hashes have 64 bits: among ``n`` different windows, about
``n^2 / 2^65`` are taken for equal by accident.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firelens.llm.hash_tables import BLOCK_SCHEMA, HashTable, block_batch, blocks, shard_count, shard_of, summed, unpack
from firelens.llm.tokens import slices, window_hashes, word_hashes
from firelens.session import new_output_dir

WINDOW_WORDS = 35
PERIOD = 21
COVER = (0, 1, 6, 8, 18)
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
# Hashes gathered before they are sorted and sent: large enough to merge common ones, small enough for any worker.
_FLUSH = 4_000_000


def _anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions at the cover's residues and the hashes of the anchors that start there."""
    every = window_hashes(words, window - PERIOD + 1)
    at = np.flatnonzero(np.isin(np.arange(PERIOD), COVER)[np.arange(len(every)) % PERIOD])
    return at, every[at]


def _member(table: HashTable, keys: np.ndarray) -> np.ndarray:
    distinct, back = np.unique(keys, return_inverse=True)
    return table.find(distinct)[0][back]


def _candidates(texts: list[bytes | None], anchors: HashTable, window: int):
    """Words of each text, and the starts and hashes of its windows that hold an anchor found elsewhere."""
    words = [(t or b"").split() for t in texts]
    hashes = [word_hashes(w) for w in words]
    spots = [_anchors(h, window) for h in hashes]
    known = _member(anchors, np.concatenate([s[1] for s in spots])) if spots else np.empty(0, bool)
    starts, keys, done = [], [], 0
    for h, (at, _) in zip(hashes, spots):
        hit, done = at[known[done:done + len(at)]], done + len(at)
        if len(hit) and len(h) >= window:
            edge = np.zeros(len(h) + 1, np.int64)
            np.add.at(edge, np.maximum(hit - PERIOD + 1, 0), 1)
            np.add.at(edge, hit + 1, -1)
            start = np.flatnonzero(np.cumsum(edge)[:len(h) - window + 1])
            starts.append(start)
            keys.append(window_hashes(h, window)[start])
        else:
            starts.append(np.empty(0, np.int64))
            keys.append(np.empty(0, np.uint64))
    return words, starts, keys


def _repeated(texts: DataFrame, hashes_of, folder: str, shards: int) -> HashTable:
    """Table of the hashes that ``hashes_of`` (a list of texts) finds at least twice in ``texts``."""
    table = HashTable(folder, shards)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush():
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            return block_batch(list(blocks(shard_of(keys, shards), [keys, np.minimum(n, 2).astype(np.uint8)])))

        for part in slices(batches):
            held += hashes_of(part.column("text").to_pylist())
            size = sum(map(len, held))
            if size > _FLUSH:
                yield flush()
                held = []
        if held:
            yield flush()

    def keep(group: pa.Table) -> pa.Table:
        parts = [unpack(d, np.uint64, np.uint8) for d in group.column("data").to_pylist()]
        keys, (n,) = summed(np.concatenate([p[0] for p in parts]), [np.concatenate([p[1] for p in parts]).astype(np.int64)])
        table.write(group.column("shard")[0].as_py(), keys[n > 1])
        return pa.table({"kept": pa.array([int((n > 1).sum())], pa.int64())})

    (texts.mapInArrow(count, BLOCK_SCHEMA).groupBy("shard").applyInArrow(keep, "kept long")
     .agg(F.sum("kept")).collect())
    return table


def _cut(text: bytes, covered: np.ndarray) -> bytes:
    """The text without its covered words; what stands between kept words stays as it was."""
    keep, at = [], 0
    for gone, word in zip(covered, _WORD.finditer(text)):
        if gone:
            keep.append(text[at:word.start()])
            at = word.end()
    return b"".join([*keep, text[at:]])


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, digest: bool = False) -> DataFrame:
    """Remove every word covered by a ``window``-word passage that also starts anywhere else in ``docs``.

    Words are runs of non-blank characters, compared exactly. Returns all columns
    of ``docs`` with ``text`` cleaned, plus ``n_words`` and ``n_removed``; texts
    without a repeat are unchanged and a null text stays null with 0 words. With
    ``digest``, ``text`` is replaced by ``kept_sha256``, the hash of the kept words
    joined by single spaces. Columns of ``docs`` that carry one of the new names
    are replaced.
    """
    if window < PERIOD:
        raise ValueError(f"window must have at least {PERIOD} words")
    spark = docs.sparkSession
    shards, folder = shard_count(spark), new_output_dir(spark, "repeats")
    texts = docs.select(F.col("text").cast("binary").alias("text"))
    anchors = _repeated(texts, lambda t: [_anchors(word_hashes((x or b"").split()), window)[1] for x in t],
                        f"{folder}/anchors", shards)
    windows = _repeated(texts, lambda t: _candidates(t, anchors, window)[2], f"{folder}/windows", shards)
    source = docs.drop("n_words", "n_removed", *["kept_sha256"] * digest)
    kept = [c for c in source.columns if not (digest and c == "text")]

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = part.column("text").to_pylist()
            words, starts, keys = _candidates(texts, anchors, window)
            known, done, rows = _member(windows, np.concatenate(keys)), 0, []
            for text, own, start in zip(texts, words, starts):
                hit, done = start[known[done:done + len(start)]], done + len(start)
                edge = np.zeros(len(own) + 1, np.int64)
                edge[hit] += 1
                np.add.at(edge, hit + window, -1)
                covered = np.cumsum(edge)[:len(own)] > 0
                removed = int(covered.sum())
                if digest:
                    left = [w for w, gone in zip(own, covered) if not gone] if removed else own
                    rows.append((len(own), removed, hashlib.sha256(b" ".join(left)).hexdigest()))
                else:
                    rows.append((len(own), removed, _cut(text, covered) if removed else text))
            n_words, n_removed, result = zip(*rows)
            columns = {c: part.column(c) for c in kept}
            if not digest:
                columns["text"] = pa.array(result, pa.binary())
            columns |= {"n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())}
            if digest:
                columns["kept_sha256"] = pa.array(result, pa.string())
            yield pa.record_batch(list(columns.values()), names=list(columns))

    fields = [T.StructField("text", T.BinaryType()) if c == "text" else source.schema[c] for c in kept]
    fields += [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
    schema = T.StructType(fields + [T.StructField("kept_sha256", T.StringType())] * digest)
    out = source.withColumn("text", F.col("text").cast("binary")).mapInArrow(clean, schema)
    return out if digest else out.withColumn("text", F.col("text").cast("string"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many lie in repeated 35-word passages, and a hash of those that stay."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs, digest=True)
