"""Packing of tokenized documents into training sequences of fixed length.

Two texts of the same token count are interchangeable, so the packing is planned
over the histogram of lengths: at most one row per length, however large the
corpus. The plan treats documents by size. Those above a third of the capacity
fit at most twice into a sequence and are paired greedily, the longest with the
longest that still fits; the shorter ones then go, from the longest down, into
the tightest gap that takes them. The plan lists runs of equal placements, and
every document finds its run by its rank among the documents of its length.
"""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firelens.llm.tokens import slices
from firelens.session import new_output_dir

CAPACITY = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# Distinct words whose ids a task remembers; it starts afresh beyond that.
_REMEMBERED = 600_000
_SALTS = 64
# Punctuation that a tokenizer keeps apart from the letters before it.
_MARKS = ".,;:!?&$#%*"
# Below the first combining mark, letters have one form only, which normalisation leaves as it is.
_COMBINING = "\u0300"
# Byte-level vocabularies write each byte as one character: printable ones as themselves, the others from 256 on.
_BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}


class Run(NamedTuple):
    """``n`` pieces of one length, by rank from ``rank``: ``per`` to a sequence from ``sequence`` on, at ``offset``."""

    length: int
    rank: int
    n: int
    sequence: int
    per: int
    offset: int


def plan(counts: dict[int, int], capacity: int) -> list[Run]:
    """Place ``counts[length]`` pieces of each length (1 to ``capacity``) into sequences."""
    runs: list[Run] = []
    left, used = dict(counts), dict.fromkeys(counts, 0)
    gaps: dict[int, list[tuple[int, int]]] = {}
    order: list[int] = []
    opened = 0

    def put(length: int, n: int, sequence: int, per: int, offset: int) -> None:
        runs.append(Run(length, used[length], n, sequence, per, offset))
        used[length] += n
        left[length] -= n

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in gaps:
                gaps[gap] = []
                insort(order, gap)
            gaps[gap].append((first, n))

    large = sorted(x for x in counts if 3 * x > capacity)
    while large:
        a = large[-1]
        if not left[a]:
            large.pop()
            continue
        fits = bisect_left(large, capacity - a + 1)
        while fits and not left[large[fits - 1]]:
            large.pop(fits - 1)
            fits -= 1
        b = large[fits - 1] if fits else None
        while b == a and left[a] == 1 and fits > 1 and not left[large[fits - 2]]:
            large.pop(fits - 2)
            fits -= 1
        if b == a and left[a] > 1:
            n = left[a] // 2
            put(a, 2 * n, opened, 2, 0)
            leave(capacity - 2 * a, opened, n)
        elif b == a and fits > 1:  # the odd one pairs with the next shorter length that is left
            b, n = large[fits - 2], 1
            put(a, n, opened, 1, 0)
            put(b, n, opened, 1, a)
            leave(capacity - a - b, opened, n)
        elif b is None or b == a:
            n = left[a]
            put(a, n, opened, 1, 0)
            leave(capacity - a, opened, n)
        else:
            n = min(left[a], left[b])
            put(a, n, opened, 1, 0)
            put(b, n, opened, 1, a)
            leave(capacity - a - b, opened, n)
        opened += n

    for s in sorted((x for x in counts if 3 * x <= capacity), reverse=True):
        while left[s]:
            at = bisect_left(order, s)
            if at == len(order):
                n = -(-left[s] // (capacity // s))
                leave(capacity, opened, n)
                opened += n
                continue
            gap = order[at]
            first, n = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap]
                order.pop(at)
            per = min(gap // s, left[s])
            full = min(n, left[s] // per)
            put(s, full * per, first, per, capacity - gap)
            leave(gap - per * s, first, full)
            leave(gap, first + full, n - full)
    return runs


def _encode(encoder, words: list[bytes]) -> list[bytes]:
    """Token ids of blank-free words, as bytes. Plain letters, with or without marks at their end, are most words;
    the tokenizer would split them just there, so its vocabulary model takes them directly, once per distinct stem."""
    model, stems, marks, out, rest = encoder.model, {}, {"": b""}, {}, []
    for word in words:
        lower = word.decode(errors="replace").lower()
        stem = lower.rstrip(_MARKS)
        tail = lower[len(stem):]
        if stem not in stems:
            plain = stem.isalpha() and (stem.isascii() or max(stem) < _COMBINING)
            stems[stem] = array("I", [t.id for t in model.tokenize(
                stem if stem.isascii() else stem.encode().decode("latin-1").translate(_BYTE_LETTERS))]).tobytes() if plain else None
        if stems[stem] is None:
            rest.append(word)
            continue
        if tail not in marks:
            marks[tail] = array("I", encoder.encode(tail, add_special_tokens=False).ids).tobytes()
        out[word] = stems[stem] + marks[tail]
    for at in range(0, len(rest), 10_000):
        some = rest[at:at + 10_000]
        coded = encoder.encode_batch_fast([w.decode(errors="replace") for w in some], add_special_tokens=False)
        out.update((w, array("I", x.ids).tobytes()) for w, x in zip(some, coded))
    return [out[w] for w in words]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize every text, end it with the end token and cut it where it exceeds ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and ``ids`` (little-endian 32-bit
    ids). A null text is an empty one, which still has its end token, and bytes that
    are not UTF-8 are read as replacement characters. Repeated rows have pieces of their own. The tokenizer never
    joins across blanks, so each distinct word is encoded once per task.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        encoder, known = Tokenizer.from_str(definition), {}
        end, width = np.uint32(END_ID).tobytes(), 4 * capacity
        for part in slices(batches):
            split = [(t or b"").split() for t in part.column("text").to_pylist()]
            if len(known) > _REMEMBERED:
                known = {}
            new = list({w for words in split for w in words if w not in known})
            known.update(zip(new, _encode(encoder, new)))
            rows = []
            for doc_id, words in zip(part.column("doc_id").to_pylist(), split):
                ids = b"".join(map(known.__getitem__, words)) + end
                rows += [(doc_id, at // width, at // 4, len(x := ids[at:at + width]) // 4, zlib.crc32(x), x)
                         for at in range(0, len(ids), width)]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(n, t) for n, t in zip(names[1:], (
        T.IntegerType(), T.LongType(), T.LongType(), T.LongType(), T.BinaryType())))])
    from pyspark.sql.pandas.types import to_arrow_schema
    types = to_arrow_schema(schema).types
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(cut, schema)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces (``doc_id``, ``piece``, ``length`` and any others).

    Ranks are counted within salted groups of each length and shifted by the groups
    before them, so a length that a third of all pieces share is no single task.
    """
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(_SALTS)).cast("int"))
    groups = salted.groupBy("length", "salt").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = pieces.sparkSession.createDataFrame(
        pd.DataFrame(plan(counts, capacity), columns=[f"run_{f}" if f != "length" else f for f in Run._fields], dtype="int64"),
        "length long, run_rank long, run_n long, run_sequence long, run_per long, run_offset long")
    earlier = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = groups.select("length", "salt", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    ranked = (salted.withColumn("rank", F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "piece")) - 1)
              .join(starts, ["length", "salt"]).withColumn("rank", F.col("rank") + F.col("first")))
    within = F.col("rank") - F.col("run_rank")
    # The plan has a few runs per length: its size depends on the capacity, not on the data.
    return (ranked.join(F.broadcast(runs), "length").where((within >= 0) & (within < F.col("run_n")))
            .withColumns({"sequence_id": (F.col("run_sequence") + F.floor(within / F.col("run_per"))).cast("long"),
                          "offset": (F.col("run_offset") + within % F.col("run_per") * F.col("length")).cast("long")})
            .select(*pieces.columns, "sequence_id", "offset"))


def pack(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Place the token pieces of all ``docs`` into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the tokenizer's file; by default the one in the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    stored = new_output_dir(docs.sparkSession, "token-pieces")
    token_pieces(docs, tokenizer, capacity).drop("ids").write.parquet(stored)
    return pack_pieces(docs.sparkSession.read.parquet(stored), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4,096 tokens."""
    return pack(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
