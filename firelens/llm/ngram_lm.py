"""Interpolated modified Kneser-Ney language model, counted in Spark and scored from memory-mapped tables.

Training makes tables of sorted hash arrays on shared storage:

* ``numbers``: every distinct token with its count and a number, small for frequent
  tokens. All n-grams are made of these numbers, which take less room than hashes
  when n-grams are sent to the tasks that count them;
* per length from one token to the model's order: every distinct n-gram with its count
  (for single tokens the number of different tokens before it), and every distinct
  context of the next length with what follows it.

What follows a context is the sum of its n-grams' counts and how many of them are
one, two or more. Most counts fit into one byte; the others are in tables of their own.

The tables hold counts of the whole training corpus and grow with it. Workers map the
files while scoring, so no table passes through the driver or into the memory
of a task. A text is scored as its tokens followed by one end token; start markers
stand before it, one less than the order. The probability of token ``w`` after the context ``u`` is

    max(c(u w) - D(c), 0) / c(u)  +  gamma(u) * lower(w)

where ``lower`` is the same discounted estimate after the context without its first
token. For n-grams below the order, ``c`` is the number of different tokens before them,
except that those at the start of a text keep their count. The estimate without
context is interpolated with the uniform distribution over the vocabulary and one
unknown token. Discounts are those of Chen and Goodman (1999), for each length its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firelens.llm.hash_tables import BLOCK_SCHEMA, HashTable, ShortKeyTable, StoredKeys, block_batch, blocks, pack, shard_count, shard_of, summed, unpack
from firelens.llm.tokens import mix, slices, word_hashes
from firelens.session import new_output_dir

ORDER = 3
START, END = np.uint64(1), np.uint64(xxhash.xxh64_intdigest(b" end "))
_FLUSH = 6_000_000
_BYTE = 255
_SCHEMA = f"{BLOCK_SCHEMA}, kinds array<long>"
_WORD = (np.uint32, np.uint32, np.int64, np.uint32, np.uint32, np.uint32)
# Numbers of the start marker and of tokens that training never saw; all others lie between them.
_FIRST, _UNSEEN = 0, 2 ** 32 - 1
# So many first bits of a key choose its shard; n-grams of one context have them in common.
_SHARD_BITS = 20
_SHARED = np.uint64((1 << _SHARD_BITS) - 1 << 64 - _SHARD_BITS)


@dataclass(frozen=True)
class Level:
    """Tables of the n-grams of one length: their counts, and what follows them as contexts (nothing for the longest)."""

    counts: ShortKeyTable
    frequent: ShortKeyTable
    contexts: ShortKeyTable
    busy: ShortKeyTable

    @classmethod
    def inside(cls, folder: str, shards: int) -> Level:
        return cls(*(ShortKeyTable(f"{folder}/{name}", shards, dtypes, _SHARD_BITS) for name, dtypes in (
            ("counts", ("<u1",)), ("frequent", ("<i8",)), ("contexts", ("<u1",)), ("busy", ("<i8", "<u4", "<u4", "<u4")))))

    def write_counts(self, shard: int, keys: np.ndarray, n: np.ndarray) -> None:
        many = n >= _BYTE
        self.counts.write(shard, keys, np.minimum(n, _BYTE))
        self.frequent.write(shard, keys[many], n[many])

    def write_contexts(self, shard: int, keys: np.ndarray, total: np.ndarray, once: np.ndarray, twice: np.ndarray, more: np.ndarray) -> None:
        """A context with few n-grams, none of them seen more than twice, is one byte."""
        many = (more > 0) | (once > 15) | (twice > 14)
        self.contexts.write(shard, keys, np.where(many, _BYTE, once + 16 * twice))
        self.busy.write(shard, keys[many], *(c[many] for c in (total, once, twice, more)))

    def find_counts(self, keys: np.ndarray) -> np.ndarray:
        keys, back = np.unique(keys, return_inverse=True)
        n = self.counts.find(keys)[1][0].astype(np.int64)
        many = np.flatnonzero(n == _BYTE)
        n[many] = self.frequent.find(keys[many])[1][0]
        return n[back]

    def find_contexts(self, keys: np.ndarray) -> list[np.ndarray]:
        keys, back = np.unique(keys, return_inverse=True)
        code = self.contexts.find(keys)[1][0].astype(np.int64)
        once, twice = code % 16, code // 16
        found, many = [once + 2 * twice, once, twice, np.zeros_like(code)], np.flatnonzero(code == _BYTE)
        for column, value in zip(found, self.busy.find(keys[many])[1]):
            column[many] = value
        return [c[back] for c in found]


@dataclass(frozen=True)
class Model:
    """Tables and totals of a trained model; ``levels`` begins with single tokens and ``discounts`` with pairs."""

    numbers: HashTable
    levels: tuple[Level, ...]
    tokens: int
    vocabulary: int
    distinct_pairs: int
    discounts: tuple[tuple[float, float, float], ...]
    lower_discounts: tuple[float, float, float]
    lower_rest: float


def _tokens(texts: list[bytes | None], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, ``order - 1`` start markers before each and an end token after, and where each text starts."""
    split = [(t or b"").lower().split() for t in texts]
    ends = np.cumsum([len(w) + order for w in split])
    out = np.empty(ends[-1], np.uint64)
    starts = np.r_[0, ends[:-1]]
    inside = np.ones(len(out), bool)
    for i in range(order - 1):
        inside[starts + i], out[starts + i] = False, START
    inside[ends - 1], out[ends - 1] = False, END
    out[inside] = word_hashes([w for words in split for w in words])
    return out, starts


def _windows(tokens: np.ndarray, length: int) -> list[np.ndarray]:
    """First, second, ... token of every run of ``length`` tokens."""
    return [tokens[i:len(tokens) - length + 1 + i] for i in range(length)]


def _numbers(table: HashTable, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and count of each of the distinct, sorted token hashes."""
    found, (number, n) = table.find(tokens)
    number[~found] = _UNSEEN
    number[tokens == START] = _FIRST
    return number, n


def _keys(gram: list[np.ndarray]) -> np.ndarray:
    """Keys of n-grams, given as one column of token numbers per place.

    The key of a pair varies with both tokens, so that the pairs of a frequent one lie in all
    shards. A longer n-gram lies in the shard of its context, which is counted there.
    """
    if len(gram) < 3:
        first, *second = (column.astype(np.uint64) for column in gram)
        return mix((first << np.uint64(32)) | second[0] if second else first)
    context = _keys(gram[:-1])
    return (context & _SHARED) | (mix(context * np.uint64(0x9E3779B97F4A7C15) + gram[-1]) >> np.uint64(_SHARD_BITS))


def _distinct(gram: list[np.ndarray], counts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Keys of the distinct n-grams in order, the n-grams, and the sums of their counts."""
    keys = _keys(gram)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], [c[order[first]] for c in gram], np.add.reduceat(counts[order], first, dtype=np.int64)


def _gram_blocks(keys: np.ndarray, gram: list[np.ndarray], counts: np.ndarray, shards: int) -> list[tuple[int, bytes]]:
    """The n-grams and their counts, packed for each shard.

    Numbers are cut into bytes, of which the upper ones are mostly zero, and n-grams with the same
    first tokens stand together, so a block compresses to a fraction of the hashes in it.
    """
    owner = shard_of(keys, shards, _SHARD_BITS)
    cuts = [0, *(np.flatnonzero(np.diff(owner)) + 1), len(owner)]
    rows = []
    for a, b in zip(cuts, cuts[1:]):
        order = a + np.argsort((gram[0][a:b].astype(np.uint64) << np.uint64(32)) | gram[1][a:b])
        digits = [(column[order] >> np.uint32(shift)).astype(np.uint8) for column in gram for shift in (24, 16, 8, 0)]
        rows.append((int(owner[a]), pack(*digits, counts[order].astype(np.uint64))))
    return rows


def _read_grams(data: bytes, length: int) -> list[np.ndarray]:
    """The n-grams and their counts from a block."""
    *digits, counts = unpack(data, *[np.uint8] * (4 * length), np.uint64)
    return [*(np.stack(digits[i:i + 4][::-1], axis=1).view("<u4")[:, 0] for i in range(0, 4 * length, 4)), counts]


def _batch(rows: list[tuple[int, bytes]], kinds: list[int]) -> dict[str, pa.Array]:
    """Columns of ``_SCHEMA``; the first row has the ``kinds``, so that their sum counts them once."""
    shard, data = zip(*rows)
    return {"shard": pa.array(shard, pa.int32()), "data": pa.array(data, pa.binary()),
            "kinds": pa.array([kinds] + [[0] * len(kinds)] * (len(rows) - 1), pa.list_(pa.int64()))}


def _discounts(n: list[int]) -> tuple[float, float, float]:
    """Discounts for counts of one, two and more, from how many counts equal 1, 2, 3 and 4."""
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.0
    return tuple(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.0), float(k)) if n[k - 1] else k * 0.5 for k in (1, 2, 3))


def _chosen(batches: Iterator[pa.RecordBatch], among: StoredKeys | None) -> Iterator[pa.RecordBatch]:
    return slices(batches if among is None else among.choose(batches))


def _number_tokens(texts: DataFrame, among: StoredKeys | None, table: HashTable) -> tuple[int, int]:
    """Fill ``table`` with count and number of every token; returns how many tokens there are, and how many different ones.

    Each shard numbers its own tokens, the most frequent first, in steps of the number of shards.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush():
            tokens, n = (np.concatenate(c) for c in zip(*held))
            tokens, (n,) = summed(tokens, [n])
            return block_batch(list(blocks(shard_of(tokens, table.shards), [tokens, n])))

        for part in _chosen(batches, among):
            held.append(np.unique(_tokens(part.column("text").to_pylist(), 1)[0], return_counts=True))
            size += len(held[-1][0])
            if size > _FLUSH:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    def merge(group: pa.Table) -> pa.Table:
        tokens, n = (np.concatenate(c) for c in zip(*(unpack(d, np.uint64, np.int64) for d in group.column("data").to_pylist())))
        tokens, (n,) = summed(tokens, [n])
        if (len(n) + 1) * table.shards >= _UNSEEN:
            raise OverflowError("the texts have more different tokens than there are numbers")
        shard, number = group.column("shard")[0].as_py(), np.empty(len(n), np.int64)
        number[np.argsort(-n, kind="stable")] = np.arange(len(n)) * table.shards + shard + 1
        table.write(shard, tokens, number, n)
        return pa.table({"tokens": [int(n.sum())], "vocabulary": [len(n)]})

    found = texts.mapInArrow(count, BLOCK_SCHEMA).groupBy("shard").applyInArrow(merge, "tokens long, vocabulary long")
    return tuple(found.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in found.columns]).collect()[0])


def train(docs: DataFrame, trained_on: Column | None = None, order: int = ORDER, among: StoredKeys | None = None) -> Model:
    """Count the texts of ``docs`` for which ``trained_on`` holds (all by default); a null text is an empty one.

    ``order`` is the length of the longest n-grams: a token is predicted from the ``order - 1`` before it.
    With ``among``, only rows whose keys are stored there count.
    """
    if order < 2:
        raise ValueError("order must be 2 or more")
    spark = docs.sparkSession
    shards, folder = shard_count(spark), new_output_dir(spark, "language-model")
    levels = tuple(Level.inside(f"{folder}/{k}-grams", shards) for k in range(1, order + 1))
    numbers = HashTable(f"{folder}/numbers", shards, ("<u4", "<i8"))
    texts = (docs if trained_on is None else docs.where(trained_on)).select(
        F.col("text").cast("binary").alias("text"), *([] if among is None else [among.key()]))
    tokens, vocabulary = _number_tokens(texts, among, numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush():
            gram = _windows(np.concatenate(held), order)
            real = gram[-1] != _FIRST
            found = _distinct([c[real] for c in gram], np.ones(np.count_nonzero(real), np.uint8))
            return pa.RecordBatch.from_pydict(_batch(_gram_blocks(*found, shards), []))

        for part in _chosen(batches, among):
            distinct, back = np.unique(_tokens(part.column("text").to_pylist(), order)[0], return_inverse=True)
            held.append(_numbers(numbers, distinct)[0][back])
            size += len(held[-1])
            if size > _FLUSH:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    def merge_grams(length: int):
        """Store the n-grams of one length and hand on those one token shorter, with the counts of the model."""

        def merge(group: pa.Table) -> pa.Table:
            *gram, c = (np.concatenate(p) for p in zip(*(_read_grams(d, length) for d in group.column("data").to_pylist())))
            keys, gram, c = _distinct(gram, c)
            shard = group.column("shard")[0].as_py()
            levels[length - 1].write_counts(shard, keys, c)
            followers = [f.astype(np.int64) for f in (c, c == 1, c == 2, c > 2)]
            if length > 2:
                contexts, sums = summed(_keys(gram[:-1]), followers)
                levels[length - 2].write_contexts(shard, contexts, *sums)
                rows = _gram_blocks(*_distinct(gram[1:], np.where(gram[1] == _FIRST, c, 1)), shards)
            else:
                # Per token: predecessors as the second of a pair, followers as the first.
                none = np.zeros(len(c), np.int64)
                words, columns = summed(np.concatenate(gram[::-1]), [
                    np.concatenate(x) for x in ((none + 1, none), *((none, f) for f in followers))])
                owner = shard_of(_keys([words]), shards, _SHARD_BITS)
                by_owner = np.argsort(owner, kind="stable")
                rows = list(blocks(owner[by_owner], [x[by_owner].astype(t) for x, t in zip((words, *columns), _WORD)]))
            kinds = [int((c == k).sum()) for k in (1, 2, 3, 4)] + [int(x) for x in np.sum(group.column("kinds").to_pylist(), axis=0)]
            return pa.table(_batch(rows, kinds))

        return merge

    def merge_words(group: pa.Table) -> pa.Table:
        parts = [unpack(d, *_WORD) for d in group.column("data").to_pylist()]
        words, (before, *after) = summed(np.concatenate([p[0] for p in parts]),
                                         [np.concatenate([p[i] for p in parts]).astype(np.int64) for i in range(1, len(_WORD))])
        shard, keys = group.column("shard")[0].as_py(), _keys([words])
        levels[0].write_counts(shard, keys, before)
        levels[0].write_contexts(shard, keys, *after)
        sums = [int((before == k).sum()) for k in (1, 2, 3, 4)] + [int(before.sum())]
        sums += np.sum(group.column("kinds").to_pylist(), axis=0).tolist()
        return pa.table({f"s{i}": pa.array([int(v)], pa.int64()) for i, v in enumerate(sums)})

    names = [f"s{i}" for i in range(5 + 4 * (order - 1))]
    rows = texts.mapInArrow(count, _SCHEMA)
    for length in range(order, 1, -1):
        rows = rows.groupBy("shard").applyInArrow(merge_grams(length), _SCHEMA)
    row = (rows.groupBy("shard").applyInArrow(merge_words, ", ".join(f"{c} long" for c in names))
           .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names]).collect()[0])
    lower, distinct, kinds = list(row[:4]), row[4], list(row[5:])
    d = _discounts(lower)
    more = vocabulary - lower[0] - lower[1]
    rest = (d[0] * lower[0] + d[1] * lower[1] + d[2] * more) / distinct if distinct else 1.0
    return Model(numbers, levels, tokens, vocabulary, distinct, tuple(_discounts(kinds[i:i + 4]) for i in range(0, len(kinds), 4)), d, rest)


def _by_count(n: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    return np.array([0.0, *discounts])[np.minimum(n, 3)]


def _token_scores(model: Model, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count of every token in the training texts and log10 of its probability after the tokens before it."""
    distinct, back = np.unique(tokens, return_inverse=True)
    number, n = _numbers(model.numbers, distinct)
    words = _keys([number])
    before, after = model.levels[0].find_counts(words), model.levels[0].find_contexts(words)
    uniform = 1 / (model.vocabulary + 1)
    lower = model.lower_rest * uniform
    if model.distinct_pairs:
        lower = lower + np.maximum(before - _by_count(before, model.lower_discounts), 0) / model.distinct_pairs
    p = np.broadcast_to(lower, len(distinct))[back]
    numbers = number[back]
    for length, (level, d) in enumerate(zip(model.levels[1:], model.discounts), 2):
        gram = _windows(numbers, length)
        seen = level.find_counts(_keys(gram))
        total, once, twice, more = [c[back[:-1]] for c in after] if length == 2 else model.levels[length - 2].find_contexts(_keys(gram[:-1]))
        shorter = p[length - 1:]
        longer = np.maximum(seen - _by_count(seen, d), 0) + (d[0] * once + d[1] * twice + d[2] * more) * shorter
        p[length - 1:] = np.where(total > 0, longer / np.maximum(total, 1), shorter)
    return n[back], np.log10(p)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add to every row of ``docs`` (without its text) how well the model predicts the text.

    ``n_tokens`` counts words and one end token, ``n_known`` those seen in training,
    ``score`` is the log10 probability of the text, and ``base_score`` that of an
    add-one unigram model over the same counts. A null text is scored as an empty one.
    """
    added = [("n_tokens", T.LongType()), ("n_known", T.LongType()), ("base_score", T.DoubleType()), ("score", T.DoubleType())]
    source = docs.drop(*[name for name, _ in added]).withColumn("text", F.col("text").cast("binary"))
    kept = [c for c in source.columns if c != "text"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            tokens, starts = _tokens(part.column("text").to_pylist(), len(model.levels))
            n, logs = _token_scores(model, tokens)
            real = tokens != START
            base = np.where(real, np.log10((n + 1) / (model.tokens + model.vocabulary + 1)), 0.0)
            logs = np.where(real, logs, 0.0)
            values = [np.add.reduceat(real.astype(np.int64), starts), np.add.reduceat((real & (n > 0)).astype(np.int64), starts),
                      np.add.reduceat(base, starts), np.add.reduceat(logs, starts)]
            yield pa.record_batch([*(part.column(c) for c in kept), *map(pa.array, values)],
                                  names=[*kept, *(name for name, _ in added)])

    return source.mapInArrow(measure, T.StructType([source.schema[c] for c in kept] + [T.StructField(*a) for a in added]))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model of six sevenths of them; ``held_out`` marks the seventh it never saw."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text", F.coalesce(fold == 2, F.lit(False)).alias("held_out"))
    model = train(docs, ~F.col("held_out"))
    return score(docs, model).select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                                     "base_score", "score")
