"""Phrases whose words belong together, mined from a corpus with exact counts.

Phrases of every length are counted in one go. Each word occurrence starts one
window of the longest length, held in columns ``w1``, ``w2``, ... and padded
where the piece of text ends. Only these longest windows are counted. A phrase
is the beginning of the windows that start with it, so one SQL ``ROLLUP`` over
the columns sums them into the counts of all shorter phrases, of single words
and of all words.

Most windows begin with no phrase of interest, or with a short one. Earlier passes
therefore list the hashes of all frequent words and pairs, then of frequent phrases
of three words, then of four and five; each pass only looks at places whose shorter
phrases are frequent. A window is padded behind the longest frequent phrase that
begins there. This changes no count of a frequent phrase, and leaves a few windows
to be summed where there would be as many as words. The lists are sorted tables of
64-bit hashes on shared storage, which tasks look up but never load as a whole. They
decide about padding alone; every count comes from the windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firelens.llm.hash_tables import BLOCK_SCHEMA, HashTable, block_batch, blocks, shard_count, shard_of, summed, unpack
from firelens.llm.tokens import mix, slices, word_hashes
from firelens.session import new_output_dir

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
NO_LANG = "und"
# Marks that end a piece all become full stops, and a tab becomes a blank.
_MARKS = bytes.maketrans(b"\t,;:!?\n\x0b\x0c\r", b" .........")
# Hashes gathered before they are sorted and sent.
_FLUSH = 4_000_000
_SALTS = 32


class _Words:
    """The words of a slice in a row; between pieces stands a gap."""

    def __init__(self, part: pa.RecordBatch):
        texts, langs = part.column("text").to_pylist(), part.column("lang").to_pylist()
        self.words: list[bytes] = []
        lengths = []
        for text in texts:
            own = (text or b"").lower().translate(_MARKS).replace(b".", b" . ").split()
            self.words += own
            self.words.append(b".")
            lengths.append(len(own) + 1)
        self.langs = sorted(set(langs))
        self.lang = np.repeat(np.searchsorted(self.langs, langs), lengths)
        hashes = word_hashes(self.words)
        self.real = hashes != word_hashes([b"."])[0]
        salt = mix(word_hashes([x.encode() for x in self.langs]))
        self._own = mix(hashes ^ salt[self.lang])
        self._phrases = {1: (self._own, self.real)}

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the phrase of ``size`` words that begins at each place, and whether one does."""
        if size not in self._phrases:
            keys, whole = self.phrases(size - 1)
            self._phrases[size] = mix(keys * np.uint64(3) + _ahead(self._own, size - 1)), whole & _ahead(self.real, size - 1)
        return self._phrases[size]


class Frequent(NamedTuple):
    """Table of the frequent phrases of ``first`` to ``last`` words."""

    first: int
    last: int
    table: HashTable


def _ahead(values: np.ndarray, by: int) -> np.ndarray:
    """The value ``by`` places further on, 0 at the end."""
    return np.r_[values[by:], np.zeros(min(by, len(values)), values.dtype)]


def _member(table: HashTable, keys: np.ndarray) -> np.ndarray:
    distinct, back = np.unique(keys, return_inverse=True)
    return table.find(distinct)[0][back]


def _possible(words: _Words, size: int, known: int, found: dict[int, np.ndarray]) -> np.ndarray:
    """Places where a phrase of ``size`` words begins whose parts of ``known`` words are all frequent."""
    possible = words.phrases(size)[1]
    for i in range(size - known + 1 if known else 0):
        possible = possible & _ahead(found[known], i)
    return np.flatnonzero(possible)


def _found(words: _Words, lists: list[Frequent]) -> dict[int, np.ndarray]:
    """For every length, at which places a frequent phrase begins."""
    found: dict[int, np.ndarray] = {}
    for first, last, table in lists:
        for size in range(first, last + 1):
            at = _possible(words, size, first - 1, found)
            found[size] = np.zeros(len(words.words), bool)
            found[size][at] = _member(table, words.phrases(size)[0][at])
    return found


def _list_frequent(texts: DataFrame, lists: list[Frequent], last: int, min_count: int, folder: str) -> Frequent:
    """List the phrases of up to ``last`` words that are longer than those of ``lists`` and occur ``min_count`` times or more."""
    shards, first = shard_count(texts.sparkSession), lists[-1].last + 1 if lists else 1
    table = HashTable(f"{folder}/frequent-{first}", shards)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush():
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            # Beyond the threshold, the exact number makes no difference.
            return block_batch(list(blocks(shard_of(keys, shards), [keys, np.minimum(n, min_count).astype(np.uint32)])))

        for part in slices(batches):
            words = _Words(part)
            found = _found(words, lists)
            for length in range(first, last + 1):
                held.append(words.phrases(length)[0][_possible(words, length, first - 1, found)])
                size += len(held[-1])
            if size > _FLUSH:
                yield flush()
                held, size = [], 0
        if size:
            yield flush()

    def keep(group: pa.Table) -> pa.Table:
        held, size = [(np.empty(0, np.uint64), np.empty(0, np.int64))], 0
        for i, data in enumerate(group.column("data"), 1):
            more, counts = unpack(data.as_py(), np.uint64, np.uint32)
            held.append((more, counts.astype(np.int64)))
            size += len(more)
            if size > max(_FLUSH, len(held[0][0])) or i == group.num_rows:
                keys, (n,) = summed(np.concatenate([h[0] for h in held]), [np.concatenate([h[1] for h in held])])
                held, size = [(keys, n)], 0
        table.write(group.column("shard")[0].as_py(), keys[n >= min_count])
        return pa.table({"kept": pa.array([int((n >= min_count).sum())], pa.int64())})

    texts.mapInArrow(count, BLOCK_SCHEMA).groupBy("shard").applyInArrow(keep, "kept long").agg(F.sum("kept")).collect()
    return Frequent(first, last, table)


def _merged(windows: list[pa.Table]) -> pa.Table:
    table = pa.concat_tables(windows)
    keys = [c for c in table.column_names if c != "n"]
    return table.group_by(keys).aggregate([("n", "sum")]).rename_columns([*keys, "n"])


def count_windows(texts: DataFrame, lists: list[Frequent]) -> DataFrame:
    """The distinct windows of ``texts`` (``lang``, ``text`` as bytes): ``lang``, ``w1`` ..., and their number ``n``.

    Unused columns hold the empty string. A rare word starts an empty window. Tasks
    add up their own windows and send them as compressed blocks, one for each shard.
    """
    shards, longest = shard_count(texts.sparkSession), lists[-1].last
    columns = [f"w{i}" for i in range(1, longest + 1)]

    def window_table(words: _Words) -> pa.Table:
        found, key = _found(words, lists), np.zeros(len(words.words), np.uint64)
        length, whole = np.zeros(len(key), np.int64), np.ones(len(key), bool)
        for size in range(1, longest + 1):
            whole &= found[size]
            length += whole
            key = np.where(whole, words.phrases(size)[0], key)
        starts = np.flatnonzero(words.real)
        _, first, n = np.unique(mix(key[starts] + words.lang[starts].astype(np.uint64)), return_index=True, return_counts=True)
        first = starts[first]
        held = [[words.words[a + i].decode(errors="replace") if i < k else "" for a, k in zip(first, length[first])]
                for i in range(longest)]
        shard = shard_of(mix(key[first]), shards)
        return pa.table([pa.array(shard), pa.array([words.langs[i] for i in words.lang[first]], pa.string()),
                         *(pa.array(c, pa.string()) for c in held), pa.array(n, pa.int64())], names=["shard", "lang", *columns, "n"])

    def send(held: list[pa.Table]) -> pa.RecordBatch:
        table, rows = _merged(held).sort_by([(c, "ascending") for c in ("shard", "lang", *columns)]), []
        cuts = np.searchsorted(table.column("shard").to_numpy(), np.arange(shards + 1))
        for shard in np.flatnonzero(np.diff(cuts)):
            out = pa.BufferOutputStream()
            part = table.slice(cuts[shard], cuts[shard + 1] - cuts[shard]).drop_columns("shard").combine_chunks()
            with pa.ipc.new_stream(out, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_table(part)
            rows.append((int(shard), out.getvalue().to_pybytes()))
        return block_batch(rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for part in slices(batches):
            held.append(window_table(_Words(part)))
            if sum(t.num_rows for t in held) > _FLUSH // 4:
                yield send(held)
                held = []
        if held:
            yield send(held)

    def merge(group: pa.Table) -> pa.Table:
        held = []
        for data in group.column("data"):
            held.append(pa.ipc.open_stream(data.as_buffer()).read_all())
            if sum(t.num_rows for t in held[1:]) > max(_FLUSH // 4, held[0].num_rows):
                held = [_merged(held)]
        return _merged(held)

    return texts.mapInArrow(count, BLOCK_SCHEMA).groupBy("shard").applyInArrow(
        merge, "lang string, " + "".join(f"{c} string, " for c in columns) + "n long")


def roll_up(windows: DataFrame, min_count: int) -> DataFrame:
    """Counts ``f`` of all phrases that begin a window: ``lang``, ``size`` in words, ``phrase``.

    The row of ``size`` 0 counts all words of a language. Phrases under ``min_count`` are left out.
    """
    columns = [c for c in windows.columns if c not in ("lang", "n")]
    size = sum((F.col(c).isNotNull().cast("int") for c in columns), F.lit(0))
    last = F.coalesce(*(F.col(c) for c in reversed(columns)), F.lit("all"))
    return (windows.rollup("lang", *columns).agg(F.sum("n").alias("f")).where(F.col("lang").isNotNull())
            .withColumn("size", size)
            # A phrase that ends in padding repeats a shorter one.
            .where((F.col("size") == 0) | ((last != "") & (F.col("f") >= min_count)))
            .select("lang", "size", F.concat_ws(" ", *columns).alias("phrase"), "f"))


def _exact(x: str) -> Column:
    return F.col(x).cast("decimal(19,0)")


def _salt() -> Column:
    return F.pmod(F.xxhash64("phrase"), F.lit(_SALTS)).cast("int")


def score(counts: DataFrame) -> DataFrame:
    """Weakest cut of every phrase of two words or more: ``lang``, ``phrase``, ``size``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``counts`` is the stored result of ``roll_up``. Cutting a phrase in two gives
    ``floor(1000 * a * n / (l * r))``, in decimals of 38 digits; the lowest value counts, then the shortest first part.
    """
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"))
    words = F.split("phrase", " ")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).withColumns({
        "first": F.array_join(F.slice(words, F.lit(1), F.col("k")), " "),
        "rest": F.array_join(F.slice(words, F.col("k") + 1, F.col("size") - F.col("k")), " ")})
    part = counts.where("size > 0")
    # Most phrases may be of one language, so each total is there once per salt.
    words_of_lang = counts.where("size = 0").select("lang", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt"), F.col("f").alias("n"))
    cuts = (cuts.join(part.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
            .join(part.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
            .withColumn("salt", _salt()).join(words_of_lang, ["lang", "salt"]))
    cuts = cuts.withColumns({"above": F.lit(1000).cast("decimal(4,0)") * _exact("a") * _exact("n"), "below": _exact("l") * _exact("r")})
    weakest = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "size", "a", "n").agg(weakest).select(
        "lang", "phrase", "size", "a", "cut.l", "cut.r", "n", "cut.score")


def _outside_longer(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Phrases that occur at least once outside every longer one.

    It is enough to look at phrases with one word more: whatever always stands in a
    much longer phrase also always stands in those between.
    """
    longer = counts.where("size > 2")
    inner = [F.regexp_extract("phrase", "(?s)^(.*) [^ ]*$", 1), F.regexp_extract("phrase", "(?s)^[^ ]* (.*)$", 1)]
    inside = longer.select("lang", F.explode(F.array(*inner)).alias("phrase"), F.col("f").alias("a")).distinct()
    return phrases.join(inside, ["lang", "phrase", "a"], "left_anti")


def mine(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` collocations of every language of ``docs`` (``text``, ``lang``).

    Letters A to Z are lower-cased. Words are separated by blanks and tabs, and
    phrases never cross one of ``. , ; : ! ?`` or the end of a line. Returns ``lang``,
    ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its two
    parts at the weakest cut, the words ``n`` of the language and the ``score``. A null
    language is ``und``, a null or empty text has no words, repeated rows count as
    often as they occur, and bytes that are not UTF-8 show as replacement characters.
    """
    spark = docs.sparkSession
    folder = new_output_dir(spark, "collocations")
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANG)).alias("lang"), F.col("text").cast("binary").alias("text"))
    lists: list[Frequent] = []
    while not lists or lists[-1].last < max_words:
        # Two overlapping phrases of the listed length cover all that are almost twice as long.
        last = min(max_words, 2 * lists[-1].last - 1) if lists else min(max_words, 2)
        lists.append(_list_frequent(texts, lists, last, min_count, folder))
    roll_up(count_windows(texts, lists), min_count).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    found = _outside_longer(score(counts), counts)
    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # The best of each language are among the best of its salted groups, which tasks share.
    salted = found.withColumn("salt", _salt())
    few = salted.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*best))).where(F.col("rank") <= top)
    return (few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of the documents."""
    return mine(spark.read.parquet(f"{data_dir}/documents.parquet"))
