"""Positional inverted index of a corpus, searched for passages of evaluation benchmarks.

The index is cut by document, as search engines do: a *segment* covers a few
megabytes of text and holds its distinct words, as 64-bit hashes whose places number
the terms, and the sorted postings (term, position) of all its words. A phrase is looked up in each segment by itself, so searching moves no
postings over the network. The lookup starts from the list of the phrase's
rarest term in the segment, shifts it by the term's place in the phrase, and
intersects it with the lists of the other terms, the next rarest first. With a
``slop``, a term may stand that many words from its place (a proximity match).

The index is stored once and serves any number of test sets. Tests are searched
in blocks of bounded size, each against all segments.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firelens.llm.hash_tables import pack, unpack
from firelens.llm.tokens import free_name, slices, word_hashes
from firelens.session import new_output_dir

PHRASE_WORDS = 10
# Words of tests that one search broadcasts; more tests take more searches over the stored index.
BLOCK_WORDS = 1_000_000
# Free positions between documents, more than any slop, so that no match spans two of them.
_GAP = 1000
_CHUNK = 2_000_000
# Digits, ASCII letters and all bytes of other characters make words; the rest separates them.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_TERM = np.uint64(32)


def split_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text."""
    return (text or b"").translate(_WORD_BYTES).split()


def build_index(docs: DataFrame, folder: str) -> DataFrame:
    """Store the index of ``docs`` (``doc_id``, ``text``) as one row per segment and return the stored rows."""

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            split = [split_words(t) for t in part.column("text").to_pylist()]
            sizes = np.array([len(w) for w in split], np.int64)
            starts = np.cumsum(sizes + _GAP) - sizes - _GAP
            words, terms = np.unique(word_hashes([w for words in split for w in words]), return_inverse=True)
            at = np.arange(len(terms)) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
            postings = np.sort((terms.astype(np.uint64) << _TERM) | at.astype(np.uint64))
            yield pa.record_batch([pa.array([part.column("doc_id").to_pylist()], pa.list_(part.schema.field("doc_id").type)),
                                   pa.array([sizes.tolist()], pa.list_(pa.int64())), pa.array([pack(words)], pa.binary()),
                                   pa.array([pack(postings)], pa.binary())], names=["doc_ids", "n_words", "words", "postings"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
     .mapInArrow(segment, f"doc_ids array<{kind}>, n_words array<long>, words binary, postings binary")
     .withColumn("segment", F.monotonically_increasing_id()).write.parquet(folder))
    return docs.sparkSession.read.parquet(folder)


def _phrases(tests: list[tuple[str, bytes]], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of every phrase (one per row), the phrase's length, and the number of its test."""
    terms, sizes, owner = [], [], []
    for i, (_, text) in enumerate(tests):
        words = word_hashes(split_words(text))
        if len(words):
            n = min(length, len(words))
            rows = np.zeros((len(words) - n + 1, length), np.uint64)
            rows[:, :n] = np.lib.stride_tricks.sliding_window_view(words, n)
            terms.append(rows)
            sizes += [n] * len(rows)
            owner += [i] * len(rows)
    return (np.concatenate(terms) if terms else np.zeros((0, length), np.uint64)), np.array(sizes, np.int64), np.array(owner, np.int64)


def _matches(words: np.ndarray, postings: np.ndarray, phrases: np.ndarray, sizes: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Phrase numbers and start positions of all their matches in one segment, in chunks."""
    distinct, where = np.unique(phrases, return_inverse=True)
    at = np.searchsorted(words, distinct)
    # A word that the segment does not have gets the number after the last, which has no postings.
    numbers = np.where(words[np.minimum(at, len(words) - 1)] == distinct, at, len(words)).astype(np.uint64)
    where = where.reshape(phrases.shape)
    terms, low = numbers[where], np.searchsorted(postings, numbers << _TERM)
    count = (np.searchsorted(postings, (numbers + np.uint64(1)) << _TERM) - low)[where]
    low = low[where]
    count[np.arange(terms.shape[1]) >= sizes[:, None]] = len(postings) + 1
    rarity = np.argsort(count, axis=1, kind="stable")
    row = np.arange(len(terms))
    n = count[row, rarity[:, 0]]
    live = np.flatnonzero((n > 0) & (sizes > 0))
    cuts = np.flatnonzero(np.diff(np.cumsum(n[live]) // _CHUNK)) + 1
    for some in np.split(live, cuts):
        phrase = np.repeat(some, n[some])
        nth = np.arange(len(phrase)) - np.repeat(np.cumsum(n[some]) - n[some], n[some])
        first = rarity[phrase, 0]
        start = (postings[low[phrase, first] + nth] & np.uint64(0xFFFFFFFF)).astype(np.int64) - first
        for k in range(1, terms.shape[1]):
            place = rarity[phrase, k]
            used = k < sizes[phrase]
            base = terms[phrase, place] << _TERM
            expected = start + place
            least = base + np.maximum(expected - slop, 0).astype(np.uint64)
            at = np.searchsorted(postings, least)
            near = postings[np.minimum(at, len(postings) - 1)]
            ok = (at < len(postings)) & (near >= least) & (near <= base + np.maximum(expected + slop, 0).astype(np.uint64))
            keep = (ok | ~used) & (start >= -slop)
            phrase, start = phrase[keep], start[keep]
        if len(phrase):
            yield phrase, np.maximum(start, 0)


def search(index: DataFrame, tests: DataFrame, length: int = PHRASE_WORDS, slop: int = 0) -> DataFrame:
    """Find every run of ``length`` consecutive words of the ``tests`` (``item_id``, ``text``) in an index.

    A shorter test is one phrase; one without words has none. Returns one row per
    indexed document: ``doc_id``, ``n_words``, ``items`` (distinct ids, as sorted
    strings, of the tests found in it; a null id reads as an empty string) and
    ``spans``, the matched stretches as ``(start, end)`` word positions, which do not
    overlap.
    """
    if not 0 <= slop < _GAP:
        raise ValueError(f"slop must be from 0 to {_GAP - 1}")
    tests = tests.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                         F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    volume = tests.agg(F.sum(F.octet_length("text"))).collect()[0][0] or 0
    count = 1 + volume // (6 * BLOCK_WORDS)
    kind = index.schema["doc_ids"].dataType.elementType.simpleString()
    schema = (f"segment long, row int, doc_id {kind}, n_words long, items array<string>, spans array<struct<start:long,end:long>>")

    def find(block: int) -> DataFrame:
        mine = tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).collect()
        ids = [r["item_id"] for r in mine]
        phrases, sizes, owner = _phrases([(r["item_id"], bytes(r["text"])) for r in mine], length)

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for segment in (s for batch in batches for s in batch.to_pylist()):
                words, postings = (unpack(segment[c], np.uint64)[0] for c in ("words", "postings"))
                n = np.array(segment["n_words"], np.int64)
                starts = np.cumsum(n + _GAP) - n - _GAP
                items, spans = [set() for _ in n], [[] for _ in n]
                found = list(_matches(words, postings, phrases, sizes, slop)) if len(postings) and len(phrases) else []
                if found:
                    phrase, start = (np.concatenate(c) for c in zip(*found))
                    order = np.argsort(start, kind="stable")
                    phrase, start = phrase[order], start[order]
                    row = np.searchsorted(starts, start, side="right") - 1
                    end = np.minimum(start + sizes[phrase], starts[row] + n[row])
                    for r, test in np.unique(np.stack([row, owner[phrase]]), axis=1).T.tolist():
                        items[r].add(ids[test])
                    reach = np.maximum.accumulate(end)
                    new = np.r_[True, start[1:] > reach[:-1]]
                    firsts = np.flatnonzero(new)
                    for r, a, b in zip(row[firsts].tolist(), start[firsts].tolist(),
                                       reach[np.r_[firsts[1:] - 1, len(start) - 1]].tolist()):
                        spans[r].append({"start": a - int(starts[r]), "end": b - int(starts[r])})
                yield pa.record_batch([
                    pa.array([segment["segment"]] * len(n), pa.int64()), pa.array(range(len(n)), pa.int32()),
                    pa.array(segment["doc_ids"], pa_ids), pa.array(n), pa.array([sorted(i) for i in items], pa.list_(pa.string())),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                    names=["segment", "row", "doc_id", "n_words", "items", "spans"])

        return index.select("segment", "doc_ids", "n_words", "words", "postings").mapInArrow(look_up, schema)

    from pyspark.sql.pandas.types import to_arrow_type
    pa_ids = to_arrow_type(index.schema["doc_ids"].dataType.elementType)
    # Each block of tests is searched for, and its matches are stored, before the driver reads the next one.
    found, folder = find(0), new_output_dir(index.sparkSession, "phrase-matches")
    if count > 1:
        for block in range(count):
            (find(block) if block else found).write.parquet(f"{folder}/block={block}")
        found = index.sparkSession.read.parquet(folder)
    merged = found.groupBy("segment", "row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))
    return merged.select("doc_id", "n_words", "items", _joined("spans").alias("spans"))


def _joined(spans: str):
    """Sorted spans with those that touch or overlap made one."""
    return F.aggregate(spans, F.array().cast("array<struct<start:bigint,end:bigint>>"), lambda done, s: F.when(
        (F.size(done) > 0) & (s["start"] <= F.get(done, F.size(done) - 1)["end"]),
        F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(F.struct(
            F.get(done, F.size(done) - 1)["start"].alias("start"),
            F.greatest(F.get(done, F.size(done) - 1)["end"], s["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(s))))


def contamination(docs: DataFrame, tests: DataFrame, length: int = PHRASE_WORDS, slop: int = 0) -> DataFrame:
    """Index ``docs``, search the ``tests`` and add ``n_hit``, the words inside any match, and ``contaminated``."""
    index = build_index(docs, new_output_dir(docs.sparkSession, "phrase-index"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return search(index, tests, length, slop).withColumn("n_hit", hit).withColumn("contaminated", F.col("n_hit") > 0)


def drop_contaminated(docs: DataFrame, tests: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no phrase of the ``tests``, with all their columns as they were."""
    key = F.xxhash64("doc_id", F.col("text").cast("binary"))
    hit = contamination(docs.select(key.alias("doc_id"), "text"), tests).where("contaminated")
    row = free_name(docs, "row")
    return docs.withColumn(row, key).join(hit.select(F.col("doc_id").alias(row)).distinct(), row, "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those that lie in 10-word passages of the benchmark, and the items they come from."""
    found = contamination(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
