"""Near-duplicate documents: a similarity join on sets of word n-grams.

Documents are compared by the Jaccard similarity of their sets of five-word
shingles. Candidates come from chosen paths: every set is summarised by sampled
shingles (minima under 64 hash functions), and in each run a few of these
coordinates, each picked with probability 1 / (threshold * 64), send the set
into one bucket per picked shingle. Sets that share enough shingles meet in some
bucket; a bucket that is still large is split again by further sampled shingles,
down to small buckets, which are compared by brute force. Sets close to the centre of
a large bucket are linked to it instead, since splitting would never part them. As many runs are made
as the target recall needs.

Exact copies are one set throughout, weighted by their number. Buckets and groups
that stay large (thousands of near copies of one text) are cut into cells of
bounded size, one task's work each, that together hold every pair once. Only one
link per set leaves a cell, never all pairs. Every group of candidates is then
compared exactly, so links and their numbers are true similarities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firelens.llm.tokens import free_name, mix, slices, window_hashes, word_hashes
from firelens.operators.components import connected_components
from firelens.session import new_output_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9999
COORDINATES = 64
LEVELS = 3
# Sets that one task compares with each other; larger groups are cut into cells.
CELL = 1000
# Rows of a large bucket that its centre is made from, and the coordinates in which a set may differ from that centre to count as settled.
CENTRE_ROWS, SETTLED = 64, 16
_SALTS = 16
_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def runs_needed(recall: float, levels: int = LEVELS) -> int:
    """Runs after which a pair at the threshold has met with probability ``recall``, even ``levels`` splits deep.

    Such a pair shares one picked coordinate per level on average, so it survives a
    level like a branching process at its critical point.
    """
    met = 1.0
    for _ in range(levels):
        met = 1 - math.exp(-met)
    return math.ceil(math.log(1 - recall) / math.log(1 - met))


def _picked(paths: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows and coordinates picked for each path; equal paths pick alike."""
    draw = mix(paths[:, None] ^ _FACTORS[None, :]) >> np.uint64(11)
    return np.nonzero(draw < np.uint64(int(2 ** 53 / (similarity * COORDINATES))))


def _extended(paths: np.ndarray, coordinates: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(mix(paths + coordinates.astype(np.uint64)) ^ tokens.astype(np.uint64))


def shingle_sets(text: bytes | None, shingle: int) -> np.ndarray:
    """Distinct hashes of the runs of ``shingle`` words; a shorter text is one run, one without words has none."""
    words = (text or b"").lower().split()
    return np.unique(window_hashes(word_hashes(words), min(shingle, len(words)))) if words else np.empty(0, np.uint64)


def _identity(shingles: np.ndarray) -> int | None:
    return xxhash.xxh64_intdigest(shingles.tobytes()) - (1 << 63) if len(shingles) else None


def _summaries(docs: DataFrame, shingle: int, similarity: float, runs: int) -> DataFrame:
    """``doc_id``, ``row_key``, ``set_id``, the set's ``sample`` of shingles and its first-level ``paths``."""
    roots = mix(np.arange(runs, dtype=np.uint64) + np.uint64(1))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, coordinate = _picked(roots, similarity)
        for part in slices(batches):
            sets = [shingle_sets(t, shingle) for t in part.column("text").to_pylist()]
            full = [i for i, s in enumerate(sets) if len(s)]
            samples, paths = [None] * len(sets), [None] * len(sets)
            if full:
                every = np.concatenate([sets[i] for i in full])
                starts = np.r_[0, np.cumsum([len(sets[i]) for i in full])[:-1]]
                sample = np.stack([np.minimum.reduceat((every * f) >> np.uint64(32), starts) for f in _FACTORS], axis=1)
                first = _extended(roots[run][None, :], coordinate[None, :], sample[:, coordinate]).view(np.int64)
                for i, s, p in zip(full, sample.astype(np.uint8), first):  # a byte of each is enough from here on
                    samples[i], paths[i] = s.tobytes(), p
            yield pa.record_batch([part.column("doc_id"), part.column("row_key"), pa.array(map(_identity, sets), pa.int64()),
                                   pa.array(samples, pa.binary()), pa.array(paths, pa.list_(pa.int64()))],
                                  names=["doc_id", "row_key", "set_id", "sample", "paths"])

    return docs.mapInArrow(summarise, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row_key long, set_id long, "
                                      "sample binary, paths array<long>")


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup the sorted rows of a partition so that every group of equal ``key`` is in one table."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if not len(keys):
            continue
        last = int(np.searchsorted(keys, keys[-1]))
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest row that each of ``n`` rows is connected to by the links ``a - b``."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _in_cells(rows: DataFrame, key: str) -> DataFrame:
    """Deal the rows of each ``key`` (which has ``n`` rows) into cells of bounded size that hold each pair once.

    Rows fall into ``n / CELL`` blocks, and there is a cell for every two blocks.
    Adds ``cell`` and the row's ``block``, sorted by cell.
    """
    blocks = F.ceil(F.col("n") / F.lit(CELL)).cast("int")
    dealt = (rows.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    cell = F.xxhash64(key, F.least("block", "other"), F.greatest("block", "other"))
    return dealt.withColumn("cell", cell).drop("blocks", "other", "n", key).repartition("cell").sortWithinPartitions("cell")


def _counted(rows: DataFrame, key: str) -> DataFrame:
    """Rows of every ``key`` that occurs at least twice, with the number ``n`` of its rows."""
    return rows.join(rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1"), key)


def _around_centres(rows: DataFrame, needed: int) -> DataFrame:
    """``anchor`` and ``apart`` for the rows (``path``, ``set_id``, ``sample``, ``n``) of large buckets.

    The centre of a bucket is the sample that some of its sets agree on, and ``apart`` counts the
    coordinates in which a set differs from it. Differences obey the triangle inequality: if a set is
    ``SETTLED`` or less apart from the centre, then every set that agrees with it in ``needed``
    coordinates is at most ``SETTLED`` further apart than these allow. All sets within that reach are
    linked to ``anchor``, one of them, and the settled ones need no more splitting.
    """
    def centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for members in batch.column("members").to_pylist():
                samples = np.frombuffer(b"".join(m["sample"] for m in members), np.uint8).reshape(-1, COORDINATES)
                common = np.array([np.bincount(c).argmax() for c in samples.T], np.uint8)
                rows.append((members[int((samples == common).sum(axis=1).argmax())]["set_id"], common.tobytes()))
            anchors, centres = zip(*rows) if rows else ((), ())
            yield pa.record_batch([batch.column("path"), pa.array(anchors, pa.int64()), pa.array(centres, pa.binary())],
                                  names=["path", "anchor", "centre"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, centres = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, COORDINATES) for c in ("sample", "centre"))
            yield pa.record_batch([*(batch.column(c) for c in ("path", "set_id", "anchor")), pa.array((own != centres).sum(axis=1), pa.int32())],
                                  names=["path", "set_id", "anchor", "apart"])

    picked = F.pmod(F.xxhash64("set_id", "path"), F.col("n")) < CENTRE_ROWS
    centres = (rows.where(picked).groupBy("path").agg(F.collect_list(F.struct("set_id", "sample")).alias("members"))
               .mapInArrow(centre, "path long, anchor long, centre binary"))
    # A bucket may hold a third of all sets, so its centre is there once per salt.
    centres = centres.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    return (rows.withColumn("salt", F.pmod(F.xxhash64("set_id"), F.lit(_SALTS)).cast("int")).join(centres, ["path", "salt"])
            .select("path", "set_id", "sample", "anchor", "centre").mapInArrow(measure, "path long, set_id long, anchor long, apart int"))


def _candidate_links(sets: DataFrame, folder: str, similarity: float) -> DataFrame:
    """Links ``(a, b)`` that connect all sets whose samples agree often enough for the threshold."""
    needed = math.floor(COORDINATES * similarity - 4 * math.sqrt(COORDINATES * similarity * (1 - similarity)))
    samples = sets.select("set_id", "sample")

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_numpy().view(np.uint64)
            sample = np.frombuffer(b"".join(batch.column("sample").to_pylist()), np.uint8).reshape(-1, COORDINATES)
            row, coordinate = _picked(paths, similarity)
            yield pa.record_batch([pa.array(_extended(paths[row], coordinate, sample[row, coordinate]).view(np.int64)),
                                   batch.column("set_id").take(pa.array(row))], names=["path", "set_id"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "cell"):
            cells, ids = table.column("cell").to_numpy(), table.column("set_id").to_numpy()
            sample = np.frombuffer(b"".join(table.column("sample").to_pylist()), np.uint8).reshape(-1, COORDINATES)
            at, step, a, b = np.arange(len(ids)), 0, [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            while len(at):
                step += 1
                at = at[at + step < len(ids)]
                at = at[cells[at] == cells[at + step]]
                near = at[(sample[at] == sample[at + step]).sum(axis=1) >= needed]
                a.append(near)
                b.append(near + step)
            label = _labels(len(ids), np.concatenate(a), np.concatenate(b))
            linked = np.flatnonzero(label != np.arange(len(ids)))
            yield pa.record_batch([pa.array(ids[linked]), pa.array(ids[label[linked]])], names=["a", "b"])

    spark = sets.sparkSession
    _counted(sets.select("set_id", F.explode("paths").alias("path")), "path").write.parquet(f"{folder}/paths-1")
    rows = spark.read.parquet(f"{folder}/paths-1")
    settled, near = rows.where(F.col("n") <= CELL), []
    for level in range(2, LEVELS + 1):
        large = rows.where(F.col("n") > CELL)
        if large.isEmpty():
            break
        _around_centres(large.join(samples, "set_id"), needed).write.parquet(f"{folder}/near-{level}")
        measured = spark.read.parquet(f"{folder}/near-{level}")
        near.append(measured.where(F.col("apart") <= COORDINATES - needed + SETTLED).select(F.col("set_id").alias("a"), F.col("anchor").alias("b")))
        apart = measured.where(F.col("apart") > SETTLED).join(samples, "set_id")
        _counted(apart.select("path", "set_id", "sample").mapInArrow(descend, "path long, set_id long"), "path").write.parquet(f"{folder}/paths-{level}")
        rows = spark.read.parquet(f"{folder}/paths-{level}")
        settled = settled.unionByName(rows if level == LEVELS else rows.where(F.col("n") <= CELL))
    compared = _in_cells(settled.join(samples, "set_id"), "path").select("cell", "set_id", "sample").mapInArrow(compare, "a long, b long")
    return reduce(DataFrame.unionByName, near, compared)


def _exact_links(docs: DataFrame, groups: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """Compare the sets of every candidate group: ``(set_id, linked, root)``.

    ``groups`` has ``row_key`` (of one document per set), ``set_id``, ``copies``, ``component`` and ``n``.
    ``linked`` counts the documents in the sets linked to this one within a cell,
    and ``root`` is one set of the cell that it is connected to.
    """
    kept = [c for c in groups.columns if c != "row_key"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for part in slices(batches):
            # Repeated rows bring the same set again.
            ids = part.column("set_id").to_pylist()
            part = part.filter(pa.array([x not in seen and not seen.add(x) for x in ids], pa.bool_()))
            sets = [shingle_sets(t, shingle).tobytes() for t in part.column("text").to_pylist()]
            yield pa.record_batch([*(part.column(c) for c in kept), pa.array(sets, pa.binary())], names=[*kept, "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "cell"):
            keys = np.stack([table.column(c).to_numpy() for c in ("cell", "set_id")], axis=1)
            first = np.unique(keys, axis=0, return_index=True)[1]
            if len(first) < len(keys):
                table = table.take(np.sort(first))
            cells, ids = table.column("cell").to_numpy(), table.column("set_id").to_numpy()
            copies, block = table.column("copies").to_numpy(), table.column("block").to_numpy()
            raw = table.column("shingles")
            cuts = np.flatnonzero(np.diff(cells)) + 1
            linked, root = np.zeros(len(ids), np.int64), ids.copy()
            for a, b in zip([0, *cuts], [*cuts, len(ids)]):
                sets = [np.frombuffer(x, np.uint64) for x in raw.slice(a, b - a).to_pylist()]
                close = _similar(sets, similarity)
                if (block[a:b] != block[a]).any():  # a cell of two blocks has only the pairs between them to itself
                    close &= block[a:b, None] != block[None, a:b]
                linked[a:b] = close @ copies[a:b]
                root[a:b] = ids[a:b][_labels(b - a, *np.nonzero(np.triu(close)))]
            yield pa.record_batch([pa.array(ids), pa.array(linked), pa.array(root)], names=["set_id", "linked", "root"])

    texts = docs.join(groups, "row_key").select("text", *kept)
    schema = "set_id long, copies long, component long, n long, shingles binary"
    return (_in_cells(texts.mapInArrow(read, schema), "component").select("cell", "block", "set_id", "copies", "shingles")
            .mapInArrow(compare, "set_id long, linked long, root long"))


def _similar(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which of the sets have at least the given Jaccard similarity, as a matrix without its diagonal."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1  # a shingle of one set adds to no intersection
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common, width = np.zeros((n, n), np.float32), max(64, 20_000_000 // n)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        some = np.zeros((n, min(width, int(column[-1]) + 1 - first)), np.float32)
        some[owner[a:b], column[a:b] - first] = 1
        common += some @ some.T
    close = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    np.fill_diagonal(close, False)
    return close


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, similarity: float = SIMILARITY,
                    recall: float = RECALL) -> DataFrame:
    """Class and number of near duplicates of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``row_key`` (a hash of id and text), ``class_id``, ``n_links`` and
    ``first_in_class``. Two documents are linked if the
    Jaccard similarity of their shingle sets is at least ``similarity``; ``n_links``
    counts the linked documents, exact copies included. A class is everything that
    links connect, named by its smallest ``doc_id``; ``first_in_class`` marks one row
    of each class. A null text, or one without words, is linked to nothing.
    """
    folder = new_output_dir(docs.sparkSession, "near-duplicates")
    spark = docs.sparkSession
    keyed = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.xxhash64("doc_id", "text").alias("row_key"))
    _summaries(keyed, shingle, similarity, runs_needed(recall)).write.parquet(f"{folder}/summaries")
    rows = spark.read.parquet(f"{folder}/summaries")
    same = rows.where(F.col("set_id").isNotNull()).groupBy("set_id")
    same.agg(F.min(F.struct("doc_id", "row_key")).alias("first"), F.count(F.lit(1)).alias("copies"),
             F.min(F.struct("sample", "paths")).alias("x")).select(
        "set_id", "first.*", "copies", "x.*").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    _candidate_links(sets, folder, similarity).distinct().write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")
    ends = candidates.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    connected_components(ends, candidates).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups").withColumnRenamed("id", "set_id")
    members = _counted(groups, "component").join(sets.select("set_id", "row_key", "copies"), "set_id")
    _exact_links(keyed, members.select("row_key", "set_id", "copies", "component", "n"), shingle, similarity).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    near = links.groupBy("set_id").agg(F.sum("linked").alias("linked")).where("linked > 0")
    classes = connected_components(near.select(F.col("set_id").alias("id")),
                                   links.where("set_id != root").select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    named = (sets.join(near, "set_id", "left").join(classes.withColumnRenamed("id", "set_id"), "set_id", "left")
             .select("set_id", "doc_id", "row_key", "copies", F.coalesce("linked", F.lit(0)).alias("linked"),
                     F.coalesce("component", "set_id").alias("component")))
    first = named.groupBy("component").agg(F.min(F.struct("doc_id", "row_key")).alias("head"))
    described = named.join(first, "component").select(
        "set_id", F.col("head.doc_id").alias("class_id"), F.col("head.row_key").alias("head"),
        (F.col("copies") - 1 + F.col("linked")).cast("long").alias("n_links"))
    return (rows.select("doc_id", "row_key", "set_id").join(described, "set_id", "left")
            .select("doc_id", "row_key", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce(F.col("row_key") == F.col("head"), F.lit(True)).alias("first_in_class")))


def keep_first(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one document per class of near duplicates: the one with the smallest ``doc_id``.

    Rows keep all their columns as they were. Of rows that are equal in id and text, one stays.
    """
    key = F.xxhash64("doc_id", F.col("text").cast("binary"))
    row = free_name(docs, "row")
    first = near_duplicates(docs).where("first_in_class").select(F.col("row_key").alias(row)).distinct()
    return docs.withColumn(row, key).join(first, row, "left_semi").dropDuplicates([row]).select(docs.columns)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet")).select("doc_id", "class_id", "n_links")
