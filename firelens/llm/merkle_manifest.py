"""A hash tree over the rows of a table, and proofs that single rows belong to it.

The manifest has one tree per part of the table (here per language), whose leaves
are the hashes of its rows in key order, and a tree over the roots of the parts.
Every two consecutive nodes have a parent, the hash of their hex digests; a last
node without a partner has a parent of its own. Trees grow in blocks of 4,096
neighbouring nodes, a group of Spark rows each, so a level-by-level job never
sees more than one block at once and a table of any size needs a few rounds.

Proofs are made for a block of leaves together. The paths of its rows share most
of their nodes: the block first lists the coordinates of those that its own rows
do not give, each once, for all rows and up to the root; one join fetches them;
the nodes between are hashed from what is there; and then every row reads its own
proof from the shared nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firelens.operators.ordered import global_rank
from firelens.session import new_output_dir

BLOCK_LEVELS = 12
# Name of the tree over the parts. Those of the parts begin with "=", or are "-" for null, which sorts first.
TOP = ""
_NODE = "tree string, level int, index long, width long, hash string"
_BLOCK = ["tree", "block"]


def _hash(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def row_hash(*values: Column) -> Column:
    """SHA-256 over values that are each written as their length in bytes, a colon and the value, or ``-`` for null."""
    written = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-"))
               for v in values]
    return F.sha2(F.concat(*written), 256)


def _parents(hashes: list[str]) -> list[str]:
    return [_hash(*hashes[i:i + 2]) for i in range(0, len(hashes), 2)]


def _grow(leaves: DataFrame, folder: str) -> DataFrame:
    """All nodes above ``leaves`` (nodes of level 0) and the leaves themselves, stored below ``folder``."""

    def grow(block: pa.Table) -> pa.Table:
        block = block.sort_by("index")
        tree, level, at, width = (block.column(c)[0].as_py() for c in ("tree", "level", "index", "width"))
        hashes, rows = block.column("hash").to_pylist(), []
        for _ in range(BLOCK_LEVELS):
            if width == 1:
                break
            hashes, level, at, width = _parents(hashes), level + 1, at // 2, (width + 1) // 2
            rows += [(tree, level, at + i, width, h) for i, h in enumerate(hashes)]
        return _table(rows, _NODE)

    spark, nodes, level = leaves.sparkSession, [leaves], 0
    while not nodes[-1].where((F.col("level") == level) & (F.col("width") > 1)).isEmpty():
        base = nodes[-1].where(F.col("level") == level).withColumn("block", F.shiftright("index", BLOCK_LEVELS))
        path = f"{folder}-{level}"
        base.groupBy(*_BLOCK).applyInArrow(grow, _NODE).write.parquet(path)
        nodes.append(spark.read.parquet(path))
        level += BLOCK_LEVELS
    return reduce(DataFrame.unionByName, nodes)


def _table(rows: list[tuple], schema: str) -> pa.Table:
    names, types = zip(*(field.split(" ") for field in schema.split(", ")))
    kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "array<string>": pa.list_(pa.string())}
    return pa.table([pa.array(c, kinds[t]) for c, t in zip(list(zip(*rows)) or [[]] * len(names), types)], names=list(names))


def build(rows: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Build the manifest of ``rows`` (``part``, ``key``, ``hash`` and any others) and store it below ``folder``.

    Returns the stored leaves and nodes. Leaves keep all columns and gain ``tree``, their
    ``index`` in it and its ``width``, ``position`` and number (``parts``) among the trees. Rows with equal
    keys are ordered by their hashes, and repeated rows are leaves of their own.
    """
    spark = rows.sparkSession
    # Stored first: the ranking reads its input twice, and row hashes are read from whole texts.
    rows.withColumn("tree", F.coalesce(F.concat(F.lit("="), "part"), F.lit("-"))).write.parquet(f"{folder}/rows")
    ranked = global_rank(spark.read.parquet(f"{folder}/rows"), ["tree", "key", "hash"])
    ranked.write.parquet(f"{folder}/ranked")
    ranked = spark.read.parquet(f"{folder}/ranked")
    # One row per part from here on, so the windows stay as small as the list of parts.
    trees = ranked.groupBy("tree").agg(F.min("rank").alias("start"), F.count(F.lit(1)).alias("width")).withColumns({
        "position": (F.row_number().over(Window.orderBy("tree")) - 1).cast("long"),
        "parts": F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))})
    ranked.join(trees, "tree").withColumn("index", F.col("rank") - F.col("start")).drop("rank", "start").write.parquet(f"{folder}/leaves")
    leaves = spark.read.parquet(f"{folder}/leaves")

    nodes = _grow(leaves.select("tree", F.lit(0).alias("level"), "index", "width", "hash"), f"{folder}/nodes")
    roots = nodes.where("width = 1").join(leaves.select("tree", "position", "parts").distinct(), "tree")
    roots.select(F.lit(TOP).alias("tree"), F.lit(0).alias("level"), F.col("position").alias("index"), F.col("parts").alias("width"),
                 "hash").write.parquet(f"{folder}/roots")
    return leaves, nodes.unionByName(_grow(spark.read.parquet(f"{folder}/roots"), f"{folder}/top"))


def missing(known: np.ndarray, width: int) -> Iterator[tuple[int, int]]:
    """Coordinates (level, index) of the fewest nodes that complete the paths of the ``known`` leaves of a tree."""
    known, level = np.unique(known), 0
    while width > 1:
        partners = known ^ 1
        yield from ((level, int(i)) for i in np.setdiff1d(partners[partners < width], known))
        known, level, width = np.unique(known // 2), level + 1, (width + 1) // 2


class _Paths:
    """The nodes of one tree that lie on the paths of some leaves, or next to them."""

    def __init__(self, leaves: dict[int, str], width: int, fetched: dict[int, dict[int, str]]):
        self.levels = []
        while width > 1:
            row = leaves | fetched.get(len(self.levels), {})
            self.levels.append((row, width))
            leaves = {i // 2: _hash(*(row[j] for j in (i & ~1, i | 1) if j < width)) for i in leaves}
            width = (width + 1) // 2
        (self.root,) = leaves.values()

    def proof(self, index: int) -> list[tuple[str | None, bool]]:
        """Per level the other node of the pair, if there is one, and whether it comes first."""
        out = []
        for row, width in self.levels:
            out.append((row[index ^ 1] if index ^ 1 < width else None, index % 2 == 1))
            index //= 2
        return out


def fold(leaf: str, proof: list[tuple[str | None, bool]]) -> str:
    """Root that a leaf and the nodes beside its path lead to."""
    for other, before in proof:
        leaf = _hash(leaf) if other is None else _hash(other, leaf) if before else _hash(leaf, other)
    return leaf


def prove(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """Proofs of ``leaves``, any of those that ``build`` returned, each with a ``claimed`` hash to be checked.

    Returns ``key``, ``hash``, ``subroot``, ``root``, ``proof`` (the digests beside the
    leaf's path, from below) and ``folded_root``, which equals ``root`` if the claimed hash is the leaf's.
    """
    leaves = leaves.withColumn("block", F.shiftright("index", BLOCK_LEVELS))
    wanted = "tree string, block long, node_tree string, level int, index long"

    def plan(block: pa.Table) -> pa.Table:
        tree, group, width, position, parts = (block.column(c)[0].as_py() for c in ("tree", "block", "width", "position", "parts"))
        own = [(tree, group, tree, *x) for x in missing(block.column("index").to_numpy(), width)]
        return _table(own + [(tree, group, TOP, *x) for x in missing(np.array([position]), parts)], wanted)

    def expand(block: pa.Table, others: pa.Table) -> pa.Table:
        if not block.num_rows:
            return _table([], result)
        width, position, parts = (block.column(c)[0].as_py() for c in ("width", "position", "parts"))
        fetched = {True: {}, False: {}}
        for tree, level, index, digest in zip(*(others.column(c).to_pylist() for c in ("node_tree", "level", "index", "hash"))):
            fetched[tree == TOP].setdefault(level, {})[index] = digest
        index, hashes = block.column("index").to_pylist(), block.column("hash").to_pylist()
        part = _Paths(dict(zip(index, hashes)), width, fetched[False])
        top = _Paths({position: part.root}, parts, fetched[True])
        above, rows = top.proof(position), []
        for i, own, claimed in zip(index, hashes, block.column("claimed").to_pylist()):
            proof = part.proof(i) + above
            rows.append((own, part.root, top.root, [x for x, _ in proof if x], fold(claimed, proof)))
        return _table(rows, result.split(", ", 1)[1]).add_column(0, "key", block.column("key"))

    result = f"key {leaves.schema['key'].dataType.simpleString().replace('bigint', 'long')}, " \
             "hash string, subroot string, root string, proof array<string>, folded_root string"
    slim = leaves.select(*_BLOCK, "index", "width", "position", "parts", "key", "hash", "claimed")
    coordinates = slim.drop("key", "hash", "claimed").groupBy(*_BLOCK).applyInArrow(plan, wanted)
    fetched = coordinates.join(nodes.select(F.col("tree").alias("node_tree"), "level", "index", "hash"), ["node_tree", "level", "index"])
    return slim.groupBy(*_BLOCK).cogroup(fetched.groupBy(*_BLOCK)).applyInArrow(expand, result)


def check_documents(docs: DataFrame, claimed: DataFrame | None = None) -> DataFrame:
    """Manifest of ``docs`` by language, and whether the ``claimed_chars`` of each row lead to its root.

    ``docs`` has ``doc_id``, ``source``, ``lang``, ``n_chars``, ``text`` and ``claimed_chars``, all of
    which may be null. Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof``, ``folded_root`` and ``verified``.
    """
    value = lambda chars: row_hash(F.col("doc_id"), F.col("source"), F.col("lang"), F.col(chars), F.col("text"))
    same = F.col("n_chars").eqNullSafe(F.col("claimed_chars"))
    rows = docs.select(F.col("lang").alias("part"), F.col("doc_id").alias("key"), value("n_chars").alias("hash"),
                       F.when(~same, value("claimed_chars")).alias("claimed"))
    leaves, nodes = build(rows, new_output_dir(docs.sparkSession, "manifest"))
    return prove(leaves.withColumn("claimed", F.coalesce("claimed", "hash")), nodes).select(
        F.col("key").alias("doc_id"), F.col("hash").alias("leaf"), "subroot", "root", "proof", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proof of every document, where about every seventh claims one character too many and is found out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    claimed = docs.withColumn("claimed_chars", F.col("n_chars") + F.when(altered, 1).otherwise(0))
    return check_documents(claimed).withColumn("proof_sha256", F.sha2(F.array_join("proof", ""), 256)).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")
