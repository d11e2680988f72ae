import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from firelens.llm import merkle_manifest
from firelens.llm.merkle_manifest import build, check_documents, missing, prove


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climb(nodes, at):
    """Root of a list of nodes, and the siblings and sides on the way from ``at``."""
    path = []
    while len(nodes) > 1:
        pair = at - at % 2
        path.append([(nodes[i], i < at) for i in (pair, pair + 1) if i != at and i < len(nodes)])
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        at //= 2
    return nodes[0], path


def brute_force(rows):
    """Expected result of every row of (doc_id, source, lang, n_chars, text, claimed_chars)."""
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    own = {x: sorted((r[0], leaf(*r[:5]), r) for r in rows if r[2] == x) for x in langs}
    roots = [climb([h for _, h, _ in own[x]], 0)[0] for x in langs]
    out = []
    for at, lang in enumerate(langs):
        for i, (doc_id, h, r) in enumerate(own[lang]):
            (subroot, path), (root, above) = climb([x for _, x, _ in own[lang]], i), climb(roots, at)
            folded = leaf(*r[:3], r[5], r[4])
            for others in path + above:
                folded = digest(*(x for x, before in others if before), folded, *(x for x, before in others if not before))
            out.append((doc_id, h, subroot, root, [x for others in path + above for x, _ in others], folded, folded == root))
    return sorted(out)


def sample_rows(n, langs):
    rng = random.Random(n)
    rows = []
    for i in rng.sample(range(3 * n), n):
        chars = rng.choice([None, 5, 7])
        rows.append((i, rng.choice([None, "web"]), rng.choice(langs), chars, rng.choice([None, "", "né:1", "x" * 50]),
                     chars and chars + rng.randrange(2)))
    return rows


@pytest.mark.parametrize("n,langs,levels", [(1, ["en"], 12), (9, ["en"], 12), (120, ["en", "en", "en", None, "", "fr", "é"], 2), (77, ["-", "=", None], 3)])
def test_equals_brute_force(spark, monkeypatch, n, langs, levels):
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEVELS", levels)
    rows = sample_rows(n, langs)
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, claimed_chars long")
    got = sorted(tuple(r) for r in check_documents(table.withColumn("hash", F.lit("clash")).repartition(3)).collect())
    assert got == brute_force(rows)


def test_repeated_rows_are_leaves_of_their_own(spark):
    rows = [(1, "web", "en", 3, "one", 3)] * 3 + [(1, "web", "en", 3, "two", 4)]
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, claimed_chars long")
    got = check_documents(table).collect()
    assert len(got) == 4 and sum(r.verified for r in got) == 3 and {len(r.proof) for r in got} == {2}


def test_fewest_nodes_complete_the_paths():
    assert list(missing(np.array([0, 1, 2, 3]), 4)) == []
    assert list(missing(np.array([0, 1, 3]), 7)) == [(0, 2), (2, 1)]
    assert list(missing(np.array([6]), 7)) == [(1, 2), (2, 0)]


def test_proofs_of_some_rows_only(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEVELS", 3)
    rows = spark.range(100).select(F.when(F.col("id") < 90, "en").alias("part"), F.col("id").alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("hash"))
    leaves, nodes = build(rows, str(tmp_path / "manifest"))
    some = prove(leaves.where("key % 9 = 4").withColumn("claimed", F.col("hash")), nodes).collect()
    assert sorted(r.key for r in some) == list(range(4, 100, 9))
    assert {r.folded_root for r in some} == {r.root for r in some} and len({r.root for r in some}) == 1


def test_empty_table(spark):
    table = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string, claimed_chars long")
    assert check_documents(table).count() == 0
