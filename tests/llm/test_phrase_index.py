import random
import re

import pytest
import xxhash

from firelens.llm import phrase_index
from firelens.llm.phrase_index import build_index, contamination, search
from firelens.session import new_output_dir


def words_of(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(text, items, length=10):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        n = min(length, len(own))
        for phrase in {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if own else ():
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) == phrase:
                    hit.update(range(i, i + n))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


@pytest.fixture
def corpus():
    rng = random.Random(3)
    word = lambda: rng.choice(["the", "of", "Éa", "naïve", "x1", "日本"]) if rng.random() < .6 else f"w{rng.randrange(60)}"
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([10, 11, 25, 9, 3, 1, 40, 12])]
    items += [(10, items[2][1].upper()), (11, None), (12, ""), (13, "?!")]
    texts = []
    for _ in range(60):
        parts = [word() for _ in range(rng.randrange(0, 40))]
        if rng.random() < .5:
            own = items[rng.randrange(8)][1].split()
            a = rng.randrange(len(own))
            parts += own[a:a + rng.randrange(5, 30)] + [word()]
        texts.append(rng.choice([" ", ", ", "--"]).join(parts))
    return texts + [None, "", "...", items[6][1], items[6][1], items[6][1] * 3, "the of " * 5000 + items[1][1]], items


@pytest.mark.parametrize("block", [1_000_000, 20])
def test_hits_equal_brute_force(spark, docs, corpus, monkeypatch, block):
    monkeypatch.setattr(phrase_index, "BLOCK_WORDS", block)
    texts, items = corpus
    tests = spark.createDataFrame(items, "item_id long, text string")
    rows = contamination(docs(texts, items=["clash"] * len(texts)), tests).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_hit, r["items"]) == brute_force(texts[r.doc_id], items), r.doc_id
        assert r.contaminated == (r.n_hit > 0)


def test_proximity_finds_displaced_words(spark, docs):
    tests = spark.createDataFrame([(1, "red green blue white")], "item_id long, text string")
    index = build_index(docs(["a red green blue white", "red green very blue white", "white blue x x x x green red", "red", "green blue white"]),
                        new_output_dir(spark, "index"))
    found = lambda slop: {r.doc_id for r in search(index, tests, slop=slop).collect() if r["items"]}
    assert found(0) == {0}
    assert found(1) == {0, 1}


def test_words_with_half_a_hash_in_common_are_told_apart(spark, docs):
    one, other = b"w159405", b"w161923"
    assert xxhash.xxh64_intdigest(one) >> 32 == xxhash.xxh64_intdigest(other) >> 32
    tests = spark.createDataFrame([(1, one.decode())], "item_id long, text string")
    rows = contamination(docs([f"a {other.decode()} b", f"a {one.decode()} b", f"{other.decode()} {one.decode()}"]), tests).collect()
    assert {r.doc_id: r.n_hit for r in rows} == {0: 0, 1: 1, 2: 1}


def test_empty_tables(spark, docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination(docs([]), none).count() == 0
    assert [r.contaminated for r in contamination(docs(["a b"]), none).collect()] == [False]
