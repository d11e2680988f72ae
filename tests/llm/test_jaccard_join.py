import random

import pytest

from firelens.llm import jaccard_join
from firelens.llm.jaccard_join import near_duplicates


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    n = min(5, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()


def brute_force(texts):
    sets = [shingles(t) for t in texts]
    links = [[j for j, t in enumerate(sets) if j != i and s and t and len(s & t) >= .8 * len(s | t)] for i, s in enumerate(sets)]
    head = list(range(len(sets)))
    for _ in sets:
        head = [min([head[i], *(head[j] for j in own)]) for i, own in enumerate(links)]
    return [(h, len(own)) for h, own in zip(head, links)]


def sample_texts(group):
    rng = random.Random(11)
    prose = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    texts = [" ".join(prose(rng.randrange(1, 120))) for _ in range(60)]
    common = prose(60)
    for _ in range(group):  # one large group of near copies, and as many texts that only share a passage
        words = common * 1 + prose(2)
        words[rng.randrange(60)] = f"x{rng.randrange(40)}"
        texts += [" ".join(words), " ".join(common + prose(90))]
    for base in list(texts[:30]):
        words = base.split()
        for _ in range(rng.randrange(0, 3)):
            words[rng.randrange(len(words))] = "changed"
        texts += [" ".join(words), base.upper()]
    return texts + [None, "", " \n", None, "one", "One", "a b", "long " * 9000, texts[0], texts[0]]


@pytest.mark.parametrize("cell,group", [(1000, 40), (12, 60)])
def test_classes_and_links_equal_brute_force(docs, monkeypatch, cell, group):
    monkeypatch.setattr(jaccard_join, "CELL", cell)
    texts = sample_texts(group)
    rows = near_duplicates(docs(texts, set_id=["clash"] * len(texts))).collect()
    got = {r.doc_id: (r.class_id, r.n_links) for r in rows}
    assert len(rows) == len(texts)
    expected = brute_force(texts)
    assert {i: (got[i], e) for i, e in enumerate(expected) if got[i] != e} == {}
    assert sorted(r.doc_id for r in rows if r.first_in_class) == sorted({c for c, _ in expected})


def test_repeated_rows_count_as_copies(docs):
    text = " ".join(f"w{i}" for i in range(90))
    rows = near_duplicates(docs([(1, text), (1, text), (2, text + " end"), (3, "other words")])).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in rows) == [(1, 1, 2), (1, 1, 2), (2, 1, 2), (3, 3, 0)]


def test_work_grows_with_a_large_group_not_with_its_square(docs, spark, tmp_path, monkeypatch):
    """Rows that the splitting of large buckets writes, for a group of near copies and one twice as large."""
    monkeypatch.setattr(jaccard_join, "CELL", 50)
    rng = random.Random(2)
    common, rows = [f"w{i}" for i in range(80)], []
    for n in (400, 800):
        folder = tmp_path / str(n)
        monkeypatch.setattr(jaccard_join, "new_output_dir", lambda *_: str(folder))
        texts = [" ".join(common[:i] + [f"x{rng.randrange(10 ** 9)}"] + common[i + 1:]) for i in (rng.randrange(80) for _ in range(n))]
        got = near_duplicates(docs(texts)).collect()
        assert {r.class_id for r in got} == {0}
        rows.append(sum(spark.read.parquet(str(p)).count() for p in [*folder.glob("paths-*"), *folder.glob("near-*")]))
    assert rows[1] < 2.5 * rows[0]


def test_empty_table(docs):
    assert near_duplicates(docs([])).count() == 0
