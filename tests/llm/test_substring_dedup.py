import hashlib
import random
import re
from collections import Counter

import pytest

from firelens.llm import substring_dedup
from firelens.llm.substring_dedup import COVER, PERIOD, remove_repeats


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force(texts, window):
    split = [words_of(t) for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for w in split:
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i:i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def sample_texts():
    rng = random.Random(5)
    word = lambda: rng.choice("ab cd ef gh é ß Zz 日本 x1".split()) + str(rng.randrange(400))
    passages = [[word() for _ in range(n)] for n in (34, 35, 36, 60, 90)]
    texts = []
    for _ in range(80):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            parts += [word() for _ in range(rng.randrange(0, 50))]
            if rng.random() < 0.6:
                parts += rng.choice(passages)
        texts.append(rng.choice([" ", "\n", "\t \x0b"]).join(parts))
    return texts + [texts[3], texts[3], None, "", " \n", "one", "same " * 36, "run " * 35, "long tail " * 9000, " ".join(passages[3])]


def test_difference_cover_aligns_any_two_positions():
    for shift in range(PERIOD):
        assert any((k % PERIOD) in COVER and ((k + shift) % PERIOD) in COVER for k in range(PERIOD))


@pytest.mark.parametrize("flush", [4_000_000, 500])
def test_removed_words_equal_brute_force(docs, monkeypatch, flush):
    monkeypatch.setattr(substring_dedup, "_FLUSH", flush)
    texts = sample_texts()
    got = {r.doc_id: r for r in remove_repeats(docs(texts), digest=True).collect()}
    for i, (n, removed, kept) in enumerate(brute_force(texts, 35)):
        assert (got[i].n_words, got[i].n_removed) == (n, removed), i
        assert got[i].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_cleaned_text_keeps_columns_and_untouched_texts(docs):
    texts = sample_texts()
    table = docs(texts, n_words=[7] * len(texts), source=["s"] * len(texts))
    out = remove_repeats(table)
    assert out.columns == ["doc_id", "text", "source", "n_words", "n_removed"]
    got = {r.doc_id: r for r in out.collect()}
    for i, (n, removed, kept) in enumerate(brute_force(texts, 35)):
        assert words_of(got[i].text) == kept.split(" ") if kept else words_of(got[i].text) == []
        if not removed:
            assert got[i].text == texts[i]


def test_empty_table(docs):
    assert remove_repeats(docs([]), digest=True).count() == 0
