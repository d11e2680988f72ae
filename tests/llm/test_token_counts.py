import os
import random

import numpy as np
import pytest

from firelens.llm.token_counts import TOKENIZER_FILE, PrefixCounter, prefix_counts, with_budget

ODD = [
    "", " ", "  ", "   x", "a  b", "\n\n x\n", "we're they've I'll 're 'r 've' l'l'll don't'", "x'rex 'lly", "½ ² ① 12345 ١٢٣",
    "ça été naïve Ångström ǅ", "日本語のテキスト 中文", "👩‍👩‍👧 ok 🇫🇷", "<|endoftext|>", "a <|endoftext|>b  <|endoftext|><|endoftext|> c<|endoft",
    "  <|endoftext|>  ", "!<|endoftext|>!", "\x1c a\x1c\x1d b \x1f", " x 　y\u0085 z", "-" * 150, "=" * 33 + "!" * 7, " " * 90 + "x",
    "Hyperantidisestablishmentarianism", "https://example.org/a?b=c&d=%20#e", "\t\tif (x != null) {\r\n\t\t\treturn;\r\n", "ÃÂÃÂÃÂÃÂÃÂ", "áé",
]


@pytest.fixture(scope="module")
def counter():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return PrefixCounter(file.read())


def counts(counter, text):
    return np.cumsum(np.frombuffer(counter.steps(text), np.int8), dtype=np.int64).tolist()


def encoded(counter, text):
    return len(counter.tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("text", ODD)
def test_every_prefix_counts_as_if_encoded_alone(counter, text):
    assert counts(counter, text) == [encoded(counter, text[:i]) for i in range(1, len(text) + 1)]


def test_random_texts(counter):
    rng = random.Random(3)
    letters = "abcdeeeinrst" * 3 + "   '’.,\n\t<|>éßжи0123$  A"
    for _ in range(400):
        text = "".join(rng.choices(letters, k=rng.randrange(1, 40)))
        assert counts(counter, text) == [encoded(counter, text[:i]) for i in range(1, len(text) + 1)], text


def test_table_and_budget(docs, counter):
    texts = [*ODD, None, "word " * 5000, "x" * 200_000, ODD[6], ODD[6]]
    table = docs([(i % 40, t) for i, t in enumerate(texts)], steps=["clash"] * len(texts))
    rows = with_budget(prefix_counts(table), 6).collect()
    got = sorted((r.doc_id, r.n_bytes, r.n_tokens, r.fitting_chars, r.fitting_tokens) for r in rows)
    expected = []
    for i, text in enumerate(t or "" for t in texts):
        own = [0, *counts(counter, text)]
        fits = max(k for k, n in enumerate(own) if n <= 6)
        assert own[-1] == encoded(counter, text) and own[fits] == encoded(counter, text[:fits])
        expected.append((i % 40, len(text.encode()), own[-1], fits, own[fits]))
    assert got == sorted(expected)


def test_bytes_that_are_not_utf8(docs, spark):
    broken = spark.sql("select 1L as doc_id, cast(unhex('61ff62') as string) as text")
    row = with_budget(prefix_counts(broken), 512).collect()[0]
    assert (row.n_bytes, row.fitting_chars) == (3, 3)


def test_empty_table(docs):
    assert with_budget(prefix_counts(docs([])), 512).count() == 0
