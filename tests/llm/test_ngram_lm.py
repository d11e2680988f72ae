import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from firelens.llm import ngram_lm
from firelens.llm.hash_tables import ShortKeyTable, shard_of
from firelens.llm.ngram_lm import score, train

TEXTS = ["the cat sat on the mat", "The cat sat", "a dog sat on a log", "the dog ran", "", None, "the the the the",
         "É é zebra", "cat \t sat\non", "on the mat the dog sat on the log", "once upon a time the cat ran", "the cat sat on the mat"]


class DictModel:
    """The same model over plain dictionaries."""

    def __init__(self, texts, order):
        self.order = order
        grams = Counter(g for t in texts for g in self.grams(t))
        self.count = Counter(w for t in texts for w in self.tokens(t))
        self.levels = {}
        for k in range(order, 0, -1):
            after = defaultdict(list)
            for g, n in grams.items():
                after[g[:-1]].append(n)
            self.levels[k] = grams, after, self.discounts(grams.values())
            shorter = Counter()
            for g, n in grams.items():
                shorter[g[1:]] += n if g[1:2] == ("<s>",) else 1
            grams = shorter

    @staticmethod
    def tokens(text):
        ascii_lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return [*ascii_lower.split(), "</s>"]

    def grams(self, text):
        padded = ["<s>"] * (self.order - 1) + self.tokens(text)
        return list(zip(*(padded[i:] for i in range(self.order))))

    @staticmethod
    def discounts(counts):
        k = Counter(counts)
        y = k[1] / (k[1] + 2 * k[2]) if k[1] else 0
        d = [min(max(i - (i + 1) * y * k[i + 1] / k[i], 0), i) if k[i] else i / 2 for i in (1, 2, 3)]
        return lambda n: 0 if n == 0 else d[min(n, 3) - 1]

    def p(self, *gram):
        if not gram:
            return 1 / (len(self.count) + 1)
        grams, after, d = self.levels[len(gram)]
        low, own = self.p(*gram[1:]), after[gram[:-1]]
        if not own:
            return low
        return (max(grams[gram] - d(grams[gram]), 0) + sum(map(d, own)) * low) / sum(own)


@pytest.mark.parametrize("order, flush", [(2, 6_000_000), (2, 3), (3, 6_000_000), (3, 3), (4, 3)])
def test_scores_equal_a_dictionary_model(docs, monkeypatch, order, flush):
    monkeypatch.setattr(ngram_lm, "_FLUSH", flush)
    texts = TEXTS + ["so it goes " * 300, "so it went"]
    table = docs(texts, score=["clash"] * len(texts), source=["s"] * len(texts))
    from pyspark.sql import functions as F
    model = train(table, F.col("doc_id") % 4 != 1, order)
    known = DictModel([t for i, t in enumerate(texts) if i % 4 != 1], order)
    assert (model.tokens, model.vocabulary) == (sum(known.count.values()), len(known.count))
    rows = score(table, model).collect()
    assert len(rows) == len(texts)
    for r in rows:
        tokens = known.tokens(texts[r.doc_id])
        assert r.n_tokens == len(tokens)
        assert r.n_known == sum(known.count[w] > 0 for w in tokens)
        base = sum(math.log10((known.count[w] + 1) / (model.tokens + model.vocabulary + 1)) for w in tokens)
        assert r.base_score == pytest.approx(base)
        assert r.score == pytest.approx(sum(math.log10(known.p(*g)) for g in known.grams(texts[r.doc_id])))


@pytest.mark.parametrize("order", [2, 3])
def test_probabilities_sum_to_one(order):
    known = DictModel(TEXTS, order)
    for u in ["<s>", "the", "cat", "unseen"]:
        context = ["<s>", u][-(order - 1):]
        assert sum(known.p(*context, w) for w in [*known.count, "never seen"]) == pytest.approx(1)


def test_two_words_of_context_count_by_default(docs):
    model = train(docs(["red fish swim", "blue fish sleep"] * 5))
    rows = {r.doc_id: r.score for r in score(docs(["red fish swim", "red fish sleep"]), model).collect()}
    assert rows[0] > rows[1] + 0.1


def test_untrained_model_and_empty_table(docs):
    model = train(docs([]))
    assert (model.tokens, model.vocabulary) == (0, 0)
    assert score(docs([]), model).count() == 0
    row = score(docs(["a b"]), model).collect()[0]
    assert (row.n_tokens, row.n_known, row.score) == (3, 0, pytest.approx(0.0))


def test_n_grams_are_sent_in_a_quarter_of_the_room_of_their_hashes():
    rng = np.random.default_rng(3)
    gram = [np.minimum(rng.zipf(1.2, 100_000), 2**31).astype(np.uint32) for _ in range(3)]
    keys, gram, counts = ngram_lm._distinct(gram, np.ones(100_000, np.uint8))
    assert sum(len(data) for _, data in ngram_lm._gram_blocks(keys, gram, counts, 64)) < 3 * keys.nbytes / 4


@pytest.mark.parametrize("n", [0, 1, 2, 9, 1000, 200_000])
def test_short_keys_find_what_was_written(tmp_path, n):
    rng = np.random.default_rng(n)
    # A third of the keys share their first 20 bits, as n-grams of one frequent context do.
    keys = rng.integers(0, 2**64, n, dtype=np.uint64)
    keys[::3] = keys[::3] >> np.uint64(20)
    keys = np.unique(keys)
    shard, number = shard_of(keys, 12, 20), np.arange(len(keys))
    table = ShortKeyTable(str(tmp_path), 12, ("<u1", "<i8"), 20)
    for s in range(12):
        table.write(s, keys[shard == s], keys[shard == s] % 250, number[shard == s])
    asked = np.unique(np.r_[keys[::2], rng.integers(0, 2**64, 500, dtype=np.uint64)])
    found, (small, place) = table.find(asked)
    known = np.isin(asked, keys)
    assert (found == known).all() and not place[~known].any()
    assert (small[known] == asked[known] % 250).all() and (keys[place[known]] == asked[known]).all()
