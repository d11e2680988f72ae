import math
import random

import pytest
from pyspark.sql import functions as F

from firelens.llm import perplexity_filter
from firelens.llm.hash_tables import StoredKeys
from firelens.llm.ngram_lm import train
from firelens.llm.perplexity_filter import SPREAD_TOKENS, TOLERANCE, _training_ids, judge


def test_keeps_text_like_the_trusted_and_rejects_noise(spark, docs):
    rng = random.Random(4)
    good = [" ".join(rng.choice("the cat dog sat ran on a mat log and then".split()) for _ in range(80)) for _ in range(200)]
    noise = [" ".join(f"{rng.randrange(10 ** 9)}%%" for _ in range(80)) for _ in range(20)]
    odd = [None, "", "cat"]
    texts = good + noise + odd
    langs = ["en" if i % 2 else "de" for i in range(len(texts))]
    langs[0] = None
    trusted = spark.createDataFrame([(i,) for i in range(150)] + [(5,), (None,)], "doc_id long")
    rows = {r.doc_id: r for r in judge(docs(texts, lang=langs, score=["clash"] * len(texts)), trusted).collect()}
    assert len(rows) == len(texts)
    assert all(rows[i].kept for i in range(200))
    assert not any(rows[i].kept for i in range(200, 220))


def test_rare_language_is_judged_by_all_its_trusted_documents(spark, docs):
    rng = random.Random(5)
    common = [" ".join(rng.choice("the cat dog sat ran on a mat".split()) for _ in range(80)) for _ in range(400)]
    rare = [" ".join(f"sana{rng.randrange(2000)}" for _ in range(80)) for _ in range(30)]
    table = docs(common + rare, lang=["en"] * 400 + ["fi"] * 30)
    rows = judge(table, table.select("doc_id"), limit=20).where("lang = 'fi'").collect()
    assert len(rows) == 30 and all(r.kept for r in rows)


def test_thresholds_see_every_trusted_document_outside_the_training_sample(spark, docs):
    rng = random.Random(6)
    texts = [" ".join(rng.choice("the cat dog sat ran on a mat".split()) for _ in range(80)) for _ in range(300)]
    table = docs(texts, lang=["en"] * 300)
    rows = judge(table, table.select("doc_id"), limit=20, quantile=1.0).collect()
    # Texts of the training sample are the least surprising ones, so the highest perplexity is that of another.
    assert min(r.threshold / TOLERANCE / r.perplexity for r in rows) == pytest.approx(1)


def test_four_fifths_of_a_large_trusted_set_train_the_model(spark):
    table = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"))
    trusted = table.where("doc_id < 29000").select("doc_id")
    assert _training_ids(table, trusted).count() == pytest.approx(0.8 * 29_000, rel=0.03)


def test_threshold_falls_smoothly_with_length_and_follows_the_plain_formula(spark, docs):
    rng = random.Random(8)
    texts = [" ".join(rng.choice("the cat dog sat ran on a mat".split()) for _ in range(n)) for n in range(2, 202)]
    table = docs(texts, lang=["en" if i % 2 else "de" for i in range(200)])
    trusted = table.where("doc_id % 4 < 2").select("doc_id")
    trained = {r.doc_id for r in _training_ids(table, trusted, 20).collect()}
    rows = judge(table, trusted, limit=20, quantile=0.9).collect()
    for lang in ("en", "de"):
        own = sorted((r for r in rows if r.lang == lang), key=lambda r: r.n_tokens)
        known = [(math.log10(r.perplexity), math.sqrt(1 + SPREAD_TOKENS / r.n_tokens)) for r in own
                 if r.doc_id % 4 < 2 and r.doc_id not in trained]
        median = sorted(x for x, _ in known)[math.ceil(len(known) / 2) - 1]
        distance = sorted((x - median) / spread for x, spread in known)[math.ceil(0.9 * len(known)) - 1]
        for r in own:
            assert r.threshold == pytest.approx(TOLERANCE * 10 ** (median + distance * math.sqrt(1 + SPREAD_TOKENS / r.n_tokens)))


def test_training_texts_are_chosen_where_they_lie(spark, docs, tmp_path):
    table = docs(["a"] * 50).unionByName(docs(["b"] * 3)).unionByName(docs(["c"]).withColumn("doc_id", F.lit(None).cast("long")))
    chosen = spark.createDataFrame([(i,) for i in (2, 2, 7, 49, 77)] + [(None,)], "doc_id int")
    keys = StoredKeys.of(chosen, "doc_id", table.schema["doc_id"].dataType, str(tmp_path / "chosen"))
    found = table.select("*", keys.key()).mapInArrow(keys.choose, "doc_id long, text string, key long")
    assert sorted((r.doc_id, r.text) for r in found.collect()) == [(2, "a"), (2, "b"), (7, "a"), (49, "a")]


def test_no_text_is_shuffled_to_train_the_model(docs, monkeypatch):
    seen = []
    monkeypatch.setattr(perplexity_filter, "train", lambda rows, *args, **named: seen.append(rows) or train(rows, *args, **named))
    table = docs(["the cat sat"] * 9, lang=["en"] * 9)
    assert judge(table, table.select("doc_id")).count() == 9
    assert "Join" not in seen[0]._jdf.queryExecution().toString()


def test_without_trusted_documents_everything_stays(spark, docs):
    none = spark.createDataFrame([], "doc_id long")
    assert [r.kept for r in judge(docs(["a b", None], lang=["en", "en"]), none).collect()] == [True, True]
    assert judge(docs([], lang=[]), none).count() == 0
