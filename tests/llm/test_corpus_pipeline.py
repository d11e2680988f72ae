import random

import corpus_pipeline


def test_planted_faults_go_and_clean_documents_stay(spark, tmp_path):
    """All documents are made up: clean prose, a near copy, junk, a benchmark leak and a shared long passage."""
    rng = random.Random(8)
    prose = lambda n: [rng.choice(["the", "of", "and", "is", f"word{rng.randrange(5000)}", f"name{rng.randrange(5000)}"]) for _ in range(n)]
    clean = [prose(200) for _ in range(20)]
    near = clean[0][:-1] + ["end"]
    leak, passage = prose(15), prose(50)
    texts = [*clean, near, ["#|%", "$$"] * 60, prose(80) + leak + prose(80), prose(100) + passage + prose(100), prose(100) + passage + prose(90)]
    rows = [(i, " ".join(t), "en", "s", 0) for i, t in enumerate(texts)] + [(99, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, " ".join(leak)), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == columns
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert sorted(kept) == [*range(20), 23, 24]
    assert all(kept[i] == " ".join(clean[i]) for i in range(20))
    assert " ".join(passage[:10]) not in kept[23] and len(kept[23].split()) == 200
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(kept)


def test_stages_return_rows_as_they_were(spark, tmp_path):
    """Made-up rows, some repeated, with columns named like those that the stages use themselves."""
    rng = random.Random(4)
    text = lambda: " ".join(rng.choice(["the", "of", f"word{rng.randrange(5000)}", f"name{rng.randrange(5000)}"]) for _ in range(120))
    names = ["hit", "row_key", "_row", "row", "n_words", "kept", "n_removed", "N_Lines", "set_id", "contaminated"]
    rows = [(i, text(), "en", "s", 0, *[f"{n}-{i}" for n in names]) for i in range(12)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names)
    spark.createDataFrame([(1, "some words")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        repeats = [] if name == "repeated passages" else rows[:2]
        docs = spark.createDataFrame(rows + repeats, schema)
        out = stage(spark, docs, str(tmp_path))
        expected = rows if name == "near duplicates" else rows + repeats
        if name == "repeated passages":
            expected = [(*r[:4], len(r[1]), *r[5:]) for r in rows]
        assert out.columns == docs.columns
        assert sorted(tuple(r) for r in out.collect()) == sorted(expected), name
