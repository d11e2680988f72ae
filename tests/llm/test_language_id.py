import random

from pyspark.sql import functions as F

from firelens.llm.language_id import _trigrams, identify, train

# Short made-up vocabularies; three languages of two families and one outside them.
WORDS = {"en": "the house with three windows stands near that river while birds sing through morning",
         "de": "das haus mit drei fenstern steht nahe dem fluss während vögel durch den morgen singen",
         "fr": "la maison avec trois fenêtres est près de cette rivière où chantent les oiseaux du matin",
         "es": "la casa con tres ventanas está cerca de ese río donde cantan los pájaros por la mañana",
         "xx": "zuq vax qib zzo kuqa vvix"}


def texts(n, seed):
    rng = random.Random(seed)
    return [(lang, " ".join(rng.choice(words.split()) for _ in range(rng.randrange(6, 30)))) for lang, words in WORDS.items() for _ in range(n)]


def test_held_out_accuracy_and_scores(docs):
    seen, new = texts(60, 1), texts(40, 2)
    model = train(docs([t for _, t in seen] + [None, "42"], lang=[x for x, _ in seen] + ["en", None]))
    rows = identify(docs([t.upper() if i % 3 == 0 else t for i, (_, t) in enumerate(new)], score=["clash"] * len(new)), model).collect()
    assert len(rows) == len(new) and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.lang_pred == new[r.doc_id][0] for r in rows) / len(rows) > 0.97


def test_texts_without_letters_are_undetermined(docs):
    model = train(docs([t for _, t in texts(5, 1)], lang=[x for x, _ in texts(5, 1)]))
    odd = [None, "", " \n", "½ ² ① 12 + 34 = 46 _", "a", "the house " * 20000]
    got = {r.doc_id: r.lang_pred for r in identify(docs(odd), model).collect()}
    assert [got[i] for i in range(4)] == ["und"] * 4 and got[5] == "en" and got[4] in WORDS


def test_few_languages_and_empty_tables(docs):
    one = train(docs(["some text"], lang=["en"]))
    assert [r.lang_pred for r in identify(docs(["ein Haus"]), one).collect()] == ["en"]
    none = train(docs(["some text"], lang=["en"]), F.lit(False))
    assert [r.lang_pred for r in identify(docs(["ein Haus"]), none).collect()] == ["und"]
    assert identify(docs([]), one).count() == 0


def test_a_hundred_languages_send_each_text_to_few_machines(docs):
    rng = random.Random(7)
    words = {f"q{i:02}": ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(5)) for _ in range(12)] for i in range(100)}
    rows = [(lang, " ".join(rng.choices(own, k=20))) for lang, own in words.items() for _ in range(12)]
    seen, new = rows[::2], rows[1::2]
    model = train(docs([t for _, t in seen], lang=[x for x, _ in seen]))
    assert len(model.families) == 100 and not model.duels
    got = identify(docs([t for _, t in new]), model).collect()
    assert sum(r.lang_pred == new[r.doc_id][0] for r in got) / len(new) > 0.95


def test_bytes_that_are_not_utf8(spark, docs):
    model = train(docs([t for _, t in texts(5, 1)], lang=[x for x, _ in texts(5, 1)]))
    broken = spark.sql("select 1L as doc_id, cast(concat(unhex('ff'), cast(' the house with three windows ' as binary)) as string) as text")
    assert [r.lang_pred for r in identify(broken, model).collect()] == ["en"]


def test_only_letters_make_trigrams():
    """Signs, digits of any script, fractions and broken bytes set words apart as a blank does."""
    plain = list(_trigrams("straße ñandú дом 家 the".encode()))
    assert len(plain) == len("  straße ñandú дом 家 the ".encode()) - 2
    for text in ("Straße—ÑANDÚ «дом» 家\u3000the", "1straße½ñandú٣дом²家_the\n", "\u00a0straße\u2028ñandú\tдом\U0001f525家, the!"):
        assert list(_trigrams(text.encode())) == plain
    assert list(_trigrams("straße\0ñandú дом".encode() + b"\xff" + "家 the".encode())) == plain
    assert not len(_trigrams(None)) and not len(_trigrams("½ ٣ — 🔥".encode()))
