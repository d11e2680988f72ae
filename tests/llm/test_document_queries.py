"""Every job over a documents table against a plain Python version of its result.

All texts are made up for these tests. The table has nulls, empty texts, equal
texts, letters outside ASCII, passages that documents share and a long text.
"""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from firelens.llm import (collocations, jaccard_join, language_id, merkle_manifest, ngram_lm, perplexity_filter, phrase_index,
                          quality_rules, sequence_packing, slot_sharding, substring_dedup, token_counts)

BLANK_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ITEM_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ENGLISH = "the house with three windows stands near that river and birds sing through a long morning of rain".split()
GERMAN = "das haus mit drei fenstern steht nahe dem fluss und vögel singen durch den langen morgen im regen".split()


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def table():
    rng = random.Random(11)
    passage = " ".join(rng.choice(ENGLISH) + str(i) for i in range(45))
    item = " ".join(f"Frage{i}" for i in range(14))
    rows = []
    for i in range(90):
        lang, words = (("en", ENGLISH), ("de", GERMAN))[i % 2]
        text = " ".join(rng.choice(words) for _ in range(rng.randrange(20, 160)))
        if i % 9 == 0:
            text += f"\n{passage}\n" + " ".join(rng.choice(words) for _ in range(9))
        if i % 11 == 0:
            text = text.replace(" ", ", ", 3) + f"! {item.upper() if i % 2 else item}. New York; new york"
        rows.append((i * 7 + 1, text, lang, f"source{i % 3}", len(text)))
    odd = [None, "", " \n\t", "½ ² ①", "Ünïcode wörter # <b> 漢字", "same line\nsame line\n\nsame line", rows[4][1], rows[4][1],
           " ".join(rng.choice(ENGLISH) for _ in range(9000)), "frage3"]
    names = ["new york", "york city", "new york city", "fire in new york city hall", "hall of new york", "fire in the hall"]
    odd += [", ".join(rng.choice(names) for _ in range(700)) for _ in range(3)]
    rows += [(1000 + i, text, [None, "en", "de"][i % 3], None if i % 2 else "source0", None if i == 1 else len(text or ""))
             for i, text in enumerate(odd)]
    items = [(10, item), (9, "Frage3"), (100, " ".join(rows[1][1].split()[:12])), (11, None), (12, "..."), (13, "never seen anywhere")]
    return rows, items


@pytest.fixture(scope="module")
def folder(spark, table, tmp_path_factory):
    rows, items = table
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(5).write.parquet(
        f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(r[0], int(i % 10 != 3), 0) for i, r in enumerate(rows)], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    return path


def results(df):
    rows = [r.asDict() for r in df.collect()]
    by_id = {r["doc_id"]: r for r in rows}
    assert len(by_id) == len(rows)
    return by_id


def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_near_duplicate_classes(spark, folder, table):
    got = results(jaccard_join.document_classes(spark, folder))
    assert set(got) == {r[0] for r in table[0]}
    copies = [r[0] for r in table[0] if r[1] == table[0][4][1]]
    assert len({got[i]["class_id"] for i in copies}) == 1 and all(got[i]["n_links"] == len(copies) - 1 for i in copies)


def test_benchmark_passages(spark, folder, table):
    rows, items = table
    got = results(phrase_index.contaminated_documents(spark, folder))
    for doc_id, text, *_ in rows:
        words, hit, found = ITEM_WORDS.findall(lower(text)), set(), set()
        for item_id, item in items:
            asked = ITEM_WORDS.findall(lower(item))
            size = min(10, len(asked))
            windows = {tuple(asked[i:i + size]) for i in range(len(asked) - size + 1)} if size else set()
            at = [i for i in range(len(words) - size + 1) if tuple(words[i:i + size]) in windows]
            hit.update(i + k for i in at for k in range(size))
            found.update([str(item_id)] if at else [])
        r = got.pop(doc_id)
        assert (r["n_words"], r["n_hit"], r["n_items"], r["contaminated"]) == (len(words), len(hit), len(found), bool(hit))
        assert r["items_sha256"] == sha(",".join(sorted(found)))
    assert not got


def test_quality_counts(spark, folder, table):
    got = results(quality_rules.document_verdicts(spark, folder))
    for doc_id, text, *_ in table[0]:
        text = text or ""
        words = BLANK_WORDS.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if BLANK_WORDS.search(x)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        r = got.pop(doc_id)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and r["kept"])
    assert not got


def test_languages(spark, folder, table):
    got = results(language_id.document_languages(spark, folder))
    right = total = 0
    for doc_id, text, lang, *_ in table[0]:
        r = got.pop(doc_id)
        assert r["held_out"] == (crc32(str(doc_id).encode()) % 3 == 1) and 0 <= r["score"] <= 1
        if not any(c.isalpha() for c in text or ""):
            assert r["lang_pred"] == "und"
        elif doc_id < 1000 and r["held_out"]:
            total, right = total + 1, right + (r["lang_pred"] == lang)
    assert not got and right > 0.95 * total > 0


def test_packing(spark, folder, table):
    encoder = tokenizer("word_bpe_49k.json")
    pieces, places = defaultdict(list), defaultdict(list)
    for r in sequence_packing.packed_documents(spark, folder).collect():
        pieces[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    total = 0
    for doc_id, text, *_ in table[0]:
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [1]
        total += len(ids)
        cuts = [ids[i:i + 4096] for i in range(0, len(ids), 4096)]
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in sorted(pieces.pop(doc_id), key=lambda r: r.piece)] == [
            (i, i * 4096, len(x), crc32(b"".join(t.to_bytes(4, "little") for t in x))) for i, x in enumerate(cuts)]
    assert not pieces
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(places) == math.ceil(total / 4096)  # short documents fill every gap here


def test_quality_classifier(spark, folder, table):
    got = results(perplexity_filter.document_quality(spark, folder))
    assert set(got) == {r[0] for r in table[0]} and all(r["kept"] == (r["perplexity"] <= r["threshold"]) for r in got.values())


def test_repeated_passages(spark, folder, table):
    got = results(substring_dedup.repeated_passages(spark, folder))
    split = {doc_id: BLANK_WORDS.findall(text or "") for doc_id, text, *_ in table[0]}
    starts = Counter(tuple(w[i:i + 35]) for w in split.values() for i in range(len(w) - 34))
    removed = 0
    for doc_id, words in split.items():
        gone = {i + k for i in range(len(words) - 34) if starts[tuple(words[i:i + 35])] > 1 for k in range(35)}
        r = got.pop(doc_id)
        assert (r["n_words"], r["n_removed"]) == (len(words), len(gone))
        assert r["kept_sha256"] == sha(" ".join(w for i, w in enumerate(words) if i not in gone))
        removed += len(gone)
    assert not got and removed > 400


def test_shards(spark, folder, table):
    got = results(slot_sharding.document_shards(spark, folder))
    places, sizes = defaultdict(list), Counter()
    for doc_id, text, *_ in table[0]:
        data, r = (text or "").encode(), got.pop(doc_id)
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(data) + 8, crc32(data), "bytes", None)
        places[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert not got and set(places) == set(range(24))
    assert all(sorted(own) == list(range(len(own))) for own in places.values())


def test_model_scores(spark, folder, table):
    got = results(ngram_lm.document_scores(spark, folder))
    tokens = {doc_id: [*BLANK_WORDS.findall(lower(text)), None] for doc_id, text, *_ in table[0]}
    held_out = {i for i in tokens if crc32(str(i).encode()) % 7 == 2}
    counts = Counter(t for i, own in tokens.items() if i not in held_out for t in own)
    n, v = sum(counts.values()), len(counts)
    for doc_id, own in tokens.items():
        r = got.pop(doc_id)
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            doc_id in held_out, len(own), sum(t in counts for t in own), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own))
        assert r["score"] < 0
    assert not got


def test_token_counts(spark, folder, table):
    encoder = tokenizer("byte_bpe_50k.json")
    encoder.no_truncation()
    encoder.no_padding()
    got = results(token_counts.document_token_counts(spark, folder))
    for doc_id, text, *_ in table[0]:
        r, n = got.pop(doc_id), len(encoder.encode(text or "", add_special_tokens=False).ids)
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len((text or "").encode()), n, n > 512)
    assert not got


def test_manifest_proofs(spark, folder, table):
    def leaf(doc_id, text, lang, source, n_chars):
        return sha("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in (doc_id, source, lang, n_chars, text)))

    def climb(level, proofs, members):
        while len(level) > 1:
            pairs = [range(i, min(i + 2, len(level))) for i in range(0, len(level), 2)]
            for pair in pairs:
                for i in pair:
                    for m in members[i]:
                        proofs[m] += [(level[j], j < i) for j in pair if j != i] or [None]
            level, members = [sha("".join(level[i] for i in p)) for p in pairs], [[m for i in p for m in members[i]] for p in pairs]
        return level[0]

    by_lang, proofs, subroots = defaultdict(list), defaultdict(list), {}
    for row in sorted(table[0], key=lambda r: r[0]):
        by_lang[row[2]].append(row)
    order = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    for lang in order:
        subroots[lang] = climb([leaf(*r) for r in by_lang[lang]], proofs, [[r[0]] for r in by_lang[lang]])
    root = climb([subroots[x] for x in order], proofs, [[r[0] for r in by_lang[x]] for x in order])
    got = results(merkle_manifest.document_proofs(spark, folder))
    for row in table[0]:
        r, own = got.pop(row[0]), proofs[row[0]]
        altered = crc32(str(row[0]).encode()) % 7 == 0 and row[4] is not None
        folded = leaf(*row[:4], row[4] + 1) if altered else leaf(*row)
        for step in own:
            folded = sha(folded) if step is None else sha(step[0] + folded if step[1] else folded + step[0])
        assert (r["leaf"], r["subroot"], r["root"]) == (leaf(*row), subroots[row[2]], root)
        assert r["proof_sha256"] == sha("".join(s[0] for s in own if s))
        assert (r["folded_root"], r["verified"]) == (folded, not altered)
    assert not got


def test_collocations(spark, folder, table):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in table[0]:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    expected = []
    for lang, f in counts.items():
        n, rows = totals[lang], []
        frequent = {p: a for p, a in f.items() if a >= 100 and len(p) > 1}
        inside = {q[i:i + k] for q in frequent for k in range(2, len(q)) for i in range(len(q) - k + 1)
                  if 100 * frequent[q] >= 100 * frequent[q[i:i + k]]}
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        expected += [(lang, rank, p.decode(), -a, left, right, n, -score)
                     for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:2000], 1)]
    got = collocations.document_collocations(spark, folder).select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect()
    assert sorted(map(tuple, got)) == sorted(expected) and expected
