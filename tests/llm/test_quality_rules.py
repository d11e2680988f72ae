import re
from collections import Counter

from firelens.llm.quality_rules import MIN_WORDS, judge, keep_good

ODD = ["", None, " \n\t", "one", "a b", "a b a b a", "a b c a b c", "x " * 300, "long text here " * 8000, "é ß\x0b日本 *#$\r\n|<>\n|<>\n |<>",
       "same line\nsame line\nsame line\r\n\n\n  \n", "a  b\nc a b c d e a b c\n" * 3]
CLEAN = " ".join(f"the {a}er of {a}ing is {b} with {a}{b}" for a, b in zip("run sail farm read sing paint walk climb teach".split(),
                                                                        "slow wide calm fine loud pale long high wise".split()))
ODD += [CLEAN, CLEAN.upper() + "!!", CLEAN.replace(" ", "*** "), "\n".join([CLEAN] + ["menu of the site"] * 9)]


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_counts_and_base_rule_equal_brute_force(docs):
    rows = judge(docs(ODD, kept=["clash"] * len(ODD))).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        expected = brute_force(ODD[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, r.doc_id
        assert r.base_failed == (expected[0] < MIN_WORDS or 100 * expected[4] > 50 * expected[0])


def test_rules_keep_prose_and_name_what_failed(docs):
    got = {r.doc_id: r for r in judge(docs(ODD)).collect()}
    prose = len(ODD) - 4
    assert got[prose].kept and got[prose].failed_rules == []
    assert got[prose + 2].failed_rules == ["symbols_per_word", "stop_word_share"]
    assert got[prose + 3].failed_rules == ["repeated_line_share"]
    assert judge(docs([])).count() == 0


def test_stop_words_are_asked_only_of_languages_that_have_them(docs):
    pairs = lambda some, others: " ".join(f"{a} {b}" for a in some.split() for b in others.split())
    russian = pairs("мама брат сестра сосед учитель врач", "читает пишет слушает поёт рисует")
    finnish = pairs("äiti veli sisko naapuri opettaja lääkäri", "lukee kirjoittaa kuuntelee laulaa piirtää")
    rows = judge(docs([russian, finnish, russian, russian, CLEAN], lang=["ru", "fi", "en", "de-AT", "en"])).collect()
    assert {r.doc_id: r.failed_rules for r in rows} == {0: [], 1: [], 2: ["stop_word_share"], 3: ["stop_word_share"], 4: []}
    assert {r.doc_id for r in rows if r.kept} == {0, 1, 4}


def test_one_stage_without_user_functions(docs):
    plan = judge(docs(ODD))._jdf.queryExecution().optimizedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_kept_rows_come_back_unchanged(docs):
    rows = docs(ODD + ["the same thing " * 20000], lang=["en"] * (len(ODD) + 1))
    prose = len(ODD) - 4  # capitals alone are no fault
    assert sorted(map(tuple, keep_good(rows).collect())) == [(prose, CLEAN, "en"), (prose + 1, CLEAN.upper() + "!!", "en")]
