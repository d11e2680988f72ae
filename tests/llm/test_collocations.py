import random
import re
from collections import Counter

import pytest

from firelens.llm.collocations import mine


def brute_force(rows, min_count, top, max_words=5):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, max_words + 1):
                counts.update((lang, tuple(words[i:i + k])) for i in range(len(words) - k + 1))
    found = {}
    phrases = {p: a for p, a in counts.items() if len(p[1]) > 1 and a >= min_count}
    for (lang, words), a in phrases.items():
        inside = any(b >= a and lang == other and len(longer) > len(words) and
                     any(longer[i:i + len(words)] == words for i in range(len(longer)))
                     for (other, longer), b in phrases.items())
        if not inside:
            n = total[lang]
            cuts = [(1000 * a * n // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
            value, k = min(cuts)
            found.setdefault(lang, []).append((-value, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]], n))
    return {(lang, i, p.decode(), -a, l, r, n, -s) for lang, own in found.items()
            for i, (s, a, p, l, r, n) in enumerate(sorted(own)[:top], 1)}


def sample_rows():
    rng = random.Random(5)
    vocabulary = ["New", "york", "city", "of", "the", "a", "É", "ça", "state", "x#", " "]
    rows = []
    for _ in range(250):
        words = rng.choices(vocabulary, [9, 9, 5, 8, 9, 4, 1, 1, 3, 1, 1], k=rng.randrange(0, 30))
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for w in words)
        rows.append((rng.choice(["en", "en", "fr", None, "und"]), text + " In the United States of America" * rng.randrange(2)))
    return rows + [("en", None), (None, ""), ("de", "never enough"), ("en", " . ,, \n"), ("en", "of the " * 3000), rows[0], rows[0]]


@pytest.mark.parametrize("min_count,top", [(10, 2000), (4, 12)])
def test_equals_brute_force(docs, min_count, top):
    rows = sample_rows()
    table = docs([t for _, t in rows], n=[1] * len(rows), w1=["clash"] * len(rows), lang=[x for x, _ in rows])
    got = [tuple(r) for r in mine(table, min_count=min_count, top=top).collect()]
    assert len(got) == len(set(got)) > 10
    assert set(got) == brute_force(rows, min_count, top)


def test_empty_table(docs):
    assert mine(docs([]).selectExpr("*", "'en' as lang")).count() == 0
