import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from firelens.llm.sequence_packing import END_ID, TOKENIZER_FILE, pack, plan


@pytest.mark.parametrize("seed", range(8))
def test_plan_places_every_piece_once_and_leaves_little_room(seed):
    rng = random.Random(seed)
    counts = Counter(min(int(rng.lognormvariate(3.5, 1.1)) + 1, 256) for _ in range(rng.choice([1, 2, 50, 5000])))
    counts[256] += seed
    fill, ranks = defaultdict(list), defaultdict(list)
    for r in plan(counts, 256):
        for i in range(r.n):
            fill[r.sequence + i // r.per].append((r.offset + i % r.per * r.length, r.length))
            ranks[r.length].append(r.rank + i)
    assert all(sorted(ranks[x]) == list(range(n)) for x, n in counts.items())
    for pieces in fill.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256
    assert sorted(fill) == list(range(len(fill)))
    total = sum(x * n for x, n in counts.items())
    large = sum(n for x, n in counts.items() if x > 128)
    assert len(fill) <= max(large, -(-total // 256)) * 1.03 + 1


def test_odd_piece_looks_past_used_up_lengths():
    runs = plan({2196: 1, 2000: 1, 1900: 1, 1800: 1}, 4096)
    assert {r.length: r.sequence for r in runs} == {2196: 0, 1900: 0, 2000: 1, 1800: 1}


def test_pieces_hold_the_tokenizers_ids(docs):
    from tokenizers import Tokenizer
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    texts = [None, "", " ", "The cat's hat, it'll do!", "Éá ΣΑΣ ß x y\x1cz\x85w　v", "a\tb\x0bc\x0cd\re\n\n f", "<|endoftext|> x",
             "́ a ́b İstanbul 日本語 12 345", "word salad " * 4000, "same text", "same text", "up " * 63, "up " * 64, "up " * 65,
             "Ciónraíta, éñ! ÀÖØöÿ ŒŠž. ſƒȺ ÜBER Straße?? ªº Kelvin Åström ẞ ﬁn Ñandú*** Ελλάδα,", "End. (word). A***b c!!? it's. É. IV, x;y a.b. U.S.A. ... n°5 <|endoftext|>. <|ENDOFTEXT|>"]
    rows = pack(docs(texts, sequence_id=["clash"] * len(texts)), capacity=64).collect()
    pieces = defaultdict(dict)
    for r in rows:
        pieces[r.doc_id][r.piece] = r
    for i, text in enumerate(texts):
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [END_ID]
        cuts = [ids[a:a + 64] for a in range(0, len(ids), 64)]
        assert sorted(pieces[i]) == list(range(len(cuts)))
        for k, cut in enumerate(cuts):
            r = pieces[i][k]
            assert (r.start, r.length, r.ids_crc32) == (64 * k, len(cut), zlib.crc32(np.array(cut, "<u4").tobytes())), text
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for own in by_sequence.values():
        ends = [0, *(a + n for a, n in sorted(own))]
        assert [a for a, _ in sorted(own)] == ends[:-1] and ends[-1] <= 64


def test_empty_table(docs):
    assert pack(docs([])).count() == 0
