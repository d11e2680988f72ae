"""Exact token counts of every prefix of every text, for truncation and budget questions.

A byte-pair encoding of a text begins with the encoding of a shorter prefix: take
the last token off, and what is left is encoded just as that prefix is by itself.
So the counts of all prefixes follow from each other. For every position, exactly
one token that ends there fits behind the encoding of the prefix before it, and
the count is one more than that prefix has. Two tokens fit if encoding them
together gives the two back.

Texts are read word by word, where a word has the blanks before it. The counts of
a word depend on nothing else, so a task works them out once per distinct word.
What is stored for a text is how the count changes with each character
(``steps``); the count of any prefix is the sum of its first steps, and no
question needs the text or the tokenizer again.

This holds for byte-level tokenizers with the usual split into words, numbers, signs and blanks.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firelens.llm.tokens import slices
from firelens.session import new_output_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
LIMIT = 512
# Blanks and what follows them. The four separator controls are no white space for the tokenizer.
_CHUNK = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
_BLANKS = re.compile(r"[^\S\x1c-\x1f]*")
# Most chunks are a Latin word with or without signs behind it, which the tokenizer splits just there.
_WORD = re.compile("( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+)([!-&(-/:-@\\[-`{-~]*)")
# Endings that are split off as a whole; without their last letter they are two pieces.
_ENDINGS = {"'re", "'ve", "'ll"}
# Byte-level vocabularies write each byte as one character: printable ones as themselves, the others from 256 on.
_LETTERS = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}
# Distinct words whose steps a task remembers (longer ones are never kept); it starts afresh beyond that.
_REMEMBERED, _LONGEST = 500_000, 60


class PrefixCounter:
    """Token counts of all prefixes of a text under one tokenizer, given by its JSON definition."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.model, self.splitter = self.tokenizer.model, self.tokenizer.pre_tokenizer
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.vocabulary = set(self.tokenizer.get_vocab(with_added_tokens=False))
        if max(map(len, self.vocabulary)) > 128:  # steps are kept in a byte each
            raise ValueError("tokens of more than 128 bytes are not supported")
        self.reach: dict[str, int] = {}  # by its last letters, how long a token can be
        for token in self.vocabulary:
            self.reach[token[-3:]] = max(len(token), self.reach.get(token[-3:], 0))
        self.pairs: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        # The latest piece, with the last token and the count after each of its bytes.
        self.piece, self.last, self.counts = "", [""], [0]

    def _fit(self, before: str, token: str) -> bool:
        if len(self.pairs) > _REMEMBERED:
            self.pairs.clear()
        fits = [t.value for t in self.model.tokenize(before + token)] == ([before] if before else []) + [token]
        self.pairs[before, token] = fits
        return fits

    def _count(self, text: str) -> list[int]:
        """Counts after each character of a text that the tokenizer never splits before encoding.

        What the text has in common with the one before it is not counted again.
        """
        piece = text.encode().decode("latin-1").translate(_LETTERS)
        last, counts, vocabulary, pairs, reach = self.last, self.counts, self.vocabulary, self.pairs, self.reach
        same = 0
        for a, b in zip(self.piece, piece):
            if a != b:
                break
            same += 1
        del last[same + 1:], counts[same + 1:]
        self.piece = piece
        for end in range(same + 1, len(piece) + 1):
            # A token of three bytes or more shares its last three with the piece.
            far = end - reach.get(piece[end - 3:end], 2) if end > 2 else 0
            for start in range(far if far > 0 else 0, end):
                token = piece[start:end]
                if token in vocabulary:
                    before = last[start]
                    fits = pairs.get((before, token))
                    if fits or fits is None and self._fit(before, token):
                        last.append(token)
                        counts.append(counts[start] + 1)
                        break
            else:
                raise ValueError("the tokenizer's vocabulary lacks single bytes")
        if len(piece) == len(text):
            return counts[1:]
        return [counts[i] for i in accumulate(len(c.encode()) for c in text)]

    def _plain(self, chunk: str) -> list[int]:
        """Counts after each character of blanks and the word behind them, without special tokens."""
        blanks = _BLANKS.match(chunk).end()
        out, before = [], 0
        for _, (start, end) in self.splitter.pre_tokenize_str(chunk):
            text = chunk[start:end]
            out += [before + n for n in ([1, 2, self._count(text)[-1]] if text in _ENDINGS else self._count(text))]
            before = out[-1]
        if blanks > 1:  # blanks at the very end stay together, while the last one before a word goes with the word
            out[:blanks] = self._count(chunk[:blanks])
        return out

    def _chunk(self, chunk: str) -> list[int]:
        out, before = [], 0
        while True:
            at, special = min(((chunk.find(s), s) for s in self.special if s in chunk), default=(-1, ""),
                              key=lambda x: (x[0], -len(x[1])))
            if at < 0:
                return out + [before + n for n in self._plain(chunk)] if chunk else out
            # Until it is complete, a special token is ordinary text.
            counts = self._plain(chunk[:at + len(special)])
            out += [before + n for n in counts[:-1]]
            before += (counts[at - 1] if at else 0) + 1
            out.append(before)
            chunk = chunk[at + len(special):]

    def _steps(self, chunk: str) -> bytes:
        """Steps of a chunk that is not known yet."""
        word = _WORD.fullmatch(chunk)
        if not word or any(s in chunk for s in self.special):
            return _as_steps(self._chunk(chunk))
        if not word[2]:
            return _as_steps(self._count(chunk))
        for part in word.groups():  # the same signs stand behind many words
            if part not in self.known:
                self.known[part] = _as_steps(self._count(part))
        return self.known[word[1]] + self.known[word[2]]

    def steps(self, text: str) -> bytes:
        """How the token count changes with each character of ``text``, a signed byte each."""
        return self.steps_of([text])[0]

    def steps_of(self, texts: list[str]) -> list[bytes]:
        """``steps`` of several texts; new words are counted in order, so that each begins like the one before."""
        split = [_CHUNK.findall(text) for text in texts]
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        new = {chunk for chunks in split for chunk in chunks if chunk not in self.known}
        self.known.update((chunk, self._steps(chunk)) for chunk in sorted(new))
        out = [b"".join(map(self.known.__getitem__, chunks)) for chunks in split]
        for chunk in new:
            if len(chunk) > _LONGEST:
                del self.known[chunk]
        return out


def _as_steps(counts: list[int]) -> bytes:
    return array("b", map(sub, counts, [0, *counts])).tobytes()


@lru_cache(maxsize=1)
def _counter(definition: str) -> PrefixCounter:
    """One counter for all tasks of a worker, with the words that it has met."""
    return PrefixCounter(definition)


def prefix_counts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``steps`` of every row of ``docs`` (``doc_id``, ``text``).

    ``tokenizer`` is the tokenizer's file; by default the one in the folder that
    ``TOKENIZER_DIR`` names. Special tokens in a text count as such. A null text is an
    empty one, with no steps; bytes that are not UTF-8 count as replacement characters
    but keep their own number in ``n_bytes``; repeated rows are repeated in the result.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition)
        for part in slices(batches):
            texts = [t or b"" for t in part.column("text").to_pylist()]
            yield pa.record_batch([part.column("doc_id"), pa.array(map(len, texts), pa.int64()),
                                   pa.array(counter.steps_of([t.decode(errors="replace") for t in texts]), pa.binary())],
                                  names=["doc_id", "n_bytes", "steps"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, steps binary")


def with_budget(prefixes: DataFrame, budget: int) -> DataFrame:
    """Answer from stored ``steps`` how much of each text fits into ``budget`` tokens.

    Replaces ``steps`` by ``n_tokens``, the count of the whole text, ``fitting_chars``, the
    length of its longest prefix of at most ``budget`` tokens, and ``fitting_tokens``, that prefix's count.
    """
    kept = [f for f in prefixes.schema if f.name != "steps"]

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "steps"):
            rows = []
            for steps in part.column("steps").to_pylist():
                counts = np.cumsum(np.frombuffer(b"\0" + steps, np.int8), dtype=np.int64)
                fits = len(counts) - 1 - int(np.argmax(counts[::-1] <= budget))
                rows.append((int(counts[-1]), fits, int(counts[fits])))
            yield pa.record_batch([*(part.column(f.name) for f in kept), *(pa.array(c, pa.int64()) for c in zip(*rows))],
                                  names=[*(f.name for f in kept), "n_tokens", "fitting_chars", "fitting_tokens"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return prefixes.mapInArrow(answer, f"{schema}, n_tokens long, fitting_chars long, fitting_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and how much of it fits into 512 tokens."""
    folder = new_output_dir(spark, "token-counts")
    prefix_counts(spark.read.parquet(f"{data_dir}/documents.parquet")).write.option("compression", "zstd").parquet(folder)
    counted = with_budget(spark.read.parquet(folder), LIMIT)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"), "fitting_chars")
