"""Language identification in two steps: the language family, then the language.

Related languages share most letter patterns, so one classifier over all
languages spends its weights on easy distinctions. Here linear support vector
machines first separate each family from the others, then, within the family,
every two languages; the language that wins most duels is taken. Features are
relative frequencies of hashed letter trigrams of the whole text, so neither
length nor layout matters. Every training text goes to the machine of its
family, to those of a few others as a counterexample and to the duels of its
language, so the cost of training grows with the languages, not with their square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firelens.llm.tokens import slices

# Families of ISO 639-1 codes; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr uz",
}
# Labelled documents per language that training reads, chosen by a hash of their ids.
TRAINING_DOCUMENTS = 1000
# Other families whose machines get a training text as a counterexample, chosen by its hash.
COUNTEREXAMPLES = 8
BUCKETS = 2048
UNDETERMINED = "und"
# Keeps the letters and every byte of a longer character; all else in ASCII becomes a blank.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


class Duel(NamedTuple):
    """A machine between two classes: weights of the features; a positive sum means ``second``."""

    first: str
    second: str
    weights: np.ndarray


class Classifier(NamedTuple):
    """``families`` holds the weights of each family against the rest, in alphabetical order."""

    languages: tuple[str, ...]
    families: tuple[np.ndarray, ...]
    duels: tuple[Duel, ...]


def family_of(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language in codes.split()), language)


def _families(languages) -> dict[str, list[str]]:
    return {f: sorted(x for x in languages if family_of(x) == f) for f in sorted({family_of(x) for x in languages})}


def _trigrams(text: bytes | None) -> np.ndarray:
    """Bucket of every letter trigram; words are set apart by a blank, and other characters or broken bytes are left out."""
    lower = (text or b"").decode(errors="replace").lower()
    if not lower.isascii():
        for c in set(lower):
            if not (c.isascii() or c.isalpha()):
                lower = lower.replace(c, " ")
    words = lower.encode().translate(_LETTERS).split()
    if not words:
        return np.empty(0, np.int64)
    x = np.frombuffer(b"  %b " % b" ".join(words), np.uint8).astype(np.uint32)
    mixed = (x[:-2] * np.uint32(0x9E3779B1) ^ x[1:-1] * np.uint32(0x85EBCA77) ^ x[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
    return (mixed >> np.uint32(21)).astype(np.int64)


def _features(buckets: np.ndarray | slice, counts: np.ndarray) -> np.ndarray:
    """Counts of the trigram buckets at unit length, and a constant."""
    x = np.zeros(BUCKETS + 1)
    x[buckets] = counts / np.linalg.norm(counts)
    x[-1] = 0.1
    return x


def _machine(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, rounds: int = 15) -> np.ndarray:
    """Weights of a linear support vector machine by dual coordinate descent (Hsieh et al., 2008); ``y`` is -1 or 1."""
    alpha, weights, order = np.zeros(len(y)), np.zeros(x.shape[1]), np.random.default_rng(0)
    norms = (x * x).sum(axis=1)
    for _ in range(rounds):
        for i in order.permutation(len(y)):
            new = min(max(alpha[i] - (y[i] * (weights @ x[i]) - 1) / norms[i], 0.0), penalty)
            weights += (new - alpha[i]) * y[i] * x[i]
            alpha[i] = new
    return weights


def train(docs: DataFrame, usable: Column | None = None, per_language: int = TRAINING_DOCUMENTS) -> Classifier:
    """Fit the machines on about ``per_language`` documents of each ``lang`` among those for which ``usable`` holds.

    Every machine is one task, which gets only the sampled documents of its classes
    and, for a family, its share of counterexamples.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (F.lit(True) if usable is None else usable))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return Classifier((), (), ())
    families = _families(counts)
    pairs = [pair for own in families.values() for pair in combinations(own, 2)]
    # Machines are numbered: first the families, then the duels.
    family_number = {x: i for i, own in enumerate(families.values()) for x in own}
    duels = {x: [(len(families) + i, pair.index(x)) for i, pair in enumerate(pairs) if x in pair] for x in counts}

    def machines(lang: str, features: bytes) -> list[tuple[int, int]]:
        """Numbers of the machines that learn from a text, and the side that it is on."""
        if len(families) == 1:
            return duels[lang]
        own, start = family_number[lang], crc32(features)
        others = {(own + 1 + (start + i) % (len(families) - 1)) % len(families) for i in range(COUNTEREXAMPLES)}
        return [(own, 1), *((i, 0) for i in others), *duels[lang]]

    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])[F.col("lang")]
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=1 << 20):
            rows = []
            for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                if len(grams := _trigrams(text)):
                    features = np.stack(np.unique(grams, return_counts=True)).astype(np.uint32).tobytes()
                    rows += [(machine, side, features) for machine, side in machines(lang, features)]
            yield pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), pa.int32(), pa.binary()))],
                                  names=["machine", "side", "features"])

    def fit(group: pa.Table) -> pa.Table:
        # In a fixed order, so that a repeated task finds the same weights.
        rows = sorted(zip(group.column("side").to_pylist(), group.column("features").to_pylist()))
        x = np.stack([_features(*np.frombuffer(features, np.uint32).reshape(2, -1)) for _, features in rows])
        weights = _machine(x, np.array([1.0 if side else -1.0 for side, _ in rows]))
        return pa.table({"machine": group.column("machine")[:1], "weights": pa.array([weights.tobytes()], pa.binary())})

    fitted = (chosen.select("lang", F.col("text").cast("binary").alias("text")).mapInArrow(deal, "machine int, side int, features binary")
              .groupBy("machine").applyInArrow(fit, "machine int, weights binary").collect()) if len(counts) > 1 else []
    found = {r["machine"]: np.frombuffer(bytes(r["weights"])) for r in fitted}
    weights = [found.get(i, np.zeros(BUCKETS + 1)) for i in range(len(families) + len(pairs))]
    return Classifier(tuple(sorted(counts)), tuple(weights[:len(families)]),
                      tuple(Duel(*pair, w) for pair, w in zip(pairs, weights[len(families):])))


def _likeliest(margins: np.ndarray) -> tuple[int, float]:
    """Number of the family with the highest margin, and its probability against the second."""
    if len(margins) == 1:
        return 0, 1.0
    second, best = np.argsort(margins, kind="stable")[-2:]
    return int(best), 1 / (1 + float(np.exp(-min(margins[best] - margins[second], 60))))


def _winner(classes: list[str], margins: dict[tuple[str, str], float]) -> tuple[str, float]:
    """The language that wins most duels (then by margin), and the probability of its closest one."""
    if len(classes) == 1:
        return classes[0], 1.0
    own = {c: [margins[c, d] for d in classes if d != c] for c in classes}
    best = max(classes, key=lambda c: (sum(m > 0 for m in own[c]), sum(own[c])))
    return best, 1 / (1 + float(np.exp(-2 * max(-30, min(30, *own[best])))))


def identify(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Replace ``text`` by ``lang_pred`` and ``score`` (0 to 1) in every row of ``docs``.

    A null text, or one without a letter, is undetermined (``und``, score 0), and so is
    every text for a classifier that saw no language.
    """
    source = docs.drop("lang_pred", "score").withColumn("text", F.col("text").cast("binary"))
    kept = [c for c in source.columns if c != "text"]
    duels = classifier.duels
    families = list(_families(classifier.languages).values())
    weights = np.stack([*classifier.families, *(d.weights for d in duels)], axis=1) if families else None

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for text in part.column("text").to_pylist():
                grams = _trigrams(text)
                if not len(grams) or not families:
                    rows.append((UNDETERMINED, 0.0))
                    continue
                sums = _features(slice(BUCKETS), np.bincount(grams, minlength=BUCKETS)) @ weights
                family, sure = _likeliest(sums[:len(families)])
                margins = {}
                for duel, m in zip(duels, sums[len(families):]):
                    margins[duel.second, duel.first], margins[duel.first, duel.second] = m, -m
                language, surer = _winner(families[family], margins)
                rows.append((language, sure * surer))
            names, scores = zip(*rows)
            yield pa.record_batch([*(part.column(c) for c in kept), pa.array(names), pa.array(scores, pa.float64())],
                                  names=[*kept, "lang_pred", "score"])

    return source.mapInArrow(predict, T.StructType([source.schema[c] for c in kept] + [
        T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from two thirds of them; ``held_out`` marks the third that was not seen."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False)))
    return identify(docs.select("doc_id", "held_out", "text"), train(docs, ~F.col("held_out")))
