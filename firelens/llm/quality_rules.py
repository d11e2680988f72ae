"""Rule-based quality verdicts for web text.

A table of thresholds over simple ratios is compiled into columns of one
projection. Everything is a built-in expression, so the verdicts are computed
where the text is scanned: no shuffle, no user function.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firelens.llm.tokens import free_name, set_aside

BLANK = " \t\n\x0b\f\r"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Frequent function words of these languages: English, German, French and Spanish.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = (
    "a and are as at be by for from in is it not of on or that the this to was with "
    "auf aus dem den der des die ein eine für im ist mit nicht sich sie und von zu "
    "dans de des du elle en est et il la le les par pas pour que qui sur un une "
    "al como con de del el en es la las los no para por que se su un una y"
).split()


class Rule(NamedTuple):
    """A text passes if ``low <= ratio <= high``; ``ratio`` is a column that ``text_ratios`` makes."""

    ratio: str
    low: float
    high: float


RULES = (
    Rule("mean_word_length", 2.0, 14.0),
    Rule("symbols_per_word", 0.0, 0.2),
    Rule("stop_word_share", 0.05, 1.0),
    Rule("repeated_line_share", 0.0, 0.4),
)


def _counted(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``, ``n_dup_lines``, ``n_stop_words`` and
    ``n_repeat_words`` to the rows; a null text has no words.

    ``n_repeat_words`` counts the words inside three-word windows that a text holds
    twice or more: windows are hashed and sorted with their positions, so equal
    ones stand side by side and a long text costs ``n log n``.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.trim(text, F.lit(BLANK))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(BLANK)) != "")
    rows = docs.withColumns({
        "_words": F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")),
        "_lines": lines})
    starts = F.slice("_words", F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0)))
    rows = rows.withColumn("_windows", F.sort_array(F.transform(starts, lambda w, i: F.struct(
        F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)).alias("hash"), i.alias("at")))))
    repeated = F.filter("_windows", lambda w, i: w["hash"].eqNullSafe(F.get("_windows", i - 1)["hash"])
                        | w["hash"].eqNullSafe(F.get("_windows", i + 1)["hash"]))
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda w: w["at"])),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
        lambda seen, at: F.struct((seen["n"] + F.least(at - seen["last"], F.lit(3))).alias("n"), at.alias("last")),
        lambda seen: seen["n"])
    return rows.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(*sorted(set(STOP_WORDS))))).cast("long"),
        "n_repeat_words": covered,
    }).drop("_words", "_lines", "_windows")


def text_ratios(with_language: bool = False) -> dict[str, Column]:
    """The ratios that rules can bound, over the counts of one text.

    With its language in ``lang``, a text has a stop-word share only if that language has stop words here.
    """
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    stop_words = F.col("n_stop_words") / words
    if with_language:
        stop_words = F.when(F.lower(F.regexp_extract("lang", "^[A-Za-z]+", 0)).isin(*STOP_WORD_LANGUAGES), stop_words)
    return {"mean_word_length": F.col("word_chars") / words, "symbols_per_word": F.col("n_symbols") / words,
            "stop_word_share": stop_words, "repeated_line_share": F.col("n_dup_lines") / lines}


# What a verdict consists of.
ADDED = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stop_words", "n_repeat_words", "base_failed",
         "failed_rules", "kept")


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add counts, ``base_failed``, ``failed_rules`` (their ratios' names) and ``kept`` to every row of ``docs``.

    ``base_failed`` marks texts that are too short or mostly repeat themselves; a
    null or empty text is one of them. A rule does not apply to a text without its ratio:
    where ``docs`` has a column ``lang``, only languages with stop words are held to a share
    of them. Columns of ``docs`` with one of the added names are replaced.
    """
    ratios = text_ratios("lang" in docs.columns)
    failed = F.filter(F.array(*[F.when(~ratios[r.ratio].between(r.low, r.high), F.lit(r.ratio)) for r in rules]),
                      lambda name: name.isNotNull())
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (_counted(docs.drop(*ADDED)).withColumns({"base_failed": base, "failed_rules": failed})
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that every rule accepts, with all their columns as they were.

    Spark would move the filter below the projections and work out each count again
    wherever the condition uses it, windows of a text even once per window. It does not
    move a filter below a row number, so the filter asks for one.
    """
    source, back = set_aside(docs, ADDED)
    row = free_name(source, "row")
    judged = judge(source).withColumn(row, F.monotonically_increasing_id())
    return judged.where(F.col("kept") & (F.col(row) >= 0)).select(source.columns).withColumnsRenamed(back)


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    return judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                              "base_failed", "kept", "failed_rules")
