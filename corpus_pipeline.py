"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, data_dir)``. The first four return
the columns of ``documents`` for the rows that stay; the last returns where every
piece of every document lies in the training sequences. ``run`` applies them one
after the other and stores the result of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firelens.llm import jaccard_join, phrase_index, quality_rules, sequence_packing, substring_dedup
from firelens.llm.tokens import set_aside
from firelens.session import new_output_dir


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_join.keep_first(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the long passages that they repeat; ``n_chars`` follows the text."""
    source, back = set_aside(docs, ("n_words", "n_removed"))
    cleaned = substring_dedup.remove_repeats(source).select(source.columns).withColumnsRenamed(back)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def without_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return phrase_index.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return sequence_packing.pack(docs)


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("benchmark passages", without_benchmark_text),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    folder = new_output_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
