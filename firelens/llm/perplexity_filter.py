"""Quality classification by how well a language model of trusted text predicts a document.

An interpolated modified Kneser-Ney model is trained on documents that people
judged good. Its count tables are sharded by hash; the n-grams of every batch
of documents are sorted and joined to them shard by shard, which gives each
document's perplexity. Languages differ in how predictable they are, so each has
its own threshold: a high quantile over the trusted documents that the model has
not seen. The perplexity of a few words varies more than that of a page, so the
quantile is taken of distances from the language's median in units that shrink
smoothly with length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firelens.llm.hash_tables import StoredKeys
from firelens.llm.ngram_lm import score, train
from firelens.session import new_output_dir

QUANTILE = 0.99
# A document is rejected if its perplexity exceeds the quantile by more than this factor.
TOLERANCE = 1.5
# Length in tokens at which the perplexities of a language spread sqrt(2) times as far as those of very long texts.
SPREAD_TOKENS = 64


def _training_ids(docs: DataFrame, trusted: DataFrame, per_language: int | None = None) -> DataFrame:
    """Ids of the documents that train the model: four fifths of the trusted ones, chosen by a hash of their ids.

    With ``per_language``, about so many of each language where it has more.
    """
    usable = trusted.where(F.pmod(F.xxhash64(F.lit("role"), "doc_id"), F.lit(5)) != 0).select("doc_id").distinct()
    if per_language is None:
        return usable
    known = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang")).join(usable, "doc_id")
    share = known.groupBy("lang").agg((F.lit(per_language) / F.count(F.lit(1))).alias("share"))
    return (known.join(F.broadcast(share), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.col("share") * (1 << 30))
            .select("doc_id").distinct())


def judge(docs: DataFrame, trusted: DataFrame, limit: int | None = None, quantile: float = QUANTILE,
          tolerance: float = TOLERANCE) -> DataFrame:
    """Perplexity, threshold and verdict of every row of ``docs`` (``doc_id``, ``text``, ``lang``).

    ``trusted`` lists the ``doc_id`` of good documents. Four fifths of them train the model
    (about ``limit`` of each language, if one is given) and all others set the thresholds. A
    language without any of these, and a null one, gets the threshold of all documents together.
    Without any trusted document everything is kept. A null text is scored as an empty
    one, and repeated rows are judged each.
    """
    spark = docs.sparkSession
    trusted = trusted.select("doc_id").distinct()
    rows, chosen = docs.select("doc_id", "text", "lang"), _training_ids(docs, trusted, limit)
    model = train(rows, among=StoredKeys.of(chosen, "doc_id", docs.schema["doc_id"].dataType, new_output_dir(spark, "trained-on")))
    folder = new_output_dir(spark, "perplexity")
    score(rows, model).withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))).write.parquet(folder)
    scored = spark.read.parquet(folder)
    surprise, spread = F.log10("perplexity"), F.sqrt(1 + F.lit(SPREAD_TOKENS) / F.col("n_tokens"))
    # Each trusted document counts for its language and, under a null one, for all together.
    known = (scored.join(trusted.join(chosen, "doc_id", "left_anti"), "doc_id", "left_semi")
             .select(surprise.alias("surprise"), spread.alias("spread"), F.explode(F.array_distinct(F.array("lang", F.lit(None)))).alias("of")))
    typical = known.groupBy("of").agg(F.percentile_approx("surprise", 0.5, 10_000).alias("median")).withColumnRenamed("of", "group")
    limits = (known.join(F.broadcast(typical), F.col("of").eqNullSafe(F.col("group"))).groupBy("of", "median")
              .agg(F.percentile_approx((F.col("surprise") - F.col("median")) / F.col("spread"), quantile, 10_000).alias("distance"))
              .select("of", F.struct("median", "distance").alias("limit")))
    overall = limits.where("of is null").select(F.col("limit").alias("overall"))
    found = F.coalesce("limit", "overall")
    threshold = F.pow(F.lit(10.0), found["median"] + found["distance"] * spread) * tolerance
    return (scored.join(F.broadcast(limits), F.col("lang") == F.col("of"), "left").join(F.broadcast(overall), F.lit(True), "left")
            .withColumn("threshold", F.coalesce(threshold, F.lit(float("inf"))))
            .select("doc_id", "lang", "n_tokens", "perplexity", "threshold", (F.col("perplexity") <= F.col("threshold")).alias("kept")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every document, from those labelled as good and not toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return judge(spark.read.parquet(f"{data_dir}/documents.parquet"), labels.where("quality = 1 and toxic = 0"))
