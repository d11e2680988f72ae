"""Binary classification metrics as aggregations.

Confusion counts are one global aggregate. The ROC AUC is exact: rows are
grouped by score, and the running count of negatives below each score comes
from the distributed running sum, so it scales with the number of distinct
scores without a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firelens.operators.ordered import running_sum
from firelens.session import ensure_checkpoint_dir

# Baseline decision threshold on the climatological fire share.
BASELINE_THRESHOLD = 0.1
CLASS_NAMES = ("no_fire", "fire")


def climatology_score(clean: DataFrame, keys=("land_cover", "month"), label: str = "fire",
                      threshold: float = BASELINE_THRESHOLD) -> DataFrame:
    """Baseline fire model: the share of fire rows among rows with the same land cover and calendar month.

    Adds ``score`` (the share, over all years, repeats counted) and
    ``prediction`` (1 when the share is at least the threshold). The rate
    table has one row per land-cover class and month, whatever the data, so it
    is broadcast and the rows are not shuffled.
    """
    rates = clean.groupBy(*keys).agg(F.avg(F.col(label).cast("double")).alias("score"))
    return (clean.join(F.broadcast(rates), list(keys))
            .withColumn("prediction", (F.col("score") >= F.lit(threshold)).cast("int")))


def confusion(df: DataFrame, label: str = "fire", prediction: str = "prediction") -> DataFrame:
    """One row of tp, fp, fn, tn counts."""
    y, p = F.col(label), F.col(prediction)
    return df.agg(F.count_if((y == 1) & (p == 1)).cast("long").alias("tp"),
                  F.count_if((y == 0) & (p == 1)).cast("long").alias("fp"),
                  F.count_if((y == 1) & (p == 0)).cast("long").alias("fn"),
                  F.count_if((y == 0) & (p == 0)).cast("long").alias("tn"))


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def f1_binary(df: DataFrame, label: str = "fire", prediction: str = "prediction") -> DataFrame:
    """Confusion counts and the class-1 F1 ``2tp / (2tp + fp + fn)``, 0 when undefined."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return confusion(df, label, prediction).withColumn("f1", _ratio(2 * tp, 2 * tp + fp + fn))


def balanced_accuracy(tp, fp, fn, tn):
    """(TPR + TNR) / 2, the ROC AUC of hard 0/1 predictions; NULL when a class is absent."""
    tpr = F.try_divide(tp.cast("double"), (tp + fn).cast("double"))
    tnr = F.try_divide(tn.cast("double"), (tn + fp).cast("double"))
    return (tpr + tnr) / F.lit(2.0)


def label_counts(df: DataFrame, keys: list[str], label: str = "fire") -> DataFrame:
    """Positive and negative rows per distinct value of ``keys``."""
    return (df.groupBy(*keys)
            .agg(F.count_if(F.col(label) == 1).cast("long").alias("pos"),
                 F.count_if(F.col(label) == 0).cast("long").alias("neg")))


def roc_auc(df: DataFrame, label: str = "fire", score: str = "score") -> DataFrame:
    """One row ``auc``: P(score of a positive > score of a negative), ties counting half; NULL if a class is absent."""
    return roc_auc_from_counts(label_counts(df, [score], label), score)


def roc_auc_from_counts(per: DataFrame, score: str = "score") -> DataFrame:
    """``roc_auc`` from per-score ``pos`` and ``neg`` counts (one row per distinct score)."""
    cum = running_sum(per, [score], "neg", "neg_upto")
    below = F.col("neg_upto") - F.col("neg")
    return cum.agg(
        F.sum(F.col("pos").cast("double") * (below.cast("double") + F.lit(0.5) * F.col("neg"))).alias("_num"),
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"),
    ).select(F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                    F.col("_num") / (F.col("_p").cast("double") * F.col("_n").cast("double"))).alias("auc"))


def auc_pair(scored: DataFrame, score: str, label: str = "fire", prediction: str = "prediction") -> DataFrame:
    """One row: ``auc`` ranks by ``score`` (ties count half), ``auc_hard`` by the hard 0/1 predictions.

    The rows are counted once, by score and prediction, and the counts are kept as
    a checkpoint; both values come from them, so the rows are scored only once.
    """
    ensure_checkpoint_dir(scored.sparkSession)
    per = label_counts(scored, [score, prediction], label).checkpoint(eager=True)
    by_score = per.groupBy(score).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))

    def total(column, predicted):
        return F.coalesce(F.sum(F.when(F.col(prediction) == predicted, F.col(column))), F.lit(0))

    hard = per.select(balanced_accuracy(total("pos", 1), total("neg", 1), total("pos", 0), total("neg", 0))).scalar()
    return roc_auc_from_counts(by_score, score).select("auc", hard.alias("auc_hard"))


def class_report(df: DataFrame, label: str = "fire", prediction: str = "prediction",
                 names=CLASS_NAMES) -> DataFrame:
    """Precision, recall, F1 and support per class, then accuracy, macro and weighted averages."""
    c = confusion(df, label, prediction)
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    total = tp + fp + fn + tn
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)

    def f1(p, r):
        return F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))

    s0, s1 = (tn + fp), (tp + fn)
    acc = _ratio(tp + tn, total)
    wide = c.select(
        p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1"), s1.alias("s1"),
        acc.alias("acc"), total.alias("n"))
    w0, w1 = _ratio(F.col("s0"), F.col("n")), _ratio(F.col("s1"), F.col("n"))

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("class_name"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("long").alias("support"))

    P0, R0, F0, P1, R1, F1_ = (F.col(x) for x in ("p0", "r0", "f0", "p1", "r1", "f1"))
    rows = F.array(
        row(names[0], P0, R0, F0, F.col("s0")),
        row(names[1], P1, R1, F1_, F.col("s1")),
        row("accuracy", F.col("acc"), F.col("acc"), F.col("acc"), F.col("n")),
        row("macro avg", (P0 + P1) / 2, (R0 + R1) / 2, (F0 + F1_) / 2, F.col("n")),
        row("weighted avg", P0 * w0 + P1 * w1, R0 * w0 + R1 * w1, F0 * w0 + F1_ * w1, F.col("n")),
    )
    return wide.select(F.inline(rows))


CALIBRATION_BINS = 100


def probability_bins(scored: DataFrame, probability: str = "fire_probability", label: str = "fire", bins: int = CALIBRATION_BINS) -> DataFrame:
    """Rows, fires and mean probability of every bin of the score; partial counts merge, whatever the number of rows."""
    at = F.least(F.floor(F.col(probability) * bins), F.lit(bins - 1)).cast("int")
    return scored.groupBy(at.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).alias("fires"), F.avg(probability).alias("mean_probability"))


def rising_rates(rows: list[int], fires: list[int]) -> list[float]:
    """Closest rates (by squares, weighted by rows) that never fall from one bin to the next."""
    pools: list[list[int]] = []  # fires, rows and bins of neighbours that share a rate
    for n, hits in zip(rows, fires):
        pools.append([hits, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return [hits / n for hits, n, bins in pools for _ in range(bins)]


def binned_auc(rows: list[int], fires: list[int]) -> tuple[float | None, float | None]:
    """ROC AUC from ascending bins of a score, and how far it can be from the exact value.

    Pairs within a bin count half, as ties do; at worst, all of them are ordered one way.
    """
    below = above = within = 0
    for n, hits in zip(rows, fires):
        above += hits * below
        within += hits * (n - hits)
        below += n - hits
    pairs = below * sum(fires)
    return ((above + within / 2) / pairs, within / 2 / pairs) if pairs else (None, None)


def calibration(histogram: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Real fire rates and alert figures for every bin, and the AUC of the bins with its largest error.

    ``histogram`` comes from ``probability_bins`` and has at most one row per bin, which the driver reads.
    """
    spark, bins = histogram.sparkSession, histogram.orderBy("bin").collect()
    rows, fires = [b.rows for b in bins], [b.fires for b in bins]
    out = []
    for i, (b, rate) in enumerate(zip(bins, rising_rates(rows, fires))):
        alerts, hits = sum(rows[i:]), sum(fires[i:])
        out.append((*b, b.fires / b.rows, rate, alerts, hits, hits / alerts, hits / sum(fires) if any(fires) else None))
    return (spark.createDataFrame(out, "bin int, rows long, fires long, mean_probability double, observed_rate double, "
                                       "calibrated_rate double, alerts long, hits long, precision double, recall double"),
            spark.createDataFrame([binned_auc(rows, fires)], "auc double, largest_error double"))
