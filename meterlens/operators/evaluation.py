"""Detector evaluation per key: accuracy, area under ROC and area under the
precision-recall curve.

Input is a scored table with ``label`` (1 = theft, the positive class),
``score`` (theft probability) and ``prediction``. Areas are exact: samples
are first counted per ``(keys, score)``, so tied scores form one curve step,
then running sums over the distinct scores of each key give the curve.
The window holds one key's distinct scores, which for a meter is bounded by
its test samples. For one fleet-wide score use
:func:`meterlens.models.pooled.binary_areas`, which is distributed.

With ``pos``/``neg`` positives/negatives at a score, running totals
``tp``/``fp`` (in descending score order) and totals ``P``/``N``::

    AUROC = sum(neg * (tp - pos / 2)) / (P * N)
    AUPRC = sum(pos / P * (prec + coalesce(lag(prec), prec)) / 2),  prec = tp / (tp + fp)

The precision-recall curve starts at recall 0 with the first precision and is
integrated by trapezoids (this is not average precision). Both are NULL when a
key holds only one class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.operators.quantiles import value_ranks
from meterlens.session import Scratch


def accuracy(scored: DataFrame, keys: Sequence[str] = ("meter_id",)) -> DataFrame:
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )


def _curve(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    keys = list(keys)
    hit = (F.col("prediction") == F.col("label")).cast("long")
    steps = scored.groupBy(*keys, "score").agg(
        F.sum(F.col("label")).cast("double").alias("pos"),
        F.sum(1 - F.col("label")).cast("double").alias("neg"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(hit).alias("n_hits"),
        F.count(hit).alias("n_judged"),
    )
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    return (
        steps.withColumn("tp", F.sum("pos").over(running))
        .withColumn("fp", F.sum("neg").over(running))
        .withColumn("all_pos", F.sum("pos").over(whole))
        .withColumn("all_neg", F.sum("neg").over(whole))
        .withColumn("prec", F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")))
        .withColumn("prev_prec", F.lag("prec").over(order))
    )


def _area_columns() -> list:
    roc_term = F.col("neg") * (F.col("tp") - F.col("pos") / 2)
    pr_term = (
        F.try_divide(F.col("pos"), F.col("all_pos"))
        * (F.col("prec") + F.coalesce(F.col("prev_prec"), F.col("prec"))) / 2
    )
    total_pos, total_neg = F.max("all_pos"), F.max("all_neg")
    two_classes = (total_pos > 0) & (total_neg > 0)
    return [
        F.when(two_classes, F.sum(roc_term) / (total_pos * total_neg)).alias("auroc"),
        F.when(two_classes, F.sum(pr_term)).alias("auprc"),
    ]


def binary_areas(scored: DataFrame, keys: Sequence[str] = ("meter_id",)) -> DataFrame:
    """``auroc`` and ``auprc`` per key, NULL for a one-class key."""
    return _curve(scored, keys).groupBy(*keys).agg(*_area_columns())


def auroc(scored: DataFrame, keys: Sequence[str] = ("meter_id",)) -> DataFrame:
    return binary_areas(scored, keys).select(*keys, "auroc")


def auprc(scored: DataFrame, keys: Sequence[str] = ("meter_id",)) -> DataFrame:
    return binary_areas(scored, keys).select(*keys, "auprc")


def evaluate(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Accuracy, AUROC and AUPRC per key in one table, from one pass over the
    scores: the per-score counts of the curve also carry the hits."""
    keys = list(keys)
    judged = F.sum("n_judged")
    return _curve(scored, keys).groupBy(*keys).agg(
        F.sum("n_rows").alias("n_scored"),
        F.when(judged > 0, F.sum("n_hits") / judged).alias("accuracy"),
        *_area_columns(),
    )


def alarm_thresholds(scored: DataFrame, models: Sequence[str], allowed: Sequence[int], scratch: Scratch) -> DataFrame:
    """Per model and allowed number of false alarms in 1,000 genuine samples: the smallest
    genuine score that keeps to it as a threshold, and the shares of genuine and tampered
    samples above it. Scores are ranked over all tasks, never in one.

    A model without genuine samples has ``n_genuine`` 0 and NULLs. The result reads a table
    of ``scratch``.
    """
    spark = scored.sparkSession
    cells = spark.createDataFrame([(m, a) for m in models for a in allowed], "model string, false_per_1000 int")
    above = F.col("_n") - F.col("_end")
    thresholds = (
        value_ranks(scored.where("label = 0 AND score IS NOT NULL"), "model", "score", scratch)
        .join(F.broadcast(cells), "model")
        .where(above * 1000 <= F.col("false_per_1000") * F.col("_n"))
        .groupBy("model", "false_per_1000")
        .agg(F.min("score").alias("threshold"), F.max("_n").alias("n_genuine"), (F.max(above) / F.max("_n")).alias("false_share"))
    )
    theft = scored.where("label = 1 AND score IS NOT NULL").join(F.broadcast(thresholds), "model")
    caught = theft.groupBy("model", "false_per_1000").agg(F.avg((F.col("score") > F.col("threshold")).cast("double")).alias("caught_share"))
    found = cells.join(thresholds, ["model", "false_per_1000"], "left").join(caught, ["model", "false_per_1000"], "left")
    return found.na.fill(0, ["n_genuine"]).select("model", "false_per_1000", "threshold", "n_genuine", "false_share", "caught_share")
