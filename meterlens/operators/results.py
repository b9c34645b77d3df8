"""Roll-up of stored detector results.

Flat results hold one row per customer with nine scalar metrics
``{dtc,rfc,gbt}_{acc,auroc,auprc}``; clustered results hold, per customer,
``k``, ``silhouette``, the genuine days per cluster ``n_per_k`` and the nine
metrics as lists in cluster order. NaN means missing and becomes NULL here.
Per-customer arithmetic on the lists is done with array functions inside the
row, so weighting and fallback need no shuffle beyond one join on ``id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.functions.arrays import nan_to_null, nan_to_null_array
from meterlens.operators.quantiles import exact_quantiles
from meterlens.session import Scratch
from meterlens.sources.tables import METRIC_COLUMNS, METRIC_PREFIXES

MODELS = METRIC_PREFIXES


def clean_flat(flat: DataFrame) -> DataFrame:
    """Flat results with NaN as NULL."""
    return flat.select("id", *[nan_to_null(m).alias(m) for m in METRIC_COLUMNS])


def clean_clustered(clustered: DataFrame) -> DataFrame:
    """Clustered results with NaN as NULL, in scalars and inside lists."""
    return clustered.select(
        "id", "k", nan_to_null("silhouette").alias("silhouette"), "n_per_k",
        *[nan_to_null_array(m).alias(m) for m in METRIC_COLUMNS],
    )


def load_stored_results(flat: DataFrame, clustered: DataFrame) -> DataFrame:
    """Flat and clustered results side by side, one row per id found in
    either (full outer join); clustered lists get the prefix ``c_``."""
    c = clean_clustered(clustered)
    c = c.select("id", "k", "silhouette", "n_per_k", *[F.col(m).alias(f"c_{m}") for m in METRIC_COLUMNS])
    return clean_flat(flat).join(c, "id", "full_outer")


def metrics_report(clustered: DataFrame) -> DataFrame:
    """One row per customer, cluster position and model, with the cluster's
    size and its three metrics. A list shorter than ``n_per_k`` gives NULL."""
    c = clean_clustered(clustered)
    models = F.array(*[
        F.struct(F.lit(m).alias("model"), F.col(f"{m}_acc").alias("acc"),
                 F.col(f"{m}_auroc").alias("auroc"), F.col(f"{m}_auprc").alias("auprc"))
        for m in MODELS
    ])
    return (
        c.select("id", "n_per_k", models.alias("_models"), F.posexplode("n_per_k").alias("cluster", "n_days"))
        .select("id", "cluster", "n_days", F.explode("_models").alias("_m"))
        .select(
            "id", F.col("cluster").cast("int").alias("cluster"), F.col("_m.model").alias("model"),
            F.col("n_days").cast("int").alias("n_days"),
            F.get(F.col("_m.acc"), F.col("cluster")).alias("accuracy"),
            F.get(F.col("_m.auroc"), F.col("cluster")).alias("auroc"),
            F.get(F.col("_m.auprc"), F.col("cluster")).alias("auprc"),
        )
    )


def weighted_value(sizes: Column, metric: Column) -> Column:
    """sum(n_k * m_k) / sum(n_k); NULL when any m_k is missing, the lengths
    differ or the sizes sum to 0."""
    total = F.aggregate(sizes, F.lit(0).cast("long"), lambda acc, n: acc + n)
    products = F.zip_with(sizes, metric, lambda n, m: n * m)
    weighted = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    complete = (F.size(metric) == F.size(sizes)) & F.forall(metric, lambda m: m.isNotNull() & ~F.isnan(m))
    return F.when(complete & (total != 0), weighted / total)


def weighted_metrics(clustered: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Per customer, each metric weighted by the clusters' genuine days. ``keep`` names
    further columns to carry along."""
    c = clean_clustered(clustered)
    return c.select(
        "id", "k", "silhouette", *keep,
        *[weighted_value(F.col("n_per_k"), F.col(m)).alias(f"{m}_agg") for m in METRIC_COLUMNS],
    )


def _with_flat(clustered: DataFrame, flat: DataFrame) -> DataFrame:
    """The fallback metrics with ``n_per_k`` and, as ``<metric>_flat``, the flat ones."""
    w = weighted_metrics(clustered, keep=["n_per_k"])
    f = clean_flat(flat).select("id", *[F.col(m).alias(f"{m}_flat") for m in METRIC_COLUMNS])
    use_flat = F.col("dtc_acc_agg").isNull()
    return w.join(f, "id", "left").select(
        "id", "k", "silhouette", "n_per_k", *[f"{m}_flat" for m in METRIC_COLUMNS],
        F.when(use_flat, F.lit("flat")).otherwise(F.lit("clustered")).alias("source"),
        *[F.when(use_flat, F.col(f"{m}_flat")).otherwise(F.col(f"{m}_agg")).alias(m) for m in METRIC_COLUMNS],
    )


def fallback_metrics(clustered: DataFrame, flat: DataFrame) -> DataFrame:
    """Weighted clustered metrics, or all nine from the flat run whenever the
    weighted decision-tree accuracy is missing; never mixed per column.
    ``k`` and ``silhouette`` of the clustered run are passed through."""
    return _with_flat(clustered, flat).select("id", "k", "silhouette", "source", *METRIC_COLUMNS)


def best_of_metrics(clustered: DataFrame, flat: DataFrame) -> DataFrame:
    """Per customer and metric, the greater of the fallback and the flat value,
    ignoring a missing side. Optimistic: chosen on test scores."""
    return _with_flat(clustered, flat).select("id", *[F.greatest(m, f"{m}_flat").alias(m) for m in METRIC_COLUMNS])


def clustering_gain(clustered: DataFrame, flat: DataFrame) -> DataFrame:
    """Per metric, the size-weighted clustered values against the flat ones, over the
    customers that have both as finite numbers. Always one row per metric."""
    both = weighted_metrics(clustered).join(clean_flat(flat), "id")

    def compared(metric: str) -> Column:
        with_clusters, without = F.col(f"{metric}_agg"), F.col(metric)
        finite = (F.abs(with_clusters) < float("inf")) & (F.abs(without) < float("inf"))
        gain = F.when(finite, with_clusters - without)
        return F.struct(
            F.lit(metric).alias("metric"), F.count(gain).alias("n"),
            F.avg(F.when(finite, with_clusters)).alias("mean_clustered"), F.avg(F.when(finite, without)).alias("mean_flat"),
            F.avg(gain).alias("mean_gain"), F.count_if(gain > 1e-9).alias("n_better"), F.count_if(gain < -1e-9).alias("n_worse"),
        )

    return both.agg(F.array(*map(compared, METRIC_COLUMNS)).alias("rows")).select(F.inline("rows"))


def rollup_results(clustered: DataFrame, flat: DataFrame) -> DataFrame:
    """Final per-customer results: weighted clustered metrics with fallback,
    with ``k``, ``silhouette``, ``n_per_k`` and the total genuine days."""
    n_days = F.aggregate("n_per_k", F.lit(0).cast("long"), lambda acc, n: acc + n).alias("n_days")
    return _with_flat(clustered, flat).select("id", "k", "silhouette", "n_per_k", n_days, "source", *METRIC_COLUMNS)


def long_metrics(clustered: DataFrame, flat: DataFrame) -> DataFrame:
    """``id, clustering, classifier, accuracy, auroc, auprc`` for both the
    unclustered ('none') and the clustered-with-fallback ('kmeans') results."""
    f = clean_flat(flat).withColumn("clustering", F.lit("none"))
    fb = fallback_metrics(clustered, flat).select("id", *METRIC_COLUMNS).withColumn("clustering", F.lit("kmeans"))
    both = f.unionByName(fb)
    per_model = F.array(*[
        F.struct(F.lit(m).alias("classifier"), F.col(f"{m}_acc").alias("accuracy"),
                 F.col(f"{m}_auroc").alias("auroc"), F.col(f"{m}_auprc").alias("auprc"))
        for m in MODELS
    ])
    return both.select("id", "clustering", F.explode(per_model).alias("_m")).select(
        "id", "clustering", "_m.classifier", "_m.accuracy", "_m.auroc", "_m.auprc"
    )


def lookup_metrics(clustered: DataFrame, flat: DataFrame, keys: DataFrame) -> DataFrame:
    """Accuracy, AUROC and AUPRC for each ``(id, clustering, classifier)``
    key; an absent id gives no row."""
    k = keys.select("id", "clustering", "classifier").distinct()
    return long_metrics(clustered, flat).join(k, ["id", "clustering", "classifier"])


def metric_values(flat: DataFrame) -> DataFrame:
    """Long ``id, metric, value`` rows of the flat results, NaN as NULL."""
    return clean_flat(flat).unpivot(["id"], list(METRIC_COLUMNS), "metric", "value")


def _all_metrics(spark) -> DataFrame:
    return spark.createDataFrame([(m,) for m in METRIC_COLUMNS], "metric string")


def metrics_summary(flat: DataFrame, scratch: Scratch) -> DataFrame:
    """Per metric over present values: n, mean, sample std, min, quartiles by
    linear interpolation, max. Quartiles are exact and distributed. The result reads a
    table of ``scratch``, so write it before the scratch scope ends."""
    values = metric_values(flat).where(F.col("value").isNotNull())
    basic = values.groupBy("metric").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quartiles = exact_quantiles(values, "metric", "value", [0.25, 0.5, 0.75], scratch)
    quarts = quartiles.select("metric", *[F.col("quantiles")[i].alias(p) for i, p in enumerate(("p25", "p50", "p75"))])
    return (
        _all_metrics(flat.sparkSession)
        .join(basic, "metric", "left")
        .join(quarts, "metric", "left")
        .select(
            "metric", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean",
            F.when(F.col("n") >= 2, F.col("std")).alias("std"), "min", "p25", "p50", "p75", "max",
        )
    )


def approx_metrics_quartiles(flat: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per metric from a mergeable sketch; the rank
    error is at most n / accuracy."""
    values = metric_values(flat).where(F.col("value").isNotNull())
    agg = values.groupBy("metric").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return (
        _all_metrics(flat.sparkSession)
        .join(agg, "metric", "left")
        .select(
            "metric", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
            F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"),
        )
    )


def missing_metrics(flat: DataFrame) -> DataFrame:
    """Per metric, how many and which customers lack a value (sorted ids)."""
    missing = metric_values(flat).where(F.col("value").isNull())
    agg = missing.groupBy("metric").agg(
        F.count(F.lit(1)).alias("n_missing"), F.array_sort(F.collect_list("id")).alias("ids")
    )
    return (
        _all_metrics(flat.sparkSession)
        .join(agg, "metric", "left")
        .select(
            "metric", F.coalesce("n_missing", F.lit(0)).cast("long").alias("n_missing"),
            F.coalesce("ids", F.array().cast("array<string>")).alias("ids"),
        )
    )
