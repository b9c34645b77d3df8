"""Theft-detection jobs: per-customer and per-cluster detectors trained as
grouped Spark tasks, fleet-wide detectors trained with MLlib, and their
evaluation.

The shared shape of a job:

1. prepared genuine days (from profile sheets, or from raw readings);
2. optionally, each meter's genuine days clustered in one grouped task;
3. the balanced training set (each day plus one tampered copy) with
   28 features and a keyed split, written once to cut the lineage;
4. one grouped task per key that fits the detectors on the train rows and
   scores the test rows;
5. accuracy, AUROC and AUPRC per key computed relationally, then one row per
   customer, with lists in cluster order for clustered runs.

A customer whose fit fails gets NULL metrics; the job goes on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlens import session
from meterlens.models import grouped, pooled
from meterlens.operators import attacks, clustering, evaluation, features, readings, results
from meterlens.plans import profiles as profile_jobs
from meterlens.plans import readings as reading_jobs
from meterlens.sources import stores

SEED = attacks.DEFAULT_SEED
TREE_MODELS = grouped.TREE_MODELS
METRICS = (("acc", "accuracy"), ("auroc", "auroc"), ("auprc", "auprc"))


def training_samples(
    genuine: DataFrame, seed: int = SEED, split: str = "random", cutoff: str = features.TIME_CUTOFF
) -> DataFrame:
    """Balanced samples with ``features`` (28 values) and ``split``. Extra
    columns of ``genuine`` (such as ``cluster``) are carried along."""
    smp = attacks.balanced_training_set(genuine, seed).withColumn("features", features.features_28_column())
    split_col = features.split_column(seed) if split == "random" else features.time_split_column(cutoff)
    return smp.withColumn("split", split_col)


def _field(name: str):
    return lambda c: c[name]


def metric_columns(models: Sequence[str], kinds=METRICS) -> list[str]:
    return [f"{m}_{short}" for m in models for short, _ in kinds]


def wide_metrics(metrics: DataFrame, keys: Sequence[str], models: Sequence[str], kinds=METRICS) -> DataFrame:
    """One row per key with ``<model>_<metric>`` columns."""
    cols = [
        F.max(F.when(F.col("model") == m, F.col(long))).alias(f"{m}_{short}")
        for m in models for short, long in kinds
    ]
    return metrics.groupBy(*keys).agg(*cols)


def per_customer(genuine: DataFrame, scores: DataFrame, models: Sequence[str], kinds=METRICS) -> DataFrame:
    """Customers' day counts with their metrics; NULL where a customer has no
    scored test row."""
    n_days = genuine.groupBy("meter_id").agg(F.count(F.lit(1)).alias("n_days"))
    metrics = evaluation.evaluate(scores, ["meter_id", "model"])
    wide = wide_metrics(metrics, ["meter_id"], models, kinds)
    return n_days.join(wide, "meter_id", "left").select("meter_id", "n_days", *metric_columns(models, kinds))


def detect_per_customer(
    genuine: DataFrame,
    models: Sequence[str] = TREE_MODELS,
    seed: int = SEED,
    mlp_layers: Sequence[int] = grouped.MLP_LAYERS,
    split: str = "random",
    pca_k: int | None = None,
    kinds=METRICS,
) -> DataFrame:
    spark = genuine.sparkSession
    with session.Scratch(spark) as scratch:
        smp = scratch.materialize(training_samples(genuine, seed, split), "training_samples")
        scores = scratch.materialize(
            grouped.fit_and_score(smp, ["meter_id"], models, seed=1, mlp_layers=mlp_layers, pca_k=pca_k), "scores"
        )
        genuine_days = smp.where(F.col("attack") == 0)
        path = session.write_table(per_customer(genuine_days, scores, models, kinds), "customer_metrics")
    return spark.read.parquet(path)


def clustered_metrics(
    genuine: DataFrame,
    scratch: session.Scratch,
    models: Sequence[str] = TREE_MODELS,
    seed: int = SEED,
    mlp_layers: Sequence[int] = grouped.MLP_LAYERS,
    kinds=METRICS,
    pca_k: int | None = None,
    train_only: bool = False,
) -> DataFrame:
    """Cluster each customer's genuine days, then detect per cluster. One row
    per customer: ``k``, ``silhouette``, ``n_per_k`` (genuine days),
    ``n_train_per_k`` (those to train on) and a list per metric in
    cluster order (NULL elements where a cluster has no test row or, for the
    areas, one class). ``pca_k`` reduces the features to that many principal
    components, per customer before clustering and per cluster before training;
    ``train_only`` keeps test days out of the clustering. The result reads tables of
    ``scratch``, so write it before the scratch scope ends."""
    described = genuine.withColumns({"features": features.features_28_column(), "split": features.split_column(seed)})
    days = grouped.cluster_days(described, ["meter_id"], pca_k=pca_k, train_only=train_only)
    clustered = scratch.materialize(days.drop("features"), "clustered_days")
    smp = scratch.materialize(training_samples(clustered, seed), "clustered_samples")
    keys = ["meter_id", "cluster"]
    scores = scratch.materialize(
        grouped.fit_and_score(smp, keys, models, seed=1, mlp_layers=mlp_layers, pca_k=pca_k, pca_rows="all"),
        "clustered_scores",
    )
    metrics = wide_metrics(evaluation.evaluate(scores, keys + ["model"]), keys, models, kinds)
    per_meter = clustered.groupBy("meter_id").agg(
        F.first("k").alias("k"), F.first("silhouette").alias("silhouette"), F.count(F.lit(1)).alias("n_days")
    )
    sizes = clustered.groupBy("meter_id", "cluster").agg(
        F.count(F.lit(1)).cast("int").alias("n"), F.count_if(F.col("split") == "train").cast("int").alias("n_train")
    )
    grid = per_meter.select("meter_id", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("cluster"))
    names = metric_columns(models, kinds)
    cells = (
        grid.join(sizes, keys, "left")
        .join(metrics, keys, "left")
        .select("meter_id", F.struct("cluster", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n", "n_train")], *names).alias("_c"))
        .groupBy("meter_id")
        .agg(F.array_sort(F.collect_list("_c")).alias("_cells"))
    )
    return per_meter.join(cells, "meter_id").select(
        "meter_id", "n_days", "k", "silhouette",
        F.transform("_cells", lambda c: c["n"]).alias("n_per_k"),
        F.transform("_cells", lambda c: c["n_train"]).alias("n_train_per_k"),
        *[F.transform("_cells", _field(m)).alias(m) for m in names],
    )


def detect_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: balanced samples, 70/30 split, a decision tree, a random
    forest and boosted trees; writes the per-customer metrics table."""
    return detect_per_customer(profile_jobs.prepared(spark, tables_dir), TREE_MODELS)


def detect_trees_pca(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As detect_trees, on ten principal components fitted per customer on
    its train rows."""
    return detect_per_customer(profile_jobs.prepared(spark, tables_dir), TREE_MODELS, pca_k=10)


def detect_mlp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: one perceptron (28, 60, 10, 2), accuracy only."""
    out = detect_per_customer(
        profile_jobs.prepared(spark, tables_dir), ["mlp"], mlp_layers=(28, 60, 10, 2), kinds=(("acc", "accuracy"),)
    )
    return out.select("meter_id", "n_days", F.col("mlp_acc").alias("mlp"))


def detect_trees_time_split(spark: SparkSession, tables_dir: str, cutoff: str = features.TIME_CUTOFF) -> DataFrame:
    """Per-customer tree detectors trained before ``cutoff`` and evaluated
    from it on; writes the samples, one folder for each part, and the metrics."""
    genuine = profile_jobs.prepared(spark, tables_dir)
    with session.Scratch(spark) as scratch:
        samples = training_samples(genuine, SEED, "time", cutoff)
        # An empty table partitioned by folders has no columns to read back.
        smp = spark.read.schema(samples.schema).parquet(session.write_table(samples, "time_samples", ["split"]))
        scores = scratch.materialize(grouped.fit_and_score(smp, ["meter_id"], TREE_MODELS, seed=1), "time_scores")
        days = smp.where(F.col("attack") == 0).groupBy("meter_id").agg(
            F.count_if(F.col("split") == "train").alias("n_train_days"),
            F.count_if(F.col("split") == "test").alias("n_test_days"),
        )
        wide = wide_metrics(evaluation.evaluate(scores, ["meter_id", "model"]), ["meter_id"], TREE_MODELS)
        result = days.join(wide, "meter_id", "left").select(
            "meter_id", "n_train_days", "n_test_days", *metric_columns(TREE_MODELS)
        )
        path = session.write_table(result, "time_split_metrics")
    return spark.read.parquet(path)


def detect_clustered_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main method: cluster each customer's genuine days, then three tree
    detectors per cluster; writes the clustered results table."""
    with session.Scratch(spark) as scratch:
        out = clustered_metrics(profile_jobs.prepared(spark, tables_dir), scratch, TREE_MODELS)
        path = session.write_table(out.drop("n_days", "n_train_per_k"), "clustered_tree_results")
    return spark.read.parquet(path)


def detect_clustered_trees_pca(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main method on ten principal components, fitted per customer before
    clustering and per cluster before training; writes the results table."""
    with session.Scratch(spark) as scratch:
        out = clustered_metrics(profile_jobs.prepared(spark, tables_dir), scratch, TREE_MODELS, pca_k=10)
        return session.materialize(out.drop("n_train_per_k"), "clustered_pca_results")


def detect_clustered_trees_train_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main method without leakage: clusters come from train days alone, and test
    days join the nearest one; writes the results table."""
    with session.Scratch(spark) as scratch:
        out = clustered_metrics(profile_jobs.prepared(spark, tables_dir), scratch, TREE_MODELS, train_only=True)
        columns = ["meter_id", "n_days", "k", "silhouette", "n_train_per_k", "n_per_k", *metric_columns(TREE_MODELS)]
        return session.materialize(out.select(columns), "clustered_train_only_results")


def fit_on_history(genuine: DataFrame, share: str = "0.7", seed: int = SEED) -> DataFrame:
    """The three tree detectors of each customer, fitted on the first ``share`` of its
    valid days and one tampered copy of each: a models table with ``trained_until``,
    the last of these days. Customers without such a day have no row."""
    own = Window.partitionBy("meter_id")
    place, n = F.row_number().over(own.orderBy("day")), F.count(F.lit(1)).over(own)
    marked = genuine.withColumn("_old", place <= n * F.lit(share).cast("decimal(5,4)"))
    history = marked.where("_old").drop("_old")
    samples = training_samples(history, seed).withColumn("split", F.lit("train"))
    until = history.groupBy("meter_id").agg(F.max("day").alias("trained_until"))
    return grouped.fit_models(samples, ["meter_id"], TREE_MODELS, seed=1).join(until, "meter_id")


def detect_clustered_mlp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster each customer's genuine days, then a perceptron
    (28, 50, 10, 2) per cluster, accuracy only."""
    with session.Scratch(spark) as scratch:
        out = clustered_metrics(
            profile_jobs.prepared(spark, tables_dir), scratch, ["mlp"], kinds=(("acc", "accuracy"),)
        )
        out = out.select("meter_id", "k", "silhouette", "n_per_k", F.col("mlp_acc").alias("mlp"))
        path = session.write_table(out, "clustered_mlp_results")
    return spark.read.parquet(path)


def rollup_mlp_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clustered perceptron job with one accuracy per customer, its clusters'
    accuracies weighted by their days; NULL if any cluster has none."""
    found = detect_clustered_mlp(spark, tables_dir)
    rolled = found.select(
        "meter_id", F.aggregate("n_per_k", F.lit(0).cast("long"), lambda total, n: total + n).alias("n_days"),
        "k", "silhouette", "n_per_k", "mlp", results.weighted_value(F.col("n_per_k"), F.col("mlp")).alias("mlp_acc"),
    )
    return session.materialize(rolled, "mlp_results")


def detect_from_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end from raw readings: daily profiles (written), valid days,
    clustering per customer and tree detectors per cluster (written)."""
    profiles_path = session.write_table(reading_jobs.daily_profiles(spark, tables_dir), "daily_profiles")
    genuine = readings.valid_days(spark.read.parquet(profiles_path))
    with session.Scratch(spark) as scratch:
        out = clustered_metrics(genuine, scratch, TREE_MODELS)
        out = out.select("meter_id", "n_days", "k", "silhouette", "n_per_k", *metric_columns(TREE_MODELS))
        path = session.write_table(out, "readings_clustered_results")
    return spark.read.parquet(path)


def _trained(spark: SparkSession, tables_dir: str, models: Sequence[str]) -> DataFrame:
    with session.Scratch(spark) as scratch:
        smp = scratch.materialize(training_samples(profile_jobs.prepared(spark, tables_dir)), "training_samples")
        fitted = session.materialize(grouped.fit_models(smp, ["meter_id"], models, seed=1), "models")
    return fitted.select("meter_id", "model", "n_train", "status")


def train_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _trained(spark, tables_dir, ["dtc"])


def train_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _trained(spark, tables_dir, ["rfc"])


def train_gbt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _trained(spark, tables_dir, ["gbt"])


def train_mlp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _trained(spark, tables_dir, ["mlp"])


def score_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the three tree detectors per meter into a models table, then score
    the held-out samples from that table."""
    with session.Scratch(spark) as scratch:
        smp = scratch.materialize(training_samples(profile_jobs.prepared(spark, tables_dir)), "training_samples")
        models = session.materialize(grouped.fit_models(smp, ["meter_id"], TREE_MODELS, seed=1), "models")
        return session.materialize(grouped.score_models(smp, models, ["meter_id"]), "profile_scores")


def model_store_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit per-meter detectors and k-means centroids, save both tables, load
    them back and check that scoring and assignment give the same answers as the
    fitted models did before they were saved.
    One row per meter and model: rows scored and rows that agree."""
    with session.Scratch(spark) as scratch:
        genuine = profile_jobs.prepared(spark, tables_dir)
        smp = scratch.materialize(training_samples(genuine), "training_samples")
        models = grouped.fit_models(smp, ["meter_id"], TREE_MODELS, seed=1)
        models_path = stores.write_models(models, session.new_table_path(spark, "models"))
        before = scratch.materialize(grouped.score_models(smp, models, ["meter_id"]), "scores")
        after = grouped.score_models(smp, stores.read_models(spark, models_path), ["meter_id"])
        keys = ["meter_id", "day", "attack", "model"]
        trees = (
            before.alias("b").join(after.alias("a"), keys, "full_outer")
            .groupBy("meter_id", "model")
            .agg(
                F.count(F.lit(1)).alias("n_scored"),
                F.count_if((F.col("b.prediction") == F.col("a.prediction")) & (F.col("b.score") == F.col("a.score"))).alias("n_same"),
            )
        )
        feats = features.features_28(genuine)
        centroids = grouped.kmeans_centroids(feats, ["meter_id"], k=3, seed=1)
        centroids_path = stores.write_models(centroids, session.new_table_path(spark, "kmeans_models"))
        fresh = clustering.assign_clusters(feats, centroids)
        reloaded = clustering.assign_clusters(feats, stores.read_models(spark, centroids_path))
        km = (
            fresh.select("meter_id", "day", F.col("cluster").alias("c1"))
            .join(reloaded.select("meter_id", "day", F.col("cluster").alias("c2")), ["meter_id", "day"], "full_outer")
            .groupBy("meter_id")
            .agg(F.count(F.lit(1)).alias("n_scored"), F.count_if(F.col("c1") == F.col("c2")).alias("n_same"))
            .select("meter_id", F.lit("kmeans").alias("model"), "n_scored", "n_same")
        )
        return session.materialize(trees.unionByName(km), "model_agreement")


def detect_pooled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fleet-wide model per type (MLlib), trained on all customers' train
    rows and evaluated on the pooled test rows; NULL metrics without train rows."""
    rows = []
    with session.Scratch(spark) as scratch:
        smp = scratch.materialize(training_samples(profile_jobs.prepared(spark, tables_dir)), "pooled_samples")
        n_train = smp.where(F.col("split") == "train").count()
        for name in pooled.POOLED_MODELS:
            if n_train == 0:
                rows.append((name, 0, smp.where(F.col("split") == "test").count(), None, None, None))
                continue
            scored = scratch.materialize(pooled.fit_and_score(smp, name, 28, seed=1), f"pooled_scores_{name}")
            acc = scored.agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc")).first()
            roc, pr = pooled.binary_areas(scored)
            rows.append((name, n_train, acc["n"], acc["acc"], roc, pr))
    schema = "model string, n_train bigint, n_test bigint, accuracy double, auroc double, auprc double"
    return spark.createDataFrame(rows, schema)
