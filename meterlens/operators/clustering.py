"""Relational clustering operators: nearest-centroid assignment, cost,
silhouette, choice of k and cluster sizes.

Centroids are a table ``keys..., cluster, centroid array<double>``. They are
collected per key (at most a handful per meter) and joined to the days once,
so each day computes its distances to its own meter's centroids inside one
row: no pairs of days are ever formed.

The silhouette uses squared Euclidean distance and per-cluster moments
instead of pairs: for cluster ``B`` with ``n`` members, vector sum ``Y`` and
sum of squared norms ``psi``, the mean squared distance from ``x`` to ``B`` is
``|x|^2 + psi / n - 2 x.Y / n``. For the row's own cluster this mean includes
the row itself (distance 0), so ``a`` rescales it by ``n / (n - 1)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.functions.arrays import dot, squared_distance

FEATURES = 28


def centroid_sets(centroids: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key with its centroids as a list sorted by cluster."""
    return centroids.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("cluster", "centroid"))).alias("_centroids")
    )


def assign_clusters(features: DataFrame, centroids: DataFrame, keys: Sequence[str] = ("meter_id",)) -> DataFrame:
    """Add ``cluster``, the nearest centroid of the row's key (ties to the
    lowest index), and ``distance``, the squared distance to it. Rows of keys
    without centroids are dropped."""
    keys = list(keys)
    dists = F.transform(
        "_centroids",
        lambda c: F.struct(squared_distance(F.col("features"), c["centroid"]).alias("d"), c["cluster"].alias("c")),
    )
    nearest = F.array_min(dists)
    return (
        features.join(centroid_sets(centroids, keys), keys)
        .withColumn("_nearest", nearest)
        .withColumn("cluster", F.col("_nearest.c"))
        .withColumn("distance", F.col("_nearest.d"))
        .drop("_centroids", "_nearest")
    )


def cluster_cost(assigned: DataFrame, keys: Sequence[str] = ("meter_id",)) -> DataFrame:
    """Sum of squared distances of the rows to their assigned centroid."""
    return assigned.groupBy(*keys).agg(
        F.sum("distance").alias("cost"), F.count(F.lit(1)).alias("n_days")
    )


def cluster_moments(assigned: DataFrame, keys: Sequence[str], dim: int = FEATURES) -> DataFrame:
    """Per key and cluster: size, vector sum and sum of squared norms."""
    return assigned.groupBy(*keys, "cluster").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(F.col("features")[i]) for i in range(dim)]).alias("y"),
        F.sum(dot("features", "features")).alias("psi"),
    )


def _mean_sq_distance(x: Column, xx: Column, m: Column) -> Column:
    return xx + m["psi"] / m["n"] - F.lit(2.0) * dot(x, m["y"]) / m["n"]


def silhouette_scores(assigned: DataFrame, keys: Sequence[str] = ("meter_id",), dim: int = FEATURES) -> DataFrame:
    """Each row's silhouette ``s`` and the key's number of non-empty clusters."""
    keys = list(keys)
    moments = (
        cluster_moments(assigned, keys, dim)
        .groupBy(*keys)
        .agg(F.collect_list(F.struct("cluster", "n", "y", "psi")).alias("_m"))
    )
    x = F.col("features")
    xx = dot(x, x)
    own = F.filter("_m", lambda m: m["cluster"] == F.col("cluster"))[0]
    a = _mean_sq_distance(x, xx, own) * own["n"] / (own["n"] - 1)
    b = F.array_min(
        F.transform(F.filter("_m", lambda m: m["cluster"] != F.col("cluster")), lambda m: _mean_sq_distance(x, xx, m))
    )
    s = (
        F.when(own["n"] <= 1, F.lit(0.0))
        .when((a == 0) & (b == 0), F.lit(0.0))
        .otherwise(F.try_divide(b - a, F.greatest(a, b)))
    )
    return (
        assigned.join(moments, keys)
        .withColumn("s", s)
        .withColumn("n_clusters", F.size("_m"))
        .drop("_m")
    )


def silhouette(assigned: DataFrame, keys: Sequence[str] = ("meter_id",), dim: int = FEATURES) -> DataFrame:
    """Mean silhouette per key; NULL with fewer than two non-empty clusters."""
    return (
        silhouette_scores(assigned, keys, dim)
        .groupBy(*keys)
        .agg(F.when(F.max("n_clusters") >= 2, F.avg("s")).alias("silhouette"))
    )


def best_k(sweep: DataFrame, keys: Sequence[str] = ("meter_id",)) -> DataFrame:
    """The k with the highest positive silhouette, the smaller k on ties;
    k = 1 with a NULL silhouette when no silhouette is positive."""
    rank = F.when(F.col("silhouette") > 0, F.struct(F.col("silhouette"), -F.col("k")))
    chosen = F.max_by(F.struct(F.col("k"), F.col("silhouette")), rank)
    return (
        sweep.groupBy(*keys)
        .agg(chosen.alias("_best"))
        .select(
            *keys,
            F.coalesce(F.col("_best.k"), F.lit(1)).cast("int").alias("best_k"),
            F.col("_best.silhouette").alias("silhouette"),
        )
    )


def cluster_sizes(assigned: DataFrame, keys: Sequence[str] = ("meter_id",)) -> DataFrame:
    """Genuine days per cluster, for clusters with at least one day."""
    return assigned.groupBy(*keys, "cluster").agg(
        F.count_if(F.col("attack") == 0).alias("n_days")
    )
