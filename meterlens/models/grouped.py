"""Many small models at once: one fit per meter (or meter and cluster).

MLlib fits one model per call, so a loop over customers would start
thousands of jobs. Here Spark shuffles the samples by key once and
``applyInPandas`` fits each key's model inside its task; a group holds one
meter's days (bounded by the calendar, a few thousand rows of 28 doubles),
and the number of Spark jobs does not grow with the number of meters.

Each group is sorted by ``(day, attack)`` and seeded from the key, so
shuffle order and task retries never change a model. Evaluation stays in
Spark: fits emit score rows, and :mod:`meterlens.operators.evaluation`
computes the metrics relationally.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from meterlens.models import kmeans, mlp, pca, trees
from meterlens.session import ship_package

TREE_MODELS = ("dtc", "rfc", "gbt")
MLP_LAYERS = (28, 50, 10, 2)


def group_seed(seed: int, values) -> int:
    text = "|".join([str(seed), *[str(v) for v in values]])
    return zlib.crc32(text.encode("utf-8"))


def matrix(column: pd.Series) -> np.ndarray:
    if len(column) == 0:
        return np.zeros((0, 0))
    return np.stack([np.asarray(v, dtype=float) for v in column])


def fit_model(name: str, X: np.ndarray, y: np.ndarray, seed: int, mlp_layers=MLP_LAYERS) -> dict:
    if name == "dtc":
        return trees.fit_decision_tree(X, y, seed)
    if name == "rfc":
        return trees.fit_random_forest(X, y, seed)
    if name == "gbt":
        return trees.fit_gbt(X, y, seed)
    if name == "mlp":
        return mlp.fit_mlp(X, y, layers=mlp_layers, seed=1234)
    raise ValueError(f"unknown model {name}")


def theft_probability(model: dict, X: np.ndarray) -> np.ndarray:
    if model["kind"] == "mlp":
        return mlp.theft_probability(model, X)
    return trees.theft_probability(model, X)


def fit_partitions(spark) -> int:
    """How many tasks grouped fits spread over: the session's shuffle
    partitions, and at least its default parallelism."""
    setting = spark.conf.get("spark.sql.shuffle.partitions", "200")
    configured = int(setting) if setting.strip().isdigit() else 0
    return max(configured, spark.sparkContext.defaultParallelism)


def spread_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` into :func:`fit_partitions` tasks.

    A fit is CPU-bound while its input is small in bytes, so adaptive
    execution would merge the shuffle ahead of ``applyInPandas`` into one or
    two partitions and run every key's fit in series. An explicit partition
    count is kept as it is, and the grouped operator reuses this partitioning
    instead of shuffling again."""
    return df.repartition(fit_partitions(df.sparkSession), *keys)


def _key_fields(df: DataFrame, keys: Sequence[str]) -> list[T.StructField]:
    return [df.schema[k] for k in keys]


def _sorted(pdf: pd.DataFrame) -> pd.DataFrame:
    order = [c for c in ("day", "attack") if c in pdf.columns]
    return pdf.sort_values(order, kind="mergesort").reset_index(drop=True) if order else pdf


def kmeans_sweep(
    features: DataFrame,
    keys: Sequence[str] = ("meter_id",),
    ks: Sequence[int] = range(2, 8),
    seed: int = 1,
    max_iter: int = 20,
    tol: float = 1e-4,
) -> DataFrame:
    """Per key and k (up to the key's distinct feature rows): cost,
    silhouette, cluster sizes and centroids."""
    ship_package()
    keys, ks = list(keys), list(ks)
    schema = T.StructType(_key_fields(features, keys) + [
        T.StructField("k", T.IntegerType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("silhouette", T.DoubleType()),
        T.StructField("sizes", T.ArrayType(T.IntegerType())),
        T.StructField("centroids", T.ArrayType(T.ArrayType(T.DoubleType()))),
    ])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _sorted(pdf)
        X = matrix(pdf["features"])
        rows = []
        for k, cost, sil, C, a in kmeans.sweep(X, ks, seed, max_iter, tol):
            sizes = np.bincount(a, minlength=k).astype(int).tolist()
            rows.append([pdf[c].iloc[0] for c in keys] + [k, cost, sil, sizes, C.tolist()])
        return pd.DataFrame(rows, columns=schema.fieldNames())

    inputs = features.select(*keys, *[c for c in ("day", "attack") if c in features.columns], "features")
    return spread_by_key(inputs, keys).groupBy(*keys).applyInPandas(run, schema)


def kmeans_centroids(
    features: DataFrame,
    keys: Sequence[str] = ("meter_id",),
    k: int = 3,
    seed: int = 1,
    max_iter: int = 20,
    tol: float = 1e-4,
) -> DataFrame:
    """One fit per key with at least ``k`` distinct rows: ``cluster``,
    ``centroid`` and ``size`` (days nearest to it)."""
    sweep = kmeans_sweep(features, keys, [k], seed, max_iter, tol)
    from pyspark.sql import functions as F

    return sweep.select(
        *keys, F.posexplode(F.arrays_zip("centroids", "sizes")).alias("cluster", "_c")
    ).select(*keys, "cluster", F.col("_c.centroids").alias("centroid"), F.col("_c.sizes").cast("long").alias("size"))


def cluster_days(
    samples: DataFrame,
    keys: Sequence[str] = ("meter_id",),
    ks: Sequence[int] = range(2, 8),
    seed: int = 1,
    max_iter: int = 20,
    tol: float = 1e-4,
    pca_k: int | None = None,
    train_only: bool = False,
) -> DataFrame:
    """Cluster each key's days with the best k of a sweep and add ``cluster``,
    ``k`` and ``silhouette`` to every row (k = 1, cluster 0 and a NULL
    silhouette when no k has a positive silhouette). Rows need ``features``.

    ``pca_k`` clusters by that many principal components of the key's days. With
    ``train_only``, clusters are fitted on days whose ``split`` is 'train', and the
    others join the nearest centroid."""
    ship_package()
    keys, ks = list(keys), list(ks)
    schema = T.StructType(list(samples.schema.fields) + [
        T.StructField("cluster", T.IntegerType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("silhouette", T.DoubleType()),
    ])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _sorted(pdf)
        X = matrix(pdf["features"])
        if pca_k:
            X = pca.project(X, pca.fit(X, pca_k, varying=True))
        known = X[(pdf["split"] == "train").to_numpy()] if train_only else X
        fits = kmeans.sweep(known, ks, seed, max_iter, tol) if len(known) else []
        k, sil, i = kmeans.choose(fits)
        cluster = np.zeros(len(pdf), dtype=int) if i is None else kmeans.assign(X, fits[i][3])[0]
        return pdf.assign(cluster=cluster.astype("int32"), k=np.int32(k), silhouette=sil)

    return spread_by_key(samples, keys).groupBy(*keys).applyInPandas(run, schema)


def _fit_group(pdf, keys, models, seed, mlp_layers, pca_k, pca_rows="train"):
    train = pdf[pdf["split"] == "train"]
    Xtr = matrix(train["features"])
    ytr = train["label"].to_numpy()
    comps = None
    if pca_k and len(train):
        comps = pca.fit(Xtr, pca_k) if pca_rows == "train" else pca.fit(matrix(pdf["features"]), pca_k, varying=True)
        Xtr = pca.project(Xtr, comps)
    key_values = [pdf[c].iloc[0] for c in keys]
    fitted = {}
    for name in models:
        if len(train) == 0:
            fitted[name] = (None, "no_train")
            continue
        try:
            fitted[name] = (fit_model(name, Xtr, ytr, group_seed(seed, key_values), mlp_layers), "ok")
        except Exception as error:
            fitted[name] = (None, f"failed: {error!r}")
    return key_values, len(train), comps, fitted


def _score_rows(pdf, keys, key_values, model_name, model, comps):
    test = pdf[pdf["split"] == "test"]
    if len(test) == 0 or model is None:
        return None
    X = matrix(test["features"])
    if comps is not None:
        X = pca.project(X, comps)
    score = np.clip(theft_probability(model, X), 0.0, 1.0)
    out = pd.DataFrame({k: [v] * len(test) for k, v in zip(keys, key_values)})
    out["day"] = test["day"].to_numpy()
    out["attack"] = test["attack"].to_numpy().astype("int32")
    out["model"] = model_name
    out["label"] = test["label"].to_numpy().astype("int32")
    out["score"] = score
    out["prediction"] = (score > 0.5).astype("int32")
    return out


def _score_schema(samples: DataFrame, keys) -> T.StructType:
    return T.StructType(_key_fields(samples, keys) + [
        T.StructField("day", T.DateType()),
        T.StructField("attack", T.IntegerType()),
        T.StructField("model", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("prediction", T.IntegerType()),
    ])


def _model_inputs(samples: DataFrame, keys) -> DataFrame:
    return samples.select(*keys, "day", "attack", "label", "features", "split")


def fit_and_score(
    samples: DataFrame,
    keys: Sequence[str] = ("meter_id",),
    models: Sequence[str] = TREE_MODELS,
    seed: int = 1,
    mlp_layers: Sequence[int] = MLP_LAYERS,
    pca_k: int | None = None,
    pca_rows: str = "train",
) -> DataFrame:
    """Fit each model on a key's train rows and score its test rows in the
    same task. Rows need ``day, attack, label, features, split``; the result
    has one row per test sample and fitted model. ``pca_k`` projects the
    features on that many principal components, fitted on the train rows or, with
    ``pca_rows`` 'all', on all of the key's rows."""
    ship_package()
    keys, models = list(keys), list(models)
    schema = _score_schema(samples, keys)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _sorted(pdf)
        key_values, _, comps, fitted = _fit_group(pdf, keys, models, seed, mlp_layers, pca_k, pca_rows)
        parts = [_score_rows(pdf, keys, key_values, name, model, comps) for name, (model, _) in fitted.items()]
        parts = [p for p in parts if p is not None]
        if not parts:
            return pd.DataFrame({f: pd.Series(dtype=object) for f in schema.fieldNames()})
        return pd.concat(parts, ignore_index=True)

    return spread_by_key(_model_inputs(samples, keys), keys).groupBy(*keys).applyInPandas(run, schema)


def fit_models(
    samples: DataFrame,
    keys: Sequence[str] = ("meter_id",),
    models: Sequence[str] = TREE_MODELS,
    seed: int = 1,
    mlp_layers: Sequence[int] = MLP_LAYERS,
) -> DataFrame:
    """A models table: per key and model, ``n_train``, ``status`` ('ok',
    'no_train' or 'failed') and the fitted parameters as JSON."""
    ship_package()
    keys, models = list(keys), list(models)
    schema = T.StructType(_key_fields(samples, keys) + [
        T.StructField("model", T.StringType()),
        T.StructField("n_train", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("params", T.StringType()),
    ])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _sorted(pdf)
        key_values, n_train, _, fitted = _fit_group(pdf, keys, models, seed, mlp_layers, None)
        rows = [
            key_values + [name, n_train, status, None if model is None else json.dumps(model)]
            for name, (model, status) in fitted.items()
        ]
        return pd.DataFrame(rows, columns=schema.fieldNames())

    return spread_by_key(_model_inputs(samples, keys), keys).groupBy(*keys).applyInPandas(run, schema)


def score_models(samples: DataFrame, models_table: DataFrame, keys: Sequence[str] = ("meter_id",)) -> DataFrame:
    """Score each key's test rows with its stored models ('ok' status only),
    co-grouping samples and models by key."""
    ship_package()
    keys = list(keys)
    schema = _score_schema(samples, keys)

    def run(pdf: pd.DataFrame, mdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) == 0 or len(mdf) == 0:
            return pd.DataFrame({f: pd.Series(dtype=object) for f in schema.fieldNames()})
        pdf = _sorted(pdf)
        key_values = [pdf[c].iloc[0] for c in keys]
        parts = []
        for _, m in mdf.iterrows():
            if m["status"] != "ok" or m["params"] is None:
                continue
            part = _score_rows(pdf, keys, key_values, m["model"], json.loads(m["params"]), None)
            if part is not None:
                parts.append(part)
        if not parts:
            return pd.DataFrame({f: pd.Series(dtype=object) for f in schema.fieldNames()})
        return pd.concat(parts, ignore_index=True)

    return (
        spread_by_key(_model_inputs(samples, keys), keys).groupBy(*keys)
        .cogroup(spread_by_key(models_table.select(*keys, "model", "status", "params"), keys).groupBy(*keys))
        .applyInPandas(run, schema)
    )


def pca_features(features: DataFrame, keys: Sequence[str] = ("meter_id",), k: int = 10) -> DataFrame:
    """Project each key's feature rows on ``k`` principal components fitted
    to that key's rows."""
    ship_package()
    keys = list(keys)
    carried = [c for c in ("day", "attack", "label") if c in features.columns]
    schema = T.StructType(
        _key_fields(features, keys) + [features.schema[c] for c in carried]
        + [T.StructField("features", T.ArrayType(T.DoubleType()))]
    )

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _sorted(pdf)
        X = matrix(pdf["features"])
        Z = pca.project(X, pca.fit(X, k))
        out = pdf[keys + carried].copy()
        out["features"] = list(Z)
        return out

    inputs = features.select(*keys, *carried, "features")
    return spread_by_key(inputs, keys).groupBy(*keys).applyInPandas(run, schema)
