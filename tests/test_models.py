"""Grouped model fits on planted data: every meter has a weekday shape with
an evening peak and a weekend shape with a midday plateau, its own level and
10% noise. Clustering should find the two day types and every detector should
clearly beat chance. Also covers the failure paths (a single day, identical
days) and determinism."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlens import session
from meterlens.functions.arrays import statistics_columns
from meterlens.models import grouped, kmeans
from meterlens.operators import clustering, evaluation, features
from meterlens.plans import detection

START = dt.date(2015, 1, 5)


def _shape(weekend: bool) -> np.ndarray:
    h = np.arange(24)
    if weekend:
        return 0.4 + 1.2 * ((h >= 10) & (h <= 16))
    return 0.3 + 2.0 * np.exp(-((h - 19) ** 2) / 4.0) + 0.5 * np.exp(-((h - 7) ** 2) / 2.0)


def _planted_rows(n_meters=6, n_days=160):
    rng = np.random.default_rng(5)
    rows = []
    for m in range(n_meters):
        level = 0.5 + 0.25 * m
        for d in range(n_days):
            day = START + dt.timedelta(days=d)
            base = level * _shape(day.weekday() >= 5)
            power = np.maximum(base * (1 + 0.1 * rng.standard_normal(24)), 0.01)
            rows.append((f"P{m}", day, [float(x) for x in power]))
    rows.append(("ONE", START, [1.0] * 24))
    rows += [("SAME", START + dt.timedelta(days=d), [0.5] * 24) for d in range(10)]
    return rows


@pytest.fixture(scope="module")
def planted(spark):
    df = spark.createDataFrame(_planted_rows(), "meter_id string, day date, power array<double>")
    return df.withColumns(statistics_columns("power")).withColumns({"attack": F.lit(0), "label": F.lit(0)}).cache()


def test_clustering_recovers_day_types(planted):
    out = grouped.cluster_days(planted.withColumn("features", features.features_28_column())).collect()
    by_meter = {}
    for r in out:
        by_meter.setdefault(r.meter_id, []).append(r)
    for m in [f"P{i}" for i in range(6)]:
        rows = by_meter[m]
        assert rows[0].k == 2
        weekend = {r.cluster for r in rows if r.day.weekday() >= 5}
        weekday = {r.cluster for r in rows if r.day.weekday() < 5}
        assert len(weekend) == 1 and len(weekday) == 1 and weekend != weekday
    assert {r.k for r in by_meter["ONE"]} == {1} and {r.silhouette for r in by_meter["ONE"]} == {None}
    assert {r.k for r in by_meter["SAME"]} == {1}


def test_numpy_silhouette_equals_sql(spark):
    rng = np.random.default_rng(1)
    X = rng.normal(size=(40, 3))
    a = (X[:, 0] > 0).astype(int) + (X[:, 1] > 1).astype(int)
    df = spark.createDataFrame([("M", [float(v) for v in x], int(c)) for x, c in zip(X, a)],
                               "meter_id string, features array<double>, cluster int")
    sql_value = clustering.silhouette(df, dim=3).first().silhouette
    assert math.isclose(kmeans.silhouette(X, a), sql_value, rel_tol=1e-9)


@pytest.fixture(scope="module")
def samples(planted):
    return detection.training_samples(planted).cache()


def test_per_meter_detectors_beat_chance(samples):
    scores = grouped.fit_and_score(samples, ["meter_id"], ["dtc", "rfc", "gbt", "mlp"]).cache()
    acc = {(r.meter_id, r.model): r.accuracy for r in evaluation.accuracy(scores, ["meter_id", "model"]).collect()}
    for model in ("dtc", "rfc", "gbt", "mlp"):
        mean = np.mean([v for (m, mod), v in acc.items() if mod == model and m.startswith("P")])
        assert mean > 0.65, (model, mean)
    row = scores.agg(F.min("score"), F.max("score")).first()
    assert 0.0 <= row[0] and row[1] <= 1.0


def test_fits_are_deterministic(samples):
    a = sorted(grouped.fit_and_score(samples.repartition(3), ["meter_id"], ["rfc"]).collect())
    b = sorted(grouped.fit_and_score(samples.repartition(5, "day"), ["meter_id"], ["rfc"]).collect())
    assert a == b


def test_models_table_scores_like_direct_fit(samples):
    direct = sorted(grouped.fit_and_score(samples, ["meter_id"], ["gbt"]).collect())
    models = grouped.fit_models(samples, ["meter_id"], ["gbt"])
    assert {r.status for r in models.collect()} == {"ok"}
    stored = sorted(grouped.score_models(samples, models).collect())
    assert direct == stored


def test_failing_meters_get_null_metrics(planted):
    with session.Scratch(planted.sparkSession) as scratch:
        out = {r.meter_id: r for r in detection.clustered_metrics(planted, scratch, ["dtc"]).collect()}
    assert out["ONE"].k == 1 and out["ONE"].n_per_k == [1]
    assert sum(out["P0"].n_per_k) == 160 and len(out["P0"].dtc_acc) == out["P0"].k
    assert all(v is None or 0.0 <= v <= 1.0 for v in out["P0"].dtc_auroc)


def test_test_days_do_not_shape_the_clusters(spark):
    """Made-up days of two levels; changed test days leave k, silhouette and train days alone."""
    from pyspark.sql import functions as F

    from meterlens import session
    from meterlens.operators import features, readings
    from meterlens.plans import detection

    hours = F.sequence(F.lit(0), F.lit(23))
    days = spark.range(60).select(
        F.lit("m1").alias("meter_id"), F.expr("date_add(DATE'2020-01-01', CAST(id AS INT))").alias("day"),
        F.transform(hours, lambda h: 1.0 + (F.col("id") % 2) * 5 + (F.col("id") * 3 + h) % 7 / 10.0).alias("power"),
    )
    is_test = features.split_column(detection.SEED) == "test"
    changed = days.withColumn("power", F.when(is_test, F.transform("power", lambda p: p * 3 + 1)).otherwise(F.col("power")))

    def run(rows, **options):
        with session.Scratch(spark) as scratch:
            return detection.clustered_metrics(readings.valid_days(rows), scratch, ["dtc"], **options).first()

    one, other = run(days, train_only=True), run(changed, train_only=True)
    assert one.k == other.k >= 2 and one.silhouette == other.silhouette and one.n_train_per_k == other.n_train_per_k
    assert sum(one.n_per_k) == sum(other.n_per_k) == one.n_days == 60 > sum(one.n_train_per_k)
    reduced = run(days, pca_k=10)
    assert reduced.k >= 2 and sum(reduced.n_per_k) == 60 and all(a is None or 0 <= a <= 1 for a in reduced.dtc_acc)
