"""Whole jobs over made-up profile sheets: planted days on both sides of the date that
parts train from test days, and an empty table."""

import datetime as dt
import json

import numpy as np
import pytest

from meterlens.models import grouped
from meterlens.operators import features
from meterlens.plans import detection
from meterlens.plans import profiles as jobs
from meterlens.sources import stores

START, CUTOFF = dt.datetime(2016, 4, 20), dt.date(2016, 7, 1)
COLUMNS = "row_index long, date timestamp_ntz, id string, power string"


@pytest.fixture(scope="module")
def sheets(spark, tmp_path_factory):
    """Two meters with an evening peak on weekdays and a plateau on weekends, 140 days each."""
    draw, hours, rows = np.random.default_rng(5), np.arange(24), []
    for meter in ("Apt7", "Äpt8"):
        for d in range(140):
            date = START + dt.timedelta(d)
            shape = 0.4 + 1.2 * (abs(hours - 13) < 4) if date.weekday() > 4 else 0.3 + 2 * np.exp(-((hours - 19) ** 2) / 4)
            rows.append((len(rows), date, meter, str((shape * draw.uniform(0.9, 1.1, 24)).round(3).tolist())))
    rows += [(1000, START, "Apt9", "[0.5, nan, 1.25]"), (1001, START, "Apt9", None)]
    folder = tmp_path_factory.mktemp("sheets")
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(folder / "profile_sheets.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def no_sheets(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("no_sheets")
    spark.createDataFrame([], COLUMNS).write.parquet(str(folder / "profile_sheets.parquet"))
    return str(folder)


def test_profile_store_parts(spark, sheets):
    def keys(df):
        return sorted((r.meter_id, r.day, tuple(r.power)) for r in df.collect())

    whole = keys(jobs.prepared(spark, sheets))
    assert len(whole) == 280
    found = {part: keys(jobs.profile_store_roundtrip(spark, sheets, part)) for part in stores.PARTS}
    assert found["all"] == whole
    assert found["train"] == [r for r in whole if r[1] < CUTOFF] != []
    assert found["test"] == [r for r in whole if r[1] >= CUTOFF] != []


def test_json_records_parse_back(spark, sheets):
    records = {r.row_index: json.loads(r.json) for r in jobs.profile_json_export(spark, sheets).collect()}
    sheet = {r.row_index: r for r in jobs.parsed(spark, sheets).collect()}
    assert set(records) == {i for i, r in sheet.items() if r.power is not None}
    assert records[1000] == {"id": "Apt9", "power": [0.5, None, 1.25], "date": "2016-04-20 00:00:00"}
    assert records[150]["id"] == "Äpt8" and records[150]["power"] == sheet[150].power


def test_kmeans_sweep_equals_its_own_fits_measured_again(spark, sheets):
    feats = features.features_28(jobs.prepared(spark, sheets))
    fits = grouped.kmeans_sweep(feats, ["meter_id"], range(2, 8), seed=1).collect()
    reported = {(r.meter_id, r.k): (r.cost, r.silhouette) for r in jobs.kmeans_sweep(spark, sheets).collect()}
    assert set(reported) == {(m, k) for m in ("Apt7", "Äpt8") for k in range(2, 8)}
    days = {m: np.array([r.features for r in feats.where(feats.meter_id == m).collect()]) for m in ("Apt7", "Äpt8")}
    for fit in fits:
        x, c = days[fit.meter_id], np.array(fit.centroids)
        distances = ((x[:, None] - c) ** 2).sum(2)
        own = distances.argmin(1)
        between = ((x[:, None] - x) ** 2).sum(2)
        means = np.array([[between[i, own == k].sum() / max(1, (own == k).sum() - (k == own[i])) for k in range(fit.k)] for i in range(len(x))])
        scores = []
        for i, k in enumerate(own):
            a, b = means[i, k], min(means[i, j] for j in range(fit.k) if j != k)
            scores.append(0.0 if (own == k).sum() == 1 else (b - a) / max(a, b))
        cost, silhouette = reported[fit.meter_id, fit.k]
        assert np.isclose(cost, distances.min(1).sum()) and np.isclose(silhouette, np.mean(scores))


def test_principal_components_equal_mllib(spark, sheets):
    from pyspark.ml.feature import PCA
    from pyspark.ml.functions import array_to_vector

    feats = features.features_28(jobs.prepared(spark, sheets))
    own = {(r.meter_id, r.day): r.features for r in jobs.pca_features(spark, sheets).collect()}
    for part, found in (("meter_id = 'Apt7'", own), ("true", {(r.meter_id, r.day): r.features for r in jobs.pca_features_pooled(spark, sheets).collect()})):
        data = feats.where(part).withColumn("vec", array_to_vector("features"))
        for r in PCA(k=10, inputCol="vec", outputCol="pca").fit(data).transform(data).collect():
            assert np.allclose(np.abs(r.pca.toArray()), np.abs(found[r.meter_id, r.day]), atol=1e-6)


def test_perceptrons_find_planted_theft(spark, sheets):
    rows = detection.detect_mlp(spark, sheets).collect()
    assert {r.meter_id: r.n_days for r in rows} == {"Apt7": 140, "Äpt8": 140}
    assert all(0.7 < r.mlp <= 1 for r in rows)


def test_time_split_trains_before_the_cutoff(spark, sheets):
    for r in detection.detect_trees_time_split(spark, sheets).collect():
        assert (r.n_train_days, r.n_test_days) == (72, 68) and r.gbt_auroc > 0.7


def test_fleet_wide_jobs_without_days(spark, no_sheets):
    found = detection.detect_pooled(spark, no_sheets).collect()
    assert [r.model for r in found] == ["dtc", "rfc", "gbt", "mlp"]
    assert {tuple(r)[1:] for r in found} == {(0, 0, None, None, None)}
    empty = jobs.pca_features_pooled(spark, no_sheets)
    assert empty.count() == 0 and "features" in empty.columns
