"""Edge cases with hand-derived answers, on small rows built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from meterlens.functions.arrays import is_valid_profile, parse_power_text, statistics_columns
from meterlens.functions.codes import decode_interval_code
from meterlens.operators import attacks, clustering, evaluation, profiles, readings, results

RAMP = [float(h) for h in range(1, 25)]


def test_parse_power_text(spark):
    rows = [("[1.5, nan,2, x]",), ("[]",), (None,), ("[5e-05, -0.1, 1.2.3, None, --, ]",), ("[" + ", ".join(["1"] * 25) + "]",)]
    out = spark.createDataFrame(rows, "p string").select(parse_power_text("p").alias("a")).collect()
    assert out[0].a == [1.5, None, 2.0, None]
    assert out[1].a == []
    assert out[2].a is None
    assert out[3].a == [5e-05, -0.1, None, None, None, None]
    assert len(out[4].a) == 25


@pytest.mark.parametrize(
    "power,valid",
    [
        (RAMP, True),
        ([0.0, 0.0] + RAMP[2:], True),
        ([0.0, 0.0, 0.0] + RAMP[3:], False),
        ([-0.1] + RAMP[1:], False),
        ([float("nan")] + RAMP[1:], False),
        ([None] + RAMP[1:], False),
        (RAMP[:23], False),
        (RAMP + [1.0], False),
        ([], False),
        (None, False),
    ],
)
def test_validity_rule(spark, power, valid):
    df = spark.createDataFrame([(power,)], "power array<double>")
    assert df.select(is_valid_profile("power").alias("v")).first().v is valid


def test_statistics(spark):
    df = spark.createDataFrame([(RAMP,), ([1.0, None, 3.0],), ([],)], "power array<double>")
    rows = df.select(*[c.alias(n) for n, c in statistics_columns("power").items()]).collect()
    assert rows[0].mean == 12.5 and math.isclose(rows[0].std, 6.922187, abs_tol=1e-6)
    assert (rows[0].min, rows[0].max) == (1.0, 24.0)
    assert (rows[1].mean, rows[1].std, rows[1].min, rows[1].max) == (2.0, 1.0, 1.0, 3.0)
    assert rows[2].mean is None and rows[2].std is None and rows[2].min is None


def test_decode_interval_codes(spark):
    df = spark.createDataFrame([(19501,), (19941,), (19548,), (19549,)], "code int")
    got = [r.ts for r in df.select(decode_interval_code("code").alias("ts")).collect()]
    assert got == [
        dt.datetime(2009, 7, 14, 0, 30), dt.datetime(2009, 7, 18, 20, 30),
        dt.datetime(2009, 7, 15, 0, 0), dt.datetime(2009, 7, 15, 0, 30),
    ]


def _readings(spark, rows):
    return spark.createDataFrame(rows, "meter_id string, ts timestamp_ntz, kw double")


def test_hourly_buckets_and_gaps(spark):
    day = dt.datetime(2015, 1, 1)
    rows = [("M", day, 1.0), ("M", day.replace(minute=59), 3.0), ("M", day.replace(hour=1), 9.0),
            ("M", day.replace(hour=2), None), ("M", day.replace(hour=2, minute=5), float("nan")), ("M", None, 5.0)]
    hourly = {r.hour: (r.kw, r.n_readings) for r in readings.hourly_mean(_readings(spark, rows)).collect()}
    assert hourly == {0: (2.0, 2), 1: (9.0, 1), 2: (None, 0)}
    prof = readings.daily_profiles(_readings(spark, rows)).first()
    assert prof.power[:3] == [2.0, 9.0, None] and prof.power[5] is None and len(prof.power) == 24
    assert prof.n_hours == 2


def test_fill_and_trim(spark):
    rows = [("M", dt.datetime(2015, 1, d, 3), 1.0) for d in (1, 2, 5)]
    daily = readings.daily_profiles(_readings(spark, rows))
    filled = sorted(readings.fill_missing_days(daily).collect(), key=lambda r: r.day)
    assert [r.day.day for r in filled] == [1, 2, 3, 4, 5]
    assert filled[2].n_hours == 0 and filled[2].power == [None] * 24
    assert [r.day.day for r in readings.trim_edge_days(daily).collect()] == [2]


def test_tolerant_hourly_sum(spark):
    t = dt.datetime(2015, 1, 1, 4)
    rows = [("M", t, 1.0), ("M", t, None), ("M", t, float("nan")), ("N", t, 1.0), ("N", t, None),
            ("N", t, None), ("N", t, None)]
    got = {r.meter_id: (r.kw_sum, r.n_missing, r.n_readings) for r in readings.hourly_sum_tolerant(_readings(spark, rows)).collect()}
    assert got == {"M": (1.0, 2, 1), "N": (None, 3, 1)}


def test_filter_bounds_and_exact_ids(spark):
    rows = [(1, dt.date(2016, 6, 30), "A", True), (2, dt.date(2016, 7, 1), "A", True), (3, dt.date(2015, 1, 1), "A-1", True)]
    df = spark.createDataFrame(rows, "row_index long, day date, meter_id string, is_valid boolean")
    kept = profiles.filter_profiles(df, from_day="2015-01-01", to_day="2016-07-01")
    assert sorted(r.row_index for r in kept.collect()) == [1, 3]
    assert [r.row_index for r in profiles.select_meters(df, ["A"]).collect()] == [1, 2]


def _prepared(spark, days=40, meters=("A", "B")):
    rows = []
    for m in meters:
        for d in range(days):
            power = [1.0 + ((h * 7 + d * 3) % 11) / 10.0 for h in range(24)]
            rows.append((m, dt.date(2015, 1, 1) + dt.timedelta(days=d), power))
    df = spark.createDataFrame(rows, "meter_id string, day date, power array<double>")
    return df.withColumns(statistics_columns("power")).withColumns({"attack": F.lit(0), "label": F.lit(0)})


def test_flat_mean_and_reverse(spark):
    df = spark.createDataFrame([("A", dt.date(2015, 1, 1), RAMP)], "meter_id string, day date, power array<double>")
    assert attacks.attack_flat_mean(df).first().power == [12.5] * 24
    assert attacks.attack_reverse(df).first().power == RAMP[::-1]


def test_outage_laws(spark):
    out = attacks.attack_outage(_prepared(spark), seed=7).collect()
    for r in out:
        assert 4 <= r.duration <= 23 and 0 <= r.start_hour <= 23 - r.duration
        zero = [h for h, v in enumerate(r.power) if v == 0.0]
        assert zero == list(range(r.start_hour, r.start_hour + r.duration))
        assert r.power[23] != 0.0


def test_factor_bounds(spark):
    prep = _prepared(spark)
    for r in attacks.attack_scale(prep).collect():
        assert 0.1 <= r.alpha < 0.8
    for r in attacks.attack_hourly_scale(prep).collect():
        assert all(0.1 <= f < 0.8 for f in r.factors) and len(r.factors) == 24


def test_random_attack_is_partition_independent(spark):
    prep = _prepared(spark, days=60)
    a = sorted(attacks.attack_random(prep.repartition(1), 3).collect())
    b = sorted(attacks.attack_random(prep.repartition(7, "day"), 3).collect())
    assert a == b
    balanced = attacks.balanced_training_set(prep, 3)
    counts = balanced.groupBy("label").count().collect()
    assert {r.label: r["count"] for r in counts} == {0: 120, 1: 120}


def test_silhouette_example(spark):
    pts = [((0.0, 0.0), 0), ((0.0, 1.0), 0), ((4.0, 0.0), 1), ((4.0, 2.0), 1), ((9.0, 9.0), 2)]
    df = spark.createDataFrame([("M", list(p), c) for p, c in pts], "meter_id string, features array<double>, cluster int")
    got = clustering.silhouette(df, dim=2).first().silhouette
    assert math.isclose(got, 0.685396, abs_tol=1e-6)


def test_assignment_ties_go_to_lowest_cluster(spark):
    feats = spark.createDataFrame([("M", dt.date(2015, 1, 1), [1.0, 0.0])], "meter_id string, day date, features array<double>")
    cents = spark.createDataFrame([("M", 1, [0.0, 0.0]), ("M", 0, [2.0, 0.0])], "meter_id string, cluster int, centroid array<double>")
    r = clustering.assign_clusters(feats, cents).first()
    assert (r.cluster, r.distance) == (0, 1.0)


def test_best_k_rule(spark):
    sweep = spark.createDataFrame(
        [("A", 2, 0.6), ("A", 3, 0.6), ("A", 4, 0.1), ("B", 2, -0.1), ("B", 3, None)],
        "meter_id string, k int, silhouette double",
    )
    got = {r.meter_id: (r.best_k, r.silhouette) for r in clustering.best_k(sweep).collect()}
    assert got == {"A": (2, 0.6), "B": (1, None)}


def _scored(spark, scores, labels, meter="M"):
    rows = [(meter, s, lab, int(s > 0.5)) for s, lab in zip(scores, labels)]
    return spark.createDataFrame(rows, "meter_id string, score double, label int, prediction int")


def test_areas_example_and_one_class(spark):
    df = _scored(spark, [.9, .8, .8, .6, .4, .4, .2, .1], [1, 1, 0, 0, 0, 1, 0, 0]).unionByName(
        _scored(spark, [.3, .7], [1, 1], meter="N")
    )
    got = {r.meter_id: (r.auroc, r.auprc) for r in evaluation.binary_areas(df).collect()}
    assert math.isclose(got["M"][0], 0.8) and math.isclose(got["M"][1], 0.777778, abs_tol=1e-6)
    assert got["N"] == (None, None)


def test_evaluate_equals_separate_accuracy_and_areas(spark):
    rows = [
        ("A", 0.9, 1, 1), ("A", 0.9, 0, 1), ("A", 0.4, 1, 0), ("A", 0.1, 0, 0), ("A", 0.1, 0, None),
        ("B", 0.7, 1, 1), ("B", 0.2, 1, 0),
        ("C", 0.5, 0, None),
    ]
    df = spark.createDataFrame(rows, "meter_id string, score double, label int, prediction int")
    got = {r.meter_id: r for r in evaluation.evaluate(df, ["meter_id"]).collect()}
    acc = {r.meter_id: r for r in evaluation.accuracy(df).collect()}
    areas = {r.meter_id: r for r in evaluation.binary_areas(df).collect()}
    assert set(got) == set(acc) == {"A", "B", "C"}
    for m, r in got.items():
        assert r.n_scored == acc[m].n_scored
        assert r.accuracy == acc[m].accuracy
        assert (r.auroc, r.auprc) == (areas[m].auroc, areas[m].auprc)
    assert got["A"].accuracy == 0.5 and got["C"].accuracy is None and got["B"].auroc is None
    assert got["C"].auroc is None and got["C"].auprc is None


def test_areas_match_mllib(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scores = [round((i * 37 % 23) / 23, 1) for i in range(60)]
    labels = [(i * 11 % 7) % 2 for i in range(60)]
    df = _scored(spark, scores, labels)
    ours = evaluation.binary_areas(df).first()
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
    data = df.withColumn("label", F.col("label").cast("double"))
    assert math.isclose(ours.auroc, ev.setMetricName("areaUnderROC").evaluate(data), abs_tol=1e-9)
    assert math.isclose(ours.auprc, ev.setMetricName("areaUnderPR").evaluate(data), abs_tol=1e-9)


def _clustered(spark, rows):
    schema = "id string, k int, silhouette double, n_per_k array<int>, " + ", ".join(
        f"{m} array<double>" for m in results.METRIC_COLUMNS
    )
    return spark.createDataFrame(rows, schema)


def _flat(spark, rows):
    return spark.createDataFrame(rows, "id string, " + ", ".join(f"{m} double" for m in results.METRIC_COLUMNS))


def test_weighting_fallback_and_best_of(spark):
    clustered = _clustered(spark, [
        ("A", 2, 0.5, [30, 10], *([[0.9, 0.5]] * 9)),
        ("B", 2, 0.5, [30, 10], [0.9, None], *([[0.9, 0.5]] * 8)),
    ])
    flat = _flat(spark, [("A", *([0.85] * 9)), ("B", *([0.7] * 9))])
    w = {r.id: r for r in results.weighted_metrics(clustered).collect()}
    assert math.isclose(w["A"].dtc_acc_agg, 0.8) and w["B"].dtc_acc_agg is None
    fb = {r.id: r for r in results.fallback_metrics(clustered, flat).collect()}
    assert fb["A"].source == "clustered" and math.isclose(fb["A"].rfc_acc, 0.8)
    assert fb["B"].source == "flat" and all(fb["B"][m] == 0.7 for m in results.METRIC_COLUMNS)
    best = {r.id: r for r in results.best_of_metrics(clustered, flat).collect()}
    assert math.isclose(best["A"].dtc_acc, 0.85)


def test_greatest_skips_missing(spark):
    clustered = _clustered(spark, [("A", 1, None, [10], *([[0.8]] * 9))])
    flat = _flat(spark, [("A", *([float("nan")] * 9))])
    best = results.best_of_metrics(clustered, flat).first()
    assert math.isclose(best.dtc_acc, 0.8)


def test_exact_quantiles_with_a_hot_value(spark):
    import numpy as np

    from meterlens.operators.quantiles import exact_quantiles
    from meterlens.session import Scratch

    rng = np.random.default_rng(3)
    values = np.concatenate([rng.random(20000), np.ones(10000), rng.integers(0, 50, 5000) / 50.0])
    rows = [("a", float(v)) for v in values] + [("b", float(v)) for v in values[:7]]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    fractions = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    with Scratch(spark) as scratch:
        rows = exact_quantiles(df, "g", "v", fractions, scratch).collect()
    got = {(r.g, q): value for r in rows for q, value in zip(fractions, r.quantiles, strict=True)}
    for g, vals in (("a", values), ("b", values[:7])):
        for q in fractions:
            assert math.isclose(got[(g, q)], float(np.quantile(vals, q)), rel_tol=1e-12, abs_tol=1e-12), (g, q)
