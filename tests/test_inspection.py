"""Comparison, consolidation and inspection jobs: small rows with known answers, and
laws that hold on any data."""

import datetime as dt

import pytest
from meterlens.operators import readings, results
from meterlens.plans import detection
from meterlens.sources.tables import METRIC_COLUMNS


def test_consolidated_line_is_the_last_loaded(spark):
    t, early, late = dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1), dt.datetime(2020, 3, 1)
    lines = [
        ("A", t, 1.0, "a", early), ("A", t, 2.0, "a", late), ("A", t, 3.0, "b", late), ("A", t, 4.0, "b", late),
        ("A", t, float("nan"), "z", late), ("A", t, float("inf"), "z", late), ("A", t, None, "z", late), ("A", None, 1.0, "z", late),
        ("a ", t, -1.0, "a", early), ("a ", t, -1.0, "a", early),
    ]
    df = spark.createDataFrame(lines, "meter_id string, ts timestamp_ntz, kw double, source_file string, loaded_at timestamp_ntz")
    assert df.where(~readings.is_usable()).count() == 4
    out = {r.meter_id: r for r in readings.consolidate(df.where(readings.is_usable())).collect()}
    assert tuple(out["A"])[2:] == (4.0, "b", late, 4, True)
    assert tuple(out["a "])[2:] == (-1.0, "a", early, 2, False)


def test_clustering_gain_counts_customers_with_both_values(spark):
    def table(values, kind):
        columns = ", ".join(f"{m} {kind}" for m in METRIC_COLUMNS)
        extra = "k int, silhouette double, n_per_k array<int>, " if "array" in kind else ""
        start = (1, None, [5]) if extra else ()
        return spark.createDataFrame([(i, *start, *[v] * 9) for i, v in values.items()], f"id string, {extra}{columns}")

    clustered = table({"a": [0.9], "b": [0.8], "c": [None], "d": [0.5]}, "array<double>")
    out = results.clustering_gain(clustered, table({"a": 0.8, "b": 0.8, "c": 0.7, "e": 0.1}, "double")).collect()
    assert [r.metric for r in out] == list(METRIC_COLUMNS)
    assert tuple(out[0])[1:] == (2, pytest.approx(0.85), pytest.approx(0.8), pytest.approx(0.05), 1, 0)
    empty = results.clustering_gain(clustered, table({"e": 0.1}, "double")).collect()
    assert len(empty) == 9 and tuple(empty[0])[1:] == (0, None, None, None, 0, 0)


def test_perceptron_rollup_weights_by_days(spark, sf001):
    for r in detection.rollup_mlp_results(spark, sf001).collect():
        assert r.n_days == sum(r.n_per_k)
        if None in r.mlp:
            assert r.mlp_acc is None
        else:
            assert r.mlp_acc == pytest.approx(sum(n * a for n, a in zip(r.n_per_k, r.mlp)) / r.n_days)
