"""Ids and numbers survive the file jobs exactly, and fits cope with alike days."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlens import session
from meterlens.functions.arrays import parse_power_text
from meterlens.models import kmeans, trees
from meterlens.plans import results
from meterlens.sources import meter_files, profile_csv


def test_meter_ids_keep_their_characters(spark):
    root = session.new_table_path(spark, "odd_names").removeprefix("file:")
    os.makedirs(f"{root}/2014")
    names = ["Apt 5%", "Apt+1", "Apt#2", "Apté"]
    for name in names:
        with open(f"{root}/2014/{name}_2014.csv", "w", encoding="utf-8") as f:
            f.write("2014-01-01 00:00:00,1.5\n")
    assert sorted(r.meter_id for r in meter_files.read_meter_files(spark, root).collect()) == sorted(names)


def test_profile_csv_keeps_outer_blanks_of_ids(spark):
    rows = spark.sql("SELECT 0L row_index, DATE'2016-01-01' day, ' A ' meter_id, array(1.5D, NULL) power")
    path = profile_csv.write_profile_csv(rows, session.new_table_path(spark, "blank_ids"))
    assert profile_csv.read_profile_csv(spark, path).collect() == rows.collect()


def test_power_tokens(spark):
    text = "[\t1.5 ,\n2,1e999, nan,-1e999,x y, 5e-05\n]"
    row = spark.createDataFrame([(text,), ("[ \t]",)], "t string").select(parse_power_text(F.col("t")).alias("p")).collect()
    assert row[0].p == [1.5, 2.0, None, None, None, None, 5e-05] and row[1].p == []


def test_trees_on_identical_rows_give_the_share_of_theft():
    X, y = np.ones((4, 3)), np.array([1, 0, 0, 0])
    for fit in (trees.fit_decision_tree, trees.fit_random_forest, trees.fit_gbt):
        scores = trees.theft_probability(fit(X, y), X)
        assert np.ptp(scores) == 0 and 0 <= scores[0] <= 1
    assert trees.theft_probability(trees.fit_decision_tree(X, y), X)[0] == 0.25


def test_no_cluster_is_empty_when_days_differ_by_rounding():
    X = np.array([[0.3] * 28, [0.1 + 0.2] * 28, [5.0] * 28, [5.0] * 28, [0.3] * 28, [5.0] * 28])
    for k in (2, 3):
        assert np.bincount(kmeans.fit(X, k)[1], minlength=k).min() > 0


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_approximate_quartiles_are_values_near_their_rank(spark, folder):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    flat = spark.read.parquet(f"{tables_dir}/flat_results.parquet").toPandas()
    rows = results.approx_metrics_quartiles(spark, tables_dir).collect()
    assert len(rows) == 9
    for r in rows:
        own = np.sort(flat[r.metric].dropna().to_numpy())
        assert r.n == len(own) > 0
        for q, value in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            low, high = np.searchsorted(own, value), np.searchsorted(own, value, "right") - 1
            assert own[low] == value and low - 0.01 * r.n - 1 <= q * (r.n - 1) <= high + 0.01 * r.n + 1
