"""Plan checks: filters and projections reach the Parquet scan, relational
jobs stay in the JVM, and daily profiles need a single shuffle."""

import pytest

from meterlens.plans import profiles, readings, results

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_meter_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(profiles.select_meters(spark, sf001))
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,Apt50000)]" in plan or "In(id" in plan


def test_aligned_meters_filter_is_pushed(spark, sf001):
    plan = _plan(readings.align_meters_wide(spark, sf001))
    assert "In(meter_id, [Apt1,Apt2,Apt3])" in plan


def test_readings_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(readings.hourly_mean(spark, sf001))
    assert "ReadSchema: struct<meter_id:string,ts:timestamp_ntz,kw:double>" in plan


@pytest.mark.parametrize(
    "job",
    [readings.daily_profiles, readings.meter_day_summary, readings.trim_edge_days, profiles.prepare_profiles,
     profiles.balanced_training_set, profiles.attack_random, results.rollup_results, results.metrics_summary],
)
def test_relational_jobs_stay_in_the_jvm(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_daily_profiles_shuffle_once_with_partial_aggregation(spark, sf001):
    df = readings.daily_profiles(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_avg" in plan


def test_grouped_fit_shuffles_once_into_a_fixed_partition_count(spark, sf001):
    from meterlens.models import grouped
    from meterlens.plans import detection

    samples = detection.training_samples(profiles.prepared(spark, sf001))
    df = grouped.fit_and_score(samples, ["meter_id"], ["dtc"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    n = grouped.fit_partitions(spark)
    assert "hashpartitioning(meter_id#" in plan
    assert plan.count("REPARTITION_BY_NUM") == 1
    assert df.rdd.getNumPartitions() == n
