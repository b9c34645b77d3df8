"""Every deterministic job equals its checking SQL, on the regular tables
and on the small tables with nulls, repeats and repeated keys."""

import os

import pytest
from compare import compare

from meterlens.plans import profiles, readings, results

JOBS = {
    readings: [
        "hourly_mean", "hourly_sum_tolerant", "daily_profiles", "daily_profiles_filled", "trim_edge_days",
        "align_meters_wide", "distinct_meters", "meter_day_summary", "decode_interval_codes", "build_coded_profiles",
    ],
    profiles: [
        "parse_profile_text", "validate_profiles", "profile_statistics", "label_genuine", "filter_profiles",
        "prepare_profiles", "hour_columns", "sample_keys", "select_meters", "latest_profiles", "days_per_meter",
        "features_28", "features_24", "time_split", "profile_store_roundtrip", "profile_csv_roundtrip",
        "attack_scale", "attack_outage", "attack_hourly_scale", "attack_scaled_mean", "attack_flat_mean",
        "attack_reverse", "attack_random", "balanced_training_set", "encode_labels", "random_split",
        "attack_comparison",
    ],
    results: [
        "metrics_store_roundtrip", "metrics_report", "weighted_metrics", "fallback_metrics", "best_of_metrics",
        "metrics_summary", "missing_metrics", "rollup_results",
    ],
}
CASES = [(m, n) for m, names in JOBS.items() for n in names]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_sql(spark, module, name, folder):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = getattr(module, name)(spark, tables_dir)
    problems = compare(df, getattr(module, f"{name.upper()}_SQL"), tables_dir)
    assert not problems, "\n".join(problems)
