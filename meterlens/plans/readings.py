"""Jobs over raw interval readings and coded logs: hourly resampling, daily
profiles, alignment and meter inventories. Each job takes a Spark session and
the folder of landed tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens import session
from meterlens.operators import readings as ops
from meterlens.sources import coded_logs, tables

ALIGNED_METERS = ("Apt1", "Apt2", "Apt3")


def raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.readings(spark, tables_dir).select("meter_id", "ts", "kw")


def hourly_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.hourly_mean(raw(spark, tables_dir))


def hourly_sum_tolerant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.hourly_sum_tolerant(raw(spark, tables_dir))


def daily_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.daily_profiles(raw(spark, tables_dir))


def consolidate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One trusted value per meter and time; writes the consolidated readings and,
    apart from them, a quarantine table with every unusable line."""
    lines = tables.readings(spark, tables_dir)
    session.write_table(lines.where(~ops.is_usable()), "quarantined_lines")
    return session.materialize(ops.consolidate(lines.where(ops.is_usable())), "consolidated_readings")


def daily_profiles_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.fill_missing_days(ops.daily_profiles(raw(spark, tables_dir)))


def trim_edge_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.trim_edge_days(ops.daily_profiles(raw(spark, tables_dir)))


def align_meters_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.align_meters_wide(raw(spark, tables_dir), ALIGNED_METERS)


def distinct_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.distinct_meters(tables.readings(spark, tables_dir))


def approx_distinct_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_distinct_meters(tables.readings(spark, tables_dir))


def meter_day_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.meter_day_summary(ops.daily_profiles(raw(spark, tables_dir)))


def decode_interval_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = tables.coded_logs(spark, tables_dir)
    return coded_logs.decode_lines(lines).select("meter_id", "code", "ts", "day", "hour", "value")


def coded_profiles(lines: DataFrame) -> DataFrame:
    """Daily profiles of coded log lines: one per meter and calendar day with
    a reading, the meter id as a decimal string."""
    return ops.daily_profiles(coded_logs.as_readings(lines)).select("meter_id", "day", "power")


def build_coded_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole coded-log preprocessing job; writes the profile table."""
    built = coded_profiles(tables.coded_logs(spark, tables_dir))
    return session.materialize(built, "coded_profiles")


def readings_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid daily profiles from raw readings, in the prepared layout."""
    return ops.valid_days(ops.daily_profiles(raw(spark, tables_dir)))



# Checking SQL (DuckDB, tables as views named after them) stating what the
# deterministic jobs above return; tests compare each job with it.

_USABLE = "kw IS NOT NULL AND NOT isnan(kw)"
_VALID = (
    "coalesce(len(power) = 24 AND len(list_filter(power, lambda x: x IS NULL OR isnan(x) OR x < 0)) = 0"
    " AND len(list_filter(power, lambda x: x = 0)) <= 2, false)"
)

HOURLY_MEAN_SQL = f"""
SELECT meter_id, CAST(ts AS DATE) AS day, CAST(hour(ts) AS INTEGER) AS hour,
       avg(kw) FILTER (WHERE {_USABLE}) AS kw,
       count(kw) FILTER (WHERE {_USABLE}) AS n_readings
FROM apt_readings WHERE ts IS NOT NULL
GROUP BY ALL
"""

HOURLY_SUM_TOLERANT_SQL = f"""
SELECT meter_id, CAST(ts AS DATE) AS day, CAST(hour(ts) AS INTEGER) AS hour,
       CASE WHEN count(*) FILTER (WHERE NOT ({_USABLE})) <= 2 THEN sum(kw) FILTER (WHERE {_USABLE}) END AS kw_sum,
       count(*) FILTER (WHERE kw IS NULL OR isnan(kw)) AS n_missing,
       count(kw) FILTER (WHERE {_USABLE}) AS n_readings
FROM apt_readings WHERE ts IS NOT NULL
GROUP BY ALL
"""

_SLOTS = ", ".join(f"max(kw) FILTER (WHERE hour = {h})" for h in range(24))

DAILY_PROFILES_SQL = f"""
WITH hourly AS ({HOURLY_MEAN_SQL})
SELECT meter_id, day, [{_SLOTS}] AS power, CAST(count(kw) AS INTEGER) AS n_hours
FROM hourly GROUP BY meter_id, day
"""

DAILY_PROFILES_FILLED_SQL = f"""
WITH daily AS ({DAILY_PROFILES_SQL}),
bounds AS (SELECT meter_id, min(day) AS a, max(day) AS b FROM daily GROUP BY meter_id),
calendar AS (
  SELECT meter_id, CAST(unnest(generate_series(CAST(a AS TIMESTAMP), CAST(b AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM bounds
)
SELECT c.meter_id, c.day,
       coalesce(d.power, list_transform(range(24), lambda x: CAST(NULL AS DOUBLE))) AS power,
       coalesce(d.n_hours, 0) AS n_hours
FROM calendar c LEFT JOIN daily d USING (meter_id, day)
"""

TRIM_EDGE_DAYS_SQL = f"""
WITH daily AS ({DAILY_PROFILES_SQL}),
bounds AS (SELECT meter_id, min(day) AS a, max(day) AS b FROM daily GROUP BY meter_id)
SELECT d.meter_id, d.day, d.power, d.n_hours FROM daily d JOIN bounds USING (meter_id)
WHERE d.day > a AND d.day < b
"""

ALIGN_METERS_WIDE_SQL = "SELECT ts, " + ", ".join(
    f"avg(kw) FILTER (WHERE meter_id = '{m}' AND {_USABLE}) AS \"{m}\"" for m in ALIGNED_METERS
) + " FROM apt_readings WHERE ts IS NOT NULL AND meter_id IN (" + ", ".join(
    f"'{m}'" for m in ALIGNED_METERS
) + ") GROUP BY ts"

DISTINCT_METERS_SQL = "SELECT DISTINCT meter_id FROM apt_readings"

METER_DAY_SUMMARY_SQL = f"""
WITH daily AS ({DAILY_PROFILES_SQL}),
flagged AS (
  SELECT meter_id, power, {_VALID} AS v,
         list_sum(power) / 24.0 AS m
  FROM daily
),
stats AS (
  SELECT meter_id, v, m,
         sqrt(list_sum(list_transform(power, lambda x: (x - m) * (x - m))) / 24.0) AS s
  FROM flagged
)
SELECT meter_id, count(*) AS n_days, count(*) FILTER (WHERE v) AS n_valid,
       avg(m) FILTER (WHERE v) AS mean_kw, avg(s) FILTER (WHERE v) AS std_kw
FROM stats GROUP BY meter_id
"""

_DECODED_TS = "TIMESTAMP '2009-01-01' + to_days(CAST(code // 100 - 1 AS INTEGER)) + to_minutes(CAST((code % 100) * 30 AS INTEGER))"

DECODE_INTERVAL_CODES_SQL = f"""
SELECT meter_id, code, ts, CAST(ts AS DATE) AS day, CAST(hour(ts) AS INTEGER) AS hour, value
FROM (SELECT meter_id, code, value, {_DECODED_TS} AS ts FROM coded_logs)
"""

BUILD_CODED_PROFILES_SQL = f"""
WITH hourly AS (
  SELECT CAST(meter_id AS VARCHAR) AS meter_id, CAST(ts AS DATE) AS day, hour(ts) AS hour,
         avg(value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS kw
  FROM (SELECT meter_id, value, {_DECODED_TS} AS ts FROM coded_logs)
  GROUP BY ALL
)
SELECT meter_id, day, [{_SLOTS}] AS power FROM hourly GROUP BY meter_id, day
"""
