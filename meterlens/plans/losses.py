"""Jobs that look for load that is missing: vacant flats, sudden drops, and load that only
the building's meter sees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens import session
from meterlens.operators import drops, evaluation, hidden_load, idle, readings, summaries
from meterlens.plans import detection
from meterlens.plans import profiles as profile_jobs
from meterlens.plans import readings as reading_jobs
from meterlens.sources import tables

BUILDING_METER = "Apt1"
QUANTILES = {"q05": 0.05, "q50": 0.5, "q95": 0.95}
FALSE_ALARMS = (1, 10, 50)


def vacancy_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of a day or longer in which a customer drew no load."""
    lines = tables.readings(spark, tables_dir)
    return idle.idle_runs(readings.consolidate(lines.where(readings.is_usable())))


def theft_onset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day from which each customer's load is lower than season explains."""
    return drops.load_drops(profile_jobs.prepared(spark, tables_dir).select("meter_id", "day", F.col("mean").alias("load")))


def load_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base, median and peak load per meter and year, from a written table of monthly
    summaries; later questions about other months need that table alone."""
    stored = session.materialize(summaries.month_summaries(reading_jobs.raw(spark, tables_dir)), "month_summaries")
    return summaries.summary_quantiles(stored, ["meter_id", F.year("month").alias("year")], QUANTILES).select(
        "meter_id", "year", "n_readings", *QUANTILES
    )


def unexplained_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which customers account for load that the building meter sees and theirs don't."""
    with session.Scratch(spark) as scratch:
        hourly = scratch.materialize(reading_jobs.hourly_mean(spark, tables_dir).select("meter_id", "day", "hour", "kw"), "hourly_loads")
        return session.materialize(hidden_load.hidden_loads(hourly, BUILDING_METER), "unexplained_load")


def alarm_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alarm threshold of each detector type for a tolerable rate of false alarms."""
    scores = detection.score_profiles(spark, tables_dir)
    with session.Scratch(spark) as scratch:
        found = evaluation.alarm_thresholds(scores, detection.TREE_MODELS, FALSE_ALARMS, scratch)
        return session.materialize(found, "alarm_thresholds")


# Checking SQL (DuckDB, tables as views named after them), compared with the jobs in tests.

VACANCY_RUNS_SQL = """
WITH trusted AS (
  SELECT meter_id, ts, arg_max(kw, (loaded_at, source_file, kw)) AS kw FROM apt_readings
  WHERE ts IS NOT NULL AND kw IS NOT NULL AND isfinite(kw) GROUP BY meter_id, ts
),
marked AS (
  SELECT *, kw <= 0.02 AS idle, max(ts) OVER (PARTITION BY meter_id) AS last_ts,
         coalesce(kw <= 0.02 AND lag(kw) OVER w <= 0.02 AND ts - lag(ts) OVER w <= INTERVAL 24 HOUR, false) AS goes_on
  FROM trusted WINDOW w AS (PARTITION BY meter_id ORDER BY ts)
),
runs AS (SELECT *, sum(CAST(NOT goes_on AS INTEGER)) OVER (PARTITION BY meter_id ORDER BY ts) AS run FROM marked)
SELECT meter_id, min(ts) AS start_ts, max(ts) AS end_ts, (epoch_us(max(ts)) - epoch_us(min(ts))) / 3.6e9 AS hours,
       count(*) AS n_readings, max(ts) = last_ts AS still_idle
FROM runs WHERE idle GROUP BY meter_id, run, last_ts HAVING max(ts) - min(ts) >= INTERVAL 24 HOUR
"""

THEFT_ONSET_SQL = f"""
WITH days AS (SELECT meter_id, day, mean AS load FROM ({profile_jobs.PREPARE_PROFILES_SQL})),
rated AS (SELECT *, load / avg(load) OVER (PARTITION BY meter_id) AS relative FROM days),
seasons AS (
  SELECT a.meter_id, a.day, a.load, coalesce(avg(b.relative), 1) AS season
  FROM rated a LEFT JOIN rated b ON a.day = b.day AND a.meter_id <> b.meter_id GROUP BY ALL
),
splits AS (
  SELECT a.meter_id, a.day AS onset, avg(b.load / b.season) FILTER (WHERE b.day < a.day) AS high,
         avg(b.load / b.season) FILTER (WHERE b.day >= a.day) AS low,
         var_pop(b.load / b.season) FILTER (WHERE b.day < a.day) * count(*) FILTER (WHERE b.day < a.day)
         + var_pop(b.load / b.season) FILTER (WHERE b.day >= a.day) * count(*) FILTER (WHERE b.day >= a.day) AS rest
  FROM seasons a JOIN seasons b USING (meter_id) GROUP BY a.meter_id, a.day
  HAVING count(*) FILTER (WHERE b.day < a.day) >= 14 AND count(*) FILTER (WHERE b.day >= a.day) >= 14
),
best AS (
  SELECT * FROM splits WHERE low < high * (1 - 1e-9)
  QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY round(rest, 12), onset) = 1
)
SELECT meter_id, count(*) AS n_days, onset, high AS load_before, low AS load_after, 1 - low / high AS drop_share,
       24 * sum(high * season - load) FILTER (WHERE day >= onset) AS lost_kwh
FROM seasons LEFT JOIN best USING (meter_id) GROUP BY ALL
"""
