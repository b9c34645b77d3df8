"""Time-series shaping of interval readings into hourly values and daily
24-slot load profiles.

Input is a long readings table ``meter_id, ts, kw`` (``ts`` zone-less). All
operators are declarative aggregations: Spark combines readings map-side
before the shuffle, so a meter that samples far more often than the others
(a building meter, say) costs no more shuffle volume than one profile row per
day and task. Readings with a NULL ``ts`` are ignored; NULL or NaN ``kw`` is a
missing value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlens.functions.arrays import HOURS, is_valid_profile, n_present, statistics_columns, valid_singleton


def _usable_kw(kw: str = "kw") -> Column:
    return F.when(~F.isnan(F.col(kw)), F.col(kw))


def timed(readings: DataFrame) -> DataFrame:
    """Readings with a timestamp, with ``day`` and ``hour`` buckets added."""
    return (
        readings.where(F.col("ts").isNotNull())
        .withColumn("day", F.to_date("ts"))
        .withColumn("hour", F.hour("ts"))
    )


def hourly_mean(readings: DataFrame) -> DataFrame:
    """Mean kW per meter and clock hour ``[h:00, h+1:00)``.

    ``kw`` is the mean of the hour's usable values (NULL when none) and
    ``n_readings`` the number of values used. Repeats count as they are.
    """
    return (
        timed(readings)
        .groupBy("meter_id", "day", "hour")
        .agg(
            F.avg(_usable_kw()).alias("kw"),
            F.count(_usable_kw()).alias("n_readings"),
        )
    )


def hourly_sum_tolerant(readings: DataFrame, max_missing: int = 2) -> DataFrame:
    """Hourly energy sum, kept only when at most ``max_missing`` of the hour's
    readings are missing (NULL or NaN); otherwise ``kw_sum`` is NULL."""
    usable = _usable_kw()
    return (
        timed(readings)
        .groupBy("meter_id", "day", "hour")
        .agg(
            F.sum(usable).alias("_sum"),
            F.count_if(F.col("kw").isNull() | F.isnan("kw")).alias("n_missing"),
            F.count(usable).alias("n_readings"),
        )
        .select(
            "meter_id",
            "day",
            "hour",
            F.when(F.col("n_missing") <= max_missing, F.col("_sum")).alias("kw_sum"),
            "n_missing",
            "n_readings",
        )
    )


def daily_profiles(readings: DataFrame, hours: int = HOURS) -> DataFrame:
    """One 24-slot profile per meter-day that has at least one reading.

    Element ``h`` of ``power`` is the hourly mean of hour ``h`` (NULL when the
    hour has no usable reading) and ``n_hours`` counts the present elements.
    The hourly means and the profile come out of a single aggregation keyed by
    ``(meter_id, day)``: one conditional average per hour, which Spark combines
    map-side, so there is one shuffle and no per-group list.
    """
    usable = _usable_kw()
    slots = [F.avg(F.when(F.col("hour") == h, usable)).alias(f"_h{h}") for h in range(hours)]
    return (
        timed(readings)
        .groupBy("meter_id", "day")
        .agg(*slots)
        .select(
            "meter_id",
            "day",
            F.array(*[F.col(f"_h{h}") for h in range(hours)]).alias("power"),
        )
        .withColumn("n_hours", n_present("power"))
    )


def profiles_from_hourly(hourly: DataFrame, hours: int = HOURS) -> DataFrame:
    """Daily profiles from an hourly table ``meter_id, day, hour, kw``."""
    slots = [F.max(F.when(F.col("hour") == h, F.col("kw"))).alias(f"_h{h}") for h in range(hours)]
    return (
        hourly.groupBy("meter_id", "day")
        .agg(*slots)
        .select(
            "meter_id",
            "day",
            F.array(*[F.col(f"_h{h}") for h in range(hours)]).alias("power"),
        )
        .withColumn("n_hours", n_present("power"))
    )


def meter_day_bounds(profiles: DataFrame) -> DataFrame:
    """First and last day of each meter."""
    return profiles.groupBy("meter_id").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )


def fill_missing_days(profiles: DataFrame, hours: int = HOURS) -> DataFrame:
    """Add an all-NULL profile for every day without a row inside each meter's
    first-to-last-day range, so each meter has one row per calendar day.

    The gap after each present day runs to the meter's next present day
    (``lead`` over the meter's days), so the missing days are generated from
    the profiles alone: no second pass over the readings and no join. The
    window holds one meter's days, a set bounded by the calendar."""
    by_day = Window.partitionBy("meter_id").orderBy("day")
    following = F.lead("day").over(by_day)
    gap = F.when(
        following > F.date_add("day", 1),
        F.sequence(F.date_add("day", 1), F.date_sub(following, 1), F.expr("interval 1 day")),
    ).otherwise(F.array().cast("array<date>"))
    empty = F.array_repeat(F.lit(None).cast("double"), hours)
    itself = F.struct(F.col("day").alias("day"), F.col("power").alias("power"), F.col("n_hours").alias("n_hours"))
    missing = F.transform(
        gap, lambda d: F.struct(d.alias("day"), empty.alias("power"), F.lit(0).alias("n_hours"))
    )
    # One row in, the day and its gap out: a single pass, where a union of
    # the two would compute the profiles twice.
    return (
        profiles.select("meter_id", F.concat(F.array(itself), missing).alias("_rows"))
        .select("meter_id", F.explode("_rows").alias("_r"))
        .select("meter_id", "_r.day", "_r.power", "_r.n_hours")
    )


def trim_edge_days(profiles: DataFrame) -> DataFrame:
    """Drop each meter's first and last day, which are usually partial. One
    window per meter (its days, bounded by the calendar) gives both ends."""
    meter = Window.partitionBy("meter_id")
    cols = profiles.columns
    return (
        profiles.withColumn("_first", F.min("day").over(meter))
        .withColumn("_last", F.max("day").over(meter))
        .where((F.col("day") > F.col("_first")) & (F.col("day") < F.col("_last")))
        .select(*cols)
    )


def align_meters_wide(readings: DataFrame, meter_ids: Sequence[str]) -> DataFrame:
    """One row per timestamp at which any listed meter has a reading, one
    column per meter holding the mean of its usable values at exactly that
    timestamp. Aligned by time, never by row position."""
    usable = _usable_kw()
    cells = [F.avg(F.when(F.col("meter_id") == m, usable)).alias(m) for m in meter_ids]
    return (
        readings.where(F.col("ts").isNotNull() & F.col("meter_id").isin(list(meter_ids)))
        .groupBy("ts")
        .agg(*cells)
    )


def unpivot_meters(wide: DataFrame, meter_columns: Sequence[str], id_column: str = "day") -> DataFrame:
    """Turn one column per meter back into ``id_column, meter_id, power`` rows,
    keeping NULL cells as rows."""
    return wide.unpivot([id_column], list(meter_columns), "meter_id", "power")


def distinct_meters(readings: DataFrame) -> DataFrame:
    return readings.select("meter_id").distinct()


def approx_distinct_meters(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct meters, plus the exact row count."""
    return readings.agg(
        F.approx_count_distinct("meter_id", rsd).cast("long").alias("n_meters"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def meter_day_summary(profiles: DataFrame) -> DataFrame:
    """Per meter: days, valid days, and the mean of the valid days' mean and
    population standard deviation."""
    stats = statistics_columns("power")
    valid = is_valid_profile("power")
    return (
        profiles.select("meter_id", valid.alias("_valid"), stats["mean"].alias("_m"), stats["std"].alias("_s"))
        .groupBy("meter_id")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.count_if("_valid").alias("n_valid"),
            F.avg(F.when(F.col("_valid"), F.col("_m"))).alias("mean_kw"),
            F.avg(F.when(F.col("_valid"), F.col("_s"))).alias("std_kw"),
        )
    )


def valid_days(profiles: DataFrame) -> DataFrame:
    """Valid days of a profile table, with statistics and genuine labels, in
    the prepared-profile layout."""
    return (
        profiles.select("meter_id", "day", F.explode(valid_singleton("power")).alias("power"))
        .withColumns(statistics_columns("power"))
        .withColumns({"attack": F.lit(0), "label": F.lit(0)})
    )


def is_usable(ts: str = "ts", kw: str = "kw") -> Column:
    """True for a reading line with a time and a finite value, else false."""
    return F.coalesce(F.col(ts).isNotNull() & (F.abs(F.col(kw)) < float("inf")), F.lit(False))


def consolidate(lines: DataFrame) -> DataFrame:
    """One row per meter and time from usable landed lines: the line loaded last wins,
    then the greatest file name, then the greatest value. ``n_lines`` counts the lines
    and ``corrected`` tells whether they disagree."""
    return (
        lines.groupBy("meter_id", "ts")
        .agg(
            F.max(F.struct("loaded_at", "source_file", "kw")).alias("last"),
            F.count(F.lit(1)).alias("n_lines"),
            (F.min("kw") != F.max("kw")).alias("corrected"),
        )
        .select("meter_id", "ts", "last.kw", "last.source_file", "last.loaded_at", "n_lines", "corrected")
    )
