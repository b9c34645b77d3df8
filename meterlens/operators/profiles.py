"""Daily-profile operators: typing, validation, statistics, labels, filters,
keys and lookups.

A prepared profile is one row per ``(meter_id, day)`` with a 24-value
``power`` array, its ``mean``, ``std`` (population), ``min`` and ``max``, the
tampering pattern ``attack`` (0 = genuine) and the theft ``label``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.functions.arrays import (
    HOURS,
    is_valid_profile,
    parse_power_text,
    statistics_columns,
    valid_singleton,
)

PREPARED_COLUMNS = ["meter_id", "day", "power", "mean", "std", "min", "max", "attack", "label"]


def parse_profile_text(sheets: DataFrame) -> DataFrame:
    """Type an exported profile sheet: ``row_index, day, meter_id, power``.

    ``date`` becomes a ``day`` date, ``id`` is kept exactly as ``meter_id`` and
    the text list becomes ``array<double>`` with bad tokens as NULL.
    """
    return sheets.select(
        F.col("row_index").cast("long").alias("row_index"),
        F.to_date("date").alias("day"),
        F.col("id").alias("meter_id"),
        parse_power_text("power").alias("power"),
    )


def validate_profiles(profiles: DataFrame) -> DataFrame:
    """Add ``is_valid``: 24 values, all present and >= 0, at most two zeros."""
    return profiles.withColumn("is_valid", is_valid_profile("power"))


def profile_statistics(profiles: DataFrame) -> DataFrame:
    """Add ``mean``, ``std``, ``min``, ``max`` over the present values."""
    return profiles.withColumns(statistics_columns("power"))


def label_genuine(profiles: DataFrame) -> DataFrame:
    """Mark rows as genuine: ``label = 0`` and ``attack = 0``."""
    return profiles.withColumns({"label": F.lit(0), "attack": F.lit(0)})


def filter_profiles(
    profiles: DataFrame,
    from_day: str | dt.date | None = None,
    to_day: str | dt.date | None = None,
    meter_ids: Sequence[str] | None = None,
    is_valid: bool | None = None,
) -> DataFrame:
    """Keep rows with ``from_day <= day < to_day``, ``meter_id`` in the list and
    the given validity; every condition is optional."""
    out = profiles
    if from_day is not None:
        out = out.where(F.col("day") >= F.lit(from_day).cast("date"))
    if to_day is not None:
        out = out.where(F.col("day") < F.lit(to_day).cast("date"))
    if meter_ids is not None:
        out = out.where(F.col("meter_id").isin(list(meter_ids)))
    if is_valid is not None:
        out = out.where(F.col("is_valid") == F.lit(is_valid))
    return out


def dedupe_sheet_rows(sheets: DataFrame) -> DataFrame:
    """Reduce sheet rows sharing ``(id, date)`` to the one with the smallest
    ``row_index``. An aggregation, so repeats are combined map-side."""
    return sheets.groupBy("id", "date").agg(
        F.min("row_index").alias("row_index"),
        F.min_by("power", "row_index").alias("power"),
    )


def prepare_profiles(sheets: DataFrame) -> DataFrame:
    """Whole preparation: deduplicate, type, validate, keep valid days, add
    statistics and genuine labels. One row per ``(meter_id, day)``."""
    deduped = dedupe_sheet_rows(sheets)
    valid = deduped.select(
        F.col("id").alias("meter_id"),
        F.to_date("date").alias("day"),
        F.explode(valid_singleton(parse_power_text("power"))).alias("power"),
    )
    return (
        valid.withColumns(statistics_columns("power"))
        .withColumns({"attack": F.lit(0), "label": F.lit(0)})
        .select(*PREPARED_COLUMNS)
    )


def hour_columns(prepared: DataFrame, hours: int = HOURS) -> DataFrame:
    """Spread ``power`` into ``H0..H23`` and the statistics into ``S0..S3``."""
    hour_cols = [F.get(F.col("power"), h).alias(f"H{h}") for h in range(hours)]
    stat_cols = [F.col(c).alias(f"S{i}") for i, c in enumerate(["mean", "std", "min", "max"])]
    return prepared.select("meter_id", "day", *hour_cols, *stat_cols)


def sample_keys(samples: DataFrame) -> DataFrame:
    """A readable unique key ``<meter>-<yyyy-MM-dd>-<attack>``.

    Unique because the fixed-width date separates the meter from the pattern,
    also when one meter id is another followed by a dash."""
    uid = F.concat_ws(
        "-", F.col("meter_id"), F.date_format("day", "yyyy-MM-dd"), F.col("attack").cast("string")
    )
    return samples.select("meter_id", "day", "attack", uid.alias("uid"))


def select_meters(profiles: DataFrame, meter_ids: Sequence[str]) -> DataFrame:
    """Rows of the listed meters, matched exactly. The filter is on a grouping
    key, so Catalyst pushes it down to the Parquet scan."""
    return profiles.where(F.col("meter_id").isin(list(meter_ids)))


def select_meters_by_table(profiles: DataFrame, meters: DataFrame) -> DataFrame:
    """Rows whose ``meter_id`` appears in a table of ids (a left semi join)."""
    return profiles.join(meters.select("meter_id").distinct(), "meter_id", "left_semi")


def lookup_profile(profiles: DataFrame, keys: DataFrame) -> DataFrame:
    """The stored profile of each ``(meter_id, day)`` key; among several
    matches the one with the smallest ``row_index``. Absent keys give no row."""
    matched = profiles.join(keys.select("meter_id", "day").distinct(), ["meter_id", "day"], "left_semi")
    return matched.groupBy("meter_id", "day").agg(F.min_by("power", "row_index").alias("power"))


def latest_profiles(prepared: DataFrame, n: int = 7) -> DataFrame:
    """Each meter's ``n`` newest days, ranked 1 for the newest. The window
    holds one meter's days, a set bounded by the calendar."""
    w = Window.partitionBy("meter_id").orderBy(F.col("day").desc())
    return (
        prepared.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("meter_id", "day", "rank", "power")
    )


def days_per_meter(prepared: DataFrame) -> DataFrame:
    return prepared.groupBy("meter_id").agg(F.count(F.lit(1)).alias("n_days"))
