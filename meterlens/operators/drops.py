"""The day from which a customer's load is lower than before, season aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_DAYS = 14


def with_season(days: DataFrame) -> DataFrame:
    """Add ``season``: how the other meters' load of that day compares with their own
    averages; 1 if no other meter has the day. ``days`` holds ``meter_id, day, load``."""
    relative = F.col("load") / F.avg("load").over(Window.partitionBy("meter_id"))
    rated = days.withColumn("_relative", relative)
    totals = rated.groupBy("day").agg(F.sum("_relative").alias("_sum"), F.count(F.lit(1)).alias("_meters"))
    others = F.when(F.col("_meters") > 1, (F.col("_sum") - F.col("_relative")) / (F.col("_meters") - 1))
    season = F.when(others > 0, others).otherwise(1.0)
    return rated.join(totals, "day").withColumn("season", season).select("meter_id", "day", "load", "season")


def load_drops(days: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """One row per meter: the ``onset`` that splits its days best into a higher and a lower
    level of load over season, both levels, the drop's share and the energy missing since.

    ``days`` holds ``meter_id, day, load`` with one positive mean load per meter and day. Both
    parts have at least ``min_days`` days; a meter without such a split has NULLs. The
    windows hold one meter's days, a set bounded by the calendar.
    """
    whole = Window.partitionBy("meter_id")
    before = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    adjusted = F.col("load") / F.col("season")
    parts = with_season(days).withColumn("_adjusted", adjusted).select(
        "*", F.count("day").over(before).alias("_n1"), F.count("day").over(whole).alias("_n"),
        F.avg("_adjusted").over(before).alias("_high"),
        F.avg("_adjusted").over(whole.orderBy("day").rowsBetween(0, Window.unboundedFollowing)).alias("_low"),
    )
    n2 = F.col("_n") - F.col("_n1")
    fits = (F.col("_n1") >= min_days) & (n2 >= min_days) & (F.col("_low") < F.col("_high") * (1 - 1e-9))
    # The squared deviations that a split explains, so the most is best; the earliest wins ties.
    explained = F.col("_n1") * n2 * F.pow(F.col("_high") - F.col("_low"), F.lit(2))
    earliest = -F.unix_date("day")
    split = F.when(fits, F.struct(explained.alias("explained"), earliest.alias("order"), F.col("day").alias("onset"), "_high", "_low"))
    lost = F.when(F.col("day") >= F.col("_best.onset"), F.col("_best._high") * F.col("season") - F.col("load"))
    return (
        parts.withColumn("_split", split)
        .withColumn("_best", F.max("_split").over(whole))
        .withColumn("_lost", lost)
        .groupBy("meter_id")
        .agg(F.count(F.lit(1)).alias("n_days"), F.first("_best").alias("_best"), (24 * F.sum("_lost")).alias("lost_kwh"))
        .select(
            "meter_id", "n_days", "_best.onset", F.col("_best._high").alias("load_before"), F.col("_best._low").alias("load_after"),
            (1 - F.col("_best._low") / F.col("_best._high")).alias("drop_share"), "lost_kwh",
        )
    )
