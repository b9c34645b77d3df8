"""Periods without load: runs of idle readings of a meter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

IDLE_KW = 0.02


def idle_runs(readings: DataFrame, idle_kw: float = IDLE_KW, hours: int = 24) -> DataFrame:
    """Runs of readings of at most ``idle_kw`` that last ``hours`` or longer, with no other
    reading between them and never more than ``hours`` from one to the next.

    ``readings`` holds one value per meter and time. Each meter-day is first reduced to
    its stretches of idle and busy readings, so the window over a whole meter sees a few
    rows a day, however often the meter sends.
    """
    longest = F.expr(f"INTERVAL '{hours}' HOUR")
    rows = readings.select("meter_id", "ts", F.to_date("ts").alias("day"), (F.col("kw") <= idle_kw).alias("idle"))
    in_day = Window.partitionBy("meter_id", "day").orderBy("ts")
    changed = F.coalesce(F.col("idle") != F.lag("idle").over(in_day), F.lit(False)).cast("int")
    stretches = (
        rows.withColumn("changed", changed)
        .withColumn("part", F.sum("changed").over(in_day))
        .groupBy("meter_id", "day", "part", "idle")
        .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("n"))
    )
    by_start = Window.partitionBy("meter_id").orderBy("start_ts")
    goes_on = F.col("idle") & F.lag("idle").over(by_start) & (F.col("start_ts") - F.lag("end_ts").over(by_start) <= longest)
    runs = (
        stretches.withColumn("starts", F.when(goes_on, 0).otherwise(1))
        .withColumn("last_ts", F.max("end_ts").over(Window.partitionBy("meter_id")))
        .withColumn("run", F.sum("starts").over(by_start))
        .where("idle")
        .groupBy("meter_id", "run", "last_ts")
        .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("n").alias("n_readings"))
    )
    seconds = F.expr("CAST(CAST(end_ts - start_ts AS INTERVAL SECOND) AS DECIMAL(18, 6))")
    return runs.where(F.col("end_ts") - F.col("start_ts") >= longest).select(
        "meter_id", "start_ts", "end_ts", (seconds.cast("double") / 3600).alias("hours"), "n_readings",
        (F.col("end_ts") == F.col("last_ts")).alias("still_idle"),
    )
