"""Stored tables: prepared profiles, JSON profile records and models.

Profiles are stored as Parquet partitioned by month, so reading only the
train or the test part prunes whole partitions instead of scanning the table.
Rows are range-partitioned by ``(month, meter_id)`` before the write, so each
task writes a few large sorted files and no month lands in a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.operators.features import TIME_CUTOFF

PARTS = ("all", "train", "test")


def write_profile_store(profiles: DataFrame, path: str) -> str:
    (
        profiles.withColumn("month", F.date_format("day", "yyyy-MM"))
        .repartitionByRange("month", "meter_id")
        .sortWithinPartitions("month", "meter_id", "day")
        .write.mode("errorifexists")
        .partitionBy("month")
        .parquet(path)
    )
    return path


def read_profile_store(
    spark: SparkSession, path: str, part: str = "all", cutoff: str | dt.date = TIME_CUTOFF
) -> DataFrame:
    """All rows, or the ``train`` (day before ``cutoff``) or ``test`` part.
    The month filter prunes partitions; the day filter is exact."""
    if part not in PARTS:
        raise ValueError(f"part must be one of {PARTS}")
    df = spark.read.parquet(path)
    cut = F.lit(cutoff).cast("date")
    cut_month = F.date_format(cut, "yyyy-MM")
    if part == "train":
        df = df.where((F.col("month") <= cut_month) & (F.col("day") < cut))
    elif part == "test":
        df = df.where((F.col("month") >= cut_month) & (F.col("day") >= cut))
    return df.drop("month")


def profile_json_records(profiles: DataFrame) -> DataFrame:
    """One JSON object ``{id, power, date}`` per profile with a list; the
    date is written ``yyyy-MM-dd HH:mm:ss``."""
    record = F.struct(
        F.col("meter_id").alias("id"),
        F.col("power").alias("power"),
        F.date_format(F.col("day").cast("timestamp_ntz"), "yyyy-MM-dd HH:mm:ss").alias("date"),
    )
    return profiles.where(F.col("power").isNotNull()).select("row_index", F.to_json(record).alias("json"))


def write_json_lines(records: DataFrame, path: str) -> str:
    records.select("json").write.mode("errorifexists").text(path)
    return path


def write_models(models: DataFrame, path: str) -> str:
    models.write.mode("errorifexists").parquet(path)
    return path


def read_models(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
