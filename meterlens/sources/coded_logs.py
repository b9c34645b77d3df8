"""Coded half-hourly logs: headerless, space-separated ``meter code value``
text files named ``File*.txt``, read by one scan with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlens.functions.codes import decode_interval_code

LINE_SCHEMA = T.StructType([
    T.StructField("meter_id", T.LongType()),
    T.StructField("code", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])

FILE_PATTERN = "File*.txt"


def read_coded_lines(spark: SparkSession, root: str, pattern: str = FILE_PATTERN) -> DataFrame:
    """The raw lines ``meter_id, code, value``; an empty value is NULL."""
    return (
        spark.read.schema(LINE_SCHEMA)
        .option("sep", " ")
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .csv(f"{root.rstrip('/')}/{pattern}")
    )


def decode_lines(lines: DataFrame) -> DataFrame:
    """Add ``ts`` from the code, and its calendar ``day`` and ``hour``."""
    ts = decode_interval_code("code")
    return lines.withColumn("ts", ts).withColumn("day", F.to_date("ts")).withColumn("hour", F.hour("ts"))


def as_readings(lines: DataFrame) -> DataFrame:
    """Coded lines as the long readings table ``meter_id, ts, kw`` with the
    numeric id written as a decimal string."""
    return lines.select(
        F.col("meter_id").cast("string").alias("meter_id"),
        decode_interval_code("code").alias("ts"),
        F.col("value").alias("kw"),
    )


def read_coded_logs(spark: SparkSession, root: str, pattern: str = FILE_PATTERN) -> DataFrame:
    return as_readings(read_coded_lines(spark, root, pattern))
