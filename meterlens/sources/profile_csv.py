"""Profile CSV files: ``,date,variable,power`` with a header, the row index
first and the profile written as bracketed text.

Reading uses an explicit schema and renames the four columns by position to
``row_index, day, meter_id, power``; the text list is typed with
:func:`meterlens.functions.arrays.parse_power_text`. Writing renders each
list as ``[a, b, ...]`` with ``nan`` for a missing value, in a form that reads
back to the same doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlens.functions.arrays import parse_power_text, render_power_text

FILE_SCHEMA = T.StructType([
    T.StructField("c0", T.LongType()),
    T.StructField("c1", T.StringType()),
    T.StructField("c2", T.StringType()),
    T.StructField("c3", T.StringType()),
])

NAMES = ("row_index", "day", "meter_id", "power")


def read_profile_csv(spark: SparkSession, path: str) -> DataFrame:
    raw = (
        spark.read.schema(FILE_SCHEMA)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("mode", "PERMISSIVE")
        .option("multiLine", "false")
        .csv(path)
        .toDF(*NAMES)
    )
    return raw.select(
        "row_index",
        F.to_date(F.substring("day", 1, 10), "yyyy-MM-dd").alias("day"),
        "meter_id",
        parse_power_text("power").alias("power"),
    )


def write_profile_csv(profiles: DataFrame, path: str) -> str:
    """Write ``row_index, day, meter_id, power`` profiles as a profile CSV
    (header ``,date,variable,power``) into the new folder ``path``."""
    out = profiles.select(
        F.col("row_index").alias(""),
        F.date_format("day", "yyyy-MM-dd").alias("date"),
        F.col("meter_id").alias("variable"),
        render_power_text("power").alias("power"),
    )
    (
        out.write.mode("errorifexists")
        .option("header", "true")
        .option("quoteAll", "false")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return path
