"""Per-apartment interval files: headerless ``timestamp,kW`` CSV files laid
out as ``<root>/<year>/<meter>_<year>.csv``.

All files are read by one CSV scan with an explicit schema (no inference
pass). The meter id is the file's base name up to its first underscore and
the year is the folder name, both taken from the scan's file metadata. Files
in deeper folders (such as corrected re-exports under ``resend/``) are not
read by the default pattern.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("kw", T.DoubleType()),
])

FILE_PATTERN = "[0-9][0-9][0-9][0-9]/Apt*.csv"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def read_meter_files(spark: SparkSession, root: str, pattern: str = FILE_PATTERN) -> DataFrame:
    """Long readings ``meter_id, ts, kw, year`` from every matching file.

    Empty and ``nan`` values become NULL; lines without a timestamp are
    dropped. Repeated lines give repeated rows.
    """
    raw = (
        spark.read.schema(LINE_SCHEMA)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("nanValue", "nan")
        .csv(f"{root.rstrip('/')}/{pattern}")
    )
    path = F.col("_metadata.file_path")
    # File names arrive percent-encoded; a plus sign stands for itself there.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return raw.where(F.col("ts").isNotNull()).select(
        F.regexp_extract(name, r"^([^_]*)", 1).alias("meter_id"),
        "ts",
        F.when(~F.isnan("kw"), F.col("kw")).alias("kw"),
        F.regexp_extract(path, r"/([0-9]{4})/[^/]*$", 1).cast("int").alias("year"),
    )
