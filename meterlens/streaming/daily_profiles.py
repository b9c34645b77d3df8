"""Daily profiles kept up to date while readings arrive as a stream.

Readings (``meter_id, ts, kw``, plus any other columns) arrive as files in a
folder, in any order and batch sizes; a reading may be months late. Spark's
streaming aggregation keeps the hourly means of every meter-day in its state, and
each batch writes the whole profile of the meter-days that it changed. A batch that
runs again writes the same rows, so the newest row of a meter-day is always right.

The state grows with the number of meter-days. For large fleets, keep it in RocksDB
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meterlens.functions.arrays import is_valid_profile
from meterlens.operators.readings import daily_profiles

READING_SCHEMA = T.StructType([
    T.StructField("meter_id", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("kw", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])
PROFILES = "meter_id string, day date, power array<double>, n_hours int"


def append_batch(rows: DataFrame, table_path: str, batch_id: int) -> str:
    """Write a batch's rows to a folder of its own, and return that."""
    target = f"{table_path}/batch={batch_id}/attempt={uuid.uuid4().hex}"
    rows.write.parquet(target)
    return target


def newest(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """The newest row of each meter-day in a table written by ``append_batch``."""
    rows = spark.read.schema(f"{schema}, batch long, attempt string").parquet(table_path)
    names = [c for c in rows.columns if c not in ("batch", "attempt")]
    last = rows.groupBy("meter_id", "day").agg(F.max_by(F.struct(*names), "batch").alias("_row"))
    return last.select("_row.*")


def start(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    checkpoint_path: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    schema: T.StructType = READING_SCHEMA,
    then: Callable[[SparkSession, str, int], None] | None = None,
) -> StreamingQuery:
    """Start the job: read Parquet reading files arriving in ``source_path``
    and write the changed profiles of each batch to ``table_path``.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it runs until stopped. Restarting with the same
    ``checkpoint_path`` continues from the saved progress. ``then`` is called after each
    batch with the folder of its changed profiles and its number.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def write(changed: DataFrame, batch_id: int) -> None:
        target = append_batch(changed, table_path, batch_id)
        if then:
            then(changed.sparkSession, target, batch_id)

    profiles = daily_profiles(reader.parquet(source_path).select("meter_id", "ts", "kw"))
    writer = profiles.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_profiles(spark: SparkSession, table_path: str) -> DataFrame:
    """The profile table after the last batch, one row per meter-day."""
    return newest(spark, table_path, PROFILES).withColumn("is_valid", is_valid_profile("power"))
