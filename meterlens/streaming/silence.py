"""Meters that stopped sending, found while readings arrive as a stream.

A meter is silent when none of its readings so far is younger than three days. Its
newest reading is kept as streaming state with a timer, so a silence is reported while it
lasts, also when the meter never sends again. Time is the ``loaded_at`` of the lines,
which must arrive in that order; lines without a time, or from the future, only move time on.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from meterlens import session
from meterlens.streaming.daily_profiles import READING_SCHEMA, append_batch

DAY = 86_400_000_000  # microseconds
SPANS = "meter_id string, silent_from long, silent_until long"


def _micros(time: str) -> Column:
    seconds = f"CAST({time} - TIMESTAMP_NTZ '1970-01-01' AS INTERVAL SECOND)"
    return F.expr(f"CAST(CAST({seconds} AS DECIMAL(18, 6)) * 1000000 AS BIGINT)")


def _time(micros: str) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '1970-01-01' + make_dt_interval(0, 0, 0, CAST({micros} / 1000000BD AS DECIMAL(18, 6)))")


def follow(newest: int | None, since: int | None, lines: list[tuple[int, int]], quiet: int) -> tuple[int | None, int | None, list]:
    """Take a meter's lines (loaded, reading time) in order: its newest reading time, the
    start of its present silence, and the spans that ended or began."""
    spans = []
    for loaded, time in lines:
        if since is None and newest is not None and loaded >= newest + quiet:
            since = newest + quiet
        if newest is None and time <= loaded - quiet:
            since = loaded
        newest = time if newest is None else max(newest, time)
        if since is not None and time > loaded - quiet:
            spans.append((since, loaded))
            since = None
    if since is not None:
        spans.append((since, None))
    return newest, since, spans


def silent_spans(lines: DataFrame, quiet_days: int = 3) -> DataFrame:
    """Streaming rows ``meter_id, silent_from, silent_until`` in microseconds: one when a
    silence begins, without an end, and another when it ends."""
    session.ship_package()
    quiet = quiet_days * DAY
    loaded, time = _micros("loaded_at"), _micros("ts")
    # The filter is a column, as rows that don't count still move the watermark.
    timed = lines.select(
        "meter_id", F.timestamp_micros(loaded).alias("at"), loaded.alias("loaded"), F.when(F.col("ts") <= F.col("loaded_at"), time).alias("time")
    ).withWatermark("at", "1 millisecond")

    def watch(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        newest, since = state.get if state.exists else (None, None)
        if state.hasTimedOut:
            since, spans = newest + quiet, [(newest + quiet, None)]
        else:
            latest: dict[int, int] = {}
            for part in parts:
                for at, time in part.dropna(subset=["time"]).groupby("loaded")["time"].max().items():
                    latest[int(at)] = max(int(time), latest.get(int(at), int(time)))
            if not latest and newest is None:
                return
            newest, since, spans = follow(newest, since, sorted(latest.items()), quiet)
        state.update((newest, since))
        if since is None:
            state.setTimeoutTimestamp(max((newest + quiet) // 1000 - 2, state.getCurrentWatermarkMs() + 1))
        if spans:
            found = pd.DataFrame({"meter_id": key[0], "silent_from": [a for a, _ in spans], "silent_until": [b for _, b in spans]})
            yield found.astype({"silent_until": "Int64"})

    return timed.groupBy("meter_id").applyInPandasWithState(
        watch, SPANS, "newest long, since long", "update", GroupStateTimeout.EventTimeTimeout
    )


def start(
    spark: SparkSession, source_path: str, table_path: str, checkpoint_path: str, files_per_batch: int | None = None, schema=READING_SCHEMA
) -> StreamingQuery:
    """Process the reading files that have arrived in ``source_path``, then stop. A later
    start with the same paths goes on from the saved progress."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return (
        silent_spans(reader.parquet(source_path))
        .writeStream.outputMode("update")
        .foreachBatch(lambda spans, batch_id: append_batch(spans, table_path, batch_id) and None)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def read_silences(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per silence so far; ``silent_until`` is NULL while it lasts."""
    spans = spark.read.schema(SPANS).parquet(table_path).groupBy("meter_id", "silent_from").agg(F.max("silent_until").alias("silent_until"))
    # Lines loaded at one moment may come in two batches; a silence between them is none.
    return spans.where("silent_until IS NULL OR silent_until > silent_from").select(
        "meter_id", _time("silent_from").alias("silent_from"), _time("silent_until").alias("silent_until")
    )
