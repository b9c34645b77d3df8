"""Theft scores kept up to date while readings arrive as a stream.

Each batch of :mod:`meterlens.streaming.daily_profiles` leaves the profiles that it
changed. Those that are valid and lie after the days that the customer's stored
detectors were trained on are scored. A changed day's row replaces its earlier one, and a
day that is no longer valid gets a row without scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlens.models import grouped
from meterlens.operators.features import features_28_column
from meterlens.operators.readings import valid_days
from meterlens.sources import stores
from meterlens.streaming import daily_profiles as table

SCORES = "meter_id string, day date, scores array<struct<model: string, mean: double, score: double, prediction: int>>"


def score_days(days: DataFrame, models: DataFrame) -> DataFrame:
    """Scores of valid days that lie after their customer's ``trained_until``."""
    until = models.groupBy("meter_id").agg(F.max("trained_until").alias("_until"))
    new = days.join(until, "meter_id").where(F.col("day") > F.col("_until"))
    rows = new.withColumns({"features": features_28_column(), "split": F.lit("test")})
    scores = grouped.score_models(rows, models).select("meter_id", "day", "model", "score", "prediction")
    return scores.join(new.select("meter_id", "day", "mean"), ["meter_id", "day"]).select(
        "meter_id", "day", "model", "mean", "score", "prediction"
    )


def start(
    spark: SparkSession,
    source_path: str,
    profiles_path: str,
    scores_path: str,
    models_path: str,
    checkpoint_path: str,
    files_per_batch: int | None = None,
    schema=table.READING_SCHEMA,
) -> StreamingQuery:
    """Process the reading files that have arrived in ``source_path``, then stop. A later
    start with the same paths goes on from the saved progress."""

    def score(batch_session: SparkSession, changed_path: str, batch_id: int) -> None:
        changed = batch_session.read.schema(table.PROFILES).parquet(changed_path)
        scores = score_days(valid_days(changed), stores.read_models(batch_session, models_path))
        per_day = scores.groupBy("meter_id", "day").agg(F.collect_list(F.struct("model", "mean", "score", "prediction")).alias("scores"))
        table.append_batch(changed.select("meter_id", "day").join(per_day, ["meter_id", "day"], "left"), scores_path, batch_id)

    return table.start(
        spark, source_path, profiles_path, checkpoint_path, files_per_batch=files_per_batch, schema=schema, then=score
    )


def read_scores(spark: SparkSession, scores_path: str) -> DataFrame:
    """The results after the last batch, one row per day and model."""
    return table.newest(spark, scores_path, SCORES).select("meter_id", "day", F.inline("scores"))
