"""Feature lists, label encoding and train/test splits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.functions.draws import uniform

DEFAULT_SEED = 42
TIME_CUTOFF = "2016-07-01"
TRAIN_SHARE = 0.7


def features_28_column():
    """24 hourly values then mean, std, min and max, unscaled."""
    return F.concat(F.col("power"), F.array("mean", "std", "min", "max"))


def features_28(samples: DataFrame) -> DataFrame:
    return samples.select("meter_id", "day", "attack", "label", features_28_column().alias("features"))


def features_24(samples: DataFrame) -> DataFrame:
    return samples.select("meter_id", "day", "label", F.col("power").alias("features"))


def label_index_column(positive: str = "theft"):
    """Class index: 1.0 for theft (attack 1..6) by default, or for genuine days
    when ``positive='normal'``. Fixed, never fitted from class frequencies."""
    theft = (F.col("attack") > 0).cast("double")
    return theft if positive == "theft" else F.lit(1.0) - theft


def encode_labels(samples: DataFrame, positive: str = "theft") -> DataFrame:
    return samples.select("meter_id", "day", "attack", label_index_column(positive).alias("label_index"))


def split_column(seed: int = DEFAULT_SEED, train_share: float = TRAIN_SHARE, per_row: bool = False):
    """'train' with probability ``train_share``, keyed by the day so a day and
    its tampered copy share a side (or by day and pattern when ``per_row``)."""
    keys = ["meter_id", "day", "attack"] if per_row else ["meter_id", "day"]
    return F.when(uniform(seed, "split", *keys) < train_share, F.lit("train")).otherwise(F.lit("test"))


def random_split(samples: DataFrame, seed: int = DEFAULT_SEED, train_share: float = TRAIN_SHARE) -> DataFrame:
    return samples.withColumn("split", split_column(seed, train_share))


def time_split_column(cutoff: str | dt.date = TIME_CUTOFF):
    return F.when(F.col("day") < F.lit(cutoff).cast("date"), F.lit("train")).otherwise(F.lit("test"))


def time_split(samples: DataFrame, cutoff: str | dt.date = TIME_CUTOFF) -> DataFrame:
    return samples.withColumn("split", time_split_column(cutoff))
