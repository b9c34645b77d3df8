"""Small, mergeable summaries of readings, from which quantiles of any period follow."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_K = 1600  # ranks are off by well under a hundredth of the readings


def month_summaries(readings: DataFrame, k: int = SKETCH_K) -> DataFrame:
    """One KLL sketch per meter and calendar month, of bounded size: ``meter_id, month,
    n_readings, sketch``. Rows without a time or a finite value don't count."""
    usable = readings.where(F.col("ts").isNotNull() & (F.abs("kw") < float("inf")))
    return usable.groupBy("meter_id", F.trunc("ts", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.kll_sketch_agg_double("kw", k).alias("sketch")
    )


def summary_quantiles(summaries: DataFrame, keys: Sequence[str | Column], quantiles: dict[str, float], k: int = SKETCH_K) -> DataFrame:
    """Merge the summaries of each key and read off the named ``quantiles``. Filter the
    summaries first to answer for some meters or months only."""
    merged = summaries.groupBy(*keys).agg(F.sum("n_readings").alias("n_readings"), F.kll_merge_agg_double("sketch", k).alias("_sketch"))
    return merged.select("*", *(F.kll_sketch_get_quantile_double("_sketch", F.lit(q)).alias(n) for n, q in quantiles.items())).drop("_sketch")
