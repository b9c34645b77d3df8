"""Exact quantiles per group without gathering a group into one task.

``percentile`` would hold all of a group's values in one task. Here equal values
are counted first (so a value repeated by a third of the rows becomes one row).
The counts are sorted over all tasks and written, each row with its place in its
sorted partition. The totals of earlier partitions, a table of one row per
partition and group, then give every value its ranks. The result equals linear
interpolation between the sorted values at position ``q * (n - 1)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.session import Scratch


def value_ranks(values: DataFrame, group: str, value: str, scratch: Scratch) -> DataFrame:
    """One row per group and distinct value: ``_c`` rows hold it, ``_end`` hold it or a
    smaller one, ``_n`` are in the group.

    ``values`` holds ``group, value`` rows with non-NULL values. The result reads a table
    of ``scratch``, so write it before the scratch scope ends.
    """
    counted = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    part = scratch.materialize(counted.orderBy(group, value).withColumn("_part", F.spark_partition_id()), "value_counts")

    upto = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = part.groupBy(group, "_part").agg(F.sum("_c").alias("_in_part"))
    starts = totals.select(
        group, "_part", (F.sum("_in_part").over(upto) - F.col("_in_part")).alias("_start"),
        F.sum("_in_part").over(Window.partitionBy(group)).alias("_n"),
    )
    inside = Window.partitionBy(group, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = part.withColumn("_last", F.sum("_c").over(inside)).join(starts, [group, "_part"])
    return ranked.select(group, value, "_c", (F.col("_start") + F.col("_last")).alias("_end"), "_n")


def exact_quantiles(values: DataFrame, group: str, value: str, fractions: Sequence[float], scratch: Scratch) -> DataFrame:
    """One row per group: ``group`` and ``quantiles``, in the order of ``fractions``.
    ``values`` and ``scratch`` are as in ``value_ranks``."""
    ranked, end = value_ranks(values, group, value, scratch), F.col("_end")

    def at(rank):
        return F.max(F.when((rank >= end - F.col("_c")) & (rank < end), F.col(value)))

    places = [F.lit(float(q)) * (F.col("_n") - 1) for q in fractions]
    found = ranked.groupBy(group).agg(F.array(*[
        F.struct(at(F.floor(p)).alias("low"), at(F.ceil(p)).alias("high"), F.max(p - F.floor(p)).alias("share")) for p in places
    ]).alias("_found"))
    return found.select(group, F.transform("_found", lambda f: f["low"] + (f["high"] - f["low"]) * f["share"]).alias("quantiles"))
