"""Connected components of a graph of links, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.session import Scratch


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Label every node of ``links`` (columns ``a`` and ``b``) with the smallest node
    that it reaches: columns ``node`` and ``root``.

    Each round links all larger neighbours of a node to the smallest one, then does
    the same for its smaller neighbours, until nothing changes; a component of n nodes
    needs about log n rounds. Rounds are written to the shared folder, so a lost
    executor costs one round at most. No node's neighbours are gathered in one place:
    minima are combined before the shuffle and joined back.
    """
    edges = scratch.materialize(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links"
    )
    before = _state(edges)
    while True:
        near = _both_ways(edges)
        lowest = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = near.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        edges = scratch.materialize(
            small.select("b", "low").where("b <> low").union(lowest.select("a", "low")).toDF("a", "b").distinct(), "links"
        )
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
