"""Near-duplicate vectors by cross-polytope hashing.

A vector is turned by fast Hadamard rotations; the largest coordinate of each and its
sign name its bucket. It is looked up in its own bucket and in the next likely ones. A
short sign sketch tells which vectors have a likely partner in a bucket; only these are
sent there in full, where exact cosines decide. A pair is counted in one of the buckets
where it meets, so counts add up without a list of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm import common
from meterlens.llm.components import connected_components
from meterlens.session import Scratch, materialize

THRESHOLD = 0.95
SKETCH_BITS = 16  # of 64; vectors with cosine 0.95 differ in 6.5 on average
CELL = 4096
SEED = 17


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Three rounds of random signs and a Hadamard transform; the width is a power of two."""
    draw, width = np.random.default_rng(seed), vectors.shape[1]
    for _ in range(3):
        vectors = vectors * draw.choice([-1.0, 1.0], width)
        step = 1
        while step < width:
            halves = vectors.reshape(len(vectors), -1, 2, step)
            vectors = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], 2).reshape(-1, width)
            step *= 2
        vectors = vectors / np.sqrt(width)
    return vectors


def units(lists: pa.Array) -> np.ndarray:
    """Equally long lists as unit vectors in double precision."""
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def hash_vectors(vectors: np.ndarray, rotations: int, probes: int) -> tuple[np.ndarray, np.ndarray]:
    """A sign sketch per unit vector and its likeliest buckets, its own first."""
    n, dim = vectors.shape
    width = max(64, 1 << (dim - 1).bit_length())
    padded = np.pad(vectors, ((0, 0), (0, width - dim)))
    keys, losses, sketch = np.full((n, 1), dim), np.zeros((n, 1)), None
    for i in range(rotations):
        turned = rotate(padded, SEED + i)
        if sketch is None:
            sketch = np.packbits(turned[:, :64] > 0, axis=1).view(np.int64)[:, 0]
        size = np.abs(turned)
        best = np.argsort(-size, axis=1, kind="stable")[:, : max(8, probes) if rotations == 1 else 8]
        size = np.take_along_axis(size, best, 1)
        corner = 2 * best + (np.take_along_axis(turned, best, 1) < 0)
        keys = (keys[:, :, None] * (2 * width) + corner[:, None, :]).reshape(n, -1)
        losses = (losses[:, :, None] + ((size[:, :1] - size) ** 2)[:, None, :]).reshape(n, -1)
        order = np.argsort(losses, axis=1, kind="stable")[:, :probes]
        keys, losses = np.take_along_axis(keys, order, 1), np.take_along_axis(losses, order, 1)
    return sketch, keys


def _hashes(vectors: DataFrame, rotations: int, probes: int) -> DataFrame:
    def start():
        def work(batch: pa.RecordBatch) -> list:
            lists = batch.column(3)
            sizes = lists.value_lengths().to_numpy()
            sketches, buckets = np.zeros(len(sizes), np.int64), [None] * len(sizes)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                sketches[rows], keys = hash_vectors(units(lists.take(pa.array(rows))), rotations, probes)
                for row, own in zip(rows.tolist(), keys.tolist(), strict=True):
                    buckets[row] = own
            return [*batch.columns[:3], sketches, buckets]

        return work

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return common.map_batches(vectors, f"vec_id {kind}, h1 long, h2 long, sketch long, buckets array<long>", start)


def _links(unit: np.ndarray, bucket: int, home: np.ndarray, known: list[set], part: np.ndarray, parts: tuple, threshold: float):
    """Linked rows of one bucket, all of them and those that are counted here."""
    own = home == bucket
    linked = np.empty((len(unit), len(unit)), bool)
    for i in range(0, len(unit), 512):
        linked[i : i + 512] = unit[i : i + 512] @ unit.T >= threshold
    np.fill_diagonal(linked, False)
    linked &= own[:, None] | own
    if parts[0] != parts[1]:
        linked &= part[:, None] != part
    # A pair also meets in the other's own bucket if both look there: the smaller one counts.
    homes, at = np.unique(home, return_inverse=True)
    elsewhere = np.array([[h < bucket and h in own_known for h in homes.tolist()] for own_known in known])
    again = elsewhere[:, at] & own[:, None] & ~own
    return linked, linked & ~(again | again.T)


def _roots(linked: np.ndarray) -> np.ndarray:
    """Per row the first row that it reaches over links."""
    root = np.full(len(linked), -1)
    for i in range(len(linked)):
        front = np.array([i] if root[i] < 0 else [], int)
        while len(front):
            root[front] = i
            front = np.flatnonzero(linked[front].any(axis=0) & (root < 0))
    return root


def _verify(cells: DataFrame, threshold: float) -> DataFrame:
    """``node``, ``links`` counted and the smallest ``root`` reached, per cell and linked vector."""

    def start():
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            def rows():
                for b in batches:
                    columns = [c.to_pylist() for c in b.columns[:-1]]
                    for i, row in enumerate(zip(*columns, strict=True)):
                        yield (*row, b.column(len(columns)), i)

            for (bucket, low, high, _), own in groupby(rows(), key=lambda r: r[:4]):
                own = list(own)
                if len(own) < 2:
                    continue
                node, copies, home, known, part, lists, at = (list(v) for v in list(zip(*own))[4:])
                unit = units(pa.concat_arrays([c.slice(i, 1) for c, i in zip(lists, at, strict=True)]))
                copies, home, node = np.array(copies), np.array(home), np.array(node)
                linked, counted = _links(unit, bucket, home, [set(k) for k in known], np.array(part), (low, high), threshold)
                some = np.flatnonzero(linked.any(axis=1))
                if len(some):
                    yield [node[some], (counted @ copies)[some], node[_roots(linked)][some]]

        return work

    return common.map_stream(cells, "node long, links long, root long", start)


def near_duplicate_vectors(
    vectors: DataFrame,
    scratch: Scratch,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    threshold: float = THRESHOLD,
    rotations: int | None = None,
) -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors with a cosine of at least ``threshold``) and
    ``component_id`` (the smallest id reachable over links), one row per input row.

    Vectors that are NULL, zero or hold NULL or a non-finite number link with nothing,
    vectors of unequal length never link, and equal ones are compared once for all.
    Buckets grow in number with the table, by default to at most 64 vectors each. A bucket
    with many likely pairs is compared in cells of bounded size.
    """
    source = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("embedding"))
    if rotations is None:
        rotations, n = 1, vectors.count()
        while 128**rotations * 64 < n:
            rotations += 1
    probes = 16 * 3 ** max(0, rotations - 2)
    usable = F.expr(
        "coalesce(forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity')) AND exists(embedding, x -> x <> 0), false)"
    )
    keyed = source.withColumn("usable", usable).select(
        "vec_id",
        F.when(F.col("usable"), F.xxhash64("embedding")).alias("h1"),
        F.when(F.col("usable"), F.xxhash64(F.lit(1), "embedding")).alias("h2"),
        "embedding",
    )
    good = keyed.where("h1 IS NOT NULL")
    distinct = scratch.materialize(
        _hashes(good, rotations, probes)
        .groupBy("h1", "h2")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("sketch", "buckets")))
        .withColumn("node", F.monotonically_increasing_id()),
        "distinct_vectors",
    )
    looks = distinct.select("node", "sketch", F.posexplode("buckets").alias("rank", "bucket"))
    looks = looks.select("bucket", "node", "sketch", (F.col("rank") == 0).alias("own"))
    likely = F.expr(f"l.bucket = r.bucket AND l.node <> r.node AND (l.own OR r.own) AND bit_count(l.sketch ^ r.sketch) <= {SKETCH_BITS}")
    active = scratch.materialize(looks.alias("l").join(looks.alias("r"), likely, "left_semi").select("bucket", "node"), "likely_vectors")
    parts = active.groupBy("bucket").agg(F.ceil(F.count("*") / CELL).alias("parts"))
    known = active.groupBy("node").agg(F.collect_list("bucket").alias("known"))
    wanted = known.join(distinct.select("node", "h1", "h2", "first", "copies", F.col("buckets")[0].alias("home")), "node")
    # Of repeated rows with one id and vector, one is sent.
    whole = good.withColumnRenamed("vec_id", "first").join(wanted, ["first", "h1", "h2"]).dropDuplicates(["node"])
    cells = (
        whole.withColumn("bucket", F.explode("known"))
        .join(parts, "bucket")
        .withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
        .withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
        .select("bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), F.size("embedding").alias("size"),
                "node", "copies", "home", "known", "part", "embedding")
        .repartition("bucket", "low", "high")
        .sortWithinPartitions("bucket", "low", "high", "size", "node")
    )
    found = scratch.materialize(_verify(cells, threshold), "vector_links")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")), scratch)
    results = (
        distinct.select("node", "h1", "h2", "first", "copies")
        .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(groups, "node", "left")
        .where("copies > 1 OR links IS NOT NULL")
        .withColumn("root", F.coalesce("root", "node"))
    )
    names = results.groupBy("root").agg(F.min("first").alias("name"))
    results = results.join(names, "root").select("h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "name")
    return keyed.drop("embedding").join(results, ["h1", "h2"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("name", "vec_id").alias("component_id")
    )


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every row of ``embeddings``; one vector of each group is kept."""
    with Scratch(spark) as scratch:
        groups = near_duplicate_vectors(common.load(spark, tables_dir, "embeddings"), scratch)
        return materialize(groups.withColumn("kept", F.expr("vec_id <=> component_id")), "embedding_groups")
