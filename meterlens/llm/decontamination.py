"""Find benchmark items inside documents by a prefix-filtered set join.

An item is cut into windows of consecutive words and a window into shingles of
three words. A document can hold a window only if it holds the window's rarest
shingle, so that one shingle is the join key; its position and the words around it
then decide exactly.

One pass over the documents keeps only runs of shingles that some item has, tested
against a bit table of fixed size. What the bit table lets through by chance fails
the exact comparison, so its size affects speed only and the benchmark may be of any
size. Nothing else of the documents is moved.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm import common
from meterlens.session import Scratch, materialize

SHINGLE = 3
TABLE_BITS = 26
#: ASCII letters in lower case, digits and all non-ASCII bytes are word characters.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() and not chr(b).isupper() else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def words(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def shingle_slots(items: list[bytes], width: int) -> np.ndarray:
    """The bit-table slot of every run of ``width`` words."""
    import xxhash

    n = len(items) - width + 1
    if n < 1:
        return np.empty(0, np.int64)
    joined = b" ".join(items)
    ends = np.cumsum([len(w) + 1 for w in items]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    spans = zip(starts[:n].tolist(), ends[width - 1 :].tolist(), strict=True)
    digest = xxhash.xxh32_intdigest
    return np.fromiter((digest(joined[s:e], width) for s, e in spans), np.int64, n) >> (32 - TABLE_BITS)


def item_windows(benchmark: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """Distinct windows (``phrase``), their ``size`` in words and the items that have them."""

    def start():
        def work(batch: pa.RecordBatch) -> list:
            rows = []
            for item, value in zip(batch.column(0).to_pylist(), common.byte_texts(batch.column(1)), strict=True):
                found = words(value)
                size = min(window, len(found))
                starts = range(len(found) - size + 1) if found else ()
                rows += {(item, b" ".join(found[i : i + size]).decode("utf-8", "replace"), size) for i in starts}
            return [list(c) for c in zip(*rows, strict=True)] or [[], [], []]

        return work

    source = benchmark.select(F.col(item_id).cast("string"), F.col(text))
    return (
        common.map_batches(source, "item string, phrase string, size int", start)
        .groupBy("phrase", "size")
        .agg(F.collect_set("item").alias("items"))
    )


def _shingles(array: str, width: str) -> str:
    """SQL for all shingles of a word array, which is empty if it is too short."""
    return (
        f"transform(sequence(0, size({array}) - {width}), "
        f"i -> struct(i AS at, array_join(slice({array}, i + 1, {width}), ' ') AS shingle))"
    )


def bit_tables(windows: DataFrame) -> dict[int, bytes]:
    """Per shingle width, a table of 2**26 bits marking the windows' shingles."""

    def start():
        def work(batch: pa.RecordBatch) -> list:
            slots = set()
            for value in common.byte_texts(batch.column(0)):
                found = value.split()
                width = min(SHINGLE, len(found))
                slots |= {(width, s) for s in shingle_slots(found, width).tolist()}
            return [list(c) for c in zip(*slots, strict=True)] or [[], []]

        return work

    slots = common.map_batches(windows.select("phrase"), "width int, slot int", start)
    rows = (
        slots.groupBy("width", F.expr("slot >> 16").alias("part"))
        .agg(F.collect_set(F.expr("slot & 65535")).alias("slots"))
        .toLocalIterator()
    )
    tables: dict[int, np.ndarray] = {}
    for width, part, inside in rows:
        table = tables.setdefault(width, np.zeros((1 << TABLE_BITS) // 8, np.uint8))
        slot = np.array(inside, np.int64) + (part << 16)
        np.bitwise_or.at(table, slot >> 3, (1 << (slot & 7)).astype(np.uint8))
    return {w: t.tobytes() for w, t in tables.items()}


def _runs(found: list[bytes], tables: dict[int, np.ndarray], least: int) -> list[tuple[int, int, list[str]]]:
    """Maximal runs of marked shingles as (width, first word, words)."""
    runs = []
    for width, table in tables.items():
        slot = shingle_slots(found, width)
        marked = np.concatenate([[0], (table[slot >> 3] >> (slot & 7)) & 1, [0]]).astype(np.int8)
        edges = np.flatnonzero(np.diff(marked))
        for first, end in edges.reshape(-1, 2).tolist():
            if width < SHINGLE or end - first >= least:
                runs.append((width, first, [w.decode("utf-8", "replace") for w in found[first : end + width - 1]]))
    return runs


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, scratch: Scratch, text: str = "text", doc_id: str = "doc_id",
    item_id: str = "item_id", item_text: str = "text", window: int = 10,
) -> DataFrame:
    """Columns ``doc_id``, ``n_words``, ``n_hit`` (words inside occurring windows) and
    ``items`` (sorted ids, as text, of the items with such windows), one row per document.

    A window is ``window`` consecutive words of an item, or the whole item if it has
    fewer. Words are runs of ASCII letters (lower-cased), digits and non-ASCII
    characters. NULL texts have no words, and items without id mark words but add no
    id. Repeated documents and documents that share an id are each judged by their text.
    """
    windows = scratch.materialize(item_windows(benchmark, item_id, item_text, window), "benchmark_windows")
    least = windows.where(f"size >= {SHINGLE}").agg(F.min("size")).first()[0] or SHINGLE
    shared = docs.sparkSession.sparkContext.broadcast({"tables": bit_tables(windows)})

    def start():
        tables = common.worker_copy(shared, lambda tables: {w: np.frombuffer(t, np.uint8) for w, t in tables.items()})

        def work(batch: pa.RecordBatch) -> list:
            found = [words(t) for t in common.byte_texts(batch.column(1))]
            runs = [_runs(f, tables, least - SHINGLE + 1) for f in found]
            return [batch.column(0), [len(f) for f in found], [
                [{"width": w, "first": i, "words": run} for w, i, run in r] for r in runs
            ]]

        return work

    kind = docs.schema[doc_id].dataType.simpleString()
    fields = f"doc_id {kind}, n_words long, runs array<struct<width:int,first:int,words:array<string>>>"
    passes = common.map_batches(docs.select(doc_id, text), fields, start)
    marked = scratch.materialize(passes.withColumn("run_key", F.xxhash64("doc_id", "runs")), "marked_runs")

    around = window - 1
    shingles = (
        marked.select("doc_id", "run_key", F.explode("runs").alias("run"))
        .select("doc_id", "run_key", "run.*")
        .withColumn("s", F.explode(F.expr(_shingles("words", "width"))))
        .select("doc_id", "run_key", F.expr("first + s.at").alias("at"), "s.shingle", F.least("s.at", F.lit(around)).alias("before"),
                F.expr(f"slice(words, greatest(s.at - {around}, 0) + 1, {2 * around + 1})").alias("near"))
    )
    counts = shingles.groupBy("shingle").count()
    rarest = (
        windows.withColumn("words", F.split("phrase", " "))
        .withColumn("s", F.explode(F.expr(_shingles("words", f"least(size, {SHINGLE})"))))
        .select("phrase", "size", "items", "s.at", "s.shingle")
        .join(counts, "shingle", "left")
        .groupBy("phrase", "size")
        .agg(F.min_by(F.struct("shingle", "at", "items"), F.struct(F.coalesce("count", F.lit(0)), "at")).alias("key"))
        .select("phrase", "size", "key.shingle", F.col("key.at").alias("offset"), "key.items")
    )
    # The window must fit around the shingle (position and length), then match word by word.
    fits = F.expr(
        "offset <= before AND before - offset + size <= size(near) "
        "AND array_join(slice(near, before - offset + 1, size), ' ') = phrase"
    )
    hits = shingles.join(rarest, "shingle").where(fits).select("doc_id", "run_key", F.expr("at - offset").alias("start"), "size", "items")
    per_doc = hits.groupBy("doc_id", "run_key").agg(
        F.collect_set(F.struct("start", "size")).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("found")
    )
    covered = F.size(F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["size"] - 1)))))
    results = per_doc.select(F.col("doc_id").alias("hit_doc"), F.col("run_key").alias("hit_key"), covered.cast("long").alias("hit"), "found")
    same = F.col("doc_id").eqNullSafe(F.col("hit_doc")) & (F.col("run_key") == F.col("hit_key"))
    return marked.select("doc_id", "n_words", "run_key").join(results, same, "left").select(
        "doc_id", "n_words", F.coalesce("hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("found", F.array().cast("array<string>")).alias("items")
    )


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from how many items."""
    with Scratch(spark) as scratch:
        found = find_contamination(
            common.load(spark, tables_dir, "documents"), common.load(spark, tables_dir, "benchmark"), scratch
        )
        return materialize(
            found.select(
                "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
            ),
            "document_contamination",
        )
