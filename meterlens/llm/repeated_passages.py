"""Remove passages that already occurred earlier, found with difference-cover anchors.

A window of ``WINDOW`` words is repeated if the same words also start earlier: in a
document with a smaller id, or further up in the same one. Hashing every window of a
corpus would move several times its size. Instead, short anchors are hashed at the
word positions whose remainder modulo ``PERIOD`` lies in a difference cover. For any
two positions some shift below ``PERIOD`` brings both onto the cover, so two equal
windows always share an aligned anchor. Only around anchors that occur twice are the
complete windows compared.

Hot passages don't pile up: each Arrow batch settles what repeats inside it and sends
one open row per hash; what is settled travels under scattered keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlens.llm import common
from meterlens.session import Scratch, materialize

WINDOW = 20
PERIOD = 13
COVER = (0, 1, 3, 9)
BATCH_BYTES = 32 << 20
ANCHOR = WINDOW - PERIOD + 1
SETTLED = np.uint64(0x9E3779B97F4A7C15)
FACTORS = (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F))


class WordHashes(dict):
    """Word to 64-bit hash, with a bounded memory of words seen."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < 500_000 and len(word) <= 64:
            self[word] = value
        return value

    def of(self, text: bytes) -> np.ndarray:
        items = text.split()
        return np.fromiter(map(self.__getitem__, items), np.uint64, len(items))


def run_hashes(words: np.ndarray, starts: np.ndarray, size: int, factor: np.uint64) -> np.ndarray:
    """One hash per run of ``size`` words that begins at ``starts``."""
    total = np.zeros(len(starts), np.uint64)
    for i in range(size):
        total = (total ^ words[starts + i]) * factor
        total ^= total >> np.uint64(29)
    return total


def anchor_starts(n_words: int) -> np.ndarray:
    """Cover positions at which an anchor fits, for a text that has a window."""
    if n_words < WINDOW:
        return np.empty(0, np.int64)
    blocks = np.arange(0, n_words, PERIOD)[:, None] + np.array(COVER)
    starts = blocks.ravel()
    return starts[starts <= n_words - ANCHOR]


def _scatter(doc: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (doc.astype(np.uint64) ^ (at.astype(np.uint64) << np.uint64(40))) * SETTLED


def _firsts(order: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Along ``order``, whether a row's keys differ from those of the row before."""
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    return new


def _anchors(batch: pa.RecordBatch, hashes: WordHashes) -> list:
    docs, ats, keys = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for doc, text in zip(batch.column(0).to_pylist(), common.byte_texts(batch.column(1)), strict=True):
        words = hashes.of(text)
        at = anchor_starts(len(words))
        docs.append(np.full(len(at), doc, np.int64))
        ats.append(at)
        keys.append(run_hashes(words, at, ANCHOR, FACTORS[0]))
    doc, at, key = np.concatenate(docs), np.concatenate(ats), np.concatenate(keys)
    order = np.argsort(key, kind="stable")
    first = _firsts(order, key)
    repeats = np.zeros(len(order), bool)
    repeats[:-1] = ~first[1:]
    settled = np.empty(len(order), bool)
    settled[order] = repeats | ~first
    spread = order[~first]
    key[spread] = _scatter(doc[spread], at[spread])
    return [doc, key.view(np.int64), (at * 2 + settled).astype(np.int32)]


def repeated_anchors(texts: DataFrame) -> DataFrame:
    """Per document (``doc``), the positions (``anchors``) of anchors that occur twice.

    Columns that repeat from row to row come first and few fields are used, as rows then
    compress to little more than their hash when they are shuffled. ``place`` is twice
    the position, plus 1 for a settled anchor.
    """

    def start():
        hashes = WordHashes()
        return lambda batch: _anchors(batch, hashes)

    found = common.map_batches(texts, "doc long, key long, place int", start, BATCH_BYTES)
    same = Window.partitionBy("key").orderBy("doc", "place")
    twice = (F.col("place") % 2 == 1) | F.lag("place").over(same).isNotNull() | F.lead("place").over(same).isNotNull()
    repeated = found.withColumn("twice", twice).where("twice")
    return repeated.groupBy("doc").agg(F.collect_list(F.shiftright("place", 1)).alias("anchors"))


def _windows(batch: pa.RecordBatch, hashes: WordHashes) -> list:
    """Open windows (one row each) and settled runs of repeated ones (``size`` > 0)."""
    import zstandard

    unpack = zstandard.ZstdDecompressor().decompress
    docs, ats, keys, checks = ([np.empty(0, t)] for t in (np.int64, np.int64, np.uint64, np.uint64))
    for doc, packed, anchors in zip(*(c.to_pylist() for c in batch.columns), strict=True):
        words = hashes.of(unpack(packed))
        if len(words) < WINDOW:
            continue
        covered = np.zeros(len(words) + 1, np.int32)
        anchor = np.array(anchors)
        np.add.at(covered, np.clip(anchor - (WINDOW - ANCHOR), 0, len(words)), 1)
        np.add.at(covered, np.clip(anchor + 1, 0, len(words)), -1)
        at = np.flatnonzero(np.cumsum(covered)[: len(words) - WINDOW + 1])
        docs.append(np.full(len(at), doc, np.int64))
        ats.append(at)
        keys.append(run_hashes(words, at, WINDOW, FACTORS[0]))
        checks.append(run_hashes(words, at, WINDOW, FACTORS[1]))
    doc, at, key, check = (np.concatenate(x) for x in (docs, ats, keys, checks))
    order = np.lexsort((at, doc, check, key))
    first = _firsts(order, key, check)
    # A repeated row (same document, same place) is no earlier start.
    group = np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
    lead = order[group]
    later = np.zeros(len(order), bool)
    later[order] = (doc[order] != doc[lead]) | (at[order] != at[lead])
    done = np.flatnonzero(later)
    done = done[np.lexsort((at[done], doc[done]))]
    d, a = doc[done], at[done]
    begins = np.ones(len(done), bool)
    begins[1:] = (d[1:] != d[:-1]) | (a[1:] > a[:-1] + 1)
    head = np.flatnonzero(begins)
    last = np.append(head[1:], len(done))[: len(head)] - 1
    runs = a[last] - a[head] + 1 if len(head) else np.empty(0, np.int64)
    is_open = ~later
    places = np.concatenate([at[is_open], a[head]]) << 32
    places[: is_open.sum()] |= (check[is_open] >> np.uint64(32)).astype(np.int64)
    return [
        np.concatenate([doc[is_open], d[head]]),
        np.concatenate([np.zeros(is_open.sum(), np.int64), runs]).astype(np.int32),
        np.concatenate([key[is_open], _scatter(d[head], a[head])]).view(np.int64),
        places,
    ]


def repeated_windows(packed: DataFrame, anchors: DataFrame) -> DataFrame:
    """Per document, ``spans`` of starts (``at``, ``size``) of windows seen earlier.

    Windows are compared by 96 bits of hash: ``key`` and the lower half of ``place``,
    whose upper half is the position.
    """

    def start():
        hashes = WordHashes()
        return lambda batch: _windows(batch, hashes)

    near = packed.join(anchors, "doc").select("doc", "packed", "anchors")
    found = common.map_batches(near, "doc long, size int, key long, place long", start, BATCH_BYTES).repartition("key")
    found = found.withColumn("check", F.expr("place & 4294967295")).withColumn("at", F.shiftright("place", 32).cast("int"))
    same = Window.partitionBy("key", "check").orderBy("doc", "at")
    seen = found.withColumn("first", F.first(F.struct("doc", "at")).over(same))
    later = (F.col("size") > 0) | (F.struct("doc", "at") != F.col("first"))
    return (
        seen.where(later)
        .groupBy("doc")
        .agg(F.collect_list(F.struct("at", F.greatest("size", F.lit(1)).alias("size"))).alias("spans"))
    )


def pack_texts(docs: DataFrame) -> DataFrame:
    """Texts as zstandard blocks: what is moved to meet its spans is a third as large."""

    def start():
        import zstandard

        pack = zstandard.ZstdCompressor(level=1).compress
        return lambda batch: [batch.column(0), [pack(t) for t in common.byte_texts(batch.column(1))]]

    return common.map_batches(docs, "doc long, packed binary", start)


def drop_repeats(docs: DataFrame, scratch: Scratch, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Columns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, one row per document.

    Removes each word covered by a repeated window; windows are judged on the input.
    Words are runs without ASCII white space and are kept unchanged, joined by one
    blank. A NULL text has no words. A NULL id comes before all others; rows that share
    an id and a text count as one document and give the same result.
    """
    lowest = F.lit(-(2**63)).cast("long")
    texts = docs.select(F.coalesce(F.col(doc_id).cast("long"), lowest).alias("doc"), F.col(text).alias("text"))
    packed = pack_texts(texts)
    anchors = scratch.materialize(repeated_anchors(texts), "repeated_anchors")
    spans = scratch.materialize(repeated_windows(packed, anchors), "repeated_windows")

    def start():
        import zstandard

        unpack = zstandard.ZstdDecompressor().decompress

        def work(batch: pa.RecordBatch) -> list:
            totals, removed, kept = [], [], []
            for data, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                words = unpack(data).split()
                edges = np.zeros(len(words) + 1, np.int64)
                for span in found or ():
                    edges[min(span["at"], len(words))] += 1
                    edges[min(span["at"] + span["size"] + WINDOW - 1, len(words))] -= 1
                stay = np.cumsum(edges)[: len(words)] == 0
                totals.append(len(words))
                removed.append(len(words) - int(stay.sum()))
                kept.append(b" ".join(w for w, s in zip(words, stay.tolist(), strict=True) if s).decode("utf-8", "replace"))
            return [batch.column(0), totals, removed, kept]

        return work

    joined = packed.join(spans, "doc", "left").select("doc", "packed", "spans")
    result = common.map_batches(joined, "doc long, n_words long, n_removed long, kept_text string", start)
    return result.select(F.nullif("doc", lowest).alias("doc_id"), "n_words", "n_removed", "kept_text")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of 20 or more words that occurred
    earlier are removed, as word counts and a digest."""
    with Scratch(spark) as scratch:
        kept = drop_repeats(common.load(spark, tables_dir, "documents"), scratch)
        return materialize(
            kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")), "document_repeats"
        )
