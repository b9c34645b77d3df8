"""Near-duplicate documents by SimHash, searched with a multi-index over halves.

A fingerprint holds one bit per majority vote over the hashes of a text's word
shingles. Two fingerprints within ``max_bits`` bits agree almost wholly in one of
their 32-bit halves, so small Hamming balls around each half are looked up in a
table of halves and the complete distance is checked inside the join. Only distinct
fingerprints take part: copies add no work, and every pair is found exactly once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm import common
from meterlens.llm.components import connected_components
from meterlens.session import Scratch, materialize

SEED = 42
CHUNK = 65_536


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a text, as a signed integer; 0 without words."""
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], SEED) for s, e in spans), "<u8", n)
    votes = np.zeros(64, np.int64)
    for i in range(0, n, CHUNK):
        bits = np.unpackbits(hashes[i : i + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 4, keep: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint`` (bigint). ASCII letters are lower-cased, words are runs
    without ASCII white space; a text of fewer words is one shingle, and a NULL or
    blank one has fingerprint 0."""

    def start():
        return lambda texts: [[fingerprint(t or b"", shingle_words) for t in texts]]

    return common.add_columns(docs, text, "fingerprint long", start, keep, as_bytes=True)


def _half(fp: str, side: str) -> str:
    return f"(shiftrightunsigned({fp}, 32))" if side == "high" else f"({fp} & 4294967295)"


def _ball(side: str, radius: int) -> Column:
    """The half's value and all values within ``radius`` (0 or 1) bits, tagged by side."""
    masks = [0, *(1 << i for i in range(32))] if radius else [0]
    tag = 1 << 32 if side == "high" else 0
    return F.expr(f"transform(array({','.join(f'{m}L' for m in masks)}), m -> ({_half('fingerprint', side)} ^ m) | {tag}L)")


def near_fingerprints(fingerprints: DataFrame, max_bits: int = 4) -> DataFrame:
    """All pairs ``a < b`` of distinct fingerprints that differ in 1 to ``max_bits`` bits.

    With h + l = max_bits - 1, a near pair differs in at most h bits of the high half
    or at most l bits of the low one. A distance of 2 is met half-way: each side lists
    the values one bit away. The join condition accepts one meeting point per pair.
    Both sides are many times larger than ``fingerprints``, which Spark's size estimate
    doesn't see; the hint keeps it from broadcasting one.
    """
    if not 1 <= max_bits <= 5:
        raise ValueError("max_bits must be from 1 to 5")
    low = (max_bits - 1) // 2
    high = max_bits - 1 - low
    probe = F.concat(_ball("high", min(high, 1)), _ball("low", min(low, 1)))
    table = F.concat(_ball("high", int(high == 2)), _ball("low", int(low == 2)))
    left = fingerprints.select(F.col("fingerprint").alias("a"), F.explode(probe).alias("key"))
    right = fingerprints.select(F.col("fingerprint").alias("b"), F.explode(table).alias("key"))
    value = "(l.key & 4294967295)"
    meets = " OR ".join(
        f"(l.key {op} 4294967296 AND ({value} = {_half('b', side)} OR "
        f"({value} <> {_half('a', side)} AND ({value} ^ {_half('a', side)}) < ({value} ^ {_half('b', side)}))){once})"
        for side, op, once in (
            ("high", ">=", ""),
            ("low", "<", f" AND bit_count({_half('a', 'high')} ^ {_half('b', 'high')}) > {high}"),
        )
    )
    on = F.expr(f"l.key = r.key AND a < b AND bit_count(a ^ b) <= {max_bits} AND ({meets})")
    return left.alias("l").hint("merge").join(right.alias("r"), on).select("a", "b")


def near_duplicate_groups(
    docs: DataFrame, scratch: Scratch, text: str = "text", doc_id: str = "doc_id", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Columns ``doc_id``, ``fingerprint`` and ``component_id``, one row per document.

    ``component_id`` is the smallest id reachable over links between fingerprints that
    differ in at most ``max_bits`` bits. Blank texts share fingerprint 0. A document
    without id joins its group but never names it.
    """
    found = add_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", shingle_words, ["doc_id"])
    marked = scratch.materialize(found, "fingerprints")
    firsts = scratch.materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "first_documents")
    groups = connected_components(near_fingerprints(firsts.select("fingerprint"), max_bits), scratch)
    member = firsts.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    names = member.where("root IS NOT NULL").groupBy("root").agg(F.min("first").alias("name"))
    labels = member.join(names, "root", "left").select("fingerprint", F.coalesce("name", "first").alias("component_id"))
    return marked.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: shingles of four
    words, links at four or fewer differing bits."""
    with Scratch(spark) as scratch:
        groups = near_duplicate_groups(common.load(spark, tables_dir, "documents"), scratch)
        digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
        return materialize(groups.select("doc_id", digits, "component_id"), "document_groups")
