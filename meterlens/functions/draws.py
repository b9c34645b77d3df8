"""Keyed uniform draws.

``uniform(seed, tag, *keys)`` hashes the seed, the row's key columns and a tag
with MD5 and maps the first 32 bits to [0, 1). The value depends only on the
row's content, never on partitioning, task retries or execution order, so a
tampered training set can be recomputed after an executor loss and give the
same rows. The same formula can be written in DuckDB for testing:
``('0x' || substr(md5(...), 1, 8))::bigint / 4294967296``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _key_text(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")


def uniform(seed: int, tag: str | Column, *keys: str | Column) -> Column:
    """A uniform draw in [0, 1) keyed by ``seed``, ``keys`` and ``tag``."""
    tag_col = F.lit(tag) if isinstance(tag, str) else tag
    text = F.concat_ws("|", F.lit(str(seed)), *[_key_text(k) for k in keys], tag_col)
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("long").cast("double") / F.lit(TWO_POW_32)


def uniform_between(seed: int, tag: str | Column, low: float, high: float, *keys) -> Column:
    """A uniform draw in [low, high)."""
    return F.lit(low) + F.lit(high - low) * uniform(seed, tag, *keys)


def uniform_int(seed: int, tag: str | Column, low: int, n: int | Column, *keys) -> Column:
    """A uniform integer in low .. low + n - 1."""
    n_col = F.lit(n) if isinstance(n, int) else n
    return (F.lit(low) + F.floor(n_col * uniform(seed, tag, *keys))).cast("int")
