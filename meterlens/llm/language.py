"""Language identification by compression.

A text is compressed once per language with a zstandard dictionary that holds raw
text of that language; the language whose dictionary gives the smallest output
wins. Long texts are compressed block by block, so a dictionary helps along the
whole text and memory stays bounded. When the two best sizes lie closer together
than in clean texts of that length, or the best one is larger than theirs, the
answer is marked as rejected.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlens.llm import common

UNDETERMINED = "und"
#: Text lengths in bytes from which on a margin of its own holds.
LENGTHS = (0, 25, 35, 50, 70, 100, 140, 200, 280, 400, 800, 1600, 3200, 6400, 12_800, 25_600)
SHORT = 400
SEPARATORS = bytes(32 if b < 128 and not chr(b).isalpha() else b for b in range(256))


def letters(text: str) -> bytes:
    """Lower-case UTF-8 text with one blank for each run of ASCII non-letters, so
    that capitals, digits and markup don't hide a language."""
    return b" ".join(text.lower().encode().translate(SEPARATORS).split())


def compressed_sizes(samples: dict[str, bytes], block_bytes: int = 32_768, level: int = 5) -> Callable[[bytes], tuple[list[int], float]]:
    """A function that gives a text's size under each language's dictionary, and the
    smallest size per byte of the text.

    Whole bytes are too coarse for a short text, so it counts together with its second
    parts from up to 15 places on.
    """
    import zstandard as zstd

    packers = []
    for sample in samples.values():
        content = zstd.ZstdCompressionDict(sample, dict_type=zstd.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(level=level)
        packers.append(zstd.ZstdCompressor(dict_data=content, write_content_size=False, write_dict_id=False))

    def sizes(data: bytes) -> tuple[list[int], float]:
        blocks = [data[i : i + block_bytes] for i in range(0, len(data), block_bytes)]
        found = [sum(len(p.compress(b)) for b in blocks) for p in packers]
        density = min(found) / max(1, len(data))
        if len(data) < SHORT:
            parts = [data[i:] for i in range(0, len(data), len(data) // 16 + 1)][1:]
            found = [n + sum(len(p.compress(b)) for b in parts) for n, p in zip(found, packers, strict=True)]
        return found, density

    return sizes


def margin(sizes: list[int]) -> float:
    """How far the second best size lies above the best one, as a share of the best."""
    best, second = sorted(sizes)[:2] if len(sizes) > 1 else (1, 2)
    return (second - best) / best


def limits_for(limits: list[tuple[float, float]], size: int) -> tuple[float, float]:
    """Margin and density that a text of ``size`` bytes must keep to: the milder ones of
    the two next ``LENGTHS``."""
    i = bisect_right(LENGTHS, size)
    margins, densities = zip(*limits[i - 1 : i + 1], strict=True)
    return min(margins), max(densities)


def clean_limits(samples: dict[str, bytes], texts: dict[str, list[str]], lost: float = 0.005) -> list[tuple[float, float]]:
    """For each of ``LENGTHS``, the margin that all but a share ``lost`` of clean texts
    reach, and the density (compressed size per byte) that all but as many stay within.

    ``texts`` holds texts per language that are in no dictionary. They are cut to each
    length; those whose language isn't found don't count. Without texts there is no limit.
    """
    sizes, names = compressed_sizes(samples), list(samples)
    data = [(names.index(k), letters(t)) for k, v in texts.items() if k in samples for t in v]
    limits = [(0.0, math.inf)]
    for length in LENGTHS[1:]:
        found = [(k, *sizes(d[:length])) for k, d in data if len(d) >= length]
        right = [(margin(s), density) for k, s, density in found if s[k] == min(s)]
        if right:
            rank = int(lost * len(right))
            margins, densities = map(sorted, zip(*right, strict=True))
            limits.append((margins[rank], densities[-1 - rank]))
        else:
            limits.append((0.0, math.inf))
    return limits


def language_samples(
    docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
    docs_per_language: int = 120, chars_per_doc: int = 1000,
) -> dict[str, bytes]:
    """Raw text per language for the dictionaries, commonest language first.

    A bounded sample: the ``docs_per_language`` documents of a language with the
    smallest hash of their id, ``chars_per_doc`` characters from the middle of each.
    """
    parts = sample_texts(docs, text, lang, doc_id, 0, docs_per_language, chars_per_doc)
    return {k: letters("\n".join(v)) for k, v in parts.items()}


def learn_limits(
    docs: DataFrame, samples: dict[str, bytes], text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
    skip: int = 120, docs_per_language: int = 250, chars_per_doc: int = 26_000,
) -> list[tuple[float, float]]:
    """``clean_limits`` of the labelled documents that follow the ``skip`` ones of a
    language which ``language_samples`` took."""
    return clean_limits(samples, sample_texts(docs, text, lang, doc_id, skip, docs_per_language, chars_per_doc))


def sample_texts(
    docs: DataFrame, text: str, lang: str, doc_id: str, skip: int, docs_per_language: int, chars_per_doc: int
) -> dict[str, list[str]]:
    """Parts of labelled documents per language, in the order of their ids' hashes.

    Only hashes below a threshold are ranked, set by each language's count so that about
    four times as many documents as needed pass, however large the table is.
    """
    order = Window.partitionBy("lang").orderBy("h", "id")
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    ids = labelled.select(F.col(lang).alias("lang"), F.col(doc_id).alias("id"), F.xxhash64(doc_id).alias("h"))
    sizes = labelled.groupBy(F.col(lang).alias("lang")).count()
    share = F.least(F.lit(1.0), 4.0 * (skip + docs_per_language) / F.col("count"))
    few = ids.join(F.broadcast(sizes), "lang").where(F.col("h") <= share * 2.0**64 - 2.0**63)
    chosen = few.withColumn("n", F.row_number().over(order)).where(F.col("n").between(skip + 1, skip + docs_per_language))
    middle = F.greatest(F.lit(1), F.floor((F.length(text) - chars_per_doc) / 2)).cast("int")
    parts = (
        labelled.select(F.col(doc_id).alias("id"), F.substring(text, middle, F.lit(chars_per_doc)).alias("part"))
        .join(F.broadcast(chosen.select("id", "lang", "h").distinct()), "id")
        .collect()
    )
    counts = sizes.orderBy(F.desc("count"), "lang").collect()
    samples: dict[str, list[str]] = {row.lang: [] for row in counts}
    for row in sorted(parts, key=lambda r: (r.h, r.id, r.part)):
        samples[row.lang].append(row.part)
    return samples


def identify_language(
    docs: DataFrame, samples: dict[str, bytes], text: str = "text", keep: list[str] | None = None,
    limits: list[tuple[float, float]] | None = None, block_bytes: int = 32_768, level: int = 5,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``lang_rejected``.

    ``lang_pred`` is the language with the smallest compressed size; on ties, the
    one that ``samples`` lists first. It is ``und``, with score 0 and rejected, for a
    text that is NULL or has no letter, and for every text when there are no samples.
    ``lang_rejected`` also marks texts whose second best size is less above the best one,
    or whose best size is larger, than ``limits`` allow for their length (see
    ``learn_limits``). Without limits it marks ties.
    """
    shared = docs.sparkSession.sparkContext.broadcast(samples)

    def start():
        names = list(shared.value)
        sizes_of = compressed_sizes(shared.value, block_bytes, level)

        def judge(value: str | None) -> tuple[str, float, bool]:
            if not value or not names or not any(map(str.isalpha, value)):
                return UNDETERMINED, 0.0, True
            data = letters(value)
            sizes, density = sizes_of(data)
            best, above = min(sizes), margin(sizes)
            score = 1 / sum(math.exp(best - s) for s in sizes)
            if limits:
                least, most = limits_for(limits, len(data))
                rejected = above < least or density > most
            else:
                rejected = above == 0
            return names[sizes.index(best)], score, rejected

        return lambda texts: [list(c) for c in zip(*map(judge, texts), strict=True)] or [[], [], []]

    return common.add_columns(docs, text, "lang_pred string, score double, lang_rejected boolean", start, keep)


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of documents that no dictionary is built from."""
    return common.id_fold(doc_id, 4) == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = common.load(spark, tables_dir, "documents")
    known = docs.where(~held_out())
    samples = language_samples(known)
    found = identify_language(docs, samples, keep=["doc_id"], limits=learn_limits(known, samples))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "lang_rejected")
