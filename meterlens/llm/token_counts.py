"""Token counts of texts under a public tokenizer, without moving any words.

Text is cut at ASCII white space, which no token of the supported vocabularies
(white space dropped, word ends marked) ever crosses, so a text's count is the
sum over its pieces. Lengths are looked up in two tiers on the worker that holds
the text: a compact broadcast table of frequent pieces, then a bounded cache
filled by the tokenizer itself. Nothing is shuffled.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from meterlens.llm import common

VOCABULARY = "word_bpe_49k.json"


class PieceLengths(dict):
    """Piece (UTF-8 bytes) to token count; unknown pieces go to the tokenizer.

    Each Python worker keeps one of these from task to task, so a piece is encoded
    about once per worker; ``room`` bounds what is added to the frequent pieces.
    """

    def __init__(self, vocabulary: str, frequent: dict[bytes, int], room: int):
        super().__init__(frequent)
        from tokenizers import Tokenizer

        self.limit = len(self) + room
        self.tokenizer = Tokenizer.from_str(vocabulary)

    def __missing__(self, piece: bytes) -> int:
        n = len(self.tokenizer.encode(piece.decode("utf-8", "replace"), add_special_tokens=False).ids)
        if len(piece) <= 64 and len(self) < self.limit:
            self[piece] = n
        return n


def frequent_lengths(
    docs: DataFrame, vocabulary: str, text: str = "text", warm_docs: int = 2000, entries: int = 50_000
) -> dict[bytes, int]:
    """The first-tier table: lengths of the commonest pieces of ``warm_docs`` texts.

    It only warms the lookup. Pieces it lacks are encoded where they occur, so the
    choice of texts changes the speed and never a count. Its size is bounded by
    ``entries`` pieces of at most 64 bytes.
    """
    from tokenizers import Tokenizer

    seen: Counter[bytes] = Counter()
    for (part,) in docs.selectExpr(f"substring(`{text}`, 1, 10000)").limit(warm_docs).collect():
        seen.update(p for p in (part or "").encode().split()[:-1] if len(p) <= 64)
    pieces = [p for p, _ in seen.most_common(entries)]
    tokenizer = Tokenizer.from_str(vocabulary)
    encoded = tokenizer.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)
    return {p: len(e.ids) for p, e in zip(pieces, encoded, strict=True)}


def count_tokens(
    docs: DataFrame,
    vocabulary_file: str,
    text: str = "text",
    limit: int = 2048,
    keep: list[str] | None = None,
    cache_entries: int = 600_000,
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Counts equal the tokenizer's own on the whole text, without added begin or end
    tokens. A NULL, empty or white-space text has 0 tokens. ``keep`` names the
    input columns to return (default: all); others with the new names are replaced.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = f.read()
    sc = docs.sparkSession.sparkContext
    frequent = frequent_lengths(docs, vocabulary, text)
    shared = sc.broadcast({"vocabulary": vocabulary, "frequent": frequent, "room": cache_entries})

    def start():
        lengths = common.worker_copy(shared, PieceLengths)

        def work(texts: list[bytes | None]) -> list[list]:
            n_bytes = [len(t or b"") for t in texts]
            counts = [sum(map(lengths.__getitem__, t.split())) if t else 0 for t in texts]
            return [n_bytes, counts, [n > limit for n in counts]]

        return work

    fields = "n_bytes long, n_tokens long, over_limit boolean"
    return common.add_columns(docs, text, fields, start, keep, as_bytes=True)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2,048 tokens."""
    docs = common.load(spark, tables_dir, "documents")
    return count_tokens(docs, common.tokenizer_file(VOCABULARY), keep=["doc_id"])
