"""Byte-level BPE encoding and decoding with the tokenizers library.

The merge rules come from a rank file (base64 token and rank per line). Texts
are encoded in Arrow batches on the worker that reads them. A text is cut before
every blank that precedes a visible character: the split pattern always starts a
new match there, so the pieces encode independently and repeated pieces come from
a bounded cache. Decoding reverses the byte table; a character whose bytes are
split over several tokens comes back whole once the bytes are joined.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from meterlens.llm import common

RANKS = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_START = re.compile(r" (?=\S)")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte value in a vocabulary:
    visible Latin-1 characters for themselves, the rest from U+0100 upwards."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def tokenizer_json(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> str:
    """A tokenizers-library definition that merges exactly by ``ranks``.

    Every way to split a token into two known tokens is a merge rule with that
    token's rank, so any adjacent pair whose union is known can merge.
    """
    letters = byte_characters()
    spell = {token: "".join(letters[b] for b in token) for token in ranks}
    merges = []
    for token, _ in sorted(ranks.items(), key=lambda x: x[1]):
        halves = [(token[:i], token[i:]) for i in range(1, len(token))]
        merges += [[spell[a], spell[b]] for a, b in halves if a in ranks and b in ranks]
    split = {"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Isolated", "invert": False}
    as_bytes = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False}
    model = {
        "type": "BPE", "dropout": None, "unk_token": None, "continuing_subword_prefix": None,
        "end_of_word_suffix": None, "fuse_unk": False, "byte_fallback": False, "ignore_merges": True,
        "vocab": {spell[token]: rank for token, rank in ranks.items()}, "merges": merges,
    }
    return json.dumps({
        "version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "normalizer": None,
        "pre_tokenizer": {"type": "Sequence", "pretokenizers": [split, as_bytes]},
        "post_processor": None, "decoder": None, "model": model,
    })


class Codec:
    """Encodes texts to ids and back. Each Python worker keeps one, with the pieces that
    came repeatedly, from task to task. Most pieces of a corpus come once, so a new one
    waits among the ``recent`` ones and is kept when it comes again."""

    def __init__(self, definition: str, ranks: dict[bytes, int], cache_entries: int = 200_000, recent_entries: int = 50_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.table = {rank: token for token, rank in ranks.items()}
        self.pieces: dict[str, bytes] = {}
        self.recent: dict[str, bytes] = {}
        self.room, self.recent_room = cache_entries, recent_entries

    def _piece(self, piece: str) -> bytes:
        ids = self.recent.get(piece)
        if ids is not None:
            if len(self.pieces) < self.room:
                self.pieces[piece] = self.recent.pop(piece)
            return ids
        ids = np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()
        if len(piece) <= 64:
            if len(self.recent) >= self.recent_room:
                self.recent.clear()
            self.recent[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Token ids as little-endian unsigned 32-bit integers."""
        first, *rest = PIECE_START.split(text)
        known = self.pieces.get
        parts = [known(p) or self._piece(p) for p in [" " + r for r in rest]]
        return np.frombuffer((self._piece(first) if first else b"") + b"".join(parts), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.table.__getitem__, ids.tolist()))

    def offsets(self, ids: np.ndarray, data: bytes) -> np.ndarray:
        """The index of the character in which each token starts. Tokens that
        share a character's bytes share its index."""
        lengths = np.fromiter((len(self.table[i]) for i in ids.tolist()), np.int64, len(ids))
        starts = np.cumsum(lengths) - lengths
        character = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80, dtype=np.int32) - 1
        return character[starts] if len(ids) else starts


def _shared_codec(docs: DataFrame, ranks_file: str):
    ranks = read_ranks(ranks_file)
    return docs.sparkSession.sparkContext.broadcast({"definition": tokenizer_json(ranks), "ranks": ranks})


def encode_texts(docs: DataFrame, ranks_file: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids`` and ``token_offsets`` (first character of each token).

    NULL and empty texts get empty arrays.
    """
    shared = _shared_codec(docs, ranks_file)

    def start():
        codec = common.worker_copy(shared, Codec)

        def work(texts: list[str | None]) -> list[list]:
            ids = [codec.encode(t or "") for t in texts]
            return [ids, [codec.offsets(i, (t or "").encode()) for i, t in zip(ids, texts, strict=True)]]

        return work

    return common.add_columns(docs, text, "token_ids array<int>, token_offsets array<int>", start, keep, most_bytes=1 << 20)


def decode_tokens(tokens: DataFrame, ranks_file: str, ids: str = "token_ids", keep: list[str] | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for (NULL: no bytes)."""
    shared = _shared_codec(tokens, ranks_file)

    def start():
        codec = common.worker_copy(shared, Codec)
        return lambda rows: [[codec.decode(np.array(r or [], np.int64)) for r in rows]]

    return common.add_columns(tokens, ids, "decoded binary", start, keep)


def round_trip(docs: DataFrame, ranks_file: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Encode and decode each text, and add what is needed to compare copies of the
    result: ``n_tokens``, ``ids_sha256`` (ids as little-endian unsigned 32-bit
    integers) and ``decoded_sha256`` (decoded bytes). NULL counts as empty."""
    shared = _shared_codec(docs, ranks_file)

    def start():
        codec = common.worker_copy(shared, Codec)

        def work(texts: list[str | None]) -> list[list]:
            counts, ids_sha, bytes_sha = [], [], []
            for t in texts:
                ids = codec.encode(t or "")
                counts.append(len(ids))
                ids_sha.append(hashlib.sha256(ids.tobytes()).hexdigest())
                bytes_sha.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            return [counts, ids_sha, bytes_sha]

        return work

    fields = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return common.add_columns(docs, text, fields, start, keep)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes for every document."""
    docs = common.load(spark, tables_dir, "documents")
    return round_trip(docs, common.tokenizer_file(RANKS), keep=["doc_id"])
