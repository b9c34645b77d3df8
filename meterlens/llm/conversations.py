"""Repair of conversations: the cheapest edits that make the roles alternate.

A conversation is in order when its role initials read ``(s?(ua)+)?``. A turn may be
kept, given the other role, or deleted, and empty turns may be inserted. The cheapest
edits come from costs computed from the last turn back. Among equally cheap ones the
audit (one letter per edit) decides: the nodes of the optimal arcs are ranked by their
first 1, 2, 4, ... letters, and the least path is read through the doubled pointers.

A turn takes part as one byte, its initial and its fault, so a task that holds a very
long conversation holds about as much as the audit it returns. Texts only stream by.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from meterlens import session

LETTERS = "DIKR"  # delete, insert, keep, change the role; in ASCII order
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1  # costs; the last one for each truncated turn left in
INITIALS = {"s": 1, "u": 2, "a": 3}
FAULTS = ("fine", "truncated", "duplicate", "blank")
START, SYSTEM, USER, ASSISTANT = range(4)  # what a conversation ends in so far
EXPECTED = (USER, USER, ASSISTANT, USER)
LEGAL = {(START, 1): SYSTEM, (START, 2): USER, (SYSTEM, 2): USER, (USER, 3): ASSISTANT, (ASSISTANT, 2): USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
PIECE = 4096
SPACE = r"[\x20\x09-\x0D]"


def _arcs(after: tuple | None, code: int) -> tuple[list[int], list[dict[int, int]]]:
    """Costs to the end before a turn, and each state's optimal arcs as letter -> target.

    Targets 0..3 are states before the turn, 4..7 those after it. Without ``after``, no
    turn is left.
    """
    initial, fault = code % 4, code // 4
    found = []
    for state in range(4):
        arcs = {}
        if after is not None:
            arcs[0] = (DELETE + after[state], 4 + state)
            if fault < 2:
                extra = TRUNCATED * fault
                arcs[3] = (REROLE + extra + after[EXPECTED[state]], 4 + EXPECTED[state])
                if (state, initial) in LEGAL:
                    kept = LEGAL[state, initial]
                    arcs[2] = (extra + after[kept], 4 + kept)
        found.append(arcs)
    ended = {START, ASSISTANT} if after is None else set()
    costs = [0 if s in ended else min((c for c, _ in found[s].values()), default=99) for s in range(4)]
    for _ in range(2):  # no more than two inserted turns in a row can pay
        costs = [min(c, INSERT + costs[EXPECTED[s]]) for s, c in enumerate(costs)]
    for state in set(range(4)) - ended:
        found[state][1] = (INSERT + costs[EXPECTED[state]], EXPECTED[state])
    return costs, [{k: to for k, (c, to) in arcs.items() if c == costs[s]} for s, arcs in enumerate(found)]


class Repairs:
    """Tables over all cost vectors that occur, and the search for least audits.

    Costs to the end, less their minimum, take few values; with the next turn's byte
    they decide the vector before it and its optimal arcs.
    """

    def __init__(self):
        first, ends = _arcs(None, 0)
        vectors, self.before, self.added, arcs = [tuple(first)], [], [], []
        for vector in vectors:  # grows while new vectors occur
            for code in range(16):
                costs, found = _arcs(vector, code)
                least = min(costs)
                reduced = tuple(c - least for c in costs)
                if reduced not in vectors:
                    vectors.append(reduced)
                self.before.append(16 * vectors.index(reduced))
                self.added.append(least)
                arcs.append(found)
        self.vectors = vectors
        self.end, self.cut = len(arcs), len(arcs) + 1
        self.targets = np.full((len(arcs) + 2, 4, 4), -1)
        for step, found in enumerate([*arcs, ends]):
            for state, by_letter in enumerate(found):
                for letter, to in by_letter.items():
                    self.targets[step, state, letter] = to

    def steps(self, codes: bytes) -> tuple[np.ndarray, int]:
        """Per turn its row in the tables, and the cost of the whole conversation."""
        found, vector, cost = np.empty(len(codes), np.int32), 0, 0
        for i in range(len(codes) - 1, -1, -1):
            found[i] = step = vector + codes[i]
            vector = self.before[step]
            cost += self.added[step]
        return found, cost + self.vectors[vector // 16][START]

    def least_paths(self, pieces: list[np.ndarray], states: list[int]) -> list[tuple[str, int]]:
        """Audit and last state of each piece, entered in the given state."""
        sizes = np.array([len(p) for p in pieces])
        rows = np.concatenate(pieces)
        firsts = np.concatenate([[0], np.cumsum(sizes)[:-1]]) * 4
        nodes = np.arange(4 * len(rows))
        to = self.targets[rows].reshape(-1, 4)
        open_arc = to >= 0
        to = np.where(open_arc, to + (nodes // 4 * 4)[:, None], 0)
        last = ~open_arc.any(axis=1)
        choice = open_arc.argmax(axis=1)
        starts = firsts + np.array(states)
        while True:
            rank = np.where(last, 0, choice + 1)
            jump = np.where(last, nodes, to[nodes, choice])
            jumps = [jump]
            while not last[jump[starts]].all():
                rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)[1]
                jump = jump[jump]
                jumps.append(jump)
            # An arc's letter comes first, then the rank of where it leads.
            order = np.where(open_arc, np.arange(4) * (rank.max() + 1) + rank[to], np.iinfo(np.int64).max)
            better = order.argmin(axis=1)
            if (order[nodes, better] == order[nodes, choice]).all():
                break
            choice = better
        path = starts[:, None]
        for jump in reversed(jumps):
            path = np.stack([path, jump[path]], axis=2).reshape(len(starts), -1)
        letters = np.where(last, 0, np.frombuffer(LETTERS.encode(), np.uint8)[choice]).astype(np.uint8)[path]
        ends = path[:, -1] % 4
        return [(row.tobytes().rstrip(b"\0").decode(), int(e)) for row, e in zip(letters, ends, strict=True)]

    def audits(self, conversations: list[bytes]) -> list[tuple[int, str]]:
        """Cost and least audit of each conversation."""
        found = [self.steps(codes) for codes in conversations]
        results = [""] * len(found)
        order = sorted(range(len(found)), key=lambda i: len(found[i][0]))
        for size, same in groupby(order, key=lambda i: len(found[i][0]).bit_length()):
            if 1 << size <= PIECE:
                same = list(same)
                pieces = [np.append(found[i][0], self.end) for i in same]
                for i, (audit, _) in zip(same, self.least_paths(pieces, [START] * len(same)), strict=True):
                    results[i] = audit
                continue
            for i in same:
                steps, state, parts = found[i][0], START, []
                for at in range(0, len(steps), PIECE):
                    stop = self.cut if at + PIECE < len(steps) else self.end
                    [(audit, state)] = self.least_paths([np.append(steps[at : at + PIECE], stop)], [state])
                    parts.append(audit)
                results[i] = "".join(parts)
        return [(cost, audit) for (_, cost), audit in zip(found, results, strict=True)]


def _counts(codes: bytes) -> list[int]:
    """Numbers of blank, duplicate and truncated turns, and of illegal neighbours."""
    values = np.frombuffer(codes, np.uint8)
    faults = np.bincount(values // 4, minlength=4)
    pairs = values[:-1] % 4 * 4 + values[1:] % 4
    legal = np.isin(pairs, [4 * 1 + 2, 4 * 2 + 3, 4 * 3 + 2]).sum()
    return [int(faults[3]), int(faults[2]), int(faults[1]), int(len(pairs) - legal)]


def _turns(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    return turns.select(
        F.col(conv_id).alias("conv_id"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    ).withColumn("text_key", F.unhex(F.md5("text")))


def audit_conversations(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: ``conv_id``, ``gaps`` (missing turn numbers), numbers of
    ``blank``, ``duplicate`` and ``truncated`` turns (a turn's first fault counts) and of
    ``illegal`` neighbours, the ``cost`` of the cheapest edits and their least ``audit``.

    Turns go by number, NULL first, then by role and a digest of the text. A NULL role or
    text is empty, and only the initials s, u and a can be kept. Copies of a turn are
    counted before any shuffle, and the first of several equal turns is found by a join on
    unique keys, so no text that fills a conversation is a hot key.
    """
    session.ship_package()
    keyed = _turns(turns, conv_id, turn, role, text).select(
        F.struct("conv_id").alias("conv"),  # in a struct, NULL equals NULL
        F.struct("turn").alias("at"),
        "role",
        "text_key",
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), 3)
        .when(~F.col("text").rlike(rf"[.!?]{SPACE}*\z"), 1)
        .otherwise(0)
        .alias("fault"),
    )
    keys = ["conv", "at", "role", "text_key"]
    distinct = keyed.groupBy(*keys, "fault").agg(F.count("*").alias("n"))
    firsts = distinct.groupBy("conv", "role", "text_key").agg(F.min("at").alias("at"), F.lit(True).alias("first"))
    initial = F.left("role", F.lit(1))
    number = F.coalesce(*(F.when(initial == k, v) for k, v in INITIALS.items()), F.lit(0))
    fault = F.when((F.col("fault") < 3) & F.col("first").isNull(), 2).otherwise(F.col("fault"))
    marked = (
        distinct.join(firsts, keys, "left")
        .select("conv.conv_id", "at.turn", "role", "text_key", (number + 4 * fault).alias("code"), "n")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text_key")
        .select("conv_id", "turn", "code", "n")
    )
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    schema = StructType([marked.schema["conv_id"], *StructType.fromDDL(counts)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        target, repairs = to_arrow_schema(schema), Repairs()
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns), strict=True) for b in batches)
        done, size = [], 0

        def table() -> pa.RecordBatch:
            audits = repairs.audits([codes for _, _, codes in done])
            found = [(i, gaps, *_counts(c), *a) for (i, gaps, c), a in zip(done, audits, strict=True)]
            return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*found), target)], schema=target)

        for conv, own in groupby(rows, key=lambda r: r[0]):
            codes, numbers, first, last = bytearray(), 0, None, None
            for _, turn, code, n in own:
                codes.append(code)
                if n > 1:
                    codes.extend(bytes([code % 4 + (12 if code >= 12 else 8)]) * (n - 1))
                if turn is not None and turn != last:
                    first, last, numbers = turn if first is None else first, turn, numbers + 1
            done.append((conv, last - first + 1 - numbers if numbers else 0, bytes(codes)))
            size += len(codes)
            if size > 20_000:
                yield table()
                done, size = [], 0
        if done:
            yield table()

    return marked.mapInArrow(run, schema)


def repair_conversations(
    turns: DataFrame, audits: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The repaired turns: ``conv_id``, ``position``, ``edit`` (I, K or R), ``role``, ``text``.

    Each conversation's audit streams ahead of its turns, so a task holds one batch of
    texts and one audit. Every partition holds whole conversations in order.
    """
    session.ship_package()
    rows = _turns(turns, conv_id, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    heads = audits.select("conv_id", "audit")
    ordered = (
        rows.unionByName(heads, allowMissingColumns=True)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("audit").isNull(), F.asc_nulls_first("turn"), "role", "text_key")
        .select("conv_id", "role", "text", "audit")
    )
    added = StructType.fromDDL("position long, edit string, role string, text string")
    schema = StructType([StructField("conv_id", ordered.schema["conv_id"].dataType), *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(schema)
        conv, audit, at, position, state = None, "", 0, 0, START

        def inserted() -> Iterator[tuple]:
            nonlocal at, position, state
            while audit[at : at + 1] == "I":
                state = EXPECTED[state]
                yield conv, position, "I", NAMES[state], ""
                at, position = at + 1, position + 1

        for batch in batches:
            out = []
            for own, role, text, head in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if head is not None:
                    out.extend(inserted())
                    conv, audit, at, position, state = own, head, 0, 0, START
                    continue
                out.extend(inserted())
                edit, at = audit[at], at + 1
                if edit == "D":
                    continue
                state = LEGAL[state, INITIALS[role[0]]] if edit == "K" else EXPECTED[state]
                out.append((conv, position, edit, role if edit == "K" else NAMES[state], text))
                position += 1
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*out), target)], schema=target)
        out = list(inserted())
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*out), target)], schema=target)

    return ordered.mapInArrow(run, schema)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256`` of the repaired ``role:text`` lines of each
    conversation, straight from the output of ``repair_conversations``."""
    schema = StructType([repaired.schema["conv_id"], StructField("repaired_sha256", repaired.schema["text"].dataType)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(schema)
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns), strict=True) for b in batches)
        done = []
        for conv, own in groupby(rows, key=lambda r: r[0]):
            digest = hashlib.sha256()
            for i, (_, role, text) in enumerate(own):
                digest.update(f"{chr(10) if i else ''}{role}:{text}".encode())
            done.append((conv, digest.hexdigest()))
            if len(done) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*done), target)], schema=target)
                done = []
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*done), target)], schema=target)

    return repaired.select("conv_id", "role", "text").mapInArrow(run, schema)
