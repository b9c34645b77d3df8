"""Spelling variants of words: pairs one edit apart, found by composing automata.

Two words one edit apart share either their first half or the rest. All words that share
such a part form one partition: their minimal acceptor, a one-edit transducer and the
acceptor again are composed from the state behind the shared part, and the accepted pairs
are enumerated. Partitions stay small, since both length and half a word are fixed.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import chain, groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.llm import common
from meterlens.session import Scratch

LETTERS = "[a-zÀ-ÿ]+"
RATIO = 10


def letter_runs(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per maximal run of Latin letters, A-Z lower-cased, as column ``word``."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return docs.select(*(keep or []), F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))


def count_words(words: DataFrame, min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """Distinct words with their number ``n``; shorter and rarer ones are left out."""
    long_enough = words.where(F.length("word") >= min_letters)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


class Acceptor:
    """The minimal acyclic acceptor of sorted, distinct strings.

    ``arcs[state]`` maps a letter to the next state and the number of strings that come
    before that arc, so a path adds up to the string's place in the list.
    """

    def __init__(self, words: list[str]):
        self.arcs, self.final, self.size, self.register = [], [], [], {}
        open_nodes, last = [[False, {}]], ""
        for word in chain(words, [None]):
            shared = 0 if word is None else len(commonprefix([word, last]))
            for depth in range(len(last), shared, -1):
                open_nodes[depth - 1][1][last[depth - 1]] = self._state(*open_nodes.pop())
            if word is not None:
                open_nodes += [[False, {}] for _ in range(len(word) - shared)]
                open_nodes[-1][0] = True
                last = word
        self.start = self._state(*open_nodes.pop())

    def _state(self, final: bool, arcs: dict[str, int]) -> int:
        key = (final, *arcs.items())
        if key not in self.register:
            self.register[key] = len(self.arcs)
            before, numbered = int(final), {}
            for letter, to in arcs.items():
                numbered[letter] = (to, before)
                before += self.size[to]
            self.arcs.append(numbered)
            self.final.append(final)
            self.size.append(before)
        return self.register[key]


def one_edit_pairs(words: list[str]) -> Iterator[tuple[int, int]]:
    """Places of all pairs of ``words`` (sorted, distinct) one edit apart, each pair once.

    The composition's states are pairs of acceptor states: equal ones before the edit, and
    afterwards two that must accept the same rest. An inserted letter counts where the
    words first differ.
    """
    acceptor = Acceptor(words)
    arcs, final = acceptor.arcs, acceptor.final
    before = [(acceptor.start, 0)]
    while before:
        state, at = before.pop()
        own, after = list(arcs[state].items()), []
        for i, (letter, (to, skip)) in enumerate(own):
            before.append((to, at + skip))
            after += [(to, other, at + skip, at + more) for _, (other, more) in own[i + 1 :]]
            if final[to] and final[state]:
                yield at + skip, at
            for following, (one, more) in arcs[to].items():
                if following != letter and following in arcs[state]:
                    two, less = arcs[state][following]
                    after.append((one, two, at + skip + more, at + less))
        while after:
            one, two, a, b = after.pop()
            if final[one] and final[two]:
                yield a, b
            small, large = arcs[one], arcs[two]
            for letter in small.keys() & large.keys():
                (x, more), (y, less) = small[letter], large[letter]
                after.append((x, y, a + more, b + less))


def _partition_pairs(shorter: int, head: bool, words: list[str]) -> Iterator[tuple[int, int]]:
    """Pairs of one partition: words of ``shorter`` or one more letter that share their
    first half (``head``) or the rest. A pair that shares both belongs to the first."""
    half = shorter // 2
    parts = [w[half:] if head else w[: len(w) - (shorter - half)] for w in words]
    order = sorted(range(len(words)), key=parts.__getitem__)
    for a, b in one_edit_pairs([parts[i] for i in order]):
        one, two = words[order[a]], words[order[b]]
        if min(len(one), len(two)) == shorter and (head or one[:half] != two[:half]):
            yield order[a], order[b]


def _near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, number of near words ``near`` and the most frequent one, per partition."""
    keyed = vocabulary.select(
        "word", "n", F.explode(F.expr("array(length(word) - 1, length(word))")).alias("shorter")
    ).select("word", "n", "shorter", F.explode(F.array(F.lit(True), F.lit(False))).alias("head"))
    half = F.expr("shorter DIV 2")
    shared = F.when(F.col("head"), F.left("word", half)).otherwise(F.right("word", F.col("shorter") - half))
    ordered = (
        keyed.withColumn("shared", shared)
        .repartition("shorter", "head", "shared")
        .sortWithinPartitions("shorter", "head", "shared")
        .select("shorter", "head", "shared", "word", "n")
    )

    def start():
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns), strict=True) for b in batches)
            found = []
            for (shorter, head, _), own in groupby(rows, key=lambda r: r[:3]):
                own = [r[3:] for r in own]
                if len(own) < 2:
                    continue
                near, best = [0] * len(own), [(0, "")] * len(own)
                for a, b in _partition_pairs(shorter, head, [w for w, _ in own]):
                    for i, j in ((a, b), (b, a)):
                        near[i] += 1
                        best[i] = min(best[i], (-own[j][1], own[j][0]))
                found += [(w, k, -n, form) for (w, _), k, (n, form) in zip(own, near, best, strict=True) if k]
                if len(found) > 10_000:
                    yield list(zip(*found))
                    found = []
            if found:
                yield list(zip(*found))

        return work

    return common.map_stream(ordered, "word string, near long, form_n long, form string", start)


def spelling_variants(vocabulary: DataFrame, scratch: Scratch, ratio: int = RATIO) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each row of
    ``vocabulary`` (distinct words in ``word``, their numbers in ``n``).

    Words are near if one inserted, deleted or replaced code point parts them. A word's
    form is its most frequent near word, the first in code-point order on ties, if that is
    at least ``ratio`` times as frequent. The root is the last of the chain of forms.
    """
    own = vocabulary.select("word", "n")
    best = F.min(F.when(F.col("near") > 0, F.struct((-F.col("form_n")).alias("less"), "form")))
    words = scratch.materialize(
        own.unionByName(_near_words(own), allowMissingColumns=True)
        .groupBy("word")
        .agg(F.max("n").alias("n"), F.coalesce(F.sum("near"), F.lit(0)).alias("n_near"), best.alias("best"))
        .withColumn("best", F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best")))
        .select("word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")),
        "near_words",
    )
    chains = words.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Each step multiplies n by ratio, so counts bound the chains; joins double them.
    steps, reach = 1, words.agg(F.max("n")).first()[0] or 0
    while ratio**steps <= reach:
        following = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        chains = scratch.materialize(
            chains.join(following, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling_chains"
        )
        steps *= 2
    return words.join(chains, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
