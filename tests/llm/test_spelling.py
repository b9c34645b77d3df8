"""Spelling variants against all pairs of words."""

import random
import re

from meterlens.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(counts):
    forms, found = {}, {}
    for word, n in counts.items():
        others = sorted((-counts[w], w) for w in counts if near(word, w))
        forms[word] = others[0][1] if others and -others[0][0] >= 10 * n else None
        found[word] = (n, len(others), counts.get(forms[word]))
    result = {}
    for word, (n, n_near, form_n) in found.items():
        root = word
        while forms[root]:
            root = forms[root]
        result[word] = (forms[word], root, n, n_near, form_n)
    return result


def test_pairs_equal_brute_force():
    draw = random.Random(2)
    words = sorted({"".join(draw.choices("abé", k=draw.randrange(0, 7))) for _ in range(400)})
    want = {frozenset((a, b)) for a in words for b in words if a < b and near(a, b)}
    found = [frozenset((words[i], words[j])) for i, j in spelling.one_edit_pairs(words)]
    assert len(found) == len(set(found)) and set(found) == want


def test_variants_equal_brute_force(spark, scratch):
    draw = random.Random(4)
    counts = {"".join(draw.choices("aab", k=draw.choice([7, 7, 8, 8, 9]))): draw.choice([2, 3, 30, 31, 300, 3100]) for _ in range(300)}
    counts |= {"x" * 30_000: 9, "x" * 30_001: 900, "é" * 7: 2}
    rows = spark.createDataFrame([(w, n, "clash") for w, n in counts.items()], "word string, n long, form string").repartition(5)
    found = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(rows, scratch).collect()}
    assert found == brute_force(counts)
    assert spelling.spelling_variants(rows.limit(0), scratch).count() == 0


def test_words_of_texts(texts):
    runs = [r.word for r in spelling.letter_runs(texts).collect()]
    plain = [w for r in texts.collect() for w in re.findall("[A-Za-zÀ-ÿ]+", r.text or "")]
    assert sorted(runs) == sorted("".join(c.lower() if c.isascii() else c for c in w) for w in plain)
    counts = {r.word: r.n for r in spelling.count_words(spelling.letter_runs(texts)).collect()}
    assert counts["seventeen"] == 4 and "hundred" not in counts and "x" * 40_000 not in counts
