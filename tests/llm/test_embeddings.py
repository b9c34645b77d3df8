"""Near-duplicate vectors against all cosines."""

import numpy as np
import pytest

from meterlens.llm import embeddings

COLUMNS = "vec_id long, embedding array<double>, links string, home int"


def brute_force(rows, threshold=0.95):
    """Links and group of every row, over equally long usable vectors."""
    usable = [v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v) for _, v in rows]
    links = {i: set() for i in range(len(rows))}
    for size in {len(v) for (_, v), ok in zip(rows, usable) if ok}:
        same = [i for i, (_, v) in enumerate(rows) if usable[i] and len(v) == size]
        unit = np.array([rows[i][1] for i in same], float)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        for a, b in np.argwhere(unit @ unit.T >= threshold):
            if a != b:
                links[same[a]].add(same[b])
    found = []
    for i in range(len(rows)):
        reached, front = {i}, [i]
        while front:
            new = links[front.pop()] - reached
            reached |= new
            front += new
        found.append((rows[i][0], len(links[i]), min(rows[j][0] for j in reached)))
    return found


def noisy(draw, base, cosine, n):
    noise = draw.normal(size=(n, len(base)))
    noise -= np.outer(noise @ base, base)
    return cosine * base + np.sqrt(1 - cosine**2) * noise / np.linalg.norm(noise, axis=1, keepdims=True)


@pytest.mark.parametrize("rotations", [1, 2, 3])
def test_recall_of_pairs_near_the_threshold(rotations):
    draw = np.random.default_rng(rotations)
    one = draw.normal(size=(3000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    two = np.concatenate([noisy(draw, v, 0.951, 1) for v in one])
    (s1, k1), (s2, k2) = (embeddings.hash_vectors(v, rotations, 16 * 3 ** max(0, rotations - 2)) for v in (one, two))
    met = (k1 == k2[:, :1]).any(axis=1) | (k2 == k1[:, :1]).any(axis=1)
    close = np.bitwise_count((s1 ^ s2).view(np.uint64)) <= embeddings.SKETCH_BITS
    assert (met & close).mean() > 0.92


@pytest.mark.parametrize("cell", [4096, 20])
def test_links_and_groups_equal_brute_force(spark, scratch, monkeypatch, cell):
    monkeypatch.setattr(embeddings, "CELL", cell)
    draw = np.random.default_rng(5)
    base = draw.normal(size=(40, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    vectors = [*base, *noisy(draw, base[0], 0.995, 60), *(noisy(draw, b, 0.99, 1)[0] for b in base[:20])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(200 + i, rows[3][1]) for i in range(30)] + [(300, [2 * x for x in rows[5][1]]), (3, rows[3][1])]
    rows += [(400, None), (401, []), (402, [0.0] * 64), (403, [None] + [1.0] * 63), (404, [float("nan")] * 64), (405, [float("inf")] + [1.0] * 63)]
    rows += [(410, [1.0, 2.0]), (411, [2.0, 4.001]), (412, rows[7][1][:63]), (413, [1e300] * 64), (414, [1e-300] * 64)]
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], COLUMNS).repartition(7)
    found = embeddings.near_duplicate_vectors(table, scratch, rotations=2).collect()
    want = brute_force([(i, None if v is None else [x / 1e300 if x and x > 1e200 else x * 1e300 if x and 0 < x < 1e-200 else x for x in v]) for i, v in rows])
    assert sorted(tuple(r) for r in found) == sorted(want)
    assert embeddings.near_duplicate_vectors(table.limit(0), scratch).count() == 0
