"""Centroid clustering against comparing every vector with every centroid. All vectors are made up."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from filingscope.llm.centroids import cluster


def _plain(rows, k, rounds, size):
    """Every vector against every centroid, in Python integers."""
    ok = lambda v: v is not None and len(v) == size and all(x is not None and math.isfinite(x) and abs(x) < 2**18 for x in v)
    kept = [(i, tuple(math.floor(256 * x) for x in v)) for i, v in rows if ok(v)]
    sha = lambda i: (i is None, hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centres = [v for _, v in sorted(kept, key=lambda r: (sha(r[0]), r[1]))[:k]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((apart(v, c), j) for j, c in enumerate(centres))
    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in kept]
        for j in set(own):
            mine = [v for (_, v), o in zip(kept, own) if o == j]
            centres[j] = tuple(sum(x) // len(mine) for x in zip(*mine))
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    per = {j: sum(d for _, o, d in found if o == j) for j in range(len(centres))}
    name = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted(((i, j, d, per[j], sum(per.values()), name[j]) for i, j, d in found), key=str)


def _rows(rng, n, size):
    spots = [[rng.gauss(0, 0.5) for _ in range(size)] for _ in range(7)]
    rows = [(i, [x + rng.gauss(0, rng.choice([0.02, 0.3])) for x in rng.choice(spots)]) for i in range(n)]
    rows += [(n + i, [rng.choice([0.0, 0.5, -0.5]) for _ in range(size)]) for i in range(60)]  # many ties
    rows += [(500 + i, list(rows[3][1])) for i in range(20)] + [(7, list(rows[9][1])), (None, list(rows[8][1]))]
    odd = [None, [], [0.1] * (size - 1), [0.1] * (size + 1), [None] * size, [math.nan] * size, [math.inf] * size, [3e5] * size]
    return rows + [(900 + i, v) for i, v in enumerate(odd)]


@pytest.mark.parametrize("size, k, rounds", [(3, 12, 5), (8, 9, 4), (2, 1, 2), (3, 500, 2)])
def test_clusters_equal_a_full_comparison(spark, size, k, rounds):
    rows = _rows(random.Random(size * k), 300, size)
    table = spark.createDataFrame([(*r, 4, "x") for r in rows], "vec_id long, embedding array<float>, cluster int, vector string")
    rows = [(r["vec_id"], r["embedding"]) for r in table.collect()]  # as stored in single precision
    found = cluster(table.repartition(3), k=k, rounds=rounds, size=size).collect()
    assert sorted((tuple(r) for r in found), key=str) == _plain(rows, k, rounds, size)


def test_a_table_without_usable_vectors_gives_no_rows(spark):
    table = spark.createDataFrame([(1, None), (2, [0.5])], "vec_id long, embedding array<float>")
    assert cluster(table).collect() == []
