"""The shingle join against comparing every pair of documents. All texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from filingscope.llm.shingle_join import join_similar

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _set(text, width):
    small = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = WORDS.findall(small)
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _plain(rows, width, percent):
    """Components by comparing all pairs, as (doc_id, n_shingles, component_id)."""
    sets, part = [_set(t, width) for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and part[i] != part[j]:
                old, new = part[i], part[j]
                part = [new if p == old else p for p in part]
    name = {p: min((i for (i, _), q in zip(rows, part) if q == p and i is not None), default=None) for p in part}
    return sorted(((i, len(s), name[p]) for (i, _), s, p in zip(rows, sets, part)), key=str)


def _changed(rng, words, most):
    words = list(words)
    for _ in range(rng.randint(0, most)):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def _rows(seed):
    rng = random.Random(seed)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage, rows = fresh(40), []
    for _ in range(25):  # groups of near copies around the threshold, some of them with a shared passage
        base = fresh(rng.choice([6, 12, 60, 150])) + (passage if rng.random() < 0.4 else [])
        rows += [_changed(rng, base, len(base) // 25 + 1) for _ in range(rng.randint(1, 7))]
    rows += [" ".join(fresh(rng.randint(5, 30)) + passage) for _ in range(40)]
    star = fresh(80)  # each is near the first one, but not near the others
    rows += [" ".join(star)] + [_changed(rng, star, 2) for _ in range(60)]
    rows += [None, "", " \n", "one", "ONE", "a b", "A\tb", "a b c", "a b c d e", "é É", "É É"] + rows[:9]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("seed, block", [(1, 1 << 19), (2, 300)])
def test_components_equal_comparing_all_pairs(spark, seed, block):
    rows = _rows(seed)
    table = spark.createDataFrame([(*r, 3, "x") for r in rows], "doc_id long, text string, row int, component_id string")
    found = join_similar(table.repartition(3), block=block).collect()
    assert sorted((tuple(r) for r in found), key=str) == _plain(rows, 5, 80)


def test_rows_without_an_id_or_with_a_repeated_one_come_back(spark):
    text = "one two three four five six seven"
    rows = [(None, text), (4, text), (4, "something else entirely"), (4, text), (9, "something else entirely"), (None, "alone"), (3, None)]
    found = join_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((tuple(r) for r in found), key=str) == _plain(rows, 5, 80)


def test_an_empty_table_gives_no_rows(spark):
    assert join_similar(spark.createDataFrame([], "doc_id long, text string")).collect() == []
