"""Signature search against scoring every document in plain Python. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from filingscope.llm.signature_search import search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERMS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def _plain(docs, items, k):
    held = [(i, Counter(_terms(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    n, length = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(_terms(text))
    out = []
    for item, terms in asked.items():
        scores = []
        for i, c in held:
            m = 50 + (50 * sum(c.values()) * n) // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if t in c)
            scores += [(-score, i is None, i or 0)] if score > 0 else []
        out += [(item, r + 1, None if none else i, -s) for r, (s, none, i) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


def _rows(seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgéñ", k=rng.randint(1, 4))) for _ in range(300)]
    draw = lambda n: " ".join(words[min(int(rng.expovariate(0.02)), 299)].upper() if rng.random() < 0.1 else words[min(int(rng.expovariate(0.02)), 299)] for _ in range(n))
    docs = [draw(rng.choice([1, 4, 30, 30, 200])) for _ in range(250)] + [draw(9000), None, "", "#!", "É é_é-1"]
    docs += [docs[3]] * 40 + ["one term only"] * 3  # many equal scores
    rng.shuffle(docs)
    items = [draw(rng.randint(1, 25)) for _ in range(12)] + [docs[3], "one", None, "", "unheardof", "term-ONLY term"]
    return list(enumerate(docs)), list(enumerate(items))


@pytest.mark.parametrize("seed, k, part", [(1, 10, 1 << 21), (2, 50, 200)])
def test_ranking_equals_scoring_everything(spark, seed, k, part):
    docs, items = _rows(seed)
    docs, items = docs + [(None, docs[5][1]), (3, docs[5][1])], items + [(2, items[0][1]), (None, items[1][1])]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, rank int, item_id string").repartition(3)
    asked = spark.createDataFrame([(*i, "y") for i in items], "item_id long, text string, doc_id string")
    found = search(table, asked, k=k, part=part).collect()
    assert sorted((tuple(r) for r in found), key=str) == _plain(docs, items, k)


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert search(docs.limit(0), items).collect() == []
    assert search(docs, items.limit(0)).collect() == []
