"""Benchmark passages, URL rules and the source mix against plain Python, and what language models calibrate on. All texts and URLs are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from filingscope.llm import decontamination, language_id, source_mix, url_filter

PASSAGE_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text):
    return PASSAGE_WORDS.findall((text or "").translate(SMALL))


def test_passages_match_a_search_at_every_word(spark):
    rng = random.Random(8)
    items = [(i, " ".join(rng.choices("abcdé", k=rng.choice((0, 2, 4, 13, 14, 30))))) for i in range(25)] + [(99, None), (100, "?!")]
    texts = [None, "", "...", "a"]
    for _ in range(120):
        parts = [" ".join(rng.choices("abcdeé", k=rng.randint(0, 40)))]
        for _, text in rng.sample(items[:25], rng.randint(0, 2)):
            words = (text or "").upper().split()
            parts += [rng.choice((" ", ", ", "\n-")).join(words[rng.randint(0, 3) :]), " ".join(rng.choices("xyz", k=rng.randint(0, 60)))]
        texts.append(rng.choice((" ", "; ")).join(parts))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.find_passages(docs, benchmark).collect()}
    assert len(found) == len(texts)
    contaminated = 0
    for doc, text in enumerate(texts):
        words, hit, names = _words(text), set(), set()
        for item, other in items:
            whole = _words(other)
            for k in range(max(1, len(whole) - 12) if whole else 0):
                window = whole[k : k + 13]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        names.add(str(item))
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        bad = bool(hit) and 20 * len(hit) >= len(words)
        contaminated += bad
        r = found[doc]
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) == (len(words), len(hit), len(names), digest, bad)
    assert 0 < contaminated < len(texts)


def test_url_rules_match_plain_python(spark):
    rng = random.Random(9)
    hosts = ["example.org", "a.example.org", "notexample.org", "ORG", "x.com", "com", "x.net", "", "example.org.x.net", "x.com:80"]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/12?x=/es/", "/fr/a#b", "/de/", "?q=/de/", "#/fr/", "/FR/"]
    urls = [f"{rng.choice(('http', 'HTTPS', ''))}://{h}{p}" for h in hosts for p in paths] + [None, "", "example.org/es/", "a://b://c.org/"]
    rules = [url_filter.Rule(*x) for x in (("allow", "org"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/"))]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in url_filter.ruled(pages, rules).collect():
        url = urls[r["page_id"]] or ""
        rest = url.split("://", 1)[1] if "://" in url else ""
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = host.translate(SMALL)
        fits = [x for x in rules if f".{host}".endswith(f".{x.host}") and path.startswith(x.path)]
        best = max(fits, key=lambda x: len(x.text), default=None)
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, best and best.text, best and best.verdict), url


def test_a_mix_meets_the_targets_that_plain_water_filling_gives(spark):
    rng = random.Random(10)
    rows = [(i, " ".join("w" * rng.randint(0, 40)), rng.choice(("a", "b", "b", "b", "c", "é", None))) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes: dict = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    names = [*sorted(x for x in sizes if x is not None), None]
    weights = {x: (3, 1, 2)[i % 3] for i, x in enumerate(names)}
    want, left, free = {}, 1.5 * sum(sizes.values()), list(names)
    while free:
        share = left / sum(weights[x] for x in free)
        full = [x for x in free if share * weights[x] > 2 * sizes[x]]
        want |= {x: 2 * sizes[x] for x in full} if full else {x: share * weights[x] for x in free}
        left -= sum(2 * sizes[x] for x in full)
        free = [x for x in free if x not in full] if full else []
    mix = source_mix.mix(docs, lambda found: [weights[x] for x in found]).join(docs.select("doc_id", "source"), "doc_id")
    assert mix.where("taken > 2 * size or taken < 0").count() == 0
    for r in mix.groupBy("source").agg(F.first("target").alias("target"), F.first("source_size").alias("size"), F.sum("taken").alias("taken")).collect():
        assert r["size"] == sizes[r["source"]] and abs(r["target"] - want[r["source"]]) < 1e-6 * want[r["source"]]
        assert abs(r["taken"] - r["target"]) <= 0.03 * r["target"]


def test_a_text_and_its_words_are_never_on_both_sides_of_the_calibration(spark):
    rng = random.Random(11)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(9)) for _ in range(60)]
    docs = spark.createDataFrame([("aa", x) for x in texts for _ in range(3)], "lang string, text string").repartition(4)
    rows = docs.mapInArrow(language_id._counted(1 << 10), "lang string, held boolean, ids binary, shares binary").collect()
    rows = {(r["held"], frozenset(np.frombuffer(r["ids"], np.int32).tolist())) for r in rows}
    within = [(a, b) for a, x in rows for b, y in rows if x < y]  # words and the text they were taken from
    assert len(within) >= 50 and all(a == b for a, b in within) and {a for a, _ in within} == {True, False}
    assert len({ids for _, ids in rows}) == len(rows)
