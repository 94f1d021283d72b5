"""The document jobs on small made-up rows: answers worked out in plain Python, and odd rows in every job.

All texts, names, numbers and URLs here are made up for the tests.
"""

from __future__ import annotations

import collections
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from filingscope.llm import (
    decontamination, hidden_states, language_id, near_duplicates, pseudonyms, quality_rules, source_mix, training_order,
    url_filter, web_quality,
)
from filingscope.llm.rows import in_fold, word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, score double, verdict string, n_words string, size int, band int"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _text(rng: random.Random, lang: str, n: int) -> str:
    parts = {"aa": ("tak", "mur", "el", "osh", "bin"), "bb": ("wyr", "gle", "up", "ith", "dro")}[lang]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng, out = random.Random(5), []
    for i in range(120):
        lang = ("aa", "bb")[i % 2]
        out.append((i, _text(rng, lang, rng.randint(12, 60)), lang, f"s{i % 4}"))
    base = out[0][1].split()
    out += [(200 + k, " ".join([*base[:k], "changed", *base[k + 1 :]]), "aa", "s0") for k in range(5)]
    out += [(300, None, None, None), (301, "", "aa", None), (302, " \n\t", "bb", "s1"), (303, "### 123 ###", None, "s1")]
    out += [(304, out[1][1], "bb", "s9"), (304, out[1][1], "bb", "s9"), (None, "a row without a number", "aa", "s2")]
    out += [(305, _text(rng, "aa", 30_000), "aa", "s3"), (306, "one", "aa", "s3"), (307, "ONE", "aa", "s3")]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with further columns, named like columns that the jobs make."""
    return spark.createDataFrame([(*r, 0.5, "x", "y", 1, 2) for r in rows], SCHEMA).repartition(3)


def _weights(names):
    return [(3, 1, 2)[i % 3] for i in range(len(names))]


def _labels(docs):
    return docs.selectExpr("doc_id", "cast(doc_id % 5 <> 0 as int) as quality")


def _benchmark(docs):
    return docs.selectExpr("doc_id as item_id", "text").where("item_id in (3, 300, 301, 306)")


JOBS = {
    "language": lambda d: language_id.identify(d, language_id.train(d)),
    "outliers": lambda d: quality_rules.reject_outliers(d),
    "mix": lambda d: source_mix.mix(d, _weights),
    "pseudonyms": lambda d: pseudonyms.pseudonymise(d, "k"),
    "passages": lambda d: decontamination.find_passages(d, _benchmark(d)),
    "quality": lambda d: web_quality.score_quality(d, web_quality.train(d, _labels(d))),
    "states": lambda d: hidden_states.score(d, ~in_fold(7, 2), rounds=2),
    "duplicates": lambda d: near_duplicates.near_duplicates(d),
}


@pytest.mark.parametrize("job", JOBS)
def test_every_row_comes_back_once(docs, rows, job):
    found = JOBS[job](docs).collect()
    count = collections.Counter(r["doc_id"] for r in found)
    assert count == collections.Counter(r[0] for r in rows)


@pytest.mark.parametrize("job", JOBS)
def test_an_empty_table_gives_an_empty_result(docs, job):
    assert JOBS[job](docs.limit(0)).collect() == []


def test_languages_are_told_apart_and_text_without_letters_is_not_named(docs):
    model = language_id.train(docs, ~in_fold(4, 2))
    found = {r["doc_id"]: r for r in language_id.identify(docs, model).collect()}
    assert all(found[i]["lang_pred"] == ("aa", "bb")[i % 2] for i in range(120))
    assert [found[i]["lang_pred"] for i in (300, 301, 302, 303)] == ["und"] * 4
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_text_counts_match_plain_python(spark):
    rng = random.Random(3)
    texts = ["a b c d e a b c d e", "x", None, "", "same line\nsame line\n \n \nother", "#a $b <c> & d|e %"]
    texts += [" ".join(rng.choices("abc", k=rng.randint(1, 40))) + "\n" + "é z" * rng.randint(0, 9) for _ in range(60)]
    table = spark.createDataFrame([(i, t, "l", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    for r in quality_rules.text_counts(table).collect():
        text = texts[r["doc_id"]] or ""
        words, seen, lines = WORDS.findall(text), set(), 0
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        count, covered = collections.Counter(windows), set()
        for i, w in enumerate(windows):
            covered |= set(range(i, i + 5)) if count[w] > 1 else set()
        for line in text.split("\n"):
            lines += bool(WORDS.search(line)) and line in seen
            seen.add(line)
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(covered))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want


def test_outliers_of_a_stratum_are_rejected(spark):
    rng = random.Random(1)
    rows = [(i, _text(rng, "aa", rng.randint(30, 90)), "aa", "s") for i in range(300)]
    rows += [(1000 + i, " ".join(w + "###" for w in _text(rng, "aa", 60).split()), "aa", "s") for i in range(30)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r["doc_id"] for r in quality_rules.reject_outliers(table).collect() if r["kept"]}
    assert kept == set(range(300))


def test_texts_with_a_sign_after_every_word_are_rejected(spark):
    """The broken texts are made up for this test; a single sign in an ordinary text is no fault."""
    rng = random.Random(2)
    rows = [(i, _text(rng, "aa", rng.randint(100, 300)) + " &" * (i == 7), "aa", "s") for i in range(300)]
    rows += [(1000 + i, " | ".join(_text(rng, "aa", 80).split()), "aa", "s") for i in range(30)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r["doc_id"] for r in quality_rules.reject_outliers(table).collect() if r["kept"]}
    assert kept == set(range(300))


def test_near_duplicates_match_brute_force(docs, rows):
    for width, percent in ((5, 80), (3, 85)):
        sets = {}
        for doc, text, *_ in rows:
            words = WORDS.findall((text or "").translate(SMALL))
            sets[doc] = frozenset(tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))) if words else frozenset()
        numbered = sorted(x for x in sets if x is not None)
        group = {x: x for x in numbered}
        for _ in numbered:
            before = dict(group)
            for a in numbered:
                for b in numbered:
                    both = len(sets[a] & sets[b])
                    if both and 100 * both >= percent * len(sets[a] | sets[b]):
                        group[a] = group[b] = min(group[a], group[b])
            if group == before:
                break
        found = near_duplicates.near_duplicates(docs, width, percent).where("doc_id is not null").collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {x: (len(sets[x]), group[x]) for x in numbered}
        assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_large_buckets_lose_no_link(spark):
    """Copies of one made-up text, each changed in a window that moves on: neighbours are linked, far ones are not."""
    rng = random.Random(3)
    base, texts = _text(rng, "aa", 100).split(), []
    for k in range(60):
        words = list(base)
        start = k // 2 + k // 20 * 5
        for i in range(start, start + 9):
            words[i] = f"w{i}" if k % 2 else f"v{i}"
        texts.append(words)
    sets = [{tuple(x[i : i + 3]) for i in range(len(x) - 2)} for x in texts]
    group = list(range(60))
    for a in range(60):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert 1 < len(set(group)) < 60
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs, 3, 85, bands=32, rows=2, small=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(group))
    members = docs.selectExpr("0L as band", "doc_id", "98L as n_shingles")
    apart = spark.createDataFrame([], "node long, component long")
    links = near_duplicates.links_across(members, apart, docs, 3, 85, block=500)
    linked = {r["node"]: r["component"] for r in near_duplicates.connected(links).collect()}
    assert [linked.get(i, i) for i in range(60)] == group


def test_similar_sets_agree_in_as_many_ranks_as_their_similarity():
    rng = np.random.default_rng(2)
    common, own = rng.integers(0, 2**63, 80, dtype=np.uint64), rng.integers(0, 2**63, (2, 20), dtype=np.uint64)
    agree = []
    for salt in range(40):
        sets = [np.sort(np.concatenate([common, x]) + np.uint64(salt)) for x in own]
        a, b = near_duplicates.super_min_hash(np.concatenate(sets), np.array([0, 100, 200]), 64)
        agree.append((a == b).mean())
    assert abs(np.mean(agree) - 80 / 120) < 0.03


def test_a_mix_meets_its_targets_and_repeats(docs, rows):
    found = source_mix.mix(docs, _weights).collect()
    assert sorted(map(str, found)) == sorted(map(str, source_mix.mix(docs.repartition(2), _weights).collect()))
    assert all(r["taken"] <= 2 * r["size"] for r in found)
    wanted = source_mix.targets({"a": 10, "b": 100, None: 100}, {"a": 3, "b": 1, None: 2}, 210)
    assert wanted == {"a": 20.0, "b": pytest.approx(190 / 3), None: pytest.approx(380 / 3)}
    rng = random.Random(2)
    even = [(i, "w " * rng.randint(20, 400), "l", f"s{i % 3}") for i in range(600)]
    table = docs.sparkSession.createDataFrame(even, "doc_id long, text string, lang string, source string")
    sums, due = collections.Counter(), {}
    for r in source_mix.mix(table, _weights).collect():
        sums[r["doc_id"] % 3] += r["taken"]
        due[r["doc_id"] % 3] = r["target"]
    assert all(abs(sums[s] - due[s]) < 0.005 * due[s] for s in due)
    again = source_mix.mixed_documents(docs, _weights)
    assert again.columns == docs.columns and again.count() == sum(r["copies"] for r in found)


def test_pseudonyms_keep_formats_and_link_equal_values(spark):
    texts = ["Card 4111111111111111, again 4111 1111 1111 1111; order 4111111111111112.", "mail ann.lee7@example.org or +1 (212) 555-0123",
             "born 1980-02-29, from 192.0.2.17, not 2001-02-30 and not 300.1.1.1", 'password = "abc123def456"', "4111111111111111", "nothing, 12 apples", None]
    found = [r["text"] for r in pseudonyms.pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").orderBy("doc_id").collect()]
    first = re.match(r"Card (\d{16}), again ([\d ]{19}); order 4111111111111112\.$", found[0])
    assert first[1] == first[2].replace(" ", "") == found[4] != "4111111111111111"
    digits = [int(c) for c in reversed(found[4])]
    assert sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0
    assert re.fullmatch(r"mail [a-z]{3}\.[a-z]{3}\d@example\.org or \+1 \(\d{3}\) \d{3}-\d{4}", found[1]) and "ann.lee7" not in found[1]
    assert re.fullmatch(r"born (19|20)\d\d-\d\d-\d\d, from [\d.]+, not 2001-02-30 and not 300\.1\.1\.1", found[2]) and "1980-02-29" not in found[2]
    assert re.fullmatch(r'password = "[a-f]{3}\d{3}[a-f]{3}\d{3}"', found[3]) and found[5:] == texts[5:]


def test_pseudonyms_of_dates_phones_and_cards_in_other_forms(spark):
    """All values are made up for this test."""
    forms = {
        "31.12.1980": r"\d\d\.\d\d\.(19|20)\d\d", "31/12/1980": r"\d\d/\d\d/(19|20)\d\d", "1.2.1980": r"\d\d?\.\d\d?\.(19|20)\d\d",
        "12/31/1980": r"(0[1-9]|1[0-2])/\d\d/(19|20)\d\d", "+49 30 1234567": r"\+49 \d\d \d{7}", "+34 612 345 678": r"\+34 \d{3} \d{3} \d{3}",
        "+33 (0)1 23 45 67 89": None, "01 23 45 67 89": r"0\d \d\d \d\d \d\d \d\d", "+491701234567": r"\+49\d{10}",
        "3782 822463 10005": r"\d{4} \d{6} \d{5}",
    }
    clean = ["31.2.1980", "version 1.2.3", "1/2", "12 345 678", "0.12.34", "3782 822463 10006", "+1 2 3", "666-12-1234"]
    texts = [f"so {x}, then" for x in [*forms, *clean]]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r["text"] for r in pseudonyms.pseudonymise(table, "k").orderBy("doc_id").collect()]
    for (value, form), text in zip(forms.items(), found):
        if form:
            assert re.fullmatch(f"so {form}, then", text) and value not in text, (value, text)
    assert found[len(forms) :] == texts[len(forms) :]
    same = spark.createDataFrame([(0, "1980-12-31"), (1, "31.12.1980")], "doc_id long, text string")
    a, b = (r["text"] for r in pseudonyms.pseudonymise(same, "k").orderBy("doc_id").collect())
    assert a.split("-") == b.split(".")[::-1]


def test_security_numbers_stay_valid_and_apart(spark):
    """The numbers are made up: every 40th area, with the edges of each part."""
    values = [f"{a:03d}-{g:02d}-{n:04d}" for a in (1, 665, 667, 899, *range(40, 640, 40)) for g in (1, 50, 99) for n in (1, 1234, 9999)]
    table = spark.createDataFrame(list(enumerate(values)), "doc_id long, text string")
    found = [r["text"] for r in pseudonyms.pseudonymise(table, "k").collect()]
    assert all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", x) for x in found)
    assert len(set(found)) == len(values) and len(set(found) & set(values)) < 5


def test_another_key_gives_other_pseudonyms(spark):
    table = spark.createDataFrame([(0, "4111111111111111")], "doc_id long, text string")
    assert len({pseudonyms.pseudonymise(table, k).first()["text"] for k in ("a", "b", "a")}) == 2
    assert pseudonyms.configured_key(spark) != pseudonyms.configured_key(spark)
    spark.conf.set(pseudonyms.KEY_SETTING, "made up for the test")
    assert pseudonyms.configured_key(spark) == "made up for the test"
    spark.conf.unset(pseudonyms.KEY_SETTING)


def test_benchmark_passages_are_found_where_they_stand(spark):
    item = " ".join(f"w{i}" for i in range(20))
    texts = ["É, W3 w4-w5; " + " ".join(f"w{i}" for i in range(6, 16)) + " end", "w1 w2 w3", "Only THIS!", None, "x " * 400 + item]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "only this"), (9, None), (None, "")], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.find_passages(table, items).collect()}
    assert [(found[i]["n_hit"], found[i]["n_items"], found[i]["contaminated"]) for i in range(5)] == [
        (13, 1, True), (0, 0, False), (2, 1, True), (0, 0, False), (20, 1, False)]
    span = found[0]["spans"][0]
    assert texts[0][span["start"] : span["end"]] == texts[0][3:-4]


def test_quality_is_learned_from_good_and_unlabelled_text(spark):
    rng = random.Random(4)
    rows = [(i, _text(rng, "aa", 40) if i % 4 else " ".join(w.upper() + "!!" for w in _text(rng, "aa", 40).split())) for i in range(800)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 800, 3)], "doc_id long, quality int")
    found = web_quality.score_quality(table, web_quality.train(table, labels, ~in_fold(3, 1))).collect()
    assert sum(r["predicted"] == (r["doc_id"] % 4 > 0) for r in found) >= 790


def test_likelihoods_match_plain_recursions(docs, rows):
    found = {r["doc_id"]: r for r in hidden_states.score(docs, ~in_fold(7, 2), rounds=2).collect()}
    import zlib

    tokens = [(d, [*WORDS.findall((t or "").translate(SMALL)), "\n"]) for d, t, *_ in rows]
    count = collections.Counter(w for d, x in tokens if d is None or zlib.crc32(str(d).encode()) % 7 != 2 for w in x)
    n = sum(count.values())
    for d, x in tokens:
        base = sum(math.log10((count[w] + 1) / (n + len(count) + 1)) for w in x)
        r = found[d]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(x), sum(w in count for w in x), n)
        assert r["base_score"] == pytest.approx(base, rel=1e-9)
    rng = np.random.default_rng(1)
    emit = rng.random((6, 3))
    model = hidden_states.WordModel(*[np.zeros(0)] * 2, 0, 0, 0, np.zeros(0), np.array([0.5, 0.3, 0.2]), np.full((3, 3), 1 / 3), emit / emit.sum(0))
    symbols, at = np.array([0, 3, 5, 5, 1, 2, 2, 5]), np.array([0, 3, 4, 8])
    for got, a, b in zip(hidden_states.forward(model, symbols, at), at, at[1:]):
        paths = [model.start * model.emit[symbols[a]]]
        for s in symbols[a + 1 : b]:
            paths.append(paths[-1] @ model.follow * model.emit[s])
        assert got == pytest.approx(math.log10(paths[-1].sum()))
    starts, follows, emits = hidden_states.expected(model, symbols, at)
    assert (starts.sum(), follows.sum(), emits.sum()) == (pytest.approx(3), pytest.approx(5), pytest.approx(8))


def test_states_are_found_from_all_texts(spark, monkeypatch):
    read = []

    def step(texts, model):
        kind = np.min_scalar_type(len(model.emit) - 1)
        read.append(sorted(tuple(model.words[np.frombuffer(r[0], kind)[:-1]]) for r in texts.collect()))
        return model

    monkeypatch.setattr(hidden_states, "_step", step)
    for n in (8000, 100):
        read.clear()
        hidden_states.train(spark.range(n).selectExpr("id as doc_id", "concat('text ', id) as text"), rounds=4)
        words = word_hashes(pa.array([f"text {i}" for i in range(n)]))[0]
        whole = sorted(map(tuple, words.reshape(n, 2)))
        assert len(read) == 5 and all(x == whole for x in read)


def test_expected_counts_match_a_plain_recursion_however_texts_are_cut():
    rng = np.random.default_rng(5)
    emit = rng.random((7, 3)) ** 4
    model = hidden_states.WordModel(*[np.zeros(0)] * 2, 0, 0, 0, np.zeros(0), np.array([0.6, 0.3, 0.1]), rng.dirichlet([0.3] * 3, 3), emit / emit.sum(0))
    at = np.cumsum([0, 1, 23, 5, 4, 60, 8, 9])
    symbols = rng.integers(0, 7, at[-1])
    starts, follows, emits = np.zeros(3), np.zeros((3, 3)), np.zeros((7, 3))
    for a, b in zip(at, at[1:]):
        text, ahead, back = symbols[a:b], [model.start * model.emit[symbols[a]]], [np.ones(3)]
        for s in text[1:]:
            ahead.append(ahead[-1] @ model.follow * model.emit[s])
        for s in text[:0:-1]:
            back.insert(0, model.follow @ (model.emit[s] * back[0]))
        whole = ahead[-1].sum()
        starts += ahead[0] * back[0] / whole
        for t, s in enumerate(text):
            emits[s] += ahead[t] * back[t] / whole
            if t:
                follows += np.outer(ahead[t - 1], model.emit[s] * back[t]) * model.follow / whole
    for piece in (1, 4, 1000):
        for got, right in zip(hidden_states.expected(model, symbols, at, piece), (starts, follows, emits)):
            assert got == pytest.approx(right, rel=1e-4, abs=1e-5)


def test_the_longest_url_rule_decides_and_the_model_the_rest(spark):
    urls = ["http://A.Example.org/es/1?x", "https://example.org/en/19#t", "http://notexample.org/es/1", "http://x.com/de/2", "http://example.org", None, "no url", "http://x.net/de/3", "http://x.net/fr/3"]
    urls += [f"http://h{i}.com/{'de' if i % 2 else 'fr'}/{i}" for i in range(200)]
    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rule = url_filter.Rule
    rules = [rule("allow", "org"), rule("block", "example.org", "/es/"), rule("block", "example.org", "/en/1"), rule("allow", "com", "/fr/"), rule("block", "com", "/de/")]
    found = {r["page_id"]: r for r in url_filter.judge(pages, rules, url_filter.train(url_filter.ruled(pages, rules))).collect()}
    assert [(found[i]["rule"], found[i]["verdict"]) for i in range(4)] == [("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow"), ("com/de/", "block")]
    assert [(found[i]["host"], found[i]["path"], found[i]["rule"]) for i in (0, 4, 5, 6)] == [("a.example.org", "/es/1", "example.org/es/"), ("example.org", "", None), ("", "", None), ("", "", None)]
    assert (found[7]["verdict"], found[8]["verdict"]) == ("block", "allow")
    assert url_filter.judge(pages.limit(0), rules, url_filter.train(url_filter.ruled(pages.limit(0), rules))).count() == 0


def test_shards_hold_every_document_and_can_be_read_from_anywhere(docs, rows):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    found = training_order.write_shards(docs, 1, length=64, shard_docs=50).orderBy("slot").collect()
    assert [r["slot"] for r in found] == list(range(len(found))) and len({r["shard"] for r in found}) == 3
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        encoding = training_order._encoding(file.read())
    whole = {f: training_order.read_sequences(f, length=64) for f in {r["file"] for r in found}}
    joined = [whole[r["file"]][r["byte_offset"] // r["n_bytes"]] for r in sorted(found, key=lambda r: r["origin"])]
    tokens = np.concatenate(joined)
    texts = [encoding.decode(x[:-1].tolist()) for x in np.split(tokens, np.flatnonzero(tokens == 50256) + 1)[:-1]]
    want = collections.Counter(r[1] for r in rows if r[1])
    assert collections.Counter(x for x in texts if x) == want
    some = found[len(found) // 2]
    one = training_order.read_sequences(some["file"], some["byte_offset"] // some["n_bytes"], 1, 64)
    assert (one[0] == whole[some["file"]][some["byte_offset"] // some["n_bytes"]]).all()
    again = training_order.write_shards(docs.repartition(2), 1, length=64, shard_docs=50).orderBy("slot").collect()
    assert [r["crc32"] for r in again] == [r["crc32"] for r in found]
    assert training_order.write_shards(docs.limit(0), 1).count() == 0


def test_sequences_of_a_document_and_copies_part_wherever_they_are_stored(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rows = [(i, _text(random.Random(i), "aa", 20)) for i in range(60)]
    long = [(99, _text(random.Random(99), "bb", 2000))]
    orders = [rows + rows + long, [x for r in rows for x in (r, r)] + long]
    found = [training_order.write_shards(spark.createDataFrame(x, "doc_id long, text string").coalesce(1), 5, length=64).orderBy("slot").collect() for x in orders]
    assert [r["crc32"] for r in found[0]] == [r["crc32"] for r in found[1]]
    assert all(len(set(r["doc_ids"])) == len(r["doc_ids"]) for r in found[0])
    origins = [r["origin"] for r in found[0]]
    assert sum(b == a + 1 for a, b in zip(origins, origins[1:])) < len(origins) / 10


def test_very_long_blanks_are_written_whole(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    text = "a" + " " * 1_500_000 + "b"
    found = training_order.write_shards(spark.createDataFrame([(1, text)], "doc_id long, text string"), 1).orderBy("origin").collect()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        encoding = training_order._encoding(file.read())
    tokens = np.concatenate([training_order.read_sequences(r["file"], r["byte_offset"] // r["n_bytes"], 1)[0] for r in found])
    assert encoding.decode(tokens[: int(np.argmax(tokens == 50256))].tolist()) == text


def test_places_are_a_permutation():
    for size in (1, 2, 5, 1000, 4097):
        assert sorted(training_order.permuted(np.arange(size), size, 9).tolist()) == list(range(size))
