"""The corpus pipeline on small made-up tables, with missing and repeated ids."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline


def _text(rng, n):
    return " ".join("".join(rng.choices("abcdefghijk", k=5)) for _ in range(n))


def _tables(spark, folder, docs):
    rng = random.Random(1)
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, row long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(5)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, _text(rng, 30))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_one_row_of_each_group_stays_whatever_the_ids(spark, scratch_dir):
    rng = random.Random(2)
    copy, alone = _text(rng, 50), [_text(rng, 50) for _ in range(6)]
    rows = [(1, copy), (1, copy), (1, alone[0]), (2, copy + " more"), (None, copy), (None, alone[1]), (2, alone[2]), (3, alone[3]), (4, None), (4, "")]
    docs = _tables(spark, scratch_dir, [(i, t, "aa", "s", 7) for i, t in rows])
    kept = corpus_pipeline.one_of_each(spark, docs, scratch_dir)
    assert kept.schema == docs.schema
    texts = Counter(r["text"] for r in kept.collect())
    assert sum(n for t, n in texts.items() if t and t.startswith(copy)) == 1
    assert all(texts[t] == 1 for t in [*alone[:4], None, ""])


def test_benchmark_text_goes_and_rows_with_the_same_id_stay(spark, scratch_dir):
    passage = _text(random.Random(1), 30)
    rows = [(1, f"before {passage} after"), (1, "something else"), (None, passage), (None, "a clean one"), (2, None)]
    docs = _tables(spark, scratch_dir, [(i, t, "aa", "s", 7) for i, t in rows])
    kept = corpus_pipeline.without_benchmarks(spark, docs, scratch_dir).collect()
    assert sorted((r["text"] or "" for r in kept)) == ["", "a clean one", "something else"]


def test_every_stage_takes_an_empty_table(spark, scratch_dir):
    docs = _tables(spark, scratch_dir, [])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, scratch_dir)
        assert (found.columns, found.count()) == (docs.columns, 0), name
