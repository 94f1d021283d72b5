"""From a table of web documents to token shards in training order.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame; run() stores every stage's result as
Parquet in the shared checkpoint folder and reads it again for the next one. All stages but the last return the
columns of documents. An empty table passes through all stages.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingscope.llm import decontamination, near_duplicates, source_mix, training_order, web_quality
from filingscope.llm.queries import mix_weights
from filingscope.llm.rows import light, shared_folder, stored, with_row_key


def good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model, trained on labelled and unlabelled ones, does not reject."""
    model = web_quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return web_quality.keep_good(docs, model)


def _without(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of docs but for those whose doc_id judge gives back; it sees every row under an id of its own."""
    rows = with_row_key(docs.select("doc_id", "text", F.struct("*").alias("whole")), "whole")
    extra = stored(judge(rows.select(F.col("row").alias("doc_id"), "text")).select(F.col("doc_id").alias("row")))
    return rows.join(light(extra), "row", "left_anti").select("whole.*")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, a similarity of 0.8 or more.

    Texts without words are no duplicates and all stay. Rows count one by one, whatever their doc_id.
    """
    return _without(docs, lambda rows: near_duplicates.near_duplicates(rows).where("not kept"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth is text of the benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _without(docs, lambda rows: decontamination.find_passages(rows, benchmark).where("contaminated"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mix.mixed_documents(docs, mix_weights)


def token_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token shards in training order; one row for each sequence."""
    return training_order.write_shards(docs, key=20_240_229)


STAGES = [
    ("quality", good_text),
    ("near duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("mix", mixed_sources),
    ("shards", token_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in a folder of tables; returns the last one's result."""
    target = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
