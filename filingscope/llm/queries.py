"""The document jobs with production parameters, each a function of (spark, folder of tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import (
    centroids, decontamination, hidden_states, language_id, near_duplicates, pseudonyms, quality_rules, shingle_join,
    signature_search, source_mix, training_order, url_filter, web_quality,
)
from .rows import in_fold

URL_RULES = [
    url_filter.Rule("allow", "org"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mix_weights(sources: list) -> list[int]:
    """Weights 3, 1 and 2 in turn, for sources in order."""
    return [(3, 1, 2)[i % 3] for i in range(len(sources))]


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs, held_out = _table(spark, folder, "documents"), in_fold(4, 2)
    model = language_id.train(docs, ~held_out)
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "sure")


def quality_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document and whether rules and outlier distance keep it."""
    return quality_rules.reject_outliers(_table(spark, folder, "documents"))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards in training order; one row for each sequence."""
    return training_order.write_shards(_table(spark, folder, "documents"), key=20_240_229)


def balanced_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of 150 % of all words takes."""
    return source_mix.mix(_table(spark, folder, "documents"), mix_weights)


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data under pseudonyms, by the key that the session is configured with."""
    return pseudonyms.pseudonymise(_table(spark, folder, "documents"), pseudonyms.configured_key(spark))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labels."""
    docs, held_out = _table(spark, folder, "documents"), in_fold(3, 1)
    model = web_quality.train(docs, _table(spark, folder, "labels"), ~held_out)
    return web_quality.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log likelihood of every document, learned from six sevenths of them."""
    held_out = in_fold(7, 2)
    scores = hidden_states.score(_table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL; what rules decide trains the model for the rest."""
    pages = _table(spark, folder, "pages")
    return url_filter.judge(pages, URL_RULES, url_filter.train(url_filter.ruled(pages, URL_RULES)))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by three-word shingles and a similarity of 0.85."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), width=3, percent=85)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding: 40 centroids, five rounds."""
    return centroids.cluster(_table(spark, folder, "embeddings"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component of links, by five-word shingles and a similarity of 0.8."""
    return shingle_join.join_similar(_table(spark, folder, "documents"))


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return signature_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
