"""A stored index of organization names by runs of three characters, so that a search reads only likely matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .cohorts import search_organizations
from .metrics import normalized_names
from .similar_names import trigrams


def name_search_index(orgs: DataFrame) -> DataFrame:
    """One row per organization and distinct trigram of its name: trigram, ein and how many organizations have it."""
    return _counted(_postings(orgs))


def _postings(orgs: DataFrame) -> DataFrame:
    return normalized_names(orgs).select(F.explode(trigrams(F.col("name_normalized"))).alias("trigram"), "ein")


def _counted(postings: DataFrame) -> DataFrame:
    often = postings.groupBy("trigram").agg(F.count(F.lit(1)).alias("organizations"))
    return postings.join(often, "trigram").select("trigram", "ein", "organizations")


def save_name_index(index: DataFrame, path: str) -> str:
    """Store an index in order of trigrams, so that a search reads only the parts that hold its own."""
    index.repartitionByRange("trigram").sortWithinPartitions("trigram", "ein").write.parquet(path)
    return path


def updated_name_index(index: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """The index after organizations changed; names that stayed as they were are not split again."""
    old, new = (normalized_names(t).select("ein", "name_normalized") for t in (before, after))
    gone, come = old.exceptAll(new).select("ein").distinct(), new.exceptAll(old)
    kept = index.select("trigram", "ein").join(gone, "ein", "left_anti").select("trigram", "ein")
    return _counted(kept.unionByName(come.select(F.explode(trigrams(F.col("name_normalized"))).alias("trigram"), "ein")))


def search_by_index(index: DataFrame, orgs: DataFrame, text: str) -> DataFrame:
    """search_organizations, reading only organizations whose names hold every trigram inside the text's words.

    A text without a run of three letters or digits can be in any name, so then all names are read.
    """
    words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
    runs = sorted({w[i : i + 3] for w in words for i in range(len(w) - 2) if w[i : i + 3].isascii()})
    if not runs:
        return search_organizations(orgs, text)
    likely = index.where(F.col("trigram").isin(runs)).groupBy("ein").agg(F.count_distinct("trigram").alias("n")).where(F.col("n") == len(runs))
    return search_organizations(orgs.join(likely, "ein", "left_semi"), text)
