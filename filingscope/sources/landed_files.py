"""Landed files as the tables that loads read: ZIP archives of returns, search pages and organization documents.

Folders may be nested. Crawlers name search pages ``<crawl_id>/<state>/<page>.json`` and documents
``<request_id>/<ein>.json``. Only answers with status 200 land as files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .archives import MAX_MB


def return_archive_files(spark: SparkSession, folder: str, max_mb: float = MAX_MB) -> DataFrame:
    """path, modified_at, length and content of every .zip file; larger ones are listed, but their content is not read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").option("recursiveFileLookup", "true").load(folder)
    most = int(max_mb * 1024 * 1024)
    about = ["path", F.col("modificationTime").alias("modified_at"), "length"]
    read = files.where(F.col("length") <= most).select(*about, "content")
    return read.unionByName(files.where(F.col("length") > most).select(*about, F.lit(None).cast("binary").alias("content")))


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    files = spark.read.option("pathGlobFilter", "*.json").option("recursiveFileLookup", "true").text(folder, wholetext=True)
    return files.select(F.col("value").alias("body"), F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("fetched_at"))


def search_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """The search_pages table of landed files; the file's time counts as the time of the answer."""
    part = lambda i: F.regexp_extract("path", r"([0-9]+)/([A-Z]+)/([0-9]+)\.json$", i)
    return _texts(spark, folder).where(part(1) != "").select(
        F.xxhash64("path").alias("response_id"), part(1).cast("bigint").alias("crawl_id"), part(2).alias("state"), part(3).cast("int").alias("page"),
        F.lit(200).alias("http_status"), "body", "fetched_at")


def document_files(spark: SparkSession, folder: str) -> DataFrame:
    """The org_documents table of landed files; the file's time counts as the time of the answer."""
    part = lambda i: F.regexp_extract("path", r"([0-9]+)/([0-9]+)\.json$", i)
    return _texts(spark, folder).where(part(1) != "").select(
        part(1).cast("bigint").alias("request_id"), part(2).alias("ein"), F.col("path").alias("source_url"), F.lit(200).alias("http_status"), "body", "fetched_at")
