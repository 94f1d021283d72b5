"""Loads are repeatable merges: rerunning on their own output changes nothing."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F
from filingscope.plans import loads, runs
from filingscope.sources.warehouse import Warehouse

from . import fixtures as fx
from .conftest import data_root

STAMPS = ("first_seen_at", "last_refreshed_at", "ingested_at")


def _rows(df):
    return sorted(map(tuple, df.drop(*[c for c in STAMPS if c in df.columns]).collect()), key=str)


def test_organization_merge_is_idempotent(spark):
    w = Warehouse(spark, os.path.join(data_root(), "odd"))
    once = loads.ingest_organizations(w.search_pages, w.organizations).checkpoint()
    twice = loads.ingest_organizations(w.search_pages, once.drop("name_normalized"))
    assert _rows(once) == _rows(twice)
    assert once.count() == once.select("ein").distinct().count()


def test_organization_merge_updates_only_refreshable_columns(spark):
    w = Warehouse(spark, os.path.join(data_root(), "sf0.01"))
    new = loads.ingest_organizations(w.search_pages, w.organizations)
    cur = w.organizations.select("ein", F.col("ruling_date").alias("old_ruling"), F.col("name").alias("old"))
    j = new.join(cur, "ein")
    assert j.filter(~F.col("ruling_date").eqNullSafe(F.col("old_ruling"))).count() == 0
    assert new.filter(F.col("name_normalized") != F.lower(F.trim("name"))).count() == 0


def test_filing_merge_is_idempotent_and_keeps_ids(spark):
    w = Warehouse(spark, os.path.join(data_root(), "sf0.01"))
    once = loads.enrich_filings(w.org_documents, w.organizations, w.filings, force=True).checkpoint()
    twice = loads.enrich_filings(w.org_documents, w.organizations, once, force=True)
    assert _rows(once) == _rows(twice)
    stored = w.filings.select("id", "ein", "tax_prd")
    assert once.join(stored, ["id", "ein", "tax_prd"], "inner").count() == stored.count()
    assert once.count() == once.select("ein", "tax_prd").distinct().count()


def test_personnel_load_is_resumable(spark):
    w = Warehouse(spark, os.path.join(data_root(), "sf0.01"))
    once = loads.ingest_personnel(w.return_archives, w.organizations, w.filings, w.personnel).checkpoint()
    twice = loads.ingest_personnel(w.return_archives, w.organizations, w.filings, once)
    assert twice.count() == once.count()
    assert once.count() == once.select("id").distinct().count()
    current_ids = w.personnel.select("id")
    assert once.join(current_ids, "id", "left_semi").count() == w.personnel.count()


def test_runs_write_tables_and_ledger(spark, scratch_dir):
    root = os.path.join(data_root(), "sf0.01")
    out = os.path.join(scratch_dir, "out")
    result = runs.run_ingest_organizations(spark, root, out)
    ledger = spark.read.parquet(os.path.join(out, "run_ledger.parquet"))
    last = ledger.orderBy(F.col("id").desc()).first()
    assert last["pipeline"] == "01_search" and last["status"] == "done"
    assert last["orgs_processed"] == result["written"]
    assert spark.read.parquet(os.path.join(out, "organizations.parquet")).count() >= result["written"]
    dry = runs.run_ingest_organizations(spark, root, os.path.join(scratch_dir, "dry"), dry_run=True)
    assert dry["dry_run"] and not os.path.exists(os.path.join(scratch_dir, "dry", "organizations.parquet"))


def test_only_the_latest_document_with_valid_rows_counts(spark):
    body = lambda revenue: json.dumps({"filings_with_data": [{"tax_prd": 202312, "totrevenue": revenue}]})
    landed = [(1, fx.A, 200, body(5), 1), (2, fx.A, 200, body(6), 2), (3, fx.A, 404, None, 3), (4, fx.A, 200, '{"filings_with_data": []}', 4),
              (5, fx.A, 200, '{"filings_with_data": [{"tax_prd": "2023"}]}', 5), (6, fx.B, 500, None, 1)]
    docs = spark.createDataFrame([(i, e, "u", s, b, dt.datetime(2026, 7, d)) for i, e, s, b, d in landed],
                                 "request_id long, ein string, source_url string, http_status int, body string, fetched_at timestamp")
    valid, rejected = loads.filing_arrivals(docs)
    assert [(r["request_id"], r["totrevenue"]) for r in valid.collect()] == [(2, 6)]
    assert [(r["request_id"], r["reject_reason"]) for r in rejected.collect()] == [(5, "tax_prd")]


def test_table_rewrites(spark, scratch_dir):
    root = os.path.join(data_root(), "sf0.01")
    path = runs.run_backfill_filing_fields(spark, root, os.path.join(scratch_dir, "b"))
    f = spark.read.parquet(path)
    assert {"tax_prd_yr", "margin_pct", "royaltsinc"} <= set(f.columns)
    assert f.count() == spark.read.parquet(os.path.join(root, "filings.parquet")).count()
    paths = runs.run_canonicalize_eins(spark, root, os.path.join(scratch_dir, "c"))
    orgs = spark.read.parquet(paths["organizations"])
    assert orgs.filter(~F.col("ein").rlike("^[0-9]{9,}$")).count() == 0
    gone = runs.run_delete_organizations(spark, root, os.path.join(scratch_dir, "d"), eins=["999812345"])
    assert spark.read.parquet(gone["personnel"]).filter(F.col("ein") == "999812345").count() == 0
