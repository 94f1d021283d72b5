"""Directories, dossiers and document loads on made-up rows with worked answers."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from filingscope.plans import directory, dossiers, loads
from filingscope.sources.warehouse import TABLE_TYPES

from . import fixtures as fx


def whole(table, name):
    """A small table with all columns of the stored one."""
    missing = {c: F.lit(None).cast(t) for c, t in TABLE_TYPES[name].items() if c not in table.columns}
    return table.withColumns(missing).select(*TABLE_TYPES[name])


def test_directories_rank_within_each_state_and_sector(spark):
    tables = fx.filings(spark), fx.orgs(spark)
    by_state = directory.directory_per_state(*tables).select("dir_state", "rank", "ein", "totrevenue")
    assert sorted(map(tuple, by_state.collect())) == [
        ("IL", 1, fx.A, 20000000), ("TX", 1, fx.B, 30000000), ("TX", 2, fx.B, 10000000)]
    by_sector = directory.directory_per_sector(*tables, limit=1).select("dir_sector", "rank", "ein", "totrevenue")
    assert sorted(map(tuple, by_sector.collect())) == [("E", 1, fx.A, 20000000), ("F", 1, fx.B, 30000000)]
    labelled = directory.sector_labelled_directory(*tables).select("ein", "sector_label")
    assert list(map(tuple, labelled.collect())) == [
        (fx.B, "F30 — Mental Health"), (fx.A, "E22 — Health – General"), (fx.B, "F30 — Mental Health")]


def test_dossiers_hold_all_filings_newest_first(spark):
    got = {r["ein"]: r for r in dossiers.organization_dossiers(fx.filings(spark), fx.orgs(spark)).collect()}
    assert {e: [f["tax_prd"] for f in r["filings"]] for e, r in got.items()} == {
        fx.A: ["202312", "202212", "202012"], fx.B: ["202212", "202206"], fx.C: ["202312", "202212"]}
    assert {e: (r["active_year"], r["active_filing"]["filing_id"]) for e, r in got.items()} == {
        fx.A: (2023, 3), fx.B: (2022, 5), fx.C: (2023, 6)}
    assert got[fx.A]["org"]["org_name"] == "Alder General Hospital"


def documents(spark):
    """Two requests for one organization, the later one counts, and one for an organization without filings."""
    same = {"form_type": "990", "totfuncexpns": 13700000, "totassetsend": 1, "netassetsend": 1, "prgmservrev": 8000000,
            "noemployees": 250}

    def request(number, ein, *elements):
        return number, ein, "made-up", 200, json.dumps({"filings_with_data": elements}), dt.datetime(2026, 7, number)

    return spark.createDataFrame([
        request(2, fx.A, {"tax_prd": 202012, "totrevenue": 18000000, **same}, {"tax_prd": 202412, "totrevenue": 5}, {"tax_prd": 7}),
        request(1, fx.A, {"tax_prd": 202012, "totrevenue": 17000000, **same}, {"tax_prd": 201912, "totrevenue": 6}),
        request(3, "10-0000004", {"tax_prd": 202312, "totrevenue": 200, "totfuncexpns": 150}),
    ], "request_id long, ein string, source_url string, http_status int, body string, fetched_at timestamp")


def test_preview_names_changed_columns(spark):
    stored = whole(fx.filings(spark), "filings").withColumn("pdf_url", F.lit(""))
    got = loads.filing_revision_preview(documents(spark), stored).collect()
    assert {(r["ein"], r["tax_prd"]): (r["is_new"], r["changed_columns"], r["stored_totrevenue"], r["incoming_totrevenue"]) for r in got} == {
        (fx.A, "202012"): (False, ["totrevenue"], 16000000, 18000000), (fx.A, "202412"): (True, [], None, 5),
        (fx.D, "202312"): (True, [], None, 200)}


def test_enriched_filings_have_known_values(spark):
    orgs = whole(fx.orgs(spark), "organizations")
    stored = whole(fx.filings(spark), "filings")
    got = {r["id"]: r for r in loads.enrich_filings(documents(spark), orgs, stored, force=True, now=fx.NOW).collect()}
    new_a, new_d = 100000001202412, 100000004202312
    assert set(got) == {*range(1, 8), new_a, new_d}
    assert (got[1]["totrevenue"], got[1]["surplus"], str(got[1]["margin_pct"])) == (18000000, 4300000, "23.89")
    assert (got[1]["compnsatncurrofcr"], got[2]["totrevenue"], got[2]["ingested_at"]) == (400000, 20000000, None)
    assert (got[new_d]["ein"], got[new_d]["tax_prd_yr"], str(got[new_d]["margin_pct"])) == (fx.D, 2023, "25.00")
    waiting = loads.enrich_filings(documents(spark), orgs, stored, now=fx.NOW)  # only organizations without filings
    assert {r["id"] for r in waiting.collect()} == {*range(1, 8), new_d}
