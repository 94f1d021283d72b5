"""Pay loads over made-up archives of tax returns, with worked answers."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

from pyspark.sql import functions as F

from filingscope.plans import loads, runs
from filingscope.sources import warehouse

from . import fixtures as fx
from .conftest import data_root


def xml(ein, year, people):
    """A made-up return that lists (name, title, pay)."""
    groups = "".join(
        f"<Form990PartVIISectionAGrp><PersonNm>{n}</PersonNm><TitleTxt>{t}</TitleTxt><OfficerInd>X</OfficerInd>"
        f"<ReportableCompFromOrgAmt>{pay}</ReportableCompFromOrgAmt></Form990PartVIISectionAGrp>" for n, t, pay in people)
    return (f'<Return xmlns="http://www.irs.gov/efile"><ReturnHeader><TaxPeriodEndDt>{year}-12-31</TaxPeriodEndDt>'
            f"<Filer><EIN>{ein}</EIN></Filer></ReturnHeader><ReturnData><IRS990>{groups}</IRS990></ReturnData></Return>")


def landed(spark, files):
    rows = []
    for path, members in files.items():
        data = io.BytesIO(b"no archive")
        if members is not None:
            data = io.BytesIO()
            with zipfile.ZipFile(data, "w") as z:
                for name, text in members.items():
                    z.writestr(name, text)
        length = 500 << 20 if "10A" in path else 9
        rows.append((path, dt.datetime(2026, 1, 1), length, data.getvalue()))
    return spark.createDataFrame(rows, "path string, modified_at timestamp, length long, content binary")


def people(spark):
    return fx.personnel(spark).withColumn("ingested_at", F.lit(None).cast("timestamp"))


def test_pay_run_logs_its_counts_and_can_run_on_its_output(spark, scratch_dir):
    root = os.path.join(data_root(), "sf0.001")
    report = runs.run_ingest_personnel(spark, root, f"{scratch_dir}/out")
    before, after = warehouse.load_table(spark, root, "personnel"), warehouse.load_table(spark, f"{scratch_dir}/out", "personnel")
    inserted = report.agg(F.sum("inserted")).first()[0]
    assert after.count() == before.count() + inserted and dict(after.dtypes) == dict(before.dtypes)
    last = warehouse.load_table(spark, f"{scratch_dir}/out", "run_ledger").orderBy(F.desc("id")).first()
    assert (last["pipeline"], last["orgs_processed"]) == ("05_personnel", inserted)


def test_published_tables_keep_declared_types(spark, scratch_dir):
    root = os.path.join(data_root(), "odd")
    first = runs.publish_warehouse(spark, root, f"{scratch_dir}/first")
    rows = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in first.collect()}
    assert {t for t, _ in rows} == set(warehouse.WAREHOUSE_TABLES)
    assert rows["filings", "margin_pct"][0] == "decimal(26,2)" and rows["personnel", "tax_prd_yr"][0] == "smallint"
    for t in warehouse.WAREHOUSE_TABLES:
        source = warehouse.load_table(spark, root, t)
        counts = source.agg(F.count(F.lit(1)), *[F.count(c) for c in source.columns]).first()
        assert [rows[t, c][1:] for c in source.columns] == [(counts[0], n) for n in counts[1:]]
    again = runs.publish_warehouse(spark, f"{scratch_dir}/first", f"{scratch_dir}/second")
    assert sorted(again.collect()) == sorted(first.collect())
    for t in warehouse.WAREHOUSE_TABLES:
        table = warehouse.load_table(spark, root, t)
        warehouse.save_table(table.where(F.lit(False)), warehouse.table_path(f"{scratch_dir}/none", t))
    empty = runs.publish_warehouse(spark, f"{scratch_dir}/none", f"{scratch_dir}/third").collect()
    assert {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in empty} == {k: (t, 0, 0) for k, (t, _, _) in rows.items()}


def test_planned_loads_and_pay_differences(spark):
    table = landed(spark, {"x/2024_TEOS_XML_01A.zip": {
        "new": xml(fx.A, 2023, [("NEW ONE", "CEO", 5)]), "loaded": xml(fx.A, 2022, [("PAT DOE", "CEO", 1), ("SAM ROE", "CFO", 90000)]),
        "unknown": xml("999999999", 2023, []), "early": xml(fx.A, 2011, []), "bad": "<Return"}})
    plan = loads.plan_return_loads(table, fx.orgs(spark), fx.filings(spark), people(spark)).collect()
    assert {r["member_name"]: (r["decision"], r["filing_id"], r["officer_groups"]) for r in plan} == {
        "new": ("load", 3, 1), "loaded": ("loaded", None, 2), "unknown": ("untracked", None, 0), "early": ("no_filing", None, 0)}
    changed = loads.amended_pay_differences(table, people(spark)).collect()
    assert [(r["personnel_id"], r["stored_compensation"], r["landed_compensation"]) for r in changed] == [(2, 170000, 1)]
    pages = spark.createDataFrame([], "response_id long, crawl_id long, state string, page int, http_status int, body string, fetched_at timestamp")
    requests = spark.createDataFrame([], "request_id long, ein string, source_url string, http_status int, body string, fetched_at timestamp")
    assert list(map(tuple, loads.load_rejects_summary(pages, requests, table).collect())) == [("return_archives", "xml", 1, 0)]
