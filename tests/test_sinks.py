"""The report CSV dialect, the JSON documents and stored tables."""

from __future__ import annotations

import glob
import json
import os

from filingscope.plans import directory, report
from filingscope.sources import warehouse
from filingscope.sources.sinks import to_json_documents, write_report_csv

from . import fixtures as fx
from .conftest import data_root


def test_report_csv_dialect(spark, scratch_dir):
    # Made-up rows: a quote inside a name, a NULL, booleans.
    df = spark.createDataFrame([("A \"B\" C", None, True, 1.5), ("plain", "x", False, None)],
                               "name string, title string, flag boolean, v double")
    path = write_report_csv(df, os.path.join(scratch_dir, "r"), single_file=True)
    parts = glob.glob(os.path.join(path, "part-*.csv"))
    assert len(parts) == 1
    raw = open(parts[0], "rb").read().decode("utf-8")
    assert raw.split("\r\n")[:3] == ["name,title,flag,v", '"A ""B"" C",,True,1.5', "plain,x,False,"]


def test_personnel_report_order_and_columns(spark):
    r = report.personnel_report(fx.orgs(spark), fx.filings(spark), fx.personnel(spark))
    assert r.columns == list(report.REPORT_COLUMNS)
    rows = r.collect()
    assert [(x["ein"], x["tax_prd_yr"], x["total_comp"]) for x in rows] == [
        (fx.A, 2022, 183000), (fx.A, 2022, 90000), (fx.A, 2022, None), (fx.A, 2020, 160000), (fx.A, 2020, 0),
        (fx.B, 2022, 130000), (fx.B, 2022, 100000)]
    assert rows[1]["prior_yr_total_comp"] == 0 and rows[1]["comp_change_pct"] is None


def test_facets_as_json_keep_nulls(spark):
    empty = spark.createDataFrame([], fx.PERSON_SCHEMA)
    facets = directory.directory_facets(fx.orgs(spark), fx.filings(spark), empty)
    doc = json.loads(to_json_documents(facets).first()["json"])
    assert doc["states"] == [] and doc["years"] == [] and doc["ntees"] == ["E", "F"]
    assert doc["rev_min"] == 10000000 and doc["rev_max"] == 30000000
    full = directory.directory_facets(fx.orgs(spark), fx.filings(spark), fx.personnel(spark)).first()
    assert full["states"] == ["IL", "TX"] and full["years"] == [2022, 2020]


def test_a_table_keeps_its_types_when_written_in_partitions(spark, scratch_dir):
    before = warehouse.load_table(spark, os.path.join(data_root(), "sf0.001"), "personnel")
    warehouse.save_table(before, warehouse.table_path(scratch_dir, "personnel"), warehouse.PARTITION_COLUMNS["personnel"])
    after = warehouse.load_table(spark, scratch_dir, "personnel")
    assert dict(after.dtypes) == dict(before.dtypes)
    assert after.count() == before.count()
