"""Warehouse versions, lasting ids, the name index and landed files, on small made-up rows and the sample tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from filingscope.operators import cohorts, name_index
from filingscope.plans import versions
from filingscope.sources.warehouse import Warehouse

from .conftest import data_root


@pytest.fixture()
def tables(spark):
    return Warehouse(spark, os.path.join(data_root(), "sf0.001"))


def test_a_run_that_stops_half_way_changes_nothing_for_readers(spark, tables, scratch_dir, monkeypatch):
    warehouse = versions.VersionedWarehouse(spark, f"{scratch_dir}/warehouse")
    assert warehouse.latest() is None
    versions.start(warehouse, tables.organizations, tables.filings, tables.personnel)
    before = {t: df.count() for t, df in warehouse.tables().items()}
    save, written = versions._save, []

    def stop_after_one(table, path, name):
        if written:
            raise RuntimeError("stopped by the test")
        written.append(path)
        return save(table, path, name)

    monkeypatch.setattr(versions, "_save", stop_after_one)
    with pytest.raises(RuntimeError):
        versions.load_filings(warehouse, tables.org_documents)
    assert spark.read.parquet(written[0]).count() > 0 and warehouse.latest() == 0
    assert {t: df.count() for t, df in warehouse.tables().items()} == before
    monkeypatch.setattr(versions, "_save", save)
    assert versions.load_filings(warehouse, tables.org_documents) == 1
    assert versions.load_organizations(warehouse, tables.search_pages) == 2
    found = {(r["version"], r["table_name"]): r for r in versions.history(warehouse).collect()}
    assert set(found) == {(v, t) for v in (0, 1, 2) for t in before}
    for t in before:
        old, new = found[0, t], found[1, t]
        assert new["rows"] == old["rows"] + new["added"] - new["removed"] and old["rows"] == before[t]
    assert found[1, "organizations"]["changed"] == 0  # refresh marks are no change
    assert found[2, "organizations"]["added"] > 0 and found[2, "filings"]["added"] == 0
    assert {t: df.count() for t, df in warehouse.tables(0).items()} == before


def test_searches_by_index_find_what_reading_all_names_finds(spark, tables, scratch_dir):
    orgs = tables.organizations
    index = spark.read.parquet(name_index.save_name_index(name_index.name_search_index(orgs), f"{scratch_dir}/index"))
    for text in ("health", "HOSP", "a", "of the", "100%", "é", "th c", "no such name"):
        want, got = cohorts.search_organizations(orgs, text), name_index.search_by_index(index, orgs, text)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())), text
    changed = orgs.where("ein > '3'").withColumn("name", F.when(F.col("ein") < "5", F.lit("Wholly New Name")).otherwise(F.col("name")))
    fresh, updated = name_index.name_search_index(changed), name_index.updated_name_index(index, orgs, changed)
    assert fresh.exceptAll(updated).count() == updated.exceptAll(fresh).count() == 0
