"""Scheduled runs of the loads: read a warehouse folder, write a new one.

Each run writes the tables it changes, its quarantined rows and the run
ledger (with one appended row) into a new output folder; unchanged tables
are not copied, so a reader takes each table from the newest folder that
holds it.  Spark's commit protocol makes every table directory appear only
when all its tasks have finished, and nothing in the input folder is ever
overwritten, so a failed run leaves the warehouse as it was.  The ledger is
written last: a folder without it comes from a run that did not finish.
``plans.versions`` publishes a run's tables together, so that readers need
no such rule.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.metrics import derive_filing_metrics
from ..sources import archives as A
from ..sources.search_pages import ALL_STATES
from ..sources.warehouse import (
    PARTITION_COLUMNS, TABLE_TYPES, WAREHOUSE_TABLES, Warehouse, materialize, read_stored, save_table, table_path,
)
from . import loads


def _now(now: dt.datetime | None) -> dt.datetime:
    return now or dt.datetime.now(dt.timezone.utc)


def _finish(spark: SparkSession, src: Warehouse, out: str, pipeline: str, dry_run: bool, attempted: int,
            written: int, rejected: int, started: dt.datetime, notes: str) -> dict:
    ledger = loads.ledger_row(src.run_ledger, pipeline, dry_run, attempted, written, rejected, started,
                              dt.datetime.now(dt.timezone.utc), notes)
    save_table(ledger, table_path(out, "run_ledger"))
    return {"attempted": attempted, "written": written, "rejected": rejected, "dry_run": dry_run}


def run_ingest_organizations(spark: SparkSession, root: str, out: str, states: Sequence[str] = ALL_STATES,
                             dry_run: bool = False, now: dt.datetime | None = None) -> dict:
    """Load landed search pages into a new organizations table; quarantine rejects; log the run."""
    started = _now(now)
    w = Warehouse(spark, root)
    valid, rejected = loads.organization_arrivals(w.search_pages, states)
    counts = valid.agg(F.count(F.lit(1)), F.count_distinct("ein")).first()
    n_rejected = rejected.count()
    if not dry_run:
        save_table(rejected, table_path(out, "rejected_search_elements"))
        save_table(loads.merge_organizations(w.organizations, valid, started), table_path(out, "organizations"))
    notes = f"states={','.join(states)}"
    return _finish(spark, w, out, "01_search", dry_run, counts[0] + n_rejected, 0 if dry_run else counts[1],
                   n_rejected, started, notes)


def run_enrich_filings(spark: SparkSession, root: str, out: str, state: str | None = None, limit: int = 0,
                       force: bool = False, dry_run: bool = False, now: dt.datetime | None = None) -> dict:
    """Load the worklist's landed documents into a new filings table and mark organizations refreshed."""
    started = _now(now)
    w = Warehouse(spark, root)
    merged = materialize(loads.enrich_filings_with_marks(w.org_documents, w.organizations, w.filings, state, limit,
                                                         force, started))
    _, rejected = loads.filing_arrivals(
        loads.worklist_documents(w.org_documents, w.organizations, w.filings, state, limit, force))
    written = merged.filter("_written").count()
    n_rejected = rejected.count()
    if not dry_run:
        save_table(rejected, table_path(out, "rejected_filing_rows"))
        save_table(merged.drop("_written"), table_path(out, "filings"))
        save_table(loads.mark_refreshed(w.organizations, merged, started), table_path(out, "organizations"))
    notes = f"state={state or ''} limit={limit}"
    return _finish(spark, w, out, "02_enrich", dry_run, written + n_rejected, 0 if dry_run else written,
                   n_rejected, started, notes)


def run_ingest_personnel(spark: SparkSession, root: str, out: str, years: Sequence[int] = A.YEARS,
                         suffixes: Sequence[str] = A.SUFFIXES, max_mb: float = A.MAX_MB,
                         now: dt.datetime | None = None) -> DataFrame:
    """Load officer pay from landed archives into a new personnel table; returns per-archive counts.

    Returns whose EIN and tax year are already loaded are skipped, so a run
    stopped half way can simply be started again on its output.
    """
    started = _now(now)
    w = Warehouse(spark, root)
    parsed = materialize(A.read_returns(w.return_archives, years, suffixes, max_mb))
    arrivals = loads.personnel_arrivals(parsed, w.organizations, w.filings, w.personnel)
    save_table(loads.merge_personnel(w.personnel, arrivals, started), table_path(out, "personnel"),
               PARTITION_COLUMNS["personnel"])
    save_table(A.rejected_returns(parsed), table_path(out, "rejected_returns"))
    report = loads.personnel_load_runs(w.return_archives, parsed, w.organizations, w.filings, w.personnel, years,
                                       suffixes, max_mb)
    save_table(report, table_path(out, "personnel_load_runs"))
    report = spark.read.parquet(table_path(out, "personnel_load_runs"))
    matched, skipped, inserted, rejected = report.agg(
        *[F.coalesce(F.sum(c), F.lit(0)) for c in ("matched", "skipped", "inserted", "rejected")]).first()
    _finish(spark, w, out, "05_personnel", False, matched + skipped + rejected, inserted, rejected, started,
            f"years={','.join(map(str, years))}")
    return spark.read.parquet(table_path(out, "personnel_load_runs"))


def run_apply_amended_returns(spark: SparkSession, root: str, out: str, now: dt.datetime | None = None) -> str:
    """Bring loaded officer pay up to date with the last landed returns; quarantine the rejected ones."""
    w = Warehouse(spark, root)
    parsed = materialize(A.read_returns(w.return_archives))
    save_table(A.rejected_returns(parsed), table_path(out, "rejected_returns"))
    updated = loads.apply_amended_returns(parsed, w.organizations, w.filings, w.personnel, now=_now(now))
    return save_table(updated, table_path(out, "personnel"), PARTITION_COLUMNS["personnel"])


def publish_warehouse(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Store the five warehouse tables with their declared columns and types in a new folder, and profile them.

    Returns one row per stored column: its type, the table's rows and how many have a value. The profile is also
    stored, after all tables, so a folder that holds ``column_profile`` is complete.
    """
    w = Warehouse(spark, root)
    tables = {t: getattr(w, t) for t in WAREHOUSE_TABLES}
    tables["organizations"] = tables["organizations"].withColumn("name_normalized", loads.normalize_name(F.col("name")))
    tables["filings"] = derive_filing_metrics(tables["filings"])
    profiles = []
    for name, table in tables.items():
        types = TABLE_TYPES.get(name) or dict(table.dtypes)
        typed = table.select(*[F.col(c).cast(t).alias(c) for c, t in types.items()])
        path = save_table(typed, table_path(out, name), PARTITION_COLUMNS.get(name, ()))
        profiles.append(_profile(name, read_stored(spark, path, types)))
    path = save_table(reduce(DataFrame.unionByName, profiles), table_path(out, "column_profile"))
    return spark.read.parquet(path)


def _profile(name: str, table: DataFrame) -> DataFrame:
    counts = table.agg(F.count(F.lit(1)).alias("rows"), F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("data_type"), F.count(c).alias("filled"))
        for c, t in table.dtypes]).alias("_c"))
    return counts.select("rows", F.inline("_c")).select(F.lit(name).alias("table_name"), "column_name", "data_type", "rows", "filled")


def run_backfill_filing_fields(spark: SparkSession, root: str, out: str) -> str:
    """Rewrite filings with the promoted JSON fields and the derived metrics stored as columns."""
    from ..operators.maintenance import backfill_filing_fields

    filings = Warehouse(spark, root).filings
    stored = [c for c in filings.columns if c not in ("tax_prd_yr", "surplus", "margin_pct", "program_rev_pct")]
    return save_table(derive_filing_metrics(backfill_filing_fields(filings.select(*stored))),
                      table_path(out, "filings"))


def run_canonicalize_eins(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Rewrite the four EIN-keyed tables with canonical EINs; quarantine rows whose EIN is unreadable."""
    from ..operators.maintenance import EIN_TABLES, canonical_tables

    w = Warehouse(spark, root)
    kept, rejects = canonical_tables(*[getattr(w, t) for t in EIN_TABLES])
    paths = {t: save_table(df, table_path(out, t)) for t, df in kept.items()}
    paths["rejected_eins"] = save_table(rejects, table_path(out, "rejected_eins"))
    return paths


def run_delete_organizations(spark: SparkSession, root: str, out: str, eins=(), filing_ids=()) -> dict[str, str]:
    """Write the four tables without the deleted organizations, filings and their dependants."""
    from ..operators.maintenance import tables_after_delete

    w = Warehouse(spark, root)
    after = tables_after_delete(w.organizations, w.filings, w.personnel, w.ai_analyses, eins, filing_ids)
    return {t: save_table(df, table_path(out, t)) for t, df in after.items()}
