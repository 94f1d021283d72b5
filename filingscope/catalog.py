"""Every named query of the library as a function of (spark, root).

``root`` is a folder holding one Parquet dataset per table
(``organizations.parquet``, ``filings.parquet``, ...).  Each function reads
the tables it needs and returns the result DataFrame with default
parameters; call the operator functions directly for other parameters.
Only the streaming queries and ``publish_warehouse`` write: into a new folder
under the session's checkpoint directory, from which they return the result.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from .operators import cohorts, finances, lasting_ids, linking, maintenance, metrics, name_index, peers, similar_names, summaries, trends
from .plans import directory, dossiers, loads, report, runs, versions
from .sources import archives, documents, search_pages
from .sources.warehouse import Warehouse, checkpoint_dir, materialize
from .streaming import landed as SL


def _w(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for a run's own output, under the shared checkpoint directory.

    On a cluster ``spark.checkpoint.dir`` must name a shared folder; only a
    local-mode session without one falls back to a new temporary folder.
    """
    base = checkpoint_dir(spark)
    if base is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder for streaming runs")
        base = tempfile.mkdtemp(prefix="filingscope-")
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


# ---- filings and cohorts

def filing_metrics(spark, root):
    return metrics.filing_metrics(_w(spark, root).filings)


def plausible_filings(spark, root):
    return cohorts.plausible_filings(_w(spark, root).filings)


def qualifying_filings(spark, root):
    return cohorts.qualifying_filings(_w(spark, root).filings)


def recent_filings(spark, root):
    return cohorts.recent_filings(_w(spark, root).filings)


def latest_qualifying_year(spark, root):
    return cohorts.latest_qualifying_year(_w(spark, root).filings)


def latest_qualifying_filings(spark, root):
    return cohorts.latest_qualifying_filings(_w(spark, root).filings)


def top_by_revenue(spark, root):
    return cohorts.top_by_revenue(_w(spark, root).filings)


def organization_profiles(spark, root):
    return cohorts.organization_profiles(_w(spark, root).organizations)


def search_organizations(spark, root, text: str = "health"):
    return cohorts.search_organizations(_w(spark, root).organizations, text)


def normalized_names(spark, root):
    return metrics.normalized_names(_w(spark, root).organizations)


def label_sectors(spark, root):
    return metrics.label_sectors(_w(spark, root).organizations)


def total_compensation(spark, root):
    return metrics.total_compensation(_w(spark, root).personnel, strict=True)


# ---- joins

def filings_with_organizations(spark, root):
    w = _w(spark, root)
    return linking.filings_with_organizations(w.filings, w.organizations)


def personnel_with_filings(spark, root):
    w = _w(spark, root)
    return linking.personnel_with_filings(w.personnel, w.filings, w.organizations)


def filings_with_analyses(spark, root):
    w = _w(spark, root)
    return linking.filings_with_analyses(w.filings, w.ai_analyses)


def latest_filings(spark, root):
    w = _w(spark, root)
    return linking.latest_filings(w.filings, w.organizations, w.ai_analyses)


def enrichment_worklist(spark, root):
    w = _w(spark, root)
    return linking.enrichment_worklist(w.organizations, w.filings)


# ---- trends

def revenue_trend(spark, root):
    w = _w(spark, root)
    return trends.revenue_trend(w.filings, w.organizations)


def margin_trend(spark, root):
    return trends.margin_trend(_w(spark, root).filings)


def compensation_changes(spark, root):
    return trends.compensation_changes(_w(spark, root).personnel)


def flag_compensation_changes(spark, root):
    return trends.flag_compensation_changes(_w(spark, root).personnel)


def top_paid_personnel(spark, root):
    return trends.top_paid_personnel(_w(spark, root).personnel)


def active_filings(spark, root):
    return trends.active_filings(_w(spark, root).filings)


def active_year_rosters(spark, root):
    w = _w(spark, root)
    return trends.active_year_rosters(w.filings, w.personnel)


def revenue_growth_leaders(spark, root):
    return trends.revenue_growth_leaders(_w(spark, root).filings)


def filing_history(spark, root):
    return trends.filing_history(_w(spark, root).filings)


def leadership_turnover(spark, root):
    return peers.leadership_turnover(_w(spark, root).personnel)


def peer_pay_benchmarks(spark, root):
    w = _w(spark, root)
    return peers.peer_pay_benchmarks(w.organizations, w.filings, w.personnel)


def similar_organizations(spark, root):
    return similar_names.similar_organizations(_w(spark, root).organizations)


# ---- summaries

def working_set_size(spark, root):
    return summaries.working_set_size(_w(spark, root).filings)


def approx_working_set_by_state(spark, root):
    w = _w(spark, root)
    return summaries.approx_working_set_by_state(w.filings, w.organizations)


def approx_officer_pay_quantiles(spark, root):
    w = _w(spark, root)
    return summaries.approx_officer_pay_quantiles(w.filings, w.organizations)


def approx_distinct_officers(spark, root):
    w = _w(spark, root)
    return summaries.approx_distinct_officers(w.personnel, w.organizations)


def sector_year_summary(spark, root):
    w = _w(spark, root)
    return summaries.sector_year_summary(w.filings, w.organizations)


def state_year_summary(spark, root):
    w = _w(spark, root)
    return summaries.state_year_summary(w.filings, w.organizations)


def personnel_coverage(spark, root):
    w = _w(spark, root)
    return summaries.personnel_coverage(w.filings, w.personnel)


def organization_freshness(spark, root):
    w = _w(spark, root)
    return summaries.organization_freshness(w.organizations, w.filings, w.personnel)


def person_year_totals(spark, root):
    return summaries.person_year_totals(_w(spark, root).personnel)


def loaded_return_keys(spark, root):
    return summaries.loaded_return_keys(_w(spark, root).personnel)


def personnel_load_counts(spark, root):
    return summaries.personnel_load_counts(_w(spark, root).personnel)


def load_run_history(spark, root):
    return summaries.load_run_history(_w(spark, root).run_ledger)


def analysis_costs(spark, root):
    return summaries.analysis_costs(_w(spark, root).ai_analyses)


def outlook_distribution(spark, root):
    return summaries.outlook_distribution(_w(spark, root).ai_analyses)


def revenue_bands(spark, root):
    return summaries.revenue_bands(_w(spark, root).filings)


# ---- directory and detail

def organization_directory(spark, root):
    w = _w(spark, root)
    return directory.organization_directory(w.filings, w.organizations)


def directory_per_state(spark, root):
    w = _w(spark, root)
    return directory.directory_per_state(w.filings, w.organizations)


def directory_per_sector(spark, root):
    w = _w(spark, root)
    return directory.directory_per_sector(w.filings, w.organizations)


def sector_labelled_directory(spark, root):
    w = _w(spark, root)
    return directory.sector_labelled_directory(w.filings, w.organizations)


def directory_facets(spark, root):
    w = _w(spark, root)
    return directory.directory_facets(w.organizations, w.filings, w.personnel)


def organization_dossiers(spark, root):
    w = _w(spark, root)
    return dossiers.organization_dossiers(w.filings, w.organizations)


def summary_cards(spark, root):
    return dossiers.summary_cards(_w(spark, root).filings)


def analyst_briefs(spark, root):
    w = _w(spark, root)
    return dossiers.analyst_briefs(w.organizations, w.filings, w.personnel)


def personnel_report(spark, root):
    w = _w(spark, root)
    return report.personnel_report(w.organizations, w.filings, w.personnel)


# ---- maintenance

def check_integrity(spark, root):
    w = _w(spark, root)
    return maintenance.check_integrity(w.organizations, w.filings, w.personnel, w.ai_analyses, w.run_ledger)


def table_constraint_violations(spark, root):
    w = _w(spark, root)
    return maintenance.table_constraint_violations(w.organizations, w.filings, w.personnel, w.ai_analyses)


def delete_organizations(spark, root):
    """Rows removed by deleting organizations whose filings all lack revenue, and filings with negative revenue."""
    w = _w(spark, root)
    from pyspark.sql import functions as F

    f = w.filings
    eins = f.groupBy("ein").agg(F.count("totrevenue").alias("n")).filter("n = 0").select("ein")
    ids = f.filter(F.col("totrevenue") < 0).select("id")
    return maintenance.delete_organizations(w.organizations, f, w.personnel, w.ai_analyses, eins, ids)


def canonicalize_table_eins(spark, root):
    w = _w(spark, root)
    return maintenance.canonicalize_table_eins(w.organizations, w.filings, w.personnel, w.ai_analyses)


def backfill_filing_fields(spark, root):
    return maintenance.backfilled_fields(_w(spark, root).filings)


# ---- landed inputs and loads

def parse_search_results(spark, root):
    return search_pages.parse_search_results(_w(spark, root).search_pages)


def ingest_state_counts(spark, root):
    return search_pages.ingest_state_counts(_w(spark, root).search_pages)


def ingest_organizations(spark, root):
    w = _w(spark, root)
    return loads.ingest_organizations(w.search_pages, w.organizations)


def parse_filing_documents(spark, root):
    return documents.parsed_filing_documents(_w(spark, root).org_documents)


def enrich_filings(spark, root):
    w = _w(spark, root)
    return loads.enrich_filings(w.org_documents, w.organizations, w.filings)


def filing_revision_preview(spark, root):
    w = _w(spark, root)
    return loads.filing_revision_preview(w.org_documents, w.filings)


def index_return_archives(spark, root):
    return archives.index_return_archives(_w(spark, root).return_archives)


def parse_return_officers(spark, root):
    return archives.parse_return_officers(_w(spark, root).return_archives)


def plan_return_loads(spark, root):
    w = _w(spark, root)
    return loads.plan_return_loads(w.return_archives, w.organizations, w.filings, w.personnel)


def ingest_personnel(spark, root):
    w = _w(spark, root)
    return loads.ingest_personnel(w.return_archives, w.organizations, w.filings, w.personnel)


def apply_amended_returns(spark, root):
    w = _w(spark, root)
    return loads.apply_amended_returns(archives.read_returns(w.return_archives), w.organizations, w.filings, w.personnel)


def personnel_load_runs(spark, root):
    """One run over the archives landed in time and late, together."""
    w = _w(spark, root)
    landed = w.return_archives.unionByName(w.late_return_archives)
    parsed = materialize(archives.read_returns(landed))
    return loads.personnel_load_runs(landed, parsed, w.organizations, w.filings, w.personnel)


def publish_warehouse(spark, root):
    return runs.publish_warehouse(spark, root, scratch_folder(spark, "warehouse"))


def versioned_loads(spark, root):
    """The stored tables and the three loads as warehouse versions, and what each version changed."""
    w = _w(spark, root)
    warehouse = versions.VersionedWarehouse(spark, scratch_folder(spark, "versions"))
    versions.start(warehouse, w.organizations, w.filings, w.personnel)
    versions.load_organizations(warehouse, w.search_pages)
    versions.load_filings(warehouse, w.org_documents)
    versions.load_personnel(warehouse, w.return_archives)
    return versions.history(warehouse)


def rekey_personnel(spark, root):
    return lasting_ids.rekey_personnel(_w(spark, root).personnel)


def deficit_runs(spark, root):
    return finances.deficit_runs(_w(spark, root).filings)


def reconcile_officer_pay(spark, root):
    w = _w(spark, root)
    return finances.reconcile_officer_pay(w.filings, w.personnel)


def name_search_index(spark, root):
    return name_index.name_search_index(_w(spark, root).organizations)


def amended_pay_differences(spark, root):
    w = _w(spark, root)
    return loads.amended_pay_differences(w.return_archives, w.personnel)


def load_rejects_summary(spark, root):
    w = _w(spark, root)
    return loads.load_rejects_summary(w.search_pages, w.org_documents, w.return_archives)


def nightly_refresh(spark, root):
    w = _w(spark, root)
    out = loads.nightly_refresh(w.search_pages, w.org_documents, w.return_archives, w.organizations, w.filings,
                                w.personnel, w.ai_analyses, w.run_ledger)
    return out["integrity"]


# ---- streaming loads: run the stream over the landed table to its end, return the result

def _stream_folder(spark, name):
    out = scratch_folder(spark, name)
    return out, f"{out}/_checkpoint"


def stream_search_pages_ingest(spark, root):
    w = _w(spark, root)
    out, ck = _stream_folder(spark, "search-pages-stream")
    s = SL.SearchPagesStream(spark, w.organizations, out)
    SL.run_to_end(SL.landed_stream(spark, root, "search_pages", w.search_pages.schema), s.handle, ck)
    return s.organizations()


def stream_ingest_state_counts(spark, root):
    w = _w(spark, root)
    out, ck = _stream_folder(spark, "state-counts-stream")
    s = SL.SearchPagesStream(spark, w.organizations, out)
    SL.run_to_end(SL.landed_stream(spark, root, "search_pages", w.search_pages.schema), s.handle, ck)
    return s.state_counts()


def stream_filing_documents_enrich(spark, root):
    w = _w(spark, root)
    out, ck = _stream_folder(spark, "filing-documents-stream")
    s = SL.FilingDocumentsStream(spark, w.organizations, w.filings, out)
    SL.run_to_end(SL.landed_stream(spark, root, "org_documents", w.org_documents.schema), s.handle, ck)
    return s.filings()


def stream_return_archives_ingest(spark, root):
    w = _w(spark, root)
    out, ck = _stream_folder(spark, "return-archives-stream")
    s = SL.ReturnArchivesStream(spark, w.organizations, w.filings, w.personnel, out)
    SL.run_to_end(SL.landed_stream(spark, root, "return_archives", w.return_archives.schema), s.handle, ck)
    return s.personnel()
