"""Maintenance jobs on small made-up tables with known answers."""

from __future__ import annotations

ANALYSIS_SCHEMA = "id bigint, filing_id bigint, ein string, model string"


def test_filings_without_a_year_add_no_row_to_the_working_set(spark):
    from filingscope.operators import summaries

    rows = spark.createDataFrame(
        [("1", "202312", 20_000_000, 1, 1), ("2", "", 20_000_000, 1, 1)],
        "ein string, tax_prd string, totrevenue long, totfuncexpns long, prgmservrev long")
    found = {r["tax_prd_yr"]: r["filings"] for r in summaries.working_set_size(rows).collect()}
    assert found == {2023: 1, None: 2} and summaries.working_set_size(rows).count() == 2


def test_active_years_read_only_the_columns_they_need(spark, sf_dir):
    from filingscope import catalog

    for query in (catalog.summary_cards, catalog.active_filings, catalog.analyst_briefs, catalog.organization_dossiers):
        plan = query(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert not [line for line in plan.splitlines() if "raw_json" in line and "Relation [" not in line]
