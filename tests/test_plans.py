"""Plan shape: filters reach the scan, top-k is limited per task, estimates stay within their bounds."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from filingscope.operators import cohorts, summaries, trends
from filingscope.plans import directory, dossiers
from filingscope.sources.warehouse import Warehouse

from .conftest import data_root
from .oracle import duck


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _w(spark, folder="sf0.01"):
    return Warehouse(spark, os.path.join(data_root(), folder))


def test_cohort_filter_reaches_the_scan(spark):
    plan = _plan(cohorts.qualifying_filings(_w(spark).filings))
    assert "PushedFilters: [IsNotNull(totrevenue), IsNotNull(compnsatncurrofcr), GreaterThanOrEqual(totrevenue" in plan
    assert "raw_json" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_top_k_per_group_is_a_window_group_limit(spark):
    plan = _plan(trends.top_paid_personnel(_w(spark).personnel))
    assert "WindowGroupLimit" in plan
    plan = _plan(directory.directory_per_state(_w(spark).filings, _w(spark).organizations))
    assert "WindowGroupLimit" in plan


def test_global_top_k_takes_ordered(spark):
    plan = _plan(directory.organization_directory(_w(spark).filings, _w(spark).organizations))
    assert "TakeOrderedAndProject" in plan


def test_no_python_outside_archive_unpacking(spark):
    w = _w(spark)
    for df in (directory.organization_directory(w.filings, w.organizations),
               dossiers.analyst_briefs(w.organizations, w.filings, w.personnel),
               trends.active_year_rosters(w.filings, w.personnel)):
        p = _plan(df)
        assert "Python" not in p and "ArrowEval" not in p


def test_approximate_counts_within_bounds(spark):
    for folder in ("sf0.01", "sf0.1"):
        w = _w(spark, folder)
        root = os.path.join(data_root(), folder)
        got = {(r[0], r[1]): r[2] for r in summaries.approx_working_set_by_state(w.filings, w.organizations).collect()}
        want = dict(((r["state"], r["tax_prd_yr"]), r["n"]) for r in cohorts.plausible(w.filings).select(
            "ein", "tax_prd_yr").join(
            w.organizations.select("ein", "state"), "ein").groupBy("state", "tax_prd_yr").agg(
            F.count_distinct("ein").alias("n")).collect())
        assert set(got) == set(want)
        for k, n in want.items():
            assert got[k] == n if n <= 100 else abs(got[k] - n) <= 0.05 * n
        people = duck(root, """
            SELECT o.state, p.tax_prd_yr, count(DISTINCT (p.ein, p.person_name)),
                   count(DISTINCT (p.ein, p.person_name)) FILTER (WHERE p.is_officer)
            FROM personnel p JOIN organizations o ON o.ein = p.ein
            WHERE p.tax_prd_yr IS NOT NULL AND p.person_name IS NOT NULL GROUP BY ALL""")
        est = {(r[0], r[1]): (r[3], r[4]) for r in summaries.approx_distinct_officers(w.personnel,
                                                                                      w.organizations).collect()}
        for s, y, n_people, n_off in people:
            for e, n in zip(est[(s, y)], (n_people, n_off)):
                assert abs(e - n) <= (0.05 * n if n >= 100 else 5)


def test_quantiles_are_group_values_within_rank_error(spark):
    import math

    w = _w(spark, "sf0.1")
    q = summaries.approx_officer_pay_quantiles(w.filings, w.organizations).collect()
    vals = {}
    base = cohorts.qualifying(w.filings).join(w.organizations.select(
        "ein", F.substring("ntee_code", 1, 1).alias("sector")), "ein")
    for r in base.select("sector", "tax_prd_yr", "compnsatncurrofcr").collect():
        vals.setdefault((r[0], r[1]), []).append(r[2])
    for r in q:
        v = sorted(vals[(r["sector"], r["tax_prd_yr"])])
        n = len(v)
        assert r["filings"] == n
        for quant, got in ((0.5, r["p50_officer_comp"]), (0.9, r["p90_officer_comp"])):
            target = math.ceil(quant * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_cards_and_briefs_render(spark):
    w = _w(spark)
    cards = dossiers.summary_cards(w.filings)
    assert cards.count() == w.filings.select("ein").distinct().count()
    assert cards.filter(~F.col("revenue_card").rlike(r"^(—|-?\$[0-9]+(\.[0-9])?[BMK]?)$")).count() == 0
    briefs = dossiers.analyst_briefs(w.organizations, w.filings, w.personnel)
    row = briefs.filter(F.size("people_lines") > 0).first()
    assert row is not None and all(line in row["brief"] for line in row["fin_lines"] + row["people_lines"])
    assert briefs.filter(F.size("people_lines") > 20).count() == 0
