"""Hand-sized tables with worked answers for the semantics that are easy to get wrong."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from filingscope.functions.display import fixed1, money, percent1
from filingscope.functions.expr import canonical_ein, exact_pct
from filingscope.operators import cohorts, linking, metrics, trends
from filingscope.plans import directory

from . import fixtures as fx


def _by(df, key, col):
    return {r[key]: r[col] for r in df.collect()}


def test_filing_metrics_are_exact_decimals(spark):
    m = metrics.filing_metrics(fx.filings(spark))
    margin = _by(m, "id", "margin_pct")
    program = _by(m, "id", "program_rev_pct")
    assert margin == {1: Decimal("14.38"), 2: Decimal("-1.01"), 3: Decimal("10.00"), 4: Decimal("-200.00"),
                      5: None, 6: None, 7: Decimal("8.33")}
    assert program == {1: Decimal("50.00"), 2: Decimal("0.00"), 3: Decimal("100.00"), 4: Decimal("50.00"),
                       5: Decimal("10.00"), 6: None, 7: Decimal("50.00")}
    assert _by(m, "id", "surplus")[4] == -60000000


def test_exact_pct_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(23, 160), (-23, 160), (1, 8), (-1, 8), (5, 0), (None, 3)], "n long, d long")
    got = [r[0] for r in df.select(exact_pct("n", "d")).collect()]
    assert got == [Decimal("14.38"), Decimal("-14.38"), Decimal("12.50"), Decimal("-12.50"), None, None]


def test_directory_defaults_keep_ties_and_inclusive_bounds(spark):
    d = directory.directory_candidates(fx.filings(spark), fx.orgs(spark))
    assert sorted(r["tax_prd"] for r in d.collect()) == ["202206", "202212", "202212"]
    top = directory.organization_directory(fx.filings(spark), fx.orgs(spark))
    assert [r["totrevenue"] for r in top.collect()] == [30000000, 20000000, 10000000]


def test_directory_filters_never_select_older_filings(spark):
    f, o = fx.filings(spark), fx.orgs(spark)
    low = directory.organization_directory(f, o, rev_min=5_000_000)
    assert sorted(r["latest_year"] for r in low.collect()) == [2022, 2022, 2023]
    capped = directory.organization_directory(f, o, rev_max=17_000_000)
    assert [r["totrevenue"] for r in capped.collect()] == [10000000]
    assert directory.organization_directory(f, o, year=2020).count() == 0


def test_directory_search_wildcards(spark):
    f, o = fx.filings(spark), fx.orgs(spark)
    assert [r["ein"] for r in cohorts.search_organizations(o, "100%").collect()] == [fx.B]
    assert sorted(r["ein"] for r in cohorts.search_organizations(o, "ALDER").collect()) == [fx.A]
    assert directory.organization_directory(f, o, search="birch").count() == 2


def test_latest_filings_one_per_organization(spark):
    a = spark.createDataFrame([], "id long, filing_id long, model string, insights string, outlook string, "
                                  "flags string, analyzed_at timestamp")
    lf = linking.latest_filings(fx.filings(spark), fx.orgs(spark), a)
    rows = {r["ein"]: (r["tax_prd_yr"], r["totrevenue"]) for r in lf.collect()}
    assert rows == {fx.A: (2022, 20000000), fx.B: (2022, 10000000), fx.C: (2022, 12000000)}


def test_revenue_trend_filters_before_lag(spark):
    t = trends.revenue_trend(fx.filings(spark), fx.orgs(spark), as_of_year=2027)
    prev = {r["tax_prd"] + r["ein"]: r["prev_yr_revenue"] for r in t.collect()}
    assert prev["202312" + fx.A] == 20000000
    assert prev["202212" + fx.B] == 30000000
    assert prev["202312" + fx.C] == 12000000
    assert prev["202212" + fx.A] is None and prev["202206" + fx.B] is None


def test_margin_trend_uses_previous_row(spark):
    t = trends.margin_trend(fx.filings(spark))
    prior = _by(t, "id", "prior_yr_margin")
    assert prior == {1: None, 2: Decimal("14.38"), 3: Decimal("-1.01"), 4: None, 5: Decimal("-200.00"),
                     6: Decimal("8.33"), 7: None}


def test_compensation_changes_lenient_and_strict(spark):
    c = trends.compensation_changes(fx.personnel(spark))
    total = _by(c, "id", "total_comp")
    pct = _by(c, "id", "comp_change_pct")
    assert total[5] == 85000 and total[2] == 183000
    assert pct[2] == Decimal("14.38") and pct[4] is None and pct[7] == Decimal("30.00")
    strict = trends.with_pay_changes(fx.personnel(spark), strict=True)
    assert _by(strict, "id", "total_comp")[5] is None


def test_flags_only_big_changes(spark):
    f = trends.flag_compensation_changes(fx.personnel(spark))
    assert [r["id"] for r in f.filter("big").collect()] == [7]
    assert _by(f, "id", "direction")[2] == "pos"


def test_active_filings_requested_year_falls_back(spark):
    a = trends.active_filings(fx.filings(spark), year=2021)
    row = {r["ein"]: r for r in a.collect()}[fx.A]
    assert row["active_year"] == 2021 and row["filing_id"] == 3 and not row["year_found"]
    roster = trends.active_year_rosters(fx.filings(spark), fx.personnel(spark), year=2021)
    assert roster.filter(F.col("ein") == fx.A).count() == 0


def test_worklist_is_the_anti_join(spark):
    w = linking.enrichment_worklist(fx.orgs(spark), fx.filings(spark))
    assert [(r["ein"], r["position"]) for r in w.collect()] == [(fx.D, 1)]


def test_canonical_ein(spark):
    df = spark.createDataFrame([("12-3456789",), ("12345678",), (" 012345678 ",), ("1234567890",), ("n/a",),
                                (None,), ("",)], "e string")
    got = [r[0] for r in df.select(canonical_ein("e")).collect()]
    assert got == ["123456789", "012345678", "012345678", "1234567890", None, None, None]


def test_money_and_one_decimal_follow_the_page(spark):
    df = spark.createDataFrame(
        [(1_234_000_000.0,), (3_450_000.0,), (999_999.0,), (57_400.0,), (999.0,), (-2_500.0,), (None,)], "v double"
    )
    assert [r[0] for r in df.select(money("v")).collect()] == [
        "$1.2B", "$3.5M", "$1000K", "$57K", "$999", "-$3K", "—"]
    x = spark.createDataFrame([(1.15,), (1.25,), (-0.04,), (14.38,), (None,)], "v double")
    assert [r[0] for r in x.select(fixed1("v")).collect()] == ["1.1", "1.3", "-0.0", "14.4", None]
    assert [r[0] for r in x.select(percent1("v", plus=True)).collect()] == ["+1.1%", "+1.3%", "-0.0%", "+14.4%", "—"]
