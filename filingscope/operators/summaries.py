"""Grouped summaries of the warehouse: cohort sizes, sector and state panels,
load volumes and analysis costs.

Every summary is a single groupBy so Spark aggregates partially inside each
task before the shuffle; a hot organization or state therefore never lands
whole in one task.  Distinct counts that only need an estimate use
mergeable HLL sketches, quantiles use ``percentile_approx``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expr import WIDE_PCT, canonical_ein, exact_pct, lenient_total, sql_pct, sql_tax_year, strip_text
from .cohorts import plausible, qualifying, qualifying_predicate

# HLL sketch size: 2^14 buckets, about 0.8% relative standard error; small
# sets stay in the sketch's exact list mode.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def _approx_distinct(c) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, HLL_LG_K))


def working_set_size(filings: DataFrame) -> DataFrame:
    """Organizations and filings of the plausible cohort, per tax year and overall.

    ``rollup`` computes the per-year rows and the all-years row (tax_prd_yr
    NULL) in one aggregation.
    """
    p = plausible(filings).select("ein", "tax_prd_yr")
    years = p.rollup("tax_prd_yr").agg(
        F.count_distinct("ein").alias("organizations"), F.count(F.lit(1)).alias("filings"),
        F.grouping("tax_prd_yr").alias("_all"),
    )
    # Filings without a readable year count in the total only.
    return years.filter((F.col("_all") == 1) | F.col("tax_prd_yr").isNotNull()).drop("_all")


WORKING_SET_SIZE_SQL = f"""
WITH p AS (
  SELECT * FROM (SELECT ein, {sql_tax_year()} AS tax_prd_yr,
                        {sql_pct("(totrevenue - totfuncexpns)", "totrevenue")} AS margin_pct
                 FROM filings WHERE totrevenue >= 10000000)
  WHERE margin_pct IS NULL OR margin_pct BETWEEN -100 AND 100)
SELECT tax_prd_yr, count(DISTINCT ein) AS organizations, count(*) AS filings FROM p
WHERE tax_prd_yr IS NOT NULL GROUP BY tax_prd_yr
UNION ALL
SELECT NULL, count(DISTINCT ein), count(*) FROM p
"""


def approx_working_set_by_state(filings: DataFrame, orgs: DataFrame) -> DataFrame:
    """Estimated distinct organizations of the plausible cohort per state and year."""
    p = plausible(filings).select("ein", "tax_prd_yr").join(orgs.select("ein", "state"), "ein", "inner")
    return p.groupBy("state", "tax_prd_yr").agg(_approx_distinct("ein").cast("double").alias("approx_organizations"))


def approx_officer_pay_quantiles(filings: DataFrame, orgs: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of filing officer pay per sector and year."""
    q = qualifying(filings).select("ein", "tax_prd_yr", "compnsatncurrofcr").join(
        orgs.select("ein", F.substring("ntee_code", 1, 1).alias("sector")), "ein", "inner"
    )
    pct = F.percentile_approx("compnsatncurrofcr", [0.5, 0.9], QUANTILE_ACCURACY)
    return q.groupBy("sector", "tax_prd_yr").agg(F.count(F.lit(1)).alias("filings"), pct.alias("_p")).select(
        "sector", "tax_prd_yr", "filings", F.col("_p")[0].cast("bigint").alias("p50_officer_comp"),
        F.col("_p")[1].cast("bigint").alias("p90_officer_comp"),
    )


def approx_distinct_officers(personnel: DataFrame, orgs: DataFrame) -> DataFrame:
    """Estimated distinct people, and officers among them, per organization state and year.

    A person is a distinct (ein, exact person_name) pair.
    """
    p = personnel.filter(F.col("tax_prd_yr").isNotNull() & F.col("person_name").isNotNull()).select(
        "ein", "tax_prd_yr", "is_officer", F.concat_ws("\u0001", "ein", "person_name").alias("_person")
    )
    j = p.join(orgs.select("ein", "state"), "ein", "inner")
    return j.groupBy("state", "tax_prd_yr").agg(
        F.count(F.lit(1)).alias("rows"),
        _approx_distinct("_person").alias("people_estimate"),
        _approx_distinct(F.when(F.col("is_officer"), F.col("_person"))).alias("officers_estimate"),
    )


def _cohort_panel(filings: DataFrame, orgs: DataFrame, group_col: str, group_expr) -> DataFrame:
    q = qualifying(filings).select("ein", "tax_prd_yr", "totrevenue", "totfuncexpns", "compnsatncurrofcr").join(
        orgs.select("ein", group_expr.alias(group_col)), "ein", "inner"
    )
    both = F.col("totrevenue").isNotNull() & F.col("totfuncexpns").isNotNull()
    agg = q.groupBy(group_col, "tax_prd_yr").agg(
        F.count_distinct("ein").alias("organizations"),
        F.count(F.lit(1)).alias("filings"),
        F.sum("totrevenue").alias("total_revenue"),
        F.sum("totfuncexpns").alias("total_expenses"),
        F.sum("compnsatncurrofcr").alias("total_officer_comp"),
        F.sum(F.when(both, F.col("totrevenue") - F.col("totfuncexpns"))).alias("_pooled_surplus"),
        F.sum(F.when(both, F.col("totrevenue"))).alias("_pooled_revenue"),
    )
    return agg.withColumn("pooled_margin_pct", exact_pct("_pooled_surplus", "_pooled_revenue", WIDE_PCT)).drop(
        "_pooled_surplus", "_pooled_revenue"
    )


def sector_year_summary(filings: DataFrame, orgs: DataFrame) -> DataFrame:
    """Qualifying filings summarised per sector letter and tax year."""
    return _cohort_panel(filings, orgs, "sector", F.substring("ntee_code", 1, 1))


def state_year_summary(filings: DataFrame, orgs: DataFrame) -> DataFrame:
    """Qualifying filings summarised per organization state and tax year."""
    return _cohort_panel(filings, orgs, "state", F.col("state"))


def _panel_sql(group_sql: str, group_col: str) -> str:
    return f"""
WITH q AS (SELECT f.ein, {sql_tax_year("f.tax_prd")} AS tax_prd_yr, f.totrevenue, f.totfuncexpns,
                  f.compnsatncurrofcr, {group_sql} AS {group_col}
           FROM filings f JOIN organizations o ON o.ein = f.ein
           WHERE f.totrevenue >= 10000000 AND f.compnsatncurrofcr >= 50000),
g AS (SELECT {group_col}, tax_prd_yr, count(DISTINCT ein) AS organizations, count(*) AS filings,
             CAST(sum(totrevenue) AS BIGINT) AS total_revenue, CAST(sum(totfuncexpns) AS BIGINT) AS total_expenses,
             CAST(sum(compnsatncurrofcr) AS BIGINT) AS total_officer_comp,
             sum(CASE WHEN totfuncexpns IS NOT NULL THEN totrevenue - totfuncexpns END) AS ps,
             sum(CASE WHEN totfuncexpns IS NOT NULL THEN totrevenue END) AS pr
      FROM q GROUP BY {group_col}, tax_prd_yr)
SELECT {group_col}, tax_prd_yr, organizations, filings, total_revenue, total_expenses, total_officer_comp,
       {sql_pct("ps", "pr", WIDE_PCT)} AS pooled_margin_pct
FROM g
"""


SECTOR_YEAR_SUMMARY_SQL = _panel_sql("substr(o.ntee_code, 1, 1)", "sector")
STATE_YEAR_SUMMARY_SQL = _panel_sql("o.state", "state")


def personnel_coverage(filings: DataFrame, personnel: DataFrame) -> DataFrame:
    """Per tax year: qualifying filings, how many have personnel loaded, and who lacks it.

    Personnel is counted per filing_id first (partial aggregation), so the
    join sees one row per filing.
    """
    q = qualifying(filings).select("id", "ein", "tax_prd_yr")
    per_filing = personnel.filter(F.col("filing_id").isNotNull()).groupBy("filing_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    j = q.join(per_filing, q["id"] == per_filing["filing_id"], "left").select(
        "ein", "tax_prd_yr", F.coalesce(F.col("_n"), F.lit(0)).alias("_n")
    )
    per_org = j.groupBy("tax_prd_yr", "ein").agg(
        F.count(F.lit(1)).alias("_q"),
        F.count_if(F.col("_n") > 0).alias("_c"),
        F.sum("_n").alias("_rows"),
    )
    return per_org.groupBy("tax_prd_yr").agg(
        F.sum("_q").alias("qualifying"),
        F.sum("_c").alias("covered"),
        F.sum("_rows").alias("personnel_rows"),
        F.count_if(F.col("_c") == 0).alias("organizations_uncovered"),
    ).withColumn("covered_pct", exact_pct("covered", "qualifying"))


PERSONNEL_COVERAGE_SQL = f"""
WITH q AS (SELECT id, ein, {sql_tax_year()} AS tax_prd_yr FROM filings
           WHERE totrevenue >= 10000000 AND compnsatncurrofcr >= 50000),
n AS (SELECT filing_id, count(*) AS n FROM personnel GROUP BY filing_id),
j AS (SELECT q.*, coalesce(n.n, 0) AS n FROM q LEFT JOIN n ON n.filing_id = q.id),
o AS (SELECT tax_prd_yr, ein, count(*) AS qf, count(*) FILTER (WHERE n > 0) AS cf, sum(n) AS rows
      FROM j GROUP BY tax_prd_yr, ein),
y AS (SELECT tax_prd_yr, CAST(sum(qf) AS BIGINT) AS qualifying, CAST(sum(cf) AS BIGINT) AS covered,
             CAST(sum(rows) AS BIGINT) AS personnel_rows, count(*) FILTER (WHERE cf = 0) AS organizations_uncovered
      FROM o GROUP BY tax_prd_yr)
SELECT *, {sql_pct("covered", "qualifying")} AS covered_pct FROM y
"""


def organization_freshness(orgs: DataFrame, filings: DataFrame, personnel: DataFrame) -> DataFrame:
    """How current each organization's stored data is (EINs compared as stored)."""
    f = filings.groupBy("ein").agg(
        F.count(F.lit(1)).alias("filings"),
        F.max(F.substring("tax_prd", 1, 4).try_cast("smallint")).alias("newest_tax_year"),
    )
    years = personnel.filter(F.col("tax_prd_yr").isNotNull()).select("ein", "tax_prd_yr").distinct()
    p = years.groupBy("ein").agg(
        F.count(F.lit(1)).alias("pay_years"),
        F.max("tax_prd_yr").alias("newest_pay_year"),
        F.collect_set("tax_prd_yr").alias("_years"),
    )
    j = orgs.select("ein", "first_seen_at", "last_refreshed_at").join(f, "ein", "left").join(p, "ein", "left")
    return j.select(
        "ein", "first_seen_at", "last_refreshed_at", F.coalesce(F.col("filings"), F.lit(0)).alias("filings"),
        "newest_tax_year", F.coalesce(F.col("pay_years"), F.lit(0)).alias("pay_years"), "newest_pay_year",
        (
            F.col("newest_tax_year").isNotNull()
            & ~F.coalesce(F.array_contains(F.col("_years"), F.col("newest_tax_year")), F.lit(False))
        ).alias("pay_gap"),
    )


ORGANIZATION_FRESHNESS_SQL = """
WITH f AS (SELECT ein, count(*) AS filings, max(TRY_CAST(substr(tax_prd, 1, 4) AS SMALLINT)) AS newest_tax_year
           FROM filings GROUP BY ein),
p AS (SELECT ein, count(DISTINCT tax_prd_yr) AS pay_years, max(tax_prd_yr) AS newest_pay_year
      FROM personnel WHERE tax_prd_yr IS NOT NULL GROUP BY ein)
SELECT o.ein, o.first_seen_at, o.last_refreshed_at, coalesce(f.filings, 0) AS filings, f.newest_tax_year,
       coalesce(p.pay_years, 0) AS pay_years, p.newest_pay_year,
       f.newest_tax_year IS NOT NULL AND NOT EXISTS (
         SELECT 1 FROM personnel x WHERE x.ein = o.ein AND x.tax_prd_yr = f.newest_tax_year) AS pay_gap
FROM organizations o LEFT JOIN f ON f.ein = o.ein LEFT JOIN p ON p.ein = o.ein
"""


def person_year_totals(personnel: DataFrame) -> DataFrame:
    """Each person's pay summed over all titles held at one organization in one year."""
    p = personnel.filter(
        F.col("ein").isNotNull() & F.col("tax_prd_yr").isNotNull() & F.col("person_name").isNotNull()
    )
    return p.groupBy("ein", "tax_prd_yr", "person_name").agg(
        F.count(F.lit(1)).cast("int").alias("titles"),
        F.sum(lenient_total()).alias("total_comp"),
        F.max("hours_per_week").alias("max_hours"),
        F.coalesce(F.bool_or("is_officer"), F.lit(False)).alias("any_officer"),
    )


PERSON_YEAR_TOTALS_SQL = """
SELECT ein, tax_prd_yr, person_name, CAST(count(*) AS INTEGER) AS titles,
       CAST(sum(compensation + coalesce(related_comp, 0) + coalesce(other_comp, 0)) AS BIGINT) AS total_comp,
       max(hours_per_week) AS max_hours, coalesce(bool_or(is_officer), false) AS any_officer
FROM personnel WHERE ein IS NOT NULL AND tax_prd_yr IS NOT NULL AND person_name IS NOT NULL
GROUP BY ein, tax_prd_yr, person_name
"""


def loaded_return_keys(personnel: DataFrame) -> DataFrame:
    """Canonical (ein, tax year) pairs already loaded: the resume set of the pay load."""
    p = personnel.select(canonical_ein("ein").alias("ein"), "tax_prd_yr", "ingested_at").filter(
        F.col("ein").isNotNull() & F.col("tax_prd_yr").isNotNull()
    )
    return p.groupBy("ein", "tax_prd_yr").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def personnel_load_counts(personnel: DataFrame) -> DataFrame:
    """Loaded officer pay per tax year: rows, organizations, filings and paid rows."""
    paid = (
        F.coalesce(F.col("compensation"), F.lit(0))
        + F.coalesce(F.col("related_comp"), F.lit(0))
        + F.coalesce(F.col("other_comp"), F.lit(0))
    ) > 0
    return personnel.groupBy("tax_prd_yr").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ein").alias("organizations"),
        F.count_distinct("filing_id").alias("filings"),
        F.count_if(paid).alias("paid_rows"),
    )


PERSONNEL_LOAD_COUNTS_SQL = """
SELECT tax_prd_yr, count(*) AS rows, count(DISTINCT ein) AS organizations, count(DISTINCT filing_id) AS filings,
       count(*) FILTER (WHERE coalesce(compensation, 0) + coalesce(related_comp, 0) + coalesce(other_comp, 0) > 0)
         AS paid_rows
FROM personnel GROUP BY tax_prd_yr
"""


def load_run_history(ledger: DataFrame) -> DataFrame:
    """The load run ledger per job and status: counts, totals and mean run time."""
    finished = F.col("started_at").isNotNull() & F.col("finished_at").isNotNull()
    seconds = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    return ledger.groupBy("pipeline", "status").agg(
        F.count(F.lit(1)).alias("runs"),
        F.coalesce(F.sum("orgs_processed"), F.lit(0)).cast("bigint").alias("orgs_processed"),
        F.coalesce(F.sum("orgs_errored"), F.lit(0)).cast("bigint").alias("orgs_errored"),
        F.min("started_at").alias("first_started_at"),
        F.max("started_at").alias("last_started_at"),
        F.count_if(finished).alias("finished_runs"),
        F.avg(F.when(finished, seconds)).alias("mean_seconds"),
    )


LOAD_RUN_HISTORY_SQL = """
SELECT pipeline, status, count(*) AS runs, CAST(coalesce(sum(orgs_processed), 0) AS BIGINT) AS orgs_processed,
       CAST(coalesce(sum(orgs_errored), 0) AS BIGINT) AS orgs_errored, min(started_at) AS first_started_at,
       max(started_at) AS last_started_at,
       count(*) FILTER (WHERE started_at IS NOT NULL AND finished_at IS NOT NULL) AS finished_runs,
       avg(CASE WHEN finished_at IS NOT NULL
                THEN (epoch_us(finished_at) - epoch_us(started_at)) / 1000000.0 END) AS mean_seconds
FROM run_ledger GROUP BY pipeline, status
"""


def analysis_costs(analyses: DataFrame) -> DataFrame:
    """Stored model analyses per model and tax year: counts, tokens and exact cost."""
    return analyses.groupBy("model", "tax_prd_yr").agg(
        F.count(F.lit(1)).alias("analyses"),
        F.count_distinct("filing_id").alias("filings"),
        F.coalesce(F.sum("tokens_in"), F.lit(0)).cast("bigint").alias("tokens_in"),
        F.coalesce(F.sum("tokens_out"), F.lit(0)).cast("bigint").alias("tokens_out"),
        F.coalesce(F.sum("cost_usd"), F.lit(0)).cast("decimal(20,6)").alias("cost_usd"),
        F.count_if(F.col("insights").isNull()).alias("missing_insights"),
        F.min("analyzed_at").alias("first_at"),
        F.max("analyzed_at").alias("last_at"),
    )


ANALYSIS_COSTS_SQL = """
SELECT model, tax_prd_yr, count(*) AS analyses, count(DISTINCT filing_id) AS filings,
       CAST(coalesce(sum(tokens_in), 0) AS BIGINT) AS tokens_in, CAST(coalesce(sum(tokens_out), 0) AS BIGINT)
         AS tokens_out,
       CAST(coalesce(sum(cost_usd), 0) AS DECIMAL(20,6)) AS cost_usd,
       count(*) FILTER (WHERE insights IS NULL) AS missing_insights, min(analyzed_at) AS first_at,
       max(analyzed_at) AS last_at
FROM ai_analyses GROUP BY model, tax_prd_yr
"""


def outlook_distribution(analyses: DataFrame) -> DataFrame:
    """Cleaned analysis outlooks per tax year with their share of the year."""
    clean = F.lower(strip_text("outlook"))
    a = analyses.select("tax_prd_yr", F.when(clean != "", clean).alias("outlook_clean"))
    g = a.groupBy("tax_prd_yr", "outlook_clean").agg(F.count(F.lit(1)).alias("analyses"))
    year_total = F.sum("analyses").over(Window.partitionBy("tax_prd_yr"))
    return g.withColumn("share_pct", exact_pct("analyses", year_total))


def revenue_bands(filings: DataFrame, steps: int = 40) -> DataFrame:
    """Tag each qualifying filing with its band on the log-spaced revenue scale.

    The scale bounds are one aggregate row, broadcast to every task (its size
    is one row whatever the data size).
    """
    q = filings.filter(qualifying_predicate()).select("id", "ein", "tax_prd", "totrevenue")
    bounds = q.agg(F.min("totrevenue").alias("lo"), F.max("totrevenue").alias("hi")).select(
        F.when(F.coalesce(F.col("lo"), F.lit(0)) == 0, F.lit(10_000_000)).otherwise(F.col("lo")).alias("lo"),
        F.when(F.coalesce(F.col("hi"), F.lit(0)) == 0, F.lit(1_000_000_000)).otherwise(F.col("hi")).alias("hi"),
    )
    edges = bounds.select(
        F.lit(1).alias("_k"),
        F.transform(
            F.sequence(F.lit(0), F.lit(steps)),
            lambda i: F.floor(
                F.exp(F.log(F.col("lo")) + (i / F.lit(float(steps))) * (F.log(F.col("hi")) - F.log(F.col("lo"))))
                + 0.5
            ).cast("bigint"),
        ).alias("edges"),
    )
    j = q.withColumn("_k", F.lit(1)).join(F.broadcast(edges), "_k", "inner")
    below = F.size(F.filter(F.slice(F.col("edges"), 1, steps), lambda e: e <= F.col("totrevenue")))
    band = F.greatest(below - 1, F.lit(0)).cast("int")
    return j.withColumn("band", band).select(
        "id", "ein", "tax_prd", "totrevenue", "band",
        F.element_at("edges", F.col("band") + 1).alias("band_lo"),
        F.when(F.col("band") < steps - 1, F.element_at("edges", F.col("band") + 2)).alias("band_hi"),
    )


OUTLOOK_DISTRIBUTION_SQL = f"""
WITH a AS (SELECT tax_prd_yr, nullif(lower(regexp_replace(outlook, '^\\s+|\\s+$', '', 'g')), '') AS outlook_clean
           FROM ai_analyses),
g AS (SELECT tax_prd_yr, outlook_clean, count(*) AS analyses FROM a GROUP BY ALL),
y AS (SELECT *, sum(analyses) OVER (PARTITION BY tax_prd_yr) AS n FROM g)
SELECT tax_prd_yr, outlook_clean, analyses, {sql_pct("analyses", "n")} AS share_pct FROM y
"""

LOADED_RETURN_KEYS_SQL = """
WITH p AS (SELECT regexp_replace(ein, '[\\s-]', '', 'g') AS s, tax_prd_yr, ingested_at FROM personnel),
c AS (SELECT CASE WHEN regexp_full_match(s, '[0-9]+') THEN lpad(CAST(CAST(s AS HUGEINT) AS VARCHAR), 9, '0') END
             AS ein, tax_prd_yr, ingested_at FROM p)
SELECT ein, tax_prd_yr, count(*) AS rows, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM c WHERE ein IS NOT NULL AND tax_prd_yr IS NOT NULL GROUP BY ein, tax_prd_yr
"""

REVENUE_BANDS_SQL = """
WITH q AS (SELECT id, ein, tax_prd, totrevenue FROM filings WHERE totrevenue >= 10000000 AND compnsatncurrofcr >= 50000),
b AS (SELECT CASE WHEN coalesce(min(totrevenue), 0) = 0 THEN 10000000 ELSE min(totrevenue) END AS lo,
             CASE WHEN coalesce(max(totrevenue), 0) = 0 THEN 1000000000 ELSE max(totrevenue) END AS hi FROM q),
e AS (SELECT i, CAST(floor(exp(ln(lo) + (i / 40.0) * (ln(hi) - ln(lo))) + 0.5) AS BIGINT) AS edge
      FROM b, range(0, 41) r(i)),
t AS (SELECT q.*, greatest((SELECT count(*) FROM e WHERE e.i < 40 AND e.edge <= q.totrevenue) - 1, 0) AS band FROM q)
SELECT t.id, t.ein, t.tax_prd, t.totrevenue, CAST(t.band AS INTEGER) AS band, lo.edge AS band_lo,
       CASE WHEN t.band < 39 THEN hi.edge END AS band_hi
FROM t JOIN e lo ON lo.i = t.band JOIN e hi ON hi.i = t.band + 1
"""
