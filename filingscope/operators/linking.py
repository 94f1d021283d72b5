"""Joins between filings, organizations, personnel and stored analyses.

All joins are equi-joins on keys.  No side is forced to broadcast: with
adaptive execution on, Spark converts a join to a broadcast at run time
only when the measured size of a side is under the broadcast threshold, and
falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expr import canonical_ein, sql_pct, sql_tax_year, tax_year
from .cohorts import plausible
from .positions import ordered_position


def filings_with_organizations(filings: DataFrame, orgs: DataFrame) -> DataFrame:
    """Each filing with its organization's name, city, state and NTEE code."""
    o = orgs.select(
        "ein",
        F.col("name").alias("org_name"),
        F.col("city").alias("org_city"),
        F.col("state").alias("org_state"),
        "ntee_code",
    )
    f = filings.select(
        "id", "ein", "tax_prd", tax_year("tax_prd").alias("tax_prd_yr"), "form_type", "totrevenue",
        "totfuncexpns", "compnsatncurrofcr", "noemployees",
    )
    return f.join(o, "ein", "inner").select(
        "id", "ein", "tax_prd", "tax_prd_yr", "form_type", "totrevenue", "totfuncexpns", "compnsatncurrofcr",
        "noemployees", "org_name", "org_city", "org_state", "ntee_code",
    )


FILINGS_WITH_ORGANIZATIONS_SQL = f"""
SELECT f.id, f.ein, f.tax_prd, {sql_tax_year("f.tax_prd")} AS tax_prd_yr, f.form_type, f.totrevenue,
       f.totfuncexpns, f.compnsatncurrofcr, f.noemployees,
       o.name AS org_name, o.city AS org_city, o.state AS org_state, o.ntee_code
FROM filings f JOIN organizations o ON o.ein = f.ein
"""


def personnel_with_filings(personnel: DataFrame, filings: DataFrame, orgs: DataFrame) -> DataFrame:
    """Personnel joined to their filing and that filing's organization (inner joins)."""
    f = filings.select(
        F.col("id").alias("filing_id"), F.col("ein").alias("f_ein"), "tax_prd", "totrevenue"
    )
    o = orgs.select(F.col("ein").alias("f_ein"), F.col("name").alias("org_name"), F.col("state").alias("org_state"))
    p = personnel.select(
        "id", "filing_id", "tax_prd_yr", "person_name", "title", "compensation", "related_comp", "other_comp"
    )
    return (
        p.join(f, "filing_id", "inner")
        .join(o, "f_ein", "inner")
        .select(
            "id", "filing_id", F.col("f_ein").alias("ein"), "tax_prd", "tax_prd_yr", "person_name", "title",
            "compensation", "related_comp", "other_comp", "totrevenue", "org_name", "org_state",
        )
    )


PERSONNEL_WITH_FILINGS_SQL = """
SELECT p.id, p.filing_id, f.ein, f.tax_prd, p.tax_prd_yr, p.person_name, p.title,
       p.compensation, p.related_comp, p.other_comp, f.totrevenue, o.name AS org_name, o.state AS org_state
FROM personnel p JOIN filings f ON f.id = p.filing_id JOIN organizations o ON o.ein = f.ein
"""


def pick_analyses(analyses: DataFrame) -> DataFrame:
    """One stored analysis per filing_id: latest analyzed_at (NULL oldest), then highest id.

    An aggregation rather than a window: partial max_by runs map-side, so a
    filing with many analyses never gathers them in one task.
    """
    order = F.struct(F.col("analyzed_at"), F.col("id"))
    payload = F.struct(
        F.col("id").alias("analysis_id"), "model", "insights", "outlook", "flags", "analyzed_at"
    )
    return (
        analyses.filter(F.col("filing_id").isNotNull())
        .groupBy("filing_id")
        .agg(F.max_by(payload, order).alias("a"))
        .select("filing_id", "a.*")
    )


def filings_with_analyses(filings: DataFrame, analyses: DataFrame) -> DataFrame:
    """Every filing with its stored analysis, NULLs when it has none."""
    a = pick_analyses(analyses)
    return (
        filings.select("id", "ein", "tax_prd")
        .join(a, F.col("id") == a["filing_id"], "left")
        .select("id", "ein", "tax_prd", "analysis_id", "model", "insights", "outlook", "flags", "analyzed_at")
    )


FILINGS_WITH_ANALYSES_SQL = """
WITH a AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY filing_id ORDER BY analyzed_at DESC NULLS LAST, id DESC) AS rn
    FROM ai_analyses WHERE filing_id IS NOT NULL) WHERE rn = 1)
SELECT f.id, f.ein, f.tax_prd, a.id AS analysis_id, a.model, a.insights, a.outlook, a.flags, a.analyzed_at
FROM filings f LEFT JOIN a ON a.filing_id = f.id
"""


def latest_filings(filings: DataFrame, orgs: DataFrame, analyses: DataFrame) -> DataFrame:
    """Exactly one row per organization: its newest plausible filing, with any analysis."""
    p = plausible(filings).join(orgs.select("ein"), "ein", "left_semi")
    w = Window.partitionBy("ein").orderBy(F.col("tax_prd_yr").desc_nulls_last(), F.col("tax_prd").desc())
    newest = (
        p.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn", "city", "state", "name")
    )
    o = orgs.select("ein", "name", "city", "state", "ntee_code")
    a = pick_analyses(analyses).select("filing_id", "insights", "outlook", "flags")
    return (
        newest.join(o, "ein", "inner")
        .join(a, newest["id"] == a["filing_id"], "left")
        .select(
            "name", "city", "state", "ntee_code", "ein", "tax_prd_yr", "form_type", "totrevenue", "totfuncexpns",
            "surplus", "margin_pct", "totassetsend", "netassetsend", "noemployees", "prgmservrev",
            "program_rev_pct", "insights", "outlook", "flags",
        )
    )


LATEST_FILINGS_SQL = f"""
WITH m AS (
  SELECT *, {sql_tax_year()} AS tax_prd_yr, totrevenue - totfuncexpns AS surplus,
         {sql_pct("(totrevenue - totfuncexpns)", "totrevenue")} AS margin_pct,
         {sql_pct("coalesce(prgmservrev, 0)", "totrevenue")} AS program_rev_pct
  FROM filings WHERE totrevenue >= 10000000),
p AS (SELECT * FROM m WHERE (margin_pct IS NULL OR margin_pct BETWEEN -100 AND 100)
        AND ein IN (SELECT ein FROM organizations)),
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ein ORDER BY tax_prd_yr DESC NULLS LAST,
        tax_prd DESC) AS rn FROM p) WHERE rn = 1),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY filing_id ORDER BY analyzed_at DESC NULLS LAST,
        id DESC) AS rn FROM ai_analyses WHERE filing_id IS NOT NULL) WHERE rn = 1)
SELECT o.name, o.city, o.state, o.ntee_code, n.ein, n.tax_prd_yr, n.form_type, n.totrevenue, n.totfuncexpns,
       n.surplus, n.margin_pct, n.totassetsend, n.netassetsend, n.noemployees, n.prgmservrev, n.program_rev_pct,
       a.insights, a.outlook, a.flags
FROM n JOIN organizations o ON o.ein = n.ein LEFT JOIN a ON a.filing_id = n.id
"""


def worklist_eins(orgs: DataFrame, filings: DataFrame, state: str | None = None,
                  force: bool = False) -> DataFrame:
    """Canonical EINs that still need their filings fetched (all of them when ``force``)."""
    o = orgs
    if state:
        o = o.filter(F.col("state") == state.upper())
    cand = o.select(canonical_ein("ein").alias("ein")).filter(F.col("ein").isNotNull()).distinct()
    if not force:
        done = filings.select(canonical_ein("ein").alias("ein")).filter(F.col("ein").isNotNull())
        cand = cand.join(done, "ein", "left_anti")
    return cand


def enrichment_worklist(orgs: DataFrame, filings: DataFrame, state: str | None = None, limit: int = 0,
                        force: bool = False) -> DataFrame:
    """EINs that still need their filings fetched, in EIN order, with 1-based positions.

    EINs compare zero-padded.  ``limit`` 0 means no limit; with a limit the
    first rows come from a top-k, otherwise positions come from a
    distributed sort so the list never passes through one task.
    """
    cand = worklist_eins(orgs, filings, state, force)
    if limit and limit > 0:
        top = cand.orderBy("ein").limit(limit)
        return top.select("ein", F.row_number().over(Window.orderBy("ein")).cast("int").alias("position"))
    return ordered_position(cand, [], [F.col("ein")]).select("ein", "position")
