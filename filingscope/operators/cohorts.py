"""Filing cohorts and organization lookups.

Cohort predicates are plain column filters on stored columns, so Catalyst
pushes them into the Parquet scan (row-group skipping on revenue and
officer pay) before any derived column is computed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expr import sql_pct, sql_tax_year, tax_year
from .metrics import derive_filing_metrics

REV_MIN = 10_000_000
OFFICER_COMP_MIN = 50_000
MARGIN_LIMIT = 100


def qualifying_predicate(rev_min: float = REV_MIN, officer_comp_min: float = OFFICER_COMP_MIN):
    """Revenue and officer pay both at or above their bounds; NULL fails."""
    return (F.col("totrevenue") >= F.lit(rev_min)) & (F.col("compnsatncurrofcr") >= F.lit(officer_comp_min))


def qualifying(filings: DataFrame, rev_min: float = REV_MIN, officer_comp_min: float = OFFICER_COMP_MIN) -> DataFrame:
    """The shared analysis cohort with derived metrics (all filing columns kept)."""
    return derive_filing_metrics(filings.filter(qualifying_predicate(rev_min, officer_comp_min)))


def qualifying_filings(filings: DataFrame, rev_min: float = REV_MIN,
                       officer_comp_min: float = OFFICER_COMP_MIN) -> DataFrame:
    """Filings with revenue and officer pay at or above the thresholds."""
    return qualifying(filings, rev_min, officer_comp_min).select(
        "id", "ein", "tax_prd", "tax_prd_yr", "totrevenue", "compnsatncurrofcr", "margin_pct"
    )


QUALIFYING_FILINGS_SQL = f"""
SELECT id, ein, tax_prd, {sql_tax_year()} AS tax_prd_yr, totrevenue, compnsatncurrofcr,
       {sql_pct("(totrevenue - totfuncexpns)", "totrevenue")} AS margin_pct
FROM filings WHERE totrevenue >= 10000000 AND compnsatncurrofcr >= 50000
"""


def plausible(filings: DataFrame, rev_min: float = REV_MIN, margin_limit: float = MARGIN_LIMIT) -> DataFrame:
    """Working-set cohort: revenue floor, margin unknown or within +-limit."""
    m = derive_filing_metrics(filings.filter(F.col("totrevenue") >= F.lit(rev_min)))
    return m.filter(F.col("margin_pct").isNull() | F.col("margin_pct").between(-margin_limit, margin_limit))


def plausible_filings(filings: DataFrame, rev_min: float = REV_MIN, margin_limit: float = MARGIN_LIMIT) -> DataFrame:
    return plausible(filings, rev_min, margin_limit).select(
        "id", "ein", "tax_prd", "tax_prd_yr", "totrevenue", "margin_pct"
    )


PLAUSIBLE_FILINGS_SQL = f"""
SELECT * FROM (
  SELECT id, ein, tax_prd, {sql_tax_year()} AS tax_prd_yr, totrevenue,
         {sql_pct("(totrevenue - totfuncexpns)", "totrevenue")} AS margin_pct
  FROM filings WHERE totrevenue >= 10000000)
WHERE margin_pct IS NULL OR margin_pct BETWEEN -100 AND 100
"""


def recent_filings(filings: DataFrame, as_of_year: int = 2025, lookback: int = 5) -> DataFrame:
    """Filings from as_of_year - lookback on, with no upper bound."""
    return (
        filings.withColumn("tax_prd_yr", tax_year("tax_prd"))
        .filter(F.col("tax_prd_yr") >= as_of_year - lookback)
        .select("id", "ein", "tax_prd", "tax_prd_yr", "totrevenue", "totfuncexpns")
    )


RECENT_FILINGS_SQL = f"""
SELECT * FROM (SELECT id, ein, tax_prd, {sql_tax_year()} AS tax_prd_yr, totrevenue, totfuncexpns FROM filings)
WHERE tax_prd_yr >= 2020
"""


def latest_qualifying_year(filings: DataFrame, rev_min: float = REV_MIN,
                           officer_comp_min: float = OFFICER_COMP_MIN) -> DataFrame:
    """Highest qualifying tax year per EIN and how many qualifying filings it holds.

    One aggregation: max of (year, 1) structs would need a second pass, so the
    count of filings in the top year is taken from a max_by over a
    per-(ein, year) partial count, which keeps the shuffle to one per EIN.
    """
    per_year = (
        filings.filter(qualifying_predicate(rev_min, officer_comp_min))
        .withColumn("tax_prd_yr", tax_year("tax_prd"))
        .filter(F.col("tax_prd_yr").isNotNull())
        .groupBy("ein", "tax_prd_yr")
        .agg(F.count(F.lit(1)).cast("int").alias("n"))
    )
    return per_year.groupBy("ein").agg(
        F.max("tax_prd_yr").alias("latest_year"), F.max_by("n", "tax_prd_yr").alias("n_filings")
    )


LATEST_QUALIFYING_YEAR_SQL = f"""
WITH q AS (SELECT ein, {sql_tax_year()} AS y FROM filings
           WHERE totrevenue >= 10000000 AND compnsatncurrofcr >= 50000),
m AS (SELECT ein, max(y) AS latest_year FROM q WHERE y IS NOT NULL GROUP BY ein)
SELECT m.ein, m.latest_year, CAST(count(*) AS INTEGER) AS n_filings
FROM m JOIN q ON q.ein = m.ein AND q.y = m.latest_year GROUP BY m.ein, m.latest_year
"""


def latest_qualifying(filings: DataFrame, rev_min: float = REV_MIN,
                      officer_comp_min: float = OFFICER_COMP_MIN) -> DataFrame:
    """Every qualifying filing in its EIN's latest qualifying year (ties kept).

    A rank over a per-EIN window instead of an aggregate joined back: one
    shuffle on ein, and Spark plans the rank filter as a WindowGroupLimit.
    """
    q = qualifying(filings, rev_min, officer_comp_min).filter(F.col("tax_prd_yr").isNotNull())
    w = Window.partitionBy("ein").orderBy(F.col("tax_prd_yr").desc())
    return q.withColumn("_rk", F.rank().over(w)).filter(F.col("_rk") == 1).drop("_rk")


def latest_qualifying_filings(filings: DataFrame, rev_min: float = REV_MIN,
                              officer_comp_min: float = OFFICER_COMP_MIN) -> DataFrame:
    return latest_qualifying(filings, rev_min, officer_comp_min).select(
        "id", "ein", "tax_prd", "tax_prd_yr", "totrevenue", "totfuncexpns", "compnsatncurrofcr",
        "noemployees", "margin_pct",
    )


LATEST_QUALIFYING_FILINGS_SQL = f"""
WITH q AS (SELECT *, {sql_tax_year()} AS tax_prd_yr FROM filings
           WHERE totrevenue >= 10000000 AND compnsatncurrofcr >= 50000),
m AS (SELECT ein, max(tax_prd_yr) AS y FROM q GROUP BY ein)
SELECT q.id, q.ein, q.tax_prd, q.tax_prd_yr, q.totrevenue, q.totfuncexpns, q.compnsatncurrofcr, q.noemployees,
       {sql_pct("(q.totrevenue - q.totfuncexpns)", "q.totrevenue")} AS margin_pct
FROM q JOIN m ON q.ein = m.ein AND q.tax_prd_yr = m.y
"""


def _profile(orgs: DataFrame) -> DataFrame:
    return orgs.select(
        "ein",
        F.col("name").alias("org_name"),
        F.col("city").alias("org_city"),
        F.col("state").alias("org_state"),
        "ntee_code",
    )


def organization_profiles(orgs: DataFrame, eins: Iterable[str] | DataFrame | None = None) -> DataFrame:
    """Profiles of the listed EINs (exact text), or of every organization.

    A list is turned into a one-column DataFrame and semi-joined, so a long
    list plans as a join rather than a giant IN predicate; a DataFrame of
    EINs is used as is.
    """
    if eins is None:
        return _profile(orgs)
    if not isinstance(eins, DataFrame):
        spark = orgs.sparkSession
        eins = spark.createDataFrame([(e,) for e in dict.fromkeys(eins)], "ein string")
    return _profile(orgs.join(eins.select("ein").distinct(), "ein", "left_semi"))


ORGANIZATION_PROFILES_SQL = """
SELECT ein, name AS org_name, city AS org_city, state AS org_state, ntee_code FROM organizations
"""


def like_pattern(text: str) -> str:
    """The ILIKE pattern for a contains-search; % and _ in the text stay wildcards.

    A backslash before an ordinary character is dropped (Spark rejects it),
    a backslash before % or _ or another backslash keeps escaping it.
    """
    out = []
    i = 0
    while i < len(text):
        ch = text[i]
        if ch == "\\":
            nxt = text[i + 1] if i + 1 < len(text) else ""
            if nxt in ("%", "_", "\\"):
                out.append(ch + nxt)
                i += 2
                continue
            i += 1
            continue
        out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"


def search_organizations(orgs: DataFrame, text: str) -> DataFrame:
    """Organizations whose name contains the text, ignoring case."""
    if not text:
        raise ValueError("search text must be non-empty")
    return _profile(orgs.filter(F.col("name").ilike(like_pattern(text))))


def top_by_revenue(filings: DataFrame, k: int = 2000) -> DataFrame:
    """The k highest-revenue filings, ranked (revenue desc, then ein, tax_prd).

    orderBy + limit plans as TakeOrderedAndProject: every task keeps its own
    top k and only k rows per task reach the final merge, so no full sort or
    shuffle of the table happens.
    """
    top = (
        filings.filter(F.col("totrevenue").isNotNull())
        .select("id", "ein", "tax_prd", "totrevenue")
        .orderBy(F.col("totrevenue").desc(), F.col("ein").asc(), F.col("tax_prd").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("totrevenue").desc(), F.col("ein").asc(), F.col("tax_prd").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", "ein", "tax_prd", "totrevenue")


TOP_BY_REVENUE_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY totrevenue DESC, ein, tax_prd) AS INTEGER) AS rank,
         id, ein, tax_prd, totrevenue
  FROM filings WHERE totrevenue IS NOT NULL) WHERE rank <= 2000
"""
