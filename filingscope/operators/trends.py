"""Per-organization and per-person series: lags, picks and rankings.

"Previous year" always means the previous row of the series, which can be
several years back or in the same year (a second filing, a second title).
Windows partition by the entity (ein, or ein and person) so each group is
one organization's history; rankings over hot groups either use a
WindowGroupLimit (top-k, which Spark evaluates partially before the
shuffle) or the distributed positions of ``positions.ordered_position``.
"""

from __future__ import annotations

from collections.abc import Sequence

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expr import PCT, WIDE_PCT, exact_pct, lenient_total, sql_pct, sql_tax_year, strict_total, tax_year
from .metrics import derive_filing_metrics
from .positions import ordered_position



def _filing_window() -> Window:
    return Window.partitionBy("ein").orderBy(F.col("tax_prd_yr").asc(), F.col("tax_prd").asc(), F.col("id").asc())


def revenue_trend(filings: DataFrame, orgs: DataFrame, as_of_year: int = 2027) -> DataFrame:
    """Recent filings (tax year >= as_of_year - 5) with the previous recent filing's revenue.

    The year filter runs before the lag, so the earliest recent filing has
    no previous value even when older filings exist.
    """
    recent = derive_filing_metrics(filings.drop("state")).filter(F.col("tax_prd_yr") >= as_of_year - 5)
    o = orgs.select("ein", "name", "state")
    joined = recent.join(o, "ein", "inner")
    return joined.select(
        "ein", "name", "state", "tax_prd_yr", "totrevenue", "totfuncexpns", "surplus", "margin_pct",
        F.lag("totrevenue").over(_filing_window()).alias("prev_yr_revenue"), "tax_prd",
    )


REVENUE_TREND_SQL = f"""
WITH r AS (
  SELECT f.*, {sql_tax_year("f.tax_prd")} AS tax_prd_yr, o.name, o.state AS o_state
  FROM filings f JOIN organizations o ON o.ein = f.ein)
SELECT ein, name, o_state AS state, tax_prd_yr, totrevenue, totfuncexpns, totrevenue - totfuncexpns AS surplus,
       {sql_pct("(totrevenue - totfuncexpns)", "totrevenue")} AS margin_pct,
       lag(totrevenue) OVER (PARTITION BY ein ORDER BY tax_prd_yr, tax_prd, id) AS prev_yr_revenue, tax_prd
FROM r WHERE tax_prd_yr >= 2022
"""


def with_prior_margin(filings_with_metrics: DataFrame) -> DataFrame:
    """Add prior_yr_margin: the previous filing's margin over the full history."""
    return filings_with_metrics.withColumn("prior_yr_margin", F.lag("margin_pct").over(_filing_window()))


def margin_trend(filings: DataFrame) -> DataFrame:
    return with_prior_margin(derive_filing_metrics(filings)).select(
        "id", "ein", "tax_prd", "tax_prd_yr", "margin_pct", "prior_yr_margin"
    )


MARGIN_TREND_SQL = f"""
WITH m AS (SELECT *, {sql_tax_year()} AS tax_prd_yr,
                  {sql_pct("(totrevenue - totfuncexpns)", "totrevenue")} AS margin_pct FROM filings)
SELECT id, ein, tax_prd, tax_prd_yr, margin_pct,
       lag(margin_pct) OVER (PARTITION BY ein ORDER BY tax_prd_yr NULLS FIRST, tax_prd, id) AS prior_yr_margin
FROM m
"""


def with_pay_changes(personnel: DataFrame, strict: bool = False) -> DataFrame:
    """Add base/total pay and the change from the same person's previous row.

    People match on ein and exact person_name; rows are ordered by tax year,
    then title (binary), then id.  The percent change is exact and only
    defined when the previous total is above 0.
    """
    total = strict_total() if strict else lenient_total()
    w = Window.partitionBy("ein", "person_name").orderBy(
        F.col("tax_prd_yr").asc(), F.col("title").asc(), F.col("id").asc()
    )
    return (
        personnel.withColumns({"base_comp": F.col("compensation"), "total_comp": total})
        .withColumn("prior_yr_total_comp", F.lag("total_comp").over(w))
        .withColumn("comp_change_dollars", F.col("total_comp") - F.col("prior_yr_total_comp"))
        .withColumn(
            "comp_change_pct",
            F.when(F.col("prior_yr_total_comp") > 0, exact_pct("comp_change_dollars", "prior_yr_total_comp")),
        )
    )


COMPENSATION_COLUMNS = (
    "id", "ein", "tax_prd_yr", "person_name", "title", "hours_per_week", "is_officer", "is_key_employee",
    "base_comp", "related_comp", "other_comp", "total_comp", "prior_yr_total_comp", "comp_change_dollars",
    "comp_change_pct",
)


def compensation_changes(personnel: DataFrame) -> DataFrame:
    """Each personnel row with lenient totals and year-over-year change."""
    return with_pay_changes(personnel, strict=False).select(*COMPENSATION_COLUMNS)


COMPENSATION_CHANGES_SQL = f"""
WITH t AS (SELECT *, compensation + coalesce(related_comp, 0) + coalesce(other_comp, 0) AS total_comp
           FROM personnel),
l AS (SELECT *, lag(total_comp) OVER (PARTITION BY ein, person_name ORDER BY tax_prd_yr NULLS FIRST,
             title NULLS FIRST, id) AS prior_yr_total_comp FROM t)
SELECT id, ein, tax_prd_yr, person_name, title, hours_per_week, is_officer, is_key_employee,
       compensation AS base_comp, related_comp, other_comp, total_comp, prior_yr_total_comp,
       total_comp - prior_yr_total_comp AS comp_change_dollars,
       CASE WHEN prior_yr_total_comp > 0
            THEN {sql_pct("(total_comp - prior_yr_total_comp)", "prior_yr_total_comp")} END AS comp_change_pct
FROM l
"""


def flag_compensation_changes(personnel: DataFrame, threshold: float = 20) -> DataFrame:
    """Flag big (|pct| strictly above threshold) and signed pay changes."""
    c = compensation_changes(personnel)
    big = F.coalesce(F.abs(F.col("comp_change_pct")) > F.lit(threshold), F.lit(False))
    direction = (
        F.when(F.col("comp_change_dollars") > 0, F.lit("pos"))
        .when(F.col("comp_change_dollars") < 0, F.lit("neg"))
        .otherwise(F.lit(""))
    )
    return c.select(
        "id", "ein", "tax_prd_yr", "person_name", "title", "comp_change_dollars", "comp_change_pct",
        big.alias("big"), direction.alias("direction"),
    ).withColumn("flag", F.when(F.col("big"), F.lit("big")).otherwise(F.col("direction")))


def _pay_rank_order() -> list[Column]:
    return [F.col("total_comp").desc_nulls_last(), F.col("person_name").asc(), F.col("title").asc(),
            F.col("id").asc()]


def top_paid_personnel(personnel: DataFrame, k: int = 20) -> DataFrame:
    """The k highest-paid people (total above 0) per organization and year.

    ``row_number() <= k`` plans as a WindowGroupLimit, applied within each
    task before the shuffle, so a huge organization sends at most k rows
    per task.
    """
    c = compensation_changes(personnel).filter(F.col("total_comp") > 0)
    w = Window.partitionBy("ein", "tax_prd_yr").orderBy(*_pay_rank_order())
    return (
        c.withColumn("position", F.row_number().over(w).cast("int"))
        .filter(F.col("position") <= k)
        .select("ein", "tax_prd_yr", "position", "person_name", "title", "total_comp", "comp_change_pct")
    )


def active_years(filings: DataFrame, year: int | None = None, columns: Sequence[str] = ()) -> DataFrame:
    """Per filing EIN: the active year and the named columns of the chosen filing, as ``f``.

    active_year is the requested year, else the newest filing's tax year.
    The chosen filing is the newest filing of the active year, else the
    newest overall.  One aggregation with max_by: partial aggregation keeps
    the shuffle to one row per EIN per task.
    """
    m = derive_filing_metrics(filings)
    payload = F.struct(*dict.fromkeys(["tax_prd_yr", *columns]))
    newest_order = F.struct(F.col("tax_prd_yr"), F.col("tax_prd"), F.col("id"))
    aggs = [F.max_by(payload, newest_order).alias("newest")]
    if year:
        match_order = F.struct(
            F.coalesce(F.col("tax_prd_yr") == F.lit(year), F.lit(False)), F.col("tax_prd_yr"), F.col("tax_prd"),
            F.col("id"),
        )
        aggs.append(F.max_by(payload, match_order).alias("chosen"))
    g = m.groupBy("ein").agg(*aggs)
    if year:
        g = g.select(
            "ein", F.lit(year).cast("smallint").alias("active_year"), F.col("chosen").alias("f")
        )
    else:
        g = g.select("ein", F.col("newest.tax_prd_yr").alias("active_year"), F.col("newest").alias("f"))
    return g.withColumn("year_found", F.coalesce(F.col("f.tax_prd_yr") == F.col("active_year"), F.lit(False)))


def active_filings(filings: DataFrame, year: int | None = None) -> DataFrame:
    """The filing of a requested year per EIN, falling back to the newest."""
    a = active_years(filings, year, (
        "id", "tax_prd", "form_type", "totrevenue", "totfuncexpns", "surplus", "margin_pct", "noemployees",
        "compnsatncurrofcr",
    ))
    return a.select(
        "ein", "active_year", "year_found", F.col("f.id").alias("filing_id"), "f.tax_prd", "f.tax_prd_yr",
        "f.form_type", "f.totrevenue", "f.totfuncexpns", "f.surplus", "f.margin_pct", "f.noemployees",
        "f.compnsatncurrofcr",
    )


ACTIVE_FILINGS_SQL = f"""
WITH m AS (SELECT *, {sql_tax_year()} AS tax_prd_yr, totrevenue - totfuncexpns AS surplus,
                  {sql_pct("(totrevenue - totfuncexpns)", "totrevenue")} AS margin_pct FROM filings),
r AS (SELECT *, row_number() OVER (PARTITION BY ein ORDER BY tax_prd_yr DESC NULLS LAST, tax_prd DESC, id DESC)
      AS rn FROM m)
SELECT ein, tax_prd_yr AS active_year, tax_prd_yr IS NOT NULL AS year_found, id AS filing_id, tax_prd, tax_prd_yr,
       form_type, totrevenue, totfuncexpns, surplus, margin_pct, noemployees, compnsatncurrofcr
FROM r WHERE rn = 1
"""


ROSTER_COLUMNS = (
    "person_name", "title", "hours_per_week", "is_officer", "is_key_employee", "base_comp", "related_comp",
    "other_comp", "total_comp", "prior_yr_total_comp", "comp_change_dollars", "comp_change_pct",
)


def active_year_rosters(filings: DataFrame, personnel: DataFrame, year: int | None = None) -> DataFrame:
    """Each organization's pay roster for its active year, highest total first.

    The lag runs over every year before the active-year filter.  Positions
    come from a distributed sort, since one organization's roster can be a
    large share of the table.
    """
    years = filings.select("ein", tax_year("tax_prd").alias("y"))
    if year:
        active = years.select("ein").distinct().withColumn("active_year", F.lit(year).cast("smallint"))
    else:
        active = years.groupBy("ein").agg(F.max("y").alias("active_year"))
    c = compensation_changes(personnel)
    roster = c.join(
        active, (c["ein"] == active["ein"]) & (c["tax_prd_yr"] == active["active_year"]), "inner"
    ).drop(active["ein"])
    ranked = ordered_position(roster, ["ein"], _pay_rank_order())
    return ranked.select("ein", "active_year", "position", *ROSTER_COLUMNS)


def revenue_growth_leaders(filings: DataFrame, k: int = 100) -> DataFrame:
    """Per tax year, the k filings whose revenue grew most against the previous filing."""
    f = filings.select("id", "ein", "tax_prd", "totrevenue").withColumn("tax_prd_yr", tax_year("tax_prd"))
    g = (
        f.withColumn("prev_revenue", F.lag("totrevenue").over(_filing_window()))
        .filter(F.col("totrevenue").isNotNull() & (F.col("prev_revenue") > 0))
        .withColumn(
            "growth_pct", exact_pct(F.col("totrevenue") - F.col("prev_revenue"), "prev_revenue", WIDE_PCT)
        )
    )
    w = Window.partitionBy("tax_prd_yr").orderBy(
        F.col("growth_pct").desc(), F.col("ein").asc(), F.col("tax_prd").asc()
    )
    return (
        g.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("tax_prd_yr", "rank", "ein", "tax_prd", "totrevenue", "prev_revenue", "growth_pct")
    )


REVENUE_GROWTH_LEADERS_SQL = f"""
WITH f AS (SELECT id, ein, tax_prd, totrevenue, {sql_tax_year()} AS tax_prd_yr FROM filings),
l AS (SELECT *, lag(totrevenue) OVER (PARTITION BY ein ORDER BY tax_prd_yr NULLS FIRST, tax_prd, id) AS prev_revenue
      FROM f),
g AS (SELECT *, {sql_pct("(totrevenue - prev_revenue)", "prev_revenue", WIDE_PCT)} AS growth_pct
      FROM l WHERE totrevenue IS NOT NULL AND prev_revenue > 0),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY tax_prd_yr ORDER BY growth_pct DESC, ein, tax_prd) AS INTEGER)
      AS rank FROM g)
SELECT tax_prd_yr, rank, ein, tax_prd, totrevenue, prev_revenue, growth_pct FROM r WHERE rank <= 100
"""


HISTORY_COLUMNS = (
    "filing_id", "tax_prd", "tax_prd_yr", "form_type", "totrevenue", "totfuncexpns", "surplus", "margin_pct",
    "totassetsend", "netassetsend", "noemployees", "prgmservrev", "program_rev_pct", "total_officer_comp_filing",
)


def filing_history(filings: DataFrame, eins: Iterable[str] | None = None) -> DataFrame:
    """Every filing of the chosen EINs, newest first, with derived metrics and positions.

    Per-EIN groups are one row per filing, so a plain window is bounded.
    """
    f = filings
    if eins is not None:
        keys = filings.sparkSession.createDataFrame([(e,) for e in dict.fromkeys(eins)], "ein string")
        f = f.join(keys, "ein", "left_semi")
    m = derive_filing_metrics(f).withColumnsRenamed(
        {"id": "filing_id", "compnsatncurrofcr": "total_officer_comp_filing"}
    )
    w = Window.partitionBy("ein").orderBy(
        F.col("tax_prd_yr").desc_nulls_last(), F.col("tax_prd").desc(), F.col("filing_id").desc()
    )
    return m.select("ein", F.row_number().over(w).cast("int").alias("position"), *HISTORY_COLUMNS)


FILING_HISTORY_SQL = f"""
WITH m AS (SELECT *, {sql_tax_year()} AS tax_prd_yr, totrevenue - totfuncexpns AS surplus,
                  {sql_pct("(totrevenue - totfuncexpns)", "totrevenue")} AS margin_pct,
                  {sql_pct("coalesce(prgmservrev, 0)", "totrevenue")} AS program_rev_pct FROM filings)
SELECT ein, CAST(row_number() OVER (PARTITION BY ein ORDER BY tax_prd_yr DESC NULLS LAST, tax_prd DESC, id DESC)
       AS INTEGER) AS position,
       id AS filing_id, tax_prd, tax_prd_yr, form_type, totrevenue, totfuncexpns, surplus, margin_pct, totassetsend,
       netassetsend, noemployees, prgmservrev, program_rev_pct, compnsatncurrofcr AS total_officer_comp_filing
FROM m
"""

__all__ = [
    "PCT",
    "revenue_trend",
    "margin_trend",
    "with_prior_margin",
    "with_pay_changes",
    "compensation_changes",
    "flag_compensation_changes",
    "top_paid_personnel",
    "active_years",
    "active_filings",
    "active_year_rosters",
    "revenue_growth_leaders",
    "filing_history",
]


_LENIENT_CHANGES_SQL = f"""
WITH t AS (SELECT *, compensation + coalesce(related_comp, 0) + coalesce(other_comp, 0) AS total_comp FROM personnel),
l AS (SELECT *, lag(total_comp) OVER (PARTITION BY ein, person_name ORDER BY tax_prd_yr NULLS FIRST,
             title NULLS FIRST, id) AS prior FROM t),
c AS (SELECT *, total_comp - prior AS chg,
             CASE WHEN prior > 0 THEN {sql_pct("(total_comp - prior)", "prior")} END AS pct FROM l)
"""

FLAG_COMPENSATION_CHANGES_SQL = _LENIENT_CHANGES_SQL + """
SELECT id, ein, tax_prd_yr, person_name, title, chg AS comp_change_dollars, pct AS comp_change_pct,
       coalesce(abs(pct) > 20, false) AS big,
       CASE WHEN chg > 0 THEN 'pos' WHEN chg < 0 THEN 'neg' ELSE '' END AS direction,
       CASE WHEN coalesce(abs(pct) > 20, false) THEN 'big' WHEN chg > 0 THEN 'pos' WHEN chg < 0 THEN 'neg' ELSE '' END
         AS flag
FROM c
"""

TOP_PAID_PERSONNEL_SQL = _LENIENT_CHANGES_SQL + """
SELECT * FROM (
  SELECT ein, tax_prd_yr, CAST(row_number() OVER (PARTITION BY ein, tax_prd_yr ORDER BY total_comp DESC,
         person_name, title, id) AS INTEGER) AS position, person_name, title, total_comp, pct AS comp_change_pct
  FROM c WHERE total_comp > 0) WHERE position <= 20
"""

ACTIVE_YEAR_ROSTERS_SQL = _LENIENT_CHANGES_SQL + f"""
, a AS (SELECT ein, max({sql_tax_year()}) AS active_year FROM filings GROUP BY ein)
SELECT c.ein, a.active_year,
       CAST(row_number() OVER (PARTITION BY c.ein ORDER BY total_comp DESC NULLS LAST, person_name NULLS FIRST,
            title NULLS FIRST, id) AS INTEGER) AS position,
       person_name, title, hours_per_week, is_officer, is_key_employee, compensation AS base_comp, related_comp,
       other_comp, total_comp, prior AS prior_yr_total_comp, chg AS comp_change_dollars, pct AS comp_change_pct
FROM c JOIN a ON a.ein = c.ein AND a.active_year = c.tax_prd_yr
"""
