"""Derived filing columns and per-row pay totals.

The stored warehouse keeps only what the sources sent; tax year, surplus,
margin and program-revenue share are derived here, once per plan, so every
job computes them the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expr import PCT, exact_pct, is_paid, sql_pct, sql_tax_year, tax_year, total_pay
from ..functions.sectors import sector_label, sector_letter


def derive_filing_metrics(filings: DataFrame) -> DataFrame:
    """Add tax_prd_yr, surplus, margin_pct and program_rev_pct to filings.

    surplus = revenue - expenses; margin_pct = 100 * surplus / revenue;
    program_rev_pct = 100 * program revenue (NULL as 0) / revenue.  Both
    percentages are NULL for NULL or zero revenue; negative revenue and
    margins beyond +-100 are kept.
    """
    return filings.withColumns(
        {
            "tax_prd_yr": tax_year("tax_prd"),
            "surplus": F.col("totrevenue") - F.col("totfuncexpns"),
        }
    ).withColumns(
        {
            "margin_pct": exact_pct("surplus", "totrevenue"),
            "program_rev_pct": exact_pct(F.coalesce(F.col("prgmservrev"), F.lit(0)), "totrevenue"),
        }
    )


def filing_metrics(filings: DataFrame) -> DataFrame:
    """One row per filing with its derived metrics."""
    return derive_filing_metrics(filings).select(
        "id", "ein", "tax_prd", "tax_prd_yr", "surplus", "margin_pct", "program_rev_pct"
    )


FILING_METRICS_SQL = f"""
SELECT id, ein, tax_prd, {sql_tax_year()} AS tax_prd_yr,
       totrevenue - totfuncexpns AS surplus,
       {sql_pct("(totrevenue - totfuncexpns)", "totrevenue")} AS margin_pct,
       {sql_pct("coalesce(prgmservrev, 0)", "totrevenue")} AS program_rev_pct
FROM filings
"""


def total_compensation(personnel: DataFrame, strict: bool = True) -> DataFrame:
    """Total pay per personnel row and whether the person is paid.

    strict: any NULL part makes the total NULL (the report rule).
    lenient: NULL related or other pay count as 0 (the detail-view rule).
    """
    return personnel.select(
        "id", "ein", "tax_prd_yr", total_pay(strict).alias("total_comp")
    ).withColumn("is_paid", is_paid("total_comp"))


def normalized_names(orgs: DataFrame) -> DataFrame:
    """Name used for name search: lower case with outer white space removed."""
    return orgs.select(
        "ein", "name", F.lower(F.regexp_replace("name", r"(?U)^\s+|\s+$", "")).alias("name_normalized")
    )


def label_sectors(orgs: DataFrame) -> DataFrame:
    """Sector letter and display label of every organization."""
    return orgs.select(
        "ein",
        "ntee_code",
        sector_letter("ntee_code").alias("sector_letter"),
        sector_label("ntee_code").alias("sector_label"),
    )


__all__ = [
    "PCT",
    "derive_filing_metrics",
    "filing_metrics",
    "total_compensation",
    "normalized_names",
    "label_sectors",
]


TOTAL_COMPENSATION_SQL = """
SELECT id, ein, tax_prd_yr, compensation + related_comp + other_comp AS total_comp,
       coalesce(compensation + related_comp + other_comp > 0, false) AS is_paid
FROM personnel
"""

NORMALIZED_NAMES_SQL = r"""
SELECT ein, name, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name_normalized FROM organizations
"""

LABEL_SECTORS_SQL = """
SELECT ein, ntee_code, CASE WHEN length(ntee_code) > 0 THEN substr(ntee_code, 1, 1) END AS sector_letter,
       CASE WHEN ntee_code IS NULL OR ntee_code = '' THEN ''
            WHEN substr(ntee_code, 1, 1) IN ('E','F','G','H','I','J','K','L','M','P','Q','T')
            THEN ntee_code || ' — ' || CASE substr(ntee_code, 1, 1)
                 WHEN 'E' THEN 'Health – General' WHEN 'F' THEN 'Mental Health' WHEN 'G' THEN 'Disease & Disorders'
                 WHEN 'H' THEN 'Medical Research' WHEN 'I' THEN 'Crime & Legal' WHEN 'J' THEN 'Employment'
                 WHEN 'K' THEN 'Food & Nutrition' WHEN 'L' THEN 'Housing' WHEN 'M' THEN 'Public Safety'
                 WHEN 'P' THEN 'Human Services' WHEN 'Q' THEN 'International' WHEN 'T' THEN 'Philanthropy' END
            ELSE ntee_code END AS sector_label
FROM organizations
"""
