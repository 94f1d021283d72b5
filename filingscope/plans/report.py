"""The person-year pay and filing finance report, exported as CSV.

Lags run over the full history before any filter (prior pay over every
personnel row, prior margin over every filing), then the rows are limited
to qualifying filings of known organizations and sorted globally.  The sort
is range-partitioned, so the export is written by many tasks in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expr import is_paid
from ..operators.cohorts import qualifying_predicate
from ..operators.metrics import derive_filing_metrics
from ..operators.trends import with_pay_changes, with_prior_margin
from ..sources.sinks import write_report_csv

REPORT_COLUMNS = (
    "ein", "org_name", "org_city", "org_state", "ntee_code", "filing_id", "tax_prd_yr", "form_type", "totrevenue",
    "totfuncexpns", "surplus", "margin_pct", "prior_yr_margin", "totassetsend", "netassetsend", "noemployees",
    "prgmservrev", "program_rev_pct", "total_officer_comp_filing", "person_name", "title", "hours_per_week",
    "is_officer", "is_key_employee", "is_paid", "base_comp", "related_comp", "other_comp", "total_comp",
    "prior_yr_total_comp", "comp_change_dollars", "comp_change_pct",
)


def personnel_report(orgs: DataFrame, filings: DataFrame, personnel: DataFrame) -> DataFrame:
    """Every personnel row of a qualifying filing, with strict pay changes and prior margin, ordered."""
    pay = with_pay_changes(personnel, strict=True).withColumn("is_paid", is_paid("total_comp")).select(
        "filing_id", "person_name", "title", "hours_per_week", "is_officer", "is_key_employee", "is_paid",
        "base_comp", "related_comp", "other_comp", "total_comp", "prior_yr_total_comp", "comp_change_dollars",
        "comp_change_pct",
    )
    fin = with_prior_margin(derive_filing_metrics(filings)).filter(qualifying_predicate()).select(
        F.col("id").alias("filing_id"), "ein", "tax_prd_yr", "form_type", "totrevenue", "totfuncexpns", "surplus",
        "margin_pct", "prior_yr_margin", "totassetsend", "netassetsend", "noemployees", "prgmservrev",
        "program_rev_pct", F.col("compnsatncurrofcr").alias("total_officer_comp_filing"),
    )
    o = orgs.select(
        "ein", F.col("name").alias("org_name"), F.col("city").alias("org_city"), F.col("state").alias("org_state"),
        "ntee_code",
    )
    return (
        pay.join(fin, "filing_id", "inner")
        .join(o, "ein", "inner")
        .select(*REPORT_COLUMNS)
        .orderBy(
            F.col("ein").asc(), F.col("tax_prd_yr").desc(), F.col("total_comp").desc_nulls_last(),
            F.col("person_name").asc(), F.col("title").asc(),
        )
    )


def export_personnel_report(orgs: DataFrame, filings: DataFrame, personnel: DataFrame, path: str,
                            single_file: bool = False) -> str:
    """Write the report as CSV and return the output path."""
    return write_report_csv(personnel_report(orgs, filings, personnel), path, single_file)
