"""Small hand-built warehouse tables with known answers.

All organizations, people and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

ORG_SCHEMA = "ein string, name string, city string, state string, ntee_code string"
FILING_SCHEMA = (
    "id bigint, ein string, tax_prd string, form_type string, totrevenue bigint, totfuncexpns bigint, "
    "prgmservrev bigint, compnsatncurrofcr bigint, noemployees int, totassetsend bigint, netassetsend bigint"
)
PERSON_SCHEMA = (
    "id bigint, filing_id bigint, ein string, tax_prd_yr smallint, person_name string, title string, "
    "compensation bigint, related_comp bigint, other_comp bigint, hours_per_week decimal(5,1), "
    "is_officer boolean, is_key_employee boolean"
)

A, B, C, D = "100000001", "100000002", "012345678", "100000004"


def orgs(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [
            (A, "Alder General Hospital", "Springfield", "IL", "E22"),
            (B, "Birch 100% Care", "Austin", "TX", "F30"),
            (C, "Cedar Clinic", "Boston", "MA", ""),
            (D, "Dogwood Fund", None, None, None),
        ],
        ORG_SCHEMA,
    )


def filings(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [
            (1, A, "202012", "990", 16000000, 13700000, 8000000, 400000, 250, 1, 1),
            (2, A, "202212", "990", 20000000, 20201000, None, 450000, 260, 1, 1),
            (3, A, "202312", "990", 9000000, 8100000, 9000000, 460000, 0, 1, 1),
            (4, B, "202206", "990", 30000000, 90000000, 15000000, 50000, None, 1, 1),
            (5, B, "202212", "990", 10000000, None, 1000000, 50000, 40, 1, 1),
            (6, C, "202312", "990", 0, 5000, None, 0, 1, 1, 1),
            (7, C, "202212", "990", 12000000, 11000000, 6000000, 49999, 1200, 1, 1),
        ],
        FILING_SCHEMA,
    )


def personnel(spark: SparkSession) -> DataFrame:
    def p(i, fid, ein, yr, name, title, base, rel, oth):
        return (i, fid, ein, yr, name, title, base, rel, oth, None, True, False)

    return spark.createDataFrame(
        [
            p(1, 1, A, 2020, "PAT DOE", "CEO", 150000, 0, 10000),
            p(2, 2, A, 2022, "PAT DOE", "CEO", 170000, 3000, 10000),
            p(3, 1, A, 2020, "SAM ROE", "TRUSTEE", 0, 0, 0),
            p(4, 2, A, 2022, "SAM ROE", "CFO", 90000, 0, 0),
            p(5, 2, A, 2022, "LEE POE", "COO", 80000, None, 5000),
            p(6, 5, B, 2022, "KIM LOE", "CEO", 100000, 0, 0),
            p(7, 5, B, 2022, "KIM LOE", "DIRECTOR", 130000, 0, 0),
        ],
        PERSON_SCHEMA,
    )


NOW = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
