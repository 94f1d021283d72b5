"""Comparisons of people: turnover from year to year, and top pay among like organizations.

One organization can hold a large share of all people, and one peer group a large share of all filings. People are
therefore compared per person, never per organization, and places within a peer group come from a distributed sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expr import exact_pct, lenient_total, sql_pct, sql_tax_year
from .cohorts import qualifying_filings
from .positions import ordered_position


def leadership_turnover(personnel: DataFrame) -> DataFrame:
    """People who joined, stayed and left per organization and tax year, against its previous year with people.

    A person's last earlier year is at most the organization's previous year, so those who stayed are exactly those
    with the latest such year, if it is that previous year. Nobody needs to be looked up in another year's list.
    """
    people = personnel.select("ein", "tax_prd_yr", "person_name").na.drop().distinct()
    own = Window.partitionBy("ein", "person_name").orderBy("tax_prd_yr")
    seen = people.withColumn("_last", F.lag("tax_prd_yr").over(own)).groupBy("ein", "tax_prd_yr", "_last").agg(
        F.count(F.lit(1)).alias("_n"))
    years = seen.groupBy("ein", "tax_prd_yr").agg(
        F.sum("_n").alias("people"), F.max("_last").alias("_last"), F.max_by("_n", "_last").alias("_n"))
    by_year = Window.partitionBy("ein").orderBy("tax_prd_yr")
    compared = years.withColumns({
        "prev_year": F.lag("tax_prd_yr").over(by_year), "_before": F.lag("people").over(by_year),
    }).withColumn("stayed", F.when(F.col("prev_year").isNotNull(), F.when(F.col("_last") == F.col("prev_year"), F.col("_n")).otherwise(0)))
    return compared.withColumn("departed", F.col("_before") - F.col("stayed")).select(
        "ein", "tax_prd_yr", "prev_year", "people", "stayed", (F.col("people") - F.col("stayed")).alias("joined"),
        "departed", exact_pct("departed", "_before").alias("departed_pct"),
    )


LEADERSHIP_TURNOVER_SQL = f"""
WITH p AS (SELECT DISTINCT ein, tax_prd_yr AS y, person_name AS n FROM personnel
           WHERE ein IS NOT NULL AND tax_prd_yr IS NOT NULL AND person_name IS NOT NULL),
years AS (SELECT ein, y, lag(y) OVER (PARTITION BY ein ORDER BY y) AS prev, count(*) AS people FROM p GROUP BY ein, y),
kept AS (SELECT a.ein, a.y, count(b.n) AS stayed FROM years c JOIN p a ON a.ein = c.ein AND a.y = c.y
         LEFT JOIN p b ON b.ein = a.ein AND b.y = c.prev AND b.n = a.n GROUP BY a.ein, a.y),
full_years AS (SELECT c.*, b.people AS before, CASE WHEN c.prev IS NOT NULL THEN k.stayed END AS stayed
               FROM years c JOIN kept k USING (ein, y) LEFT JOIN years b ON b.ein = c.ein AND b.y = c.prev)
SELECT ein, y, prev, people, stayed, people - stayed AS joined, before - stayed AS departed,
       {sql_pct("(before - stayed)", "before")} AS departed_pct
FROM full_years
"""


def peer_pay_benchmarks(orgs: DataFrame, filings: DataFrame, personnel: DataFrame) -> DataFrame:
    """The best-paid person of each qualifying filing, against filings of the same year, sector and size of revenue.

    Pay counts missing parts as 0 and sums all titles of a person. Of people with equal pay, the first by name is
    named. Filings whose best pay is not above 0 are left out.
    """
    sectors = orgs.select("ein", F.substring("ntee_code", 1, 1).alias("sector"))
    cohort = qualifying_filings(filings).join(sectors, "ein").select(
        F.col("id").alias("filing_id"), "ein", "tax_prd_yr", "sector",
        F.length(F.col("totrevenue").cast("string")).alias("revenue_digits"),
    )
    pay = personnel.where(F.col("person_name").isNotNull()).groupBy("filing_id", "person_name").agg(
        F.sum(lenient_total()).alias("_pay"))
    top = pay.where("_pay > 0").groupBy("filing_id").agg(
        F.min(F.struct((-F.col("_pay")).alias("_less"), "person_name")).alias("_top"))
    rows = cohort.join(top, "filing_id").select(
        "*", F.struct("tax_prd_yr", "sector", "revenue_digits").alias("_peers"),
        F.col("_top.person_name").alias("person_name"), (-F.col("_top._less")).alias("top_pay"),
    ).drop("_top")
    placed = ordered_position(rows, ["_peers"], [F.col("top_pay"), F.col("filing_id")], "_place")
    sizes = placed.groupBy("_peers").agg(F.count(F.lit(1)).alias("peers"))
    middle = F.col("_place").isin(F.floor((F.col("peers") + 1) / 2), F.floor((F.col("peers") + 2) / 2))
    medians = placed.select("_peers", "_place", "top_pay").join(sizes, "_peers").where(middle).groupBy("_peers").agg(
        F.first("peers").alias("peers"), F.avg("top_pay").alias("median_pay"))
    lower = placed.groupBy("_peers", "top_pay").agg((F.min("_place") - 1).cast("bigint").alias("lower_paid"))
    return placed.join(lower, ["_peers", "top_pay"]).join(medians, "_peers").select(
        "filing_id", "ein", "tax_prd_yr", "sector", "revenue_digits", "person_name", "top_pay", "peers", "lower_paid",
        "median_pay", (F.col("top_pay") / F.col("median_pay")).alias("pay_to_median"),
    )


PEER_PAY_BENCHMARKS_SQL = f"""
WITH pay AS (SELECT filing_id, person_name, sum(compensation + coalesce(related_comp, 0) + coalesce(other_comp, 0)) AS pay
             FROM personnel WHERE person_name IS NOT NULL GROUP BY ALL),
top AS (SELECT filing_id, person_name, pay::BIGINT AS top_pay FROM pay WHERE pay > 0
        QUALIFY row_number() OVER (PARTITION BY filing_id ORDER BY pay DESC, person_name) = 1),
f AS (SELECT t.filing_id, f.ein, {sql_tax_year("f.tax_prd")} AS y, substr(o.ntee_code, 1, 1) AS sector,
             length(f.totrevenue::VARCHAR)::INT AS digits, t.person_name, t.top_pay
      FROM filings f JOIN organizations o ON o.ein = f.ein JOIN top t ON t.filing_id = f.id
      WHERE f.totrevenue >= 10000000 AND f.compnsatncurrofcr >= 50000)
SELECT *, count(*) OVER g AS peers, rank() OVER (PARTITION BY y, sector, digits ORDER BY top_pay) - 1 AS lower_paid,
       median(top_pay) OVER g AS median_pay, top_pay / median(top_pay) OVER g AS pay_to_median
FROM f WINDOW g AS (PARTITION BY y, sector, digits)
"""
