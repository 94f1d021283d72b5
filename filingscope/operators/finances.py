"""Doubtful or worrying finances: runs of deficits, and officer pay that does not add up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expr import exact_pct, sql_pct


def deficit_runs(filings: DataFrame) -> DataFrame:
    """Each longest series of an organization's neighbouring filings that spent more than they earned.

    One row per run: its first and last filing, the sum of its deficits, the net assets at its end and whether it still
    goes on. A filing without a deficit, or with unknown surplus, ends a run; a year without a filing doesn't.
    """
    order = Window.partitionBy("ein").orderBy("tax_prd", "id")
    surplus = F.col("totrevenue") - F.col("totfuncexpns")
    rows = filings.select("id", "ein", "tax_prd", "netassetsend", surplus.alias("surplus"))
    rows = rows.withColumn("_short", F.coalesce(F.col("surplus") < 0, F.lit(False)))
    rows = rows.withColumns({"_run": F.count_if(~F.col("_short")).over(order), "_last": F.lead("id").over(order).isNull()})
    at = F.struct("tax_prd", "id")
    runs = rows.where("_short").groupBy("ein", "_run").agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("filings"), F.sum(-F.col("surplus")).alias("total_deficit"),
        F.max_by("netassetsend", at).alias("net_assets"), F.bool_or("_last").alias("ongoing"))
    return runs.select(
        F.col("first.id").alias("first_filing_id"), "ein", F.col("first.tax_prd").alias("first_tax_prd"), F.col("last.tax_prd").alias("last_tax_prd"),
        "filings", "total_deficit", "net_assets", "ongoing")


DEFICIT_RUNS_SQL = """
WITH f AS (
  SELECT id, ein, tax_prd, netassetsend, totrevenue - totfuncexpns AS surplus,
         row_number() OVER w AS place, count(*) OVER (PARTITION BY ein) AS n
  FROM filings WINDOW w AS (PARTITION BY ein ORDER BY tax_prd, id)
), d AS (
  SELECT *, place - row_number() OVER (PARTITION BY ein ORDER BY place) AS run FROM f WHERE surplus < 0
)
SELECT arg_min(id, place), ein, arg_min(tax_prd, place), arg_max(tax_prd, place), count(*), CAST(sum(-surplus) AS BIGINT),
       (SELECT netassetsend FROM f WHERE f.ein = d.ein AND f.place = max(d.place)), max(place) = any_value(n)
FROM d GROUP BY ein, run
"""


def reconcile_officer_pay(filings: DataFrame, personnel: DataFrame) -> DataFrame:
    """The officer pay that each filing reports, against the pay of the people listed for it.

    Names are counted once, pay is summed over all of a person's titles. Sums come first, by filing and name and then by
    filing, so a filing with very many people gathers in no task and meets the filings as a single row.
    """
    pay = {"base_pay": "compensation", "related_pay": "related_comp", "other_pay": "other_comp"}
    names = personnel.where("filing_id is not null").groupBy("filing_id", "person_name").agg(*[F.sum(c).alias(a) for a, c in pay.items()])
    listed = names.groupBy("filing_id").agg(F.count("person_name").alias("people"), *[F.sum(c).alias(c) for c in pay])
    stored = filings.select(F.col("id").alias("filing_id"), "ein", "tax_prd", F.col("compnsatncurrofcr").alias("reported_pay"))
    both = stored.join(listed, "filing_id").withColumn("difference", F.col("base_pay") - F.col("reported_pay"))
    return both.select("filing_id", "ein", "tax_prd", "reported_pay", "people", *pay, "difference",
                       exact_pct("difference", "reported_pay").alias("difference_pct"))


RECONCILE_OFFICER_PAY_SQL = f"""
WITH p AS (
  SELECT filing_id, count(DISTINCT person_name) AS people, CAST(sum(compensation) AS BIGINT) AS base_pay,
         CAST(sum(related_comp) AS BIGINT) AS related_pay, CAST(sum(other_comp) AS BIGINT) AS other_pay
  FROM personnel GROUP BY filing_id
), j AS (
  SELECT f.id, f.ein, f.tax_prd, f.compnsatncurrofcr AS reported, p.*, p.base_pay - f.compnsatncurrofcr AS difference
  FROM filings f JOIN p ON p.filing_id = f.id
)
SELECT id, ein, tax_prd, reported, people, base_pay, related_pay, other_pay, difference, {sql_pct("difference", "reported")}
FROM j
"""
