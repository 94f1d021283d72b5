"""The organization directory: largest organizations at their latest qualifying year.

Plan: cohort filter pushed into the filings scan -> rank per EIN (one
shuffle on ein, planned as a WindowGroupLimit) -> join to organizations ->
optional filters -> top-k by revenue (TakeOrderedAndProject; each task keeps
only its own top k).  The optional filters only remove rows: a year or
revenue cap never selects an older filing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expr import sql_pct, sql_tax_year
from ..functions.sectors import sector_label
from ..operators.cohorts import OFFICER_COMP_MIN, REV_MIN, latest_qualifying, like_pattern, qualifying_predicate

DIRECTORY_LIMIT = 2000

DIRECTORY_COLUMNS = (
    "ein", "org_name", "org_city", "org_state", "ntee_code", "latest_year", "totrevenue", "margin_pct",
    "noemployees", "total_officer_comp",
)


def directory_candidates(filings: DataFrame, orgs: DataFrame, rev_min: float = REV_MIN) -> DataFrame:
    """Every qualifying filing in its EIN's latest qualifying year, with organization fields."""
    latest = latest_qualifying(filings, rev_min, OFFICER_COMP_MIN).select(
        "ein", "tax_prd", F.col("tax_prd_yr").alias("latest_year"), "totrevenue", "margin_pct", "noemployees",
        F.col("compnsatncurrofcr").alias("total_officer_comp"),
    )
    o = orgs.select(
        "ein", F.col("name").alias("org_name"), F.col("city").alias("org_city"), F.col("state").alias("org_state"),
        "ntee_code",
    )
    return latest.join(o, "ein", "inner")


def organization_directory(filings: DataFrame, orgs: DataFrame, state: str = "", ntee: str = "",
                           year: int | str | None = None, search: str = "", rev_min: float = REV_MIN,
                           rev_max: float | None = None, limit: int = DIRECTORY_LIMIT) -> DataFrame:
    """The directory with optional filters, the ``limit`` highest revenues first."""
    c = directory_candidates(filings, orgs, rev_min)
    if rev_max:
        c = c.filter(F.col("totrevenue") <= F.lit(rev_max))
    if state:
        c = c.filter(F.col("org_state") == state)
    if ntee:
        c = c.filter(F.substring("ntee_code", 1, 1) == ntee)
    if year:
        c = c.filter(F.col("latest_year") == int(year))
    if search:
        c = c.filter(F.col("org_name").ilike(like_pattern(search)))
    return (
        c.orderBy(F.col("totrevenue").desc(), F.col("ein").asc(), F.col("tax_prd").asc())
        .limit(limit)
        .select(*DIRECTORY_COLUMNS)
    )


ORGANIZATION_DIRECTORY_SQL = f"""
WITH q AS (SELECT *, {sql_tax_year()} AS y FROM filings WHERE totrevenue >= 10000000 AND compnsatncurrofcr >= 50000),
m AS (SELECT ein, max(y) AS my FROM q GROUP BY ein)
SELECT o.ein, o.name AS org_name, o.city AS org_city, o.state AS org_state, o.ntee_code, q.y AS latest_year,
       q.totrevenue, {sql_pct("(q.totrevenue - q.totfuncexpns)", "q.totrevenue")} AS margin_pct, q.noemployees,
       q.compnsatncurrofcr AS total_officer_comp
FROM q JOIN m ON m.ein = q.ein AND q.y = m.my JOIN organizations o ON o.ein = q.ein
ORDER BY q.totrevenue DESC, o.ein, q.tax_prd LIMIT 2000
"""


def _per_group(candidates: DataFrame, group_col: str, limit: int) -> DataFrame:
    """Top ``limit`` by revenue within each group; a WindowGroupLimit bounds every task's output."""
    w = Window.partitionBy(group_col).orderBy(F.col("totrevenue").desc(), F.col("ein").asc(), F.col("tax_prd").asc())
    return candidates.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= limit)


def directory_per_state(filings: DataFrame, orgs: DataFrame, limit: int = DIRECTORY_LIMIT) -> DataFrame:
    """The default directory for every organization state at once."""
    c = directory_candidates(filings, orgs).filter(F.col("org_state").isNotNull()).withColumn(
        "dir_state", F.col("org_state")
    )
    return _per_group(c, "dir_state", limit).select("dir_state", "rank", *DIRECTORY_COLUMNS)


def directory_per_sector(filings: DataFrame, orgs: DataFrame, limit: int = DIRECTORY_LIMIT) -> DataFrame:
    """The default directory for every sector letter at once ('' for an empty code)."""
    c = directory_candidates(filings, orgs).filter(F.col("ntee_code").isNotNull()).withColumn(
        "dir_sector", F.substring("ntee_code", 1, 1)
    )
    return _per_group(c, "dir_sector", limit).select("dir_sector", "rank", *DIRECTORY_COLUMNS)


def sector_labelled_directory(filings: DataFrame, orgs: DataFrame) -> DataFrame:
    """Default directory rows with their display sector label."""
    d = organization_directory(filings, orgs)
    return d.withColumn("sector_label", sector_label("ntee_code"))


def directory_facets(orgs: DataFrame, filings: DataFrame, personnel: DataFrame) -> DataFrame:
    """One row of directory filter choices: states, sectors, years and the revenue range.

    Each facet is a distinct set of a small domain (states, letters, years),
    deduplicated by a shuffle before it is gathered into its array.
    """
    q = filings.filter(qualifying_predicate()).select(
        "id", "ein", F.substring("tax_prd", 1, 4).try_cast("smallint").alias("y"), "totrevenue"
    )
    staffed = q.join(
        personnel.select(F.col("filing_id").alias("id")).filter(F.col("id").isNotNull()), "id", "left_semi"
    )
    states = (
        orgs.join(staffed.select("ein"), "ein", "left_semi")
        .select("state").filter(F.col("state").isNotNull()).distinct()
        .agg(F.array_sort(F.collect_list("state")).alias("states"))
    )
    ntees = (
        orgs.join(q.select("ein"), "ein", "left_semi")
        .filter(F.col("ntee_code").isNotNull())
        .select(F.substring("ntee_code", 1, 1).alias("n")).distinct()
        .agg(F.array_sort(F.collect_list("n")).alias("ntees"))
    )
    years = (
        staffed.select("y").filter(F.col("y").isNotNull()).distinct()
        .agg(F.sort_array(F.collect_list("y"), asc=False).alias("years"))
    )
    bounds = q.agg(F.min("totrevenue").alias("rev_min"), F.max("totrevenue").alias("rev_max"))
    one = [df.withColumn("_k", F.lit(1)) for df in (states, ntees, years, bounds)]
    out = one[0]
    for df in one[1:]:
        out = out.join(F.broadcast(df), "_k", "inner")
    return out.select("states", "ntees", "years", "rev_min", "rev_max")
