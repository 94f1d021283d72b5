"""Per-organization detail: dossiers, summary cards and analyst briefs.

One plan covers every organization; a single EIN is only a filter.  The
active year (requested, else the newest filing year) is chosen by an
aggregation, so nothing is collected between steps.  Nested arrays are
built from bounded groups only: one entry per filing of an organization,
and at most 20 paid people per brief.  The full pay roster of the active
year stays a flat table (``active_year_rosters``), because one organization
can hold a large share of all personnel rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.display import fixed1, grouped_int, money, percent1
from ..operators.trends import HISTORY_COLUMNS, active_years, compensation_changes, filing_history

BRIEF_PEOPLE = 20


def _keys(spark, eins: Iterable[str]) -> DataFrame:
    return spark.createDataFrame([(e,) for e in dict.fromkeys(eins)], "ein string")


def organization_dossiers(filings: DataFrame, orgs: DataFrame, eins: Iterable[str] | None = None,
                          year: int | None = None) -> DataFrame:
    """Nested detail per organization with filings: org, filings[], active_year, active_filing.

    Organizations without filings give no row.  Filings are newest first.
    """
    f = filings if eins is None else filings.join(_keys(filings.sparkSession, eins), "ein", "left_semi")
    hist = filing_history(f)
    filings_arr = hist.groupBy("ein").agg(
        F.array_sort(F.collect_list(F.struct("position", *HISTORY_COLUMNS))).alias("_h")
    ).select("ein", F.transform("_h", lambda s: s.dropFields("position")).alias("filings"))
    renamed = {"id": "filing_id", "compnsatncurrofcr": "total_officer_comp_filing"}
    detail = (
        "id", "tax_prd", "tax_prd_yr", "form_type", "totrevenue", "totfuncexpns", "surplus", "margin_pct",
        "totassetsend", "netassetsend", "noemployees", "prgmservrev", "program_rev_pct", "compnsatncurrofcr",
    )
    act = active_years(f, year, detail).select(
        "ein", "active_year",
        F.struct(*[F.col(f"f.{c}").alias(renamed.get(c, c)) for c in detail]).alias("active_filing"),
    )
    org = orgs.select(
        "ein",
        F.struct(
            "ein", F.col("name").alias("org_name"), F.col("city").alias("org_city"),
            F.col("state").alias("org_state"), "ntee_code",
        ).alias("org"),
    )
    return filings_arr.join(act, "ein", "inner").join(org, "ein", "left").select(
        "ein", "org", "filings", "active_year", "active_filing"
    )


def summary_cards(filings: DataFrame) -> DataFrame:
    """The four display cards of each organization's newest filing."""
    a = active_years(filings, columns=("totrevenue", "margin_pct", "noemployees", "compnsatncurrofcr"))
    return a.select(
        "ein", "active_year",
        money("f.totrevenue").alias("revenue_card"),
        percent1("f.margin_pct").alias("margin_card"),
        grouped_int("f.noemployees").alias("employees_card"),
        money("f.compnsatncurrofcr").alias("officer_card"),
    )


def _fin_line(year, revenue, surplus, margin, employees):
    margin_txt = F.when(margin.isNull(), F.lit("N/A")).otherwise(F.concat(fixed1(margin), F.lit("%")))
    emp_txt = F.when(employees.isNull() | (employees == 0), F.lit("N/A")).otherwise(employees.cast("string"))
    return F.concat(
        F.coalesce(year.cast("string"), F.lit("null")), F.lit(": Revenue "), money(revenue), F.lit(", Surplus "),
        money(surplus), F.lit(", Margin "), margin_txt, F.lit(", Employees "), emp_txt,
    )


BRIEF_QUESTIONS = (
    "Before signing off:",
    "- Name any year above whose source return should be read in full, and why.",
    "- Say whether headcount and revenue moved together; if not, since when.",
    "- Check that nobody is listed twice under different titles.",
)


def analyst_briefs(orgs: DataFrame, filings: DataFrame, personnel: DataFrame, year: int | None = None) -> DataFrame:
    """One plain-text brief per organization with filings; no model is called.

    fin_lines: one line per filing, oldest first.  people_lines: the top 20
    paid people of the active year in roster order (total pay descending,
    then name and title), with their year-over-year change when known.
    """
    hist = filing_history(filings)
    fin = hist.groupBy("ein").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    (-F.col("position")).alias("k"),
                    _fin_line(F.col("tax_prd_yr"), F.col("totrevenue"), F.col("surplus"), F.col("margin_pct"),
                              F.col("noemployees")).alias("line"),
                )
            )
        ).alias("_f")
    ).select("ein", F.transform("_f", lambda s: s["line"]).alias("fin_lines"))

    act = active_years(filings, year).select("ein", "active_year")
    c = compensation_changes(personnel).filter(F.col("total_comp") > 0)
    roster = c.join(act, (c["ein"] == act["ein"]) & (c["tax_prd_yr"] == act["active_year"]), "inner").drop(
        act["ein"]
    )
    w = Window.partitionBy("ein").orderBy(
        F.col("total_comp").desc(), F.col("person_name").asc(), F.col("title").asc(), F.col("id").asc()
    )
    top = roster.withColumn("_p", F.row_number().over(w)).filter(F.col("_p") <= BRIEF_PEOPLE)
    yoy = F.when(F.col("comp_change_pct").isNotNull(),
                 F.concat(F.lit(" | YoY: "), percent1("comp_change_pct", plus=True))).otherwise(F.lit(""))
    line = F.concat(
        F.col("active_year").cast("string"), F.lit(" | "), F.coalesce("person_name", F.lit("null")), F.lit(" | "),
        F.coalesce("title", F.lit("null")), F.lit(" | Total: "), money("total_comp"), yoy,
    )
    people = top.groupBy("ein").agg(F.array_sort(F.collect_list(F.struct("_p", line.alias("line")))).alias("_l"))
    people = people.select("ein", F.transform("_l", lambda s: s["line"]).alias("people_lines"))

    o = orgs.select("ein", "name", "city", "state", "ntee_code")
    j = fin.join(act, "ein", "inner").join(people, "ein", "left").join(o, "ein", "left")
    j = j.withColumn("people_lines", F.coalesce("people_lines", F.array().cast("array<string>")))

    def txt(c):
        return F.coalesce(F.col(c).cast("string"), F.lit("null"))

    header = F.concat(
        F.lit("Analyst brief: "), txt("name"), F.lit(" (EIN "), F.col("ein"), F.lit(", NTEE "), txt("ntee_code"),
        F.lit(", "), txt("city"), F.lit(", "), txt("state"), F.lit(")."),
    )
    brief = F.concat_ws(
        "\n",
        header,
        F.lit(""),
        F.lit("Financial history, oldest first:"),
        F.array_join("fin_lines", "\n"),
        F.lit(""),
        F.concat(F.lit("Highest-paid people, tax year "), F.col("active_year").cast("string"), F.lit(":")),
        F.array_join("people_lines", "\n"),
        F.lit(""),
        F.lit("\n".join(BRIEF_QUESTIONS)),
    )
    return j.select("ein", "fin_lines", "people_lines", brief.alias("brief"))
