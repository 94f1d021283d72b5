"""The three load jobs as repeatable merges, plus their previews and reports.

Parquet has no MERGE, so every load is a pure function (current table,
landed rows) -> new table, followed by a write to a new directory.  Arrival
order is explicit (``seq``), never the landing order:

- organizations: (crawl_id, position of the state in the request list,
  page, element);
- filings: element order within the latest document of each EIN;
- personnel: (archive year, suffix, member name, group).

For a key that arrives several times, insert-only columns come from the
first arrival (``min_by`` on seq) and updatable columns from the last
(``max_by`` on seq).  Both are aggregations, evaluated partially inside each
task, so a key repeated a million times never gathers in one task.  An
incoming NULL overwrites: updatable columns are replaced, never coalesced.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expr import canonical_ein
from ..operators.lasting_ids import with_new_ids
from ..operators.linking import enrichment_worklist, worklist_eins
from ..operators.maintenance import backfill_filing_fields, check_integrity
from ..operators.metrics import derive_filing_metrics
from ..sources import archives as A
from ..sources.documents import FILING_FIELDS, parse_filing_documents
from ..sources.warehouse import TABLE_TYPES, materialize
from ..sources.search_pages import ALL_STATES, ORG_COLUMNS, PAGE_SIZE, parse_search_results, state_position

DEFAULT_NOW = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)

ORG_UPDATABLE = ("name", "city", "state", "zipcode", "ntee_code", "asset_cd", "income_cd", "tax_period")
ORG_OUTPUT = tuple(TABLE_TYPES["organizations"])
FILING_UPDATABLE = (
    "form_type", "totrevenue", "totfuncexpns", "totassetsend", "totliabend", "netassetsend", "prgmservrev",
    "noemployees", "pdf_url", "raw_json",
)
FILING_OUTPUT = tuple(TABLE_TYPES["filings"])
PERSONNEL_OUTPUT = tuple(TABLE_TYPES["personnel"])


def _ts(now: dt.datetime | str | None) -> Column:
    value = now or DEFAULT_NOW
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    return F.lit(value).cast("timestamp")


def normalize_name(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


# ---------------------------------------------------------------- organizations


def canonical_current_orgs(orgs: DataFrame) -> DataFrame:
    """Current organizations keyed by canonical EIN; of colliding rows the one stored padded stays."""
    c = orgs.withColumn("_canon", canonical_ein("ein")).filter(F.col("_canon").isNotNull())
    prefer = F.struct((F.col("ein") == F.col("_canon")).alias("padded"), F.col("ein").alias("text"))
    payload = F.struct(*[F.col(x) for x in orgs.columns if x != "ein"])
    return (
        c.groupBy("_canon")
        .agg(F.max_by(payload, prefer).alias("_o"))
        .select(F.col("_canon").alias("ein"), "_o.*")
    )


def merge_organizations(current: DataFrame, arrivals: DataFrame, now: dt.datetime | str | None = None) -> DataFrame:
    """Merge typed arrivals (ORG_COLUMNS + ``seq``) into the current organizations table."""
    now_c = _ts(now)
    mapped = [c for c in ORG_COLUMNS if c != "ein"]
    agg = arrivals.groupBy("ein").agg(
        F.min_by(F.struct(*[F.col(c) for c in mapped]), "seq").alias("_first"),
        F.max_by(F.struct(*[F.col(c) for c in ORG_UPDATABLE]), "seq").alias("_last"),
    )
    cur = canonical_current_orgs(current).withColumn("_cur", F.lit(True))
    j = cur.join(agg, "ein", "full_outer")
    matched = F.col("_last").isNotNull()
    is_new = F.col("_cur").isNull()
    cols: dict[str, Column] = {}
    for c in mapped:
        base = F.when(is_new, F.col(f"_first.{c}")).otherwise(F.col(c))
        cols[c] = F.when(matched, F.col(f"_last.{c}")).otherwise(base) if c in ORG_UPDATABLE else base
    cols["first_seen_at"] = F.when(is_new, now_c).otherwise(F.col("first_seen_at"))
    cols["last_refreshed_at"] = F.when(matched, now_c).otherwise(F.col("last_refreshed_at"))
    out = j.select("ein", *[cols[c].alias(c) for c in (*mapped, "first_seen_at", "last_refreshed_at")])
    return out.withColumn("name_normalized", normalize_name(F.col("name"))).select(*ORG_OUTPUT)


def organization_arrivals(pages: DataFrame, states: Sequence[str] = ALL_STATES,
                          page_size: int = PAGE_SIZE) -> tuple[DataFrame, DataFrame]:
    """(valid arrivals with seq, rejected elements) of the landed search pages."""
    parsed = parse_search_results(pages, states, page_size)
    seq = F.struct("crawl_id", state_position(states).alias("state_pos"), "page", "elem_index")
    valid = parsed.filter(F.col("reject_reason").isNull()).withColumn("seq", seq)
    rejected = parsed.filter(F.col("reject_reason").isNotNull())
    return valid, rejected


def ingest_organizations(pages: DataFrame, orgs: DataFrame, states: Sequence[str] = ALL_STATES,
                         now: dt.datetime | str | None = None) -> DataFrame:
    """The new organizations table after merging the valid landed search results."""
    valid, _ = organization_arrivals(pages, states)
    return merge_organizations(orgs, valid, now)


# ---------------------------------------------------------------- filings


def filing_arrivals(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid filing rows with seq, rejected rows) of the landed documents.

    Valid rows come from one document per organization, the latest (fetched_at, then request_id) that has any; requests
    that failed or hold nothing valid don't hide an earlier good one. Rejected rows come from all documents.
    """
    parsed = parse_filing_documents(docs.dropDuplicates(["request_id"]))
    newest = Window.partitionBy("ein").orderBy(F.desc("fetched_at"), F.desc("request_id"))
    valid = parsed.filter(F.col("reject_reason").isNull()).withColumn("_place", F.rank().over(newest)).where("_place = 1")
    valid = valid.drop("_place").withColumn("seq", F.struct("fetched_at", "request_id", "elem_index"))
    return valid, parsed.filter(F.col("reject_reason").isNotNull())


def filing_id_for(ein: Column, tax_prd: Column) -> Column:
    """Stable id of a new filing: EIN as a number x 1,000,000 + the yyyymm period."""
    return ein.cast("bigint") * F.lit(1_000_000) + tax_prd.cast("bigint")


def merge_filings(current: DataFrame, arrivals: DataFrame, now: dt.datetime | str | None = None) -> DataFrame:
    """Merge typed filing rows (FILING_FIELDS + seq) into filings on (canonical ein, tax_prd).

    Returns the new table with a ``_written`` marker on rows an arrival touched.
    """
    now_c = _ts(now)
    fields = [c for c in FILING_FIELDS if c not in ("ein", "tax_prd")]
    agg = arrivals.groupBy("ein", "tax_prd").agg(
        F.min_by(F.struct(*[F.col(c) for c in fields]), "seq").alias("_first"),
        F.max_by(F.struct(*[F.col(c) for c in FILING_UPDATABLE]), "seq").alias("_last"),
    )
    stored_cols = [c for c in current.columns if c not in ("tax_prd_yr", "surplus", "margin_pct", "program_rev_pct")]
    cur = current.select(*stored_cols).withColumn("_canon", canonical_ein("ein")).withColumn("_cur", F.lit(True))
    a = agg.withColumnRenamed("ein", "_canon").withColumnRenamed("tax_prd", "_tp")
    j = cur.join(a, (cur["_canon"] == a["_canon"]) & (cur["tax_prd"] == a["_tp"]), "full_outer")
    is_new = F.col("_cur").isNull()
    matched = F.col("_last").isNotNull()
    cols: dict[str, Column] = {
        "id": F.when(is_new, filing_id_for(a["_canon"], F.col("_tp"))).otherwise(F.col("id")),
        "ein": F.when(is_new, a["_canon"]).otherwise(F.col("ein")),
        "tax_prd": F.when(is_new, F.col("_tp")).otherwise(F.col("tax_prd")),
    }
    for c in fields:
        base = F.when(is_new, F.col(f"_first.{c}")).otherwise(F.col(c))
        cols[c] = F.when(matched, F.col(f"_last.{c}")).otherwise(base) if c in FILING_UPDATABLE else base
    cols["ingested_at"] = F.when(matched, now_c).otherwise(F.col("ingested_at"))
    out = j.select(*[v.alias(k) for k, v in cols.items()], matched.alias("_written"))
    merged = backfill_filing_fields(out, only=F.col("_written"))
    return derive_filing_metrics(merged).select(*FILING_OUTPUT, "_written")


def enrich_filings(docs: DataFrame, orgs: DataFrame, filings: DataFrame, state: str | None = None, limit: int = 0,
                   force: bool = False, now: dt.datetime | str | None = None) -> DataFrame:
    """The new filings table after loading the documents of worklist EINs."""
    return enrich_filings_with_marks(docs, orgs, filings, state, limit, force, now).drop("_written")


def worklist_documents(docs: DataFrame, orgs: DataFrame, filings: DataFrame, state: str | None = None,
                       limit: int = 0, force: bool = False) -> DataFrame:
    """The landed documents of organizations on the enrichment worklist."""
    if limit and limit > 0:
        work = enrichment_worklist(orgs, filings, state, limit, force)
    else:
        work = worklist_eins(orgs, filings, state, force)
    work = work.select(F.col("ein").alias("_w"))
    return docs.join(work, canonical_ein(docs["ein"]) == work["_w"], "left_semi")


def enrich_filings_with_marks(docs: DataFrame, orgs: DataFrame, filings: DataFrame, state: str | None = None,
                              limit: int = 0, force: bool = False,
                              now: dt.datetime | str | None = None) -> DataFrame:
    valid, _ = filing_arrivals(worklist_documents(docs, orgs, filings, state, limit, force))
    return merge_filings(filings, valid, now)


def mark_refreshed(orgs: DataFrame, merged_filings: DataFrame, now: dt.datetime | str | None = None) -> DataFrame:
    """Set last_refreshed_at = now on organizations that had a filing written."""
    touched = merged_filings.filter("_written").select(canonical_ein("ein").alias("_t")).distinct()
    o = orgs.join(touched, canonical_ein(orgs["ein"]) == touched["_t"], "left")
    return o.withColumn(
        "last_refreshed_at", F.when(F.col("_t").isNotNull(), _ts(now)).otherwise(F.col("last_refreshed_at"))
    ).drop("_t")


CHANGE_COLUMNS = (
    "form_type", "totrevenue", "totfuncexpns", "totassetsend", "totliabend", "netassetsend", "prgmservrev",
    "noemployees", "pdf_url",
)


def filing_revision_preview(docs: DataFrame, filings: DataFrame) -> DataFrame:
    """Which stored filings the landed documents would change, and which they would add."""
    valid, _ = filing_arrivals(docs)
    last = valid.groupBy("ein", "tax_prd").agg(
        F.max_by(F.struct(*[F.col(c) for c in CHANGE_COLUMNS]), "seq").alias("i")
    )
    cur = filings.select(canonical_ein("ein").alias("ein"), "tax_prd", *CHANGE_COLUMNS)
    s = cur.select("ein", "tax_prd", F.struct(*[F.col(c) for c in CHANGE_COLUMNS]).alias("s"))
    j = last.join(s, ["ein", "tax_prd"], "left")
    is_new = F.col("s").isNull()
    changed = F.array_compact(
        F.array(*[F.when(~F.col(f"i.{c}").eqNullSafe(F.col(f"s.{c}")), F.lit(c)) for c in CHANGE_COLUMNS])
    )
    return j.select(
        "ein", "tax_prd", is_new.alias("is_new"),
        F.when(is_new, F.array().cast("array<string>")).otherwise(F.array_sort(changed)).alias("changed_columns"),
        F.col("s.totrevenue").alias("stored_totrevenue"), F.col("i.totrevenue").alias("incoming_totrevenue"),
        F.col("s.totfuncexpns").alias("stored_totfuncexpns"), F.col("i.totfuncexpns").alias("incoming_totfuncexpns"),
    )


# ---------------------------------------------------------------- personnel


def _return_plan(members: DataFrame, orgs: DataFrame, filings: DataFrame, personnel: DataFrame) -> DataFrame:
    """Decision per accepted return: untracked, loaded, no_filing or load (with its filing id)."""
    tracked = orgs.select(canonical_ein("ein").alias("ein")).filter(F.col("ein").isNotNull()).distinct()
    loaded = personnel.select(canonical_ein("ein").alias("ein"), "tax_prd_yr").filter(
        F.col("ein").isNotNull() & F.col("tax_prd_yr").isNotNull()
    ).distinct()
    fy = filings.select(
        canonical_ein("ein").alias("ein"), F.substring("tax_prd", 1, 4).try_cast("smallint").alias("tax_prd_yr"),
        "tax_prd", "id",
    ).filter(F.col("ein").isNotNull() & F.col("tax_prd_yr").isNotNull())
    best = fy.groupBy("ein", "tax_prd_yr").agg(F.max_by("id", F.struct("tax_prd", "id")).alias("_fid"))
    m = (
        members.join(tracked.withColumn("_tracked", F.lit(True)), "ein", "left")
        .join(loaded.withColumn("_loaded", F.lit(True)), ["ein", "tax_prd_yr"], "left")
        .join(best, ["ein", "tax_prd_yr"], "left")
    )
    decision = (
        F.when(F.col("_tracked").isNull(), F.lit("untracked"))
        .when(F.col("_loaded").isNotNull(), F.lit("loaded"))
        .when(F.col("_fid").isNull(), F.lit("no_filing"))
        .otherwise(F.lit("load"))
    )
    return m.withColumn("decision", decision).withColumn(
        "filing_id", F.when(F.col("decision") == "load", F.col("_fid"))
    ).drop("_tracked", "_loaded", "_fid")


def plan_return_loads(archives: DataFrame, orgs: DataFrame, filings: DataFrame, personnel: DataFrame,
                      years: Sequence[int] = A.YEARS, suffixes: Sequence[str] = A.SUFFIXES,
                      max_mb: float = A.MAX_MB) -> DataFrame:
    """What the pay load would do with each readable return, without loading."""
    idx = A.index_return_archives(archives, years, suffixes, max_mb).filter(F.col("status") == "ok")
    plan = _return_plan(idx, orgs, filings, personnel)
    return plan.select("path", "member_name", "ein", "tax_prd_yr", "archive_year", "decision", "filing_id",
                       "officer_groups")


def usable_returns(parsed: DataFrame) -> DataFrame:
    """Parsed members that no load rejects."""
    return parsed.filter((F.col("status") == "ok") & ~F.col("bad_value"))


def personnel_arrivals(parsed: DataFrame, orgs: DataFrame, filings: DataFrame, personnel: DataFrame) -> DataFrame:
    """Officer rows of the parsed returns that the load keeps, with filing_id and arrival seq."""
    plan = _return_plan(usable_returns(parsed), orgs, filings, personnel).filter(F.col("decision") == "load")
    people = A.officer_rows(plan.withColumn("status", F.lit("ok")), carry=("filing_id",))
    return people.withColumn("seq", F.struct("archive_year", "suffix", "member_name", "group_index", "path"))


PERSON_KEY = ("ein", "tax_prd_yr", "person_name", "title")


def merge_personnel(current: DataFrame, arrivals: DataFrame, now: dt.datetime | str | None = None) -> DataFrame:
    """Insert arrivals whose key is new; the first arrival wins and current rows never change.

    New rows get lasting ids, which follow from their keys: the same load gives the same ids however it is split.
    """
    payload = F.struct("filing_id", "compensation", "related_comp", "other_comp", "hours_per_week", "is_officer",
                       "is_key_employee")
    first = arrivals.groupBy(*PERSON_KEY).agg(F.min_by(payload, "seq").alias("_p")).select(*PERSON_KEY, "_p.*")
    cur_keys = current.select(canonical_ein("ein").alias("ein"), "tax_prd_yr", "person_name", "title")
    new = first.join(cur_keys, list(PERSON_KEY), "left_anti")
    return current.select(*PERSONNEL_OUTPUT).unionByName(_numbered(new, current, now))


def _numbered(new: DataFrame, current: DataFrame, now: dt.datetime | str | None) -> DataFrame:
    """New people as personnel rows, with lasting ids that no current row has."""
    return with_new_ids(new, current).withColumn("ingested_at", _ts(now)).select(*PERSONNEL_OUTPUT)


def ingest_personnel(archives: DataFrame, orgs: DataFrame, filings: DataFrame, personnel: DataFrame,
                     years: Sequence[int] = A.YEARS, suffixes: Sequence[str] = A.SUFFIXES,
                     max_mb: float = A.MAX_MB, now: dt.datetime | str | None = None) -> DataFrame:
    """The new personnel table after loading the landed return archives."""
    parsed = A.read_returns(archives, years, suffixes, max_mb)
    return merge_personnel(personnel, personnel_arrivals(parsed, orgs, filings, personnel), now)


PAY_VALUES = ("compensation", "related_comp", "other_comp", "hours_per_week", "is_officer", "is_key_employee")


def apply_amended_returns(parsed: DataFrame, orgs: DataFrame, filings: DataFrame, personnel: DataFrame,
                          now: dt.datetime | str | None = None) -> DataFrame:
    """The new personnel table after the last landed return of each loaded year replaced that year's people.

    Only organizations' EINs and tax years with stored people change, and only returns that name someone count. People
    whom the return lists under the stored name and title keep their row and id; others of that year are removed, and
    new ones added. The people of the chosen returns are checkpointed before they are merged.
    """
    loaded = personnel.select(canonical_ein("ein").alias("ein"), "tax_prd_yr").na.drop().distinct()
    returns = usable_returns(parsed).where(F.size("_named") > 0)
    returns = returns.join(loaded, ["ein", "tax_prd_yr"], "left_semi")
    order = F.struct("archive_year", "suffix", "member_name", "path", "member_index")
    last = returns.groupBy("ein", "tax_prd_yr").agg(
        F.max_by(F.struct(*[c for c in returns.columns if c not in ("ein", "tax_prd_yr")]), order).alias("_r")
    ).select("ein", "tax_prd_yr", "_r.*")
    no_people = personnel.where(F.lit(False))  # so that the plan finds the filing of years that are loaded, too
    planned = _return_plan(last, orgs, filings, no_people).where("decision <> 'untracked'")
    people = A.officer_rows(planned, carry=("filing_id",)).groupBy(*PERSON_KEY).agg(
        F.min_by(F.struct("filing_id", *PAY_VALUES), "group_index").alias("_new"))
    people = materialize(people)
    replaced = people.select("ein", "tax_prd_yr").distinct().withColumn("_replaced", F.lit(True))
    stored = personnel.select(*PERSONNEL_OUTPUT).withColumnRenamed("ein", "_stored").withColumn("ein", canonical_ein("_stored"))
    both = stored.join(people, list(PERSON_KEY), "left").join(replaced, ["ein", "tax_prd_yr"], "left")
    listed = F.col("_new").isNotNull()
    kept = both.where(F.col("_replaced").isNull() | listed).drop("ein").withColumnRenamed("_stored", "ein").withColumns({
        **{c: F.when(listed, F.col(f"_new.{c}")).otherwise(F.col(c)) for c in PAY_VALUES},
        "ingested_at": F.when(listed, _ts(now)).otherwise(F.col("ingested_at")),
    })
    added = people.join(stored, list(PERSON_KEY), "left_anti").select(*PERSON_KEY, "_new.*")
    return kept.select(*PERSONNEL_OUTPUT).unionByName(_numbered(added, personnel, now))


def amended_pay_differences(archives: DataFrame, personnel: DataFrame) -> DataFrame:
    """Landed people whose pay differs from the stored row of the same person, title and year."""
    parsed = A.read_returns(archives)
    landed = A.officer_rows(parsed)
    stored = personnel.select(
        F.col("id").alias("personnel_id"), canonical_ein("ein").alias("ein"), "tax_prd_yr", "person_name", "title",
        F.col("compensation").alias("stored_compensation"), F.col("related_comp").alias("stored_related_comp"),
        F.col("other_comp").alias("stored_other_comp"),
    )
    j = landed.join(stored, list(PERSON_KEY), "inner")
    differs = (
        ~F.col("compensation").eqNullSafe(F.col("stored_compensation"))
        | ~F.col("related_comp").eqNullSafe(F.col("stored_related_comp"))
        | ~F.col("other_comp").eqNullSafe(F.col("stored_other_comp"))
    )
    return j.filter(differs).select(
        "personnel_id", "path", "member_name", "group_index", "ein", "tax_prd_yr", "person_name", "title",
        "amended", "stored_compensation", F.col("compensation").alias("landed_compensation"),
        "stored_related_comp", F.col("related_comp").alias("landed_related_comp"),
        "stored_other_comp", F.col("other_comp").alias("landed_other_comp"),
    )


def personnel_load_runs(archives: DataFrame, parsed: DataFrame, orgs: DataFrame, filings: DataFrame,
                        personnel: DataFrame, years: Sequence[int] = A.YEARS, suffixes: Sequence[str] = A.SUFFIXES,
                        max_mb: float = A.MAX_MB) -> DataFrame:
    """What one run of the pay load does with every archive, or why it passes one over.

    parsed holds the archives' parsed members (``archives.read_returns``); store it first, since it is read three
    times here. Of the members, matched ones name someone and are loaded, rejected ones cannot be read, and the rest is
    skipped. no_officers counts skipped returns of known organizations that name nobody. A person landed repeatedly
    is inserted from the archive that arrives first.
    """
    returns = _return_plan(usable_returns(parsed), orgs, filings, personnel)
    nobody = F.coalesce(F.size("_named"), F.lit(0)) == 0
    per_return = returns.groupBy("path").agg(
        F.count_if((F.col("decision") == "load") & ~nobody).alias("matched"),
        F.count_if((F.col("decision") != "untracked") & nobody).alias("no_officers"),
    )
    per_member = parsed.groupBy("path").agg(
        F.count("member_index").alias("members"),
        F.count_if(F.col("member_index").isNotNull() & ((F.col("status") != "ok") | F.col("bad_value"))).alias("rejected"),
        F.bool_or(F.col("member_index").isNull()).alias("_broken"),
    )
    first = personnel_arrivals(parsed, orgs, filings, personnel).groupBy(*PERSON_KEY).agg(F.min("seq").alias("_first"))
    inserted = first.groupBy(F.col("_first.path").alias("path")).agg(F.count(F.lit(1)).alias("inserted"))
    judged = A.judge_archives(archives, years, suffixes, max_mb).select("path", "archive_year", "suffix", "passed_over")
    runs = judged.join(per_member, "path", "left").join(per_return, "path", "left").join(inserted, "path", "left").fillna(
        0, ["members", "rejected", "matched", "no_officers", "inserted"])
    outcome = F.coalesce(F.col("passed_over"), F.when(F.col("_broken"), F.lit("zip")), F.lit("loaded"))
    return runs.select(
        "path", "archive_year", "suffix", outcome.alias("outcome"), "members", "matched", "inserted",
        (F.col("members") - F.col("matched") - F.col("rejected")).alias("skipped"), "rejected", "no_officers",
    )


# ---------------------------------------------------------------- rejects and ledger


def load_rejects_summary(pages: DataFrame, docs: DataFrame, archives: DataFrame) -> DataFrame:
    """Rows each load would quarantine, per landed source and reason."""
    s = parse_search_results(pages).filter(F.col("reject_reason").isNotNull()).select(
        F.lit("search_pages").alias("source"), F.col("reject_reason").alias("reason"), "ein"
    )
    d = parse_filing_documents(docs).filter(F.col("reject_reason").isNotNull()).select(
        F.lit("org_documents").alias("source"), F.col("reject_reason").alias("reason"), "ein"
    )
    parsed = A.read_returns(archives)
    a = parsed.filter((F.col("status") != "ok") | F.col("bad_value")).select(
        F.lit("return_archives").alias("source"),
        F.when(F.col("status") != "ok", F.col("status")).otherwise(F.lit("value")).alias("reason"), "ein",
    )
    return reduce(DataFrame.unionByName, [s, d, a]).groupBy("source", "reason").agg(
        F.count(F.lit(1)).alias("rejected"), F.count_distinct("ein").alias("distinct_eins")
    )


LEDGER_COLUMNS = ("id", "pipeline", "status", "started_at", "finished_at", "orgs_processed", "orgs_errored", "notes")


def ledger_row(ledger: DataFrame, pipeline: str, dry_run: bool, attempted: int, written: int, rejected: int,
               started_at: dt.datetime, finished_at: dt.datetime, notes: str = "") -> DataFrame:
    """The run ledger with one appended row for a finished run."""
    spark = ledger.sparkSession
    next_id = ledger.agg(F.coalesce(F.max("id"), F.lit(0)) + 1).first()[0]
    text = f"{notes} attempted={attempted} written={written} rejected={rejected}".strip()
    row = spark.createDataFrame(
        [(int(next_id), pipeline, "dry_run" if dry_run else "done", started_at, finished_at, int(written),
          int(rejected), text)],
        ledger.select(*LEDGER_COLUMNS).schema,
    )
    return ledger.select(*LEDGER_COLUMNS).unionByName(row)


def nightly_refresh(pages: DataFrame, docs: DataFrame, archives: DataFrame, orgs: DataFrame, filings: DataFrame,
                    personnel: DataFrame, analyses: DataFrame, ledger: DataFrame,
                    now: dt.datetime | str | None = None) -> dict[str, DataFrame]:
    """Organizations, then filings (all EINs), then officer pay, then the integrity check.

    Each step's table is checkpointed to the session's checkpoint folder
    before the next step reads it, which cuts the lineage between steps.
    """
    orgs2 = materialize(ingest_organizations(pages, orgs, now=now))
    merged = materialize(enrich_filings_with_marks(docs, orgs2, filings, force=True, now=now))
    filings2 = merged.drop("_written")
    orgs3 = materialize(mark_refreshed(orgs2, merged, now))
    personnel2 = materialize(ingest_personnel(archives, orgs3, filings2, personnel, now=now))
    report = check_integrity(orgs3, filings2, personnel2, analyses, ledger)
    return {"organizations": orgs3, "filings": filings2, "personnel": personnel2, "integrity": report}
