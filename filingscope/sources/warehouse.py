"""Warehouse tables on Parquet: typed reads and all-or-nothing writes.

The warehouse holds five tables (organizations, filings, personnel,
ai_analyses, run_ledger) and four landed inputs (search_pages,
org_documents, return_archives, late_return_archives), one Parquet dataset per table under a root
folder.  Writes never replace a path a plan may still be reading: each job
writes a new dataset directory and returns its path, and Spark's commit
protocol makes the directory appear only when every task has finished.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_TABLES = ("organizations", "filings", "personnel", "ai_analyses", "run_ledger")
LANDED_TABLES = ("search_pages", "org_documents", "return_archives", "late_return_archives")


def _types(columns: str) -> dict[str, str]:
    return dict(c.split(" ") for c in columns.split(", "))


# Columns and types of the tables that loads write, derived columns included.
TABLE_TYPES = {
    "organizations": _types(
        "ein string, name string, name_normalized string, city string, state string, zipcode string, "
        "ntee_code string, ntee_major smallint, subseccd string, ruling_date string, asset_cd smallint, "
        "income_cd smallint, affiliation smallint, classification string, deductibility smallint, "
        "foundation smallint, activity string, organization smallint, status smallint, tax_period string, "
        "acct_pd smallint, filing_req_cd smallint, sort_name string, first_seen_at timestamp, "
        "last_refreshed_at timestamp"
    ),
    "filings": _types(
        "id bigint, ein string, tax_prd string, tax_prd_yr smallint, form_type string, org_name string, "
        "address string, city string, state string, zipcode string, totrevenue bigint, totfuncexpns bigint, "
        "totassetsend bigint, totliabend bigint, netassetsend bigint, prgmservrev bigint, investinc bigint, "
        "othrevnue bigint, grscontribs bigint, fedgrnts bigint, totprgmexpns bigint, totgrants bigint, "
        "totmgmtexpns bigint, totfndrsng bigint, compnsatncurrofcr bigint, othrsalwages bigint, "
        "payrolltx bigint, noemployees int, noemplyeesw2 int, noindcontractor int, surplus bigint, "
        "margin_pct decimal(26,2), program_rev_pct decimal(26,2), pdf_url string, source_url string, "
        "raw_json string, ingested_at timestamp, royaltsinc bigint, miscrevtot bigint, grsincfndrsng bigint, "
        "netincfndrsng bigint, profndraising bigint, grsincgaming bigint, netincgaming bigint, "
        "netrntlinc bigint, txexmptbndsend bigint, unrelbusinc boolean, nonpfrea string"
    ),
    "personnel": _types(
        "id bigint, filing_id bigint, ein string, tax_prd_yr smallint, person_name string, title string, "
        "compensation bigint, related_comp bigint, other_comp bigint, hours_per_week decimal(5,1), "
        "is_officer boolean, is_key_employee boolean, ingested_at timestamp"
    ),
}
# Columns each stored table partitions by when written (the annual panel).
PARTITION_COLUMNS = {"personnel": ("tax_prd_yr",)}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a warehouse root; columns that loads write get their declared types."""
    table = spark.read.parquet(table_path(root, name))
    declared = TABLE_TYPES.get(name, {})
    drifted = {c: table[c].cast(declared[c]) for c, t in table.dtypes if declared.get(c, t) != t}
    return table.withColumns(drifted) if drifted else table


def read_stored(spark: SparkSession, path: str, types: dict[str, str]) -> DataFrame:
    """Read a dataset that a job wrote, with given columns and types, whatever rows it holds."""
    return spark.read.schema(", ".join(f"`{c}` {t}" for c, t in types.items())).parquet(path).select(*types)


def save_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write a table to a new directory, all or nothing, and return the path.

    ``errorifexists`` guards against overwriting a dataset that a running
    plan reads; callers pick a fresh path per run.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


@dataclass
class Warehouse:
    """Lazy handles on the tables of one warehouse root."""

    spark: SparkSession
    root: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in WAREHOUSE_TABLES or name in LANDED_TABLES:
            return load_table(self.spark, self.root, name)
        raise AttributeError(name)


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str | None:
    """The shared checkpoint folder the cluster names, or ``fallback`` if unset.

    The fallback is only set on the context when the session names none, as
    in tests; a configured cluster folder is never replaced.
    """
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if conf:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(conf)
        return conf
    if fallback is not None:
        spark.sparkContext.setCheckpointDir(fallback)
        return fallback
    return spark.sparkContext.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared checkpoint folder, cutting its lineage.

    Requires ``spark.checkpoint.dir`` (or a checkpoint folder already set on
    the context); a local-mode session without one gets a new temporary
    folder.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark) is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder")
        import tempfile

        checkpoint_dir(spark, tempfile.mkdtemp(prefix="filingscope-ckpt-"))
    return df.checkpoint(eager=True)
