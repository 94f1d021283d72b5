"""Warehouse versions: a run publishes all its tables together or nothing.

Every run writes its tables into a folder of its own. Then one small file appears in the folder ``versions``: it
says which tables the new version has and where they lie. Readers only follow those files, so a run that stops
before its end changes nothing for them, and the next one starts from the last whole version. Tables that a run does
not change stay where they are, and earlier versions stay readable. One run at a time may publish.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..operators.metrics import derive_filing_metrics
from ..sources import archives as A
from ..sources.warehouse import PARTITION_COLUMNS, TABLE_TYPES, materialize, read_stored, save_table, table_path
from . import loads

#: Rows lie in this order, so that a read of one year or organization skips most of a table.
ORDER = {"organizations": ("ein",), "filings": ("tax_prd_yr", "ein"), "personnel": ("tax_prd_yr", "ein")}
LOAD_TIMES = ("first_seen_at", "last_refreshed_at", "ingested_at")
_ENTRY = "version int, job string, table_name string, path string, published_at timestamp"


class VersionedWarehouse:
    """Reads and publishes whole versions of the warehouse below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def entries(self) -> DataFrame:
        """One row for each version and table: where it lies, and which job published it when."""
        try:
            return self.spark.read.schema(_ENTRY).parquet(f"{self.root}/versions")
        except AnalysisException:  # nothing is published yet
            return self.spark.createDataFrame([], _ENTRY)

    def latest(self) -> int | None:
        """The number of the last whole version."""
        return self.entries().agg(F.max("version")).first()[0]

    def tables(self, version: int | None = None) -> dict[str, DataFrame]:
        """The tables of a version, by default of the last one."""
        version = self.latest() if version is None else version
        paths = self.entries().where(F.col("version") == version).select("table_name", "path").collect()
        return {t: read_stored(self.spark, p, TABLE_TYPES[t]) if t in TABLE_TYPES else self.spark.read.parquet(p) for t, p in paths}

    def publish(self, job: str | None, tables: dict[str, DataFrame], now: dt.datetime | None = None) -> int:
        """Write the given tables and make them, with the others of the last version, the next version."""
        last, folder = self.latest(), f"{self.root}/data/{uuid.uuid4().hex}"
        version = 0 if last is None else last + 1
        kept = self.entries().where(F.col("version") == last).select("table_name", "path").collect() if version else []
        paths = dict(kept) | {t: _save(table, table_path(folder, t), t) for t, table in tables.items()}
        now = now or dt.datetime.now(dt.timezone.utc)
        rows = self.spark.createDataFrame([(version, job, t, p, now) for t, p in sorted(paths.items())], _ENTRY)
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}/versions")  # one file, so all or nothing
        return version


def _save(table: DataFrame, path: str, name: str) -> str:
    types = TABLE_TYPES.get(name)
    table = table.select(*[F.col(c).cast(t).alias(c) for c, t in types.items()]) if types else table
    if name in ORDER:
        table = table.repartitionByRange(*ORDER[name]).sortWithinPartitions(*ORDER[name])
    return save_table(table, path, PARTITION_COLUMNS.get(name, ()))


def start(warehouse: VersionedWarehouse, orgs: DataFrame, filings: DataFrame, personnel: DataFrame, **more: DataFrame) -> int:
    """Publish stored tables, with their derived columns, as the first version."""
    orgs = orgs.withColumn("name_normalized", loads.normalize_name(F.col("name")))
    return warehouse.publish(None, {"organizations": orgs, "filings": derive_filing_metrics(filings), "personnel": personnel, **more})


def load_organizations(warehouse: VersionedWarehouse, pages: DataFrame, now: dt.datetime | str | None = None) -> int:
    """Publish the last version with landed search results merged in."""
    old = warehouse.tables()
    orgs = materialize(loads.ingest_organizations(pages, old["organizations"], now=now))
    return warehouse.publish("ingest_organizations", {"organizations": orgs})


def load_filings(warehouse: VersionedWarehouse, docs: DataFrame, now: dt.datetime | str | None = None) -> int:
    """Publish the last version with landed documents merged in, along with their organizations' refresh marks."""
    old = warehouse.tables()
    merged = materialize(loads.enrich_filings_with_marks(docs, old["organizations"], old["filings"], now=now))
    return warehouse.publish("enrich_filings", {
        "filings": merged.drop("_written"), "organizations": loads.mark_refreshed(old["organizations"], merged, now)})


def load_personnel(warehouse: VersionedWarehouse, archives: DataFrame, years: Sequence[int] = A.YEARS,
                   now: dt.datetime | str | None = None) -> int:
    """Publish the last version with officer pay of landed archives added."""
    old = warehouse.tables()
    people = materialize(loads.ingest_personnel(archives, old["organizations"], old["filings"], old["personnel"], years, now=now))
    return warehouse.publish("ingest_personnel", {"personnel": people})


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: rows of after, and how many were added, removed and changed since before, by their first column.

    Load times don't count as changes.
    """
    key = after.columns[0]
    values = [c for c in after.columns if c not in (key, *LOAD_TIMES)]
    old = before.select(F.col(key).alias("_k"), F.struct(*values).alias("old"))
    both = old.join(after.select(F.col(key).alias("_k"), F.struct(*values).alias("new")), "_k", "full_outer")
    return both.agg(
        F.count("new").alias("rows"), F.count_if(F.col("old").isNull()).alias("added"), F.count_if(F.col("new").isNull()).alias("removed"),
        F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull() & (F.col("old") != F.col("new"))).alias("changed"))


def history(warehouse: VersionedWarehouse) -> DataFrame:
    """What each version changed: version, job, table_name, rows, added, removed and changed."""
    entries = {(r["version"], r["table_name"]): r for r in warehouse.entries().collect()}
    tables: dict[int, dict[str, DataFrame]] = {v: warehouse.tables(v) for v in sorted({v for v, _ in entries})}
    found = []
    for (version, name), entry in sorted(entries.items(), key=lambda e: e[0]):
        before = entries.get((version - 1, name))
        if before is None or before["path"] == entry["path"]:
            row = tables[version][name].agg(F.count(F.lit(1)).alias("rows")).select("rows", *[F.lit(0).cast("long").alias(c) for c in ("added", "removed", "changed")])
        else:
            row = changes(tables[version - 1][name], tables[version][name])
        found.append(row.select(F.lit(version).alias("version"), F.lit(entry["job"]).cast("string").alias("job"), F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, found)
