"""Output sinks: ordered CSV reports and JSON documents.

Executors write the files; nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

# CSV dialect of the report: header row, NULL as an empty field, quotes doubled, CRLF line ends.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "lineSep": "\r\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def csv_ready(report: DataFrame) -> DataFrame:
    """Booleans rendered as True/False, everything else as Spark writes it."""
    cols = []
    for f in report.schema.fields:
        if isinstance(f.dataType, BooleanType):
            cols.append(
                F.when(F.col(f.name), F.lit("True")).when(~F.col(f.name), F.lit("False")).alias(f.name)
            )
        else:
            cols.append(F.col(f.name))
    return report.select(*cols)


def write_report_csv(report: DataFrame, path: str, single_file: bool = False) -> str:
    """Write an ordered report as CSV with a header row.

    With ``single_file`` the sorted partitions are concatenated in order into
    one file (one writer task); otherwise every task writes its own part and
    the part files, read in name order, keep the report order.
    """
    out = csv_ready(report)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


def to_json_documents(df: DataFrame) -> DataFrame:
    """One JSON text per row, null fields kept."""
    return df.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("json"))


def write_json_documents(df: DataFrame, path: str) -> str:
    to_json_documents(df).write.mode("errorifexists").text(path)
    return path
