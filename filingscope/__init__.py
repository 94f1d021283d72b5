"""filingscope: Spark jobs for US nonprofit tax-filing analytics.

The library loads organization records, Form 990 financial filings and
officer pay from landed JSON and zipped XML, keeps the Parquet warehouse
current with repeatable merges and integrity checks, and answers the
analytic questions (directory search, margin and revenue trends,
year-over-year compensation, per-organization summaries, CSV reports)
for every organization at once.

Every public function takes and returns DataFrames; nothing is collected
to the driver.  Sub-packages:

- ``functions``  column expressions shared by all jobs (exact percentages,
  EIN canonicalisation, display formatting, lenient number reading)
- ``sources``    warehouse tables and landed inputs (search pages, filing
  documents, return archives), plus CSV and JSON sinks
- ``operators``  table-level building blocks (cohorts, joins, trends,
  summaries, table maintenance)
- ``plans``      end-to-end jobs (directory, dossiers, reports, loads)
- ``streaming``  the loads re-expressed on Structured Streaming
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
