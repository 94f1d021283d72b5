"""Table-level building blocks: cohorts, joins, trends, summaries, maintenance."""
