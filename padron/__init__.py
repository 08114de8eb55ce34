"""padron: consolidation of messy school records on Spark.

Students arrive as CSV exports, grades as JSON exports and enrolments as XML
(or loosely structured text) exports.  The package cleans keys, dates and
grades, deduplicates students, joins the three sources into a consolidated
per-student table, derives reports, nested documents and data-quality
counters, and publishes the results as tables, views, CSV and JSON lines
together with a run ledger and an append-only event log.

Everything is expressed as DataFrame transformations made of built-in Spark
expressions, so Catalyst prunes columns, pushes filters into the Parquet
scans and plans partial aggregation before every shuffle.
"""

__version__ = "0.1.0"
