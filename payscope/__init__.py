"""payscope: card-payment and fraud-alert analytics on Spark.

The package turns raw card exports into a six-table payment model, checks the
model's keys and business rules as data-quality jobs, opens and reviews fraud
alerts, and computes the fraud reports and dashboard panels, in batch and with
Structured Streaming.  Everything is expressed with DataFrame operations so
that Catalyst plans the scans, joins and shuffles.

Layout:
  sources/    reading typed tables and raw exports; writing stores and exports
  functions/  column-level helpers (text parsing, exact rounding, ordinal ids)
  operators/  the jobs on tables: ingest, quality, alerts, reports, dashboard
  plans/      multi-step runs built from operators (loads, appends, suites)
  streaming/  Structured Streaming versions of ingest, alerts and summaries
  jobs        one runnable function per job, taking (spark, tables_dir)
"""

__version__ = "0.1.0"
