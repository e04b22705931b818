"""Trip analytics on Spark.

Subpackages: `sources` (trip and zone readers), `functions` (column expressions:
constants, rounding and text, projection, polygon measures), `operators`
(cleaning, audit, dimensions, geometry, analytics, dashboard tables,
validation, estimates), `plans` (ingest and load jobs, stored tables, reports)
and `streaming` (incremental ingest and running aggregates).
"""
