"""tarmac: flight-delay analytics and per-group anomaly detection on Spark.

The package turns raw flight CSV into a year-partitioned stage table,
computes each airport's mean daily departure delay, scores airport-days
with a repeatable isolation forest fitted per group, keeps a warehouse
table of scored days up to date by key, and derives reports and a
flight-level dashboard dataset. Every job is a DataFrame plan that Spark
partitions, shuffles and optimises; Python runs on executors only inside
the grouped isolation-forest step.

Layout:

- ``sources``: table readers, the raw CSV line parser, catalog registration.
- ``functions``: reusable column expressions (validity rules, labels).
- ``operators``: building blocks (daily means, forest scoring, upsert,
  partitioned writes, reports).
- ``plans``: one function per query, taking ``(spark, root, ...)``.
- ``streaming``: Structured Streaming versions of the ingest and load jobs.
"""

__version__ = "0.1.0"
