"""stockflow: supply-chain feed cleaning and reporting on Apache Spark.

The library turns the raw landing feeds of a store chain (orders, deliveries,
inventory snapshots, products and stores, every column text) into typed
refined tables and reports fill rate, supplier reliability, days of inventory,
reorder need and spoilage risk.  Everything is expressed with the DataFrame
API and built-in Spark SQL functions so Catalyst can prune, push down and
codegen the whole plan.

Layout:

* ``stockflow.functions``  Column -> Column building blocks (dates, casts, metrics).
* ``stockflow.sources``    readers for landing folders, raw tables and alternate formats.
* ``stockflow.operators``  refine jobs and generic per-key operators.
* ``stockflow.plans``      reports, quality checks, dimensions and table writers.
* ``stockflow.streaming``  Structured Streaming ingestion and incremental reports.
* ``stockflow.jobs``       one function per named job, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
