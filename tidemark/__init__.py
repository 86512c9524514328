"""tidemark: turn raw operational tables into tested, analytics-ready marts on Spark.

The library is a set of plain functions. Scalar rules are ``Column -> Column``;
everything else is ``DataFrame -> DataFrame``. Composing them hands Catalyst one
logical plan per job, so filters reach the Parquet scan, unused columns are
pruned and top-1-per-key picks are pre-reduced before the shuffle.

Packages:

* ``functions`` -- scalar rules: strict and lenient parsing, JSON unpacking,
  money conversion, classifiers, time arithmetic.
* ``operators`` -- generic relational building blocks: dedup, enrichment
  joins, conditional aggregation, filters, set comparison.
* ``sources`` -- raw-table schemas and readers, seeds, table/view sinks,
  incremental append and upsert.
* ``plans`` -- the telecom and web-shop models built from those blocks:
  staging, entities, marts, data-quality checks and monitoring.
* ``streaming`` -- Structured Streaming forms of the incremental loads.
* ``jobs`` -- runnable jobs ``(spark, raw_dir) -> DataFrame``.
"""

__version__ = "0.1.0"
