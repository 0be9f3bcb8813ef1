"""driftguard: a Spark-native batch pipeline for taxi trips that stays correct when upstream schemas drift.

The package is organised the way a data team reads a pipeline:

* ``sources``   -- reading monthly source files, seeds and stored tables; writing tables, views and CSV snapshots.
* ``functions`` -- column expressions (trip hash, exact money sums, window predicates, type names).
* ``operators`` -- DataFrame -> DataFrame building blocks (latest-version dedup, lookup join, reports,
  data-quality checks, drift detection and repair, merges, sketches, audits).
* ``plans``     -- the jobs: staging, reports, ingestion, incremental refreshes and drift repair, each a
  composition of operators over named tables.
* ``streaming`` -- the same jobs driven by Structured Streaming over arriving loads.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
