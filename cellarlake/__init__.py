"""Spark-native analytics for wine-review feeds.

The package loads semicolon-separated review deliveries, stages them, builds a
snowflake warehouse with surrogate keys and integrity audits, cleans and imputes
the reviews for exploration, and computes the numbers behind the exploration
charts.  Everything runs as DataFrame plans, so the same code serves a laptop
session and a large cluster.

Layout:

* ``functions``  column expressions (parsing, text keys, formatting)
* ``operators``  reusable DataFrame operators (keys, relational, statistics)
* ``sources``    readers and writers (review lines, delimited files, catalog)
* ``plans``      the warehouse, the exploration cleaning and the reports
* ``streaming``  incremental versions of the staging and counting jobs
* ``jobs``       one function per named query, taking ``(spark, source_dir)``
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
