"""dbcourier: table export, schema migration and database-health analytics on Apache Spark.

The package is a set of plain functions over ``DataFrame`` and ``Column``:

* ``functions``  column expressions (cleansing, exact rounding, calendars, Oracle literals)
* ``sources``    table and catalog readers (Parquet, JDBC, file streams)
* ``sinks``      CSV exports, load scripts and JDBC loads
* ``operators``  reusable relational building blocks (extract strategies, watermarks,
                 global row numbering and batching, type narrowing, metric rows)
* ``plans``      end-to-end jobs and reports (exports, migration, storage health,
                 workload diagnostics, monitoring gauges)
* ``streaming``  Structured Streaming versions of the polling jobs
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
