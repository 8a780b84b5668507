"""logmill: web-log, traffic, relational and stream analytics as Spark DataFrame jobs.

The package is organised by role:

* ``logmill.sources``   -- readers for text, delimited, CSV, JSON, Parquet, ORC, catalog and JDBC data.
* ``logmill.sinks``     -- writers for the same formats, partitioned overwrites and per-day database upserts.
* ``logmill.functions`` -- column expressions and SQL-registered functions shared by the operators.
* ``logmill.operators`` -- ``DataFrame -> DataFrame`` transformations (log cleaning, joins, rankings, counts).
* ``logmill.plans``     -- end-to-end batch jobs and the named queries that run them over a table folder.
* ``logmill.streaming`` -- Structured Streaming sources, per-batch and stateful word counts, JSON relay, ingest.

Every transformation is declared with the DataFrame API so Catalyst can prune columns, push filters to
the scan and plan partial aggregation; Python runs only where a built-in cannot express the semantics.
"""

__version__ = "0.1.0"
