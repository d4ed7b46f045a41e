"""shelterstar: dimensional ETL and reporting for animal-shelter outcome records on Spark.

The library turns raw outcome exports (weekly CSV exports, a paged JSON feed and raw CSV
lines) into cleaned rows, star schemas with deterministic keys, integrity checks, published
tables and reports.  Everything is expressed with Spark DataFrames so that the same code runs
on a laptop session and on a large cluster.

Layout:

* ``functions`` -- column expressions (parsing, recoding, age bands, keys of days).
* ``operators`` -- generic DataFrame operators (dense numbering, null-safe lookups, running
  counts, table checks, type 2 history).
* ``sources``   -- readers and writers (tables, raw CSV lines, the JSON feed, snapshots).
* ``plans``     -- the jobs and reports built from those pieces.
* ``streaming`` -- Structured Streaming versions of the ingest and counting jobs.
"""

__all__ = ["codes", "functions", "operators", "sources", "plans", "streaming", "session"]
