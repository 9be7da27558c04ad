"""staykit: short-term-rental market analytics on Spark.

The package turns raw scrapes of listings, nightly calendars and guest reviews
into cleaned tables, an enriched listing master, a star-schema warehouse,
market questions, rank-based hypothesis tests, listing segments and review
text analytics. Every operator takes and returns Spark DataFrames, so the whole
pipeline is planned by Catalyst and runs on the cluster.

Layout:

* ``functions``  column expressions (parsing, rounding, title case, text).
* ``sources``    declared schemas, raw reads, stored tables and exports.
* ``operators``  DataFrame-in, DataFrame-out building blocks.
* ``plans``      runnable jobs and queries over a folder of raw tables.
* ``streaming``  incremental versions of the summaries over arriving rows.
"""

__version__ = "0.1.0"
