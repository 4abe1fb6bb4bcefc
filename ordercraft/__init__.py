"""ordercraft: retail order analytics on Spark.

The package turns a flat order export into a star schema (regions, customers,
products, order lines), applies change feeds to it with an audit trail, and
computes the sales reports on top, all as DataFrame plans that Catalyst
optimises and executors run in parallel.

Layout:

- ``sources``   reading the star tables, the raw export and the change feeds,
                and the versioned table store that publishes several tables at once
- ``functions`` column helpers: exact decimal rounding, labels, dates, text keys,
                distributed ordering
- ``operators`` loading, validation, mutations, audit and customer history
- ``plans``     the reports and analyses
- ``streaming`` Structured Streaming versions of the feed jobs
- ``jobs``      one function per named job, taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
