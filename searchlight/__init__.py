"""Stop-and-search analytics on Spark.

The package turns landed police stop records, small-area boundary pages and
area statistics worksheets into a tested star schema, and answers analytical
questions over it:

* ``sources``   readers for raw tables, landed API batches, feature pages,
                CSV folders and spreadsheet workbooks;
* ``functions`` column expressions (typed casts, JSON paths, geometry, names);
* ``operators`` reusable DataFrame operators (grid spatial join, ranked
                dimensions, data tests, profiles, incremental loading,
                clustering);
* ``plans``     the staging views, dimensions, facts and reports of the
                stop-and-search star schema;
* ``streaming`` Structured Streaming versions of the landing loads;
* ``jobs``      runnable entry points taking ``(spark, source_dir)``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "jobs"]
