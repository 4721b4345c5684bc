"""shoplens: e-commerce order and clickstream analytics on Apache Spark.

The package is organised by role:

- ``sources``   reading the raw shop feeds and the stored tables (Parquet).
- ``functions`` column expressions shared by many operators (money, time, ranking).
- ``operators`` pure DataFrame -> DataFrame transformations, one module per domain.
- ``plans``     jobs that read the feeds from a folder and compose operators into
                the named queries (functions of ``(spark, feeds_dir)``).
- ``streaming`` Structured Streaming jobs that keep stored tables current.

Operators never read the clock, never collect their input to the driver and take
every time reference (``as_of`` and similar) as an argument.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
