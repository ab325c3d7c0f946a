"""Usage and credit analytics for an AI coding assistant, on Spark.

The package turns two daily CSV report feeds (per-user activity and per-user
credit use) into typed tables, resolves user ids to readable names, and
computes the views, datasets and dashboard data that an administrator reads.

Layout:

- ``functions``: column expressions (id cleaning, date parsing, ratios, segments).
- ``operators``: reusable DataFrame operators (live file versions, name joins,
  dashboard measures, top-k).
- ``sources``: readers and writers (CSV feeds with drifting headers, the name
  mapping CSV, exports, catalog registration).
- ``plans``: the named queries, each a function of DataFrames plus a runner
  that takes ``(spark, folder)``.
- ``streaming``: incremental ingest, day reloads and supersession-aware
  running totals.
"""

__version__ = "0.1.0"
