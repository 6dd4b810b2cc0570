"""lakeforge: warehouse loading and table analysis on Apache Spark.

The library is a set of DataFrame functions grouped by role:

- ``sources``: readers for Parquet tables, CSV extracts and numeric text files,
  and the validating, resumable ingest of extract files.
- ``functions``: column expressions (dates, rounding, null-safe comparison).
- ``operators``: reusable relational building blocks (surrogate keys, ranking,
  exact and approximate statistics, array and sequence operators, Type 2
  dimension maintenance, integrity checks, snapshot storage).
- ``plans``: the jobs themselves, one function per query, each taking a
  SparkSession and the folder holding the input tables.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
