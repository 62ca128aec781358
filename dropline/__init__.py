"""dropline: incremental batch analytics on Spark.

Loads dated CSV, JSON or Parquet drops into typed, partitioned tables; applies
upserts, column merges, updates, deletes and partition replacements; keeps
row history with as-of reads; and maintains joined marts, season standings
and ranking reports.  Every operator is a DataFrame function over the public
PySpark API, so Catalyst plans, prunes and parallelises the work.

Layout:
    sources    readers for raw drops and catalog tables over raw files
    functions  column-level helpers (lenient casts, names, scores)
    operators  generic DataFrame transforms: conform, changes, history, ranking
    sinks      zones, table writes, partition replacement, keyed upserts
    plans      the motor-racing pipeline built from the above
    streaming  Structured Streaming versions of the incremental loads
"""

__version__ = "0.1.0"
