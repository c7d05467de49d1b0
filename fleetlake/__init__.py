"""fleetlake: routed ingestion of host telemetry into keyed, versioned Parquet tables on Spark.

Host agents publish scheduled query results as JSON messages on one topic. The
``operators`` package routes and flattens those messages and maintains keyed
tables (copy-on-write or merge-on-read) with snapshot, as-of and incremental
reads. ``plans`` holds ready-made jobs over stored tables, ``streaming`` the
Structured Streaming ingest and stateful jobs, ``sources`` the readers.
"""

__version__ = "0.1.0"
