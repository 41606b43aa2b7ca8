"""tessera: DataFrame jobs that turn messy retail exports, ratings, graph text,
server logs and posted events into clean tables and reports on Apache Spark.

Every job is a lazy ``DataFrame -> DataFrame`` function built from Spark's
public DataFrame API, so Catalyst can prune columns, push filters into the
Parquet scan and choose join strategies at run time.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]
