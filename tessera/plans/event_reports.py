"""Batch reports over the posted-event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import hour_start
from tessera.operators import windows as W
from tessera.sources.tables import EVENT_POSTS_SCHEMA, load

# Posts per block when spreading the arrival sequence over tasks.
ARRIVAL_BLOCK = 100_000


def late_posts_by_hour(posts: DataFrame, block_size: int = ARRIVAL_BLOCK) -> DataFrame:
    """Per hour of receive time: distinct posts, how many arrived late, and
    the largest lateness in seconds.

    Post ids follow arrival order.  A post is late when an earlier-arriving
    post (smaller id) carries a later receive time; its lateness is the gap
    to the latest such time.  Redelivered copies count once.  Sizing a
    watermark for windowed jobs starts from these numbers.
    """
    distinct = posts.select("post_id", "received_at").distinct()
    seq = W.max_before(distinct, F.floor(F.col("post_id") / block_size), ["post_id"],
                       "received_at", "_seen_max")
    late_us = F.when(F.col("_seen_max") > F.col("received_at"),
                     F.timestamp_diff("MICROSECOND", F.col("received_at"), F.col("_seen_max")))
    g = seq.withColumn("_late_us", late_us).groupBy(hour_start("received_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("posts"), F.count("_late_us").alias("late_posts"),
        F.max("_late_us").alias("_max_us"))
    return g.select("hour", "posts", "late_posts",
                    (F.col("_max_us") / 1e6).alias("max_lateness_seconds")).orderBy("hour")


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Late arrivals per hour of the event-post table."""
    return late_posts_by_hour(load(spark, folder, "event_posts", EVENT_POSTS_SCHEMA))


LATE_EVENT_REPORT_SQL = """
SELECT CAST(date_trunc('hour', received_at) AS TIMESTAMP) AS hour, count(*) AS posts,
       count(late_us) AS late_posts, max(late_us) / 1e6 AS max_lateness_seconds
FROM (SELECT received_at,
             CASE WHEN seen > received_at THEN epoch_us(seen) - epoch_us(received_at) END
               AS late_us
      FROM (SELECT post_id, received_at,
                   max(received_at) OVER (ORDER BY post_id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
            FROM (SELECT DISTINCT post_id, received_at FROM event_posts)))
GROUP BY 1 ORDER BY 1
"""
