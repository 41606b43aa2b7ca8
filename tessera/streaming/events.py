"""Structured Streaming intake of posted events.

Posts arrive as rows of (post_id, received_at, route, client_id, body).  A
post is accepted when its route names a known event type and its body is a
JSON object whose ``message`` is a JSON string.  The jobs keep their
progress in a checkpoint folder, so a stopped job resumes where it left
off without losing or repeating rows.  Sinks are Spark's file sink
(exactly-once through its commit log) or, for counts kept in update mode,
appended batches whose readers take the latest update per group, which a
replayed batch cannot change.  No job deletes existing output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.parsing import hour_start
from tessera.session import run_folder
from tessera.sources.tables import EVENT_POSTS_SCHEMA

# Routes that carry events, and the event type each one names.
EVENT_ROUTES = {"/event/order": "order", "/event/navigation": "navigation"}


def read_posts_stream(spark: SparkSession, folder: str, name: str = "event_posts",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Posts as a stream from ``<name>.parquet`` and ``<name>-*.parquet`` in a
    folder.  Each may be one file or a folder of part files."""
    reader = spark.readStream.schema(EVENT_POSTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{{{name}.parquet,{name}-*.parquet}}")


def event_type(route: str = "route") -> F.Column:
    """The event type named by an exact route, else null."""
    out = None
    for path, kind in EVENT_ROUTES.items():
        cond = F.col(route) == path
        out = F.when(cond, F.lit(kind)) if out is None else out.when(cond, F.lit(kind))
    return out


def ingest_events(posts: DataFrame) -> DataFrame:
    """Accepted posts as (post_id, status, type, message, received_at)."""
    return accepted_posts(posts).select(
        "post_id", F.lit("logged").alias("status"), "type", "message", "received_at")


def accepted_posts(posts: DataFrame) -> DataFrame:
    """Accepted posts as (post_id, client_id, type, message, received_at).

    Works on a batch or a streaming DataFrame.  The body must be exactly one
    JSON object: read as the inside of an array it has to give one element,
    so text or a second value after the object rejects the post.  Keys may
    repeat.  The message must be a JSON string (numbers, arrays, objects and
    null are rejected rather than coerced to text).
    """
    return _with_message(posts).where(IS_ACCEPTED).select(
        "post_id", "client_id", "type",
        F.variant_get("_message", "$", "string").alias("message"), "received_at")


#: Only what RFC 8259 calls JSON: no single quotes and no NaN or Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
IS_ACCEPTED = "coalesce(type IS NOT NULL AND _values = 1 AND schema_of_variant(_message) = 'STRING', false)"


def _with_message(posts: DataFrame) -> DataFrame:
    """Posts with their type, the number of objects in the body and the message."""
    one = F.from_json(F.concat(F.lit('{"v":'), "body", F.lit("}")), "v struct<message:variant>", STRICT_JSON)
    all_values = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), "array<struct<message:variant>>", STRICT_JSON)
    return posts.withColumns({"type": event_type(), "_message": one["v"]["message"], "_values": F.size(all_values)})


def rejected_posts(posts: DataFrame) -> DataFrame:
    """The posts that ``accepted_posts`` leaves out, unchanged, with the first
    reason that applies: unknown route, invalid JSON, no message, or message
    not text.  Works on a batch or a streaming DataFrame."""
    # One JSON value fits into a list in an object and into a list in a list;
    # text that closes one of them early breaks the other.
    listed = F.from_json(F.concat(F.lit('{"v":['), "body", F.lit("]}")), "v array<string>", STRICT_JSON)["v"]
    nested = F.from_json(F.concat(F.lit("[["), "body", F.lit("]]")), "array<array<string>>", STRICT_JSON)
    is_json = (F.size(listed) == 1) & (F.size(nested) == 1) & (F.size(nested[0]) == 1)
    keys = F.map_keys(F.from_json("body", "map<string,string>", STRICT_JSON))
    reason = (F.when(F.col("type").isNull(), "unknown route")
              .when(~F.coalesce(is_json, F.lit(False)), "invalid JSON")
              .when(~F.coalesce(F.array_contains(keys, "message"), F.lit(False)), "no message")
              .otherwise("message not text"))
    return _with_message(posts).where(f"NOT {IS_ACCEPTED}").select(*posts.columns, reason.alias("reason"))


def log_lines(events: DataFrame) -> DataFrame:
    """``[HH:mm:ss] <TYPE> EVENT: <message>`` per accepted event."""
    # The clock time comes from the timestamp's own fields, so no session
    # time zone (or daylight-saving gap) can shift it.
    ts = F.col("received_at")
    clock = F.format_string("%02d:%02d:%02d", F.hour(ts), F.minute(ts), F.second(ts))
    line = F.concat(F.lit("["), clock, F.lit("] "), F.upper("type"), F.lit(" EVENT: "),
                    F.col("message"))
    return events.select("post_id", line.alias("log_line"))


def run_to_end(writer, checkpoint: str) -> None:
    """Start a stream writer on everything available now and wait for it;
    rerunning with the same checkpoint picks up only new input."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_to_table(posts: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Stream accepted events into a Parquet folder (file sink)."""
    run_to_end(ingest_events(posts).writeStream.format("parquet").option("path", out_dir)
               .outputMode("append"), checkpoint)


def write_event_log(posts: DataFrame, log_dir: str, rows_dir: str, checkpoint: str) -> None:
    """Append one text line per accepted event to ``log_dir`` and keep the
    (post_id, log_line) rows in ``rows_dir``.  Line breaks inside a message
    are written as ``\\r`` and ``\\n`` in the text, and stay as they are in the
    rows.

    Both outputs are Spark file sinks, whose commit logs make each
    micro-batch land exactly once even when a batch is replayed after a
    failure; each sink keeps its own progress under ``checkpoint``.
    """
    lines = log_lines(ingest_events(posts))
    one_line = F.replace(F.replace("log_line", F.lit("\r"), F.lit("\\r")), F.lit("\n"), F.lit("\\n"))
    run_to_end(lines.select(one_line.alias("value")).writeStream.format("text")
               .option("path", log_dir).outputMode("append"), f"{checkpoint}/text")
    run_to_end(lines.writeStream.format("parquet").option("path", rows_dir)
               .outputMode("append"), f"{checkpoint}/rows")


def dedupe_to_table(posts: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Stream each post id once into a Parquet folder.  Deduplication state
    holds every post id seen (no watermark), so a late or redelivered copy
    is recognised however late it comes; the state is partitioned by post
    id across the shuffle partitions."""
    run_to_end(posts.dropDuplicates(["post_id"]).writeStream.format("parquet")
               .option("path", out_dir).outputMode("append"), checkpoint)


def hourly_counts_to_folder(posts: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Maintain hourly counts of distinct accepted posts per type.

    The count per (type, hour) lives in streaming state and is emitted in
    update mode whenever it changes; each batch's updates are appended with
    the batch id, and the current table is the latest update per group (see
    ``current_hourly_counts``).  Late posts update their own
    hour, however late they arrive.
    """
    events = ingest_events(posts).dropDuplicates(["post_id"])
    counts = events.groupBy("type", hour_start("received_at").alias("hour")) \
        .agg(F.count(F.lit(1)).alias("n"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Appending is safe under replay: a replayed batch repeats identical
        # (type, hour, n, batch) rows, which the latest-update read ignores.
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append") \
            .parquet(out_dir)

    run_to_end(counts.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)


def current_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest count per (type, hour) over all written batches."""
    updates = spark.read.parquet(out_dir)
    return updates.groupBy("type", "hour").agg(F.max_by("n", "batch").alias("n"))


def last_page_before(accepted: DataFrame) -> DataFrame:
    """Each order with its client's last page event of the half hour before it.

    Pages are dealt to the hours of the half hour that follows them, so an
    order finds its page within its own hour and a busy client is split by hour.
    """
    half_hour = F.expr("INTERVAL 30 MINUTES")
    at, is_page = F.col("received_at"), F.col("type") == "navigation"
    hours = F.when(is_page, F.array_distinct(F.array(hour_start(at), hour_start(at + half_hour))))
    dealt = accepted.where(~is_page | F.col("client_id").isNotNull()).withColumn(
        "hour", F.explode(F.coalesce(hours, F.array(hour_start(at)))))
    so_far = Window.partitionBy("client_id", "hour").orderBy("received_at").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    page = F.max(F.when(is_page, F.struct("received_at", "post_id", "message"))).over(so_far)
    recent = F.when(F.col("page.received_at") >= at - half_hour, F.col("page"))
    return dealt.withColumn("page", page).where(~is_page).withColumn("page", recent).select(
        "post_id", "client_id", at.alias("ordered_at"), F.col("page.post_id").alias("page_post_id"),
        F.col("page.message").alias("page_message"), F.col("page.received_at").alias("page_at"))


# ---------------------------------------------------------------------------
# Queries over a folder of tables; outputs go under the shared work folder.

def ingest_events_query(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted posts of the event stream."""
    base = run_folder(spark, "ingest_events")
    ingest_to_table(read_posts_stream(spark, folder), f"{base}/events", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/events")


def write_event_log_query(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines written by the event-log stream."""
    base = run_folder(spark, "event_log")
    write_event_log(read_posts_stream(spark, folder), f"{base}/log", f"{base}/rows",
                    f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/rows").select("post_id", "log_line")


def rejected_posts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Posts that the intake turns away, with the reason."""
    base = run_folder(spark, "rejected_posts")
    run_to_end(rejected_posts(read_posts_stream(spark, folder)).writeStream.format("parquet")
               .option("path", f"{base}/posts").outputMode("append"), f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/posts")


def unique_event_posts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each post id once, from the deduplicating stream."""
    base = run_folder(spark, "unique_posts")
    dedupe_to_table(read_posts_stream(spark, folder), f"{base}/posts", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/posts")


def page_before_order_query(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of the event stream with the page that came before each.  The
    stream lands every accepted post once; pages are looked up among those
    landed, so one that arrives late still counts by its time."""
    base = run_folder(spark, "page_before_order")
    dedupe_to_table(accepted_posts(read_posts_stream(spark, folder)), f"{base}/posts",
                    f"{base}/checkpoint")
    return last_page_before(spark.read.parquet(f"{base}/posts"))


def accepted_event_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly counts of distinct accepted posts per type."""
    base = run_folder(spark, "event_counts")
    hourly_counts_to_folder(read_posts_stream(spark, folder), f"{base}/counts",
                            f"{base}/checkpoint")
    return current_hourly_counts(spark, f"{base}/counts")


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL.

INGEST_EVENTS_SQL = """
SELECT post_id, 'logged' AS status,
       CASE route WHEN '/event/order' THEN 'order' ELSE 'navigation' END AS type,
       json_extract_string(body, '$.message') AS message, received_at
FROM event_posts
WHERE route IN ('/event/order', '/event/navigation') AND json_valid(body)
  AND json_type(body) = 'OBJECT' AND json_type(body, '$.message') = 'VARCHAR'
"""

WRITE_EVENT_LOG_SQL = f"""
SELECT post_id, '[' || strftime(received_at, '%H:%M:%S') || '] ' || upper(type) || ' EVENT: '
       || message AS log_line
FROM ({INGEST_EVENTS_SQL})
"""

UNIQUE_EVENT_POSTS_SQL = """
SELECT DISTINCT post_id, received_at, route, client_id, body FROM event_posts
"""

ACCEPTED_EVENT_COUNTS_SQL = f"""
SELECT type, date_trunc('hour', received_at) AS hour, count(DISTINCT post_id) AS n
FROM ({INGEST_EVENTS_SQL}) GROUP BY 1, 2
"""
