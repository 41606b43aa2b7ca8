"""Streaming jobs: stream results equal batch results, and a restart from
the checkpoint neither loses nor repeats rows."""

import datetime
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tessera.operators import cleaning as C
from tessera.plans.retail import (ORDER_REQUIRED, clean_customers, clean_products, customer_keys,
                                  product_keys, raw_customers, raw_products, typed_orders)
from tessera.streaming import events as E
from tessera.streaming import orders as O
from tests.duckdb_check import data_dir


def _split(src, dest_dir, name, parts):
    """Copy a Parquet table into `parts` files name-0.parquet ... so that a
    stream sees it arrive in pieces; the last piece repeats a few rows of
    the first to act as redelivered copies."""
    import pyarrow as pa
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        piece = table.slice(i * step, step)
        if i == parts - 1:
            piece = pa.concat_tables([piece, table.slice(0, 5)])
        path = os.path.join(dest_dir, f"{name}-{i}.parquet")
        paths.append((path, piece))
    return paths


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_event_streams_resume_without_loss_or_repeats(spark, scratch):
    src = os.path.join(data_dir("sf0.001"), "event_posts.parquet")
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    pieces = _split(src, inbox, "event_posts", 3)
    out = os.path.join(scratch, "out")
    for path, piece in pieces[:2]:
        pq.write_table(piece, path)
    for _ in range(2):
        stream = E.read_posts_stream(spark, inbox, max_files_per_trigger=1)
        E.ingest_to_table(stream, f"{out}/events", f"{out}/ck_events")
        E.dedupe_to_table(E.read_posts_stream(spark, inbox, max_files_per_trigger=1),
                          f"{out}/unique", f"{out}/ck_unique")
        E.hourly_counts_to_folder(E.read_posts_stream(spark, inbox, max_files_per_trigger=1),
                                  f"{out}/counts", f"{out}/ck_counts")
        E.write_event_log(E.read_posts_stream(spark, inbox, max_files_per_trigger=1),
                          f"{out}/log", f"{out}/rows", f"{out}/ck_log")
        if not os.path.exists(pieces[2][0]):
            # The next run picks up the file that arrived after the first run.
            pq.write_table(pieces[2][1], pieces[2][0])
    batch = spark.read.parquet(*[p for p, _ in pieces])
    accepted = E.ingest_events(batch)
    assert _rows(spark.read.parquet(f"{out}/events")) == _rows(accepted)
    assert _rows(spark.read.parquet(f"{out}/unique")) == _rows(batch.distinct())
    expected_counts = accepted.dropDuplicates(["post_id"]).groupBy(
        "type", F.date_trunc("hour", "received_at").cast("timestamp_ntz").alias("hour")
    ).agg(F.count(F.lit(1)).alias("n"))
    assert _rows(E.current_hourly_counts(spark, f"{out}/counts")) == _rows(expected_counts)
    lines = spark.read.text(f"{out}/log").select(F.col("value").alias("log_line"))
    assert _rows(lines) == _rows(E.log_lines(accepted).select("log_line"))


def test_body_validation(spark):
    # Made-up posts covering accepted and rejected bodies.
    posts = spark.createDataFrame([
        (1, "/event/order", '{"message":"a"}'), (2, "/event/navigation", '{"message":"","x":1}'),
        (3, "/event/order", "{}"), (4, "/event/order", '{"message":null}'),
        (5, "/event/order", '{"message":5}'), (6, "/event/order", "{broken"),
        (7, "/event/signup", '{"message":"a"}'), (8, "/event/order/", '{"message":"a"}'),
        (9, "/event/order", None), (10, "/event/order", '["message"]'),
        (11, "/event/order", ' { "message" : "caf\\u00e9 \\"q\\"" } '),
        (12, "/event/order", '{"message":"a"} more'), (13, "/event/order", '{"message":"a"}{"b":1}'),
        (14, "/event/order", '{"message":"a"}]'), (15, "/event/order", '{"x":1,"x":2,"message":"b"}'),
        (16, "/event/order", "{'message':'x'}"), (17, "/event/order", '{"a":NaN,"message":"x"}'),
        (18, "/event/order", '{"a":Infinity,"message":"x"}'), (19, "/event/order", '{"message":"a",}'),
        (20, "/event/order", '{"x":1,"x":2}'), (21, "/event/order", '{"message":{"a":1,"a":2}}'),
        (22, "/event/order", '{"Message":"a"}'), (23, "/event/order", ""), (24, "/event/order", "null"),
        (25, "/event/order", '1],"w":[2'), (26, "/event/order", '1]] '), (27, "/event/order", '"message"')],
        "post_id long, route string, body string").withColumns(
        {"received_at": F.lit("2024-01-01 10:11:12").cast("timestamp_ntz"),
         "client_id": F.lit(None).cast("string")})
    got = {r.post_id: (r.type, r.message) for r in E.ingest_events(posts).collect()}
    assert got == {1: ("order", "a"), 2: ("navigation", ""), 11: ("order", 'café "q"'),
                   15: ("order", "b")}
    reasons = {"unknown route": {7, 8}, "invalid JSON": {6, 9, 12, 13, 14, 16, 17, 18, 19, 23, 25, 26},
               "no message": {3, 10, 20, 22, 24, 27}, "message not text": {4, 5, 21}}
    rejected = E.rejected_posts(posts)
    assert rejected.columns == [*posts.columns, "reason"]
    assert {r.post_id: r.reason for r in rejected.collect()} == {
        post: reason for reason, ids in reasons.items() for post in ids}
    line = E.log_lines(E.ingest_events(posts)).where("post_id = 1").collect()[0].log_line
    assert line == "[10:11:12] ORDER EVENT: a"


def test_incremental_orders_keep_one_valid_row_per_id(spark, scratch):
    folder = data_dir("sf0.001")
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    pieces = _split(os.path.join(folder, "raw_orders.parquet"), inbox, "raw_orders", 3)
    customers = clean_customers(raw_customers(spark, folder))
    products = clean_products(raw_products(spark, folder))
    out = os.path.join(scratch, "published")
    for i, (path, piece) in enumerate(pieces):
        pq.write_table(piece, path)
        if i == 0:
            continue
        O.incremental_clean_orders(O.read_raw_orders_stream(spark, inbox, max_files_per_trigger=1),
                                   customers, products, f"{out}/orders", f"{out}/ck",
                                   f"{out}/keys")
    published = spark.read.parquet(f"{out}/orders")
    rows = published.collect()
    ids = [r.order_id for r in rows]
    assert len(ids) == len(set(ids))
    # Brute force: every typed, key-checked copy of every raw row.
    raw = spark.read.parquet(*[p for p, _ in pieces])
    candidates = typed_orders(C.normalize_nulls(raw))
    candidates = candidates.join(customer_keys(customers), "customer_id", "left_semi") \
        .join(product_keys(products), "product_id", "left_semi")
    candidates = C.drop_incomplete(candidates, ORDER_REQUIRED).select(*published.columns)
    valid = set(tuple(r) for r in candidates.collect())
    assert all(tuple(r) in valid for r in rows)
    all_copies_valid = C.normalize_nulls(raw).groupBy("order_id").count().join(
        candidates.groupBy("order_id").count(), ["order_id", "count"], "inner")
    assert {r.order_id for r in all_copies_valid.collect()} <= set(ids)


def test_log_clock_ignores_session_time_zone(spark):
    posts = spark.createDataFrame([(1, "/event/order", '{"message":"m"}')],
                                  "post_id long, route string, body string").withColumns({
        # 02:30 on this date falls in a daylight-saving gap in Los Angeles.
        "received_at": F.lit("2024-03-10 02:30:05").cast("timestamp_ntz"),
        "client_id": F.lit(None).cast("string")})
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        line = E.log_lines(E.ingest_events(posts)).collect()[0].log_line
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert line == "[02:30:05] ORDER EVENT: m"


def test_streams_read_tables_stored_as_folders(spark, scratch):
    # Made-up posts; one message holds a line break.
    posts = spark.createDataFrame(
        [(i, "/event/order", '{"message":"two\\nlines"}') for i in range(20)],
        "post_id long, route string, body string").select(
        "post_id", F.lit("2024-01-01 10:11:12").cast("timestamp_ntz").alias("received_at"),
        "route", F.lit(None).cast("string").alias("client_id"), "body")
    posts.repartition(4).write.parquet(f"{scratch}/in/event_posts.parquet")
    stream = E.read_posts_stream(spark, f"{scratch}/in")
    E.write_event_log(stream, f"{scratch}/log", f"{scratch}/rows", f"{scratch}/progress")
    assert [r.value for r in spark.read.text(f"{scratch}/log").collect()] == \
        ["[10:11:12] ORDER EVENT: two\\nlines"] * 20
    assert spark.read.parquet(f"{scratch}/rows").where("log_line like '%two\nlines'").count() == 20


def test_last_page_within_half_an_hour(spark):
    at = lambda text: datetime.datetime.fromisoformat(f"2024-03-01 {text}")
    rows = [(1, "a", "navigation", "old", at("09:40:00")), (2, "a", "order", "o", at("10:10:00")),
            (3, "a", "order", "o", at("10:10:01")), (4, "a", "navigation", "x", at("10:20:00")),
            (5, "a", "navigation", "y", at("10:20:00")), (6, "a", "order", "o", at("10:20:00")),
            (7, None, "navigation", "z", at("10:20:00")), (8, None, "order", "o", at("10:21:00")),
            (9, "b", "order", "o", at("10:21:00"))]
    posts = spark.createDataFrame(rows, "post_id long, client_id string, type string, message string, "
                                        "received_at timestamp_ntz")
    found = {r.post_id: r.page_message for r in E.last_page_before(posts).collect()}
    assert found == {2: "old", 3: None, 6: "y", 8: None, 9: None}
