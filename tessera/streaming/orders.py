"""Incremental cleaning of raw order rows as they arrive.

Raw order files are read as a stream with the all-text schema.  Each
micro-batch is normalized, deduplicated against every order id seen so far
(streaming state, kept across restarts in the checkpoint), typed by the
same rules as the batch pipeline, key-checked against a snapshot of the
cleaned customer and product keys, and appended to the published orders
folder by Spark's exactly-once file sink.  The first row that arrives for
an order id is the one kept; a row rejected by the key check is never
published, even when a later batch repeats it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import cleaning as C
from tessera.plans.retail import (ORDER_REQUIRED, clean_customers, clean_products,
                                  customer_keys, product_keys, raw_customers, raw_products,
                                  typed_orders)
from tessera.session import run_folder
from tessera.sources.tables import ORDERS_SCHEMA, RAW_ORDERS_SCHEMA
from tessera.streaming.events import run_to_end


def read_raw_orders_stream(spark: SparkSession, folder: str, name: str = "raw_orders",
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw order rows as a stream from ``<name>.parquet`` and ``<name>-*.parquet``
    in a folder, each one file or a folder of part files, bound to the all-text
    schema."""
    reader = spark.readStream.schema(RAW_ORDERS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{{{name}.parquet,{name}-*.parquet}}")


def snapshot_keys(customers: DataFrame, products: DataFrame, key_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the cleaned dimension keys to a new folder and read them back, so
    every micro-batch of this run checks against the same small key sets.  Each
    run takes its own snapshot: it knows customers added since the last one,
    and never reads what an interrupted run left half written."""
    spark = customers.sparkSession
    folder = f"{key_dir}/{uuid.uuid4().hex}"
    customer_keys(customers).write.parquet(f"{folder}/customers")
    product_keys(products).write.parquet(f"{folder}/products")
    return (spark.read.parquet(f"{folder}/customers"), spark.read.parquet(f"{folder}/products"))


def clean_order_stream(raw: DataFrame, customer_ids: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Streaming form of the order cleaning: one row per order id over the
    whole stream, typed and key-checked against text key sets."""
    o = typed_orders(C.normalize_nulls(raw).dropDuplicates(["order_id"]))
    o = o.join(customer_ids.select("customer_id"), "customer_id", "left_semi") \
        .join(product_ids.select("product_id"), "product_id", "left_semi")
    return C.drop_incomplete(o, ORDER_REQUIRED).select(*ORDERS_SCHEMA.names)


def incremental_clean_orders(raw: DataFrame, customers: DataFrame, products: DataFrame,
                             out_dir: str, checkpoint: str, key_dir: str) -> None:
    """Consume everything available on the raw order stream into the
    published orders folder; rerun with the same folders to continue."""
    customer_ids, product_ids = snapshot_keys(customers, products, key_dir)
    cleaned = clean_order_stream(raw, customer_ids, product_ids)
    run_to_end(cleaned.writeStream.format("parquet").option("path", out_dir)
               .outputMode("append"), checkpoint)


def incremental_clean_orders_query(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw orders of a folder into a published orders table."""
    base = run_folder(spark, "incremental_orders")
    customers = clean_customers(raw_customers(spark, folder))
    products = clean_products(raw_products(spark, folder))
    incremental_clean_orders(read_raw_orders_stream(spark, folder), customers, products,
                             f"{base}/orders", f"{base}/checkpoint", f"{base}/keys")
    return spark.read.parquet(f"{base}/orders")
