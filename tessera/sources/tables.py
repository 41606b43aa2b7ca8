"""Table locations and declared schemas of the shop's exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DoubleType, FloatType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampNTZType)


def _text_schema(*names: str) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


# The three raw exports: every column is text, bound by position.
RAW_CUSTOMERS_SCHEMA = _text_schema(
    "customer_id", "first_name", "last_name", "email", "phone", "signup_date",
    "country", "state", "postal_code", "is_active", "loyalty_points")
RAW_PRODUCTS_SCHEMA = _text_schema(
    "product_id", "product_name", "category", "brand", "price", "cost",
    "stock_quantity", "weight_kg", "created_date", "is_active")
RAW_ORDERS_SCHEMA = _text_schema(
    "order_id", "customer_id", "product_id", "order_date", "ship_date", "quantity",
    "unit_price", "discount_pct", "total_amount", "payment_method", "order_status")

# Cleaned tables.
CUSTOMERS_SCHEMA = StructType([
    StructField("customer_id", IntegerType()), StructField("first_name", StringType()),
    StructField("last_name", StringType()), StructField("email", StringType()),
    StructField("phone", StringType()), StructField("signup_date", DateType()),
    StructField("country", StringType()), StructField("state", StringType()),
    StructField("postal_code", StringType()), StructField("is_active", BooleanType()),
    StructField("loyalty_points", IntegerType())])
PRODUCTS_SCHEMA = StructType([
    StructField("product_id", StringType()), StructField("product_name", StringType()),
    StructField("category", StringType()), StructField("brand", StringType()),
    StructField("price", DoubleType()), StructField("cost", DoubleType()),
    StructField("stock_quantity", IntegerType()), StructField("weight_kg", FloatType()),
    StructField("created_date", DateType()), StructField("is_active", BooleanType())])
ORDERS_SCHEMA = StructType([
    StructField("product_id", StringType()), StructField("customer_id", StringType()),
    StructField("order_id", StringType()), StructField("order_date", DateType()),
    StructField("ship_date", DateType()), StructField("quantity", IntegerType()),
    StructField("unit_price", DoubleType()), StructField("discount_pct", FloatType()),
    StructField("total_amount", DoubleType()), StructField("payment_method", StringType()),
    StructField("order_status", StringType())])

# Ratings and their titles.
RATINGS_SCHEMA = StructType([
    StructField("user_id", LongType()), StructField("item_id", LongType()),
    StructField("rating", IntegerType()), StructField("rated_at", LongType())])
TITLES_SCHEMA = StructType([StructField("item_id", LongType()), StructField("title", StringType())])

# Graph node names.
NODE_NAMES_SCHEMA = StructType([StructField("node_id", LongType()), StructField("name", StringType())])

# Posted events as received by the web endpoint.
EVENT_POSTS_SCHEMA = StructType([
    StructField("post_id", LongType()), StructField("received_at", TimestampNTZType()),
    StructField("route", StringType()), StructField("client_id", StringType()),
    StructField("body", StringType())])


def table_path(folder: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one Parquet table of a folder, optionally with a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def load_by_position(spark: SparkSession, folder: str, name: str, schema: StructType) -> DataFrame:
    """Read one Parquet table whose columns have the order of ``schema`` but
    perhaps other names or types.  A different number of columns is an error."""
    df = spark.read.parquet(table_path(folder, name))
    if len(df.columns) != len(schema):
        raise ValueError(f"{name} has {len(df.columns)} columns, expected {len(schema)}")
    return df.toDF(*schema.names).select(*[F.col(f.name).cast(f.dataType) for f in schema])
