"""The whole retail cleaning job: read the raw exports, clean and key-check
them, publish the three tables, and count raw and clean rows.

The dimensions are written first and read back, and orders are checked
against the written copies.  Only when all three are complete are the tables
switched to them, so a run that fails leaves the earlier tables as they were.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import union_all
from tessera.plans import reports
from tessera.plans.retail import (CLEAN_CUSTOMERS_SQL, CLEAN_ORDERS_SQL, CLEAN_PRODUCTS_SQL,
                                  clean_customers, clean_orders, clean_products, raw_customers,
                                  raw_orders, raw_products)
from tessera.session import run_folder
from tessera.sources.catalog import (ensure_namespace, preview_table, publish_table, register_table,
                                     row_count, write_version)
from tessera.sources.files import read_csv_exact
from tessera.sources.tables import RAW_CUSTOMERS_SCHEMA, RAW_ORDERS_SCHEMA, RAW_PRODUCTS_SCHEMA
from tessera.sources.versions import current_version, publish_version, read_version, records

TABLES = ["customers", "products", "orders"]


@dataclass
class PublishResult:
    """What a run of the retail job leaves behind."""
    namespace: str
    paths: dict[str, str]
    counts: DataFrame
    previews: dict[str, list[Row]]


def _count(df: DataFrame, name: str, col: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(col)).select(F.lit(name).alias("table_name"), col)


def cleaning_audit(tables: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Raw and clean row counts per table, from ``{name: (raw, clean)}``; each
    count is a partial-then-final aggregate, so nothing but the counts
    leaves the executors."""
    raw = union_all(*[_count(r, name, "raw_count") for name, (r, _) in tables.items()])
    clean = union_all(*[_count(c, name, "clean_count") for name, (_, c) in tables.items()])
    return raw.join(clean, "table_name", "inner").select("table_name", "raw_count", "clean_count")


def retail_pipeline(raw: dict[str, DataFrame], namespace: str, location: str,
                    preview_rows: int = 10) -> PublishResult:
    """Clean and publish ``raw['customers']``, ``raw['products']`` and
    ``raw['orders']`` as tables ``<namespace>.<name>`` stored under
    ``location``; return where they are, the raw and clean row counts, and
    a preview of each published table."""
    spark = raw["orders"].sparkSession
    ensure_namespace(spark, namespace, location)
    paths = {"customers": write_version(clean_customers(raw["customers"]), f"{location}/customers"),
             "products": write_version(clean_products(raw["products"]), f"{location}/products")}
    customers, products = (spark.read.parquet(paths[t]) for t in ("customers", "products"))
    paths["orders"] = write_version(clean_orders(raw["orders"], customers, products),
                                    f"{location}/orders")
    for t in TABLES:
        register_table(spark, f"{namespace}.{t}", paths[t])
    counts = cleaning_audit({t: (raw[t], spark.table(f"{namespace}.{t}")) for t in TABLES})
    previews = {t: preview_table(spark, f"{namespace}.{t}", preview_rows).collect() for t in TABLES}
    return PublishResult(namespace, paths, counts, previews)


def publish_retail_version(raw: dict[str, DataFrame], location: str) -> int:
    """Clean one export and publish its three tables as one version, orders
    checked against that version's own customers and products."""
    return publish_version(raw["orders"].sparkSession, location, {
        "customers": lambda done: clean_customers(raw["customers"]),
        "products": lambda done: clean_products(raw["products"]),
        "orders": lambda done: clean_orders(raw["orders"], done["customers"], done["products"])})


def version_counts(spark: SparkSession, location: str) -> DataFrame:
    """Rows of every table in every version, and which version is current."""
    current = current_version(spark, location)
    versions = sorted(row.version for row in records(spark, location).select("version").distinct().collect())
    return union_all(*[
        _count(table, name, "row_count").select(
            F.lit(version).alias("version"), "table_name", "row_count", F.lit(version == current).alias("is_current"))
        for version in versions for name, table in read_version(spark, location, version).items()])


def read_csv_exports(spark: SparkSession, folder: str,
                     line_breaks: bool = True) -> dict[str, DataFrame]:
    """The three raw exports as ``raw_<table>.csv``, each a file or a folder of
    part files, with header lines.  Files whose fields hold no line breaks can
    be split between tasks."""
    schemas = {"customers": RAW_CUSTOMERS_SCHEMA, "products": RAW_PRODUCTS_SCHEMA,
               "orders": RAW_ORDERS_SCHEMA}
    return {t: read_csv_exact(spark, f"{folder}/raw_{t}.csv", schemas[t], line_breaks=line_breaks)
            for t in TABLES}


def read_raw_exports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three raw exports of a folder, read with their all-text schemas."""
    return {"customers": raw_customers(spark, folder), "products": raw_products(spark, folder),
            "orders": raw_orders(spark, folder)}


def retail_clean_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole cleaning job and report raw and clean counts per table."""
    result = retail_pipeline(read_raw_exports(spark, folder), "retail",
                             run_folder(spark, "retail"))
    return result.counts


def record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the tables, expose their folders under plain table names in a
    separate namespace without copying, and count rows per table."""
    location = run_folder(spark, "retail")
    result = retail_pipeline(read_raw_exports(spark, folder), "retail", location)
    ensure_namespace(spark, "warehouse", f"{location}/warehouse")
    for t in TABLES:
        register_table(spark, f"warehouse.{t}", result.paths[t])
    return union_all(*[row_count(spark, f"warehouse.{t}") for t in sorted(TABLES)]) \
        .orderBy("table_name")


def business_reports(spark: SparkSession, namespace: str) -> dict[str, DataFrame]:
    """The nine business reports over the published tables of a namespace."""
    customers, products, orders = (spark.table(f"{namespace}.{t}") for t in TABLES)
    return {
        "record_counts": union_all(*[row_count(spark, f"{namespace}.{t}") for t in TABLES]),
        "revenue_by_category": reports.revenue_by_category(orders, products),
        "top_customers": reports.top_customers(customers, orders),
        "monthly_revenue": reports.monthly_revenue(orders),
        "status_breakdown": reports.status_breakdown(orders),
        "inventory_health": reports.inventory_health(products),
        "revenue_by_country": reports.revenue_by_country(customers, orders),
        "buyer_segments": reports.buyer_segments(orders),
        "discount_impact": reports.discount_impact(orders),
    }


def retail_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the cleaned tables once, save every business report on them as a
    table, and count the rows of each."""
    location = run_folder(spark, "retail")
    retail_pipeline(read_raw_exports(spark, folder), "retail", location)
    saved = business_reports(spark, "retail")
    for name, report in saved.items():
        publish_table(report, f"retail.{name}", f"{location}/{name}")
    return union_all(*[row_count(spark, f"retail.{name}") for name in saved]) \
        .withColumnsRenamed({"table_name": "report_name", "record_count": "row_count"})


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL.

RETAIL_CLEAN_PUBLISH_SQL = f"""
SELECT 'customers' AS table_name, (SELECT count(*) FROM raw_customers) AS raw_count,
       (SELECT count(*) FROM ({CLEAN_CUSTOMERS_SQL})) AS clean_count
UNION ALL
SELECT 'products', (SELECT count(*) FROM raw_products), (SELECT count(*) FROM ({CLEAN_PRODUCTS_SQL}))
UNION ALL
SELECT 'orders', (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM ({CLEAN_ORDERS_SQL}))
"""

RECORD_COUNTS_SQL = f"""
SELECT table_name, record_count FROM (
  SELECT 'customers' AS table_name, (SELECT count(*) FROM ({CLEAN_CUSTOMERS_SQL})) AS record_count
  UNION ALL
  SELECT 'orders', (SELECT count(*) FROM ({CLEAN_ORDERS_SQL}))
  UNION ALL
  SELECT 'products', (SELECT count(*) FROM ({CLEAN_PRODUCTS_SQL})))
ORDER BY table_name
"""
