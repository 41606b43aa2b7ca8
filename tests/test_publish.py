"""Publishing tables, registering folders and reading them back."""

import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.operators import partitions as X
from tessera.plans import publish
from tessera.plans.retail import raw_customers
from tessera.sources import catalog, files
from tessera.sources.tables import RAW_CUSTOMERS_SCHEMA
from tests.duckdb_check import data_dir


def test_pipeline_publishes_checked_tables_and_reruns_the_same(spark, scratch):
    folder = data_dir("odd")
    raw = publish.read_raw_exports(spark, folder)
    first = publish.retail_pipeline(raw, "retail_test", os.path.join(scratch, "one"))
    counts = {r.table_name: (r.raw_count, r.clean_count) for r in first.counts.collect()}
    assert 0 < len(first.previews["orders"]) <= 10
    again = publish.retail_pipeline(raw, "retail_test", os.path.join(scratch, "one"))
    assert {r.table_name: (r.raw_count, r.clean_count) for r in again.counts.collect()} == counts
    orders = spark.table("retail_test.orders")
    customers = spark.table("retail_test.customers")
    orphans = orders.join(customers.select(F.col("customer_id").cast("string")
                                           .alias("customer_id")), "customer_id", "left_anti")
    assert orphans.count() == 0
    assert orders.columns[:3] == ["product_id", "customer_id", "order_id"]


def test_register_table_reads_files_in_place(spark, scratch):
    path = files.write_parquet(spark.range(5), os.path.join(scratch, "t"))
    catalog.ensure_namespace(spark, "reg_test", os.path.join(scratch, "ns"))
    catalog.register_table(spark, "reg_test.t", path)
    catalog.register_table(spark, "reg_test.t", path)
    assert spark.table("reg_test.t").count() == 5
    assert [tuple(r) for r in catalog.row_count(spark, "reg_test.t").collect()] == [("t", 5)]


def test_failed_publish_keeps_the_old_table(spark, scratch):
    catalog.ensure_namespace(spark, "keep_test", os.path.join(scratch, "ns"))
    location = os.path.join(scratch, "t")
    catalog.publish_table(spark.range(3), "keep_test.t", location)
    with pytest.raises(Exception):
        catalog.publish_table(spark.range(9).select(F.raise_error(F.lit("stop")).cast("long")
                                                    .alias("id")), "keep_test.t", location)
    assert spark.table("keep_test.t").count() == 3
    catalog.publish_table(spark.range(4), "keep_test.t", location)
    assert spark.table("keep_test.t").count() == 4
    with pytest.raises(ValueError):
        catalog.publish_table(spark.range(4).toDF("other"), "keep_test.t", location)


def test_parquet_exports_bind_by_position(spark, scratch):
    # A made-up export with numbers for text and other column names.
    row = spark.range(1).select(*[F.lit(i).alias(f"c{i}") for i in range(11)])
    row.write.parquet(os.path.join(scratch, "raw_customers.parquet"))
    got = raw_customers(spark, scratch).first()
    assert (got.customer_id, got.loyalty_points) == ("0", "10")
    row.drop("c3").write.parquet(os.path.join(scratch, "short", "raw_customers.parquet"))
    with pytest.raises(ValueError):
        raw_customers(spark, os.path.join(scratch, "short"))


def test_csv_round_trip_binds_by_position(spark, scratch):
    path = os.path.join(scratch, "customers.csv")
    with open(path, "w", encoding="utf-8") as f:
        # Made-up export rows with a header whose names differ from the schema.
        f.write("id,fn,ln,mail,tel,since,land,st,zip,on,pts\n")
        f.write("007,Ana,Ruiz,Ana@Example.COM,(555) 010-2030,03-04-2023,US,tx,1,Yes,-5\n")
    df = files.read_csv_typed(spark, path, RAW_CUSTOMERS_SCHEMA, header=True)
    row = df.collect()[0]
    assert row.customer_id == "007" and row.loyalty_points == "-5"
    inferred = files.read_csv_inferred(spark, path)
    assert inferred.columns[0] == "id"


def test_delimited_latin1(spark, scratch):
    path = os.path.join(scratch, "titles.txt")
    with open(path, "wb") as f:
        f.write("1|Café Society (1990)\n2|Naïve\n".encode("iso-8859-1"))
    df = files.read_delimited(spark, path, "item_id long, title string", "|", "ISO-8859-1")
    assert [r.title for r in df.orderBy("item_id").collect()] == ["Café Society (1990)",
                                                                   "Naïve"]


def test_lines_and_tables(spark, scratch):
    path = files.write_text_lines(spark.createDataFrame([("a b",), ("c",)], "s string"), "s",
                                  os.path.join(scratch, "lines"))
    assert sorted(r.line for r in files.read_lines(spark, path).collect()) == ["a b", "c"]
    assert files.make_table(spark, (1, 11), partitions=4).rdd.getNumPartitions() == 4


def test_partition_operators(spark):
    nums = spark.range(1, 11, 1, 4).withColumnRenamed("id", "n")

    def total(batches):
        yield pd.DataFrame({"n": [sum(int(batch.n.sum()) for batch in batches)]})

    # One call sees a whole partition, however many batches it comes in.
    assert [r.n for r in X.map_partitions(spark.range(50_000).toDF("n").coalesce(1), total,
                                          "n long").collect()] == [sum(range(50_000))]
    assert X.coalesce_partitions(nums, 2).rdd.getNumPartitions() == 2
    assert X.coalesce_partitions(nums, 6).rdd.getNumPartitions() == 4
    assert X.repartition_rows(nums, 6).rdd.getNumPartitions() == 6
    profile = X.partition_profile(nums).collect()
    assert sum(r.rows for r in profile) == 10 and len(profile) == 4
    tagged = X.tag_partitions(nums, "n").collect()
    assert all(r.tagged.startswith("Partition ") and r.tagged.endswith(f": {r.n}") for r in tagged)


def test_cleaning_audit(spark):
    raw = spark.range(5)
    got = [tuple(r) for r in publish.cleaning_audit({"t": (raw, raw.where("id > 2"))}).collect()]
    assert got == [("t", 5, 2)]


def test_reports_from_published_tables(spark, scratch):
    from tessera import jobs
    from tessera.plans import retail
    folder = data_dir("odd")
    publish.retail_pipeline(publish.read_raw_exports(spark, folder), "jobs_test",
                            os.path.join(scratch, "pub"))
    from_tables = jobs.all_reports(jobs.published_tables(spark, "jobs_test"))
    customers, products, orders = retail.cleaned_tables(spark, folder)
    direct = jobs.all_reports({"customers": customers, "products": products, "orders": orders})
    for name in ["revenue_by_category", "monthly_revenue", "revenue_by_country",
                 "buyer_segments", "reorder_candidates"]:
        assert sorted(map(tuple, from_tables[name].collect()), key=str) == \
            sorted(map(tuple, direct[name].collect()), key=str), name
    plan = from_tables["revenue_by_category"]._jdf.queryExecution().executedPlan().toString()
    # Reading the typed table scans only the columns the report uses.
    assert "ReadSchema: struct<product_id:string,quantity:int,total_amount:double>" in plan


def test_jobs_command_line(spark, scratch):
    from tessera import jobs
    folder = data_dir("odd")
    jobs.main(["clean-publish", "--source", folder, "--namespace", "cli_test"])
    jobs.main(["reports", "--namespace", "cli_test", "--out", os.path.join(scratch, "reports")])
    assert spark.read.parquet(os.path.join(scratch, "reports", "monthly_revenue")).count() > 0


def test_csv_fields_are_kept_character_for_character(spark, scratch):
    # Made-up export with other header names, odd blanks, quotes and line breaks.
    path = os.path.join(scratch, "raw.csv")
    with open(path, "w", newline="", encoding="utf-8") as file:
        file.write('x,"y,y"\n a\t,"b ""c"", \\"""\n"1\r\n2\r","é\n"\n,\n"",\\\n')
    df = files.read_csv_exact(spark, path, StructType([StructField("a", StringType()),
                                                       StructField("b", StringType())]))
    assert [tuple(r) for r in df.collect()] == [
        (" a\t", 'b "c", \\"'), ("1\r\n2\r", "é\n"), (None, None), (None, "\\")]


def test_csv_without_line_breaks_in_fields_is_split(spark, scratch):
    path = os.path.join(scratch, "lines.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write("x,y\n" + "".join(f'{i}," a ""{i}"", b"\n' for i in range(300_000)))
    schema = StructType([StructField("a", StringType()), StructField("b", StringType())])
    whole = files.read_csv_exact(spark, path, schema)
    split = files.read_csv_exact(spark, path, schema, line_breaks=False)
    assert min(whole.rdd.getNumPartitions(), split.rdd.getNumPartitions()) > 1
    assert split.count() == 300_000 and split.exceptAll(whole).isEmpty()


def test_reports_are_saved_and_agree(spark, data_root):
    found = {r.report_name: r.row_count for r in publish.retail_report_run(spark, f"{data_root}/odd").collect()}
    assert len(found) == 9 and found["record_counts"] == 3
    counts = {r.table_name: r.record_count for r in spark.table("retail.record_counts").collect()}
    assert counts["products"] == found["inventory_health"]
    for report, column in (("monthly_revenue", "order_count"), ("status_breakdown", "order_count"),
                           ("revenue_by_country", "total_orders")):
        assert spark.table(f"retail.{report}").agg({column: "sum"}).first()[0] == counts["orders"]


def test_one_file_with_line_breaks_in_fields_is_read_by_many_tasks(spark, scratch):
    random.seed(8)
    # Made-up fields: line breaks, doubled quotes, separators, and one that fills several splits.
    parts = ['a', 'é', ',', '""', '\n', '\n\n', ' ', '"",""', '\r']
    fields = ["".join(random.choices(parts, k=random.randrange(1, 9))) for _ in range(3000)]
    fields[700] = "long\n" * 2000
    rows = [(str(i), field.replace('""', '"')) for i, field in enumerate(fields)]
    path = os.path.join(scratch, "quoted.csv")
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write("id,text\n" + "".join(f'{i},"{field}"\n' for i, field in enumerate(fields)))
    schema = StructType([StructField("id", StringType()), StructField("text", StringType())])
    for size in ("1000", "4099", "100m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            df = files.read_csv_exact(spark, path, schema)
            found = sorted(map(tuple, df.collect()), key=lambda row: int(row[0]))
            assert (df.rdd.getNumPartitions() > 4) == (size != "100m")
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert found == rows
