"""Physical plans have the shape the jobs rely on at scale."""

from pyspark.sql import functions as F

from tessera.operators import relational as R
from tessera.operators import windows as W
from tessera.plans import (field_rules, graph_jobs, order_analytics, order_windows, reports,
                           server_logs, similarity)
from tests.duckdb_check import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_query_plans(spark):
    folder = data_dir("sf0.001")
    for job in [field_rules.parse_money, reports.revenue_by_category_query,
                order_windows.rolling_order_value, similarity.item_cosine,
                graph_jobs.least_connected, server_logs.log_word_counts,
                order_analytics.customer_orders_left]:
        text = plan(job(spark, folder))
        assert "Python" not in text and "ArrowEval" not in text, job.__name__


def test_scalar_subqueries_not_joins(spark):
    folder = data_dir("sf0.001")
    for job in [order_analytics.lowest_price_products, field_rules.fill_mean_points,
                graph_jobs.least_connected]:
        text = plan(job(spark, folder))
        assert "CartesianProduct" not in text and "NestedLoop" not in text, job.__name__
        assert "Subquery" in text, job.__name__


def test_top_k_and_group_limits(spark):
    df = spark.range(1000).withColumn("g", F.col("id") % 7)
    assert "TakeOrderedAndProject" in plan(R.top_k(df, [F.col("id").desc()], 5))
    assert "WindowGroupLimit" in plan(W.top_per_group(df, "g", [F.col("id").desc()], 3))


def test_filters_reach_the_scan(spark):
    folder = data_dir("sf0.001")
    text = plan(server_logs.error_words(spark, folder))
    assert "PushedFilters: [IsNotNull(line), StringStartsWith(line,ERROR)]" in text
    text = plan(similarity.similar_items(spark, folder))
    assert "EqualTo(item_id,1)" in text


def test_scans_read_only_needed_columns(spark):
    folder = data_dir("sf0.001")
    text = plan(graph_jobs.least_connected(spark, folder))
    assert "ReadSchema: struct<node_id:bigint,name:string>" in text
    text = plan(similarity.item_rating_counts_named(spark, folder))
    assert "ReadSchema: struct<item_id:bigint>" in text


def test_reports_aggregate_orders_before_joining(spark):
    text = plan(reports.revenue_by_country_query(spark, data_dir("sf0.001")))
    # Orders are folded per customer id (a partial count of order rows)
    # below the join to customers, not after it.
    join_at = text.index("Inner")
    assert text.index("partial_count(1)", join_at) > join_at
