"""Every job with a DuckDB statement of its result agrees with it, on the
small tables with odd rows (nulls, repeated rows, repeated keys) and on
the smallest regular scale."""

import pytest

from tessera.plans import (event_reports, field_rules, graph_jobs, order_analytics, order_windows, publish,
                           reports, retail, server_logs, similarity)
from tessera.streaming import events
from tests.duckdb_check import check, data_dir

JOBS = [
    (field_rules.normalize_nulls, field_rules.NORMALIZE_NULLS_SQL),
    (field_rules.parse_dates, field_rules.PARSE_DATES_SQL),
    (field_rules.parse_booleans, field_rules.PARSE_BOOLEANS_SQL),
    (field_rules.parse_money, field_rules.PARSE_MONEY_SQL),
    (field_rules.cast_quantities, field_rules.CAST_QUANTITIES_SQL),
    (field_rules.parse_weights, field_rules.PARSE_WEIGHTS_SQL),
    (field_rules.clean_emails, field_rules.CLEAN_EMAILS_SQL),
    (field_rules.clean_phones, field_rules.CLEAN_PHONES_SQL),
    (field_rules.map_country_aliases, field_rules.MAP_COUNTRY_ALIASES_SQL),
    (field_rules.standardize_product_text, field_rules.STANDARDIZE_PRODUCT_TEXT_SQL),
    (field_rules.require_product_id_pattern, field_rules.REQUIRE_PRODUCT_ID_PATTERN_SQL),
    (field_rules.require_order_status, field_rules.REQUIRE_ORDER_STATUS_SQL),
    (field_rules.require_ranges, field_rules.REQUIRE_RANGES_SQL),
    (field_rules.clamp_negative_points, field_rules.CLAMP_NEGATIVE_POINTS_SQL),
    (field_rules.require_ship_after_order, field_rules.REQUIRE_SHIP_AFTER_ORDER_SQL),
    (field_rules.drop_incomplete_customers, field_rules.DROP_INCOMPLETE_CUSTOMERS_SQL),
    (field_rules.fill_mean_points, field_rules.FILL_MEAN_POINTS_SQL),
    (retail.clean_customers_query, retail.CLEAN_CUSTOMERS_SQL),
    (retail.clean_products_query, retail.CLEAN_PRODUCTS_SQL),
    (retail.clean_orders_query, retail.CLEAN_ORDERS_SQL),
    (order_analytics.customer_order_join, order_analytics.CUSTOMER_ORDER_JOIN_SQL),
    (order_analytics.customer_orders_left, order_analytics.CUSTOMER_ORDERS_LEFT_SQL),
    (order_analytics.customers_with_null_spend, order_analytics.CUSTOMERS_WITH_NULL_SPEND_SQL),
    (order_analytics.named_spend_totals, order_analytics.NAMED_SPEND_TOTALS_SQL),
    (order_analytics.average_order_value_by_product,
     order_analytics.AVERAGE_ORDER_VALUE_BY_PRODUCT_SQL),
    (order_analytics.orders_per_customer, order_analytics.ORDERS_PER_CUSTOMER_SQL),
    (order_analytics.order_value_stats, order_analytics.ORDER_VALUE_STATS_SQL),
    (order_analytics.top_spender, order_analytics.TOP_SPENDER_SQL),
    (order_analytics.latest_orders, order_analytics.LATEST_ORDERS_SQL),
    (order_analytics.lowest_price_products, order_analytics.LOWEST_PRICE_PRODUCTS_SQL),
    (order_analytics.customers_without_orders, order_analytics.CUSTOMERS_WITHOUT_ORDERS_SQL),
    (order_analytics.customer_spend_totals, order_analytics.CUSTOMER_SPEND_TOTALS_SQL),
    (order_analytics.orders_with_unknown_keys, order_analytics.ORDERS_WITH_UNKNOWN_KEYS_SQL),
    (order_analytics.dedupe_impute_filter, order_analytics.DEDUPE_IMPUTE_FILTER_SQL),
    (order_analytics.duplicate_order_ids, order_analytics.DUPLICATE_ORDER_IDS_SQL),
    (order_analytics.singleton_emails, order_analytics.SINGLETON_EMAILS_SQL),
    (order_analytics.distinct_raw_orders, order_analytics.DISTINCT_RAW_ORDERS_SQL),
    (reports.revenue_by_category_query, reports.REVENUE_BY_CATEGORY_SQL),
    (reports.top_customers_query, reports.TOP_CUSTOMERS_SQL),
    (reports.monthly_revenue_query, reports.MONTHLY_REVENUE_SQL),
    (reports.status_breakdown_query, reports.STATUS_BREAKDOWN_SQL),
    (reports.inventory_health_query, reports.INVENTORY_HEALTH_SQL),
    (reports.revenue_by_country_query, reports.REVENUE_BY_COUNTRY_SQL),
    (reports.buyer_segments_query, reports.BUYER_SEGMENTS_SQL),
    (reports.discount_impact_query, reports.DISCOUNT_IMPACT_SQL),
    (reports.reorder_candidates_query, reports.REORDER_CANDIDATES_SQL),
    (reports.order_cohorts_query, reports.ORDER_COHORTS_SQL),
    (order_windows.running_spend, order_windows.RUNNING_SPEND_SQL),
    (order_windows.previous_order_value, order_windows.PREVIOUS_ORDER_VALUE_SQL),
    (order_windows.order_value_change, order_windows.ORDER_VALUE_CHANGE_SQL),
    (order_windows.rolling_order_value, order_windows.ROLLING_ORDER_VALUE_SQL),
    (order_windows.top_product_per_category, order_windows.TOP_PRODUCT_PER_CATEGORY_SQL),
    (order_windows.session_breaks, order_windows.SESSION_BREAKS_SQL),
    (order_windows.event_sessions, order_windows.EVENT_SESSIONS_SQL),
    (event_reports.late_event_report, event_reports.LATE_EVENT_REPORT_SQL),
    (similarity.co_rated_pairs, similarity.CO_RATED_PAIRS_SQL),
    (similarity.item_cosine, similarity.ITEM_COSINE_SQL),
    (similarity.similar_items, similarity.SIMILAR_ITEMS_SQL),
    (similarity.top_similar_per_item, similarity.TOP_SIMILAR_PER_ITEM_SQL),
    (similarity.item_rating_counts_named, similarity.ITEM_RATING_COUNTS_NAMED_SQL),
    (similarity.item_similarity_run, similarity.ITEM_SIMILARITY_RUN_SQL),
    (graph_jobs.node_degrees, graph_jobs.NODE_DEGREES_SQL),
    (graph_jobs.least_connected, graph_jobs.LEAST_CONNECTED_SQL),
    (server_logs.log_tokens, server_logs.LOG_TOKENS_SQL),
    (server_logs.log_word_lengths, server_logs.LOG_WORD_LENGTHS_SQL),
    (server_logs.error_words, server_logs.ERROR_WORDS_SQL),
    (server_logs.log_word_counts, server_logs.LOG_WORD_COUNTS_SQL),
    (publish.retail_clean_publish, publish.RETAIL_CLEAN_PUBLISH_SQL),
    (publish.record_counts, publish.RECORD_COUNTS_SQL),
    (events.ingest_events_query, events.INGEST_EVENTS_SQL),
    (events.write_event_log_query, events.WRITE_EVENT_LOG_SQL),
    (events.unique_event_posts_query, events.UNIQUE_EVENT_POSTS_SQL),
    (events.accepted_event_counts_query, events.ACCEPTED_EVENT_COUNTS_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_duckdb(spark, data_root, scale, job, sql):
    folder = data_dir(scale)
    problems = check(job(spark, folder), folder, sql, abs_=1e-6)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("job,sql", [
    (reports.revenue_by_category_query, reports.REVENUE_BY_CATEGORY_SQL),
    (order_windows.rolling_order_value, order_windows.ROLLING_ORDER_VALUE_SQL),
    (similarity.top_similar_per_item, similarity.TOP_SIMILAR_PER_ITEM_SQL),
    (retail.clean_orders_query, retail.CLEAN_ORDERS_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_duckdb_larger_scale(spark, data_root, job, sql):
    folder = data_dir("sf0.01")
    problems = check(job(spark, folder), folder, sql, abs_=1e-6)
    assert not problems, "\n".join(problems)


def test_report_order(spark, data_root):
    """Reports come back in their stated order."""
    folder = data_dir("sf0.01")
    rows = reports.revenue_by_category_query(spark, folder).collect()
    revenue = [r.total_revenue for r in rows]
    assert revenue == sorted(revenue, key=lambda v: (v is None, -(v or 0)))
    months = [r.order_month for r in reports.monthly_revenue_query(spark, folder).collect()]
    assert months == sorted(months)
    latest = order_analytics.latest_orders(spark, folder).collect()
    assert [(r.order_date, r.order_id) for r in latest] == \
        sorted((r.order_date, r.order_id) for r in latest)
    counts = publish.record_counts(spark, folder).collect()
    assert [r.table_name for r in counts] == ["customers", "orders", "products"]


def test_results_not_empty(spark, data_root):
    """The scale-0.01 tables exercise the filters of the narrow jobs."""
    folder = data_dir("sf0.01")
    for job in [similarity.similar_items, similarity.item_similarity_run,
                graph_jobs.least_connected, order_analytics.customers_without_orders,
                order_analytics.customers_with_null_spend, order_analytics.top_spender]:
        assert job(spark, folder).count() > 0, job.__name__


def test_approximate_customer_counts_within_bound(spark, data_root):
    folder = data_dir("sf0.01")
    exact = {r.country: tuple(r) for r in reports.revenue_by_country_query(spark, folder).collect()}
    approx = {r.country: tuple(r) for r in
              reports.approx_customers_by_country_query(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for country, row in exact.items():
        est = approx[country]
        assert est[2:] == row[2:]
        if row[1] < 100:
            assert est[1] == row[1]
        else:
            assert abs(est[1] - row[1]) <= 0.1 * row[1]
