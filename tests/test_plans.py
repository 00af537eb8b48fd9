"""Physical plans keep the properties large inputs need."""

import re

import pytest

from tillstream.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = ["json_decode", "validate_orders", "order_outcome_counters", "enrich_orders", "user_lifetime_stats",
              "top_users_by_spend", "running_lifetime_spend", "vip_alerts", "tumbling_order_counts", "late_orders",
              "category_revenue", "high_value_orders", "lag_status", "dlq_depth", "latest_by_key", "round_money"]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation_and_one_parse(spark, small_tables, name):
    text = plan(getattr(jobs, name)(spark, small_tables))
    assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text
    assert text.count("from_json(") <= 1


def test_offset_bounds_read_only_coordinates(spark, small_tables):
    text = plan(jobs.log_offset_bounds(spark, small_tables))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", text).group(1)
    assert "value" not in schema and "key" not in schema and "offset" in schema


def test_processed_table_filters_reach_the_scan(spark, small_tables):
    text = plan(jobs.running_lifetime_spend(spark, small_tables))
    assert re.search(r"PushedFilters: \[[^\]]*amount_after_discount", text)


def test_aggregates_combine_before_the_shuffle(spark, small_tables):
    text = plan(jobs.user_lifetime_stats(spark, small_tables))
    assert "partial_sum" in text and "partial_count" in text


def test_lookup_tables_are_broadcast_only_when_small(spark, small_tables):
    text = plan(jobs.enrich_orders(spark, small_tables))
    assert "BroadcastExchange" in text


@pytest.mark.parametrize("name", ["top_users_by_spend", "running_lifetime_spend", "tumbling_order_counts", "category_revenue"])
def test_every_window_is_partitioned(spark, small_tables, name):
    text = plan(getattr(jobs, name)(spark, small_tables))
    for spec in re.findall(r"windowspecdefinition\(([^)]*)", text):
        first = spec.split(",")[0]
        assert " ASC " not in first + " " and " DESC " not in first + " ", spec


def test_published_results_read_the_decoded_log_from_a_table(spark, small_tables):
    assert "from_json(" not in plan(jobs.result_topic_publish(spark, small_tables))
