"""Streams do their work once per order, and spread a busy customer's orders over several tasks."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tillstream.operators.joins import stream_lookup_join
from tillstream.plans.workspace import new_run_folder
from tillstream.streaming import sql_layer, stream_analytics

T0 = datetime(2025, 3, 3, tzinfo=timezone.utc)
COLUMNS = "partition int, offset long, timestamp timestamp, user_id string, customer_name string, customer_tier string, " \
    "order_id int, item string, amount double, category string, discount double, amount_after_discount double, processed_at string"


def _orders(*amounts):
    """Made-up processed orders of one customer."""
    return [(0, i, T0, "ann", "Ann", "GOLD", i, "tea", amount, "hot", 0.0, amount, "x") for i, amount in enumerate(amounts)]


@pytest.mark.parametrize("process", [
    lambda df, root: sql_layer.process_batch(df, 0, root),
    lambda df, root: stream_analytics.process_batch(df, 0, root, 50.0, 60),
])
def test_a_batch_of_orders_is_computed_once(spark, process):
    computed = spark.sparkContext.accumulator(0)

    def count(rows):
        for row in rows:
            computed.add(1)
            yield row

    process(spark.createDataFrame(spark.sparkContext.parallelize(_orders(30.0, 30.0, 1.0), 1).mapPartitions(count), COLUMNS),
            new_run_folder(spark, "once-test"))
    assert computed.value == 3


def test_stored_user_statistics_add_up_exactly_and_keep_the_largest_amounts(spark):
    root = new_run_folder(spark, "stats-test")
    for batch_id, amounts in enumerate([(0.1, 0.2), (0.3,), (1e200,), (7.0,)]):
        sql_layer.process_batch(spark.createDataFrame(_orders(*amounts), COLUMNS), batch_id, root)
    updates = {r.batch_id: (r.total_orders, r.lifetime_spend) for r in sql_layer.read_user_stats_changelog(spark, root).collect()}
    assert updates == {0: (2, 0.3), 1: (3, 0.6), 2: (4, 1e200), 3: (5, 1e200)}
    assert [(r.total_orders, r.largest_order) for r in sql_layer.read_user_stats_table(spark, root).collect()] == [(5, 1e200)]


@pytest.mark.parametrize("largest_broadcast", [0, 100])
def test_a_busy_customer_is_joined_in_several_tasks(spark, largest_broadcast):
    orders = spark.range(0, 400, 1, 4).select("id", F.when(F.col("id") < 390, "ann").when(F.col("id") < 395, "bob").alias("user_id"))
    profiles = spark.createDataFrame([("ann", "Ann"), ("cid", "Cid")], "key string, name string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # as in a stream
    try:
        joined = stream_lookup_join(orders, profiles, "user_id", "key", "id", largest_broadcast)
        rows = joined.select("id", "name", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sorted((r.id, r.name) for r in rows) == [(i, "Ann" if i < 390 else None) for i in range(400)]
    assert len({r.task for r in rows if r.name}) > 2
