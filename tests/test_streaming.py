"""Streaming jobs over input that arrives in pieces, with a restart per piece."""

import json
import math
import os
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.operators.profiles import latest_by_key
from tillstream.plans import jobs
from tillstream.plans.workspace import new_run_folder
from tillstream.sources import log
from tillstream.sources.tables import read_table
from tillstream.streaming import outputs, platform, processor, profile_merge, sql_layer, stream_analytics

T0 = datetime(2025, 3, 3, tzinfo=timezone.utc)
WALL_CLOCK = {"processed_at", "failed_at", "detected_at"}


def _at(seconds):
    return T0 + timedelta(seconds=seconds)


def _bag(df, columns=None):
    columns = [c for c in columns or df.columns if c not in WALL_CLOCK]
    return Counter(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.select(*columns).collect())


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_every_output_of_the_platform_equals_its_batch_job(spark, tables):
    root = new_run_folder(spark, "platform-test")
    records = read_table(spark, tables, "order_log")
    profiles, discounts = latest_by_key(read_table(spark, tables, "profile_log")), read_table(spark, tables, "tier_discounts")
    top = records.agg(F.max("offset")).first()[0]
    # The second and third piece begin with records that an earlier one held.
    for low, high in ((-1, top // 4), (top // 5, top // 2), (0, top)):
        records.where((F.col("offset") > low) & (F.col("offset") <= high)).write.mode("append").parquet(f"{root}/in")
        platform.run_platform(spark, f"{root}/in", profiles, discounts, f"{root}/out", f"{root}/checkpoint")
    found = platform.read_outputs(spark, f"{root}/out")
    want = {
        "processed-orders": jobs.enrich_orders, "orders-dlq": jobs.dead_letter_records, "order-alerts": jobs.vip_alerts,
        "order-counts": jobs.tumbling_order_counts, "order-revenue": jobs.tumbling_revenue, "late-orders": jobs.late_orders,
        "user-lifetime-stats": jobs.user_lifetime_stats, "category-revenue": jobs.category_revenue,
        "high-value-orders": jobs.high_value_orders}
    assert set(found) == set(want)
    batch = {name: job(spark, tables) for name, job in want.items()}
    for name, df in batch.items():
        assert _bag(found[name], df.columns) == _bag(df), name
    assert _bag(sql_layer.latest_user_stats(sql_layer.read_user_stats_changelog(spark, f"{root}/out/sql"))) == _bag(batch["user-lifetime-stats"])
    assert platform.top_of_user_stats(spark, f"{root}/out").collect() == jobs.user_stats_snapshot(spark, tables).collect()
    ledger = {r.output: (r.records, r.total) for r in platform.output_ledger(found).collect()}
    assert ledger["processed-orders"][1] == ledger["user-lifetime-stats"][1]
    assert ledger["orders-dlq"] == (batch["orders-dlq"].count(), None)
    counters = processor.read_counters(spark, f"{root}/out/orders").first()
    assert tuple(counters) == tuple(jobs.order_outcome_counters(spark, tables).first())[:3]


def _order(offset, user, amount, seconds, item="tea", partition=0):
    """A made-up order record."""
    order = {"order_id": offset, "user_id": user, "item": item, "amount": amount, "category": "hot", "created_at": "x"}
    return user.encode(), json.dumps(order).encode(), "orders", partition, offset, _at(seconds)


@pytest.fixture
def run_pieces(spark):
    profiles = spark.createDataFrame([("ann", "Ann", "GOLD")], "user_id string, name string, tier string")
    discounts = spark.createDataFrame([("GOLD", 0.0)], schemas.TIER_DISCOUNTS)

    def run(*pieces):
        root = new_run_folder(spark, "pieces-test")
        for piece in pieces:
            spark.createDataFrame(piece, schemas.LOG_RECORD).write.mode("append").parquet(f"{root}/in")
            platform.run_platform(spark, f"{root}/in", profiles, discounts, f"{root}/out", f"{root}/checkpoint")
        return root, {name: df.collect() for name, df in platform.read_outputs(spark, f"{root}/out").items()}

    return run


def test_a_replayed_order_changes_nothing(run_pieces):
    first, second = _order(0, "ann", 30.0, 5), _order(1, "ann", 20.0, 70)
    _, found = run_pieces([first, first], [first, second, first], [second, _order(2, "ann", 0.01, 200)])
    assert [(r.user_id, r.name, r.lifetime, r.offset) for r in found["order-alerts"]] == [("ann", "Ann", 50.01, 2)]
    assert sorted((r.window_start // 1000 - int(T0.timestamp()), r.order_count) for r in found["order-counts"]) == [(0, 1), (60, 1)]
    assert [(r.total_orders, r.lifetime_spend) for r in found["user-lifetime-stats"]] == [(3, 50.01)]
    assert len(found["processed-orders"]) == 3 and found["late-orders"] == []


def test_empty_batches_and_huge_amounts(run_pieces):
    rejected = _order(0, "bob", -1.0, 1)
    _, found = run_pieces([rejected], [_order(1, "bob", 1e17, 2), _order(2, "bob", 1e200, 3), _order(3, "bob", 7.0, 4)], [_order(4, "bob", 1.0, 1)])
    assert [(r.lifetime, r.offset) for r in found["order-alerts"]] == [(1e17, 1)]
    assert [r.total_orders for r in found["user-lifetime-stats"]] == [4]
    assert [r.original_offset for r in found["orders-dlq"]] == [0]


def test_a_batch_that_runs_again_writes_the_same(spark, run_pieces):
    root, found = run_pieces([_order(0, "ann", 30.0, 5)], [_order(1, "ann", 30.0, 70), _order(2, "ann", 1.0, 20)])
    again = processor.read_processed(spark, f"{root}/out/orders").where("offset > 0")
    stream_analytics.process_batch(again, 1, f"{root}/out/streams", 50.0, 60)
    for name in stream_analytics.OUTPUTS:
        assert _bag(stream_analytics.read_output(spark, f"{root}/out/streams", name)) == Counter(
            tuple(v for c, v in r.asDict().items() if c not in WALL_CLOCK) for r in found[name])
    assert [r.offset for r in found["late-orders"]] == [2]


def test_profile_merge_upserts_deletes_and_replays(spark):
    root = new_run_folder(spark, "profiles-test")
    p = {"name": "Ann", "tier": "GOLD", "email": None}
    pieces = [
        [("a", p, 0, 0, _at(1)), ("b", {"name": "Bo", "tier": "SILVER", "email": "b@x"}, 0, 1, _at(2))],
        [("a", {**p, "tier": "PLATINUM"}, 0, 2, _at(3)), ("b", None, 0, 3, _at(4)), ("c", p, 1, 0, _at(5))],
        [("b", {"name": "Bo", "tier": "BRONZE", "email": None}, 0, 4, _at(6)), ("c", None, 1, 1, _at(7))],
    ]
    for piece in pieces:
        spark.createDataFrame(piece, schemas.PROFILE_LOG).write.mode("append").parquet(f"{root}/in")
        outputs.run_until_caught_up(profile_merge.start_profile_merge(spark, f"{root}/in", f"{root}/table", f"{root}/ckpt"))
    table = {r.user_id: (r.tier, r.offset) for r in profile_merge.read_profile_table(spark, f"{root}/table").collect()}
    assert table == {"a": ("PLATINUM", 2), "b": ("BRONZE", 4)}
    profile_merge.merge_batch(spark.createDataFrame(pieces[-1], schemas.PROFILE_LOG), 2, f"{root}/table")
    profile_merge.merge_batch(spark.createDataFrame(pieces[0], schemas.PROFILE_LOG), 3, f"{root}/table")
    again = {r.user_id: (r.tier, r.offset) for r in profile_merge.read_profile_table(spark, f"{root}/table").collect()}
    assert again == table


def test_log_read_as_a_stream_gives_the_scan(spark, small_tables):
    root = new_run_folder(spark, "log-stream-test")
    table = read_table(spark, small_tables, "order_log")
    for lo, hi in ((0, 100), (100, 250), (250, 10**12)):
        table.filter((F.col("offset") >= lo) & (F.col("offset") < hi)).write.mode("append").parquet(f"{root}/in")
    stream = log.scan_log_stream(spark, f"{root}/in", max_files_per_trigger=2).writeStream.format("parquet")
    outputs.run_until_caught_up(outputs.start(stream.option("path", f"{root}/out").option("checkpointLocation", f"{root}/ckpt"), True))
    streamed = log.scan_log(spark.read.schema(schemas.LOG_RECORD).parquet(f"{root}/out"))
    assert Counter(map(repr, map(tuple, streamed.collect()))) == Counter(map(repr, map(tuple, log.scan_log(table).collect())))
