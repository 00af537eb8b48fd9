"""A short made-up log with one record per boundary of the rules, and results worked out by hand."""

import json
from datetime import datetime, timedelta, timezone

import pytest

from tillstream import schemas
from tillstream.plans import jobs
from tillstream.plans.workspace import new_run_folder

START = datetime(2025, 6, 2, 8, 0, tzinfo=timezone.utc)
MINUTE = [int(START.timestamp() * 1000) + 60_000 * i for i in range(3)]

# Offset: (seconds after the start, customer, item, amount, category), and what the record is there for.
RECORDS = {
    100: (0, "c-ada", "leek soup", 7.30, "soups"),  # 15 % off gives 6.205, which a double holds a little above it
    101: (59, "c-ada", "rye crisp", 5.80, "pantry"),  # above 5 before the discount, 4.93 after it
    102: (60, "c-bel", "leek soup", 5.00, "soups"),  # first moment of the next window; 5 is not a high value
    103: (61, "c-bel", "plum jam", 5.01, "pantry"),  # the smallest high value
    104: (62, "c-bel", "plum jam", 39.99, "pantry"),  # brings the customer to 50.00, which is no alert yet
    105: (120, "c-bel", "rye crisp", 0.02, "pantry"),  # alert
    106: (121, "c-bel", "leek soup", 80.00, "soups"),  # no second alert
    107: (60, "c-ada", "leek soup", 0.004, "soups"),  # valid, but worth nothing
    108: (130, "c-ada", "", -3.5, "soups"),  # breaks both rules; the first names it
    109: (131, "c-ada", "", 4.00, "soups"),
    110: (132, "c-ada", "plum jam", 0.00, "pantry"),
    111: (133, "c-zed", "plum jam", 2.00, "pantry"),  # no profile
    112: (10, "c-bel", "rye crisp", 1.00, "pantry"),  # its window has closed
}
PROFILES = {"c-ada": ("Wenna", "MOSS"), "c-bel": ("Jorek", "STONE")}
DISCOUNTS = [("MOSS", 0.15), ("STONE", 0.0)]


@pytest.fixture(scope="module")
def golden(spark):
    folder = new_run_folder(spark, "golden")
    log = []
    for offset, (seconds, user, item, amount, category) in RECORDS.items():
        order = {"order_id": 7, "user_id": user, "item": item, "amount": amount, "category": category, "created_at": "", "source": None}
        log.append((user.encode(), json.dumps(order).encode(), "orders", 4, offset, START + timedelta(seconds=seconds)))
    log.append((b"c-bel", log[0][1][:40], "orders", 4, 113, START))  # cut short
    spark.createDataFrame(log, schemas.LOG_RECORD).write.parquet(f"{folder}/order_log.parquet")
    profiles = [(user, {"name": name, "tier": tier, "email": None}, 0, i, START) for i, (user, (name, tier)) in enumerate(PROFILES.items())]
    spark.createDataFrame(profiles, schemas.PROFILE_LOG).write.parquet(f"{folder}/profile_log.parquet")
    spark.createDataFrame(DISCOUNTS, schemas.TIER_DISCOUNTS).write.parquet(f"{folder}/tier_discounts.parquet")
    return folder


def rows(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_rejects(spark, golden):
    messages = {r.offset: r.error_message for r in jobs.route_orders(spark, golden).collect()}
    assert set(messages) == {*RECORDS, 113}
    assert {offset: m for offset, m in messages.items() if m} == {
        108: "Invalid amount: -3.5", 109: "Missing item field", 110: "Invalid amount: 0.0", 113: "Undecodable payload"}


def test_nets_and_high_values(spark, golden):
    found = {r.offset: r for r in jobs.enrich_orders(spark, golden).collect()}
    assert {offset: r.amount_after_discount for offset, r in found.items()} == {
        100: 6.21, 101: 4.93, 102: 5.0, 103: 5.01, 104: 39.99, 105: 0.02, 106: 80.0, 107: 0.0, 111: 2.0, 112: 1.0}
    assert (found[100].customer_name, found[111].customer_name, found[111].customer_tier) == ("Wenna", "UNKNOWN", "UNKNOWN")
    assert rows(jobs.high_value_orders(spark, golden), "offset") == [(100,), (103,), (104,), (106,)]


def test_customers(spark, golden):
    assert rows(jobs.vip_alerts(spark, golden), "user_id", "name", "lifetime", "offset") == [("c-bel", "Jorek", 50.02, 105)]
    assert rows(jobs.user_lifetime_stats(spark, golden), "user_id", "total_orders", "lifetime_spend", "largest_order") == [
        ("c-ada", 3, 11.14, 6.21), ("c-bel", 6, 131.02, 80.0), ("c-zed", 1, 2.0, 2.0)]


def test_windows(spark, golden):
    # The other windows saw no later order of their customer, so they may still change.
    assert rows(jobs.tumbling_order_counts(spark, golden), "user_id", "window_start", "order_count") == [("c-bel", MINUTE[1], 3)]
    assert rows(jobs.tumbling_revenue(spark, golden), "user_id", "window_start", "total_revenue") == [("c-bel", MINUTE[1], 50.0)]
    assert rows(jobs.late_orders(spark, golden), "offset", "window_start") == [(112, MINUTE[0])]
    assert rows(jobs.category_revenue(spark, golden), "window_start", "category", "orders", "revenue") == [
        (MINUTE[0], "pantry", 2, 5.93), (MINUTE[0], "soups", 1, 6.21), (MINUTE[1], "pantry", 2, 45.0),
        (MINUTE[1], "soups", 2, 5.0), (MINUTE[2], "pantry", 2, 2.02), (MINUTE[2], "soups", 1, 80.0)]


def test_log_retention_and_profiles(spark, golden):
    kept = jobs.log_retention(spark, golden, as_of="2025-06-02T08:02:10Z", horizon="10 seconds")
    assert rows(kept, "offset") == [(105,), (106,), (108,), (109,), (110,), (111,)]
    assert rows(jobs.user_profiles(spark, golden), "user_id", "email") == [("c-ada", "wenna@example.com"), ("c-bel", "jorek@example.com")]
