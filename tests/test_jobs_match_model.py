"""Every batch job against the record-at-a-time model, on the small and the odd tables.

The odd tables hold nulls, repeated rows, repeated keys, broken payloads and hot keys.
Results must match exactly (wall-clock columns excepted).
"""

import math
import os
from collections import Counter
from datetime import datetime, timezone

import pytest

from tests.brute_force import Model, micros
from tillstream.plans import jobs

AS_OF = micros(datetime(2025, 3, 17, tzinfo=timezone.utc))


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, float) and v == 0.0:
        return 0.0
    if isinstance(v, datetime):
        return micros(v if v.tzinfo else v.replace(tzinfo=timezone.utc))
    return v


def bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder, Model(folder)


def collect(df, cols=None):
    return [tuple(r[c] for c in (cols or df.columns)) for r in df.collect()]


def test_route_orders(spark, case):
    folder, m = case
    got = collect(jobs.route_orders(spark, folder))
    want = [(r["partition"], r["offset"], "processed" if r["error_message"] is None else "dead_letter",
             r["error_message"]) for r in m.routed]
    assert bag(got) == bag(want)


def test_counters_and_summary(spark, case):
    folder, m = case
    [c] = jobs.order_outcome_counters(spark, folder).collect()
    dead = [r for r in m.routed if r["error_message"] is not None]
    assert (c.produced, c.processed, c.dead_lettered) == (len(m.routed), len(m.processed), len(dead))
    assert c.undecodable == sum(r["error_message"] == "Undecodable payload" for r in dead)
    summary = collect(jobs.dead_letter_summary(spark, folder))
    per_message = Counter(("PersistentError", r["error_message"]) for r in dead)
    assert bag(summary) == bag([(*k, n) for k, n in per_message.items()])


def test_dead_letter_records(spark, case):
    folder, m = case
    df = jobs.dead_letter_records(spark, folder)
    got = collect(df, ["original_topic", "original_partition", "original_offset", "original_key", "error_type", "error_message"])
    want = [(r["topic"], r["partition"], r["offset"], r["key_text"], "PersistentError", r["error_message"])
            for r in m.routed if r["error_message"] is not None]
    assert bag(got) == bag(want)
    assert all(len(r.failed_at) == 20 and r.failed_at.endswith("Z") for r in df.select("failed_at").limit(5).collect())


def test_json_decode(spark, case):
    folder, m = case
    got = collect(jobs.json_decode(spark, folder))
    want = [(r["partition"], r["offset"], *[r["order"][f] for f in ["order_id", "user_id", "item", "amount", "category", "created_at", "source"]],
             r["key_text"], r["timestamp"]) for r in m.routed if r["order"] is not None]
    assert bag(got) == bag(want)


def test_enrich_orders(spark, case):
    folder, m = case
    cols = ["partition", "offset", "order_id", "user_id", "item", "amount", "category", "created_at", "source",
            "customer_name", "customer_tier", "discount", "amount_after_discount"]
    df = jobs.enrich_orders(spark, folder)
    assert bag(collect(df, cols)) == bag([tuple(p[c] for c in cols) for p in m.processed])
    assert {r.processor_version for r in df.select("processor_version").distinct().collect()} <= {"processor-v1"}


def test_discounted_amount(spark, case):
    folder, m = case
    got = collect(jobs.discounted_amount(spark, folder))
    want = [(p["partition"], p["offset"], d, p["amount"], round(p["amount"] * (1 - d), 2))
            for p in m.processed for d in (0.10, 0.20)]
    assert bag(got) == bag(want)


def test_user_lifetime_stats(spark, case):
    folder, m = case
    assert bag(collect(jobs.user_lifetime_stats(spark, folder))) == bag(m.user_stats())


def test_top_users_and_snapshot(spark, case):
    folder, m = case
    stats = m.user_stats()

    def text_key(v):
        return (v is not None, v.encode("utf-8") if v is not None else b"")

    by_key = sorted(stats, key=lambda s: (text_key(s[0]), text_key(s[1]), text_key(s[2])))
    top = sorted(by_key, key=lambda s: -s[4])[:5]
    got = collect(jobs.top_users_by_spend(spark, folder))
    assert got == [(i + 1, *s[:5]) for i, s in enumerate(top)]
    assert collect(jobs.user_stats_snapshot(spark, folder)) == [s[:5] for s in by_key[:5]]


def test_running_spend_and_alerts(spark, case):
    folder, m = case
    got = collect(jobs.running_lifetime_spend(spark, folder))
    want = [(r["partition"], r["offset"], r["user_id"], r["amount_after_discount"], r["running_spend"]) for r in m.running()]
    assert bag(got) == bag(want)
    alerts = collect(jobs.vip_alerts(spark, folder), ["alert_type", "user_id", "name", "lifetime", "partition", "offset"])
    assert bag(alerts) == bag(m.vip_alerts())
    assert len({a[1] for a in alerts}) == len(alerts)


def test_user_windows(spark, case):
    folder, m = case
    late, closed = m.user_windows()
    got_late = collect(jobs.late_orders(spark, folder), ["partition", "offset", "user_id", "window_start", "window_end"])
    assert bag(got_late) == bag(late)
    counts = collect(jobs.tumbling_order_counts(spark, folder))
    revenue = collect(jobs.tumbling_revenue(spark, folder))
    assert bag(counts) == bag([c[:4] for c in closed])
    assert bag(revenue) == bag([(*c[:3], c[4]) for c in closed])


def test_category_revenue(spark, case):
    folder, m = case
    assert bag(collect(jobs.category_revenue(spark, folder))) == bag(m.category_revenue())


def test_health(spark, case):
    folder, m = case
    bounds = collect(jobs.log_offset_bounds(spark, folder))
    assert bag(bounds) == bag([(*k, *v) for k, v in m.offset_bounds().items()])
    assert bag(collect(jobs.partition_lag(spark, folder))) == bag(m.partition_lag())
    lags = Counter()
    for g, t, _, _, _, lag in m.partition_lag():
        lags[(g, t)] += lag
    assert bag(collect(jobs.consumer_lag(spark, folder))) == bag([(*k, v) for k, v in lags.items()])
    [depth] = jobs.dlq_depth(spark, folder).collect()
    assert depth.dlq_depth == m.dlq_depth(AS_OF)
    cur, counts = m.current_commits()
    want = [(*k, c["committed_offset"], c["committed_at"], c["commit_id"], counts[k]) for k, c in cur.items()]
    assert bag(collect(jobs.current_commits(spark, folder))) == bag(want)
