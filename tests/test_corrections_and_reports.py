"""Audits, corrections and reports against plain Python versions, on the small and the odd tables."""

import json
import os
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.brute_force import Model, decode, load, micros, validation_error
from tests.test_jobs_match_model import bag, collect
from tillstream.operators import health
from tillstream.operators.as_of import as_of_greatest
from tillstream.plans import jobs
from tillstream.plans.workspace import new_run_folder


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, Model(folder)


def test_discount_audit(spark, case):
    folder, m = case
    history = defaultdict(list)
    for p in load(folder, "profile_log"):
        history[p["user_id"]].append(p)
    want = []
    for o in m.processed:
        known = [p for p in history[o["user_id"]] if p["timestamp"] <= o["timestamp"]]
        profile = max(known, key=lambda p: (p["offset"], p["partition"]))["profile"] if known else None
        tier = profile["tier"] if profile else "UNKNOWN"
        due = m.discounts.get(tier, 0.0)
        if due != o["discount"]:
            want.append((o["partition"], o["offset"], o["user_id"], o["timestamp"], tier, o["customer_tier"], due, o["discount"],
                         round(o["amount"] * (1 - due), 2), o["amount_after_discount"]))
    assert want and bag(collect(jobs.discount_audit(spark, folder))) == bag(want)


def test_lag_history(spark, case):
    folder, _ = case
    readings, commits = load(folder, "offset_readings"), load(folder, "offset_commits")
    want = []
    for s in load(folder, "group_subscriptions"):
        own = [r for r in readings if r["topic"] == s["topic"]]
        moves = [c for c in commits if (c["group_id"], c["topic"]) == (s["group_id"], s["topic"])]
        for at in {r["read_at"] for r in own}:
            highs, current = {}, {}
            for r in own:
                if r["read_at"] <= at and r["high_offset"] is not None:
                    highs[r["partition"]] = max(highs.get(r["partition"], 0), r["high_offset"])
            for c in moves:
                if c["committed_at"] <= at:
                    known = current.get(c["partition"])
                    current[c["partition"]] = max(known or (c["committed_at"],), (c["committed_at"], c["commit_id"], c["committed_offset"]))
            if highs:
                lag = sum(high - max(current.get(p, (0, 0, 0))[2], 0) for p, high in highs.items())
                want.append((s["group_id"], s["topic"], at, lag, "OK" if lag < 100 else "WARN" if lag < 1000 else "CRITICAL"))
    assert bag(collect(jobs.lag_history(spark, folder))) == bag(want)


def test_lag_is_graded_at_its_limits(spark):
    lags = spark.createDataFrame([(n,) for n in (-5, 99, 100, 999, 1000)], "lag long")
    assert [r.status for r in health.lag_status(lags).collect()] == ["OK", "OK", "WARN", "WARN", "CRITICAL"]


def test_as_of_lookup_sees_equal_times_and_crosses_chunks(spark):
    start = datetime(2025, 3, 3, tzinfo=timezone.utc)
    rows = spark.createDataFrame([("a", start + timedelta(seconds=s)) for s in (0, 5, 9, 100)] + [("b", start)], "k string, t timestamp")
    history = spark.createDataFrame([("a", start + timedelta(seconds=s), v) for s, v in ((5, 3), (9, 7), (9, 2), (50, 1))], "k string, h timestamp, v int")
    found = as_of_greatest(rows, history, ["k"], "t", "h", F.col("v"), "best", chunk_seconds=4).orderBy("k", "t").collect()
    assert [r.best for r in found] == [None, 3, 7, 7, None]


def test_window_restatement(spark, case):
    folder, m = case
    late, closed = m.user_windows()
    published = {c[:2]: c for c in closed}
    whole = defaultdict(list)
    for p in m.positive():
        whole[(p["user_id"], micros(p["timestamp"]) // 60_000_000 * 60_000)].append(Decimal(repr(p["amount_after_discount"])))
    want = []
    for key, n in Counter((user, start) for _, _, user, start, _ in late).items():
        _, _, _, count, revenue = published.get(key, (*key, 0, 0, 0.0))
        want.append((*key, key[1] + 60_000, n, count, revenue, len(whole[key]), float(sum(whole[key]))))
    found = jobs.window_restatement(spark, folder)
    assert want and bag(collect(found)) == bag(want)
    stored = jobs.tumbling_order_counts(spark, folder).join(jobs.tumbling_revenue(spark, folder), ["user_id", "window_start", "window_end"])
    once = jobs.restated_windows(stored, found)
    assert bag(collect(once)) == bag(collect(jobs.restated_windows(once, found)))
    assert once.agg(F.sum("order_count")).first()[0] == stored.agg(F.sum("order_count")).first()[0] + len(late)


NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def _repaired(value):
    try:
        order = json.loads(value.decode())
    except (AttributeError, ValueError):
        return value
    if not isinstance(order, dict):
        return value
    if "amount" not in order and "Amount" in order:
        order["amount"] = order["Amount"]
    if isinstance(order.get("amount"), str) and NUMBER.fullmatch(order["amount"]):
        order["amount"] = float(order["amount"])
    return json.dumps(order).encode()


def test_dead_letter_replay(spark, case):
    folder, m = case
    want = []
    for r in m.routed:
        if r["error_message"] is None:
            continue
        order = decode(_repaired(r["value"]))
        message = "Undecodable payload" if order is None else validation_error(order)
        fields = m._enrich({**r, "order": order}) if message is None else defaultdict(lambda: None)
        want.append((r["partition"], r["offset"], "rejected" if message else "recovered", message, *[fields[c] for c in (
            "order_id", "user_id", "item", "amount", "customer_name", "customer_tier", "discount", "amount_after_discount")]))
    published = new_run_folder(spark, "replay-test")
    assert bag(collect(jobs.dead_letter_replay(spark, folder, published))) == bag(want)
    recovered = sum(w[2] == "recovered" for w in want)
    assert recovered and spark.read.parquet(published).count() == recovered
    jobs.dead_letter_replay(spark, folder, published)
    assert spark.read.parquet(published).count() == recovered


def test_daily_sales_report(spark, case):
    folder, m = case

    def clean(text):
        return text if text is None else unicodedata.normalize("NFC", text.strip(" ").lower())

    groups = defaultdict(list)
    for o in m.processed:
        day, category, item = o["timestamp"].astimezone(timezone.utc).date(), clean(o["category"]), clean(o["item"])
        for key in (("item", day, category, item), ("category", day, category, None), ("day", day, None, None), ("total", None, None, None)):
            groups[key].append(o)
    want = [(*key, len(sold), len({o["user_id"] for o in sold}), *[float(sum(Decimal(repr(o[c])) for o in sold)) for c in ("amount", "amount_after_discount")])
            for key, sold in groups.items()]
    assert bag(collect(jobs.daily_sales_report(spark, folder))) == bag(want)


def test_result_topics_hold_every_result(spark, case):
    folder, _ = case

    def fields(row):
        times = ("processed_at", "failed_at", "detected_at")
        return tuple(sorted((k, "at" if k in times else repr(v)) for k, v in row.items()))

    found = defaultdict(Counter)
    for r in jobs.result_topic_publish(spark, folder).collect():
        found[r.topic][(r.key and bytes(r.key), fields(json.loads(r.value)))] += 1
    alerts = [r.asDict() for r in jobs.vip_alerts(spark, folder).drop("partition", "offset").collect()]
    assert found["order-alerts"] == Counter((r["user_id"].encode(), fields(r)) for r in alerts)
    for topic, job in (("order-counts", jobs.tumbling_order_counts), ("order-revenue", jobs.tumbling_revenue)):
        rows = [r.asDict() for r in job(spark, folder).collect()]
        assert found[topic] == Counter((r.pop("user_id").encode(), fields(r)) for r in rows)
    encoded = jobs.json_encode(spark, folder).collect()
    assert found["processed-orders"] == Counter((r.key and bytes(r.key), fields(json.loads(r.value))) for r in encoded)
    dead = [r.asDict() for r in jobs.dead_letter_records(spark, folder).collect()]
    assert Counter(f for _, f in found["orders-dlq"].elements()) == Counter(map(fields, dead))
