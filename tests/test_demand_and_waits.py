"""Reports on amounts, baskets, demand, waits, payload fields and profile history against plain Python versions."""

import json
import math
import os
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.brute_force import INT_MAX, INT_MIN, ORDER_FIELDS, Model, load, micros
from tests.test_jobs_match_model import bag, collect
from tillstream import schemas
from tillstream.operators import sales
from tillstream.operators.percentiles import exact_percentiles
from tillstream.plans import jobs
from tillstream.plans.workspace import new_run_folder
from tillstream.sources import drift
from tillstream.sources.tables import read_table
from tillstream.streaming import outputs, profile_history

HOUR = 3_600_000_000


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, Model(folder)


def clean(text):
    return text if text is None else unicodedata.normalize("NFC", text.strip(" ").lower())


def at_percent(values, percent):
    return sorted(values)[max(math.ceil(len(values) * percent / 100), 1) - 1]


def test_exact_percentiles(spark):
    groups = {"a": [-5, -4, 0, 1, 1, 1, 10**12], "b": [7], "c": list(range(1000, 1200)), "d": []}
    rows = [(k, v) for k, values in groups.items() for v in [*values, None]]
    found = exact_percentiles(spark.createDataFrame(rows, "k string, v long"), ["k"], "v", {"low": 1, "half": 50, "most": 99, "top": 100})
    assert sorted(map(tuple, found.collect())) == [(k, *(at_percent(v, p) for p in (1, 50, 99, 100))) for k, v in groups.items() if v]


def test_amount_outliers(spark, case):
    folder, m = case
    amounts = defaultdict(list)
    for o in m.processed:
        amounts[clean(o["item"])].append(o["amount"])
    want = []
    for o in m.processed:
        usual = at_percent(amounts[clean(o["item"])], 50)
        if o["amount"] / usual > 20 or o["amount"] / usual < 1 / 20:
            want.append((o["partition"], o["offset"], o["user_id"], clean(o["item"]), o["amount"], usual, o["amount"] / usual))
    assert want and bag(collect(jobs.amount_outliers(spark, folder))) == bag(want)


def test_item_association_rules(spark, case):
    folder, m = case
    baskets = defaultdict(set)
    for o in m.processed:
        baskets[(o["user_id"], o["timestamp"].astimezone(timezone.utc).date())].add(clean(o["item"]))
    singles = Counter(item for basket in baskets.values() for item in basket)
    common = {item for item, n in singles.items() if n / len(baskets) >= 0.01}
    held = {frozenset([item]): n for item, n in singles.items() if item in common}
    size, grown = 2, True
    while grown:
        found = Counter(frozenset(c) for basket in baskets.values() for c in combinations(sorted(basket & common), size))
        grown = {items: n for items, n in found.items() if n / len(baskets) >= 0.01}
        held.update(grown)
        size += 1
        assert size < 12
    want = {}
    for items, n in held.items():
        for item in items if len(items) > 1 else ():
            confidence = n / held[items - {item}]
            if confidence >= 0.3:
                want[(tuple(sorted(items - {item})), item)] = (n, n / len(baskets), confidence, confidence / (singles[item] / len(baskets)))
    rules = {(tuple(r.antecedent), r.consequent): tuple(r)[2:] for r in jobs.item_association_rules(spark, folder).collect()}
    assert want and rules.keys() == want.keys()
    for rule, figures in want.items():
        assert rules[rule] == pytest.approx(figures, rel=1e-12)


def test_no_orders_give_no_rules_and_no_forecast(spark):
    assert sales.association_rules(spark.createDataFrame([], "user_id string, day long, item string"), 0.01, 0.3).collect() == []
    assert sales.demand_forecast(spark.createDataFrame([], "category string, day long, of_day long, orders long")).collect() == []


def test_demand_forecast(spark, case):
    folder, m = case
    counts = Counter((clean(o["category"]), micros(o["timestamp"]) // HOUR) for o in m.processed)
    last = max(hour for _, hour in counts) // 24
    slots = {(c, day * 24 + h) for c in {c for c, _ in counts} for day in range(last - 6, last + 2) for h in range(24)}
    found = {(r.category, micros(r.hour.replace(tzinfo=timezone.utc)) // HOUR): r for r in jobs.demand_forecast(spark, folder).collect()}
    assert found.keys() == slots
    error = plain = 0
    for (category, hour), r in found.items():
        assert math.isfinite(r.forecast) and r.forecast >= 0
        assert r.orders == (None if hour // 24 > last else counts[(category, hour)])
        if r.orders is not None:
            error += abs(r.forecast - r.orders)
            plain += abs(sum(counts[(category, hour - 24 * d)] for d in range(1, 8)) / 7 - r.orders)
    assert error <= 1.05 * plain


def test_a_forecast_does_not_see_its_own_day(spark):
    past = [("hot", day, of_day, 5 + day) for day in range(100, 110) for of_day in (8, 9)]
    schema = "category string, day long, of_day long, orders long"
    known = {tuple(r)[:2]: r.forecast for r in sales.demand_forecast(spark.createDataFrame(past, schema)).collect()}
    longer = {tuple(r)[:2]: r.forecast for r in sales.demand_forecast(spark.createDataFrame([*past, ("hot", 110, 8, 900)], schema)).collect()}
    shared = known.keys() & longer.keys()
    assert len(shared) == 7 * 24 and all(known[slot] == longer[slot] for slot in shared)


def test_consumption_delay(spark, case):
    folder, m = case
    commits = defaultdict(list)
    for c in load(folder, "offset_commits"):
        commits[(c["group_id"], c["topic"], c["partition"])].append((micros(c["committed_at"]), c["committed_offset"]))
    waits = defaultdict(list)
    for s in load(folder, "group_subscriptions"):
        for r in m.records:
            if r["topic"] == s["topic"]:
                beyond = [at for at, offset in commits[(s["group_id"], r["topic"], r["partition"])] if offset > r["offset"]]
                sent = micros(r["timestamp"])
                waits[(s["group_id"], s["topic"], sent // HOUR * HOUR)].append((min(beyond) - sent) // 1000 if beyond else None)
    want = []
    for key, all_waits in waits.items():
        read = [w for w in all_waits if w is not None]
        want.append((*key, len(all_waits), len(all_waits) - len(read), *[at_percent(read, p) if read else None for p in (50, 99, 100)]))
    assert want and bag(collect(jobs.consumption_delay(spark, folder))) == bag(want)


def json_type(value):
    if value is None or isinstance(value, bool):
        return "null" if value is None else "boolean"
    if isinstance(value, int):
        return "int" if INT_MIN <= value <= INT_MAX else "double"
    return {str: "string", list: "array", dict: "object", float: "double"}[type(value)]


def drift_of(records):
    seen = defaultdict(list)
    for r in records:
        try:
            fields = json.loads(r["value"].decode())
        except (AttributeError, ValueError):
            continue
        if isinstance(fields, dict):
            for name, kind in [(k, json_type(v)) for k, v in fields.items()] + [(f, "absent") for f in ORDER_FIELDS if f not in fields]:
                seen[(name, kind)].append(r["timestamp"])
    allowed = {(f, "string") for f in ("user_id", "item", "category", "created_at", "source")} | {
        ("order_id", "int"), ("amount", "int"), ("amount", "double"), ("source", "null"), ("source", "absent")}
    return [(*key, "extra" if key[0] not in ORDER_FIELDS else "ok" if key in allowed else "violation", len(times), min(times), max(times))
            for key, times in seen.items()]


def test_schema_drift_report(spark, case):
    folder, m = case
    assert bag(collect(jobs.schema_drift_report(spark, folder))) == bag(drift_of(m.records))


def test_schema_drift_of_unusual_payloads(spark):
    # Payloads made up for this test.
    values = ['{}', '{"a": {"b": 1}, "amount": NaN}', ' { "\\u0061" : [1], "amount": 5.0 } ', '{"order_id": 3000000000, "amount": 1e3}', '{"a": true} x',
              '{"a": 1}{"b": 2}', '[{"a": 1}]', 'null', '42', '', '{"a": 1', '{"Amount": -7, "source": null, "item": ""}', '{"order_id": 99999999999999999999999}']
    start = datetime(2025, 3, 3, tzinfo=timezone.utc)
    rows = [{"value": v.encode(), "timestamp": start + timedelta(seconds=i)} for i, v in enumerate(values)] + [
        {"value": v, "timestamp": start} for v in (None, b'{"a": "\xff"}')]
    log = spark.createDataFrame([(None, r["value"], "orders", 0, i, r["timestamp"]) for i, r in enumerate(rows)], schemas.LOG_RECORD)
    assert bag(collect(drift.schema_drift(drift.payload_fields(log)))) == bag(drift_of(rows))


def history_of(records):
    users = defaultdict(dict)
    for r in records:
        users[r["user_id"]][(r["offset"], r["partition"])] = r
    rows = []
    for user, log in users.items():
        for place, r in log.items():
            end = min((later["timestamp"] for at, later in log.items() if at > place), default=None)
            if r["profile"] and (end is None or end > r["timestamp"]):
                rows.append((user, *[r["profile"][c] for c in ("name", "tier", "email")], r["timestamp"], end, r["partition"], r["offset"]))
    return rows


@pytest.mark.parametrize("cuts", [(1.0,), (0.2, 0.5, 1.0)])
def test_profile_history_does_not_depend_on_the_cut(spark, case, cuts):
    folder, _ = case
    root = new_run_folder(spark, "history-test")
    log = read_table(spark, folder, "profile_log")
    top = log.agg(F.max("offset")).first()[0]
    low = 0
    for cut in cuts:
        # Each piece begins with records that the one before held.
        log.where(F.col("offset").between(low - 5, int(top * cut))).write.mode("append").parquet(f"{root}/in")
        low = int(top * cut) + 1
        outputs.run_until_caught_up(profile_history.start_profile_history(spark, f"{root}/in", f"{root}/table", f"{root}/checkpoint"))
    want = bag(history_of(load(folder, "profile_log")))
    assert bag(collect(profile_history.read_profile_history(spark, f"{root}/table"))) == want
    profile_history.extend_history(log, len(cuts), f"{root}/table")
    history = profile_history.read_profile_history(spark, f"{root}/table")
    assert bag(collect(history)) == want
    current = history.where("valid_to is null").select("partition", "offset")
    assert bag(collect(current)) == bag(collect(jobs.latest_by_key(spark, folder).select("partition", "offset")))
