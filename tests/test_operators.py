"""Operators on small invented tables: running totals with a hot key, decoding edge cases,
keyed publishing and Avro round trips."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.brute_force import decode
from tillstream import schemas
from tillstream.operators.analytics import running_lifetime_spend, vip_alerts
from tillstream.operators.running import with_running
from tillstream.operators.windows import per_user_window_results
from tillstream.plans.workspace import new_run_folder
from tillstream.sources import avro


def test_running_totals_match_a_plain_window_with_a_hot_key(spark):
    rng = random.Random(3)
    rows = []
    for offset in range(4000):
        user = "hot" if rng.random() < 0.4 else f"u{rng.randrange(30)}"
        rows.append((user, offset, rng.randrange(1, 500), rng.randrange(10_000)))
    df = spark.createDataFrame(rows, "user string, offset long, cents long, t long")
    got = with_running(df, ["user"], ["offset"], running_sums={"run": F.col("cents")},
                       prior_maxima={"before": F.col("t")}, chunk_span=37)
    w = Window.partitionBy("user").orderBy("offset")
    want = df.select("user", "offset",
                     F.sum("cents").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
                     F.max("t").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    cols = ["user", "offset", "run", "before"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


# Made-up payloads covering each way a record can fail to decode.
PAYLOADS = [
    b'{"order_id": 1, "user_id": "user-07", "item": "latte", "amount": 4.5, "category": "hot-drinks", "created_at": "2025-03-05T14:02:11Z", "source": null}',
    b'{"order_id": 2, "user_id": "user-07", "amount": NaN, "item": " "}',
    b'{"order_id": 3, "user_id": "user-07", "Amount": 4.5, "item": "tea"}',
    b'{"order_id": 4, "user_id": "user-07", "amount": "4.5", "item": "tea"}',
    b'{"order_id": 5, "user_id": "user-07", "amount": null, "item": "tea"}',
    b'{"order_id": 3000000000, "user_id": "user-07", "amount": 1.0}',
    b'{"order_id": 6.0, "user_id": "user-07", "amount": 1.0}',
    b'{"order_id": 7, "amount": 1.0}',
    b'{"order_id": 8, "user_id": "user-07", "amount": 2, "coupon": "X", "note": "extra"}',
    b'{"order_id": 9, "user_id": "user-07", "amount": 1.0, "item": "cre\xcc\x80me"}',
    b'{"order_id": 10, "user_id": "us',
    b'{"order_id": 11, "user_id": "user-07", "amount": "NaN", "item": "tea"}',
    b'{"order_id": 12, "user_id": "user-07", "amount": "Infinity", "item": "tea"}',
    b'{"order_id": 13, "user_id": 5, "amount": 1.0, "item": "tea"}',
    b'{"order_id": 14, "user_id": true, "amount": 1.0, "item": "tea"}',
    b'{"order_id": 15, "user_id": {"id": "x"}, "amount": 1.0, "item": "tea"}',
    b'{"order_id": 16, "user_id": "123", "amount": Infinity, "item": "tea"}',
    b'{"order_id": 17, "user_id": "true", "amount": -Infinity, "item": "tea"}',
    b'{"order_id": 18, "user_id": "user-07", "amount": 1.0, "item": 7, "category": true, "source": {"a": 1}}',
    b'{"order_id": 19, "user_id": "user-07", "amount": 1.0, "item": "7", "category": "true", "created_at": "[x"}',
    b'{"order_id": 20, "user_id": "user-07", "amount": 1.0} trailing',
    b'{"order_id": 21, "user_id": "user-07", "amount": 1.0}  \n',
    b"[]", b"42", b"", b"\xff\xfe{}", None,
]


def test_avro_round_trip_and_schema_enforcement(spark):
    orders = spark.createDataFrame(
        [(1, "user-07", "latte", 4.5, "hot-drinks", "2025-03-05T14:02:11Z", None),
         (1, "user-07", " ", float("nan"), "Hot-Drinks ", "2025-03-05 14:02:11", "kiosk"),
         (2, "user-08", "crème " + "x" * 5000, 1e300, "food", "2025-03-05T14:02:11Z", "order-api")],
        schemas.ORDER)
    folder = new_run_folder(spark, "avro-test")
    avro.write_orders_avro(orders.filter("source IS NOT NULL"), folder)
    avro.write_orders_avro(orders.filter("source IS NULL"), folder, with_source=False)
    back = avro.read_orders_avro(spark, folder).collect()

    def key(r):
        return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)

    assert sorted(map(key, back)) == sorted(map(key, orders.collect()))
    bad = spark.createDataFrame([(3, None, "tea", 1.0, "x", "t", None)], schemas.ORDER)
    with pytest.raises(Exception):
        avro.write_orders_avro(bad, new_run_folder(spark, "avro-bad"))


def test_one_huge_order_leaves_other_customers_totals_right(spark):
    rows = [("big", 1, 1e17), ("big", 2, 30.25), ("small", 3, 30.1), ("small", 4, 30.2)]
    orders = spark.createDataFrame(
        [(u, u, 0, o, net) for u, o, net in rows],
        "user_id string, customer_name string, partition int, offset long, amount_after_discount double",
    )
    running = running_lifetime_spend(orders, chunk_span=2)
    got = [(r.running_spend, r.spend_before) for r in running.orderBy("offset").collect()]
    assert got == [(1e17, 0.0), (1e17 + 30.25, 1e17), (30.1, 0.0), (60.3, 30.1)]
    assert sorted((r.user_id, r.offset) for r in vip_alerts(running).collect()) == [("big", 1), ("small", 4)]

    records = orders.select(
        "user_id", "amount_after_discount", F.lit(0).cast("long").alias("window_start"), F.lit(60_000).cast("long").alias("window_end"),
        F.lit(False).alias("late"), F.timestamp_millis(F.lit(60_000)).alias("timestamp"),
    )
    revenue = {r.user_id: r.total_revenue for r in per_user_window_results(records).collect()}
    assert revenue == {"big": 1e17 + 30.25, "small": 60.3}
