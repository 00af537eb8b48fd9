"""Payloads that only look like one JSON object, made up for these tests, do not decode."""

import contextlib
import io
import re
from datetime import datetime

from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions.money import exact_money_sum
from tillstream.operators.health import stale_consumer_groups
from tillstream.operators.orders import route_orders
from tillstream.sources.json_codec import decode_orders

GOOD = '{"order_id": 1, "user_id": "user-01", "item": "x", "amount": 2.5, "category": "c", "created_at": "t", "source": null}'


NAN = GOOD.replace("2.5", "NaN")
PAYLOADS = [
    (GOOD, True), (GOOD + " \n", True), (GOOD.replace('"x"', '"a } b"'), True), (NAN, True),
    (GOOD.replace('"x"', '{"y": 1}'), True), (GOOD.replace("user_id", "\\u0075ser_id"), True), (GOOD.replace("2.5", "1e999"), True),
    (GOOD.replace('"', "'"), False), (GOOD + GOOD, False), (GOOD + "}", False), (GOOD + " junk}", False), (GOOD + "," + GOOD, False),
    (GOOD + "]", False), (f"[{GOOD}]", False), (NAN + " junk}", False), (NAN + NAN, False), (NAN + "]," + NAN, False),
    (GOOD.replace('"user-01"', "NaN"), False), (GOOD.replace('"user-01"', "7").replace('"x"', '{"user_id": "a"}'), False),
    (GOOD.replace("2.5", '"NaN"').replace('"x"', '{"amount": 1}'), False), (NAN.replace('"x"', '{"amount": "1"}'), True),
    (GOOD.replace("2.5", "+INF"), False), (GOOD.replace("2.5", "-Infinity"), False), (GOOD.replace("2.5", '"2.5"'), False),
    (GOOD.replace("amount", "Amount"), False), (GOOD.replace(": 1,", ": 1.0,"), False), (GOOD.replace(": 1,", ": 3000000000,"), False),
    ("42", False), ("[]", False), ("null", False), ("", False), ("{}", False), (None, False),
]


def _decoded(spark, texts, **options):
    log = [(b"user-01", None if text is None else text.encode(), "orders", 0, i, datetime(2025, 3, 3)) for i, text in enumerate(texts)]
    return {r.offset: r for r in decode_orders(spark.createDataFrame(log, schemas.LOG_RECORD), **options).collect()}


def test_only_one_whole_order_decodes(spark):
    found = _decoded(spark, [text for text, _ in PAYLOADS])
    assert [(text, found[i].decoded) for i, (text, _) in enumerate(PAYLOADS)] == PAYLOADS


def test_flat_orders_decode_by_the_same_rules_as_nested_ones(spark):
    swaps = [('"x"', "7"), ('"x"', "[1]"), ('"x"', "NaN"), ('"x"', '" "'), ('"x"', '"a: 5"'), ('"x"', '"\\u00e9\\""'), ("item", "\\u0069tem"),
             ("null", "true"), ('"t"', "null"), ("2.5", "-0.0"), ("2.5", "0"), ("2.5", "1e999"), ("2.5", "NaN"), ("2.5", '"2.5"'),
             ("2.5", "0.1e-3"), ("2.5", "12345678901234567890.125"), ("2.5", '2.5, "amount": "y"'), (": 1,", ': 1, "order_id": 1.5,'),
             (": 1,", ': "1",'), (": 1,", ": -0,"), ('"user-01"', "false"), ('"user-01"', '""'), ("2.5", "02.5"), ('"c"', '"c" "d"')]
    flat = [GOOD.replace(*swap) for swap in swaps]
    nested = [text[:-1] + ', "more": {"a": {}}}' for text in flat]
    found = _decoded(spark, flat + nested)
    rows = [repr([getattr(found[i], name) for name in ("decoded", *schemas.ORDER_COLUMNS)]) for i in range(len(flat) * 2)]
    assert rows[:len(flat)] == rows[len(flat):]
    assert sum(found[i].decoded for i in range(len(flat))) == 17


def test_code_generated_for_routing_is_short_enough_to_be_compiled(spark):
    """The JVM leaves methods of more than 8,000 bytes uncompiled."""
    log = spark.createDataFrame([(b"user-01", GOOD.encode(), "orders", 0, 0, datetime(2025, 3, 3))], schemas.LOG_RECORD)
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        route_orders(decode_orders(log)).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", shown.getvalue())]
    assert sizes and max(sizes) < 8000


def test_text_fields_are_taken_only_from_strings(spark):
    items = {"NaN": None, "7": None, "true": None, "null": None, '{"item": "a"}': None, '"7"': "7", '"NaN"': "NaN", '" "': " "}
    found = _decoded(spark, [GOOD.replace('"x"', item) for item in items])
    assert [found[i].item for i in range(len(items))] == list(items.values())


def test_misspelled_and_quoted_amounts_can_be_repaired(spark):
    amounts = {'"Amount": 3.5': 3.5, '"Amount": "3.5"': 3.5, '"amount": "-1e2"': -100.0, '"amount": " 3"': None, '"amount": "NaN"': None,
               '"amount": null, "Amount": 3': None, '"amount": "03"': None, '"Amount": NaN': "NaN", '"AMOUNT": 1': None}
    found = _decoded(spark, [GOOD.replace('"amount": 2.5', amount) for amount in amounts], repair_amounts=True)
    assert ["NaN" if found[i].amount != found[i].amount else found[i].amount for i in range(len(amounts))] == list(amounts.values())


def test_huge_amounts_do_not_stop_a_sum(spark):
    rows = spark.createDataFrame([("a", 1e300), ("a", 1.0), ("b", 0.1), ("b", 0.2), ("c", 1e17)], "k string, x double")
    assert dict(map(tuple, rows.groupBy("k").agg(exact_money_sum("x")).collect())) == {"a": 1e300, "b": 0.3, "c": 1e17}


def test_a_commit_half_a_second_too_old_is_stale(spark):
    subscriptions = spark.createDataFrame([("g", "t"), ("h", "t")], "group_id string, topic string")
    commits = spark.createDataFrame(
        [("g", "t", datetime(2025, 3, 3, 0, 0, 0)), ("h", "t", datetime(2025, 3, 3, 0, 0, 1))], "group_id string, topic string, committed_at timestamp")
    found = stale_consumer_groups(subscriptions, commits, F.lit("2025-03-03 01:00:00.5").cast("timestamp")).collect()
    assert [r.group_id for r in found] == ["g"]
