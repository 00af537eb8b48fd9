"""Column functions against plain Python, on values chosen to hit the edges."""

import math
import random
import struct
import time
from datetime import datetime, timezone

from pyspark.sql.types import DoubleType, StructField, StructType

from tillstream.functions import (
    decimal_text,
    discounted,
    epoch_millis,
    iso_utc_text,
    key_text,
    round_cents,
    window_start_ms,
    with_discounted,
    with_round_cents,
)


def _doubles():
    rng = random.Random(7)
    values = [0.0, -0.0, 0.005, 0.015, 0.025, 2.675, 1.005, -2.675, 0.125, 0.375, -0.125, 1e-300, -1e-300,
              5e-324, 1.7976931348623157e308, -1e308, 2.0**45, 2.0**45 + 7 / 128, 2.0**46 - 1 / 128,
              2.0**52 + 1, 2.0**53, 123456789.125, 50.0, 49.995, 4.05, 3.375 * 0.9]
    values += [rng.uniform(-1000, 1000) for _ in range(3000)]
    values += [round(rng.uniform(0, 600), 2) * (1 - d) for d in (0.1, 0.2) for _ in range(3000)]
    values += [rng.uniform(-1e15, 1e15) for _ in range(500)]
    values += [struct.unpack("d", struct.pack("Q", rng.getrandbits(63)))[0] for _ in range(500)]
    values += [k / 1000 for k in range(-2000, 2000)]
    return [v for v in values if not math.isnan(v)]


def test_round_cents_matches_python_round(spark):
    values = _doubles()
    df = spark.createDataFrame([(v,) for v in values] + [(None,), (float("nan"),), (float("inf"),), (float("-inf"),)],
                               StructType([StructField("x", DoubleType())]))
    rows = with_round_cents(df, "x", "staged").select("x", round_cents("x").alias("r"), "staged").collect()
    bad = []
    for r in rows:
        assert r.r == r.staged or (r.r != r.r and r.staged != r.staged) or (r.r is None and r.staged is None), r
        if r.x is None:
            assert r.r is None
        elif math.isnan(r.x):
            assert math.isnan(r.r)
        elif math.isinf(r.x):
            assert r.r == r.x
        elif r.r != round(r.x, 2):
            bad.append((r.x, r.r, round(r.x, 2)))
    assert not bad, bad[:10]


def test_discounted_uses_one_minus_discount_first(spark):
    df = spark.createDataFrame([(a, d) for a in (4.5, 5.5, 2.75, 3.25, 3.75, 6.0, 0.004, 965576.17) for d in (0.0, 0.1, 0.2, 0.3)], "a double, d double")
    for r in with_discounted(df, "a", "d", "staged").select("a", "d", discounted("a", "d").alias("n"), "staged").collect():
        assert r.n == round(r.a * (1 - r.d), 2) == r.staged


def test_decimal_text_is_shortest_repr(spark):
    values = [-1.0, 0.0, -0.0, -12.6, -96.0, 1e7, -1e7, 123456789.5, 1e15, 1e16, 1.5e-5, -0.0005, 0.001, 1e-4,
              2.5e-7, 1.2345e22, -3.0e300, 0.1, 1 / 3, -2e23, 2.0e-3, 1.0e23, 8.41e21, 1.7976931348623157e308]
    draw = random.Random(4)
    drawn = [draw.choice([-1, 1]) * draw.random() * 10.0 ** draw.randint(-30, 30) for _ in range(400)]
    drawn += [float(f"{draw.randint(1, 99)}e{draw.randint(-40, 40)}") for _ in range(400)]
    df = spark.createDataFrame([(v,) for v in values] + [(float("nan"),)], "x double")
    for r in df.select("x", decimal_text("x").alias("t")).collect():
        want = "NaN" if math.isnan(r.x) else repr(r.x)
        assert r.t == want, (r.x, r.t, want)
    df = spark.createDataFrame([(v,) for v in drawn], "x double")
    for r in df.select("x", decimal_text("x").alias("t")).collect():  # several texts can be equally short
        assert float(r.t) == r.x and len(r.t) == len(repr(r.x)), (r.x, r.t)


def test_time_text_ignores_session_zone(spark):
    stamps = [datetime(2025, 3, 5, 14, 2, 11, 999999, tzinfo=timezone.utc), datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=timezone.utc),
              datetime(2024, 2, 29, 0, 0, 0, tzinfo=timezone.utc), datetime(2025, 3, 9, 10, 30, 0, 1000, tzinfo=timezone.utc)]
    df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r.t for r in df.select(iso_utc_text("ts").alias("t")).collect()]
            assert got == [time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime(math.floor(s.timestamp()))) for s in stamps]
            ms = [r.m for r in df.select(epoch_millis("ts").alias("m")).collect()]
            assert ms == [math.floor(s.timestamp() * 1000 + 1e-7) if s.microsecond % 1000 == 0 else math.floor(s.timestamp() * 1000) for s in stamps]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_window_start_is_epoch_aligned(spark):
    df = spark.createDataFrame([(datetime(2025, 3, 3, 0, 0, 59, 999000, tzinfo=timezone.utc),), (datetime(2025, 3, 3, 0, 1, 0, tzinfo=timezone.utc),)], "ts timestamp")
    starts = [r.s for r in df.select(window_start_ms("ts", 60_000).alias("s")).collect()]
    base = int(datetime(2025, 3, 3, tzinfo=timezone.utc).timestamp() * 1000)
    assert starts == [base, base + 60_000]


def test_key_text(spark):
    # Made-up message keys, including bytes that are not UTF-8.
    df = spark.createDataFrame([(b"user-07",), (b"",), (None,), (b"\xff\xfeuser-1",), ("café".encode(),)], "k binary")
    assert [r.t for r in df.select(key_text("k").alias("t")).collect()] == ["user-07", None, None, None, "café"]
