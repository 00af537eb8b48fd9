"""Each query's plain-SQL statement, run in DuckDB, returns what its Spark job returns."""

import math
import os
from collections import Counter
from datetime import datetime, timezone

import duckdb
import pytest

from tests.brute_force import micros
from tillstream.plans import jobs, sql

TABLES = ["order_log", "profile_log", "offset_commits", "tier_discounts", "group_subscriptions", "events"]


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v + 0.0
    if isinstance(v, datetime):
        return micros(v if v.tzinfo else v.replace(tzinfo=timezone.utc))
    return v


def bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module", params=["raw-first", "narrow"])
def dedup_mode(request, spark):
    """Both places where replayed copies can be removed must give the same rows."""
    spark.conf.set("tillstream.dedup.narrow", "true" if request.param == "narrow" else "false")
    yield request.param
    spark.conf.unset("tillstream.dedup.narrow")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sql.available())
def test_sql_matches_job(spark, dedup_mode, folder, duck, name):
    want = duck.sql(sql.sql_text(name)).fetchall()
    got = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    assert bag(got) == bag(want)
