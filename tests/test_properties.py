"""Properties over generated values: exact rounding always equals Python's round."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import DoubleType, StructField, StructType

from tillstream.functions import with_round_cents

SCHEMA = StructType([StructField("x", DoubleType())])


@settings(max_examples=8, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=400))
def test_round_cents_equals_python_round(spark, values):
    df = spark.createDataFrame([(v,) for v in values], SCHEMA)
    for r in with_round_cents(df, "x", "r").collect():
        want = round(r.x, 2)
        assert r.r == want and math.copysign(1.0, r.r) == math.copysign(1.0, want), (r.x, r.r, want)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.decimals(min_value=-10**6, max_value=10**6, places=3, allow_nan=False), min_size=1, max_size=400))
def test_round_cents_on_three_place_prices(spark, values):
    floats = [float(v) for v in values]
    df = spark.createDataFrame([(v,) for v in floats], SCHEMA)
    assert [r.r for r in with_round_cents(df, "x", "r").collect()] == [round(v, 2) for v in floats]
