"""Exact percentiles of large groups.

A group's values are counted by value first.  Its buckets of near-equal values, a few thousand at most, then
tell in which bucket each percentile lies, and only that bucket's values are put in order.  So no task holds
all values of a hot group, and nothing is estimated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS_PER_DOUBLING = 64


def exact_percentiles(df: DataFrame, keys: list[str], value: str, percents: dict[str, int]) -> DataFrame:
    """Per group, for each output name: the smallest value that at least that percentage of the values don't exceed.

    ``keys`` must not be null; rows with a null ``value`` are left out, and so are groups without any other.
    """
    place = F.signum(value) * F.log2(1 + F.abs(F.col(value).cast("double"))) * BUCKETS_PER_DOUBLING
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_bucket", F.floor(place))
    group = Window.partitionBy(*keys)
    buckets = counted.groupBy(*keys, "_bucket").agg(F.sum("_n").alias("_size")).select(
        *keys, "_bucket", "_size", F.sum("_size").over(group).alias("_all"),
        F.sum("_size").over(group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)).alias("_upto"))
    ranks = [F.struct(F.lit(name).alias("name"), F.expr(f"(_all * {percent} + 99) div 100").alias("rank")) for name, percent in percents.items()]
    wanted = buckets.select(*keys, "_bucket", "_size", (F.col("_upto") - F.col("_size")).alias("_before"), F.inline(F.array(*ranks))).select(
        *keys, "_bucket", "_size", "name", (F.col("rank") - F.col("_before")).alias("_rank")).where("_rank between 1 and _size")
    in_order = Window.partitionBy(*keys, "_bucket", "name").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    reached = counted.join(wanted, [*keys, "_bucket"]).withColumn("_upto", F.sum("_n").over(in_order)).where("_upto >= _rank")
    return reached.groupBy(*keys).agg(*[F.min(F.when(F.col("name") == name, F.col(value))).alias(name) for name in percents])
