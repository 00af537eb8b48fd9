"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _stars(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Point neighbours of each node at the smallest node around it.

    Large stars (``both_ways``) move the larger neighbours of every node, small stars the
    smaller neighbours and the node itself.  Each node's minimum is a map-side combined
    aggregate joined back to the edges, so a node with very many edges never meets in one task.
    """
    out = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    if both_ways:
        out = out.unionByName(out.select(F.col("near").alias("node"), F.col("node").alias("near")))
    lowest = out.groupBy("node").agg(F.min("near").alias("lowest"))
    joined = out.join(lowest, "node").withColumn("root", F.least("node", "lowest"))
    if both_ways:
        moved = joined.where("near > node").select(F.col("near").alias("a"), F.col("root").alias("b"))
    else:
        moved = joined.select(F.col("near").alias("a"), F.col("root").alias("b")).unionByName(
            lowest.select(F.col("node").alias("a"), F.col("lowest").alias("b"))
        )
    return moved.where("a <> b").distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node either leads others or points at one leader."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("leaders"), F.lit(False).alias("leads")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("leaders"), F.lit(True).alias("leads"))
    )
    return ends.groupBy("node").agg(F.sum("leaders").alias("leaders"), F.max("leads").alias("leads")).where(
        "leaders > 1 or (leaders = 1 and leads)"
    ).isEmpty()


def connected_components(spark: SparkSession, edges: DataFrame, folder: str) -> DataFrame:
    """The smallest node reachable from every node that has an edge: (node, component).

    ``edges`` has columns a and b of one orderable type; self-edges and repeats are harmless.
    Every contraction is written below ``folder``, which cuts the lineage, and the loop ends when
    one leaves only stars.  Without edges the result is empty.
    """
    step = 0
    current = edges.select("a", "b").where("a <> b").distinct()
    while True:
        path = f"{folder}/step-{step}"
        _stars(_stars(current, True), False).write.parquet(path)
        current = spark.read.parquet(path)
        if _settled(current):
            current.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            ).write.parquet(f"{folder}/components")
            return spark.read.parquet(f"{folder}/components")
        step += 1
