"""A Merkle manifest of a table: one root digest for all rows, and a proof for each.

Every row is a leaf.  The leaves of a group (a source of documents), in the order of their ids, form a
tree in which up to three neighbours share a parent; the groups' tops, in the order of the groups' names,
form one more such tree.  Its top, the root, changes when any row changes, and a row is checked against it
with the siblings on its path alone.

Leaves are dealt out in superblocks of neighbours, 3**7 by default, so that no task holds a whole group.  On the way up
every superblock sends on its top only.  On the way down each superblock is cogrouped with the nodes that
its rows need from outside it; one call then reduces the superblock again, joins inner and outer siblings
to proofs and folds the presented rows.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from tillstream.operators.joins import lookup_join
from tillstream.plans.workspace import new_run_folder

FANOUT = 3

_NODES = "tree string, position long, size long, node string"
_PATHS = "tree string, position long, top string, before array<string>, after array<string>"


def leaf_digest(fields: list[Column]) -> Column:
    """SHA-256 of the fields one after another: each ``-`` if null, else its UTF-8 length, ``:`` and its text."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digest(nodes: str) -> str:
    return sha256(nodes.encode()).hexdigest()


def _reduce(nodes: list[str], size: int, height: int) -> list[list[str]]:
    """The levels of one superblock of a tree of ``size`` nodes, from its nodes up to its top.

    A superblock that is its whole tree ends with the first single node; in a larger tree every
    superblock, the last and shorter one too, is ``height`` levels high.
    """
    levels = [nodes]
    while len(levels) <= height if size > FANOUT**height else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_digest("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return levels


def _siblings(levels: list[list[str]], at: int) -> tuple[list[str], list[str]]:
    """Per level, what stands before and after the path's node in its run."""
    before, after = [], []
    for nodes in levels[:-1]:
        run = at - at % FANOUT
        before.append("".join(nodes[run:at]))
        after.append("".join(nodes[at + 1 : run + FANOUT]))
        at //= FANOUT
    return before, after


def _fold(node: str, before: list[str], after: list[str]) -> str:
    for left, right in zip(before, after):
        node = _digest(left + node + right)
    return node


def _block_tops(height: int):
    def reduce(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        size = int(block["size"].iloc[0])
        top = _reduce(block.sort_values("position")["node"].tolist(), size, height)[-1][0]
        return pd.DataFrame({"tree": [key[0]], "position": [key[1]], "size": [-(-size // FANOUT**height)], "node": [top]})

    return reduce


def _joined_paths(block: pd.DataFrame, outer: pd.DataFrame, height: int) -> list[tuple[list[str], list[str]]]:
    """For each row of a superblock, in order, the siblings inside it and those outside, as one path."""
    levels = _reduce(block["node"].tolist(), int(block["size"].iloc[0]), height)
    before, after = list(outer["before"].iloc[0]), list(outer["after"].iloc[0])
    inner = [_siblings(levels, at) for at in range(len(block))]
    return [(b + before, a + after) for b, a in inner]


def _node_paths(height: int):
    def join(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        before, after = zip(*_joined_paths(block, outer, height))
        return pd.DataFrame({
            "tree": block["tree"], "position": block["position"], "top": outer["top"].iloc[0], "before": before, "after": after})

    return join


def _row_proofs(height: int, root: str):
    def prove(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        paths = _joined_paths(block, outer, height)
        folded = [_fold(node, *path) for node, path in zip(block["presented"], paths)]
        return pd.DataFrame({
            "id": block["id"], "position": block["position"], "leaf": block["node"], "subroot": outer["top"].iloc[0],
            "root": root, "proof": ["".join(b + a for b, a in zip(*path)) for path in paths],
            "folded_root": folded, "verified": [node == root for node in folded]})

    return prove


def _with_positions(spark: SparkSession, nodes: DataFrame, folder: str, order: list[str]) -> DataFrame:
    """Add each node's ``position`` in its tree and the tree's ``size``.

    The nodes are written in range-partitioned order with the number that each has in its partition.
    Counts per partition and tree, far fewer than the nodes, turn those into positions.
    """
    nodes.write.parquet(f"{folder}/nodes")
    ordered = spark.read.parquet(f"{folder}/nodes").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.withColumn("number", F.monotonically_increasing_id()).write.parquet(f"{folder}/ordered")
    numbered = spark.read.parquet(f"{folder}/ordered").withColumn("part", F.shiftright("number", 33))
    in_tree = Window.partitionBy("tree")
    earlier = in_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    segments = numbered.groupBy("part", "tree").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "part", "tree", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(in_tree).alias("size"))
    placed = lookup_join(numbered, segments, ["part", "tree"], "inner")
    return placed.withColumn("position", F.col("number") + F.col("shift")).drop("number", "part", "shift")


def _blocks(nodes: DataFrame, height: int) -> GroupedData:
    return nodes.groupBy("tree", F.expr(f"position div {FANOUT**height}").alias("block"))


def _climb(spark: SparkSession, nodes: DataFrame, folder: str, height: int) -> list[DataFrame]:
    """The nodes, the tops of their superblocks, the tops of those, until every tree has one node."""
    tiers = [nodes]
    while len(tiers) == 1 or tiers[-1].where("size > 1").head(1):
        blocks = _blocks(tiers[-1].select("tree", "position", "size", "node"), height)
        blocks.applyInPandas(_block_tops(height), _NODES).write.parquet(f"{folder}/tier-{len(tiers)}")
        tiers.append(spark.read.parquet(f"{folder}/tier-{len(tiers)}"))
    return tiers


def _exchange(nodes: DataFrame, outer: DataFrame, height: int, finish, schema) -> DataFrame:
    """Cogroup every superblock of ``nodes`` with the path of its top."""
    return _blocks(nodes, height).cogroup(outer.groupBy("tree", F.col("position").alias("block"))).applyInPandas(finish, schema)


def merkle_manifest(
    spark: SparkSession, rows: DataFrame, fields: list[str], row_id: str = "doc_id", group: str = "source",
    presented: dict[str, Column] | None = None, height: int = 7,
) -> DataFrame:
    """Digests and proof of every row of ``rows``, and whether its presented form passes.

    ``fields`` are digested in this order.  ``presented`` gives, for some of them, the value found when the
    row is checked (by default the stored one); the presented row is folded with the stored siblings.  A task holds ``3**height`` rows.
    Returns ``row_id``, ``position`` in the group, ``leaf``, ``subroot`` of the group, ``root``, ``proof``
    (the siblings' digests, level by level, left to right), ``folded_root`` and ``verified``.

    Nulls in any field are digested as such; a null id comes first in its group and a null group first of
    all groups.  Repeated rows are leaves of their own, next to each other; equal ids are ordered by their
    digests.  Other columns are ignored, and an empty table gives no rows.
    """
    folder = new_run_folder(spark, "merkle")
    found = presented or {}
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("")).alias("tree"),
        F.col(row_id).alias("id"),
        leaf_digest([F.col(f) for f in fields]).alias("node"),
        leaf_digest([found.get(f, F.col(f)) for f in fields]).alias("presented"))
    groups = _climb(spark, _with_positions(spark, leaves, f"{folder}/rows", ["tree", "id", "node"]), f"{folder}/rows", height)

    subroots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    tops = _climb(spark, _with_positions(spark, subroots, f"{folder}/groups", ["tree", "name"]), f"{folder}/groups", height)
    top = tops[-1].first()
    root = top["node"] if top else ""

    none = F.array().cast("array<string>")
    outer = tops[-1].select("tree", "position", F.lit(None).cast("string").alias("top"), none.alias("before"), none.alias("after"))
    for tier in reversed(tops[:-1]):
        outer = _exchange(tier, outer, height, _node_paths(height), _PATHS)
    names = tops[0].select("position", "name", "node")
    outer = outer.join(names, "position").select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"), F.col("node").alias("top"), "before", "after")
    for tier in reversed(groups[1:-1]):
        outer = _exchange(tier, outer, height, _node_paths(height), _PATHS)
    schema = StructType(
        [StructField("id", rows.schema[row_id].dataType), StructField("position", LongType())]
        + [StructField(name, StringType()) for name in ("leaf", "subroot", "root", "proof", "folded_root")]
        + [StructField("verified", BooleanType())])
    return _exchange(groups[0], outer, height, _row_proofs(height, root), schema).withColumnRenamed("id", row_id)
