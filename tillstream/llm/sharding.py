"""Shards of bounded size by extendible hashing.

A directory maps hash prefixes to shards.  A bucket that is too large splits on its next hash bit,
all others stay as they are, until every shard fits the byte limit.  Splits are worked out on byte
sums per prefix, ``STEP_BITS`` bits at a time, and only documents of buckets that are still too large
take part in the next step.  Everything is a built-in SQL function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.plans.workspace import new_run_folder

HASH_BITS = 60
STEP_BITS = 12


def _directory(sizes: DataFrame, start: int, max_bytes: int) -> DataFrame:
    """Where each hash prefix of ``start + STEP_BITS`` bits belongs.

    Returns cell, depth, bucket (the prefix of ``depth`` bits), shard_bytes, shard_docs, and open: the
    bucket is still too large, and its documents differ in later bits.
    """
    end = start + STEP_BITS
    cells = sizes.groupBy(F.expr(f"shiftright(hash, {HASH_BITS - end})").alias("cell")).agg(
        F.sum("n_bytes").alias("bytes"), F.count(F.lit(1)).alias("docs"), F.min("hash").alias("low"), F.max("hash").alias("high")
    )
    prefixes = cells.withColumn("depth", F.explode(F.sequence(F.lit(start), F.lit(end)))).withColumn(
        "bucket", F.expr(f"shiftright(cell, {end} - depth)")
    )
    buckets = prefixes.groupBy("depth", "bucket").agg(
        F.sum("bytes").alias("shard_bytes"), F.sum("docs").alias("shard_docs"), (F.min("low") < F.max("high")).alias("divisible")
    )
    fits = (F.col("shard_bytes") <= max_bytes) | ~F.col("divisible")
    return (
        prefixes.select("cell", "depth", "bucket").join(buckets, ["depth", "bucket"]).where(fits | (F.col("depth") == end))
        .groupBy("cell").agg(F.min(F.struct("depth", "bucket", "shard_bytes", "shard_docs", (~fits).alias("open"))).alias("found"))
        .select("cell", "found.*")
    )


def shard_documents(
    spark: SparkSession, docs: DataFrame, *, max_bytes: int, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Assign every document to a shard of at most ``max_bytes`` bytes of text.

    Returns one row per row of ``docs``: doc_id, n_bytes (UTF-8), shard_id (the hash prefix in 0s and
    1s; empty if all documents fit one shard), shard_bytes and shard_docs.

    A null text has 0 bytes.  A shard passes the limit only where it cannot be split: one document
    longer than the limit, or rows that repeat one doc_id (null ids count as one id).  An empty table
    gives an empty result; other columns are ignored.
    """
    folder = new_run_folder(spark, "shards")
    docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
    ).withColumn("hash", F.expr(f"shiftrightunsigned(xxhash64(doc_id), {64 - HASH_BITS})")).write.parquet(f"{folder}/sizes")
    rest, done = spark.read.parquet(f"{folder}/sizes"), []
    for start in range(0, HASH_BITS, STEP_BITS):
        path = f"{folder}/directory-{start}"
        _directory(rest, start, max_bytes).write.parquet(path)
        directory = spark.read.parquet(path)
        placed = rest.withColumn("cell", F.expr(f"shiftright(hash, {HASH_BITS - start - STEP_BITS})")).join(directory, "cell")
        done.append(placed.where("not open").select(
            "doc_id", "n_bytes", F.expr("right(lpad(bin(bucket), greatest(depth, 1), '0'), depth)").alias("shard_id"), "shard_bytes", "shard_docs"
        ))
        if directory.where("open").isEmpty():
            break
        rest = placed.where("open").select("doc_id", "n_bytes", "hash")
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def write_shards(docs: DataFrame, shards: DataFrame, path: str, *, id_col: str = "doc_id") -> None:
    """Write documents as Parquet with one folder per shard, each by one task.

    ``shards`` is the result of ``shard_documents``; rows without an id are not in any folder.
    """
    where = shards.select(F.col("doc_id").alias(id_col), F.concat(F.lit("b"), "shard_id").alias("shard")).distinct()
    docs.join(where, id_col).repartition("shard").write.partitionBy("shard").parquet(path)
