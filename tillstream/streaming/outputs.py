"""Replay-safe outputs of micro-batches that Spark's file sink cannot write.

A micro-batch writes its rows to ``<root>/batch_id=<id>``, replacing that folder, so a batch that runs
again after a failure leaves the output unchanged.  There are two kinds: an appended output is the union
of all folders; a stored table is written anew by every batch from the version before it, so that reading
it means reading one folder.  Folders of older versions can be deleted at any time but the last two.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

BATCH_ID = "batch_id"


def write_batch(df: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt; returns them read back."""
    df.write.mode("overwrite").parquet(f"{root}/{BATCH_ID}={batch_id}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{root}/{BATCH_ID}={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All rows of an appended output with their ``batch_id``; none if no batch has run yet."""
    columns = StructType([*schema.fields, StructField(BATCH_ID, LongType())])
    try:
        return spark.read.schema(columns).parquet(root)
    except AnalysisException:
        return spark.createDataFrame([], columns)


def version_before(spark: SparkSession, root: str, batch_id: int, schema: StructType) -> DataFrame:
    """The stored table as the batch before ``batch_id`` left it; empty before the first."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{BATCH_ID}={batch_id - 1}")


def read_newest(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The stored table in its newest version."""
    versions = read_batches(spark, root, schema)
    newest = versions.agg(F.max(BATCH_ID)).first()[0]
    return versions.where(F.col(BATCH_ID) == F.lit(newest)).drop(BATCH_ID)


def upsert(stored: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """``stored`` with the rows of ``changes`` in place of those with the same keys; nulls are equal."""
    both = stored.withColumn("_new", F.lit(0)).unionByName(changes.withColumn("_new", F.lit(1)))
    rest = [c for c in stored.columns if c not in keys]
    newest = both.groupBy(*keys).agg(F.max_by(F.struct(*rest), "_new").alias("_row"))
    return newest.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in stored.columns])


def start(writer, available_now: bool) -> StreamingQuery:
    """Start a stream that takes what has arrived and stops, or one that keeps running."""
    return writer.trigger(**({"availableNow": True} if available_now else {"processingTime": "10 seconds"})).start()


def run_until_caught_up(*queries: StreamingQuery) -> None:
    """Wait for ``availableNow`` queries to finish, and surface their failures."""
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"streaming query failed: {query.exception()}")
