"""Exact de-duplication with streaming state.

Documents arrive as a log of digests.  A streaming aggregation keeps one entry per digest on disk
(RocksDB, no expiry): the stable id of the document that stays, the file that holds its content,
and the number of copies.  A digest that was seen more than once is a hit, and the full texts of
hits are compared before any of them is called a copy.  Everything is a built-in SQL function.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.membership import among
from tillstream.plans.workspace import new_run_folder

# State lives on disk.  All stores of an executor share one small bound of memory, without preallocated files,
# and are closed soon after the stream has stopped, however many partitions there are.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "128",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "2",
    "spark.sql.streaming.stateStore.maintenanceInterval": "5s",
}


def text_digest(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes, in lower-case hex."""
    return F.sha2(text.cast("binary"), 256)


def update_digest_state(
    spark: SparkSession, arrivals: str, state: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Bring the stored state up to date with the digest files that have arrived.

    Reads the folder ``arrivals`` (digest, doc_id, content_file) as a stream, continues from
    ``checkpoint``, and appends the changed entries of each batch below ``state``.  Returns the newest
    entry of every digest: digest, keep_id (largest doc_id), content_file and group_size.  A batch
    that is run again after a failure rewrites its own folder.
    """
    session = spark.newSession()
    for key in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        session.conf.set(key, spark.conf.get(key))
    for key, value in STATE_SETTINGS.items():
        session.conf.set(key, value)
    reader = session.readStream.schema("digest string, doc_id long, content_file string")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    entries = reader.parquet(arrivals).groupBy("digest").agg(
        _newest(), F.count(F.lit(1)).alias("group_size")
    ).select("digest", F.col("newest.doc_id").alias("keep_id"), F.col("newest.content_file").alias("content_file"), "group_size")
    query = (
        entries.writeStream.outputMode("update").option("checkpointLocation", checkpoint).trigger(availableNow=True)
        .foreachBatch(lambda changed, batch: changed.write.mode("overwrite").parquet(f"{state}/batch={batch}"))
        .start()
    )
    query.awaitTermination()
    written = spark.read.schema("digest string, keep_id long, content_file string, group_size long, batch long").parquet(state)
    return written.groupBy("digest").agg(F.max_by(F.struct("keep_id", "content_file", "group_size"), "batch").alias("entry")).select("digest", "entry.*")


def exact_duplicates(
    spark: SparkSession, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    digest: Callable[[Column], Column] = text_digest, files_per_batch: int | None = None,
) -> DataFrame:
    """Group documents with equal texts; the one with the largest doc_id stays.

    Returns one row per row of ``docs``: doc_id, digest, keep_id (the document that stays), group_size,
    kept and content_file (the file that holds the text that stays; empty if unknown).

    A null text counts as empty, so all null and empty texts form one group.  Rows that repeat a
    doc_id are counted as copies; where they repeat the id that stays, each of them is kept.  A null
    doc_id stays only if no equal text has an id.  An empty table gives an empty result; other
    columns are ignored.  ``digest`` may be a weaker function: texts that share a digest but differ in
    a byte are still told apart.
    """
    folder = new_run_folder(spark, "exact-duplicates")
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.input_file_name().alias("content_file"),
    ).withColumn("digest", digest(F.col("text")))
    texts.select("digest", "doc_id", "content_file").write.parquet(f"{folder}/arrivals")
    arrived = spark.read.parquet(f"{folder}/arrivals")
    update_digest_state(spark, f"{folder}/arrivals", f"{folder}/state", f"{folder}/checkpoint", files_per_batch).write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")

    hits = among(texts, entries.where("group_size > 1").select("digest"), "digest")
    different = hits.select("digest", "text").distinct().groupBy("digest").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("digest")
    different.write.parquet(f"{folder}/different")
    different = spark.read.parquet(f"{folder}/different")

    if different.isEmpty():
        placed = arrived.select("digest", "doc_id").join(entries, "digest")
    else:
        clashing = texts.join(different, "digest", "left_semi")
        by_text = clashing.groupBy("digest", "text").agg(_newest(), F.count(F.lit(1)).alias("group_size"))
        placed = arrived.select("digest", "doc_id").join(different, "digest", "left_anti").join(entries, "digest").unionByName(
            clashing.select("digest", "text", "doc_id").join(by_text, ["digest", "text"]).select(
                "digest", "doc_id", F.col("newest.doc_id").alias("keep_id"), F.col("newest.content_file").alias("content_file"), "group_size"
            )
        )
    return placed.select("doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "content_file")


def _newest() -> Column:
    return F.max(F.struct("doc_id", "content_file")).alias("newest")
