"""The order processor: read the orders log, decode, validate, enrich, and send each record to the
processed orders or to the dead letters, resumably.

Both outputs are topics of one log folder, written by Spark's file sink: a record holds the source
record's key, coordinates and time, and its value as JSON.  The sink lists the files of finished batches
only, so the jobs that read this folder as a stream see every record once, whatever was retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillstream import schemas
from tillstream.operators import orders
from tillstream.sources import json_codec
from tillstream.sources.tables import read_table_stream
from tillstream.streaming import outputs

PROCESSED_TOPIC = "processed-orders"
DEAD_LETTER_TOPIC = "orders-dlq"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, which spills to disk instead of holding it on the heap.

    It does not count its rows, for which it would look up every key once more.
    """
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


def without_replays(records: DataFrame, remember: str = "7 days") -> DataFrame:
    """Each record of a log stream once, also when a copy arrives in a later micro-batch.

    Coordinates are remembered for ``remember`` after a record's arrival, not after its own time, so late
    records are never dropped.  Set it to the log's retention: what the log no longer holds is not replayed.
    """
    arriving = records.withColumn("_arrived", F.current_timestamp()).withWatermark("_arrived", remember)
    return arriving.dropDuplicatesWithinWatermark(schemas.LOG_COORDINATES).drop("_arrived")


def dead_letter_log(routed: DataFrame) -> DataFrame:
    """The dead letters of routed records as log records, keyed by the original key."""
    return routed.where(F.col("outcome") == orders.DEAD_LETTER).select(
        "key", json_codec.encode_json(orders.dead_letter_fields()).alias("value"), "partition", "offset", "timestamp",
        F.lit(DEAD_LETTER_TOPIC).alias("topic"))


def output_log(routed: DataFrame, profiles: DataFrame, discounts: DataFrame) -> DataFrame:
    """The outgoing log record of every routed record: a processed order or a dead letter, by ``topic``."""
    return outgoing_records(enriched_records(routed, profiles, discounts))


def enriched_records(routed: DataFrame, profiles: DataFrame, discounts: DataFrame) -> DataFrame:
    """Every routed record with the fields of a processed order and those that a dead letter needs."""
    return orders.enrich_orders(routed, profiles, discounts, keep=("key_text", "outcome", "error_message"))


def outgoing_records(enriched: DataFrame) -> DataFrame:
    """The outgoing log record of every one of :func:`enriched_records`."""
    processed = F.col("outcome") == orders.PROCESSED
    value = F.when(processed, json_codec.encode_json(schemas.PROCESSED_COLUMNS)).otherwise(
        json_codec.encode_json(orders.dead_letter_fields()))
    return enriched.select(
        "key", value.alias("value"), "partition", "offset", "timestamp",
        F.when(processed, F.lit(PROCESSED_TOPIC)).otherwise(F.lit(DEAD_LETTER_TOPIC)).alias("topic"))


def start_order_processor(
    spark: SparkSession,
    log_folder: str,
    profiles: DataFrame,
    discounts: DataFrame,
    out_folder: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the processor over the log files in ``log_folder``.

    ``profiles`` is the current profile table (``user_id``, ``name``, ``tier``).  Spark reads its files as
    listed at the start of a run: to pick up new profiles, run with ``available_now`` on a schedule, or
    restart the stream.
    """
    use_rocksdb_state(spark)
    # Both topics are written side by side, so no task sorts its records by topic first.
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", 2)
    # Old coordinates are forgotten along with the next records, not in a batch of its own that reads the whole state.
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    log = without_replays(read_table_stream(spark, log_folder, "order_log", max_files_per_trigger))
    routed = orders.route_orders(json_codec.decode_orders(log))
    writer = (
        output_log(routed, profiles, discounts).writeStream.format("parquet").partitionBy("topic")
        .option("path", out_folder).option("checkpointLocation", checkpoint)
    )
    return outputs.start(writer, available_now)


def read_topic(spark: SparkSession, out_folder: str, topic: str) -> DataFrame:
    """The records of one output topic, once each."""
    return spark.read.schema(schemas.LOG_RECORD).parquet(out_folder).where(F.col("topic") == topic)


def read_topic_stream(spark: SparkSession, out_folder: str, topic: str) -> DataFrame:
    """The records of one output topic as a stream.

    Each micro-batch holds whole batches of the processor, so a customer's orders arrive in log order.
    """
    return spark.readStream.schema(schemas.LOG_RECORD).parquet(out_folder).where(F.col("topic") == topic)


def decode_values(records: DataFrame, schema: StructType) -> DataFrame:
    """Records with their JSON value as typed columns, besides source coordinates and time."""
    parsed = F.from_json(F.col("value").cast("string"), schema, {"allowNonNumericNumbers": "true"})
    return records.select("partition", "offset", "timestamp", parsed.alias("o")).select("partition", "offset", "timestamp", "o.*")


def read_processed(spark: SparkSession, out_folder: str) -> DataFrame:
    """The processed orders in their 13 fields, with the coordinates and time of their source."""
    return decode_values(read_topic(spark, out_folder, PROCESSED_TOPIC), schemas.PROCESSED_ORDER)


def read_dead_letters(spark: SparkSession, out_folder: str) -> DataFrame:
    """The dead letters in their seven fields."""
    return decode_values(read_topic(spark, out_folder, DEAD_LETTER_TOPIC), schemas.DEAD_LETTER).select(*schemas.DEAD_LETTER.fieldNames())


def read_counters(spark: SparkSession, out_folder: str) -> DataFrame:
    """Records produced, processed and dead-lettered so far."""
    topic = F.col("topic")
    return spark.read.schema(schemas.LOG_RECORD).parquet(out_folder).agg(
        F.count(F.lit(1)).alias("produced"),
        F.count_if(topic == PROCESSED_TOPIC).alias("processed"),
        F.count_if(topic == DEAD_LETTER_TOPIC).alias("dead_lettered"))
