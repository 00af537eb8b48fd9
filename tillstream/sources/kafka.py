"""Reading and writing a live keyed log through Spark's Kafka source and sink.

The Kafka source already yields the log-record columns every job here reads (``key``,
``value``, ``topic``, ``partition``, ``offset``, ``timestamp``), so its DataFrame can stand in
for an ``order_log`` table or a folder of log files.  The source needs the
``spark-sql-kafka`` package on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream import schemas


def _options(reader, bootstrap_servers: str, topic: str, starting_offsets: str, extra: dict | None):
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in (extra or {}).items():
        reader = reader.option(k, v)
    return reader


def read_topic(
    spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest",
    options: dict | None = None,
) -> DataFrame:
    """The records of ``topic`` from ``starting_offsets`` to the current end, as a batch."""
    df = _options(spark.read, bootstrap_servers, topic, starting_offsets, options).load()
    return df.select(*schemas.LOG_RECORD.fieldNames())


def read_topic_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None, options: dict | None = None,
) -> DataFrame:
    """The records of ``topic`` as a stream, from ``starting_offsets`` on first start and from
    the checkpoint afterwards; ``max_offsets_per_trigger`` bounds each micro-batch."""
    extra = dict(options or {})
    if max_offsets_per_trigger:
        extra["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    df = _options(spark.readStream, bootstrap_servers, topic, starting_offsets, extra).load()
    return df.select(*schemas.LOG_RECORD.fieldNames())


def write_records(records: DataFrame, bootstrap_servers: str, options: dict | None = None) -> None:
    """Send records (``topic``, ``key``, ``value``) to their topics."""
    writer = records.select("topic", "key", "value").write.format("kafka")
    writer.option("kafka.bootstrap.servers", bootstrap_servers).options(**(options or {})).save()
