"""Keyed logs as DataFrames: records with their coordinates (topic, partition, offset).

A replayed record appears again with the same coordinates; those rows are one record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream import schemas


def distinct_records(log: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per record: replayed copies collapse to one.

    Rows with the same coordinates are exact copies, so grouping on every column gives one
    row per coordinates.  Grouping without aggregate buffers keeps the plan a hash
    aggregate (``dropDuplicates`` on a subset would carry the other text columns through
    ``first()`` and fall back to a sort-based aggregate).  The shuffle is hash-partitioned
    on the coordinates, which are unique per record, so it spreads evenly whatever the key
    distribution; copies are rare, so the grouping runs after the shuffle, on all of its
    partitions, rather than as a map-side pre-aggregation that would remove almost nothing.
    A task holds all of its rows, so give large logs a number of ``tasks`` that grows with them.
    """
    coordinates = [c for c in schemas.LOG_COORDINATES if c in log.columns]
    return log.repartition(*([tasks] if tasks else []), *coordinates).distinct()


def scan_log(log: DataFrame, tasks: int | None = None) -> DataFrame:
    """The log from its earliest offset: every record once, bytes as stored."""
    return distinct_records(log, tasks).select(*schemas.LOG_RECORD.fieldNames())


def scan_log_stream(spark, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The log files of ``folder`` as a stream, from the earliest file, with the declared schema.

    Replayed copies travel as they are; they collapse when the output is read back through
    :func:`scan_log`, which keeps the stream free of an ever-growing de-duplication state.
    """
    from tillstream.sources.tables import read_table_stream

    return read_table_stream(spark, folder, "order_log", max_files_per_trigger)


def retained(log: DataFrame, as_of: Column | str, horizon: str, time_column: str = "timestamp") -> DataFrame:
    """Records whose time is at or after ``as_of - horizon`` (time-based log retention).

    ``horizon`` is an interval literal such as ``'7 days'``.  Records after ``as_of`` stay.
    """
    as_of_col = F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else as_of
    cutoff = as_of_col - F.expr(f"INTERVAL {horizon}")
    return log.filter(F.col(time_column) >= cutoff)


def offset_bounds(log: DataFrame) -> DataFrame:
    """Low offset and high offset (last + 1) per topic and partition.

    Reads only the coordinate columns; copies and gaps change nothing, so no de-duplication
    is needed and the aggregate is combined map-side before a tiny shuffle.
    """
    return log.groupBy("topic", "partition").agg(
        F.min("offset").alias("low_offset"),
        (F.max("offset") + 1).alias("high_offset"),
    )
