"""Pipeline health: committed positions, consumer lag and its grade, dead-letter depth and
outcome counters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.as_of import as_of_greatest
from tillstream.operators.joins import lookup_join
from tillstream.operators.orders import DEAD_LETTER, PROCESSED, UNDECODABLE
from tillstream.operators.percentiles import exact_percentiles
from tillstream.operators.running import with_running

HEALTHY_BELOW = 100
WARNING_BELOW = 1000


def current_commits(commits: DataFrame) -> DataFrame:
    """Current position per (group, topic, partition): the commit with the latest
    ``committed_at``, ties to the greatest ``commit_id``; stored values are kept as is."""
    latest = commits.groupBy("group_id", "topic", "partition").agg(
        F.max(F.struct("committed_at", "commit_id", "committed_offset")).alias("_c"),
        F.count(F.lit(1)).alias("commits"),
    )
    return latest.select(
        "group_id",
        "topic",
        "partition",
        F.col("_c.committed_offset").alias("committed_offset"),
        F.col("_c.committed_at").alias("committed_at"),
        F.col("_c.commit_id").alias("commit_id"),
        "commits",
    )


def partition_lag(subscriptions: DataFrame, bounds: DataFrame, commits: DataFrame) -> DataFrame:
    """Per subscribed group and partition of its topic: high offset minus current commit.

    No commit, or a negative one (no position yet), counts as 0.  Lag is not clamped.
    Topics with no log bounds give no rows; commits outside the subscriptions are ignored.
    """
    current = current_commits(commits).select(
        "group_id", "topic", "partition", F.col("committed_offset").alias("_committed")
    )
    per_partition = subscriptions.join(bounds.select("topic", "partition", "high_offset"), "topic", "inner")
    joined = per_partition.join(current, ["group_id", "topic", "partition"], "left")
    committed = F.when(F.col("_committed").isNull() | (F.col("_committed") < 0), F.lit(0).cast("long")).otherwise(
        F.col("_committed")
    )
    return joined.select(
        "group_id",
        "topic",
        "partition",
        "high_offset",
        committed.alias("committed_offset"),
        (F.col("high_offset") - committed).alias("lag"),
    )


def consumer_lag(partition_lags: DataFrame) -> DataFrame:
    """Total lag per (group, topic), summed over the topic's partitions."""
    return partition_lags.groupBy("group_id", "topic").agg(F.sum("lag").cast("long").alias("lag"))


def lag_status(lags: DataFrame, healthy_below: int = HEALTHY_BELOW, warning_below: int = WARNING_BELOW) -> DataFrame:
    """Grade each lag: 'OK' below ``healthy_below``, 'WARN' below ``warning_below``, else 'CRITICAL'."""
    status = (
        F.when(F.col("lag") < healthy_below, F.lit("OK"))
        .when(F.col("lag") < warning_below, F.lit("WARN"))
        .otherwise(F.lit("CRITICAL"))
    )
    return lags.withColumn("status", status)


def lag_history(subscriptions: DataFrame, readings: DataFrame, commits: DataFrame) -> DataFrame:
    """Lag and grade of every subscribed group at each time when its topic's high offsets were read.

    A report uses only what was known by then: per partition the greatest high offset read so far (true ones
    never fall, so a lower later reading is stale) and the group's newest commit so far.  No commit or a
    negative one counts as 0.  A report before the first successful reading gives no row.
    """
    reports = readings.select("topic", F.col("read_at").alias("reported_at")).distinct()
    known = readings.where(F.col("high_offset").isNotNull())
    asked = reports.join(known.select("topic", "partition").distinct(), "topic")
    highs = as_of_greatest(asked, known, ["topic", "partition"], "reported_at", "read_at", F.col("high_offset"), "high")
    per_group = highs.where(F.col("high").isNotNull()).join(subscriptions.select("group_id", "topic"), "topic")
    commit = F.struct("committed_at", "commit_id", "committed_offset")
    at = as_of_greatest(per_group, commits, ["group_id", "topic", "partition"], "reported_at", "committed_at", commit, "commit")
    committed = F.greatest(F.coalesce("commit.committed_offset", F.lit(0)), F.lit(0))
    lags = at.groupBy("group_id", "topic", "reported_at").agg(F.sum(F.col("high") - committed).alias("lag"))
    return lag_status(lags)


def record_waits(subscriptions: DataFrame, records: DataFrame, commits: DataFrame) -> DataFrame:
    """How long each record waited until each group subscribed to its topic had read past it.

    A group has read a record at its earliest commit beyond the record's offset; later rewinds change nothing.
    Columns: group_id, topic, ``hour`` (the start of the record's UTC hour) and ``wait_ms``, null while the
    record still waits.  ``records`` has one row per record.
    """
    asked = records.join(subscriptions.select("group_id", "topic"), "topic").select(
        "group_id", "topic", "partition", (-F.col("offset")).alias("_back"), F.lit(0).alias("_commit"), "timestamp")
    read = commits.select(
        "group_id", "topic", "partition", (-F.col("committed_offset")).alias("_back"), F.lit(1).alias("_commit"),
        (-F.unix_micros("committed_at")).alias("_earliest"))
    # Walking offsets downwards, the commits met before a record are those beyond it.
    line = with_running(
        asked.unionByName(read, allowMissingColumns=True), ["group_id", "topic", "partition"], ["_back", "_commit"],
        offset_column="_back", prior_maxima={"_read": F.col("_earliest")}).where("_commit = 0")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
    wait = F.floor((-F.col("_read") - F.unix_micros("timestamp")) / 1000)
    return line.select("group_id", "topic", hour.alias("hour"), wait.alias("wait_ms"))


def consumption_delay(waits: DataFrame) -> DataFrame:
    """Records, those still waiting, and median, 99th percentile and longest wait per group, topic and hour."""
    keys = ["group_id", "topic", "hour"]
    counts = waits.groupBy(*keys).agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("wait_ms").isNull()).alias("pending"))
    return counts.join(exact_percentiles(waits, keys, "wait_ms", {"median_ms": 50, "p99_ms": 99, "max_ms": 100}), keys, "left")


def dlq_depth(dead_letters: DataFrame, as_of, horizon_seconds: int = 7 * 86_400) -> DataFrame:
    """Dead letters still retained: per partition, from the first one (in offset order)
    timed at or after ``as_of - horizon`` through the last; summed over partitions.

    ``dead_letters`` has ``partition``, ``offset`` and ``timestamp`` (the source record's).
    """
    as_of_col = F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else as_of
    cutoff = as_of_col - F.make_dt_interval(secs=F.lit(int(horizon_seconds)))
    first_kept = dead_letters.filter(F.col("timestamp") >= cutoff).groupBy("partition").agg(
        F.min("offset").alias("_first_kept")
    )
    kept = lookup_join(dead_letters, first_kept, "partition", "inner").filter(F.col("offset") >= F.col("_first_kept"))
    return kept.agg(F.count(F.lit(1)).cast("long").alias("dlq_depth"))


def dlq_depth_by_partition(dead_letters: DataFrame, as_of, horizon_seconds: int = 7 * 86_400) -> DataFrame:
    """Per log partition with dead letters: the first retained dead letter's offset and how many
    are retained from it on (0 and a null offset when none is), and how many there are in all.

    Shows where rejects concentrate; the retained counts sum to :func:`dlq_depth`.
    """
    as_of_col = F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else as_of
    cutoff = as_of_col - F.make_dt_interval(secs=F.lit(int(horizon_seconds)))
    first_kept = dead_letters.groupBy("partition").agg(
        F.min(F.when(F.col("timestamp") >= cutoff, F.col("offset"))).alias("first_retained_offset")
    )
    joined = lookup_join(dead_letters, first_kept, "partition", "inner")
    return joined.groupBy("partition", "first_retained_offset").agg(
        F.count_if(F.col("offset") >= F.col("first_retained_offset")).alias("retained"),
        F.count(F.lit(1)).alias("dead_letters"),
    )


def stale_consumer_groups(subscriptions: DataFrame, commits: DataFrame, as_of, max_age_seconds: int = 3600) -> DataFrame:
    """Subscribed (group, topic) pairs whose newest commit is older than ``max_age_seconds`` at
    ``as_of``, or that never committed: a consumer that has stopped moving.

    ``last_commit_at`` is null and ``age_seconds`` null for a group that never committed.
    """
    as_of_col = F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else as_of
    last = commits.filter(F.col("committed_at") <= as_of_col).groupBy("group_id", "topic").agg(
        F.max("committed_at").alias("last_commit_at")
    )
    joined = subscriptions.join(last, ["group_id", "topic"], "left")
    age = (F.unix_micros(as_of_col) - F.unix_micros(F.col("last_commit_at"))) / F.lit(1_000_000)
    return joined.filter(F.col("last_commit_at").isNull() | (age > F.lit(int(max_age_seconds)))).select(
        "group_id", "topic", "last_commit_at", age.cast("long").alias("age_seconds")
    )


def dead_letter_summary(dead_letters: DataFrame) -> DataFrame:
    """Dead letters per error type and message."""
    return dead_letters.groupBy("error_type", "error_message").agg(F.count(F.lit(1)).alias("records"))


def outcome_counters(routed: DataFrame) -> DataFrame:
    """Records produced, processed, dead-lettered, and undecodable among the dead letters."""
    outcome = F.col("outcome")
    return routed.agg(
        F.count(F.lit(1)).alias("produced"),
        F.count_if(outcome == PROCESSED).alias("processed"),
        F.count_if(outcome == DEAD_LETTER).alias("dead_lettered"),
        F.count_if(F.col("error_message") == UNDECODABLE).alias("undecodable"),
    )
