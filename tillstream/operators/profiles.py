"""The customer profile dimension, compacted from its changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.running import with_running


def newest_records(profile_log: DataFrame) -> DataFrame:
    """The newest record per ``user_id`` by (offset, partition), deletions (null profiles) included.

    Copies of a record are identical, so taking the maximum of (offset, partition, ...)
    collapses them too.  Partial aggregation keeps the shuffle to one row per key and task.
    """
    newest = profile_log.groupBy("user_id").agg(F.max(F.struct("offset", "partition", "timestamp", "profile")).alias("_r"))
    return newest.select("user_id", "_r.profile", "_r.partition", "_r.offset", "_r.timestamp")


def latest_by_key(profile_log: DataFrame) -> DataFrame:
    """The current profile per ``user_id``; a newest record without a profile deletes the key."""
    return newest_records(profile_log).filter(F.col("profile").isNotNull()).select(
        "user_id", "profile.*", "partition", "offset", "timestamp")


def user_profiles(current: DataFrame) -> DataFrame:
    """Profiles with an email: the stored one, else the lower-cased name at example.com."""
    derived = F.concat(F.lower(F.col("name")), F.lit("@example.com"))
    return current.select("user_id", "name", "tier", F.coalesce(F.col("email"), derived).alias("email"))


def with_valid_to(records: DataFrame) -> DataFrame:
    """Changelog records with ``valid_to``: the earliest time among the user's later records, deletions included;
    null without any.

    Later means a greater (offset, partition).  Each record must be there once.
    """
    backwards = records.withColumn("_back", -F.col("offset")).withColumn("_back_partition", -F.col("partition"))
    ended = with_running(
        backwards, ["user_id"], ["_back", "_back_partition"], offset_column="_back", prior_maxima={"_ended": -F.unix_micros("timestamp")})
    return ended.select(*records.columns, F.timestamp_micros(-F.col("_ended")).alias("valid_to"))


def versions_in_force(history: DataFrame) -> DataFrame:
    """The profile versions of :func:`with_valid_to` that were in force at any time, each with its time span."""
    in_force = F.col("profile").isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("timestamp")))
    return history.where(in_force).select("user_id", "profile.*", F.col("timestamp").alias("valid_from"), "valid_to", "partition", "offset")
