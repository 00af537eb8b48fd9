"""Keeping a stored profile table current from the profile changelog, per micro-batch.

Each micro-batch reduces its records to the newest per user and puts them in place of the stored ones.  A
null profile deletes a user: the stored row stays as a mark without a profile, which readers leave out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream import schemas
from tillstream.operators import profiles
from tillstream.sources.tables import read_table_stream
from tillstream.streaming import outputs


def merge_batch(batch: DataFrame, batch_id: int, table_root: str) -> None:
    """Write the table's next version: the stored records and the batch's, the newest per user."""
    stored = outputs.version_before(batch.sparkSession, table_root, batch_id, schemas.PROFILE_LOG)
    outputs.write_batch(profiles.newest_records(stored.unionByName(batch)), table_root, batch_id)


def start_profile_merge(
    spark: SparkSession,
    profile_folder: str,
    table_root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Merge the profile changelog files arriving in ``profile_folder`` into the table."""
    stream = read_table_stream(spark, profile_folder, "profile_log", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, batch_id: merge_batch(df, batch_id, table_root))
    return outputs.start(writer.option("checkpointLocation", checkpoint), available_now)


def read_profile_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The stored profile table."""
    return profiles.latest_by_key(outputs.read_newest(spark, table_root, schemas.PROFILE_LOG))
