"""Keeping a stored history of customer profiles current from the profile changelog, per micro-batch.

The stored table holds every changelog record once, with the time when a later record took its place.  Each
micro-batch writes the table's next version.  Records that arrive again change nothing, and a record that
arrives late still ends the versions before it, so the history does not depend on how the input was cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream import schemas
from tillstream.operators import profiles
from tillstream.sources.tables import read_table_stream
from tillstream.streaming import outputs


def extend_history(batch: DataFrame, batch_id: int, table_root: str) -> None:
    """Write the history's next version: the stored records and the batch's, with their time spans."""
    stored = outputs.version_before(batch.sparkSession, table_root, batch_id, schemas.PROFILE_HISTORY)
    records = stored.drop("valid_to").unionByName(batch).distinct()
    outputs.write_batch(profiles.with_valid_to(records), table_root, batch_id)


def start_profile_history(
    spark: SparkSession,
    profile_folder: str,
    table_root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Add the profile changelog files arriving in ``profile_folder`` to the history."""
    stream = read_table_stream(spark, profile_folder, "profile_log", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, batch_id: extend_history(df, batch_id, table_root))
    return outputs.start(writer.option("checkpointLocation", checkpoint), available_now)


def read_profile_history(spark: SparkSession, table_root: str) -> DataFrame:
    """Every profile version that was ever in force, with the time span in which it was."""
    return profiles.versions_in_force(outputs.read_newest(spark, table_root, schemas.PROFILE_HISTORY))
