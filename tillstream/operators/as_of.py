"""As-of lookups: for each row, what another log had said by then."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.operators.running import with_running

# Time per chunk: bounds the rows of one key that a single task sorts.
DEFAULT_CHUNK_SECONDS = 3600


def as_of_greatest(
    rows: DataFrame, history: DataFrame, keys: list[str], time: str, history_time: str, value: Column, name: str,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Add ``name``: the greatest ``value`` among the history rows with the same ``keys`` and a time at or
    before the row's; null without any.

    Both sides are put into one time line per key, whose running maximum answers every row.  The line is cut
    into chunks of time (see :mod:`tillstream.operators.running`), so a hot key is spread over many tasks.
    Keys and times must not be null; a ``value`` that is a struct compares by its fields in order.
    """
    wanted = rows.select(*keys, F.unix_micros(time).alias("_at"), F.lit(1).alias("_asks"), F.struct("*").alias("_row"))
    known = history.select(*keys, F.unix_micros(history_time).alias("_at"), F.lit(0).alias("_asks"), value.alias("_value"))
    line = with_running(
        wanted.unionByName(known, allowMissingColumns=True), keys, ["_at", "_asks"], offset_column="_at",
        prior_maxima={name: F.col("_value")}, chunk_span=chunk_seconds * 1_000_000)
    return line.where("_asks = 1").select("_row.*", name)
