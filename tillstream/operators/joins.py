"""Joins against small lookup tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table, in rows, that is broadcast to every task.
DEFAULT_BROADCAST_ROWS = 100_000
# Tasks that the rows of one key are dealt to where a larger lookup table is joined in a stream.
TASKS_PER_KEY = 8


def lookup_join(fact: DataFrame, lookup: DataFrame, on, how: str = "left", max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``fact`` to ``lookup``, broadcasting ``lookup`` only when it is proven small.

    The check reads at most ``max_broadcast_rows + 1`` rows of the lookup table.  Past that
    bound the join is left to the planner (a shuffled join, re-planned at run time by
    adaptive execution, which also splits skewed keys).
    """
    size = lookup.limit(max_broadcast_rows + 1).count()
    side = F.broadcast(lookup) if size <= max_broadcast_rows else lookup
    return fact.join(side, on=on, how=how)


def stream_lookup_join(
    fact: DataFrame, lookup: DataFrame, fact_key: str, lookup_key: str, deal_by: str, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Left join of a stream to a table with one row per key, without putting a hot key in one task.

    Streams are planned without adaptive execution, which would split such a key.  A table above the bound is
    repeated for each of ``TASKS_PER_KEY`` parts instead, which the stream's rows are dealt to by the whole
    number in ``deal_by``.
    """
    on = fact[fact_key] == lookup[lookup_key]
    if lookup.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        return fact.join(F.broadcast(lookup), on, "left")
    parts = lookup.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(TASKS_PER_KEY - 1))))
    return fact.join(parts, on & (F.pmod(fact[deal_by], F.lit(TASKS_PER_KEY)) == parts["_part"]), "left").drop("_part")
