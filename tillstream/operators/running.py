"""Running totals per key in log order, without putting a hot key in one task.

A plain ``Window.partitionBy(key).orderBy(offset)`` sends every row of a key to one task;
when one customer or one log partition holds a third of all records, that task holds a
third of the data.  Here the ordered rows are cut into chunks of consecutive offsets:

1. within each (key, chunk) a window computes the running values of that chunk alone;
2. the chunks' totals are summed (or maxed) over the earlier chunks of the same key, on a
   table with one row per chunk, which is small;
3. each row adds its chunk's base to its within-chunk value.

Step 1 and the join in step 3 are hash-partitioned on (key, chunk), so no task holds more
than a chunk of any key, and the big side is shuffled once.  Step 2 reads the input a second
time, but only the columns it adds up, and combines them before its shuffle: give it a table
rather than a long plan.  Sums and maxima are associative, so the result is exactly the plain
running window's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Offsets per chunk: bounds the rows of one key that a single task sorts.
DEFAULT_CHUNK_SPAN = 1 << 17

_CHUNK = "_chunk"
BEFORE_ALL_CHUNKS = -(1 << 63)


def with_running(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    offset_column: str = "offset",
    running_sums: dict[str, Column] | None = None,
    prior_maxima: dict[str, Column] | None = None,
    chunk_span: int = DEFAULT_CHUNK_SPAN,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Add running sums (current row included) and maxima over earlier rows, per key.

    ``keys`` must be non-null.  ``order`` must be unique within a key and start with
    ``offset_column``, whose value
    never decreases along that order; chunks are ``offset // chunk_span``.
    ``running_sums`` maps an output name to a numeric column summed up to and including
    the row; ``prior_maxima`` maps an output name to a column maxed over the rows strictly
    before it (null for the first row of a key).

    ``earlier`` has at most one row per key, with what all outputs had come to before these rows.
    """
    running_sums = running_sums or {}
    prior_maxima = prior_maxima or {}
    part_keys = keys + [_CHUNK]
    rows = df.withColumn(_CHUNK, F.floor(F.col(offset_column) / F.lit(chunk_span)).cast("long"))
    # One row per (key, chunk), combined map-side.
    chunk_totals = rows.groupBy(*part_keys).agg(
        *[F.sum(col).alias(f"_t_{name}") for name, col in running_sums.items()],
        *[F.max(col).alias(f"_x_{name}") for name, col in prior_maxima.items()],
    )
    if earlier is not None:
        chunk_totals = chunk_totals.unionByName(earlier.select(
            *keys, F.lit(BEFORE_ALL_CHUNKS).alias(_CHUNK),
            *[F.col(name).alias(f"_t_{name}") for name in running_sums], *[F.col(name).alias(f"_x_{name}") for name in prior_maxima]))
    # One explicit exchange on (key, chunk), which the window and the join both read; what can be computed
    # from a row is computed after it.
    rows = rows.repartition(*part_keys)
    for name, col in running_sums.items():
        rows = rows.withColumn(f"_v_{name}", col)
    for name, col in prior_maxima.items():
        rows = rows.withColumn(f"_w_{name}", col)

    in_chunk = Window.partitionBy(*part_keys).orderBy(*order)
    upto_here = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before_here = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    for name in running_sums:
        rows = rows.withColumn(f"_s_{name}", F.sum(f"_v_{name}").over(upto_here))
    for name in prior_maxima:
        rows = rows.withColumn(f"_m_{name}", F.max(f"_w_{name}").over(before_here))

    earlier_chunks = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    bases = chunk_totals.select(
        *part_keys,
        *[F.sum(f"_t_{n}").over(earlier_chunks).alias(f"_b_{n}") for n in running_sums],
        *[F.max(f"_x_{n}").over(earlier_chunks).alias(f"_y_{n}") for n in prior_maxima],
    )
    joined = rows.join(bases, on=part_keys, how="inner")
    out = joined
    for name in running_sums:
        out = out.withColumn(name, F.coalesce(F.col(f"_b_{name}"), F.lit(0)) + F.col(f"_s_{name}"))
    for name in prior_maxima:
        base = F.col(f"_y_{name}")
        within = F.col(f"_m_{name}")
        out = out.withColumn(
            name,
            F.when(base.isNull(), within).when(within.isNull(), base).otherwise(F.greatest(base, within)),
        )
    helper = [c for c in out.columns if c.startswith(("_v_", "_w_", "_s_", "_m_", "_b_", "_y_")) or c == _CHUNK]
    return out.drop(*helper)
