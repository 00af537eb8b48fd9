"""Tumbling windows over processed orders, with the lateness rules of the stream jobs.

Per-user windows (60 s by default) close when a later record of the same user reaches the
window's end, with no grace; a record that arrives after its window closed is late and is
not counted.  Category windows (1 minute) allow a grace period (24 hours by default) measured
against the records before it in the same log partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions import epoch_millis, exact_money_sum, window_start_ms
from tillstream.operators.analytics import running_orders, spend_before_and_after
from tillstream.operators.running import DEFAULT_CHUNK_SPAN, with_running


def with_window_bounds(df: DataFrame, size_seconds: int = 60, time_column: str = "timestamp") -> DataFrame:
    """Add ``window_start`` and ``window_end``: epoch-aligned [start, end) in milliseconds."""
    size_ms = int(size_seconds * 1000)
    start = window_start_ms(time_column, size_ms)
    return df.withColumn("window_start", start).withColumn("window_end", start + F.lit(size_ms))


def per_user_window_records(positive: DataFrame, size_seconds: int = 60, chunk_span: int = DEFAULT_CHUNK_SPAN) -> DataFrame:
    """Positive orders with their window, ``closed_by`` and ``late``.

    ``closed_by`` is the greatest timestamp among the user's earlier records (smaller
    offset); the record is late when that time is at or after its window's end.
    """
    r = with_running(
        positive.select("partition", "offset", "user_id", "amount_after_discount", "timestamp"),
        keys=["user_id"],
        order=["offset", "partition"],
        prior_maxima={"closed_by": F.col("timestamp")},
        chunk_span=chunk_span,
    )
    return with_window_bounds(r, size_seconds).withColumn("late", is_late(F.col("closed_by")))


def spend_and_window_records(positive: DataFrame, size_seconds: int = 60) -> DataFrame:
    """The records of :func:`per_user_window_records` and of the customers' running spend in one pass."""
    rows = positive.select("partition", "offset", "user_id", "customer_name", "amount_after_discount", "timestamp")
    running = with_window_bounds(running_orders(rows, prior_maxima={"closed_by": F.col("timestamp")}), size_seconds)
    return spend_before_and_after(running).withColumn("late", is_late(F.col("closed_by"))).drop("net", "running_net", "closed_by")


def is_late(closed_by: Column) -> Column:
    """The window of the order had ended by the time of an earlier order of its customer."""
    return F.coalesce(epoch_millis(closed_by) >= F.col("window_end"), F.lit(False))


def late_orders(records: DataFrame) -> DataFrame:
    """The late records of :func:`per_user_window_records`."""
    return records.filter("late").select(
        "partition", "offset", "user_id", "timestamp", "window_start", "window_end", "closed_by"
    )


def per_user_window_results(records: DataFrame) -> DataFrame:
    """Closed per-user windows with their count and revenue of non-late records.

    A window is closed once some record of its user is at or after its end; open windows
    are withheld (they are not final yet), and windows without a counted record give no
    row.  Revenue is the exact sum of whole-cent nets, so it is already rounded to cents.
    """
    counted = ~F.col("late")
    per_window = records.groupBy("user_id", "window_start", "window_end").agg(
        F.count_if(counted).alias("order_count"),
        exact_money_sum(F.when(counted, F.col("amount_after_discount"))).alias("total_revenue"),
        F.max(epoch_millis("timestamp")).alias("_latest_ms"),
    )
    # One row per user and window: bounded by the time span, not by the number of orders.
    user_latest = F.max("_latest_ms").over(Window.partitionBy("user_id"))
    return per_window.withColumn("_user_latest_ms", user_latest).filter(
        (F.col("_user_latest_ms") >= F.col("window_end")) & (F.col("order_count") > 0)
    ).select(
        "user_id",
        "window_start",
        "window_end",
        "order_count",
        "total_revenue",
    )


def window_restatement(records: DataFrame) -> DataFrame:
    """Per-user windows that missed late orders: what was published and what is complete.

    A late order's window has closed, so what was published is its other orders; a window with late orders
    only was never published and counts as 0.
    """
    net, late = F.col("amount_after_discount"), F.col("late")
    windows = records.groupBy("user_id", "window_start", "window_end").agg(
        F.count_if(late).alias("late_count"),
        F.count_if(~late).alias("published_count"),
        F.coalesce(exact_money_sum(F.when(~late, net)), F.lit(0.0)).alias("published_revenue"),
        F.count(F.lit(1)).alias("order_count"),
        exact_money_sum(net).alias("total_revenue"),
    )
    return windows.where("late_count > 0")


def window_retention(results: DataFrame, as_of, horizon_seconds: int = 86_400) -> DataFrame:
    """Window results whose ``window_end`` is at or after ``as_of - horizon``."""
    as_of_col = F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else as_of
    cutoff_ms = epoch_millis(as_of_col) - F.lit(int(horizon_seconds) * 1000)
    return results.filter(F.col("window_end") >= cutoff_ms)


def within_grace(
    processed: DataFrame, size_seconds: int = 60, grace_seconds: int = 86_400, earlier: DataFrame | None = None,
    chunk_span: int = DEFAULT_CHUNK_SPAN,
) -> DataFrame:
    """Processed orders with their window, without those that came after its grace period.

    A record is left out when the greatest timestamp among the processed orders before it in its log
    partition is at or after its window's end plus the grace period.  ``earlier`` (``partition``,
    ``latest``) gives that time for orders before these, one row per log partition.
    """
    rows = with_window_bounds(
        processed.select("partition", "offset", "category", "amount_after_discount", "timestamp"), size_seconds
    )
    r = with_running(
        rows,
        keys=["partition"],
        order=["offset"],
        prior_maxima={"latest": F.col("timestamp")},
        chunk_span=chunk_span,
        earlier=earlier,
    )
    dropped = epoch_millis("latest") >= F.col("window_end") + F.lit(int(grace_seconds) * 1000)
    return r.filter(~F.coalesce(dropped, F.lit(False)))


def category_revenue(
    processed: DataFrame,
    size_seconds: int = 60,
    grace_seconds: int = 86_400,
    chunk_span: int = DEFAULT_CHUNK_SPAN,
) -> DataFrame:
    """Order count and exact, unrounded net revenue per category and tumbling window, of the orders
    :func:`within_grace`.  Null categories form a group of their own."""
    kept = within_grace(processed, size_seconds, grace_seconds, chunk_span=chunk_span)
    return kept.groupBy("category", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("orders"),
        exact_money_sum("amount_after_discount").alias("revenue"),
    ).select("category", "orders", "revenue", "window_start", "window_end")
