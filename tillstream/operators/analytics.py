"""Customer analytics over processed orders: lifetime statistics, running spend, VIP alerts
and the top-k and snapshot reads of the statistics table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions import exact_money, exact_money_sum, wall_clock_text
from tillstream.operators.running import DEFAULT_CHUNK_SPAN, with_running

VIP_ALERT_TYPE = "VIP_THRESHOLD"


def user_lifetime_stats(processed: DataFrame) -> DataFrame:
    """Order count, exact spend, average and largest net per (user_id, name, tier).

    A null is a group value and text compares exactly, so a tier change starts a new row.
    The aggregate is combined map-side, so a hot customer costs one partial row per task.
    """
    net = F.col("amount_after_discount")
    stats = processed.groupBy(*schemas.USER_STATS_KEY).agg(
        F.count(F.lit(1)).alias("total_orders"),
        exact_money_sum(net).alias("lifetime_spend"),
        F.max(net).alias("largest_order"),
    )
    return stats.select(
        *schemas.USER_STATS_KEY,
        "total_orders",
        "lifetime_spend",
        (F.col("lifetime_spend") / F.col("total_orders")).alias("avg_order_value"),
        "largest_order",
    )


def _stats_order(descending_spend: bool) -> list[Column]:
    keys = [F.asc_nulls_first(c) for c in schemas.USER_STATS_KEY]
    return ([F.desc("lifetime_spend")] if descending_spend else []) + keys


def top_users_by_spend(stats: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` groups with the highest lifetime spend, ranked 1..k (ties by the key).

    ``orderBy(...).limit(k)`` plans as a top-k per task.  The k survivors are then sorted as one
    array of at most k entries (spend negated, so ascending order is highest first, then the
    key with nulls first) and numbered by position, with no window over unpartitioned rows.
    """
    top = stats.orderBy(*_stats_order(True)).limit(k)
    entry = F.struct(
        (-F.col("lifetime_spend")).alias("_neg_spend"),
        *schemas.USER_STATS_KEY,
        "total_orders",
        "lifetime_spend",
    )
    ranked = top.agg(F.sort_array(F.collect_list(entry)).alias("_top")).select(F.posexplode("_top"))
    return ranked.select(
        (F.col("pos") + 1).cast("int").alias("rank"),
        *[F.col(f"col.{c}").alias(c) for c in schemas.USER_STATS_KEY],
        F.col("col.total_orders").alias("total_orders"),
        F.col("col.lifetime_spend").alias("lifetime_spend"),
    )


def user_stats_snapshot(stats: DataFrame, rows: int = 5) -> DataFrame:
    """The first ``rows`` groups in key order: a repeatable read of the statistics table."""
    return stats.orderBy(*_stats_order(False)).limit(rows).select(
        *schemas.USER_STATS_KEY, "total_orders", "lifetime_spend"
    )


def running_orders(
    positive: DataFrame, chunk_span: int = DEFAULT_CHUNK_SPAN, prior_maxima: dict[str, Column] | None = None,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Add each order's exact ``net`` and the customer's ``running_net`` in log order (ascending offset), this
    order included, besides ``prior_maxima`` over the customer's earlier orders.  ``earlier`` gives both as they
    were before these orders.

    See :mod:`tillstream.operators.running` for how a hot customer is spread over many tasks.
    """
    net = exact_money("amount_after_discount")
    return with_running(
        positive,
        keys=["user_id"],
        order=["offset", "partition"],
        running_sums={"running_net": net},
        prior_maxima=prior_maxima,
        chunk_span=chunk_span,
        earlier=earlier,
    ).withColumn("net", net)


def spend_before_and_after(running: DataFrame) -> DataFrame:
    """Running spend as doubles: ``running_spend`` with the order and ``spend_before`` without it."""
    return running.withColumn("running_spend", F.col("running_net").cast("double")).withColumn(
        "spend_before", (F.col("running_net") - F.col("net")).cast("double"))


def running_lifetime_spend(positive: DataFrame, chunk_span: int = DEFAULT_CHUNK_SPAN) -> DataFrame:
    """Cumulative net per user in log order, current order included."""
    return spend_before_and_after(running_orders(positive, chunk_span)).drop("net", "running_net")


def vip_alerts(running: DataFrame, threshold: float = 50.0, detected_at: Column | None = None) -> DataFrame:
    """One alert per user, on the order whose running spend first exceeds ``threshold``.

    Nets are positive, so running spend only grows: the first crossing is the one row
    where the spend passes the threshold and the spend before it did not.  ``lifetime`` is
    that spend, already a whole number of cents, so rounding it to cents changes nothing.
    """
    detected_at = detected_at if detected_at is not None else wall_clock_text()
    t = F.lit(float(threshold))
    crossing = running.filter((F.col("running_spend") > t) & (F.col("spend_before") <= t))
    return crossing.select(
        F.lit(VIP_ALERT_TYPE).alias("alert_type"),
        "user_id",
        F.col("customer_name").alias("name"),
        F.col("running_spend").alias("lifetime"),
        detected_at.alias("detected_at"),
        "partition",
        "offset",
    )
