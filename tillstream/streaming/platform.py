"""All layers of the order platform as one chain of resumable jobs.

The order processor writes processed orders and dead letters; the stream processor and the SQL layer read
the processed orders it wrote.  Each run takes what has arrived since the last one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions import exact_money_sum
from tillstream.operators.analytics import user_stats_snapshot
from tillstream.streaming import outputs, processor, sql_layer, stream_analytics


def run_platform(
    spark: SparkSession, log_folder: str, profiles: DataFrame, discounts: DataFrame, out_root: str, checkpoint_root: str
) -> None:
    """Process all log files that have arrived in ``log_folder``, layer after layer."""
    orders = f"{out_root}/orders"
    outputs.run_until_caught_up(
        processor.start_order_processor(spark, log_folder, profiles, discounts, orders, f"{checkpoint_root}/processor"))
    outputs.run_until_caught_up(
        stream_analytics.start_stream_analytics(spark, orders, f"{out_root}/streams", f"{checkpoint_root}/streams"),
        *sql_layer.start_sql_layer(spark, orders, f"{out_root}/sql", f"{checkpoint_root}/sql"))


def read_outputs(spark: SparkSession, out_root: str) -> dict[str, DataFrame]:
    """Every output of the platform by name."""
    orders, streams, sql = (f"{out_root}/{layer}" for layer in ("orders", "streams", "sql"))
    return {
        processor.PROCESSED_TOPIC: processor.read_processed(spark, orders),
        processor.DEAD_LETTER_TOPIC: processor.read_dead_letters(spark, orders),
        **{name: stream_analytics.read_output(spark, streams, name) for name in stream_analytics.OUTPUTS},
        sql_layer.STATS: sql_layer.read_user_stats_table(spark, sql),
        sql_layer.CATEGORIES: sql_layer.read_category_revenue_table(spark, sql),
        sql_layer.HIGH_VALUE: sql_layer.read_high_value_orders(spark, sql),
    }


# What the ledger adds up per output; dead letters have no amount.
LEDGER_AMOUNTS = {
    processor.PROCESSED_TOPIC: "amount_after_discount",
    processor.DEAD_LETTER_TOPIC: None,
    stream_analytics.ALERTS: "lifetime",
    stream_analytics.COUNTS: "order_count",
    stream_analytics.REVENUE: "total_revenue",
    sql_layer.STATS: "lifetime_spend",
    sql_layer.CATEGORIES: "revenue",
    sql_layer.HIGH_VALUE: "amount_after_discount",
}


def output_ledger(results: dict[str, DataFrame]) -> DataFrame:
    """Per output its number of ``records`` and the exact ``total`` of its amounts, 0.0 when empty.

    Layers that hold the same orders must show the same total: a quick check that no layer lost or
    repeated any.
    """
    def line(name: str, amount: str | None) -> DataFrame:
        total = F.lit(None) if amount is None else F.coalesce(exact_money_sum(F.col(amount).cast("double")), F.lit(0.0))
        return results[name].agg(F.count(F.lit(1)).alias("records"), total.cast("double").alias("total")).select(
            F.lit(name).alias("output"), "records", "total")

    return reduce(DataFrame.unionByName, [line(*entry) for entry in LEDGER_AMOUNTS.items()])


def top_of_user_stats(spark: SparkSession, out_root: str) -> DataFrame:
    """Five rows of the stored user statistics, for the health report."""
    return user_stats_snapshot(sql_layer.read_user_stats_table(spark, f"{out_root}/sql"))
