"""The SQL layer over processed orders, kept current by a stream.

The processed orders are exposed as the ``processed_orders`` view (the ten typed view columns, plus each
record's ``partition``, ``offset`` and ``timestamp``).  Every micro-batch is decoded and stored once, and takes
its place as the view of three queries written in SQL:

* user lifetime statistics: per micro-batch the groups that changed, also kept as a stored table;
* revenue per category and one-minute window, a stored table: a record is left out when an earlier
  processed order of its log partition is 24 hours or more past its window's end, as in the batch job;
* the high-value stream (net above 5.0), appended to its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream import schemas
from tillstream.operators import windows
from tillstream.streaming import outputs, processor

VIEW_NAME = "processed_orders"
STATS, CATEGORIES, HIGH_VALUE = "user-lifetime-stats", "category-revenue", "high-value-orders"

# Lifetime order count, exact spend, average and largest net per customer group with new orders, over one
# micro-batch and what was stored before.
USER_STATS_SQL = """
WITH parts AS (
    SELECT user_id, customer_name, customer_tier, 1L AS orders, amount_after_discount AS spend,
           amount_after_discount AS largest, TRY_CAST(amount_after_discount AS DECIMAL(38, 2)) AS exact, TRUE AS is_new
    FROM processed_orders
    UNION ALL
    SELECT user_id, customer_name, customer_tier, total_orders, lifetime_spend, largest_order, exact_spend, FALSE
    FROM user_stats_stored
), totals AS (
    SELECT user_id, customer_name, customer_tier, SUM(orders) AS total_orders, SUM(spend) AS spend,
           MAX(largest) AS largest_order, CASE WHEN COUNT(exact) = COUNT(*) THEN TRY_SUM(exact) END AS exact_spend
    FROM parts
    GROUP BY user_id, customer_name, customer_tier
    HAVING BOOL_OR(is_new)
), spent AS (
    SELECT *, COALESCE(CAST(exact_spend AS DOUBLE), spend) AS lifetime_spend FROM totals
)
SELECT user_id, customer_name, customer_tier, total_orders, lifetime_spend,
       lifetime_spend / total_orders AS avg_order_value, largest_order, exact_spend
FROM spent
"""

# Order count and exact revenue per category and window, over one micro-batch and what was stored before.
CATEGORY_SQL = """
SELECT category, window_start, window_end, SUM(orders) AS orders, CAST(SUM(revenue) AS DECIMAL(38, 2)) AS revenue
FROM (
    SELECT category, window_start, window_end, 1L AS orders, CAST(LEAST(amount_after_discount, 1e30D) AS DECIMAL(38, 2)) AS revenue
    FROM category_orders
    UNION ALL
    SELECT category, window_start, window_end, orders, revenue FROM category_stored
)
GROUP BY category, window_start, window_end
"""

# Processed orders whose net is strictly above 5.0, with their coordinates and view columns.
HIGH_VALUE_SQL = """
SELECT partition, offset, order_id, user_id, item, amount, category, customer_name,
       customer_tier, discount, amount_after_discount, processed_at
FROM processed_orders
WHERE amount_after_discount > 5.0
"""


def _store_user_stats(spark: SparkSession, batch_id: int, out_root: str) -> None:
    stored = outputs.version_before(spark, f"{out_root}/{STATS}", batch_id, schemas.USER_TOTALS)
    stored.createOrReplaceTempView("user_stats_stored")
    changed = outputs.write_batch(spark.sql(USER_STATS_SQL), f"{out_root}/{STATS}-changelog", batch_id)
    outputs.write_batch(outputs.upsert(stored, changed, schemas.USER_STATS_KEY), f"{out_root}/{STATS}", batch_id)


def _store_categories(batch: DataFrame, batch_id: int, out_root: str, size_seconds: int = 60, grace_seconds: int = 86_400) -> None:
    spark = batch.sparkSession
    times, totals = f"{out_root}/state/partition-times", f"{out_root}/{CATEGORIES}"
    before = outputs.version_before(spark, times, batch_id, schemas.PARTITION_TIMES)
    kept = windows.within_grace(batch, size_seconds, grace_seconds, before)
    kept.createOrReplaceTempView("category_orders")
    outputs.version_before(spark, totals, batch_id, schemas.CATEGORY_TOTALS).createOrReplaceTempView("category_stored")
    outputs.write_batch(spark.sql(CATEGORY_SQL), totals, batch_id)
    latest = batch.select("partition", F.col("timestamp").alias("latest")).unionByName(before)
    outputs.write_batch(latest.groupBy("partition").agg(F.max("latest").alias("latest")), times, batch_id)


def process_batch(processed: DataFrame, batch_id: int, out_root: str) -> None:
    """Bring the three outputs up to date with one micro-batch of the view.

    All that is read was written by the batch before, so a batch that runs again writes the same.
    """
    spark = processed.sparkSession
    batch = outputs.write_batch(processed, f"{out_root}/state/orders", batch_id)
    batch.createOrReplaceTempView(VIEW_NAME)
    _store_user_stats(spark, batch_id, out_root)
    _store_categories(batch, batch_id, out_root)
    outputs.write_batch(spark.sql(HIGH_VALUE_SQL), f"{out_root}/{HIGH_VALUE}", batch_id)


def start_sql_layer(
    spark: SparkSession, processed_folder: str, out_root: str, checkpoint_root: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Register the view over the order processor's output and start the stream that keeps its queries' outputs current."""
    records = processor.read_topic_stream(spark, processed_folder, processor.PROCESSED_TOPIC)
    processor.decode_values(records, schemas.PROCESSED_VIEW).createOrReplaceTempView(VIEW_NAME)
    writer = spark.table(VIEW_NAME).writeStream.foreachBatch(lambda df, batch_id: process_batch(df, batch_id, out_root))
    return [outputs.start(writer.option("checkpointLocation", f"{checkpoint_root}/{VIEW_NAME}"), available_now)]


def read_user_stats_changelog(spark: SparkSession, out_root: str) -> DataFrame:
    """Every update: per ``batch_id``, one row per customer group that changed."""
    return outputs.read_batches(spark, f"{out_root}/{STATS}-changelog", schemas.USER_STATS)


def latest_user_stats(changelog: DataFrame) -> DataFrame:
    """The newest update of every group in a changelog."""
    rest = [c for c in schemas.USER_STATS.fieldNames() if c not in schemas.USER_STATS_KEY]
    newest = changelog.groupBy(*schemas.USER_STATS_KEY).agg(F.max_by(F.struct(*rest), outputs.BATCH_ID).alias("_row"))
    return newest.select(*schemas.USER_STATS_KEY, "_row.*")


def read_user_stats_table(spark: SparkSession, out_root: str) -> DataFrame:
    """The stored user statistics."""
    return outputs.read_newest(spark, f"{out_root}/{STATS}", schemas.USER_STATS)


def read_category_revenue_table(spark: SparkSession, out_root: str) -> DataFrame:
    """The stored totals per category and window, revenue unrounded."""
    totals = outputs.read_newest(spark, f"{out_root}/{CATEGORIES}", schemas.CATEGORY_TOTALS)
    return totals.select("category", "orders", F.col("revenue").cast("double").alias("revenue"), "window_start", "window_end")


def read_high_value_orders(spark: SparkSession, out_root: str) -> DataFrame:
    """The appended orders of high value."""
    return outputs.read_batches(spark, f"{out_root}/{HIGH_VALUE}", schemas.HIGH_VALUE_ORDER).drop(outputs.BATCH_ID)
