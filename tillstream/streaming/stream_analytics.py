"""The stream processor: from processed orders with a positive net, one-time VIP alerts, per-customer
60-second order counts and revenue, and the late orders that those windows leave out.

Every micro-batch sees its orders as the batch jobs would: running totals in log order, spread over many
tasks by :mod:`tillstream.operators.running`, on top of what each customer had before.  Between batches
two small tables carry on: each customer's spend and latest order time, and the totals of windows that are
still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream import schemas
from tillstream.functions import epoch_millis
from tillstream.operators import analytics, windows
from tillstream.operators.orders import positive_orders
from tillstream.streaming import outputs, processor

# Appended outputs and their columns.
ALERTS, COUNTS, REVENUE, LATE = "order-alerts", "order-counts", "order-revenue", "late-orders"
OUTPUTS = {ALERTS: schemas.VIP_ALERT, COUNTS: schemas.WINDOW_COUNT, REVENUE: schemas.WINDOW_REVENUE, LATE: schemas.LATE_ORDER}


def _after_history(positive: DataFrame, customers: DataFrame, size_seconds: int) -> DataFrame:
    """Positive orders of one micro-batch with their customer's running spend and latest earlier order."""
    before = customers.select("user_id", F.col("spend").alias("running_net"), F.col("latest").alias("closed_by"))
    running = analytics.running_orders(positive, prior_maxima={"closed_by": F.col("timestamp")}, earlier=before)
    return windows.with_window_bounds(running, size_seconds).select(
        "partition", "offset", "user_id", "customer_name", "timestamp", "window_start", "window_end", "net",
        F.col("running_net").cast("decimal(38,2)").alias("running_net"), "closed_by", windows.is_late(F.col("closed_by")).alias("late"))


def _window_totals(orders: DataFrame, still_open: DataFrame, customers: DataFrame) -> DataFrame:
    """Totals of the windows that were open or got orders; closed once their customer has a later order."""
    key = ["user_id", "window_start", "window_end"]
    counted = orders.where(~F.col("late")).select(*key, F.lit(1).cast("long").alias("order_count"), F.col("net").alias("revenue"))
    totals = counted.unionByName(still_open.drop("closed")).groupBy(*key).agg(
        F.sum("order_count").alias("order_count"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    closed = epoch_millis("latest") >= F.col("window_end")
    return totals.join(customers, "user_id").select(*key, "order_count", "revenue", closed.alias("closed"))


def process_batch(processed: DataFrame, batch_id: int, out_root: str, threshold: float, size_seconds: int) -> None:
    """Write the outputs of one micro-batch of processed orders and what the next one needs to know.

    All that is read was written by the batch before, so a batch that runs again writes the same.
    """
    spark = processed.sparkSession
    state = f"{out_root}/state"
    before = outputs.version_before(spark, f"{state}/customers", batch_id, schemas.CUSTOMER_STATE)
    # Running totals read their input twice, so that it is decoded once and stored with the columns they need.
    positive = outputs.write_batch(positive_orders(processed).select(*schemas.POSITIVE_ORDER_COLUMNS), f"{state}/positive", batch_id)
    orders = outputs.write_batch(_after_history(positive, before, size_seconds), f"{state}/orders", batch_id)

    changed = orders.groupBy("user_id").agg(F.max("running_net").alias("spend"), F.max(F.greatest("timestamp", "closed_by")).alias("latest"))
    customers = outputs.write_batch(outputs.upsert(before, changed, ["user_id"]), f"{state}/customers", batch_id)
    still_open = outputs.version_before(spark, f"{state}/windows", batch_id, schemas.WINDOW_STATE).where("not closed")
    totals = outputs.write_batch(_window_totals(orders, still_open, customers), f"{state}/windows", batch_id)

    closed = totals.where("closed").withColumn("total_revenue", F.col("revenue").cast("double"))
    results = {
        ALERTS: analytics.vip_alerts(analytics.spend_before_and_after(orders), threshold),
        COUNTS: closed, REVENUE: closed, LATE: windows.late_orders(orders)}
    for name, rows in results.items():
        outputs.write_batch(rows.select(*OUTPUTS[name].fieldNames()), f"{out_root}/{name}", batch_id)


def start_stream_analytics(
    spark: SparkSession,
    processed_folder: str,
    out_root: str,
    checkpoint: str,
    threshold: float = 50.0,
    size_seconds: int = 60,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream processor over the processed orders that the order processor writes."""
    records = processor.read_topic_stream(spark, processed_folder, processor.PROCESSED_TOPIC)
    writer = (
        processor.decode_values(records, schemas.PROCESSED_ORDER).writeStream
        .foreachBatch(lambda df, batch_id: process_batch(df, batch_id, out_root, threshold, size_seconds))
        .option("checkpointLocation", checkpoint)
    )
    return outputs.start(writer, available_now)


def read_output(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """One of :data:`OUTPUTS`, over all batches."""
    return outputs.read_batches(spark, f"{out_root}/{name}", OUTPUTS[name]).drop(outputs.BATCH_ID)
