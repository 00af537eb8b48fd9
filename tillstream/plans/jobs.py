"""Batch jobs, one per query: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding the order tables as ``<name>.parquet``.  Jobs that
write files (Avro, the keyed output log) put them in a fresh folder under the session's
checkpoint directory and return what was written, read back.
"""

from __future__ import annotations

from collections import namedtuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions import iso_utc_text, window_start_ms, with_round_cents
from tillstream.operators import analytics, health, orders, profiles, sales, windows
from tillstream.plans.pipeline import DEFAULT_AS_OF, OrderPipeline
from tillstream.plans.workspace import new_run_folder, widen_shuffles
from tillstream.sources import avro, drift, json_codec, kafka, log, publish
from tillstream.streaming import outputs, processor


def _p(spark: SparkSession, tables_dir: str) -> OrderPipeline:
    return OrderPipeline(spark, tables_dir)


# -- scans, decoding and encoding ------------------------------------------------------------

def log_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders log from its earliest offset: every record once, bytes as stored."""
    return _p(spark, tables_dir).records


def json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed order columns of every record that decodes, with key text and coordinates."""
    p = _p(spark, tables_dir)
    rows = p.decoded.filter("decoded").select("topic", "partition", "offset", *schemas.ORDER_COLUMNS, "key_text", "timestamp")
    return p.unique(rows).drop("topic")


def json_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed orders as keyed JSON records (null fields written as null)."""
    return _p(spark, tables_dir).processed_records


def processed_orders_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed-order JSON records exposed to SQL as the ten-column ``processed_orders`` view."""
    records = _p(spark, tables_dir).processed_records
    view = json_codec.decode_processed_view(records).select(*schemas.VIEW_COLUMNS)
    view.createOrReplaceTempView("processed_orders")
    return spark.sql("SELECT * FROM processed_orders")


def _exportable_orders(p: OrderPipeline) -> DataFrame:
    required = [c for c in schemas.ORDER_COLUMNS if c != "source"]
    cond = F.col("decoded")
    for c in required:
        cond = cond & F.col(c).isNotNull()
    rows = p.decoded.filter(cond).select(*schemas.LOG_COORDINATES, *schemas.ORDER_COLUMNS)
    return p.unique(rows).select(*schemas.ORDER_COLUMNS)


def avro_order_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded orders written as snappy Avro with the order schema, read back."""
    folder = new_run_folder(spark, "avro_order_export")
    avro.write_orders_avro(_exportable_orders(_p(spark, tables_dir)), folder)
    return avro.read_orders_avro(spark, folder)


def avro_order_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Avro order files loaded as typed rows, including files of the older schema without
    ``source`` (their ``source`` is null)."""
    folder = new_run_folder(spark, "avro_order_ingest")
    orders_df = _exportable_orders(_p(spark, tables_dir))
    with_source = orders_df.filter(F.col("source").isNotNull())
    without_source = orders_df.filter(F.col("source").isNull())
    avro.write_orders_avro(with_source, folder)
    avro.write_orders_avro(without_source, folder, with_source=False)
    return avro.read_orders_avro(spark, folder)


def keyed_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed orders appended to a 12-partition ``processed-orders`` log table, read back."""
    p = _p(spark, tables_dir)
    valid = p.unique(p.valid.select(*schemas.LOG_COORDINATES, "timestamp", "key", *schemas.ORDER_COLUMNS))
    processed = orders.enrich_orders(valid, p.current_profiles, p.tables.tier_discounts)
    records = _written(spark, processed.select(
        "key", F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), *schemas.PROCESSED_COLUMNS
    ), "processed_orders")
    folder = new_run_folder(spark, "keyed_publish")
    publish.publish_keyed(spark, records, folder, value=json_codec.encode_json(schemas.PROCESSED_COLUMNS))
    return spark.read.parquet(folder).select(*publish.PUBLISHED_COLUMNS)


def log_retention(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, horizon: str = "7 days") -> DataFrame:
    """Distinct log records at or after ``as_of - horizon``."""
    return log.retained(_p(spark, tables_dir).records, as_of, horizon)


def log_offset_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low and high offset per topic and partition of the orders log."""
    return _p(spark, tables_dir).offset_bounds


# -- validation, routing and dead letters -----------------------------------------------------

def validate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first failed rule of each decoded order, or null."""
    p = _p(spark, tables_dir)
    rows = orders.validate_orders(p.decoded).select("topic", "partition", "offset", "error_message")
    return p.unique(rows).drop("topic")


def _write_topics(spark: SparkSession, records: DataFrame, name: str) -> str:
    """Write outgoing records to a fresh log folder, by topic; returns the folder."""
    folder = new_run_folder(spark, name)
    records.write.partitionBy("topic").parquet(folder)
    return folder


def route_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's outcome, read back from the processed orders and dead letters that were written:
    'processed' with a null message, or 'dead_letter' with its message."""
    p = _p(spark, tables_dir)
    records = processor.output_log(p.routed, p.current_profiles, p.tables.tier_discounts)
    written = _write_topics(spark, p.unique(records), "routed_orders")
    processed = processor.read_topic(spark, written, processor.PROCESSED_TOPIC).select(
        "partition", "offset", F.lit(orders.PROCESSED).alias("outcome"), F.lit(None).cast("string").alias("error_message")
    )
    dead = processor.read_dead_letters(spark, written).select(
        F.col("original_partition").alias("partition"), F.col("original_offset").alias("offset"),
        F.lit(orders.DEAD_LETTER).alias("outcome"), "error_message",
    )
    return processed.unionByName(dead)


def dead_letter_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven-field dead letters, as written (keyed by the original key)."""
    p = _p(spark, tables_dir)
    written = _write_topics(spark, p.unique(processor.dead_letter_log(p.routed)), "dead_letters")
    return processor.read_dead_letters(spark, written)


def quarantine_undecodable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead letters of the records whose payload does not decode, as written to the
    dead-letter output."""
    p = _p(spark, tables_dir)
    undecodable = processor.dead_letter_log(p.routed.where(F.col("error_message") == orders.UNDECODABLE))
    written = _write_topics(spark, p.unique(undecodable), "quarantined_orders")
    return processor.read_dead_letters(spark, written).drop("failed_at")


def dead_letter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead letters per error type and message."""
    p = _p(spark, tables_dir)
    dead = p.routed.filter(F.col("outcome") == orders.DEAD_LETTER).select("topic", "partition", "offset", "error_message")
    return health.dead_letter_summary(p.unique(dead).withColumn("error_type", F.lit(orders.ERROR_TYPE)))


def order_outcome_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records produced, processed, dead-lettered and undecodable."""
    p = _p(spark, tables_dir)
    return health.outcome_counters(p.unique(p.routed.select("topic", "partition", "offset", "outcome", "error_message")))


# -- enrichment ------------------------------------------------------------------------------

def latest_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile changelog compacted to the newest value per user."""
    return _p(spark, tables_dir).current_profiles


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile dimension with derived emails."""
    return profiles.user_profiles(_p(spark, tables_dir).current_profiles)


def profile_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer name and tier of each valid order."""
    p = _p(spark, tables_dir)
    rows = orders.profile_lookup(p.valid, p.current_profiles).select(
        "topic", "partition", "offset", "user_id", "customer_name", "customer_tier"
    )
    return p.unique(rows).drop("topic")


def tier_discount_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discount rate of each valid order's tier."""
    p = _p(spark, tables_dir)
    looked_up = orders.profile_lookup(p.valid, p.current_profiles)
    rows = orders.tier_discount_lookup(looked_up, p.tables.tier_discounts).select(
        "topic", "partition", "offset", "customer_tier", "discount"
    )
    return p.unique(rows).drop("topic")


def discounted_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net of each valid order at 10% and 20% off, rounded on the exact binary value."""
    p = _p(spark, tables_dir)
    return orders.discount_variants(p.unique(p.valid.select("topic", "partition", "offset", "amount")))


def enrich_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 13-field processed orders, with coordinates."""
    p = _p(spark, tables_dir)
    return p.unique(p.processed.select("topic", "partition", "offset", *schemas.PROCESSED_COLUMNS)).drop("topic")


def positive_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed orders with a net above zero."""
    return _p(spark, tables_dir).positive.select(
        "partition", "offset", "user_id", "customer_name", "customer_tier", "amount_after_discount", "timestamp"
    )


def high_value_orders(spark: SparkSession, tables_dir: str, threshold: float = 5.0) -> DataFrame:
    """Processed orders with a net strictly above ``threshold``, in view columns."""
    p = _p(spark, tables_dir)
    high = orders.high_value_orders(p.processed, threshold)
    return p.unique(high.select("topic", "partition", "offset", *schemas.VIEW_COLUMNS)).drop("topic")


# -- customer analytics ----------------------------------------------------------------------

def user_lifetime_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime statistics per user, name and tier."""
    return _p(spark, tables_dir).user_stats


def top_users_by_spend(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` user groups with the highest lifetime spend."""
    return analytics.top_users_by_spend(_p(spark, tables_dir).user_stats, k)


def user_stats_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five rows of the user statistics table in key order."""
    return analytics.user_stats_snapshot(_p(spark, tables_dir).user_stats)


def running_lifetime_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative net per user in log order."""
    return _p(spark, tables_dir).running_spend.select(
        "partition", "offset", "user_id", "amount_after_discount", "running_spend"
    )


def vip_alerts(spark: SparkSession, tables_dir: str, threshold: float = 50.0) -> DataFrame:
    """One alert per user whose running spend first exceeds ``threshold``."""
    return analytics.vip_alerts(_p(spark, tables_dir).running_spend, threshold)


# -- windows ---------------------------------------------------------------------------------

def window_bounds(spark: SparkSession, tables_dir: str, size_seconds: int = 60) -> DataFrame:
    """Each record's epoch-aligned tumbling window, in epoch milliseconds."""
    size_ms = size_seconds * 1000
    start = window_start_ms("timestamp", size_ms)
    p = _p(spark, tables_dir)
    times = log.distinct_records(p.tables.order_log.select("topic", "partition", "offset", "timestamp"), p.tasks)
    return times.select("partition", "offset", start.alias("window_start"), (start + F.lit(size_ms)).alias("window_end"))


def iso_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's timestamp as whole-second ISO text in UTC."""
    p = _p(spark, tables_dir)
    times = log.distinct_records(p.tables.order_log.select("topic", "partition", "offset", "timestamp"), p.tasks)
    return times.select("partition", "offset", iso_utc_text("timestamp").alias("timestamp_text"))


def tumbling_order_counts(spark: SparkSession, tables_dir: str, size_seconds: int = 60) -> DataFrame:
    """Final per-user window counts of positive orders."""
    return _p(spark, tables_dir).user_window_results(size_seconds).select(
        "user_id", "window_start", "window_end", "order_count"
    )


def tumbling_revenue(spark: SparkSession, tables_dir: str, size_seconds: int = 60) -> DataFrame:
    """Final per-user window revenue, rounded to cents after summing."""
    return _p(spark, tables_dir).user_window_results(size_seconds).select(
        "user_id", "window_start", "window_end", "total_revenue"
    )


def late_orders(spark: SparkSession, tables_dir: str, size_seconds: int = 60) -> DataFrame:
    """Positive orders that arrived after their per-user window closed."""
    return windows.late_orders(_p(spark, tables_dir).user_window_records(size_seconds))


def window_retention(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, horizon_seconds: int = 86_400) -> DataFrame:
    """Per-user window results within the 1-day retention of the window outputs."""
    return windows.window_retention(_p(spark, tables_dir).user_window_results(), as_of, horizon_seconds)


def category_revenue(spark: SparkSession, tables_dir: str, size_seconds: int = 60, grace_seconds: int = 86_400) -> DataFrame:
    """Per-category revenue per minute, with a 24-hour grace for late records."""
    return windows.category_revenue(_p(spark, tables_dir).processed_table, size_seconds, grace_seconds)


def window_restatement(spark: SparkSession, tables_dir: str, size_seconds: int = 60) -> DataFrame:
    """Corrections of the per-user window results that late orders missed.

    Also keeps the stored results complete: the published windows are written as a table, then its next
    version, in which the corrected windows stand in for the published ones.
    """
    records = _written(spark, _p(spark, tables_dir).user_window_records(size_seconds).drop("partition", "offset", "closed_by"), "window_records")
    folder = new_run_folder(spark, "window_results")
    published = outputs.write_batch(windows.per_user_window_results(records), f"{folder}/windows", 0)
    corrections = outputs.write_batch(windows.window_restatement(records), f"{folder}/corrections", 0)
    outputs.write_batch(restated_windows(published, corrections), f"{folder}/windows", 1)
    return corrections


def restated_windows(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    """Stored window results with the corrected ones in place; doing it again changes nothing."""
    return outputs.upsert(stored, corrections.select(*stored.columns), ["user_id", "window_start", "window_end"])


def daily_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per day, category and item, with totals on each level."""
    p = _p(spark, tables_dir)
    widen_shuffles(spark, p.log_rows * len(sales.LEVELS))
    return sales.daily_sales_report(p.unique(p.processed.select(
        *schemas.LOG_COORDINATES, "timestamp", "category", "item", "user_id", "amount", "amount_after_discount")))


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh folder, for jobs that read it in several branches of their plan."""
    folder = new_run_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.parquet(folder)


def amount_outliers(spark: SparkSession, tables_dir: str, factor: float = 20.0) -> DataFrame:
    """Valid orders whose amount is far out of line with their item's median."""
    p = _p(spark, tables_dir)
    valid = p.unique(p.valid.select(*schemas.LOG_COORDINATES, "user_id", "item", "amount"))
    return sales.amount_outliers(_written(spark, valid.withColumn("item", sales.clean_label("item")), "item_amounts"), factor)


def item_association_rules(spark: SparkSession, tables_dir: str, min_support: float = 0.01, min_confidence: float = 0.3) -> DataFrame:
    """Which items customers order together on a day, as rules with support, confidence and lift."""
    day = F.floor(F.unix_seconds("timestamp") / 86_400).alias("day")
    bought = _p(spark, tables_dir).valid.select("user_id", day, sales.clean_label("item").alias("item")).distinct()
    return sales.association_rules(_written(spark, bought, "items_bought"), min_support, min_confidence)


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected orders per category and hour of the next day, and the same forecast for the last seven days."""
    p = _p(spark, tables_dir)
    valid = p.unique(p.valid.select(*schemas.LOG_COORDINATES, "timestamp", "category"))
    return sales.demand_forecast(_written(spark, sales.hourly_orders(valid), "hourly_orders"))


# -- corrections -----------------------------------------------------------------------------

def discount_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders discounted by the customer's present tier although another rate was due when they ordered."""
    p = _p(spark, tables_dir)
    return orders.discount_audit(p.processed_table, p.tables.profile_log, p.tables.tier_discounts)


def dead_letter_replay(spark: SparkSession, tables_dir: str, processed_log: str | None = None) -> DataFrame:
    """Whether each dead letter is recovered once misspelled and quoted amounts are repaired.

    Recovered orders are appended to ``processed_log`` (a fresh one by default), keyed by their original key;
    those it already holds are skipped, so that a second replay adds nothing.
    """
    p = _p(spark, tables_dir)
    log_table = p.tables.order_log if p.narrow_dedup else p.records
    replayed = orders.replayed_dead_letters(
        json_codec.decode_orders(log_table, repair_amounts=True), p.current_profiles, p.tables.tier_discounts)
    folder = new_run_folder(spark, "dead_letter_replay")
    p.unique(replayed).write.parquet(f"{folder}/report")
    report = spark.read.parquet(f"{folder}/report")
    recovered = report.where("outcome = 'recovered'").select(
        "key", json_codec.encode_json(schemas.PROCESSED_COLUMNS).alias("value"), F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"))
    publish.publish_keyed(spark, recovered, processed_log or f"{folder}/processed-orders")
    return report.select(
        F.col("partition").alias("original_partition"), F.col("offset").alias("original_offset"), "outcome", "error_message",
        "order_id", "user_id", "item", "amount", "customer_name", "customer_tier", "discount", "amount_after_discount")


def result_topic_publish(spark: SparkSession, tables_dir: str, bootstrap_servers: str | None = None) -> DataFrame:
    """Everything that the order and stream processors produce, as keyed JSON records with their topic.

    With ``bootstrap_servers`` the records are also sent to that live log.  Every order is decoded and enriched
    once, and every customer's orders are put in order once: both are written, for the topics that read them.
    """
    p = _p(spark, tables_dir)
    enriched = _written(
        spark, processor.enriched_records(p.unique(p.routed), p.current_profiles, p.tables.tier_discounts), "enriched_records")
    positive = orders.positive_orders(enriched.where(F.col("outcome") == orders.PROCESSED))
    by_customer = _written(spark, windows.spend_and_window_records(positive), "customer_orders")

    def records(df: DataFrame, topics: dict[str, list[str]]) -> DataFrame:
        outgoing = [F.struct(F.lit(topic).alias("topic"), F.col("user_id").cast("binary").alias("key"), json_codec.encode_json(fields).alias("value"))
                    for topic, fields in topics.items()]
        return df.select(F.inline(F.array(*outgoing)))

    published = (
        processor.outgoing_records(enriched).select("topic", "key", "value")
        .unionByName(records(analytics.vip_alerts(by_customer), {
            "order-alerts": ["alert_type", "user_id", "name", "lifetime", "detected_at"]}))
        .unionByName(records(windows.per_user_window_results(by_customer), {
            "order-counts": ["window_start", "window_end", "order_count"],
            "order-revenue": ["window_start", "window_end", "total_revenue"]})))
    if bootstrap_servers:
        kafka.write_records(published, bootstrap_servers)
    return published


# -- money -----------------------------------------------------------------------------------

def round_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``events.value`` rounded to cents on its exact binary value, ties to even."""
    events = spark.read.parquet(f"{tables_dir.rstrip('/')}/events.parquet").select("event_id", "value")
    return with_round_cents(events, "value", "rounded")


# -- health ----------------------------------------------------------------------------------

def current_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current committed position per group, topic and partition."""
    return health.current_commits(_p(spark, tables_dir).tables.offset_commits)


def partition_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag per subscribed group and partition."""
    return _p(spark, tables_dir).partition_lag


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total lag per group and topic."""
    return _p(spark, tables_dir).consumer_lag


def lag_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag per group and topic with its grade."""
    return health.lag_status(_p(spark, tables_dir).consumer_lag)


def lag_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag and grade of every consumer group at each reading of its topic's high offsets."""
    t = _p(spark, tables_dir).tables
    return health.lag_history(t.group_subscriptions, t.offset_readings, t.offset_commits)


def consumption_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long orders waited, hour by hour, until each consumer group had read past them."""
    p = _p(spark, tables_dir)
    t = p.tables
    widen_shuffles(spark, p.log_rows * t.group_subscriptions.count())
    records = log.distinct_records(t.order_log.select(*schemas.LOG_COORDINATES, "timestamp"), p.tasks)
    return health.consumption_delay(_written(spark, health.record_waits(t.group_subscriptions, records, t.offset_commits), "record_waits"))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields and types that order payloads really hold, compared with the order schema."""
    p = _p(spark, tables_dir)
    return drift.schema_drift(p.unique(drift.payload_fields(p.tables.order_log if p.narrow_dedup else p.records)))


def dlq_depth(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, horizon_seconds: int = 7 * 86_400) -> DataFrame:
    """Dead letters still retained under the 7-day retention."""
    return _p(spark, tables_dir).dlq_depth(as_of, horizon_seconds)


def dlq_depth_by_partition(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, horizon_seconds: int = 7 * 86_400) -> DataFrame:
    """Retained dead letters per log partition, with the first retained offset."""
    return _p(spark, tables_dir).dlq_depth_by_partition(as_of, horizon_seconds)


def stale_consumer_groups(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, max_age_seconds: int = 3600) -> DataFrame:
    """Subscribed groups whose newest commit is more than an hour old at ``as_of``, or missing."""
    t = _p(spark, tables_dir).tables
    return health.stale_consumer_groups(t.group_subscriptions, t.offset_commits, as_of, max_age_seconds)


HealthReport = namedtuple("HealthReport", ["lag_status", "dlq_depth", "user_stats_snapshot"])


def build_health_report(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> HealthReport:
    """The health report's three parts, all planned over the same pipeline and inputs."""
    p = _p(spark, tables_dir)
    return HealthReport(
        lag_status=health.lag_status(p.consumer_lag),
        dlq_depth=p.dlq_depth(as_of),
        user_stats_snapshot=analytics.user_stats_snapshot(p.user_stats),
    )


def write_health_report(report: HealthReport, folder: str) -> None:
    """Store one health report: ``lag_status``, ``dlq_depth`` and ``user_stats_snapshot``
    sub-folders, each a small Parquet table."""
    for name, part in report._asdict().items():
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def health_monitor_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The health report written to a fresh folder (lag grades, dead-letter depth and the
    five-row user statistics snapshot); returns its lag rows, read back."""
    folder = new_run_folder(spark, "health_report")
    write_health_report(build_health_report(spark, tables_dir), folder)
    return spark.read.parquet(f"{folder}/lag_status")
