"""The order pipeline over one folder of tables, as lazily built DataFrames.

Each stage is defined once and reused by the jobs that need it; Spark plans each job as a
whole, so shared stages cost nothing until a job runs.

Replayed copies of a log record must count once.  Where copies are removed depends on the
input: with many input splits (large logs), payloads are decoded in the scan tasks and only
the narrow typed columns a job needs are shuffled to remove copies (:meth:`unique`); with fewer
splits than the cluster has cores (small logs in a few files), raw records are de-duplicated
first, so that the decoding after that shuffle uses every core.  Both give the same rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.operators import analytics, health, orders, profiles, windows
from tillstream.sources import json_codec, log
from tillstream.plans.workspace import new_run_folder, tasks_for
from tillstream.sources.tables import OrderTables

# End of the period the order tables cover; the default "now" of retention-based reports.
DEFAULT_AS_OF = "2025-03-17T00:00:00Z"

# Columns of processed orders that analytics read, besides the coordinates.
ANALYTICS_COLUMNS = [
    "timestamp", "user_id", "category", "amount", "customer_name", "customer_tier", "discount", "amount_after_discount"]


class OrderPipeline:
    """All stages of the order jobs, from the raw log to analytics and health measures."""

    def __init__(self, spark: SparkSession, tables_dir: str, narrow_dedup: bool | None = None):
        """``narrow_dedup`` forces where copies are removed (see the module notes); by default
        it is chosen from the number of input splits of the orders log."""
        self.spark = spark
        self.tables = OrderTables(spark, tables_dir)
        self._narrow_dedup = narrow_dedup

    @cached_property
    def narrow_dedup(self) -> bool:
        """True when copies are removed after decoding, on narrow columns.

        The session setting ``tillstream.dedup.narrow`` (``true``, ``false`` or ``auto``, the
        default) overrides the choice by input splits.
        """
        if self._narrow_dedup is not None:
            return self._narrow_dedup
        setting = (self.spark.conf.get("tillstream.dedup.narrow", "auto") or "auto").lower()
        if setting in ("true", "false"):
            return setting == "true"
        splits = self.tables.order_log.rdd.getNumPartitions()
        return splits >= self.spark.sparkContext.defaultParallelism

    @cached_property
    def log_rows(self) -> int:
        """Rows of the orders log, which Parquet files state without being read."""
        return self.tables.order_log.count()

    @property
    def tasks(self) -> int:
        """Tasks that all log records are shuffled to."""
        return tasks_for(self.spark, self.log_rows)

    def unique(self, df: DataFrame) -> DataFrame:
        """One row per record of a projection that keeps the record coordinates.

        A no-op when raw records were already de-duplicated; otherwise the rows are shuffled by
        coordinates (unique per record, so evenly) and exact copies removed after the shuffle.
        """
        if not self.narrow_dedup:
            return df
        return log.distinct_records(df, self.tasks)

    # -- ingest -----------------------------------------------------------------------
    @cached_property
    def records(self) -> DataFrame:
        """Distinct log records, bytes as stored."""
        return log.scan_log(self.tables.order_log, self.tasks)

    @cached_property
    def decoded(self) -> DataFrame:
        """Records with decode outcome and typed order fields (copies still present when
        :attr:`narrow_dedup`; pass projections through :meth:`unique`)."""
        if self.narrow_dedup:
            return json_codec.decode_orders(self.tables.order_log)
        return json_codec.decode_orders(self.records)

    @cached_property
    def routed(self) -> DataFrame:
        return orders.route_orders(self.decoded)

    @cached_property
    def valid(self) -> DataFrame:
        return orders.valid_orders(self.routed)

    # -- enrichment ---------------------------------------------------------------------
    @cached_property
    def current_profiles(self) -> DataFrame:
        return profiles.latest_by_key(self.tables.profile_log)

    @cached_property
    def processed(self) -> DataFrame:
        """Processed orders with coordinates, key and record timestamp (copies still present
        when :attr:`narrow_dedup`; pass projections through :meth:`unique`)."""
        return orders.enrich_orders(self.valid, self.current_profiles, self.tables.tier_discounts)

    @cached_property
    def processed_table(self) -> DataFrame:
        """Processed orders written once as a Parquet table in the shared checkpoint folder.

        The analytics that read processed orders more than once (running totals in log
        order, windows) read this table, so decoding and enrichment run once per job
        instead of once per branch of the plan.  It holds the columns that they use.
        """
        folder = new_run_folder(self.spark, "processed_orders")
        self.unique(self.processed.select(*schemas.LOG_COORDINATES, *ANALYTICS_COLUMNS)).write.parquet(folder)
        return self.spark.read.parquet(folder)

    @cached_property
    def positive(self) -> DataFrame:
        return orders.positive_orders(self.processed_table)

    @cached_property
    def processed_records(self) -> DataFrame:
        """Processed orders as keyed JSON records, one per source record."""
        records = self.processed.select(
            "topic", "partition", "offset", "key", json_codec.encode_json(schemas.PROCESSED_COLUMNS).alias("value")
        )
        return self.unique(records).drop("topic")

    # -- analytics ----------------------------------------------------------------------
    @cached_property
    def user_stats(self) -> DataFrame:
        narrow = self.processed.select(*schemas.LOG_COORDINATES, *schemas.USER_STATS_KEY, "amount_after_discount")
        return analytics.user_lifetime_stats(self.unique(narrow))

    @cached_property
    def running_spend(self) -> DataFrame:
        return analytics.running_lifetime_spend(self.positive)

    def user_window_records(self, size_seconds: int = 60) -> DataFrame:
        return windows.per_user_window_records(self.positive, size_seconds)

    def user_window_results(self, size_seconds: int = 60) -> DataFrame:
        return windows.per_user_window_results(self.user_window_records(size_seconds))

    # -- health -------------------------------------------------------------------------
    @cached_property
    def offset_bounds(self) -> DataFrame:
        return log.offset_bounds(self.tables.order_log)

    @cached_property
    def partition_lag(self) -> DataFrame:
        return health.partition_lag(
            self.tables.group_subscriptions, self.offset_bounds, self.tables.offset_commits
        )

    @cached_property
    def consumer_lag(self) -> DataFrame:
        return health.consumer_lag(self.partition_lag)

    @cached_property
    def dead_letter_times(self) -> DataFrame:
        """Coordinates and record time of every dead letter, one per record.

        Written once as a narrow table in the shared checkpoint folder: the retention reports
        read it twice (first retained offset, then the count), and the log is decoded once.
        """
        dead = self.routed.filter(F.col("outcome") == orders.DEAD_LETTER)
        folder = new_run_folder(self.spark, "dead_letter_times")
        self.unique(dead.select("topic", "partition", "offset", "timestamp")).drop("topic").write.parquet(folder)
        return self.spark.read.parquet(folder)

    def dlq_depth(self, as_of: str = DEFAULT_AS_OF, horizon_seconds: int = 7 * 86_400) -> DataFrame:
        return health.dlq_depth(self.dead_letter_times, as_of, horizon_seconds)

    def dlq_depth_by_partition(self, as_of: str = DEFAULT_AS_OF, horizon_seconds: int = 7 * 86_400) -> DataFrame:
        return health.dlq_depth_by_partition(self.dead_letter_times, as_of, horizon_seconds)

