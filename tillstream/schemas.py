"""Declared schemas of every record the jobs read or write. Nothing is inferred."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# A record of a keyed log, with the column names of Spark's Kafka source.
LOG_RECORD = _struct(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
)

LOG_COORDINATES = ["topic", "partition", "offset"]

# One order, as the producer writes it.
ORDER_FIELDS = [
    ("order_id", IntegerType()),
    ("user_id", StringType()),
    ("item", StringType()),
    ("amount", DoubleType()),
    ("category", StringType()),
    ("created_at", StringType()),
    ("source", StringType()),
]
ORDER = _struct(*ORDER_FIELDS)
ORDER_COLUMNS = [name for name, _ in ORDER_FIELDS]

# Fields the processor adds to an order.
ENRICHMENT_FIELDS = [
    ("customer_name", StringType()),
    ("customer_tier", StringType()),
    ("discount", DoubleType()),
    ("amount_after_discount", DoubleType()),
    ("processed_at", StringType()),
    ("processor_version", StringType()),
]
PROCESSED_ORDER = _struct(*(ORDER_FIELDS + ENRICHMENT_FIELDS))
PROCESSED_COLUMNS = [name for name, _ in ORDER_FIELDS + ENRICHMENT_FIELDS]

# The ten typed columns SQL sees of a processed order.
VIEW_COLUMNS = [
    "order_id",
    "user_id",
    "item",
    "amount",
    "category",
    "customer_name",
    "customer_tier",
    "discount",
    "amount_after_discount",
    "processed_at",
]
PROCESSED_VIEW = StructType([f for f in PROCESSED_ORDER.fields if f.name in VIEW_COLUMNS])

DEAD_LETTER = _struct(
    ("original_topic", StringType()),
    ("original_partition", IntegerType()),
    ("original_offset", LongType()),
    ("original_key", StringType()),
    ("error_type", StringType()),
    ("error_message", StringType()),
    ("failed_at", StringType()),
)

PROFILE = _struct(("name", StringType()), ("tier", StringType()), ("email", StringType()))

PROFILE_LOG = StructType(
    [
        StructField("user_id", StringType(), True),
        StructField("profile", PROFILE, True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
    ]
)

# Every record of the profile changelog with the time when a later one took its place.
PROFILE_HISTORY = StructType([*PROFILE_LOG.fields, StructField("valid_to", TimestampType(), True)])

OFFSET_COMMITS = _struct(
    ("commit_id", LongType()),
    ("group_id", StringType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("committed_offset", LongType()),
    ("committed_at", TimestampType()),
)

OFFSET_READINGS = _struct(
    ("reading_id", LongType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("high_offset", LongType()),
    ("read_at", TimestampType()),
)

TIER_DISCOUNTS = _struct(("tier", StringType()), ("discount", DoubleType()))

GROUP_SUBSCRIPTIONS = _struct(("group_id", StringType()), ("topic", StringType()))

USER_STATS = _struct(
    ("user_id", StringType()),
    ("customer_name", StringType()),
    ("customer_tier", StringType()),
    ("total_orders", LongType()),
    ("lifetime_spend", DoubleType()),
    ("avg_order_value", DoubleType()),
    ("largest_order", DoubleType()),
)
USER_STATS_KEY = ["user_id", "customer_name", "customer_tier"]
# What the alerts and per-customer windows need of an order.
POSITIVE_ORDER_COLUMNS = ["partition", "offset", "user_id", "customer_name", "amount_after_discount", "timestamp"]

VIP_ALERT = _struct(
    ("alert_type", StringType()),
    ("user_id", StringType()),
    ("name", StringType()),
    ("lifetime", DoubleType()),
    ("detected_at", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
)

# Results of the stream processor per customer and window.
_WINDOW = [("user_id", StringType()), ("window_start", LongType()), ("window_end", LongType())]
WINDOW_COUNT = _struct(*_WINDOW, ("order_count", LongType()))
WINDOW_REVENUE = _struct(*_WINDOW, ("total_revenue", DoubleType()))
LATE_ORDER = _struct(
    ("partition", IntegerType()), ("offset", LongType()), ("user_id", StringType()), ("timestamp", TimestampType()),
    ("window_start", LongType()), ("window_end", LongType()), ("closed_by", TimestampType()),
)
HIGH_VALUE_ORDER = StructType(
    [StructField("partition", IntegerType()), StructField("offset", LongType())] + PROCESSED_VIEW.fields
)

# What the streaming jobs carry from one micro-batch to the next.
_MONEY = DecimalType(38, 2)
CUSTOMER_STATE = _struct(("user_id", StringType()), ("spend", _MONEY), ("latest", TimestampType()))
WINDOW_STATE = _struct(*_WINDOW, ("order_count", LongType()), ("revenue", _MONEY), ("closed", BooleanType()))
# User statistics with the exact spend, null once 38 digits do not hold it.
USER_TOTALS = StructType([*USER_STATS.fields, StructField("exact_spend", _MONEY)])
PARTITION_TIMES = _struct(("partition", IntegerType()), ("latest", TimestampType()))
CATEGORY_TOTALS = _struct(
    ("category", StringType()), ("window_start", LongType()), ("window_end", LongType()), ("orders", LongType()),
    ("revenue", _MONEY),
)
