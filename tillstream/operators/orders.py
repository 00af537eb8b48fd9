"""The order processor's operators: validate, route, dead-letter, look up, discount, enrich.

Input is the output of :func:`tillstream.sources.json_codec.decode_orders` (one row per
record, with ``decoded`` and the typed order fields).  Each record ends up in exactly one
of two outputs: processed orders, or dead letters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions import decimal_text, wall_clock_text, with_discounted
from tillstream.operators.as_of import as_of_greatest
from tillstream.operators.joins import lookup_join, stream_lookup_join

UNDECODABLE = "Undecodable payload"
MISSING_ITEM = "Missing item field"
ERROR_TYPE = "PersistentError"
PROCESSOR_VERSION = "processor-v1"
UNKNOWN = "UNKNOWN"
PROCESSED = "processed"
DEAD_LETTER = "dead_letter"


def validation_error(amount: Column, item: Column) -> Column:
    """Ordered rules, first failure wins; null means the order is valid.

    1. an amount that is NaN or not above zero: ``Invalid amount: <amount>``;
    2. a null or empty item: ``Missing item field`` (a blank item passes).

    Few amounts are ever written out.  Doing it in a lambda keeps its long expression out of the code generated
    for every order, which the JVM only compiles up to a certain length.
    """
    written = F.get(F.transform(F.array(amount), decimal_text), F.lit(0))
    return F.when(
        F.isnan(amount) | (amount <= F.lit(0.0)),
        F.concat(F.lit("Invalid amount: "), written),
    ).when(item.isNull() | (item == F.lit("")), F.lit(MISSING_ITEM))


def validate_orders(decoded: DataFrame) -> DataFrame:
    """Decoded orders with their ``error_message`` (null when valid)."""
    return decoded.filter("decoded").withColumn(
        "error_message", validation_error(F.col("amount"), F.col("item"))
    )


def route_orders(decoded: DataFrame) -> DataFrame:
    """Every record with ``outcome`` ('processed' or 'dead_letter') and ``error_message``.

    A record that does not decode is a dead letter with 'Undecodable payload'; a decoded
    record that fails validation carries the rule's message; every other record is
    processed.  Nothing here can fail the job.
    """
    message = F.when(~F.col("decoded"), F.lit(UNDECODABLE)).otherwise(
        validation_error(F.col("amount"), F.col("item"))
    )
    return decoded.withColumn("error_message", message).withColumn(
        "outcome", F.when(F.col("error_message").isNull(), F.lit(PROCESSED)).otherwise(F.lit(DEAD_LETTER))
    )


def dead_letter_fields(failed_at: Column | None = None) -> list[Column]:
    """The seven fields of a rejected record's dead letter; the payload is not kept."""
    return [
        F.col("topic").alias("original_topic"),
        F.col("partition").alias("original_partition"),
        F.col("offset").alias("original_offset"),
        F.col("key_text").alias("original_key"),
        F.lit(ERROR_TYPE).alias("error_type"),
        F.col("error_message"),
        (failed_at if failed_at is not None else wall_clock_text()).alias("failed_at"),
    ]


def dead_letter_records(routed: DataFrame, failed_at: Column | None = None) -> DataFrame:
    """The dead letter of every rejected record."""
    return routed.filter(F.col("outcome") == DEAD_LETTER).select(*dead_letter_fields(failed_at))


def valid_orders(routed: DataFrame) -> DataFrame:
    """The records routed to the processed output."""
    return routed.filter(F.col("outcome") == PROCESSED)


def profile_lookup(orders: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``customer_name`` and ``customer_tier`` from the current profile of ``user_id``.

    Ids match exactly (case and spaces matter).  A stored null name or tier stays null; an
    order with no current profile gets 'UNKNOWN' for both.  The profile table is joined as
    is: adaptive execution broadcasts it when small and splits a hot customer's orders
    across tasks when it is not.  For orders of a stream, the join does both by itself.
    """
    p = profiles.select(
        F.col("user_id").alias("_profile_user"),
        F.col("name").alias("_profile_name"),
        F.col("tier").alias("_profile_tier"),
        F.lit(True).alias("_profile_hit"),
    )
    if orders.isStreaming:
        joined = stream_lookup_join(orders, p, "user_id", "_profile_user", "offset")
    else:
        joined = orders.join(p, orders["user_id"] == p["_profile_user"], "left")
    hit = F.col("_profile_hit").isNotNull()
    return joined.withColumn(
        "customer_name", F.when(hit, F.col("_profile_name")).otherwise(F.lit(UNKNOWN))
    ).withColumn(
        "customer_tier", F.when(hit, F.col("_profile_tier")).otherwise(F.lit(UNKNOWN))
    ).drop("_profile_user", "_profile_name", "_profile_tier", "_profile_hit")


def tier_discount_lookup(orders: DataFrame, discounts: DataFrame) -> DataFrame:
    """Add the ``discount`` rate of ``customer_tier`` (exact match); unlisted tiers get 0.0."""
    d = discounts.select(F.col("tier").alias("_discount_tier"), F.col("discount").alias("_discount_rate"))
    joined = lookup_join(orders, d, orders["customer_tier"] == d["_discount_tier"], "left")
    return joined.withColumn(
        "discount", F.coalesce(F.col("_discount_rate"), F.lit(0.0))
    ).drop("_discount_tier", "_discount_rate")


def enrich_orders(
    valid: DataFrame, profiles: DataFrame, discounts: DataFrame, processed_at: Column | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """The 13-field processed order (plus the record's coordinates, key, timestamp and the columns to ``keep``).

    ``amount_after_discount`` is ``amount * (1 - discount)`` rounded to cents on its exact
    binary value.  ``processed_at`` defaults to the query's wall clock.
    """
    processed_at = processed_at if processed_at is not None else wall_clock_text()
    enriched = with_discounted(
        tier_discount_lookup(profile_lookup(valid, profiles), discounts), "amount", "discount", "amount_after_discount"
    )
    return enriched.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "key",
        *schemas.ORDER_COLUMNS,
        "customer_name",
        "customer_tier",
        "discount",
        "amount_after_discount",
        processed_at.alias("processed_at"),
        F.lit(PROCESSOR_VERSION).alias("processor_version"),
        *keep,
    )


def discount_variants(valid: DataFrame, rates=(0.10, 0.20)) -> DataFrame:
    """Each valid order once per discount rate, with its rounded net amount."""
    rate = F.explode(F.array(*[F.lit(float(r)) for r in rates])).alias("discount")
    rows = valid.select("partition", "offset", "amount", rate)
    return with_discounted(rows, "amount", "discount", "amount_after_discount").select(
        "partition", "offset", "discount", "amount", "amount_after_discount"
    )


def positive_orders(processed: DataFrame) -> DataFrame:
    """Processed orders whose net is above zero: they feed alerts and per-user windows."""
    net = F.col("amount_after_discount")
    return processed.filter((net > F.lit(0.0)) & ~F.isnan(net))


def high_value_orders(processed: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Processed orders whose net is strictly above ``threshold``."""
    net = F.col("amount_after_discount")
    return processed.filter((net > F.lit(float(threshold))) & ~F.isnan(net))


def discount_audit(processed: DataFrame, profile_log: DataFrame, discounts: DataFrame) -> DataFrame:
    """Orders whose customer had a tier with another rate when they ordered than the one applied.

    The profile in force is the newest record (greatest offset, then partition) written at or before the
    order's time.  ``tier_then`` is its tier, or 'UNKNOWN' when there was none or it was deleted.
    """
    record = F.struct("offset", "partition", F.col("profile").isNotNull().alias("exists"), F.col("profile.tier").alias("tier"))
    then = as_of_greatest(processed, profile_log, ["user_id"], "timestamp", "timestamp", record, "_then")
    tier = F.when(F.col("_then.exists"), F.col("_then.tier")).otherwise(F.lit(UNKNOWN))
    applied = then.select(
        "partition", "offset", "user_id", "timestamp", "amount", tier.alias("tier_then"), F.col("customer_tier").alias("_tier"),
        F.col("discount").alias("_discount"), "amount_after_discount")
    due = tier_discount_lookup(applied.withColumn("customer_tier", F.col("tier_then")), discounts)
    wrong = due.where(F.col("discount") != F.col("_discount"))
    return with_discounted(wrong, "amount", "discount", "net_due").select(
        "partition", "offset", "user_id", "timestamp", "tier_then", F.col("_tier").alias("customer_tier"),
        F.col("discount").alias("discount_due"), F.col("_discount").alias("discount"), "net_due", "amount_after_discount")


def replayed_dead_letters(
    decoded: DataFrame, profiles: DataFrame, discounts: DataFrame
) -> DataFrame:
    """Every dead letter with what becomes of it once misspelled and quoted amounts are repaired.

    ``decoded`` comes from decoding with ``repair_amounts``: a record whose amount was repaired was a dead
    letter before, and any other is judged as before.  Recovered orders carry the fields of processed ones.
    """
    dead = route_orders(decoded).where(F.col("repaired") | (F.col("outcome") == DEAD_LETTER))
    recovered = F.col("outcome") == PROCESSED
    outcome = F.when(recovered, F.lit("recovered")).otherwise(F.lit("rejected"))
    rows = enrich_orders(dead, profiles, discounts, keep=("outcome", "error_message"))
    return rows.select(
        "topic", "partition", "offset", "key", outcome.alias("outcome"), "error_message",
        *[F.when(recovered, F.col(c)).alias(c) for c in schemas.PROCESSED_COLUMNS])
