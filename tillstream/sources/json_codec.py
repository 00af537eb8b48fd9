"""JSON order payloads: decoding log values into typed orders, and encoding processed orders.

Decoding reads each top-level field as a variant, which keeps the JSON type it was written with.  A payload
that breaks the rules becomes a flagged row instead of a failed job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions import key_text

JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
_RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp", "key"]
# Exactly one number as JSON writes it.
_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _parse(text: Column, fields: list[str]) -> Column:
    """``[object, {}]`` if the text is one JSON object, with the given top-level fields as variants.

    The second, empty object shows that the text ends where its object does.
    """
    schema = ", ".join(f"{name}: variant" for name in fields)
    return F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), f"array<struct<{schema}>>", JSON_OPTIONS)


def _number(value: Column, kind: Column, text: Column) -> Column:
    """A variant's number as a double, NaN included; null for any other type and for a spelled-out infinity."""
    number = F.try_variant_get(value, "$", "double")
    infinity = (F.abs(number) == F.lit(float("inf"))) & text.rlike("(?i)[:\\s+-]inf")
    negative_zero = (number == 0) & text.rlike(r'"amount"\s*:\s*-0')  # variants keep no sign of zero
    numeric = kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL")
    return F.when(numeric & ~infinity, F.when(negative_zero, F.lit(-0.0)).otherwise(number))


def decode_orders(log: DataFrame, repair_amounts: bool = False) -> DataFrame:
    """Every log record with its decode outcome and typed order fields.

    A record is ``decoded`` when its value is valid UTF-8 holding one JSON object with an int
    ``order_id``, a string ``user_id`` and a numeric ``amount`` (NaN included).  The other fields are
    taken when they are strings, else null.  Columns: the log coordinates and timestamp, ``key``,
    ``key_text``, ``decoded`` and the seven order fields (null when the record does not decode).

    ``repair_amounts`` also takes the amount from a field spelled ``Amount`` when there is no ``amount``, and
    from a string that is exactly one JSON number, and adds ``repaired``, true where that gave the amount.
    """
    raw = F.col("value").cast("string")
    # Each step is read several times by the next, so each stays its own projection.
    texts = log.select(*_RECORD_COLUMNS, F.when(F.is_valid_utf8(raw), raw).alias("_text"))
    parsed = texts.select("*", _parse(F.col("_text"), schemas.ORDER_COLUMNS).alias("_parsed"))
    order = F.get("_parsed", F.lit(0))
    values = parsed.select(
        *_RECORD_COLUMNS, "_text", (F.size("_parsed") == 2).alias("_whole"),
        *[order[name].alias(f"_{name}") for name in schemas.ORDER_COLUMNS])
    if repair_amounts:
        renamed = F.get(_parse(F.col("_text"), ["Amount"]), F.lit(0))["Amount"]
        values = values.withColumn("_renamed", F.col("_amount").isNull()).withColumn("_amount", F.coalesce("_amount", renamed))
    typed = values.select("*", *[F.schema_of_variant(f"_{name}").alias(f"_{name}_type") for name in schemas.ORDER_COLUMNS])

    def when_type(name: str, kind: str, target: str) -> Column:
        return F.when(F.col(f"_{name}_type") == kind, F.try_variant_get(F.col(f"_{name}"), "$", target))

    amount = _number(F.col("_amount"), F.col("_amount_type"), F.col("_text"))
    repaired = F.lit(False)
    if repair_amounts:
        quoted = when_type("amount", "STRING", "string")
        number_quoted = F.coalesce(quoted.rlike(_JSON_NUMBER), F.lit(False))
        amount = F.when(number_quoted, quoted.try_cast("double")).otherwise(amount)
        repaired = F.col("_renamed") | number_quoted
    fields = {"order_id": when_type("order_id", "BIGINT", "int"), "amount": amount}
    order = [fields.get(name, when_type(name, "STRING", "string")).alias(name) for name in schemas.ORDER_COLUMNS]
    read = typed.select(*_RECORD_COLUMNS, "_whole", repaired.alias("_repaired"), F.struct(*order).alias("_order"))
    decoded = F.col("_whole")
    for name in ("order_id", "user_id", "amount"):
        decoded = decoded & F.col("_order")[name].isNotNull()
    checked = read.select(*_RECORD_COLUMNS, "_order", "_repaired", F.coalesce(decoded, F.lit(False)).alias("_decoded"))
    found = F.struct(
        key_text("key").alias("key_text"),
        F.col("_decoded").alias("decoded"),
        *[F.when(F.col("_decoded"), F.col("_order")[name]).alias(name) for name in schemas.ORDER_COLUMNS],
        *([(F.col("_decoded") & F.col("_repaired")).alias("repaired")] if repair_amounts else []),
    )
    # The decoded fields leave through a one-row generator.  The optimizer never pushes a
    # filter on generated columns below the generator, so a later filter on the order
    # fields reads them instead of being rewritten into the scan as repeated parses.
    return checked.select(*_RECORD_COLUMNS, F.inline(F.array(found)))


def encode_json(columns: list[str | Column]) -> Column:
    """UTF-8 JSON bytes of one object holding ``columns``; null fields are written as null."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).cast("binary")


def decode_processed_view(records: DataFrame, value_column: str = "value") -> DataFrame:
    """Read processed-order JSON records with the ten-column view schema.

    Fields outside the view (``created_at``, ``source``, ``processor_version``) are dropped.
    """
    parsed = F.from_json(F.col(value_column).cast("string"), schemas.PROCESSED_VIEW)
    other = [c for c in records.columns if c != value_column]
    return records.select(*other, parsed.alias("_order")).select(*other, "_order.*")
