"""Comparing what order payloads hold with the declared order schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.sources.json_codec import JSON_OPTIONS

ABSENT = "absent"
# JSON types that each field of an order may have.
ALLOWED = {
    "order_id": ["int"],
    "user_id": ["string"],
    "item": ["string"],
    "amount": ["int", "double"],
    "category": ["string"],
    "created_at": ["string"],
    "source": ["string", "null", ABSENT],
}


def _json_type(kind: Column, is_int: Column) -> Column:
    """'null', 'boolean', 'string', 'array', 'object', 'int' (32 bits, no point or exponent) or 'double'."""
    return (
        F.when(kind.isNull() | (kind == "VOID"), "null").when(kind == "BOOLEAN", "boolean").when(kind == "STRING", "string")
        .when(kind.startswith("ARRAY"), "array").when(kind.startswith("OBJECT"), "object")
        .when((kind == "BIGINT") & is_int, "int").otherwise("double"))


def payload_fields(log: DataFrame) -> DataFrame:
    """The top-level fields of every record whose value is UTF-8 text of one JSON object.

    Columns: the record's coordinates, ``timestamp`` and ``found``, an array of (field, type) in which order
    fields that the object lacks have the type 'absent'; null for other records.
    """
    raw = F.col("value").cast("string")
    text = F.when(F.is_valid_utf8(raw), raw)
    # The second, empty object shows that the text ends where its object does.
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), "array<map<string, variant>>", JSON_OPTIONS)
    objects = log.select(*schemas.LOG_COORDINATES, "timestamp", parsed.alias("_parsed"))
    fields = objects.select(*schemas.LOG_COORDINATES, "timestamp", F.when(F.size("_parsed") == 2, F.get("_parsed", F.lit(0))).alias("_fields"))

    def pair(field: Column, kind: Column) -> Column:
        return F.struct(field.alias("field"), kind.alias("type"))

    # Two steps, so that each value's type is read once.
    kinds = F.transform(F.map_entries("_fields"), lambda e: F.struct(
        e["key"].alias("field"), F.schema_of_variant(e["value"]).alias("kind"), F.try_variant_get(e["value"], "$", "int").isNotNull().alias("is_int")))
    present = F.transform(kinds, lambda e: pair(e["field"], _json_type(e["kind"], e["is_int"])))
    missing = F.array_except(F.array(*map(F.lit, schemas.ORDER_COLUMNS)), F.map_keys("_fields"))
    found = F.array_distinct(F.concat(present, F.transform(missing, lambda name: pair(name, F.lit(ABSENT)))))
    return fields.select(*schemas.LOG_COORDINATES, "timestamp", found.alias("found"))


def schema_drift(fields: DataFrame) -> DataFrame:
    """Per field and type found in the payloads: how many objects, since when and until when, and a status.

    ``status`` is 'extra' for a field outside the order schema, 'ok' for a type that the schema allows and
    'violation' for any other.
    """
    field, pairs = F.col("field"), [F.struct(F.lit(name), F.lit(kind)) for name, kinds in ALLOWED.items() for kind in kinds]
    status = F.when(~field.isin(schemas.ORDER_COLUMNS), "extra").when(F.struct("field", "type").isin(pairs), "ok").otherwise("violation")
    # The outer generator keeps the optimizer from parsing every payload once more, to skip those without fields.
    return fields.select("timestamp", F.inline_outer("found")).where("field is not null").groupBy("field", "type").agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    ).select("field", "type", status.alias("status"), "records", "first_seen", "last_seen")
