"""Avro order files: snappy-compressed, written and read with the declared order schema.

The writer schema makes every field but ``source`` required, so a null in a required field
fails the write instead of producing a file that breaks its readers.  Reading with the same
schema resolves files written by an older writer schema without ``source``: the field's
default (null) fills in.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from tillstream import schemas

# Spark's built-in Avro file format, named by class.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

_AVRO_TYPES = {"order_id": "int", "amount": "double"}


def order_avro_schema(with_source: bool = True) -> str:
    """The order record schema as Avro JSON; ``source`` is a nullable string defaulting to null."""
    fields = []
    for name in schemas.ORDER_COLUMNS:
        if name == "source":
            if with_source:
                fields.append({"name": "source", "type": ["null", "string"], "default": None})
            continue
        fields.append({"name": name, "type": _AVRO_TYPES.get(name, "string")})
    return json.dumps({"type": "record", "name": "Order", "namespace": "tillstream.orders", "fields": fields})


def write_orders_avro(orders: DataFrame, path: str, mode: str = "append", with_source: bool = True) -> None:
    """Write orders as snappy Avro files under ``path``, enforcing the order schema."""
    columns = [c for c in schemas.ORDER_COLUMNS if with_source or c != "source"]
    (
        orders.select(*columns)
        .write.format(AVRO_FORMAT)
        .option("avroSchema", order_avro_schema(with_source))
        .option("compression", "snappy")
        .mode(mode)
        .save(path)
    )


def read_orders_avro(spark: SparkSession, path: str) -> DataFrame:
    """Read Avro order files as typed rows with the declared order schema."""
    return spark.read.format(AVRO_FORMAT).option("avroSchema", order_avro_schema(True)).load(path).select(
        *schemas.ORDER_COLUMNS
    )
