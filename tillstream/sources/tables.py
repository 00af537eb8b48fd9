"""Batch and stream readers for the order tables, each with its declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillstream import schemas

# Table name -> declared schema.
TABLE_SCHEMAS = {
    "order_log": schemas.LOG_RECORD,
    "profile_log": schemas.PROFILE_LOG,
    "offset_commits": schemas.OFFSET_COMMITS,
    "offset_readings": schemas.OFFSET_READINGS,
    "tier_discounts": schemas.TIER_DISCOUNTS,
    "group_subscriptions": schemas.GROUP_SUBSCRIPTIONS,
}


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` lives in a folder of Parquet tables."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the order tables with its declared schema (no inference)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_table_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files of table ``name`` as a stream, from the earliest file."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


class OrderTables:
    """The order tables of one folder, read with declared schemas.

    Each table is listed once per instance: every plan built from one instance reads the same
    files, so results computed together (such as the parts of a health report) come from one
    consistent read even while new files land in the folder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._read: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        if name not in self._read:
            self._read[name] = read_table(self.spark, self.folder, name)
        return self._read[name]

    @property
    def order_log(self) -> DataFrame:
        return self.read("order_log")

    @property
    def profile_log(self) -> DataFrame:
        return self.read("profile_log")

    @property
    def offset_commits(self) -> DataFrame:
        return self.read("offset_commits")

    @property
    def offset_readings(self) -> DataFrame:
        return self.read("offset_readings")

    @property
    def tier_discounts(self) -> DataFrame:
        return self.read("tier_discounts")

    @property
    def group_subscriptions(self) -> DataFrame:
        return self.read("group_subscriptions")
