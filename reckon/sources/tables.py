"""Access to the Parquet tables of the payment and text domains."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER_COLUMNS = ["order_no", "pay_order_no", "event_time", "arrived_at"]
RECEIPT_COLUMNS = ["pay_order_no", "channel_code", "event_time", "arrived_at"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def pay_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pay_orders").select(*ORDER_COLUMNS)


def pay_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pay_receipts").select(*RECEIPT_COLUMNS)


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines")


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def int_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "int_feed")


def with_row_key(table: DataFrame, name: str = "row_key") -> DataFrame:
    """Add a 64-bit key of each row's own, the same whenever the table is read.

    It is made of the row's file and place, so ``table`` has to be as read from Parquet files.
    """
    return table.select("*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(name))
