"""Routing and projection jobs over ``int_feed``.

Several outputs are written from one pass: rows are tagged with their route and
written with ``partitionBy('route')``, so the input is read once for all outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.operators.routing import square, tag_routes, tee_routes, typed_order_routes
from reckon.session import scratch_dir
from reckon.sources.sinks import read_split, write_split
from reckon.sources.tables import int_feed


def output_tag_tee(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Every integer to ``main`` unchanged and ``'sideout-' + value`` to ``side``; two outputs."""
    folder = folder or scratch_dir(spark, "output_tag_tee")
    tagged = tag_routes(int_feed(spark, tables_dir), tee_routes())
    write_split(tagged, folder, "route", ["main", "side"])
    return read_split(spark, folder).select("route", "value_id", "value", "side_text")


OUTPUT_TAG_TEE_SQL = """
SELECT 'main' AS route, value_id, value, CAST(NULL AS VARCHAR) AS side_text FROM int_feed
UNION ALL
SELECT 'side', value_id, NULL, 'sideout-' || coalesce(CAST(value AS VARCHAR), 'null') FROM int_feed"""


def output_tag_typed(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Each integer to the side output as a partly filled order; main output written empty."""
    folder = folder or scratch_dir(spark, "output_tag_typed")
    tagged = tag_routes(int_feed(spark, tables_dir), typed_order_routes())
    outputs = write_split(tagged, folder, "route", ["main", "side"])
    return spark.read.parquet(outputs["side"]).select("value_id", "order_no", "pay_order_no",
                                                      "event_time")


OUTPUT_TAG_TYPED_SQL = """
SELECT value_id, CAST(value AS VARCHAR) AS order_no, CAST(NULL AS VARCHAR) AS pay_order_no,
       CAST(NULL AS BIGINT) AS event_time FROM int_feed"""


def square_integers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value squared as a 64-bit integer."""
    return int_feed(spark, tables_dir).select("value_id", "value", square(F.col("value")).alias("square"))


SQUARE_INTEGERS_SQL = """
SELECT value_id, value, CAST(value AS BIGINT) * CAST(value AS BIGINT) AS square FROM int_feed"""
