"""Groups of order numbers and payment numbers linked through shared use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reckon.operators.components import connected_components
from reckon.session import checkpoint_root
from reckon.sources.tables import pay_orders


def payment_key_groups(spark: SparkSession, tables_dir: str, min_nodes: int = 3) -> DataFrame:
    """Connected groups of order and payment numbers with at least ``min_nodes`` members.

    Nodes are ``o<order_no>`` and ``p<pay_order_no>`` (so equal spellings on the two
    sides stay distinct); each order row is an edge.  ``group_id`` is the group's
    smallest order number.
    """
    rows = pay_orders(spark, tables_dir).where(
        F.col("order_no").isNotNull() & (F.col("order_no") != "")
        & F.col("pay_order_no").isNotNull() & (F.col("pay_order_no") != ""))
    pairs = rows.groupBy("order_no", "pay_order_no").agg(F.count(F.lit(1)).alias("rows"))
    if min_nodes > 2:
        # Most orders have one payment number of their own; such a pair is a whole group and links nothing.
        payments = F.count(F.lit(1)).over(Window.partitionBy("order_no"))
        shared = pairs.groupBy("pay_order_no").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") > 1)
        pairs = (pairs.withColumn("payments", payments).join(shared, "pay_order_no", "left")
                 .where((F.col("payments") > 1) | F.col("orders").isNotNull()).select("order_no", "pay_order_no", "rows"))
    checkpoint_root(spark)
    pairs = pairs.withColumn("o_node", F.concat(F.lit("o"), F.col("order_no"))).checkpoint()
    comp = connected_components(pairs.select(F.col("o_node").alias("a"), F.concat(F.lit("p"), F.col("pay_order_no")).alias("b")))
    return (pairs.join(comp.withColumnRenamed("node", "o_node"), "o_node")
            .groupBy("component")
            .agg(F.min("order_no").alias("group_id"),
                 F.count_distinct("order_no").alias("order_numbers"),
                 F.count_distinct("pay_order_no").alias("payment_numbers"),
                 F.sum("rows").alias("order_rows"))
            .where(F.col("order_numbers") + F.col("payment_numbers") >= min_nodes)
            .select("group_id", "order_numbers", "payment_numbers", "order_rows"))
