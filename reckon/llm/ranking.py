"""First rows of each group without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Input partitions whose first rows are compared in one task before those of all are.
TOGETHER = 100


def first_rows(rows: DataFrame, group: list[str], order: list[Column], most: int, rank: str = "rank") -> DataFrame:
    """The first ``most`` rows of each group in ``order``, with their ``rank`` from 1.

    Rows are compared within their partition first, then for some partitions at a time, and what is
    left of a group at last.  So no step gets more than a few partitions' first rows of any group.
    """
    rows = rows.withColumns({"part": F.spark_partition_id(), "share": F.floor(F.spark_partition_id() / F.lit(TOGETHER))})
    for within in (["share", "part"], ["share"], []):
        ranked = Window.partitionBy(*group, *within).orderBy(*order)
        rows = rows.withColumn(rank, F.row_number().over(ranked)).where(F.col(rank) <= most)
    return rows.drop("part", "share")
