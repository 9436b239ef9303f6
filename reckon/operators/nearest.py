"""Nearest records of the other side, in both directions of time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reckon.operators.reconcile import ORDER, RECEIPT, in_slices


def with_nearest_partners(rows: DataFrame, records: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """Add ``partner_before`` and ``partner_after`` to ``rows``, which are some of ``records``.

    They are the times of the other side's latest record of the same ``pay_order_no`` at or before the
    row's ``event_time``, and of its earliest one after it.  Records are first reduced to their different
    times.  Each key's times are windowed per slice, and the first and last times of its slices are
    carried across, so one key may hold much of all records.
    """
    sides = (ORDER, RECEIPT)
    at = {side: F.when(F.col(side), F.col("event_time")) for side in sides}
    times = in_slices(records.groupBy("pay_order_no", "event_time")
                      .agg(*[F.bool_or(F.col("side") == side).alias(side) for side in sides]), slice_seconds)
    slices = times.groupBy("pay_order_no", "slice").agg(
        *[F.max(at[side]).alias(f"last_{side}") for side in sides], *[F.min(at[side]).alias(f"first_{side}") for side in sides])
    by_slice = Window.partitionBy("pay_order_no").orderBy("slice")
    earlier = by_slice.rowsBetween(Window.unboundedPreceding, -1)
    later = by_slice.rowsBetween(1, Window.unboundedFollowing)
    slices = slices.select("pay_order_no", "slice", *[F.max(f"last_{side}").over(earlier).alias(f"earlier_{side}") for side in sides],
                           *[F.min(f"first_{side}").over(later).alias(f"later_{side}") for side in sides])
    within = Window.partitionBy("pay_order_no", "slice").orderBy("event_time")
    so_far, after = within.rowsBetween(Window.unboundedPreceding, 0), within.rowsBetween(1, Window.unboundedFollowing)
    times = times.select("pay_order_no", "event_time", "slice", *[F.max(at[side]).over(so_far).alias(f"before_{side}") for side in sides],
                         *[F.min(at[side]).over(after).alias(f"after_{side}") for side in sides])
    found = times.join(slices, ["pay_order_no", "slice"]).select(
        "pay_order_no", "event_time", *[F.coalesce(f"before_{side}", f"earlier_{side}").alias(f"before_{side}") for side in sides],
        *[F.coalesce(f"after_{side}", f"later_{side}").alias(f"after_{side}") for side in sides])
    is_order = F.col("side") == ORDER
    return rows.join(found, ["pay_order_no", "event_time"]).select(
        *[rows[name] for name in rows.columns],
        F.when(is_order, F.col(f"before_{RECEIPT}")).otherwise(F.col(f"before_{ORDER}")).alias("partner_before"),
        F.when(is_order, F.col(f"after_{RECEIPT}")).otherwise(F.col(f"after_{ORDER}")).alias("partner_after"))
