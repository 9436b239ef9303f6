"""Volume and hygiene profiles of the order and receipt feeds.

All of these are single aggregations (partial aggregate, one exchange, final
aggregate) or narrow projections; none needs more than one shuffle of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reckon.functions.times import epoch_to_ts, floor_seconds, ts_floor, ts_seconds, utc_day
from reckon.operators.ordering import max_before
from reckon.operators.reconcile import merge_feeds

#: Plausible event-time range: [2026-01-01, 2027-01-01) UTC in epoch seconds.
PLAUSIBLE_FROM = 1767225600
PLAUSIBLE_UNTIL = 1798761600
#: Rows whose payment numbers a task holds at once, on average.
TASK_KEYS = 400_000


def both_feeds(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Both feeds in one frame with ``side``, ``arrived_at`` kept; nothing filtered."""
    return merge_feeds(orders, receipts, extra=["arrived_at"])


def channel_profile(receipts: DataFrame) -> DataFrame:
    """Row count per stored channel spelling, with its lower-cased, space-free form."""
    return (receipts.groupBy("channel_code").agg(F.count(F.lit(1)).alias("rows"))
            .select("channel_code",
                    F.lower(F.regexp_replace("channel_code", "\\s", "")).alias("normalized"),
                    "rows"))


def implausible_times(feeds: DataFrame, lo: int = PLAUSIBLE_FROM, hi: int = PLAUSIBLE_UNTIL) -> DataFrame:
    """Rows whose event time is missing, before ``lo`` or at/after ``hi``."""
    t = F.col("event_time")
    problem = F.when(t.isNull(), F.lit("missing")).when(t < lo, F.lit("too_early")) \
        .when(t >= hi, F.lit("too_late"))
    return (feeds.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("side", "pay_order_no", "order_no", "channel_code", "event_time",
                    "arrived_at", "problem"))


def arrival_lag(feeds: DataFrame, late_after_seconds: float = 60.0) -> DataFrame:
    """Per side and arrival hour: rows, rows later than the allowance, and the largest lag."""
    lag = ts_seconds(F.col("arrived_at")) - F.col("event_time").cast("double")
    return (feeds.where(F.col("event_time").isNotNull())
            .withColumn("lag", lag)
            .groupBy("side", ts_floor(F.col("arrived_at"), 3600).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("lag") > late_after_seconds, 1)).alias("late_rows"),
                 F.max("lag").alias("max_lag_seconds")))


def volume_per_minute(feeds: DataFrame) -> DataFrame:
    """Rows per side and UTC minute of event time."""
    return (feeds.where(F.col("event_time").isNotNull())
            .groupBy("side", epoch_to_ts(floor_seconds(F.col("event_time"), 60)).alias("minute_start"))
            .agg(F.count(F.lit(1)).alias("rows")))


def daily_summary(feeds: DataFrame) -> DataFrame:
    """Per side and day: rows, distinct keys, null keys and extra exact copies.

    Exact copies are counted by first collapsing equal rows (a ``groupBy`` on all
    columns, where nulls group together), so the day aggregate sees one row per
    distinct record with its multiplicity.
    """
    cols = ["side", "pay_order_no", "order_no", "channel_code", "event_time", "arrived_at"]
    distinct_rows = feeds.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return (distinct_rows.groupBy("side", utc_day(F.col("event_time")).alias("day"))
            .agg(F.sum("copies").alias("rows"),
                 F.count_distinct("pay_order_no").alias("distinct_keys"),
                 F.sum(F.when(F.col("pay_order_no").isNull(), F.col("copies")).otherwise(0))
                  .alias("null_keys"),
                 (F.sum("copies") - F.count(F.lit(1))).alias("extra_copies")))


def unpaid_counts(orders: DataFrame) -> DataFrame:
    """Per day: all orders, orders with key '' and orders with a null key."""
    k = F.col("pay_order_no")
    return (orders.groupBy(utc_day(F.col("event_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(k == F.lit(""), 1)).alias("unpaid_empty"),
                 F.count(F.when(k.isNull(), 1)).alias("unpaid_null")))


def repeated_keys(feeds: DataFrame) -> DataFrame:
    """Payment numbers seen at least twice on one side ('' and null are not numbers).

    The number of tasks follows the number of rows, so the keys that one task holds do not grow with
    the feeds.  Equal times of a key are counted first, which also spreads a very frequent key.
    """
    k, tasks = F.col("pay_order_no"), feeds.count() // TASK_KEYS + 1
    times = (feeds.where(k.isNotNull() & (k != F.lit(""))).select("side", "pay_order_no", "event_time")
             .repartition(tasks, "side", "pay_order_no", "event_time")
             .groupBy("side", "pay_order_no", "event_time").agg(F.count(F.lit(1)).alias("n")))
    return (times.repartition(tasks, "side", "pay_order_no").groupBy("side", "pay_order_no")
            .agg(F.sum("n").alias("rows"),
                 F.count("event_time").alias("distinct_times"),
                 F.min("event_time").alias("first_time"),
                 F.max("event_time").alias("last_time"))
            .where(F.col("rows") >= 2))


def hottest_keys(feeds: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` payment-number values by rows over both feeds ('' counts, null not)."""
    counts = (feeds.where(F.col("pay_order_no").isNotNull())
              .groupBy("pay_order_no")
              .agg(F.count(F.when(F.col("side") == "order", 1)).alias("order_rows"),
                   F.count(F.when(F.col("side") == "receipt", 1)).alias("receipt_rows"))
              .withColumn("total_rows", F.col("order_rows") + F.col("receipt_rows")))
    # a distributed top-k (TakeOrderedAndProject); the window then ranks ``top`` rows only
    leaders = counts.orderBy(F.col("total_rows").desc(), F.col("pay_order_no")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("total_rows").desc(), F.col("pay_order_no")))
    return leaders.select(rank.cast("int").alias("rank"), "pay_order_no", "order_rows",
                          "receipt_rows", "total_rows")


def repeated_rows(feeds: DataFrame) -> DataFrame:
    """Rows delivered more than once, exactly alike, with their number of copies."""
    cols = ["side", "pay_order_no", "order_no", "channel_code", "event_time", "arrived_at"]
    return feeds.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def distinct_keys_approx(feeds: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null keys per side and day."""
    return (feeds.groupBy("side", utc_day(F.col("event_time")).alias("day"))
            .agg(F.approx_count_distinct("pay_order_no", rsd).alias("approx_keys")))


def out_of_order(feeds: DataFrame, bucket_micros: int = 60_000_000) -> DataFrame:
    """Rows whose event time is below the largest one already arrived on their feed."""
    timed = feeds.withColumn("_arrival", F.unix_micros("arrived_at"))
    seen = max_before(timed, ["side"], "_arrival", "event_time", bucket_micros, "max_seen_time")
    return (seen.where(F.col("event_time") < F.col("max_seen_time"))
            .select("side", "pay_order_no", "event_time", "arrived_at", "max_seen_time",
                    (F.col("max_seen_time") - F.col("event_time")).alias("behind_seconds")))


def with_shared_clock(feeds: DataFrame, lo: int = PLAUSIBLE_FROM, hi: int = PLAUSIBLE_UNTIL,
                      bucket_micros: int = 60_000_000) -> DataFrame:
    """Add the clock that both feeds share when a row arrives, and how far the row is behind it.

    A feed's clock is its largest event time that arrived strictly earlier, and the slower feed sets
    the shared one.  ``behind_seconds`` is null for rows that are not behind.  Times outside ``lo`` to
    ``hi`` neither advance a clock nor are behind it.  Rows without ``arrived_at`` are left out.
    """
    plausible = F.when((F.col("event_time") >= lo) & (F.col("event_time") < hi), F.col("event_time"))
    rows = feeds.where(F.col("arrived_at").isNotNull()).withColumn("_arrival", F.unix_micros("arrived_at"))
    for side in ("order", "receipt"):
        rows = max_before(rows.withColumn("_time", F.when(F.col("side") == side, plausible)), [], "_arrival",
                          "_time", bucket_micros, f"_{side}_clock")
    both = F.col("_order_clock").isNotNull() & F.col("_receipt_clock").isNotNull()
    clock = F.when(both, F.least("_order_clock", "_receipt_clock"))
    return rows.select(*feeds.columns, clock.alias("clock_time"),
                       F.when(plausible < clock, clock - plausible).alias("behind_seconds"))


def behind_shared_clock(feeds: DataFrame, lo: int = PLAUSIBLE_FROM, hi: int = PLAUSIBLE_UNTIL,
                        bucket_micros: int = 60_000_000) -> DataFrame:
    """Rows of either feed whose event time is below the shared clock (see :func:`with_shared_clock`)."""
    return (with_shared_clock(feeds, lo, hi, bucket_micros).where(F.col("behind_seconds").isNotNull())
            .select("side", "pay_order_no", "event_time", "arrived_at", "clock_time", "behind_seconds"))


def sliding_channel_counts(receipts: DataFrame, size: int = 300, slide: int = 60) -> DataFrame:
    """Receipts per channel in ``size``-second windows sliding by ``slide`` seconds of event time."""
    ts = epoch_to_ts(F.col("event_time"))
    win = F.window(ts, f"{size} seconds", f"{slide} seconds")
    return (receipts.where(F.col("event_time").isNotNull())
            .groupBy(win.alias("w"), "channel_code")
            .agg(F.count(F.lit(1)).alias("receipts"))
            .select(F.unix_seconds(F.col("w.start")).alias("window_start"), "channel_code", "receipts"))
