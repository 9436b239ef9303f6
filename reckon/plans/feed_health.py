"""Volume and hygiene reports over the order and receipt feeds.

Each job takes ``(spark, tables_dir)``.  The ``*_SQL`` constants state the same
results in DuckDB SQL over views named after the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.functions.render import order_line, receipt_line
from reckon.functions.times import epoch_to_ts
from reckon.operators import profiles
from reckon.operators.reconcile import merge_feeds
from reckon.operators.reconcile import paid_orders as keep_paid
from reckon.sources.sinks import write_lines
from reckon.sources.tables import pay_orders, pay_receipts
from reckon.session import scratch_dir

# Both feeds as one relation, the shape most reports start from.
_FEEDS_SQL = """
WITH feeds AS (
  SELECT 'order' AS side, pay_order_no, order_no, CAST(NULL AS VARCHAR) AS channel_code,
         event_time, arrived_at FROM pay_orders
  UNION ALL
  SELECT 'receipt', pay_order_no, NULL, channel_code, event_time, arrived_at FROM pay_receipts)
"""


def feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.both_feeds(pay_orders(spark, tables_dir), pay_receipts(spark, tables_dir))


def paid_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with a payment number, all four columns unchanged."""
    return keep_paid(pay_orders(spark, tables_dir))


PAID_ORDERS_SQL = """
SELECT order_no, pay_order_no, event_time, arrived_at FROM pay_orders
WHERE order_no IS NOT NULL AND pay_order_no IS NOT NULL AND pay_order_no <> ''
"""


def merged_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds in one timeline tagged by side; nothing filtered or changed."""
    return merge_feeds(pay_orders(spark, tables_dir), pay_receipts(spark, tables_dir),
                       extra=["arrived_at"]).select(
        "side", "pay_order_no", "order_no", "channel_code", "event_time", "arrived_at")


MERGE_FEEDS_SQL = _FEEDS_SQL + "SELECT * FROM feeds"


def event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epoch-second event times of both feeds as UTC timestamps."""
    return feeds(spark, tables_dir).select(
        "side", "pay_order_no", "event_time", epoch_to_ts(F.col("event_time")).alias("event_ts"))


EVENT_TIME_SQL = _FEEDS_SQL + """
SELECT side, pay_order_no, event_time, to_timestamp(event_time) AS event_ts FROM feeds"""


def report_line_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order and receipt rendered as one line of the record export format."""
    o = pay_orders(spark, tables_dir).select(
        order_line(F.col("order_no"), F.col("pay_order_no"), F.col("event_time")).alias("line"))
    r = pay_receipts(spark, tables_dir).select(
        receipt_line(F.col("pay_order_no"), F.col("channel_code"), F.col("event_time")).alias("line"))
    return o.unionByName(r)


def report_lines(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write the record lines as text files and read them back."""
    folder = folder or scratch_dir(spark, "report_lines")
    write_lines(report_line_rows(spark, tables_dir), folder)
    return spark.read.option("lineSep", "\n").text(folder).select(F.col("value").alias("line"))


REPORT_LINES_SQL = """
SELECT 'OrderEvent{orderNo=''' || coalesce(order_no, 'null') || ''', payOrderNo=''' ||
       coalesce(pay_order_no, 'null') || ''', eventTime=' || coalesce(CAST(event_time AS VARCHAR), 'null') || '}' AS line
FROM pay_orders
UNION ALL
SELECT 'ReceiptEvent{payOrderNo=''' || coalesce(pay_order_no, 'null') || ''', channelCode=''' ||
       coalesce(channel_code, 'null') || ''', eventTime=' || coalesce(CAST(event_time AS VARCHAR), 'null') || '}'
FROM pay_receipts
"""


def channel_code_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.channel_profile(pay_receipts(spark, tables_dir))


CHANNEL_CODE_PROFILE_SQL = """
SELECT channel_code, lower(regexp_replace(channel_code, '[ \\t\\n\\x0B\\f\\r]', '', 'g')) AS normalized,
       count(*) AS rows
FROM pay_receipts GROUP BY channel_code
"""


def implausible_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.implausible_times(feeds(spark, tables_dir))


IMPLAUSIBLE_EVENT_TIMES_SQL = _FEEDS_SQL + """
SELECT side, pay_order_no, order_no, channel_code, event_time, arrived_at,
       CASE WHEN event_time IS NULL THEN 'missing' WHEN event_time < 1767225600 THEN 'too_early'
            ELSE 'too_late' END AS problem
FROM feeds WHERE event_time IS NULL OR event_time < 1767225600 OR event_time >= 1798761600"""


def feed_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.arrival_lag(feeds(spark, tables_dir))


FEED_ARRIVAL_LAG_SQL = _FEEDS_SQL + """
, lagged AS (
  SELECT side, arrived_at, epoch_us(arrived_at) / 1e6 - event_time AS lag FROM feeds
  WHERE event_time IS NOT NULL)
SELECT side, to_timestamp(floor(epoch_us(arrived_at) / 3600000000) * 3600) AS hour_start,
       count(*) AS rows, count(*) FILTER (WHERE lag > 60) AS late_rows, max(lag) AS max_lag_seconds
FROM lagged GROUP BY ALL"""


def feed_volume_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.volume_per_minute(feeds(spark, tables_dir))


FEED_VOLUME_PER_MINUTE_SQL = _FEEDS_SQL + """
SELECT side, to_timestamp(floor(event_time / 60) * 60) AS minute_start, count(*) AS rows
FROM feeds WHERE event_time IS NOT NULL GROUP BY ALL"""


def daily_feed_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.daily_summary(feeds(spark, tables_dir))


DAILY_FEED_SUMMARY_SQL = _FEEDS_SQL + """
, distinct_rows AS (
  SELECT side, pay_order_no, order_no, channel_code, event_time, arrived_at, count(*) AS copies
  FROM feeds GROUP BY ALL)
SELECT side, DATE '1970-01-01' + CAST(floor(event_time / 86400) AS INTEGER) AS day,
       sum(copies) AS rows, count(DISTINCT pay_order_no) AS distinct_keys,
       coalesce(sum(copies) FILTER (WHERE pay_order_no IS NULL), 0) AS null_keys,
       sum(copies) - count(*) AS extra_copies
FROM distinct_rows GROUP BY ALL"""


def unpaid_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.unpaid_counts(pay_orders(spark, tables_dir))


UNPAID_ORDER_COUNTS_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(event_time / 86400) AS INTEGER) AS day, count(*) AS orders,
       count(*) FILTER (WHERE pay_order_no = '') AS unpaid_empty,
       count(*) FILTER (WHERE pay_order_no IS NULL) AS unpaid_null
FROM pay_orders GROUP BY ALL"""


def repeated_payment_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.repeated_keys(feeds(spark, tables_dir))


REPEATED_PAYMENT_KEYS_SQL = _FEEDS_SQL + """
SELECT side, pay_order_no, count(*) AS rows, count(DISTINCT event_time) AS distinct_times,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM feeds WHERE pay_order_no IS NOT NULL AND pay_order_no <> ''
GROUP BY ALL HAVING count(*) >= 2"""


def hot_payment_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.hottest_keys(feeds(spark, tables_dir))


HOT_PAYMENT_KEYS_SQL = _FEEDS_SQL + """
, counts AS (
  SELECT pay_order_no, count(*) FILTER (WHERE side = 'order') AS order_rows,
         count(*) FILTER (WHERE side = 'receipt') AS receipt_rows, count(*) AS total_rows
  FROM feeds WHERE pay_order_no IS NOT NULL GROUP BY pay_order_no)
SELECT CAST(row_number() OVER (ORDER BY total_rows DESC, pay_order_no) AS INTEGER) AS rank,
       pay_order_no, order_rows, receipt_rows, total_rows
FROM counts ORDER BY total_rows DESC, pay_order_no LIMIT 20"""


def repeated_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.repeated_rows(feeds(spark, tables_dir))


REPEATED_FEED_ROWS_SQL = _FEEDS_SQL + """
SELECT side, pay_order_no, order_no, channel_code, event_time, arrived_at, count(*) AS copies
FROM feeds GROUP BY ALL HAVING count(*) >= 2"""


def distinct_payment_keys_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.distinct_keys_approx(feeds(spark, tables_dir))


def out_of_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.out_of_order(feeds(spark, tables_dir))


OUT_OF_ORDER_ROWS_SQL = _FEEDS_SQL + """
, arrivals AS (
  SELECT side, arrived_at, max(event_time) AS m FROM feeds GROUP BY side, arrived_at),
seen AS (
  SELECT side, arrived_at,
         max(m) OVER (PARTITION BY side ORDER BY arrived_at
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_time
  FROM arrivals)
SELECT f.side, f.pay_order_no, f.event_time, f.arrived_at, s.max_seen_time,
       s.max_seen_time - f.event_time AS behind_seconds
FROM feeds f JOIN seen s USING (side, arrived_at)
WHERE f.event_time < s.max_seen_time"""


def rows_behind_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that arrive behind the event-time clock set by the slower of both feeds."""
    return profiles.behind_shared_clock(feeds(spark, tables_dir))


ROWS_BEHIND_CLOCK_SQL = _FEEDS_SQL + """
, plausible AS (
  SELECT *, CASE WHEN event_time >= 1767225600 AND event_time < 1798761600 THEN event_time END AS t FROM feeds),
arrivals AS (
  SELECT arrived_at, max(t) FILTER (side = 'order') AS o, max(t) FILTER (side = 'receipt') AS r
  FROM plausible GROUP BY arrived_at),
clocks AS (
  SELECT arrived_at, max(o) OVER earlier AS o, max(r) OVER earlier AS r FROM arrivals
  WINDOW earlier AS (ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT side, pay_order_no, event_time, arrived_at, least(o, r) AS clock_time, least(o, r) - event_time AS behind_seconds
FROM plausible JOIN clocks USING (arrived_at)
WHERE o IS NOT NULL AND r IS NOT NULL AND t < least(o, r)"""


def sliding_receipt_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.sliding_channel_counts(pay_receipts(spark, tables_dir))


SLIDING_RECEIPT_COUNTS_SQL = """
SELECT CAST(floor(event_time / 60) AS BIGINT) * 60 - 60 * k AS window_start, channel_code, count(*) AS receipts
FROM pay_receipts, range(5) AS t(k)
WHERE event_time IS NOT NULL GROUP BY ALL"""
