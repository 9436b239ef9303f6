"""Reconciliation jobs over the ``pay_orders`` and ``pay_receipts`` tables.

Every function named after a job takes ``(spark, tables_dir)``, where
``tables_dir`` holds ``<table>.parquet`` folders, and returns a DataFrame.
Records of one key are ordered by event time, orders before receipts on equal
times, then by their other columns (``arrived_at`` last) ascending, nulls first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reckon.functions.render import order_line, receipt_line
from reckon.functions.times import epoch_to_ts, floor_seconds, utc_day
from reckon.operators.nearest import with_nearest_partners
from reckon.operators.reconcile import (
    MATCHED, RESULT_COLUMNS, STATUSES, UNMATCHED_ORDER, UNMATCHED_RECEIPT,
    merge_feeds, paid_orders, reconcile_detail)
from reckon.session import scratch_dir
from reckon.sources.sinks import read_split, write_split
from reckon.sources.tables import pay_orders, pay_receipts

#: Seconds each side waits for a partner in the timed jobs.
DEFAULT_TIMEOUT = 5
TIEBREAK = ["arrived_at"]


def payment_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid orders and all receipts merged into one timeline with ``arrived_at``."""
    return merge_feeds(paid_orders(pay_orders(spark, tables_dir)), pay_receipts(spark, tables_dir),
                       extra=TIEBREAK)


def payment_detail(spark: SparkSession, tables_dir: str, order_timeout: int | None = None,
                   receipt_timeout: int | None = None) -> DataFrame:
    """Reconciliation result rows with their ``side``, ``event_time`` and ``replaced_by_time``."""
    return reconcile_detail(payment_timeline(spark, tables_dir), order_timeout, receipt_timeout,
                            TIEBREAK)


def reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every matched pair and every leftover or overwritten record, no timeout."""
    return payment_detail(spark, tables_dir).select(*RESULT_COLUMNS)


def reconcile_within(spark: SparkSession, tables_dir: str, order_timeout: int = DEFAULT_TIMEOUT,
                     receipt_timeout: int = DEFAULT_TIMEOUT) -> DataFrame:
    """As :func:`reconcile`, each side waiting only its own timeout (inclusive)."""
    return payment_detail(spark, tables_dir, order_timeout, receipt_timeout).select(*RESULT_COLUMNS)


def write_outcomes(result: DataFrame, folder: str) -> dict[str, str]:
    """Write one Parquet output per status under ``folder``; a rerun replaces them.

    The folders are named ``output=<status>``, and the files hold all result columns.
    """
    return write_split(result.select(*RESULT_COLUMNS, F.col("status").alias("output")), folder, "output", STATUSES)


def write_outputs(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write each outcome of :func:`reconcile` to its own folder and read all of them back."""
    folder = folder or scratch_dir(spark, "write_outputs")
    write_outcomes(reconcile(spark, tables_dir), folder)
    return read_split(spark, folder).select(*RESULT_COLUMNS)


def _alerts(spark: SparkSession, tables_dir: str, status: str, folder: str | None) -> DataFrame:
    folder = folder or scratch_dir(spark, "alerts")
    outputs = write_outcomes(reconcile(spark, tables_dir), folder)
    return spark.read.parquet(outputs[status])


def unmatched_orders(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Orders that found no receipt (no timeout), read back from their own output."""
    return _alerts(spark, tables_dir, UNMATCHED_ORDER, folder).select(
        "order_no", "pay_order_no", F.col("order_time").alias("event_time"))


def unmatched_receipts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Receipts that found no order (no timeout), read back from their own output."""
    return _alerts(spark, tables_dir, UNMATCHED_RECEIPT, folder).select(
        "pay_order_no", "channel_code", F.col("receipt_time").alias("event_time"))


def superseded_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records overwritten by a newer record of their side and key, with its time."""
    d = payment_detail(spark, tables_dir)
    return (d.where(F.col("status").startswith("superseded"))
            .select("side", "pay_order_no", "order_no", "channel_code", "event_time",
                    "replaced_by_time"))


def timeout_alert_rows(detail: DataFrame, order_timeout: int = DEFAULT_TIMEOUT,
                       receipt_timeout: int = DEFAULT_TIMEOUT) -> DataFrame:
    """Alerts for records that waited out their timeout, stamped with their deadline."""
    unmatched = F.col("status").isin(UNMATCHED_ORDER, UNMATCHED_RECEIPT)
    timeout = F.when(F.col("side") == "order", F.lit(order_timeout)).otherwise(F.lit(receipt_timeout))
    return (detail.where(unmatched & F.col("pay_order_no").isNotNull() & F.col("event_time").isNotNull())
            .select("side", "pay_order_no", "order_no", "channel_code", "event_time",
                    F.try_add(F.col("event_time"), timeout).cast("long").alias("alert_time")))


def timeout_alerts_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert rows of :func:`reconcile_within` computed in batch (the stream's final result)."""
    return timeout_alert_rows(payment_detail(spark, tables_dir, DEFAULT_TIMEOUT, DEFAULT_TIMEOUT))


def waiting_at_time(spark: SparkSession, tables_dir: str, at: int = 1773014400,
                    timeout: int = DEFAULT_TIMEOUT) -> DataFrame:
    """Records still waiting for a partner at epoch second ``at``, with their deadlines."""
    timeline = payment_timeline(spark, tables_dir).where(F.col("event_time") <= at)
    d = reconcile_detail(timeline, timeout, timeout, TIEBREAK)
    return (d.where(F.col("status").isin(UNMATCHED_ORDER, UNMATCHED_RECEIPT) & F.col("ends_key")
                    & F.col("pay_order_no").isNotNull()
                    & (F.col("event_time") + F.lit(timeout) >= F.lit(at)))
            .select("pay_order_no", "side", "order_no", "channel_code", "event_time",
                    F.try_add(F.col("event_time"), F.lit(timeout)).alias("deadline")))


def status_counts(result: DataFrame) -> DataFrame:
    """Result rows per UTC day (of the earlier of both times) and status."""
    day = utc_day(F.least(F.col("order_time"), F.col("receipt_time")))
    return result.groupBy(day.alias("day"), "status").agg(F.count(F.lit(1)).alias("rows"))


def reconcile_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count of timed reconciliation outcomes by status."""
    return status_counts(reconcile_within(spark, tables_dir))


def hourly_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of order time: paid orders, those matched within the wait, and the share."""
    r = reconcile_within(spark, tables_dir).where(F.col("order_time").isNotNull())
    return (r.groupBy(epoch_to_ts(floor_seconds(F.col("order_time"), 3600)).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("paid_orders"),
                 F.count(F.when(F.col("status") == MATCHED, 1)).alias("matched_orders"))
            .withColumn("match_rate", F.col("matched_orders") / F.col("paid_orders")))


def unmatched_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and stored channel: receipts, and those that found no order within the wait."""
    r = reconcile_within(spark, tables_dir).where(F.col("receipt_time").isNotNull())
    return (r.groupBy(utc_day(F.col("receipt_time")).alias("day"), "channel_code")
            .agg(F.count(F.lit(1)).alias("receipts"),
                 F.count(F.when(F.col("status") == UNMATCHED_RECEIPT, 1)).alias("unmatched")))


def alert_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of :func:`reconcile_within` with the nearest records of the other side, before and after.

    An alert without either has no partner at all; the others tell how late or early theirs was.
    """
    timeline = payment_timeline(spark, tables_dir)
    records = timeline.where(F.col("pay_order_no").isNotNull() & F.col("event_time").isNotNull())
    return with_nearest_partners(timeout_alerts_batch(spark, tables_dir).drop("alert_time"), records)


def _latencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (reconcile(spark, tables_dir).where(F.col("status") == MATCHED)
            .select("channel_code", (F.col("receipt_time") - F.col("order_time")).alias("latency")))


def match_latency_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: matched pairs and receipt latency min, max, mean, lower median, receipt-first."""
    lat, pairs = F.col("latency"), F.col("pairs")
    channel = Window.partitionBy("channel_code")
    # Pairs are counted per latency first, so a channel's rows never meet in one task.
    counts = (_latencies(spark, tables_dir).groupBy("channel_code", "latency").agg(F.count(F.lit(1)).alias("pairs"))
              .withColumns({"up_to": F.sum(pairs).over(channel.orderBy("latency")), "all": F.sum(pairs).over(channel)}))
    return (counts.groupBy("channel_code")
            .agg(F.sum(pairs).alias("pairs"), F.min(lat).alias("min_latency"),
                 F.max(lat).alias("max_latency"), (F.sum(lat * pairs) / F.sum(pairs)).alias("avg_latency"),
                 # lower median: the ceil(n/2)-th smallest latency
                 F.min(F.when(2 * F.col("up_to") >= F.col("all"), lat)).alias("median_latency"),
                 F.coalesce(F.sum(F.when(lat < 0, pairs)), F.lit(0)).alias("receipt_first")))


def order_payment_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order number: whether it has been paid, when first, and through which channel.

    An order number can be sent again and paid more than once.  It is ``paid`` with any matched
    row, else ``open`` while one still waits, ``replaced`` if all its rows were superseded, and
    ``unpaid`` if none carries a payment number.
    """
    rows = pay_orders(spark, tables_dir).where("order_no <> ''").groupBy("order_no").agg(F.count("*").alias("order_rows"))
    matched = F.col("status") == MATCHED
    first = F.min(F.when(matched, F.struct("receipt_time", F.col("channel_code").isNull().alias("unknown"), "channel_code")))
    outcomes = reconcile(spark, tables_dir).where("order_no <> ''").groupBy("order_no").agg(
        F.count(F.when(matched, 1)).alias("payments"), first.alias("first"),
        F.count(F.when(F.col("status") == UNMATCHED_ORDER, 1)).alias("waiting"),
        F.count(F.when(F.col("status") == "superseded_order", 1)).alias("superseded"))
    return rows.join(outcomes, "order_no", "left").select(
        "order_no", F.when(F.col("payments") > 0, "paid").when(F.col("waiting") > 0, "open")
        .when(F.col("superseded") > 0, "replaced").otherwise("unpaid").alias("status"),
        "order_rows", F.coalesce("payments", F.lit(0)).alias("payments"),
        F.col("first.receipt_time").alias("paid_time"), F.col("first.channel_code").alias("channel_code"))


def match_latency_quantiles_approx(spark: SparkSession, tables_dir: str,
                                   accuracy: int = 10000) -> DataFrame:
    """Per channel: exact pair count and approximate p50, p90, p99 receipt latency."""
    q = F.percentile_approx("latency", [0.5, 0.9, 0.99], accuracy)
    return (_latencies(spark, tables_dir).groupBy("channel_code")
            .agg(F.count(F.lit(1)).alias("pairs"), q.alias("q"))
            .select("channel_code", "pairs", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def hash_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a seeded hash of its values.

    Unlike ``DataFrame.sample`` the choice does not depend on partitioning or
    row order, so the same seed returns the same rows on any cluster layout.
    """
    scale = 1 << 30
    h = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns], F.lit(seed)), F.lit(scale))
    return df.where(h < F.lit(int(fraction * scale)))


def reconcile_audit_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                           seed: int = 20260302) -> DataFrame:
    """A reproducible sample of about ``fraction`` of the matched pairs."""
    matched = reconcile(spark, tables_dir).where(F.col("status") == MATCHED)
    return hash_sample(matched, fraction, seed)


def near_miss_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmatched receipts whose key equals an unmatched order's once case and outer spaces go.

    Distinct key spellings are paired first (few per normalised key), and rows
    are joined to those pairs afterwards, so records sharing one exact key are
    never paired with each other only to be thrown away.
    """
    r = reconcile(spark, tables_dir)
    norm = F.upper(F.trim(F.col("pay_order_no")))
    orders = (r.where(F.col("status") == UNMATCHED_ORDER)
              .select(F.col("pay_order_no").alias("order_key"), "order_no", "order_time",
                      norm.alias("norm")))
    receipts = (r.where(F.col("status") == UNMATCHED_RECEIPT)
                .select(F.col("pay_order_no").alias("receipt_key"), "channel_code", "receipt_time",
                        norm.alias("norm")))
    usable = F.col("norm").isNotNull() & (F.col("norm") != F.lit(""))
    key_pairs = (receipts.where(usable).select("norm", "receipt_key").distinct()
                 .join(orders.where(usable).select("norm", "order_key").distinct(), "norm")
                 .where(F.col("receipt_key") != F.col("order_key"))
                 .select("receipt_key", "order_key"))
    return (receipts.drop("norm").join(key_pairs, "receipt_key")
            .join(orders.drop("norm"), "order_key")
            .select("receipt_key", "order_key", "order_no", "order_time", "channel_code",
                    "receipt_time"))


def unmatched_alert_lines(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The two alert outputs of :func:`reconcile` rendered in the record export format.

    Unmatched orders become ``OrderEvent{...}`` lines and unmatched receipts
    ``ReceiptEvent{...}`` lines, written as text under ``<folder>/output=<status>``
    in one pass and read back with the output they came from.
    """
    folder = folder or scratch_dir(spark, "unmatched_alert_lines")
    r = reconcile(spark, tables_dir).where(F.col("status").isin(UNMATCHED_ORDER, UNMATCHED_RECEIPT))
    line = F.when(F.col("status") == UNMATCHED_ORDER,
                  order_line(F.col("order_no"), F.col("pay_order_no"), F.col("order_time"))) \
        .otherwise(receipt_line(F.col("pay_order_no"), F.col("channel_code"), F.col("receipt_time")))
    r.select(F.col("status").alias("output"), line.alias("value")) \
        .write.mode("overwrite").partitionBy("output").text(folder)
    return spark.read.option("lineSep", "\n").text(folder).select("output", F.col("value").alias("line"))


PAY_TIMELINE_SQL = """
  SELECT 'order' AS side, pay_order_no, order_no, CAST(NULL AS VARCHAR) AS channel_code, event_time, arrived_at
  FROM pay_orders WHERE order_no IS NOT NULL AND pay_order_no IS NOT NULL AND pay_order_no <> ''
  UNION ALL
  SELECT 'receipt', pay_order_no, NULL, channel_code, event_time, arrived_at FROM pay_receipts"""


def detail_sql(order_timeout: int | None, receipt_timeout: int | None,
               timeline_sql: str = PAY_TIMELINE_SQL, tiebreak: str = "arrived_at NULLS FIRST") -> str:
    """DuckDB statement of the matcher's result rows with side, event_time and replaced_by_time.

    ``timeline_sql`` yields ``side, pay_order_no, order_no, channel_code, event_time``
    and the columns ``tiebreak`` orders by.
    """

    def expired(nxt: str, waiting_time: str, waiting_side: str) -> str:
        parts = []
        if order_timeout is not None:
            parts.append(f"({waiting_side} = 'order' AND {nxt} > {waiting_time} + {order_timeout})")
        if receipt_timeout is not None:
            parts.append(f"({waiting_side} = 'receipt' AND {nxt} > {waiting_time} + {receipt_timeout})")
        return "coalesce(" + " OR ".join(parts) + ", FALSE)" if parts else "FALSE"

    return f"""
WITH timeline AS ({timeline_sql}),
seq AS (
  SELECT *, row_number() OVER w AS rn, lag(side) OVER w AS p_side, lag(event_time) OVER w AS p_time,
         lead(side) OVER w AS n_side, lead(event_time) OVER w AS n_time,
         lead(order_no) OVER w AS n_order_no, lead(channel_code) OVER w AS n_channel_code
  FROM timeline WHERE pay_order_no IS NOT NULL AND event_time IS NOT NULL
  WINDOW w AS (PARTITION BY pay_order_no ORDER BY event_time, CASE WHEN side = 'order' THEN 0 ELSE 1 END,
               order_no NULLS FIRST, channel_code NULLS FIRST, {tiebreak})),
runs AS (
  SELECT *, max(CASE WHEN p_side IS NULL OR p_side = side OR {expired('event_time', 'p_time', 'p_side')}
                     THEN rn END) OVER (PARTITION BY pay_order_no ORDER BY rn ROWS UNBOUNDED PRECEDING) AS run_start
  FROM seq),
waiting AS (
  SELECT side, pay_order_no, order_no, channel_code, event_time, n_side, n_time, n_order_no, n_channel_code
  FROM runs WHERE (rn - run_start) % 2 = 0
  UNION ALL
  SELECT side, pay_order_no, order_no, channel_code, event_time, NULL, NULL, NULL, NULL
  FROM timeline WHERE pay_order_no IS NULL OR event_time IS NULL),
detail AS (
  SELECT *, CASE WHEN n_side IS NULL OR {expired('n_time', 'event_time', 'side')} THEN 'unmatched_' || side
                 WHEN n_side = side THEN 'superseded_' || side ELSE 'matched' END AS status
  FROM waiting)
SELECT pay_order_no, status,
       CASE WHEN side = 'order' THEN order_no WHEN status = 'matched' THEN n_order_no END AS order_no,
       CASE WHEN side = 'order' THEN event_time WHEN status = 'matched' THEN n_time END AS order_time,
       CASE WHEN side = 'receipt' THEN channel_code WHEN status = 'matched' THEN n_channel_code END AS channel_code,
       CASE WHEN side = 'receipt' THEN event_time WHEN status = 'matched' THEN n_time END AS receipt_time,
       CASE WHEN status LIKE 'superseded%' THEN n_time END AS replaced_by_time,
       side, event_time
FROM detail"""


#: Matcher rows with no timeout, and with 5-second timeouts, in DuckDB SQL.
RECONCILE_DETAIL_SQL = detail_sql(None, None)
RECONCILE_WITHIN_DETAIL_SQL = detail_sql(DEFAULT_TIMEOUT, DEFAULT_TIMEOUT)

_RESULT = "pay_order_no, status, order_no, order_time, channel_code, receipt_time"

RECONCILE_SQL = f"SELECT {_RESULT} FROM ({RECONCILE_DETAIL_SQL})"
RECONCILE_WITHIN_SQL = f"SELECT {_RESULT} FROM ({RECONCILE_WITHIN_DETAIL_SQL})"
WRITE_OUTPUTS_SQL = RECONCILE_SQL

UNMATCHED_ORDERS_SQL = f"""
SELECT order_no, pay_order_no, order_time AS event_time FROM ({RECONCILE_SQL}) WHERE status = 'unmatched_order'"""

UNMATCHED_RECEIPTS_SQL = f"""
SELECT pay_order_no, channel_code, receipt_time AS event_time FROM ({RECONCILE_SQL})
WHERE status = 'unmatched_receipt'"""

SUPERSEDED_RECORDS_SQL = f"""
SELECT side, pay_order_no, order_no, channel_code, event_time, replaced_by_time
FROM ({RECONCILE_DETAIL_SQL}) WHERE status LIKE 'superseded%'"""

TIMEOUT_ALERTS_SQL = f"""
SELECT side, pay_order_no, order_no, channel_code, event_time, event_time + 5 AS alert_time
FROM ({RECONCILE_WITHIN_DETAIL_SQL})
WHERE status LIKE 'unmatched%' AND pay_order_no IS NOT NULL AND event_time IS NOT NULL"""

ALERT_TRIAGE_SQL = f"""
WITH records AS ({PAY_TIMELINE_SQL})
SELECT a.side, a.pay_order_no, a.order_no, a.channel_code, a.event_time,
       (SELECT max(r.event_time) FROM records r
        WHERE r.pay_order_no = a.pay_order_no AND r.side <> a.side AND r.event_time <= a.event_time) AS partner_before,
       (SELECT min(r.event_time) FROM records r
        WHERE r.pay_order_no = a.pay_order_no AND r.side <> a.side AND r.event_time > a.event_time) AS partner_after
FROM ({TIMEOUT_ALERTS_SQL}) a"""

RECONCILE_INCREMENTAL_SQL = RECONCILE_WITHIN_SQL

RECONCILE_STATUS_COUNTS_SQL = f"""
SELECT DATE '1970-01-01' + CAST(floor(least(order_time, receipt_time) / 86400) AS INTEGER) AS day, status,
       count(*) AS rows
FROM ({RECONCILE_WITHIN_SQL}) GROUP BY ALL"""

HOURLY_MATCH_RATE_SQL = f"""
SELECT to_timestamp(floor(order_time / 3600) * 3600) AS hour_start, count(*) AS paid_orders,
       count(*) FILTER (WHERE status = 'matched') AS matched_orders,
       count(*) FILTER (WHERE status = 'matched') / count(*) AS match_rate
FROM ({RECONCILE_WITHIN_SQL}) WHERE order_time IS NOT NULL GROUP BY ALL"""

UNMATCHED_BY_CHANNEL_SQL = f"""
SELECT DATE '1970-01-01' + CAST(floor(receipt_time / 86400) AS INTEGER) AS day, channel_code,
       count(*) AS receipts, count(*) FILTER (WHERE status = 'unmatched_receipt') AS unmatched
FROM ({RECONCILE_WITHIN_SQL}) WHERE receipt_time IS NOT NULL GROUP BY ALL"""

MATCH_LATENCY_STATS_SQL = f"""
WITH lat AS (SELECT channel_code, receipt_time - order_time AS latency FROM ({RECONCILE_SQL})
             WHERE status = 'matched')
SELECT channel_code, count(*) AS pairs, min(latency) AS min_latency, max(latency) AS max_latency,
       avg(latency) AS avg_latency, CAST(quantile_disc(latency, 0.5) AS BIGINT) AS median_latency,
       count(*) FILTER (WHERE latency < 0) AS receipt_first
FROM lat GROUP BY channel_code"""

ORDER_PAYMENT_STATUS_SQL = f"""
WITH r AS ({RECONCILE_SQL}),
first AS (SELECT order_no, receipt_time, channel_code,
                 row_number() OVER (PARTITION BY order_no ORDER BY receipt_time, channel_code NULLS LAST) AS n
          FROM r WHERE status = 'matched')
SELECT o.order_no,
       CASE WHEN bool_or(s.matched) THEN 'paid' WHEN bool_or(s.waiting) THEN 'open'
            WHEN bool_or(s.replaced) THEN 'replaced' ELSE 'unpaid' END AS status,
       any_value(o.n) AS order_rows, coalesce(any_value(s.payments), 0) AS payments,
       any_value(f.receipt_time) AS paid_time, any_value(f.channel_code) AS channel_code
FROM (SELECT order_no, count(*) AS n FROM pay_orders WHERE order_no <> '' GROUP BY order_no) o
LEFT JOIN (SELECT order_no, bool_or(status = 'matched') AS matched, bool_or(status = 'unmatched_order') AS waiting,
                  bool_or(status = 'superseded_order') AS replaced, count(*) FILTER (WHERE status = 'matched') AS payments
           FROM r GROUP BY order_no) s USING (order_no)
LEFT JOIN (SELECT * FROM first WHERE n = 1) f USING (order_no)
GROUP BY o.order_no"""

NEAR_MISS_KEYS_SQL = f"""
WITH r AS ({RECONCILE_SQL}),
o AS (SELECT pay_order_no AS order_key, order_no, order_time, upper(trim(pay_order_no, ' ')) AS norm
      FROM r WHERE status = 'unmatched_order'),
c AS (SELECT pay_order_no AS receipt_key, channel_code, receipt_time, upper(trim(pay_order_no, ' ')) AS norm
      FROM r WHERE status = 'unmatched_receipt')
SELECT receipt_key, order_key, order_no, order_time, channel_code, receipt_time
FROM c JOIN o USING (norm) WHERE norm <> '' AND receipt_key <> order_key"""

WAITING_AT_TIME_SQL = detail_sql(DEFAULT_TIMEOUT, DEFAULT_TIMEOUT, PAY_TIMELINE_SQL.replace(
    "FROM pay_orders WHERE", "FROM pay_orders WHERE event_time <= 1773014400 AND").replace(
    "FROM pay_receipts", "FROM pay_receipts WHERE event_time <= 1773014400"))
WAITING_AT_TIME_SQL = f"""
WITH d AS ({WAITING_AT_TIME_SQL})
SELECT pay_order_no, side, order_no, channel_code, event_time, event_time + 5 AS deadline
FROM d WHERE status LIKE 'unmatched%' AND pay_order_no IS NOT NULL AND event_time + 5 >= 1773014400
  AND NOT EXISTS (SELECT 1 FROM pay_orders o WHERE o.pay_order_no = d.pay_order_no AND o.order_no IS NOT NULL AND o.pay_order_no <> ''
                  AND o.event_time <= 1773014400 AND o.event_time > d.event_time)
  AND NOT EXISTS (SELECT 1 FROM pay_receipts r WHERE r.pay_order_no = d.pay_order_no
                  AND r.event_time <= 1773014400 AND r.event_time > d.event_time)"""

UNMATCHED_ALERT_LINES_SQL = f"""
SELECT status AS output,
       CASE WHEN status = 'unmatched_order'
            THEN format('OrderEvent{{{{orderNo=''{{}}'', payOrderNo=''{{}}'', eventTime={{}}}}}}',
                        coalesce(order_no, 'null'), coalesce(pay_order_no, 'null'),
                        coalesce(CAST(order_time AS VARCHAR), 'null'))
            ELSE format('ReceiptEvent{{{{payOrderNo=''{{}}'', channelCode=''{{}}'', eventTime={{}}}}}}',
                        coalesce(pay_order_no, 'null'), coalesce(channel_code, 'null'),
                        coalesce(CAST(receipt_time AS VARCHAR), 'null'))
       END AS line
FROM ({RECONCILE_SQL}) WHERE status IN ('unmatched_order', 'unmatched_receipt')"""
