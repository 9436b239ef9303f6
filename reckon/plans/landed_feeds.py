"""Jobs over ``feed_lines``: the raw lines of landed order and receipt CSV files.

Lines are parsed by position with the fixed schemas of :mod:`reckon.sources.feeds`;
invalid lines are quarantined with a reason rather than failing the job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.operators.ordering import max_before
from reckon.operators.reconcile import RESULT_COLUMNS, STATUSES, reconcile_detail
from reckon.plans.payments import detail_sql
from reckon.session import scratch_dir
from reckon.sources.feeds import feed_timeline, ingest_feed, parse_lines, with_feed
from reckon.sources.sinks import read_split, write_split
from reckon.sources.tables import feed_lines
from reckon.sources.text import read_text_files

#: Records with equal time, side and payload are ordered by their source line.
LINE_TIEBREAK = ["file_name", "line_no"]

# Field split shared by the SQL statements below: one final CR removed, trailing empty fields dropped.
_PARSED_SQL = """
WITH cleaned AS (
  SELECT *, regexp_replace(regexp_replace(value, '\\r$', ''), ',+$', '') AS c FROM feed_lines),
split AS (
  SELECT *, CASE WHEN c = '' THEN []::VARCHAR[] ELSE string_split(c, ',') END AS f FROM cleaned),
parsed AS (
  SELECT *, CASE WHEN len(f) >= 3 AND regexp_full_match(f[3], '[+-]?[0-9]+')
                 THEN TRY_CAST(f[3] AS BIGINT) END AS num FROM split)
"""


def _ingest(spark: SparkSession, tables_dir: str, feed: str, folder: str | None) -> DataFrame:
    """Typed records of one feed; its invalid lines are written to ``<folder>/quarantine``."""
    typed, bad = ingest_feed(feed_lines(spark, tables_dir), feed)
    folder = folder or scratch_dir(spark, f"ingest_{feed}")
    bad.write.mode("overwrite").parquet(os.path.join(folder, "quarantine"))
    return typed


def ingest_orders(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Valid order lines as typed records; invalid ones go to the quarantine with a reason."""
    return _ingest(spark, tables_dir, "order", folder)


INGEST_ORDERS_SQL = _PARSED_SQL + """
SELECT file_name, line_no, f[1] AS order_no, f[2] AS pay_order_no, num AS event_time
FROM parsed WHERE feed = 'order' AND num IS NOT NULL"""


def ingest_receipts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Valid receipt lines as typed records; invalid ones go to the quarantine with a reason."""
    return _ingest(spark, tables_dir, "receipt", folder)


INGEST_RECEIPTS_SQL = _PARSED_SQL + """
SELECT file_name, line_no, f[1] AS pay_order_no, f[2] AS channel_code, num AS event_time
FROM parsed WHERE feed = 'receipt' AND num IS NOT NULL"""


def bad_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line the fixed schemas cannot parse, with the reason."""
    parsed = parse_lines(feed_lines(spark, tables_dir), ["file_name", "line_no", "feed"])
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "feed", "reason", "value")


BAD_LINE_REPORT_SQL = _PARSED_SQL + """
SELECT file_name, line_no, feed,
       CASE WHEN len(f) < 3 THEN 'too_few_fields' ELSE 'bad_number' END AS reason, value
FROM parsed WHERE num IS NULL"""


def feed_file_manifest(spark: SparkSession, tables_dir: str,
                       bucket_lines: int = 100_000) -> DataFrame:
    """One row of ingestion figures per landed file."""
    parsed = parse_lines(feed_lines(spark, tables_dir), ["file_name", "line_no", "feed", "landed_at"])
    seen = max_before(parsed.withColumn("t", F.col("number")),
                      ["file_name"], "line_no", "t", bucket_lines, "max_seen")
    valid = F.col("reason").isNull()
    return (seen.groupBy("file_name")
            .agg(F.first("feed").alias("feed"), F.first("landed_at").alias("landed_at"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(~valid, 1)).alias("invalid_lines"),
                 F.min("number").alias("first_event_time"),
                 F.max("number").alias("last_event_time"),
                 F.count(F.when(valid & (F.col("number") < F.col("max_seen")), 1))
                  .alias("out_of_order_lines")))


FEED_FILE_MANIFEST_SQL = _PARSED_SQL + """
, seen AS (
  SELECT *, max(num) OVER (PARTITION BY file_name ORDER BY line_no
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
  FROM parsed)
SELECT file_name, any_value(feed) AS feed, any_value(landed_at) AS landed_at, count(*) AS lines,
       count(*) FILTER (WHERE num IS NULL) AS invalid_lines,
       min(num) AS first_event_time, max(num) AS last_event_time,
       count(*) FILTER (WHERE num < max_seen) AS out_of_order_lines
FROM seen GROUP BY file_name"""


def duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose whole content repeats an earlier file of the same feed.

    Each file gets an order-sensitive fingerprint (line count and two seeded
    hash sums over ``(line_no, value)``), computed by a partial aggregate
    without gathering any file's lines.  Files sharing a fingerprint are then
    confirmed line by line against their group's original, so the result is exact.
    """
    lines = feed_lines(spark, tables_dir)
    h1 = F.xxhash64("line_no", "value", F.lit(1)).cast("decimal(38,0)")
    h2 = F.xxhash64("line_no", "value", F.lit(2)).cast("decimal(38,0)")
    files = (lines.groupBy("file_name", "feed")
             .agg(F.first("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("lines"),
                  F.sum(h1).alias("h1"), F.sum(h2).alias("h2")))
    fingerprint = ["feed", "lines", "h1", "h2"]
    originals = (files.groupBy(*fingerprint)
                 .agg(F.min(F.struct("landed_at", "file_name")).alias("orig"),
                      F.count(F.lit(1)).alias("files"))
                 .where(F.col("files") >= 2)
                 .select(*fingerprint, F.col("orig.file_name").alias("same_as")))
    candidates = (files.join(originals, fingerprint)
                  .where(F.col("file_name") != F.col("same_as"))
                  .select("file_name", "feed", "same_as", "lines"))
    # confirm: every line of the copy equals the original's line with the same number
    copy_lines = lines.select("file_name", "line_no", "value").join(
        candidates.select("file_name", "same_as"), "file_name")
    orig_lines = lines.select(F.col("file_name").alias("same_as"), "line_no",
                              F.col("value").alias("orig_value"))
    mismatched = (copy_lines.join(orig_lines, ["same_as", "line_no"], "left")
                  .where(~F.col("value").eqNullSafe(F.col("orig_value")))
                  .select("file_name").distinct())
    return candidates.join(mismatched, "file_name", "left_anti")


DUPLICATE_FILES_SQL = """
WITH contents AS (
  SELECT file_name, feed, min(landed_at) AS landed_at, count(*) AS lines,
         string_agg(value, chr(10) ORDER BY line_no) AS content
  FROM feed_lines GROUP BY file_name, feed),
ranked AS (
  SELECT *, first_value(file_name) OVER (PARTITION BY feed, content ORDER BY landed_at, file_name) AS same_as,
         count(*) OVER (PARTITION BY feed, content) AS n
  FROM contents)
SELECT file_name, feed, same_as, lines FROM ranked WHERE n >= 2 AND file_name <> same_as"""


def check_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Reconcile the records of feed lines; returns all outcomes read back.

    Parses both feeds, drops unpaid orders and pairs records per payment number (no timeout).  Invalid
    lines go to ``<folder>/quarantine``, and each outcome to an output of its own below ``<folder>/outcomes``.
    """
    timeline, bad = feed_timeline(lines, LINE_TIEBREAK)
    bad.write.mode("overwrite").parquet(os.path.join(folder, "quarantine"))
    result = reconcile_detail(timeline, None, None, LINE_TIEBREAK).select(*RESULT_COLUMNS)
    outcomes = os.path.join(folder, "outcomes")
    write_split(result.withColumn("output", F.col("status")), outcomes, "output", STATUSES)
    return read_split(lines.sparkSession, outcomes).select(*RESULT_COLUMNS)


def order_pay_check(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The reconciliation job end to end from a table of landed CSV lines; see :func:`check_lines`."""
    return check_lines(feed_lines(spark, tables_dir), folder or scratch_dir(spark, "order_pay_check"))


def order_pay_check_files(spark: SparkSession, landing: str, folder: str | None = None) -> DataFrame:
    """The same job over real files: CSV files below ``<landing>/orders`` and ``<landing>/receipts``.

    Lines are ended by line feeds.  Files of other folders go to the quarantine line by line.
    """
    lines = with_feed(read_text_files(spark, landing, ended=True))
    return check_lines(lines, folder or scratch_dir(spark, "order_pay_check_files"))


#: Orders and receipts parsed from the lines, unpaid orders dropped: the matcher's input.
LINE_TIMELINE_SQL = _PARSED_SQL + """
SELECT 'order' AS side, f[2] AS pay_order_no, f[1] AS order_no, CAST(NULL AS VARCHAR) AS channel_code,
       num AS event_time, file_name, line_no
FROM parsed WHERE feed = 'order' AND num IS NOT NULL AND f[2] <> ''
UNION ALL
SELECT 'receipt', f[1], NULL, f[2], num, file_name, line_no
FROM parsed WHERE feed = 'receipt' AND num IS NOT NULL"""

_LINE_DETAIL_SQL = detail_sql(None, None, LINE_TIMELINE_SQL, "file_name, line_no")
ORDER_PAY_CHECK_SQL = (f"SELECT pay_order_no, status, order_no, order_time, channel_code, receipt_time "
                       f"FROM ({_LINE_DETAIL_SQL})")
