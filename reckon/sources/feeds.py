"""Parsing of headerless, comma-separated order and receipt lines by position.

A line is cleaned by removing one final carriage return, split on every comma,
and stripped of trailing empty fields.  It is valid when at least three fields
remain and the third is an optional ``+``/``-`` followed by digits that fit a
signed 64-bit integer.  Nothing is trimmed or unquoted and extra fields are
ignored.  Invalid lines are quarantined with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOO_FEW_FIELDS = "too_few_fields"
BAD_NUMBER = "bad_number"
UNKNOWN_FEED = "unknown feed"

#: Field names by position for each feed.
ORDER_FIELDS = ["order_no", "pay_order_no", "event_time"]
RECEIPT_FIELDS = ["pay_order_no", "channel_code", "event_time"]
FEED_FIELDS = {"order": ORDER_FIELDS, "receipt": RECEIPT_FIELDS}
#: Folders in which the files of each feed land.
FEED_OF_FOLDER = {"orders": "order", "receipts": "receipt"}


def with_feed(lines: DataFrame) -> DataFrame:
    """Add ``feed``, told by the first folder of ``file_name``; null for an unknown folder."""
    top = F.split(F.col("file_name"), "/")[0]
    return lines.withColumn("feed", F.coalesce(*[F.when(top == F.lit(k), F.lit(v)) for k, v in FEED_OF_FOLDER.items()]))


def _fields(value: Column) -> Column:
    # plain string functions rather than regexes: Spark inlines this expression
    # into pushed-down filters, where it is evaluated once per use
    no_cr = F.when(value.endswith("\r"), F.substring(value, F.lit(1), F.length(value) - 1)) \
        .otherwise(value)
    cleaned = F.rtrim(no_cr, F.lit(","))
    return F.when(cleaned == F.lit(""), F.array().cast("array<string>")) \
        .otherwise(F.split(cleaned, ",", -1))


def parse_columns(value: Column) -> dict[str, Column]:
    """Column expressions for the parse of one line: fields, number and reason."""
    fields = _fields(value)
    third = F.get(fields, 2)
    number = F.when(third.rlike("^[+-]?[0-9]+\\z"), third.try_cast("long"))
    reason = F.when(F.size(fields) < 3, F.lit(TOO_FEW_FIELDS)) \
        .when(number.isNull(), F.lit(BAD_NUMBER))
    return {"f1": F.get(fields, 0), "f2": F.get(fields, 1), "number": number, "reason": reason}


def parse_lines(lines: DataFrame, keep: list[str], value: str = "value") -> DataFrame:
    """Add ``f1``, ``f2``, ``number`` and ``reason`` (null when valid) to ``keep`` columns.

    With ``feed`` among them, a line of no feed is invalid.
    """
    p = parse_columns(F.col(value))
    if "feed" in keep:
        p["reason"] = F.when(F.col("feed").isNull(), F.lit(UNKNOWN_FEED)).otherwise(p["reason"])
    return lines.select(*keep, F.col(value).alias("value"),
                        p["f1"].alias("f1"), p["f2"].alias("f2"),
                        p["number"].alias("number"), p["reason"].alias("reason"))


def typed_rows(parsed: DataFrame, feed: str, keep: list[str]) -> DataFrame:
    """Valid lines of one feed as typed records, named by the feed's fixed schema."""
    a, b, t = FEED_FIELDS[feed]
    return parsed.where(F.col("reason").isNull()).select(
        *keep, F.col("f1").alias(a), F.col("f2").alias(b), F.col("number").alias(t))


def quarantine(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Invalid lines with their ``reason`` and the line as stored."""
    return parsed.where(F.col("reason").isNotNull()).select(*keep, "reason", "value")


def ingest_feed(feed_lines: DataFrame, feed: str) -> tuple[DataFrame, DataFrame]:
    """Typed rows and quarantined lines of one feed of a ``feed_lines`` table."""
    keep = ["file_name", "line_no"]
    parsed = parse_lines(feed_lines.where(F.col("feed") == F.lit(feed)), keep + ["feed"])
    return typed_rows(parsed, feed, keep), quarantine(parsed, keep + ["feed"])


def feed_timeline(feed_lines: DataFrame, keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Valid lines of both feeds as one matcher timeline from a single parse, plus the quarantine.

    Order lines with an empty payment number are left out (unpaid orders).  The
    timeline has ``side, pay_order_no, order_no, channel_code, event_time`` and
    the ``keep`` columns (by default ``file_name, line_no``).
    """
    keep = list(keep or ["file_name", "line_no"])
    parsed = parse_lines(feed_lines, keep + ["feed"])
    is_order = F.col("feed") == F.lit("order")
    timeline = (parsed.where(F.col("reason").isNull() & (~is_order | (F.col("f2") != F.lit(""))))
                .select(F.col("feed").alias("side"),
                        F.when(is_order, F.col("f2")).otherwise(F.col("f1")).alias("pay_order_no"),
                        F.when(is_order, F.col("f1")).alias("order_no"),
                        F.when(~is_order, F.col("f2")).alias("channel_code"),
                        F.col("number").alias("event_time"), *keep))
    return timeline, quarantine(parsed, keep + ["feed"])
