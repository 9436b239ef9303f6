"""Declaring event time on a stream and reporting what a lateness bound dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def ascending_watermark(df: DataFrame, seconds_col: str = "event_time", ts_col: str = "event_ts",
                        delay: str = "1 millisecond") -> DataFrame:
    """Add ``ts_col`` from epoch seconds and declare the feed ascending in it.

    The watermark trails the largest time seen by ``delay``.  Stateful operators
    downstream drop rows older than the watermark; use
    :func:`rows_dropped_by_watermark` to see how many, and a larger ``delay`` for
    feeds that are only roughly ordered.
    """
    return df.withColumn(ts_col, F.timestamp_seconds(F.col(seconds_col))).withWatermark(ts_col, delay)


def rows_dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped as late, over its recent progress reports."""
    return sum(int(op.numRowsDroppedByWatermark or 0)
               for progress in query.recentProgress
               for op in (progress.stateOperators or []))
