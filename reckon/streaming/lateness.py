"""Report rows that arrive behind the event-time clock which two streams share.

Each feed's clock is its largest event time that arrived earlier, and the slower feed sets the shared
one (see :func:`reckon.operators.profiles.behind_shared_clock`).  The streams need not keep pace: a row is
judged once both feeds have got past its arrival, and waits in a queue until then.  So the reports are
those of a single run over both tables, however the streams are cut into batches.  Each feed has to be in
order of arrival.  Late rows are reported and stay in their feed.

Below the folder, ``late`` has the reports of each batch, ``queue`` the rows that wait, and ``clock``
how far each feed has got.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reckon.operators.profiles import PLAUSIBLE_FROM, PLAUSIBLE_UNTIL, behind_shared_clock
from reckon.operators.reconcile import ORDER, RECEIPT, merge_feeds
from reckon.streaming import tables

ROW_SCHEMA = "side string, pay_order_no string, event_time bigint, arrived_at timestamp"
LATE_SCHEMA = f"{ROW_SCHEMA}, clock_time bigint, behind_seconds bigint"
CLOCK_SCHEMA = "side string, event_time bigint, arrived bigint"

def _with_clocks(rows: DataFrame, clocks: DataFrame) -> DataFrame:
    """Add the clocks so far as rows that arrived before all others."""
    before_all = F.timestamp_micros(F.lit(-(1 << 55)))
    return rows.unionByName(clocks.select("side", F.lit(None).cast("string").alias("pay_order_no"), "event_time",
                                          before_all.alias("arrived_at")))


def _newest(spark: SparkSession, folder: str, name: str, schema: str, batch_id: int) -> DataFrame:
    path, earlier = os.path.join(folder, name), tables.latest_before(spark, os.path.join(folder, name), batch_id)
    if earlier is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(tables.batch_path(path, earlier))


def judge_batch(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Report the late ones among the rows that both feeds have got past."""
    spark = batch.sparkSession
    clocks = _newest(spark, folder, "clock", CLOCK_SCHEMA, batch_id)
    columns = [name.split()[0] for name in ROW_SCHEMA.split(", ")]
    rows = _newest(spark, folder, "queue", ROW_SCHEMA, batch_id).unionByName(batch.select(*columns)).persist()
    arrived = F.unix_micros("arrived_at").alias("arrived")
    reached = dict(rows.select("side", arrived).unionByName(clocks.select("side", "arrived"))
                   .groupBy("side").agg(F.max("arrived")).collect())  # a row for each side
    both = [reached.get(side) for side in (ORDER, RECEIPT)]
    passed = F.lit(False) if None in both else F.unix_micros("arrived_at") < F.lit(min(both))
    seeded = _with_clocks(rows.where(passed), clocks)
    tables.write_version(behind_shared_clock(seeded), os.path.join(folder, "late"), batch_id)
    tables.write_version(rows.where(~passed & F.col("arrived_at").isNotNull()), os.path.join(folder, "queue"), batch_id)
    plausible = F.when(F.col("event_time").between(PLAUSIBLE_FROM, PLAUSIBLE_UNTIL - 1), F.col("event_time"))
    times = dict(seeded.groupBy("side").agg(F.max(plausible)).collect())
    ends = F.array(*[F.struct(F.lit(side).alias("side"), F.lit(times.get(side)).cast("long").alias("event_time"),
                              F.lit(reached.get(side)).cast("long").alias("arrived")) for side in (ORDER, RECEIPT)])
    tables.write_version(spark.range(1, numPartitions=1).select(F.inline(ends)), os.path.join(folder, "clock"), batch_id)
    rows.unpersist()


def late_rows_stream(orders: DataFrame, receipts: DataFrame, folder: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Report late rows of both streams under ``folder``; read them with :func:`late_rows`."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        judge_batch(batch, batch_id, folder)

    feeds = merge_feeds(orders, receipts, extra=["arrived_at"])
    return (feeds.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def late_rows(spark: SparkSession, folder: str, at_end: bool = False) -> DataFrame:
    """All reports so far.  With ``at_end`` no more input comes, and the rows that still wait are judged too.

    Those are judged again if input goes on after all.
    """
    ids = tables.list_batches(spark, os.path.join(folder, "clock"))
    late = tables.read_all(spark, os.path.join(folder, "late"), LATE_SCHEMA, ids[-1] if ids else None)
    if not (at_end and ids):
        return late
    end = os.path.join(folder, "end")
    rows = _newest(spark, folder, "queue", ROW_SCHEMA, ids[-1] + 1)
    clocks = _newest(spark, folder, "clock", CLOCK_SCHEMA, ids[-1] + 1)
    behind_shared_clock(_with_clocks(rows, clocks)).write.mode("overwrite").parquet(end)
    return late.unionByName(spark.read.schema(LATE_SCHEMA).parquet(end))
