"""Stream jobs equal their batch counterparts, across a stop and restart on one checkpoint."""

import collections
import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from reckon.operators.reconcile import reconcile_detail

LINES = "line_id long, source string, received_at timestamp, value string"
TIMELINE = ("side string, pay_order_no string, order_no string, channel_code string, "
            "event_time bigint, arrived_at timestamp")


def _ts(seconds):
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc)


def _replay(spark, rows, schema, start_query, phases=2):
    """Land ``rows`` in ``phases`` folders one after another, restarting the query after each."""
    base = tempfile.mkdtemp(prefix="reckon-stream-")
    landing = os.path.join(base, "landing")
    chunk = (len(rows) + phases - 1) // phases
    for i in range(phases):
        part = rows[i * chunk:(i + 1) * chunk]
        spark.createDataFrame(part, schema).repartition(2).write.parquet(os.path.join(landing, f"p{i}"))
        stream = (spark.readStream.schema(schema).option("recursiveFileLookup", True)
                  .option("maxFilesPerTrigger", 1).parquet(landing))
        query = start_query(stream, os.path.join(base, "out"), os.path.join(base, "checkpoint"))
        query.awaitTermination()
        assert query.exception() is None
    return os.path.join(base, "out")


def _text_rows(n=300, seed=1):
    rng = random.Random(seed)
    words = ["a", "b", "B", "c,", "", "d"]
    return [(i, "s1", _ts(1000 + i * 0.37 - (3 if i % 50 == 7 else 0)),
             " ".join(rng.choice(words) for _ in range(rng.randint(0, 6)))) for i in range(n)]


def _timeline_rows(n=400, seed=2):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        side = rng.choice(["order", "receipt"])
        key = rng.choice([f"k{j}" for j in range(40)] + [None])
        # times start well after the epoch: Spark's first watermark is the epoch itself
        t = rng.choice([None] + list(range(1_000_000, 1_000_060)))
        rows.append((side, key, f"o{i}" if side == "order" else None,
                     rng.choice(["wechat", "alipay"]) if side == "receipt" else None, t, _ts(i)))
    return rows


def test_ascending_watermark_drops_and_reports_late_rows(spark):
    from reckon.streaming.watermarks import ascending_watermark, rows_dropped_by_watermark

    base = tempfile.mkdtemp(prefix="reckon-wm-")
    schema = "pay_order_no string, event_time bigint"
    # the second file holds one row far behind the first file's times
    spark.createDataFrame([("a", 1000), ("b", 1001)], schema).write.parquet(os.path.join(base, "in", "p0"))
    spark.createDataFrame([("c", 10), ("d", 1002)], schema).write.parquet(os.path.join(base, "in", "p1"))
    stream = (spark.readStream.schema(schema).option("recursiveFileLookup", True)
              .option("maxFilesPerTrigger", 1).parquet(os.path.join(base, "in")))
    counts = ascending_watermark(stream).groupBy(F.window("event_ts", "1 second")).count()
    query = (counts.writeStream.outputMode("update").format("memory").queryName("wm_counts")
             .option("checkpointLocation", os.path.join(base, "chk")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert rows_dropped_by_watermark(query) == 1


def test_decide_keeps_undecided_suffix():
    from reckon.streaming.matcher import decide

    def rec(side, t):
        return {"side": side, "pay_order_no": "k", "order_no": "o" if side == "order" else None,
                "channel_code": "c" if side == "receipt" else None, "event_time": t}

    records = [rec("order", 0), rec("receipt", 3), rec("order", 10), rec("order", 12)]
    done, rest = decide(records, watermark=11, order_timeout=5, receipt_timeout=5)
    assert [d[1] for d in done] == ["matched"]
    assert rest == records[2:]
    done, rest = decide(records, watermark=100, order_timeout=5, receipt_timeout=5)
    assert [d[1] for d in done] == ["matched", "superseded_order", "unmatched_order"] and not rest


def test_bounded_matcher_equals_batch_within_lateness(spark):
    from reckon.streaming.matcher import bounded_reconcile
    from reckon.streaming.watermarks import rows_dropped_by_watermark

    rows = _timeline_rows(seed=5)
    rows[3:3] = [("order", "in-milliseconds", "o", None, 1_800_000_000_000, _ts(1))]
    # an end marker on its own key far in the future, landed last, closes every other key
    marker = [("order", "zz-end", "o-end", None, 1_010_000, _ts(10_000))]
    base = tempfile.mkdtemp(prefix="reckon-bounded-")
    landing = os.path.join(base, "landing")
    for i, part in enumerate([rows[:140], rows[140:280], rows[280:], marker]):
        spark.createDataFrame(part, TIMELINE).write.parquet(os.path.join(landing, f"p{i}"))
        stream = (spark.readStream.schema(TIMELINE).option("recursiveFileLookup", True)
                  .option("maxFilesPerTrigger", 1).parquet(landing))
        query = (bounded_reconcile(stream, "2 minutes").writeStream.format("parquet")
                 .option("path", os.path.join(base, "out"))
                 .option("checkpointLocation", os.path.join(base, "chk"))
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        assert query.exception() is None
        assert rows_dropped_by_watermark(query) == 0
    cols = ["pay_order_no", "status", "order_no", "order_time", "channel_code", "receipt_time"]
    got = collections.Counter(tuple(r) for r in spark.read.parquet(os.path.join(base, "out"))
                              .select(*cols).collect())
    batch = reconcile_detail(spark.createDataFrame(rows, TIMELINE), 5, 5, ["arrived_at"])
    want = collections.Counter(tuple(r) for r in batch.select(*cols).collect())
    assert got == want
