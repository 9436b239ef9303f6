"""Reconciliation applied batch by batch with state kept between batches.

``reconcile_incremental`` runs the timed matcher once per UTC day of event time
and carries records still waiting at a day's end into the next day's run.  The
matcher's state per key is just its waiting record, so carrying those records
makes the union of daily outputs equal one run over everything.

``reconcile_apply_day`` is the same for one named day, as a scheduler runs it: from that day's
records and what the run before it left waiting.

``open_payments_upsert`` keeps a standing table of waiting records, merged once
per UTC day of arrival.  A late row can land anywhere in its key's event-time
order, so each batch recomputes the keys it touches from their rows so far and
replaces their entries; keys it does not touch keep theirs.  ``open_payments_apply_day`` merges one
named day and tells what changed.

Each batch reads its predecessor's state back from storage, so lineage never
grows across batches and a rerun of a batch rewrites the same partition.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reckon.functions.times import utc_day
from reckon.operators.profiles import PLAUSIBLE_FROM, PLAUSIBLE_UNTIL
from reckon.operators.reconcile import (
    MATCHED, RESULT_COLUMNS, TIMELINE_COLUMNS, UNMATCHED_ORDER, UNMATCHED_RECEIPT, reconcile_detail)
from reckon.plans.payments import (
    DEFAULT_TIMEOUT, PAY_TIMELINE_SQL, RECONCILE_DETAIL_SQL, RECONCILE_WITHIN_DETAIL_SQL, TIEBREAK, detail_sql,
    payment_timeline)
from reckon.session import scratch_dir
from reckon.sources.sinks import partition_values, write_split

#: Parts of the input without a plausible event time: too early for any day, and too late or missing.
HEAD_RUN, TAIL_RUN = "head", "tail"
DAY_SECONDS = 86400
#: Rows, over all days, whose payment numbers are stored in one bucket, and the most buckets that Spark allows.
BUCKET_ROWS, MAX_BUCKETS = 500_000, 100_000


def _day_start(day: str) -> int:
    """Epoch seconds at which a UTC date like ``2026-03-09`` starts."""
    return int(dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc).timestamp())


def _waiting() -> F.Column:
    """Result rows of records still waiting when their key's records ran out."""
    return (F.col("status").isin(UNMATCHED_ORDER, UNMATCHED_RECEIPT) & F.col("ends_key")
            & F.col("pay_order_no").isNotNull() & F.col("event_time").isNotNull())


def run_day(spark: SparkSession, rows: DataFrame, carry: DataFrame | None, folder: str, run: str,
            next_start: int | None, timeout: int = DEFAULT_TIMEOUT) -> DataFrame:
    """Reconcile one run's rows plus carried records; write its output and carried state.

    Records still waiting whose deadline is not before ``next_start`` are carried, those without a key
    too, so each outcome is written by the run in whose time it is settled
    (``next_start=None`` closes everything).  Output and carried records are
    written in one pass to ``<folder>/day=<run>/part=output|state``; a rerun
    replaces both.  Returns the carried records, read back.
    """
    cols = TIMELINE_COLUMNS + TIEBREAK
    run_input = rows.select(*cols) if carry is None else rows.select(*cols).unionByName(carry)
    detail = reconcile_detail(run_input, timeout, timeout, TIEBREAK)
    if next_start is None:
        keep = F.lit(False)
    else:
        keep = (F.col("status").isin(UNMATCHED_ORDER, UNMATCHED_RECEIPT) & F.col("ends_key")
                & F.coalesce(F.try_add("event_time", F.lit(timeout)) >= F.lit(next_start), F.lit(False)))
    placed = detail.select(
        *RESULT_COLUMNS, *[F.col(c).alias(f"carry_{c}") for c in cols],
        F.when(keep, F.lit("state")).otherwise(F.lit("output")).alias("part"))
    run_dir = os.path.join(folder, f"day={run}")
    write_split(placed, run_dir, "part", ["output", "state"])
    state = spark.read.parquet(os.path.join(run_dir, "part=state"))
    return state.select(*[F.col(f"carry_{c}").alias(c) for c in cols])


def reconcile_incremental(spark: SparkSession, tables_dir: str, folder: str | None = None,
                          timeout: int = DEFAULT_TIMEOUT) -> DataFrame:
    """Timed reconciliation one UTC day at a time; returns all daily outputs read back.

    The merged input is first staged once under ``<folder>/input/run=<day>``, so each daily run reads
    only its own partition instead of filtering the whole source again.  Records before the plausible
    range join the first day's run, and those after it or without a time are the last run.
    """
    folder = folder or scratch_dir(spark, "reconcile_incremental")
    t = F.col("event_time")
    run = (F.when(t < PLAUSIBLE_FROM, F.lit(HEAD_RUN)).when(t < PLAUSIBLE_UNTIL, F.date_format(utc_day(t), "yyyy-MM-dd"))
           .otherwise(F.lit(TAIL_RUN)))
    staged = os.path.join(folder, "input")
    payment_timeline(spark, tables_dir).withColumn("run", run) \
        .write.mode("overwrite").partitionBy("run").parquet(staged)
    parts = set(partition_values(spark, staged, "run"))
    rows, carry = spark.read.parquet(staged).withColumn("run", F.col("run").cast("string")) if parts else None, None
    days = sorted(parts - {HEAD_RUN, TAIL_RUN})
    runs = [*days, TAIL_RUN] if parts else []
    for number, day in enumerate(runs):
        own = [day, HEAD_RUN] if number == 0 else [day]
        next_start = None if day == TAIL_RUN else _day_start(day) + DAY_SECONDS
        carry = run_day(spark, rows.where(F.col("run").isin(own)), carry, folder, day, next_start, timeout)
    outputs = [os.path.join(folder, f"day={day}", "part=output") for day in runs]
    if not outputs:
        return payment_timeline(spark, tables_dir).transform(lambda empty: reconcile_detail(empty)).select(*RESULT_COLUMNS)
    return spark.read.parquet(*outputs).select(*RESULT_COLUMNS)


def reconcile_apply_day(spark: SparkSession, tables_dir: str, day: str = "2026-03-09", folder: str | None = None,
                        timeout: int = DEFAULT_TIMEOUT) -> DataFrame:
    """Timed reconciliation of one UTC day; returns the outcomes that the day settles.

    The records still waiting come from the newest earlier day under ``folder``.  Where there is none, all
    earlier records are applied first, in one run.  Applying a day again replaces its output and what it leaves.
    """
    folder, start = folder or scratch_dir(spark, "reconcile_apply_day"), _day_start(day)
    records, t = payment_timeline(spark, tables_dir), F.col("event_time")
    earlier = [done for done in partition_values(spark, folder, "day") if done < day]
    if earlier:
        state = spark.read.parquet(os.path.join(folder, f"day={earlier[-1]}", "part=state"))
        columns = TIMELINE_COLUMNS + TIEBREAK
        carry = state.select(*[F.col(f"carry_{name}").alias(name) for name in columns])
    else:
        before = (dt.date.fromisoformat(day) - dt.timedelta(days=1)).isoformat()
        carry = run_day(spark, records.where(t < start), None, folder, before, start, timeout)
    run_day(spark, records.where((t >= start) & (t < start + DAY_SECONDS)), carry, folder, day, start + DAY_SECONDS, timeout)
    return spark.read.parquet(os.path.join(folder, f"day={day}", "part=output")).select(*RESULT_COLUMNS)


OPEN_COLUMNS = ["pay_order_no", "side", "order_no", "channel_code", "event_time"]


def _store_by_key(rows: DataFrame, path: str, buckets: int, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``rows`` bucketed by payment number as the table ``name`` over ``path``, and read them back.

    Joins and windows over payment numbers then take the rows as they lie, without a shuffle.
    """
    writer = rows.write.mode("overwrite").option("path", path).bucketBy(buckets, "pay_order_no")
    (writer.partitionBy(*partition_by) if partition_by else writer).saveAsTable(name)
    return rows.sparkSession.table(name)


def open_payments_upsert(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Standing table of payment numbers awaiting a partner after the last arrival day.

    The merged input is staged once by UTC arrival day (``<folder>/input/arrival_day=<n>``) and, like the
    standing table, in buckets of payment numbers.  Each batch reads its own day and, once, the days up to it,
    bucket by bucket, and stores the records of the keys it touches (``<folder>/touched``, replaced by the next
    batch), as matching goes over them more than once.  Rows are shuffled once, not again with every day.
    The table after every batch stays readable under ``<folder>/table/batch=<day>``; rerunning a batch
    rewrites the same content.
    """
    folder = folder or scratch_dir(spark, "open_payments_upsert")
    staged, run = os.path.join(folder, "input"), f"open_payments_{uuid.uuid4().hex}"
    records = payment_timeline(spark, tables_dir).withColumn("arrival_day", F.floor(F.unix_micros("arrived_at") / F.lit(86_400_000_000)))
    buckets = min(records.count() // BUCKET_ROWS + 1, MAX_BUCKETS)
    names = [f"{run}_input", f"{run}_touched"]
    try:
        timeline = _store_by_key(records.repartition(buckets, "pay_order_no"), staged, buckets, names[0], ["arrival_day"])
        table = spark.createDataFrame([], "pay_order_no string, side string, order_no string, channel_code string, event_time bigint")
        for day in sorted(int(d) for d in partition_values(spark, staged, "arrival_day")):
            keys = timeline.where((F.col("arrival_day") == day) & F.col("pay_order_no").isNotNull()).select("pay_order_no").distinct()
            # records without a time never stand in the table
            history = timeline.where((F.col("arrival_day") <= day) & F.col("event_time").isNotNull()).drop("arrival_day")
            touched = _store_by_key(history.join(keys, "pay_order_no", "left_semi"), os.path.join(folder, "touched"), buckets, names[1])
            waiting = reconcile_detail(touched, None, None, TIEBREAK).where(_waiting()).select(*OPEN_COLUMNS)
            merged = table.join(touched, "pay_order_no", "left_anti").unionByName(waiting)
            path = os.path.join(folder, "table", f"batch={(dt.date(1970, 1, 1) + dt.timedelta(days=day)).isoformat()}")
            names.append(f"{run}_{day}".replace("-", "before_"))
            table = _store_by_key(merged, path, buckets, names[-1])
        return spark.read.parquet(path).select(*OPEN_COLUMNS) if len(names) > 2 else table
    finally:
        for name in names:  # the files stay
            spark.sql(f"DROP TABLE IF EXISTS {name}")


def open_payments_apply_day(spark: SparkSession, tables_dir: str, day: str = "2026-03-09", folder: str | None = None) -> DataFrame:
    """Merge one UTC day's arrivals into the table of payments awaiting a partner; returns what changed.

    ``change`` is ``insert``, ``update`` or ``delete``.  The table before the day is the newest earlier one under
    ``<folder>/table``, or is built from all earlier arrivals.  Only keys with arrivals on the day are matched again.
    """
    folder = folder or scratch_dir(spark, "open_payments_apply_day")
    tables_path, start = os.path.join(folder, "table"), _day_start(day)
    timeline = payment_timeline(spark, tables_dir)
    seconds = F.floor(F.unix_micros("arrived_at") / F.lit(1_000_000))

    def waiting(rows: DataFrame) -> DataFrame:
        return reconcile_detail(rows, None, None, TIEBREAK).where(_waiting()).select(*OPEN_COLUMNS)

    earlier = [done for done in partition_values(spark, tables_path, "batch") if done < day]
    if not earlier:
        earlier = [(dt.date.fromisoformat(day) - dt.timedelta(days=1)).isoformat()]
        waiting(timeline.where(seconds < start)).write.mode("overwrite").parquet(os.path.join(tables_path, f"batch={earlier[0]}"))
    table = spark.read.parquet(os.path.join(tables_path, f"batch={earlier[-1]}"))
    arrived = timeline.where(seconds < start + DAY_SECONDS)
    touched = arrived.where((seconds >= start) & F.col("pay_order_no").isNotNull()).select("pay_order_no").distinct()
    entry = F.struct(*OPEN_COLUMNS[1:])
    before = table.join(touched, "pay_order_no", "left_semi").select("pay_order_no", entry.alias("before"))
    after = waiting(arrived.join(touched, "pay_order_no", "left_semi")).select("pay_order_no", entry.alias("after"))
    change = (F.when(F.col("before").isNull(), "insert").when(F.col("after").isNull(), "delete").otherwise("update"))
    path = os.path.join(folder, "changes", f"day={day}")
    (before.join(after, "pay_order_no", "full_outer").where(~F.col("before").eqNullSafe(F.col("after")))
     .select("pay_order_no", change.alias("change"), F.coalesce("after", "before").alias("entry"))
     .select("pay_order_no", "change", "entry.*").write.mode("overwrite").parquet(path))
    changes = spark.read.parquet(path)
    (table.join(changes, "pay_order_no", "left_anti").unionByName(changes.where("change <> 'delete'").select(*OPEN_COLUMNS))
     .write.mode("overwrite").parquet(os.path.join(tables_path, f"batch={day}")))
    return changes


def open_payments_rollforward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily balance of payments awaiting a partner, per side of the record that waits.

    A record opens at its event time and closes at that of the record that matched or replaced it.
    """
    detail = reconcile_detail(payment_timeline(spark, tables_dir), None, None, TIEBREAK) \
        .where(F.col("pay_order_no").isNotNull() & F.col("event_time").isNotNull())
    matched, replaced = F.col("status") == MATCHED, F.col("replaced_by_time").isNotNull()
    closed = F.when(matched, F.greatest("order_time", "receipt_time")).otherwise(F.col("replaced_by_time"))
    events = detail.select("side", F.inline(F.array(
        F.struct(F.col("event_time").alias("time"), F.lit("opened").alias("event")),
        F.struct(closed.alias("time"), F.when(matched, "matched").when(replaced, "superseded").alias("event")))))
    days = (events.where(F.col("event").isNotNull()).groupBy("side", utc_day(F.col("time")).alias("day"))
            .agg(*[F.count(F.when(F.col("event") == event, 1)).alias(event) for event in ("opened", "matched", "superseded")]))
    change = F.col("opened") - F.col("matched") - F.col("superseded")
    closing = F.sum(change).over(Window.partitionBy("side").orderBy("day"))
    return (days.withColumn("closing", closing)
            .select("side", "day", (F.col("closing") - change).alias("opening"), "opened", "matched", "superseded", "closing"))


def _settled_day() -> F.Column:
    """UTC day, counted from 1970-01-01, on which a result row of timed matching is settled."""
    settled = (F.when(F.col("status") == MATCHED, F.greatest("order_time", "receipt_time"))
               .when(F.col("replaced_by_time").isNotNull(), F.col("replaced_by_time"))
               .otherwise(F.try_add("event_time", F.lit(DEFAULT_TIMEOUT))))
    return F.floor(settled / F.lit(DAY_SECONDS))


def published_outcomes(spark: SparkSession, folder: str, until: str | None = None) -> DataFrame:
    """Daily outcomes as :func:`reconcile_backfill` last published them, up to the arrival day ``until``.

    ``day`` counts from 1970-01-01.  Every publication holds the whole output of the days it changed.
    """
    def read(part: str) -> DataFrame:
        table = spark.read.option("basePath", os.path.join(folder, part)).parquet(os.path.join(folder, part))
        table = table.withColumn("published", F.col("published").cast("string"))
        return table if until is None else table.where(F.col("published") <= until)

    newest = read("days").groupBy("day").agg(F.max("published").alias("published"))
    return read("rows").join(newest, ["day", "published"]).select("day", *RESULT_COLUMNS)


def reconcile_backfill(spark: SparkSession, tables_dir: str, day: str = "2026-03-09", folder: str | None = None) -> DataFrame:
    """Publish the daily outcomes that one UTC day's arrivals change; returns the changed days with their row counts.

    Late rows can change days long past.  A changed day is published again as a whole, under
    ``<folder>/rows/published=<arrival day>``, and readers take the newest publication of each day
    (:func:`published_outcomes`).  Other days and earlier publications stay as they are, so a run that was
    broken off or repeated ends with the same outputs.  Without an earlier publication, the outcomes of
    all earlier arrivals are published first.  Only payment numbers with arrivals on the day are matched again.
    """
    folder, start = folder or scratch_dir(spark, "reconcile_backfill"), _day_start(day)
    before_day = (dt.date.fromisoformat(day) - dt.timedelta(days=1)).isoformat()
    seconds = F.floor(F.unix_micros("arrived_at") / F.lit(1_000_000))
    arrived = payment_timeline(spark, tables_dir).where(seconds < start + DAY_SECONDS)
    no_key = F.col("pay_order_no").isNull()

    def outcomes(rows: DataFrame) -> DataFrame:
        return (reconcile_detail(rows, DEFAULT_TIMEOUT, DEFAULT_TIMEOUT, TIEBREAK)
                .select(_settled_day().alias("day"), *RESULT_COLUMNS).where(F.col("day").isNotNull()))

    def publish(rows: DataFrame, days: DataFrame | None, name: str) -> DataFrame:
        path, days_path = os.path.join(folder, "rows", f"published={name}"), os.path.join(folder, "days", f"published={name}")
        rows.write.mode("overwrite").parquet(path)
        if days is None:
            days = (spark.read.schema(rows.schema).parquet(path).groupBy("day")
                    .agg(F.lit(0).cast("long").alias("rows_removed"), F.count(F.lit(1)).alias("rows_added")))
        # A publication counts once its list of days is there.
        days.write.mode("overwrite").parquet(days_path)
        return spark.read.schema(days.schema).parquet(days_path)

    if not [done for done in partition_values(spark, os.path.join(folder, "days"), "published") if done < day]:
        publish(outcomes(arrived.where(seconds < start)), None, before_day)
    touched = arrived.where((seconds >= start) & ~no_key).select("pay_order_no").distinct()
    # Records without a payment number change nothing but their own row.
    again = arrived.join(touched, "pay_order_no", "left_semi")
    before = outcomes(again.where(seconds < start))
    after = outcomes(again.unionByName(arrived.where(no_key & (seconds >= start))))
    excess = (after.withColumn("n", F.lit(1)).unionByName(before.withColumn("n", F.lit(-1)))
              .groupBy("day", *RESULT_COLUMNS).agg(F.sum("n").alias("n")).where(F.col("n") != 0))
    changes_path = scratch_dir(spark, "backfill-days")
    excess.groupBy("day").agg(F.coalesce(F.sum(F.when(F.col("n") < 0, -F.col("n"))), F.lit(0)).alias("rows_removed"),
                              F.coalesce(F.sum(F.when(F.col("n") > 0, F.col("n"))), F.lit(0)).alias("rows_added")) \
        .write.parquet(changes_path)
    changes = spark.read.parquet(changes_path)
    kept = published_outcomes(spark, folder, before_day).join(changes.select("day"), "day", "left_semi") \
        .join(touched, "pay_order_no", "left_anti")
    result = publish(kept.select("day", *RESULT_COLUMNS).unionByName(after.join(changes.select("day"), "day", "left_semi")),
                     changes, day)
    return result.select(F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "rows_removed", "rows_added")


#: Openings and closings of waiting records per day, with their running balance.
OPEN_PAYMENTS_ROLLFORWARD_SQL = f"""
WITH waited AS (SELECT * FROM ({RECONCILE_DETAIL_SQL}) WHERE pay_order_no IS NOT NULL AND event_time IS NOT NULL),
events AS (
  SELECT side, event_time AS t, 1 AS o, 0 AS m, 0 AS s FROM waited UNION ALL
  SELECT side, greatest(order_time, receipt_time), 0, 1, 0 FROM waited WHERE status = 'matched' UNION ALL
  SELECT side, replaced_by_time, 0, 0, 1 FROM waited WHERE status LIKE 'superseded%'),
days AS (
  SELECT side, DATE '1970-01-01' + CAST(floor(t / 86400) AS INTEGER) AS day, sum(o) AS opened, sum(m) AS matched, sum(s) AS superseded
  FROM events GROUP BY ALL)
SELECT side, day, sum(opened - matched - superseded) OVER (PARTITION BY side ORDER BY day) - (opened - matched - superseded) AS opening,
       opened, matched, superseded, sum(opened - matched - superseded) OVER (PARTITION BY side ORDER BY day) AS closing
FROM days"""

#: Outcomes of timed matching that the default day settles.
RECONCILE_APPLY_DAY_SQL = f"""
SELECT pay_order_no, status, order_no, order_time, channel_code, receipt_time FROM ({RECONCILE_WITHIN_DETAIL_SQL})
WHERE CASE WHEN status = 'matched' THEN greatest(order_time, receipt_time) WHEN status LIKE 'superseded%' THEN replaced_by_time
           ELSE event_time + {DEFAULT_TIMEOUT} END BETWEEN epoch(DATE '2026-03-09') AND epoch(DATE '2026-03-10') - 1"""

_OPEN_UNTIL_SQL = """SELECT pay_order_no, side, order_no, channel_code, event_time FROM ({detail})
  WHERE status LIKE 'unmatched%' AND pay_order_no IS NOT NULL AND event_time IS NOT NULL"""
_ARRIVED_SQL = "SELECT * FROM ({timeline}) WHERE epoch(arrived_at) < epoch(DATE '{day}')"


def _settled_until(day: str) -> str:
    """Result rows over all rows that arrived before ``day``, with the day that settles each."""
    detail = detail_sql(DEFAULT_TIMEOUT, DEFAULT_TIMEOUT, _ARRIVED_SQL.format(timeline=PAY_TIMELINE_SQL, day=day))
    return f"""SELECT pay_order_no, status, order_no, order_time, channel_code, receipt_time,
      CAST(floor(CASE WHEN status = 'matched' THEN greatest(order_time, receipt_time) WHEN status LIKE 'superseded%' THEN replaced_by_time
                      ELSE event_time + {DEFAULT_TIMEOUT} END / 86400) AS INTEGER) AS settled FROM ({detail}) WHERE event_time IS NOT NULL"""


#: Differences between whole matcher runs without and with the default day's arrivals.
RECONCILE_BACKFILL_SQL = f"""
WITH a AS ({_settled_until('2026-03-10')}), b AS ({_settled_until('2026-03-09')}),
changed AS (SELECT settled, 0 AS removed, 1 AS added FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b) UNION ALL
            SELECT settled, 1, 0 FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a))
SELECT DATE '1970-01-01' + settled AS day, sum(removed) AS rows_removed, sum(added) AS rows_added FROM changed GROUP BY settled"""


def _open_until(day: str) -> str:
    return _OPEN_UNTIL_SQL.format(detail=detail_sql(None, None, _ARRIVED_SQL.format(timeline=PAY_TIMELINE_SQL, day=day)))


#: Entries that differ between the tables before and after the default day.
OPEN_PAYMENTS_APPLY_DAY_SQL = f"""
SELECT coalesce(a.pay_order_no, b.pay_order_no) AS pay_order_no,
       CASE WHEN b.side IS NULL THEN 'insert' WHEN a.side IS NULL THEN 'delete' ELSE 'update' END AS change,
       CASE WHEN a.side IS NULL THEN b.side ELSE a.side END AS side,
       CASE WHEN a.side IS NULL THEN b.order_no ELSE a.order_no END AS order_no,
       CASE WHEN a.side IS NULL THEN b.channel_code ELSE a.channel_code END AS channel_code,
       CASE WHEN a.side IS NULL THEN b.event_time ELSE a.event_time END AS event_time
FROM ({_open_until('2026-03-10')}) a FULL JOIN ({_open_until('2026-03-09')}) b USING (pay_order_no)
WHERE (a.side, a.order_no, a.channel_code, a.event_time) IS DISTINCT FROM (b.side, b.order_no, b.channel_code, b.event_time)"""

#: The table after the last batch: every record still waiting at the end, one per key.
OPEN_PAYMENTS_UPSERT_SQL = f"""
SELECT pay_order_no, side, order_no, channel_code, event_time FROM ({RECONCILE_DETAIL_SQL})
WHERE status LIKE 'unmatched%' AND pay_order_no IS NOT NULL AND event_time IS NOT NULL"""
