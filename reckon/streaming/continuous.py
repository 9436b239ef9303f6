"""Continuous reconciliation: every late record counts, and a batch pays for what it changes.

Records are kept by key and slice of event time.  Each slice has a stored summary (first and last
record, number of records, start of its last run), and what it must know of the slices beside it.  A
batch recomputes the summaries of the slices that got records, recombines them with the stored
ones of the same keys, and settles again only slices whose records or surroundings changed.
A slice of one or two records is settled from its summary, which holds them; records are read again
only for fuller ones.  Everything is appended under the batch's number; of a slice's versions the newest counts.

With finite timeouts, records whose wait is over are published as alerts, orders and receipts each in
an output of their own.  The clock that tells is the lower of both feeds' newest event times.  Records
that still wait are kept in a queue.  When a late partner undoes an alert, a withdrawal follows it.

Layout of the folder, each table with ``batch=<id>`` folders (see :mod:`reckon.streaming.tables`):

=================  ===========================================================
``records``        the records, in order of their day so that files can be skipped
``earlier``        summaries of the slices that the batch's keys had before it
``full``           slices of three records or more that the batch changed
``slices``         summaries of the slices that the batch settled
``replaced``       the earlier versions of these slices, which count no more
``outcomes``       their result rows, an output for each status
``loners``         records without a key or time, unmatched on their own
``order_alerts``   ``raised`` and ``withdrawn`` alerts of orders
``receipt_alerts`` the same of receipts
``changes``        alerts that the batch raises (1), withdraws (-1) or leaves waiting (0)
``queue``          records whose wait may still end, as of the batch
``clock``          newest event time of each feed, as of the batch
=================  ===========================================================
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reckon.operators.profiles import PLAUSIBLE_FROM, PLAUSIBLE_UNTIL
from reckon.operators.reconcile import (
    ORDER, RECEIPT, RESULT_COLUMNS, TIMELINE_COLUMNS, UNMATCHED_ORDER, UNMATCHED_RECEIPT, edge_rows, in_slices,
    second_starts, settle_slices, slice_contexts, slice_rows, slice_summaries, unmatched_alone, with_side_rank)
from reckon.streaming import tables

#: Slices come first, as numbers are sorted faster than payment numbers that begin alike.
KEY = ["slice", "pay_order_no"]
REPLACED_SCHEMA = "pay_order_no string, slice bigint, version bigint"
OUTCOME_SCHEMA = ("pay_order_no string, order_no string, order_time bigint, channel_code string, receipt_time bigint, "
                  "side string, event_time bigint, replaced_by_time bigint, slice bigint, version bigint, replaced bigint, "
                  "status string, day int")
ALERT_COLUMNS = ["side", "pay_order_no", "order_no", "channel_code", "event_time", "alert_time"]
ALERT_SCHEMA = ("side string, pay_order_no string, order_no string, channel_code string, event_time bigint, "
                "alert_time bigint, slice bigint")
ALERT_OUTPUTS = {ORDER: "order_alerts", RECEIPT: "receipt_alerts"}
RAISED, WITHDRAWN = "raised", "withdrawn"


def _day(plausible: tuple[int, int]) -> Column:
    """Day number of the event time; times outside the plausible range count to its first or last day."""
    first, last = plausible[0] // 86400, (plausible[1] - 1) // 86400
    return F.least(F.greatest(F.floor(F.col("event_time") / F.lit(86400)), F.lit(first)), F.lit(last)).cast("int")


def _place() -> Column:
    """A slice of a key as one number.  Should two slices share it, both are counted as full, which changes no result."""
    return F.xxhash64(*KEY).alias("place")


def _neighbour(edge: Column) -> Column:
    """What the outcome of a record needs of the one after it."""
    fields = [edge[name].alias(name) for name in ("side", "event_time", "order_no", "channel_code")]
    return F.when(edge.isNotNull(), F.struct(*fields))


class Matching:
    """The tables of one continuous matcher under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, tiebreak: list[str], order_timeout: int | None,
                 receipt_timeout: int | None, plausible: tuple[int, int] = (PLAUSIBLE_FROM, PLAUSIBLE_UNTIL)):
        self.spark, self.folder, self.tiebreak, self.plausible = spark, folder, list(tiebreak), plausible
        self.waits = (order_timeout, receipt_timeout)

    def _path(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def _read(self, name: str, schema: str | StructType, up_to: int) -> DataFrame:
        return tables.read_all(self.spark, self._path(name), schema, up_to)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Bring all tables up to date with a batch of timeline records; a repeated batch writes the same again."""
        columns = TIMELINE_COLUMNS + self.tiebreak
        keyed = F.col("pay_order_no").isNotNull() & F.col("event_time").isNotNull()
        rows = in_slices(batch.select(*columns)).withColumn("day", _day(self.plausible))
        self.record_schema = rows.schema
        t = F.when((F.col("event_time") >= self.plausible[0]) & (F.col("event_time") < self.plausible[1]), F.col("event_time"))
        # at most one value for each day of the plausible range
        written = Observation()
        rows = self._store(rows.observe(
            written, F.collect_set(F.when(keyed, F.col("day"))).alias("days"), F.max(F.when(F.col("side") == ORDER, t)).alias(ORDER),
            F.max(F.when(F.col("side") == RECEIPT, t)).alias(RECEIPT)).sortWithinPartitions("day"), "records", batch_id)
        days, order_time, receipt_time = (written.get.get(name) for name in ("days", ORDER, RECEIPT))
        loners = unmatched_alone(rows.where(~keyed), self.tiebreak)
        tables.write_version(loners.select(*RESULT_COLUMNS, "side", "event_time", "replaced_by_time"), self._path("loners"), batch_id)
        if days:
            days = self._settle(rows.where(keyed), batch_id, days)
        if None not in self.waits:
            self._publish(batch_id, {ORDER: order_time, RECEIPT: receipt_time}, days)

    def _store(self, frame: DataFrame, name: str, batch_id: int) -> DataFrame:
        """Write a table's rows of the batch, and read them back.

        Spark then knows their size when it plans, and sends a short list to the records instead of shuffling both.
        """
        return self.spark.read.schema(frame.schema).parquet(tables.write_version(frame, self._path(name), batch_id))

    def _records(self, batch_id: int, days: list[int], slices: DataFrame, on: list[str]) -> DataFrame:
        """All records of some slices so far, with the columns of ``slices``, which are told by ``on``."""
        records = self._read("records", self.record_schema, batch_id).where(F.col("day").isin(days)).withColumn("place", _place())
        return slice_rows(with_side_rank(records.join(slices, on)), *self.waits, self.tiebreak)

    def _edge(self) -> Column:
        return F.struct("event_time", "side", "order_no", "channel_code", *self.tiebreak)  # compares as records are ordered

    def _earlier(self, rows: DataFrame, batch_id: int, days: list[int]) -> DataFrame:
        """Summaries (``old``) of all slices that the batch's keys had before it."""
        edge = self._edge()
        summary = rows.select(*KEY, edge.alias("first"), edge.alias("last"), F.lit(None).cast("long").alias("cnt"),
                              F.lit(None).cast("int").alias("last_start"), _neighbour(edge).alias("next_first"),
                              F.lit(None).cast("boolean").alias("opens"), F.lit(None).cast("long").alias("version"), "day")
        stored = self._read("slices", summary.schema, batch_id - 1)
        if None not in self.waits:
            # What lies further back than a timeout has no part in it.
            stored = stored.where(F.col("day") >= min(days) - 1 - max(self.waits) // 86400)
        return (stored.join(rows.select("pay_order_no"), "pay_order_no", "left_semi")
                .join(self._read("replaced", REPLACED_SCHEMA, batch_id - 1), [*KEY, "version"], "left_anti")
                .select(*KEY, F.struct("first", "last", "cnt", "last_start", "next_first", "opens", "version").alias("old")))

    def _full(self, rows: DataFrame, earlier: DataFrame) -> DataFrame:
        """Slices that got records and now have three or more, by their :func:`_place`."""
        counts = (rows.select(_place(), F.lit(1).cast("long").alias("cnt"), F.lit(True).alias("is_fresh"))
                  .unionByName(earlier.select(_place(), "old.cnt", F.lit(False).alias("is_fresh")))
                  .groupBy("place").agg(F.sum("cnt").alias("cnt"), F.max("is_fresh").alias("is_fresh")))
        return counts.where(F.col("is_fresh") & (F.col("cnt") > 2)).select("place")

    def _summaries(self, rows: DataFrame, earlier: DataFrame, full: DataFrame, summed: DataFrame) -> DataFrame:
        """Summaries of all slices of the batch's keys, with its records, and what was known of them before (``old``).

        ``summed`` has those of ``full`` slices.  The others have two records at most, so that a key brings no more
        rows than twice its slices, and one shuffle by key serves their summaries and their contexts.
        """
        unknown = {"last": F.lit(None).cast(summed.schema["last"].dataType), "cnt": F.lit(1).cast("long"),
                   "full_cnt": F.lit(None).cast("long"), "last_start": F.lit(None).cast("int"),
                   "old": F.lit(None).cast(earlier.schema["old"].dataType), "is_fresh": F.lit(True)}
        few = (rows.withColumn("place", _place()).join(full, "place", "left_anti")
               .select(*KEY, self._edge().alias("first")).withColumns(unknown))
        many = summed.withColumns({"full_cnt": F.col("cnt"), "old": unknown["old"], "is_fresh": F.lit(True)})
        before = earlier.select(*KEY, "old.first", "old.last", "old.cnt", "old.last_start", "old").withColumns(
            {"full_cnt": unknown["full_cnt"], "is_fresh": F.lit(False)})
        both = (few.unionByName(many).unionByName(before).repartition("pay_order_no").groupBy("pay_order_no", "slice").agg(
            F.min("first").alias("first"), F.max(F.coalesce("last", "first")).alias("last"),
            F.coalesce(F.max("full_cnt"), F.sum("cnt")).alias("cnt"), F.max("full_cnt").isNotNull().alias("is_full"),
            F.max(F.when(F.col("is_fresh"), F.col("last_start"))).alias("start"),
            F.max("is_fresh").alias("is_fresh"), F.first("old", ignorenulls=True).alias("old")))
        second = (F.col("cnt") == 2) & second_starts(F.col("first"), F.col("last"), *self.waits)
        last_start = (F.when(~F.col("is_fresh"), F.col("old.last_start")).when(F.col("is_full"), F.col("start"))
                      .when(second, F.lit(2)))
        return both.withColumn("last_start", last_start).drop("is_full", "start")

    def _settle(self, rows: DataFrame, batch_id: int, days: list[int]) -> list[int]:
        """Write the slices that the batch changed, and the outcomes of their records; returns the slices' days."""
        earlier = self._store(self._earlier(rows, batch_id, days), "earlier", batch_id)
        full = self._store(self._full(rows, earlier), "full", batch_id)
        summed = slice_summaries(self._records(batch_id, days, full, ["place"]), self._edge())
        both = self._summaries(rows, earlier, full, summed)
        # Whatever comes before the first changed slice of a key is as it was.
        so_far = Window.partitionBy("pay_order_no").orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        contexts = (slice_contexts(both, *self.waits, F.when(~F.max("is_fresh").over(so_far), F.col("old.opens")))
                    .withColumn("next_first", _neighbour(F.col("next_first"))))
        changed = (F.col("is_fresh") | ~F.col("opens").eqNullSafe(F.col("old.opens"))
                   | ~F.col("next_first").eqNullSafe(F.col("old.next_first")))
        first = F.col("first.event_time")
        slices = (contexts.where(changed).withColumn("event_time", first).withColumn("day", _day(self.plausible))
                  .select(*KEY, "first", "last", "cnt", "last_start", "next_first", "opens", F.lit(batch_id).cast("long").alias("version"),
                          F.col("old.version").alias("replaced"), "day"))
        written = Observation()
        slices = self._store(slices.observe(written, F.collect_set("day").alias("days")).sortWithinPartitions("day"), "slices", batch_id)
        tables.write_version(slices.where("replaced is not null").select(*KEY, F.col("replaced").alias("version")), self._path("replaced"), batch_id)
        days = written.get.get("days")  # as above
        context = [*KEY, "opens", "next_first", "replaced"]
        full = self._store(slices.where("cnt > 2").select(*context), "full", batch_id)
        extra = ["slice", "day", "replaced"]
        outcomes = (settle_slices(edge_rows(slices.where("cnt <= 2")), *self.waits, extra)
                    .unionByName(settle_slices(self._records(batch_id, days, full, KEY), *self.waits, extra))
                    .withColumn("version", F.lit(batch_id).cast("long")))
        tables.write_version(outcomes.drop("ends_key").sortWithinPartitions("status", "day"), self._path("outcomes"), batch_id, "status")
        return days

    def _open(self, outcomes: DataFrame) -> DataFrame:
        """Alerts that unmatched outcomes are or will become."""
        wait = F.when(F.col("side") == ORDER, F.lit(self.waits[0])).otherwise(F.lit(self.waits[1]))
        return (outcomes.where(F.col("status").isin(UNMATCHED_ORDER, UNMATCHED_RECEIPT))
                .withColumn("alert_time", F.try_add("event_time", wait).cast("long")).select(*ALERT_COLUMNS, "slice", "replaced"))

    def _publish(self, batch_id: int, newest: dict[str, int | None], days: list[int]) -> None:
        """Raise alerts whose time has come, withdraw those undone, and write the queue of the others."""
        earlier = tables.latest_before(self.spark, self._path("clock"), batch_id)
        then = dict(self.spark.read.schema("side string, newest long").parquet(tables.batch_path(self._path("clock"), earlier)).collect()) if earlier is not None else {}
        now = {side: max((x for x in (then.get(side), newest[side]) if x is not None), default=None) for side in newest}
        clock_then, clock_now = (None if len(c) < 2 or None in c.values() else min(c.values()) for c in (then, now))

        def due(clock: int | None) -> Column:
            return F.lit(False) if clock is None else F.coalesce(F.col("alert_time") < F.lit(clock), F.lit(False))

        queue = tables.latest_before(self.spark, self._path("queue"), batch_id)
        queued = (self.spark.createDataFrame([], ALERT_SCHEMA).limit(0) if queue is None
                  else self.spark.read.schema(ALERT_SCHEMA).parquet(tables.batch_path(self._path("queue"), queue)))
        one = F.lit(1).cast("long").alias("change")
        columns = [*ALERT_COLUMNS, "slice"]
        raised = F.when(due(clock_now), 1).otherwise(0).cast("long").alias("change")
        if days:
            slices = self.spark.read.schema("pay_order_no string, slice bigint").parquet(tables.batch_path(self._path("slices"), batch_id))
            queued = queued.join(slices.join(queued.select(*KEY), KEY, "left_semi"), KEY, "left_anti")
            outcomes = self._read("outcomes", OUTCOME_SCHEMA, batch_id).where(F.col("day").isin(days))
            replaced = self.spark.read.schema(REPLACED_SCHEMA).parquet(tables.batch_path(self._path("replaced"), batch_id))
            own = self.spark.read.schema(OUTCOME_SCHEMA).parquet(tables.batch_path(self._path("outcomes"), batch_id))
            fresh, before = self._open(own), self._open(outcomes.join(replaced, [*KEY, "version"], "left_semi"))
            # Only slices that were settled before can have raised an alert already.
            again = F.col("replaced").isNotNull()
            revised = (fresh.where(due(clock_now) & again).select(*columns, one)
                       .unionByName(before.where(due(clock_then)).select(*columns, F.lit(-1).cast("long").alias("change")))
                       .groupBy(*columns).agg(F.sum("change").alias("change")).where("change <> 0"))
            others = fresh.where(~(due(clock_now) & again)).select(*columns, raised)
            changes = queued.select(*columns, raised).unionByName(others).unionByName(revised)
        else:
            changes = queued.select(*columns, raised)
        # Stored rather than cached, which would keep a task for each shuffle partition in all outputs.
        changes = self._store(changes, "changes", batch_id)
        self._write_alerts(changes, batch_id)
        tables.write_version(changes.where("change = 0").select(*columns), self._path("queue"), batch_id)
        clock = F.array(*[F.struct(F.lit(side).alias("side"), F.lit(time).cast("long").alias("newest")) for side, time in now.items()])
        tables.write_version(self.spark.range(1, numPartitions=1).select(F.inline(clock)), self._path("clock"), batch_id)

    def _write_alerts(self, changes: DataFrame, batch_id: int) -> None:
        times = F.array_repeat(F.when(F.col("change") > 0, RAISED).otherwise(WITHDRAWN), F.abs("change").cast("int"))
        for side, output in ALERT_OUTPUTS.items():
            rows = changes.where((F.col("side") == side) & (F.col("change") != 0))
            tables.write_version(rows.select(*ALERT_COLUMNS, F.explode(times).alias("change")), self._path(output), batch_id)

    def end_input(self) -> None:
        """Raise the alerts of all records that still wait, as no partner can come any more.

        If input goes on after all, the next batch takes these alerts back and its clock decides again.
        """
        ids = tables.list_batches(self.spark, self._path("queue"))
        if ids:
            queued = self.spark.read.schema(ALERT_SCHEMA).parquet(tables.batch_path(self._path("queue"), ids[-1]))
            self._write_alerts(queued.withColumn("change", F.lit(1)), ids[-1] + 1)


def current_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """All outcomes as they stand, records that still wait among them as unmatched."""
    replaced = tables.read_all(spark, os.path.join(folder, "replaced"), REPLACED_SCHEMA)
    columns = [*RESULT_COLUMNS, "side", "event_time", "replaced_by_time"]
    schema = ", ".join(f"{name} {'bigint' if name.endswith('time') else 'string'}" for name in columns)
    loners = tables.read_all(spark, os.path.join(folder, "loners"), schema)
    outcomes = tables.read_all(spark, os.path.join(folder, "outcomes"), OUTCOME_SCHEMA)
    return outcomes.join(replaced, [*KEY, "version"], "left_anti").select(*columns).unionByName(loners.select(*columns))


def current_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts of both outputs that were raised and not withdrawn."""
    schema = ALERT_SCHEMA.replace("slice bigint", "change string")
    orders, receipts = (tables.read_all(spark, os.path.join(folder, output), schema) for output in ALERT_OUTPUTS.values())
    left = (orders.unionByName(receipts).groupBy(*ALERT_COLUMNS)
            .agg(F.sum(F.when(F.col("change") == RAISED, 1).otherwise(-1)).cast("int").alias("left")))
    return left.select(*ALERT_COLUMNS, F.explode(F.array_repeat(F.lit(1), F.col("left"))).alias("one")).drop("one")
