"""One-to-one reconciliation of two keyed event feeds (orders and receipts).

The matching rule is a per-key state machine that holds at most one waiting
record:

* nothing waiting            -> the record starts to wait;
* a record of the other side -> both are consumed as a ``matched`` pair;
* a record of the same side  -> the waiting one is ``superseded_*`` and the new one waits;
* the next record comes after the waiting one's deadline (its event time plus
  its own side's timeout) -> the waiting one is ``unmatched_*`` and the new one
  finds nothing waiting.

Records still waiting when a key's records are used up are ``unmatched_*``.

The machine has an exact closed form in window functions, so no per-row Python
runs.  Order each key's records (event time, orders before receipts, then a
tie-break).  A row starts a new *run* when it is the key's first row, has the
same side as the previous row, or comes after the previous row's deadline.
Inside a run the sides alternate, so rows pair up as (1, 2), (3, 4), ...; every
odd position is a record that waits, and the row after it decides its fate.

Scale: one key may hold a large share of all rows (for example a test payment
number), so no step needs all rows of a key in one task.  Each key's records are
windowed per slice of event time, and a small summary of every slice carries the
neighbour records and the run parity across slices.  All keys take this one plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER = "order"
RECEIPT = "receipt"

MATCHED = "matched"
UNMATCHED_ORDER = "unmatched_order"
UNMATCHED_RECEIPT = "unmatched_receipt"
SUPERSEDED_ORDER = "superseded_order"
SUPERSEDED_RECEIPT = "superseded_receipt"
STATUSES = [MATCHED, UNMATCHED_ORDER, UNMATCHED_RECEIPT, SUPERSEDED_ORDER, SUPERSEDED_RECEIPT]

#: Columns of a reconciliation result, in order.
RESULT_COLUMNS = ["pay_order_no", "status", "order_no", "order_time", "channel_code", "receipt_time"]

#: Columns of a merged timeline of both feeds.
TIMELINE_COLUMNS = ["side", "pay_order_no", "order_no", "channel_code", "event_time"]


#: Seconds of event time that are windowed together for a key.
SLICE_SECONDS = 10


def paid_orders(orders: DataFrame) -> DataFrame:
    """Orders that carry a payment number: ``order_no`` set and ``pay_order_no`` neither null nor ''."""
    return orders.where(
        F.col("order_no").isNotNull()
        & F.col("pay_order_no").isNotNull()
        & (F.col("pay_order_no") != F.lit(""))
    )


def merge_feeds(orders: DataFrame, receipts: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Union both feeds into one timeline tagged by ``side``.

    Orders get ``channel_code`` null and receipts ``order_no`` null; ``extra``
    columns (such as ``arrived_at``) are carried from both sides.  No row is
    filtered or deduplicated.
    """
    extra = list(extra or [])
    o = orders.select(
        F.lit(ORDER).alias("side"), "pay_order_no", "order_no",
        F.lit(None).cast("string").alias("channel_code"), "event_time", *extra)
    r = receipts.select(
        F.lit(RECEIPT).alias("side"), "pay_order_no",
        F.lit(None).cast("string").alias("order_no"), "channel_code", "event_time", *extra)
    return o.unionByName(r)


def _timeout_of(side: Column, order_timeout: int | None, receipt_timeout: int | None) -> Column:
    """The timeout in seconds for a record of ``side``; null means it never expires."""
    o = F.lit(order_timeout).cast("long") if order_timeout is not None else F.lit(None).cast("long")
    r = F.lit(receipt_timeout).cast("long") if receipt_timeout is not None else F.lit(None).cast("long")
    return F.when(side == F.lit(ORDER), o).otherwise(r)


def _expired(next_time: Column, waiting_time: Column, waiting_side: Column,
             order_timeout: int | None, receipt_timeout: int | None) -> Column:
    """True when a record at ``next_time`` comes after the waiting record's deadline."""
    timeout = _timeout_of(waiting_side, order_timeout, receipt_timeout)
    # A deadline beyond the 64-bit range is null and never passes.
    return F.coalesce(next_time > F.try_add(waiting_time, timeout), F.lit(False))


def _order_columns(tiebreak: list[str]) -> list[Column]:
    """Per-key record order; ``side_rank`` (orders 0, receipts 1) is a materialised column."""
    cols = [F.col("event_time").asc_nulls_first(), F.col("side_rank").asc(),
            F.col("order_no").asc_nulls_first(), F.col("channel_code").asc_nulls_first()]
    return cols + [F.col(c).asc_nulls_first() for c in tiebreak]


def _outcome(next_side: Column, next_time: Column, order_timeout: int | None, receipt_timeout: int | None) -> Column:
    """Status of a waiting record, decided by the record that follows it for its key."""
    side = F.col("side")
    expired = _expired(next_time, F.col("event_time"), side, order_timeout, receipt_timeout)
    is_order = side == F.lit(ORDER)
    return (F.when(next_side.isNull() | expired,
                   F.when(is_order, F.lit(UNMATCHED_ORDER)).otherwise(F.lit(UNMATCHED_RECEIPT)))
            .when(next_side == side,
                  F.when(is_order, F.lit(SUPERSEDED_ORDER)).otherwise(F.lit(SUPERSEDED_RECEIPT)))
            .otherwise(F.lit(MATCHED)))


def _label(rows: DataFrame, order_timeout: int | None, receipt_timeout: int | None,
           extra: list[str]) -> DataFrame:
    """Turn waiting rows (odd run positions) with their successor ``n_*`` into result rows."""
    is_order = F.col("side") == F.lit(ORDER)
    status = _outcome(F.col("n_side"), F.col("n_time"), order_timeout, receipt_timeout)
    matched = status == F.lit(MATCHED)
    return (rows.withColumn("status", status)
            .select(
                "pay_order_no", "status",
                F.when(is_order, F.col("order_no"))
                 .when(matched, F.col("n_order_no")).alias("order_no"),
                F.when(is_order, F.col("event_time"))
                 .when(matched, F.col("n_time")).alias("order_time"),
                F.when(~is_order, F.col("channel_code"))
                 .when(matched, F.col("n_channel_code")).alias("channel_code"),
                F.when(~is_order, F.col("event_time"))
                 .when(matched, F.col("n_time")).alias("receipt_time"),
                F.when(F.col("status").startswith("superseded"), F.col("n_time"))
                 .alias("replaced_by_time"),
                F.col("side"), F.col("event_time"),
                F.col("n_side").isNull().alias("ends_key"), *extra))


def _neighbours(w) -> list[Column]:
    """Row number, the previous row's side and time, and the next row's fields, over ``w``."""
    return [F.row_number().over(w).alias("rn"),
            F.lag("side").over(w).alias("p_side"), F.lag("event_time").over(w).alias("p_time"),
            F.lead("side").over(w).alias("n_side"), F.lead("event_time").over(w).alias("n_time"),
            F.lead("order_no").over(w).alias("n_order_no"),
            F.lead("channel_code").over(w).alias("n_channel_code")]


def unmatched_alone(rows: DataFrame, tiebreak: list[str]) -> DataFrame:
    """Outcomes of records without a key or a time: each is unmatched on its own."""
    nothing = {"n_side": "string", "n_time": "long", "n_order_no": "string", "n_channel_code": "string"}
    return _label(rows.select("*", *[F.lit(None).cast(kind).alias(name) for name, kind in nothing.items()]),
                  None, None, tiebreak)


def slice_rows(rows: DataFrame, order_timeout: int | None, receipt_timeout: int | None, tiebreak: list[str]) -> DataFrame:
    """Window each key's records within their ``slice``: neighbours, and where runs start that the slice itself shows."""
    w = Window.partitionBy("pay_order_no", "slice").orderBy(*_order_columns(tiebreak))
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seq = rows.select("*", *_neighbours(w), F.count(F.lit(1)).over(whole).alias("cnt"))
    # flags of rows 2.. are local; row 1 depends on the previous slice's last row
    flag = F.col("p_side").isNotNull() & (
        (F.col("p_side") == F.col("side"))
        | _expired(F.col("event_time"), F.col("p_time"), F.col("p_side"), order_timeout, receipt_timeout))
    local = seq.withColumn("flag", flag)
    return local.select("*", F.max(F.when(F.col("flag"), F.col("rn"))).over(running).alias("local_start"))


def slice_summaries(local: DataFrame, edge: Column | None = None) -> DataFrame:
    """One row per key and slice: first and last record, number of records, and start of the last run within it.

    ``edge`` is what is kept of a record, by default its timeline columns.
    """
    edge = F.struct("side", "event_time", "order_no", "channel_code") if edge is None else edge
    return (local.groupBy("pay_order_no", "slice").agg(
        F.max(F.when(F.col("rn") == 1, edge)).alias("first"),
        F.max(F.when(F.col("rn") == F.col("cnt"), edge)).alias("last"),
        F.first("cnt").alias("cnt"),
        F.max(F.when(F.col("flag"), F.col("rn"))).alias("last_start")))


def slice_contexts(summaries: DataFrame, order_timeout: int | None, receipt_timeout: int | None,
                   opens: Column | None = None) -> DataFrame:
    """Add what a slice must know of its key's other slices.

    ``opens``: whether the slice's first record waits, rather than being taken by the record before it.
    ``next_first``: the first record of the next slice.  Where the argument ``opens`` is given and not
    null, it says so already, and earlier slices need not be among the rows.
    """
    opens = F.lit(None).cast("boolean") if opens is None else opens
    ws = Window.partitionBy("pay_order_no").orderBy("slice")
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    placed = summaries.withColumns({
        "known_opens": opens, "prev_last": F.lag("last").over(ws), "next_first": F.lead("first").over(ws),
        "rows_before": F.coalesce(F.sum("cnt").over(before), F.lit(0))})
    alone = (F.col("prev_last").isNull() | (F.col("prev_last.side") == F.col("first.side"))
             | _expired(F.col("first.event_time"), F.col("prev_last.event_time"), F.col("prev_last.side"),
                        order_timeout, receipt_timeout))
    placed = placed.withColumn("starts", F.coalesce(F.col("known_opens"), F.when(alone, F.lit(True))))
    # A first record that is taken counts as the second of a run.
    start = F.coalesce("last_start", F.when(F.col("starts"), F.lit(1)).when(~F.col("starts"), F.lit(0)))
    placed = placed.withColumn("carry_start", F.max(F.col("rows_before") + start).over(before))
    carried = (F.col("rows_before") + 1 - F.col("carry_start")) % 2 == 0
    return (placed.withColumn("opens", F.coalesce(F.col("starts"), carried))
            .drop("known_opens", "prev_last", "rows_before", "starts", "carry_start"))


def edge_rows(slices: DataFrame) -> DataFrame:
    """The records of slices that have one or two, from their ``first`` and ``last``, with the columns of :func:`slice_rows`.

    ``last_start`` is 2 where the second record starts a run.
    """
    fields = {"side": "side", "event_time": "time", "order_no": "order_no", "channel_code": "channel_code"}

    def record(number: int, edge: str, following: Column, start: Column) -> Column:
        return F.struct(F.lit(number).alias("rn"), *[F.col(edge)[field].alias(field) for field in fields],
                        *[following[field].alias(f"n_{name}") for field, name in fields.items()], start.alias("local_start"))

    nothing = F.when(F.lit(False), F.col("last"))
    pair = F.array(record(1, "first", F.when(F.col("cnt") == 2, F.col("last")), F.lit(None).cast("int")),
                   record(2, "last", nothing, F.col("last_start")))
    return slices.select("*", F.inline(pair)).where(F.col("rn") <= F.col("cnt")).drop("first", "last", "last_start")


def second_starts(first: Column, last: Column, order_timeout: int | None, receipt_timeout: int | None) -> Column:
    """Whether the second of two records of a key starts a run, rather than being taken by the first."""
    return (first["side"] == last["side"]) | _expired(last["event_time"], first["event_time"], first["side"], order_timeout, receipt_timeout)


def settle_slices(local: DataFrame, order_timeout: int | None, receipt_timeout: int | None, extra: list[str]) -> DataFrame:
    """Outcomes of the records of :func:`slice_rows`, with ``opens`` and ``next_first`` of their slice."""
    start = F.coalesce("local_start", F.when(F.col("opens"), F.lit(1)).otherwise(F.lit(0)))
    is_last = F.col("rn") == F.col("cnt")
    following = {"n_side": "side", "n_time": "event_time", "n_order_no": "order_no", "n_channel_code": "channel_code"}
    waiting = local.where((F.col("rn") - start) % 2 == 0).withColumns({
        name: F.when(is_last, F.col("next_first")[field]).otherwise(F.col(name)) for name, field in following.items()})
    return _label(waiting, order_timeout, receipt_timeout, extra)


def in_slices(rows: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Add ``slice``, the number of the stretch of event time that a record falls in."""
    return rows.withColumn("slice", F.floor(F.col("event_time") / F.lit(slice_seconds)))


def with_side_rank(timeline: DataFrame) -> DataFrame:
    """Add ``side_rank``, by which orders come before receipts of the same time."""
    return timeline.withColumn("side_rank", F.when(F.col("side") == F.lit(ORDER), F.lit(0)).otherwise(F.lit(1)))


def _pair_up(rows: DataFrame, order_timeout, receipt_timeout, tiebreak: list[str], slice_seconds: int) -> DataFrame:
    """Keys windowed per time slice, stitched across slices by a summary of each."""
    local = slice_rows(in_slices(rows, slice_seconds), order_timeout, receipt_timeout, tiebreak)
    contexts = slice_contexts(slice_summaries(local), order_timeout, receipt_timeout) \
        .select("pay_order_no", "slice", "opens", "next_first")
    return settle_slices(local.join(contexts, ["pay_order_no", "slice"], "left"), order_timeout, receipt_timeout, tiebreak)


def reconcile_detail(timeline: DataFrame, order_timeout: int | None = None,
                     receipt_timeout: int | None = None, tiebreak: list[str] | None = None,
                     slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Run the matcher over a merged timeline (see :func:`merge_feeds`).

    ``order_timeout`` / ``receipt_timeout`` are seconds a waiting record of that
    side stays open (inclusive bound); ``None`` means forever.  ``tiebreak``
    orders records with equal time, side, order_no and channel_code.  Records
    with a null key or a null event time are unmatched on their own.  ``slice_seconds``
    bounds the rows of one key in one task; it never changes the result.

    Returns the result columns plus ``replaced_by_time`` (for superseded rows),
    ``side`` and ``event_time`` of the record the row is about (for matched rows,
    the earlier of the two), ``ends_key`` (no later record of the key exists) and
    the ``tiebreak`` columns of that record.
    """
    tiebreak = list(tiebreak or [])
    keyed = F.col("pay_order_no").isNotNull() & F.col("event_time").isNotNull()
    base = with_side_rank(timeline.select(*TIMELINE_COLUMNS, *tiebreak))
    return (_pair_up(base.where(keyed), order_timeout, receipt_timeout, tiebreak, slice_seconds)
            .unionByName(unmatched_alone(base.where(~keyed), tiebreak)))


def reconcile(orders: DataFrame, receipts: DataFrame, order_timeout: int | None = None,
              receipt_timeout: int | None = None, tiebreak: list[str] | None = None,
              slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Pair paid orders with receipts per ``pay_order_no``; one row per pair or leftover.

    ``orders`` needs ``order_no, pay_order_no, event_time``, ``receipts`` needs
    ``pay_order_no, channel_code, event_time``, both with any ``tiebreak`` columns.
    Unpaid orders are dropped first (:func:`paid_orders`).
    """
    tiebreak = list(tiebreak or [])
    timeline = merge_feeds(paid_orders(orders), receipts, extra=tiebreak)
    return reconcile_detail(timeline, order_timeout, receipt_timeout, tiebreak, slice_seconds) \
        .select(*RESULT_COLUMNS)


def status_counts_by_wait(timeline: DataFrame, waits: list[int], tiebreak: list[str] | None = None,
                          slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Rows ``wait_seconds, status, rows``: outcomes of the matcher when both sides wait that long, for each of ``waits``.

    The records are shuffled and sorted once for all waits, since these differ only in where runs start.
    Statuses without rows are left out.
    """
    waits, tiebreak = sorted(set(waits)), list(tiebreak or [])
    base = with_side_rank(timeline.select(*TIMELINE_COLUMNS, *tiebreak))
    keyed = F.col("pay_order_no").isNotNull() & F.col("event_time").isNotNull()
    w = Window.partitionBy("pay_order_no", "slice").orderBy(*_order_columns(tiebreak))
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same_side = F.col("p_side") == F.col("side")
    starts = {f"start_{wait}": F.max(F.when(same_side | _expired(F.col("event_time"), F.col("p_time"), F.col("p_side"), wait, wait),
                                            F.col("rn"))).over(running) for wait in waits}
    local = (in_slices(base.where(keyed), slice_seconds)
             .select("*", *_neighbours(w), F.count(F.lit(1)).over(whole).alias("cnt")).withColumns(starts))
    edge = F.struct("side", "event_time", "order_no", "channel_code")
    contexts = local.groupBy("pay_order_no", "slice").agg(
        F.max(F.when(F.col("rn") == 1, edge)).alias("first"), F.max(F.when(F.col("rn") == F.col("cnt"), edge)).alias("last"),
        F.first("cnt").alias("cnt"), *[F.max(name).alias(name) for name in starts])
    for wait in waits:
        contexts = (slice_contexts(contexts.withColumnRenamed(f"start_{wait}", "last_start"), wait, wait)
                    .withColumnRenamed("opens", f"opens_{wait}").drop("last_start"))
    contexts = contexts.select("pay_order_no", "slice", "next_first", *[f"opens_{wait}" for wait in waits])
    is_last = F.col("rn") == F.col("cnt")
    next_side = F.when(is_last, F.col("next_first.side")).otherwise(F.col("n_side"))
    next_time = F.when(is_last, F.col("next_first.event_time")).otherwise(F.col("n_time"))

    def settled(wait: int) -> Column:
        start = F.coalesce(f"start_{wait}", F.when(F.col(f"opens_{wait}"), F.lit(1)).otherwise(F.lit(0)))
        waited = (F.col("rn") - start) % 2 == 0
        return F.struct(F.lit(wait).cast("long").alias("wait_seconds"),
                        F.when(waited, _outcome(next_side, next_time, wait, wait)).alias("status"))

    alone = F.concat(F.lit("unmatched_"), F.col("side"))
    outcomes = (local.join(contexts, ["pay_order_no", "slice"], "left")
                .select(F.inline(F.array(*[settled(wait) for wait in waits])))
                .unionByName(base.where(~keyed).select(
                    F.explode(F.array(*[F.lit(wait).cast("long") for wait in waits])).alias("wait_seconds"), alone.alias("status"))))
    return outcomes.where(F.col("status").isNotNull()).groupBy("wait_seconds", "status").agg(F.count(F.lit(1)).alias("rows"))
