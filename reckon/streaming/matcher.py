"""Continuous reconciliation with bounded state: a keyed stateful operator with a lateness bound.

:func:`reckon.streaming.jobs.reconcile_stream` is exact for arbitrarily late
records, at the price of re-reading touched keys' history.  This operator is the
bounded alternative: per key it keeps only the records whose outcome may still
change, and it drops records older than the watermark (``lateness`` behind the
newest event time), which Spark reports as ``numRowsDroppedByWatermark``.

Finality rule.  Let ``W`` be the watermark in seconds; records older than
``W`` can no longer arrive.  A waiting record is decided when the record after it
is older than ``W`` (it matched or was superseded), or when its deadline is older
than ``W`` (it expired).  Decided records always form a prefix of the key's
ordered buffer, and the prefix ends with nothing waiting or with the record that
is still waiting at its head, so dropping the prefix leaves a buffer that
continues the key's state machine exactly.  Each key keeps an event-time timer
at its oldest undecided deadline, so quiet keys are still emitted once the
watermark passes.  Timeouts must be finite.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reckon.operators.profiles import PLAUSIBLE_UNTIL
from reckon.operators.reconcile import RESULT_COLUMNS

OUTPUT_SCHEMA = ("pay_order_no string, status string, order_no string, order_time bigint, "
                 "channel_code string, receipt_time bigint")
BUFFER_FIELDS = ["side", "order_no", "channel_code", "event_time", "tiebreak"]
STATE_SCHEMA = ("side array<string>, order_no array<string>, channel_code array<string>, "
                "event_time array<bigint>, tiebreak array<string>")


def _nulls_first(value):
    return (0, "") if value is None or (isinstance(value, float) and pd.isna(value)) else (1, value)


def decide(records: list[dict], watermark: float, order_timeout: int, receipt_timeout: int,
           final: bool = False) -> tuple[list[tuple], list[dict]]:
    """Run one key's ordered records; return (decided result rows, undecided records).

    With ``final`` every record is decided (end of input).
    """
    def timeout(side):
        return order_timeout if side == "order" else receipt_timeout

    def row(status, w, n=None):
        o = w if w["side"] == "order" else n
        r = w if w["side"] == "receipt" else n
        return (w["pay_order_no"], status, o["order_no"] if o else None, o["event_time"] if o else None,
                r["channel_code"] if r else None, r["event_time"] if r else None)

    out, i, n = [], 0, len(records)
    while i < n:
        w = records[i]
        deadline = w["event_time"] + timeout(w["side"])
        nxt = records[i + 1] if i + 1 < n else None
        if nxt is None or nxt["event_time"] > deadline:
            if final or deadline < watermark:
                out.append(row("unmatched_" + w["side"], w))
                i += 1
                continue
            break
        if not (final or nxt["event_time"] < watermark):
            break
        if nxt["side"] != w["side"]:
            out.append(row("matched", w, nxt))
            i += 2
        else:
            out.append(row("superseded_" + w["side"], w))
            i += 1
    return out, records[i:]


def _process(order_timeout: int, receipt_timeout: int):
    def process(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        records = []
        if state.exists:
            buffered = state.get
            records = [dict(zip(BUFFER_FIELDS, values)) for values in zip(*buffered)]
        if not state.hasTimedOut:
            for pdf in batches:
                records.extend(pdf[BUFFER_FIELDS].to_dict("records"))
        for r in records:
            r["pay_order_no"] = key[0]
            r["event_time"] = int(r["event_time"])
        records.sort(key=lambda r: (r["event_time"], 0 if r["side"] == "order" else 1,
                                    _nulls_first(r["order_no"]), _nulls_first(r["channel_code"]),
                                    _nulls_first(r["tiebreak"])))
        wm_ms = state.getCurrentWatermarkMs()
        watermark = wm_ms / 1000.0 if wm_ms > 0 else float("-inf")
        done, rest = decide(records, watermark, order_timeout, receipt_timeout)
        if rest:
            state.update(tuple([r[f] for r in rest] for f in BUFFER_FIELDS))
            head = rest[0]
            head_deadline = head["event_time"] + (order_timeout if head["side"] == "order"
                                                  else receipt_timeout)
            state.setTimeoutTimestamp(int((head_deadline + 1) * 1000))
        else:
            state.remove()
        yield pd.DataFrame(done, columns=RESULT_COLUMNS)

    return process


def bounded_reconcile(timeline: DataFrame, lateness: str, order_timeout: int = 5,
                      receipt_timeout: int = 5, tiebreak: str = "arrived_at",
                      newest: int = PLAUSIBLE_UNTIL) -> DataFrame:
    """Streaming result rows of the matcher, each emitted once when final (append mode).

    ``timeline`` is a merged stream (``side, pay_order_no, order_no, channel_code,
    event_time`` and the ``tiebreak`` column).  Records with a null key or time
    are unmatched on their own and pass straight through.  So do those from the time ``newest`` on,
    such as times in milliseconds, which would carry the clock past all other records.
    """
    keyed = (F.col("pay_order_no").isNotNull()
             & F.coalesce(F.col("event_time").between(-newest, newest - 1), F.lit(False)))
    timed = (timeline.where(keyed)
             .withColumn("event_ts", F.timestamp_seconds("event_time"))
             .withWatermark("event_ts", lateness)
             .select("pay_order_no", "side", "order_no", "channel_code", "event_time",
                     F.col(tiebreak).cast("string").alias("tiebreak"), "event_ts"))
    matched = timed.groupBy("pay_order_no").applyInPandasWithState(
        _process(order_timeout, receipt_timeout), OUTPUT_SCHEMA, STATE_SCHEMA, "append",
        GroupStateTimeout.EventTimeTimeout)
    is_order = F.col("side") == "order"
    loners = timeline.where(~keyed).select(
        "pay_order_no",
        F.when(is_order, F.lit("unmatched_order")).otherwise(F.lit("unmatched_receipt")).alias("status"),
        F.when(is_order, F.col("order_no")).alias("order_no"),
        F.when(is_order, F.col("event_time")).alias("order_time"),
        F.when(~is_order, F.col("channel_code")).alias("channel_code"),
        F.when(~is_order, F.col("event_time")).alias("receipt_time"))
    return matched.unionByName(loners)
