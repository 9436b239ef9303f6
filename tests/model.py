"""A plain sequential model of the matcher, used to check the window-function form."""

from __future__ import annotations

import collections


def reconcile_model(records, order_timeout=None, receipt_timeout=None):
    """``records``: dicts with side, pay_order_no, order_no, channel_code, event_time, tb.

    Processes each key's records one at a time, holding at most one waiting record.
    Returns a Counter of result tuples (pay_order_no, status, order_no, order_time,
    channel_code, receipt_time).
    """
    out = collections.Counter()

    def emit(status, w, n=None):
        o = w if w["side"] == "order" else n
        r = w if w["side"] == "receipt" else n
        out[(w["pay_order_no"], status, o["order_no"] if o else None, o["event_time"] if o else None,
             r["channel_code"] if r else None, r["event_time"] if r else None)] += 1

    def nulls_first(v):
        return (0, "") if v is None else (1, v)

    by_key = collections.defaultdict(list)
    for x in records:
        if x["pay_order_no"] is None or x["event_time"] is None:
            emit("unmatched_" + x["side"], x)
        else:
            by_key[x["pay_order_no"]].append(x)
    for xs in by_key.values():
        xs.sort(key=lambda x: (x["event_time"], 0 if x["side"] == "order" else 1,
                               nulls_first(x["order_no"]), nulls_first(x["channel_code"]),
                               nulls_first(x.get("tb"))))
        waiting = None
        for x in xs:
            if waiting is not None:
                timeout = order_timeout if waiting["side"] == "order" else receipt_timeout
                if timeout is not None and x["event_time"] > waiting["event_time"] + timeout:
                    emit("unmatched_" + waiting["side"], waiting)
                    waiting = None
            if waiting is None:
                waiting = x
            elif waiting["side"] != x["side"]:
                emit("matched", waiting, x)
                waiting = None
            else:
                emit("superseded_" + waiting["side"], waiting)
                waiting = x
        if waiting is not None:
            emit("unmatched_" + waiting["side"], waiting)
    return out
