"""The window-function matcher against hand-worked cases and a sequential model."""

import collections
import os
import random
import re

import pytest

from reckon.operators.reconcile import SLICE_SECONDS, reconcile, reconcile_detail, merge_feeds
from tests.model import reconcile_model

ORDERS = "order_no string, pay_order_no string, event_time bigint"
RECEIPTS = "pay_order_no string, channel_code string, event_time bigint"
SHORT_SLICES = 3


def run(spark, orders, receipts, ot=None, rt=None, slice_seconds=SLICE_SECONDS):
    o = spark.createDataFrame(orders, ORDERS)
    r = spark.createDataFrame(receipts, RECEIPTS)
    return collections.Counter(tuple(x) for x in reconcile(o, r, ot, rt, slice_seconds=slice_seconds).collect())


def test_sample_files(spark):
    # two orders and two receipts: one pair and one leftover on each side
    orders = [("order11", "pay11", 1577594915), ("order12", "pay12", 1577594916)]
    receipts = [("pay12", "wechat", 1577594916), ("pay13", "alipay", 1577594916)]
    expected = collections.Counter([
        ("pay11", "unmatched_order", "order11", 1577594915, None, None),
        ("pay12", "matched", "order12", 1577594916, "wechat", 1577594916),
        ("pay13", "unmatched_receipt", None, None, "alipay", 1577594916),
    ])
    assert run(spark, orders, receipts) == expected
    assert run(spark, orders, receipts, 5, 5) == expected


# (events, order timeout, receipt timeout, matched pairs, unmatched, superseded)
EDGE_CASES = [
    ("R0 O3", 5, 5, ["R0+O3"], [], []),
    ("O0 R5", 5, 5, ["O0+R5"], [], []),
    ("O0 R6", 5, 5, [], ["O0", "R6"], []),
    ("O0 R600", None, None, ["O0+R600"], [], []),
    ("O0 O1 R2", None, None, ["O1+R2"], [], ["O0"]),
    ("R0 R1", None, None, [], ["R1"], ["R0"]),
    ("O0 R1 R2", None, None, ["O0+R1"], ["R2"], []),
    ("O0 R1 R2 O3", None, None, ["O0+R1", "R2+O3"], [], []),
    ("O0 O9", 5, 5, [], ["O0", "O9"], []),
    ("O0 R3", 2, 5, [], ["O0", "R3"], []),
    ("R0 O3", 2, 5, ["R0+O3"], [], []),
    ("O0 R1 O4 R8", 5, 5, ["O0+R1", "O4+R8"], [], []),
    ("O0 R1 O1", None, None, ["O1+R1"], [], ["O0"]),
]


def _expected(matched, unmatched, superseded):
    def rec(tok):
        return ("order" if tok[0] == "O" else "receipt", int(tok[1:]), tok)

    out = collections.Counter()
    for pair in matched:
        a, b = (rec(t) for t in pair.split("+"))
        o, r = (a, b) if a[0] == "order" else (b, a)
        out[("k", "matched", o[2], o[1], "c", r[1])] += 1
    for tok in unmatched:
        s, t, name = rec(tok)
        out[("k", "unmatched_" + s, name if s == "order" else None, t if s == "order" else None,
             "c" if s == "receipt" else None, t if s == "receipt" else None)] += 1
    for tok in superseded:
        s, t, name = rec(tok)
        out[("k", "superseded_" + s, name if s == "order" else None, t if s == "order" else None,
             "c" if s == "receipt" else None, t if s == "receipt" else None)] += 1
    return out


@pytest.mark.parametrize("slice_seconds", [SLICE_SECONDS, SHORT_SLICES])
def test_edge_cases(spark, slice_seconds):
    """Every edge case under its own key, one job per timeout setting."""
    by_timeouts = collections.defaultdict(list)
    for i, case in enumerate(EDGE_CASES):
        by_timeouts[(case[1], case[2])].append((f"k{i}", case))
    for (ot, rt), cases in by_timeouts.items():
        orders, receipts, expected = [], [], collections.Counter()
        for key, (events, _, _, matched, unmatched, superseded) in cases:
            orders += [(t, key, int(t[1:])) for t in events.split() if t[0] == "O"]
            receipts += [(key, "c", int(t[1:])) for t in events.split() if t[0] == "R"]
            for row, n in _expected(matched, unmatched, superseded).items():
                expected[(key,) + row[1:]] += n
        assert run(spark, orders, receipts, ot, rt, slice_seconds) == expected, (ot, rt)


def test_null_keys_times_and_unpaid_orders(spark):
    # made-up rows: unpaid, null-key and null-time records
    orders = [("o1", "", 1), ("o2", None, 2), ("o3", "k", None), (None, "k", 3)]
    receipts = [(None, "c", 1), ("k", "c", None), ("", "c", 5)]
    got = run(spark, orders, receipts)
    assert got == collections.Counter([
        ("k", "unmatched_order", "o3", None, None, None),
        (None, "unmatched_receipt", None, None, "c", 1),
        ("k", "unmatched_receipt", None, None, "c", None),
        ("", "unmatched_receipt", None, None, "c", 5),
    ])


def _random_records(seed: int, sequences: int = 400):
    """Many short event sequences, each under its own key, with ties and repeats."""
    rng = random.Random(seed)
    records, tb = [], 0
    for k in range(sequences):
        for _ in range(rng.randint(1, 9)):
            side = rng.choice(["order", "receipt"])
            payload = rng.choice(["x", "y", None])
            tb += 1
            records.append({"side": side, "pay_order_no": f"key{k}", "event_time": rng.randint(0, 14),
                            "tb": tb if rng.random() < 0.9 else 0,
                            "order_no": (payload or "z") if side == "order" else None,
                            "channel_code": payload if side == "receipt" else None})
    return records


@pytest.mark.parametrize("timeouts", [(None, None), (5, 5), (0, 3), (2, 0)])
def test_matches_sequential_model(spark, timeouts):
    ot, rt = timeouts
    records = _random_records(seed=hash(timeouts) % 1000)
    expected = reconcile_model(records, ot, rt)
    timeline = spark.createDataFrame(
        [(r["side"], r["pay_order_no"], r["order_no"], r["channel_code"], r["event_time"], r["tb"])
         for r in records],
        "side string, pay_order_no string, order_no string, channel_code string, event_time bigint, "
        "tb bigint")
    for slice_seconds in (1, SHORT_SLICES, 10**6):
        got = collections.Counter(
            tuple(x) for x in reconcile_detail(timeline, ot, rt, ["tb"], slice_seconds)
            .select("pay_order_no", "status", "order_no", "order_time", "channel_code", "receipt_time")
            .collect())
        assert got == expected


def test_every_record_appears_once(spark, data_dir):
    from reckon.plans.payments import payment_detail, payment_timeline
    d = os.path.join(data_dir, "sf0.001")
    detail = payment_detail(spark, d, 5, 5)
    n_rows = detail.selectExpr("sum(CASE WHEN status = 'matched' THEN 2 ELSE 1 END)").first()[0]
    assert n_rows == payment_timeline(spark, d).count()


def test_plan_has_no_python_and_no_cartesian_product(spark):
    o = spark.createDataFrame([("o", "k", 1)], ORDERS)
    r = spark.createDataFrame([("k", "c", 2)], RECEIPTS)
    plan = reconcile(o, r)._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_merge_feeds_keeps_every_row(spark):
    o = spark.createDataFrame([("o", "k", 1), ("o", "k", 1)], ORDERS)
    r = spark.createDataFrame([("k", None, None)], RECEIPTS)
    assert merge_feeds(o, r).count() == 3


def test_rows_of_one_key_spread_over_many_tasks(spark):
    """No window over records is partitioned by the key alone, so half of all rows in one key is no hot spot."""
    orders = spark.range(2000).selectExpr("concat('o', id) AS order_no", "if(id % 2 = 0, 'k', concat('k', id)) AS pay_order_no",
                                          "id * 30 AS event_time")
    receipts = orders.selectExpr("pay_order_no", "'card' AS channel_code", "event_time + 12 AS event_time")
    detail = reconcile_detail(merge_feeds(orders, receipts), 20, 20)
    assert {tuple(x) for x in detail.groupBy("status").count().collect()} == {("matched", 2000)}
    plan = detail._jdf.queryExecution().optimizedPlan().toString()
    record_windows = [line for line in plan.splitlines() if "Window [" in line and "row_number()" in line]
    assert record_windows and all(re.search(r"\[pay_order_no#\d+, slice#\d+L?\]", line) for line in record_windows)
