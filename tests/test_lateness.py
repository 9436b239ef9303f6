"""Late rows of two streams against one run over both feeds."""

import collections
import datetime as dt
import random

from reckon.operators.profiles import PLAUSIBLE_FROM, behind_shared_clock
from reckon.session import scratch_dir
from reckon.streaming import lateness


def made_up_feed(side, seed, count):
    """Random rows in order of arrival, some of them late, without a time or with one far off."""
    draw, rows = random.Random(seed), []
    for number in range(count):
        arrived = number * 3 // 2
        time = PLAUSIBLE_FROM + 100 + arrived - (draw.randrange(60) if draw.random() < 0.3 else 0)
        time = draw.choice([None, 10**15, 5]) if draw.random() < 0.05 else time
        rows.append((side, f"k{number}", time, dt.datetime(2026, 1, 1) + dt.timedelta(seconds=arrived)))
    return rows


def test_late_rows_do_not_depend_on_batches(spark):
    orders, receipts = made_up_feed("order", 1, 200), made_up_feed("receipt", 2, 150)
    schema, folder = lateness.ROW_SCHEMA, scratch_dir(spark, "lateness")
    # One feed starts alone and runs ahead of the other.
    batches = [orders[:50], orders[50:120] + receipts[:20], receipts[20:100], [], orders[120:] + receipts[100:]]
    for number, rows in enumerate(batches):
        lateness.judge_batch(spark.createDataFrame(rows, schema), number, folder)
    lateness.judge_batch(spark.createDataFrame(batches[-1], schema), number, folder)  # repeated after a failure
    want = collections.Counter(map(tuple, behind_shared_clock(spark.createDataFrame(orders + receipts, schema)).collect()))
    assert len(want) > 20
    assert collections.Counter(map(tuple, lateness.late_rows(spark, folder, at_end=True).collect())) == want
    assert not collections.Counter(map(tuple, lateness.late_rows(spark, folder).collect())) - want
