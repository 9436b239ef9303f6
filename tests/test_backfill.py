"""Daily outcomes published again where later arrivals change them, on small tables made for the test."""

import collections
import datetime as dt
import os

from reckon.plans.incremental import published_outcomes, reconcile_backfill

DAY3 = 1772496000  # 2026-03-03 00:00:00 UTC
DAY = 86400


def _at(seconds):
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc)


def _tables(spark, folder):
    orders = [("o1", "p1", DAY3 - DAY, _at(DAY3 - DAY)),       # its receipt comes a day late
              ("o2", "p2", DAY3 - 2, _at(DAY3 - 2)),           # expires on the 3rd, alone on that day until its receipt comes
              ("o3", None, DAY3, _at(DAY3)), ("o4", "", DAY3, _at(DAY3)),
              ("o5", "p5", DAY3 - 5 * DAY, _at(DAY3 - 5 * DAY))]  # nothing more arrives for it
    receipts = [("p1", "card", DAY3 - DAY + 1, _at(DAY3 + 10)), ("p2", "card", DAY3 - 1, _at(DAY3 + 20)),
                (None, "card", DAY3 - 3 * DAY, _at(DAY3 + 30)), ("p9", None, None, _at(DAY3 + 30)),
                ("p5", "card", DAY3 - 5 * DAY, _at(DAY3 + DAY))]  # arrives after the day
    columns = "pay_order_no string, {} string, event_time long, arrived_at timestamp"
    spark.createDataFrame([(o[1], o[0], *o[2:]) for o in orders], columns.format("order_no")) \
        .select("order_no", "pay_order_no", "event_time", "arrived_at").write.parquet(os.path.join(folder, "pay_orders.parquet"))
    spark.createDataFrame(receipts, columns.format("channel_code")).write.parquet(os.path.join(folder, "pay_receipts.parquet"))


def test_changed_days_are_published_again(spark, tmp_path):
    tables, folder = str(tmp_path / "tables"), str(tmp_path / "published")
    _tables(spark, tables)
    first = DAY3 // DAY
    day = {number: dt.date(1970, 1, 1) + dt.timedelta(days=first + number) for number in (-3, -1, 0)}
    # p1 and p2 now match on the 2nd, where p1 was unmatched; the 3rd loses its only outcome.
    expected = {(day[-3], 0, 1), (day[-1], 1, 2), (day[0], 1, 0)}
    published = collections.Counter([
        (first - 1, "p1", "matched", "o1"), (first - 1, "p2", "matched", "o2"),
        (first - 3, None, "unmatched_receipt", None), (first - 5, "p5", "unmatched_order", "o5")])
    for _ in range(2):  # a repeated run reports and publishes the same
        assert {tuple(row) for row in reconcile_backfill(spark, tables, "2026-03-03", folder).collect()} == expected
        rows = published_outcomes(spark, folder).select("day", "pay_order_no", "status", "order_no").collect()
        assert collections.Counter(tuple(row) for row in rows) == published
    # The next day's arrivals build on what is published.
    changed = reconcile_backfill(spark, tables, "2026-03-04", folder).collect()
    assert [tuple(row) for row in changed] == [(dt.date(1970, 1, 1) + dt.timedelta(days=first - 5), 1, 1)]
    rows = published_outcomes(spark, folder).select("day", "pay_order_no", "status", "order_no").collect()
    published[(first - 5, "p5", "unmatched_order", "o5")] -= 1
    assert collections.Counter(tuple(row) for row in rows) == +(published + collections.Counter([(first - 5, "p5", "matched", "o5")]))
