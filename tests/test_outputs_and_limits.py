"""Outputs opened on their own, and records at the ends of the 64-bit range."""

import os

from reckon.operators.reconcile import RESULT_COLUMNS, merge_feeds, reconcile_detail
from reckon.plans import landed_feeds, payments
from reckon.sources.sinks import read_file_lines, write_file_lines

GREATEST = 2**63 - 1


def test_each_output_holds_all_result_columns(spark, data_dir, tmp_path):
    payments.write_outputs(spark, os.path.join(data_dir, "sf0.001"), str(tmp_path / "out"))
    for status in ("matched", "unmatched_order", "unmatched_receipt"):
        rows = spark.read.parquet(str(tmp_path / "out" / f"output={status}"))
        assert rows.columns == RESULT_COLUMNS
        assert [row.status for row in rows.select("status").distinct().collect()] == [status]


def test_ingest_writes_its_quarantine(spark, data_dir, tmp_path):
    tables_dir = os.path.join(data_dir, "sf0.001")
    bad = landed_feeds.bad_line_report(spark, tables_dir)
    for feed, job in (("order", landed_feeds.ingest_orders), ("receipt", landed_feeds.ingest_receipts)):
        job(spark, tables_dir, str(tmp_path / feed))
        found = spark.read.parquet(str(tmp_path / feed / "quarantine"))
        assert {"file_name", "line_no", "reason"} <= set(found.columns)
        assert found.count() == bad.where(bad["feed"] == feed).count() > 0


def test_times_at_the_ends_of_the_range_do_not_overflow(spark):
    orders = spark.createDataFrame([("o1", "k", GREATEST - 1), ("o2", "m", -GREATEST - 1)],
                                   "order_no string, pay_order_no string, event_time long")
    receipts = spark.createDataFrame([("k", "card", GREATEST), ("m", "card", GREATEST)],
                                     "pay_order_no string, channel_code string, event_time long")
    found = reconcile_detail(merge_feeds(orders, receipts), 5, 5, []).select("pay_order_no", "status").collect()
    assert sorted(map(tuple, found)) == [("k", "matched"), ("m", "unmatched_order"), ("m", "unmatched_receipt")]


def test_lines_written_as_text_keep_file_and_number(spark, tmp_path):
    rows = [("orders/a.csv", 1, ""), ("orders/a.csv", 2, "x,y\r"), ("orders/a.csv", 3, ""), ("b=c.csv", 1, "\ufeffé")]
    schema = "file_name string, line_no int, value string"
    folder = write_file_lines(spark.createDataFrame(rows, schema), str(tmp_path / "side"))
    assert sorted(map(tuple, read_file_lines(spark, folder).collect())) == sorted(rows)
    empty = write_file_lines(spark.createDataFrame([], schema), str(tmp_path / "main"))
    assert read_file_lines(spark, empty).count() == 0
