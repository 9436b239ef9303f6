"""What a task holds, and what is shuffled, follows from the work and not from the size of the tables."""

import datetime as dt

from pyspark.sql import functions as F

from reckon.operators import profiles
from reckon.plans import incremental, key_groups


def _text_lines(spark):
    at = F.timestamp_seconds(F.lit(1_772_409_600) + F.col("id") % 300)
    return spark.range(2_000).select(F.col("id").alias("line_id"), F.lit("a").alias("source"), at.alias("received_at"),
                                     F.concat(F.lit("word w"), F.col("id") % 90).alias("value"))


def test_repeated_keys_are_dealt_over_tasks_by_the_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(profiles, "TASK_KEYS", 100)
    often = F.when(F.col("id") % 2 == 0, "often").otherwise(F.concat(F.lit("k"), F.floor(F.col("id") / 4)))
    time = F.when(F.col("id") % 10 != 0, F.col("id") % 50)
    found = profiles.repeated_keys(spark.range(1_000).select(F.when(F.col("id") < 0, "receipt").otherwise("order").alias("side"), often.alias("pay_order_no"), time.alias("event_time")))
    assert found.rdd.getNumPartitions() == 11
    rows = {row[1]: tuple(row[2:]) for row in found.collect()}
    assert rows.pop("often") == (500, 20, 2, 48)
    assert len(rows) == 250 and rows["k0"] == (2, 2, 1, 3)


def test_orders_with_a_payment_of_their_own_are_no_part_of_linking(spark, monkeypatch, tmp_path):
    rows = [(f"o{n}", f"p{n}") for n in range(50)] + [("a", "x"), ("a", "x"), ("a", "y"), ("b", "y"), ("c", "z"), ("d", "z")]
    spark.createDataFrame([(*row, 1_772_409_600, dt.datetime(2026, 3, 2)) for row in rows],
                          "order_no string, pay_order_no string, event_time long, arrived_at timestamp") \
        .write.parquet(str(tmp_path / "pay_orders.parquet"))
    linked, link = [], key_groups.connected_components
    monkeypatch.setattr(key_groups, "connected_components", lambda edges: linked.append(edges.count()) or link(edges))
    found = key_groups.payment_key_groups(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == [("a", 2, 2, 4), ("c", 2, 1, 2)]
    assert linked == [5]


def test_a_day_of_arrivals_shuffles_no_earlier_rows(spark, monkeypatch, tmp_path):
    days, start = [dt.datetime(2026, 3, day) for day in (2, 3, 4)], 1_772_409_600
    spark.createDataFrame([("o1", "p1", start, days[0]), ("o2", "p2", start + 5, days[0]), ("o3", "p3", start + 90_000, days[1])],
                          "order_no string, pay_order_no string, event_time long, arrived_at timestamp") \
        .write.parquet(str(tmp_path / "pay_orders.parquet"))
    spark.createDataFrame([("p1", "c", start + 1, days[1]), ("p2", "c", start + 2, days[2]), (None, "c", start, days[2])],
                          "pay_order_no string, channel_code string, event_time long, arrived_at timestamp") \
        .write.parquet(str(tmp_path / "pay_receipts.parquet"))
    plans, joins, match, store = [], [], incremental.reconcile_detail, incremental._store_by_key
    monkeypatch.setattr(incremental, "BUCKET_ROWS", 2)
    monkeypatch.setattr(incremental, "_store_by_key", lambda rows, path, *rest: path.endswith("touched") and joins.append(
        rows._jdf.queryExecution().executedPlan().toString()) or store(rows, path, *rest))
    monkeypatch.setattr(incremental, "reconcile_detail",
                        lambda rows, *rest: plans.append(rows._jdf.queryExecution().executedPlan().toString()) or match(rows, *rest))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = incremental.open_payments_upsert(spark, str(tmp_path), str(tmp_path / "out"))
        again = incremental.open_payments_upsert(spark, str(tmp_path), str(tmp_path / "out"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(plans) == len(joins) == 6 and not [plan for plan in plans + joins if "Exchange" in plan]
    assert [tuple(row) for row in again.collect()] == [("p3", "order", "o3", None, start + 90_000)]
    assert found.columns == again.columns and not [table for table in spark.catalog.listTables() if table.name.startswith("open_payments")]
    assert sorted(row[0] for row in spark.read.parquet(str(tmp_path / "out/table/batch=2026-03-03")).select("pay_order_no").collect()) == ["p2", "p3"]


def test_matching_reads_only_records_of_keys_that_the_day_touches(spark, monkeypatch, tmp_path):
    def arrived(day):
        return dt.datetime(2026, 3, day, 12)

    orders = [("o1", "a", 100, arrived(1)), ("o2", "b", 100, arrived(1)), ("o3", "b", None, arrived(2)), ("o4", None, 5, arrived(2)),
              ("o5", "c", 100, arrived(3)), ("o5", "c", 100, arrived(3)), ("o6", "a", 50, arrived(3))]
    receipts = [("a", "x", 101, arrived(2)), (None, "x", 5, arrived(4)), ("d", "x", None, arrived(4))]
    spark.createDataFrame(orders, "order_no string, pay_order_no string, event_time long, arrived_at timestamp") \
        .write.parquet(str(tmp_path / "pay_orders.parquet"))
    spark.createDataFrame(receipts, "pay_order_no string, channel_code string, event_time long, arrived_at timestamp") \
        .write.parquet(str(tmp_path / "pay_receipts.parquet"))
    matched, detail = [], incremental.reconcile_detail

    def noted(rows, *args):
        files = {file.rsplit("/", 2)[-2] for file in rows.inputFiles()}
        matched.append((files, sorted((row.pay_order_no, row.order_no or "") for row in rows.collect())))
        return detail(rows, *args)

    monkeypatch.setattr(incremental, "reconcile_detail", noted)
    found = incremental.open_payments_upsert(spark, str(tmp_path), str(tmp_path / "out"))
    assert sorted(map(tuple, found.collect())) == [("b", "order", "o2", None, 100), ("c", "order", "o5", None, 100)]
    assert all(files <= {"touched"} for files, _ in matched)
    assert [rows for _, rows in matched] == [
        [("a", "o1"), ("b", "o2")], [("a", ""), ("a", "o1"), ("b", "o2")], [("a", ""), ("a", "o1"), ("a", "o6"), ("c", "o5"), ("c", "o5")], []]
