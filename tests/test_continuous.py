"""The continuous matcher against one batch run, and its alerts against the deadlines."""

import collections
import os
import random

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from reckon.operators.reconcile import RESULT_COLUMNS, reconcile_detail
from reckon.session import scratch_dir
from reckon.streaming import continuous

TIMELINE = "side string, pay_order_no string, order_no string, channel_code string, event_time bigint, seq int"
PLAUSIBLE = (0, 200 * 86400)


def made_up_records(seed, count):
    """Random records of few keys, most in time order, some far too late, some without key or time."""
    draw, rows = random.Random(seed), []
    for seq in range(count):
        time = 86400 * 3 - 300 + seq * 2 - (draw.randrange(90_000) if draw.random() < 0.2 else 0)
        time = draw.choice([None, 10**15, -(2**63), 2**63 - 1]) if draw.random() < 0.03 else time
        key = draw.choice([None, "a", "a", "a", "b", "c", f"k{seq % 40}"])
        side = draw.choice(["order", "receipt"])
        rows.append((side, key, f"o{draw.randrange(3)}" if side == "order" else None, "c" if side == "receipt" else None, time, seq))
    return rows


def counted(frame, columns):
    return collections.Counter(map(tuple, frame.select(*columns).collect()))


def test_records_are_read_again_only_for_slices_of_three_or_more(spark, monkeypatch):
    folder, read = scratch_dir(spark, "continuous"), []
    windowed = continuous.slice_rows
    monkeypatch.setattr(continuous, "slice_rows", lambda rows, *args: read.append(rows.count()) or windowed(rows, *args))
    rows = [(side, f"k{i}", "o" if side == "order" else None, None, 10 * i, i) for i in range(40) for side in ("order", "receipt")]
    rows += [("order", "k3", f"o{i}", None, 31 + i, 80 + i) for i in range(2)]
    continuous.Matching(spark, folder, ["seq"], 5, 5, PLAUSIBLE).apply(spark.createDataFrame(rows, TIMELINE), 0)
    assert read == [4, 4]
    assert counted(continuous.current_outcomes(spark, folder), RESULT_COLUMNS) == counted(
        reconcile_detail(spark.createDataFrame(rows, TIMELINE), 5, 5, ["seq"]), RESULT_COLUMNS)


def test_slices_of_new_keys_are_stored_once(spark):
    folder = scratch_dir(spark, "continuous")
    rows = [(side, f"k{i}", "o" if side == "order" else None, None, 10 * i, i) for i in range(40) for side in ("order", "receipt")]
    continuous.Matching(spark, folder, ["seq"], None, None, PLAUSIBLE).apply(spark.createDataFrame(rows, TIMELINE), 0)
    stored = {name: spark.read.parquet(f"{folder}/{name}").count() for name in os.listdir(folder)}
    assert {name: count for name, count in stored.items() if count} == {"records": 80, "slices": 40, "outcomes": 40}


def test_days_and_times_of_a_batch_are_noted_while_it_is_written(spark, monkeypatch):
    folder, scanned = scratch_dir(spark, "continuous"), []
    first = DataFrame.first
    monkeypatch.setattr(DataFrame, "first", lambda frame: scanned.append("first") or first(frame))
    monkeypatch.setattr(DataFrame, "collect", lambda frame, collect=DataFrame.collect: scanned.append("collect") or collect(frame))
    matching = continuous.Matching(spark, folder, ["seq"], None, None, PLAUSIBLE)
    matching.apply(spark.createDataFrame([], TIMELINE), 0)
    matching.apply(spark.createDataFrame([("order", None, "o", None, 5, 0), ("receipt", "k", None, "c", None, 1)], TIMELINE), 1)
    matching.apply(spark.createDataFrame([("order", "k", "o", None, 5, 2), ("receipt", "k", None, "c", 90_000, 3)], TIMELINE), 2)
    assert scanned == []
    monkeypatch.undo()
    assert counted(continuous.current_outcomes(spark, folder), ["pay_order_no", "status"]) == {
        (None, "unmatched_order"): 1, ("k", "unmatched_receipt"): 1, ("k", "matched"): 1}
