"""Rerunning a job into the same folder replaces its outputs instead of adding to them."""

import collections
import os
import tempfile

from reckon.plans import incremental, payments


def _rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_write_outputs_rerun_replaces(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.001")
    folder = tempfile.mkdtemp(prefix="reckon-outputs-")
    first = _rows(payments.write_outputs(spark, tables_dir, folder))
    second = _rows(payments.write_outputs(spark, tables_dir, folder))
    assert first == second == _rows(payments.reconcile(spark, tables_dir))
    for status in ("matched", "unmatched_order", "unmatched_receipt", "superseded_order",
                   "superseded_receipt"):
        assert os.path.isdir(os.path.join(folder, f"output={status}"))


def test_incremental_and_upsert_reruns_are_stable(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.001")
    folder = tempfile.mkdtemp(prefix="reckon-incremental-")
    first = _rows(incremental.reconcile_incremental(spark, tables_dir, folder))
    second = _rows(incremental.reconcile_incremental(spark, tables_dir, folder))
    assert first == second
    folder = tempfile.mkdtemp(prefix="reckon-upsert-")
    first = _rows(incremental.open_payments_upsert(spark, tables_dir, folder))
    second = _rows(incremental.open_payments_upsert(spark, tables_dir, folder))
    assert first == second
    assert len(os.listdir(os.path.join(folder, "table"))) >= 2
