"""Each job at the smallest scale against its DuckDB statement."""

import os

import pytest
from reckon.plans import  payments as pm
from tests.sqlcheck import duck_rows, spark_rows


def test_partitioning_changes_nothing(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(spark_rows(pm.reconcile_within(spark, tables_dir))[1])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("timeouts,sql", [((None, None), pm.RECONCILE_SQL),
                                          ((5, 5), pm.RECONCILE_WITHIN_SQL)])
def test_slices_of_any_length_equal_statement(spark, data_dir, scale, timeouts, sql):
    """The length of the matcher's time slices never changes the result."""
    from reckon.operators.reconcile import RESULT_COLUMNS, reconcile_detail
    tables_dir = os.path.join(data_dir, scale)
    detail = reconcile_detail(pm.payment_timeline(spark, tables_dir), *timeouts, pm.TIEBREAK, 3600)
    assert spark_rows(detail.select(*RESULT_COLUMNS))[1] == duck_rows(tables_dir, sql)[1]
