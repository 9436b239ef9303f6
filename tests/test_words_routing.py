import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from reckon.operators.routing import divert_routes, route, square, tag_routes, tee_routes, typed_order_routes


def _lines(spark, rows):
    return spark.createDataFrame(
        [(i, dt.datetime.fromtimestamp(t, dt.timezone.utc), v) for i, (t, v) in enumerate(rows)],
        "line_id long, received_at timestamp, value string")


def test_tee_typed_and_divert_routes(spark):
    df = spark.createDataFrame([(0, 1), (1, 2), (2, 3), (3, None), (4, -5)], "value_id long, value int")
    tee = route(df, tee_routes())
    assert sorted(r["value"] for r in tee["main"].collect() if r["value"] is not None) == [-5, 1, 2, 3]
    assert sorted(r["side_text"] for r in tee["side"].collect()) == [
        "sideout--5", "sideout-1", "sideout-2", "sideout-3", "sideout-null"]
    typed = route(df, typed_order_routes())
    assert typed["main"].count() == 0
    assert sorted((r["order_no"] or "") for r in typed["side"].collect()) == ["", "-5", "1", "2", "3"]
    tagged = tag_routes(df, divert_routes(["value_id", "value"]))
    assert collections.Counter(r["route"] for r in tagged.collect()) == {"side": 5}


def test_square_does_not_overflow(spark):
    df = spark.createDataFrame([(1,), (3,), (46341,), (-2147483648,), (None,)], "value int")
    got = [r[0] for r in df.select(square(F.col("value"))).collect()]
    assert got == [1, 9, 2147488281, 4611686018427387904, None]
