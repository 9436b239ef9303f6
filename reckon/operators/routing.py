"""Routing one input to several named, possibly differently typed outputs.

A route is a predicate plus a projection over the same parent DataFrame.  All
routes are narrow transformations of one parent, so they can be written in a
single pass by tagging rows with their route (see :func:`tag_routes`) and
writing with ``partitionBy('route')``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Route:
    """Rows of the parent where ``predicate`` holds, projected to ``columns``."""

    predicate: Column = field(default_factory=lambda: F.lit(True))
    columns: list[Column] = field(default_factory=list)


def route(df: DataFrame, routes: dict[str, Route]) -> dict[str, DataFrame]:
    """One DataFrame per route name over the shared parent."""
    return {name: df.where(r.predicate).select(*r.columns) for name, r in routes.items()}


def tag_routes(df: DataFrame, routes: dict[str, Route]) -> DataFrame:
    """All routes in one frame with a ``route`` column; routes must share one schema.

    Each input row is expanded into the routes it belongs to (a narrow
    ``Generate``), which lets one scan feed every output.
    """
    tagged = [F.when(r.predicate, F.struct(F.lit(name).alias("route"), *r.columns))
              for name, r in routes.items()]
    return df.select(F.explode(F.filter(F.array(*tagged), lambda x: x.isNotNull())).alias("r")) \
        .select("r.*")


def side_text(value: Column, prefix: str = "sideout-") -> Column:
    """``prefix`` followed by the value in plain decimal, ``null`` for a null value."""
    return F.concat(F.lit(prefix), F.coalesce(value.cast("string"), F.lit("null")))


def tee_routes(value_id: str = "value_id", value: str = "value") -> dict[str, Route]:
    """Every row to ``main`` unchanged and its derived text to ``side``."""
    return {
        "main": Route(F.lit(True), [F.col(value_id), F.col(value),
                                    F.lit(None).cast("string").alias("side_text")]),
        "side": Route(F.lit(True), [F.col(value_id), F.lit(None).cast("int").alias("value"),
                                    side_text(F.col(value)).alias("side_text")]),
    }


def typed_order_routes(value_id: str = "value_id", value: str = "value") -> dict[str, Route]:
    """Every row to ``side`` as a partly filled order; ``main`` stays empty."""
    cols = [F.col(value_id), F.col(value).cast("string").alias("order_no"),
            F.lit(None).cast("string").alias("pay_order_no"),
            F.lit(None).cast("long").alias("event_time")]
    return {"main": Route(F.lit(False), cols), "side": Route(F.lit(True), cols)}


def divert_routes(columns: list[str]) -> dict[str, Route]:
    """Every row unchanged to ``side``; ``main`` stays empty."""
    cols = [F.col(c) for c in columns]
    return {"main": Route(F.lit(False), cols), "side": Route(F.lit(True), cols)}


def square(value: Column) -> Column:
    """``value * value`` widened to 64 bits, so no 32-bit input overflows."""
    v = value.cast("long")
    return v * v
