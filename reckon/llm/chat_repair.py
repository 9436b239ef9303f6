"""Repair the roles of conversations at least cost, and render them as chat text.

A legal conversation may begin with a system turn; then user and assistant turns alternate,
the user first.  Where given turns break that, dynamic programming over the automaton of legal
turns finds the cheapest changes: merging a turn into the one before it, giving it another role, or
inserting an empty turn before it.

Turns are range-sorted, so a long conversation lies in several partitions.  What a stretch of
turns costs from each state to each other is a small matrix, and matrices of neighbouring
stretches combine.  The driver sees only those of the first and last conversation of each
partition, decides the states at the partitions' borders, and each partition is then repaired on
its own.

Turns are ordered by number (null last), then system, user, assistant, then text.  Rows that are
alike in all of these are one turn delivered repeatedly and are merged, with ``copies`` telling how
many there were.  Null texts are empty.  A null or unknown role costs less to replace.  Rows with a
null conversation id form one conversation; ids that are no whole numbers come back as text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from reckon.session import checkpoint_root, share_package
from reckon.sources.tables import read_table

ROLES = ("system", "user", "assistant")
#: States: 0 before the first turn, then the role of the last turn (1 system, 2 user, 3 assistant).
FOLLOWING = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
STATES = range(len(FOLLOWING))
MERGE, RELABEL, NAME_UNKNOWN, INSERT = 1, 3, 2, 4
NEVER = float("inf")

START, END = "<|im_start|>", "<|im_end|>\n"


def _placements() -> dict[tuple[int, int], tuple[float, str, int]]:
    """Cheapest way to place a turn of a role after a state: cost, action, inserted role or 0."""
    out = {}
    for state in STATES:
        for role in (1, 2, 3):
            ways = [(0, "keep", 0)] if role in FOLLOWING[state] else []
            ways += [(MERGE, "merge", 0)] if role == state else []
            ways += [(INSERT, "insert", x) for x in FOLLOWING[state] if role in FOLLOWING[x]]
            out[state, role] = min(ways, default=(NEVER, "", 0))
    return out


PLACEMENTS = _placements()


def _step(given: int) -> list[tuple[int, int, float]]:
    """Possible moves (state, next state, cost) for a turn whose given role is 1 to 3, or 0 if unknown.

    No other turn ever becomes a system turn.
    """
    rename = {role: 0 if role == given else RELABEL if given else NAME_UNKNOWN for role in {2, 3, given} - {0}}
    return [(state, role, cost + rename[role]) for (state, role), (cost, _, _) in PLACEMENTS.items()
            if cost < NEVER and role in rename]


STEPS = [_step(given) for given in range(4)]


def best_path(given: list[int], start: int = 0, end: int | None = None) -> list[int]:
    """The states after each turn on the cheapest path from ``start`` (to ``end``, if one is set)."""
    costs, back = [0 if state == start else NEVER for state in STATES], []
    for role in given:
        following, origin = [NEVER] * len(costs), [0] * len(costs)
        for state, then, cost in STEPS[role]:
            if costs[state] + cost < following[then]:
                following[then], origin[then] = costs[state] + cost, state
        costs = following
        back.append(origin)
    state = costs.index(min(costs)) if end is None else end
    path = []
    for origin in reversed(back):
        path.append(state)
        state = origin[state]
    return path[::-1]


def stretch_costs(given: list[int]) -> list[list[float]]:
    """Least cost of a stretch of turns from each state to each state."""
    table = [[0 if i == j else NEVER for j in STATES] for i in STATES]
    for role in given:
        following = [[NEVER] * len(row) for row in table]
        for row, then in zip(table, following):
            for state, role_state, cost in STEPS[role]:
                then[role_state] = min(then[role_state], row[state] + cost)
        table = following
    return table


def border_states(stretches: list[list[list[float]]]) -> list[tuple[int, int]]:
    """States before and after each stretch of one conversation on its cheapest path."""
    costs, back = [0 if state == 0 else NEVER for state in STATES], []
    for table in stretches:
        origin = [min(STATES, key=lambda i: costs[i] + table[i][j]) for j in STATES]
        costs = [costs[i] + table[i][j] for j, i in enumerate(origin)]
        back.append(origin)
    state, out = costs.index(min(costs)), []
    for origin in reversed(back):
        out.append((origin[state], state))
        state = origin[state]
    return out[::-1]


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list[dict]]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    return ((key, list(turns)) for key, turns in groupby(rows, key=lambda row: row["conv_id"]))


def _given(turns: list[dict]) -> list[int]:
    return [ROLES.index(turn["role"]) + 1 if turn["role"] in ROLES else 0 for turn in turns]


def _rendered(turns: list[dict], start: int, end: int | None, goes_on: bool) -> Iterator[dict]:
    """The turns with their repaired roles and their parts of the chat text."""
    state = start
    for number, (turn, role) in enumerate(zip(turns, best_path(_given(turns), start, end))):
        _, action, inserted = PLACEMENTS[state, role]
        text = (turn["text"] or "").replace("<|im_", "<​|im_")
        heads = [] if action == "merge" else [x for x in (inserted, role) if x]
        parts = [(END if state or place else "") + START + ROLES[head - 1] + "\n" for place, head in enumerate(heads)]
        closing = END if number == len(turns) - 1 and not goes_on else ""
        yield turn | {"new_role": ROLES[role - 1], "action": action, "inserted_role": ROLES[inserted - 1] if inserted else None,
                      "rendered": "".join(parts or ["\n\n"]) + text + closing}
        state = role


def repair_roles(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """One row per turn with its repaired role and its part of the rendered conversation.

    Returns conv_id, turn, role (as given), copies, place, new_role, action (keep, merge or insert),
    inserted_role (of the empty turn before this one) and rendered.  In order of ``place`` the
    ``rendered`` parts of a conversation, put together, are its chat text.
    """
    spark = turns.sparkSession
    share_package(spark)
    checkpoint_root(spark)
    rank = F.coalesce(F.array_position(F.array(*map(F.lit, ROLES)), F.col("role")), F.lit(0))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_last(), F.when(rank > 0, rank).otherwise(4), F.xxhash64("text"), F.col("role")]
    id_type = "bigint" if isinstance(turns.schema[conv_col].dataType, IntegralType) else "string"
    kinds = {"bigint": pa.int64(), "string": pa.string()}
    ordered = (turns.select(F.col(conv_col).cast(id_type).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
                            F.lower(F.trim(role_col)).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
               .groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
               .repartitionByRange(*order).sortWithinPartitions(*order)
               .withColumn("place", F.monotonically_increasing_id()).checkpoint())

    edge_schema = pa.schema([("part", pa.int64()), ("costs", pa.list_(pa.float64())), ("conv_id", kinds[id_type])])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, partition = [], TaskContext.get().partitionId()
        for key, own in _conversations(batches):
            # Only the first and the last conversation can go on in other partitions.
            found = [*found[:1], (key, _given(own))]
        if found:
            yield pa.RecordBatch.from_pylist([{"part": partition, "costs": [x for row in stretch_costs(given) for x in row],
                                               "conv_id": key} for key, given in found], edge_schema)

    borders: dict[tuple[int, object], tuple[int, int, bool]] = {}
    edges = ordered.select("conv_id", "role").mapInArrow(summarise, f"part long, costs array<double>, conv_id {id_type}").collect()
    for key, own in groupby(sorted(edges, key=lambda row: row["part"]), key=lambda row: row["conv_id"]):
        own, many = list(own), len(FOLLOWING)
        states = border_states([[row["costs"][i * many:(i + 1) * many] for i in STATES] for row in own])
        for number, (row, (start, end)) in enumerate(zip(own, states)):
            borders[row["part"], key] = start, end, number < len(own) - 1
    shared = spark.sparkContext.broadcast(borders)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, ready = TaskContext.get().partitionId(), []
        for key, own in _conversations(batches):
            start, end, goes_on = shared.value.get((partition, key), (0, None, False))
            ready += _rendered(own, start, end, goes_on)
            if len(ready) >= 2_000:
                yield pa.RecordBatch.from_pylist(ready, schema)
                ready = []
        if ready:
            yield pa.RecordBatch.from_pylist(ready, schema)

    fields = {"conv_id": id_type, "turn": "bigint", "role": "string", "copies": "bigint", "place": "bigint",
              "new_role": "string", "action": "string", "inserted_role": "string", "rendered": "string"}
    schema = pa.schema([(name, kinds[kind]) for name, kind in fields.items()])
    return (ordered.mapInArrow(repair, ", ".join(f"{name} {kind}" for name, kind in fields.items()))
            .withColumnsRenamed({"conv_id": conv_col}))


def repaired_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair and render all conversations."""
    return repair_roles(read_table(spark, tables_dir, "conversations"))
