"""Repairs conversations to turns of user and assistant, after an optional system turn, by the cheapest edits.

Each turn is kept, given the role that is due, or deleted, and turns may be inserted
without text. Blank and repeated turns have to go; a turn that breaks off may stay at a price.
Of equally cheap repairs the one whose edit letters come first in ASCII order is taken.

The cheapest rest of a repair depends only on the role said last, so four costs for each
turn, computed from the end, decide everything. Only those at every block of turns are
stored, with blocks as long as the square root of the conversation. The walk from the start
then recomputes one block at a time and takes the first edit that still leads to the least cost.

Conversations stream through their task in order. It holds one byte for each turn of the
current one, never its texts, so a very long conversation needs no memory to speak of.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import groupby
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.llm.shipping import ship_library

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
FAULTS = ["none", "blank", "duplicate", "truncated"]
LETTER = r"[^\x20\x09-\x0D]"
BROKEN_OFF = r"[^\x20\x09-\x0D.!?][\x20\x09-\x0D]*\z"

START, SYSTEM, USER, ASSISTANT = range(4)  # the role said last
DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = "sua"
AT_END = (0, 10, 5, 0)  # what the roles still due cost after the last turn

Costs = tuple[float, float, float, float]


def edits(last: int, code: int) -> Iterator[tuple[str, float, int]]:
    """The edits open to a turn, in ASCII order, with their costs and the role said last afterwards."""
    initial, fault = divmod(code, len(FAULTS))
    yield DELETE, COST[DELETE], last
    if FAULTS[fault] in ("none", "truncated"):
        extra = TRUNCATED_COST * (FAULTS[fault] == "truncated")
        said = initial + 1
        if said == DUE[last] or last == START and said == SYSTEM:
            yield KEEP, COST[KEEP] + extra, said
        yield REROLE, COST[REROLE] + extra, DUE[last]


@cache
def costs_before(after: Costs, code: int) -> Costs:
    """The least cost from a turn on, for each role said last, from the costs after it."""
    costs = [min(cost + after[then] for _, cost, then in edits(last, code)) for last in range(4)]
    for _ in range(2):  # an insertion may lead to another
        costs = [min(costs[last], COST[INSERT] + costs[DUE[last]]) for last in range(4)]
    return tuple(costs)


@cache
def level(costs: Costs) -> Costs:
    """Costs less their smallest, which all decisions are the same for. Only a few such vectors occur."""
    return tuple(c - min(costs) for c in costs)


@cache
def choose(after: Costs, code: int, last: int) -> tuple[tuple[tuple[str, int, float], ...], int]:
    """The cheapest edits at a turn, ASCII-least first: (letter, role said, cost) of insertions and of the turn's own edit."""
    before, chosen = costs_before(after, code), []
    while True:
        ways = [*edits(last, code), (INSERT, COST[INSERT], DUE[last])]
        rest = {INSERT: before}
        letter, cost, then = min(way for way in ways if way[1] + rest.get(way[0], after)[way[2]] == before[last])
        chosen.append((letter, then, cost))
        last = then
        if letter != INSERT:
            return tuple(chosen), last


def cheapest_edits(codes: bytes) -> Iterator[tuple[int, str, int, float]]:
    """The edits of a conversation in order: (place of the turn, letter, role said, cost). Places count from 1."""
    block = isqrt(len(codes)) + 1
    stored, costs = [], AT_END
    for start in reversed(range(0, len(codes), block)):
        stored.append(costs)
        for code in reversed(codes[start : start + block]):
            costs = level(costs_before(costs, code))
    last = START
    for start in range(0, len(codes), block):
        after = [stored.pop()]
        for code in reversed(codes[start + 1 : start + block]):
            after.append(level(costs_before(after[-1], code)))
        for place, code in enumerate(codes[start : start + block], start + 1):
            chosen, last = choose(after.pop(), code, last)
            for edit in chosen:
                yield place, *edit
    while last in (SYSTEM, USER):
        last = DUE[last]
        yield len(codes) + 1, INSERT, last, COST[INSERT]


def mark_turns(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Turns in order with their faults: (conv, place, turn, role, text, fault, new_turn, illegal).

    Turns are ordered by number, nulls first, and where that is equal by role and text. A null
    role or text counts as one space. `illegal` marks a turn that may not follow the one before.
    """
    order = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "role", "text")
    rows = turns.select(F.col(conv).alias("conv"), F.col(turn).alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(name) for c, name in ((role, "role"), (text, "text"))))
    initials = F.concat(F.lag(F.left("role", F.lit(1))).over(order), F.left("role", F.lit(1)))
    placed = rows.withColumns({"place": F.row_number().over(order), "new_turn": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order)),
                               "illegal": F.coalesce(~initials.isin("su", "ua", "au"), F.lit(False))})
    seen = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy("place")) > 1
    return placed.withColumn("fault", F.when(~F.col("text").rlike(LETTER), "blank").when(seen, "duplicate").when(F.col("text").rlike(BROKEN_OFF), "truncated").otherwise("none"))


def in_order(rows: DataFrame, place: str) -> DataFrame:
    """Each conversation in one task and in order, to be read as a stream."""
    ship_library(rows.sparkSession)
    return rows.repartition("conv").sortWithinPartitions("conv", place)


def streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Each conversation with an iterator over its rows, without the column conv."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    for conv, some in groupby(rows, key=lambda row: row[0]):
        yield conv, (row[1:] for row in some)


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    some: list[tuple] = []
    for row in rows:
        some.append(row)
        if len(some) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some, strict=True), schema, strict=True)], schema=schema)
            some = []
    if some:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some, strict=True), schema, strict=True)], schema=schema)


def plan_edits(marked: DataFrame) -> DataFrame:
    """The cheapest edits of each conversation: (conv, step, place, edit, said, cost); `said` is a role that the edit gives."""
    initial = F.when(F.left("role", F.lit(1)).isin(*INITIALS), F.instr(F.lit(INITIALS), F.left("role", F.lit(1))) - 1).otherwise(len(INITIALS))
    code = initial * len(FAULTS) + F.array_position(F.lit(FAULTS), F.col("fault")) - 1
    key = marked.schema["conv"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        schema = pa.schema({"conv": to_arrow_type(key), "step": pa.int64(), "place": pa.int64(), "edit": pa.string(), "said": pa.string(), "cost": pa.int64()})
        rows = ((conv, step, place, edit, ROLES[said] if edit in (INSERT, REROLE) else None, int(cost)) for conv, codes in streamed(batches)
                for step, (place, edit, said, cost) in enumerate(cheapest_edits(bytes(c for _, c in codes))))
        yield from in_batches(rows, schema)

    codes = in_order(marked.select("conv", "place", code.cast("int").alias("code")), "place")
    return codes.mapInArrow(run, f"conv {key.simpleString()}, step long, place long, edit string, said string, cost long")


def apply_edits(marked: DataFrame, planned: DataFrame) -> DataFrame:
    """Every edit with what it leaves: (conv, step, edit, cost, role, text). Role and text are null for a deleted turn."""
    texts = marked.select(F.col("conv").alias("of"), F.col("place").alias("at"), "role", "text")
    rows = planned.join(texts, F.col("conv").eqNullSafe(F.col("of")) & (F.col("place") == F.col("at")), "left")
    stays = F.col("edit") != DELETE
    return rows.select("conv", "step", "edit", "cost", F.when(stays, F.coalesce("said", "role")).alias("role"),
                       F.when(F.col("edit") == INSERT, "").when(stays, F.col("text")).alias("text"))


def repair_conversations(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The repaired conversations: (conv, turn, role, text) with turns from 0 on, named like the input's columns.

    Any other columns are left out. Turns without a conversation id form one conversation.
    A conversation of which nothing can be kept is left out, and an empty table stays empty.
    """
    marked = mark_turns(turns, conv, turn, role, text)
    kept = apply_edits(marked, plan_edits(marked)).where(F.col("edit") != DELETE)
    place = F.row_number().over(Window.partitionBy("conv").orderBy("step")) - 1
    return kept.select(F.col("conv").alias(conv), place.cast("long").alias(turn), F.col("role").alias(role), F.col("text").alias(text))


def report_repairs(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: gaps in its turn numbers, faults, cost and letters of the cheapest edits and a checksum of the result.

    Odd rows are handled as in `repair_conversations`, except that every conversation with a row is listed.
    """
    marked = mark_turns(turns, conv, turn, role, text)
    counts = marked.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS[1:]), F.count_if("illegal").alias("illegal"))

    key = marked.schema["conv"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        def summary(rows: Iterator[tuple]) -> tuple[int, str, str]:
            letters, total, digest, first = bytearray(), 0, sha256(), True
            for _, edit, cost, line in rows:
                letters += edit.encode()
                total += cost
                if line is not None:
                    digest.update(line.encode("utf-8", "surrogatepass") if first else b"\n" + line.encode("utf-8", "surrogatepass"))
                    first = False
            return total, letters.decode(), digest.hexdigest()

        schema = pa.schema({"conv": to_arrow_type(key), "cost": pa.int64(), "audit": pa.string(), "repaired_sha256": pa.string()})
        yield from in_batches(((conv, *summary(rows)) for conv, rows in streamed(batches)), schema, 1_000)

    lines = apply_edits(marked, plan_edits(marked)).select("conv", "step", "edit", "cost", F.concat("role", F.lit(":"), "text").alias("line"))
    results = in_order(lines, "step").mapInArrow(run, f"conv {key.simpleString()}, cost long, audit string, repaired_sha256 string")
    return counts.join(results, counts.conv.eqNullSafe(results.conv)).drop(results.conv).withColumnRenamed("conv", conv)
