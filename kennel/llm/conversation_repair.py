"""Mends the structure of logged conversations at the least cost of edits.

A conversation should be an optional system turn and then pairs of a user's and an
assistant's turn.  Only a turn's role and fault decide what may happen to it, so equal
neighbours form a run.  One turn is a min-plus matrix over four states of the conversation
so far; a run is a power of it, taken from cached binary powers.  Passing over the runs from
the end gives the cost that remains from every border; walking forward then picks the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLANK = r"[^\x20\x09-\x0D]"  # what a text must hold not to be blank
ENDED = r"[.!?][\x20\x09-\x0D]*\z"
FINE, TRUNCATED, LOST = range(3)  # lost turns are blank or duplicates and have to go

DELETE, INSERT, REROLE, MEND = 4, 3, 3, 3
# States: nothing so far, after the system's turn, after a user's, after an assistant's.
USER, ASSISTANT = {0: 2, 1: 2, 3: 2}, {2: 3}
NEXT = USER | ASSISTANT
ROLES = {2: "user", 3: "assistant"}
KEPT = {"s": {0: 1}, "u": USER, "a": ASSISTANT}
AT_END = (0, 2 * INSERT, INSERT, 0)

Symbol = tuple[str, int]  # the initial of the role, and the fault
Matrix = tuple[tuple[float, ...], ...]


def _edits(symbol: Symbol, state: int) -> Iterator[tuple[str, int, int]]:
    """(initial, cost, new state) of all edits of one turn, in the order of their initials."""
    role, fault = symbol
    yield "D", DELETE, state
    if fault != LOST:
        extra = MEND if fault == TRUNCATED else 0
        if state in KEPT.get(role, {}):
            yield "K", extra, KEPT[role][state]
        yield "R", REROLE + extra, NEXT[state]


def _times(a: Matrix, b: Matrix) -> Matrix:
    return tuple(tuple(min(x + row[j] for x, row in zip(left, b)) for j in range(4)) for left in a)


@cache
def _power(symbol: Symbol, exponent: int) -> Matrix:
    """The cheapest ways through 2 ** exponent turns, from each state to each."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return _times(half, half)
    ways = [[inf] * 4 for _ in range(4)]
    for start in range(4):
        state, inserts = start, 0
        while inserts < 3:
            for _, cost, reached in _edits(symbol, state):
                ways[start][reached] = min(ways[start][reached], cost + inserts * INSERT)
            state, inserts = NEXT[state], inserts + 1
    return tuple(map(tuple, ways))


def _before(ways: Matrix, after: tuple[float, ...]) -> tuple[float, ...]:
    return tuple(min(cost + rest for cost, rest in zip(row, after)) for row in ways)


def _remaining(symbol: Symbol, length: int, after: tuple[float, ...]) -> Iterator[tuple[tuple[float, ...], tuple[float, ...]]]:
    """For each turn of a run, the costs that remain before and after it."""
    waiting = [(length, after)]
    while waiting:
        length, after = waiting.pop()
        if length == 1:
            yield _before(_power(symbol, 0), after), after
        else:
            exponent = (length - 1).bit_length() - 1
            waiting += [(1 << exponent, after), (length - (1 << exponent), _before(_power(symbol, exponent), after))]


def cheapest_edits(runs: list[tuple[Symbol, int]]) -> tuple[int, str, list[tuple[int | None, str | None]]]:
    """The cost, the initials of the edits, and the turns that result.

    A turn is (place, role): the place from 1 of the turn it comes from, None for an inserted
    one, and its new role, None where it keeps its own.  Of equally cheap edits those with the
    first initials in ASCII order are taken.
    """
    after = [AT_END]
    for symbol, length in reversed(runs):
        costs = after[-1]
        for exponent in range(length.bit_length()):
            if length >> exponent & 1:
                costs = _before(_power(symbol, exponent), costs)
        after.append(costs)
    total = after.pop()[0]
    audit, turns, state, place = [], [], 0, 0

    def insert() -> None:
        nonlocal state
        state = NEXT[state]
        audit.append("I")
        turns.append((None, ROLES[state]))

    for symbol, length in runs:
        for now, then in _remaining(symbol, length, after.pop()):
            place += 1
            while True:
                fitting = [edit for edit in _edits(symbol, state) if edit[1] + then[edit[2]] == now[state]]
                if INSERT + now[NEXT[state]] != now[state] or fitting and fitting[0][0] == "D":
                    break
                insert()
            initial, _, state = fitting[0]
            audit.append(initial)
            if initial != "D":
                turns.append((place, ROLES[state] if initial == "R" else None))
    while AT_END[state]:
        insert()
    return int(total), "".join(audit), turns


def judged_turns(turns: DataFrame, *, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conversation, place, turn, role, text, fault) of each turn that has a key.

    Turns are taken by number, those without one first, then by role and text.  The fault is
    ``blank``, ``duplicate`` (role and text stood earlier), ``truncated`` (the text does not
    end with a full stop, question or exclamation mark) or null.  A null text is empty.
    """
    named = turns.where(F.col(key).isNotNull()).select(
        F.col(key).alias("conversation"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")
    )
    order = [F.asc_nulls_first("turn"), "role", "text"]
    placed = named.withColumn("place", F.row_number().over(Window.partitionBy("conversation").orderBy(*order)))
    again = F.row_number().over(Window.partitionBy("conversation", "role", "text").orderBy("place")) > 1
    fault = F.when(~F.col("text").rlike(BLANK), "blank").when(F.col("again"), "duplicate").when(~F.col("text").rlike(ENDED), "truncated")
    return placed.withColumn("again", again).select("conversation", "place", "turn", "role", "text", fault.alias("fault"))


def repair_plans(judged: DataFrame) -> DataFrame:
    """Per conversation of ``judged_turns``: its faults, and the cheapest edits that mend it.

    (conversation, gaps, blank, duplicate, truncated, illegal, cost, audit, turns): gaps are
    turn numbers that are missing, illegal are neighbours whose roles may not follow each
    other; audit has a letter for each turn deleted, inserted, kept or given another role, and
    turns are the resulting ones.  A conversation's runs lie in one row, as its audit does.
    """
    line = Window.partitionBy("conversation").orderBy("place")
    initial = F.substring("role", 1, 1)
    before = F.lag("initial").over(line)
    lost = F.when(F.col("fault").isNull(), FINE).when(F.col("fault") == "truncated", TRUNCATED).otherwise(LOST)
    marked = judged.select("conversation", "place", "turn", "fault", initial.alias("initial"), lost.alias("lost")).select(
        "*",
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(line))).cast("long").alias("new"),
        F.coalesce(~F.concat(before, "initial").isin("su", "ua", "au"), F.lit(False)).cast("long").alias("illegal"),
        (~(before.eqNullSafe(F.col("initial")) & F.lag("lost").over(line).eqNullSafe(F.col("lost")))).cast("long").alias("starts"),
    )
    runs = marked.withColumn("run", F.sum("starts").over(line)).groupBy("conversation", "run").agg(
        F.first("initial").alias("initial"), F.first("lost").alias("lost"), F.count("*").alias("length"),
        F.min("turn").alias("first"), F.max("turn").alias("last"), F.sum("new").alias("new"), F.sum("illegal").alias("illegal"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
    )
    found = runs.groupBy("conversation").agg(
        F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("new"), F.lit(0)).cast("long").alias("gaps"),
        *(F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated", "illegal")),
        F.array_sort(F.collect_list(F.struct("run", "initial", "lost", "length"))).alias("runs"),
    )

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            planned = [cheapest_edits([((run["initial"], run["lost"]), run["length"]) for run in runs]) for runs in batch.column("runs").to_pylist()]
            costs, audits, turns = zip(*planned) if planned else ((), (), ())
            new = [[{"source": place, "role": role} for place, role in found] for found in turns]
            kind = pa.list_(pa.struct([("source", pa.int32()), ("role", pa.string())]))
            columns = [*batch.columns[:-1], pa.array(costs, pa.int64()), pa.array(audits, pa.string()), pa.array(new, kind)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    turn = T.StructType([T.StructField("source", T.IntegerType()), T.StructField("role", T.StringType())])
    schema = T.StructType([*found.schema.fields[:-1], T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType()), T.StructField("turns", T.ArrayType(turn))])
    return found.mapInArrow(plan, schema)


def repaired_turns(judged: DataFrame, plans: DataFrame) -> DataFrame:
    """(conversation, place, role, text) of the mended conversations; inserted turns have empty texts."""
    wanted = plans.select("conversation", F.posexplode("turns").alias("place", "new")).select("conversation", "place", F.col("new.role").alias("new_role"), F.col("new.source").alias("source"))
    texts = judged.select("conversation", F.col("place").alias("source"), "role", "text")
    return wanted.join(texts, ["conversation", "source"], "left").select(
        "conversation", (F.col("place") + 1).alias("place"), F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conversation, sha256) of each conversation's lines ``role:text``, in the order of their places.

    The turns stream past in order, so a conversation of any length needs no memory of its own.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = state = kind = None
        for batch in batches:
            kind = batch.schema.field(0).type
            done = []
            for conversation, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if state is None or conversation != last:
                    if state:
                        done.append((last, state.hexdigest()))
                    last, state = conversation, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield _digest_rows(done, kind)
        if state:
            yield _digest_rows([(last, state.hexdigest())], kind)

    schema = T.StructType([T.StructField("conversation", turns.schema["conversation"].dataType), T.StructField("sha256", T.StringType())])
    ordered = turns.repartition("conversation").sortWithinPartitions("conversation", "place")
    return ordered.select("conversation", "role", "text").mapInArrow(digest, schema)


def _digest_rows(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([row[0] for row in rows], kind), pa.array([row[1] for row in rows], pa.string())], ["conversation", "sha256"])
