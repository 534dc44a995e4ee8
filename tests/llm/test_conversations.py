"""Collapsed conversations against a comparison of all pairs; all turns are made up."""

from __future__ import annotations

import random

from kennel.llm.conversations import format_conversations

SCHEMA = "conv_id string, turn int, role string, text string, n_turns string"


def test_keeps_what_no_longer_conversation_begins_with(spark):
    dice = random.Random(1)
    logs = {f"{i:03}": tuple((dice.choice(["user", None]), dice.choice(["a", "b", None])) for _ in range(dice.randrange(1, 6))) for i in range(150)}
    rows = [(key, 10 * i, *turn, "clash") for key, turns in logs.items() for i, turn in enumerate(turns)]
    got = {row["conv_id"]: (row["n_turns"], row["text"]) for row in format_conversations(spark.createDataFrame(rows + rows[:40], SCHEMA)).collect()}
    kept = {
        key: turns for key, turns in logs.items()
        if not any(other[: len(turns)] == turns and (len(other) > len(turns) or name < key) for name, other in logs.items())
    }
    assert got == {key: (len(turns), "".join(f"<|{role or 'unknown'}|>\n{text or ''}\n" for role, text in turns)) for key, turns in kept.items()}


def test_rows_without_key_or_number_and_empty_tables(spark):
    rows = [("a", None, "user", "last", ""), ("a", 3, "user", "first", ""), (None, 1, "user", "x", "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(row) for row in format_conversations(frame, template="{role}: {text};").collect()] == [("a", 2, "user: first;user: last;")]
    assert format_conversations(frame.limit(0)).count() == 0
