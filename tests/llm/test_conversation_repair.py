"""Cheapest repairs against trying all edits; all turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import groupby, product

from kennel.llm.conversation_repair import FINE, LOST, TRUNCATED, cheapest_edits, conversation_digests, judged_turns, repair_plans, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, place string, fault string"


def all_repairs(symbols):
    """(cost, audit, roles) of every way to edit the turns, with up to two inserts between them."""
    inserts = ["", "u", "a", "ua", "au"]
    edits = []
    for role, fault in symbols:
        extra = 3 if fault == TRUNCATED else 0
        stays = [] if fault == LOST else [(extra, "K", role), (3 + extra, "R", "u"), (3 + extra, "R", "a")]
        edits.append([(4, "D", ""), *stays])
    for added in product(inserts, repeat=len(symbols) + 1):
        for chosen in product(*edits):
            roles = added[0] + "".join(edit[2] + more for edit, more in zip(chosen, added[1:]))
            if re.fullmatch("(s?(ua)+)?", roles):
                audit = "I" * len(added[0]) + "".join(edit[1] + "I" * len(more) for edit, more in zip(chosen, added[1:]))
                yield 3 * len("".join(added)) + sum(edit[0] for edit in chosen), audit, roles


def resulting_roles(symbols, turns):
    return "".join(role[0] if role else symbols[place - 1][0] for place, role in turns)


def test_edits_are_the_cheapest_of_all():
    kinds = list(product("sua ", (FINE, TRUNCATED, LOST)))
    dice = random.Random(5)
    for symbols in [[], *([kind] for kind in kinds), *(dice.choices(kinds, k=dice.choice([2, 3])) for _ in range(60))]:
        cost, audit, turns = cheapest_edits([(symbol, 1) for symbol in symbols])
        assert (cost, audit, resulting_roles(symbols, turns)) == min(all_repairs(symbols))


def test_runs_give_what_single_turns_give():
    dice = random.Random(6)
    for _ in range(60):
        symbols = [symbol for _ in range(4) for symbol in [(dice.choice("ssuuaa "), dice.choice([FINE, FINE, TRUNCATED, LOST]))] * dice.randrange(1, 40)]
        runs = [(symbol, len(list(run))) for symbol, run in groupby(symbols)]
        assert cheapest_edits(runs) == cheapest_edits([(symbol, 1) for symbol in symbols])


def test_conversations_of_all_faults(spark):
    rows = [
        (1, 0, "user", "Hello?"), (1, 1, "assistant", "Yes."), (1, 4, "user", "Hello?"), (1, None, "system", "Be kind."),
        (2, 3, "user", " \n"), (2, 3, "user", "One"), (2, 5, "user", "Two.\u2028"), (2, 6, "assistant", "Three! \r\n"),
        (3, None, None, None), (None, 1, "user", "No key."), (4, 7, "assistant", "a."), (4, 7, "assistant", "a."),
    ]
    frame = spark.createDataFrame([(*row, "clash", "clash") for row in rows], SCHEMA)
    judged = judged_turns(frame)
    plans = repair_plans(judged)
    found = {row[0]: tuple(row)[1:8] for row in plans.collect()}
    cheapest = min(all_repairs([("u", LOST), ("u", TRUNCATED), ("u", TRUNCATED), ("a", FINE)]))
    assert found == {
        1: (2, 0, 1, 0, 0, 4, "KKKD"), 2: (1, 1, 0, 2, 2, *cheapest[:2]), 3: (0, 1, 0, 0, 0, 4, "D"), 4: (0, 0, 1, 0, 1, 7, "IKD"),
    }
    mended = repaired_turns(judged, plans)
    lines = {}
    for row in mended.orderBy("conversation", "place").collect():
        lines.setdefault(row["conversation"], []).append(f"{row['role']}:{row['text']}")
    assert lines[1] == ["system:Be kind.", "user:Hello?", "assistant:Yes."] and lines[4] == ["user:", "assistant:a."] and 3 not in lines
    digests = {row["conversation"]: row["sha256"] for row in conversation_digests(mended).collect()}
    assert digests == {key: hashlib.sha256("\n".join(found).encode()).hexdigest() for key, found in lines.items()}
    assert repair_plans(judged_turns(frame.limit(0))).count() == 0
