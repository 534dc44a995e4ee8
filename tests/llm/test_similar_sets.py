"""Linked documents against a comparison of every pair; all texts are made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from kennel.llm import similar_sets
from kennel.llm.similar_sets import shingles, similar_documents, sketch

SCHEMA = "doc_id long, text string, n string, component_id string, `set` string"


def plain_set(text: str | None) -> frozenset[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()


def plain_result(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, bool]]:
    sets = {key: plain_set(text) for key, text in rows}
    root = {key: key for key in sets}

    def find(key: int) -> int:
        while root[key] != key:
            key = root[key]
        return key

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {key: (len(sets[key]), find(key), find(key) == key) for key in sets}


def made_up_texts(dice: random.Random) -> list[str | None]:
    """Odd texts, chains of copies with ever more changes, and copies that differ from each other."""
    texts = [None, "", " \t\n", "one", "ONE", "one two three", "one two three four", "É é", "é é", "\x0bone\x0c"]
    for _ in range(12):
        words = [f"w{dice.randrange(500)}" for _ in range(dice.choice([6, 60, 300]))]
        texts.append(" ".join(words))
        for _ in range(8):
            changed = words.copy()
            for _ in range(len(words) // dice.choice([35, 40, 50])):
                changed[dice.randrange(len(words))] = f"x{dice.randrange(99)}"
            texts.append(" ".join(changed))
            words = dice.choice([words, changed])
    return texts + [texts[10], texts[10].upper(), texts[20]]


@pytest.mark.parametrize("cell", [similar_sets.CELL, 3000])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(similar_sets, "CELL", cell)
    texts = made_up_texts(random.Random(2))
    random.Random(3).shuffle(texts)
    rows = list(enumerate(texts, 5))
    frame = spark.createDataFrame([(*row, "clash", "clash", "clash") for row in rows] + [(None, "no key", "", "", "")], SCHEMA)
    got = {row["doc_id"]: (row["n_shingles"], row["component_id"], row["kept"]) for row in similar_documents(frame).collect()}
    expected = plain_result(rows)
    assert got == expected
    sizes = [sum(root == key for _, root, _ in expected.values()) for key in expected]
    assert max(sizes) > 5 and 10 < sum(kept for _, _, kept in expected.values()) < len(rows) - 20


def test_repeated_rows_and_an_empty_table(spark):
    frame = spark.createDataFrame([(2, "a b c d e", "", "", ""), (2, "a b c d e", "", "", ""), (3, "A b c d  e", "", "", "")], SCHEMA)
    assert sorted(map(tuple, similar_documents(frame).collect())) == [(2, 2, 2, True), (2, 2, 2, True), (3, 2, 2, False)]
    assert similar_documents(frame.limit(0)).count() == 0


def test_low_bits_estimate_the_similarity():
    dice = random.Random(1)
    for common in (0, 300, 800, 1000):
        a, b = ({f"{side}{i}".encode() for i in range(1000 - common)} | {f"both{dice.random()}".encode()} for side in "ab")
        shared = {f"c{i}".encode() for i in range(common)}
        a, b = a | shared, b | shared
        planes = [np.unpackbits(sketch(runs)[2].view(np.uint8)).reshape(4, -1) for runs in (a, b)]
        estimate = 1 - (planes[0] != planes[1]).any(axis=0).mean() / (15 / 16)
        assert estimate == pytest.approx(len(a & b) / len(a | b), abs=0.15)
    assert shingles(b"A b", 4) == {b"a b"} and shingles(None, 4) == set()
