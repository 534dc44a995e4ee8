"""Repeated lines in texts made up for the tests."""

from __future__ import annotations

import random
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa

from kennel.llm import line_dedup
from kennel.llm.line_dedup import edits, links_within, repeated_lines, similar, similar_pairs, without_repeated_lines

SCHEMA = "doc_id long, text string, places string"


def test_keeps_the_first_of_equal_and_similar_lines(spark):
    dice = random.Random(7)
    line = lambda n: " ".join(f"w{dice.choice('abcdefgh')}{dice.choice('ijklmnop')}{dice.choice('qrstuvw')}" for _ in range(n))
    long, other = line(400), line(30)
    similar = long.replace(" ", "  ", 3).split(" ")
    similar[200] = "changed"
    rows = [
        (1, f"Call 555-0199 now!\n{long}\n\n{other}", None),
        (2, f"call 555-0123, now\n{' '.join(similar)}\n{line(30)}\n---", None),
        (3, f"{other.upper()}.\n{long}", None), (4, None, None), (5, "", None), (6, "--\n--", None), (7, "own\nown\nelse", "x"),
    ]
    got = {row["doc_id"]: row["text"] for row in without_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: rows[0][1], 2: "\n".join(rows[1][1].split("\n")[2:]), 4: None, 5: "", 6: "--\n--", 7: "own\nelse"}


def test_finds_similar_lines_of_few_words(spark):
    """Lines made up for the test, each with a copy that has another word or letters mistyped."""
    dice = random.Random(11)
    word = lambda: "".join(dice.choices("abcdefghijklmnopqrstuvwxyz", k=dice.randint(4, 7)))
    rows = []
    for key in range(300):
        words = [word() for _ in range(dice.randint(6, 40))]
        rows.append((key, " ".join(words), None))
        if key % 2:
            words[dice.randrange(len(words))] = word()[:4]
        else:
            words = [one[:2] + "q" + one[3:] if place % 5 == 2 else one for place, one in enumerate(words)]
        rows.append((1000 + key, " ".join(words), None))
    kept = {row["doc_id"] for row in without_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept >= set(range(300)) and len(kept) <= 303


def test_large_groups_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "GROUP", 20)
    notice = "this notice about the use of the work was written for"
    rows = [(i, f"{notice} {chr(97 + i % 26) * 3}{chr(97 + i // 26) * 3}", None) for i in range(200)]
    frame = spark.createDataFrame([(i, 0, 9, 7, text) for i, text, _ in rows], "line long, sketch long, letters int, key long, words string")
    groups = [{one["line"] for one in row["members"]} for row in line_dedup._groups(line_dedup._dealt(frame), "line").collect()]
    assert max(map(len, groups)) < 80
    assert {(a, b) for group in groups for a in group for b in group} == {(a, b) for a in range(200) for b in range(200)}
    assert [row["doc_id"] for row in without_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()] == [0]


def test_keys_with_too_many_lines_are_passed_on_whole(monkeypatch):
    monkeypatch.setattr(line_dedup, "GROUP", 20)
    rows = [(1, line) for line in (1, 1, 2)] + [(2, line) for line in range(100)] + [(3, line) for line in (1, 2)] + [(4, 9)]
    batches = []
    for first in range(0, len(rows), 15):
        keys, lines = np.array(rows[first : first + 15]).T
        batches.append(pa.RecordBatch.from_arrays([pa.array(keys << line_dedup.LETTERS | 50), pa.array(lines), pa.array(lines * 0)], ["keyed", "line", "sketch"]))
    found = [row for batch in line_dedup._near(0.8)(iter(batches)) for row in batch.to_pylist()]
    assert sorted((row["key"], row["line"], row["letters"]) for row in found if row["large"]) == [(2, line, 50) for line in range(100)]
    sets = [(row["key"], row["line"]) for row in found if not row["large"]]
    assert len(sets) == 4 and len({*sets}) == 2  # the same lines under two keys are one set


def test_little_is_written_between_the_steps(spark):
    """Lines made up for the test, half of them with a similar one."""
    dice = random.Random(13)
    word = lambda: "".join(dice.choices("abcdefghijklmnopqrstuvwxyz", k=6))
    lines = [" ".join(word() for _ in range(30)) for _ in range(2000)]
    rows = [(i, "\n".join([*lines[i * 10 : i * 10 + 10], *(f"{line} {word()}" for line in lines[i * 10 : i * 10 + 5])]), None) for i in range(200)]
    frame = spark.createDataFrame(rows, SCHEMA)
    line_dedup.checkpoint_dir(spark)
    folder = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    size = lambda: sum(file.stat().st_size for file in folder.rglob("*") if file.is_file())
    before = size()
    assert {row["text"] for row in without_repeated_lines(frame).collect()} == {"\n".join(lines[i * 10 : i * 10 + 10]) for i in range(200)}
    assert size() - before < sum(len(text) for _, text, _ in rows) / 2


def test_similar_sketches_with_many_edits_stay(spark):
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)]
    rows = [(1, " ".join(words), None), (2, " ".join(reversed(words)), None)]
    assert without_repeated_lines(spark.createDataFrame(rows, SCHEMA)).count() == 2


def test_equals_a_plain_search_for_equal_lines(spark):
    dice = random.Random(3)
    rows = [(i, "\n".join(dice.choice(["alpha", "Beta!", "gamma delta", "", "other words"]) for _ in range(dice.randrange(6))), None) for i in range(40)]
    seen, want = set(), {}
    for key, text, _ in rows:
        for place, line in enumerate(text.split("\n")):
            name = line.lower().strip("!")
            if name and name in seen:
                want.setdefault(key, set()).add(place)
            seen.add(name)
    frame = spark.createDataFrame(rows, SCHEMA)
    assert {row["doc_id"]: set(row["places"]) for row in repeated_lines(frame).collect() if row["places"]} == want
    assert repeated_lines(frame.limit(0)).count() == 0


def plain_edits(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        before, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (a != b)))
    return row[-1]


def test_edits_equal_those_of_the_full_table():
    dice = random.Random(5)
    for _ in range(400):
        left, right = ("".join(dice.choices("abcd", k=dice.randrange(90))) for _ in range(2))
        near = list(left)
        for _ in range(dice.randrange(9)):
            near.insert(dice.randrange(len(near) + 1), dice.choice("abcd"))
        for other in (right, "".join(near)):
            count = plain_edits(left, other)
            assert edits(left, other) == count
            assert all((edits(left, other, most) <= most) == (count <= most) for most in (0, count - 1, count, count + 5))
            assert similar(left, other, 0.8) == (10 * count <= 2 * max(len(left), len(other)))


def test_pairs_compared_together_equal_those_compared_alone():
    dice = random.Random(17)
    words = []
    for size in [*(dice.randrange(1, 150) for _ in range(400)), 900, 6000, 6000]:
        left = dice.choices("abcdé ", k=size)
        right = list(left)
        for _ in range(dice.randrange(size // 3 + 2)):
            right[dice.randrange(len(right))] = dice.choice(["", "a", "bc", "𝒳"])
        words += ["".join(left), "".join(right) or "a"]
    a, b = np.arange(0, len(words), 2), np.arange(1, len(words), 2)
    for similarity in (0.6, 0.8, 0.95):
        want = [similar(words[i], words[j], similarity) for i, j in zip(a, b)]
        assert 0 < sum(want) < len(want)
        assert similar_pairs(words, a, b, similarity).tolist() == want


def test_copies_of_a_line_are_not_compared_with_each_other(monkeypatch):
    """Each of many similar lines is compared once, not with all the others."""
    compared, few_edits = [], line_dedup.similar_pairs
    monkeypatch.setattr(line_dedup, "similar_pairs", lambda words, a, b, similarity: compared.extend(a) or few_edits(words, a, b, similarity))
    words = [f"the same notice stands under each of these texts {place}" for place in range(300)]
    a, b = links_within(np.full(300, 300), np.zeros(300, np.uint64), words, 0.8)
    assert {*a, *b} == {*range(300)} and len(compared) == 299


def test_numbers_that_differ_and_repeated_keys_keep_their_lines(spark):
    rows = [(1, "2019 1200 345\nfirst of its own kind here"), (2, "2024 9876 111"), (3, "the very same line of words"),
            (4, "the very same line of words"), (4, "something that stands nowhere else")]
    got = without_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted(map(tuple, got)) == [*rows[:3], rows[4]]
