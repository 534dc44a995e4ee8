"""SimHash groups against a comparison of every pair."""

from __future__ import annotations

import random
import re

import xxhash

from kennel.llm.components import connected_components
from kennel.llm.near_duplicates import close_members, near_duplicates, without_near_duplicates


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(links: list[tuple[int, int]], nodes) -> dict[int, int]:
    root = {node: node for node in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_groups_equal_those_of_all_pairs(spark):
    dice = random.Random(3)
    texts = [None, "", " \t", "one", "One two", "é É x"]
    for _ in range(12):
        words = [f"w{dice.randrange(900)}" for _ in range(dice.choice([4, 80, 400]))]
        for _ in range(dice.randrange(1, 9)):
            texts.append(" ".join(words))
            words[dice.randrange(len(words))] = "changed"
    marks = {i: plain_fingerprint(text) for i, text in enumerate(texts, 7)}
    links = [(a, b) for a in marks for b in marks if a < b and (marks[a] ^ marks[b]).bit_count() <= 2]
    root = plain_components(links, marks)
    rows = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts, 7)], "doc_id long, text string, component_id string")
    got = {row["doc_id"]: (row["fingerprint"], row["component_id"]) for row in near_duplicates(rows).collect()}
    assert got == {i: (f"{marks[i]:016x}", root[i]) for i in marks}
    assert len(set(root.values())) < len(set(marks.values()))
    kept = without_near_duplicates(rows)
    assert kept.columns == rows.columns and {row["doc_id"] for row in kept.collect()} == set(root.values())
    assert near_duplicates(rows.limit(0)).count() == 0


def test_bit_planes_connect_what_all_pairs_connect():
    dice = random.Random(8)
    for size in (1, 2, 70, 300):
        marks = list({dice.getrandbits(9) << 5 | 3 for _ in range(size)})
        near = [(i, j) for i in range(len(marks)) for j in range(i) if (marks[i] ^ marks[j]).bit_count() <= 2]
        found = list(close_members(marks, list(range(5, 14)), 2))
        assert all((marks[i] ^ marks[j]).bit_count() <= 2 for i, j in found) and len(found) < len(marks)
        assert plain_components(found, range(len(marks))) == plain_components(near, range(len(marks)))


def test_members_connect_by_alike_pairs_only():
    dice = random.Random(9)
    for size in (2, 60, 200):
        marks = list({dice.getrandbits(9) << 5 for _ in range(size)})
        kinds = [dice.randrange(4) for _ in marks]
        alike = lambda i, j: abs(kinds[i] - kinds[j]) != 1
        near = [(i, j) for i in range(len(marks)) for j in range(i) if (marks[i] ^ marks[j]).bit_count() <= 2 and alike(i, j)]
        found = list(close_members(marks, list(range(5, 14)), 2, alike))
        assert {(max(pair), min(pair)) for pair in found} <= set(near)
        assert plain_components(found, range(len(marks))) == plain_components(near, range(len(marks)))


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)] + [(159, 99), (5, 5), (None, 3)]
    got = {row["node"]: row["component"] for row in connected_components(spark.createDataFrame(chain + star, "a long, b long"), "a", "b").collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 99 for i in range(100, 160)}
