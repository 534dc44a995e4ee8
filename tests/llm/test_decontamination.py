"""Passages of test items in documents, against a search for every window."""

from __future__ import annotations

import hashlib
import random
import re

from kennel.llm.decontamination import PassageFinder, contamination, cut_passages, decontaminate, words_of

ITEM = "one two three four five six seven eight nine ten eleven twelve"
DOCUMENTS = "doc_id long, text string, n_hit string"


def brute_force(text, items, width=10):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, found = set(), set()
    for item, item_text in items:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), item_text or ""))
        size = min(width, len(own))
        for i in range(len(own) - size + 1) if own else ():
            for j in range(len(words) - size + 1):
                if words[j : j + size] == own[i : i + size]:
                    hit |= set(range(j, j + size))
                    found.add(str(item))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_matches_a_search_for_every_window(spark):
    dice = random.Random(5)
    some = lambda n: " ".join(dice.choice(["a", "b", "C", "é-é", "x9"]) for _ in range(n))
    items = [(i, some(dice.choice([0, 1, 3, 4, 9, 10, 11, 25]))) for i in range(3, 30)] + [(99, None), (100, "--"), (3, "b b b b b")]
    texts = [some(dice.randrange(60)) for _ in range(60)] + [None, "", "...", items[5][1]]
    rows = [(i, text, "clash") for i, text in enumerate(texts)]
    want = [(i, *brute_force(text, items)) for i, text in enumerate(texts)]
    documents, tests = spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, contamination(documents, tests).collect())) == want
    assert sorted(map(tuple, contamination(documents, tests, max_words=20).collect())) == want


def test_empty_tables(spark):
    documents, tests = spark.createDataFrame([(1, "a b", None)], DOCUMENTS), spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    assert contamination(documents.limit(0), tests).count() == 0
    assert contamination(documents, tests.limit(0)).first()["n_words"] == 2
    assert decontaminate(documents, tests.limit(0)).collect() == documents.collect()


def test_cuts_passages_and_drops_mostly_copied_documents(spark):
    clean = " ".join(f"w{i}" for i in range(30))
    rows = [(1, f"{clean}. {ITEM.upper()}!\nThe end.", None), (2, ITEM, None), (3, clean, "x"), (4, None, None), (5, "", None)]
    tests = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    got = {row["doc_id"]: row["text"] for row in decontaminate(spark.createDataFrame(rows, DOCUMENTS), tests).collect()}
    assert got == {1: f"{clean}. \nThe end.", 3: clean, 4: None, 5: ""}


def test_sides_that_form_a_passage_after_cutting_are_cut_too():
    halves = ITEM.split()
    text = " ".join([*halves[:5], *"k l m n o p q r s t".split(), *halves[5:], *["z"] * 60]).encode()
    finder = PassageFinder([("1", words_of(ITEM.encode())), ("2", b"k l m n o p q r s t".split())], 10)
    assert words_of(cut_passages(text, finder, 0.5)) == [b"z"] * 60


def test_one_group_of_items_and_many_give_the_same_documents(spark):
    dice = random.Random(8)
    some = lambda n: " ".join(dice.choice(["a", "b", "c"]) for _ in range(n))
    items = [(i, some(dice.choice([3, 5, 12]))) for i in range(12)]
    rows = [(i, " ".join([some(dice.randrange(9)), *["x y z"] * dice.randrange(6), some(dice.randrange(9))]), "clash") for i in range(60)] + [(60, None, None), (61, "", None)]
    documents, tests = spark.createDataFrame(rows, "doc_id long, text string, spans string"), spark.createDataFrame(items, "item_id long, text string")
    whole = sorted(map(tuple, decontaminate(documents, tests).collect()))
    assert 0 < len(whole) < len(rows)
    assert sorted(map(tuple, decontaminate(documents, tests, max_words=4).collect())) == whole
