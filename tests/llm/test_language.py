"""Phrase counts against plain string search, and the accuracy on texts held out."""

from __future__ import annotations

import random

from kennel.llm.language import LanguageParser, identify_languages, learn_languages
from kennel.llm.queries import document_languages

# Made-up word parts of two languages.
PARTS = {"aa": ["ban", "lo", "mir", "tu"], "bb": ["sche", "grö", "nik", "olf", "tu"]}
SCHEMA = "doc_id long, text string, lang string, language string"


def plain_phrases(words: list[str], run: str) -> int:
    """Longest known runs from left to right, by substring search; unknown characters count one each."""
    text, place, count = f" {run} ", 0, 0
    held = [f" {word} " for word in words]
    while place < len(text):
        size = 0
        while place + size < len(text) and any(text[place : place + size + 1] in word for word in held):
            size += 1
        place += max(size, 1)
        count += 1
    return count


def test_phrases_are_the_longest_known_runs():
    dice = random.Random(2)
    words = {name: ["".join(dice.choices(parts, k=3)) for _ in range(20)] for name, parts in PARTS.items()}
    parser = LanguageParser(words)
    for _ in range(200):
        run = "".join(dice.choices([*PARTS["aa"], *PARTS["bb"], "x"], k=4))
        assert parser.phrases(run.encode())[2:] == tuple(plain_phrases(words[name], run) for name in sorted(words))


def test_tells_languages_apart_and_leaves_odd_texts_undetermined(spark):
    dice = random.Random(4)
    text = lambda name: " ".join("".join(dice.choices(PARTS[name], k=3)) for _ in range(30)).capitalize() + "."
    rows = [(i, text(name), name, "clash") for i, name in enumerate(["aa", "bb", "bb"] * 30)]
    known = spark.createDataFrame([*rows, (900, None, "aa", ""), (901, "lo lo", None, "")], SCHEMA)
    parser = learn_languages(known)
    odd = [(-1, None, None, None), (-2, "", None, None), (-3, "12 .. ²", None, None), (-4, "語" * 20_000, None, None)]
    new = [(i, text("aa" if i % 2 else "bb"), None, None) for i in range(1000, 1040)]
    got = {row["doc_id"]: row for row in identify_languages(spark.createDataFrame([*odd, *new], SCHEMA), parser).collect()}
    assert [got[i]["language"] for i in (-1, -2, -3)] == ["und"] * 3
    assert got[-4]["breaks"] > 0.9 and all(row["breaks"] < 0.5 for key, row in got.items() if key > 0)
    assert all(got[i]["language"] == ("aa" if i % 2 else "bb") and 0 < got[i]["score"] <= 1 for i, *_ in new)


def test_nothing_labelled_or_nothing_to_label(spark):
    empty = spark.createDataFrame([], SCHEMA)
    parser = learn_languages(empty)
    assert identify_languages(empty, parser).count() == 0
    assert identify_languages(spark.createDataFrame([(1, "abc", "aa", None)], SCHEMA), parser).first()["language"] == "und"


def test_held_out_documents_are_recognised(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    held = document_languages(spark, f"{data_dir}/sf0.01").where("held_out").join(documents, "doc_id")
    right, total = held.where("lang = lang_pred").count(), held.count()
    assert total > 200 and right >= 0.98 * total


def test_languages_of_much_copied_texts_are_learned(spark):
    rows = [(i, f"{chr(97 + n % 26)}{chr(97 + n // 26)}o ban lo", f"l{n:02}", None) for n in range(40) for i in range(400)]
    assert learn_languages(spark.createDataFrame(rows, SCHEMA)).languages == [f"l{n:02}" for n in range(40)]
