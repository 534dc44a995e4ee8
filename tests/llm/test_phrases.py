"""Mined phrases against plain counting; all texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from kennel.llm.phrases import mine_phrases, phrase_counts, with_beginnings

SCHEMA = "doc_id long, text string, lang string, n long, words string, score string"


def plain_phrases(rows, least, longest, covered, best):
    counts: dict[str, Counter] = {}
    for text, lang in rows:
        group = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            group[()] += len(words)
            group.update(tuple(words[i : i + size]) for size in range(1, longest + 1) for i in range(len(words) - size + 1))
    result = []
    for lang, group in counts.items():
        frequent = {phrase: a for phrase, a in group.items() if len(phrase) > 1 and a >= least}
        inside = set()
        for longer, a in frequent.items():
            for size in range(2, len(longer)):
                inside |= {part for i in range(len(longer) - size + 1) if 100 * a >= covered * group[part := longer[i : i + size]]}
        scored = []
        for phrase in frequent.keys() - inside:
            a = frequent[phrase]
            score, _, left, right = min((2000000 * a // (group[phrase[:k]] + group[phrase[k:]]), k, group[phrase[:k]], group[phrase[k:]]) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, group[()], -score))
    return sorted(result)


def made_up_rows(dice: random.Random) -> list[tuple[str | None, str | None]]:
    words = ["The", "the", "of", "é", "É", "語", "a", "a\x01", "new ", "york", "city", "\x7f", "x"]
    fixed = ["new york city hall", "the  end\tof", "a a a"]
    rows = []
    for _ in range(300):
        parts = [dice.choice(words + fixed) + dice.choice([" ", " ", " ", "\t", ", ", ".", "\r\n", "\x0b", "?!"]) for _ in range(dice.randrange(40))]
        rows.append(("".join(parts), dice.choice(["en", "en", None, "und", "fr"])))
    return rows + [(None, "en"), ("", "fr"), (" . ", None), ("alone", "de")]


def test_equals_plain_counting(spark):
    rows = made_up_rows(random.Random(4))
    frame = spark.createDataFrame([(1, text, lang, 7, "clash", "clash") for text, lang in rows], SCHEMA).repartition(5)
    for least, longest, covered, best in [(5, 4, 80, 2000), (2, 3, 50, 40), (30, 4, 100, 3)]:
        got = mine_phrases(frame, least=least, longest=longest, covered=covered, best=best).collect()
        assert sorted(map(tuple, got)) == plain_phrases(rows, least, longest, covered, best) != []


def test_counts_of_beginnings_cross_the_borders_of_ranges(spark):
    rows = [(text, lang) for text, lang in made_up_rows(random.Random(6)) if text]
    counts = phrase_counts(spark.createDataFrame(rows, "text string, group string").fillna("und"), 2, 4)
    known = {(row["group"], *row["words"]): row["n"] for row in counts.collect()}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = with_beginnings(counts).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == len(known)
    for row in got:
        phrase = (row["group"], *row["words"])
        assert row["shorter"] == [known[phrase[:size]] for size in range(1, len(phrase))]


def test_no_documents_and_no_frequent_phrases(spark):
    frame = spark.createDataFrame([(1, "one two", None, 1, "", "")], SCHEMA)
    assert mine_phrases(frame).count() == mine_phrases(frame.limit(0)).count() == 0
