"""Deobfuscation of made-up insults and accuracy on labelled documents held out."""

from __future__ import annotations

import itertools
import random

import numpy as np

from kennel.llm.queries import document_toxicity
from kennel.llm.toxicity import LETTERS, Deobfuscator, count_letter_triples, learn_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, score string"
CLEAN = "the rose grows in a garden near the old town and many people like to sit there on a warm day".split()


def test_counts_letter_triples_of_all_texts(spark):
    counts = count_letter_triples(spark.createDataFrame([(1, "Ab é!", None), (2, None, None), (3, "ab", None)], SCHEMA))
    at = lambda triple: counts[tuple(LETTERS.index(letter) for letter in triple)]
    assert (at(" ab"), at("ab "), at(" e "), counts.sum()) == (2, 2, 1, 5 + (at("b e")))


def test_restores_and_scores_disguised_words(spark):
    dice = random.Random(1)
    texts = [(i, " ".join(dice.choices(CLEAN, k=30)) + (" you blockhead" if i % 4 == 0 else ""), None) for i in range(200)]
    documents = spark.createDataFrame(texts, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(999, 1), (None, 1)], "doc_id long, toxic int")
    model = learn_toxicity(documents, labels)
    for written in ("bl0ckh3ad", "b l o c k h e a d", "b.l.o.c.k.h.e.a.d", "blooooockhead", "BLOCKHEAD!!!", "bl*ckhead"):
        assert model.score(f"The {written} sits there") > 0.7, written
    sentence = "you blockhead sit there near the old town on a warm day"
    for mark in " -.":
        assert model.score(mark.join(sentence.replace(" ", ""))) > 0.7, mark
    odd = [(1, None, ""), (2, "", ""), (3, "the rose " * 50_000, ""), (4, "12 $$ 😀", ""), (4, "rose", "")]
    assert all(0 <= row["score"] < 0.5 for row in score_toxicity(spark.createDataFrame(odd, SCHEMA), model).collect())
    assert score_toxicity(documents.limit(0), learn_toxicity(documents.limit(0), labels.limit(0))).count() == 0


def test_digits_beside_words_stay_out():
    assert Deobfuscator(np.ones((27, 27, 27))).restore("(Hello),") == "hello"


def test_marks_at_the_end_may_be_letters():
    triples = np.zeros((27, 27, 27))
    for triple in (" gl", "gla", "las", "ass", "ss "):
        triples[tuple(LETTERS.index(letter) for letter in triple)] = 1000
    assert Deobfuscator(triples).restore("gla$$,") == "glass"


def test_held_out_documents(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    held = document_toxicity(spark, f"{data_dir}/sf0.1").where("held_out").join(labels, "doc_id").select("toxic", "predicted").collect()
    toxic = [row["predicted"] for row in held if row["toxic"]]
    clean = [row["predicted"] for row in held if not row["toxic"]]
    assert len(toxic) > 100 and sum(toxic) >= 0.9 * len(toxic) and sum(clean) <= 0.03 * len(clean)


def test_decodes_as_trying_all_readings_would():
    dice = random.Random(3)
    decoder = Deobfuscator(np.random.default_rng(3).integers(0, 50, (27, 27, 27)).astype(float) ** 2)

    def cost(letters: str) -> float:
        symbols = [0, 0, *(LETTERS.index(letter) for letter in letters), *([0] if letters[-1:].strip() else [])]
        return sum(decoder.costs[triple] for triple in zip(symbols, symbols[1:], symbols[2:]))

    for _ in range(150):
        written = "".join(dice.choices("abt013*!$.9", k=dice.randrange(1, 5))).replace("aaa", "a").replace("bbb", "b").replace("ttt", "t")
        best = {}
        for reading in itertools.product(*map(decoder.readings, written)):
            letters = ""
            for letter, _ in reading:
                letters += letter if letter != " " or letters[-1:].strip() else ""
            best[letters.strip()] = min(best.get(letters.strip(), np.inf), cost(letters) + sum(worth for _, worth in reading))
        assert decoder.decode(written) == min(best, key=best.get), written
