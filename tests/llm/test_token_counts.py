"""Tokens of sections against a count of each token's bytes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from kennel.llm.queries import tokenizer_file
from kennel.llm.token_counts import count_section_tokens, load_token_ranks, text_lines, tokens_by_section


def test_rules_for_tokens_that_cross_borders():
    tokens, sections = np.array([2, 7, 8, 12]), np.array([3, 3, 8, 9, 12])
    assert tokens_by_section(tokens, sections, "start").tolist() == [2, 0, 1, 1, 0]
    assert tokens_by_section(tokens, sections, "end").tolist() == [1, 0, 2, 0, 1]
    assert tokens_by_section(tokens, sections, "largest").tolist() == [1, 0, 2, 0, 1]


def test_lines_add_up_to_the_documents_tokens(spark, data_dir):
    ranks = load_token_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    odd = [(-1, None), (-2, ""), (-3, "\n\n\n a\r\n"), (-4, "é語\n" * 5000), (-4, "é")]
    documents = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    documents = documents.union(spark.createDataFrame(odd, documents.schema)).withColumn("section", F.lit("clash"))
    rows = count_section_tokens(documents, text_lines("text"), ranks).groupBy("doc_id").agg(F.sum("n_tokens"), F.sum("n_chars"), F.count("*"))
    want = {}
    for doc_id, text, _ in documents.where("text is not null").collect():
        sums = want.setdefault(doc_id, [0, 0, 0])
        lines = text.splitlines(keepends=True) if "\r" not in text else ["\n", "\n", "\n", " a\r\n"]
        for i, more in enumerate((len(ranks.token_ends(text)), len(text), max(1, len(lines)))):
            sums[i] += more
    assert {key: values for key, *values in rows.collect()} == want


def test_fields_of_a_record(spark):
    ranks = load_token_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    rows = spark.createDataFrame([(1, "Hello wor", None, "ld again")], "id int, a string, b string, c string")
    assert [tuple(row) for row in count_section_tokens(rows, F.array("a", "b", "c"), ranks, key="id").orderBy("section").collect()] == [
        (1, 0, 9, 2), (1, 1, 0, 0), (1, 2, 8, 1)]
    assert count_section_tokens(rows.limit(0), F.array("a"), ranks, key="id").count() == 0


def test_very_long_white_space(spark):
    ranks = load_token_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    # Short enough for the encoder's own splitter, long enough for the other one.
    text = "It's" + " " * 120_000 + "so\n\n" + "\n" * 110_000 + " 12 é"
    expected = ranks.token_ends("a")  # builds the encoder
    expected = np.cumsum(ranks.sizes[ranks._encoding.encode_ordinary(text)])
    assert ranks.token_ends(text).tolist() == expected.tolist()
    [row] = count_section_tokens(spark.createDataFrame([(1, "a" + " " * 1_000_000 + "b")], "doc_id int, text string"), text_lines("text"), ranks).collect()
    assert row["n_chars"] == 1_000_002 and row["n_tokens"] > 2


def test_lines_end_after_every_line_feed(spark):
    text = "a\n\rb\n\u2028c\n\n"
    assert spark.createDataFrame([(text,)], "text string").select(text_lines("text").alias("lines")).first()["lines"] == ["a\n", "\rb\n", "\u2028c\n", "\n"]
