"""Highest inner products against products of all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from kennel.llm import vector_search
from kennel.llm.queries import nearest_vectors
from kennel.llm.vector_search import top_products


def brute_force(rows, k=5):
    good = {key: vector for key, vector in rows if vector is not None and None not in vector}
    for query in (key for key in good if key % 3 == 0):
        scores = sorted((-sum(a * b for a, b in zip(good[query], vector)), key) for key, vector in good.items() if key != query)
        yield from ((query, rank, key, -score) for rank, (score, key) in enumerate(scores[:k], 1))


@pytest.mark.parametrize("together", [4096, 7])
def test_equals_all_pairs(spark, monkeypatch, together):
    monkeypatch.setattr(vector_search, "QUERIES_TOGETHER", together)
    dice = random.Random(9)
    rows = [(i, [dice.randrange(-9, 9) * dice.choice([1, 1, 30]) for _ in range(12)]) for i in range(150)]
    rows += [(i, rows[4][1]) for i in range(150, 190)] + [(200, None), (201, [1, None]), (204, [5]), (207, []), (210, [0] * 12)]
    frame = spark.createDataFrame([(key, vector, 0) for key, vector in rows], "vec_id long, vector array<long>, rank int").repartition(5)
    got = top_products(frame, F.col("vec_id") % 3 == 0, 5)
    assert sorted(map(tuple, got.collect())) == sorted(brute_force(rows))
    assert top_products(frame.limit(0), F.lit(True), 5).count() == 0
    assert top_products(frame.where("vec_id = 3"), F.lit(True), 5).count() == 0


def test_sample_vectors(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/embeddings.parquet").where("embedding is not null").collect()
    import math

    whole = {row["vec_id"]: [math.floor(256 * x) for x in row["embedding"]] for row in rows}
    got = [tuple(row) for row in nearest_vectors(spark, f"{data_dir}/sf0.001").where("query_id = 50").orderBy("rank").collect()]
    scores = sorted((-sum(a * b for a, b in zip(whole[50], vector)), key) for key, vector in whole.items() if key != 50)
    assert got == [(50, rank, key, -score) for rank, (score, key) in enumerate(scores[:5], 1)]
