import numpy as np
from pyspark.sql import functions as F

from zoneflow.llm import nearest
from zoneflow.llm.nearest import top_inner_products, whole_numbers


def plain(vectors, every, count):
    best = {}
    for query, vector in vectors.items():
        if query % every == 0:
            scores = sorted((-sum(int(a) * int(b) for a, b in zip(vector, other, strict=True)), key) for key, other in vectors.items() if key != query)
            best[query] = [(key, -score) for score, key in scores[:count]]
    return best


def found(rows):
    best = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        best.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(best[r["query_id"]])
    return best


def test_matches_comparing_all(spark, monkeypatch):
    chance = np.random.default_rng(5)
    centres = chance.normal(size=(6, 8)) * 60
    vectors = {k: (centres[k % 6] + chance.normal(size=8) * 3).astype(int).tolist() for k in range(900)}
    vectors |= {k: vectors[0] for k in range(900, 1100)}  # many copies tie
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>").repartition(5)
    for cell, block, queries in ((4096, 8192, 4096), (100, 64, 20)):
        monkeypatch.setattr(nearest, "CELL_ROWS", cell)
        monkeypatch.setattr(nearest, "BLOCK_ROWS", block)
        monkeypatch.setattr(nearest, "BLOCK_QUERIES", queries)
        assert found(top_inner_products(table, F.col("vec_id") % 20 == 0, 20).collect()) == plain(vectors, 20, 20)


def test_copies_of_a_query_hide_no_matches(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CELL_ROWS", 100)
    vectors = {0: [1000, 0]} | {k: [k % 50, k % 7] for k in range(1, 300)}
    rows = [*vectors.items(), *[(0, vectors[0])] * 30]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    assert found(top_inner_products(table, F.col("vec_id") == 0, 20).collect()) == plain(vectors, 300, 20)


def test_odd_embeddings(spark):
    rows = [(0, [0.5, -0.26]), (20, [1.0, None]), (40, None), (1, [float("nan"), 0.1]), (2, [float("inf"), 1.0]), (3, [0.1, 0.1]), (4, [0.1, 0.1])]
    numbers = whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert found(top_inner_products(numbers, F.col("vec_id") % 20 == 0).collect()) == {0: [(3, 32 * 6 - 17 * 6), (4, 32 * 6 - 17 * 6)]}
    assert top_inner_products(numbers.limit(0), F.lit(True)).count() == 0
