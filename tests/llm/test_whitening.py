import numpy as np
import pytest

from zoneflow.llm.jobs import whitened_embeddings
from zoneflow.llm.whitening import eigenvectors, whiten
from zoneflow.sources.tables import read_table


@pytest.mark.parametrize("values", [[*range(1, 40)], [1.0] * 9 + [1 + 1e-9] * 9 + [1 + 1e-13] * 9, [5, 5, 5, 0, 0], [1e-12, 2e-12, 3e-12], [4]])
def test_eigenvectors_keep_double_precision(values):
    chance = np.random.default_rng(1)
    axes = np.linalg.qr(chance.normal(size=(len(values), len(values))))[0]
    matrix = (axes * np.array(values, float)) @ axes.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = eigenvectors(matrix)
    size = np.abs(matrix).max()
    assert np.allclose(found, sorted(values, reverse=True), rtol=0, atol=1e-14 * max(values))
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14 * size
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-14


def test_stored_embeddings(spark, odd):
    rows = whitened_embeddings(spark, odd).toPandas()
    known = [
        (r["vec_id"], [int(np.floor(64 * c)) + 1_000_000 for c in r["embedding"]])
        for r in read_table(spark, odd, "embeddings").collect()
        if r["embedding"] is not None and None not in r["embedding"] and np.isfinite(r["embedding"]).all()
    ]
    vectors = np.array([vector for _, vector in known])
    n, sums = len(known), vectors.sum(0)
    assert len(rows) == 32 * n and set(rows["n"]) == {n} and rows["identity_error"].max() < 1e-9
    values, axes = np.linalg.eigh(np.cov(vectors.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert np.allclose(rows.groupby("component")["explained"].first(), values[:32] / values.sum(), rtol=1e-9)
    expected = (vectors - sums / n) @ axes[:, :32] / np.sqrt(values[:32])
    exact = [sum((n * int(x) - int(s)) ** 2 for x, s in zip(vector, sums, strict=True)) for vector in vectors]
    # vec_id may repeat, so both sides are put in the order of the squared distance and the size of the coordinates
    for component, own in rows.groupby("component"):
        mine = sorted(zip(own["vec_id"].fillna(-1), own["deviation"], own["whitened"].abs().round(5), strict=True))
        theirs = sorted(zip([-1 if key is None else key for key, _ in known], exact, np.abs(expected[:, component - 1]).round(5), strict=True))
        assert np.allclose(np.array(mine, float), np.array(theirs, float), rtol=0, atol=2e-5)


def test_odd_vectors(spark):
    def table(vectors):
        return spark.createDataFrame([(k, vector, 1) for k, vector in enumerate(vectors)], "vec_id long, vector array<long>, component int")

    assert whiten(table([])).count() == 0
    assert whiten(table([None, [1, 2]])).count() == 0
    assert whiten(table([[3, 4]] * 5)).count() == 0
    rows = whiten(table([[0, 0], [2], None, [0, 0], [2, 0]])).collect()
    assert [(r["vec_id"], r["component"], r["deviation"], abs(r["whitened"]), r["explained"]) for r in rows] == [(k, 1, 16, 1, 1) for k in (0, 1, 3, 4)]
    assert {r["deviation"] for r in whiten(table([[0], [1 << 52], [1 << 40]])).collect()} == {None}
