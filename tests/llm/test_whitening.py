"""Whitened vectors against numpy's eigenvectors and exact whole numbers."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabrisk.llm import whitening


def check(rows: list, vectors: dict[int, list[int]]) -> None:
    matrix = np.array(list(vectors.values()))
    centred = matrix - matrix.mean(axis=0)
    values, columns = np.linalg.eigh(centred.T @ centred / len(matrix))
    kept = [i for i in np.argsort(-values)[:32] if values[i] > 1e-9 * values.max()]
    want = centred @ columns[:, kept] / np.sqrt(values[kept])
    got = {(r["vec_id"], r["component"]): r for r in rows}
    assert len(got) == len(rows) == len(vectors) * len(kept)
    sums = [sum(map(int, c)) for c in matrix.T]
    for line, (i, vector) in enumerate(vectors.items()):
        away = sum((len(vectors) * int(x) - s) ** 2 for x, s in zip(vector, sums))
        assert {got[i, c + 1]["deviation"] for c in range(len(kept))} == {away}
    for c in range(len(kept)):
        found = np.array([got[i, c + 1]["whitened"] for i in vectors])
        assert np.allclose(found * np.sign(found @ want[:, c]), want[:, c], atol=1e-7)
        assert abs(rows[0]["explained"] - values[kept[0]] / values.sum()) < 1e-9 or rows[0]["component"] > 1
    assert {r["n"] for r in rows} == {len(vectors)} and max(r["identity_error"] for r in rows) < 1e-9


@pytest.mark.parametrize("width, rank", [(40, 40), (7, 4), (1, 1)])
def test_components_are_eigenvectors(spark, width, rank):
    draw = np.random.default_rng(width)
    base = draw.integers(-30, 31, (300, rank)) @ draw.integers(-3, 4, (rank, width)) if rank < width else draw.integers(-30, 31, (300, width)) * np.arange(1, width + 1)
    vectors = {i: v.tolist() for i, v in enumerate(base + 1_000_000)}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>").repartition(5)
    check(whitening.whitened_components(table).collect(), vectors)


def test_small_variances_are_exact():
    """Variances over sixteen orders of magnitude, with equal ones among them."""
    scales = np.array([1e8, 1e4, 1.0, 1.0, 1e-4, 1e-8])
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(6, 6)))[0]
    found = whitening.rotated(turn * np.sqrt(scales) @ np.linalg.qr(np.random.default_rng(2).normal(size=(6, 6)))[0].T)
    assert np.allclose(found.T @ found, np.diag(scales), atol=1e-7)


def test_odd_vectors(spark):
    rows = [(0, [0.5, 1.0]), (1, [1.0, None]), (2, [float("nan"), 1.0]), (3, [float("-inf"), 0.0]), (4, None), (5, []), (6, [1.5, 1.0]), (6, [1.5, 1.0]), (7, [3.0]), (8, [4.0])]
    found = whitening.finite_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "embedding")
    assert sorted(r["vec_id"] for r in found.collect()) == [0, 5, 6, 6, 7, 8]
    whole = found.select("vec_id", F.transform("embedding", lambda x: (x * 2).cast("long")).alias("vector"), F.lit("old").alias("whitened"))
    got = sorted((r["vec_id"], r["component"], r["n"], r["deviation"], round(abs(r["whitened"]), 6)) for r in whitening.whitened_components(whole).collect())
    assert got == [(0, 1, 3, 16, 1.414214), (6, 1, 3, 4, 0.707107), (6, 1, 3, 4, 0.707107), (7, 1, 2, 4, 1.0), (8, 1, 2, 4, 1.0)]
    assert whitening.whitened_components(whole.limit(0)).count() == 0
    assert whitening.whitened_components(whole.filter("vec_id = 7")).count() == 0
