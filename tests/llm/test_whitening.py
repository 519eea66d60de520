import math

import numpy as np
import pytest

from weblens.llm import whitening
from weblens.llm.queries import whitened_components
from weblens.llm.vectors import whole_vectors
from weblens.llm.whitening import leading_eigenpairs, learn_whitening, whiten

SCHEMA = "vec_id long, embedding array<float>, x string"


def test_close_eigenvalues_are_told_apart():
    turn = np.linalg.qr(np.random.default_rng(3).standard_normal((40, 40)))[0]
    values = np.append([5, 5 - 1e-4, 4.9, 4.8, 4.79], np.linspace(4, 0, 35))
    matrix = (turn * values) @ turn.T
    found, vectors = leading_eigenpairs(lambda w: matrix @ w, 40, 4)
    assert np.allclose(found, values[:4], atol=1e-13)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13


def test_components_by_definition(spark, data_root):
    vectors = spark.read.parquet(f"{data_root}/odd/embeddings.parquet")
    given = {r.vec_id: np.floor(256 * np.array(r.embedding, float)) for r in vectors.collect()
             if r.embedding is not None and all(c is not None and math.isfinite(c) for c in r.embedding)}
    distinct = np.unique(list(given.values()), axis=0)
    n, mean = len(distinct), distinct.mean(0)
    values, components = np.linalg.eigh((distinct - mean).T @ (distinct - mean) / n)
    values, components = values[::-1], components[:, ::-1]
    rows = whitened_components(spark, f"{data_root}/odd").collect()
    assert len(rows) == 4 * len(given)
    signs = {}
    for r in rows:
        x, k = given[r.vec_id], r.component - 1
        expected = (x - mean) @ components[:, k] / math.sqrt(values[k])
        sign = signs.setdefault(k, math.copysign(1, expected * r.whitened))
        assert r.whitened == pytest.approx(sign * expected, abs=1e-9)
        assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, distinct.sum(0)))
        assert (r.n, r.explained) == (n, pytest.approx(values[k] / values.sum(), rel=1e-12))
        assert r.identity_error < 1e-12


def test_odd_vectors(spark):
    # Null, empty, of another length, infinite and missing entries, and repeated rows.
    rows = [(1, [1.0, 0.0], "a"), (1, [1.0, 0.0], "a"), (None, [0.0, 1.0], None), (2, [3.0, 1.5], "a"), (3, None, "a"), (4, [], "a"),
            (5, [1.0], "a"), (6, [math.inf, 0.0], "a"), (7, [math.nan, 0.0], "a"), (8, [None, 1.0], "a")]
    vectors = whole_vectors(spark.createDataFrame(rows, SCHEMA))
    model = learn_whitening(vectors)
    assert (model.n, model.sums, len(model.values)) == (3, [1024, 640], 2)
    assert sorted(r.vec_id or 0 for r in whiten(vectors, model).collect()) == [0, 1, 1, 2]


def test_without_variance_there_is_no_component(spark):
    for rows in ([], [(1, [1.0, 2.0], "a"), (2, [1.0, 2.0], "a")]):
        vectors = whole_vectors(spark.createDataFrame(rows, SCHEMA))
        model = learn_whitening(vectors)
        assert len(model.values) == 0
        assert [r.whitened for r in whiten(vectors, model).collect()] == [[]] * len(rows)


def test_deviation_is_exact_beyond_longs(spark):
    vectors = whole_vectors(spark.createDataFrame([(1, [1e15], "a"), (2, [0.0], "a"), (3, [1e30], "a")], SCHEMA.replace("float", "double")))
    deviation = {r.vec_id: r.deviation for r in whiten(vectors, learn_whitening(vectors)).collect()}
    total = 256 * 10 ** 15 + 2 ** 63 - 1
    assert deviation[1] == (3 * 256 * 10 ** 15 - total) ** 2


def test_sums_too_large_for_the_driver_are_added_before(spark, monkeypatch):
    rows = [(i, [float(i), float(i * i % 7), 1.0], "a") for i in range(50)]
    vectors = whole_vectors(spark.createDataFrame(rows, SCHEMA))
    direct = learn_whitening(vectors)
    monkeypatch.setattr(whitening, "DRIVER_BYTES", 0)
    assert np.allclose(learn_whitening(vectors).values, direct.values, rtol=1e-12)
