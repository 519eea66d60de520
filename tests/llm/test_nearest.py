import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from weblens.llm import metric_tree, nearest
from weblens.llm.queries import nearest_embeddings
from weblens.llm.vectors import whole_vectors


def best_by_definition(vectors, asks, k):
    """``{query: [(vec_id, score)]}`` over ``(id, vector)`` pairs, every pair compared."""
    found = {}
    for query in filter(asks, vectors):
        scores = sorted((-sum(a * b for a, b in zip(vectors[query], x)), i) for i, x in vectors.items() if i != query)
        found[query] = [(i, -score) for score, i in scores[:k]]
    return found


def as_lists(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(found[r.query_id])
    return found


@pytest.mark.parametrize("seed", range(20))
def test_tree_finds_the_best_products(monkeypatch, seed):
    rng = np.random.default_rng(seed)
    monkeypatch.setattr(metric_tree, "PAGE", int(rng.integers(1, 60)))
    centres = rng.integers(-200, 200, (12, 5))
    x = np.unique(centres[rng.integers(0, 12, 1500)] + rng.integers(-3, 4, (1500, 5)), axis=0).astype(float)
    tie, queries = rng.permutation(len(x)), np.vstack([np.zeros(5), x[::40]])
    query, row, score = metric_tree.MetricTree(x, tie).search(queries, np.full(len(queries), -np.inf), 6)
    products = queries @ x.T
    for i in range(len(queries)):
        best = np.lexsort((tie, -products[i]))[:6]
        assert row[query == i].tolist() == best.tolist()
        assert score[query == i].tolist() == products[i][best].tolist()


def test_given_embeddings_by_definition(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/odd/embeddings.parquet").collect()
    vectors = {r.vec_id: [math.floor(256 * c) for c in r.embedding] for r in rows
               if r.embedding is not None and all(c is not None and math.isfinite(c) for c in r.embedding)}
    assert as_lists(nearest_embeddings(spark, f"{data_root}/odd").collect()) == best_by_definition(vectors, lambda i: i % 50 == 0, 5)


def test_many_regions_and_trees_with_a_vector_that_a_third_share(spark, monkeypatch):
    for name, value in {"SAMPLE": 40, "REGION_ROWS": 20, "TREE_ROWS": 30}.items():
        monkeypatch.setattr(nearest, name, value)
    rng = np.random.default_rng(5)
    vectors = {i: [3, 3, 3] if i % 3 == 0 else rng.integers(-9, 9, 3).tolist() for i in range(600)}
    rows = spark.createDataFrame(list(vectors.items()), "vec_id long, x array<long>").repartition(5)
    found = nearest.greatest_products(rows, F.col("vec_id") % 4 == 0, k=3)
    assert as_lists(found.collect()) == best_by_definition(vectors, lambda i: i % 4 == 0, 3)


def test_odd_vectors(spark):
    # Null, empty, of another length, infinite and missing entries, repeated rows and a row without id.
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (None, [9.0, 1.0]), (50, [0.0, 0.0]), (2, [1.0, -1.0]), (3, None), (4, []), (5, [1.0]),
            (6, [math.inf, 0.0]), (7, [math.nan, 0.0]), (8, [None, 1.0])]
    vectors = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = nearest.greatest_products(vectors, F.col("vec_id") % 50 == 0)
    assert as_lists(found.collect()) == {0: [(2, 65536), (50, 0)], 50: [(0, 0), (2, 0)]}
    assert nearest.greatest_products(vectors.limit(0), F.col("vec_id") % 50 == 0).collect() == []
    assert nearest.greatest_products(vectors.where("vec_id = 0").distinct(), F.col("vec_id") % 50 == 0).collect() == []
