"""Vector search against brute force, with vectors that take no part."""

import numpy as np

from bytemeter.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, list int"


def test_recall_scores_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 16))
    vectors = (centres[rng.integers(0, 20, 3000)] + 0.5 * rng.normal(size=(3000, 16))).astype(np.float32)
    vectors[100:140] = vectors[50]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(5000, None, 0), (5050, [0.0] * 16, 0), (5100, [float("nan")] * 16, 0), (5150, [None] * 16, 0), (5200, [float("inf")] + [1.0] * 15, 0)]
    found = vector_search.search(spark.createDataFrame(rows + odd, SCHEMA)).toPandas()
    exact = vectors.astype(float)
    unit = exact / np.linalg.norm(exact, axis=1, keepdims=True)
    hits = 0
    for query, group in found.groupby("query_id"):
        scores = unit @ unit[query]
        scores[query] = -np.inf
        assert np.allclose(group["score"], scores[group["vec_id"]], atol=1e-12)
        hits += len(set(group["vec_id"]) & set(np.lexsort((np.arange(3000), -scores))[:5]))
    assert hits >= 0.9 * 5 * 60 and found["query_id"].nunique() == 60
    assert found[found["query_id"] == 50].sort_values("rank")["vec_id"].tolist() == [100, 101, 102, 103, 104]


def test_no_vectors(spark):
    assert vector_search.search(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_query_compares_a_smaller_share_of_a_larger_table():
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(20_000, 16))    # without clusters, neighbours lie in many lists
    shares = []
    for rows in (2_000, 20_000):
        index = vector_search.fit_index(vectors[:min(rows, vector_search.LEAST_SAMPLE)], 5, vector_search.lists_for(rows))
        shares.append(index.visits / len(index.centroids))
    assert shares[1] < 0.8 * shares[0] < 0.8
    assert vector_search.lists_for(0) == 1 and vector_search.lists_for(10**12) == vector_search.MOST_LISTS
