"""Test top-k vector search against a brute-force scan."""

import math
from collections import Counter

import numpy as np
import pytest

from spokeflow.llm import queries
from spokeflow.llm.annuli import TopKAccumulator, Pivots, Vectors
from spokeflow.llm.top_k import PivotIndex
from tests.comparing import assert_same_table, to_row_multiset

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
QUERIES_SCHEMA = "query_id bigint, embedding array<double>"


def brute_force_top_k(query_vectors: dict, vectors: dict, k: int) -> Counter:
    hits = Counter()
    for query_id, query in query_vectors.items():
        scored = sorted(
            (-np.dot(query, vec), n) for n, vec in vectors.items() if n != query_id
        )
        hits.update(
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(scored[:k], 1)
        )
    return hits


def test_query_matches_reference_sql(spark, corpus, duck):
    expected = duck.sql(queries.SIMILAR_VECTORS_SQL).to_arrow_table()
    assert_same_table(queries.similar_vectors(spark, corpus).toArrow(), expected)


@pytest.mark.parametrize(("width", "k"), [(2, 5), (16, 70)])
def test_multi_cell_search_handles_ties_and_skew(cluttered, as_if_large, width, k):
    matrix = (
        np.random.default_rng(width).integers(-6, 7, size=(900, width)).astype(float)
    )
    matrix[::3] = matrix[0]
    matrix[7] = 0
    vectors = dict(enumerate(matrix.tolist()))
    query_vectors = {n: vectors[n] for n in range(0, 900, 7)}
    index = PivotIndex(cluttered(vectors.items(), VECTORS_SCHEMA), cell_rows=50)
    hits = index.search(
        cluttered(query_vectors.items(), QUERIES_SCHEMA), k, exclude_own_id=True
    )
    assert to_row_multiset(hits) == brute_force_top_k(query_vectors, vectors, k)


def test_bounds_prune_most_annuli_without_losing_recall():
    matrix = np.random.default_rng(0).normal(size=(20_000, 3))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    cell = Vectors(np.arange(20_000), matrix)
    query_vectors = Vectors(np.arange(50), matrix[:50])
    accumulator = TopKAccumulator(
        query_vectors, np.full(50, -np.inf), k=3, exclude_own_id=False
    )
    accumulator.search(cell, Pivots(np.array([[1.0, 0, 0, 0]]), sphere=1.0))
    assert (
        accumulator.ids.tolist()
        == np.argsort(-query_vectors.matrix @ matrix.T)[:, :3].tolist()
    )
    assert accumulator.n_products < 0.1 * 50 * 20_000


def test_handles_edge_case_vectors(frame):
    invalid = [
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan]),
        (4, [-math.inf]),
        (None, [9.0]),
    ]
    valid = [(5, []), (6, [2.0]), (7, [1.0, 3.0]), (7, [1.0, 3.0])]
    index = PivotIndex(frame(invalid + valid, VECTORS_SCHEMA))
    hits = index.search(
        frame([*invalid, *[(6, [1.0, 1.0, 5.0])] * 2], QUERIES_SCHEMA), k=9
    )
    assert sorted(hits.collect()) == [
        (6, 1, 7, 4),
        (6, 2, 7, 4),
        (6, 3, 6, 2),
        (6, 4, 5, 0),
    ]
    assert index.search(frame([], QUERIES_SCHEMA), k=1).isEmpty()


def test_empty_index_returns_no_results(frame):
    hits = PivotIndex(frame([], VECTORS_SCHEMA)).search(
        frame([(1, [1.0])], QUERIES_SCHEMA), k=1
    )
    assert hits.isEmpty() and hits.columns == ["query_id", "rank", "vec_id", "score"]
