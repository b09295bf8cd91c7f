"""Test the pruned vector search against brute-force scoring of all pairs."""

import math

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import vector_search
from larder.llm.queries import nearest_embeddings
from larder.llm.vector_search import quantize, top_inner_products
from larder.registry import load_reference_sql
from tests.support import assert_matches_sql, collect_tuples

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, vectors, k):
    def clamped_dot(left, right):
        return max(min(sum(a * b for a, b in zip(left, right)), 2**63 - 1), 1 - 2**63)

    for query_id, query in sorted(queries):
        scored = sorted(
            (-clamped_dot(query, vector), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        )


def test_nearest_embeddings_matches_reference_sql(spark, corpus):
    assert_matches_sql(
        nearest_embeddings(spark, corpus),
        load_reference_sql(nearest_embeddings),
        corpus,
    )


@pytest.mark.usefixtures("tight_limits")
def test_multi_block_search_handles_ties_and_edge_case_vectors(spark):
    rng = np.random.default_rng(4)
    samples = (
        rng.normal(size=(300, 6)) * [40, 20, 9, 3, 1, 1] * rng.lognormal(size=(300, 1))
    )
    edge_cases = [[0] * 6, [], [5], [0, 0, 0, 0, 0, 2**40], [0, 0, 0, 0, 1, 2**41]]
    duplicates = [[90, 90, 0, 0, 0, 0]] * 150
    valid_rows = list(
        enumerate([*edge_cases, *samples.astype(int).tolist(), *duplicates], -3)
    )
    valid_rows.append(valid_rows[77])
    invalid_rows = [(None, [9] * 6), (900, None), (901, [9000, None])]
    query_rows = valid_rows[:5] + valid_rows[6:-1:3]
    dfs = (
        spark.createDataFrame(rows + invalid_rows, VECTOR_SCHEMA)
        for rows in (query_rows, valid_rows)
    )
    assert collect_tuples(top_inner_products(*dfs, 3)) == list(
        brute_force_top_k(query_rows, valid_rows, 3)
    )


@pytest.mark.parametrize("rows", [[], [(1, [1, 2]), (2, [-3, -1])]])
def test_returns_all_candidates_when_fewer_than_k(spark, rows):
    vectors = spark.createDataFrame(rows, VECTOR_SCHEMA)
    actual = collect_tuples(top_inner_products(vectors, vectors, 5))
    assert actual == list(brute_force_top_k(rows, rows, 5))


def test_bounds_prune_most_exact_inner_products(monkeypatch):
    rng = np.random.default_rng(0)
    exact_products = vector_search._exact_products
    pair_counts = []
    matrix = (rng.normal(size=(4000, 16)) * np.geomspace(200, 5, 16)).astype(int)
    norms = np.linalg.norm(matrix, axis=1)
    block = pa.table(
        {"vec_id": range(4000), "vector": matrix.tolist(), "length": norms}
    )
    monkeypatch.setattr(
        vector_search,
        "_exact_products",
        lambda *args: pair_counts.append(len(args[1])) or exact_products(*args),
    )
    search = vector_search._BlockSearch(np.eye(16)[:, :8], 5, skip_own=True)
    (result,) = search._search(
        block[:50].append_column("floor", [[-math.inf] * 50]), block
    )
    assert result.shape == (3, 250) and sum(pair_counts) < 0.03 * 50 * 4000


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = [[0.5, -0.001, 0.999], [], None, [1.0, None], [math.nan], [-math.inf]]
    vectors = spark.createDataFrame(list(enumerate(rows)), "n int, vector array<float>")
    actual = [
        vector
        for _, vector in collect_tuples(vectors.select("n", quantize("vector", 256)))
    ]
    assert actual == [[128, -1, 255], [], None, None, None, None]
