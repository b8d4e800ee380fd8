import math
import random

import numpy as np
import pytest

from swipewatch.llm import bit_slices, jobs, jobs_sql
from swipewatch.llm.top_k import build_index, quantise, search_top_k
from tests.comparing import assert_matches_sql
from tests.llm.corpora import with_conflicting_columns


def brute_force_top_k(rows: list[tuple], k: int) -> list[tuple]:
    quantised = [
        (vec_id, tuple(math.floor(64 * x) for x in vector))
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    ranked = []
    for query_id, query in set(quantised):
        candidates = [
            (-sum(map(math.prod, zip(query, v))), i)
            for i, v in quantised
            if i != query_id
        ]
        neighbours = enumerate(sorted(candidates)[:k], 1)
        ranked += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in neighbours
        ]
    return sorted(ranked)


def run_top_k_search(
    spark, rows: list[tuple], k: int, block_rows: int = 8192, **search_kwargs: int
) -> list[tuple]:
    input_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).coalesce(2)
    vectors_df = quantise(with_conflicting_columns(input_df))
    result_df = search_top_k(
        build_index(vectors_df, block_rows), vectors_df, k, **search_kwargs
    )
    return sorted(map(tuple, result_df.collect()))


@pytest.mark.parametrize("limit, width", [(2, 8), (100, 20), (2**29, 64), (2**29, 70)])
def test_bit_sliced_inner_products_are_exact(limit, width):
    rng = np.random.default_rng(width)
    vectors = rng.integers(-limit, limit, (130, 7))
    queries = rng.integers(-limit, limit, (20, 7))
    scores = bit_slices.inner_products(
        bit_slices.slice_attributes(vectors), queries, width
    )
    query_idx, row_idx = np.indices((20, 130)).reshape(2, -1)
    assert (
        bit_slices.read_scores(scores, query_idx, row_idx)
        == (queries @ vectors.T).ravel()
    ).all()


def test_score_exceeding_64_bits_raises_overflow_error():
    large_vectors = np.array([[2**40]])
    indices = np.zeros(1, int)
    scores = bit_slices.inner_products(
        bit_slices.slice_attributes(large_vectors), large_vectors, 83
    )
    with pytest.raises(OverflowError):
        bit_slices.read_scores(scores, indices, indices)


def test_matches_brute_force_with_ties_across_blocks(spark):
    rng = random.Random(0)
    rows = [
        (n, [rng.randint(-2, 1) / 64 for _ in range(3)])
        for n in rng.sample(range(999), 300)
    ]
    assert run_top_k_search(
        spark, rows, 7, block_rows=70, block_queries=50
    ) == brute_force_top_k(rows, 7)


def test_handles_edge_case_rows_and_fewer_candidates_than_k(spark):
    rows = [
        (1, [0.5, -0.25]),
        (1, [0.5, -0.25]),
        (2, [-0.001, 1e6]),
        (3, [0.0, 0.0]),
        (4, []),
        (5, [1.0, 2.0, 3.0]),
        (-6, [-1.0]),
        (7, None),
        (8, [None, 1.0]),
        (9, [math.nan, 1.0]),
        (10, [1.0, -math.inf]),
        (None, [1.0, 1.0]),
    ]
    assert (
        run_top_k_search(spark, rows, 20, block_rows=1)
        == run_top_k_search(spark, rows, 20)
        == brute_force_top_k(rows, 20)
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert run_top_k_search(spark, rows, 3) == []


def test_nearest_vectors_job_matches_sql(spark, data_dir):
    result = jobs.nearest_vectors(spark, data_dir).toArrow()
    assert_matches_sql(result, jobs_sql.NEAREST_VECTORS, data_dir)
