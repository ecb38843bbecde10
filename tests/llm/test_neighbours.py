"""Test that the nearest-neighbour block join exactly matches a brute-force search."""

import math

import numpy as np
import pytest

from ledgerloom.llm.int8_tiles import QuantisedVectors, top_k_inner_products
from ledgerloom.llm.neighbours import find_nearest_neighbours
from tests.llm.corpora import with_clashing_columns
from tests.support import to_multiset


def make_vectors_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id bigint, embedding array<float>")


def brute_force_neighbours(vectors: dict, query_ids, k: int) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        query = np.array(vectors[query_id])
        scored = sorted(
            (-np.cumsum(query * vector)[-1], vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(query)
        )
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return neighbours


def test_matches_brute_force_across_tiles_with_duplicate_vectors_and_varied_norms(
    spark,
):
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(600, 16)) * rng.lognormal(size=(600, 1))).astype(
        np.float32
    )
    matrix[::3] = 5 * matrix[1]
    vectors = dict(enumerate(matrix.tolist()))
    df = make_vectors_df(spark, vectors.items())
    neighbours_df = find_nearest_neighbours(
        df.filter("vec_id % 4 = 0"), df, 5, values_per_block=16 * 64
    )
    assert to_multiset(neighbours_df) == to_multiset(
        brute_force_neighbours(vectors, range(0, 600, 4), 5)
    )


@pytest.mark.parametrize("width", [1, 8, 1500])
def test_ranking_is_exact_for_differences_below_int8_precision(width):
    rng = np.random.default_rng(width)
    matrix = 1 + 1e-6 * rng.normal(size=(80, width))
    ids = np.arange(80)
    actual = [
        list(top_ids)
        for top_ids, _ in top_k_inner_products(ids[:5], matrix[:5], ids, matrix, 7)
    ]
    expected = brute_force_neighbours(dict(enumerate(matrix)), range(5), 7)
    assert sum(actual, []) == [vec_id for _, _, vec_id, _ in expected]


def test_quantisation_error_bounds_hold_and_are_tight_enough_for_pruning():
    matrix = np.random.default_rng(2).normal(size=(200, 64))
    quantised = QuantisedVectors.of(matrix)
    estimate = (
        quantised.codes.astype(int)
        @ quantised.codes.T.astype(int)
        * np.outer(quantised.scale, quantised.scale)
    )
    bound = np.outer(quantised.length, quantised.error) + np.outer(
        quantised.error, quantised.length
    )
    assert quantised.codes.dtype == np.int8
    assert (np.abs(estimate - matrix @ matrix.T) <= bound).all()
    assert bound.mean() < (matrix @ matrix.T).std() / 8


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = {
        1: [1.0, 2.0],
        2: [-3.0, 0.0],
        3: [1.0, 2.0],
        4: [1.0],
        5: [2.0],
        6: [1.0] * 3,
    }
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
    ignored_rows = [
        *enumerate(invalid, 10),
        (None, [9.0, 9.0]),
        (3, [1.0, 2.0]),
        (2, [-4.0, 7.0]),
    ]
    df = with_clashing_columns(
        make_vectors_df(spark, [*valid.items(), *ignored_rows]), "width", "score"
    )
    assert to_multiset(find_nearest_neighbours(df, df, 20)) == to_multiset(
        brute_force_neighbours(valid, valid, 20)
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    non_empty_df = make_vectors_df(spark, [(1, [1.0])])
    empty_df = make_vectors_df(spark, [])
    assert find_nearest_neighbours(non_empty_df, empty_df, 3).collect() == []
    assert find_nearest_neighbours(empty_df, non_empty_df, 3).collect() == []
