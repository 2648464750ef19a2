from collections import defaultdict

import numpy as np
import pytest

from tablewash.llm import queries
from tablewash.llm.nearest_neighbours import PermutationIndex
from tablewash.llm.permutations import InvertedIndex, select_pivots
from tablewash.sources.memory import create_small_df
from tests.helpers import assert_rows
from tests.llm.corpora import read_rows, with_conflicting_columns

NAN, INF = float("nan"), float("inf")


def create_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "vec_id bigint, embedding array<double>")
    )


def brute_force_neighbours(rows, query_ids, k):
    ids = np.array([row[0] for row in rows])
    matrix = np.array([row[1] for row in rows])
    for query_id in query_ids:
        scores = (matrix * matrix[ids == query_id]).sum(axis=1)
        nearest = [
            idx for idx in np.lexsort((ids, -scores))[: k + 1] if ids[idx] != query_id
        ][:k]
        yield from (
            (query_id, rank, int(ids[idx]), float(scores[idx]))
            for rank, idx in enumerate(nearest, 1)
        )


def compute_recall(actual, expected):
    expected = {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    return len(expected & {(row.query_id, row.vec_id) for row in actual}) / len(
        expected
    )


def test_inverted_index_computes_footrule_distance():
    rng = np.random.default_rng(0)
    permutations = np.array([rng.permutation(12)[:5] for _ in range(30)], np.uint16)
    positions = np.full((30, 12), 5)
    np.put_along_axis(positions, permutations, np.arange(5), axis=1)
    expected = np.abs(positions[:4, None] - positions).sum(axis=2)
    assert np.array_equal(
        InvertedIndex(permutations, 12).footrule(permutations[:4]), expected
    )


def test_near_duplicates_yield_at_most_one_pivot():
    rng = np.random.default_rng(3)
    sample = np.vstack(
        [1 + 0.01 * rng.normal(size=(100, 16)), rng.normal(size=(200, 16))]
    )
    pivots = select_pivots(sample, 75)
    assert len(pivots) == 75
    assert (pivots @ np.full(16, 0.25) > 0.99).sum() <= 1


@pytest.mark.parametrize("spread", [0.0, 0.15], ids=["unit length", "mixed lengths"])
def test_recall_on_full_shards_of_unclustered_vectors(spark, spread):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(16_000, 64))
    matrix *= rng.lognormal(sigma=spread, size=(16_000, 1)) / np.linalg.norm(
        matrix, axis=1, keepdims=True
    )
    rows = list(enumerate(matrix.tolist()))
    index = PermutationIndex.build(create_embeddings_df(spark, rows))
    neighbours = index.search(
        create_embeddings_df(spark, rows[:100]), 20, block_queries=60
    ).collect()
    assert (
        compute_recall(neighbours, brute_force_neighbours(rows, range(100), 20)) >= 0.9
    )
    scores_by_query = defaultdict(list)
    for row in sorted(neighbours):
        assert row.score == pytest.approx(
            matrix[row.query_id] @ matrix[row.vec_id], rel=1e-12
        )
        scores_by_query[row.query_id].append(row.score)
    assert all(
        len(scores) == 20 and scores == sorted(scores, reverse=True)
        for scores in scores_by_query.values()
    )


@pytest.mark.parametrize("noise", [0.01, 0.3])
def test_recall_when_one_third_of_rows_are_near_duplicates(spark, noise):
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(8_000, 64))
    matrix[::3] = rng.normal(size=64) + noise * matrix[::3]
    matrix *= rng.uniform(0.95, 1.05, size=(8_000, 1)) / np.linalg.norm(
        matrix, axis=1, keepdims=True
    )
    rows = list(enumerate(matrix.tolist()))
    neighbours = (
        PermutationIndex.build(create_embeddings_df(spark, rows))
        .search(create_embeddings_df(spark, rows[:120]), 20)
        .collect()
    )
    assert (
        compute_recall(neighbours, brute_force_neighbours(rows, range(0, 120, 3), 20))
        >= 0.99
    )
    assert (
        compute_recall(neighbours, brute_force_neighbours(rows, range(1, 120, 3), 20))
        >= 0.9
    )


def test_ties_break_by_smallest_id_when_duplicates_exceed_candidate_limit(
    spark, as_if_large
):
    rows = [
        (vec_id, [1.0, 0.1] if vec_id % 3 else [-1.0, vec_id / 900])
        for vec_id in range(300)
    ]
    index = PermutationIndex.build(create_embeddings_df(spark, rows), shard_rows=100)
    assert_rows(
        index.search(create_embeddings_df(spark, rows[1:3]), 5, candidates=8),
        brute_force_neighbours(rows, [1, 2], 5),
    )


def test_duplicates_do_not_displace_nearer_candidates(spark):
    unique_vectors = np.random.default_rng(2).normal(size=(40, 8))
    unique_vectors /= np.linalg.norm(unique_vectors, axis=1, keepdims=True)
    rows = list(
        enumerate(unique_vectors.tolist() + [unique_vectors[0].tolist()] * 1_000)
    )
    neighbours_df = PermutationIndex.build(
        create_embeddings_df(spark, rows), depth=3
    ).search(create_embeddings_df(spark, rows[:40]), 5, candidates=50)
    assert_rows(neighbours_df, brute_force_neighbours(rows, range(40), 5))


def test_ignores_invalid_rows_and_counts_duplicates_once(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [0.5, 0.5]),
        (3, [-3e30, 1.0]),
        (4, [0.0, 1e-30]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [NAN, 1.0],
        [INF, 1.0],
        [1.0, 2.0, 3.0],
    ]
    df = create_embeddings_df(
        spark,
        [
            *valid_rows,
            *valid_rows[:2],
            (None, [1.0, 1.0]),
            *enumerate(invalid_vectors, 10),
        ],
    )
    index = PermutationIndex.build(df)
    assert_rows(
        index.search(df, 20), brute_force_neighbours(valid_rows, [1, 2, 3, 4], 20)
    )
    assert index.search(df.limit(0), 20).collect() == []
    assert (
        PermutationIndex.build(df.limit(0)).search(df, 20).dtypes
        == index.search(df, 20).dtypes
    )


def test_query_recall(spark, sample_dir):
    data_dir = sample_dir.removesuffix("0.01") + "0.1"
    rows = read_rows(data_dir, "embeddings", "vec_id", "embedding")
    expected = brute_force_neighbours(
        rows, [vec_id for vec_id, _ in rows if vec_id % 20 == 0], 20
    )
    assert (
        compute_recall(queries.similar_vectors(spark, data_dir).collect(), expected)
        >= 0.9
    )
