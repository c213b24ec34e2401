"""Test approximate and exact vector search against brute force."""

from itertools import zip_longest
from math import floor, inf, isfinite, nan

import numpy as np
import pyarrow as pa
import pytest

from swipewatch.llm import cross_polytope, jobs
from swipewatch.llm.cross_polytope import (
    CrossPolytopeHasher,
    hadamard_transform,
    nearest_neighbours,
)
from swipewatch.llm.impact_index import ImpactIndex, top_k
from tests.llm.samples import read, to_sorted_tuples, write_corpus

EDGE_CASE_VECTORS = [
    *[(0, [1.0, 0.5, 0.25])] * 2,
    *((vec_id, [0.5, 0.5, 0.0]) for vec_id in (3, 1, 2)),
    (-20, [-1.0, -0.5, -0.25]),
    (4, [30.0]),
    (20, [0.0, 0.0, 0.0]),
    (40, None),
    (60, [1.0, None, 1.0]),
    (80, [1.0, nan, 1.0]),
    (5, [inf, 1.0, 1.0]),
    (6, []),
    (None, [1.0, 1.0, 1.0]),
]


def filter_valid_vectors(records):
    valid_records = (
        r
        for r in records
        if None not in r and all(x is not None and isfinite(x) for x in r[1])
    )
    return dict(valid_records)


def brute_force_neighbours(vectors, k=20):
    neighbours = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % 20 == 0):
        scores = {
            n: sum(x * y for x, y in zip_longest(vectors[query_id], v, fillvalue=0))
            for n, v in vectors.items()
        }
        top_ids = sorted(set(vectors) - {query_id}, key=lambda n: (-scores[n], n))[:k]
        neighbours += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)
        ]
    return neighbours


def search(spark, search_fn, matrix, **options):
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(len(matrix)), "vector": list(matrix)})
    )
    return to_sorted_tuples(
        search_fn(vectors_df.where("vec_id % 20 = 0"), vectors_df, **options)
    )


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_fast_transform_matches_hadamard_matrix():
    signs = (-1.0) ** np.bitwise_count(np.arange(16)[:, None] & np.arange(16))
    np.testing.assert_allclose(hadamard_transform(np.eye(16)), signs / 4)


def test_probing_starts_at_query_bucket_and_finds_similar_vectors_first():
    rng = np.random.default_rng(0)
    hasher = CrossPolytopeHasher(100, 8, seed=1)
    vectors, noise = rng.normal(size=(2, 200, 100))
    assert (hasher.probes_needed(vectors, 1e30 * vectors) == 1).all()
    assert hasher.probes_needed(vectors, vectors + 0.5 * noise).max() < 20
    assert np.median(hasher.probes_needed(vectors, noise)) > 20


def test_approximate_job_meets_recall_target(spark, medium_dir):
    vectors = dict(read(medium_dir, "embeddings"))
    actual = to_sorted_tuples(jobs.find_similar_embeddings(spark, medium_dir))
    expected = brute_force_neighbours(vectors)
    assert [row[:2] for row in actual] == [row[:2] for row in expected] and recall(
        actual, expected
    ) >= 0.9
    exact_scores = [np.dot(vectors[row[0]], vectors[row[2]]) for row in actual]
    assert [row[3] for row in actual] == pytest.approx(exact_scores, 1e-12)


def test_recall_holds_beyond_calibration_sample_with_skewed_norms_and_duplicates(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3_000, 12)) * rng.lognormal(0, 0.5, (3_000, 1))
    matrix[::3] = matrix[0]
    actual = search(
        spark, nearest_neighbours, matrix, calibration_queries=50, shard_rows=800
    )
    assert (
        recall(actual, brute_force_neighbours(dict(enumerate(matrix.tolist())))) >= 0.9
    )


def test_approximate_job_matches_brute_force_on_edge_cases(spark, tmp_path):
    expected = brute_force_neighbours(
        {
            vec_id: vector
            for vec_id, vector in filter_valid_vectors(EDGE_CASE_VECTORS).items()
            if any(vector)
        }
    )
    assert (
        to_sorted_tuples(
            jobs.find_similar_embeddings(
                spark, write_corpus(tmp_path, embeddings=EDGE_CASE_VECTORS)
            )
        )
        == expected
    )


@pytest.mark.parametrize("largest", [1, 40, 10**6, 6 * 10**8])
def test_candidates_include_top_k_and_ties(largest):
    matrix = np.random.default_rng(largest).integers(-largest, largest + 1, (600, 10))
    queries = np.vstack([matrix[:60], np.zeros(10, int)])
    for query, candidates in zip(
        queries, ImpactIndex(matrix).possible_members(queries, 5)[0], strict=True
    ):
        scores = matrix @ query
        assert set(np.flatnonzero(scores >= np.sort(scores)[-5])) <= set(candidates)


def test_skewed_impacts_allow_early_termination():
    matrix = (
        np.random.default_rng(2).lognormal(1, 1, (4_000, 30)).astype(int).clip(max=63)
    )
    candidates, n_read = ImpactIndex(matrix).possible_members(matrix[:20], 10)
    assert (
        max(map(len, candidates)) < len(matrix) / 8
        and n_read < np.count_nonzero(matrix) / 2
    )


def test_exact_search_across_shards_with_ties(spark):
    matrix = np.random.default_rng(3).integers(-2, 3, (1_500, 5))
    assert search(spark, top_k, matrix, k=7, shard_rows=400) == brute_force_neighbours(
        dict(enumerate(matrix.tolist())), k=7
    )


def test_raises_on_score_overflow(spark):
    with pytest.raises(Exception, match="might not fit 64 bits"):
        search(spark, top_k, np.full((2, 2), 2**32))


def test_ignores_score_overflow_outside_top_k(spark):
    matrix = np.array([[64 * 10**9, 0], [64, 64], [128, 64], [-(10**12), 0], [0, 0]])
    assert search(spark, top_k, matrix, k=2) == brute_force_neighbours(
        dict(enumerate(matrix.tolist())), k=2
    )


def test_queries_are_shuffled_only_to_probed_shards(spark, monkeypatch):
    shuffle_counts = []
    original_fn = cross_polytope.hold_meetings

    def spy(df, *args):
        shuffle_counts[-1] += df.count()
        return original_fn(df, *args)

    monkeypatch.setattr(cross_polytope, "hold_meetings", spy)
    for size in (1_500, 6_000):
        rng = np.random.default_rng(size)
        matrix = rng.normal(size=(size // 30, 32)).repeat(
            30, axis=0
        ) + 0.4 * rng.normal(size=(size, 32))
        shuffle_counts.append(0)
        actual = search(
            spark, nearest_neighbours, matrix, calibration_queries=30, shard_rows=50
        )
        scores = matrix[::20] @ matrix.T - 1e9 * np.eye(size)[::20]
        assert (
            recall(
                actual,
                [
                    (20 * n, 0, vec_id)
                    for n, row in enumerate(scores)
                    for vec_id in np.argsort(-row)[:20]
                ],
            )
            >= 0.9
        )
    assert shuffle_counts[1] < 5 * shuffle_counts[0]


@pytest.mark.parametrize("odd", [False, True])
def test_exact_job_matches_brute_force(spark, medium_dir, tmp_path, odd):
    data_dir = (
        write_corpus(tmp_path, embeddings=EDGE_CASE_VECTORS) if odd else medium_dir
    )
    vectors = {
        n: [floor(64 * x) for x in vector]
        for n, vector in filter_valid_vectors(read(data_dir, "embeddings")).items()
    }
    assert to_sorted_tuples(
        jobs.search_exact_top_k(spark, data_dir)
    ) == brute_force_neighbours(vectors)
