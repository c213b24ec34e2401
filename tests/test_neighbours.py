"""Check the nearest-neighbour join and SMOTE-NC against brute-force reference implementations."""

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from swipewatch.operators.neighbours import APPROXIMATE_SLACK, nearest_neighbours
from swipewatch.operators.oversampling import oversample
from tests.compare import assert_frames_equal, frame

NUMERIC = ["x", "y", "hour"]
CATEGORICAL = ["kind", "mode"]


def generate_points(size, n_copies=0):
    rng = np.random.default_rng(5)
    points = pd.DataFrame(
        {
            "x": np.where(rng.random(size) < 0.05, np.nan, rng.random(size)),
            "y": rng.lognormal(-2, 1, size).round(2),
            "hour": rng.integers(0, 4, size),
            "kind": rng.choice(np.array(["a", "A", "", None]), size),
            "mode": rng.choice([5, 81, 100], size),
        }
    )
    points = pd.concat([points, points.iloc[[0] * n_copies]], ignore_index=True)
    return points.assign(
        event_id=[f"p{number}" for number in rng.permutation(len(points))]
    )


def to_spark_df(spark, points):
    return spark.createDataFrame(pa.Table.from_pandas(points, preserve_index=False))


def brute_force_neighbours(points, k=5):
    points = points.sort_values("event_id")
    ids = points["event_id"].to_numpy()
    categories = points[CATEGORICAL].to_numpy()
    vectors = points[NUMERIC].fillna(0).to_numpy(float)
    penalty = np.median(vectors.std(axis=0)) ** 2
    records = []
    for i, event_id in enumerate(ids):
        distances = ((vectors - vectors[i]) ** 2).sum(axis=1) + penalty * (
            categories != categories[i]
        ).sum(axis=1)
        nearest = [
            j for j in np.argsort(distances.round(9), kind="stable")[: k + 1] if j != i
        ][:k]
        records += [
            (event_id, rank, ids[j], distances[j])
            for rank, j in enumerate(nearest, start=1)
        ]
    columns = ["event_id", "neighbour_rank", "neighbour_id", "squared_distance"]
    return pd.DataFrame(records, columns=columns).astype({"neighbour_rank": "int32"})


@pytest.mark.parametrize(
    "points",
    [
        generate_points(2400, n_copies=1200),
        generate_points(4),
        generate_points(700).assign(x=0.0, y=1.0),
    ],
    ids=["many cells and copies", "fewer than k", "categories cost nothing"],
)
def test_exact_neighbours_match_brute_force(spark, points, tiny_slices):
    assert_frames_equal(
        frame(nearest_neighbours(to_spark_df(spark, points), NUMERIC, CATEGORICAL)),
        brute_force_neighbours(points),
    )


def test_approximate_neighbours_have_high_recall_and_bounded_error(spark):
    points = generate_points(6000)
    actual = frame(
        nearest_neighbours(
            to_spark_df(spark, points), NUMERIC, CATEGORICAL, slack=APPROXIMATE_SLACK
        )
    )
    joined = brute_force_neighbours(points).merge(
        actual, on=["event_id", "neighbour_rank"], suffixes=("_true", "")
    )
    assert len(joined) == len(actual) == 5 * len(points)
    kth_distance = joined.groupby("event_id")["squared_distance_true"].transform("max")
    assert (joined["squared_distance"] <= kth_distance + 1e-9).mean() >= 0.95
    assert (
        joined["squared_distance"]
        <= (1 + APPROXIMATE_SLACK) ** 2 * joined["squared_distance_true"] + 1e-9
    ).all()


def assert_balanced(balanced, original, neighbours, numeric_cols, categorical_cols):
    original = original.assign(
        **{name: original[name].astype(float).fillna(0) for name in numeric_cols}
    ).set_index("event_id")
    columns = ["event_id", "is_fraud", *numeric_cols, *categorical_cols]
    assert_frames_equal(
        balanced[balanced["child_no"] == 0][columns], original.reset_index()[columns]
    )
    assert (
        balanced["is_fraud"].mean() == 0.5
        and not balanced.duplicated(["event_id", "child_no"]).any()
    )

    synthetic = balanced[balanced["child_no"] > 0]
    parent_ids = sorted(set(neighbours["event_id"]))
    per_parent, remainder = divmod(len(synthetic), len(parent_ids))
    sample_counts = synthetic.groupby("event_id")["child_no"].max().to_dict()
    assert sample_counts == {
        parent_id: per_parent + (i < remainder)
        for i, parent_id in enumerate(parent_ids)
    }

    start, end = (
        original.loc[synthetic[name], numeric_cols].to_numpy()
        for name in ("event_id", "neighbour_id")
    )
    gap = synthetic[["gap"]].to_numpy()
    assert ((0 <= gap) & (gap < 1)).all() and 0.4 < gap.mean() < 0.6
    np.testing.assert_allclose(
        synthetic[numeric_cols], start + gap * (end - start), atol=1e-9
    )
    for parent_id, samples in synthetic.groupby("event_id"):
        neighbour_ids = list(
            neighbours[neighbours["event_id"] == parent_id]["neighbour_id"]
        )
        assert set(samples["neighbour_id"]) <= set(neighbour_ids)
        for name in categorical_cols:
            votes = Counter(original.loc[neighbour_ids, name])
            assert set(samples[name]) == {
                min(votes, key=lambda value: (-votes[value], value is not None, value))
            }


def test_oversampling_balances_rare_legitimate_class_regardless_of_partitioning(spark):
    points = generate_points(9000).assign(is_fraud=[0] * 7 + [1] * 8993)
    balanced = frame(oversample(to_spark_df(spark, points), NUMERIC, CATEGORICAL))
    assert_balanced(
        balanced, points, brute_force_neighbours(points[:7]), NUMERIC, CATEGORICAL
    )
    assert_frames_equal(
        frame(
            oversample(
                to_spark_df(spark, points[::-1]).repartition(3), NUMERIC, CATEGORICAL
            )
        ),
        balanced,
    )


def test_oversampling_requires_six_minority_rows(spark):
    points = generate_points(20).assign(is_fraud=[1] * 5 + [0] * 15)
    with pytest.raises(ValueError, match="at least 6 minority rows, found 5"):
        oversample(to_spark_df(spark, points), NUMERIC, CATEGORICAL)


def test_multi_pass_cell_search_matches_brute_force(spark, monkeypatch):
    visits_per_core = 150 / spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        "swipewatch.operators.neighbours.PASS_VISITS_PER_CORE", visits_per_core
    )
    monkeypatch.setattr("swipewatch.operators.neighbours.MIN_CELL_POINTS", 1)
    points = generate_points(900)
    neighbours_df = nearest_neighbours(
        to_spark_df(spark, points), NUMERIC, CATEGORICAL, k=12
    )
    assert_frames_equal(frame(neighbours_df), brute_force_neighbours(points, k=12))
