"""Splits have exact sizes and do not depend on row order or partitioning."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from swipewatch.operators.skew import Sample
from swipewatch.operators.splits import (
    add_folds,
    chronological_split,
    allocate_class_quotas,
    recent_holdout_split,
)
from swipewatch.plans.splits import (
    split_recent_holdout,
    split_stratified,
    stratified_folds,
)
from tests.compare import collect_by_event_id
from tests.samples import at, make_payment, make_report, table, write_tables

# Event IDs increase with time, and four payments share each timestamp.
PAYMENTS = [make_payment(f"e{n:04d}", at(n // 4)) for n in range(950)]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    reports = [make_report(payment["event_id"], at(999)) for payment in PAYMENTS[::48]]
    return write_tables(
        tmp_path_factory.mktemp("splits"),
        card_transactions=PAYMENTS * 2,
        fraud_reports=reports,
    )


def members(df, split):
    return sorted(
        event_id
        for event_id, assigned_split in collect_by_event_id(df, "split").items()
        if assigned_split == split
    )


@pytest.mark.parametrize(("share", "n_dev"), [(0, 0), (0.58, 551), (1, 950)])
def test_chronological_split_assigns_earliest_rows_to_dev(
    spark, tiny_slices, share, n_dev
):
    dev_ids = members(chronological_split(table(spark, PAYMENTS[::-1]), share), "dev")
    assert dev_ids == [payment["event_id"] for payment in PAYMENTS[:n_dev]]


@pytest.mark.parametrize(
    "sampled", [PAYMENTS[:80], PAYMENTS[-80:], []], ids=["early", "late", "empty"]
)
def test_biased_sample_does_not_affect_split_boundary(spark, tiny_slices, sampled):
    df = chronological_split(
        table(spark, PAYMENTS), 0.5, Sample(table(spark, sampled), 12, len(PAYMENTS))
    )
    assert members(df, "dev") == [payment["event_id"] for payment in PAYMENTS[:475]]


def test_holdout_has_exact_size_and_spans_recent_pool(spark, data_dir):
    df = split_recent_holdout(spark, data_dir)
    test_ids = members(df, "test")
    assert len(test_ids) == 47
    assert collect_by_event_id(df, "in_pool") == {
        payment["event_id"]: n >= 285 for n, payment in enumerate(PAYMENTS)
    }
    assert "e0285" <= test_ids[0] < "e0400" and test_ids[-1] > "e0850"


def test_holdout_depends_on_seed_but_not_partitioning(spark, data_dir, request):
    test_ids = members(split_recent_holdout(spark, data_dir), "test")
    request.getfixturevalue("tiny_slices")
    repartitioned_df = table(spark, PAYMENTS[::-1]).repartition(5)
    assert members(recent_holdout_split(repartitioned_df), "test") == test_ids
    assert (
        len(
            set(members(recent_holdout_split(repartitioned_df, seed=1), "test"))
            & set(test_ids)
        )
        < 15
    )


def test_holdout_rejects_undersized_pool(spark):
    with pytest.raises(ValueError, match="cannot draw"):
        recent_holdout_split(table(spark, PAYMENTS), test_share=0.5, pool_start=0.9)


def test_stratified_split_preserves_class_proportions(spark, data_dir, either_plan):
    sizes = Counter(
        collect_by_event_id(
            split_stratified(spark, data_dir), "split", "is_fraud"
        ).values()
    )
    assert sizes == {
        ("validation", 0): 93,
        ("validation", 1): 2,
        ("train", 0): 837,
        ("train", 1): 18,
    }


def test_custom_validation_share_and_fold_count(spark, data_dir):
    sizes = Counter(
        collect_by_event_id(
            split_stratified(spark, data_dir, validation_share=0.25),
            "split",
            "is_fraud",
        ).values()
    )
    assert (sizes["validation", 0], sizes["validation", 1]) == (233, 5)
    sizes = Counter(
        collect_by_event_id(
            stratified_folds(spark, data_dir, n_folds=3), "is_fraud", "fold"
        ).values()
    )
    assert [sizes[key] for key in sorted(sizes)] == [310, 310, 310, 7, 7, 6]


def test_class_with_fewer_rows_than_folds_fills_first_folds(spark):
    df = table(spark, PAYMENTS[:9]).withColumn(
        "is_fraud", (col("event_id") >= "e0007").cast("int")
    )
    folds = collect_by_event_id(add_folds(df, 3), "fold")
    assert [folds[event_id] for event_id in sorted(folds)] == [
        0,
        0,
        0,
        1,
        1,
        2,
        2,
        0,
        1,
    ]


@given(st.lists(st.integers(0, 10**12), min_size=1, max_size=4), st.fractions(0, 1))
def test_quotas_sum_to_sample_size_and_are_proportional_within_one_row(sizes, share):
    sample_size = int(share * sum(sizes))
    quotas = allocate_class_quotas(sizes, sample_size)
    assert sum(quotas) == sample_size
    assert all(
        abs(quota * sum(sizes) - sample_size * size) < max(sum(sizes), 1)
        for quota, size in zip(quotas, sizes)
    )


def test_quota_tie_break_favours_legitimate_class():
    assert allocate_class_quotas([5, 5], 1) == [1, 0]
