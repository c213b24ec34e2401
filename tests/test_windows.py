"""Check skew-safe windows and lookup joins against brute-force reference implementations."""

import random
import statistics
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from swipewatch.functions.moments import sample_std
from swipewatch.operators.behaviour import (
    add_amount_volatility,
    add_velocity,
    recent_merchant_counts,
)
from swipewatch.operators.skew import (
    Groups,
    salted_left_join,
    salt_heavy_keys,
    add_range_bands,
)
from swipewatch.operators.windows import (
    Frame,
    Max,
    Min,
    Moments,
    Sum,
    add_running_aggregates,
)
from swipewatch.sources.tables import create_local_table
from tests.compare import collect_by_event_id
from tests.samples import ONE_MICROSECOND, at, make_payment, table

FRAME_PREDICATES = {
    Frame.BEFORE: lambda other, current: other < current,
    Frame.THROUGH: lambda other, current: other <= current,
    Frame.ONWARD: lambda other, current: other >= current,
    Frame.AFTER: lambda other, current: other > current,
    Frame.WHOLE: lambda other, current: True,
}


@pytest.fixture(scope="module")
def records():
    """Return skewed records, including null keys. One key has half the rows, and half of those share a sort value."""
    rng = random.Random(1)
    return [
        (
            f"e{n}",
            rng.choice(["hot", "hot", None, f"k{rng.randrange(30)}"]),
            rng.choice([7, rng.randrange(-50, 50)]),
            rng.choice([None, 1e6 + rng.random(), 1e6 + rng.random()]),
        )
        for n in range(400)
    ]


@pytest.fixture(scope="module")
def rows(spark, records):
    return create_local_table(
        spark, records, "event_id string, key string, step long, value double"
    )


def test_running_aggregates_match_brute_force(rows, records, either_plan):
    agg_types = (Sum, Min, Max, Moments)
    aggregates = {
        f"{agg_type.__name__}_{frame.name}": agg_type("value", frame)
        for agg_type in agg_types
        for frame in Frame
    }
    result_df = add_running_aggregates(
        rows, Groups.of(rows, "key"), ["step"], **aggregates
    )
    result_df = result_df.withColumns(
        {
            name: sample_std(col(name))
            for name in aggregates
            if name.startswith("Moments")
        }
    )
    actual = {row.event_id: row for row in result_df.collect()}

    assert len(actual) == len(records)
    for event_id, key, step, _ in records:
        for frame, in_frame in FRAME_PREDICATES.items():
            values = [
                v
                for _, k, s, v in records
                if k == key and v is not None and in_frame(s, step)
            ]
            total, minimum, maximum, stddev = (
                actual[event_id][f"{agg_type.__name__}_{frame.name}"]
                for agg_type in agg_types
            )
            assert (minimum, maximum) == (
                min(values, default=None),
                max(values, default=None),
            )
            assert total == pytest.approx(sum(values), rel=1e-12)
            assert stddev == pytest.approx(
                statistics.stdev(values) if len(values) > 1 else 0, abs=1e-8
            )


def test_only_large_groups_are_flagged_as_heavy_keys(rows, tiny_slices):
    heavy_keys_df = rows.where(Groups.of(rows, "key").is_heavy).select("key").distinct()
    assert {row.key for row in heavy_keys_df.collect()} == {"hot", None}


def test_key_with_one_third_of_rows_is_split_by_default(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    df = spark.range(9_000_000).select(col("id").alias("event_id"), key.alias("key"))
    groups = Groups.of(df, "key")
    band_sizes_df = (
        add_range_bands(df, groups, ["event_id"])
        .where("key = -1")
        .groupBy("_band")
        .count()
    )
    assert len(groups.heavy) == 1
    assert band_sizes_df.agg(F.max("count")).first()[0] < min(
        3_000_000, 2 * groups.slice_rows
    )


def test_range_bands_preserve_sort_order_and_have_bounded_size(rows, tiny_slices):
    banded_df = (
        add_range_bands(rows, Groups.of(rows, "key"), ["step"])
        .where("key = 'hot'")
        .select("step", "_band")
    )
    steps, bands = zip(*sorted(banded_df.collect()))
    assert list(bands) == sorted(bands)
    assert max(size for band, size in Counter(bands).items() if band % 2 == 0) <= 3
    assert bands[steps.index(7)] % 2 == 1


def test_salted_join_distributes_heavy_key_and_preserves_all_rows(
    spark, rows, records, tiny_slices
):
    names = {"hot": "H", "k3": "three", "unused": "U"}
    lookup_df = create_local_table(spark, names.items(), "key string, name string")
    groups = Groups.of(rows, "key")
    assert collect_by_event_id(salted_left_join(rows, lookup_df, groups), "name") == {
        r[0]: names.get(r[1]) for r in records
    }
    assert (
        salt_heavy_keys(rows, lookup_df, groups)[0]
        .where("key = 'hot'")
        .select("_salt")
        .distinct()
        .count()
        > 4
    )


def test_trailing_window_includes_both_bounds_and_all_ties(spark):
    times = {
        "old": at(0) - ONE_MICROSECOND,
        "edge": at(0),
        "now": at(5),
        "tie": at(5),
        "next": at(5) + ONE_MICROSECOND,
    }
    df = table(
        spark,
        [make_payment(name, time, merchant=name[0]) for name, time in times.items()],
    )
    width = timedelta(hours=5)
    counts = collect_by_event_id(add_velocity(df, "account_number", width), "count_5h")
    assert counts == {"old": 1, "edge": 2, "now": 3, "tie": 3, "next": 3}
    merchant_counts = collect_by_event_id(
        recent_merchant_counts(df, width), "distinct_merchants_5h"
    )
    assert merchant_counts == {"old": 1, "edge": 2, "now": 3, "tie": 3, "next": 2}


def test_outlier_outside_window_does_not_affect_volatility(spark, either_plan):
    constant_payments = [
        make_payment(f"e{n}", at(30 + n / 2), amount=0.1) for n in range(60)
    ]
    df = table(spark, [make_payment("huge", at(5), amount=1e15), *constant_payments])
    assert set(
        collect_by_event_id(add_amount_volatility(df), "std_amount_24h").values()
    ) == {0.0}


def test_window_requires_positive_width(spark):
    with pytest.raises(ValueError, match="positive width"):
        add_velocity(table(spark, []), "account_number", timedelta(0))
