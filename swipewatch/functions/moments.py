"""Mergeable summary statistics (count, mean, dispersion, min and max), stored in a single struct.

The struct holds the sum of squared deviations from the mean rather than the sum of squares, so merging
avoids catastrophic cancellation (Chan, Golub and LeVeque, 1979). The struct is null for empty input.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    first,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)


def _moments_struct(
    n: Column, mean: Column, squared_deviations: Column, low: Column, high: Column
) -> Column:
    fields = {
        "n": n,
        "mean": mean,
        "squared_deviations": squared_deviations,
        "low": low,
        "high": high,
    }
    return when(n > 0, struct(*(value.alias(name) for name, value in fields.items())))


def moments(value: Column | str, window: WindowSpec | None = None) -> Column:
    """Aggregate non-null values into a moments struct, per group or over ``window``."""
    stats = [agg_func(value) for agg_func in (count, avg, var_pop, F.min, F.max)]
    n, mean, variance, low, high = (
        stats if window is None else [stat.over(window) for stat in stats]
    )
    return _moments_struct(n, mean, variance * n, low, high)


def merge_moments(left: Column, right: Column) -> Column:
    """Merge the moments of two disjoint sets."""
    n = left.n + right.n
    delta = right.mean - left.mean
    merged = _moments_struct(
        n,
        left.mean * (left.n / n) + right.mean * (right.n / n),
        left.squared_deviations
        + right.squared_deviations
        + delta * delta * left.n * (right.n / n),
        least(left.low, right.low),
        greatest(left.high, right.high),
    )
    return coalesce(merged, left, right)


def pooled_moments(summary: Column, window: WindowSpec) -> Column:
    """Merge all moments structs in ``window``, whose frame must start at the first row of the partition."""
    reference_mean = coalesce(
        first(summary.mean, ignorenulls=True).over(window), summary.mean
    )
    delta = summary.mean - reference_mean
    n = F.sum(summary.n).over(window)
    shifted_sum = F.sum(summary.n * delta).over(window)
    shifted_sum_squares = F.sum(
        summary.squared_deviations + summary.n * delta * delta
    ).over(window)
    return _moments_struct(
        n,
        F.sum(summary.n * summary.mean).over(window) / n,
        greatest(shifted_sum_squares - shifted_sum * shifted_sum / n, lit(0.0)),
        F.min(summary.low).over(window),
        F.max(summary.high).over(window),
    )


def sample_std(summary: Column) -> Column:
    """Return the sample standard deviation; exactly 0 for empty, single-value or constant input."""
    stddev = sqrt(try_divide(summary.squared_deviations, summary.n - 1))
    return when(summary.low < summary.high, stddev).otherwise(0.0)
