"""Change point detection for feature drift, using a two-sided cumulative sum (CUSUM; Page 1954).

A single aggregation reduces the payments to one level per feature and day. All later steps operate on these daily
rows, regardless of payment volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lag,
    least,
    lit,
    log1p,
    signum,
    stddev_samp,
    when,
)

from swipewatch.functions.clock import utc_date
from swipewatch.schema import require_columns

SLACK = 0.5
ALARM_LIMIT = 8.0
# A baseline standard deviation below this is too small to standardise the daily levels.
MIN_DEVIATION = 1e-9


def compute_daily_levels(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the non-null count ``n_values`` and the mean signed logarithm per feature and UTC day.

    The log transform prevents a few large outliers from being mistaken for a shift.
    """
    require_columns(df, features, "features to follow")
    feature_cols = [col(name).cast("double") for name in features]
    wide_df = df.select(
        utc_date("transaction_time").alias("activity_date"), *feature_cols
    )
    long_df = wide_df.unpivot("activity_date", None, "feature", "value").dropna()
    level = avg(signum("value") * log1p(F.abs("value")))
    return long_df.groupBy("feature", "activity_date").agg(
        count("*").alias("n_values"), level.alias("daily_level")
    )


def merge_daily_levels(partials_df: DataFrame) -> DataFrame:
    """Merge partial aggregates from :func:`compute_daily_levels` using a count-weighted mean."""
    level = F.sum(col("n_values") * col("daily_level")) / F.sum("n_values")
    grouped = partials_df.groupBy("feature", "activity_date")
    return grouped.agg(F.sum("n_values").alias("n_values"), level.alias("daily_level"))


def usual_levels(baseline_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the ``mean`` and sample standard ``deviation`` of each feature's baseline daily levels."""
    grouped = compute_daily_levels(baseline_df, features).groupBy("feature")
    return grouped.agg(
        avg("daily_level").alias("mean"), stddev_samp("daily_level").alias("deviation")
    )


def detect_change_points(
    baseline_df: DataFrame,
    current_df: DataFrame,
    features: Sequence[str],
    slack: float = SLACK,
    limit: float = ALARM_LIMIT,
) -> DataFrame:
    """Run :func:`compute_daily_levels` on ``current_df``, then :func:`add_cusum` against ``baseline_df``."""
    return add_cusum(
        compute_daily_levels(current_df, features),
        usual_levels(baseline_df, features),
        slack,
        limit,
    )


def add_cusum(
    daily_df: DataFrame,
    baseline_stats_df: DataFrame,
    slack: float = SLACK,
    limit: float = ALARM_LIMIT,
) -> DataFrame:
    """Add ``cusum_up``, ``cusum_down``, ``is_alarm`` and ``change_date`` to daily levels.

    Each daily level is converted to a z-score against the baseline. Each sum accumulates the excess over ``slack``
    in its direction, is floored at 0 and is never reset. A sum above ``limit`` triggers an alarm, and the change
    date is the first day of the larger sum's current positive run. Without a usable baseline standard deviation,
    the sums are null and there is no alarm.
    """
    level = col("daily_level")
    date = col("activity_date")
    stddev = col("deviation")
    z_score = when(stddev >= MIN_DEVIATION, (level - col("mean")) / stddev)
    window = Window.partitionBy("feature").orderBy(date)

    def compute_cusum(excess: Column) -> Column:
        """Compute the zero-floored cumulative sum as the running sum minus its running minimum (at most 0)."""
        total = F.sum(excess).over(window)
        return total - least(F.min(total).over(window), lit(0.0))

    def find_run_start(cusum: Column) -> Column:
        return F.max(when(lag(cusum, 1, 0.0).over(window) == 0, date)).over(window)

    up, down = col("cusum_up"), col("cusum_down")
    cusum_df = daily_df.join(baseline_stats_df, "feature", "left").select(
        *daily_df.columns,
        compute_cusum(z_score - slack).alias("cusum_up"),
        compute_cusum(-z_score - slack).alias("cusum_down"),
    )
    is_alarm = (greatest(up, down) > limit).eqNullSafe(True)
    run_start = when(up >= down, find_run_start(up)).otherwise(find_run_start(down))
    return cusum_df.withColumns(
        {"is_alarm": is_alarm, "change_date": when(is_alarm, run_start)}
    )
