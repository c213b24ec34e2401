"""Jobs that monitor the incoming feed for drift from the historical baseline."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from swipewatch.operators import drift
from swipewatch.operators.change_points import ALARM_LIMIT, SLACK, detect_change_points
from swipewatch.plans.inputs import (
    HISTORY_SQL,
    INCOMING_SQL,
    load_history,
    load_incoming,
)
from swipewatch.sources.scratch import materialize
from swipewatch.sources.store import Store
from swipewatch.streaming.change_points import seed_baseline, start_change_points
from swipewatch.streaming.feeds import N_DELIVERIES, replay


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of the feed's numeric features against the history."""
    baseline = materialize(
        drift.add_drift_numbers(load_history(spark, data_dir)).select(
            *drift.DRIFT_NUMBERS
        )
    )
    return drift.population_stability(
        baseline, drift.add_drift_numbers(load_incoming(spark, data_dir))
    )


_BASELINE_AND_CURRENT_SQL = f"""{HISTORY_SQL}, {INCOMING_SQL},
sides AS (
    SELECT *, true AS is_baseline FROM history UNION ALL BY NAME SELECT *, false AS is_baseline FROM incoming
)"""

FEATURE_DRIFT_SQL = f"""
WITH {_BASELINE_AND_CURRENT_SQL},
numbers AS (
    SELECT is_baseline, unnest({list(drift.DRIFT_NUMBERS)}) AS feature,
        unnest([
            transaction_amount, available_cash, hour(transaction_time),
            transaction_amount / nullif(available_cash, 0)
        ]) AS value
    FROM sides
),
ranked AS (
    SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS place,
        count(*) OVER (PARTITION BY feature) AS m
    FROM numbers WHERE is_baseline AND value IS NOT NULL
),
edges AS (
    SELECT DISTINCT feature, value AS edge FROM (SELECT *, unnest(range(1, 10)) AS i FROM ranked)
    WHERE place = (i * m + 9) // 10
),
bins AS (
    SELECT feature, count(*) FILTER (is_baseline) AS n_p, count(*) FILTER (NOT is_baseline) AS n_q,
        greatest(n_p / nullif(sum(n_p) OVER (PARTITION BY feature), 0), 0.0001) AS p,
        greatest(n_q / nullif(sum(n_q) OVER (PARTITION BY feature), 0), 0.0001) AS q
    FROM (SELECT *, (SELECT count(*) FROM edges e WHERE e.feature = n.feature AND edge < value) AS bin FROM numbers n)
    GROUP BY feature, bin, value IS NULL
)
SELECT feature, (SELECT count(*) FROM edges e WHERE e.feature = listed.feature)::INT AS n_edges,
    coalesce(sum(n_p), 0)::BIGINT AS n_baseline, coalesce(sum(n_q), 0)::BIGINT AS n_current,
    CASE WHEN n_baseline > 0 AND n_current > 0 THEN sum((q - p) * ln(q / p)) END AS psi
FROM (SELECT unnest({list(drift.DRIFT_NUMBERS)}) AS feature) listed LEFT JOIN bins USING (feature)
GROUP BY feature
"""


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly drift of the feed's categorical features from the history and count unseen values."""
    return drift.weekly_category_shift(
        load_history(spark, data_dir), load_incoming(spark, data_dir)
    )


CATEGORY_DRIFT_SQL = f"""
WITH {_BASELINE_AND_CURRENT_SQL},
levels AS (
    SELECT date_trunc('week', received_time)::DATE AS week_start, unnest({list(drift.DRIFT_CATEGORIES)}) AS feature,
        unnest([mcc, pos_entry_mode::VARCHAR, merchant_country, merchant_id]) AS level
    FROM sides
),
shares AS (
    SELECT feature, week_start, level, count(*) AS n, n / sum(n) OVER (PARTITION BY feature, week_start) AS part
    FROM levels GROUP BY feature, week_start, level
),
compared AS (
    SELECT w.feature, w.week_start, level,
        coalesce(sum(n) FILTER (s.week_start IS NOT NULL), 0) AS n,
        coalesce(sum(part) FILTER (s.week_start IS NULL), 0) AS p,
        coalesce(sum(part) FILTER (s.week_start IS NOT NULL), 0) AS q
    FROM (SELECT DISTINCT feature, week_start FROM shares WHERE week_start IS NOT NULL) w
    JOIN shares s ON s.feature = w.feature AND coalesce(s.week_start, w.week_start) = w.week_start
    GROUP BY ALL
)
SELECT feature, week_start, sum(n)::BIGINT AS n_current, sum(abs(q - p)) / 2 AS total_variation,
    count(*) FILTER (p = 0) AS n_new_levels, coalesce(sum(q) FILTER (p = 0), 0) AS new_level_share
FROM compared GROUP BY ALL
"""


def drift_change_points(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = drift.DRIFT_NUMBERS,
    slack: float = SLACK,
    limit: float = ALARM_LIMIT,
) -> DataFrame:
    """Run CUSUM on the feed's daily feature levels to flag sustained shifts and estimate their start dates.

    ``slack`` and ``limit`` are in standard deviations of the history's daily levels. Resent payments are excluded.
    """
    history = load_history(spark, data_dir)
    new_payments = load_incoming(spark, data_dir).join(history, "event_id", "left_anti")
    return detect_change_points(
        drift.add_drift_numbers(history),
        drift.add_drift_numbers(new_payments),
        features,
        slack,
        limit,
    )


def _change_points_sql(incoming_filter: str) -> str:
    return f"""
WITH RECURSIVE {HISTORY_SQL}, {INCOMING_SQL},
daily AS (
    SELECT is_baseline, feature, activity_date, count(*) AS n_values,
        avg(sign(value) * ln(1 + abs(value))) AS daily_level
    FROM (
        SELECT received_time IS NULL AS is_baseline, transaction_time::DATE AS activity_date,
            unnest({list(drift.DRIFT_NUMBERS)}) AS feature,
            unnest([
                transaction_amount, available_cash, hour(transaction_time),
                transaction_amount / nullif(available_cash, 0)
            ]) AS value
        FROM (FROM history UNION ALL BY NAME FROM incoming ANTI JOIN history USING (event_id) WHERE {incoming_filter})
    )
    WHERE value IS NOT NULL GROUP BY ALL
),
usual AS (
    SELECT feature, avg(daily_level) AS mean, stddev_samp(daily_level) AS deviation
    FROM daily WHERE is_baseline GROUP BY feature
),
days AS MATERIALIZED (
    SELECT *, CASE WHEN deviation >= 1e-9 THEN (daily_level - mean) / deviation END AS z,
        row_number() OVER (PARTITION BY feature ORDER BY activity_date) AS step
    FROM daily LEFT JOIN usual USING (feature) WHERE NOT is_baseline
),
sums AS (
    SELECT feature, 0::BIGINT AS step, 0::DOUBLE AS up, 0::DOUBLE AS down,
        NULL::DATE AS up_since, NULL::DATE AS down_since
    FROM days WHERE step = 1
    UNION ALL
    SELECT days.feature, days.step, greatest(0, up + z - 0.5), greatest(0, down - z - 0.5),
        CASE WHEN up > 0 THEN up_since ELSE activity_date END, CASE WHEN down > 0 THEN down_since ELSE activity_date END
    FROM sums JOIN days ON days.feature = sums.feature AND days.step = sums.step + 1
)
SELECT feature, activity_date, n_values, daily_level, up + 0 * z AS cusum_up, down + 0 * z AS cusum_down,
    greatest(up, down) > 8 AS is_alarm,
    CASE WHEN is_alarm THEN CASE WHEN up >= down THEN up_since ELSE down_since END END AS change_date
FROM days JOIN sums USING (feature, step)
"""


DRIFT_CHANGE_POINTS_SQL = _change_points_sql("true")


def stream_change_points(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: Sequence[str] = drift.DRIFT_NUMBERS,
    slack: float = SLACK,
    limit: float = ALARM_LIMIT,
    n_deliveries: int = N_DELIVERIES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Detect sustained shifts in the streaming feed, emitting each day's alarm once that day is complete.

    Like :func:`drift_change_points`, but excludes payments that arrive more than a day late. Appends to
    ``drift_alarms`` exactly once. Returns all days so far; ``is_settled`` marks those whose results are final.
    """
    store = Store(spark, output_dir)
    seed_baseline(store, load_history(spark, data_dir), features)
    start_query = partial(
        start_change_points,
        store=store,
        slack=slack,
        limit=limit,
        state_partitions=state_partitions,
    )
    replay(store, data_dir, ["incoming_transactions"], start_query, n_deliveries)
    return store.read("daily_sums")


_ON_TIME_SQL = "received_time <= transaction_time + INTERVAL 24 HOURS"

STREAM_CHANGE_POINTS_SQL = f"""
SELECT *, activity_date < (
    SELECT (max(received_time) - INTERVAL 48 HOURS)::DATE FROM incoming_transactions WHERE {_ON_TIME_SQL}
) AS is_settled
FROM ({_change_points_sql(_ON_TIME_SQL)})
"""
