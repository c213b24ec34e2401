"""Jobs that derive features from the payment history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from swipewatch.operators import behaviour
from swipewatch.operators.features import FeatureBlock, add_all_features
from swipewatch.plans.inputs import FEATURED_SQL, HISTORY_SQL, load_history
from swipewatch.plans.preparation import prepare_transactions
from swipewatch.sources.csv_files import read_csv, write_csv
from swipewatch.sources.scratch import resolve_output_folder
from swipewatch.sources.store import Store
from swipewatch.sources.tables import read_table

_INPUT_COLUMNS = ("transaction_time", "transaction_amount")


def export_features(
    spark: SparkSession,
    store_dir: str,
    extra_blocks: Sequence[FeatureBlock] = (),
    compression: str = "gzip",
) -> DataFrame:
    """Add all features to the store's ``prepared_transactions`` table and export the result to the store as CSV.

    The export is saved as ``features``, then read back and returned. The raw CSV is several times the size of
    the history, so the files are compressed unless ``compression`` is ``none``.
    """
    store = Store(spark, store_dir)
    features_df = add_all_features(store.read("prepared_transactions"), extra_blocks)
    with store.change() as change:
        change.export(
            "features", partial(write_csv, features_df, compression=compression)
        )
    return read_csv(spark, *store.folders("features"), features_df.schema)


def extract_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extra_blocks: Sequence[FeatureBlock] = (),
    compression: str = "gzip",
) -> DataFrame:
    """Prepare the history, add the time, amount, account and merchant features, and export them as CSV."""
    store_dir = resolve_output_folder(spark, output_dir)
    prepare_transactions(spark, data_dir, store_dir)
    return export_features(spark, store_dir, extra_blocks, compression)


EXTRACT_FEATURES_SQL = f"WITH {FEATURED_SQL} SELECT * FROM featured"


def weekday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the UTC minute of day, day of week and weekend flag for each transaction."""
    features_df = behaviour.add_weekday_features(load_history(spark, data_dir))
    return features_df.select("event_id", "minute_of_day", "day_of_week", "is_weekend")


WEEKDAY_FEATURES_SQL = f"""
WITH {HISTORY_SQL}
SELECT event_id, (60 * hour(transaction_time) + minute(transaction_time))::INT AS minute_of_day,
    (isodow(transaction_time) - 1)::INT AS day_of_week, isodow(transaction_time) > 5 AS is_weekend
FROM history
"""


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature crosses of account with merchant, MCC with entry mode, and amount with available cash."""
    features_df = behaviour.add_interactions(load_history(spark, data_dir))
    return features_df.select(
        "event_id",
        "account_merchant",
        "mcc_entry_mode",
        "amount_times_cash",
        "pair_share",
    )


INTERACTION_FEATURES_SQL = f"""
WITH {HISTORY_SQL}
SELECT event_id, account_number || '|' || merchant_id AS account_merchant,
    mcc || '|' || pos_entry_mode AS mcc_entry_mode, transaction_amount * available_cash AS amount_times_cash,
    count(*) OVER (PARTITION BY account_number, merchant_id) / count(*) OVER (PARTITION BY account_number)
        AS pair_share
FROM history
"""


def _load_payments(
    spark: SparkSession, data_dir: str, key: str = "account_number"
) -> DataFrame:
    return load_history(spark, data_dir).select("event_id", key, *_INPUT_COLUMNS)


def account_velocity(
    spark: SparkSession, data_dir: str, hours: float = 24
) -> DataFrame:
    """Compute the account's payment count and mean amount over the trailing ``hours`` for each transaction."""
    payments_df = _load_payments(spark, data_dir)
    return behaviour.add_velocity(
        payments_df, "account_number", timedelta(hours=hours)
    ).drop(*_INPUT_COLUMNS)


_TRAILING_24H_SQL = "ORDER BY epoch_us(transaction_time) RANGE BETWEEN 86400000000 PRECEDING AND CURRENT ROW"

ACCOUNT_VELOCITY_SQL = f"""
WITH {HISTORY_SQL}
SELECT event_id, account_number,
    count(*) OVER recent AS count_24h, avg(transaction_amount) OVER recent AS mean_amount_24h
FROM history WINDOW recent AS (PARTITION BY account_number {_TRAILING_24H_SQL})
"""


def merchant_velocity(
    spark: SparkSession, data_dir: str, hours: float = 24
) -> DataFrame:
    """Compute the merchant's payment count and mean amount over the trailing ``hours`` for each transaction."""
    payments_df = _load_payments(spark, data_dir, "merchant_id")
    return behaviour.add_velocity(
        payments_df, "merchant_id", timedelta(hours=hours)
    ).drop(*_INPUT_COLUMNS)


MERCHANT_VELOCITY_SQL = f"""
WITH {HISTORY_SQL}
SELECT event_id, merchant_id,
    count(*) OVER recent AS count_24h, avg(transaction_amount) OVER recent AS mean_amount_24h
FROM history WINDOW recent AS (PARTITION BY merchant_id {_TRAILING_24H_SQL})
"""


def account_distinct_merchants(
    spark: SparkSession, data_dir: str, hours: float = 24
) -> DataFrame:
    """Count the distinct merchants the account paid over the trailing ``hours`` for each transaction."""
    return behaviour.recent_merchant_counts(
        load_history(spark, data_dir), timedelta(hours=hours)
    )


ACCOUNT_DISTINCT_MERCHANTS_SQL = f"""
WITH {HISTORY_SQL}
SELECT event_id, account_number,
    count(DISTINCT merchant_id) OVER (PARTITION BY account_number {_TRAILING_24H_SQL}) AS distinct_merchants_24h
FROM history
"""


def moving_amount_std(
    spark: SparkSession, data_dir: str, hours: float = 24
) -> DataFrame:
    """Compute the standard deviation of the account's amounts over the trailing ``hours`` for each transaction."""
    return behaviour.add_amount_volatility(
        _load_payments(spark, data_dir), timedelta(hours=hours)
    ).drop(*_INPUT_COLUMNS)


MOVING_AMOUNT_STD_SQL = f"""
WITH {HISTORY_SQL}
SELECT event_id, account_number,
    coalesce(list_stddev_samp(list(transaction_amount) OVER (PARTITION BY account_number {_TRAILING_24H_SQL})), 0)
        AS std_amount_24h
FROM history
"""


def moving_frequency(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Compute the moving average of each account's daily transaction count."""
    return behaviour.compute_daily_frequency(load_history(spark, data_dir), days)


MOVING_FREQUENCY_SQL = f"""
WITH {HISTORY_SQL},
daily AS (
    SELECT account_number, transaction_time::DATE AS activity_date, count(*) AS n_transactions
    FROM history GROUP BY ALL
)
SELECT daily.*, sum(recent.n_transactions) / 7 AS moving_avg_7d
FROM daily JOIN daily recent ON recent.account_number = daily.account_number
    AND recent.activity_date BETWEEN daily.activity_date - 6 AND daily.activity_date
GROUP BY ALL
"""


def point_in_time_account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account statistics for each transaction from prior payments only, to avoid data leakage."""
    return behaviour.add_prior_account_statistics(_load_payments(spark, data_dir)).drop(
        *_INPUT_COLUMNS
    )


POINT_IN_TIME_ACCOUNT_FEATURES_SQL = f"""
WITH {HISTORY_SQL}
SELECT event_id, account_number, count(*) OVER past AS prior_count,
    avg(transaction_amount) OVER past AS prior_mean_amount,
    max(transaction_amount) OVER past AS prior_max_amount,
    coalesce(stddev_samp(transaction_amount) OVER past, 0) AS prior_std_amount
FROM history
WINDOW past AS (
    PARTITION BY account_number ORDER BY transaction_time, event_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
"""


def travel_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distance between an account's consecutive payments, and its moving average, from ZIP centroids."""
    return behaviour.compute_travel_distances(
        load_history(spark, data_dir), read_table(spark, data_dir, "zip_centroids")
    )


TRAVEL_DISTANCE_SQL = f"""
WITH {HISTORY_SQL},
addressed AS (
    SELECT *, merchant_country AS country,
        last_value(merchant_zip IGNORE NULLS)
            OVER (PARTITION BY merchant_id ORDER BY transaction_time, event_id) AS zip
    FROM history
),
hops AS (
    SELECT event_id, account_number, transaction_time, latitude + longitude IS NOT NULL AS is_located,
        2 * 6371 * asin(sqrt(
            sin(radians(latitude - lag(latitude) OVER timeline) / 2) ^ 2
            + cos(radians(latitude)) * cos(radians(lag(latitude) OVER timeline))
                * sin(radians(longitude - lag(longitude) OVER timeline) / 2) ^ 2
        )) AS distance_km
    FROM addressed LEFT JOIN zip_centroids USING (zip, country)
    WINDOW timeline AS (PARTITION BY account_number ORDER BY transaction_time, event_id)
)
SELECT event_id, account_number, is_located, distance_km,
    avg(distance_km) OVER (PARTITION BY account_number ORDER BY transaction_time, event_id ROWS 4 PRECEDING)
        AS moving_avg_km
FROM hops
"""
