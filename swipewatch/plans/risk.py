"""Jobs that score merchants, zips and countries by their fraud rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from swipewatch.operators.cleaning import enrich_transactions
from swipewatch.operators.risk import (
    RISK_KEYS,
    add_out_of_fold_risk_scores,
    add_risk_scores,
    fit_risk_scores,
    compute_point_in_time_risk,
)
from swipewatch.operators.splits import N_FOLDS, add_folds, chronological_split
from swipewatch.plans.inputs import (
    FOLD_SQL,
    PREPARED_SQL,
    TIME_SPLIT_SQL,
    load_labelled,
)
from swipewatch.schema import TIME_ORDER
from swipewatch.sources.scratch import materialize
from swipewatch.sources.store import Store


def precalc_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keys: Sequence[str] = tuple(RISK_KEYS),
) -> DataFrame:
    """Compute the fraud rate of every merchant, zip and country over the whole history.

    Saves ``risk_scores``, the lookup table used by :func:`swipewatch.operators.risk.add_risk_scores`.
    """
    prepared = enrich_transactions(load_labelled(spark, data_dir))
    return Store(spark, output_dir).save("risk_scores", fit_risk_scores(prepared, keys))


PRECALC_RISK_SCORES_SQL = f"""
WITH {PREPARED_SQL}
SELECT risk_key, key_value, count(*) AS n_transactions, count(reported_time) AS n_frauds,
    avg(is_fraud) AS risk_score
FROM prepared UNPIVOT (key_value FOR risk_key IN (merchant_id, merchant_zip_imputed, merchant_country))
GROUP BY ALL
"""


def _load_history_with_risk_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = enrich_transactions(load_labelled(spark, data_dir))
    return materialize(
        prepared.select(*TIME_ORDER, "reported_time", "is_fraud", *RISK_KEYS)
    )


def apply_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit risk scores on the earliest 95% of the history and apply them to all transactions."""
    split_df = chronological_split(_load_history_with_risk_keys(spark, data_dir))
    scores = materialize(fit_risk_scores(split_df.where(col("split") == "dev")))
    return add_risk_scores(split_df, scores).select(
        "event_id", "split", *RISK_KEYS.values()
    )


_DEV_FRAUD_RATE_SQL = "avg(is_fraud) FILTER (split = 'dev')"

APPLY_RISK_SCORES_SQL = f"""
WITH {PREPARED_SQL}
SELECT event_id, split,
    coalesce({_DEV_FRAUD_RATE_SQL} OVER (PARTITION BY merchant_id), 0) AS merchant_risk_score,
    coalesce({_DEV_FRAUD_RATE_SQL} OVER (PARTITION BY merchant_zip_imputed), 0) AS zip_code_risk_score,
    coalesce({_DEV_FRAUD_RATE_SQL} OVER (PARTITION BY merchant_country), 0) AS country_risk_score
FROM (SELECT *, {TIME_SPLIT_SQL} AS split FROM prepared)
"""


def out_of_fold_risk_scores(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Compute each transaction's risk scores from the other cross-validation folds to avoid target leakage."""
    scored = add_out_of_fold_risk_scores(
        add_folds(_load_history_with_risk_keys(spark, data_dir), n_folds)
    )
    return scored.select("event_id", "fold", *RISK_KEYS.values())


_OUT_OF_FOLD_FRAME_SQL = "ORDER BY fold RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP"

OUT_OF_FOLD_RISK_SCORES_SQL = f"""
WITH {PREPARED_SQL}
SELECT event_id, fold,
    coalesce(avg(is_fraud) OVER (PARTITION BY merchant_id {_OUT_OF_FOLD_FRAME_SQL}), 0) AS merchant_risk_score,
    coalesce(avg(is_fraud) OVER (PARTITION BY merchant_zip_imputed {_OUT_OF_FOLD_FRAME_SQL}), 0) AS zip_code_risk_score,
    coalesce(avg(is_fraud) OVER (PARTITION BY merchant_country {_OUT_OF_FOLD_FRAME_SQL}), 0) AS country_risk_score
FROM (SELECT *, {FOLD_SQL} AS fold FROM prepared)
"""


def point_in_time_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk scores as of each transaction's timestamp, accounting for fraud reporting delays."""
    return compute_point_in_time_risk(
        _load_history_with_risk_keys(spark, data_dir)
    ).select(
        "event_id",
        col("merchant_id_prior_count").alias("merchant_prior_count"),
        col("merchant_id_known_frauds").alias("merchant_known_frauds"),
        *RISK_KEYS.values(),
    )


POINT_IN_TIME_RISK_SCORES_SQL = f"""
WITH {PREPARED_SQL},
keyed AS (
    SELECT event_id, transaction_time, reported_time, risk_key, key_value,
        rank() OVER (PARTITION BY risk_key, key_value ORDER BY transaction_time) - 1 AS n_prior
    FROM prepared UNPIVOT (key_value FOR risk_key IN (merchant_id, merchant_zip_imputed, merchant_country))
),
discoveries AS (
    SELECT risk_key, key_value, greatest(transaction_time, reported_time) AS known_at,
        count(*) OVER (PARTITION BY risk_key, key_value ORDER BY greatest(transaction_time, reported_time))
            AS n_known
    FROM keyed WHERE reported_time IS NOT NULL
),
known AS (
    SELECT k.*, coalesce(n_known, 0) AS n_frauds, coalesce(n_known / nullif(n_prior, 0), 0) AS score
    FROM keyed k ASOF LEFT JOIN discoveries d
        ON k.risk_key = d.risk_key AND k.key_value = d.key_value AND k.transaction_time > d.known_at
)
SELECT event_id,
    max(n_prior) FILTER (risk_key = 'merchant_id') AS merchant_prior_count,
    max(n_frauds) FILTER (risk_key = 'merchant_id') AS merchant_known_frauds,
    max(score) FILTER (risk_key = 'merchant_id') AS merchant_risk_score,
    max(score) FILTER (risk_key = 'merchant_zip_imputed') AS zip_code_risk_score,
    max(score) FILTER (risk_key = 'merchant_country') AS country_risk_score
FROM known GROUP BY event_id
"""
