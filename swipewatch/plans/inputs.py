"""Shared input loaders for jobs, with their SQL equivalents as common table expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from swipewatch.functions.payments import ENTRY_MODES
from swipewatch.model.blocks import add_feature_blocks
from swipewatch.model.preprocessing import DEFAULT_FEATURES, FeatureSet, ModelingTable
from swipewatch.operators.cleaning import (
    enrich_transactions,
    distinct_transactions,
    label_transactions,
)
from swipewatch.operators.evaluation import join_scores_to_labels
from swipewatch.operators.features import add_payment_features
from swipewatch.operators.skew import Sample
from swipewatch.operators.splits import chronological_split
from swipewatch.schema import PAIR_KEY, TIME_ORDER
from swipewatch.session import bounded_session, with_bounded_tasks
from swipewatch.sources.scratch import materialize, materialize_with_metrics
from swipewatch.sources.tables import read_table


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate the historical transactions."""
    return distinct_transactions(read_table(spark, data_dir, "card_transactions"))


def load_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate the incoming transactions that follow the history."""
    return distinct_transactions(read_table(spark, data_dir, "incoming_transactions"))


def load_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the historical transactions with their fraud labels."""
    return label_transactions(
        load_history(spark, data_dir), read_table(spark, data_dir, "fraud_reports")
    )


def load_centroids(
    spark: SparkSession, data_dir: str, features: FeatureSet
) -> DataFrame | None:
    """Load the zip centroids, or return ``None`` if the feature set has no distance block."""
    return (
        read_table(spark, data_dir, "zip_centroids")
        if "distance" in features.blocks
        else None
    )


def load_sampled(
    spark: SparkSession, data_dir: str, features: FeatureSet
) -> tuple[DataFrame, Sample]:
    """Return the prepared history with features that need no fitting, and a sample for partitioning and skew handling.

    Training makes several passes over the data, so the deduplicated, labelled rows are materialized once.
    Deduplication sorts full rows both before and after the shuffle, so the scan also needs bounded task sizes.
    """
    bounded_spark = bounded_session(
        spark, read_table(spark, data_dir, "card_transactions").count()
    )
    labelled, (n_rows,) = materialize_with_metrics(
        load_labelled(bounded_spark, data_dir), count("*"), spark=spark
    )
    sample = Sample.draw(
        labelled, n_rows, [*TIME_ORDER, *PAIR_KEY, "transaction_amount"]
    )
    prepared = enrich_transactions(labelled, sample.groups("merchant_id"))
    features_df = add_payment_features(prepared, sample.groups("account_number"))
    if features.blocks:
        centroids = load_centroids(spark, data_dir, features)
        features_df = materialize(with_bounded_tasks(features_df, n_rows), spark)
        features_df = materialize(
            with_bounded_tasks(
                add_feature_blocks(features_df, features.blocks, centroids), n_rows
            ),
            spark,
        )
    return features_df, sample


def load_featured(
    spark: SparkSession, data_dir: str, features: FeatureSet = DEFAULT_FEATURES
) -> DataFrame:
    """Return the feature DataFrame from :func:`load_sampled`, without the sample."""
    return load_sampled(spark, data_dir, features)[0]


def load_leak_free_table(
    spark: SparkSession, data_dir: str, features: FeatureSet = DEFAULT_FEATURES
) -> ModelingTable:
    """Build a chronologically split modeling table, fitting only on the ``dev`` rows to avoid leakage."""
    features_df, sample = load_sampled(spark, data_dir, features)
    split_df = chronological_split(features_df, sample=sample)
    return ModelingTable.build(
        split_df,
        features,
        col("split") == "dev",
        accounts=sample.groups("account_number"),
    )


def load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load scores from external services and join them to the labelled transactions."""
    return join_scores_to_labels(
        read_table(spark, data_dir, "scorer_log"), load_labelled(spark, data_dir)
    )


HISTORY_SQL = "history AS (SELECT DISTINCT * FROM card_transactions)"

INCOMING_SQL = "incoming AS (SELECT DISTINCT * FROM incoming_transactions)"

LABELLED_SQL = f"""{HISTORY_SQL},
labelled AS (
    SELECT history.*, reported_time, (reported_time IS NOT NULL)::INT AS is_fraud
    FROM history
    LEFT JOIN (SELECT event_id, min(reported_time) AS reported_time FROM fraud_reports GROUP BY 1)
        USING (event_id)
)"""

FILLED_ZIP_SQL = """coalesce(
    last_value(merchant_zip IGNORE NULLS) OVER (PARTITION BY merchant_id ORDER BY transaction_time, event_id),
    'missing_zip'
)"""

_ENTRY_MODE_CASES = " ".join(
    f"WHEN {code} THEN '{description}'" for code, description in ENTRY_MODES.items()
)

PREPARED_SQL = f"""{LABELLED_SQL},
prepared AS (
    SELECT *,
        CASE pos_entry_mode {_ENTRY_MODE_CASES} END AS pos_entry_mode_description,
        {FILLED_ZIP_SQL} AS merchant_zip_imputed
    FROM labelled
)"""

FEATURED_SQL = f"""{PREPARED_SQL},
featured AS (
    SELECT *,
        hour(transaction_time)::INT AS transaction_hour,
        day(transaction_time)::INT AS transaction_day,
        month(transaction_time)::INT AS transaction_month,
        coalesce((epoch_us(transaction_time) - epoch_us(lag(transaction_time) OVER timeline)) / 6e7, 0)
            AS time_since_last_transaction,
        transaction_amount / nullif(available_cash, 0) AS amount_to_available_cash_ratio,
        CASE WHEN transaction_amount <= 0 THEN 'low' WHEN transaction_amount <= 25 THEN 'medium'
            WHEN transaction_amount <= 75 THEN 'high' WHEN transaction_amount <= 150 THEN 'very_high'
            WHEN transaction_amount <= 999999999 THEN 'extreme' END AS amount_binned,
        count(*) OVER account AS transactions_per_account,
        avg(transaction_amount) OVER account AS average_transaction_amount_per_account,
        coalesce(stddev_samp(transaction_amount) OVER account, 0) AS std_transaction_amount_per_account,
        coalesce(transaction_amount - median(transaction_amount) FILTER (is_fraud = 0) OVER account, 0)
            AS amount_deviation_from_account_avg,
        row_number() OVER (PARTITION BY account_number, merchant_id ORDER BY transaction_time, event_id) = 1
            AS is_new_merchant,
        substr(merchant_zip_imputed, 1, 3) || merchant_country AS merchant_zip3_country
    FROM prepared
    WINDOW account AS (PARTITION BY account_number),
        timeline AS (PARTITION BY account_number ORDER BY transaction_time, event_id)
)"""

TIME_SPLIT_SQL = """CASE
    WHEN row_number() OVER (ORDER BY transaction_time, event_id) <= 19 * count(*) OVER () // 20 THEN 'dev'
    ELSE 'test'
END"""

FOLD_SQL = "(ntile(5) OVER (PARTITION BY is_fraud ORDER BY transaction_time, event_id) - 1)::INT"

LABELLED_SCORES_SQL = f"""{LABELLED_SQL},
judged AS (
    SELECT labelled.*, scorer, score, score > 0.5 AS flagged, is_fraud = 1 AS fraud
    FROM (SELECT DISTINCT * FROM scorer_log WHERE score IS NOT NULL) JOIN labelled USING (event_id)
)"""


def arrivals_sql(time_col: str) -> str:
    """Build CTEs adding order-dependent features to new payments, which sort after the history, by ``time_col``."""
    return f"""{INCOMING_SQL},
everything AS (
    SELECT *, false AS is_new, transaction_time AS clock FROM history
    UNION ALL BY NAME
    SELECT *, true AS is_new, {time_col} AS clock FROM incoming ANTI JOIN history USING (event_id)
),
arrivals AS (
    SELECT *,
        coalesce(
            last_value(merchant_zip IGNORE NULLS) OVER (PARTITION BY merchant_id ORDER BY is_new, clock, event_id),
            'missing_zip'
        ) AS merchant_zip_imputed,
        greatest(0, (epoch_us(transaction_time) - epoch_us(max(transaction_time) OVER earlier)) / 6e7)
            AS time_since_last_transaction,
        row_number() OVER (PARTITION BY account_number, merchant_id ORDER BY is_new, clock, event_id) = 1
            AS is_new_merchant
    FROM everything
    WINDOW earlier AS (
        PARTITION BY account_number ORDER BY is_new, clock, event_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    QUALIFY is_new
)"""
