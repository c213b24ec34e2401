"""Jobs that split the history for training and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from swipewatch.functions.draws import SEED
from swipewatch.operators import splits
from swipewatch.plans.inputs import (
    FOLD_SQL,
    HISTORY_SQL,
    LABELLED_SQL,
    TIME_SPLIT_SQL,
    load_history,
    load_labelled,
)
from swipewatch.sources.scratch import materialize


def split_chronological(
    spark: SparkSession, data_dir: str, dev_share: float = splits.DEV_SHARE
) -> DataFrame:
    """Rank all transactions by time and hold out the latest as the test set."""
    ranked = splits.add_time_rank(
        load_history(spark, data_dir).select("event_id", "transaction_time")
    )
    return ranked.withColumn(
        "split", when(splits.in_earliest(dev_share), "dev").otherwise("test")
    ).drop("n_ranked")


SPLIT_CHRONOLOGICAL_SQL = f"""
WITH {HISTORY_SQL}
SELECT event_id, transaction_time, row_number() OVER (ORDER BY transaction_time, event_id) AS time_rank,
    {TIME_SPLIT_SQL} AS split
FROM history
"""


def split_recent_holdout(
    spark: SparkSession,
    data_dir: str,
    test_share: float = splits.TEST_SHARE,
    pool_start: float = splits.POOL_START,
    seed: int = SEED,
) -> DataFrame:
    """Sample a reproducible holdout set of exact size from the more recent transactions."""
    transactions = materialize(
        load_history(spark, data_dir).select("event_id", "transaction_time")
    )
    return splits.recent_holdout_split(transactions, test_share, pool_start, seed).drop(
        "transaction_time"
    )


def split_stratified(
    spark: SparkSession,
    data_dir: str,
    validation_share: float = splits.VALIDATION_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Sample a reproducible validation set of exact size, stratified by fraud label."""
    labelled = materialize(
        load_labelled(spark, data_dir).select("event_id", "is_fraud")
    )
    return splits.stratified_split(labelled, validation_share, seed)


def stratified_folds(
    spark: SparkSession, data_dir: str, n_folds: int = splits.N_FOLDS
) -> DataFrame:
    """Split the history into time-ordered cross-validation folds, stratified by fraud label."""
    labelled = materialize(
        load_labelled(spark, data_dir).select(
            "event_id", "is_fraud", "transaction_time"
        )
    )
    return splits.add_folds(labelled, n_folds).drop("transaction_time")


STRATIFIED_FOLDS_SQL = (
    f"WITH {LABELLED_SQL} SELECT event_id, is_fraud, {FOLD_SQL} AS fold FROM labelled"
)
