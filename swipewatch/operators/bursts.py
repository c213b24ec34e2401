"""Sessionization of an account's payments into bursts separated by idle gaps."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, when

from swipewatch.functions.arithmetic import sum_or_zero
from swipewatch.functions.clock import to_micros, micros_between
from swipewatch.functions.metrics import fraud_counts, is_fraud
from swipewatch.operators.skew import Groups, apply_with_skew_isolation
from swipewatch.operators.windows import Frame, Max, Sum, add_running_aggregates
from swipewatch.schema import PAIR_KEY, TIME_ORDER
from swipewatch.session import task_count
from swipewatch.sources.scratch import materialize

IDLE_MINUTES = 30.0


def add_burst_numbers(
    df: DataFrame,
    idle_gap: timedelta,
    key: str = "account_number",
    until: str = "transaction_time",
) -> DataFrame:
    """Add ``burst_no``, which starts at 1 per key and increments after each gap longer than ``idle_gap``.

    Spark's session windows process each key in a single task. Here both steps are running aggregates, so a hot key
    is spread across tasks even if it has no gaps. A row may represent several payments, in which case the ``until``
    column holds the timestamp of the last one.
    """
    if idle_gap < timedelta(0):
        raise ValueError(f"an idle gap cannot be negative, got {idle_gap}")

    def sessionize(subset_df: DataFrame, groups: Groups) -> DataFrame:
        if groups.n_rows and not groups.heavy:
            # Partition by row count: Spark would size tasks by compressed bytes, but the burst aggregation holds
            # an entry for nearly every payment.
            subset_df = subset_df.repartition(
                task_count(subset_df.sparkSession, groups.n_rows), key
            )
        lagged_df = add_running_aggregates(
            subset_df, groups, TIME_ORDER, _previous=Max(until, Frame.BEFORE)
        )
        is_burst_start = when(
            micros_between("_previous", "transaction_time") <= to_micros(idle_gap), 0
        ).otherwise(1)
        lagged_df = materialize(lagged_df) if groups.heavy else lagged_df
        return add_running_aggregates(
            lagged_df, groups, TIME_ORDER, burst_no=Sum(is_burst_start)
        ).drop("_previous")

    return apply_with_skew_isolation(df, Groups.of(df, key), sessionize)


def summarise_bursts(labelled_df: DataFrame, idle_gap: timedelta) -> DataFrame:
    """Aggregate by account and burst: start and end times, payment, fraud and merchant counts, and amount totals."""
    payments_df = labelled_df.select(
        *TIME_ORDER, *PAIR_KEY, "transaction_amount", "is_fraud"
    )
    amount_col = "transaction_amount"
    return (
        add_burst_numbers(payments_df, idle_gap)
        .groupBy("account_number", "burst_no")
        .agg(
            F.min("transaction_time").alias("start_time"),
            F.max("transaction_time").alias("end_time"),
            *fraud_counts(),
            count_distinct("merchant_id").alias("n_merchants"),
            sum_or_zero(amount_col).alias("total_amount"),
            sum_or_zero(amount_col, is_fraud()).alias("fraud_amount"),
        )
    )
