"""Data quality checks and reporting delay metrics for fraud labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from swipewatch.functions.clock import (
    MICROS_PER_DAY,
    micros_between,
    minutes_between,
    utc_period_start,
)
from swipewatch.functions.metrics import fraud_counts, is_fraud
from swipewatch.operators.skew import Groups
from swipewatch.operators.windows import Sum, add_running_aggregates
from swipewatch.sources.scratch import materialize

MATURITY_HORIZONS = (1, 7, 30, 90)
# Summing larger amounts could overflow the decimal type.
_MAX_EXACT_AMOUNT = 1e15


def audit_reports(reports: DataFrame, *transaction_tables: DataFrame) -> DataFrame:
    """Summarise and validate the fraud reports for each reported event.

    ``transaction_time`` comes from the first table that has one for the event. ``status`` is the first match
    among ``orphan``, ``no_time``, ``before_transaction`` and ``ok``.
    """
    summary = reports.groupBy("event_id").agg(
        count("*").alias("n_reports"),
        count_distinct("reported_time").alias("n_times"),
        F.min("reported_time").alias("first_reported"),
        F.max("reported_time").alias("last_reported"),
    )
    audit = summary.withColumn("transaction_time", lit(None).cast("timestamp"))
    for table in transaction_tables:
        transaction_times = table.groupBy("event_id").agg(
            F.min("transaction_time").alias("_time")
        )
        audit = audit.join(transaction_times, "event_id", "left").select(
            *summary.columns,
            coalesce("transaction_time", "_time").alias("transaction_time"),
        )
    status = (
        when(col("transaction_time").isNull(), "orphan")
        .when(col("n_times") == 0, "no_time")
        .when(col("first_reported") < col("transaction_time"), "before_transaction")
        .otherwise("ok")
    )
    return audit.withColumn("status", status)


def compute_reporting_delays(labelled: DataFrame) -> DataFrame:
    """Return each fraud's reporting delay in minutes and the further fraud on its account during that delay.

    To avoid a self-join, the account's running total at transaction time is subtracted from its running total
    at report time. Totals use decimals so that the subtraction is exact; amounts that could overflow them
    are summed separately.
    """
    frauds = materialize(
        labelled.where(is_fraud()).select(
            "event_id",
            "account_number",
            "transaction_time",
            "reported_time",
            "transaction_amount",
        )
    )
    sign = col("_sign")
    is_transaction = col("_sign") == -1
    amount = col("transaction_amount")
    may_overflow = F.abs(amount) > _MAX_EXACT_AMOUNT
    endpoints = frauds.withColumn("_sign", explode(lit([-1, 1]))).withColumn(
        "_at", greatest("transaction_time", when(~is_transaction, col("reported_time")))
    )
    running_totals = add_running_aggregates(
        endpoints,
        Groups.of(endpoints, "account_number"),
        ["_at"],
        _frauds=Sum(is_transaction.cast("int")),
        _amount=Sum(
            when(is_transaction & ~may_overflow, amount.cast("decimal(38, 12)"))
        ),
        _huge=Sum(when(is_transaction & may_overflow, amount)),
    )
    signed_amount = when(is_transaction, -col("_amount")).otherwise(col("_amount"))
    delay = minutes_between("transaction_time", "reported_time").alias("delay_minutes")
    return running_totals.groupBy(
        "event_id", "account_number", "transaction_time", "reported_time", delay
    ).agg(
        F.sum(sign * col("_frauds")).alias("frauds_meanwhile"),
        (F.sum(signed_amount).cast("double") + F.sum(sign * col("_huge"))).alias(
            "amount_meanwhile"
        ),
    )


def maturity_by_month(
    labelled: DataFrame, horizons: Sequence[int] = MATURITY_HORIZONS
) -> DataFrame:
    """Return the fraction of each UTC month's frauds reported within each horizon, given in days."""
    delay = micros_between("transaction_time", "reported_time")
    reported_counts = [
        struct(
            lit(days).alias("horizon_days"),
            count_if(delay <= days * MICROS_PER_DAY).alias("n_reported"),
        )
        for days in horizons
    ]
    reported_share = try_divide("n_reported", "n_frauds").alias("reported_share")
    return (
        labelled.groupBy(
            utc_period_start("transaction_time", "month").alias("month_start")
        )
        .agg(*fraud_counts(), array(*reported_counts).alias("_horizons"))
        .select("*", inline("_horizons"))
        .select(
            "month_start",
            "horizon_days",
            "n_transactions",
            "n_frauds",
            "n_reported",
            reported_share,
        )
    )
