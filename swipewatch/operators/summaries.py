"""Fraud rate and loss summaries of deduplicated, labelled transactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    row_number,
    struct,
    trunc,
    try_divide,
    when,
)

from swipewatch.functions.arithmetic import ratio_or_zero, sum_or_zero
from swipewatch.functions.clock import utc_date, utc_period_start
from swipewatch.functions.metrics import (
    fraud_amount,
    fraud_counts,
    fraud_rate,
    is_fraud,
)
from swipewatch.operators.evaluation import FRAUD_COST_MULTIPLIER
from swipewatch.sources.scratch import materialize


def _total_amount() -> Column:
    return sum_or_zero("transaction_amount").alias("total_amount")


def overview(labelled_df: DataFrame) -> DataFrame:
    """Return one row with the class counts, fraud rate, total amount, fraud amount and time range."""
    totals_df = labelled_df.agg(
        *fraud_counts(),
        _total_amount(),
        fraud_amount(),
        F.min("transaction_time").alias("first_time"),
        F.max("transaction_time").alias("last_time"),
    )
    return totals_df.select(
        "n_transactions",
        (col("n_transactions") - col("n_frauds")).alias("n_legitimate"),
        "n_frauds",
        fraud_rate().alias("fraud_rate"),
        "total_amount",
        "fraud_amount",
        "first_time",
        "last_time",
    )


def class_breakdown(
    labelled_df: DataFrame, cost_multiplier: float = FRAUD_COST_MULTIPLIER
) -> DataFrame:
    """Return the count, share, amount and fraud cost of each class, including empty classes."""

    def summarize_class(label: int) -> Column:
        in_class = col("is_fraud") == label
        amount = sum_or_zero("transaction_amount", in_class)
        return struct(
            lit(label).alias("is_fraud"),
            count_if(in_class).alias("n_transactions"),
            ratio_or_zero(count_if(in_class), count("*")).alias("share"),
            amount.alias("total_amount"),
            (cost_multiplier * amount if label else lit(0.0)).alias("fraud_cost"),
        )

    return labelled_df.agg(
        array(summarize_class(0), summarize_class(1)).alias("classes")
    ).select(inline("classes"))


def aggregate_fraud_loss(labelled_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate counts, fraud rate and fraud amount by ``keys``."""
    totals_df = labelled_df.groupBy(*keys).agg(*fraud_counts(), fraud_amount())
    return totals_df.select(
        *totals_df.columns[:-1], fraud_rate().alias("fraud_rate"), "fraud_amount"
    )


def compute_fraud_lift(labelled_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature value's fraud rate and ``lift``, the ratio of that rate to the overall rate."""
    string_columns = [
        coalesce(col(name).cast("string"), lit("(null)")).alias(name)
        for name in features
    ]
    unpivoted_df = labelled_df.select("is_fraud", *string_columns).unpivot(
        "is_fraud", None, "feature", "feature_value"
    )
    counts_df = materialize(
        unpivoted_df.groupBy("feature", "feature_value").agg(*fraud_counts())
    )
    overall_rate = counts_df.agg(
        try_divide(F.sum("n_frauds"), F.sum("n_transactions"))
    ).scalar()
    return counts_df.withColumns(
        {"fraud_rate": fraud_rate(), "lift": try_divide(fraud_rate(), overall_rate)}
    )


def rank_merchants_by_fraud(labelled_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` merchants per UTC month by fraud amount rounded to cents. Ties go to the lowest ID."""
    month = utc_period_start("transaction_time", "month").alias("month_start")
    n_victims = count_distinct(when(is_fraud(), col("account_number"))).alias(
        "n_victims"
    )
    totals_df = labelled_df.groupBy(month, "merchant_id").agg(
        *fraud_counts(), n_victims, fraud_amount()
    )
    # Spark also applies the rank limit before the shuffle, so no single task receives a whole month.
    loss_window = Window.partitionBy("month_start").orderBy(
        F.round("fraud_amount", 2).desc(), "merchant_id"
    )
    return (
        totals_df.where(col("n_frauds") > 0)
        .withColumn("loss_rank", row_number().over(loss_window))
        .where(col("loss_rank") <= top_n)
        .select(
            "month_start",
            "loss_rank",
            *totals_df.columns[1:],
            fraud_rate().alias("risk_score"),
        )
    )


def entity_totals(labelled_df: DataFrame) -> DataFrame:
    """Aggregate counts and amounts per account, per merchant and overall, for each UTC day and month."""
    entities_df = labelled_df.select(
        utc_date("transaction_time").alias("period_start"),
        "is_fraud",
        "transaction_amount",
        col("account_number").alias("account"),
        col("merchant_id").alias("merchant"),
        lit("all").alias("all"),
    ).unpivot(
        ["period_start", "is_fraud", "transaction_amount"],
        None,
        "entity_type",
        "entity_id",
    )
    entity_keys = ["entity_type", "entity_id"]
    daily_df = entities_df.groupBy(
        *entity_keys, lit("day").alias("grain"), "period_start"
    ).agg(*fraud_counts(), _total_amount(), fraud_amount())
    month = trunc("period_start", "month").alias("period_start")
    monthly_df = daily_df.groupBy(*entity_keys, lit("month").alias("grain"), month).agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_transactions", "n_frauds", "total_amount", "fraud_amount")
        )
    )
    return daily_df.unionByName(monthly_df)
