"""Mergeable sketches stored per period, so long date ranges can be aggregated without rescanning the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    sequence,
    stack,
    substring,
    xxhash64,
)

from swipewatch.functions.arithmetic import floor_div, sum_or_zero
from swipewatch.functions.clock import utc_date
from swipewatch.functions.metrics import is_fraud
from swipewatch.operators.evaluation import area_under_roc
from swipewatch.operators.quantiles import SKETCH_ACCURACY

# 2**13 registers give a standard error of about 1.2%; counts are nearly exact at low cardinality.
HLL_REGISTER_BITS = 13
SCORE_POINTS = 128


def monthly_counterparty_sketches(df: DataFrame) -> DataFrame:
    """Return the transaction count and a counterparty HyperLogLog sketch per account or merchant and UTC month."""
    # Hash the ids first, because the sketch would otherwise ignore empty strings.
    entity_pairs = stack(
        lit(2),
        *(lit("account"), "account_number", xxhash64("merchant_id")),
        *(lit("merchant"), "merchant_id", xxhash64("account_number")),
    )
    month = substring(utc_date("transaction_time").cast("string"), 1, 7)
    counterparties = df.select(
        entity_pairs.alias("entity_type", "entity_id", "counterparty"),
        month.alias("period"),
    )
    return counterparties.groupBy("entity_type", "entity_id", "period").agg(
        count("*").alias("n_transactions"),
        hll_sketch_agg("counterparty", HLL_REGISTER_BITS).alias("sketch"),
    )


def estimate_distinct_counterparties(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct counterparties for each month, and across all months as period ``all``."""
    merged_sketches = monthly_sketches.groupBy(
        "entity_type", "entity_id", lit("all").alias("period")
    ).agg(
        F.sum("n_transactions").alias("n_transactions"),
        hll_union_agg("sketch").alias("sketch"),
    )
    estimate = least(hll_sketch_estimate("sketch"), "n_transactions")
    return (
        monthly_sketches.unionByName(merged_sketches)
        .withColumn("approx_distinct", estimate)
        .drop("sketch")
    )


def daily_score_sketches(scored: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return the row count and ``SCORE_POINTS`` evenly spaced score quantiles per group, UTC day and class.

    Unlike fixed bins, quantiles adapt to the score distribution. For any data, the error is at most about
    ``1 / (2 * SCORE_POINTS)`` for a class's distribution, and therefore about ``1 / SCORE_POINTS`` for the AUC.
    """
    midpoints = expr(
        f"array({', '.join(f'{(point + 0.5) / SCORE_POINTS}D' for point in range(SCORE_POINTS))})"
    )
    return scored.groupBy(
        *group_by, utc_date("transaction_time").alias("day"), "is_fraud"
    ).agg(
        count("*").alias("n_rows"),
        percentile_approx("fraud_score", midpoints, SKETCH_ACCURACY).alias("scores"),
    )


def trailing_auc(
    daily_sketches: DataFrame, group_by: Sequence[str] = (), days: int = 30
) -> DataFrame:
    """Return class sizes and estimated ROC AUC over a trailing window of ``days`` for each day in the sketches."""
    if days < 1:
        raise ValueError(f"a trailing window needs at least one day, got {days}")
    keys = [*group_by, "window_end"]
    active_days = daily_sketches.select(*group_by, col("day").alias("window_end"))
    windowed = daily_sketches.withColumn(
        "window_end", explode(sequence("day", date_add("day", days - 1)))
    )
    # Each quantile is weighted by its day's row count, so all totals are inflated by a factor of SCORE_POINTS.
    histogram = (
        windowed.join(active_days, keys, "left_semi")
        .repartition(*keys)
        .withColumn("score", explode("scores"))
        .groupBy(*keys, "score")
        .agg(
            sum_or_zero("n_rows", is_fraud()).alias("frauds"),
            sum_or_zero("n_rows", ~is_fraud()).alias("legitimate"),
        )
    )

    def count_class_rows(weight_column: str) -> Column:
        return floor_div(F.sum(weight_column), SCORE_POINTS).alias(f"n_{weight_column}")

    # Each window partition has at most 2 * days * SCORE_POINTS rows, regardless of transaction volume.
    score_window = Window.partitionBy(*keys).orderBy(desc("score"))
    cumulative = histogram.withColumn(
        "frauds_onward", F.sum("frauds").over(score_window)
    )
    return cumulative.groupBy(*keys).agg(
        count_class_rows("frauds"),
        count_class_rows("legitimate"),
        area_under_roc().alias("approx_auc"),
    )
