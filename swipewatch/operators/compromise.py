"""Common point of purchase analysis: find likely compromised merchants from victims' pre-fraud payments."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, sqrt

from swipewatch.functions.arithmetic import ratio_or_zero
from swipewatch.functions.clock import to_micros, micros_between, utc_period_start
from swipewatch.functions.metrics import is_fraud
from swipewatch.operators.skew import Groups, salted_left_join
from swipewatch.sources.scratch import materialize

EXPOSURE_PERIOD = timedelta(days=30)
MIN_VICTIMS = 3
MIN_Z_SCORE = 3.0


def get_fraud_onsets(labelled: DataFrame) -> DataFrame:
    """Return the time of each defrauded account's first fraudulent transaction as ``onset``."""
    return (
        labelled.where(is_fraud())
        .groupBy("account_number")
        .agg(F.min("transaction_time").alias("onset"))
    )


def compute_victim_concentration(
    payments: DataFrame,
    onsets: DataFrame,
    period: timedelta = EXPOSURE_PERIOD,
    min_victims: int = MIN_VICTIMS,
    min_z_score: float = MIN_Z_SCORE,
) -> DataFrame:
    """Compare observed and expected victim counts for each merchant and UTC month with at least one victim.

    Payments at or after an account's fraud onset are excluded. An account is a victim at a merchant if it paid
    there within ``period`` before its onset. Expected counts use the month's victim rate across all merchants.
    ``payments`` may contain duplicates. ``z_score`` is the excess in binomial standard deviations.
    """
    micros_to_onset = micros_between("transaction_time", "onset")
    month = utc_period_start("transaction_time", "month").alias("month_start")
    visits = (
        salted_left_join(payments, onsets, Groups.of(payments, "account_number"))
        .where(micros_to_onset.isNull() | (micros_to_onset > 0))
        .groupBy("merchant_id", month, "account_number")
        .agg(bool_or(micros_to_onset <= to_micros(period)).alias("is_victim"))
    )
    counts = materialize(
        visits.groupBy("merchant_id", "month_start").agg(
            count("*").alias("n_accounts"), count_if("is_victim").alias("n_victims")
        )
    )
    monthly_rates = counts.groupBy("month_start").agg(
        (F.sum("n_victims") / F.sum("n_accounts")).alias("rate")
    )
    with_victims = counts.where(col("n_victims") > 0)
    expected = col("n_accounts") * col("rate")
    z_score = ratio_or_zero(
        col("n_victims") - expected, sqrt(expected * (1 - col("rate")))
    )
    is_suspect = (col("n_victims") >= min_victims) & (F.round(z_score, 6) > min_z_score)
    return salted_left_join(
        with_victims,
        monthly_rates,
        Groups.of(with_victims, "month_start", identity=["merchant_id"]),
    ).select(
        *counts.columns,
        expected.alias("expected_victims"),
        z_score.alias("z_score"),
        is_suspect.alias("is_suspect"),
    )
