"""Time, amount, account and merchant feature blocks for the fraud model.

Each block adds columns to deduplicated transactions and can run independently. When chained, the blocks share
one shuffle on the account key. Pass ``account_groups`` to avoid repeating hot key detection.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    dayofmonth,
    first,
    greatest,
    lit,
    month,
    raise_error,
    struct,
    when,
)

from swipewatch.functions.clock import minutes_between, utc_date, utc_hour
from swipewatch.functions.metrics import is_fraud
from swipewatch.functions.moments import moments, sample_std
from swipewatch.functions.payments import amount_band, cash_ratio, zip_area
from swipewatch.operators.skew import (
    Groups,
    apply_with_skew_isolation,
    salted_left_join,
)
from swipewatch.operators.windows import (
    Frame,
    Max,
    Sum,
    count_rows,
    add_running_aggregates,
)
from swipewatch.schema import PAIR_KEY, TIME_ORDER, require_columns

FeatureBlock = Callable[[DataFrame], DataFrame]

PER_ACCOUNT_COLUMNS = (
    "transactions_per_account",
    "average_transaction_amount_per_account",
    "std_transaction_amount_per_account",
)
FEATURE_COLUMNS = (
    "transaction_hour",
    "transaction_day",
    "transaction_month",
    "time_since_last_transaction",
    "amount_to_available_cash_ratio",
    "amount_binned",
    *PER_ACCOUNT_COLUMNS,
    "amount_deviation_from_account_avg",
    "is_new_merchant",
    "merchant_zip3_country",
)


def add_time_features(
    rows: DataFrame,
    account_groups: Groups | None = None,
    order: Sequence[str] = TIME_ORDER,
    earlier_times: DataFrame | None = None,
) -> DataFrame:
    """Add the UTC hour, day and month, and the minutes since the account's latest preceding payment.

    The elapsed time is 0 for first and out-of-order payments. ``earlier_times`` provides each account's
    ``last_transaction_time`` before ``rows``.
    """
    account_groups = account_groups or Groups.of(rows, "account_number")
    with_previous = add_running_aggregates(
        rows, account_groups, order, _previous=Max("transaction_time", Frame.BEFORE)
    )
    previous_time = col("_previous")
    if earlier_times is not None:
        with_previous = salted_left_join(with_previous, earlier_times, account_groups)
        previous_time = greatest(previous_time, "last_transaction_time")
    day = utc_date("transaction_time")
    return with_previous.select(
        *rows.columns,
        utc_hour("transaction_time").alias("transaction_hour"),
        dayofmonth(day).alias("transaction_day"),
        month(day).alias("transaction_month"),
        greatest(minutes_between(previous_time, "transaction_time"), lit(0.0)).alias(
            "time_since_last_transaction"
        ),
    )


def add_amount_features(rows: DataFrame) -> DataFrame:
    """Add the ratio of amount to available cash, and the binned amount."""
    return rows.withColumns(
        {"amount_to_available_cash_ratio": cash_ratio(), "amount_binned": amount_band()}
    )


def per_account_columns(amount_moments: Column) -> list[Column]:
    """Derive the count, mean and sample standard deviation feature columns from a moments struct."""
    values = (amount_moments.n, amount_moments.mean, sample_std(amount_moments))
    return [
        value.alias(name)
        for name, value in zip(PER_ACCOUNT_COLUMNS, values, strict=True)
    ]


def account_statistics(
    labelled: DataFrame, account_groups: Groups | None = None
) -> DataFrame:
    """Compute each account's amount count, mean and standard deviation, and its exact median legitimate amount.

    The median uses running counts ordered by amount, as the built-in would buffer a whole account in memory.
    """
    account_groups = account_groups or Groups.of(labelled, "account_number")
    amount = col("transaction_amount")
    is_legitimate = (~is_fraud()).cast("int")
    ranked = add_running_aggregates(
        labelled,
        account_groups,
        ["transaction_amount"],
        _rank=Sum(is_legitimate),
        _size=Sum(is_legitimate, Frame.WHOLE),
    )
    median_low = F.min(when(~is_fraud() & (2 * col("_rank") >= col("_size")), amount))
    median_high = F.min(when(~is_fraud() & (2 * col("_rank") > col("_size")), amount))
    summary = ranked.groupBy("account_number").agg(
        moments(amount).alias("_amounts"),
        (median_low / 2 + median_high / 2).alias("median_legitimate_amount"),
    )
    return summary.select(
        "account_number",
        *per_account_columns(col("_amounts")),
        "median_legitimate_amount",
    )


def add_account_features(
    rows: DataFrame,
    account_groups: Groups | None = None,
    statistics: DataFrame | None = None,
) -> DataFrame:
    """Add account statistics and the amount's deviation from the account's median legitimate amount.

    ``statistics`` defaults to :func:`account_statistics` of ``rows``. Accounts missing from it get zeros.
    """
    account_groups = account_groups or Groups.of(rows, "account_number")
    statistics = (
        account_statistics(rows, account_groups) if statistics is None else statistics
    )
    deviation = col("transaction_amount") - col("median_legitimate_amount")
    return salted_left_join(rows, statistics, account_groups).select(
        *rows.columns,
        *(coalesce(name, lit(0)).alias(name) for name in PER_ACCOUNT_COLUMNS),
        coalesce(deviation, lit(0)).alias("amount_deviation_from_account_avg"),
    )


def add_first_visit(
    rows: DataFrame,
    account_groups: Groups | None = None,
    order: Sequence[str] = TIME_ORDER,
    earlier_pairs: DataFrame | None = None,
) -> DataFrame:
    """Add ``is_new_merchant``: whether this is the account's first payment to the merchant.

    ``earlier_pairs`` lists the account-merchant pairs seen before ``rows``.
    """
    pair_groups = (
        account_groups.subdivided(rows, "merchant_id")
        if account_groups
        else Groups.of(rows, *PAIR_KEY)
    )
    visits = add_running_aggregates(rows, pair_groups, order, _visit=count_rows())
    is_new = col("_visit") == 1
    if earlier_pairs is not None:
        visits = salted_left_join(
            visits, earlier_pairs.withColumn("_met", lit(True)), pair_groups
        )
        is_new &= col("_met").isNull()
    return visits.select(*rows.columns, is_new.alias("is_new_merchant"))


def add_merchant_features(
    rows: DataFrame,
    account_groups: Groups | None = None,
    order: Sequence[str] = TIME_ORDER,
    earlier_pairs: DataFrame | None = None,
) -> DataFrame:
    """Add ``is_new_merchant`` (see :func:`add_first_visit`) and the merchant's coarse location."""
    return add_first_visit(rows, account_groups, order, earlier_pairs).withColumn(
        "merchant_zip3_country", zip_area()
    )


def add_feature_block(rows: DataFrame, block: FeatureBlock) -> DataFrame:
    """Apply ``block`` to ``rows`` and left-join its new columns back on ``event_id``.

    The block may omit rows. Duplicate ids in its output fail the job instead of causing join fan-out.
    """
    block_output = block(rows)
    require_columns(block_output, ["event_id"], "feature block")
    new_columns = [name for name in block_output.columns if name not in rows.columns]
    duplicate_error = raise_error(
        concat(lit("feature block repeats event_id "), "event_id")
    )
    feature_struct = when(count("*") > 1, duplicate_error).otherwise(
        first(struct(*new_columns))
    )
    validated = block_output.groupBy("event_id").agg(feature_struct.alias("_block"))
    return rows.join(validated, "event_id", "left").select(*rows.columns, "_block.*")


def add_payment_features(
    transactions: DataFrame, account_groups: Groups | None = None
) -> DataFrame:
    """Add the features that use neither labels nor future payments, so are safe to compute before splitting."""
    account_groups = account_groups or Groups.of(transactions, "account_number")
    return add_amount_features(
        add_merchant_features(
            add_time_features(transactions, account_groups), account_groups
        )
    )


def add_all_features(
    transactions: DataFrame, extra_blocks: Sequence[FeatureBlock] = ()
) -> DataFrame:
    """Add all twelve built-in features to cleaned transactions, then apply ``extra_blocks``."""

    def add_builtin_features(subset: DataFrame, account_groups: Groups) -> DataFrame:
        statistics = account_statistics(subset, account_groups)
        return add_account_features(
            add_payment_features(subset, account_groups), account_groups, statistics
        )

    rows = apply_with_skew_isolation(
        transactions, Groups.of(transactions, "account_number"), add_builtin_features
    )
    rows = rows.select(*transactions.columns, *FEATURE_COLUMNS)
    for block in extra_blocks:
        rows = add_feature_block(rows, block)
    return rows
