"""Historical state for the feature blocks, stored as timelines for point-in-time lookups on new payments."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_micros

from swipewatch.operators.behaviour import N_AVERAGED_TRIPS
from swipewatch.operators.cleaning import ordered_zip_struct
from swipewatch.operators.risk import compute_running_counts
from swipewatch.operators.skew import Groups
from swipewatch.operators.timelines import Timeline, add_validity_end
from swipewatch.operators.windows import Max, add_running_aggregates
from swipewatch.schema import PAIR_KEY, TIME_ORDER
from swipewatch.sources.scratch import materialize

WINDOWED_COLUMNS = (*TIME_ORDER, *PAIR_KEY, "transaction_amount")

# Payment history for trailing windows. A payment stays relevant while it is within a window's lookback.
PAYMENTS_OF = {
    "account_number": Timeline("account_payments", ("account_number",)),
    "merchant_id": Timeline("merchant_payments", ("merchant_id",)),
}
# The last few merchants that an account paid, each with the observation that supplied its zip.
ACCOUNT_STOPS = Timeline("account_stops", ("account_number",))
# The latest known zip of each merchant.
MERCHANT_ZIPS = Timeline("merchant_zips", ("merchant_id",))
# Running counts of payments and known frauds per merchant, zip or country.
RISK_COUNTS = Timeline("risk_tallies", ("risk_key", "key_value"))


def _select_with_epoch_micros(prepared: DataFrame, *columns: str) -> DataFrame:
    return prepared.select(*columns, unix_micros("transaction_time").alias("at_micros"))


def _build_payment_history(prepared: DataFrame) -> DataFrame:
    return _select_with_epoch_micros(prepared, *WINDOWED_COLUMNS).withColumn(
        "until_micros", col("at_micros")
    )


def _build_stop_history(prepared: DataFrame) -> DataFrame:
    stops_df = _select_with_epoch_micros(
        prepared, *TIME_ORDER, *PAIR_KEY, "merchant_country", "merchant_zip"
    )
    with_zip_df = materialize(
        add_running_aggregates(
            stops_df,
            Groups.of(stops_df, "merchant_id"),
            TIME_ORDER,
            sighting=Max(ordered_zip_struct()),
        )
    )
    return add_validity_end(
        with_zip_df,
        Groups.of(with_zip_df, "account_number"),
        TIME_ORDER,
        N_AVERAGED_TRIPS,
    )


def _build_zip_history(prepared: DataFrame) -> DataFrame:
    zips_df = _select_with_epoch_micros(
        prepared, *TIME_ORDER, "merchant_id", "merchant_zip"
    ).dropna()
    return add_validity_end(zips_df, Groups.of(zips_df, "merchant_id"), TIME_ORDER)


def _build_risk_count_history(prepared: DataFrame) -> DataFrame:
    counts_df = materialize(compute_running_counts(prepared))
    return add_validity_end(
        counts_df, Groups.of(counts_df, *RISK_COUNTS.keys), ["at_micros"]
    )


TIMELINE_BUILDERS: dict[Timeline, Callable[[DataFrame], DataFrame]] = {
    **dict.fromkeys(PAYMENTS_OF.values(), _build_payment_history),
    ACCOUNT_STOPS: _build_stop_history,
    MERCHANT_ZIPS: _build_zip_history,
    RISK_COUNTS: _build_risk_count_history,
}
