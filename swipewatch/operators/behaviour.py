"""Behavioural features for deduplicated transactions: timing, velocity, volatility and travel distance."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    lag,
    lit,
    struct,
    unix_date,
    when,
)

from swipewatch.functions.clock import utc_date, utc_minute_of_day
from swipewatch.functions.moments import sample_std
from swipewatch.functions.payments import haversine_km
from swipewatch.operators.cleaning import fill_zips_with_lineage
from swipewatch.operators.skew import Groups, salted_left_join
from swipewatch.operators.windows import (
    Frame,
    Moments,
    Sum,
    count_rows,
    add_running_aggregates,
    add_trailing_aggregates,
    count_trailing_distinct,
    apply_with_lookback,
)
from swipewatch.schema import TIME_ORDER
from swipewatch.sources.scratch import materialize

ONE_DAY = timedelta(hours=24)
ONE_WEEK = 7 * ONE_DAY
SATURDAY = 5
N_AVERAGED_TRIPS = 5


def window_suffix(width: timedelta) -> str:
    """Return the column name suffix for a window of ``width``, such as ``24h`` or ``90s``."""
    hours, remainder = divmod(width, timedelta(hours=1))
    return f"{int(width.total_seconds())}s" if remainder else f"{hours}h"


def add_weekday_features(rows: DataFrame) -> DataFrame:
    """Add the UTC minute of the day, the day of the week (Monday is 0) and a weekend flag."""
    weekday = F.weekday(utc_date("transaction_time"))
    return rows.withColumns(
        {
            "minute_of_day": utc_minute_of_day("transaction_time"),
            "day_of_week": weekday,
            "is_weekend": weekday >= SATURDAY,
        }
    )


def add_interactions(rows: DataFrame) -> DataFrame:
    """Add categorical feature crosses, amount times cash, and the merchant's share of the account's payments."""
    account_groups = Groups.of(rows, "account_number")
    pair_groups = account_groups.subdivided(rows, "merchant_id")
    counts_df = add_running_aggregates(
        rows, account_groups, ["merchant_id"], _of_account=count_rows(Frame.WHOLE)
    )
    counts_df = add_running_aggregates(
        counts_df, pair_groups, ["event_id"], _of_pair=count_rows(Frame.WHOLE)
    )
    return counts_df.select(
        *rows.columns,
        concat("account_number", lit("|"), "merchant_id").alias("account_merchant"),
        concat("mcc", lit("|"), col("pos_entry_mode").cast("string")).alias(
            "mcc_entry_mode"
        ),
        (col("transaction_amount") * col("available_cash")).alias("amount_times_cash"),
        (col("_of_pair") / col("_of_account")).alias("pair_share"),
    )


def add_velocity(rows: DataFrame, key: str, width: timedelta = ONE_DAY) -> DataFrame:
    """Add the payment count and mean amount per ``key`` over a trailing window of ``width``."""
    suffix = window_suffix(width)
    totals_df = add_trailing_aggregates(
        rows,
        [key],
        "transaction_time",
        width,
        _n=count_rows(),
        _sum=Sum("transaction_amount"),
    )
    return totals_df.select(
        *rows.columns,
        col("_n").alias(f"count_{suffix}"),
        (col("_sum") / col("_n")).alias(f"mean_amount_{suffix}"),
    )


def add_amount_volatility(rows: DataFrame, width: timedelta = ONE_DAY) -> DataFrame:
    """Add the sample standard deviation of the account's amounts over a trailing window of ``width``."""
    moments_df = add_trailing_aggregates(
        rows,
        ["account_number"],
        "transaction_time",
        width,
        _recent=Moments("transaction_amount"),
    )
    return moments_df.select(
        *rows.columns,
        sample_std(col("_recent")).alias(f"std_amount_{window_suffix(width)}"),
    )


def recent_merchant_counts(rows: DataFrame, width: timedelta = ONE_DAY) -> DataFrame:
    """For each payment, count the account's distinct merchants over a trailing window of ``width``."""
    output_col = f"distinct_merchants_{window_suffix(width)}"
    return count_trailing_distinct(
        rows, "account_number", "transaction_time", width, "merchant_id", output_col
    )


def compute_daily_frequency(rows: DataFrame, days: int = 7) -> DataFrame:
    """Return payment counts per account and active day, with a moving average that counts inactive days as 0."""
    if days < 1:
        raise ValueError(f"a moving average needs at least one day, got {days}")
    activity_date = utc_date("transaction_time").alias("activity_date")
    daily_df = rows.groupBy("account_number", activity_date).agg(
        count("*").alias("n_transactions")
    )
    # Skew is not a concern here: each account has at most one row per calendar day, regardless of volume.
    window = (
        Window.partitionBy("account_number")
        .orderBy(unix_date("activity_date"))
        .rangeBetween(1 - days, 0)
    )
    return daily_df.withColumn(
        f"moving_avg_{days}d", F.sum("n_transactions").over(window) / days
    )


def add_prior_account_statistics(rows: DataFrame) -> DataFrame:
    """Add the count, mean, maximum and standard deviation of the account's amounts before each payment."""
    account_groups = Groups.of(rows, "account_number")
    prior_moments = col("_past")
    return add_running_aggregates(
        rows,
        account_groups,
        TIME_ORDER,
        _past=Moments("transaction_amount", Frame.BEFORE),
    ).select(
        *rows.columns,
        coalesce(prior_moments.n, lit(0)).alias("prior_count"),
        prior_moments.mean.alias("prior_mean_amount"),
        prior_moments.high.alias("prior_max_amount"),
        sample_std(prior_moments).alias("prior_std_amount"),
    )


def add_coordinates(rows: DataFrame, centroids_df: DataFrame) -> DataFrame:
    """Add ``place``: the centroid of ``known_zip`` in the merchant's country, or null if that is unknown."""
    coordinates_df = centroids_df.dropna(subset=["latitude", "longitude"]).select(
        col("zip").alias("known_zip"),
        col("country").alias("merchant_country"),
        struct("latitude", "longitude").alias("place"),
    )
    return salted_left_join(
        rows, coordinates_df, Groups.of(rows, "known_zip", "merchant_country")
    )


def geocode_transactions(rows: DataFrame, centroids_df: DataFrame) -> DataFrame:
    """Return each payment's coordinates as ``place``, using its merchant's latest zip."""
    known_zip = when(col("zip_origin") != "missing", col("merchant_zip_imputed")).alias(
        "known_zip"
    )
    with_zip_df = materialize(
        fill_zips_with_lineage(rows).select(
            *TIME_ORDER, "account_number", known_zip, "merchant_country"
        )
    )
    return add_coordinates(with_zip_df, centroids_df).drop(
        "known_zip", "merchant_country"
    )


def add_travel_distances(
    geocoded_df: DataFrame,
    order_by: Sequence[str] = TIME_ORDER,
    n_averaged: int = N_AVERAGED_TRIPS,
) -> DataFrame:
    """Add the distance in km from the account's previous ``place`` by ``order_by``, and its moving average."""

    def add_distances(rows: DataFrame, window: WindowSpec) -> DataFrame:
        return (
            rows.withColumn("_previous", lag("place").over(window))
            .withColumn("distance_km", haversine_km(col("_previous"), col("place")))
            .withColumn(
                "moving_avg_km",
                avg("distance_km").over(window.rowsBetween(1 - n_averaged, 0)),
            )
            .drop("_previous")
        )

    return apply_with_lookback(
        geocoded_df,
        Groups.of(geocoded_df, "account_number"),
        order_by,
        n_averaged,
        add_distances,
    )


def compute_travel_distances(
    rows: DataFrame, centroids_df: DataFrame, n_averaged: int = N_AVERAGED_TRIPS
) -> DataFrame:
    """Return each payment's distance in km from the account's previous payment, and its moving average."""
    return add_travel_distances(
        geocode_transactions(rows, centroids_df), n_averaged=n_averaged
    ).select(
        "event_id",
        "account_number",
        col("place").isNotNull().alias("is_located"),
        "distance_km",
        "moving_avg_km",
    )
