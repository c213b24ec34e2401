"""Jobs that scale, bin and encode features."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from swipewatch.functions.payments import zip_area
from swipewatch.model.preprocessing import SCALED_COLUMNS
from swipewatch.operators import encoding, quantiles
from swipewatch.operators.cleaning import fill_zips
from swipewatch.operators.encoding import HASHED_COLUMNS
from swipewatch.operators.features import add_account_features, add_time_features
from swipewatch.operators.scaling import Scaler, require_scaling_method
from swipewatch.operators.skew import Groups
from swipewatch.plans.inputs import (
    FEATURED_SQL,
    HISTORY_SQL,
    INCOMING_SQL,
    LABELLED_SQL,
    load_history,
    load_incoming,
    load_labelled,
)
from swipewatch.schema import TIME_ORDER
from swipewatch.sources.scratch import materialize
from swipewatch.sources.store import Store
from swipewatch.sources.tables import read_table, create_local_table

MONEY_COLUMNS = ("transaction_amount", "available_cash")
CODE_COLUMNS = ("pos_entry_mode", "mcc", "merchant_country")


def scale_minmax(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Min-max scale incoming amounts and cash using bounds fitted on the history, flagging out-of-range values.

    Saves the scaler, then reloads and applies it.
    """
    store = Store(spark, output_dir)
    with store.change() as change:
        Scaler.fit(
            read_table(spark, data_dir, "card_transactions"), MONEY_COLUMNS
        ).save(change)
    scaler = Scaler.load(Store(spark, store.path))
    return load_incoming(spark, data_dir).select(
        "event_id",
        *(scaler.scaled(name).alias(f"{name}_scaled") for name in MONEY_COLUMNS),
        scaler.out_of_range().alias("out_of_range"),
    )


SCALE_MINMAX_SQL = f"""
WITH {INCOMING_SQL},
bounded AS (
    SELECT event_id, transaction_amount AS amount, available_cash AS cash,
        (SELECT [min(transaction_amount), max(transaction_amount)] FROM card_transactions) AS a,
        (SELECT [min(available_cash), max(available_cash)] FROM card_transactions) AS c
    FROM incoming
)
SELECT event_id,
    coalesce((amount - a[1]) / nullif(a[2] - a[1], 0), 0 * amount) AS transaction_amount_scaled,
    coalesce((cash - c[1]) / nullif(c[2] - c[1], 0), 0 * cash) AS available_cash_scaled,
    coalesce(amount NOT BETWEEN a[1] AND a[2] OR cash NOT BETWEEN c[1] AND c[2], false) AS out_of_range
FROM bounded
"""


def scale_standard(
    spark: SparkSession, data_dir: str, method: str = "standard"
) -> DataFrame:
    """Scale the seven ``SCALED_COLUMNS`` over the full history, by default to zero mean and unit variance."""
    require_scaling_method(method)
    required_cols = (*TIME_ORDER, "account_number", "is_fraud", *MONEY_COLUMNS)
    labelled_df = materialize(load_labelled(spark, data_dir).select(*required_cols))
    account_groups = Groups.of(labelled_df, "account_number")
    features_df = add_account_features(
        add_time_features(labelled_df, account_groups), account_groups
    )
    numeric_df = materialize(features_df.select("event_id", *SCALED_COLUMNS))
    return Scaler.fit(numeric_df, SCALED_COLUMNS, method).apply(numeric_df)


_STANDARDISED_COLUMNS_SQL = ", ".join(
    f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_pop({name}) OVER (), 0), 0 * {name}) AS {name}"
    for name in SCALED_COLUMNS
)

SCALE_STANDARD_SQL = (
    f"WITH {FEATURED_SQL} SELECT event_id, {_STANDARDISED_COLUMNS_SQL} FROM featured"
)


def hash_features(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = HASHED_COLUMNS,
    n_buckets: int = 20,
) -> DataFrame:
    """Encode high-cardinality categorical columns with signed feature hashing, with no vocabulary to fit or store."""
    enriched_df = fill_zips(load_history(spark, data_dir)).withColumn(
        "merchant_zip3_country", zip_area()
    )
    return encoding.add_hashed_features(
        enriched_df.select("event_id", *columns), columns, n_buckets
    )


def class_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact deciles of amount and cash separately for fraudulent and legitimate payments."""
    deciles_df = quantiles.exact_quantiles(
        load_labelled(spark, data_dir), MONEY_COLUMNS, ["is_fraud"]
    )
    return deciles_df.withColumnRenamed("quantile", "decile")


_DECILES_SQL = f"""{LABELLED_SQL},
numbered AS (
    SELECT feature, is_fraud, value, count(*) OVER (PARTITION BY feature, is_fraud) AS n_values,
        row_number() OVER ascending - 1 AS place, lead(value, 1, value) OVER ascending AS next_value
    FROM labelled UNPIVOT (value FOR feature IN (transaction_amount, available_cash))
    WINDOW ascending AS (PARTITION BY feature, is_fraud ORDER BY value)
),
deciles AS (
    SELECT feature, is_fraud, decile::INT AS decile, n_values,
        value + (next_value - value) * ((n_values - 1) * decile % 10 / 10) AS quantile_value
    FROM (SELECT *, unnest(range(1, 10)) AS decile FROM numbered)
    WHERE place = (n_values - 1) * decile // 10
)"""

CLASS_QUANTILES_SQL = f"WITH {_DECILES_SQL} SELECT * FROM deciles"


def approx_class_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each class's deciles of amount and cash in one pass, with a rank error of at most 0.01%."""
    deciles_df = quantiles.approximate_quantiles(
        load_labelled(spark, data_dir), MONEY_COLUMNS, ["is_fraud"]
    )
    return deciles_df.withColumnRenamed("quantile", "decile")


def auto_bins(
    spark: SparkSession,
    data_dir: str,
    feature: str = "transaction_amount",
    n_bins: int = 10,
) -> DataFrame:
    """Bin a feature at the quantiles of both classes, labelling each bin with its upper edge."""
    labelled_df = materialize(
        load_labelled(spark, data_dir).select("event_id", feature, "is_fraud")
    )
    edges = quantiles.class_bin_edges(labelled_df, feature, n_bins)
    return labelled_df.select(
        "event_id",
        feature,
        quantiles.bin_at_edges(feature, edges).alias(f"bin_{feature}"),
    )


AUTO_BINS_SQL = f"""
WITH {_DECILES_SQL}, edges AS (SELECT quantile_value AS edge FROM deciles WHERE feature = 'transaction_amount')
SELECT event_id, transaction_amount,
    coalesce((SELECT min(edge) FROM edges WHERE edge >= transaction_amount), (SELECT max(edge) FROM edges))
        AS bin_transaction_amount
FROM labelled
"""


def one_hot_encode(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: Sequence[str] = CODE_COLUMNS,
) -> DataFrame:
    """One-hot encode categorical columns, dropping the first level of each.

    Saves the wide table as ``one_hot``. Indicators beyond the first 1,000 go to ``one_hot_2`` and so on, keyed by
    ``event_id``; ``one_hot_columns`` maps each indicator to its table and column. Returns a compact representation
    with the names of each row's active indicators.
    """
    history_df = materialize(load_history(spark, data_dir))
    vocabulary_df = materialize(encoding.fit_vocabulary(history_df, columns))
    with Store(spark, output_dir).change() as change:
        passthrough_cols = [name for name in history_df.columns if name not in columns]
        mapping_dfs = []
        for batch_number, batch in enumerate(
            encoding.iter_indicator_batches(vocabulary_df, columns), start=1
        ):
            table_name = "one_hot" if batch_number == 1 else f"one_hot_{batch_number}"
            change.replace(
                table_name,
                encoding.one_hot(
                    history_df,
                    batch,
                    passthrough_cols if batch_number == 1 else ["event_id"],
                ),
            )
            mapping_rows = [
                (indicator.name, table_name, indicator.column) for indicator in batch
            ]
            mapping_dfs.append(
                create_local_table(
                    spark,
                    mapping_rows,
                    "indicator string, table_name string, column_name string",
                )
            )
        change.replace("one_hot_columns", reduce(DataFrame.union, mapping_dfs))
    first_levels = dict(
        vocabulary_df.where(col("code") == 0).select("feature", "level").collect()
    )
    return history_df.select(
        "event_id",
        *(
            encoding.active_indicator_name(name, first_levels.get(name)).alias(
                f"{name}_indicator"
            )
            for name in columns
        ),
        lit(vocabulary_df.count() - len(first_levels)).alias("n_indicators"),
    )


_INDICATORS_SQL = ", ".join(
    f"'{name}_' || nullif({name}, min({name}) OVER ()) AS {name}_indicator"
    for name in CODE_COLUMNS
)
_N_INDICATORS_SQL = " + ".join(
    f"greatest(count(DISTINCT {name}) OVER () - 1, 0)" for name in CODE_COLUMNS
)

ONE_HOT_ENCODE_SQL = f"""
WITH {HISTORY_SQL} SELECT event_id, {_INDICATORS_SQL}, ({_N_INDICATORS_SQL})::INT AS n_indicators FROM history
"""


def label_encode(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: Sequence[str] = CODE_COLUMNS,
) -> DataFrame:
    """Label-encode historical and incoming payments using a vocabulary fitted on the history.

    Saves the ``vocabulary`` table.
    """
    history_df, incoming_df = (
        read_table(spark, data_dir, name)
        for name in ("card_transactions", "incoming_transactions")
    )
    vocabulary_df = Store(spark, output_dir).save(
        "vocabulary", encoding.fit_vocabulary(history_df, columns)
    )
    combined_df = history_df.select(
        lit("history").alias("origin"), "event_id", *columns
    ).unionByName(
        incoming_df.select(lit("incoming").alias("origin"), "event_id", *columns)
    )
    return encoding.add_codes(combined_df.distinct(), vocabulary_df, columns).drop(
        *columns
    )


_CODES_SQL = ", ".join(f"""CASE WHEN coded.{name} IS NOT NULL THEN (
        SELECT coalesce(list_position(levels, coded.{name}) - 1, len(levels), 0)::INT
        FROM (SELECT list_sort(list_distinct(list({name}))) AS levels FROM history)
    ) END AS {name}_code""" for name in CODE_COLUMNS)

LABEL_ENCODE_SQL = f"""
WITH {HISTORY_SQL}, {INCOMING_SQL},
coded AS (SELECT 'history' AS origin, * FROM history UNION ALL BY NAME SELECT 'incoming' AS origin, * FROM incoming)
SELECT origin, event_id, {_CODES_SQL} FROM coded
"""
