"""Risk scores: the unsmoothed fraud rate of a merchant, zip, country or any other key."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, unix_micros, when

from swipewatch.functions.arithmetic import ratio_or_zero
from swipewatch.functions.metrics import fraud_counts, fraud_rate
from swipewatch.operators.skew import Groups, salted_left_join
from swipewatch.operators.windows import Frame, Max, Sum, add_running_aggregates
from swipewatch.sources.scratch import materialize

# Default risk key columns, mapped to their score column names.
RISK_KEYS = {
    "merchant_id": "merchant_risk_score",
    "merchant_zip_imputed": "zip_code_risk_score",
    "merchant_country": "country_risk_score",
}


def unpivot_risk_keys(
    df: DataFrame, keys: Iterable[str], id_columns: Sequence[str]
) -> DataFrame:
    """Unpivot the ``keys`` columns present in ``df`` into ``risk_key`` and ``key_value``."""
    value_columns = [
        col(key).cast("string").alias(key) for key in keys if key in df.columns
    ]
    if not value_columns:
        return df.select(
            *id_columns, lit("").alias("risk_key"), lit("").alias("key_value")
        ).limit(0)
    return df.select(*id_columns, *value_columns).unpivot(
        list(id_columns), None, "risk_key", "key_value"
    )


def fit_risk_scores(
    labelled: DataFrame, keys: Iterable[str] = tuple(RISK_KEYS)
) -> DataFrame:
    """Compute counts and the fraud rate for each value of each key in one pass. Missing key columns are skipped."""
    unpivoted = unpivot_risk_keys(labelled, keys, ["is_fraud"]).where(
        col("key_value").isNotNull()
    )
    counts = unpivoted.groupBy("risk_key", "key_value").agg(*fraud_counts())
    return counts.withColumn("risk_score", fraud_rate())


def add_risk_scores(
    df: DataFrame,
    scores: DataFrame,
    keys: Mapping[str, str] = RISK_KEYS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Join the scores from :func:`fit_risk_scores` onto ``df``. Unseen values score 0.

    ``within`` lists additional join keys.
    """
    scored = df
    for key in (key for key in keys if key in df.columns):
        key_value = col(key).cast("string")
        lookup = scores.where(col("risk_key") == key).select(
            "key_value", *within, "risk_score"
        )
        key_groups = Groups.of(
            df.withColumn("key_value", key_value), "key_value", *within
        )
        scored = salted_left_join(
            scored.withColumn("key_value", key_value), lookup, key_groups
        ).select(*scored.columns, coalesce("risk_score", lit(0.0)).alias(keys[key]))
    return scored


def add_out_of_fold_risk_scores(
    df: DataFrame, keys: Mapping[str, str] = RISK_KEYS
) -> DataFrame:
    """Score each row using only data outside its ``fold``. Values seen in no other fold score 0.

    Including a row's own label in its score causes target leakage, especially for merchants with few transactions.
    Out-of-fold scores exclude it, so they are safe to train on.
    """
    unpivoted = unpivot_risk_keys(df, keys, ["fold", "is_fraud"])
    counts = unpivoted.groupBy("risk_key", "key_value", "fold").agg(*fraud_counts())
    key_window = Window.partitionBy("risk_key", "key_value")
    out_of_fold_counts = [
        F.sum(name).over(key_window) - col(name)
        for name in ("n_frauds", "n_transactions")
    ]
    scores = materialize(
        counts.withColumn("risk_score", ratio_or_zero(*out_of_fold_counts))
    )
    return add_risk_scores(df, scores, keys, within=["fold"])


def _build_count_events(labelled: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Build per-key events for each transaction (``_paid`` = 1) and each known fraud (``_paid`` = 0).

    A fraud becomes known at the later of its transaction time and its report time.
    """
    transaction_micros = unix_micros("transaction_time")
    events = labelled.withColumns({"at_micros": transaction_micros, "_paid": lit(1)})
    if "reported_time" in labelled.columns:
        report_exprs = {
            "at_micros": greatest(transaction_micros, unix_micros("reported_time")),
            "_paid": lit(0),
        }
        events = events.unionByName(
            labelled.dropna(subset="reported_time").withColumns(report_exprs)
        )
    return unpivot_risk_keys(events, keys, ["event_id", "at_micros", "_paid"])


def compute_running_counts(
    labelled: DataFrame, keys: Iterable[str] = tuple(RISK_KEYS)
) -> DataFrame:
    """Return cumulative transaction and known fraud counts per key at each ``at_micros`` where they change."""
    deltas = _build_count_events(labelled, keys).groupBy(
        "risk_key", "key_value", "at_micros"
    )
    deltas = materialize(
        deltas.agg(
            F.min("event_id").alias("event_id"),
            F.sum("_paid").alias("_paid"),
            count("*").alias("_all"),
        )
    )
    aggregates = {"n_paid": Sum("_paid"), "n_known": Sum(col("_all") - col("_paid"))}
    return add_running_aggregates(
        deltas, Groups.of(deltas, "risk_key", "key_value"), ["at_micros"], **aggregates
    ).drop("_paid", "_all")


def compute_point_in_time_risk(
    labelled: DataFrame,
    keys: Mapping[str, str] = RISK_KEYS,
    history: DataFrame | None = None,
) -> DataFrame:
    """Compute each transaction's risk scores using only information available strictly before it.

    Each score comes with ``<key>_prior_count`` and ``<key>_known_frauds``. A fraud is known only after both the
    transaction and its first report, so transactions and known-fraud events are aggregated on a single timeline.
    ``history`` holds :func:`compute_running_counts` output for other transactions; its latest counts before each
    transaction are added to that transaction's counts.
    """
    timeline = _build_count_events(labelled, keys)
    aggregates = {
        "prior_count": Sum("_paid", Frame.BEFORE),
        "known_frauds": Sum(1 - col("_paid"), Frame.BEFORE),
    }
    history_cols = (
        {} if history is None else {"prior_count": "n_paid", "known_frauds": "n_known"}
    )
    if history_cols:
        timeline = timeline.unionByName(history, allowMissingColumns=True)
        aggregates |= {
            f"_saved_{name}": Max(column, Frame.BEFORE)
            for name, column in history_cols.items()
        }
    totals = add_running_aggregates(
        timeline,
        Groups.of(timeline, "risk_key", "key_value"),
        ["at_micros"],
        **aggregates,
    )
    totals = totals.withColumns(
        {name: col(name) + coalesce(f"_saved_{name}", lit(0)) for name in history_cols}
    )

    def pivot_count(key: str, count_name: str) -> Column:
        return F.max(when(col("risk_key") == key, col(count_name))).alias(
            f"{key}_{count_name}"
        )

    counts = [
        pivot_count(key, count_name)
        for key in keys
        for count_name in ("prior_count", "known_frauds")
    ]
    scores = {
        name: ratio_or_zero(f"{key}_known_frauds", f"{key}_prior_count")
        for key, name in keys.items()
    }
    return (
        totals.where(col("_paid") == 1)
        .groupBy("event_id")
        .agg(*counts)
        .withColumns(scores)
    )
