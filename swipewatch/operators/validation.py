"""Transaction validation rules for typed tables and for lines parsed from raw files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    concat_ws,
    count,
    explode,
    isnan,
    lit,
    split,
    struct,
    when,
)

from swipewatch.operators.skew import Groups
from swipewatch.operators.windows import Frame, Max, Min, Sum, add_running_aggregates
from swipewatch.schema import LINE_KEY, TRANSACTION_COLUMNS, require_columns

# Required columns must be non-null for a transaction to be valid. Only the essential subset is needed to use it.
REQUIRED_COLUMNS = tuple(name for name in TRANSACTION_COLUMNS if name != "merchant_zip")
ESSENTIAL_COLUMNS = tuple(
    name for name in REQUIRED_COLUMNS if name not in ("mcc", "available_cash")
)


def _any_null(columns: Sequence[str]) -> Column:
    return reduce(or_, (col(name).isNull() for name in columns))


def _apply_validation_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    violations = concat_ws(",", *(when(rules[name], name) for name in sorted(rules)))
    return df.withColumn("violations", violations).withColumn(
        "is_valid", col("violations") == ""
    )


def _flag_conflicts_and_duplicates(
    parsed_df: DataFrame, is_eligible: Column
) -> DataFrame:
    """Flag eligible lines whose ID has conflicting values, and lines that repeat an earlier eligible line's ID."""
    values = when(is_eligible, struct(*TRANSACTION_COLUMNS))
    windowed_df = add_running_aggregates(
        parsed_df,
        Groups.of(parsed_df, "event_id", identity=LINE_KEY),
        LINE_KEY,
        _least=Min(values, Frame.WHOLE),
        _greatest=Max(values, Frame.WHOLE),
        _earlier=Sum(is_eligible.cast("int"), Frame.BEFORE),
    )
    return windowed_df.select(
        *parsed_df.columns,
        (is_eligible & ~col("_least").eqNullSafe(col("_greatest"))).alias("_conflicts"),
        (col("_earlier") > 0).alias("_repeats"),
    )


def validate_rows(df: DataFrame) -> DataFrame:
    """Add ``violations`` and ``is_valid`` to typed transactions. The label column, if present, must be 0 or 1."""
    require_columns(df, TRANSACTION_COLUMNS, "validation")
    rules = {
        "amount_not_positive": (col("transaction_amount") <= 0)
        | isnan("transaction_amount"),
        "missing_value": _any_null(REQUIRED_COLUMNS),
    }
    if "is_fraud" in df.columns:
        rules["bad_label"] = col("is_fraud").isNull() | ~col("is_fraud").isin(0, 1)
    return _apply_validation_rules(df, rules)


def validate_lines(parsed_df: DataFrame) -> DataFrame:
    """Add ``violations`` (the failed rules in alphabetical order) and ``is_valid`` to parsed lines.

    Exact duplicates, unknown entry modes and negative available cash are not violations.
    """
    status = col("status")
    flagged_df = _flag_conflicts_and_duplicates(
        parsed_df, (status == "ok") & col("event_id").isNotNull()
    )
    rules = {
        **{
            parse_error: status == parse_error
            for parse_error in ("bad_header", "malformed", "bad_value")
        },
        "amount_not_positive": col("transaction_amount") <= 0,
        "conflicting_id": col("_conflicts"),
        "missing_value": arrays_overlap("empty_fields", lit(list(REQUIRED_COLUMNS))),
    }
    return _apply_validation_rules(flagged_df, rules).drop("_conflicts", "_repeats")


def violation_counts(validated_df: DataFrame) -> DataFrame:
    """Count the invalid lines per file and rule."""
    rule = explode(split("violations", ",")).alias("rule")
    violations_df = validated_df.where(~col("is_valid")).select("file_name", rule)
    return violations_df.groupBy("file_name", "rule").agg(count("*").alias("n_lines"))


def classify_transaction_lines(parsed_df: DataFrame) -> DataFrame:
    """Add each line's ``outcome``: ``kept``, ``repeat``, or the rejection reason.

    If usable lines with the same ID conflict, all are rejected because the correct one cannot be determined.
    """
    has_parse_error = col("status") != "ok"
    is_incomplete = _any_null(ESSENTIAL_COLUMNS)
    outcome = (
        when(has_parse_error, col("status"))
        .when(is_incomplete, "missing_value")
        .when(col("_conflicts"), "conflicting_id")
        .when(col("_repeats"), "repeat")
        .otherwise("kept")
    )
    return _flag_conflicts_and_duplicates(
        parsed_df, ~has_parse_error & ~is_incomplete
    ).select(*parsed_df.columns, outcome.alias("outcome"))


def classify_report_lines(parsed_df: DataFrame) -> DataFrame:
    """Add each fraud report line's ``outcome``: ``kept``, or the rejection reason."""
    outcome = (
        when(col("status") != "ok", col("status"))
        .when(_any_null(["event_id", "reported_time"]), "missing_value")
        .otherwise("kept")
    )
    return parsed_df.withColumn("outcome", outcome)


def get_rejected_lines(classified_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their raw text and rejection reason."""
    rejected_df = classified_df.where(~col("outcome").isin("kept", "repeat"))
    return rejected_df.select(*LINE_KEY, "line_text", col("outcome").alias("reason"))
