"""Clean raw transactions: deduplicate, label, decode entry modes and impute missing zips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnan, lit, struct, when
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from swipewatch.functions.payments import MISSING_ZIP, entry_mode_description
from swipewatch.functions.text import parse_as
from swipewatch.operators.skew import Groups, salted_left_join
from swipewatch.operators.windows import Max, add_running_aggregates
from swipewatch.schema import (
    SOURCE_NAMES,
    TIME_ORDER,
    TRANSACTION_COLUMNS,
    TRANSACTION_SCHEMA,
    require_columns,
)


def conform_to_schema(
    rows: DataFrame, schema: StructType = TRANSACTION_SCHEMA
) -> DataFrame:
    """Cast an external table to ``schema``, matching columns by canonical or source name.

    Strings are parsed with the same rules as raw files. Unparseable values and NaN become null.
    """
    renamed = rows.withColumnsRenamed(
        {source: name for name, source in SOURCE_NAMES.items()}
    )
    require_columns(renamed, schema.names, "table to conform")

    def cast_field(field: StructField) -> Column:
        value = col(field.name)
        source_type = renamed.schema[field.name].dataType
        if source_type == StringType():
            return parse_as(value, field.dataType)
        if isinstance(source_type, DoubleType | FloatType):
            value = when(~isnan(value), value)
        return value.cast(field.dataType)

    return renamed.select(*(cast_field(field).alias(field.name) for field in schema))


def distinct_transactions(rows: DataFrame) -> DataFrame:
    """Deduplicate on ``event_id``, assuming rows with the same id are exact duplicates.

    Keying on the id alone lets Spark prune unused columns and leaves the output partitioned for the join
    with fraud reports. Use :func:`deduplicate_with_counts` if ids may be reused.
    Like ``dropDuplicates``, the window limit also drops duplicates before the shuffle, but it avoids
    aggregating every column.
    """
    row_number = F.row_number().over(Window.partitionBy("event_id").orderBy("event_id"))
    return rows.withColumn("_copy", row_number).where(col("_copy") == 1).drop("_copy")


def deduplicate_with_counts(rows: DataFrame) -> DataFrame:
    """Deduplicate on all columns and add each row's occurrence count as ``n_copies``."""
    return rows.groupBy(*rows.columns).agg(count("*").alias("n_copies"))


def get_earliest_reports(reports: DataFrame) -> DataFrame:
    """Return the earliest fraud report for each event, ignoring reports with a null ``reported_time``."""
    valid_reports = reports.where(col("reported_time").isNotNull())
    return valid_reports.groupBy("event_id").agg(
        F.min("reported_time").alias("reported_time")
    )


def label_transactions(transactions: DataFrame, reports: DataFrame) -> DataFrame:
    """Add ``reported_time`` and ``is_fraud``. Unreported transactions are labelled legitimate."""
    require_columns(reports, ["event_id", "reported_time"], "fraud reports")
    return transactions.join(get_earliest_reports(reports), "event_id", "left").select(
        *transactions.columns,
        "reported_time",
        col("reported_time").isNotNull().cast("int").alias("is_fraud"),
    )


def relabel_as_of(labelled: DataFrame, cutoff: Column) -> DataFrame:
    """Recompute point-in-time labels using only reports strictly before ``cutoff``."""
    reported_time = when(col("reported_time") < cutoff, col("reported_time"))
    return labelled.withColumns(
        {
            "reported_time": reported_time,
            "is_fraud": reported_time.isNotNull().cast("int"),
        }
    )


def ordered_zip_struct(order: Sequence[str] = TIME_ORDER) -> Column:
    """Build a struct of the ``order`` columns and the zip, so ``max`` picks the latest. Null if the zip is null."""
    return when(col("merchant_zip").isNotNull(), struct(*order, "merchant_zip"))


def get_latest_zips(rows: DataFrame, order: Sequence[str] = TIME_ORDER) -> DataFrame:
    """Return each merchant's latest non-null zip as ``last_zip``, omitting merchants that have none."""
    rows_with_zip = rows.where(col("merchant_zip").isNotNull())
    return rows_with_zip.groupBy("merchant_id").agg(
        F.max(ordered_zip_struct(order)).merchant_zip.alias("last_zip")
    )


def fill_zips(
    rows: DataFrame,
    order: Sequence[str] = TIME_ORDER,
    earlier_zips: DataFrame | None = None,
    merchants: Groups | None = None,
) -> DataFrame:
    """Add ``merchant_zip_imputed`` by forward-filling zips per merchant, falling back to ``missing_zip``.

    ``earlier_zips`` is the output of :func:`get_latest_zips` for the data before ``rows``. Only nulls are filled.
    """
    return add_known_zips(rows, order, earlier_zips, merchants).drop("known_zip")


def add_known_zips(
    rows: DataFrame,
    order: Sequence[str],
    earlier_zips: DataFrame | None,
    merchants: Groups | None = None,
) -> DataFrame:
    """Impute zips as in :func:`fill_zips`, and add ``known_zip``: the same value, but null if no zip is known yet."""
    merchants = merchants or Groups.of(rows, "merchant_id")
    filled = add_running_aggregates(
        rows, merchants, order, _donor=Max(ordered_zip_struct(order))
    )
    zip_columns = ["_donor.merchant_zip"]
    if earlier_zips is not None:
        filled = salted_left_join(filled, earlier_zips, merchants)
        zip_columns.append("last_zip")
    imputed = coalesce(*zip_columns, lit(MISSING_ZIP)).alias("merchant_zip_imputed")
    return filled.select(
        *rows.columns, imputed, coalesce(*zip_columns).alias("known_zip")
    )


def fill_zips_with_lineage(rows: DataFrame) -> DataFrame:
    """Impute zips as in :func:`fill_zips`, and add the lineage columns ``donor_event_id`` and ``zip_origin``."""
    donor = col("_donor")
    origin = (
        when(donor.isNull(), "missing")
        .when(col("merchant_zip").isNull(), "carried")
        .otherwise("own")
    )
    with_donor = add_running_aggregates(
        rows,
        Groups.of(rows, "merchant_id"),
        TIME_ORDER,
        _donor=Max(ordered_zip_struct(TIME_ORDER)),
    )
    return with_donor.select(
        *rows.columns,
        coalesce(donor.merchant_zip, lit(MISSING_ZIP)).alias("merchant_zip_imputed"),
        donor.event_id.alias("donor_event_id"),
        origin.alias("zip_origin"),
    )


def enrich_transactions(rows: DataFrame, merchants: Groups | None = None) -> DataFrame:
    """Add the entry mode description and imputed zip to deduplicated transactions."""
    filled = fill_zips(rows, merchants=merchants).withColumn(
        "pos_entry_mode_description", entry_mode_description()
    )
    return filled.select(
        *rows.columns, "pos_entry_mode_description", "merchant_zip_imputed"
    )


def clean_and_label(transactions: DataFrame, reports: DataFrame) -> DataFrame:
    """Deduplicate transactions, label them from fraud reports and enrich them."""
    require_columns(transactions, TRANSACTION_COLUMNS, "transactions")
    return enrich_transactions(
        label_transactions(distinct_transactions(transactions), reports)
    )
