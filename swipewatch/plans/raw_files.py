"""Jobs that read, validate and prepare raw CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from swipewatch.operators.cleaning import enrich_transactions, label_transactions
from swipewatch.operators.validation import (
    get_rejected_lines,
    classify_report_lines,
    classify_transaction_lines,
    validate_lines,
    violation_counts,
)
from swipewatch.schema import (
    LINE_KEY,
    REPORT_SCHEMA,
    TRANSACTION_COLUMNS,
    TRANSACTION_SCHEMA,
)
from swipewatch.session import map_concurrently
from swipewatch.sources.csv_files import parse_lines, read_lines
from swipewatch.sources.scratch import materialize, scratch_scope
from swipewatch.sources.store import Store
from swipewatch.sources.tables import PROCESSED_FOLDER, read_table


def read_transaction_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archived transaction CSV lines into typed columns by header, flagging malformed lines."""
    parsed = parse_lines(
        read_table(spark, data_dir, "transaction_csv_lines"), TRANSACTION_SCHEMA
    )
    return parsed.select(*LINE_KEY, "status", *TRANSACTION_COLUMNS)


def read_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archived fraud report CSV lines into typed columns by header, flagging malformed lines."""
    parsed = parse_lines(read_table(spark, data_dir, "report_csv_lines"), REPORT_SCHEMA)
    return parsed.select(*LINE_KEY, "status", *REPORT_SCHEMA.names)


def validate_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the archived transaction files and list each line's rule violations.

    Saves ``valid_transactions``, a ``quarantine`` table with the raw text of invalid lines, and ``violation_counts``.
    """
    parsed = materialize(
        parse_lines(
            read_table(spark, data_dir, "transaction_csv_lines"), TRANSACTION_SCHEMA
        )
    )
    validated = materialize(validate_lines(parsed))
    is_valid = col("is_valid")
    with Store(spark, output_dir).change() as change:
        change.replace(
            "valid_transactions",
            validated.where(is_valid).select(*LINE_KEY, *TRANSACTION_COLUMNS),
        )
        change.replace(
            "quarantine",
            validated.where(~is_valid).select(*LINE_KEY, "line_text", "violations"),
        )
        change.replace("violation_counts", violation_counts(validated))
    return validated.select(*LINE_KEY, "event_id", "violations", "is_valid")


def prepare_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    transaction_files: str = "{transactions,payments}*",
    report_files: str = "{labels,reports}*",
) -> DataFrame:
    """Build cleaned, labelled transactions from the CSV files in ``<data_dir>/raw``.

    Both glob patterns match files or folders in that directory. Saves ``prepared_transactions``, the valid
    ``fraud_reports``, ``quarantine`` (rejected lines with reasons) and ``line_outcomes`` (counts of all input
    lines by file and outcome). The store defaults to ``<data_dir>/processed``.
    """
    store = Store(spark, output_dir or f"{data_dir}/{PROCESSED_FOLDER}")
    schemas = {transaction_files: TRANSACTION_SCHEMA, report_files: REPORT_SCHEMA}

    def parse_files(pattern: str) -> DataFrame:
        return materialize(
            parse_lines(
                read_lines(spark, f"{data_dir}/raw/{pattern}"), schemas[pattern]
            )
        )

    with scratch_scope(spark), store.change() as change:
        parsed_payments, parsed_reports = map_concurrently(spark, parse_files, schemas)
        payments = materialize(classify_transaction_lines(parsed_payments))
        reports = classify_report_lines(parsed_reports)
        is_accepted = col("outcome") == "kept"
        valid_reports = reports.where(is_accepted).select(*REPORT_SCHEMA.names)
        labelled = label_transactions(
            payments.where(is_accepted).select(*TRANSACTION_COLUMNS), valid_reports
        )
        lines = payments.unionByName(reports, allowMissingColumns=True)
        change.replace("prepared_transactions", enrich_transactions(labelled))
        change.replace("fraud_reports", valid_reports)
        change.replace("quarantine", get_rejected_lines(lines))
        change.replace(
            "line_outcomes",
            lines.groupBy("file_name", "outcome").agg(count("*").alias("n_lines")),
        )
    return store.read("prepared_transactions")
