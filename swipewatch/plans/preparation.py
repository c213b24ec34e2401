"""Jobs that clean the payment history and check label quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipewatch.operators.cleaning import (
    deduplicate_with_counts,
    clean_and_label,
    fill_zips_with_lineage,
)
from swipewatch.operators.labels import (
    audit_reports,
    maturity_by_month,
    compute_reporting_delays,
)
from swipewatch.operators.validation import validate_rows
from swipewatch.plans.inputs import (
    FILLED_ZIP_SQL,
    HISTORY_SQL,
    INCOMING_SQL,
    LABELLED_SQL,
    PREPARED_SQL,
    load_history,
    load_labelled,
)
from swipewatch.sources.store import Store
from swipewatch.sources.tables import read_table


def prepare_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and label the history, decode entry modes and impute missing zips.

    Saves ``prepared_transactions``.
    """
    transactions, reports = (
        read_table(spark, data_dir, name)
        for name in ("card_transactions", "fraud_reports")
    )
    return Store(spark, output_dir).save(
        "prepared_transactions", clean_and_label(transactions, reports)
    )


PREPARE_TRANSACTIONS_SQL = f"WITH {PREPARED_SQL} SELECT * FROM prepared"


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history and count the occurrences of each row."""
    return deduplicate_with_counts(read_table(spark, data_dir, "card_transactions"))


DEDUPE_TRANSACTIONS_SQL = (
    "SELECT *, count(*) AS n_copies FROM card_transactions GROUP BY ALL"
)


def validate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the labelled history and list each transaction's rule violations."""
    return validate_rows(load_labelled(spark, data_dir)).select(
        "event_id", "is_fraud", "violations", "is_valid"
    )


VALIDATE_HISTORY_SQL = f"""
WITH {LABELLED_SQL}
SELECT event_id, is_fraud,
    concat_ws(
        ',',
        CASE WHEN transaction_amount <= 0 THEN 'amount_not_positive' END,
        CASE WHEN mcc IS NULL OR available_cash IS NULL THEN 'missing_value' END
    ) AS violations,
    violations = '' AS is_valid
FROM labelled
"""


def impute_merchant_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing zips per merchant and record the source transaction of each value."""
    return fill_zips_with_lineage(load_history(spark, data_dir)).select(
        "event_id",
        "merchant_id",
        "merchant_zip",
        "merchant_zip_imputed",
        "donor_event_id",
        "zip_origin",
    )


IMPUTE_MERCHANT_ZIP_SQL = f"""
WITH {HISTORY_SQL},
traced AS (
    SELECT event_id, merchant_id, merchant_zip, {FILLED_ZIP_SQL} AS merchant_zip_imputed,
        last_value(CASE WHEN merchant_zip IS NOT NULL THEN event_id END IGNORE NULLS)
            OVER (PARTITION BY merchant_id ORDER BY transaction_time, event_id) AS donor_event_id
    FROM history
)
SELECT *,
    CASE WHEN donor_event_id = event_id THEN 'own' WHEN donor_event_id IS NULL THEN 'missing' ELSE 'carried'
    END AS zip_origin
FROM traced
"""


def fraud_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fraud reports that are duplicated, lack a timestamp, predate their payment or match no payment."""
    table_names = ("fraud_reports", "card_transactions", "incoming_transactions")
    return audit_reports(*(read_table(spark, data_dir, name) for name in table_names))


FRAUD_REPORT_AUDIT_SQL = f"""
WITH {HISTORY_SQL}, {INCOMING_SQL},
reported AS (
    SELECT event_id, count(*) AS n_reports, count(DISTINCT reported_time) AS n_times,
        min(reported_time) AS first_reported, max(reported_time) AS last_reported,
        min(coalesce(history.transaction_time, incoming.transaction_time)) AS transaction_time
    FROM fraud_reports LEFT JOIN history USING (event_id) LEFT JOIN incoming USING (event_id)
    GROUP BY event_id
)
SELECT *,
    CASE WHEN transaction_time IS NULL THEN 'orphan' WHEN n_times = 0 THEN 'no_time'
        WHEN first_reported < transaction_time THEN 'before_transaction' ELSE 'ok' END AS status
FROM reported
"""


def report_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fraud's reporting delay and the account's additional fraud loss during that delay."""
    return compute_reporting_delays(load_labelled(spark, data_dir))


REPORT_DELAY_SQL = f"""
WITH {LABELLED_SQL}, frauds AS (SELECT * FROM labelled WHERE is_fraud = 1)
SELECT f.event_id, f.account_number, f.transaction_time, f.reported_time,
    (epoch_us(f.reported_time) - epoch_us(f.transaction_time)) / 6e7 AS delay_minutes,
    count(later.event_id) AS frauds_meanwhile,
    coalesce(sum(later.transaction_amount), 0) AS amount_meanwhile
FROM frauds f
LEFT JOIN frauds later ON later.account_number = f.account_number
    AND later.transaction_time > f.transaction_time AND later.transaction_time <= f.reported_time
GROUP BY ALL
"""


def label_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each month's label completeness over time, to show when data is mature enough for training."""
    return maturity_by_month(load_labelled(spark, data_dir))


LABEL_MATURITY_SQL = f"""
WITH {LABELLED_SQL}
SELECT date_trunc('month', transaction_time)::DATE AS month_start, horizon_days,
    count(*) AS n_transactions, count(reported_time) AS n_frauds,
    count(*) FILTER (reported_time <= transaction_time + to_hours(24 * horizon_days)) AS n_reported,
    n_reported / nullif(n_frauds, 0) AS reported_share
FROM (SELECT *, unnest([1, 7, 30, 90]) AS horizon_days FROM labelled)
GROUP BY 1, 2
"""
