"""Jobs that update stored tables incrementally. Rerunning on the same store resumes from the last load."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from swipewatch.functions.clock import utc_midnight
from swipewatch.operators.incremental import (
    AccountTotals,
    LabelLedger,
    TransactionLedger,
)
from swipewatch.plans.inputs import (
    FILLED_ZIP_SQL,
    HISTORY_SQL,
    INCOMING_SQL,
    LABELLED_SQL,
)
from swipewatch.sources.store import Store
from swipewatch.sources.tables import read_table


def refresh_account_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed into stored account statistics in monthly batches, without reprocessing the history."""
    totals = AccountTotals(Store(spark, output_dir))
    totals.start(read_table(spark, data_dir, "card_transactions"))
    totals.merge_by_period(
        read_table(spark, data_dir, "incoming_transactions"), "received_time", "month"
    )
    return totals.statistics()


REFRESH_ACCOUNT_PROFILES_SQL = f"""
WITH {HISTORY_SQL}, {INCOMING_SQL}
SELECT account_number, count(*) AS transactions_per_account,
    avg(transaction_amount) AS average_transaction_amount_per_account,
    coalesce(stddev_samp(transaction_amount), 0) AS std_transaction_amount_per_account,
    max(transaction_time) AS last_transaction_time, count(received_time) AS n_added
FROM (SELECT * FROM history UNION ALL BY NAME SELECT * FROM incoming ANTI JOIN history USING (event_id))
GROUP BY account_number
"""


def upsert_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected payments into the stored history and recompute the affected imputed zips."""
    ledger = TransactionLedger(Store(spark, output_dir))
    ledger.start(read_table(spark, data_dir, "card_transactions"))
    ledger.merge(read_table(spark, data_dir, "incoming_transactions"))
    return ledger.read()


UPSERT_TRANSACTIONS_SQL = f"""
WITH {HISTORY_SQL}, arrived AS (SELECT DISTINCT * EXCLUDE (received_time) FROM incoming_transactions),
merged AS (
    SELECT *, 'untouched' AS outcome FROM history ANTI JOIN arrived USING (event_id)
    UNION ALL SELECT *, 'inserted' FROM arrived ANTI JOIN history USING (event_id)
    UNION ALL SELECT *, 'resent' FROM (FROM arrived INTERSECT FROM history)
    UNION ALL SELECT *, 'updated' FROM (FROM arrived EXCEPT FROM history) SEMI JOIN history USING (event_id)
)
SELECT * EXCLUDE (outcome), {FILLED_ZIP_SQL} AS merchant_zip_imputed, outcome AS merge_action FROM merged
"""


def upsert_late_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_off: date = date(2023, 10, 1),
) -> DataFrame:
    """Label the history as of ``cut_off``, then upsert late-arriving fraud reports in quarterly batches."""
    reports = read_table(spark, data_dir, "fraud_reports")
    is_late = (col("reported_time") >= utc_midnight(cut_off)).eqNullSafe(True)
    labels = LabelLedger(Store(spark, output_dir))
    labels.start(
        read_table(spark, data_dir, "card_transactions"), reports.where(~is_late)
    )
    labels.merge_by_period(reports.where(is_late), "reported_time", "quarter")
    return labels.read()


UPSERT_LATE_REPORTS_SQL = f"""
WITH {LABELLED_SQL}
SELECT event_id, transaction_time,
    coalesce(reported_time < TIMESTAMPTZ '2023-10-01 00:00:00+00', false)::INT AS was_fraud,
    is_fraud, reported_time
FROM labelled
"""
