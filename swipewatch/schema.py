"""Input table schemas and the column names shared across operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRANSACTION_SCHEMA = _schema(
    event_id=StringType(),
    transaction_time=TimestampType(),
    account_number=StringType(),
    merchant_id=StringType(),
    mcc=StringType(),
    merchant_country=StringType(),
    merchant_zip=StringType(),
    pos_entry_mode=IntegerType(),
    transaction_amount=DoubleType(),
    available_cash=DoubleType(),
)
INCOMING_SCHEMA = StructType(
    [*TRANSACTION_SCHEMA, StructField("received_time", TimestampType())]
)
REPORT_SCHEMA = _schema(event_id=StringType(), reported_time=TimestampType())
SCORER_LOG_SCHEMA = _schema(
    event_id=StringType(), scorer=StringType(), score=DoubleType()
)
LINES_SCHEMA = _schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)
CENTROID_SCHEMA = _schema(
    zip=StringType(),
    country=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
)

TABLE_SCHEMAS = {
    "card_transactions": TRANSACTION_SCHEMA,
    "incoming_transactions": INCOMING_SCHEMA,
    "fraud_reports": REPORT_SCHEMA,
    "scorer_log": SCORER_LOG_SCHEMA,
    "transaction_csv_lines": LINES_SCHEMA,
    "report_csv_lines": LINES_SCHEMA,
    "zip_centroids": CENTROID_SCHEMA,
}

# Maps each column to its header name in the raw CSV files.
SOURCE_NAMES = {
    "event_id": "eventId",
    "transaction_time": "transactionTime",
    "account_number": "accountNumber",
    "merchant_id": "merchantId",
    "mcc": "mcc",
    "merchant_country": "merchantCountry",
    "merchant_zip": "merchantZip",
    "pos_entry_mode": "posEntryMode",
    "transaction_amount": "transactionAmount",
    "available_cash": "availableCash",
    "reported_time": "reportedTime",
}

TRANSACTION_COLUMNS = tuple(TRANSACTION_SCHEMA.names)
LINE_KEY = ("file_name", "line_no")
PAIR_KEY = ("account_number", "merchant_id")

# Timestamps are not unique, so both orderings use event_id as a tiebreaker.
TIME_ORDER = ("transaction_time", "event_id")
ARRIVAL_ORDER = ("received_time", "event_id")


def require_columns(df: DataFrame, columns: Iterable[str], context: str) -> None:
    """Raise a ``ValueError`` listing any of ``columns`` that are missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"{context}: missing required column(s) {', '.join(missing)}")
