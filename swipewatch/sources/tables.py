"""Readers that load the input tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swipewatch.schema import TABLE_SCHEMAS, require_columns
from swipewatch.sources.filesystem import list_names
from swipewatch.sources.store import Store

PROCESSED_FOLDER = "processed"
_PREPARED_FROM_CSV = {
    "card_transactions": "prepared_transactions",
    "fraud_reports": "fraud_reports",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or folder) and fail if a declared column is missing.

    Without this check, Spark would fill a missing column with nulls. If the data folder was ingested from CSV
    files, transactions and fraud reports are read from its processed store instead.
    """
    path = f"{data_dir}/{name}.parquet"
    schema = TABLE_SCHEMAS[name]
    entries = list_names(spark, data_dir)
    if (
        name in _PREPARED_FROM_CSV
        and PROCESSED_FOLDER in entries
        and f"{name}.parquet" not in entries
    ):
        return (
            Store(spark, f"{data_dir}/{PROCESSED_FOLDER}")
            .read(_PREPARED_FROM_CSV[name])
            .select(*schema.names)
        )
    require_columns(spark.read.parquet(path), schema.names, path)
    return spark.read.schema(schema).parquet(path)


def create_local_table(
    spark: SparkSession, records: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it does not start a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )
