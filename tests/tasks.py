"""Helpers for measuring row counts per Spark task."""

from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import session_setting

TASK_ROWS = 1_000
# Tasks process whole hash partitions or row groups, so their row counts vary around the target.
MAX_TASK_ROWS = 1_500


@contextmanager
def small_tasks(spark):
    """Set the target task size to ``TASK_ROWS`` and yield a list that records the row count each task writes."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def spy_write(self, path):
        original_write(self, path)
        row_counts.extend(
            fragment.count_rows() for fragment in pq.ParquetDataset(path).fragments
        )

    with (
        pytest.MonkeyPatch.context() as patch,
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1"
        ),
        session_setting(spark, "spark.sql.files.openCostInBytes", "1"),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        patch.setattr("swipewatch.session.MAX_TASK_ROWS", TASK_ROWS)
        patch.setattr(DataFrameWriter, "parquet", spy_write)
        yield row_counts


def generate_payments(spark, start, end):
    """Generate synthetic payments one minute apart, with 5,000 accounts mapped one-to-one to merchants."""
    return spark.range(start, end).selectExpr(
        "string(id) AS event_id",
        "timestamp_seconds(60 * id) AS transaction_time",
        "string(id % 5000) AS account_number",
        "string(id % 5000) AS merchant_id",
        "'5411' AS mcc",
        "'826' AS merchant_country",
        "'AB1' AS merchant_zip",
        "5 AS pos_entry_mode",
        "double(id % 7) AS transaction_amount",
        "100d AS available_cash",
    )
