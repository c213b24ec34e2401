"""Helpers for comparing results against DuckDB and brute-force reference implementations."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import duckdb
import numpy as np
import pandas as pd

from swipewatch.schema import TABLE_SCHEMAS


def frame(df):
    return df.toArrow().to_pandas()


def collect_by_event_id(df, *columns):
    """Map each ``event_id`` to its value in one column, or to a tuple of values for several columns."""
    records = df.toArrow().to_pylist()
    by_event_id = {
        r["event_id"]: (
            r[columns[0]] if len(columns) == 1 else tuple(map(r.get, columns))
        )
        for r in records
    }
    assert len(by_event_id) == len(records), "an event_id occurs twice"
    return by_event_id


def run_sql(data_dir, sql, **frames):
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, df in frames.items():
            conn.register(name, df)
        return conn.sql(sql).to_arrow_table().to_pandas()


def assert_frames_equal(actual, expected):
    """Assert that columns, types and rows match, ignoring row order and allowing a small floating-point tolerance."""
    assert list(actual.columns) == list(expected.columns)
    sort_columns = [
        name for name in expected.columns if expected[name].dtype.kind != "f"
    ]
    actual, expected = (
        df.sort_values(sort_columns, ignore_index=True) for df in (actual, expected)
    )
    pd.testing.assert_frame_equal(actual, expected, rtol=1e-9, atol=1e-9)


def run_concurrently(tasks):
    """Run tasks concurrently, since small Spark jobs leave most cores idle. Return completed futures by task name."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(task) for name, task in tasks.items()}


def pairwise_auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    fraud_scores = scores[labels == 1, None]
    legitimate_scores = scores[labels == 0]
    return np.mean(
        (fraud_scores > legitimate_scores) + 0.5 * (fraud_scores == legitimate_scores)
    )


@contextmanager
def session_setting(spark, name, value):
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)
