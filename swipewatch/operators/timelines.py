"""Persisted historical aggregates that support point-in-time lookups by key.

Each entry is valid for one key from ``at_micros`` to ``until_micros``, when later entries supersede it. New payments
only need the entries valid at their transaction time. For a payment newer than the history, these are the last few
entries for its key. A late-arriving payment gets the older entries that were valid when it occurred.

A timeline is bucketed by key and sorted by ``until_micros``, so a lookup reads only the buckets for its keys and
uses Parquet statistics to skip entries superseded before its earliest payment.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, unix_micros

from swipewatch.functions.clock import to_micros
from swipewatch.operators.skew import Groups, salted_left_join
from swipewatch.operators.windows import (
    Frame,
    Min,
    count_rows,
    add_running_aggregates,
    apply_with_lookback,
)
from swipewatch.sources.layout import Layout
from swipewatch.sources.scratch import materialize, materialize_with_metrics
from swipewatch.sources.store import StoreTransaction, Store

END_OF_TIME_MICROS = 2**63 - 1


@dataclass(frozen=True)
class Timeline:
    """A stored table ``name`` with the ``keys`` columns, ``event_id``, ``at_micros`` and ``until_micros``."""

    name: str
    keys: tuple[str, ...]

    def save(self, txn: StoreTransaction, entries_df: DataFrame) -> None:
        """Overwrite the table with ``entries_df`` as part of the store transaction ``txn``."""
        txn.replace(
            self.name, materialize(entries_df), Layout(self.keys, ["until_micros"])
        )

    def since(
        self, store: Store, start_micros: int, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Read the entries that are valid at or after ``start_micros``."""
        return store.read(self.name, keys_of=keys_of).where(
            col("until_micros") >= start_micros
        )

    def as_of(
        self, store: Store, payments_df: DataFrame, lookback: timedelta = timedelta(0)
    ) -> DataFrame:
        """Read each key's entries valid at any time from ``lookback`` before its first payment to its last."""
        payment_micros = unix_micros("transaction_time")
        bounds = (F.min(payment_micros) - to_micros(lookback)).alias("_first"), F.max(
            payment_micros
        ).alias("_last")
        ranges_df, (earliest,) = materialize_with_metrics(
            payments_df.groupBy(*self.keys).agg(*bounds), F.min("_first")
        )
        entries_df = self.since(
            store, END_OF_TIME_MICROS if earliest is None else earliest, ranges_df
        )
        overlaps_range = (col("until_micros") >= col("_first")) & (
            col("at_micros") <= col("_last")
        )
        matched_df = salted_left_join(
            entries_df, ranges_df, Groups.of(entries_df, *self.keys)
        ).where(overlaps_range)
        return materialize(matched_df.select(*entries_df.columns))


def add_validity_end(
    entries_df: DataFrame, groups: Groups, order_by: Sequence[str], n_retained: int = 1
) -> DataFrame:
    """Add ``until_micros``, the start time of the entry ``n_retained`` rows later in the same group.

    The ``order_by`` ordering must have no ties, and ``at_micros`` must be non-decreasing in that order.
    """
    if n_retained == 1:
        intervals_df = add_running_aggregates(
            entries_df, groups, order_by, until_micros=Min("at_micros", Frame.AFTER)
        )
        return intervals_df.withColumn(
            "until_micros", coalesce("until_micros", lit(END_OF_TIME_MICROS))
        )

    def add_until_micros(df: DataFrame, reverse_window: WindowSpec) -> DataFrame:
        return df.withColumn(
            "until_micros",
            lag("at_micros", n_retained, END_OF_TIME_MICROS).over(reverse_window),
        )

    ranked_df = add_running_aggregates(
        entries_df, groups, order_by, _from_last=count_rows(Frame.ONWARD)
    )
    ranked_df = materialize(ranked_df) if groups.heavy else ranked_df
    return apply_with_lookback(
        ranked_df, groups, ["_from_last"], n_retained, add_until_micros
    ).drop("_from_last")
