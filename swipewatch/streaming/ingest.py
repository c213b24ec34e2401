"""Ingest the live feed exactly once, routing invalid and late payments to separate tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from swipewatch.operators.validation import validate_rows
from swipewatch.sources.store import StoreTransaction, Store
from swipewatch.streaming.feeds import is_late, thinned_payments
from swipewatch.streaming.sink import write_batches

ROUTES = ("accepted", "invalid", "late")


def start_ingest(feed: DataFrame, store: Store, **options) -> StreamingQuery:
    """Deduplicate payments and append each one to the table named after its ``route``.

    This is the system of record, so there is no event-time watermark: a first delivery is never dropped for
    arriving out of order. The trade-off is that Spark's state store retains every event ID on disk.
    """
    route = (
        when(~col("is_valid"), "invalid").when(is_late(), "late").otherwise("accepted")
    )
    payments = thinned_payments(feed).dropDuplicates(["event_id"])
    routed = validate_rows(payments).select(*feed.columns, route.alias("route"))

    def append_by_route(batch: DataFrame, txn: StoreTransaction) -> None:
        for name in ROUTES:
            txn.append(name, batch.where(col("route") == name))

    return write_batches(routed, store, append_by_route, **options)


def read_ingested_payments(store: Store) -> DataFrame:
    """Return the union of ingested payments across all routes."""
    return reduce(DataFrame.unionByName, map(store.read, ROUTES))
