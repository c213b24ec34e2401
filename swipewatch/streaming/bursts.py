"""Streaming sessionization of each account's payments into bursts, with alerts for large bursts.

Each burst is stored as one aggregate row, so a continuously active account needs no extra state. A micro-batch merges
its payments with the open bursts of its own accounts only; an out-of-order payment may move a burst's start or merge
two bursts. Once a day, bursts that no on-time payment can extend are closed and moved out of ``open_bursts``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from swipewatch.functions.clock import MICROS_PER_DAY, to_micros
from swipewatch.operators.bursts import IDLE_MINUTES, add_burst_numbers
from swipewatch.operators.skew import filter_groups_by_keys
from swipewatch.schema import TIME_ORDER
from swipewatch.sources.layout import BY_ACCOUNT
from swipewatch.sources.scratch import materialize
from swipewatch.sources.store import StoreTransaction, Store
from swipewatch.streaming.feeds import FEED_DISORDER
from swipewatch.streaming.velocity import get_first_open_day, write_on_time_payments

ALERT_PAYMENT_THRESHOLD = 5

# A burst takes its event ID and transaction time from its first payment.
_KEY = ["account_number", "event_id"]


def start_burst_detection(
    feed: DataFrame,
    store: Store,
    idle_gap: timedelta = timedelta(minutes=IDLE_MINUTES),
    alert_threshold: int = ALERT_PAYMENT_THRESHOLD,
    disorder: timedelta = FEED_DISORDER,
    **options,
) -> StreamingQuery:
    """Maintain ``open_bursts`` and ``closed_bursts``; see :func:`write_on_time_payments` for input filtering.

    A burst is appended to ``burst_alerts`` as of the end of the batch in which it reaches ``alert_threshold``
    payments, unless one of the bursts merged into it had already reached the threshold.
    """
    if idle_gap < timedelta(0) or alert_threshold < 1:
        raise ValueError(
            f"a gap cannot be negative and an alert needs a payment, got {idle_gap} and {alert_threshold}"
        )

    def process_batch(batch: DataFrame, txn: StoreTransaction) -> None:
        new_bursts = _to_single_payment_bursts(batch)
        size = col("n_transactions")
        previous_size = col("n_before")
        candidates = store.read(
            "open_bursts", like=new_bursts, keys_of=new_bursts
        ).where(size > 0)
        affected = materialize(
            filter_groups_by_keys(candidates, new_bursts, "account_number")
        )
        merged = materialize(_merge(affected, new_bursts, idle_gap))
        alerts = merged.where(
            (previous_size < alert_threshold) & (size >= alert_threshold)
        )
        txn.append(
            "burst_alerts", _rename_for_output(alerts.select(*new_bursts.columns))
        )

        first_open_day = get_first_open_day(txn)
        if first_open_day == store.value("first_day"):
            # When a burst's first payment changes, so does its key. A zero-count tombstone hides the old row.
            tombstones = affected.join(merged, _KEY, "left_anti").withColumn(
                "n_transactions", lit(0).cast("long")
            )
            updated = merged.where(size > previous_size).select(*new_bursts.columns)
            txn.upsert("open_bursts", updated.unionByName(tombstones), _KEY)
        else:
            unaffected = (
                store.read("open_bursts", like=new_bursts)
                .where(size > 0)
                .join(affected, _KEY, "left_anti")
            )
            bursts = merged.select(*new_bursts.columns).unionByName(unaffected)
            is_open = (
                unix_micros("end_time") + to_micros(idle_gap)
                >= first_open_day * MICROS_PER_DAY
            )
            txn.replace("open_bursts", bursts.where(is_open), BY_ACCOUNT)
            txn.append("closed_bursts", _rename_for_output(bursts.where(~is_open)))
            txn.put("first_day", first_open_day)

    payments = feed.select(
        "account_number", *TIME_ORDER, "transaction_amount", "received_time"
    )
    return write_on_time_payments(
        payments, store, process_batch, disorder, strict=True, **options
    )


def read_bursts(store: Store) -> DataFrame:
    """Return all bursts with an ``is_closed`` flag. Closed bursts never change."""
    open_bursts = _rename_for_output(
        store.read("open_bursts").where("n_transactions > 0")
    ).withColumn("is_closed", lit(False))
    return (
        store.read("closed_bursts")
        .withColumn("is_closed", lit(True))
        .unionByName(open_bursts)
    )


def _to_single_payment_bursts(payments: DataFrame) -> DataFrame:
    return payments.select(
        *_KEY,
        "transaction_time",
        col("transaction_time").alias("end_time"),
        lit(1).cast("long").alias("n_transactions"),
        col("transaction_amount").alias("total_amount"),
        col("transaction_amount").alias("max_amount"),
    )


def _merge(stored: DataFrame, new: DataFrame, idle_gap: timedelta) -> DataFrame:
    """Merge stored and new bursts. ``n_before`` is the size of the largest stored burst merged into each result."""
    combined = stored.withColumn("n_before", col("n_transactions")).unionByName(
        new.withColumn("n_before", lit(0))
    )
    return (
        add_burst_numbers(combined, idle_gap, until="end_time")
        .groupBy("account_number", "burst_no")
        .agg(
            F.min(struct(*TIME_ORDER)).event_id.alias("event_id"),
            F.min("transaction_time").alias("transaction_time"),
            *(F.sum(name).alias(name) for name in ("n_transactions", "total_amount")),
            *(
                F.max(name).alias(name)
                for name in ("end_time", "max_amount", "n_before")
            ),
        )
    )


def _rename_for_output(bursts: DataFrame) -> DataFrame:
    return bursts.withColumnsRenamed(
        {"event_id": "first_event_id", "transaction_time": "start_time"}
    )
