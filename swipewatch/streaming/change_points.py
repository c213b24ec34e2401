"""Streaming CUSUM change point detection that raises an alarm once the day confirming a sustained shift is complete.

Each micro-batch is aggregated to one level per feature and day and merged with the stored levels, so state grows with
the number of days, not payments. A day is settled once no more on-time payments can arrive for it. Only settled days
raise alarms, because a partial day's payments differ from a full day's even when there is no drift.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_date
from pyspark.sql.streaming import StreamingQuery

from swipewatch.operators import change_points
from swipewatch.operators.change_points import ALARM_LIMIT, SLACK
from swipewatch.operators.drift import DRIFT_NUMBERS, add_drift_numbers
from swipewatch.operators.skew import filter_new_events
from swipewatch.sources.layout import BY_EVENT
from swipewatch.sources.scratch import materialize
from swipewatch.sources.store import StoreTransaction, Store
from swipewatch.streaming.feeds import FEED_DISORDER
from swipewatch.streaming.velocity import get_first_open_day, write_on_time_payments


def seed_baseline(
    store: Store, history: DataFrame, features: Sequence[str] = DRIFT_NUMBERS
) -> None:
    """Save the baseline levels and event IDs of an already deduplicated ``history``, unless a baseline exists."""
    if store.value("followed", list(features)) != list(features):
        raise ValueError(
            f"this stream follows {store.value('followed')}; start a new one for {list(features)}"
        )
    if "usual_levels" not in store:
        with store.change() as txn:
            txn.replace(
                "usual_levels",
                change_points.usual_levels(add_drift_numbers(history), features),
            )
            txn.replace("baseline_events", history.select("event_id"), BY_EVENT)
            txn.put("followed", list(features))


def start_change_points(
    feed: DataFrame,
    store: Store,
    slack: float = SLACK,
    limit: float = ALARM_LIMIT,
    disorder: timedelta = FEED_DISORDER,
    **options,
) -> StreamingQuery:
    """Maintain ``daily_sums`` and append each settled day with an alarm to ``drift_alarms`` exactly once.

    Redelivered baseline payments are dropped; see :func:`write_on_time_payments` for other input filtering.
    """
    if "usual_levels" not in store:
        raise ValueError("the stream needs the baseline of seed_baseline")

    def process_batch(batch: DataFrame, txn: StoreTransaction) -> None:
        new_events = filter_new_events(
            batch, store.read("baseline_events", keys_of=batch)
        )
        delta = change_points.compute_daily_levels(
            add_drift_numbers(new_events), store.value("followed")
        )
        levels = change_points.merge_daily_levels(
            delta.union(store.read("daily_sums", like=delta).select(*delta.columns))
        )
        day = unix_date("activity_date")
        first_open_day = get_first_open_day(txn)
        prev_open_day = store.value("first_day")
        cusum = change_points.add_cusum(
            levels, store.read("usual_levels"), slack, limit
        )
        cusum = materialize(cusum.withColumn("is_settled", day < first_open_day))
        pending_days = (
            cusum if prev_open_day is None else cusum.where(day >= prev_open_day)
        )
        txn.replace("daily_sums", cusum)
        txn.append(
            "drift_alarms",
            pending_days.where("is_settled AND is_alarm").drop(
                "is_settled", "is_alarm"
            ),
        )
        txn.put("first_day", first_open_day)

    return write_on_time_payments(
        feed, store, process_batch, disorder, strict=True, **options
    )
