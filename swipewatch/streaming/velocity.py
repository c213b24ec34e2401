"""Compute account velocity and hourly merchant totals from the live feed with bounded state."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    first,
    greatest,
    length,
    lit,
    sequence,
    shiftright,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from swipewatch.functions.clock import MICROS_PER_DAY, to_micros, utc_hour_start
from swipewatch.operators.behaviour import ONE_DAY, window_suffix
from swipewatch.operators.cleaning import distinct_transactions
from swipewatch.operators.skew import Groups, filter_by_keys, filter_groups_by_keys
from swipewatch.operators.windows import (
    Frame,
    Sum,
    count_rows,
    add_running_aggregates,
    add_trailing_aggregates,
)
from swipewatch.schema import ARRIVAL_ORDER
from swipewatch.sources.scratch import materialize
from swipewatch.sources.store import StoreTransaction, Store
from swipewatch.streaming.feeds import FEED_DISORDER, MAX_LATENESS, drop_copies, is_late
from swipewatch.streaming.sink import write_batches

_WINDOW_KEY = ("merchant_id", "start_micros")
_PAYMENT_COLUMNS = (
    "event_id",
    "account_number",
    "transaction_time",
    "transaction_amount",
)


def compute_velocity_on_arrival(
    batch: DataFrame, history: DataFrame, window_size: timedelta = ONE_DAY
) -> DataFrame:
    """Return each payment's trailing-window count and spend, using only payments that had arrived by then.

    This depends on both arrival order and transaction time, which a single window cannot express. Instead, number
    each account's arrivals and, at successive levels, pair adjacent blocks of 1, 2, 4, ... rows. For any two
    arrivals, exactly one level puts the earlier in the left block of a pair and the later in the right. Within a
    pair only transaction time matters, so a trailing window suffices. The cost is ``O(n log n)`` for ``n`` arrivals.
    """
    accounts = Groups.of(batch, "account_number")
    numbered = materialize(
        add_running_aggregates(
            batch,
            accounts,
            ARRIVAL_ORDER,
            _number=count_rows(Frame.BEFORE),
            _n=count_rows(Frame.WHOLE),
        )
    )
    # At level -1, earlier batches form the left block and the whole current batch forms the right.
    level = col("_level")
    block_index = call_function("shiftright", col("_number"), level)
    exploded = numbered.withColumn(
        "_level", explode(sequence(lit(-1), length(F.bin(col("_n") - 1)) - 1))
    )
    arrivals = exploded.select(
        *_PAYMENT_COLUMNS,
        level,
        when(level < 0, 1).otherwise(block_index).alias("_run"),
    )
    account_history = filter_groups_by_keys(
        history, batch, "account_number"
    ).withColumns({"_level": lit(-1), "_run": lit(0)})

    is_left = col("_run") % 2 == 0
    partial_totals = add_trailing_aggregates(
        arrivals.unionByName(account_history).withColumn(
            "_pair", shiftright("_run", 1)
        ),
        ["account_number", "_level", "_pair"],
        "transaction_time",
        window_size,
        _count=Sum(is_left.cast("int")),
        _amount=Sum(when(is_left, col("transaction_amount"))),
    )
    suffix = window_suffix(window_size)
    by_payment = partial_totals.where(~is_left).groupBy("event_id", "account_number")
    return by_payment.agg(
        (F.sum("_count") + 1).alias(f"count_{suffix}"),
        (F.sum("_amount") + first("transaction_amount")).alias(f"amount_{suffix}"),
    )


def start_account_velocity(
    feed: DataFrame,
    store: Store,
    window_size: timedelta = ONE_DAY,
    watermark_delay: timedelta = FEED_DISORDER,
    **options,
) -> StreamingQuery:
    """Append the output of :func:`compute_velocity_on_arrival` to ``account_velocity``.

    See :func:`write_on_time_payments` for which payments are counted. They are also appended to ``counted_payments``,
    which is pruned whenever a whole day can no longer fall within any future window.
    """

    def append_velocity(batch: DataFrame, txn: StoreTransaction) -> None:
        paid_micros = col("paid_micros")
        payments = batch.select(
            *_PAYMENT_COLUMNS, unix_micros("transaction_time").alias("paid_micros")
        )
        history = store.read("counted_payments", like=payments)
        recent = history.where(
            paid_micros
            >= lit(payments.agg(F.min(paid_micros) - to_micros(window_size)).first()[0])
        )
        txn.append(
            "account_velocity",
            compute_velocity_on_arrival(
                batch, recent.select(*_PAYMENT_COLUMNS), window_size
            ),
        )

        first_day = get_first_open_day(txn, window_size)
        if first_day == store.value("first_day"):
            txn.append("counted_payments", payments)
        else:
            txn.replace(
                "counted_payments",
                history.union(payments).where(
                    paid_micros >= first_day * MICROS_PER_DAY
                ),
            )
            txn.put("first_day", first_day)

    return write_on_time_payments(
        feed.select(*_PAYMENT_COLUMNS, "received_time"),
        store,
        append_velocity,
        watermark_delay,
        strict=True,
        **options,
    )


def start_merchant_windows(
    feed: DataFrame, store: Store, watermark_delay: timedelta = FEED_DISORDER, **options
) -> StreamingQuery:
    """Maintain hourly totals per merchant by transaction time; see :func:`write_on_time_payments` for what is counted.

    A batch reads only the hours that it spans, and upserts into ``hourly_totals`` only the windows that it changes.
    Windows are not held in streaming state, so a future-dated payment cannot close one early.
    """

    def upsert_hourly_totals(batch: DataFrame, txn: StoreTransaction) -> None:
        increments = batch.select(
            "merchant_id",
            unix_micros(utc_hour_start("transaction_time")).alias("start_micros"),
            lit(1).cast("long").alias("n_transactions"),
            col("transaction_amount").alias("total_amount"),
            col("transaction_amount").alias("max_amount"),
        )
        first_hour, last_hour = map(
            lit, increments.agg(F.min("start_micros"), F.max("start_micros")).first()
        )
        stored = store.read("hourly_totals", like=increments).where(
            col("start_micros").between(first_hour, last_hour)
        )
        windows = increments.unionByName(
            filter_by_keys(stored, increments, *_WINDOW_KEY)
        ).groupBy(*_WINDOW_KEY)
        totals = windows.agg(
            F.sum("n_transactions").alias("n_transactions"),
            F.sum("total_amount").alias("total_amount"),
            F.max("max_amount").alias("max_amount"),
        )
        txn.upsert("hourly_totals", totals, _WINDOW_KEY)

    payments = feed.select(
        "event_id",
        "merchant_id",
        "transaction_time",
        "transaction_amount",
        "received_time",
    )
    return write_on_time_payments(
        payments, store, upsert_hourly_totals, watermark_delay, **options
    )


def read_merchant_windows(store: Store) -> DataFrame:
    """Return all hourly merchant totals written so far."""
    totals = store.read("hourly_totals").withColumnRenamed(
        "start_micros", "window_start"
    )
    return totals.withColumn("window_start", timestamp_micros("window_start"))


def get_first_open_day(
    txn: StoreTransaction, lookback: timedelta = timedelta(0)
) -> int:
    """Return the earliest epoch day that a strict stream's future payments or their ``lookback`` windows can cover."""
    return (
        (txn.value("horizon") or 0) - to_micros(MAX_LATENESS + lookback)
    ) // MICROS_PER_DAY


def write_on_time_payments(
    feed: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, StoreTransaction], None],
    watermark_delay: timedelta,
    strict: bool = False,
    **options,
) -> StreamingQuery:
    """Filter out late payments, deduplicate the rest and write them with :func:`write_batches`.

    A redelivered payment keeps its original ``received_time``, so IDs are retained only for ``watermark_delay``
    behind the latest ``received_time``. An older row may be a duplicate or a first delivery. Unless it can still be
    counted, it goes to the ``stragglers`` table so that it is not silently dropped. A ``strict`` stream never counts
    rows at or behind the watermark (stored as ``horizon``), so it can discard data that only such rows would need.
    """
    on_time = feed.where(~is_late())
    watermarked = on_time.withWatermark(
        "received_time", f"{int(watermark_delay.total_seconds())} seconds"
    )
    deduplicated = drop_copies(watermarked, ["event_id", "received_time"]).withColumn(
        "_counts", lit(True)
    )

    def route_batch(batch: DataFrame, txn: StoreTransaction) -> None:
        watermark = lit(store.value("horizon")).cast("long")
        received_micros = unix_micros("received_time")
        counted = batch.where("_counts").drop("_counts")
        behind_watermark = batch.where(received_micros <= watermark).drop("_counts")
        if strict:
            counted = counted.where(watermark.isNull() | (received_micros > watermark))
        txn.put(
            "horizon",
            batch.agg(
                greatest(F.max(received_micros) - to_micros(watermark_delay), watermark)
            ).first()[0],
        )
        process_batch(counted, txn)
        uncounted = distinct_transactions(behind_watermark).join(
            counted.where(received_micros <= watermark), "event_id", "left_anti"
        )
        txn.append("stragglers", uncounted)

    return write_batches(
        deduplicated.union(on_time.withColumn("_counts", lit(False))),
        store,
        route_batch,
        **options,
    )
