"""Join the fraud report stream with the payment stream."""

from __future__ import annotations

from datetime import timedelta

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from swipewatch.functions.clock import to_micros, micros_between, minutes_between
from swipewatch.functions.metrics import fraud_rate
from swipewatch.operators.skew import Groups, salted_left_join, filter_by_keys
from swipewatch.sources.layout import BY_EVENT, BY_MERCHANT
from swipewatch.sources.scratch import materialize, materialize_with_metrics
from swipewatch.sources.store import StoreTransaction, Store
from swipewatch.streaming.feeds import drop_copies, read_seed, with_read_time
from swipewatch.streaming.sink import write_batches

REPORTING_PERIOD = timedelta(days=30)
STATE_RETENTION = timedelta(days=90)

_CONFIRMED_FRAUD_COLUMNS = ("event_id", "account_number", "transaction_amount")
_COUNT_COLUMNS = ("n_transactions", "n_frauds")


def start_fraud_confirmations(
    payments: DataFrame,
    reports: DataFrame,
    store: Store,
    period: timedelta = REPORTING_PERIOD,
    state_retention: timedelta = STATE_RETENTION,
    **options,
) -> StreamingQuery:
    """Maintain ``confirmed_frauds``: each payment with its earliest report within ``period`` after the transaction.

    There is no event-time watermark, so neither out-of-order input nor a bad timestamp can make Spark drop rows.
    A payment stays in state for ``period`` plus ``state_retention`` of processing time after it is read. A report
    with no match in state is looked up in the stored ``payments`` table, so results do not depend on processing
    time. Reported IDs, which are far fewer, are retained indefinitely because their payments may still arrive.

    Each ID is added to state once per batch, however often it is reported. Report times are appended to ``reports``.
    A batch reads only the time range that its payments could match, and Parquet statistics let it skip the rest.
    """
    reported_at = col("reported_time")
    paid_at = col("transaction_time")
    valid_reports = reports.select("event_id", reported_at).dropna()
    payment_events = with_read_time(
        payments.select(*_CONFIRMED_FRAUD_COLUMNS, paid_at), "_read_at"
    )
    reported_ids = with_read_time(
        valid_reports.select(col("event_id").alias("_reported_id")), "_heard_at"
    )
    within_retention = col("_heard_at") <= col("_read_at") + (period + state_retention)
    stream_matches = drop_copies(payment_events, ["event_id", "_read_at"]).join(
        drop_copies(reported_ids, reported_ids.columns),
        (col("event_id") == col("_reported_id")) & within_retention,
    )

    def upsert_confirmed_frauds(batch: DataFrame, txn: StoreTransaction) -> None:
        new_reports = (
            batch.select("event_id", unix_micros(reported_at).alias("reported_micros"))
            .dropna()
            .distinct()
        )
        state_matches = (
            batch.where("_met").select(*_CONFIRMED_FRAUD_COLUMNS, paid_at).distinct()
        )
        new_payments = (
            batch.where("NOT _met")
            .select(*_CONFIRMED_FRAUD_COLUMNS, paid_at)
            .distinct()
        )
        unmatched = materialize(
            new_reports.select("event_id")
            .distinct()
            .join(state_matches, "event_id", "left_anti")
        )
        stored_matches = filter_by_keys(
            store.read("payments", like=new_payments, keys_of=unmatched),
            unmatched,
            "event_id",
        )
        candidates, time_range = materialize_with_metrics(
            state_matches.union(stored_matches).distinct(),
            F.min(unix_micros(paid_at)),
            F.max(unix_micros(paid_at) + to_micros(period)),
        )
        reports_in_range = (
            store.read("reports", like=new_reports)
            .union(new_reports)
            .where(col("reported_micros").between(*map(lit, time_range)))
        )
        reports_in_range = reports_in_range.select(
            "event_id", timestamp_micros("reported_micros").alias("reported_time")
        )
        joined = salted_left_join(
            reports_in_range,
            candidates,
            Groups.of(reports_in_range, "event_id", identity=reports_in_range.columns),
        )
        matches = joined.where(
            micros_between(paid_at, reported_at).between(0, to_micros(period))
        ).groupBy(*_CONFIRMED_FRAUD_COLUMNS)
        delay = F.min(minutes_between(paid_at, reported_at)).alias("delay_minutes")
        txn.upsert(
            "confirmed_frauds",
            matches.agg(F.min(reported_at).alias("reported_time"), delay),
            ["event_id"],
        )
        txn.append("reports", new_reports)
        txn.append("payments", new_payments, BY_EVENT)

    tagged_payments = stream_matches.select(
        *_CONFIRMED_FRAUD_COLUMNS, paid_at, lit(True).alias("_met")
    )
    tagged_payments = tagged_payments.union(
        payments.select(*_CONFIRMED_FRAUD_COLUMNS, paid_at, lit(False))
    )
    return write_batches(
        tagged_payments.unionByName(valid_reports, allowMissingColumns=True),
        store,
        upsert_confirmed_frauds,
        **options,
    )


def _compute_merchant_risk(tallies: DataFrame) -> DataFrame:
    totals = tallies.groupBy("merchant_id").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    return totals.withColumn("risk_score", fraud_rate())


def seed_merchant_risk(store: Store, transactions: DataFrame) -> None:
    """Initialize ``merchant_risk``, if it is missing, from distinct historical payments with zero fraud counts."""
    if "merchant_risk" not in store:
        with store.change() as txn:
            txn.replace("payments", transactions.select("event_id", "merchant_id"))
            counts = transactions.withColumns(
                {"n_transactions": lit(1), "n_frauds": lit(0)}
            )
            txn.replace("merchant_risk", _compute_merchant_risk(counts), BY_MERCHANT)


def _current_batch_id() -> Column:
    """Return each row's micro-batch ID. Unlike a timestamp, it increases with every batch and is stable on replay."""

    @arrow_udf("long")
    def get_batch_id(values: pa.Array) -> pa.Array:
        return pa.repeat(
            int(TaskContext.get().getLocalProperty("streaming.sql.batchId")),
            len(values),
        )

    return get_batch_id(isnull("event_id"))


def start_merchant_risk(
    payments: DataFrame, reports: DataFrame, store: Store, **options
) -> StreamingQuery:
    """Upsert the merchants affected by each batch into ``merchant_risk``.

    Streaming state tracks the batch IDs of each event's first payment and first report. A fraud is therefore counted
    exactly once, in the batch where the later of the two arrives, regardless of the delay between them.
    """
    seed_payments = read_seed(store, "payments").withColumn("is_new", lit(False))
    new_payments = payments.select("event_id", "merchant_id", lit(True).alias("is_new"))
    reported_ids = reports.where(col("reported_time").isNotNull()).select("event_id")
    combined = seed_payments.unionByName(new_payments).unionByName(
        reported_ids, allowMissingColumns=True
    )

    is_report = isnull("is_new")
    payment = col("paid")
    report_batch = col("reported")
    current_batch = col("now")
    events = (
        combined.withColumn("batch", _current_batch_id())
        .groupBy("event_id")
        .agg(
            F.min(when(~is_report, struct("batch", "is_new", "merchant_id"))).alias(
                "paid"
            ),
            F.min(when(is_report, col("batch"))).alias("reported"),
            F.max("batch").alias("now"),
        )
    )
    is_new_payment = payment.is_new & (payment.batch == current_batch)
    is_new_fraud = (
        payment.isNotNull()
        & report_batch.isNotNull()
        & (greatest(payment.batch, report_batch) == current_batch)
    )
    changed_events = events.where(is_new_payment | is_new_fraud)
    counts = changed_events.select(
        payment.merchant_id, is_new_payment.cast("int"), is_new_fraud.cast("int")
    )

    def upsert_risk(batch: DataFrame, txn: StoreTransaction) -> None:
        increments = materialize(_compute_merchant_risk(batch))
        stored = filter_by_keys(
            store.read("merchant_risk", keys_of=increments), increments, "merchant_id"
        )
        txn.upsert(
            "merchant_risk",
            _compute_merchant_risk(increments.unionByName(stored)),
            ["merchant_id"],
        )

    return write_batches(
        counts.toDF("merchant_id", *_COUNT_COLUMNS),
        store,
        upsert_risk,
        output_mode="update",
        **options,
    )
