"""Incrementally loaded tables that write only the changed rows for each batch.

Each batch is committed atomically, and merges are idempotent by content, so an interrupted job is safe to rerun
and a redelivered batch is a no-op. Tables are bucketed by their lookup key, so a small batch reads only a small
part of each table.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    struct,
    unix_micros,
    when,
)

from swipewatch.functions.clock import timestamp_literal, utc_period_start
from swipewatch.functions.draws import content_digest
from swipewatch.functions.moments import merge_moments, moments
from swipewatch.operators.cleaning import (
    distinct_transactions,
    fill_zips,
    get_earliest_reports,
    label_transactions,
    get_latest_zips,
    ordered_zip_struct,
)
from swipewatch.operators.features import per_account_columns
from swipewatch.operators.skew import (
    Groups,
    apply_with_skew_isolation,
    salted_left_join,
    filter_by_keys,
    filter_new_events,
)
from swipewatch.schema import TRANSACTION_COLUMNS
from swipewatch.sources.layout import BY_ACCOUNT, BY_EVENT, BY_MERCHANT
from swipewatch.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from swipewatch.sources.screens import split_by_bloom_filter, with_slot_summary
from swipewatch.sources.store import StoreTransaction, Store


class IncrementalTable(ABC):
    """Base class for a stored table called ``name``. Subclasses implement the initial load and the batch merge."""

    name: str

    def __init__(self, store: Store) -> None:
        self.store = store

    def read(self, keys_of: DataFrame | None = None) -> DataFrame:
        """Read the current table contents; see :meth:`Store.read`."""
        return self.store.read(self.name, keys_of=keys_of)

    def start(self, *sources: DataFrame) -> None:
        """Run the initial load, unless the table already exists."""
        if self.name not in self.store:
            with scratch_scope(self.store.spark), self.store.change() as store_txn:
                self._start(store_txn, *sources)

    def merge(self, batch: DataFrame, batch_id: str | None = None) -> None:
        """Merge one batch. If ``batch_id`` was already applied, skip the batch without reading it."""
        if batch_id is None or not self.store.has_applied(batch_id):
            with scratch_scope(self.store.spark), self.store.change(
                batch_id
            ) as store_txn:
                self._merge(store_txn, batch)

    def merge_by_period(self, rows: DataFrame, time: str, period: str) -> None:
        """Merge one batch per UTC calendar ``period`` of the non-null column ``time``.

        Batch ids include a content digest, so only exact replays are skipped.
        """
        period_start = utc_period_start(time, period)
        for day, digest in sorted(
            rows.groupBy(period_start).agg(content_digest(*rows.columns)).collect()
        ):
            self.merge(rows.where(period_start == day), f"{self.name}:{day}:{digest}")

    @abstractmethod
    def _start(self, store_txn: StoreTransaction, *sources: DataFrame) -> None:
        """Stage the writes for the initial load in ``store_txn``."""

    @abstractmethod
    def _merge(self, store_txn: StoreTransaction, batch: DataFrame) -> None:
        """Stage the writes for ``batch`` in ``store_txn``."""


class AccountTotals(IncrementalTable):
    """Amount statistics per account, stored as mergeable moments. Each ``event_id`` is counted once."""

    name = "account_totals"

    def statistics(self) -> DataFrame:
        """Return each account's count, mean, standard deviation, last payment time and count added by merges."""
        amount_stats = per_account_columns(col("amounts"))
        return self.read().select(
            "account_number", *amount_stats, "last_transaction_time", "n_added"
        )

    def _start(self, store_txn: StoreTransaction, transactions: DataFrame) -> None:
        rows = distinct_transactions(transactions)
        store_txn.replace(
            self.name,
            self._totals(rows).withColumn("n_added", lit(0).cast("long")),
            BY_ACCOUNT,
        )
        store_txn.replace("counted_events", rows.select("event_id"), BY_EVENT)

    def _merge(self, store_txn: StoreTransaction, batch: DataFrame) -> None:
        payments = batch.select(
            "event_id", "account_number", "transaction_time", "transaction_amount"
        )
        counted_events = self.store.read("counted_events", keys_of=payments)
        new_events = materialize(
            filter_new_events(distinct_transactions(payments), counted_events)
        )
        stored = filter_by_keys(
            self.read(new_events), new_events, "account_number"
        ).select("account_number", struct("*").alias("old"))
        old, amounts = col("old"), col("amounts")
        merged = (
            self._totals(new_events)
            .join(stored, "account_number", "left")
            .select(
                "account_number",
                merge_moments(old.amounts, amounts).alias("amounts"),
                greatest(old.last_transaction_time, "last_transaction_time").alias(
                    "last_transaction_time"
                ),
                (coalesce(old.n_added, lit(0)) + amounts.n).alias("n_added"),
            )
        )
        store_txn.upsert(self.name, merged, ["account_number"])
        store_txn.append("counted_events", new_events.select("event_id"))

    @staticmethod
    def _totals(rows: DataFrame) -> DataFrame:
        return rows.groupBy("account_number").agg(
            moments("transaction_amount").alias("amounts"),
            F.max("transaction_time").alias("last_transaction_time"),
        )


class TransactionLedger(IncrementalTable):
    """Transactions with imputed zips and the last ``merge_action`` applied to each row.

    The table is bucketed by merchant, with ``event_merchants`` as a secondary index from event id to merchant.
    When a row changes merchant, a tombstone (a version with a null ``merge_action``) hides the old record.
    """

    name = "transactions"

    def read(self, keys_of: DataFrame | None = None) -> DataFrame:
        return super().read(keys_of).dropna(subset="merge_action")

    def _start(self, store_txn: StoreTransaction, transactions: DataFrame) -> None:
        """Stage the initial load, sharing one shuffle between zip imputation and bucketing."""
        deduplicated = distinct_transactions(transactions.select(*TRANSACTION_COLUMNS))
        rows, (n_rows,) = materialize_with_metrics(deduplicated, count("*"))

        def impute_zips(subset: DataFrame, merchant_groups: Groups) -> DataFrame:
            if not merchant_groups.heavy:
                subset = BY_MERCHANT.gather(subset, n_rows)
                merchant_groups = replace(merchant_groups, keys=("merchant_id", "_lot"))
            return fill_zips(subset, merchants=merchant_groups).drop("_lot")

        filled = apply_with_skew_isolation(
            rows, Groups.of(rows, "merchant_id", n_rows=n_rows), impute_zips
        )
        store_txn.replace(
            self.name,
            filled.withColumn("merge_action", lit("untouched")),
            BY_MERCHANT,
            n_rows,
        )
        store_txn.replace(
            "event_merchants", rows.select("event_id", "merchant_id"), BY_EVENT
        )

    def _merge(self, store_txn: StoreTransaction, batch: DataFrame) -> None:
        """Upsert transactions by ``event_id``.

        Zips are only forward-filled within a merchant, so they are recomputed just for the old and new merchants
        of changed rows, starting at each merchant's earliest affected transaction time. Only the latest zip is
        needed from the rows before that time.
        """
        index_candidates, _ = split_by_bloom_filter(
            self.store.read("event_merchants", keys_of=batch), batch, "event_id"
        )
        index_entries = materialize(filter_by_keys(index_candidates, batch, "event_id"))
        stored = self.read(
            index_entries.select("merchant_id").union(batch.select("merchant_id"))
        )
        old, cutoff = col("old"), col("_since")
        incoming = distinct_transactions(batch.select(*TRANSACTION_COLUMNS))
        match_candidates, _ = split_by_bloom_filter(stored, index_entries, "event_id")
        existing = filter_by_keys(match_candidates, index_entries, "event_id").select(
            "event_id", struct("*").alias("old")
        )
        is_unchanged = struct(*TRANSACTION_COLUMNS) == struct(
            *(old[name] for name in TRANSACTION_COLUMNS)
        )
        action = (
            when(old.isNull(), "inserted")
            .when(is_unchanged, "resent")
            .otherwise("updated")
        )
        to_merge = incoming.join(existing, "event_id", "left").where(
            ~is_unchanged | (old.merge_action == "untouched")
        )
        staged = materialize(to_merge.withColumn("merge_action", action))

        changes = staged.where(col("merge_action") != "resent")
        affected_times = changes.select("merchant_id", "transaction_time").union(
            changes.where(old.isNotNull()).select(old.merchant_id, old.transaction_time)
        )
        min_affected_times = affected_times.groupBy("merchant_id").agg(
            F.min("transaction_time").alias("_since")
        )
        merchant_cutoffs, (earliest_micros,) = materialize_with_metrics(
            min_affected_times, unix_micros(F.min(cutoff))
        )
        later_rows, prior_zips = self._cut(
            stored, merchant_cutoffs, earliest_micros or 0
        )
        stored_only = later_rows.join(staged, "event_id", "left_anti")
        batch_rows = staged.withColumns(
            {"merchant_zip_imputed": old.merchant_zip_imputed, "_loaded": lit(True)}
        )
        affected = (
            materialize(stored_only)
            .withColumn("_loaded", lit(False))
            .unionByName(batch_rows.drop("old"))
        )

        merchant_groups = Groups.of(affected, "merchant_id")
        with_cutoff = materialize(
            salted_left_join(affected, merchant_cutoffs, merchant_groups)
        )
        needs_refill = (col("transaction_time") >= cutoff).eqNullSafe(True)
        to_refill = with_cutoff.where(needs_refill).withColumnRenamed(
            "merchant_zip_imputed", "_was"
        )
        earlier_rows = prior_zips.union(
            with_cutoff.where(~needs_refill).select(*prior_zips.columns)
        )
        refilled = fill_zips(
            to_refill,
            earlier_zips=materialize(get_latest_zips(earlier_rows)),
            merchants=merchant_groups,
        )
        refill_updates = refilled.where(
            col("_loaded") | (col("merchant_zip_imputed") != col("_was"))
        )
        resent = with_cutoff.where(col("_loaded") & ~needs_refill)
        merchant_changes = changes.where(
            ~col("merchant_id").eqNullSafe(old.merchant_id)
        )
        tombstones = (
            merchant_changes.where(old.isNotNull())
            .select("old.*")
            .withColumn("merge_action", lit(None).cast("string"))
        )
        is_inserted = (col("_loaded") & (col("merge_action") == "inserted")).alias(
            "_inserted"
        )
        upserts = refill_updates.select(*stored.columns, is_inserted).union(
            resent.select(*stored.columns, is_inserted)
        )
        upserts = upserts.union(tombstones.withColumn("_inserted", lit(False)))
        store_txn.upsert(
            self.name,
            materialize(upserts),
            ["merchant_id", "event_id"],
            is_new="_inserted",
        )
        store_txn.upsert(
            "event_merchants",
            merchant_changes.select("event_id", "merchant_id"),
            ["event_id"],
        )

    @staticmethod
    def _cut(
        stored: DataFrame, merchant_cutoffs: DataFrame, earliest_micros: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return each affected merchant's rows not before its ``_since`` cutoff, and its latest zip before it.

        Most rows precede every cutoff in their merchant's slot, so they are reduced to latest zips without a join.
        """
        time = col("transaction_time")
        cutoff = col("_since")
        slot_cutoff = col("_bound")
        with_slot_cutoff = with_slot_summary(
            stored, merchant_cutoffs, ["merchant_id"], F.min(cutoff).alias("_bound")
        )
        is_recent = time.isNull() | (
            (time >= timestamp_literal(earliest_micros)) & (time >= slot_cutoff)
        )
        recent = materialize(
            with_slot_cutoff.where(slot_cutoff.isNotNull() & is_recent).drop("_bound")
        )
        with_cutoff = salted_left_join(
            recent, merchant_cutoffs, Groups.of(recent, "merchant_id")
        )
        later_rows = with_cutoff.where(
            cutoff.isNotNull() & (time.isNull() | (time >= cutoff))
        )
        earlier_rows = (
            with_slot_cutoff.where(time < slot_cutoff)
            .drop("_bound")
            .union(with_cutoff.where(time < cutoff).drop("_since"))
        )
        rows_with_zip = earlier_rows.where(col("merchant_zip").isNotNull())
        prior_zips = rows_with_zip.groupBy("merchant_id").agg(
            F.max(ordered_zip_struct()).alias("_last")
        )
        return later_rows.drop("_since"), prior_zips.select("merchant_id", "_last.*")


class LabelLedger(IncrementalTable):
    """Each transaction's current label, earliest report time and label at the initial load (``was_fraud``).

    Reports with no timestamp or no matching transaction are quarantined in ``set_aside_reports`` with a ``reason``.
    """

    name = "labels"

    def _start(
        self, store_txn: StoreTransaction, transactions: DataFrame, reports: DataFrame
    ) -> None:
        rows = distinct_transactions(transactions).select(
            "event_id", "transaction_time"
        )
        labels = label_transactions(rows, reports).withColumn(
            "was_fraud", col("is_fraud")
        )
        store_txn.replace(
            self.name,
            labels.select(*rows.columns, "was_fraud", "is_fraud", "reported_time"),
            BY_EVENT,
        )
        self._set_aside(store_txn, reports, filter_by_keys(rows, reports, "event_id"))

    def _merge(self, store_txn: StoreTransaction, batch: DataFrame) -> None:
        stored_labels = materialize(filter_by_keys(self.read(batch), batch, "event_id"))
        candidates = stored_labels.join(
            get_earliest_reports(batch).withColumnRenamed("reported_time", "_offered"),
            "event_id",
        )
        to_update = candidates.where(
            col("reported_time").isNull() | (col("_offered") < col("reported_time"))
        )
        relabelled = to_update.withColumns(
            {"reported_time": col("_offered"), "is_fraud": lit(1)}
        )
        store_txn.upsert(self.name, relabelled.drop("_offered"), ["event_id"])
        self._set_aside(store_txn, batch, stored_labels)

    def _set_aside(
        self, store_txn: StoreTransaction, reports: DataFrame, known_events: DataFrame
    ) -> None:
        reports = reports.select("event_id", "reported_time").distinct()
        event_groups = Groups.of(reports, "event_id", identity=reports.columns)
        joined = salted_left_join(
            reports, known_events.select("event_id", "transaction_time"), event_groups
        )
        reason = when(col("transaction_time").isNull(), "orphan").when(
            col("reported_time").isNull(), "no_time"
        )
        invalid_reports = joined.select(
            *reports.columns, reason.alias("reason")
        ).dropna(subset="reason")
        already_quarantined = self.store.read(
            "set_aside_reports", like=invalid_reports, keys_of=reports
        )
        store_txn.append(
            "set_aside_reports", invalid_reports.subtract(already_quarantined), BY_EVENT
        )
