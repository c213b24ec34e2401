"""Tests that incremental loads handle corrections, replays and out-of-order data."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from swipewatch.operators import incremental
from swipewatch.operators.cleaning import fill_zips
from swipewatch.operators.incremental import (
    AccountTotals,
    LabelLedger,
    TransactionLedger,
)
from tests.compare import collect_by_event_id, frame
from tests.samples import at, make_payment, make_report, table

TWO_PARTITION_OPTIONS = {"n_deliveries": 2, "state_partitions": 2}


@pytest.fixture(scope="module")
def resumed_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("resumed")


def test_zip_imputation_skips_resends_and_reruns_from_correction_for_same_merchant(
    spark, store, monkeypatch
):
    history = [make_payment(f"e{n}", at(n), merchant=f"m{n % 10}") for n in range(100)]
    ledger, imputed_ids = TransactionLedger(store), []
    ledger.start(table(spark, history))

    def spy_fill_zips(df, **kwargs):
        imputed_ids.append(sorted(collect_by_event_id(df, "event_id")))
        return fill_zips(df, **kwargs)

    monkeypatch.setattr(incremental, "fill_zips", spy_fill_zips)
    ledger.merge(table(spark, history[:1]))
    ledger.merge(table(spark, [{**history[73], "merchant_zip": "A"}]))
    assert imputed_ids == [[], ["e73", "e83", "e93"]]
    actual = collect_by_event_id(ledger.read(), "merchant_zip_imputed", "merge_action")
    assert (actual["e0"], actual["e93"]) == (
        ("missing_zip", "resent"),
        ("A", "untouched"),
    )


def test_merchant_correction_updates_zips_for_both_merchants_and_is_idempotent(
    spark, store
):
    ledger = TransactionLedger(store)
    history = [
        make_payment("first", at(0), merchant_zip="A"),
        make_payment("moved", at(1), merchant_zip="B"),
    ]
    ledger.start(
        table(
            spark,
            [
                *history,
                make_payment("heir", at(2)),
                make_payment("elsewhere", at(9), merchant="other"),
            ],
        )
    )
    correction_df = table(
        spark, [make_payment("moved", at(5), merchant="other", merchant_zip="B")]
    )
    for _ in range(2):
        ledger.merge(correction_df)
        assert collect_by_event_id(
            ledger.read(), "merchant_zip_imputed", "merge_action"
        ) == {
            "first": ("A", "untouched"),
            "moved": ("B", "updated"),
            "heir": ("A", "untouched"),
            "elsewhere": ("B", "untouched"),
        }


def test_replayed_load_is_not_double_counted_even_with_new_load_id(spark, store):
    totals = AccountTotals(store)
    totals.start(table(spark, [make_payment("e1", amount=1.0)]))
    for load_id in ("monday", "monday", "resent"):
        totals.merge(
            table(
                spark, [make_payment("e1", amount=50.0), make_payment("e2", amount=3.0)]
            ),
            load_id,
        )
    actual = (
        totals.statistics().drop("account_number", "last_transaction_time").collect()
    )
    assert list(map(tuple, actual)) == [(2, 2.0, pytest.approx(2**0.5), 1)]


def test_merges_out_of_order_reports_and_quarantines_invalid_reports_once(spark, store):
    ledger = LabelLedger(store)
    ledger.start(
        table(spark, [make_payment("e1"), make_payment("e2")]),
        table(spark, [], "fraud_reports"),
    )
    for hours in (9, 3, 6):
        ledger.merge(
            table(
                spark,
                [
                    make_report("e1", at(hours)),
                    make_report("e2", None),
                    make_report("e3", at()),
                ],
                "fraud_reports",
            )
        )
    assert collect_by_event_id(ledger.read(), "is_fraud", "reported_time") == {
        "e1": (1, at(3)),
        "e2": (0, None),
    }
    assert collect_by_event_id(store.read("set_aside_reports"), "reason") == {
        "e2": "no_time",
        "e3": "orphan",
    }
