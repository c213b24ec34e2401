"""Tests for bucket pruning: small loads and batches read only the relevant buckets and entries."""

from functools import partial
from pathlib import Path

import pytest
from swipewatch.operators.incremental import (
    AccountTotals,
    LabelLedger,
    TransactionLedger,
)
from swipewatch.sources import layout
from swipewatch.sources.store import Store
from swipewatch.sources.tables import read_table, create_local_table
from tests.compare import collect_by_event_id, frame, run_concurrently
from tests.samples import at, make_payment, make_report, table

HISTORY = [
    make_payment(f"e{n}", at(n), f"a{n % 256}", f"m{n % 256}", merchant_zip=f"z{n}")
    for n in range(512)
]
SUMMARISED_FEATURES = ["distance", "risk"]


@pytest.fixture
def files_read(monkeypatch):
    """Force small tables into many buckets and record the input files of every planned store scan."""
    input_files = set()
    original_read = layout.Layout.read

    def spy_read(*args):
        scans = original_read(*args)
        input_files.update(
            uri.removeprefix("file://") for scan in scans for uri in scan.inputFiles()
        )
        return scans

    monkeypatch.setattr(layout, "ROWS_PER_SQUARED_BUCKET", 1)
    monkeypatch.setattr(layout.Layout, "read", spy_read)
    return input_files


def test_single_row_load_prunes_most_files(spark, tmp_path, files_read):
    history_df = table(spark, HISTORY)
    correction = make_payment("e7", at(1), "a7", "m8")

    def totals(store):
        AccountTotals(store).start(history_df)
        AccountTotals(store).merge(table(spark, [make_payment("new", account="a7")]))

    def ledger(store):
        TransactionLedger(store).start(history_df)
        TransactionLedger(store).merge(table(spark, [correction]))

    def labels(store):
        LabelLedger(store).start(history_df, table(spark, [], "fraud_reports"))
        LabelLedger(store).merge(
            table(spark, [make_report("e7", at(9))], "fraud_reports")
        )

    stores = {
        load_fn: Store(spark, str(tmp_path / load_fn.__name__))
        for load_fn in (totals, ledger, labels)
    }
    for load_fn, future in run_concurrently(
        {load_fn: partial(load_fn, store) for load_fn, store in stores.items()}
    ).items():
        future.result()
        stored_files = set(map(str, Path(stores[load_fn].path).rglob("*.parquet")))
        assert len(stored_files) > 16 and len(stored_files & files_read) == (
            3 if load_fn is ledger else 2
        )
    assert AccountTotals(stores[totals]).statistics().where("n_added = 1").first()[
        :2
    ] == ("a7", 3)
    assert collect_by_event_id(
        LabelLedger(stores[labels]).read().where("is_fraud = 1"), "reported_time"
    ) == {"e7": at(9)}
    merchants = collect_by_event_id(
        TransactionLedger(stores[ledger]).read(), "merchant_id"
    )
    assert merchants == {
        record["event_id"]: record["merchant_id"] for record in [*HISTORY, correction]
    }


@pytest.mark.parametrize("n_keys", [0, 3, 300])
def test_bucket_pruning_returns_latest_version_of_each_key(
    spark, store, files_read, n_keys
):
    def make_versioned_df(ids, version):
        return create_local_table(
            spark, [(f"e{n}", version) for n in ids], "event_id string, version int"
        )

    store.save("rows", make_versioned_df(range(400), 0), layout.BY_EVENT)
    with store.change() as change:
        change.upsert("rows", make_versioned_df(range(0, 60, 2), 1), ["event_id"])
    actual = collect_by_event_id(
        store.read("rows", keys_of=make_versioned_df(range(n_keys), 0)), "version"
    )
    assert [actual[f"e{n}"] for n in range(n_keys)] == [
        int(n < 60 and n % 2 == 0) for n in range(n_keys)
    ]
