"""Input tables, the store, and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from swipewatch.plans.preparation import prepare_transactions
from swipewatch.sources.scratch import materialize, scratch_scope, shared_folder
from swipewatch.sources.store import Store
from swipewatch.sources.tables import read_table, create_local_table
from tests.compare import collect_by_event_id
from tests.samples import make_arrow_table, make_payment, write_tables


def make_versions_df(spark, **values):
    return create_local_table(spark, values.items(), "event_id string, version int")


def test_read_table_reports_missing_column(spark, tmp_path):
    incomplete = make_arrow_table(
        "card_transactions", [make_payment("e1")]
    ).drop_columns("merchant_zip")
    pq.write_table(incomplete, tmp_path / "card_transactions.parquet")
    with pytest.raises(ValueError, match="missing required column.* merchant_zip"):
        read_table(spark, str(tmp_path), "card_transactions")


def test_failed_store_transaction_commits_nothing(spark, store):
    store.save("first", make_versions_df(spark, a=1))
    with pytest.raises(Exception, match="executor lost"), store.change("load") as txn:
        txn.replace("first", make_versions_df(spark, a=2))
        txn.replace(
            "second",
            spark.range(1).select(raise_error("executor lost").cast("int").alias("x")),
        )

    reopened = Store(spark, store.path)
    assert collect_by_event_id(reopened.read("first"), "version") == {"a": 1}
    assert "second" not in reopened and not reopened.has_applied("load")


def test_reader_keeps_snapshot_when_table_is_replaced(spark, store):
    before_df = store.save("rows", make_versions_df(spark, a=1))
    superseded_dirs = store.folders("rows")
    after_df = store.save("rows", make_versions_df(spark, b=2))
    assert (
        collect_by_event_id(before_df, "version"),
        collect_by_event_id(after_df, "version"),
    ) == ({"a": 1}, {"b": 2})
    assert store.unused_folders() == superseded_dirs


def test_concurrent_writer_is_rejected(spark, store):
    concurrent_writer = Store(spark, store.path)
    store.save("rows", make_versions_df(spark, a=1))
    with pytest.raises(FileExistsError):
        concurrent_writer.save("rows", make_versions_df(spark, a=2))


def test_appends_and_upserts_survive_merging_and_compaction(spark, store, monkeypatch):
    monkeypatch.setattr("swipewatch.sources.store.MERGE_FACTOR", 3)
    expected = {"untouched": 0, "k0": 0}
    store.save("rows", make_versions_df(spark, **expected))
    for version in range(1, 12):
        update = {f"k{version % 3}": version, f"new{version}": version}
        expected |= update
        with store.change() as txn:
            txn.upsert("rows", make_versions_df(spark, **update), ["event_id"])
            txn.append("log", make_versions_df(spark, entry=version))

    assert collect_by_event_id(store.read("rows"), "version") == expected
    assert sorted(row.version for row in store.read("log").collect()) == list(
        range(1, 12)
    )
    assert (len(store.folders("rows")), len(store.folders("log"))) == (4, 3)
    store.compact("rows")
    assert (
        collect_by_event_id(store.read("rows"), "version") == expected
        and len(store.folders("rows")) == 1
    )


def test_prepare_transactions_is_idempotent(spark, tmp_path, store):
    data_dir = write_tables(
        tmp_path / "data",
        card_transactions=[make_payment("e1"), make_payment("e1"), make_payment("e2")],
    )
    for _ in range(2):
        prepare_transactions(spark, data_dir, store.path)
    assert collect_by_event_id(
        Store(spark, store.path).read("prepared_transactions"), "is_fraud"
    ) == {"e1": 0, "e2": 0}


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    def get_file_path(df):
        return Path(df.inputFiles()[0].removeprefix("file:"))

    unscoped_path = get_file_path(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_path = get_file_path(materialize(spark.range(3)))
        assert scoped_path.exists() and scoped_path.is_relative_to(
            shared_folder(spark).removeprefix("file:")
        )
    assert unscoped_path.exists() and not scoped_path.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
