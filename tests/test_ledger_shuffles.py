"""Tests that merges and reads do not shuffle the stored history, even with automatic broadcast joins disabled."""

from swipewatch.operators.incremental import TransactionLedger
from tests.compare import collect_by_event_id, session_setting
from tests.samples import at, make_payment, table
from tests.shuffles import shuffle_sizes


def test_merge_does_not_shuffle_unaffected_rows(spark, store, monkeypatch):
    monkeypatch.setattr("swipewatch.sources.scratch.LONG_STEP_SECONDS", float("inf"))
    monkeypatch.setattr("swipewatch.sources.layout.ROWS_PER_SQUARED_BUCKET", 5_000)
    history = [
        make_payment(f"h{n}", at(n), "a", f"m{n % 50}", merchant_zip=f"z{n}")
        for n in range(20_000)
    ]
    new_payments = [
        make_payment(f"n{n}", at(20_000), "a", f"m{n}", merchant_zip=None)
        for n in range(50)
    ]
    ledger = TransactionLedger(store)
    ledger.start(table(spark, history))
    with session_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ), shuffle_sizes(spark) as shuffle_bytes:
        ledger.merge(
            table(spark, [*new_payments, history[-1] | {"merchant_zip": None}])
        )
        zips = collect_by_event_id(ledger.read(), "merchant_zip_imputed")
    assert len(zips) == 20_050 and [
        zips[event_id] for event_id in ("n0", "h19999", "n49")
    ] == ["z19950", "z19949", "z19949"]
    assert sum(shuffle_bytes) < 150_000


def test_new_key_flags_survive_compaction_and_hash_collisions(
    spark, store, monkeypatch
):
    monkeypatch.setattr("swipewatch.sources.store.MERGE_FACTOR", 2)
    monkeypatch.setattr("swipewatch.sources.screens.MAX_SLOTS", 1)

    def make_versioned_df(version, start, end):
        return spark.range(start, end, 1, 1).selectExpr(
            "string(id) AS event_id", f"{version} AS v", "id >= 200 AS new"
        )

    store.save("rows", make_versioned_df(0, 0, 200).drop("new"))
    expected = dict.fromkeys(map(str, range(200)), 0)
    for version, (start, end, is_new_column) in enumerate(
        [(0, 30, None), (190, 210, "new"), (205, 215, None)], 1
    ):
        updates_df = make_versioned_df(version, start, end)
        with store.change() as change:
            change.upsert(
                "rows",
                updates_df if is_new_column else updates_df.drop("new"),
                ["event_id"],
                is_new_column,
            )
        expected |= dict.fromkeys(map(str, range(start, end)), version)
        assert collect_by_event_id(store.read("rows"), "v") == expected and store.read(
            "rows"
        ).columns == ["event_id", "v"]
