"""Tests that an incremental load materializes only the stored rows it can affect."""

from swipewatch.operators import incremental
from swipewatch.sources.scratch import materialize
from tests.compare import collect_by_event_id
from tests.samples import at, make_payment, table


def test_merge_forward_fills_zips_without_materializing_earlier_rows(
    spark, store, monkeypatch
):
    history = [
        make_payment(f"h{n}", at(n), merchant_zip={3: "A", 9: "B"}.get(n))
        for n in range(200)
    ]
    ledger = incremental.TransactionLedger(store)
    row_counts = []
    ledger.start(table(spark, history))

    def spy_materialize(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(incremental, "materialize", spy_materialize)
    ledger.merge(
        table(
            spark,
            [
                make_payment("late", at(196.5)),
                make_payment("later", at(197.5), merchant_zip="C"),
            ],
        )
    )
    zips = collect_by_event_id(ledger.read(), "merchant_zip_imputed")
    assert [
        zips[event_id]
        for event_id in ("h8", "h196", "late", "h197", "later", "h198", "h199")
    ] == list("ABBBCCC")
    assert len(zips) == 202 and max(row_counts) == 5
