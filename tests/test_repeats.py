"""Transactions are deduplicated without aggregating their columns."""

import re

from swipewatch.operators.cleaning import distinct_transactions
from tests.compare import collect_by_event_id


def test_deduplicates_before_shuffle_without_aggregation(spark, capsys):
    df = spark.range(300).selectExpr(
        "string(nullif(id % 3, 0)) AS event_id", "string(nullif(id % 3, 1)) AS mcc"
    )
    deduplicated_df = distinct_transactions(df)
    deduplicated_df.explain()
    plan = capsys.readouterr().out
    assert "Aggregate" not in plan and re.search(r"WindowGroupLimit .* Partial", plan)
    assert deduplicated_df.columns == df.columns and collect_by_event_id(
        deduplicated_df, "mcc"
    ) == {None: "0", "1": None, "2": "2"}
