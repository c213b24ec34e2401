"""For non-skewed keys, trailing windows shuffle only the payments, not the expiry events generated from them."""

import pytest

from swipewatch.operators.behaviour import add_velocity, recent_merchant_counts
from tests.compare import collect_by_event_id


@pytest.mark.parametrize(
    ("window", "name"),
    [
        (lambda df: add_velocity(df, "account_number"), "count_24h"),
        (recent_merchant_counts, "distinct_merchants_24h"),
    ],
)
def test_expiry_events_are_generated_after_shuffle(spark, capsys, window, name):
    df = spark.range(200).selectExpr(
        "string(id) AS event_id",
        "timestamp_seconds(3600 * id) AS transaction_time",
        "string(nullif(id % 8, 0)) AS account_number",
        "string(id) AS merchant_id",
        "1d AS transaction_amount",
    )
    counts_df = window(df)
    counts_df.explain()
    plan = capsys.readouterr().out
    assert "Generate" not in plan[plan.index("Exchange") : plan.index("Range (")]
    assert collect_by_event_id(counts_df, name) == {
        str(n): min(4, n // 8 + 1) for n in range(200)
    }
