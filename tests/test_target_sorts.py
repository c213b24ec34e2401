"""Ordered target encoding sorts each partition once, regardless of column count."""

import pytest

from swipewatch.operators.targets import add_shuffle_rank, ordered_target_encode
from swipewatch.sources.scratch import materialize
from tests.compare import frame, session_setting


def test_single_sort_encodes_all_columns_across_arrow_batches(spark, capsys):
    df = spark.range(600).selectExpr(
        "string(id) AS event_id",
        "int(id % 7 = 0) AS is_fraud",
        "element_at(array('', 'none', NULL), int(id % 3) + 1) AS few",
        "id % 90 AS many",
    )
    encoded_df, statistics = ordered_target_encode(
        materialize(add_shuffle_rank(df)), ["few", "many"]
    )
    encoded_df.explain()
    assert capsys.readouterr().out.count("Sort [") == 1
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "50"):
        actual = frame(encoded_df.select("*")).sort_values("shuffle_rank")
    assert len(actual) == 600
    for name in ("few", "many"):
        labels = actual.groupby(name, dropna=False)["is_fraud"]
        expected = (labels.cumsum() - actual["is_fraud"] + statistics.prior) / (
            labels.cumcount() + 1
        )
        assert list(actual[f"{name}_rate"]) == pytest.approx(list(expected), rel=1e-12)
