"""Tests that score calibration and high-cardinality category lookups keep task sizes bounded."""

import pytest
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql.functions import spark_partition_id

from swipewatch.model.calibration import Calibration
from swipewatch.operators.targets import TargetStatistics
from tests.tasks import MAX_TASK_ROWS, small_tasks


def test_calibration_of_many_distinct_scores_has_bounded_task_size(spark, monkeypatch):
    scored_df = spark.range(20_000).selectExpr(
        "id / 20000 AS fraud_score", "int(pmod(hash(id), 20000) < id) AS is_fraud"
    )
    expected = Calibration.fit(scored_df)
    read_counts = []
    original_fit = IsotonicRegression.fit

    def spy_fit(self, df):
        read_counts.extend(
            count for _, count in df.groupBy(spark_partition_id()).count().collect()
        )
        return original_fit(self, df)

    def collect_calibrated_scores(calibration):
        return [row.calibrated_score for row in calibration.apply(scored_df).collect()]

    monkeypatch.setattr(IsotonicRegression, "fit", spy_fit)
    with small_tasks(spark) as written_counts:
        actual = Calibration.fit(scored_df)
    assert (
        sum(read_counts) == 20_000
        and max(read_counts) < MAX_TASK_ROWS
        and max(written_counts) < MAX_TASK_ROWS
    )
    assert collect_calibrated_scores(actual) == pytest.approx(
        collect_calibrated_scores(expected), abs=1e-12
    )


def test_lookup_too_large_to_broadcast_has_bounded_task_size(spark):
    totals_df = spark.range(5_000).selectExpr(
        "'shop' AS feature",
        "concat('=', id) AS level",
        "1 AS n",
        "0 AS n_frauds",
        "id + 1 AS code",
    )
    df = spark.range(10_000).selectExpr("string(id) AS event_id", "id % 5000 AS shop")
    with small_tasks(spark) as written_counts:
        encoded_df = TargetStatistics(0.5, {"shop": 5_000}, 1, totals_df).apply(
            df, max_broadcast_bytes=0
        )
    assert max(written_counts) < MAX_TASK_ROWS
    assert (
        encoded_df.where("shop_code = shop + 1 AND shop_rate = 0.25").count() == 10_000
    )
