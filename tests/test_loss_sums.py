"""Tests that the loss curve is pre-aggregated on the executors."""

import numpy as np
import pytest

from swipewatch.model.boosting import TrainingSet, TreeSettings
from swipewatch.model.preprocessing import FeatureSet
from tests.compare import frame


def test_batch_yields_one_loss_sum_per_tree_and_final_loss_matches_predictions(spark):
    df = spark.range(300).selectExpr(
        "string(id) AS event_id", "int(id % 7 = 0) AS is_fraud", "id % 14 div 2 AS x"
    )
    model = TrainingSet(df, FeatureSet(["x"])).fit(TreeSettings(trees=3, depth=2))
    encoded_df = (
        model.vectorizer.encode(df)
        .selectExpr("numbers", "is_fraud", "1d AS weight")
        .coalesce(1)
    )
    assert [
        row.weight for row in model._paths(spark).loss_sums(encoded_df, 0, 40).collect()
    ] == [300] * 3

    scored_pdf = frame(model.predict(df))
    log_losses = -np.log(
        np.where(
            scored_pdf["is_fraud"],
            scored_pdf["fraud_score"],
            1 - scored_pdf["fraud_score"],
        )
    )
    assert model.losses(df)[-1] == pytest.approx(
        np.average(log_losses, weights=1 + 9 * scored_pdf["is_fraud"]), rel=1e-12
    )
