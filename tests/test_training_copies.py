"""A training set keeps one copy of its rows on disk."""

import pyarrow.parquet as pq

from swipewatch.model.boosting import IMBALANCE_STRATEGIES, TrainingSet, TreeSettings
from swipewatch.model.preprocessing import FeatureSet
from tests.compare import collect_by_event_id


def test_intermediate_oversampled_data_is_deleted_after_encoding(
    spark, tmp_path, monkeypatch
):
    df = spark.range(100).selectExpr(
        "string(id) AS event_id",
        "int(id < 10) AS is_fraud",
        "id AS x",
        "string(id % 3) AS mcc",
    )
    monkeypatch.setattr(
        "swipewatch.sources.scratch.shared_folder", lambda _: str(tmp_path)
    )
    training_set = TrainingSet(
        df, FeatureSet(["x", "mcc"]), IMBALANCE_STRATEGIES["both"]
    )
    tables = map(pq.read_table, tmp_path.rglob("*.parquet"))
    assert (
        sum(len(table) for table in tables if "event_id" in table.column_names)
        == training_set.size
        == 180
    )
    model = training_set.fit(TreeSettings(trees=1, depth=1, split_share=1.0))
    assert collect_by_event_id(
        model.predict(df.where("x IN (0, 99)")), "predicted_label"
    ) == {"0": 1, "99": 0}
