"""Tests that model fitting shuffles the training data only once."""

from pyspark.ml.classification import GBTClassifier

from swipewatch.model.boosting import TrainingSet, TreeSettings
from swipewatch.model.preprocessing import FeatureSet
from tests.shuffles import shuffle_sizes


def test_counting_training_partitions_does_not_trigger_shuffle(spark, monkeypatch):
    def count_partitions(_, train_df):
        with shuffle_sizes(spark) as shuffle_bytes:
            n_partitions = train_df.rdd.getNumPartitions()
        return n_partitions, shuffle_bytes

    monkeypatch.setattr(GBTClassifier, "fit", count_partitions)
    df = spark.range(100).selectExpr(
        "string(id) AS event_id", "int(id % 7 = 0) AS is_fraud", "id AS x"
    )
    assert TrainingSet(df, FeatureSet(["x"])).fit(TreeSettings(trees=1)).ensemble == (
        2,
        [],
    )
