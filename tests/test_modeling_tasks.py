"""Task size stays bounded when building a modelling table, regardless of the session's shuffle partition count."""

from swipewatch.model.preprocessing import FeatureSet, ModelingTable
from swipewatch.operators.features import add_time_features
from tests.compare import session_setting


def test_task_count_scales_with_table_size(spark, monkeypatch):
    monkeypatch.setattr("swipewatch.session.MAX_TASK_ROWS", 1_000)
    df = spark.range(20_000).selectExpr(
        "string(id) AS event_id",
        "timestamp_seconds(60 * id) AS transaction_time",
        "string(id % 5000) AS account_number",
        "1d AS transaction_amount",
        "0 AS is_fraud",
    )
    feature_set = FeatureSet(
        ["time_since_last_transaction", "transactions_per_account"]
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1"
    ):
        unscaled_df = ModelingTable.build(add_time_features(df), feature_set).unscaled
    rows_per_task = (
        unscaled_df.selectExpr("input_file_name() AS file").groupBy("file").count()
    )
    assert max(size for _, size in rows_per_task.collect()) < 1_500
    assert sorted(unscaled_df.groupBy(*feature_set.names).count().collect()) == [
        (0, 4, 5_000),
        (5_000, 4, 15_000),
    ]
    assert unscaled_df.sparkSession is spark
