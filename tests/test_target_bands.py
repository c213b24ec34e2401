"""Ordered target encoding uses a single shuffle with bounded partition sizes, regardless of row and column count."""

from pyspark.sql.functions import spark_partition_id

from swipewatch.operators.targets import ordered_target_encode
from tests.compare import collect_by_event_id, session_setting


def test_partitions_are_bounded_and_do_not_affect_rates(spark, monkeypatch, capsys):
    df = spark.range(4_000).selectExpr(
        "string(id) AS event_id",
        "int(id % 7 = 0) AS is_fraud",
        "nullif(id % 3, 0) AS few",
        "id % 900 AS many",
    )
    expected = collect_by_event_id(
        ordered_target_encode(df, ["few", "many"])[0], "few_rate", "many_rate"
    )
    monkeypatch.setattr("swipewatch.session.MAX_TASK_ROWS", 250)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        encoded_df, _ = ordered_target_encode(df, ["few", "many"])
        encoded_df.explain()
        plan = capsys.readouterr().out
        with_partition_ids = (
            encoded_df.withColumn("task", spark_partition_id()).toArrow().to_pandas()
        )
        assert collect_by_event_id(encoded_df, "few_rate", "many_rate") == expected
    assert plan.count("Exchange") - plan.count("BroadcastExchange") == 1
    assert with_partition_ids["task"].value_counts().max() < 320
