"""Random permutation ranks are assigned in balanced tasks of bounded size."""

from pyspark.sql.functions import spark_partition_id

from swipewatch.functions.draws import SEED, random_fraction
from swipewatch.operators.targets import add_shuffle_rank
from tests.compare import frame


def test_ranks_follow_random_order_across_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr("swipewatch.session.MAX_TASK_ROWS", 250)
    ranked_df = add_shuffle_rank(
        spark.range(4_000).selectExpr("string(id) AS event_id")
    )
    sort_key = random_fraction(SEED, "target order", "event_id")
    actual = frame(
        ranked_df.withColumns({"task": spark_partition_id(), "draw": sort_key})
    )
    assert list(actual.sort_values("draw")["shuffle_rank"]) == list(range(1, 4_001))
    assert actual["task"].value_counts().max() < 320
