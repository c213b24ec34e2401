"""Tests that deduplicating and labelling the transaction history keeps task sizes bounded."""

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from swipewatch.model.preprocessing import DEFAULT_FEATURES
from swipewatch.plans import inputs
from tests.samples import at, make_report, write_tables
from tests.tasks import MAX_TASK_ROWS, generate_payments, small_tasks


def test_history_scan_and_labelling_have_bounded_task_size(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path, fraud_reports=[make_report("7", at())])
    payments_df = generate_payments(spark, 0, 19_000).union(
        generate_payments(spark, 0, 1_000)
    )
    payments_df.repartition(40).write.mode("overwrite").parquet(
        f"{data_dir}/card_transactions.parquet"
    )
    read_counts = []
    original_distinct = inputs.distinct_transactions

    def spy_distinct(df):
        read_counts.extend(
            count for _, count in df.groupBy(spark_partition_id()).count().collect()
        )
        return original_distinct(df)

    monkeypatch.setattr(inputs, "distinct_transactions", spy_distinct)
    with small_tasks(spark) as written_counts:
        features_df, _ = inputs.load_sampled(spark, data_dir, DEFAULT_FEATURES)
    assert max(read_counts) < MAX_TASK_ROWS and max(written_counts) < MAX_TASK_ROWS
    assert (
        features_df.agg(F.count("*"), F.sum("is_fraud")).first() == (19_000, 1)
        and features_df.sparkSession is spark
    )
