"""Tests for physical plan properties that matter at scale but are not visible in results on small inputs."""

import re
from datetime import timedelta

import pytest

from swipewatch.operators.bursts import summarise_bursts
from swipewatch.operators.cleaning import fill_zips
from swipewatch.operators.features import (
    add_merchant_features,
    add_payment_features,
    add_time_features,
)
from swipewatch.plans import (
    evaluation,
    features,
    preparation,
    raw_files,
    reports,
    splits,
)
from swipewatch.plans.inputs import load_history, load_labelled
from swipewatch.sources.tables import read_table
from tests.compare import session_setting


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_deduplication_and_labelling_share_one_shuffle_per_table(
    spark, small_dir, plan
):
    assert plan(load_labelled(spark, small_dir)).count("Exchange") == 2


def test_feature_blocks_share_one_shuffle(spark, small_dir, plan):
    df = read_table(spark, small_dir, "card_transactions").withColumnRenamed(
        "merchant_zip", "merchant_zip_imputed"
    )
    assert plan(add_merchant_features(add_time_features(df))).count("Exchange") == 1


def test_scan_prunes_unused_columns(spark, small_dir, plan):
    schemas = re.findall(
        r"ReadSchema: (.*)", plan(features.weekday_features(spark, small_dir))
    )
    assert schemas == ["struct<event_id:string,transaction_time:timestamp>"]


def test_top_merchants_limit_is_applied_before_shuffle(spark, small_dir, plan):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan(reports.top_fraud_merchants(spark, small_dir)),
    )


@pytest.mark.parametrize(
    "job",
    [
        preparation.impute_merchant_zip,
        features.merchant_velocity,
        features.account_distinct_merchants,
        features.point_in_time_account_features,
        splits.split_chronological,
    ],
)
def test_skewed_keys_are_partitioned_by_band(
    spark, awkward_dir, tiny_slices, plan, job
):
    assert re.search(
        r"Exchange hashpartitioning\(.*_band#\d+, _lane#", plan(job(spark, awkward_dir))
    )


def test_split_windows_do_not_multiply_scans(spark, awkward_dir, tiny_slices, plan):
    features_df = add_payment_features(fill_zips(load_history(spark, awkward_dir)))
    assert plan(features_df).count("FileScan") == 4
    assert (
        plan(features_df.select("event_id", "transaction_hour")).count("FileScan") == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        raw_files.read_report_csv,
        evaluation.compare_scorers,
        evaluation.threshold_curve,
        reports.entity_rollups,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(
    spark, small_dir, plan, job
):
    assert not re.search(
        "Python|Pandas|Cartesian|Broadcast", plan(job(spark, small_dir))
    )


def test_burst_aggregation_has_bounded_task_size(spark, monkeypatch):
    monkeypatch.setattr("swipewatch.session.MAX_TASK_ROWS", 1_000)
    payments_df = spark.range(40_000).selectExpr(
        "string(id) AS event_id",
        "timestamp_seconds(id) AS transaction_time",
        "string(id % 10000) AS account_number",
        "'m' AS merchant_id",
        "1d AS transaction_amount",
        "0 AS is_fraud",
    )
    partition_ids_df = summarise_bursts(payments_df, timedelta(minutes=30)).selectExpr(
        "spark_partition_id() AS task"
    )
    row_counts = [
        count for _, count in partition_ids_df.groupBy("task").count().collect()
    ]
    assert sum(row_counts) == 40_000 and max(row_counts) < 1_500
