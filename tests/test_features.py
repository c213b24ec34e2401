"""Tests for preparation, features, risk scores and evaluation against hand-computed results for seven payments."""

from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import col, explode, lit

from swipewatch.operators.cleaning import clean_and_label
from swipewatch.operators.evaluation import classification_report, cost_report
from swipewatch.operators.features import (
    add_account_features,
    add_all_features,
    add_feature_block,
)
from swipewatch.operators.risk import add_risk_scores, fit_risk_scores
from swipewatch.sources.scratch import materialize
from tests.compare import collect_by_event_id
from tests.samples import make_payment, make_report, table


def utc(month, day, hour=0, minute=0, second=0):
    return datetime(2017, month, day, hour, minute, second, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def prepared(spark):
    foreign_fields = {"merchant_country": "442", "pos_entry_mode": 81}
    duplicate_payment = make_payment(
        "e02",
        utc(1, 1, 0, 30, 30),
        "a1",
        "m1",
        25.0,
        available_cash=1000.0,
        merchant_zip="CR01",
    )
    payments = [
        make_payment("e01", utc(1, 1), "a1", "m1", 10.0, available_cash=1000.0),
        duplicate_payment,
        duplicate_payment,
        make_payment(
            "e04", utc(1, 1, 2), "a1", "m2", 75.0, available_cash=0.0, **foreign_fields
        ),
        make_payment(
            "e03",
            utc(1, 1, 2),
            "a1",
            "m2",
            150.0,
            available_cash=500.0,
            **foreign_fields
        ),
        make_payment(
            "e05",
            utc(1, 31, 23, 30),
            "a2",
            "m1",
            200.0,
            available_cash=400.0,
            pos_entry_mode=99,
        ),
        make_payment("e06", utc(2, 2, 12), "a3", "m1", 0.0, merchant_zip="E1"),
        make_payment("e07", utc(2, 2, 11), "a3", "m1", -5.0),
    ]
    reports = [
        make_report("e03", utc(1, 6)),
        make_report("e03", utc(1, 5)),
        make_report("e05", utc(2, 3)),
    ]
    reports += [make_report("e99", utc(2, 4)), make_report("e01", None)]
    return materialize(
        clean_and_label(table(spark, payments), table(spark, reports, "fraud_reports"))
    )


@pytest.fixture(scope="module")
def predictions(prepared):
    return prepared.withColumn(
        "predicted_label", col("event_id").isin("e02", "e03", "e04").cast("int")
    )


def test_features_match_hand_computed_values(prepared):
    expected = {
        "is_fraud": [0, 0, 1, 0, 1, 0, 0],
        "merchant_zip_imputed": [
            "missing_zip",
            "CR01",
            "missing_zip",
            "missing_zip",
            "CR01",
            "E1",
            "CR01",
        ],
        "merchant_zip3_country": [
            "mis826",
            "CR0826",
            "mis442",
            "mis442",
            "CR0826",
            "E1826",
            "CR0826",
        ],
        "transaction_hour": [0, 0, 2, 2, 23, 12, 11],
        "transaction_day": [1, 1, 1, 1, 31, 2, 2],
        "transaction_month": [1, 1, 1, 1, 1, 2, 2],
        "time_since_last_transaction": [0, 30.5, 89.5, 0, 0, 60, 0],
        "amount_to_available_cash_ratio": [0.01, 0.025, 0.3, None, 0.5, 0, -0.05],
        "amount_binned": [
            "medium",
            "medium",
            "very_high",
            "high",
            "extreme",
            "low",
            "low",
        ],
        "transactions_per_account": [4, 4, 4, 4, 1, 2, 2],
        "average_transaction_amount_per_account": [65, 65, 65, 65, 200, -2.5, -2.5],
        "std_transaction_amount_per_account": [
            63.1137,
            63.1137,
            63.1137,
            63.1137,
            0,
            3.5355,
            3.5355,
        ],
        "amount_deviation_from_account_avg": [-15, 0, 125, 50, 0, 2.5, -2.5],
        "is_new_merchant": [True, False, True, False, True, False, True],
    }
    actual = add_all_features(prepared).orderBy("event_id").toArrow().to_pydict()
    for column, values in expected.items():
        assert actual[column] == pytest.approx(values, abs=1e-4), column
    assert actual["reported_time"][2] == utc(1, 5)
    assert actual["pos_entry_mode_description"][3:6] == [
        "POS Entry E-Commerce",
        None,
        "POS Entry Circuit Card",
    ]


def test_feature_block_runs_with_only_required_columns(prepared):
    result_df = add_account_features(
        prepared.select("event_id", "account_number", "transaction_amount", "is_fraud")
    )
    assert (
        collect_by_event_id(result_df, "amount_deviation_from_account_avg")["e03"]
        == 125
    )


def test_custom_feature_block_is_joined_on_event_id(prepared):
    def double_fraud_amounts(df):
        return df.where("is_fraud = 1").select(
            "event_id", (2 * col("transaction_amount")).alias("doubled")
        )

    actual = collect_by_event_id(
        add_all_features(prepared, [double_fraud_amounts]), "doubled"
    )
    assert actual == {
        **dict.fromkeys(["e01", "e02", "e04", "e06", "e07"]),
        "e03": 300,
        "e05": 400,
    }


def test_feature_block_with_duplicate_event_ids_raises(prepared):
    def duplicate_rows(df):
        return df.select("event_id", explode(lit([1, 2])).alias("extra"))

    with pytest.raises(Exception, match="repeats event_id"):
        add_feature_block(prepared, duplicate_rows).collect()


def test_risk_scores_skip_missing_columns_and_default_unseen_values_to_zero(prepared):
    score_columns = {
        "merchant_id": "merchant",
        "pos_entry_mode": "mode",
        "no_such_column": "nothing",
    }
    risk_scores_df = fit_risk_scores(prepared.where("event_id != 'e05'"), score_columns)
    scored_df = add_risk_scores(prepared, risk_scores_df, score_columns)
    assert "nothing" not in scored_df.columns
    actual = collect_by_event_id(scored_df, "merchant", "mode")
    assert (actual["e04"], actual["e05"]) == ((0.5, 0.5), (0, 0))
    assert fit_risk_scores(prepared, ["no_such_column"]).count() == 0


def test_classification_report(predictions):
    metrics = tuple(classification_report(predictions).first())
    assert metrics == pytest.approx((3, 2, 1, 1, 1 / 3, 0.5, 0.4, 8 / 15, 0.55))
    single_class_metrics = classification_report(
        predictions.where("event_id = 'e01'")
    ).first()
    assert (single_class_metrics.precision, single_class_metrics.roc_auc) == (0, None)


def test_cost_report(predictions):
    assert tuple(cost_report(predictions).first()) == (455, 1750, 1000, 750)
    assert tuple(cost_report(predictions, multiplier=2).first()) == (455, 700, 400, 300)
    assert tuple(cost_report(predictions.limit(0)).first()) == (0, 0, 0, 0)
    with pytest.raises(ValueError, match="predicted_label"):
        cost_report(predictions.drop("predicted_label"))
