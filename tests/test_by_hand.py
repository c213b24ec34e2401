"""Boundary-case tests that check jobs against hand-computed results on a few synthetic payments."""

from datetime import date
from math import log, pi, sqrt

import pytest

from swipewatch.functions.payments import entry_mode_description
from swipewatch.plans import (
    evaluation,
    features,
    monitoring,
    preparation,
    reports,
    risk,
)
from tests.samples import (
    ONE_MICROSECOND,
    at,
    make_payment,
    make_report,
    table,
    write_tables,
)

DEGREE_KM = 6371 * pi / 180
SCORES = {"x": [0.9, 0.5, 0.5, 0.29, 0.1], "y": [0.0, 1.0, 1.0, None]}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write a dataset with five historical payments, of which p1, p2 and p4 are fraudulent."""
    return write_tables(
        tmp_path_factory.mktemp("by hand"),
        card_transactions=[
            make_payment("p1", at(0), amount=10.0, merchant_zip="east"),
            make_payment("p2", at(2), amount=20.0),
            make_payment(
                "p3", at(2) + ONE_MICROSECOND, amount=40.0, merchant_zip="west"
            ),
            make_payment("p4", at(3), amount=80.0, merchant="n"),
            make_payment("p5", at(days=4), amount=160.0, account="b"),
        ],
        fraud_reports=[
            make_report("p1", at(2)),
            make_report("p2", at(26)),
            make_report("p3", None),
            make_report("p4", at(27) + ONE_MICROSECOND),
        ],
        incoming_transactions=[
            make_payment("sunday", at(days=4) - ONE_MICROSECOND),
            make_payment("monday", at(days=4), merchant="new", available_cash=None),
        ],
        scorer_log=[
            {"event_id": f"p{n}", "scorer": scorer, "score": score}
            for scorer, scores in SCORES.items()
            for n, score in enumerate(scores, 1)
        ],
        zip_centroids=[
            {"zip": zip_code, "country": "826", "latitude": 0.0, "longitude": longitude}
            for zip_code, longitude in (("east", 179.5), ("west", -179.5))
        ],
    )


def assert_rows(df, *expected):
    assert sorted(map(tuple, df.collect())) == [pytest.approx(row) for row in expected]


def test_entry_mode_codes_map_to_descriptions(spark):
    payments_df = table(
        spark,
        [
            make_payment("e", pos_entry_mode=mode)
            for mode in (0, 1, 2, 3, 5, 7, 79, 80, 81, 90, 91)
        ],
    )
    assert dict(
        payments_df.select("pos_entry_mode", entry_mode_description()).collect()
    ) == {
        0: "Entry Mode Unknown",
        1: "POS Entry Mode Manual",
        2: "POS Entry Model Partial MSG Stripe",
        3: None,
        5: "POS Entry Circuit Card",
        7: "RFID Chip (Chip card processed using chip)",
        79: "POS Entry Mode Unknown",
        80: "Chip Fallback to Magnetic Stripe",
        81: "POS Entry E-Commerce",
        90: "POS Entry Full Magnetic Stripe Read",
        91: "POS Entry Circuit Card Partial",
    }


def test_travel_distance_across_date_line(spark, data_dir):
    assert_rows(
        features.travel_distance(spark, data_dir).drop("account_number"),
        ("p1", True, None, None),
        ("p2", True, 0, 0),
        ("p3", True, DEGREE_KM, DEGREE_KM / 2),
        ("p4", False, None, DEGREE_KM / 2),
        ("p5", True, None, None),
    )


def test_moving_frequency_over_three_day_window(spark, tmp_path):
    payments = [
        make_payment(f"e{n}", at(days=day)) for n, day in enumerate([0, 0, 2, 3])
    ]
    result_df = features.moving_frequency(
        spark, write_tables(tmp_path, card_transactions=payments), days=3
    )
    assert [row.moving_avg_3d for row in sorted(result_df.collect())] == pytest.approx(
        [2 / 3, 1, 2 / 3]
    )


def test_report_delay_window_includes_fraud_at_report_time(spark, data_dir):
    result_df = preparation.report_delay(spark, data_dir).drop(
        "account_number", "transaction_time", "reported_time"
    )
    assert_rows(result_df, ("p1", 120, 1, 20), ("p2", 1440, 1, 80), ("p4", 1440, 0, 0))


def test_report_delay_handles_large_amount_without_overflow_or_precision_loss(
    spark, tmp_path
):
    payments = [
        make_payment(f"e{n}", at(n), amount=amount)
        for n, amount in enumerate([1.0, 1e27, 0.01])
    ]
    fraud_reports = [make_report(f"e{n}", at(n + 1)) for n in range(3)]
    result_df = preparation.report_delay(
        spark,
        write_tables(tmp_path, card_transactions=payments, fraud_reports=fraud_reports),
    )
    assert_rows(
        result_df.select("event_id", "amount_meanwhile"),
        ("e0", 1e27),
        ("e1", 0.01),
        ("e2", 0),
    )


def test_label_maturity_horizon_is_inclusive(spark, data_dir):
    assert_rows(
        preparation.label_maturity(spark, data_dir).where("horizon_days <= 7"),
        (date(2023, 9, 1), 1, 4, 3, 2, 2 / 3),
        (date(2023, 9, 1), 7, 4, 3, 3, 1),
        (date(2023, 10, 1), 1, 1, 0, 0, None),
        (date(2023, 10, 1), 7, 1, 0, 0, None),
    )


def test_point_in_time_risk_excludes_reports_at_transaction_time(spark, data_dir):
    assert_rows(
        risk.point_in_time_risk_scores(spark, data_dir),
        ("p1", 0, 0, 0, 0, 0),
        ("p2", 1, 0, 0, 0, 0),
        ("p3", 2, 1, 1 / 2, 0, 1 / 2),
        ("p4", 0, 0, 0, 0, 1 / 3),
        ("p5", 3, 2, 2 / 3, 0, 3 / 4),
    )


def test_out_of_fold_risk_scores_with_two_folds(spark, data_dir):
    assert_rows(
        risk.out_of_fold_risk_scores(spark, data_dir, n_folds=2),
        *((event_id, 0, 0, 0, 1 / 2) for event_id in ("p1", "p2", "p3")),
        ("p4", 1, 0, 0, 2 / 3),
        ("p5", 1, 2 / 3, 0, 2 / 3),
    )


def test_feature_drift_with_empty_bin(spark, data_dir):
    result_df = monitoring.feature_drift(spark, data_dir).where(
        "feature = 'available_cash'"
    )
    assert_rows(
        result_df, ("available_cash", 1, 5, 2, -0.5 * log(0.5) + 0.4999 * log(5000))
    )


def test_category_drift_weeks_start_at_monday_midnight(spark, data_dir):
    result_df = (
        monitoring.category_drift(spark, data_dir)
        .where("feature = 'merchant_id'")
        .drop("feature")
    )
    assert_rows(
        result_df, (date(2023, 9, 25), 1, 0.2, 0, 0), (date(2023, 10, 2), 1, 1, 1, 1)
    )


def test_score_equal_to_threshold_is_not_flagged(spark, data_dir):
    curve_df = evaluation.threshold_curve(spark, data_dir, multiplier=2)
    assert_rows(
        curve_df.where("scorer = 'x' AND threshold_pct IN (28, 29, 90)"),
        ("x", 28, 1, 1, 0, 3, 3 / 4, 1, 0),
        ("x", 29, 1, 1, 1, 2, 2 / 3, 2 / 3, 160),
        ("x", 90, 2, 0, 3, 0, 0, 0, 220),
    )


@pytest.mark.parametrize(
    ("false_alarm_cost", "best"), [(99, (0.1, 3, 1, 0, 99)), (100, (0.5, 1, 0, 2, 100))]
)
def test_cost_ties_resolve_to_higher_threshold(spark, data_dir, false_alarm_cost, best):
    result_df = evaluation.best_cost_threshold(
        spark, data_dir, multiplier=1, false_alarm_cost=false_alarm_cost
    )
    assert_rows(result_df.where("scorer = 'x'"), ("x", *best))


def test_auc_counts_tied_scores_as_half(spark, data_dir):
    assert_rows(
        evaluation.score_auc(spark, data_dir),
        ("x", 3, 2, 4.5 / 6, (1 + 2 / 3 + 3 / 4) / 3),
        ("y", 2, 1, 0.5 / 2, (2 / 3 + 1 / 2) / 2),
    )


def test_compare_scorers_uses_only_events_scored_by_both(spark, data_dir):
    result_df = evaluation.compare_scorers(spark, data_dir)
    assert_rows(
        result_df, ("x", "y", 0, 0, 0, 1, 0, 0, 40), ("x", "y", 1, 0, 1, 1, 0, 10, 20)
    )


def test_metrics_with_empty_and_single_class_splits(spark, data_dir):
    assert_rows(
        evaluation.metrics_by_split(spark, data_dir)
        .where("scorer = 'x'")
        .drop("scorer"),
        ("f1", 1 / 2, 0, 0),
        ("precision", 1, 0, 0),
        ("recall", 1 / 3, 0, 0),
        ("roc_auc", 2 / 3, None, None),
    )


def test_calibration_bins_include_lower_bound_and_last_bin_includes_one(
    spark, data_dir
):
    assert_rows(
        evaluation.score_calibration(spark, data_dir, n_bins=2),
        ("x", 0, 2, 1, 0.195, 1 / 2, (0.71**2 + 0.1**2) / 2),
        ("x", 1, 3, 2, 1.9 / 3, 2 / 3, 0.51 / 3),
        ("y", 0, 1, 1, 0, 1, 1),
        ("y", 1, 2, 1, 1, 1 / 2, 1 / 2),
    )


def test_alert_budget_counts_accounts_and_breaks_ties_by_account_number(
    spark, tmp_path
):
    account_scores = [("a", 0.9), ("a", 0.1), ("b", 0.8), ("c", 0.8)]
    data_dir = write_tables(
        tmp_path,
        card_transactions=[
            make_payment(f"e{n}", account=account, amount=2.0**n)
            for n, (account, _) in enumerate(account_scores)
        ],
        scorer_log=[
            {"event_id": f"e{n}", "scorer": "x", "score": score}
            for n, (_, score) in enumerate(account_scores)
        ],
        fraud_reports=[make_report("e1", at(1)), make_report("e3", at(1))],
    )
    assert_rows(
        evaluation.daily_alert_budget(spark, data_dir, budget=2),
        ("x", date(2023, 9, 28), 2, 1, 1 / 2, 2),
    )


def test_detects_common_point_of_purchase(spark, tmp_path):
    fraud_times = [at(24), at(24), at(24), at(24) + ONE_MICROSECOND, at(0)]
    payments = [make_payment(f"s{n}", at(0), f"victim{n}", "skimmer") for n in range(5)]
    payments += [
        make_payment(f"f{n}", fraud_time, f"victim{n}", "fence")
        for n, fraud_time in enumerate(fraud_times)
    ]
    payments += [make_payment(f"o{n}", at(0), f"other{n}", "grocer") for n in range(56)]
    fraud_reports = [make_report(f"f{n}", at(days=9)) for n in range(5)]
    data_dir = write_tables(
        tmp_path, card_transactions=payments * 2, fraud_reports=fraud_reports
    )
    result_df = reports.common_points_of_purchase(spark, data_dir, days=1)
    assert_rows(
        result_df,
        ("skimmer", date(2023, 9, 1), 4, 3, 0.2, 2.8 / sqrt(0.2 * 0.95), True),
    )
