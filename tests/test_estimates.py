"""Tests that approximate jobs stay within their documented error bounds."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, timestamp_seconds

from swipewatch.operators import sketches
from swipewatch.plans.encoding import approx_class_quantiles
from swipewatch.plans.evaluation import approx_score_auc
from swipewatch.plans.inputs import HISTORY_SQL, LABELLED_SCORES_SQL, LABELLED_SQL
from swipewatch.plans.reports import approx_distinct_counterparties
from tests.compare import frame, pairwise_auc, run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_deciles_are_observed_values_within_rank_tolerance(spark, data_dir):
    labelled_pdf = run_sql(data_dir, f"WITH {LABELLED_SQL} SELECT * FROM labelled")
    estimates = approx_class_quantiles(spark, data_dir).collect()
    assert len(estimates) == 2 * 2 * 9
    for row in estimates:
        values = np.sort(
            labelled_pdf[labelled_pdf["is_fraud"] == row.is_fraud][row.feature].dropna()
        )
        ranks = np.flatnonzero(values == row.quantile_value) + 1
        assert row.n_values == len(values)
        assert (
            np.abs(ranks - len(values) * row.decile / 10).min()
            <= len(values) / 1000 + 1
        )


def test_approx_distinct_counterparties_are_within_tolerance(spark, data_dir):
    exact_pdf = run_sql(
        data_dir,
        f"""WITH {HISTORY_SQL}, sides AS (
            SELECT unnest(['account', 'merchant']) AS entity_type, unnest([account_number, merchant_id]) AS entity_id,
                unnest([merchant_id, account_number]) AS other, strftime(transaction_time, '%Y-%m') AS paid
            FROM history
        )
        SELECT entity_type, entity_id, period, count(*) AS n_transactions, count(DISTINCT other) AS n_distinct
        FROM (SELECT *, unnest([paid, 'all']) AS period FROM sides) GROUP BY ALL""",
    )
    estimates_pdf = frame(approx_distinct_counterparties(spark, data_dir))
    joined_pdf = exact_pdf.merge(estimates_pdf)
    assert len(joined_pdf) == len(exact_pdf) == len(estimates_pdf)
    assert (
        (joined_pdf["approx_distinct"] - joined_pdf["n_distinct"]).abs()
        <= 0.05 * joined_pdf["n_distinct"]
    ).all()


def test_trailing_auc_is_within_tolerance(spark, data_dir):
    labelled_scores_pdf = run_sql(
        data_dir,
        f"WITH {LABELLED_SCORES_SQL} SELECT *, transaction_time::DATE AS day FROM judged",
    )
    estimates = approx_score_auc(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(
        set(zip(labelled_scores_pdf["scorer"], labelled_scores_pdf["day"]))
    )
    scores_by_scorer = dict(
        list(
            labelled_scores_pdf[["scorer", "day", "is_fraud", "score"]].groupby(
                "scorer"
            )
        )
    )
    for row in estimates:
        scored_pdf = scores_by_scorer[row.scorer]
        window_pdf = scored_pdf[
            scored_pdf["day"].between(
                row.window_end - timedelta(days=29), row.window_end
            )
        ]
        assert (row.n_frauds, row.n_frauds + row.n_legitimate) == (
            window_pdf["is_fraud"].sum(),
            len(window_pdf),
        )
        expected = (
            pairwise_auc(window_pdf["is_fraud"], window_pdf["score"])
            if row.n_frauds and row.n_legitimate
            else None
        )
        assert row.approx_auc == pytest.approx(expected, abs=0.01)


def test_trailing_auc_is_within_tolerance_for_tightly_clustered_scores(spark):
    is_fraud = (col("id") % 10 == 0).cast("int")
    scored_df = spark.range(5000).select(
        timestamp_seconds(col("id") * 30).alias("transaction_time"),
        is_fraud.alias("is_fraud"),
        (0.4 + 1e-9 * (pmod(F.hash("id"), lit(1000)) + 400 * is_fraud)).alias(
            "fraud_score"
        ),
    )
    latest_estimate = max(
        sketches.trailing_auc(sketches.daily_score_sketches(scored_df)).collect()
    )
    scored_pdf = frame(scored_df)
    assert latest_estimate.approx_auc == pytest.approx(
        pairwise_auc(scored_pdf["is_fraud"], scored_pdf["fraud_score"]), abs=0.01
    )
