"""Jobs that evaluate the scores external services assigned to historical payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from swipewatch.operators import evaluation, sketches
from swipewatch.operators.evaluation import (
    DAILY_BUDGET,
    FALSE_ALARM_COST,
    FRAUD_COST_MULTIPLIER,
)
from swipewatch.operators.splits import (
    DEV_SHARE,
    VALIDATION_SHARE,
    add_time_rank,
    in_earliest,
)
from swipewatch.plans.inputs import (
    LABELLED_SCORES_SQL,
    load_history,
    load_labelled_scores,
)
from swipewatch.schema import TIME_ORDER
from swipewatch.sources.scratch import materialize
from swipewatch.sources.store import Store

_BY_SCORER = ("scorer",)


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's confusion matrix, precision, recall, F1, macro-F1 and hard-label AUC."""
    return evaluation.classification_report(
        load_labelled_scores(spark, data_dir), _BY_SCORER
    )


_CONFUSION_SQL = """
    count(*) FILTER (NOT fraud AND NOT flagged) AS tn, count(*) FILTER (NOT fraud AND flagged) AS fp,
    count(*) FILTER (fraud AND NOT flagged) AS fn, count(*) FILTER (fraud AND flagged) AS tp"""
_PRECISION_RECALL_SQL = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall"""
_F1_SQL = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"
_HARD_AUC_SQL = "(tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS roc_auc"
_MISSED_COST_SQL = (
    "5 * coalesce(sum(transaction_amount) FILTER (fraud AND NOT flagged), 0)"
)

EVALUATE_PREDICTIONS_SQL = f"""
WITH {LABELLED_SCORES_SQL}
SELECT *, {_PRECISION_RECALL_SQL}, {_F1_SQL},
    (f1 + coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0)) / 2 AS macro_f1, {_HARD_AUC_SQL}
FROM (SELECT scorer, {_CONFUSION_SQL} FROM judged GROUP BY scorer)
"""


def cost_savings(
    spark: SparkSession, data_dir: str, multiplier: float = FRAUD_COST_MULTIPLIER
) -> DataFrame:
    """Compute the fraud cost without a model, the false negative cost and the estimated savings for each scorer."""
    return evaluation.cost_report(
        load_labelled_scores(spark, data_dir), _BY_SCORER, multiplier
    )


COST_SAVINGS_SQL = f"""
WITH {LABELLED_SCORES_SQL}
SELECT scorer, sum(transaction_amount) AS total_transaction_amount,
    5 * sum(is_fraud * transaction_amount) AS fraud_cost_without_model,
    {_MISSED_COST_SQL} AS false_negative_cost,
    5 * coalesce(sum(transaction_amount) FILTER (fraud AND flagged), 0) AS estimated_savings
FROM judged GROUP BY scorer
"""


def metrics_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scorer's metrics across chronological splits of the payments it scored.

    The splits use the training, validation and test proportions: 85.5%, 9.5% and 5%.
    """
    scores_df = materialize(
        load_labelled_scores(spark, data_dir).select(
            "scorer", *TIME_ORDER, "is_fraud", "predicted_label"
        )
    )
    split = (
        when(in_earliest(DEV_SHARE * (1 - VALIDATION_SHARE)), "train")
        .when(in_earliest(DEV_SHARE), "validation")
        .otherwise("test")
    )
    return evaluation.pivot_metrics_by_split(
        add_time_rank(scores_df, _BY_SCORER).withColumn("split", split), _BY_SCORER
    )


METRICS_BY_SPLIT_SQL = f"""
WITH {LABELLED_SCORES_SQL},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY scorer ORDER BY transaction_time, event_id) AS place,
        count(*) OVER (PARTITION BY scorer) AS n
    FROM judged
),
counted AS (
    SELECT scorer,
        CASE WHEN place <= 171 * n // 200 THEN 'train' WHEN place <= 19 * n // 20 THEN 'validation'
            ELSE 'test' END AS split,
        {_CONFUSION_SQL}
    FROM ranked GROUP BY ALL
),
measured AS (
    SELECT *, CASE WHEN metric <> 'roc_auc' THEN 0 END AS if_empty
    FROM (SELECT scorer, split, {_PRECISION_RECALL_SQL}, {_F1_SQL}, {_HARD_AUC_SQL} FROM counted)
    UNPIVOT INCLUDE NULLS (value FOR metric IN ("precision", recall, f1, roc_auc))
)
SELECT scorer, metric,
    coalesce(max(value) FILTER (split = 'train'), if_empty) AS train_value,
    coalesce(max(value) FILTER (split = 'validation'), if_empty) AS validation_value,
    coalesce(max(value) FILTER (split = 'test'), if_empty) AS test_value
FROM measured GROUP BY scorer, metric, if_empty
"""


def threshold_curve(
    spark: SparkSession, data_dir: str, multiplier: float = FRAUD_COST_MULTIPLIER
) -> DataFrame:
    """Compute each scorer's precision, recall and false negative cost across alert thresholds."""
    return evaluation.threshold_table(
        load_labelled_scores(spark, data_dir), _BY_SCORER, multiplier
    )


THRESHOLD_CURVE_SQL = f"""
WITH {LABELLED_SCORES_SQL},
tried AS (
    SELECT * REPLACE (score > threshold_pct / 100 AS flagged)
    FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM judged)
)
SELECT scorer, threshold_pct, {_CONFUSION_SQL}, {_PRECISION_RECALL_SQL}, {_MISSED_COST_SQL} AS false_negative_cost
FROM tried GROUP BY scorer, threshold_pct
"""


def score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and average precision for each scorer."""
    return evaluation.ranking_report(load_labelled_scores(spark, data_dir), _BY_SCORER)


SCORE_AUC_SQL = f"""
WITH {LABELLED_SCORES_SQL},
ranked AS (
    SELECT scorer, fraud, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
        avg(is_fraud) OVER (PARTITION BY scorer ORDER BY score DESC) AS precision_here
    FROM judged WINDOW rising AS (PARTITION BY scorer ORDER BY score)
)
SELECT scorer, count(*) FILTER (fraud) AS n_frauds, count(*) FILTER (NOT fraud) AS n_legitimate,
    (avg(mid_rank) FILTER (fraud) - (n_frauds + 1) / 2) / nullif(n_legitimate, 0) AS roc_auc,
    avg(precision_here) FILTER (fraud) AS average_precision
FROM ranked GROUP BY scorer
"""


def approx_score_auc(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, days: int = 30
) -> DataFrame:
    """Estimate each scorer's ROC AUC over a trailing window of ``days`` days, to within 0.01.

    Saves ``daily_scores``, the fixed-size daily sketches that are merged for each window.
    """
    daily_sketches_df = sketches.daily_score_sketches(
        load_labelled_scores(spark, data_dir), _BY_SCORER
    )
    return sketches.trailing_auc(
        Store(spark, output_dir).save("daily_scores", daily_sketches_df),
        _BY_SCORER,
        days,
    )


def best_cost_threshold(
    spark: SparkSession,
    data_dir: str,
    multiplier: float = FRAUD_COST_MULTIPLIER,
    false_alarm_cost: float = FALSE_ALARM_COST,
) -> DataFrame:
    """Find the threshold that minimises each scorer's total cost of false negatives and false positives."""
    return evaluation.find_min_cost_threshold(
        load_labelled_scores(spark, data_dir), _BY_SCORER, multiplier, false_alarm_cost
    )


BEST_COST_THRESHOLD_SQL = f"""
WITH {LABELLED_SCORES_SQL},
priced AS (
    SELECT scorer, score AS threshold, count(*) FILTER (fraud) OVER above AS tp,
        count(*) FILTER (NOT fraud) OVER above AS fp, count(*) FILTER (fraud) OVER below AS fn,
        5 * sum(is_fraud * transaction_amount) OVER below + 10 * fp AS total_cost
    FROM judged
    WINDOW below AS (PARTITION BY scorer ORDER BY score),
        above AS (PARTITION BY scorer ORDER BY score DESC RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
)
SELECT * FROM priced
QUALIFY row_number() OVER (PARTITION BY scorer ORDER BY round(total_cost, 2), threshold DESC) = 1
"""


def score_calibration(
    spark: SparkSession, data_dir: str, n_bins: int = 10
) -> DataFrame:
    """Measure each scorer's calibration by comparing the mean score with the observed fraud rate per score bin."""
    return evaluation.calibration_table(
        load_labelled_scores(spark, data_dir), _BY_SCORER, n_bins
    )


SCORE_CALIBRATION_SQL = f"""
WITH {LABELLED_SCORES_SQL}
SELECT scorer, least(floor(score * 10), 9)::INT AS score_bin, count(*) AS n_transactions,
    count(*) FILTER (fraud) AS n_frauds, avg(score) AS mean_score, avg(is_fraud) AS fraud_rate,
    avg((score - is_fraud) ^ 2) AS brier_score
FROM judged GROUP BY ALL
"""


def daily_alert_budget(
    spark: SparkSession, data_dir: str, budget: int = DAILY_BUDGET
) -> DataFrame:
    """Compute each scorer's daily account-level precision@k, where k is ``budget``, the team's review capacity."""
    return evaluation.top_account_precision(
        load_labelled_scores(spark, data_dir), _BY_SCORER, budget
    )


DAILY_ALERT_BUDGET_SQL = f"""
WITH {LABELLED_SCORES_SQL},
checked AS (
    SELECT scorer, transaction_time::DATE AS activity_date, bool_or(fraud) AS hit,
        sum(is_fraud * transaction_amount) AS amount
    FROM judged GROUP BY scorer, activity_date, account_number
    QUALIFY row_number() OVER (PARTITION BY scorer, activity_date ORDER BY max(score) DESC, account_number) <= 20
)
SELECT scorer, activity_date, count(*) AS n_checked, count(*) FILTER (hit) AS n_hits,
    n_hits / n_checked AS account_precision, sum(amount) AS fraud_amount
FROM checked GROUP BY scorer, activity_date
"""


def monthly_scorer_monitor(
    spark: SparkSession, data_dir: str, multiplier: float = FRAUD_COST_MULTIPLIER
) -> DataFrame:
    """Report each scorer's monthly coverage, alert rate, precision, recall and estimated savings."""
    scores_df = load_labelled_scores(spark, data_dir)
    history_df = load_history(spark, data_dir)
    return evaluation.monthly_report(scores_df, history_df, _BY_SCORER, multiplier)


MONTHLY_SCORER_MONITOR_SQL = f"""
WITH {LABELLED_SCORES_SQL},
volumes AS (SELECT date_trunc('month', transaction_time)::DATE AS month_start, count(*) AS n FROM history GROUP BY 1),
monthly AS (
    SELECT scorer, date_trunc('month', transaction_time)::DATE AS month_start, count(*) AS n_judged,
        avg(score) AS mean_score, avg(flagged::INT) AS flag_rate, {_CONFUSION_SQL},
        5 * coalesce(sum(transaction_amount) FILTER (fraud AND flagged), 0) AS estimated_savings
    FROM judged GROUP BY 1, 2
)
SELECT scorer, month_start, n_judged, n_judged / n AS coverage, mean_score, flag_rate,
    {_PRECISION_RECALL_SQL}, estimated_savings
FROM monthly JOIN volumes USING (month_start)
"""


def compare_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scorers pairwise on the payments both scored, counting the true and false positives unique to each."""
    return evaluation.scorer_agreement(load_labelled_scores(spark, data_dir))


COMPARE_SCORERS_SQL = f"""
WITH {LABELLED_SCORES_SQL}
SELECT a.scorer AS scorer_a, b.scorer AS scorer_b, a.is_fraud,
    count(*) FILTER (a.flagged AND b.flagged) AS n_both,
    count(*) FILTER (a.flagged AND NOT b.flagged) AS n_only_a,
    count(*) FILTER (b.flagged AND NOT a.flagged) AS n_only_b,
    count(*) FILTER (NOT a.flagged AND NOT b.flagged) AS n_neither,
    coalesce(sum(a.transaction_amount) FILTER (a.flagged AND NOT b.flagged), 0) AS amount_only_a,
    coalesce(sum(a.transaction_amount) FILTER (b.flagged AND NOT a.flagged), 0) AS amount_only_b
FROM judged a JOIN judged b ON a.event_id = b.event_id AND a.scorer < b.scorer
GROUP BY ALL
"""
