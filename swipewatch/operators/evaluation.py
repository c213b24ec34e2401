"""Evaluate predictions and scores against labels using classification and cost metrics.

The operators take rows with ``is_fraud`` and either ``predicted_label`` or ``fraud_score``, from an internal
or external model, and group results by the ``by`` columns. Cost metrics need the unscaled ``transaction_amount``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    least,
    lit,
    min_by,
    rint,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from swipewatch.functions.arithmetic import sum_or_zero
from swipewatch.functions.clock import utc_date, utc_period_start
from swipewatch.functions.metrics import (
    CONFUSION_CELLS,
    confusion_counts,
    fraud_amount,
    fraud_counts,
    is_predicted_fraud,
    is_fraud,
    predicted_label,
    classification_metrics,
)
from swipewatch.operators.skew import Groups
from swipewatch.operators.windows import Frame, Sum, add_running_aggregates
from swipewatch.schema import require_columns
from swipewatch.sources.scratch import materialize

# Total cost of a fraud as a multiple of its amount, including fees, fines and handling.
FRAUD_COST_MULTIPLIER = 5.0
FALSE_ALARM_COST = 10.0
DAILY_BUDGET = 20
SPLITS = ("train", "validation", "test")
HEADLINE_METRICS = ("precision", "recall", "f1", "roc_auc")


def join_scores_to_labels(scorer_log: DataFrame, labelled: DataFrame) -> DataFrame:
    """Join non-null external scores, deduplicated by event and scorer, to labelled transactions."""
    scores = scorer_log.where(col("score").isNotNull()).dropDuplicates(
        ["event_id", "scorer"]
    )
    scored = scores.withColumnRenamed("score", "fraud_score").join(labelled, "event_id")
    return scored.withColumn("predicted_label", predicted_label("fraud_score"))


def classification_report(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts, precision, recall, F1, macro-F1 and ROC AUC from hard labels."""
    require_columns(
        predictions, ["is_fraud", "predicted_label"], "classification report"
    )
    return (
        predictions.groupBy(*by)
        .agg(*confusion_counts())
        .withColumns(classification_metrics())
    )


def cost_columns(multiplier: float = FRAUD_COST_MULTIPLIER) -> list[Column]:
    """Return aggregate expressions for total amount, baseline fraud cost, false negative cost and savings."""
    baseline_cost = multiplier * sum_or_zero("transaction_amount", is_fraud())
    false_negative_cost = multiplier * sum_or_zero(
        "transaction_amount", is_fraud() & ~is_predicted_fraud()
    )
    savings = multiplier * sum_or_zero(
        "transaction_amount", is_fraud() & is_predicted_fraud()
    )
    return [
        sum_or_zero("transaction_amount").alias("total_transaction_amount"),
        baseline_cost.alias("fraud_cost_without_model"),
        false_negative_cost.alias("false_negative_cost"),
        savings.alias("estimated_savings"),
    ]


def cost_report(
    predictions: DataFrame,
    by: Sequence[str] = (),
    multiplier: float = FRAUD_COST_MULTIPLIER,
) -> DataFrame:
    """Estimate savings, assuming flagged fraud is blocked and false positives cost nothing."""
    require_columns(
        predictions,
        ["is_fraud", "predicted_label", "transaction_amount"],
        "cost report",
    )
    return predictions.groupBy(*by).agg(*cost_columns(multiplier))


def pivot_metrics_by_split(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per ``metric`` with a value column per ``split``, to make overfitting easy to spot."""
    pivoted = (
        predictions.groupBy(*by).pivot("split", list(SPLITS)).agg(*confusion_counts())
    )
    counts = pivoted.fillna(
        0, [f"{split}_{cell}" for split in SPLITS for cell in CONFUSION_CELLS]
    )
    split_metrics = {split: classification_metrics(f"{split}_") for split in SPLITS}
    metric_structs = [
        struct(
            lit(name).alias("metric"),
            *(split_metrics[split][name].alias(f"{split}_value") for split in SPLITS),
        )
        for name in HEADLINE_METRICS
    ]
    return counts.select(*by, inline(array(*metric_structs)))


def _class_totals() -> list[Column]:
    return [
        count_if(is_fraud()).alias("frauds"),
        count_if(~is_fraud()).alias("legitimate"),
    ]


def threshold_table(
    scored: DataFrame, by: Sequence[str] = (), multiplier: float = FRAUD_COST_MULTIPLIER
) -> DataFrame:
    """Compute confusion counts, precision, recall and false negative cost at thresholds of 0-100% in 1% steps."""
    score = col("fraud_score")
    nearest_pct = rint(score * 100)
    # Find the lowest threshold at which the row is not flagged, using the same comparison as the prediction.
    min_negative_pct = (
        when(score > nearest_pct / 100, nearest_pct + 1)
        .otherwise(nearest_pct)
        .alias("cleared_at")
    )
    histogram = scored.groupBy(*by, min_negative_pct).agg(
        *_class_totals(), fraud_amount()
    )
    is_predicted_negative = col("threshold_pct") >= col("cleared_at")
    return (
        histogram.withColumn("threshold_pct", explode(sequence(lit(0), lit(100))))
        .groupBy(*by, "threshold_pct")
        .agg(
            sum_or_zero("legitimate", is_predicted_negative).alias("tn"),
            sum_or_zero("legitimate", ~is_predicted_negative).alias("fp"),
            sum_or_zero("frauds", is_predicted_negative).alias("fn"),
            sum_or_zero("frauds", ~is_predicted_negative).alias("tp"),
            (multiplier * sum_or_zero("fraud_amount", is_predicted_negative)).alias(
                "false_negative_cost"
            ),
        )
        .withColumns(classification_metrics())
        .select(
            *by,
            "threshold_pct",
            *CONFUSION_CELLS,
            "precision",
            "recall",
            "false_negative_cost",
        )
    )


def area_under_roc() -> Column:
    """Aggregate ROC AUC from per-score ``frauds``, ``legitimate`` and ``frauds_onward``. Ties count as half."""
    frauds_ranked_higher = col("frauds_onward") - col("frauds") / 2
    n_pairs = F.sum("frauds").cast("double") * F.sum("legitimate")
    return try_divide(F.sum(col("legitimate") * frauds_ranked_higher), n_pairs)


def ranking_report(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact ROC AUC and average precision from cumulative counts per distinct ``fraud_score``."""
    require_columns(scored, ["is_fraud", "fraud_score"], "ranking report")
    histogram = materialize(scored.groupBy(*by, "fraud_score").agg(*_class_totals()))
    cumulative = add_running_aggregates(
        histogram,
        Groups.of(histogram, *by, identity=["fraud_score"]),
        ["fraud_score"],
        frauds_onward=Sum("frauds", Frame.ONWARD),
        legitimate_onward=Sum("legitimate", Frame.ONWARD),
    )
    precision = col("frauds_onward") / (col("frauds_onward") + col("legitimate_onward"))
    return cumulative.groupBy(*by).agg(
        sum_or_zero("frauds").alias("n_frauds"),
        sum_or_zero("legitimate").alias("n_legitimate"),
        area_under_roc().alias("roc_auc"),
        try_divide(F.sum(col("frauds") * precision), F.sum("frauds")).alias(
            "average_precision"
        ),
    )


def find_min_cost_threshold(
    scored: DataFrame,
    by: Sequence[str] = (),
    multiplier: float = FRAUD_COST_MULTIPLIER,
    false_alarm_cost: float = FALSE_ALARM_COST,
) -> DataFrame:
    """Search all distinct scores for the threshold that minimizes false negative plus false positive cost.

    Costs are compared to the cent. Ties go to the higher threshold, which raises fewer alerts.
    """
    threshold = col("fraud_score").alias("threshold")
    histogram = materialize(
        scored.groupBy(*by, threshold).agg(*_class_totals(), fraud_amount())
    )
    cumulative = add_running_aggregates(
        histogram,
        Groups.of(histogram, *by, identity=["threshold"]),
        ["threshold"],
        fn=Sum("frauds"),
        tn=Sum("legitimate"),
        missed=Sum("fraud_amount"),
        n_frauds=Sum("frauds", Frame.WHOLE),
        n_legitimate=Sum("legitimate", Frame.WHOLE),
    )
    costs = cumulative.withColumns(
        {"tp": col("n_frauds") - col("fn"), "fp": col("n_legitimate") - col("tn")}
    ).withColumn(
        "total_cost", multiplier * col("missed") + false_alarm_cost * col("fp")
    )
    sort_key = struct(F.round("total_cost", 2), -col("threshold"))
    best = min_by(struct("threshold", "tp", "fp", "fn", "total_cost"), sort_key)
    return costs.groupBy(*by).agg(best.alias("_best")).select(*by, "_best.*")


def calibration_table(
    scored: DataFrame, by: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compute the mean score, observed fraud rate and Brier score for each equal-width ``score_bin``.

    Class weights and oversampling inflate scores; this shows how far they are from calibrated probabilities.
    """
    score = col("fraud_score")
    score_bin = (
        least(floor(score * n_bins), lit(n_bins - 1)).cast("int").alias("score_bin")
    )
    return scored.groupBy(*by, score_bin).agg(
        *fraud_counts(),
        avg(score).alias("mean_score"),
        avg("is_fraud").alias("fraud_rate"),
        avg((score - col("is_fraud")) ** 2).alias("brier_score"),
    )


def top_account_precision(
    scored: DataFrame, by: Sequence[str] = (), budget: int = DAILY_BUDGET
) -> DataFrame:
    """Compute account-level precision@k per UTC day, where k is the investigators' daily review ``budget``.

    Accounts are ranked by their highest score of the day, with ties going to the lowest account number.
    An account is a hit if any of its scored payments that day is fraudulent.
    """
    day = utc_date("transaction_time").alias("activity_date")
    daily_accounts = scored.groupBy(*by, day, "account_number").agg(
        F.max("fraud_score").alias("top_score"),
        F.max("is_fraud").alias("hit"),
        fraud_amount(),
    )
    # Spark also applies the rank limit before the shuffle, so no single task receives a full day's rows.
    rank_window = Window.partitionBy(*by, "activity_date").orderBy(
        desc("top_score"), "account_number"
    )
    top_accounts = daily_accounts.withColumn(
        "place", row_number().over(rank_window)
    ).where(col("place") <= budget)
    return top_accounts.groupBy(*by, "activity_date").agg(
        count("*").alias("n_checked"),
        F.sum("hit").alias("n_hits"),
        avg("hit").alias("account_precision"),
        F.sum("fraud_amount").alias("fraud_amount"),
    )


def monthly_report(
    scored: DataFrame,
    transactions: DataFrame,
    by: Sequence[str] = (),
    multiplier: float = FRAUD_COST_MULTIPLIER,
) -> DataFrame:
    """Report scoring coverage of ``transactions``, alert rate, precision, recall and savings per UTC month."""
    month = utc_period_start("transaction_time", "month").alias("month_start")
    volumes = transactions.groupBy(month).agg(count("*").alias("n_transactions"))
    monthly_stats = scored.groupBy(*by, month).agg(
        count("*").alias("n_judged"),
        avg("fraud_score").alias("mean_score"),
        avg("predicted_label").alias("flag_rate"),
        *confusion_counts(),
        *cost_columns(multiplier),
    )
    coverage = (col("n_judged") / col("n_transactions")).alias("coverage")
    metrics = monthly_stats.join(volumes, "month_start").withColumns(
        classification_metrics()
    )
    return metrics.select(
        *by,
        "month_start",
        "n_judged",
        coverage,
        "mean_score",
        "flag_rate",
        "precision",
        "recall",
        "estimated_savings",
    )


def scorer_agreement(predictions: DataFrame) -> DataFrame:
    """Compute agreement for each scorer pair and class over the transactions that both scored.

    Transactions are pre-aggregated by prediction pattern, so scorer pairs are exploded for the few distinct
    patterns rather than for every transaction.
    """
    scorer_flags = sort_array(
        collect_list(struct("scorer", is_predicted_fraud().alias("flags")))
    )
    patterns = (
        predictions.groupBy("event_id", "is_fraud", "transaction_amount")
        .agg(scorer_flags.alias("verdicts"))
        .groupBy("verdicts", "is_fraud")
        .agg(count("*").alias("n"), F.sum("transaction_amount").alias("amount"))
    )
    a, b = col("a"), col("b")
    pairs = patterns.withColumn("a", explode("verdicts")).withColumn(
        "b", explode(F.filter("verdicts", lambda other: other.scorer > a.scorer))
    )
    only_a = a.flags & ~b.flags
    only_b = b.flags & ~a.flags
    return pairs.groupBy(
        a.scorer.alias("scorer_a"), b.scorer.alias("scorer_b"), "is_fraud"
    ).agg(
        sum_or_zero("n", a.flags & b.flags).alias("n_both"),
        sum_or_zero("n", only_a).alias("n_only_a"),
        sum_or_zero("n", only_b).alias("n_only_b"),
        sum_or_zero("n", ~a.flags & ~b.flags).alias("n_neither"),
        sum_or_zero("amount", only_a).alias("amount_only_a"),
        sum_or_zero("amount", only_b).alias("amount_only_b"),
    )
