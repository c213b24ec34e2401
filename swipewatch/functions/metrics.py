"""Confusion matrix counts, and classification metrics derived from columns ``tn``, ``fp``, ``fn`` and ``tp``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_if, try_divide

from swipewatch.functions.arithmetic import column, ratio_or_zero, sum_or_zero

ALERT_THRESHOLD = 0.5
CONFUSION_CELLS = ("tn", "fp", "fn", "tp")


def is_fraud() -> Column:
    """Return true for rows labelled as fraud."""
    return col("is_fraud") == 1


def is_predicted_fraud() -> Column:
    """Return true for rows predicted to be fraud."""
    return col("predicted_label") == 1


def predicted_label(score: Column | str, threshold: float = ALERT_THRESHOLD) -> Column:
    """Return 1 if the score is strictly above the threshold, otherwise 0."""
    return (column(score) > threshold).cast("int")


def fraud_counts() -> list[Column]:
    """Return aggregate expressions for ``n_transactions`` and ``n_frauds``."""
    return [count("*").alias("n_transactions"), count_if(is_fraud()).alias("n_frauds")]


def fraud_amount() -> Column:
    """Sum the signed amounts of fraudulent transactions as ``fraud_amount``."""
    return sum_or_zero("transaction_amount", is_fraud()).alias("fraud_amount")


def fraud_rate() -> Column:
    """Compute the fraud rate from the :func:`fraud_counts` columns; null if there are no transactions."""
    return try_divide("n_frauds", "n_transactions")


def confusion_counts() -> list[Column]:
    """Return aggregate expressions for ``tn``, ``fp``, ``fn`` and ``tp``."""
    fraud, flagged = is_fraud(), is_predicted_fraud()
    cells = {
        "tn": ~fraud & ~flagged,
        "fp": ~fraud & flagged,
        "fn": fraud & ~flagged,
        "tp": fraud & flagged,
    }
    return [count_if(condition).alias(name) for name, condition in cells.items()]


def classification_metrics(prefix: str = "") -> dict[str, Column]:
    """Compute precision, recall and F1 for the fraud class, macro-F1, and ROC AUC from hard labels.

    Metrics are 0 when the denominator is zero, except AUC, which is null when a class is absent. ``prefix`` is
    the name prefix of the four count columns.
    """
    tn, fp, fn, tp = (col(prefix + cell) for cell in CONFUSION_CELLS)
    f1 = ratio_or_zero(2 * tp, 2 * tp + fp + fn)
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": f1,
        "macro_f1": (f1 + ratio_or_zero(2 * tn, 2 * tn + fp + fn)) / 2,
        "roc_auc": (try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2,
    }
