"""Calibration of fraud scores into probabilities by isotonic regression (Zadrozny and Elkan 2002).

Class weights and oversampling greatly inflate the apparent fraud rate. A non-decreasing mapping corrects this
without reordering any payments.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count

from swipewatch.session import with_bounded_tasks
from swipewatch.sources.scratch import materialize_with_metrics
from swipewatch.sources.store import StoreTransaction, Store


@dataclass(frozen=True)
class Calibration:
    """A calibration curve that interpolates linearly between the fitted scores and is constant outside their range."""

    curve: IsotonicRegressionModel

    @classmethod
    def fit(cls, scored: DataFrame) -> Calibration:
        """Fit the non-decreasing function of ``fraud_score`` that minimises squared error against ``is_fraud``.

        The rows must be held out from training and not synthetic; all have equal weight. Scores are not rounded or
        binned. Identical scores are aggregated first, as they may make up most of the table. MLlib then pools adjacent
        scores within each range partition, so only the curve's breakpoints reach the driver. It creates one range per
        task that reads the aggregated scores and holds it in memory, so the task count scales with the row count.
        """
        aggregated = scored.groupBy("fraud_score").agg(
            avg("is_fraud").alias("label"), count("*").alias("weight")
        )
        distinct_scores, (n_scores,) = materialize_with_metrics(
            with_bounded_tasks(aggregated, scored.count()), count("*")
        )
        if not n_scores:
            raise ValueError("there are no rows to calibrate on")
        estimator = IsotonicRegression(
            featuresCol="fraud_score",
            weightCol="weight",
            predictionCol="calibrated_score",
        )
        return cls(estimator.fit(distinct_scores))

    def apply(self, scored: DataFrame) -> DataFrame:
        """Add the ``calibrated_score`` column."""
        return self.curve.transform(scored)

    def save(self, txn: StoreTransaction) -> None:
        """Save the calibration curve as part of the store transaction ``txn``."""
        txn.export("calibration", self.curve.write().save)

    @classmethod
    def load(cls, store: Store) -> Calibration:
        """Load the calibration curve from ``store``."""
        return cls(IsotonicRegressionModel.load(*store.folders("calibration")))
