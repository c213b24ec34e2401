"""A deployable fraud model: boosted trees bundled with their fitted preprocessing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from swipewatch.functions.draws import SEED
from swipewatch.model.boosting import (
    DEFAULT_TREE_SETTINGS,
    IMBALANCE_STRATEGIES,
    BoostedTrees,
    ImbalanceStrategy,
    TrainingSet,
    TreeSettings,
)
from swipewatch.model.calibration import Calibration
from swipewatch.model.preprocessing import (
    DEFAULT_FEATURES,
    FeatureSet,
    ModelingTable,
    Preprocessor,
)
from swipewatch.model.trials import NO_LOG, TrialLog
from swipewatch.model.tuning import FULL_GRID, tune
from swipewatch.operators.evaluation import classification_report
from swipewatch.operators.splits import (
    N_FOLDS,
    recent_holdout_split,
    stratified_sample_mask,
)
from swipewatch.sources.scratch import materialize, materialize_bounded, scratch_scope
from swipewatch.sources.store import StoreTransaction, Store


@dataclass(frozen=True)
class FraudModel:
    """Scores transactions that already have payment features. Saved and loaded as a single unit."""

    preprocessor: Preprocessor
    trees: BoostedTrees
    calibration: Calibration | None = None

    @classmethod
    def fit(
        cls,
        features_df: DataFrame,
        features: FeatureSet = DEFAULT_FEATURES,
        settings: TreeSettings = DEFAULT_TREE_SETTINGS,
    ) -> FraudModel:
        """Fit class-weighted trees on all the given labelled rows, without hyperparameter tuning."""
        table = ModelingTable.build(features_df, features)
        return cls(
            table.preprocessor, TrainingSet(table.scaled, features).fit(settings)
        )

    def calibrated(self, unscaled_df: DataFrame) -> FraudModel:
        """Return a copy calibrated to the fraud rates in ``unscaled_df``, which must be real, labelled holdout data."""
        return replace(
            self,
            calibration=Calibration.fit(
                self.trees.predict(unscaled_df, self.preprocessor.scaler)
            ),
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add the fitted features, ``fraud_score``, ``predicted_label`` and, if calibrated, ``calibrated_score``."""
        return self.predict(self.preprocessor.enrich(features_df))

    def predict(self, unscaled_df: DataFrame) -> DataFrame:
        """Score rows that already have all features. The output is unscaled, so amounts stay in currency units."""
        scored_df = self.trees.predict(unscaled_df, self.preprocessor.scaler)
        return self.calibration.apply(scored_df) if self.calibration else scored_df

    def explain(self, features_df: DataFrame) -> DataFrame:
        """Return each feature's contribution to each row's score; see :meth:`BoostedTrees.explain`."""
        enriched_df = self.preprocessor.enrich(features_df).select(
            "event_id", *self.preprocessor.features.names
        )
        return self.trees.explain(
            materialize_bounded(enriched_df, features_df.count()),
            self.preprocessor.scaler,
        )

    def save(self, txn: StoreTransaction) -> None:
        """Save the model within the store transaction ``txn``."""
        self.preprocessor.save(txn)
        self.trees.save(txn)
        txn.put("is_calibrated", self.calibration is not None)
        if self.calibration:
            self.calibration.save(txn)

    @classmethod
    def load(cls, store: Store) -> FraudModel:
        """Load the model from ``store``."""
        calibration = Calibration.load(store) if store.value("is_calibrated") else None
        return cls(Preprocessor.load(store), BoostedTrees.load(store), calibration)


def three_way_split(labelled_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``split``: a recent ``test`` holdout, a stratified ``validation`` sample, and ``train`` for the rest."""
    split_df = recent_holdout_split(labelled_df, seed=seed).drop("in_pool")
    is_test = col("split") == "test"
    is_validation = stratified_sample_mask(split_df.where(~is_test), seed=seed)
    return split_df.withColumn(
        "split",
        when(is_test, "test").when(is_validation, "validation").otherwise("train"),
    )


def train_and_save(
    features_df: DataFrame,
    store: Store,
    features: FeatureSet = DEFAULT_FEATURES,
    grid: Sequence[TreeSettings] = FULL_GRID,
    n_folds: int = N_FOLDS,
    imbalance_strategy: ImbalanceStrategy = IMBALANCE_STRATEGIES["both"],
    seed: int = SEED,
    log: TrialLog = NO_LOG,
) -> None:
    """Split the data, fit on the training split only, and evaluate on all three splits.

    The model is written to ``store`` in one transaction with the ``cross_validation``, ``predictions`` and
    ``metrics`` tables, so an interrupted run leaves the previous model in place.
    """
    with scratch_scope(store.spark):
        table = ModelingTable.build(
            three_way_split(features_df, seed), features, col("split") == "train"
        )
        tuning = tune(
            table.part("train"), features, grid, n_folds, imbalance_strategy, seed, log
        )
        model = FraudModel(table.preprocessor, tuning.best)
        predictions_df = materialize(
            model.predict(table.unscaled).select(
                "event_id",
                "is_fraud",
                "split",
                "fraud_score",
                "predicted_label",
                "transaction_amount",
            )
        )
        with store.change() as txn:
            model.save(txn)
            txn.replace("cross_validation", tuning.scores)
            txn.replace("predictions", predictions_df)
            txn.replace("metrics", classification_report(predictions_df, ["split"]))
