"""MLlib gradient-boosted trees on named columns, with unordered categorical features and class weights."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import partial
from math import log, log1p

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    when,
    zip_with,
)

from swipewatch.functions.draws import SEED
from swipewatch.functions.metrics import is_fraud, predicted_label
from swipewatch.model.paths import TreePaths
from swipewatch.model.preprocessing import FeatureSet
from swipewatch.model.vectors import MAX_BINS, Vectorizer
from swipewatch.operators.oversampling import add_enn_flags, oversample
from swipewatch.operators.scaling import Scaler
from swipewatch.session import task_count, with_settings
from swipewatch.sources.scratch import (
    materialize,
    passing_copy,
    releasing_shuffles,
    scratch_folder,
)
from swipewatch.sources.store import StoreTransaction, Store

FRAUD_WEIGHT = 10.0
# Scores are effectively clipped to [epsilon, 1 - epsilon] when computing the log loss.
SCORE_EPSILON = 1e-15
TREES_PER_CHECKPOINT = 10


@dataclass(frozen=True, order=True)
class TreeSettings:
    """Hyperparameters for the gradient-boosted trees.

    MLlib has no penalty on leaf values, so ``leaf_regularisation`` is the minimum number of rows per leaf.
    Each split samples a fraction ``split_share`` of the features, so the trees do not all fit the same noise.
    """

    trees: int = 25
    learning_rate: float = 0.1
    depth: int = 6
    leaf_regularisation: int = 1
    split_share: float = 1 / 3


@dataclass(frozen=True)
class ImbalanceStrategy:
    """How to handle class imbalance: class weights, synthetic oversampling of fraud, or both.

    A ``neighbour_slack`` above 0 uses a faster, approximate nearest-neighbour search for oversampling. Setting
    ``edit_neighbours`` applies edited nearest neighbours (ENN): a row of the balanced set is dropped unless that many
    nearest neighbours all share its class.
    """

    fraud_weight: float = 1.0
    oversample: bool = False
    neighbour_slack: float = 0.0
    edit_neighbours: int = 0

    def most_rows(self, n_rows: int) -> int:
        """Return an upper bound on the row count after balancing ``n_rows`` rows."""
        return 2 * n_rows if self.oversample else n_rows

    def balance(self, rows: DataFrame, features: FeatureSet, seed: int) -> DataFrame:
        """Return the training rows, materialized together with synthetic rows if oversampling is enabled."""
        columns = features.numeric, features.categorical
        if self.oversample:
            rows = materialize(
                oversample(rows, *columns, seed=seed, slack=self.neighbour_slack)
            )
            if self.edit_neighbours:
                rows = materialize(
                    add_enn_flags(rows, *columns, self.edit_neighbours).where(
                        "NOT is_removed"
                    )
                )
        return rows


DEFAULT_TREE_SETTINGS = TreeSettings()
IMBALANCE_STRATEGIES = {
    "none": ImbalanceStrategy(),
    "weights": ImbalanceStrategy(FRAUD_WEIGHT),
    "oversample": ImbalanceStrategy(oversample=True),
    "both": ImbalanceStrategy(FRAUD_WEIGHT, oversample=True),
}


def _class_weight(fraud_weight: float) -> Column:
    return when(is_fraud(), fraud_weight).otherwise(1.0).alias("weight")


def _fraud_score() -> Column:
    return vector_to_array(col("probability"))[1].alias("fraud_score")


def _contribution_struct(move: Column, name: Column) -> Column:
    return struct(
        (-move).alias("order"), name.alias("feature"), move.alias("contribution")
    )


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted ensemble and the vectorizer that encodes its features."""

    settings: TreeSettings
    vectorizer: Vectorizer
    ensemble: GBTClassificationModel

    def predict(self, rows: DataFrame, scaler: Scaler | None = None) -> DataFrame:
        """Add ``fraud_score`` (0 to 1) and ``predicted_label``. Pass ``scaler`` if the rows are unscaled."""
        scored = self.ensemble.transform(self.vectorizer.apply(rows, scaler)).select(
            *rows.columns, _fraud_score()
        )
        return scored.withColumn("predicted_label", predicted_label("fraud_score"))

    def importances(self) -> dict[str, float]:
        """Return each feature's importance as a percentage of the total impurity reduction."""
        percentages = dict.fromkeys(self.vectorizer.names, 0.0)
        for name, importance in zip(
            self.vectorizer.slots,
            self.ensemble.featureImportances.toArray(),
            strict=True,
        ):
            percentages[name] += 100 * float(importance)
        return percentages

    def explain(self, rows: DataFrame, scaler: Scaler | None = None) -> DataFrame:
        """Return the log-odds ``contribution`` and its rank, ``reason_rank``, per ``event_id`` and ``feature``.

        Each split on a row's decision path is credited with the change in the mean prediction, so
        ``base_log_odds`` plus the contributions exactly equals the log-odds of ``fraud_score``.
        """
        names = self.vectorizer.names
        paths = self._paths(rows.sparkSession)
        encoded = self.vectorizer.encode(rows, scaler).select(
            "event_id", "numbers", self.vectorizer.vector()
        )
        contributions = paths.by_feature(
            "numbers", [names.index(name) for name in self.vectorizer.slots]
        )
        scored = self.ensemble.transform(encoded).select(
            "event_id", _fraud_score(), contributions.alias("moves")
        )
        reasons = zip_with("moves", lit(list(names)), _contribution_struct)
        return scored.select(
            "*", posexplode_outer(sort_array(reasons)).alias("place", "reason")
        ).select(
            "event_id",
            "reason.feature",
            "reason.contribution",
            (col("place") + 1).alias("reason_rank"),
            lit(paths.base_log_odds).alias("base_log_odds"),
            "fraud_score",
        )

    def losses(
        self, rows: DataFrame, fraud_weight: float = FRAUD_WEIGHT
    ) -> list[float]:
        """Compute the weighted mean log loss after each boosting iteration, in a single pass."""
        examples = self.vectorizer.encode(rows).select(
            "numbers", "is_fraud", _class_weight(fraud_weight)
        )
        sums = self._paths(rows.sparkSession).loss_sums(
            examples, -log1p(-SCORE_EPSILON), -log(SCORE_EPSILON)
        )
        means = sums.groupBy("tree").agg(F.sum("loss") / F.sum("weight"))
        return [mean for _, mean in sorted(means.collect())]

    def _paths(self, spark: SparkSession) -> TreePaths:
        """Read the decision paths from a saved copy of the ensemble, the only place MLlib exposes its nodes."""
        folder = f"{scratch_folder(spark)}/ensemble"
        self.ensemble.write().save(folder)
        return TreePaths(
            spark.read.parquet(f"{folder}/data"), self.ensemble.treeWeights
        )

    def save(self, txn: StoreTransaction) -> None:
        """Save the model as part of the store transaction ``txn``."""
        txn.export("ensemble", self.ensemble.write().save)
        txn.put("tree_settings", asdict(self.settings))
        self.vectorizer.save(txn)

    @classmethod
    def load(cls, store: Store) -> BoostedTrees:
        """Load the model from ``store``."""
        ensemble = GBTClassificationModel.load(*store.folders("ensemble"))
        return cls(
            TreeSettings(**store.value("tree_settings")),
            Vectorizer.load(store),
            ensemble,
        )


class TrainingSet:
    """Scaled, labelled rows that are balanced and encoded once, then reused across hyperparameter settings.

    Rows that are already balanced must include ``child_no``. Only the encoded rows stay on disk, with one column per
    vector slot, because Parquet compresses separate columns much better than a single array column.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: FeatureSet,
        strategy: ImbalanceStrategy = IMBALANCE_STRATEGIES["weights"],
        seed: int = SEED,
    ) -> None:
        with passing_copy(
            rows.sparkSession, partial(strategy.balance, rows, features, seed)
        ) as balanced:
            self.seed, self.size = seed, balanced.count()
            self._identity = [
                name for name in ("event_id", "child_no") if name in balanced.columns
            ]
            projected = balanced.select(
                *dict.fromkeys([*self._identity, "is_fraud", *features.names])
            )
            self.vectorizer, encoded = Vectorizer.fit_encode(
                projected, features, self.size, seed
            )
            slot_columns = {
                f"place_{i}": col("numbers")[i]
                for i in range(len(self.vectorizer.slots))
            }
            materialized = materialize(
                encoded.withColumns(slot_columns).select(
                    *self._identity, "is_fraud", *slot_columns
                )
            )
        feature_array = array(*slot_columns).alias("numbers")
        self._rows = materialized.select(
            *self._identity,
            feature_array,
            "is_fraud",
            _class_weight(strategy.fraud_weight),
        )

    def fit(
        self, settings: TreeSettings = DEFAULT_TREE_SETTINGS, n_concurrent: int = 1
    ) -> BoostedTrees:
        """Fit an ensemble, using only its share of the cores when ``n_concurrent`` fits run in parallel."""
        if not self.size:
            raise ValueError("there are no rows to learn from")
        # Each tree level is a job, so a few large tasks are faster than many small ones. MLlib also samples split
        # points per partition, so a layout independent of the input partitioning makes the fit reproducible.
        n_tasks = task_count(self._rows.sparkSession, self.size, n_concurrent)
        partitioned = self._rows.repartition(
            n_tasks, *self._identity
        ).sortWithinPartitions(*self._identity)
        estimator = GBTClassifier(
            labelCol="is_fraud",
            weightCol="weight",
            maxIter=settings.trees,
            stepSize=settings.learning_rate,
            maxDepth=settings.depth,
            minInstancesPerNode=settings.leaf_regularisation,
            maxBins=MAX_BINS,
            featureSubsetStrategy=str(float(settings.split_share)),
            checkpointInterval=TREES_PER_CHECKPOINT,
            seed=self.seed,
        )
        examples = partitioned.select("is_fraud", "weight", self.vectorizer.vector())
        # Disable AQE: MLlib requests the plan's partitions just to log them, which under AQE would run the shuffle.
        examples = with_settings(examples, {"spark.sql.adaptive.enabled": "false"})
        with releasing_shuffles(partitioned.sparkSession):
            return BoostedTrees(settings, self.vectorizer, estimator.fit(examples))
