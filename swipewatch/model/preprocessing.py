"""Model feature definitions and the fitted statistics needed to compute them."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

from swipewatch.model.blocks import get_required_blocks
from swipewatch.operators.features import account_statistics, add_account_features
from swipewatch.operators.risk import RISK_KEYS, add_risk_scores, fit_risk_scores
from swipewatch.operators.scaling import Scaler
from swipewatch.operators.skew import Groups
from swipewatch.schema import require_columns
from swipewatch.session import with_bounded_tasks
from swipewatch.sources.layout import BY_ACCOUNT
from swipewatch.sources.scratch import materialize, materialize_with_metrics
from swipewatch.sources.store import StoreTransaction, Store

# The default model features, the categorical columns, and the columns to scale.
MODEL_FEATURES = (
    "mcc",
    "pos_entry_mode",
    "available_cash",
    "transaction_amount",
    "transaction_hour",
    "transaction_day",
    "time_since_last_transaction",
    "amount_to_available_cash_ratio",
    "amount_deviation_from_account_avg",
    "transactions_per_account",
    "average_transaction_amount_per_account",
    "std_transaction_amount_per_account",
    "is_new_merchant",
    "merchant_zip3_country",
    "merchant_country",
)
CATEGORY_COLUMNS = (
    "mcc",
    "pos_entry_mode",
    "merchant_zip3_country",
    "merchant_country",
    "amount_binned",
)
SCALED_COLUMNS = (
    "available_cash",
    "transaction_amount",
    "time_since_last_transaction",
    "amount_deviation_from_account_avg",
    "transactions_per_account",
    "average_transaction_amount_per_account",
    "std_transaction_amount_per_account",
)

# Columns that a modelling table retains alongside its features, for splitting, evaluation and cost analysis.
_METADATA_COLUMNS = (
    "event_id",
    "transaction_time",
    "transaction_amount",
    "is_fraud",
    "split",
)


@dataclass(frozen=True)
class FeatureSet:
    """A model's input columns. ``categories`` and ``scalable`` may also list unused columns."""

    names: Sequence[str] = MODEL_FEATURES
    categories: Sequence[str] = CATEGORY_COLUMNS
    scalable: Sequence[str] = SCALED_COLUMNS

    def __post_init__(self) -> None:
        forbidden = sorted({"event_id", "is_fraud", "reported_time"} & set(self.names))
        if forbidden:
            raise ValueError(
                f"the id and the label cannot be features: {', '.join(forbidden)}"
            )
        if not self.names or len(set(self.names)) < len(self.names):
            raise ValueError("a feature set needs at least one feature, and none twice")

    @property
    def categorical(self) -> list[str]:
        """The unordered categorical features."""
        return [name for name in self.names if name in self.categories]

    @property
    def numeric(self) -> list[str]:
        """The non-categorical features."""
        return [name for name in self.names if name not in self.categories]

    @property
    def scaled(self) -> list[str]:
        """The features to scale."""
        return [name for name in self.names if name in self.scalable]

    @property
    def risk_keys(self) -> dict[str, str]:
        """A mapping from key column to feature name for the risk scores in this set."""
        return {key: name for key, name in RISK_KEYS.items() if name in self.names}

    @property
    def blocks(self) -> list[str]:
        """The optional feature blocks that these features require."""
        return get_required_blocks(self.names)


DEFAULT_FEATURES = FeatureSet()


@dataclass(frozen=True)
class Preprocessor:
    """Fitted account statistics, risk scores and scaler, used to transform new rows the same way as training rows.

    When ``from_store`` is set, only the buckets containing the input accounts are read.
    """

    features: FeatureSet
    account_statistics: DataFrame
    risk_scores: DataFrame | None
    scaler: Scaler
    from_store: Store | None = None

    def enrich(self, df: DataFrame) -> DataFrame:
        """Add the fitted features, unscaled, to rows that already have payment features."""
        store = self.from_store
        stats_df = (
            self.account_statistics
            if store is None
            else store.read("account_statistics", keys_of=df)
        )
        enriched_df = add_account_features(df, statistics=stats_df)
        if self.risk_scores is None:
            return enriched_df
        return add_risk_scores(enriched_df, self.risk_scores, self.features.risk_keys)

    def save(self, txn: StoreTransaction) -> None:
        """Save the preprocessor within the store transaction ``txn``."""
        txn.put("features", asdict(self.features))
        txn.replace("account_statistics", self.account_statistics, BY_ACCOUNT)
        if self.risk_scores is not None:
            txn.replace("risk_scores", self.risk_scores)
        self.scaler.save(txn)

    @classmethod
    def load(cls, store: Store) -> Preprocessor:
        """Load the preprocessor from ``store``."""
        stats_df = store.read("account_statistics")
        features = FeatureSet(**store.value("features"))
        risk_scores_df = store.read("risk_scores") if features.risk_keys else None
        return cls(features, stats_df, risk_scores_df, Scaler.load(store), copy(store))


@dataclass(frozen=True)
class ModelingTable:
    """Labelled rows with all features, and the preprocessor fitted on a subset of them."""

    unscaled: DataFrame
    preprocessor: Preprocessor

    @classmethod
    def build(
        cls,
        features_df: DataFrame,
        features: FeatureSet = DEFAULT_FEATURES,
        learn_from: Column | None = None,
        learn_risk_from: Column | None = None,
        accounts: Groups | None = None,
    ) -> ModelingTable:
        """Build the table from rows with payment features, fitting only on rows that match ``learn_from``.

        ``learn_from`` defaults to all rows. Risk scores are fitted on rows that match ``learn_risk_from``, which
        defaults to ``learn_from``.
        """
        learn_from = lit(True) if learn_from is None else learn_from
        accounts = accounts or Groups.of(features_df, "account_number")
        spark = features_df.sparkSession
        n_rows = (accounts.sample or accounts).n_rows
        stats_df = account_statistics(features_df.where(learn_from), accounts)
        stats_df = materialize(with_bounded_tasks(stats_df, n_rows), spark)
        df, risk_scores_df = add_account_features(features_df, accounts, stats_df), None
        if features.risk_keys:
            df = materialize(with_bounded_tasks(df, n_rows), spark)
            risk_train_df = df.where(
                learn_from if learn_risk_from is None else learn_risk_from
            )
            risk_scores_df = materialize(
                fit_risk_scores(risk_train_df, features.risk_keys)
            )
            df = add_risk_scores(df, risk_scores_df, features.risk_keys)
        require_columns(df, features.names, "model features")
        metadata_cols = [
            name
            for name in _METADATA_COLUMNS
            if name in df.columns and name not in features.names
        ]
        scaler_metrics = array(*Scaler.summaries(features.scaled, learn_from))
        df = with_bounded_tasks(df.select(*metadata_cols, *features.names), n_rows)
        unscaled_df, (summaries,) = materialize_with_metrics(
            df, scaler_metrics, spark=spark
        )
        return cls(
            unscaled_df,
            Preprocessor(
                features,
                stats_df,
                risk_scores_df,
                Scaler.of(features.scaled, summaries),
            ),
        )

    @property
    def features(self) -> FeatureSet:
        """The feature columns."""
        return self.preprocessor.features

    @property
    def scaled(self) -> DataFrame:
        """The rows with scaling applied, ready for training."""
        return self.preprocessor.scaler.apply(self.unscaled)

    def part(self, split: str) -> DataFrame:
        """Return the scaled rows of the given split."""
        return self.scaled.where(col("split") == split)
