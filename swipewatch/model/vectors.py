"""Assembly of named feature columns into an MLlib vector.

Each categorical feature uses three vector slots, regardless of its cardinality:

- its ordered target statistic minus the prior, so that one split can separate high-risk from low-risk levels;
- its code, which is unique per level and higher for rarer levels;
- the same code as a nominal attribute, for the most frequent levels only, so that a tree can split on any subset of
  them, even when they matter only in interaction with another feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, when

from swipewatch.functions.arithmetic import number_or_zero
from swipewatch.functions.draws import SEED
from swipewatch.model.preprocessing import FeatureSet
from swipewatch.operators.scaling import Scaler
from swipewatch.operators.targets import (
    MAX_BROADCAST_BYTES,
    TargetStatistics,
    ordered_target_encode,
)
from swipewatch.sources.store import StoreTransaction, Store

MAX_BINS = 96
COMMON_LEVELS = 15
_FEATURES_PER_CATEGORY = 3


@dataclass(frozen=True)
class Vectorizer:
    """Holds the feature names, categorical target statistics, and the number of frequent levels per feature.

    A null category is its own level, an unseen level is encoded as all zeros, and a null numeric value becomes 0,
    so every row can be scored.
    """

    names: Sequence[str]
    statistics: TargetStatistics | None = None
    n_common: int = 0

    @classmethod
    def fit(cls, rows: DataFrame, features: FeatureSet) -> Vectorizer:
        """Fit the encodings of all categorical features."""
        return cls.fit_encode(rows, features, rows.count())[0]

    @classmethod
    def fit_encode(
        cls, rows: DataFrame, features: FeatureSet, n_rows: int, seed: int = SEED
    ) -> tuple[Vectorizer, DataFrame]:
        """Return the fitted vectorizer and the rows encoded for training.

        Unlike :meth:`encode`, this excludes each row's own label to avoid target leakage.
        """
        vectorizer, encoded_df = cls(features.names), rows
        if features.categorical:
            encoded_df, statistics = ordered_target_encode(
                rows, features.categorical, seed, n_rows
            )
            # MLlib caps the number of bins at the row count.
            vectorizer = cls(
                features.names, statistics, max(1, min(COMMON_LEVELS, n_rows - 1))
            )
        return vectorizer, encoded_df.select(*rows.columns, vectorizer._numbers())

    @property
    def slots(self) -> list[str]:
        """The feature name for each vector slot."""
        return [
            name
            for name in self.names
            for _ in range(_FEATURES_PER_CATEGORY if name in self._n_levels else 1)
        ]

    def apply(self, rows: DataFrame, scaler: Scaler | None = None) -> DataFrame:
        """Add the vector column ``features``. ``scaler`` applies only to the vector, not to the input columns."""
        return self.encode(rows, scaler).select(*rows.columns, self.vector())

    def encode(self, rows: DataFrame, scaler: Scaler | None = None) -> DataFrame:
        """Add the encoded feature values as the plain array column ``numbers``."""
        encoded_df = (
            self.statistics.apply(rows, MAX_BROADCAST_BYTES)
            if self.statistics
            else rows
        )
        return encoded_df.select(*rows.columns, self._numbers(scaler))

    def vector(self) -> Column:
        """Return the ``features`` column, with MLlib metadata marking the nominal slots. Use after :meth:`encode`."""
        last_slots = {name: i for i, name in enumerate(self.slots)}
        cardinalities = {
            last_slots[name]: min(n_levels, self.n_common) + 1
            for name, n_levels in self._n_levels.items()
        }
        nominal = [
            {"idx": i, "num_vals": size}
            for i, size in cardinalities.items()
            if size > 2
        ]
        ml_attr = {"num_attrs": len(self.slots)} | (
            {"attrs": {"nominal": nominal}} if nominal else {}
        )
        return array_to_vector(col("numbers")).alias(
            "features", metadata={"ml_attr": ml_attr}
        )

    def save(self, txn: StoreTransaction) -> None:
        """Save the vectorizer within the store transaction ``txn``."""
        txn.put("vectorizer", {"names": self.names, "n_common": self.n_common})
        if self.statistics:
            self.statistics.save(txn)

    @classmethod
    def load(cls, store: Store) -> Vectorizer:
        """Load the vectorizer from ``store``."""
        params = store.value("vectorizer")
        return cls(
            **params,
            statistics=TargetStatistics.load(store) if params["n_common"] else None,
        )

    @property
    def _n_levels(self) -> dict[str, int]:
        return self.statistics.n_levels if self.statistics else {}

    def _numbers(self, scaler: Scaler | None = None) -> Column:
        feature_cols = {name: col(name) for name in self.names} | (
            scaler.columns() if scaler else {}
        )
        slot_cols = []
        for name in self.names:
            if name in self._n_levels:
                code = col(f"{name}_code")
                slot_cols += [
                    col(f"{name}_rate") - self.statistics.prior,
                    code,
                    when(code <= self.n_common, code),
                ]
            else:
                slot_cols.append(feature_cols[name])
        # A plain projection would create an optimizer constraint over every feature, and the constraint set doubles
        # with each feature aliased downstream. Exploding a single-element array avoids constraint propagation.
        return explode(array(array(*map(number_or_zero, slot_cols)))).alias("numbers")
