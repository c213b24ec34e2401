"""Min-max and standard scaling, fitted on one table and applied to any other.

MLlib's scalers work on vectors, reject nulls, map a constant column to 0.5 and divide by the sample standard
deviation. These scalers work on plain columns, preserve nulls, map a constant column to 0 and use the
population standard deviation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    lit,
    stddev_pop,
    struct,
    when,
)

from swipewatch.schema import require_columns
from swipewatch.sources.store import StoreTransaction, Store

SCALING_METHODS = ("minmax", "standard")


def require_scaling_method(method: str) -> None:
    """Raise ``ValueError`` unless ``method`` is one of ``SCALING_METHODS``."""
    if method not in SCALING_METHODS:
        raise ValueError(
            f"the scaling method must be one of {SCALING_METHODS}, got {method!r}"
        )


@dataclass(frozen=True)
class Scaler:
    """A scaling method and its fitted per-column statistics: ``low``, ``high``, ``mean`` and ``deviation``."""

    method: str
    statistics: Mapping[str, Mapping[str, float | None]]

    @classmethod
    def fit(
        cls, rows: DataFrame, columns: Sequence[str], method: str = "minmax"
    ) -> Scaler:
        """Fit a scaler on all ``columns`` in one pass, ignoring nulls."""
        require_scaling_method(method)
        require_columns(rows, columns, "scaling")
        return cls.of(
            columns,
            rows.agg(array(*cls.summaries(columns))).first()[0] if columns else [],
            method,
        )

    @staticmethod
    def summaries(
        columns: Sequence[str], condition: Column | None = None
    ) -> list[Column]:
        """Return aggregate expressions for each column's statistics over the rows matching ``condition``."""
        aggregates = {"low": F.min, "high": F.max, "mean": avg, "deviation": stddev_pop}

        def build_summary(name: str) -> Column:
            value = (
                col(name) if condition is None else when(condition, col(name))
            ).cast("double")
            return struct(
                *(
                    aggregate(value).alias(field)
                    for field, aggregate in aggregates.items()
                )
            )

        return [build_summary(name) for name in columns]

    @classmethod
    def of(
        cls, columns: Sequence[str], summaries: Sequence[Row], method: str = "minmax"
    ) -> Scaler:
        """Build a scaler from the collected results of :meth:`summaries`."""
        return cls(
            method,
            {
                name: summary.asDict()
                for name, summary in zip(columns, summaries, strict=True)
            },
        )

    def scaled(self, name: str) -> Column:
        """Return the scaled expression for one column, without clipping."""
        stats, value = self.statistics[name], col(name)
        if stats["low"] == stats["high"]:
            return when(value.isNotNull(), 0.0)
        if self.method == "minmax":
            return (value - stats["low"]) / (stats["high"] - stats["low"])
        return (value - stats["mean"]) / stats["deviation"]

    def columns(self) -> dict[str, Column]:
        """Return the scaled expression for each fitted column, keyed by name."""
        return {name: self.scaled(name) for name in self.statistics}

    def apply(self, rows: DataFrame) -> DataFrame:
        """Replace each fitted column with its scaled values."""
        return rows.withColumns(self.columns())

    def out_of_range(self) -> Column:
        """Return a predicate that is true when any unscaled value is outside its fitted range."""
        range_checks = [
            when(~col(name).between(lit(stats["low"]), lit(stats["high"])), True)
            for name, stats in self.statistics.items()
        ]
        return coalesce(*range_checks, lit(False))

    def save(self, transaction: StoreTransaction) -> None:
        """Save the scaler as part of ``transaction``."""
        transaction.put("scaler", asdict(self))

    @classmethod
    def load(cls, store: Store) -> Scaler:
        """Load the scaler saved in ``store``."""
        return cls(**store.value("scaler"))
