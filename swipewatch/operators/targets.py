"""Ordered target encoding: each category's smoothed fraud rate over preceding rows (Prokhorenkova et al. 2018).

Including a row's own label in the rate causes target leakage, especially for rare levels. To avoid this, rows are
put in a seeded random order and each is encoded from preceding rows only. New rows, such as test rows, use them all.

The order comes from a hash, so splitting the hash range gives evenly sized bands regardless of level. Each band is
one task of bounded size that sorts its rows and computes running counts, starting from one offset row per level that
holds the totals of earlier bands. All columns therefore share one shuffle and one sort, whereas window functions
would sort once per column. A dominant level is distributed like any other, and no level is capped or merged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    floor,
    get,
    lead,
    lit,
    octet_length,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from swipewatch.functions.draws import SEED, random_fraction
from swipewatch.functions.metrics import is_fraud
from swipewatch.operators.skew import Groups, salted_left_join
from swipewatch.operators.tallies import sum_earlier
from swipewatch.operators.windows import count_rows, add_running_aggregates
from swipewatch.session import task_count
from swipewatch.sources.scratch import (
    materialize,
    materialize_bounded,
    materialize_with_metrics,
)
from swipewatch.sources.store import StoreTransaction, Store

MAX_BROADCAST_BYTES = 16 << 20
_ROW_BYTES = 64
_COUNT_COLUMNS = ("n", "n_frauds")


@dataclass(frozen=True)
class TargetStatistics:
    """A fitted target encoding: the ``prior`` fraud rate and per-level ``totals``, with their count and byte size.

    ``totals`` has the columns feature, level, n, n_frauds and ``code``, the level's 1-based rank by descending
    frequency within its feature.
    """

    prior: float
    n_levels: dict[str, int]
    n_bytes: int
    totals: DataFrame

    def apply(
        self, df: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Add ``<feature>_rate`` and ``<feature>_code`` to new rows. An unseen level gets the prior and code 0."""
        for name in self.n_levels:
            keyed_df = df.withColumn("_level", _level(name))
            totals_df = self.totals.where(col("feature") == name)
            totals_df = totals_df.select(
                col("level").alias("_level"),
                struct(*_COUNT_COLUMNS, "code").alias("_totals"),
            )
            if self.n_bytes <= max_broadcast_bytes:
                joined_df = keyed_df.join(broadcast(totals_df), "_level", "left")
            else:
                groups = Groups.of(keyed_df, "_level")
                joined_df = materialize_bounded(
                    salted_left_join(keyed_df, totals_df, groups),
                    groups.n_rows + self.n_levels[name],
                )
            n, n_frauds, code = (
                coalesce(col("_totals")[field], lit(0))
                for field in (*_COUNT_COLUMNS, "code")
            )
            df = joined_df.select(
                *df.columns,
                self.rate(n, n_frauds).alias(f"{name}_rate"),
                code.alias(f"{name}_code"),
            )
        return df

    def rate(self, n: Column, n_frauds: Column) -> Column:
        """Return the fraud rate of ``n`` rows, smoothed with one pseudo-observation at the prior."""
        return (n_frauds + self.prior) / (n + 1)

    def save(self, txn: StoreTransaction) -> None:
        """Save the statistics as part of the store transaction ``txn``."""
        txn.put(
            "target_statistics",
            {name: value for name, value in vars(self).items() if name != "totals"},
        )
        txn.replace("level_totals", self.totals)

    @classmethod
    def load(cls, store: Store) -> TargetStatistics:
        """Load the statistics from ``store``."""
        return cls(
            **store.value("target_statistics"), totals=store.read("level_totals")
        )


def ordered_target_encode(
    df: DataFrame, columns: Sequence[str], seed: int = SEED, n_rows: int | None = None
) -> tuple[DataFrame, TargetStatistics]:
    """Add ``<column>_rate`` over preceding rows and ``<column>_code``, and return the rows and fitted statistics.

    Every value, including null, is a level. Rows without ``is_fraud`` count as legitimate. Synthetic rows
    (``child_no`` > 0) are not counted, and sort just before their parent so that its label cannot leak to them.
    """
    if not columns:
        raise ValueError("there are no columns to encode")
    n_tasks = task_count(df.sparkSession, df.count() if n_rows is None else n_rows)
    is_real = col("child_no") == 0 if "child_no" in df.columns else lit(True)
    banded_df = df.withColumns(
        {
            "_band": _band(seed, n_tasks),
            "_n": is_real.cast("int"),
            "_n_frauds": (
                (is_real & is_fraud()).cast("int")
                if "is_fraud" in df.columns
                else lit(0)
            ),
        }
    )
    band_counts_df, stats = _aggregate_band_counts(banded_df, columns)

    offset_columns = (
        col("_before")[count_col].alias(f"_{count_col}") for count_col in _COUNT_COLUMNS
    )
    offsets_df = band_counts_df.select(
        "_band", *offset_columns, struct("feature", "level").alias("_opens")
    )
    offset_key = col("_opens")
    partitioned_df = banded_df.unionByName(
        offsets_df, allowMissingColumns=True
    ).repartitionById(n_tasks, "_band")
    # An offset row has a null sort key, so it sorts first, and has a level only for its own feature.
    keyed_df = partitioned_df.withColumn(
        "_draw", when(offset_key.isNull(), _draw(seed))
    )
    levels = {
        f"_in_{name}": when(offset_key.isNull(), _level(name))
        .when(offset_key.feature == name, offset_key.level)
        .otherwise("none")
        for name in columns
    }
    count_cols = [f"_{count_col}" for count_col in _COUNT_COLUMNS]
    sorted_df = keyed_df.sortWithinPartitions("_draw", "event_id", "_n").withColumns(
        levels
    )
    sorted_df = sorted_df.select(
        *df.columns, offset_key.isNull().alias("_is_row"), *count_cols, *levels
    )
    sum_fields = [
        StructField(f"{level}{count_col}", LongType())
        for level in levels
        for count_col in count_cols
    ]
    counts_df = sorted_df.mapInArrow(
        partial(sum_earlier, columns=list(levels), tallies=count_cols),
        StructType([*sorted_df.drop(*levels).schema, *sum_fields]),
    ).where("_is_row")
    rates = {
        f"{name}_rate": stats.rate(
            *(col(f"_in_{name}{count_col}") for count_col in count_cols)
        )
        for name in columns
    }
    return (
        stats.apply(counts_df)
        .withColumns(rates)
        .drop(*(set(counts_df.columns) - set(df.columns))),
        stats,
    )


def add_shuffle_rank(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``shuffle_rank``, each row's 1-based position in the order used by :func:`ordered_target_encode`."""
    n_tasks = task_count(df.sparkSession, df.count())
    banded_df = df.withColumn("_band", _band(seed, n_tasks))
    band_sizes = dict(banded_df.groupBy("_band").count().collect())
    band_offsets = lit(
        list(
            accumulate((band_sizes.get(band, 0) for band in range(n_tasks)), initial=0)
        )
    )
    rank_in_band = count("*").over(
        Window.partitionBy("_band").orderBy(_draw(seed), "event_id")
    )
    partitioned_df = banded_df.repartitionById(n_tasks, "_band")
    return partitioned_df.withColumn(
        "shuffle_rank", get(band_offsets, "_band") + rank_in_band
    ).drop("_band")


def _aggregate_band_counts(
    banded_df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, TargetStatistics]:
    """Return the counts from earlier bands (``_before``) per feature, level and band, and the overall statistics."""
    id_columns = ["_band", "_n", "_n_frauds"]
    levels_df = banded_df.select(
        *id_columns, *(_level(name).alias(name) for name in columns)
    )
    unpivoted_df = levels_df.unpivot(id_columns, None, "feature", "level")
    counts_df = unpivoted_df.groupBy("feature", "level", "_band").agg(
        *(F.sum(f"_{name}").alias(name) for name in _COUNT_COLUMNS)
    )
    window = Window.partitionBy("feature", "level").orderBy("_band")
    offsets = struct(
        *((F.sum(name).over(window) - col(name)).alias(name) for name in _COUNT_COLUMNS)
    )
    is_last = col("is_last")
    band_counts_df, (prior, n_bytes, *n_levels) = materialize_with_metrics(
        counts_df.withColumns(
            {"_before": offsets, "is_last": lead("_band").over(window).isNull()}
        ),
        try_divide(F.sum("n_frauds"), F.sum("n")),
        F.sum(when(is_last, octet_length("level") + _ROW_BYTES)),
        *(count_if(is_last & (col("feature") == name)) for name in columns),
    )
    running_sums = [
        (col(name) + col("_before")[name]).alias(name) for name in _COUNT_COLUMNS
    ]
    totals_df = (
        band_counts_df.where(is_last)
        .select("feature", "level", *running_sums)
        .withColumn("rarity", -col("n"))
    )
    groups = Groups.of(totals_df, "feature", identity=["level"], n_rows=sum(n_levels))
    ranked_df = materialize(
        add_running_aggregates(
            totals_df, groups, ["rarity", "level"], code=count_rows()
        ).drop("rarity")
    )
    return band_counts_df, TargetStatistics(
        prior or 0.0, dict(zip(columns, n_levels, strict=True)), n_bytes or 0, ranked_df
    )


def _draw(seed: int) -> Column:
    return random_fraction(seed, "target order", "event_id")


def _band(seed: int, n_bands: int) -> Column:
    return floor(_draw(seed) * n_bands).cast("int")


def _level(name: str) -> Column:
    """Build a null-safe join key: an empty string for null, otherwise the value prefixed with ``=``."""
    return coalesce(concat(lit("="), col(name).cast("string")), lit(""))
