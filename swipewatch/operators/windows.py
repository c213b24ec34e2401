"""Skew-resistant window aggregates that stay parallel and linear when one key holds a large share of the rows.

A standard window processes each key in a single task. Here a hot key is range-partitioned into bands: each band
is windowed independently, then merged with a carry-over computed from a small table of per-band aggregates. When
there are no hot keys, the plan is a standard window.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
    stack,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from swipewatch.functions.arithmetic import column, floor_div
from swipewatch.functions.clock import to_micros
from swipewatch.functions.moments import merge_moments, moments, pooled_moments
from swipewatch.operators.skew import Groups, apply_with_skew_isolation, add_range_bands
from swipewatch.session import task_count


class Frame(Enum):
    """The window frame of an aggregate, relative to the current row within its group.

    ``BEFORE`` and ``AFTER`` require an ordering without ties, unless ordering by a single integer column.
    """

    BEFORE = "the rows strictly before it"
    THROUGH = "the row, its ties and all before them"
    ONWARD = "the row, its ties and all after them"
    AFTER = "the rows strictly after it"
    WHOLE = "all rows"

    def direction(self, col_name: str) -> Column:
        """Return the sort expression on ``col_name`` that puts the rows in the frame first."""
        return desc(col_name) if self in (Frame.ONWARD, Frame.AFTER) else asc(col_name)


@dataclass(frozen=True, eq=False)
class Measure(ABC):
    """An aggregate that ignores nulls and supports partial aggregation."""

    value: Column | str
    frame: Frame = Frame.THROUGH

    @abstractmethod
    def aggregate(self, window: WindowSpec | None = None) -> Column:
        """Aggregate over ``window``, or over a group if no window is given."""

    @abstractmethod
    def merge(self, left: Column, right: Column) -> Column:
        """Merge two partial aggregates, either of which may be null."""

    def pool(self, partial_agg: Column, window: WindowSpec) -> Column:
        """Merge all partial aggregates in ``window``."""
        return replace(self, value=partial_agg).aggregate(window)


class Sum(Measure):
    """The sum; 0 for an empty frame."""

    def aggregate(self, window: WindowSpec | None = None) -> Column:
        return coalesce(_over(F.sum(self.value), window), lit(0))

    def merge(self, left: Column, right: Column) -> Column:
        return coalesce(left + right, left, right)


class Max(Measure):
    """The maximum; null for an empty frame."""

    def aggregate(self, window: WindowSpec | None = None) -> Column:
        return _over(F.max(self.value), window)

    def merge(self, left: Column, right: Column) -> Column:
        return greatest(left, right)


class Min(Measure):
    """The minimum; null for an empty frame."""

    def aggregate(self, window: WindowSpec | None = None) -> Column:
        return _over(F.min(self.value), window)

    def merge(self, left: Column, right: Column) -> Column:
        return least(left, right)


class Moments(Measure):
    """The moments struct defined in :mod:`swipewatch.functions.moments`; null for an empty frame."""

    def aggregate(self, window: WindowSpec | None = None) -> Column:
        return moments(self.value, window)

    def merge(self, left: Column, right: Column) -> Column:
        return merge_moments(left, right)

    def pool(self, partial_agg: Column, window: WindowSpec) -> Column:
        return pooled_moments(partial_agg, window)


def count_rows(frame: Frame = Frame.THROUGH) -> Measure:
    """Return a row count measure. With ``Frame.THROUGH`` and no ties, this is the 1-based row number."""
    return Sum(lit(1), frame)


def _over(aggregate: Column, window: WindowSpec | None) -> Column:
    return aggregate if window is None else aggregate.over(window)


def _window(
    rows: DataFrame, partition_cols: Sequence[str], order: Sequence[str], frame: Frame
) -> WindowSpec:
    ordered_window = Window.partitionBy(*partition_cols).orderBy(
        *map(frame.direction, order)
    )
    if frame is Frame.WHOLE:
        return ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    if frame not in (Frame.BEFORE, Frame.AFTER):
        return ordered_window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    if len(order) == 1 and isinstance(rows.schema[order[0]].dataType, IntegralType):
        return ordered_window.rangeBetween(Window.unboundedPreceding, -1)
    return ordered_window.rowsBetween(Window.unboundedPreceding, -1)


def add_running_aggregates(
    rows: DataFrame, groups: Groups, order: Sequence[str], **measures: Measure
) -> DataFrame:
    """Add one column per measure, computed within each group sorted by the non-null ``order`` columns."""

    def add_window_aggregates(
        df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        windows = {
            name: _window(rows, partition_cols, order, measure.frame)
            for name, measure in measures.items()
        }
        return df.withColumns(
            {name: measures[name].aggregate(window) for name, window in windows.items()}
        )

    if not groups.heavy:
        return add_window_aggregates(rows, groups.keys)

    band_keys = [*groups.keys, "_band"]
    banded_df = add_range_bands(rows, groups, order)
    band_aggs_df = (
        banded_df.where(groups.is_heavy)
        .groupBy(*band_keys)
        .agg(*(measure.aggregate().alias(name) for name, measure in measures.items()))
    )
    carry_over_cols = [
        _band_carry_over(col(name), measure, groups).alias(f"_carried_{name}")
        for name, measure in measures.items()
    ]
    # Safe to broadcast: at most three rows for each of the MAX_SLICES slices, regardless of input size. The join key is
    # already unique; dropDuplicates tells Spark so, letting it prune the join and its scan when the measures are unused.
    carry_over_df = (
        band_aggs_df.select(struct(*band_keys).alias("_for"), *carry_over_cols)
        .coalesce(1)
        .dropDuplicates(["_for"])
    )
    # Rows in a boundary band get their entire result from the band aggregates, so any number of ties can be salted.
    salted_df = banded_df.withColumn(
        "_lane", when(_is_boundary_band(), xxhash64(*groups.identity))
    )
    return (
        add_window_aggregates(salted_df, [*band_keys, "_lane"])
        .join(broadcast(carry_over_df), struct(*band_keys) == col("_for"), "left")
        .withColumns(
            {
                name: _merge_carry_over(name, measure)
                for name, measure in measures.items()
            }
        )
        .drop("_band", "_lane", *carry_over_df.columns)
    )


def _is_boundary_band() -> Column:
    return col("_band") % 2 == 1


def _band_carry_over(band_agg: Column, measure: Measure, groups: Groups) -> Column:
    """Compute a band's carry-over from the per-band aggregates of its group."""
    band_window = Window.partitionBy(*groups.keys).orderBy(
        measure.frame.direction("_band")
    )

    def merge_bands_up_to(frame_end: int) -> Column:
        return measure.pool(
            band_agg, band_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    if measure.frame is Frame.WHOLE:
        return merge_bands_up_to(Window.unboundedFollowing)
    if measure.frame in (Frame.BEFORE, Frame.AFTER):
        return merge_bands_up_to(-1)
    return when(_is_boundary_band(), merge_bands_up_to(Window.currentRow)).otherwise(
        merge_bands_up_to(-1)
    )


def _merge_carry_over(name: str, measure: Measure) -> Column:
    local_agg = col(name)
    carry_over = col(f"_carried_{name}")
    if measure.frame is Frame.WHOLE:
        return coalesce(carry_over, local_agg)
    return when(_is_boundary_band(), carry_over).otherwise(
        measure.merge(carry_over, local_agg)
    )


def _add_shifted_copies(rows: DataFrame, time_col: str, width: timedelta) -> DataFrame:
    """Add a copy of each row ``width`` later, flagged by ``_echo``, and assign all rows to time blocks of that width."""
    if width <= timedelta(0):
        raise ValueError(f"a window needs a positive width, got {width}")
    return (
        rows.withColumn("_echo", explode(lit([False, True])))
        .withColumn(
            "_at",
            unix_micros(time_col) + when(col("_echo"), to_micros(width)).otherwise(0),
        )
        .withColumn("_block", floor_div(col("_at"), to_micros(width)))
    )


def _sweep_partitioned_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    sweep: Callable[[DataFrame, Groups], DataFrame],
) -> DataFrame:
    """Repartition non-skewed keys before running ``sweep``, so their shifted copies and helper columns are never shuffled.

    Hot keys are left for ``sweep`` to partition by time block.
    """

    def repartition_and_sweep(subset_df: DataFrame, groups: Groups) -> DataFrame:
        n_tasks = task_count(subset_df.sparkSession, 2 * groups.n_rows)
        return sweep(
            subset_df if groups.heavy else subset_df.repartition(n_tasks, *keys), groups
        )

    return apply_with_skew_isolation(
        rows, Groups.of(rows, *keys), repartition_and_sweep
    )


def add_trailing_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    width: timedelta,
    **measures: Measure,
) -> DataFrame:
    """Add measures computed per key over a trailing time window of ``width``, inclusive at both ends.

    A sliding frame would re-aggregate the whole window for every row. Splitting time into blocks of ``width`` makes
    each window a suffix of one block plus a prefix of the next, i.e. two running aggregates. The work is linear,
    and because nothing is subtracted, a very large value outside the window cannot cause precision loss.
    """
    is_shifted = col("_echo")
    partial_measures = {}
    for name, measure in measures.items():
        value = column(measure.value)
        partial_measures[f"_older_{name}"] = replace(
            measure, value=when(is_shifted, value), frame=Frame.ONWARD
        )
        partial_measures[f"_newer_{name}"] = replace(
            measure, value=when(~is_shifted, value), frame=Frame.THROUGH
        )
    merged_cols = [
        measure.merge(col(f"_older_{name}"), col(f"_newer_{name}")).alias(name)
        for name, measure in measures.items()
    ]

    def aggregate_by_block(subset_df: DataFrame, groups: Groups) -> DataFrame:
        expanded_df = _add_shifted_copies(subset_df, time_col, width)
        block_groups = groups.subdivided(expanded_df, "_block")
        return (
            add_running_aggregates(
                expanded_df, block_groups, ["_at"], **partial_measures
            )
            .where(~is_shifted)
            .select(*rows.columns, *merged_cols)
        )

    return _sweep_partitioned_by_key(rows, keys, aggregate_by_block)


def count_trailing_distinct(
    rows: DataFrame,
    key: str,
    time_col: str,
    width: timedelta,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Return ``event_id``, ``key`` and the exact distinct count of ``value_col`` in the trailing window.

    Within a time block, a value is counted from its first occurrence onward, and before that while its last occurrence
    in the previous block is still in the window. This takes two marker rows per value, so no set is ever collected.
    """
    return _sweep_partitioned_by_key(
        rows,
        [key],
        lambda subset_df, groups: _sweep_distinct(
            subset_df, groups, time_col, width, value_col, output_col
        ),
    )


def _sweep_distinct(
    rows: DataFrame,
    groups: Groups,
    time_col: str,
    width: timedelta,
    value_col: str,
    output_col: str,
) -> DataFrame:
    (key,), is_shifted, time_micros = groups.keys, col("_echo"), col("_at")
    expanded_df = _add_shifted_copies(rows, time_col, width)
    intervals_df = (
        expanded_df.where(col(value_col).isNotNull())
        .groupBy(key, "_block", value_col)
        .agg(
            F.min(when(~is_shifted, time_micros)).alias("_first"),
            F.max(when(is_shifted, time_micros)).alias("_reach"),
        )
    )
    carry_over_end = when(col("_reach") >= col("_first"), col("_first") - 1).otherwise(
        col("_reach")
    )
    markers_df = intervals_df.select(
        col(value_col).cast("string").alias("event_id"),
        key,
        "_block",
        stack(lit(2), lit(True), "_first", lit(False), carry_over_end).alias(
            "_enters", "_at"
        ),
    ).where(time_micros.isNotNull())
    payments_df = expanded_df.where(~is_shifted).select(
        "event_id", key, "_block", "_at"
    )
    is_start_marker = col("_enters")
    running_counts_df = add_running_aggregates(
        payments_df.unionByName(markers_df, allowMissingColumns=True),
        groups.subdivided(payments_df, "_block"),
        ["_at"],
        _entered=Sum(is_start_marker.cast("int")),
        _lingering=Sum((~is_start_marker).cast("int"), Frame.ONWARD),
    )
    distinct_count = col("_entered") + col("_lingering")
    return running_counts_df.where(is_start_marker.isNull()).select(
        "event_id", key, distinct_count.alias(output_col)
    )


def apply_with_lookback(
    rows: DataFrame,
    groups: Groups,
    order: Sequence[str],
    n_previous: int,
    transform: Callable[[DataFrame, WindowSpec], DataFrame],
) -> DataFrame:
    """Apply ``transform`` with an ordered window in which each row can look back up to ``n_previous`` rows.

    Hot keys are split into overlapping chunks of consecutive rows, each padded with copies of the rows preceding it.
    """
    if not groups.heavy:
        return transform(rows, Window.partitionBy(*groups.keys).orderBy(*order))
    chunk_size = max(groups.slice_rows, n_previous)
    primary_chunk_id = floor_div(col("_position"), chunk_size)
    chunk_ids = sequence(
        primary_chunk_id, floor_div(col("_position") + n_previous, chunk_size)
    )
    padded_df = add_running_aggregates(
        rows, groups, order, _position=count_rows()
    ).withColumn("_run", explode(chunk_ids))
    result_df = transform(
        padded_df, Window.partitionBy(*groups.keys, "_run").orderBy("_position")
    )
    return result_df.where(col("_run") == primary_chunk_id).drop("_position", "_run")
