"""Detect heavy (skewed) keys that have too many rows for one task, and distribute them across tasks.

Sampling only affects partitioning. Every row is still processed, and results never depend on which keys
were detected as heavy or where their boundaries fall.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    expr,
    from_json,
    get,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from swipewatch.functions.draws import SEED, sample_one_in, random_below

# Session config key that overrides the derived slice size for heavy keys.
SLICE_ROWS_SETTING = "spark.swipewatch.sliceRows"
MIN_SLICE_ROWS = 1_024
MAX_SLICE_ROWS = 500_000
# The slice size grows to keep the slice count within this limit, which is enough for 4,096 cores. This bounds
# all collected and broadcast data, as well as the band boundaries serialized with every task.
MAX_SLICES = 16_384
# Slices are hash-partitioned, so having several per task evens out collisions. A key that fills more is heavy.
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 32

_EXACT_JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


@dataclass(frozen=True)
class Groups:
    """A table's grouping keys and their skew statistics.

    ``heavy`` holds the hashes of the heavy keys. ``identity`` lists the columns that identify a row in its group.
    ``n_rows`` is the table's row count as estimated by :meth:`of`, or 0 for a small table.
    """

    keys: tuple[str, ...]
    identity: tuple[str, ...]
    heavy: tuple[int, ...]
    slice_rows: int
    largest: int
    sample: Sample | None = field(default=None, compare=False)
    n_rows: int = field(default=0, compare=False)

    @classmethod
    def of(
        cls,
        df: DataFrame,
        *keys: str,
        identity: Sequence[str] = ("event_id",),
        n_rows: int | None = None,
    ) -> Groups:
        """Estimate group sizes with one small job. With no keys, the whole table is a single group.

        A group is heavy when it exceeds one core's share of the table or the per-task row limit, so the job
        is skipped when ``n_rows`` is known to be small.
        """
        spark = df.sparkSession
        threshold = SLICES_PER_TASK * slice_size(spark, 0)
        if n_rows is not None and n_rows <= threshold:
            return cls.sized(keys, identity, {}, slice_size(spark, n_rows))
        interval = max(1, threshold // SAMPLES_PER_SLICE)
        sample_df = df.where(sample_one_in(interval, *identity)).select(
            expr(_key_hash_sql(keys)).alias("token")
        )
        sizes_df = sample_df.rollup("token").agg(
            (F.count("*") * interval).alias("size")
        )
        top_df = (
            sizes_df.where(col("size") > threshold)
            .orderBy(desc("size"))
            .limit(MAX_SLICES // SLICES_PER_TASK)
        )
        sizes = dict(top_df.agg(collect_list(struct("token", "size"))).first()[0])
        total_rows = sizes.pop(None, 0)
        return replace(
            cls.sized(keys, identity, sizes, slice_size(spark, total_rows)),
            n_rows=total_rows,
        )

    @classmethod
    def sized(
        cls,
        keys: Sequence[str],
        identity: Sequence[str],
        sizes: Mapping[int, int],
        slice_rows: int,
    ) -> Groups:
        """Build an instance from the estimated sizes of the largest groups, indexed by key hash."""
        heavy = tuple(
            sorted(
                key_hash
                for key_hash, size in sizes.items()
                if size > SLICES_PER_TASK * slice_rows
            )
        )
        return cls(
            tuple(keys),
            tuple(identity),
            heavy,
            slice_rows,
            max(sizes.values(), default=0),
        )

    def subdivided(self, df: DataFrame, *keys: str) -> Groups:
        """Extend the grouping with additional ``keys``. Sizes are only re-estimated if there are heavy groups."""
        all_keys = (*self.keys, *keys)
        if not self.heavy:
            return replace(self, keys=all_keys)
        if self.sample and self.sample.has(all_keys):
            return self.sample.groups(*all_keys)
        return Groups.of(df, *all_keys, identity=self.identity)

    @property
    def is_heavy(self) -> Column:
        """A predicate matching the rows of heavy groups."""
        hashes_sql = ", ".join(f"{key_hash}L" for key_hash in self.heavy)
        return (
            expr(f"{_key_hash_sql(self.keys)} IN ({hashes_sql})")
            if self.heavy
            else lit(False)
        )


@dataclass(frozen=True)
class Sample:
    """Selected columns of about one in ``every`` of a table's ``n_rows`` transactions, embedded in the query plan.

    The sample takes one scan and has at most about ``SAMPLES_PER_SLICE * MAX_SLICES`` rows. A whole pipeline can
    derive its heavy keys, band boundaries and split estimates from it without running another job.
    """

    rows: DataFrame
    every: int
    n_rows: int

    @classmethod
    def draw(cls, df: DataFrame, n_rows: int, columns: Sequence[str]) -> Sample:
        spark = df.sparkSession
        # The cube root balances the sample size for a split's first estimate against the rows left to search.
        target_interval = max(
            int(n_rows ** (1 / 3)), ceil(n_rows / (SAMPLES_PER_SLICE * MAX_SLICES))
        )
        interval = max(
            1, min(target_interval, slice_size(spark, n_rows) // SAMPLES_PER_SLICE)
        )
        sample_df = df.where(sample_one_in(interval, "event_id")).select(*columns)
        return cls(
            spark.createDataFrame(sample_df.toArrow(), sample_df.schema),
            interval,
            n_rows,
        )

    def has(self, columns: Sequence[str]) -> bool:
        return set(columns) <= set(self.rows.columns)

    def where(self, condition: Column, n_rows: int) -> Sample:
        """Filter the sample by ``condition``, which matches ``n_rows`` rows of the full table."""
        return Sample(self.rows.where(condition), self.every, n_rows)

    def groups(self, *keys: str) -> Groups:
        """Estimate group sizes like :meth:`Groups.of`, using this sample."""
        counts = Counter(
            key_hash
            for (key_hash,) in self.rows.select(expr(_key_hash_sql(keys))).collect()
        )
        sizes = {key_hash: count * self.every for key_hash, count in counts.items()}
        groups = Groups.sized(
            keys, ["event_id"], sizes, slice_size(self.rows.sparkSession, self.n_rows)
        )
        return replace(groups, sample=self)

    def cuts(self, groups: Groups, sort_key: Column) -> tuple[Column, int]:
        """Return a sorted constant array of boundaries, one ``sort_key`` per heavy-group slice, and its length."""
        keys_df = self.rows.where(groups.is_heavy).select(
            sort_key.alias("point"), to_json(sort_key, _EXACT_JSON)
        )
        step = max(1, groups.slice_rows // self.every)
        encoded = dict.fromkeys(
            key_json for _, key_json in sorted(keys_df.collect())[step - 1 :: step]
        )
        bounds = from_json(
            lit(f"[{','.join(encoded)}]"),
            ArrayType(keys_df.schema["point"].dataType),
            _EXACT_JSON,
        )
        return sort_array(bounds), len(encoded)


def slice_size(spark: SparkSession, n_rows: int) -> int:
    """Return the number of rows per slice to use when splitting a table's heavy keys."""
    configured_size = int(spark.conf.get(SLICE_ROWS_SETTING, "0"))
    balanced_size = n_rows // (SLICES_PER_TASK * spark.sparkContext.defaultParallelism)
    return max(
        configured_size or min(max(balanced_size, MIN_SLICE_ROWS), MAX_SLICE_ROWS),
        ceil(n_rows / MAX_SLICES),
    )


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys) or 0})"


def apply_with_skew_isolation(
    df: DataFrame, groups: Groups, transform: Callable[[DataFrame, Groups], DataFrame]
) -> DataFrame:
    """Apply a per-group ``transform`` to the light and heavy groups separately, then union the results.

    Each step of the transform distributes heavy keys differently and needs its own shuffle. Isolating them lets
    the light groups share one shuffle across all steps, at the cost of scanning ``df`` twice.
    """
    if not groups.heavy:
        return transform(df, groups)
    light_df = transform(df.where(~groups.is_heavy), replace(groups, heavy=()))
    return light_df.unionByName(transform(df.where(groups.is_heavy), groups))


def salt_heavy_keys(
    df: DataFrame, lookup_df: DataFrame, groups: Groups
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the heavy keys in ``df``, and replicate only those keys in ``lookup_df`` once per salt value.

    Returns both DataFrames and the new join keys.
    """
    if not groups.heavy:
        return df, lookup_df, list(groups.keys)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = min(
        SLICES_PER_TASK * n_partitions, ceil(groups.largest / groups.slice_rows)
    )
    salt = when(
        groups.is_heavy,
        random_below(n_salts, SEED, "salt", *groups.identity).cast("int"),
    )
    all_salts = sequence(lit(0), when(groups.is_heavy, n_salts - 1).otherwise(0))
    # Align the key types, because equal values of different types hash differently.
    lookup_df = lookup_df.withColumns(
        {key: col(key).cast(df.schema[key].dataType) for key in groups.keys}
    )
    return (
        df.withColumn("_salt", salt.otherwise(0)),
        lookup_df.withColumn("_salt", explode(all_salts)),
        [*groups.keys, "_salt"],
    )


def salted_left_join(df: DataFrame, lookup_df: DataFrame, groups: Groups) -> DataFrame:
    """Left-join ``lookup_df``, which has one row per key, distributing heavy keys across tasks.

    Salting is needed because adaptive query execution cannot split a skewed join whose other side is an aggregate.
    Spark can still broadcast the lookup table if it is known to be small.
    """
    value_columns = [name for name in lookup_df.columns if name not in groups.keys]
    left_df, right_df, join_keys = salt_heavy_keys(df, lookup_df, groups)
    return left_df.join(right_df, join_keys, "left").select(*df.columns, *value_columns)


def add_range_bands(
    df: DataFrame, groups: Groups, order_by: Sequence[str]
) -> DataFrame:
    """Split each heavy group into ranges of ``order_by`` and add ``_band``, a non-decreasing range index.

    Even-numbered bands lie between two boundaries and hold about ``groups.slice_rows`` rows. Odd-numbered bands
    hold all rows equal to a boundary on every ``order_by`` column, with no size limit. Light groups get band 0.
    """
    sort_key = struct(expr(_key_hash_sql(groups.keys)).alias("_token"), *order_by)
    bounds, n_bounds = (
        _compute_band_boundaries(df, groups, order_by, sort_key)
        if groups.heavy
        else (None, 0)
    )
    if not n_bounds:
        return df.withColumn("_band", lit(0))
    row_key = col("_point")

    def binary_search_step(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step - 1) <= row_key, index + step).otherwise(
            index
        )

    def to_band(index: Column) -> Column:
        return 2 * index - when(get(bounds, index - 1) == row_key, 1).otherwise(0)

    step_sizes = lit([2**power for power in reversed(range(n_bounds.bit_length()))])
    band = when(
        row_key.isNotNull(), aggregate(step_sizes, lit(0), binary_search_step, to_band)
    ).otherwise(0)
    return (
        df.withColumn("_point", when(groups.is_heavy, sort_key))
        .withColumn("_band", band)
        .drop("_point")
    )


def _compute_band_boundaries(
    df: DataFrame, groups: Groups, order_by: Sequence[str], sort_key: Column
) -> tuple[Column, int]:
    """Return a sorted constant array of boundaries, one ``sort_key`` per heavy-group slice, and its length."""
    if groups.sample and groups.sample.has(order_by):
        return groups.sample.cuts(groups, sort_key)
    interval = max(1, groups.slice_rows // SAMPLES_PER_SLICE)
    sample_df = df.where(
        sample_one_in(interval, *groups.identity) & groups.is_heavy
    ).select(sort_key.alias("point"))
    position = row_number().over(Window.partitionBy("point._token").orderBy("point"))
    bounds_df = sample_df.withColumn("position", position).where(
        col("position") % (groups.slice_rows // interval) == 0
    )
    bounds = sort_array(collect_set("point"))
    bounds_json, n_bounds = bounds_df.agg(
        to_json(bounds, _EXACT_JSON), F.size(bounds)
    ).first()
    return (
        from_json(
            lit(bounds_json), ArrayType(sample_df.schema["point"].dataType), _EXACT_JSON
        ),
        n_bounds,
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Semi-join a large ``df``, which has one row per key, with the keys in ``keys_df``.

    When there are few such keys, ``df`` is scanned but not shuffled.
    """
    return df.join(keys_df.select(*keys).distinct(), list(keys), "left_semi")


def filter_groups_by_keys(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Filter like :func:`filter_by_keys`, salting heavy keys so ``df`` can have any number of rows per key."""
    left_df, right_df, join_keys = salt_heavy_keys(
        df, keys_df.select(*keys).distinct(), Groups.of(df, *keys)
    )
    return left_df.join(right_df, join_keys, "left_semi").select(*df.columns)


def filter_new_events(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the rows whose ``event_id`` is not in the much larger ``existing_df``. IDs must be unique in both."""
    return df.join(
        filter_by_keys(existing_df.select("event_id"), df, "event_id"),
        "event_id",
        "left_anti",
    )
