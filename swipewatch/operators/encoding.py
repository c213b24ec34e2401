"""Categorical encoders: signed feature hashing, ordinal encoding and one-hot encoding."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from swipewatch.functions.draws import SEED, random_below
from swipewatch.operators.skew import Groups, salted_left_join
from swipewatch.operators.windows import Frame, count_rows, add_running_aggregates
from swipewatch.sources.scratch import materialize

HASHED_COLUMNS = ("mcc", "pos_entry_mode", "merchant_zip3_country")
N_HASH_BUCKETS = 20
# Spark's query planning degrades on much wider tables, so indicators are split across tables.
INDICATORS_PER_TABLE = 1_000


def add_hashed_features(
    rows: DataFrame, columns: Sequence[str], n_buckets: int = N_HASH_BUCKETS
) -> DataFrame:
    """Add ``hashed_<i>`` columns, where each non-null value adds +1 or -1 to one bucket (Weinberger et al., 2009).

    The bucket and sign depend only on the column name and value, so there is no state to fit or store.
    """
    if n_buckets < 1:
        raise ValueError(f"hashing needs at least one bucket, got {n_buckets}")
    hash_columns = {}
    for name in columns:
        value = col(name).cast("string")
        hash_columns[f"_bucket_{name}"] = when(
            value.isNotNull(), random_below(n_buckets, SEED, f"bucket:{name}", value)
        )
        hash_columns[f"_sign_{name}"] = 1.0 - 2.0 * random_below(
            2, SEED, f"sign:{name}", value
        )

    def sum_bucket(bucket: int) -> Column:
        signs = (
            when(col(f"_bucket_{name}") == bucket, col(f"_sign_{name}"))
            for name in columns
        )
        return reduce(add, (sign.otherwise(0.0) for sign in signs), lit(0.0)).alias(
            f"hashed_{bucket}"
        )

    return rows.withColumns(hash_columns).select(
        *rows.columns, *map(sum_bucket, range(n_buckets))
    )


def fit_vocabulary(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct non-null ``level`` per ``feature``, with its index in sorted order as ``code``.

    Numbers sort numerically and strings by code point. The vocabulary is a DataFrame, so it can be any size.
    """

    def build_level_struct(name: str) -> Column:
        numeric_sort_key = (
            col(name) if isinstance(rows.schema[name].dataType, NumericType) else lit(0)
        )
        return struct(
            lit(name).alias("feature"),
            numeric_sort_key.cast("double").alias("_number"),
            col(name).cast("string").alias("level"),
        )

    unpivoted = rows.select(inline(array(*map(build_level_struct, columns))))
    levels = materialize(unpivoted.where(col("level").isNotNull()).distinct())
    feature_groups = Groups.of(levels, "feature", identity=["level"])
    indexed = add_running_aggregates(
        levels, feature_groups, ["_number", "level"], code=count_rows(Frame.BEFORE)
    )
    return indexed.select("feature", "level", col("code").cast("int"))


def add_codes(
    rows: DataFrame, vocabulary: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_code`` columns. Out-of-vocabulary values share the next unused code; nulls stay null."""
    cardinalities = dict(vocabulary.groupBy("feature").count().collect())
    encoded = rows
    for name in columns:
        level = col(name).cast("string")
        code_lookup = vocabulary.where(col("feature") == name).select("level", "code")
        code = when(
            level.isNotNull(), coalesce("code", lit(cardinalities.get(name, 0)))
        )
        level_groups = Groups.of(rows.withColumn("level", level), "level")
        encoded = salted_left_join(
            encoded.withColumn("level", level), code_lookup, level_groups
        ).select(*encoded.columns, code.alias(f"{name}_code"))
    return encoded


class Indicator(NamedTuple):
    """A boolean one-hot column for a single level of a feature."""

    feature: str
    level: str

    @property
    def name(self) -> str:
        return f"{self.feature}_{self.level}"

    @property
    def column(self) -> str:
        """The stored column name. Spark is case-insensitive, so level bytes outside ``a-z0-9`` are percent-encoded."""
        escaped = re.sub(
            rb"[^a-z0-9]", lambda match: b"%%%02x" % ord(match[0]), self.level.encode()
        )
        return f"{self.feature}_{escaped.decode()}"


def iter_indicator_batches(
    vocabulary: DataFrame, columns: Sequence[str]
) -> Iterator[list[Indicator]]:
    """Yield one batch of indicators per output table, dropping each feature's first level as redundant."""
    max_codes = dict(vocabulary.groupBy("feature").agg(F.max("code")).collect())
    position, n_indicators = lit(None), 0
    for name in columns:
        position = when(
            col("feature") == name, col("code") - 1 + n_indicators
        ).otherwise(position)
        n_indicators += max_codes.get(name, 0)
    indexed = vocabulary.where(col("code") > 0).select(
        position.alias("place"), "feature", "level"
    )
    for offset in range(0, max(1, n_indicators), INDICATORS_PER_TABLE):
        batch = indexed.where(
            col("place").between(offset, offset + INDICATORS_PER_TABLE - 1)
        )
        yield [
            Indicator(feature, level) for _, feature, level in sorted(batch.collect())
        ]


def one_hot(
    rows: DataFrame, indicators: Sequence[Indicator], passthrough_columns: Sequence[str]
) -> DataFrame:
    """Select ``passthrough_columns`` and the indicators. Nulls and values with no indicator encode as all false."""
    indicator_columns = (
        col(ind.feature).cast("string").eqNullSafe(ind.level).alias(ind.column)
        for ind in indicators
    )
    return rows.select(*passthrough_columns, *indicator_columns)


def active_indicator_name(name: str, first_level: str | None) -> Column:
    """Return the name of the column's active indicator, or null. Only valid for rows used to fit the vocabulary."""
    level = col(name).cast("string")
    return when(level != lit(first_level), concat(lit(f"{name}_"), level))
