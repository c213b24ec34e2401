"""Join pre-filters that avoid shuffling rows of a large table that cannot match.

The other side is aggregated by key hash into a bounded number of slots, so the summary can be broadcast regardless
of table size. Hash collisions only cause false positives, which the subsequent exact join resolves.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

MAX_SLOTS = 1 << 20
# At each offset, six bits of the key's hash select which of its slot's 64 bits to set.
_BIT_OFFSETS = (40, 46, 52)


def with_slot_summary(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], summary: Column
) -> DataFrame:
    """Add the aliased aggregate ``summary`` of the ``lookup`` rows in each row's hash slot; null for empty slots."""
    slot = pmod(xxhash64(*keys), lit(MAX_SLOTS))
    # Align the key types, because equal values of different types hash differently.
    lookup = lookup.withColumns(
        {key: col(key).cast(df.schema[key].dataType) for key in keys}
    )
    summaries = lookup.groupBy(slot.alias("_slot")).agg(summary)
    return df.join(broadcast(summaries), slot == col("_slot"), "left").drop("_slot")


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose keys may be in ``lookup`` and rows whose keys are definitely not."""
    positions = (
        shiftrightunsigned(xxhash64(*keys), offset).bitwiseAND(63).cast("int")
        for offset in _BIT_OFFSETS
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    with_masks = with_slot_summary(df, lookup, keys, bit_or(mask).alias("_marks"))
    may_match = col("_marks").bitwiseAND(mask).eqNullSafe(mask)
    return with_masks.where(may_match).drop("_marks"), with_masks.where(
        ~may_match
    ).drop("_marks")
