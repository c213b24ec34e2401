"""Deterministic, hash-based random values.

Each value is a hash of a seed, a salt and the row's key columns. Unlike ``rand()``, it is independent of
row order and partitioning, so a task retried after an executor failure produces the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    md5,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

SEED = 42


def random_long(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniform 64-bit integer. Different salts produce independent values."""
    return xxhash64(lit(f"{seed}:{salt}"), *key_cols)


def random_below(bound: int, seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniform integer from 0 to ``bound - 1``."""
    return pmod(random_long(seed, salt, *key_cols), lit(bound))


def random_fraction(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniform double in [0, 1)."""
    return shiftrightunsigned(random_long(seed, salt, *key_cols), 11) / float(2**53)


def sample_one_in(n: int, *key_cols: Column | str) -> Column:
    """Return a predicate that samples about one in ``n`` rows and can be pushed down to the scan."""
    return random_below(n, SEED, "sample", *key_cols) == 0


def content_digest(*columns: str) -> Column:
    """Aggregate rows into an order-independent checksum string."""
    # xxhash64 skips nulls, so hash each column's null indicator as well.
    row_hash = xxhash64(*columns, *(col(name).isNull() for name in columns))
    return md5(concat_ws(":", count("*"), F.sum(row_hash.cast("decimal(28, 0)"))))
