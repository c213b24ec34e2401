"""Helpers for passing text to NumPy code on executors in batches of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 2 << 20
# Maximum number of tasks per shuffle. Above this limit, each task processes several bounded-size units of work.
MAX_TASKS = 200_000


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def iter_slices(values: pa.Array, slice_bytes: int) -> Iterator[list[bytes]]:
    """Yield non-null binary ``values`` in order, in lists that exceed ``slice_bytes`` by at most one value."""
    slice_ids = (
        np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64) // slice_bytes
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end].to_pylist()


def map_bytes(
    values: Column,
    result_type: str,
    func: Callable[[list[bytes]], Sequence],
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a non-null binary column. It must return one result per value, using tuples for structs."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch, slice_bytes):
                yield pa.array(func(batch_slice), arrow_type)

    return map_slices(values)


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``sizes``."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(sizes.sum())
