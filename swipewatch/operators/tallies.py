"""Executor-side helper for ordered target encoding: running sums per category level, for several columns at once."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# This module runs on executors. Pickle it by value so they do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def sum_earlier(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str], tallies: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Replace each non-null column with ``<column><tally>``, the exclusive running sum of each tally per level."""
    running_totals: dict[str, dict] = {name: {} for name in columns}
    zeros = [0] * len(tallies)
    for batch in filter(len, batches):
        increments = batch.select(tallies).to_pandas().astype("int64")
        output_batch = batch.drop_columns(columns)
        for name, totals in running_totals.items():
            encoded = batch[name].dictionary_encode()
            levels, codes = encoded.dictionary.to_pylist(), encoded.indices.to_numpy()
            by_level = increments.groupby(codes)
            offsets = np.array([totals.get(level, zeros) for level in levels])
            totals.update(
                zip(levels, (offsets + by_level.sum().to_numpy()).tolist(), strict=True)
            )
            prefix_sums = offsets[codes] + (by_level.cumsum() - increments).to_numpy()
            for tally, sums in zip(tallies, prefix_sums.T, strict=True):
                output_batch = output_batch.append_column(
                    f"{name}{tally}", pa.array(sums)
                )
        yield output_batch
