"""Exact top-k search over integer vectors with an impact-ordered index (Anh and Moffat 2006).

Each dimension's postings are grouped into segments by quantised impact, and all segments are stored in one array in
descending impact order. Components may be negative, so impacts are ordered by magnitude. A batch of queries scans the
segments together, with one score accumulator per row and query. The scan terminates early only when score bounds
exclude all but a few rows from the top ``k``. The remaining candidates are then rescored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, raise_error, transform, when

from swipewatch.llm.vectors import (
    SHARD_ROWS,
    VectorSet,
    inner_products,
    is_finite,
    to_padded_matrix,
    search_shards,
)

# Number of significant bits kept when quantising an impact.
IMPACT_BITS = 6
# Number of early-termination checks, and the fraction of rows left to rescore at which a check passes.
PROOF_ATTEMPTS = 16
RESCORE_FRACTION = 0.04
_QUERIES_PER_BATCH = 256
_PILOT_QUERIES = 5
_CANDIDATES_PER_RESULT = 8
_MAX_NARROW_DIMENSION = 1_024
_MAX_SCORE = 2**63 - 1


def quantise(vector: Column | str, scale: float) -> Column:
    """Quantise each component to ``floor(scale * x)``. Return null for a null or non-finite vector."""
    return when(
        is_finite(vector), transform(vector, lambda x: floor(x.cast("double") * scale))
    )


class ImpactIndex:
    """One shard's postings, as a flat array of row indices ordered by segment. Zero components are not indexed."""

    def __init__(self, rows: np.ndarray) -> None:
        # Accumulation is memory-bound, so scale the rows until the largest norm just fits a narrow integer type.
        self._sum_type = (
            np.int16 if rows.shape[1] <= _MAX_NARROW_DIMENSION else np.int32
        )
        norms = np.linalg.norm(rows.astype(float), axis=1)
        scale = (np.iinfo(self._sum_type).max - rows.shape[1]) / max(1.0, norms.max())
        self._rows = rows * scale
        self._norms = norms * scale
        row_indices, dimensions = np.nonzero(rows)
        values = rows[row_indices, dimensions].astype(float)
        mantissas, exponents = np.frexp(values)
        leading_bits = np.trunc(mantissas * 2**IMPACT_BITS)
        impact_levels = ((exponents << IMPACT_BITS) + np.abs(leading_bits)).astype(
            np.int16
        )
        posting_list_ids = (2 * dimensions + (values < 0)).astype(
            np.min_scalar_type(2 * rows.shape[1])
        )
        order = np.lexsort((posting_list_ids, -impact_levels))
        row_indices, dimensions, values = (
            row_indices[order],
            dimensions[order],
            values[order],
        )
        impacts = np.ldexp(leading_bits, exponents - IMPACT_BITS)[order]

        starts = np.flatnonzero(
            (np.diff(dimensions, prepend=-1) != 0) | (np.diff(impacts, prepend=0) != 0)
        )
        offsets = np.append(starts, len(row_indices))
        segments = list(
            zip(
                dimensions[starts],
                scale * impacts[starts],
                np.split(row_indices, starts[1:]),
            )
        )
        stage_bounds = np.searchsorted(
            offsets, np.linspace(0, len(row_indices), PROOF_ATTEMPTS + 1)
        )
        self._stages = [
            (segments[start:end], int(offsets[end]))
            for start, end in pairwise(stage_bounds)
        ]

        def sum_squares_by_stage(components: np.ndarray) -> np.ndarray:
            stages = (slice(*bounds) for bounds in pairwise(offsets[stage_bounds]))
            return np.array(
                [
                    np.bincount(row_indices[stage], components[stage] ** 2, len(rows))
                    for stage in stages
                ],
                float,
            )

        squared_residuals = sum_squares_by_stage(values - impacts).cumsum(axis=0)
        squared_residuals[:-1] += sum_squares_by_stage(values)[:0:-1].cumsum(axis=0)[
            ::-1
        ]
        self._slack = (
            scale * np.sqrt(squared_residuals)
            + np.count_nonzero(rows, axis=1) / 2
            + 1e-9 * self._norms
        )

    def possible_members(
        self, queries: np.ndarray, k: int
    ) -> tuple[list[np.ndarray], int]:
        """Return the candidate row indices for each query, and the number of postings read.

        The candidates are guaranteed to include the top ``k`` and all ties. Queries are normalised to unit length,
        so a row's score can rise by at most the norm of its unread components. This slack also covers all rounding.
        """
        if len(self._rows) <= k:
            return [np.arange(len(self._rows))] * len(queries), 0
        unit_queries = queries / np.linalg.norm(
            queries.astype(float), axis=1, keepdims=True
        ).clip(min=1)
        weights = np.ascontiguousarray(unit_queries.T)
        accumulators, buffer = np.zeros(
            (2, len(self._rows), len(queries)), self._sum_type
        )
        for (segments, n_read), slack in zip(self._stages, self._slack):
            for dimension, impact, row_indices in segments:
                scores = accumulators.take(
                    row_indices, axis=0, out=buffer[: len(row_indices)], mode="clip"
                )
                scores += np.rint(impact * weights[dimension]).astype(self._sum_type)
                accumulators[row_indices] = scores
            pilot_candidates = self._within_reach(
                accumulators[:, :_PILOT_QUERIES], unit_queries, slack, k
            )
            if np.median(
                [len(rows) for rows in pilot_candidates]
            ) <= k + RESCORE_FRACTION * len(self._rows):
                break
        return self._within_reach(accumulators, unit_queries, slack, k), n_read

    def _within_reach(
        self,
        accumulators: np.ndarray,
        unit_queries: np.ndarray,
        slack: np.ndarray,
        k: int,
    ) -> list:
        """Return each query's candidates, using exact scores of a few high-scoring rows to lower-bound the k-th best."""
        n_seeds = min(len(self._rows), _CANDIDATES_PER_RESULT * k)
        chunk_size = len(self._rows) // n_seeds
        candidates = []
        scores_by_query = np.hstack(
            [np.ascontiguousarray(part.T) for part in np.array_split(accumulators, 128)]
        )
        for scores, unit_query in zip(scores_by_query, unit_queries):
            seed_rows = scores[: n_seeds * chunk_size].reshape(
                n_seeds, chunk_size
            ).argmax(axis=1) + chunk_size * np.arange(n_seeds)
            lower_bounds = (
                self._rows[seed_rows] @ unit_query - 1e-9 * self._norms[seed_rows]
            )
            candidates.append(
                np.flatnonzero(scores + slack >= np.partition(lower_bounds, -k)[-k])
            )
        return candidates


def top_k(
    queries: DataFrame, corpus: DataFrame, k: int = 20, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return each query's exact top ``k`` rows by inner product as (query_id, rank, vec_id, score).

    Both inputs need ``vec_id`` and an integer ``vector``; see :func:`quantise`. Ties are broken by the smaller id
    and self-matches are excluded. If there are fewer than ``k`` other rows, all are returned. Zero and negative
    scores are ranked like any other.

    Rows with a null id, vector or component are dropped. Ids are deduplicated, and shorter vectors are
    zero-padded. Scores never overflow silently: the job fails if and only if a returned score would exceed 64 bits.
    """
    query_set = VectorSet.of(queries)
    corpus_set = VectorSet.of(corpus)
    dimension = max(query_set.dimension, corpus_set.dimension)

    def search(
        query_block: pa.Table, shard: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rows, query_matrix = (
            to_padded_matrix(table["vector"], dimension, np.int64)
            for table in (shard, query_block)
        )
        index = ImpactIndex(rows)
        max_magnitudes = np.abs(rows, dtype=float).max(axis=0)
        for batch in np.array_split(
            query_matrix, -(-len(query_matrix) // _QUERIES_PER_BATCH)
        ):
            for query, candidates in zip(
                batch, index.possible_members(batch, k + 1)[0]
            ):
                if np.abs(query, dtype=float) @ max_magnitudes < _MAX_SCORE / 2:
                    yield candidates, inner_products(
                        rows.take(candidates, axis=0), query
                    )
                else:
                    exact_scores = rows[candidates].astype(object) @ query.astype(
                        object
                    )
                    yield candidates, exact_scores.clip(-_MAX_SCORE, _MAX_SCORE).astype(
                        np.int64
                    )

    overflow_error = raise_error(
        "the scores might not fit 64 bits; quantise with a smaller scale"
    )
    checked_score = when(F.abs("score") < _MAX_SCORE, col("score")).otherwise(
        overflow_error
    )
    return search_shards(
        query_set, corpus_set, search, k, "long", shard_rows
    ).withColumn("score", checked_score)
