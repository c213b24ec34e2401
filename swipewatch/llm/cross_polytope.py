"""Approximate nearest neighbour search with multiprobe cross-polytope LSH (Andoni et al. 2015).

A random rotation is approximated by three rounds of random sign flips and a fast Hadamard transform. A vector
hashes to the nearest signed axis after rotation, and a pair of hashes identifies its bucket in one table. A query
probes the buckets of its nearest axes in every table, and the candidates are ranked by exact inner product.

Each table is partitioned into cells of adjacent buckets, and a query is routed only to the cells it probes. Fan-out
is therefore bounded by the probe count, regardless of corpus size. Skewed cells are split across tasks.

The required probe count depends on the data, so it is calibrated: exact neighbours are computed by brute force for
a bounded sample of queries, and the probe count is chosen to reach the target recall on that sample.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import replace
from functools import reduce
from itertools import islice
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    count,
    dense_rank,
    desc,
    exists,
    lit,
    posexplode,
    shiftright,
)

from swipewatch.functions.draws import SEED, random_long
from swipewatch.llm.batches import spans
from swipewatch.llm.meetings import arrange_meetings, hold_meetings
from swipewatch.llm.vectors import (
    BLOCK_COMPONENTS,
    SHARD_ROWS,
    VectorSet,
    search_shard_top_k,
    inner_products,
    to_padded_matrix,
    search_shards,
)
from swipewatch.llm.words import split_into_lists
from swipewatch.sources.scratch import materialize, materialize_with_metrics

N_AXES = 64
N_VERTICES = 2 * N_AXES
N_BUCKETS = N_VERTICES**2
# Probe count multiplier for retrying queries that found too few neighbours.
WIDENING_FACTOR = 16
_COMPONENTS_PER_BATCH = 1 << 17
_QUERIES_PER_BATCH = 32

_log = logging.getLogger(__name__)


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Hadamard transform along the first axis, whose length must be a power of two."""
    size = len(columns)
    values = columns.reshape(size, -1) * columns.dtype.type(size**-0.5)
    buffer = np.empty_like(values)
    for level in range(size.bit_length() - 1):
        pairs = values.reshape(2**level, 2, -1)
        results = buffer.reshape(2**level, 2, -1)
        np.add(pairs[:, 0], pairs[:, 1], out=results[:, 0])
        np.subtract(pairs[:, 0], pairs[:, 1], out=results[:, 1])
        values, buffer = results, pairs
    return values.reshape(columns.shape)


class CrossPolytopeHasher:
    """Hash vectors of up to ``dimension`` components into ``n_tables`` LSH tables."""

    def __init__(self, dimension: int, n_tables: int, seed: int) -> None:
        self.dimension = dimension
        self.n_tables = n_tables
        padded_dim = max(N_AXES, 1 << (dimension - 1).bit_length())
        self._signs = np.random.default_rng(seed).choice(
            np.float32([-1, 1]), (3, padded_dim, 1, 2 * n_tables)
        )
        # Each probe pairs the i-th nearest vertex of a table's first hash with the j-th nearest of its second.
        # Rotated coordinates are approximately normal, so pairs are probed in descending order of expected sum.
        expected = np.array(
            [
                -NormalDist().inv_cdf((rank + 0.625) / (N_VERTICES + 0.25))
                for rank in range(N_VERTICES)
            ]
        )
        self._sequence = np.argsort(
            -(expected[:, None] + expected), axis=None, kind="stable"
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket in each table."""
        bucket_batches = []
        for rotated in self._rotations(vectors):
            axis = np.abs(rotated).argmax(axis=-1, keepdims=True)
            vertex = (axis + N_AXES * (np.take_along_axis(rotated, axis, -1) < 0))[
                ..., 0
            ]
            bucket_batches.append(
                (vertex[..., 0] * N_VERTICES + vertex[..., 1]).astype(np.int16)
            )
        return np.concatenate(bucket_batches)

    def nearest_vertices(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each query's signed axes from nearest to furthest, with shape (table, hash, rank)."""
        for rotated in self._rotations(queries):
            yield from np.argsort(np.concatenate([-rotated, rotated], axis=-1), axis=-1)

    def probes(self, vertices: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the first ``n_probes`` buckets of a query's probe sequence, with shape (table, probe)."""
        first_ranks, second_ranks = np.divmod(self._sequence[:n_probes], N_VERTICES)
        return vertices[:, 0, first_ranks] * N_VERTICES + vertices[:, 1, second_ranks]

    def probes_needed(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the number of probes per table that each query needs to find its target."""
        probe_ranks = np.argsort(self._sequence)
        probe_counts = []
        for vertices, buckets in zip(
            self.nearest_vertices(queries), self.buckets(targets)
        ):
            vertex_ranks = (
                vertices == np.stack(np.divmod(buckets, N_VERTICES), axis=1)[..., None]
            ).argmax(axis=-1)
            probe_counts.append(
                probe_ranks[vertex_ranks[:, 0] * N_VERTICES + vertex_ranks[:, 1]].min()
                + 1
            )
        return np.array(probe_counts)

    def _rotations(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the first ``N_AXES`` coordinates of the rotated unit vectors in (row, table, hash, axis) batches."""
        batch_size = max(1, _COMPONENTS_PER_BATCH // self._signs[0].size)
        for offset in range(0, len(vectors), batch_size):
            batch = vectors[offset : offset + batch_size]
            # Scale by the largest component first to avoid overflow or underflow in the norm.
            batch = batch / np.abs(batch).max(axis=1, keepdims=True)
            rotated = np.zeros((self._signs.shape[1], len(batch), 1), np.float32)
            rotated[: self.dimension, :, 0] = batch.T / np.linalg.norm(batch, axis=1)
            for signs in self._signs:
                rotated = hadamard_transform(rotated * signs)
            yield np.ascontiguousarray(rotated[:N_AXES].transpose(1, 2, 0)).reshape(
                len(batch), self.n_tables, 2, N_AXES
            )


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 20,
    n_tables: int = 8,
    recall: float = 0.96,
    calibration_queries: int = 128,
    shard_rows: int = SHARD_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours by inner product: query_id, rank, vec_id, score.

    Both inputs have ``vec_id`` and ``vector`` columns. The full corpus is indexed; ``calibration_queries`` limits
    the sample used to tune the probe count for ``recall``. Scores are exact in double precision, ties go to the
    smaller ID, and a query never matches its own ID. A query returns fewer than ``k`` rows only if no more exist.
    Each hash table shuffles one copy of the corpus, in cells of up to roughly ``shard_rows`` rows.

    Rows with a null ID or a null, zero or non-finite vector are ignored. Rows are deduplicated by ID, and
    shorter vectors are zero-padded.
    """
    is_nonzero = exists("vector", lambda x: x != 0)
    query_set = VectorSet.of(queries.where(is_nonzero))
    corpus_set = VectorSet.of(corpus.where(is_nonzero))
    hasher = CrossPolytopeHasher(
        max(query_set.dimension, corpus_set.dimension), n_tables, seed
    )
    n_probes = _calibrate_probe_count(
        query_set, corpus_set, hasher, k, recall, calibration_queries, seed
    )

    @arrow_udf("array<smallint>")
    def assign_buckets(vectors: pa.Array) -> pa.Array:
        bucket_ids = hasher.buckets(
            to_padded_matrix(pa.chunked_array([vectors]), hasher.dimension, np.float64)
        )
        return pa.ListArray.from_arrays(
            np.arange(0, bucket_ids.size + 1, n_tables), bucket_ids.ravel()
        )

    block_rows = max(1, min(shard_rows, BLOCK_COMPONENTS // max(hasher.dimension, k)))
    cell_bits = (
        min(
            N_BUCKETS, max(1, N_BUCKETS * block_rows // max(1, corpus_set.size))
        ).bit_length()
        - 1
    )
    hashed = materialize(
        corpus_set.rows.withColumn("buckets", assign_buckets("vector"))
    )
    index = hashed.select(
        "vec_id", "vector", posexplode("buckets").alias("table", "bucket")
    ).select(
        "vec_id",
        "vector",
        shiftright(
            col("table").cast("long") * N_BUCKETS + col("bucket"), cell_bits
        ).alias("group"),
        array("bucket").alias("buckets"),
        lit(False).alias("seeks"),
    )

    pending_queries, results = query_set.rows, []
    while True:
        routed_queries = materialize(
            _route_queries(pending_queries, hasher, n_probes, cell_bits)
        )
        neighbours = _search_cells(
            routed_queries, index, hasher.dimension, k, block_rows
        )
        completed_ids = neighbours.where(col("rank") == k).select("query_id")
        incomplete_queries = pending_queries.join(
            completed_ids.toDF("vec_id"), "vec_id", "left_anti"
        )
        pending_queries, (n_pending,) = materialize_with_metrics(
            incomplete_queries, count("*")
        )
        if not n_pending or n_probes == N_BUCKETS:
            return reduce(DataFrame.union, results, neighbours)
        results.append(neighbours.join(completed_ids, "query_id", "left_semi"))
        n_probes = min(N_BUCKETS, WIDENING_FACTOR * n_probes)


def _route_queries(
    queries: DataFrame, hasher: CrossPolytopeHasher, n_probes: int, cell_bits: int
) -> DataFrame:
    """Return one row per query and probed cell, with the cell ID as ``group`` and the ``buckets`` to probe in it."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_padded_matrix(
                pa.chunked_array([batch["vector"]]), hasher.dimension, np.float64
            )
            vertices = hasher.nearest_vertices(vectors)
            for offset in range(0, len(batch), _QUERIES_PER_BATCH):
                probes = np.sort(
                    [
                        hasher.probes(nearest, n_probes)
                        for nearest in islice(vertices, _QUERIES_PER_BATCH)
                    ]
                )
                cells = (
                    probes + N_BUCKETS * np.arange(hasher.n_tables)[:, None]
                ) >> cell_bits
                starts = np.flatnonzero(np.diff(cells, prepend=-1))
                bucket_lists = split_into_lists(
                    probes.ravel().astype(np.int16), np.diff(starts, append=probes.size)
                )
                routed = batch.take(offset + starts // probes[0].size)
                yield routed.append_column(
                    "group", pa.array(cells.ravel()[starts])
                ).append_column("buckets", bucket_lists)

    schema = f"vec_id long, vector {queries.schema['vector'].dataType.simpleString()}, group long, buckets array<short>"
    return queries.mapInArrow(route_batches, schema).withColumn("seeks", lit(True))


def _search_cells(
    routed_queries: DataFrame, index: DataFrame, dimension: int, k: int, block_rows: int
) -> DataFrame:
    """Return each query's top ``k`` matches from its probed cells, deduplicated across hash tables."""

    def search_cell(query_rows: pa.Table, corpus_rows: pa.Table) -> pa.Table:
        return search_shard_top_k(
            query_rows,
            corpus_rows,
            lambda *tables: _probe_cell(*tables, dimension),
            k,
            pa.float64(),
        )

    # The broadcast is bounded because each table has at most N_BUCKETS cells.
    probed_index = index.join(
        broadcast(routed_queries.select("group").distinct()), "group", "left_semi"
    )
    search_groups = arrange_meetings(
        routed_queries.unionByName(probed_index), "vec_id", lit(1), 2 * block_rows
    )
    candidates = hold_meetings(
        search_groups, search_cell, "query_id long, vec_id long, score double"
    )
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return materialize(ranked.where(col("rank") <= k).distinct())


def _calibrate_probe_count(
    query_set: VectorSet,
    corpus_set: VectorSet,
    hasher: CrossPolytopeHasher,
    k: int,
    recall: float,
    n_queries: int,
    seed: int,
) -> int:
    """Return the number of probes per table needed to reach ``recall`` on a sample of ``n_queries`` queries."""

    def score_all_pairs(
        block: pa.Table, shard: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        vectors = to_padded_matrix(shard["vector"], hasher.dimension, np.float64)
        for query in to_padded_matrix(block["vector"], hasher.dimension, np.float64):
            yield np.arange(len(vectors)), inner_products(vectors, query)

    sampled_rows = materialize(
        query_set.rows.orderBy(random_long(seed, "calibration", "vec_id")).limit(
            n_queries
        )
    )
    sample = replace(query_set, rows=sampled_rows, size=min(query_set.size, n_queries))
    ground_truth = search_shards(sample, corpus_set, score_all_pairs, k, "double").join(
        sampled_rows.toDF("query_id", "query"), "query_id"
    )
    # At most n_queries x k rows are broadcast and collected.
    pairs = (
        corpus_set.rows.join(broadcast(ground_truth), "vec_id")
        .select("query", "vector")
        .toArrow()
    )
    if not len(pairs):
        return 1
    probe_counts = hasher.probes_needed(
        *(
            to_padded_matrix(column, hasher.dimension, np.float64)
            for column in pairs.columns
        )
    )
    n_probes = int(np.quantile(probe_counts, recall, method="higher"))
    _log.info(
        "%d probes per table find %.3f of the sampled neighbours",
        n_probes,
        np.mean(probe_counts <= n_probes),
    )
    return n_probes


def _probe_cell(
    query_rows: pa.Table, corpus_rows: pa.Table, dimension: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, yield the indices and scores of the corpus rows in its probed buckets."""
    corpus_vectors, queries = (
        to_padded_matrix(table["vector"], dimension, np.float64)
        for table in (corpus_rows, query_rows)
    )
    buckets = to_padded_matrix(corpus_rows["buckets"], 1, np.int64).ravel()
    sorted_indices = np.argsort(buckets)
    bucket_sizes = np.bincount(buckets, minlength=N_BUCKETS)
    bucket_starts = np.cumsum(bucket_sizes) - bucket_sizes
    for query, probed_buckets in zip(queries, query_rows["buckets"].to_numpy()):
        candidates = sorted_indices[
            spans(bucket_starts[probed_buckets], bucket_sizes[probed_buckets])
        ]
        yield candidates, inner_products(corpus_vectors.take(candidates, axis=0), query)
