"""Shared vector search utilities: vector validation, exact scoring and per-task top-k selection.

An exact search must scan every row. Rows are hash-partitioned into shards by id, so large groups of identical
vectors do not cause skew. Each task holds one shard and one block of queries, both bounded in size, and returns
only its top ``k`` results per query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from swipewatch.llm.batches import MAX_TASKS
from swipewatch.sources.scratch import materialize

SHARD_ROWS = 32_768
# Approximate cap on the total vector components in a shard or query block, regardless of dimension.
BLOCK_COMPONENTS = 4 << 20
_MIN_BLOCK_QUERIES = 32

# Takes a query block and a shard, both sorted by id. For each query, returns the indices of candidate rows
# in the shard and their exact scores.
ShardSearch = Callable[[pa.Table, pa.Table], Iterable[tuple[np.ndarray, np.ndarray]]]


@dataclass(frozen=True)
class VectorSet:
    """A materialized table of unique ``vec_id`` and its ``vector``, with the row count and maximum dimension."""

    rows: DataFrame
    size: int
    dimension: int

    @classmethod
    def of(cls, vectors: DataFrame) -> VectorSet:
        """Materialize the rows with a non-null id and a finite vector. For duplicate ids, keep the minimum vector."""
        valid = vectors.where(col("vec_id").isNotNull() & is_finite("vector"))
        ids = col("vec_id").cast("long").alias("vec_id")
        deduped = materialize(valid.groupBy(ids).agg(F.min("vector").alias("vector")))
        size, dimension = deduped.agg(count("*"), F.max(F.size("vector"))).first()
        return cls(deduped, size, dimension or 1)


def is_finite(vector: Column | str) -> Column:
    """Return true if the vector is non-null and has no null, infinite or NaN components."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), lit(False)
    )


def to_padded_matrix(lists: pa.ChunkedArray, width: int, dtype: type) -> np.ndarray:
    """Convert lists to the rows of a matrix, right-padding shorter lists with zeros."""
    lists = lists.combine_chunks()
    matrix = np.zeros((len(lists), width), dtype)
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = (
        lists.flatten().to_numpy()
    )
    return matrix


def inner_products(matrix: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Return the inner product of each row with ``query``.

    Unlike in a matrix product, rounding does not depend on row position, so identical vectors tie exactly.
    """
    return np.einsum("ij,j->i", matrix, query)


def search_shards(
    queries: VectorSet,
    corpus: VectorSet,
    search: ShardSearch,
    k: int,
    score_type: str,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the top ``k`` results of ``search`` per query.

    Ties go to the smaller id. A query's own id is excluded, so ``search`` must return ``k + 1`` candidates.
    """
    if k < 1:
        raise ValueError(f"k must be positive, got {k}")
    block_rows = max(1, BLOCK_COMPONENTS // max(queries.dimension, corpus.dimension, k))
    n_shards = max(1, ceil(corpus.size / min(shard_rows, block_rows)))
    cores_per_shard = (
        corpus.rows.sparkSession.sparkContext.defaultParallelism // n_shards
    )
    n_blocks = max(
        1,
        ceil(queries.size / block_rows),
        min(cores_per_shard, queries.size // _MIN_BLOCK_QUERIES),
    )

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ) -> GroupedData:
        """Hash-partition the rows by id and replicate them for every partition of the other side."""
        replicated = df.select(
            *(col(name).alias(name) for name in df.columns),
            pmod(xxhash64("vec_id"), lit(n_partitions)).alias(partition_col),
            explode(sequence(lit(0).cast("long"), lit(n_replicas - 1))).alias(
                replica_col
            ),
        )
        task_id = pmod(col("shard") * n_blocks + col("block"), lit(MAX_TASKS)).cast(
            "int"
        )
        partitioned = replicated.withColumn("task", task_id).repartitionById(
            min(n_shards * n_blocks, MAX_TASKS), "task"
        )
        return partitioned.groupBy("task", "shard", "block")

    arrow_type = {"long": pa.int64(), "double": pa.float64()}[score_type]
    blocks = partition_and_replicate(queries.rows, "block", n_blocks, "shard", n_shards)
    candidates = blocks.cogroup(
        partition_and_replicate(corpus.rows, "shard", n_shards, "block", n_blocks)
    ).applyInArrow(
        lambda block, shard: search_shard_top_k(block, shard, search, k, arrow_type),
        f"query_id long, vec_id long, score {score_type}",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def search_shard_top_k(
    block: pa.Table,
    shard: pa.Table,
    search: ShardSearch,
    k: int,
    score_type: pa.DataType,
) -> pa.Table:
    """Return query_id, vec_id and score for each query's top ``k`` ``search`` candidates, excluding self-matches."""
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    )
    if not len(block) or not len(shard):
        return schema.empty_table()
    block = block.sort_by("vec_id")
    shard = shard.sort_by("vec_id")
    ids, results = shard["vec_id"].to_numpy(), []
    for query_id, (row_indices, scores) in zip(
        block["vec_id"].to_numpy(), search(block, shard)
    ):
        eligible = np.flatnonzero(ids[row_indices] != query_id)
        if len(eligible) > k:
            eligible = eligible[
                scores[eligible] >= np.partition(scores[eligible], -k)[-k]
            ]
        top_k = eligible[np.lexsort((row_indices[eligible], -scores[eligible]))[:k]]
        results.append(
            (np.full(len(top_k), query_id), ids[row_indices[top_k]], scores[top_k])
        )
    return pa.table([np.concatenate(chunks) for chunks in zip(*results)], schema=schema)
