"""Near-duplicate detection with SimHash (Charikar 2002) and covering locality-sensitive hashing (Pagh 2016).

Grouping scans the texts once and never shuffles them. Documents with the same fingerprint collapse into one node,
so exact duplicates add no search cost. Each task emits a spanning forest of the edges it finds rather than
every matching pair.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import repeat
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from swipewatch.functions.draws import sample_one_in
from swipewatch.llm.batches import map_bytes, to_utf8_bytes
from swipewatch.operators.links import connected_components
from swipewatch.operators.skew import Groups, salted_left_join
from swipewatch.sources.scratch import materialize, materialize_with_metrics

FINGERPRINT_BITS = 64
HASH_SEED = 42
MAX_DISTANCE = 8
# Target number of entries per task. Each task searches whole buckets.
TASK_ENTRIES = 100_000
_SAMPLES_PER_BLOCK = 32
_SHINGLES_PER_BATCH = 65_535


def simhash_fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    A-Z are lowercased and words are split on ASCII whitespace. Every n-gram of ``shingle_words`` words, including
    duplicates, is joined with spaces and hashed with XXH64; a shorter text is a single shingle. A bit is set if it
    is set in more than half of the hashes. Null texts and texts with no words return 0.
    """
    return map_bytes(
        to_utf8_bytes(text),
        "long",
        lambda texts: _compute_fingerprints(texts, shingle_words),
    )


def covering_masks(max_distance: int) -> list[int]:
    """Return signed 64-bit masks such that any ``max_distance`` bit positions are all unset in at least one mask.

    Each position is assigned a non-zero vector of ``max_distance + 1`` bits, and the mask for a vector ``v`` keeps
    the positions whose vector has an odd dot product with ``v``. A set of fewer vectors than dimensions is always
    orthogonal to some non-zero ``v``. Each mask keeps about half the bits, so unrelated fingerprints rarely collide.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the distance must be from 0 to {MAX_DISTANCE} bits, got {max_distance}"
        )
    vectors = range(1, 2 ** (max_distance + 1))
    position_vectors = np.resize(
        np.random.default_rng(HASH_SEED).permutation(vectors), FINGERPRINT_BITS
    )
    return [
        _pack_bits(np.bitwise_count(position_vectors & vector) % 2)
        for vector in vectors
    ]


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``documents`` (doc_id, text).

    See :func:`simhash_fingerprint` and :func:`group_fingerprints`. Null and empty texts form a regular group.
    """
    fingerprints = documents.select(
        "doc_id", simhash_fingerprint("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(materialize(fingerprints), max_distance)


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, block_rows: int = 1_024
) -> DataFrame:
    """Label each (``doc_id``, ``fingerprint``) row with ``component_id``, the minimum id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, with no false negatives.
    Buckets of more than ``block_rows`` fingerprints are split across tasks. Duplicate rows are preserved. Rows
    with a null id are excluded from matching and get a null component.
    """
    fingerprints = fingerprints.select(col("doc_id").cast("long"), "fingerprint")
    nodes = materialize(
        fingerprints.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    roots = connected_components(
        materialize(_find_spanning_edges(nodes, max_distance, block_rows).distinct())
    )
    groups = nodes.join(roots, "node", "left").select(
        "fingerprint", coalesce("root", "node").alias("component_id")
    )
    joined = salted_left_join(
        fingerprints,
        materialize(groups),
        Groups.of(fingerprints, "fingerprint", identity=["doc_id"]),
    )
    return joined.withColumn(
        "component_id", when(col("doc_id").isNotNull(), col("component_id"))
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row per group, the one with the lowest ``doc_id``, with all its columns. Drop rows with a null id.

    Documents are keyed by id and text, so different texts that share an id are evaluated independently. Only the
    keys of dropped or duplicated documents are joined back. They are materialized so that Spark knows whether it
    can broadcast them and avoid shuffling the texts.
    """
    valid = documents.dropna(subset="doc_id")
    key = xxhash64(valid["doc_id"], valid["text"])
    hashed = valid.select(
        key.alias("key"),
        "doc_id",
        simhash_fingerprint("text", shingle_words).alias("fingerprint"),
    )
    hashed = materialize(hashed.groupBy(*hashed.columns).count())
    groups = group_fingerprints(
        hashed.select(col("key").alias("doc_id"), "fingerprint"), max_distance
    )
    members = hashed.join(
        groups.select(col("doc_id").alias("key"), "component_id"), "key"
    )
    canonical_keys = members.groupBy("component_id").agg(
        F.min(struct("doc_id", "key")).key.alias("key")
    )
    is_canonical = col("component_id").isNotNull()
    dup_keys = hashed.join(canonical_keys, "key", "left").where(
        ~is_canonical | (col("count") > 1)
    )
    dup_keys, (n_repeated,) = materialize_with_metrics(
        dup_keys.select("key", is_canonical.alias("stays")), count_if("stays")
    )

    unique_docs = valid.join(dup_keys, key == dup_keys["key"], "left_anti")
    if not n_repeated:
        return unique_docs
    repeated_docs = valid.join(
        dup_keys, (key == dup_keys["key"]) & dup_keys["stays"], "left_semi"
    )
    deduplicated = repeated_docs.groupBy(key).agg(first(struct("*")).alias("document"))
    return unique_docs.union(deduplicated.select("document.*"))


def _find_spanning_edges(
    nodes: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Return edges (node, other) that give the same connected components as all pairs within ``max_distance``."""
    masks = covering_masks(max_distance)
    n_tasks = max(1, ceil(nodes.count() * len(masks) / TASK_ENTRIES))
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    entries = nodes.select("*", explode(lit(masks)).alias("mask")).select(
        *nodes.columns, bucket.alias("bucket")
    )

    # Sampling only sets how many blocks a skewed bucket is split into. Every pair of blocks is compared in one cell.
    sample_interval = max(1, block_rows // _SAMPLES_PER_BLOCK)
    sampled = entries.where(sample_one_in(sample_interval, "fingerprint")).groupBy(
        "bucket"
    )
    skewed = sampled.agg(
        F.ceil(count("*") * sample_interval / block_rows).alias("n_blocks")
    ).where("n_blocks > 1")
    n_blocks = coalesce("n_blocks", lit(1))
    partner = col("partner")
    block = pmod(xxhash64("fingerprint"), n_blocks)
    cells = (
        salted_left_join(
            entries,
            materialize(skewed),
            Groups.of(entries, "bucket", identity=["fingerprint"]),
        )
        .withColumn("partner", explode(sequence(lit(0), n_blocks - 1)))
        .select(
            *nodes.columns,
            xxhash64("bucket", least(block, partner), greatest(block, partner)).alias(
                "cell"
            ),
        )
    )
    tasks = cells.withColumn("task", pmod("cell", lit(n_tasks))).groupBy("task")
    return tasks.applyInArrow(
        lambda table: _build_spanning_forest(table, max_distance),
        "node long, other long",
    )


def _build_spanning_forest(entries: pa.Table, max_distance: int) -> pa.Table:
    """Compare entries pairwise within each cell and return an edge from each non-root node to its union-find root.

    The root is the minimum node in its component.
    """
    entries = entries.sort_by("cell")
    cells = entries["cell"].to_numpy()
    fingerprints = entries["fingerprint"].to_numpy().view(np.uint64)
    nodes, node_indices = np.unique(entries["node"].to_numpy(), return_inverse=True)
    parent = np.arange(len(nodes))
    left = np.flatnonzero(cells[:-1] == cells[1:])
    lag = 1
    while len(left):
        matches = left[
            np.bitwise_count(fingerprints[left] ^ fingerprints[left + lag])
            <= max_distance
        ]
        _union_components(parent, node_indices[matches], node_indices[matches + lag])
        lag += 1
        left = left[left + lag < len(cells)]
        left = left[cells[left] == cells[left + lag]]
    non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
    return pa.table(
        {"node": nodes[non_roots], "other": nodes[_roots(parent, non_roots)]}
    )


def _union_components(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _roots(parent, left)
        right = _roots(parent, right)
        disjoint = left != right
        left, right = left[disjoint], right[disjoint]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))


def _roots(parent: np.ndarray, members: np.ndarray) -> np.ndarray:
    while not np.array_equal(ancestors := parent[parent[members]], parent[members]):
        parent[members] = ancestors
    return ancestors


def _compute_fingerprints(texts: Sequence[bytes], shingle_words: int) -> list[int]:
    fingerprints = []
    for text in texts:
        words = text.lower().split()
        width = min(shingle_words, len(words))
        n_shingles = len(words) - width + 1 if words else 0
        bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
        for offset in range(0, n_shingles, _SHINGLES_PER_BATCH):
            shingles = zip(
                *(
                    words[i : i + _SHINGLES_PER_BATCH]
                    for i in range(offset, offset + width)
                )
            )
            hashes = np.fromiter(
                map(
                    xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)
                ),
                "<u8",
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8), bitorder="little")
                .reshape(-1, FINGERPRINT_BITS)
                .sum(0, np.uint16)
            )
        fingerprints.append(_pack_bits(2 * bit_counts > n_shingles))
    return fingerprints


def _pack_bits(bits: np.ndarray) -> int:
    return int.from_bytes(
        np.packbits(bits, bitorder="little").tobytes(), "little", signed=True
    )
