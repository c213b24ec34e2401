"""Near-duplicate detection using an inverted index join on MinHash signatures (Broder 1997).

Every document is added to one posting list per (coordinate, value) pair of its signature. Two documents are
candidates if they collide in enough lists, and get an edge if their full shingle sets confirm the match.

*Prefix filter* (Chaudhuri et al. 2006). With posting lists sorted by ascending length, a candidate pair must collide
in the first few lists of both documents. Only those are joined, so long lists from common passages add no join cost.

*Skip merging* (Li, Lu and Lu 2008). The remaining collisions are counted by skipping through the other lists.

A large cluster of near-duplicates fills many lists but needs only one edge per member. Each list's most
representative document, its leader, is therefore compared with all the others first. In a second pass, only documents
outside a list's largest component query that list. Identical shingle sets are deduplicated into a single node, and
tasks emit only edges between components, never within one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    size,
    sort_array,
    struct,
    when,
)

from swipewatch.functions.arithmetic import to_exact_fraction
from swipewatch.functions.draws import SEED
from swipewatch.llm.batches import map_bytes, spans, to_utf8_bytes
from swipewatch.llm.meetings import COGROUP_KEYS, arrange_meetings, hold_meetings
from swipewatch.llm.signatures import (
    PostingLists,
    match_threshold,
    compute_minhashes,
    set_digest,
    build_shingle_sets,
)
from swipewatch.llm.words import split_into_lists
from swipewatch.operators.links import connected_components
from swipewatch.operators.skew import Groups, salted_left_join
from swipewatch.sources.scratch import materialize, materialize_with_metrics

# Maximum number of ids to broadcast when fetching their texts. Above this, the join has no broadcast hint.
MAX_BROADCAST_IDS = 1_000_000
_MATCH_SCHEMA = (
    "group long, part long, seeks boolean, node long, component long, partners binary"
)


@dataclass(frozen=True)
class MinHashSettings:
    """Settings for matching sets of ``shingle_words``-word shingles at a Jaccard ``similarity`` or higher.

    The collision threshold limits the false negative rate to ``miss_chance`` for pairs at exactly that similarity,
    and the rate is far lower for more similar pairs. A task holds at most about twice ``block_shingles`` shingles.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    n_hashes: int = 128
    miss_chance: float = 1e-9
    block_shingles: int = 500_000
    seed: int = SEED

    @property
    def threshold(self) -> int:
        """The minimum number of signature collisions for two documents to be a candidate pair."""
        return match_threshold(self.similarity, self.n_hashes, self.miss_chance)


def find_near_duplicate_components(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for every row of ``documents`` (doc_id, text).

    A-Z are lowercased, and words are split on ASCII whitespace. A text of any length is represented by the set of all
    its shingles, each stored as a 64-bit hash. A text shorter than one shingle counts as a single shingle.
    ``component_id`` is the minimum id in the connected component, and ``kept`` is true if it equals the row's id.

    A text that is null or has no words has no shingles and matches nothing. Duplicate rows are preserved, and rows
    that share an id are each assigned a component based on their own text. A row with a null id is excluded from
    matching, has a null component and has ``kept`` set to false.
    """
    texts = documents.select(
        col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    signature_struct = map_bytes(
        col("text"),
        "digest binary, n_shingles long, signature array<int>",
        lambda batch: _sign(batch, settings),
    )
    signatures, (n_rows,) = materialize_with_metrics(
        texts.select("doc_id", signature_struct.alias("set")).select("doc_id", "set.*"),
        count("*"),
    )
    by_digest = signatures.dropna().groupBy("digest", "n_shingles")
    unique_docs = by_digest.agg(
        F.min("doc_id").alias("doc_id"), first("signature").alias("signature")
    )
    unique_docs = materialize(
        unique_docs.withColumn("node", monotonically_increasing_id())
    )

    members = materialize(
        _find_components(unique_docs, texts, settings).join(
            unique_docs.drop("signature"), "node"
        )
    )
    min_ids = members.groupBy("root").agg(F.min("doc_id").alias("linked_id"))
    labeled_members = salted_left_join(
        members, min_ids, Groups.of(members, "root", identity=["node"], n_rows=n_rows)
    )
    components = unique_docs.join(
        labeled_members.select("node", "linked_id"), "node", "left"
    ).select("digest", coalesce("linked_id", "doc_id").alias("component_id"))
    rows = signatures.drop("signature")
    labeled_rows = salted_left_join(
        rows,
        materialize(components),
        Groups.of(rows, "digest", identity=["doc_id"], n_rows=n_rows),
    )
    component_id = when(col("doc_id").isNotNull(), coalesce("component_id", "doc_id"))
    is_canonical = (col("doc_id") == component_id).eqNullSafe(True)
    return labeled_rows.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def _sign(texts: Sequence[bytes], settings: MinHashSettings) -> pa.StructArray:
    shingle_sets = build_shingle_sets(texts, settings.shingle_words)
    signatures = compute_minhashes(shingle_sets, settings.n_hashes, settings.seed)
    columns = {
        "digest": pa.array(map(set_digest, shingle_sets), pa.binary()),
        "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
        "signature": split_into_lists(
            signatures.ravel(), np.full(len(shingle_sets), settings.n_hashes)
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _find_components(
    unique_docs: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return (node, root) for each unique document that has at least one near-duplicate edge."""
    nodes = _sort_posting_lists(unique_docs, settings.threshold)
    prefix = F.slice("keys", 1, size("keys") - settings.threshold + 1)
    postings = nodes.select(
        "node", "n_shingles", "collisions", posexplode(prefix).alias("n_earlier", "key")
    )
    # The document with the most collisions across its posting lists is the most representative.
    leader = F.max(struct("collisions", "node")).node.alias("leader")
    leaders = (
        postings.groupBy("key")
        .agg(leader, count("*").alias("size"))
        .where("size > 1")
        .drop("size")
    )
    with_leaders = salted_left_join(
        postings, leaders, Groups.of(postings, "key", identity=["node"])
    )
    followers, (n_followers,) = materialize_with_metrics(
        with_leaders.where(col("leader") != col("node")), count("*")
    )
    if not n_followers:
        return followers.select("node", col("leader").alias("root"))

    candidate_nodes = followers.select(
        explode(array("node", "leader")).alias("node")
    ).distinct()
    shingle_sets = _load_shingle_sets(
        unique_docs.join(candidate_nodes, "node", "left_semi"), texts, settings
    )
    roots = materialize(
        connected_components(
            _find_edges(
                _group_by_leader(followers, nodes), nodes, shingle_sets, settings
            )
        )
    )
    unresolved, (n_unresolved,) = materialize_with_metrics(
        _build_cross_component_groups(followers, roots, n_followers), count("*")
    )
    if not n_unresolved:
        return roots
    return connected_components(
        _find_edges(unresolved, nodes, shingle_sets, settings).union(roots)
    )


def _sort_posting_lists(unique_docs: DataFrame, threshold: int) -> DataFrame:
    """Return the ``keys`` of each node's shared posting lists, shortest list first, and the lists' total size.

    Nodes with fewer than ``threshold`` shared lists are dropped.
    """
    key = shiftleft(col("value").cast("long"), 32) + col("coordinate")
    postings = unique_docs.select(
        "node", posexplode("signature").alias("coordinate", "value")
    )
    postings = postings.select("node", key.alias("key"))
    shared_keys = materialize(
        postings.groupBy("key").agg(count("*").alias("size")).where("size > 1")
    )
    with_sizes = salted_left_join(
        postings, shared_keys, Groups.of(postings, "key", identity=["node"])
    ).dropna()
    sorted_keys = sort_array(collect_list(struct("size", "key")))["key"]
    nodes = with_sizes.groupBy("node").agg(
        sorted_keys.alias("keys"), F.sum("size").alias("collisions")
    )
    return materialize(
        nodes.where(size("keys") >= threshold).join(
            unique_docs.select("node", "n_shingles"), "node"
        )
    )


def _load_shingle_sets(
    candidates: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return (node, shingles) for the candidate documents.

    Few documents are candidates, so rereading their texts is cheaper than storing every shingle set.
    """
    candidates, (n_candidates,) = materialize_with_metrics(
        candidates.select("doc_id", "digest", "node"), count("*")
    )
    ids = candidates.select("doc_id")
    candidate_texts = texts.join(
        broadcast(ids) if n_candidates <= MAX_BROADCAST_IDS else ids,
        "doc_id",
        "left_semi",
    )

    def shingle_batch(batch: Sequence[bytes]) -> list[tuple[bytes | None, bytes]]:
        return [
            (set_digest(shingles), shingles.tobytes())
            for shingles in build_shingle_sets(batch, settings.shingle_words)
        ]

    shingle_sets = candidate_texts.select(
        map_bytes(col("text"), "digest binary, shingles binary", shingle_batch).alias(
            "set"
        )
    )
    unique_sets = shingle_sets.select("set.*").dropDuplicates(["digest"])
    return materialize(
        unique_sets.join(candidates, "digest", "left").select("node", "shingles")
    )


def _group_by_leader(followers: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build one group per leader, with the leader as the query and the followers in all its lists as candidates."""
    members = followers.select(
        col("leader").alias("group"), explode(array("node", "leader")).alias("node")
    )
    search_columns = {
        "seeks": col("node") == col("group"),
        "component": col("node"),
        "n_earlier": lit(0),
    }
    return materialize(
        members.distinct()
        .join(nodes.select("node", "n_shingles"), "node")
        .withColumns(search_columns)
    )


def _build_cross_component_groups(
    followers: DataFrame, roots: DataFrame, n_followers: int
) -> DataFrame:
    """Build one group per posting list that still spans components. Nodes outside the largest one are the queries."""
    with_components = followers.join(roots, "node", "left").withColumn(
        "component", coalesce("root", "node")
    )
    largest_component = F.max(struct("count", "component")).component.alias("largest")
    key_stats = (
        with_components.groupBy("key", "component")
        .count()
        .groupBy("key")
        .agg(largest_component, count("*").alias("n"))
    )
    key_groups = Groups.of(followers, "key", identity=["node"], n_rows=n_followers)
    rows = salted_left_join(
        with_components, key_stats.where("n > 1"), key_groups
    ).dropna(subset="largest")
    rows = rows.withColumn(
        "seeks",
        explode(array_distinct(array(lit(False), rows.component != rows.largest))),
    )
    return rows.select(
        col("key").alias("group"),
        "seeks",
        "node",
        "component",
        "n_earlier",
        "n_shingles",
    )


def _find_edges(
    groups: DataFrame,
    nodes: DataFrame,
    shingle_sets: DataFrame,
    settings: MinHashSettings,
) -> DataFrame:
    """Return verified (node, other) edges between components.

    To limit the shuffle, shingle sets are joined only to rows that have a signature match.
    """

    def join_on_node(rows: DataFrame, lookup: DataFrame) -> DataFrame:
        rows, (n_rows,) = materialize_with_metrics(rows, count("*"))
        return salted_left_join(
            rows, lookup, Groups.of(rows, "node", identity=COGROUP_KEYS, n_rows=n_rows)
        )

    threshold = settings.threshold
    weight = col("n_shingles") + 4 * settings.n_hashes
    cogroups = arrange_meetings(groups, "node", weight, settings.block_shingles)
    with_keys = join_on_node(cogroups, nodes.select("node", "keys"))
    matched = hold_meetings(
        with_keys,
        lambda queries, candidates: _match_signatures(queries, candidates, threshold),
        _MATCH_SCHEMA,
    )
    with_shingles = join_on_node(matched, shingle_sets)
    min_similarity = to_exact_fraction(settings.similarity)
    edges = hold_meetings(
        with_shingles,
        lambda queries, candidates: _verify_candidates(
            queries, candidates, min_similarity
        ),
        "node long, other long",
    )
    return materialize(edges.distinct())


def _match_signatures(
    queries: pa.Table, candidates: pa.Table, threshold: int
) -> pa.Table:
    """Return the query and candidate rows that have a signature match.

    Each query's ``partners`` is a bitmap over the returned candidates, ordered by node. A pair that shares several
    posting lists is handled only in the first of them.
    """
    candidates = candidates.sort_by("node")
    posting_lists = PostingLists(candidates["keys"].combine_chunks())
    components = candidates["component"].to_numpy()
    matches = np.zeros((len(queries), len(candidates)), bool)
    query_components = queries["component"].to_numpy()
    n_earlier = queries["n_earlier"].to_numpy()
    for row, keys in enumerate(queries["keys"].to_numpy()):
        matches[
            row,
            posting_lists.skip_merge(
                keys,
                np.flatnonzero(components != query_components[row]),
                n_earlier[row],
                threshold,
            ),
        ] = True
    query_has_match = matches.any(axis=1)
    candidate_has_match = matches.any(axis=0)
    bitmaps = [
        np.packbits(row[candidate_has_match]).tobytes()
        for row in matches[query_has_match]
    ] + [None] * candidate_has_match.sum()
    rows = pa.concat_tables(
        [queries.filter(query_has_match), candidates.filter(candidate_has_match)]
    )
    return rows.append_column("partners", pa.array(bitmaps, pa.binary()))


def _verify_candidates(
    queries: pa.Table, candidates: pa.Table, least: Fraction
) -> pa.Table:
    """Return component edges for pairs with exact Jaccard similarity >= ``least``, skipping already connected pairs."""
    rows = pa.concat_tables([candidates.sort_by("node"), queries])
    shingle_sets = [
        np.frombuffer(shingles, np.uint64) for shingles in rows["shingles"].to_pylist()
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    starts = np.cumsum(sizes) - sizes
    components = rows["component"].to_numpy().copy()
    unique_shingles, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    edges = []
    for query_idx, bitmap in enumerate(
        queries["partners"].to_pylist(), len(candidates)
    ):
        candidate_indices = np.flatnonzero(
            np.unpackbits(np.frombuffer(bitmap, np.uint8))
        )
        candidate_indices = candidate_indices[
            components[candidate_indices] != components[query_idx]
        ]
        if not len(candidate_indices):
            continue
        in_query = np.zeros(len(unique_shingles), bool)
        candidate_sizes = sizes[candidate_indices]
        in_query[
            shingle_ids[starts[query_idx] : starts[query_idx] + sizes[query_idx]]
        ] = True
        hits = in_query[shingle_ids[spans(starts[candidate_indices], candidate_sizes)]]
        n_shared = np.add.reduceat(
            hits, np.cumsum(candidate_sizes) - candidate_sizes, dtype=np.int64
        )
        is_similar = least.denominator * n_shared >= least.numerator * (
            sizes[query_idx] + candidate_sizes - n_shared
        )
        matched_components = np.unique(components[candidate_indices[is_similar]])
        edges += [(components[query_idx], other) for other in matched_components]
        components[np.isin(components, matched_components)] = components[query_idx]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T.copy()), names=["node", "other"]
    )
