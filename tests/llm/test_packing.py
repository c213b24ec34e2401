"""Test sum-of-squares bin packing and that documents can be reconstructed from the packed sequences."""

import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from swipewatch.functions.draws import SEED, random_long
from swipewatch.llm import jobs
from swipewatch.llm.merges import ID_DTYPE
from swipewatch.llm.packing import Piece, choose_fill_level, pack_sequences, pack_pieces
from tests.llm.samples import prose, read, to_sorted_tuples, write_corpus


def make_pieces(lengths):
    return [
        Piece(n, 0, length, np.arange(length, dtype=ID_DTYPE).tobytes())
        for n, length in enumerate(lengths)
    ]


def assert_packed(packed, documents, capacity=2_048):
    """Assert that each token in ``documents`` is packed exactly once with no gaps, and return the padding ratio."""
    packed = packed.toArrow().to_pylist()
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for row in sorted(packed, key=lambda row: row["start"]):
        ids = documents[row["doc_id"]]
        assert (row["start"], row["doc_tokens"]) == (
            doc_offsets[row["doc_id"]],
            len(ids),
        ) and row["length"] > 0
        assert row["ids_crc32"] == crc32(
            np.array(ids[row["start"] :][: row["length"]], ID_DTYPE).tobytes()
        )
        doc_offsets[row["doc_id"]] += row["length"]
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in documents.items()}
    for row in sorted(packed, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return 1 - sum(sequence_lengths.values()) / capacity / len(sequence_lengths)


@given(st.lists(st.integers(0, 4), min_size=9, max_size=9), st.integers(1, 10))
def test_fill_level_minimizes_sum_of_squares(open_windows, length):
    counts = np.array([0, *open_windows, 0])

    def placement_cost(level):
        new_counts = counts.copy()
        new_counts[level] -= 1
        new_counts[level + length] += 1
        return (new_counts[1:-1] ** 2).sum(), -level

    feasible_levels = [
        level for level in range(11 - length) if level == 0 or counts[level]
    ]
    assert choose_fill_level(counts, length) == min(feasible_levels, key=placement_cost)


def test_packing_is_near_optimal_where_best_fit_wastes_space():
    lengths = random.Random(0).choices([2, 3], k=3_000)
    windows = list(pack_pieces(make_pieces(lengths), 9, max_padding=1.0))
    assert (
        sum(map(len, windows)) == len(lengths) and len(windows) <= sum(lengths) / 9 + 6
    )


@given(st.lists(st.integers(1, 16), max_size=60))
def test_zero_max_padding_minimizes_windows_and_preserves_tokens(lengths):
    windows = list(pack_pieces(make_pieces(lengths), 16, max_padding=0.0))
    assert len(windows) == -(-sum(lengths) // 16)
    assert all(sum(piece.length for piece in window) <= 16 for window in windows)
    sorted_pieces = sorted(piece for window in windows for piece in window)
    assert b"".join(piece.ids for piece in sorted_pieces) == b"".join(
        piece.ids for piece in make_pieces(lengths)
    )


def test_sharded_packing_is_independent_of_input_partitioning(spark):
    pieces = make_pieces(random.Random(1).choices(range(150), k=300))
    rows = [(piece.doc_id, piece.ids) for piece in pieces] + [
        (None, b"1234"),
        (-1, None),
        *[(-2, b"abcdefgh")] * 3,
    ]
    encoded_df = spark.createDataFrame(pa.table(list(zip(*rows)), ["doc_id", "ids"]))
    first, second = (
        to_sorted_tuples(pack_sequences(df, 64, shard_tokens=4_000))
        for df in (encoded_df, encoded_df.repartition(5))
    )
    assert first == second and len({row[4:6] for row in first}) == len(first)
    assert sum(len(row[-1]) for row in first) == sum(len(ids or b"") for _, ids in rows)


def test_pack_sequences_matches_brute_force_placement(spark):
    pieces = make_pieces(random.Random(2).choices(range(1, 17), k=200))
    encoded_df = spark.createDataFrame(
        pa.table({"doc_id": range(200), "ids": [piece.ids for piece in pieces]})
    )
    windows = []
    for row in encoded_df.orderBy(
        random_long(SEED, "packing", "doc_id", lit(0).cast("long"), "ids")
    ).collect():
        candidates, length = [*windows, []], pieces[row.doc_id].length
        fill_levels = [sum(pieces[n].length for n in window) for window in candidates]

        def placement_cost(window_idx):
            level_counts = Counter(
                fill + length * (i == window_idx) for i, fill in enumerate(fill_levels)
            )
            return (
                sum(n**2 for level, n in level_counts.items() if 0 < level < 16),
                -fill_levels[window_idx],
            )

        best_idx = min(
            reversed([i for i, fill in enumerate(fill_levels) if fill + length <= 16]),
            key=placement_cost,
        )
        windows = [
            *windows[:best_idx],
            *windows[best_idx + 1 :],
            [*candidates[best_idx], row.doc_id],
        ]
    actual = defaultdict(list)
    for row in (
        pack_sequences(encoded_df, 16, max_padding=1.0).orderBy("offset").collect()
    ):
        actual[row.sequence_id].append(row.doc_id)
    assert sorted(actual.values()) == sorted(windows)


def test_large_documents_are_split_across_partitions(spark):
    encoded_df = spark.createDataFrame(
        pa.table({"doc_id": [1, 2], "ids": [p.ids for p in make_pieces([20_000] * 2)]})
    )
    assert (
        pack_sequences(encoded_df, 64, shard_tokens=10_000)
        .select(spark_partition_id())
        .distinct()
        .count()
        == 4
    )


def test_job_packs_all_tokens_with_low_padding(spark, small_dir, tmp_path, tokenizer):
    edge_cases = [None, "", "a " * 2_047, "a " * 2_048, prose("ka", 30_000, 0)]
    documents = read(small_dir, "documents") + [
        (-n, text, None) for n, text in enumerate(edge_cases, 1)
    ]
    expected = {
        n: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for n, text, _ in documents
    }
    assert (
        assert_packed(
            jobs.pack_documents(spark, write_corpus(tmp_path, documents=documents)),
            expected,
        )
        < 0.01
    )


def test_16_bit_token_ids_are_widened_to_32_bits(spark, vocabulary):
    documents = {n: [65_535, 0, 256, 1][: n % 4 + 1] * n for n in range(1, 20)}
    id_bytes = [
        np.array(ids, vocabulary.narrowest_id).tobytes() for ids in documents.values()
    ]
    encoded_df = spark.createDataFrame(
        pa.table({"doc_id": list(documents), "ids": id_bytes})
    )
    packed_df = pack_sequences(encoded_df, 16, id_type=vocabulary.narrowest_id)
    assert vocabulary.narrowest_id.itemsize == 2
    assert_packed(packed_df.selectExpr("*", "crc32(ids) AS ids_crc32"), documents, 16)
