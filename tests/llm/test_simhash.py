"""Test SimHash near-duplicate groups against an all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from swipewatch.llm import jobs, simhash
from tests.llm.samples import prose, read, table, to_sorted_tuples, write_corpus


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints, max_distance=4):
    components = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (
            fingerprints[a] ^ fingerprints[b]
        ).bit_count() <= max_distance and components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(members) for doc_id, members in components.items()}


@pytest.mark.parametrize("distance", [1, 2, 3, 4])
def test_masks_cover_all_differences_within_hamming_distance(distance):
    masks = np.array(simhash.covering_masks(distance)).view(np.uint64)
    differences = (
        np.uint64(1) << np.array(list(combinations(range(64), distance)), np.uint64)
    ).sum(axis=1)
    assert np.any([differences & mask == 0 for mask in masks], axis=0).all()
    assert len(masks) == 2 ** (distance + 1) - 1 and np.bitwise_count(masks).min() >= 32


def test_chains_and_skewed_buckets_match_brute_force(spark, tiny_slices, monkeypatch):
    monkeypatch.setattr(simhash, "TASK_ENTRIES", 500)
    rng = random.Random(0)

    def flip_bits(value, n_bits, width=63):
        return value ^ sum(1 << bit for bit in rng.sample(range(width), n_bits))

    fingerprints = [rng.getrandbits(63)]
    for step in range(60):
        fingerprints.append(flip_bits(fingerprints[-1], 5 if step % 20 == 19 else 4))
    fingerprints += [flip_bits(0, rng.randint(3, 9), width=30) for _ in range(200)] + [
        fingerprints[7]
    ] * 100
    rng.shuffle(fingerprints)
    fingerprints_df = spark.createDataFrame(
        pa.table({"doc_id": range(len(fingerprints)), "fingerprint": fingerprints})
    )
    result_df = simhash.group_fingerprints(fingerprints_df, block_rows=3).select(
        "doc_id", "component_id"
    )
    assert to_sorted_tuples(result_df) == list(
        reference_components(dict(enumerate(fingerprints))).items()
    )


def test_job_matches_brute_force(spark, small_dir, tmp_path):
    long_text = prose("ka", 70_000, 0)
    edge_cases = [
        None,
        "",
        " \t\x0b",
        "Two words",
        "two\nWORDS ",
        "É a\N{NO-BREAK SPACE}b",
        "a b c d e",
        long_text,
        long_text + " more",
    ]
    documents = read(small_dir, "documents") + [
        (-n, text, None) for n, text in enumerate(edge_cases, 1)
    ]
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text, _ in documents
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_components(fingerprints).items()
    ]
    data_dir = write_corpus(
        tmp_path, documents=[*documents, documents[0], (None, "", None)]
    )
    expected += [expected[0], (None, "0" * 16, None)]
    assert to_sorted_tuples(
        jobs.group_near_duplicates(spark, data_dir)
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize("n_repeats", [1, 50])
def test_deduplication_keeps_one_row_per_group(spark, n_repeats):
    original = (1, prose("ka", 50, 1), "ka")
    unrelated = (3, prose("ka", 50, 3), None)
    rows_to_drop = [
        (2, original[1].upper(), "ka"),
        (None, original[1], "ka"),
        (None, prose("ka", 50, 4), "ka"),
    ]
    documents_df = table(
        spark, "documents", [original, *rows_to_drop] * n_repeats + [unrelated]
    ).withColumnRenamed("lang", "stays")
    assert to_sorted_tuples(simhash.drop_near_duplicates(documents_df)) == [
        original,
        unrelated,
    ]


def test_texts_with_same_id_are_deduplicated_independently(spark):
    text_a = prose("ka", 50, 1)
    text_b = prose("ka", 50, 2)
    documents_df = table(
        spark, "documents", [(1, text_a, None), (2, text_a, None), (2, text_b, None)]
    )
    assert to_sorted_tuples(
        simhash.drop_near_duplicates(documents_df.toDF("doc_id", "text", "key"))
    ) == [
        (1, text_a, None),
        (2, text_b, None),
    ]
