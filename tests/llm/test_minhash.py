"""Test MinHash components against all-pairs Jaccard similarity. The near-duplicates are synthetic."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from swipewatch.llm import jobs, minhash
from swipewatch.llm.minhash import MinHashSettings, find_near_duplicate_components
from swipewatch.llm.signatures import (
    PostingLists,
    match_threshold,
    compute_minhashes,
    build_shingle_sets,
)
from tests.llm.samples import (
    ascii_lower,
    prose,
    read,
    table,
    to_sorted_tuples,
    write_corpus,
)


def reference_shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return (
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def reference_components(documents, threshold_pct=85):
    ids = [doc_id for doc_id, *_ in documents]
    shingle_sets = [reference_shingles(text) for _, text, _ in documents]
    components = {i: {i} for i, doc_id in enumerate(ids) if doc_id is not None}
    for i, j in combinations(components, 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            merged = components[i] | components[j]
            components.update(dict.fromkeys(merged, merged))
    roots = [
        min(ids[member] for member in components[i]) if i in components else None
        for i in range(len(ids))
    ]
    return to_sorted_tuples(
        [
            (n, len(shingles), root, n is not None and n == root)
            for n, shingles, root in zip(ids, shingle_sets, roots)
        ]
    )


def make_numbered_text(start, end):
    return " ".join(f"w{n}" for n in range(start, end))


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def test_collision_counts_follow_binomial_distribution():
    texts = [
        make_numbered_text(1_000 * n + shift, 1_000 * n + shift + 94).encode()
        for n in range(1_000)
        for shift in (0, 10)
    ]
    signatures = compute_minhashes(build_shingle_sets(texts, 5), 128, seed=1)
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(128 * 0.8, abs=0.5)
    assert collisions.std() == pytest.approx((128 * 0.8 * 0.2) ** 0.5, abs=0.4)


def test_match_threshold_depends_on_false_negative_rate():
    assert [match_threshold(0.5, 4, miss_rate) for miss_rate in (1 / 16, 5 / 16)] == [
        1,
        2,
    ]
    assert match_threshold(1.0, 128, 1e-9) == 128
    with pytest.raises(ValueError, match="too few"):
        match_threshold(0.5, 4, 0.01)


@pytest.mark.parametrize("n_earlier", [0, 1])
def test_skip_merge_matches_brute_force_count(n_earlier):
    signatures = (np.random.default_rng(0).random((300, 80)) < 0.25) + 2 * np.arange(80)
    postings = PostingLists(pa.array(list(signatures)))
    for keys in [*signatures[:20], signatures[0] + 1_000]:
        matches = signatures == keys
        expected = np.flatnonzero(
            (matches.sum(axis=1) >= 52) & ~matches[:, :n_earlier].any(axis=1)
        )
        assert list(postings.skip_merge(keys, np.arange(300), n_earlier, 52)) == list(
            expected
        )


def test_chains_and_loose_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(minhash, "MAX_BROADCAST_IDS", 0)
    rng = random.Random(0)
    base = make_numbered_text(0, 200)
    variants = [apply_random_edits(base, rng.randint(1, 6), rng) for _ in range(60)]
    texts = [
        *variants,
        *(apply_random_edits(text, rng.randint(1, 4), rng) for text in variants),
        *[variants[0]] * 60,
    ]
    texts += [
        make_numbered_text(1_000 + start, 1_200 + start)
        for start in np.cumsum(rng.choices([9, 15, 17], k=40))
    ]
    rng.shuffle(texts)
    documents = [(n, text, None) for n, text in enumerate(texts)]
    settings = MinHashSettings(similarity=0.85, block_shingles=20_000)
    result_df = find_near_duplicate_components(
        table(spark, "documents", documents), settings
    )
    assert to_sorted_tuples(result_df) == reference_components(documents)


def test_dense_cluster_needs_few_comparisons_per_document(
    spark, tiny_slices, monkeypatch
):
    rng = random.Random(1)
    base = make_numbered_text(0, 400)
    captured_dfs = []

    def spy(*args):
        captured_dfs.append(original_fn(*args))
        return captured_dfs[-1]

    original_fn = minhash.arrange_meetings
    monkeypatch.setattr(minhash, "arrange_meetings", spy)
    documents_df = table(
        spark,
        "documents",
        [(n, apply_random_edits(base, 1, rng), None) for n in range(300)],
    )
    assert {
        row[2] for row in to_sorted_tuples(find_near_duplicate_components(documents_df))
    } == {0}
    (rows,) = (df.collect() for df in captured_dfs)
    assert (
        sum(row.seeks for row in rows) == len({row.group for row in rows})
        and len(rows) < 4 * 300
    )


def test_job_matches_brute_force(spark, small_dir, tmp_path):
    long_text = prose("ka", 400_000, 0)
    edge_cases = [
        None,
        None,
        "",
        " \x0b",
        "Two words",
        "two\nWORDS ",
        "two words x",
        "É a",
        "é a",
        long_text,
        long_text + " more",
    ]
    edge_cases += [
        make_numbered_text(0, 21),
        make_numbered_text(0, 24),
        make_numbered_text(100, 120),
        make_numbered_text(100, 123),
        "a b " * 9,
        "b a " * 50,
    ]
    documents = read(small_dir, "documents") + [
        (-n, text, None) for n, text in enumerate(edge_cases, 1)
    ]
    documents += [
        documents[0],
        (None, documents[1][1], None),
        (documents[9][0], documents[2][1], None),
    ]
    result_df = jobs.link_similar_documents(
        spark, write_corpus(tmp_path, documents=documents)
    )
    assert to_sorted_tuples(result_df) == reference_components(documents)
