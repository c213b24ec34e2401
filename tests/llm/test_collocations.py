"""Test that phrase counts computed from the chunk dictionary match brute-force counts."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from swipewatch.llm import collocations, jobs
from swipewatch.llm.abbreviations import Abbreviations, add_word_separators
from swipewatch.llm.collocations import (
    build_chunk_dictionary,
    count_phrases,
    find_collocations,
    split_into_chunks,
)
from swipewatch.sources.tables import create_local_table
from tests.llm.samples import (
    ascii_lower,
    prose,
    read,
    table,
    to_sorted_tuples,
    write_corpus,
)


def reference_counts(documents, max_words=3):
    counts = defaultdict(Counter)
    for _, text, lang in documents:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words, lang_counts = (
                re.findall(r"[^\x20\x09]+", segment),
                counts["und" if lang is None else lang],
            )
            lang_counts[()] += len(words)
            for size in range(1, max_words + 1):
                lang_counts.update(zip(*(words[offset:] for offset in range(size))))
    return counts


def reference_collocations(documents, top=2_000, max_words=3, min_count=10):
    rows = []
    for lang, counts in reference_counts(documents, max_words).items():
        candidates = {
            phrase: count
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= min_count
        }
        subsumed = {
            longer[start:end]
            for longer, count in candidates.items()
            for start in range(len(longer))
            for end in range(start + 2, len(longer) + (start > 0))
            if 100 * count >= 50 * counts[longer[start:end]]
        }
        scored = []
        for phrase in candidates.keys() - subsumed:
            count, splits = counts[phrase], [
                (k, counts[phrase[:k]], counts[phrase[k:]])
                for k in range(1, len(phrase))
            ]
            score, _, left, right = min(
                (10**6 * count * count // (left * right), k, left, right)
                for k, left, right in splits
            )
            scored.append((" ".join(phrase), count, left, right, counts[()], score))
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        rows += [(lang, rank, *row) for rank, row in enumerate(scored[:top], 1)]
    return to_sorted_tuples(rows)


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab .\t\n", max_size=60), min_size=1, max_size=5),
    st.integers(1, 3),
    st.integers(1, 5),
)
def test_chunks_overlap_and_reconstruct_text(texts, overlap, chunk_words):
    for text, chunks in zip(
        texts,
        split_into_chunks(
            [text.encode() for text in texts], overlap, chunk_words
        ).to_pylist(),
    ):
        chunks = [chunk.split() for chunk in chunks]
        assert all(
            previous[-overlap:] == current[:overlap]
            for previous, current in zip(chunks, chunks[1:])
        )
        assert [word for chunk in chunks for word in chunk[:-overlap]] == re.sub(
            r"[.\n]", " . ", text
        ).split()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("az@[.é\0", min_size=1, max_size=3), max_size=4), max_size=6
    ),
    st.integers(0, 2_000),
)
def test_abbreviations_round_trip(phrases, n_filler_words):
    known_words = sorted({word for phrase in phrases[::2] for word in phrase})
    abbreviations = Abbreviations.of(
        [*(f"word{n}" for n in range(n_filler_words)), *known_words]
    )
    abbreviated = [
        "".join(
            add_word_separators(
                abbreviations.shorten(pa.array(phrase, pa.string()))
            ).to_pylist()
        )
        for phrase in phrases
    ]
    assert abbreviations.spell_out(
        pa.array(abbreviated, pa.string())
    ).to_pylist() == list(map(" ".join, phrases))


def test_abbreviations_shrink_dictionary_without_changing_results(
    spark, small_dir, monkeypatch
):
    documents = [*read(small_dir, "documents"), (None, None, None), (-1, "?!", "few")]
    df = table(spark, "documents", documents)
    text_bytes = sum(len(text or "") for _, text, _ in documents)
    monkeypatch.setattr(collocations, "SAMPLE_BYTES", text_bytes // 4)
    abbreviations = collocations.build_abbreviations(df, text_bytes)
    dictionaries = build_chunk_dictionary(df, 2), build_chunk_dictionary(
        df, 2, abbreviations=abbreviations
    )
    full_size, abbreviated_size = (
        sum(len(chunk) for _, chunk, _ in to_sorted_tuples(dictionary))
        for dictionary in dictionaries
    )
    assert abbreviated_size < 0.9 * full_size
    assert to_sorted_tuples(
        find_collocations(df, min_count=2)
    ) == reference_collocations(documents, min_count=2)


def test_deduplicates_repeated_passage_at_any_offset(spark):
    passage = prose("ka", 2_000, 0)
    documents = [
        (n, f"{prose('ol', n + 1, n)} {passage} {prose('ol', 3, -n)}", "ka")
        for n in range(30)
    ]
    dictionary = to_sorted_tuples(
        build_chunk_dictionary(
            table(spark, "documents", documents), overlap=2, chunk_words=16
        )
    )
    assert sum(len(chunk) for _, chunk, _ in dictionary) < 3 * len(passage)


@pytest.mark.parametrize(("max_words", "chunk_words"), [(2, 1), (4, 3)])
def test_overlaps_are_counted_once_across_buckets(
    spark, monkeypatch, max_words, chunk_words
):
    monkeypatch.setattr(collocations, "BUCKET_BYTES", 5_000)
    monkeypatch.setattr(collocations, "_COUNTED_BYTES", 300)
    monkeypatch.setattr(collocations, "SAMPLE_BYTES", 1_500)
    monkeypatch.setattr(collocations, "MAX_ABBREVIATED", 3)
    rng = random.Random(max_words)
    texts = [
        "".join(
            rng.choices(
                ["a ", "B ", "é\t", "É ", ".", "\r", "a\N{NO-BREAK SPACE}"], k=n
            )
        )
        for n in range(70)
    ]
    documents = [
        (n, text, rng.choice(["x", "", None]))
        for n, text in enumerate([*texts, *texts[::3], "a " * 500])
    ]
    counts = reference_counts(documents, max_words).items()
    expected = [
        (lang, " ".join(phrase), n)
        for lang, lang_counts in counts
        for phrase, n in lang_counts.items()
    ]
    assert to_sorted_tuples(
        count_phrases(table(spark, "documents", documents), max_words, 1, chunk_words)
    ) == to_sorted_tuples(expected)


def test_partitioned_ranking_handles_ties_and_nested_phrases(
    spark, tiny_slices, monkeypatch
):
    monkeypatch.setattr(collocations, "RANKED_ROWS", 1)
    rng = random.Random(0)
    documents = [
        (n, " ".join(rng.choices(["the", "the", "x", "y", "z", "w,"], k=80)), "noise")
        for n in range(9)
    ]
    documents += [(9, "𝟘 𝟙. ￿ z. p q r. s t u. s t. v w x, v w, v w", "ties")] * 2
    actual = find_collocations(
        table(spark, "documents", documents), top=12, max_words=4, min_count=2
    )
    assert to_sorted_tuples(actual) == reference_collocations(
        documents, top=12, max_words=4, min_count=2
    )


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    phrase_count = 10**15 - 1
    left_count = 10**15
    right_count = 10**15
    counts = [
        ("x", "", 3 * left_count),
        ("x", "p", left_count),
        ("x", "q", right_count),
        ("x", "p q", phrase_count),
    ]
    counts_df = create_local_table(
        spark, counts, "lang string, phrase string, count long"
    )
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts_df)
    assert to_sorted_tuples(find_collocations(counts_df)) == [
        ("x", 1, "p q", phrase_count, left_count, right_count, 3 * left_count, 999_999)
    ]


def test_job_matches_brute_force(spark, small_dir, tmp_path):
    documents = read(small_dir, "documents")
    documents += [
        *documents[:5],
        (None, None, None),
        (-1, "", "en"),
        (-2, "?!", "few"),
        (-3, "a b", "few"),
    ]
    documents.append((-4, prose("zh", 400_000, 0), None))
    actual = jobs.mine_collocations(spark, write_corpus(tmp_path, documents=documents))
    assert to_sorted_tuples(actual) == reference_collocations(documents)
    assert [dtype for _, dtype in actual.dtypes] == [
        "string",
        "bigint",
        "string",
        *["bigint"] * 5,
    ]
