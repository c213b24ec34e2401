"""Test the tree search against brute-force enumeration of single edits. The misspellings are synthetic."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from swipewatch.llm import jobs, spelling
from swipewatch.llm.letter_tree import LetterTree, WordIndex, to_code_points
from swipewatch.llm.spelling import group_variants
from swipewatch.sources.tables import create_local_table
from tests.llm.samples import ascii_lower, read, to_sorted_tuples, write_corpus


def generate_single_edits(word, alphabet):
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    deletes = {prefix + suffix[1:] for prefix, suffix in splits}
    inserts_and_replaces = {
        prefix + letter + suffix[skip:]
        for prefix, suffix in splits
        for letter in alphabet
        for skip in (0, 1)
    }
    return (deletes | inserts_and_replaces) - {word}


def reference_words(text):
    return re.findall("[a-zÀ-ÿ]+", ascii_lower(text))


def reference_variants(words, min_length=6, min_count=5, min_ratio=5):
    counts = {
        word: count
        for word, count in Counter(words).items()
        if len(word) >= min_length and count >= min_count
    }
    alphabet = set("".join(counts))
    neighbours = {
        word: generate_single_edits(word, alphabet) & counts.keys() for word in counts
    }
    most_frequent = {
        word: min(candidates, key=lambda w: (-counts[w], w))
        for word, candidates in neighbours.items()
        if candidates
    }
    corrections = {
        word: form
        for word, form in most_frequent.items()
        if counts[form] >= min_ratio * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return to_sorted_tuples(
        [
            (
                word,
                corrections.get(word),
                find_root(word),
                counts[word],
                len(neighbours[word]),
                counts.get(corrections.get(word)),
            )
            for word in counts
        ]
    )


def make_words_df(spark, words):
    return create_local_table(
        spark, [(word, "extra") for word in words], "word string, n string"
    )


def words_of(length):
    return st.lists(
        st.text("abé😀", min_size=length, max_size=length),
        min_size=1,
        max_size=60,
        unique=True,
    )


@settings(deadline=None, database=None)
@given(words_of(4), st.integers(3, 5).flatmap(words_of))
def test_index_finds_each_single_edit_pair_once(indexed, queries):
    batches = WordIndex(to_code_points(indexed)).near_pairs(to_code_points(queries))
    actual = sorted(
        (queries[i], indexed[j]) for batch in batches for i, j in zip(*batch)
    )
    assert actual == sorted(
        (word, neighbour)
        for word in queries
        for neighbour in generate_single_edits(word, "abé😀") & set(indexed)
    )


def test_bounding_boxes_prune_most_candidates():
    words = np.random.default_rng(0).integers(
        ord("a"), ord("z") + 1, (20_000, 9), dtype=np.uint32
    )
    tree = LetterTree(words, leaf_size=4)
    _, leaves = tree.leaves_near(words[:100])
    assert tree.size[leaves].sum() / 100 < len(words) / 50


def test_group_variants_handles_chains_ties_and_min_ratio(spark):
    counts = {
        "colour": 125,
        "color": 25,
        "colr": 5,
        "col": 1,
        "bolour": 26,
        "ax": 10,
        "aé": 10,
        "a": 2,
        "": 9,
        None: 9,
    }
    result_df = group_variants(
        make_words_df(spark, Counter(counts).elements()), min_length=1, min_count=1
    )
    assert to_sorted_tuples(result_df) == [
        ("a", "ax", "ax", 2, 2, 10),
        ("ax", None, "ax", 10, 2, None),
        ("aé", None, "aé", 10, 2, None),
        ("bolour", None, "bolour", 26, 1, None),
        ("col", "colr", "colour", 1, 1, 5),
        ("color", "colour", "colour", 25, 2, 125),
        ("colour", None, "colour", 125, 2, None),
        ("colr", "color", "colour", 5, 2, 25),
    ]


def test_many_cells_and_anagram_skew_match_brute_force(spark, tiny_slices, monkeypatch):
    monkeypatch.setattr(spelling, "_LETTERS_PER_WORD", 16)
    rng = random.Random(0)
    base_words = [
        "".join(rng.choices("abcdé𝟘", k=rng.randint(3, 6))) for _ in range(900)
    ]
    base_words += [
        *map("".join, permutations("abcdé")),
        "ab" * 200,
        "ab" * 200 + "a",
        "ba" * 200,
    ]
    words = [word for word in base_words for _ in range(rng.choice([1, 2, 4, 9]))]
    result_df = group_variants(
        make_words_df(spark, words),
        min_length=3,
        min_count=1,
        min_ratio=2,
        cell_words=16,
    )
    assert to_sorted_tuples(result_df) == reference_variants(
        words, min_length=3, min_count=1, min_ratio=2
    )


def test_min_ratio_must_exceed_one(spark):
    with pytest.raises(ValueError, match="commoner"):
        group_variants(make_words_df(spark, []), min_ratio=1)


def test_job_matches_brute_force(spark, small_dir, tmp_path):
    edge_cases = [
        None,
        "",
        "42 short",
        "ÉCLAIRS Éclairs éclairs a×b÷cd " * 20_000,
        "Éclair7 жеclairs",
    ]
    documents = (
        read(small_dir, "documents") + [(None, text, None) for text in edge_cases] * 5
    )
    expected = reference_variants(
        [word for _, text, _ in documents for word in reference_words(text)]
    )
    assert (
        to_sorted_tuples(
            jobs.group_spelling_variants(
                spark, write_corpus(tmp_path, documents=documents)
            )
        )
        == expected
    )
