"""Group rare spelling variants under a frequent word at edit distance 1.

Each word is represented as a vector of letter counts, with one k-d tree (Bentley 1975) per word length. The top
levels of each tree are built from a bounded sample and partition the words into cells, which Spark uses as the
grouping key; the lower levels are built within each cell. A word is routed only to cells of the same or an adjacent
length whose bounding boxes are within one edit. Tasks emit per-word aggregates rather than matching pairs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from math import ceil
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from swipewatch.functions.draws import sample_one_in
from swipewatch.llm.letter_tree import LetterTree, WordIndex, to_code_points
from swipewatch.llm.meetings import arrange_meetings, hold_meetings
from swipewatch.operators.skew import Groups, salted_left_join
from swipewatch.sources.scratch import materialize, materialize_with_metrics

# Body of a regex character class: A-Z, a-z and the Latin-1 range U+00C0 to U+00FF.
LATIN_LETTERS = "A-Za-zÀ-ÿ"
# Together these bound the sample used to build the top levels of the trees.
MAX_CELLS = 8_192
SAMPLES_PER_CELL = 32
MAX_SAMPLED_LETTERS = 64
# Letter budget per word. A cell the tree cannot split (e.g. many anagrams) is spread across tasks once over budget.
_LETTERS_PER_WORD = 128


def extract_word_occurrences(
    documents: DataFrame, letters: str = LATIN_LETTERS, min_length: int = 1
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` ``letters``, with A-Z lowercased.

    Texts are never truncated. Null or empty texts produce no rows.
    """
    token = col("run")
    tokens = explode(
        regexp_extract_all("text", lit(f"[{letters}]{{{min_length},}}"), 0)
    ).alias("run")
    word = when(
        token.rlike("[A-Z]"), translate(token, ascii_uppercase, ascii_lowercase)
    ).otherwise(token)
    return documents.select("doc_id", tokens).select("doc_id", word.alias("word"))


def group_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    min_ratio: int = 5,
    cell_words: int = 16_384,
) -> DataFrame:
    """Return word, form, root, n, n_near and form_n from ``occurrences``, which has one row per ``word`` occurrence.

    A word is included if it has at least ``min_length`` code points and its count ``n`` is at least ``min_count``.
    ``n_near`` counts its neighbours: words that differ by exactly one inserted, deleted or substituted code point.
    ``form`` is the most frequent neighbour, with ties broken by ascending code-point order, provided its count
    ``form_n`` is at least ``min_ratio`` times ``n``; otherwise both are null. ``root`` is the last word in the
    chain of forms.

    Null and empty words are ignored. Duplicate rows are all counted.
    """
    if min_ratio <= 1:
        raise ValueError(
            f"a form must be commoner than its variants, got a ratio of {min_ratio}"
        )
    counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    is_eligible = (F.length("word") >= max(1, min_length)) & (col("n") >= min_count)
    vocabulary, (n_words,) = materialize_with_metrics(
        counts.where(is_eligible), count("*")
    )

    meets_ratio = col("form_n") >= min_ratio * col("n")
    with_forms = materialize(
        vocabulary.join(
            _find_most_frequent_neighbours(vocabulary, n_words, cell_words),
            "word",
            "left",
        )
        .fillna({"n_near": 0})
        .withColumns(
            {name: when(meets_ratio, col(name)) for name in ("form", "form_n")}
        )
    )
    with_roots = with_forms.join(_roots(with_forms), "word", "left")
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _find_most_frequent_neighbours(
    vocabulary: DataFrame, n_words: int, cell_words: int
) -> DataFrame:
    """Return word, n_near and the most frequent neighbour (form, form_n) for each word that has neighbours."""
    cell_words = max(cell_words, ceil(n_words / MAX_CELLS))
    sample_interval = max(1, cell_words // SAMPLES_PER_CELL)
    sample = vocabulary.where(
        sample_one_in(sample_interval, "word")
        & (F.length("word") <= MAX_SAMPLED_LETTERS)
    ).select("word")
    trees = {
        code_points.shape[1]: LetterTree(code_points, cell_words // sample_interval)
        for _, code_points in _group_by_length(
            sorted(sample.toArrow()["word"].to_pylist())
        )
    }

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices, cells, is_query in _route_words(
                batch["word"].to_pylist(), trees
            ):
                routed_batch = batch.take(indices).append_column(
                    "group", pa.array(cells)
                )
                yield routed_batch.append_column(
                    "seeks", pa.repeat(is_query, len(indices))
                )

    routed = materialize(
        vocabulary.mapInArrow(
            route_batches, "word string, n long, group long, seeks boolean"
        )
    )
    search_groups = arrange_meetings(
        routed, "word", F.length("word"), cell_words * _LETTERS_PER_WORD
    )
    matches = hold_meetings(
        search_groups,
        _search_cell,
        "word string, n_near long, form string, form_n long",
    )
    best = F.min(struct((-col("form_n")).alias("rarity"), "form"))
    return matches.groupBy("word").agg(
        F.sum("n_near").alias("n_near"),
        best.form.alias("form"),
        (-best.rarity).alias("form_n"),
    )


def _group_by_length(words: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group words by length and yield each group's input indices and code points."""
    words_by_length = defaultdict(dict)
    for index, word in enumerate(words):
        words_by_length[len(word)][index] = word
    return (
        (np.array(list(group)), to_code_points(list(group.values())))
        for group in words_by_length.values()
    )


def _route_words(
    words: Iterable[str], trees: Mapping[int, LetterTree]
) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Yield (word indices, target cells, is_query). A word length with no tree maps to a single cell."""
    for indices, code_points in _group_by_length(words):
        length = code_points.shape[1]
        for target_length, is_query in (
            (length, False),
            (length - 1, True),
            (length, True),
            (length + 1, True),
        ):
            if (tree := trees.get(target_length)) is None:
                rows = np.arange(len(indices))
                leaves = np.zeros(len(indices))
            elif is_query:
                rows, leaves = tree.leaves_near(code_points)
            else:
                rows, leaves = tree.leaves_within(
                    tree.count_letters(code_points), surplus=0, deficit=0
                )
            yield indices[rows], (target_length << 32) + leaves.astype(
                np.int64
            ), is_query


def _search_cell(seekers: pa.Table, residents: pa.Table) -> pa.Table:
    residents = residents.sort_by([("n", "descending"), ("word", "ascending")])
    word_index = WordIndex(to_code_points(residents["word"].to_pylist()))
    n_near = np.zeros(len(seekers), np.int64)
    best = np.full(len(seekers), len(residents))
    for indices, code_points in _group_by_length(seekers["word"].to_pylist()):
        for query_rows, neighbour_rows in word_index.near_pairs(code_points):
            np.add.at(n_near, indices[query_rows], 1)
            np.minimum.at(best, indices[query_rows], neighbour_rows)
    matched = np.flatnonzero(n_near)
    forms = residents.take(best[matched])
    return pa.table(
        {
            "word": seekers["word"].take(matched),
            "n_near": n_near[matched],
            "form": forms["word"],
            "form_n": forms["n"],
        }
    )


def _roots(with_forms: DataFrame) -> DataFrame:
    """Return word and root for each word that has a form. Pointer jumping doubles the distance covered per pass."""
    pointers = with_forms.select("word", col("form").alias("root")).dropna()
    n_rows = None
    n_updated = None
    while n_updated != 0:
        pointers = pointers.select("word", "root")
        root_groups = Groups.of(pointers, "root", identity=["word"], n_rows=n_rows)
        joined = salted_left_join(
            pointers, pointers.toDF("root", "onward"), root_groups
        )
        pointers, (n_rows, n_updated) = materialize_with_metrics(
            joined.withColumn("root", coalesce("onward", "root")),
            count("*"),
            count("onward"),
        )
    return pointers.select("word", "root")
