"""NumPy routines for spelling variant search: a k-d tree over letter counts, followed by an edit distance check.

Equal-length words are stored as a code point matrix with one row per word. A single edit removes at most one letter
and adds at most one, so the count vectors of words at edit distance 1 have an L1 distance of at most 2: a surplus of
one and a deficit of one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from swipewatch.llm.batches import spans

LEAF_VECTORS = 4
_QUERIES_PER_BATCH = 1_024
_LETTERS_PER_BATCH = 1 << 20


def to_code_points(words: Sequence[str]) -> np.ndarray:
    """Convert equal-length words to a code point matrix with one row per word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(
        len(words), -1
    )


class LetterTree:
    """A k-d tree over letter counts, split until each leaf has at most ``leaf_size`` words or only anagrams.

    The root is node 0. ``members[first[leaf] : first[leaf] + size[leaf]]`` holds the word indices of a leaf.
    """

    def __init__(self, words: np.ndarray, leaf_size: int) -> None:
        self.length = words.shape[1]
        self.alphabet = np.unique(words)
        self.members = np.arange(len(words))
        counts = self.count_letters(words)
        ranges = [(0, len(words))]
        splits = []
        for start, size in ranges:
            members = self.members[start : start + size]
            variances = counts[members].var(axis=0) if size > leaf_size else np.zeros(1)
            if not variances.any():
                splits.append((0, 0, 0))
                continue
            letter = variances.argmax()
            values = counts[members, letter]
            threshold = int(values.mean())
            n_left = np.count_nonzero(values <= threshold)
            members[:] = members[np.argsort(values, kind="stable")]
            splits.append((letter, threshold, len(ranges)))
            ranges += [(start, n_left), (start + n_left, size - n_left)]
        (self.first, self.size), (self._letter, self._limit, self._low_child) = (
            np.array(ranges).T,
            np.array(splits).T,
        )

    def count_letters(self, words: np.ndarray) -> np.ndarray:
        """Return each word's letter count vector over the tree's alphabet."""
        n_words = len(words)
        alphabet_size = len(self.alphabet)
        letter_ids = np.searchsorted(self.alphabet, words)
        in_alphabet = self.alphabet.take(letter_ids, mode="clip") == words
        counts = np.bincount(
            (letter_ids + alphabet_size * np.arange(n_words)[:, None])[in_alphabet],
            minlength=n_words * alphabet_size,
        )
        return counts.reshape(n_words, alphabet_size).astype(
            np.min_scalar_type(self.length + 1)
        )

    def leaves_within(
        self, counts: np.ndarray, surplus: int, deficit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (vector, leaf) index pairs where the vector is within tolerance of the leaf's bounding box.

        A vector may exceed the bounds by at most ``surplus`` and fall short by at most ``deficit``, each 0 or 1.
        """
        frontier = np.zeros((4, len(counts)), np.int32)
        frontier[0], frontier[2], frontier[3] = np.arange(len(counts)), surplus, deficit
        leaf_matches = []
        while frontier.size:
            at_leaf = self._low_child[frontier[1]] == 0
            leaf_matches.append(frontier[:2, at_leaf])
            query_ids, nodes, surplus_budget, deficit_budget = frontier[:, ~at_leaf]
            excess = counts[query_ids, self._letter[nodes]] - self._limit[nodes]
            left_child = self._low_child[nodes]
            left_states = [
                query_ids,
                left_child,
                surplus_budget - excess.clip(min=0),
                deficit_budget,
            ]
            right_states = [
                query_ids,
                left_child + 1,
                surplus_budget,
                deficit_budget - (1 - excess).clip(min=0),
            ]
            frontier = np.hstack([left_states, right_states])
            frontier = frontier[:, (frontier[2] >= 0) & (frontier[3] >= 0)]
        return tuple(np.hstack(leaf_matches))

    def leaves_near(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (word, leaf) index pairs where the leaf may contain a word at edit distance 1."""
        length = words.shape[1]
        return self.leaves_within(
            self.count_letters(words),
            int(length >= self.length),
            int(length <= self.length),
        )


class AnagramClasses:
    """Equal-length words grouped by letter count vector. The search uses one representative word per class."""

    def __init__(self, words: np.ndarray) -> None:
        anagram_keys = (
            np.sort(words, axis=1).view(f"V{words.itemsize * words.shape[1]}").ravel()
        )
        self.words = words
        self._order = np.argsort(anagram_keys, kind="stable")
        _, self._first, self.sizes = np.unique(
            anagram_keys[self._order], return_index=True, return_counts=True
        )
        self.examples = words[self._order[self._first]]

    def members(self, class_ids: np.ndarray) -> np.ndarray:
        """Return the word indices of the given classes, concatenated in the given order."""
        return self._order[spans(self._first[class_ids], self.sizes[class_ids])]


class WordIndex:
    """An index of equal-length words. Query words may differ from that length by at most one."""

    def __init__(self, words: np.ndarray) -> None:
        self._classes = AnagramClasses(words)
        self._tree = LetterTree(self._classes.examples, LEAF_VECTORS)
        self._counts = self._tree.count_letters(self._classes.examples)

    def near_pairs(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query word, indexed word) index pairs at an edit distance of exactly 1, in bounded batches."""
        queries = AnagramClasses(words)
        indexed = self._classes
        max_length = max(words.shape[1], self._tree.length)
        for start in range(0, len(queries.examples), _QUERIES_PER_BATCH):
            for query_classes, indexed_classes in self._near_classes(
                queries.examples[start : start + _QUERIES_PER_BATCH], max_length
            ):
                query_classes = query_classes + start
                for batch in _slice_by_budget(
                    queries.sizes[query_classes], _LETTERS_PER_BATCH
                ):
                    query_ids = queries.members(query_classes[batch])
                    class_ids = np.repeat(
                        indexed_classes[batch], queries.sizes[query_classes[batch]]
                    )
                    for chunk in _slice_by_budget(
                        indexed.sizes[class_ids] * max_length, _LETTERS_PER_BATCH
                    ):
                        left_ids = np.repeat(
                            query_ids[chunk], indexed.sizes[class_ids[chunk]]
                        )
                        right_ids = indexed.members(class_ids[chunk])
                        is_match = is_one_edit_apart(
                            words.take(left_ids, axis=0),
                            indexed.words.take(right_ids, axis=0),
                        )
                        yield left_ids[is_match], right_ids[is_match]

    def _near_classes(
        self, representatives: np.ndarray, max_length: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate (query, indexed) class pairs that share all but one letter of the longer word."""
        tree = self._tree
        counts = self._tree.count_letters(representatives)
        query_ids, leaves = tree.leaves_near(representatives)
        for batch in _slice_by_budget(
            tree.size[leaves] * len(tree.alphabet), _LETTERS_PER_BATCH
        ):
            sizes = tree.size[leaves[batch]]
            query_classes = np.repeat(query_ids[batch], sizes)
            indexed_classes = tree.members[spans(tree.first[leaves[batch]], sizes)]
            n_shared = np.einsum(
                "ij->i",
                np.minimum(
                    counts.take(query_classes, axis=0),
                    self._counts.take(indexed_classes, axis=0),
                ),
            )
            yield query_classes[n_shared == max_length - 1], indexed_classes[
                n_shared == max_length - 1
            ]


def is_one_edit_apart(left_words: np.ndarray, right_words: np.ndarray) -> np.ndarray:
    """Check row by row whether the edit distance is exactly 1. Word lengths must differ by at most one."""
    shorter, longer = sorted(
        (left_words, right_words), key=lambda words: words.shape[1]
    )
    if shorter.shape == longer.shape:
        return np.count_nonzero(shorter != longer, axis=1) == 1
    in_common_prefix = np.logical_and.accumulate(shorter == longer[:, :-1], axis=1)
    return (in_common_prefix | (shorter == longer[:, 1:])).all(axis=1)


def _slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Return consecutive slices whose total cost exceeds the budget by at most one item."""
    starts = np.flatnonzero(np.diff(np.cumsum(costs) // budget, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], None])
