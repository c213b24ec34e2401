"""NumPy helpers for MinHash: shingle sets, signatures and in-memory posting lists."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from swipewatch.llm.words import TokenizedTexts, extend_hashes

_LISTS_PER_BATCH = 32


def build_shingle_sets(texts: Sequence[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. A text shorter than a shingle counts as one."""
    words = TokenizedTexts.split([text.lower() for text in texts])
    word_counts = np.bincount(words.owners, minlength=len(texts))
    word_hashes = words.hashes()
    ngram_hashes = [word_hashes]
    for length in range(1, shingle_words):
        ngram_hashes.append(extend_hashes(ngram_hashes[-1][:-1], word_hashes[length:]))
    shingle_sets = []
    for start, n_words in zip(
        (np.cumsum(word_counts) - word_counts).tolist(), word_counts.tolist()
    ):
        width = max(1, min(n_words, shingle_words))
        shingles = np.sort(ngram_hashes[width - 1][start : start + n_words - width + 1])
        shingle_sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return shingle_sets


def set_digest(shingles: np.ndarray) -> bytes | None:
    """Return a 128-bit digest of a shingle set, or None if the set is empty."""
    return xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None


def compute_minhashes(
    shingle_sets: Sequence[np.ndarray], n_hashes: int, seed: int
) -> np.ndarray:
    """Return one signature row per set: its minimum shingle under each of ``n_hashes`` 32-bit permutations."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    values = np.concatenate(shingle_sets).astype(np.uint32)
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    minhashes = np.zeros((n_hashes, len(shingle_sets)), np.uint32)
    permuted = np.empty_like(values)
    odd_factors = np.random.default_rng(seed).integers(
        2**32, size=n_hashes, dtype=np.uint32
    ) | np.uint32(1)
    if len(values):
        for hash_row, factor in zip(minhashes, odd_factors):
            hash_row[sizes > 0] = np.minimum.reduceat(
                np.multiply(values, factor, out=permuted), starts
            )
    return minhashes.T.astype(np.int32)


def match_threshold(
    similarity: float, n_hashes: int, false_negative_rate: float
) -> int:
    """Return the highest collision threshold that stays within ``false_negative_rate`` at this similarity."""
    pmf = (
        comb(n_hashes, n) * similarity**n * (1 - similarity) ** (n_hashes - n)
        for n in range(n_hashes)
    )
    threshold = sum(
        cumulative_prob <= false_negative_rate for cumulative_prob in accumulate(pmf)
    )
    if not threshold:
        raise ValueError(
            f"{n_hashes} hashes are too few to find pairs of similarity {similarity} that surely"
        )
    return threshold


class PostingLists:
    """Inverted index from each (signature position, value) key to its sorted, zero-based document indices."""

    def __init__(self, keys_by_document: pa.ListArray) -> None:
        self._size = len(keys_by_document)
        self._keys, list_ids = np.unique(
            keys_by_document.flatten().to_numpy(), return_inverse=True
        )
        self._postings = np.sort(
            list_ids * self._size + pc.list_parent_indices(keys_by_document).to_numpy()
        )

    def skip_merge(
        self, keys: np.ndarray, candidates: np.ndarray, n_excluded: int, threshold: int
    ) -> np.ndarray:
        """Return the candidates that match at least ``threshold`` of ``keys`` but none of the first ``n_excluded``.

        Candidates are looked up by binary search, so no posting list is scanned in full. A candidate is pruned
        as soon as the remaining lists cannot bring it to the threshold.
        """
        key_indices = np.searchsorted(self._keys, keys)
        list_ids = np.where(
            self._keys.take(key_indices, mode="clip") == keys, key_indices, -1
        )
        candidates = candidates[
            self._collisions(list_ids[:n_excluded], candidates) == 0
        ]
        list_ids = list_ids[n_excluded:][list_ids[n_excluded:] >= 0]
        allowed_misses = np.full(len(candidates), len(list_ids) - threshold)
        for offset in range(0, len(list_ids), _LISTS_PER_BATCH):
            candidates = candidates[allowed_misses >= 0]
            allowed_misses = allowed_misses[allowed_misses >= 0]
            batch = list_ids[offset : offset + _LISTS_PER_BATCH]
            allowed_misses -= len(batch) - self._collisions(batch, candidates)
        return candidates[allowed_misses >= 0]

    def _collisions(self, list_ids: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        probes = list_ids[:, None] * self._size + candidates
        return np.count_nonzero(
            self._postings.take(np.searchsorted(self._postings, probes), mode="clip")
            == probes,
            0,
        )
