"""Array-based tokenization of text batches, for operators that work on word n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from swipewatch.llm.batches import spans

# An odd multiplier with good bit mixing: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """The flattened tokens of a batch, each with its ``vocabulary`` index (``numbers``) and text index (``owners``)."""

    vocabulary: pa.Array
    numbers: np.ndarray
    owners: np.ndarray

    @classmethod
    def split(cls, texts: Sequence[bytes]) -> TokenizedTexts:
        """Tokenize the texts on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        is_nonempty = pc.not_equal(token_lists.flatten(), "")
        encoded = token_lists.flatten().filter(is_nonempty).dictionary_encode()
        text_indices = pc.list_parent_indices(token_lists).filter(is_nonempty)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), text_indices.to_numpy()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token that is stable across batches."""
        distinct = self.vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )[self.numbers]

    def phrases(
        self, starts: np.ndarray, lengths: np.ndarray, separator: str = " "
    ) -> pa.Array:
        """Return the tokens of each span, joined by ``separator``."""
        return join_runs(
            self.vocabulary.take(self.numbers[spans(starts, lengths)]),
            lengths,
            separator,
        )


def extend_hashes(prefix_hashes: np.ndarray, token_hashes: np.ndarray) -> np.ndarray:
    """Extend each n-gram hash by one token. The hash of an empty sequence is 0."""
    return (
        prefix_hashes ^ (prefix_hashes >> np.uint64(29))
    ) * _HASH_MULTIPLIER + token_hashes


def split_into_lists(
    values: pa.Array | np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def join_runs(strings: pa.Array, lengths: np.ndarray, separator: str) -> pa.Array:
    """Split ``strings`` into consecutive groups of the given lengths and join each with ``separator``."""
    return pc.binary_join(split_into_lists(strings, lengths), separator)
