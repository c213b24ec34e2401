"""Vectorized byte-pair encoding (BPE) merges, and the lookahead needed to finalize a token."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

ID_DTYPE = np.dtype("<u4")
_GAP = 2**31 - 1
_NO_MERGE_RANK = 2**32 - 1


def bytes_to_unicode() -> list[str]:
    """Return the character for each byte in a byte-level vocabulary. Printable non-space bytes map to themselves."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
    ]
    return [
        chr(256 + remapped_bytes.index(byte)) if byte in remapped_bytes else chr(byte)
        for byte in range(256)
    ]


def concatenate(values: pa.BinaryArray) -> bytes:
    """Concatenate all values into one byte string. The array must not contain nulls."""
    _, offsets, data = values.buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [values.offset, values.offset + len(values)]
    ].tolist()
    return data[start:end].to_pybytes()


def compute_lookahead_bytes(merges: Sequence[tuple[str, str]]) -> int:
    """Return an upper bound on how many bytes past a token's end can still change that token.

    Consider applying the merges in order to a prefix of a word and to the whole word. The tokens agree up to a
    boundary, initially the end of the prefix. The boundary moves only when a merge ``(left, right)`` crosses it in
    one of the two runs, and then by the length of ``left``. The next such merge comes later in the list, and its
    right part is built from that ``left``. The longest such chain bounds how far the boundary can shift
    (see Berglund and van der Merwe 2023).

    This requires every token to be produced by a single merge, before it is used. Other lists raise ``ValueError``.
    """
    rank_by_token = {left + right: rank for rank, (left, right) in enumerate(merges)}
    if len(rank_by_token) < len(merges):
        raise ValueError("two merges make the same token")
    max_shift_by_token: dict[str, int] = {}
    for rank, (left, right) in enumerate(merges):
        if max(rank_by_token.get(left, -1), rank_by_token.get(right, -1)) > rank:
            raise ValueError(
                f"the merge of {left!r} and {right!r} comes before one of its parts is made"
            )
        shift = max_shift_by_token.get(right, 0)
        while right in rank_by_token:
            right = merges[rank_by_token[right]][0]
            shift = max(shift, max_shift_by_token.get(right, 0))
        max_shift_by_token[left] = max(
            max_shift_by_token.get(left, 0), shift + len(left)
        )
    # Add one because the last byte read may turn out to end its word, which maps it to a different symbol.
    return max(max_shift_by_token.values(), default=0) + 1


class MergeList:
    """BPE merge rules for a byte-level vocabulary that marks the last byte of each word with ``suffix``."""

    def __init__(
        self, ids: Mapping[str, int], merges: Sequence[tuple[str, str]], suffix: str
    ) -> None:
        self.lookahead = compute_lookahead_bytes(merges)
        self._byte_ids = np.array(
            [[ids[byte + end] for byte in bytes_to_unicode()] for end in ("", suffix)]
        )
        self._pairs = pd.Index(
            [ids[left] << 32 | ids[right] for left, right in merges], dtype=np.int64
        )
        self._made = np.array([ids[left + right] for left, right in merges])
        self._inner_sizes = np.zeros(max(ids.values()) + 1, np.int32)
        self._inner_sizes[list(ids.values())] = [len(token) for token in ids]
        self._margin = self.lookahead + int(self._inner_sizes.max())

    def whole(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Encode complete, non-empty words as packed token ids."""
        sizes = pc.binary_length(words).to_numpy()
        # Bucket words by length, since every word in a batch takes as many passes as the longest one.
        length_buckets = np.ceil(2 * np.log2(sizes.clip(min=8)))
        packed = [pa.array([], pa.binary())]
        for bucket in np.unique(length_buckets):
            in_bucket = length_buckets == bucket
            data = np.frombuffer(concatenate(words.filter(in_bucket)), np.uint8)
            ends = np.cumsum(sizes[in_bucket])
            symbols = self._byte_ids[0].take(data)
            symbols[ends - 1] = self._byte_ids[1].take(data[ends - 1])
            merged = self._merge(np.insert(symbols, np.append(0, ends), _GAP))
            offsets = ID_DTYPE.itemsize * (
                np.flatnonzero(merged == _GAP) - np.arange(len(ends) + 1)
            )
            buffers = [
                None,
                pa.py_buffer(offsets.astype(np.int32)),
                pa.py_buffer(merged[merged != _GAP].astype(ID_DTYPE)),
            ]
            packed.append(pa.Array.from_buffers(pa.binary(), len(ends), buffers))
        return pa.concat_arrays(packed).take(
            np.argsort(np.argsort(length_buckets, kind="stable"))
        )

    def stable(self, prefix: bytes) -> tuple[bytes, bytes]:
        """Return the leading packed token ids shared by all words with this prefix, and the remaining bytes.

        Merges are applied in windows of about 16 times the lookahead. About one lookahead is left unencoded.
        """
        packed, offset = [], 0
        while len(prefix) - offset > self._margin:
            data = np.frombuffer(prefix[offset : offset + 16 * self._margin], np.uint8)
            merged = self._merge(
                np.pad(self._byte_ids[0, data], 1, constant_values=_GAP)
            )[1:-1]
            ends = np.cumsum(self._inner_sizes[merged])
            n_stable = np.searchsorted(ends, len(data) - self.lookahead, side="right")
            packed.append(merged[:n_stable].astype(ID_DTYPE).tobytes())
            offset += int(ends[n_stable - 1])
        return b"".join(packed), prefix[offset:]

    def _merge(self, symbols: np.ndarray) -> np.ndarray:
        """Apply each word's lowest-rank merge until none is left. Words must be surrounded by ``_GAP`` separators."""
        ranks = self._rank(symbols, np.roll(symbols, -1))
        while True:
            separators = np.flatnonzero(symbols == _GAP)
            min_ranks = np.minimum.reduceat(ranks, separators).clip(
                max=_NO_MERGE_RANK - 1
            )
            positions = np.flatnonzero(
                ranks == np.repeat(min_ranks, np.diff(separators, append=len(symbols)))
            )
            if not len(positions):
                return symbols
            # In a run of identical symbols, merge non-overlapping pairs from left to right.
            run_start = np.maximum.accumulate(
                np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
            )
            positions = positions[(positions - run_start) % 2 == 0]
            symbols[positions] = self._made[ranks[positions]]
            symbols = np.delete(symbols, positions + 1)
            ranks = np.delete(ranks, positions + 1)
            positions -= np.arange(len(positions))
            changed = np.concatenate([positions - 1, positions])
            ranks[changed] = self._rank(symbols[changed], symbols[changed + 1])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank. The -1 for a missing pair wraps around to ``_NO_MERGE_RANK``."""
        return self._pairs.get_indexer(left << 32 | right).astype(np.uint32)
