"""Pack documents into training sequences with online Sum-of-Squares bin packing (Csirik et al. 2006).

A histogram tracks the number of open sequences at each fill level. Each document goes to the level that minimizes
the sum of squared counts, which keeps gaps of every size available for later documents.

Pieces are hash-partitioned into shards, and each shard is packed in hash order. The single shuffle therefore
also mixes the sources, and the result is independent of input partitioning and task retries.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import count, groupby, islice
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, substring, when
from pyspark.sql.pandas.types import from_arrow_schema

from swipewatch.functions.draws import SEED, random_long
from swipewatch.llm.batches import MAX_TASKS
from swipewatch.llm.bpe import repack_token_ids, token_count
from swipewatch.llm.merges import ID_DTYPE

_PIECES_PER_BATCH = 512
_INT_COLUMNS = ("doc_id", "start", "doc_tokens", "length", "sequence_id", "offset")
_PACKED_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INT_COLUMNS), ("ids", pa.binary())]
)


class Piece(NamedTuple):
    """A contiguous slice of one document's binary-encoded token ids."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_DTYPE.itemsize

    def cut(self, length: int) -> tuple[Piece, Piece]:
        n_bytes = length * ID_DTYPE.itemsize
        return self._replace(ids=self.ids[:n_bytes]), self._replace(
            start=self.start + length, ids=self.ids[n_bytes:]
        )


def choose_fill_level(counts: np.ndarray, length: int) -> int:
    """Return the fill level of the sequence to add a piece to, or 0 to open a new one. Ties go to the fullest.

    ``counts[level]`` is the number of open sequences. The first and last levels (empty and full) are not counted.
    """
    max_level = len(counts) - 1 - length
    # For a level with n sequences, removing one changes the sum of squares by 1 - 2n, and adding one by 2n + 1.
    remove_cost = np.where(
        counts[: max_level + 1] > 0, 1 - 2 * counts[: max_level + 1], np.inf
    )
    add_cost = 2 * counts[length:] + 1
    remove_cost[0] = add_cost[max_level] = 0
    return max_level - int((remove_cost + add_cost)[::-1].argmin())


def pack_pieces(
    pieces: Iterable[Piece], capacity: int, max_padding: float
) -> Iterator[list[Piece]]:
    """Pack pieces in input order, yielding each sequence once it is full or the input is exhausted."""
    counts = np.zeros(capacity + 1, np.int32)
    open_by_level = defaultdict(list)
    n_tokens = 0
    for piece in pieces:
        n_tokens += piece.length
        level, sequence = choose_fill_level(counts, piece.length), []
        if level:
            counts[level] -= 1
            sequence = open_by_level[level].pop()
        sequence.append(piece)
        level += piece.length
        if level == capacity:
            yield sequence
        else:
            counts[level] += 1
            open_by_level[level].append(sequence)
    unfilled = deque(
        sequence for level in sorted(open_by_level) for sequence in open_by_level[level]
    )
    yield from _reduce_padding(unfilled, capacity, max_padding * n_tokens)


def _reduce_padding(
    unfilled: deque[list[Piece]], capacity: int, padding_budget: float
) -> Iterator[list[Piece]]:
    """Redistribute the emptiest sequence while padding is over budget, largest gaps first to minimize splits."""

    def free_capacity(sequence: list[Piece]) -> int:
        return capacity - sum(piece.length for piece in sequence)

    padding = sum(map(free_capacity, unfilled))
    while padding > padding_budget and padding >= capacity:
        pending = unfilled.popleft()
        padding = padding - capacity
        while pending:
            piece, available = pending.pop(), free_capacity(unfilled[0])
            if piece.length > available:
                piece, remainder = piece.cut(available)
                pending.append(remainder)
            unfilled[0].append(piece)
            if piece.length == available:
                yield unfilled.popleft()
    yield from unfilled


def pack_sequences(
    encoded: DataFrame,
    capacity: int = 2_048,
    max_padding: float = 0.005,
    shard_tokens: int = 8 << 20,
    seed: int = SEED,
    id_type: np.dtype = ID_DTYPE,
    n_tokens: int | None = None,
) -> DataFrame:
    """Pack ``encoded`` (doc_id, ``ids`` encoded as ``id_type``) into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` within the document, ``doc_tokens``, ``length``,
    ``sequence_id``, ``offset`` within the sequence (contiguous from 0) and ``ids``. Every token belongs to exactly
    one piece. Sequence ids are unique but not consecutive. Token ids keep their input width through the shuffle
    and are returned as 32-bit values.

    A document longer than ``capacity`` is split into full sequences and a remainder. Other documents stay whole
    unless a shard of about ``shard_tokens`` ends with more than ``max_padding`` pad tokens per real token, in which
    case just enough of its emptiest sequences are split to fill the others. Null or empty ids produce no pieces.
    Duplicate rows and rows with a null ``doc_id`` are packed normally. Pass an estimate of the total token count
    as ``n_tokens`` to avoid an extra scan of the ids.
    """
    if capacity < 1:
        raise ValueError(f"a window must hold a token, got {capacity}")
    if n_tokens is None:
        n_tokens = encoded.agg(F.sum(token_count("ids", id_type))).first()[0] or 0
    n_shards = max(1, ceil(n_tokens / shard_tokens))
    start = col("start")
    doc_tokens = col("doc_tokens")
    bytes_per_id = id_type.itemsize
    starts = when(doc_tokens > 0, F.sequence(lit(0), doc_tokens - 1, lit(capacity)))
    pieces = (
        encoded.select(
            col("doc_id").cast("long"),
            "ids",
            token_count("ids", id_type).alias("doc_tokens"),
        )
        .withColumn("start", explode(starts))
        .withColumn(
            "ids",
            substring(
                "ids", (start * bytes_per_id + 1).cast("int"), capacity * bytes_per_id
            ),
        )
        .withColumn("draw", random_long(seed, "packing", "doc_id", start, "ids"))
        .withColumn("shard", pmod("draw", lit(n_shards)).cast("int"))
    )

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(_read_rows(batches), key=lambda row: row[0]):
            shard_pieces = (
                Piece(*metadata, repack_token_ids(ids, id_type, ID_DTYPE))
                for _, *metadata, ids in rows
            )
            sequences = pack_pieces(shard_pieces, capacity, max_padding)
            packed_rows = _windows_to_rows(zip(count(shard, n_shards), sequences))
            while batch_rows := list(islice(packed_rows, _PIECES_PER_BATCH)):
                yield pa.record_batch(list(zip(*batch_rows)), schema=_PACKED_SCHEMA)

    partitioned = pieces.repartitionById(min(n_shards, MAX_TASKS), "shard")
    ordered = partitioned.sortWithinPartitions(
        "shard", "draw", "doc_id", start, doc_tokens
    )
    return ordered.select("shard", *Piece._fields).mapInArrow(
        pack_shards, from_arrow_schema(_PACKED_SCHEMA)
    )


def _read_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for offset in range(0, len(batch), _PIECES_PER_BATCH):
            yield from zip(*batch.slice(offset, _PIECES_PER_BATCH).to_pydict().values())


def _windows_to_rows(sequences: Iterable[tuple[int, list[Piece]]]) -> Iterator[tuple]:
    for sequence_id, sequence in sequences:
        offset = 0
        for piece in sequence:
            yield piece.doc_id, piece.start, piece.doc_tokens, piece.length, sequence_id, offset, piece.ids
            offset += piece.length
