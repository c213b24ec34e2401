"""Collocation extraction with n-gram counts from prefix-free parsing (Boucher et al. 2019).

Texts are split by content-defined chunking: a chunk ends wherever the hash of a sliding word window is a multiple
of a modulus, and the next chunk starts with that window. A repeated passage yields the same chunks regardless of
its position, so the corpus deduplicates to a dictionary of distinct chunks and their frequencies.

The window is one word shorter than the longest phrase, so a phrase that starts before a chunk's trailing window
fits entirely in that chunk. It is counted only there, weighted by the chunk's frequency.

Most phrases are rare, and one row per phrase would far exceed the corpus size. Tasks therefore pre-aggregate counts
and shuffle lists of phrases. Phrases are bucketed by hash, and the bucket count scales with the corpus to keep
bucket size stable. Common words are abbreviated for both shuffles, and only frequent phrases are expanded again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from math import ceil
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_min,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from swipewatch.functions.draws import SEED
from swipewatch.llm.abbreviations import (
    NO_ABBREVIATIONS,
    Abbreviations,
    add_word_separators,
)
from swipewatch.llm.batches import MAX_TASKS, map_bytes, iter_slices, to_utf8_bytes
from swipewatch.llm.language import UNDETERMINED
from swipewatch.llm.words import (
    TokenizedTexts,
    split_into_lists,
    extend_hashes,
    join_runs,
)
from swipewatch.operators.skew import Groups, salted_left_join
from swipewatch.sources.scratch import materialize_with_metrics

# Phrase boundary characters. Within a chunk, each is normalised to a standalone "." token.
SEPARATORS = ".,;:!?\n\v\f\r"
_BOUNDARY_TOKEN = "."
_NORMALISATION_TABLE = bytes.maketrans(
    (ascii_uppercase + SEPARATORS).encode(),
    (ascii_lowercase + _BOUNDARY_TOKEN * len(SEPARATORS)).encode(),
)
# Target bucket size in bytes of input text, counting the text once per phrase length.
BUCKET_BYTES = 16 << 20
_MIN_BUCKET_BYTES = 1 << 20
_COUNTED_BYTES = 4 << 20
# Approximate maximum number of phrases ranked per task.
RANKED_ROWS = 500_000
# Approximate size of the sample used to choose abbreviations. Only applies to corpora several times larger.
SAMPLE_BYTES = 16 << 20
# Limits on the number and size of abbreviated words, which bound the data collected and shipped to tasks.
MAX_ABBREVIATED, MAX_WORD_BYTES = 120_000, 32


def build_abbreviations(documents: DataFrame, text_bytes: int) -> Abbreviations:
    """Build abbreviations for the most frequent words in a sample of ``documents``.

    ``text_bytes`` is the total size of the texts. The choice of abbreviations does not affect phrase counts.
    """
    if text_bytes < 4 * SAMPLE_BYTES:
        return NO_ABBREVIATIONS

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in map(_split, iter_slices(batch["text"], _COUNTED_BYTES)):
                yield pa.record_batch(
                    {"word": words.vocabulary, "count": np.bincount(words.numbers)}
                )

    sample = documents.select(to_utf8_bytes("text").alias("text")).sample(
        SAMPLE_BYTES / text_bytes, SEED
    )
    counts = (
        sample.mapInArrow(count_words, "word string, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("n"))
    )
    eligible = counts.where(
        (col("word") != _BOUNDARY_TOKEN) & (octet_length("word") <= MAX_WORD_BYTES)
    )
    return Abbreviations.of(
        word
        for word, _ in eligible.orderBy(desc("n"), "word")
        .limit(MAX_ABBREVIATED)
        .collect()
    )


def build_chunk_dictionary(
    documents: DataFrame,
    overlap: int,
    chunk_words: int = 64,
    abbreviations: Abbreviations = NO_ABBREVIATIONS,
) -> DataFrame:
    """Chunk ``documents`` (text, lang) and return each distinct ``lang`` and ``chunk`` with its ``frequency``.

    Chunks contain about ``chunk_words`` words, and consecutive chunks share ``overlap`` words.
    """
    chunks = map_bytes(
        to_utf8_bytes("text"),
        "array<string>",
        lambda texts: split_into_chunks(texts, overlap, chunk_words, abbreviations),
    )
    lang = coalesce(col("lang").cast("string"), lit(UNDETERMINED))
    chunked = documents.select(lang.alias("lang"), explode(chunks).alias("chunk"))
    return chunked.groupBy("lang", "chunk").agg(count("*").alias("frequency"))


def split_into_chunks(
    texts: Sequence[bytes],
    overlap: int,
    chunk_words: int,
    abbreviations: Abbreviations = NO_ABBREVIATIONS,
) -> pa.ListArray:
    """Split each text into overlapping, content-defined chunks.

    Each text is padded with a window of boundary tokens, which hashes to 0 and so terminates the last chunk.
    """
    words = _split(texts, ending=b" ." * overlap)
    word_hashes = words.hashes() * ~_is_boundary_token(words)
    n_windows = len(words.owners) - overlap + 1
    window_hashes = np.zeros(n_windows, np.uint64)
    for offset in range(overlap):
        window_hashes = extend_hashes(
            window_hashes, word_hashes[offset : offset + n_windows]
        )
    text_ids = words.owners[:n_windows]
    is_split_point = (window_hashes % np.uint64(chunk_words) == 0) | (
        np.diff(text_ids, prepend=-1) > 0
    )
    split_points = np.flatnonzero(
        is_split_point & (text_ids == words.owners[overlap - 1 :])
    )
    is_same_text = np.diff(text_ids[split_points]) == 0
    starts = split_points[:-1][is_same_text]
    sizes = np.diff(split_points)[is_same_text] + overlap
    abbreviated = replace(words, vocabulary=abbreviations.shorten(words.vocabulary))
    return split_into_lists(
        abbreviated.phrases(starts, sizes),
        np.bincount(text_ids[starts], minlength=len(texts)),
    )


def count_phrases(
    documents: DataFrame, max_words: int = 3, min_count: int = 10, chunk_words: int = 64
) -> DataFrame:
    """Count the phrases of up to ``max_words`` words that occur at least ``min_count`` times.

    Returns ``lang``, ``phrase`` and the exact ``count``. The empty phrase holds the language's total word count.
    See :func:`find_collocations` for the tokenization rules.
    """
    if max_words < 2 or chunk_words < 1:
        raise ValueError(
            f"phrases need two words and chunks one, got {max_words} and {chunk_words}"
        )
    overlap = max_words - 1
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    text_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_bytes = max_words * text_bytes
    abbreviations = build_abbreviations(documents, text_bytes)
    n_buckets = max(
        ceil(n_bytes / BUCKET_BYTES),
        min(parallelism, ceil(n_bytes / _MIN_BUCKET_BYTES)),
    )

    def count_chunk_phrases(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunks in iter_slices(batch["chunk"].cast(pa.binary()), _COUNTED_BYTES):
                yield from _count_slice_phrases(
                    TokenizedTexts.split(chunks),
                    batch.slice(0, len(chunks)),
                    max_words,
                    n_buckets,
                )
                batch = batch.slice(len(chunks))

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        frequent = _sum_bucket_counts(bucket, min_count)
        phrases = abbreviations.spell_out(frequent["phrase"].combine_chunks())
        return pa.table(
            {"lang": frequent["lang"], "phrase": phrases, "count": frequent["count"]}
        )

    partial_counts = build_chunk_dictionary(
        documents, overlap, chunk_words, abbreviations
    ).mapInArrow(
        count_chunk_phrases, "bucket int, lang string, count long, phrases string"
    )
    buckets = partial_counts.repartitionById(
        min(n_buckets, MAX_TASKS), "bucket"
    ).groupBy("bucket")
    return buckets.applyInArrow(
        aggregate_bucket, "lang string, phrase string, count long"
    )


def find_collocations(
    documents: DataFrame,
    top: int = 2_000,
    max_words: int = 3,
    min_count: int = 10,
    nested_percent: int = 50,
    chunk_words: int = 64,
) -> DataFrame:
    """Return the ``top`` collocations per language in ``documents`` (text, lang).

    Output columns are lang, rank, phrase, a, l, r, n and score. Texts are lower-cased (A-Z only), split into
    segments on ``SEPARATORS``, and tokenized on spaces and tabs. ``n`` is the language's total word count.

    A candidate has 2 to ``max_words`` words and a count ``a`` of at least ``min_count``. Occurrences are counted
    within segments and may overlap. Each split into left and right parts with counts ``l`` and ``r`` scores exactly
    ``floor(1000000 * a * a / (l * r))``; the lowest score is used, with ties going to the first split. A candidate
    is dropped if a longer candidate contains it and has at least ``nested_percent`` percent of its count. The rest
    are ranked by score descending, count descending, then byte order.

    Null text is treated as empty and a null language as ``und``. Texts are never truncated, duplicate rows are
    all counted, and languages without candidates produce no rows.
    """
    phrase_counts = count_phrases(documents, max_words, min_count, chunk_words)
    counts, (n_phrases,) = materialize_with_metrics(phrase_counts, count("*"))
    words = split("phrase", " ")
    join_keys = ["lang", "phrase"]
    candidates = counts.where(size(words) > 1).select(
        *join_keys, words.alias("words"), col("count").alias("a")
    )

    scored = _find_weakest_splits(candidates, counts).join(
        _max_extension_counts(candidates, max_words), join_keys, "left"
    )
    scored = scored.where(
        col("extended").isNull() | (100 * col("extended") < nested_percent * col("a"))
    )
    totals = counts.where(col("phrase") == "").select("lang", col("count").alias("n"))
    top_phrases = _top_k_per_language(scored, top, n_phrases).join(totals, "lang")
    return top_phrases.select(
        "lang", col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def _find_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Find the lowest-scoring split of each candidate.

    Every part is at least as frequent as its candidate, so it is always present in ``counts``. The join is salted
    because common words appear in many candidates and skew the key.
    """
    n_words = size("words")
    split_index = col("cut")
    is_left = col("is_left")
    part = when(is_left, F.slice("words", 1, split_index)).otherwise(
        F.slice("words", split_index + 1, n_words)
    )
    parts = (
        candidates.withColumn("cut", explode(sequence(lit(1), n_words - 1)))
        .withColumn("is_left", explode(lit([True, False])))
        .select(
            "lang",
            "phrase",
            "a",
            split_index,
            is_left,
            array_join(part, " ").alias("part"),
        )
    )
    part_counts = salted_left_join(
        parts,
        counts.toDF("lang", "part", "count"),
        Groups.of(parts, "lang", "part", identity=["phrase"]),
    )
    ordered_counts = sort_array(collect_list(struct("cut", "is_left", "count")))[
        "count"
    ]

    def score_split(index: Column) -> Column:
        right_count = get("parts", 2 * index)
        left_count = get("parts", 2 * index + 1)
        a, left_decimal, right_decimal = (
            value.cast("decimal(19, 0)")
            for value in (col("a"), left_count, right_count)
        )
        score = call_function("div", a * a * 1_000_000, left_decimal * right_decimal)
        return struct(
            score.alias("score"),
            index.alias("cut"),
            left_count.alias("l"),
            right_count.alias("r"),
        )

    weakest_split = array_min(
        transform(sequence(lit(0), shiftright(size("parts"), 1) - 1), score_split)
    )
    counts_by_phrase = part_counts.groupBy("lang", "phrase", "a").agg(
        ordered_counts.alias("parts")
    )
    return counts_by_phrase.withColumn("weakest", weakest_split).select(
        "lang", "phrase", "a", "weakest.*"
    )


def _max_extension_counts(candidates: DataFrame, max_words: int) -> DataFrame:
    """For each nested phrase, return the highest count of any longer candidate containing it as ``extended``."""
    n_words = size("words")
    subphrases = [
        when(
            (n_words > length) & (n_words >= offset + length),
            array_join(F.slice("words", offset + 1, length), " "),
        )
        for length in range(2, max_words + 1)
        for offset in range(max_words - length + 1)
    ]
    nested = candidates.select(
        "lang", explode(array_compact(array(*subphrases))).alias("phrase"), "a"
    )
    return nested.groupBy("lang", "phrase").agg(F.max("a").alias("extended"))


def _top_k_per_language(scored: DataFrame, top: int, n_rows: int) -> DataFrame:
    """Return the ``top`` phrases per language.

    Inputs too large for one task are ranked in hash shards, then the top rows of each shard are ranked again.
    """
    while True:
        n_shards = max(1, ceil(n_rows / max(RANKED_ROWS, 4 * top)))
        shard_window = Window.partitionBy(
            "lang", pmod(xxhash64("phrase"), lit(n_shards))
        )
        rank = row_number().over(
            shard_window.orderBy(desc("score"), desc("a"), "phrase")
        )
        scored = scored.withColumn("rank", rank).where(col("rank") <= top)
        n_rows = n_shards * top
        if n_shards == 1:
            return scored


def _split(texts: Sequence[bytes], ending: bytes = b"") -> TokenizedTexts:
    return TokenizedTexts.split(
        [
            text.translate(_NORMALISATION_TABLE).replace(b".", b" . ") + ending
            for text in texts
        ]
    )


def _is_boundary_token(words: TokenizedTexts) -> np.ndarray:
    return words.numbers == words.vocabulary.index(_BOUNDARY_TOKEN).as_py()


def _count_slice_phrases(
    words: TokenizedTexts, chunks: pa.RecordBatch, max_words: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Count phrases weighted by chunk frequency, yielding newline-delimited lists by bucket, language and count."""
    languages = chunks["lang"].dictionary_encode()
    word_hashes = words.hashes()
    is_boundary = _is_boundary_token(words)
    lang_ids = languages.indices.to_numpy().astype(np.int64)[words.owners]
    weights = chunks["frequency"].to_numpy()[words.owners]
    # Phrases that start in the trailing overlap are counted in the next chunk.
    starts = np.flatnonzero(
        words.owners[: 1 - max_words] == words.owners[max_words - 1 :]
    )
    phrase_ids, delimited_words = lang_ids[starts], replace(
        words, vocabulary=add_word_separators(words.vocabulary)
    )
    for length in range(1, max_words + 1):
        can_extend = ~is_boundary[starts + length - 1]
        starts = starts[can_extend]
        if not len(starts):
            return
        phrase_keys = (
            phrase_ids[can_extend] * len(words.vocabulary)
            + words.numbers[starts + length - 1]
        )
        phrase_ids = (
            pa.array(phrase_keys)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
        phrase_starts, counts, phrase_hashes = (
            np.zeros(phrase_ids.max() + 1, dtype)
            for dtype in (np.int64, np.int64, np.uint64)
        )
        phrase_starts[phrase_ids] = starts
        np.add.at(counts, phrase_ids, weights[starts])
        for offset in range(length):
            phrase_hashes = extend_hashes(
                phrase_hashes, word_hashes[phrase_starts + offset]
            )
        buckets = (phrase_hashes % np.uint64(n_buckets)).astype(np.int32)

        group_keys = (
            counts * len(languages.dictionary) + lang_ids[phrase_starts]
        ) * n_buckets + buckets
        order = np.argsort(group_keys)
        group_starts = np.flatnonzero(np.diff(group_keys[order], prepend=-1))
        phrases = delimited_words.phrases(
            phrase_starts[order], np.full(len(order), length), ""
        )
        first_ids = order[group_starts]
        phrase_lists = join_runs(
            phrases, np.diff(group_starts, append=len(order)), "\n"
        )
        yield _build_phrase_batch(
            buckets[first_ids],
            languages.dictionary.take(lang_ids[phrase_starts[first_ids]]),
            counts[first_ids],
            phrase_lists,
        )
        if length == 1:
            totals = np.zeros(len(languages.dictionary), np.int64)
            np.add.at(totals, lang_ids[phrase_starts], counts)
            yield _build_phrase_batch(
                np.zeros(len(totals), np.int32),
                languages.dictionary,
                totals,
                pa.repeat("", len(totals)),
            )


def _build_phrase_batch(
    buckets: np.ndarray, languages: pa.Array, counts: np.ndarray, phrases: pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {"bucket": buckets, "lang": languages, "count": counts, "phrases": phrases}
    )


def _sum_bucket_counts(partial_counts: pa.Table, min_count: int) -> pa.Table:
    phrases = pc.split_pattern(partial_counts["phrases"].combine_chunks(), "\n")
    rows = partial_counts.select(["lang", "count"]).take(
        pc.list_parent_indices(phrases)
    )
    groups = rows.append_column("phrase", phrases.flatten()).group_by(
        ["lang", "phrase"], use_threads=False
    )
    totals = groups.aggregate([("count", "sum")]).rename_columns({"count_sum": "count"})
    return totals.filter(pc.greater_equal(totals["count"], min_count))
