"""Language identification with a byte-level bidirectional recurrent network.

The network is fitted on a bounded sample and serialised with the tasks, so labelling a corpus takes one scan and
no shuffle. Texts are processed in full in both directions, in batches of hundreds. The network predicts a
distribution over languages for each byte, and these are mean-pooled per document.

A single byte carries little signal, so the pooled distribution flattens as languages are added. The score is therefore
calibrated on whole sampled texts, and can be read as the probability that the prediction is correct.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from string import ascii_letters

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    regexp_like,
    sequence,
    substring,
)

from swipewatch.functions.draws import SEED, random_fraction
from swipewatch.llm.batches import map_bytes, to_utf8_bytes
from swipewatch.llm.gru import BLOCK_SIZE, LANE_MULTIPLE, PAD_ID, ByteGru, softmax
from swipewatch.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
# Training window length: the number of bytes over which the network is unrolled.
UNROLLED_BYTES = 128
STEPS_PER_LANGUAGE = 50
MIN_STEPS = 200
# A script is considered known if it exceeds this fraction of any language's sampled characters.
MIN_SCRIPT_FRACTION = 0.001

_TRAINING_LANES = 48
_MAX_LANES = 512
_LANE_BYTES = 4_096
_OUTPUTS_PER_BATCH = 16 << 20
_SLICE_BYTES = 8 << 20
_LETTER = r"\p{L}"
# A character's UTF-8 lead byte roughly identifies its script. These bytes never start a letter.
_NON_LETTER_LEAD_BYTES = bytes(set(range(0xC2)) - set(ascii_letters.encode()))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. ``network`` is None if no languages were learned.

    ``scripts`` holds the UTF-8 lead bytes of known scripts. ``sharpness`` and ``offsets`` are calibration parameters.
    """

    languages: tuple[str, ...]
    network: ByteGru | None
    scripts: bytes = b""
    sharpness: float = 1.0
    offsets: np.ndarray | float = 0.0

    def predict(self, texts: Sequence[bytes]) -> list[tuple[str, float]]:
        """Predict each text's language, scored as calibrated probability times the fraction of known-script letters."""
        results = [(UNDETERMINED, 0.0)] * len(texts)
        letter_pattern = regex.compile(_LETTER)
        valid_indices = [
            i
            for i, text in enumerate(texts)
            if letter_pattern.search(text.decode(errors="replace"))
        ]
        if valid_indices and self.languages:
            pooled = self.pool([texts[i] for i in valid_indices])
            for i, probs in zip(
                valid_indices,
                softmax(self.sharpness * _safe_log(pooled) + self.offsets),
            ):
                lead_bytes = texts[i].translate(None, _NON_LETTER_LEAD_BYTES)
                known_fraction = 1 - len(
                    lead_bytes.translate(None, self.scripts)
                ) / len(lead_bytes)
                results[i] = self.languages[probs.argmax()], round(
                    float(probs.max()) * known_fraction, 5
                )
        return results

    def pool(self, texts: Sequence[bytes]) -> np.ndarray:
        """Mean-pool the per-byte language probabilities of each text. Texts must be non-empty."""
        max_blocks = max(
            1, _OUTPUTS_PER_BATCH // (len(self.languages) * LANE_MULTIPLE * BLOCK_SIZE)
        )
        blocks_per_lane = min(
            max_blocks,
            _LANE_BYTES // BLOCK_SIZE,
            max(map(len, texts)) // BLOCK_SIZE + 1,
        )
        lanes, block_slices = _pack_into_lanes(texts, blocks_per_lane)
        sums = self.network.sum_labels(
            lanes, min(_MAX_LANES, max_blocks // blocks_per_lane * LANE_MULTIPLE)
        )
        block_sums = sums.transpose(2, 0, 1).reshape(-1, len(self.languages))
        return np.array(
            [
                block_sums[block_slices[i]].sum(axis=0, dtype=float) / len(text)
                for i, text in enumerate(texts)
            ]
        )


def has_letter(text: Column | str) -> Column:
    """Return whether the text contains a letter in any script."""
    return regexp_like(text, lit(_LETTER))


def fit_language_model(
    labelled: DataFrame,
    max_rows: int = 20_000,
    calibration_rows: int = 1_000,
    n_units: int = 16,
    n_steps: int | None = None,
    seed: int = SEED,
) -> LanguageModel:
    """Fit a language classifier on ``text`` and ``lang``, skipping rows with a null or with no letters.

    Training uses a sample of at most ``max_rows`` whole texts, balanced across languages, and at most
    ``calibration_rows`` of them are used for calibration. Spark splits each sampled text into windows and samples
    enough of them for ``n_steps``, which by default scales with the number of languages. Duplicate rows count once,
    and the result does not depend on row order.
    """
    with scratch_scope(labelled.sparkSession):
        sample = _sample_texts(labelled, max_rows, seed)
        n_windows = F.sum(ceil(octet_length("text") / UNROLLED_BYTES))
        window_counts = dict(sorted(sample.groupBy("lang").agg(n_windows).collect()))
        if not window_counts:
            return LanguageModel((), None)
        n_steps = n_steps or max(MIN_STEPS, STEPS_PER_LANGUAGE * len(window_counts))
        windows, labels = _sample_windows(
            sample, window_counts, 2 * n_steps * _TRAINING_LANES, seed
        )

        rng = np.random.default_rng(seed)
        network = ByteGru.untrained(n_units, len(window_counts), rng)
        model = LanguageModel(
            tuple(window_counts), network, _known_scripts(windows, labels)
        )
        if len(window_counts) == 1:
            return model
        network.train(_training_batches(windows, labels, rng), n_steps)
        return _calibrate(model, _limit_sample(sample, calibration_rows))


def detect_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct of the predicted ``lang`` and its ``score`` from 0 to 1. Texts are never truncated.

    Ties go to the language that sorts first. Text in a script unseen in training scores 0. The result is ``und``
    with a score of 0 if the text is null or has no letters, or if the model has no languages.
    """
    return map_bytes(
        to_utf8_bytes(text), "lang string, score double", model.predict, _SLICE_BYTES
    )


def _lookup_by_language(values: dict[str, float]) -> Column:
    return map_from_arrays(lit(list(values)), lit(list(values.values())))[col("lang")]


def _sample_texts(labelled: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Return a stratified sample of lang, text and ``place``, the text's expected random rank within its language."""
    text, lang = col("text"), col("lang")
    labelled = labelled.select(text, lang.cast("string")).where(
        lang.isNotNull() & has_letter(text)
    )
    distinct_counts = labelled.groupBy(lang).agg(approx_count_distinct(text).alias("n"))
    text_counts = dict(
        distinct_counts.orderBy(desc("n"), lang).limit(max_rows).collect()
    ) or {UNDETERMINED: 0}
    ranked = labelled.withColumn(
        "place",
        random_fraction(seed, "language sample", lang, text)
        * _lookup_by_language(text_counts),
    )
    return _limit_sample(
        materialize(
            ranked.where(col("place") <= max_rows / len(text_counts)).distinct()
        ),
        max_rows,
    )


def _limit_sample(sample: DataFrame, n_rows: int) -> DataFrame:
    cutoff = (
        sample.select("place")
        .orderBy("place")
        .limit(n_rows)
        .agg(F.max("place"))
        .first()[0]
    )
    return sample.where(col("place") <= lit(cutoff))


def _sample_windows(
    sample: DataFrame, window_counts: dict[str, int], n_windows: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample about ``n_windows`` padded windows and their labels, uniformly within each language."""
    sampling_rate = _lookup_by_language(
        {
            lang: max(n_windows / len(window_counts), _TRAINING_LANES) / count
            for lang, count in window_counts.items()
        }
    )
    start = col("start")
    random_value = random_fraction(seed, "window", "place", "start")
    sampled_windows = (
        sample.select("lang", "place", to_utf8_bytes("text").alias("text"))
        .withColumn(
            "start",
            explode(sequence(lit(1), octet_length("text"), lit(UNROLLED_BYTES))),
        )
        .where(random_value < sampling_rate)
        .select(
            random_value.alias("draw"),
            "lang",
            substring("text", start, UNROLLED_BYTES).alias("window"),
        )
    )
    table = sampled_windows.toArrow().sort_by("draw")
    windows = np.full((len(table), UNROLLED_BYTES), PAD_ID, np.int16)
    for row, window in zip(windows, table["window"].to_pylist()):
        row[: len(window)] = _encode_text(window)
    return windows, np.array(
        list(map(list(window_counts).index, table["lang"].to_pylist()))
    )


def _known_scripts(windows: np.ndarray, labels: np.ndarray) -> bytes:
    is_known = np.zeros(PAD_ID, bool)
    for label in np.unique(labels):
        counts = np.bincount(windows[labels == label].ravel(), minlength=PAD_ID)[
            :PAD_ID
        ]
        counts[list(_NON_LETTER_LEAD_BYTES)] = 0
        is_known |= counts > MIN_SCRIPT_FRACTION * counts.sum()
    latin = list(ascii_letters.encode())
    is_known[latin] = is_known[latin].any()
    return bytes(np.flatnonzero(is_known).tolist())


def _training_batches(
    windows: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows, sampling each language with equal probability.

    Half of the windows are spliced with a second one, so the network learns to handle language switches in long texts.
    """
    weights = 1 / np.bincount(labels)[labels]
    steps = np.arange(UNROLLED_BYTES)[:, None]
    cumulative_weights = np.cumsum(weights)
    while True:
        first, second = np.searchsorted(
            cumulative_weights,
            rng.random((2, _TRAINING_LANES)) * cumulative_weights[-1],
        )
        splice_at = rng.integers(1, 2 * UNROLLED_BYTES, _TRAINING_LANES)
        rows = np.where(steps < splice_at, first, second)
        positions = np.where(steps < splice_at, steps, steps - splice_at)
        yield windows[rows, positions], labels[rows]


def _calibrate(model: LanguageModel, sample: DataFrame) -> LanguageModel:
    """Fit a scale and offsets for the pooled log-probabilities by maximum likelihood, with Platt-style label smoothing.

    Calibration is skipped if the sample is missing a language, since the model would learn never to predict it.
    """
    pooled = map_bytes(
        to_utf8_bytes("text"),
        "array<double>",
        lambda texts: model.pool(texts).tolist(),
        _SLICE_BYTES,
    )
    table = (
        sample.select("place", "lang", pooled.alias("pooled"))
        .toArrow()
        .sort_by("place")
    )
    if len(table["lang"].unique()) < len(model.languages):
        return model
    log_probs = _safe_log(np.array(table["pooled"].to_pylist()))
    one_hot = np.array(table["lang"].to_pylist())[:, None] == np.array(model.languages)
    targets = (len(log_probs) * one_hot + 1 / len(model.languages)) / (
        len(log_probs) + 1
    )

    def fit_offsets(sharpness: float) -> tuple[float, float, np.ndarray]:
        offsets = -sharpness * log_probs.mean(axis=0)
        for _ in range(50):
            offsets += _safe_log(targets.sum(axis=0)) - _safe_log(
                softmax(sharpness * log_probs + offsets).sum(axis=0)
            )
        return (
            (targets * _safe_log(softmax(sharpness * log_probs + offsets))).sum(),
            sharpness,
            offsets,
        )

    _, sharpness, offsets = max(map(fit_offsets, np.geomspace(1, 256, 25).tolist()))
    return replace(model, sharpness=sharpness, offsets=offsets)


def _pack_into_lanes(
    texts: Sequence[bytes], blocks_per_lane: int
) -> tuple[np.ndarray, dict[int, slice]]:
    """Bin-pack texts into lanes. Return the lanes and each text's slice of blocks, indexed in lane-major order.

    A text that spans several lanes starts on a lane boundary, so its split points do not depend on other texts.
    Remaining space in a lane is filled with the longest texts that fit. Padding separates consecutive texts.
    """
    pending = sorted((len(text) // BLOCK_SIZE + 1, i) for i, text in enumerate(texts))
    block_slices = {}
    used_blocks = 0
    while n_candidates := len(pending):
        while n_candidates:
            n_blocks, i = pending.pop(n_candidates - 1)
            block_slices[i] = slice(used_blocks, used_blocks := used_blocks + n_blocks)
            n_candidates = bisect_right(
                pending, (-used_blocks % blocks_per_lane, len(texts))
            )
        used_blocks += -used_blocks % blocks_per_lane
    byte_ids = np.full(used_blocks * BLOCK_SIZE, PAD_ID, np.int16)
    for i, block_slice in block_slices.items():
        byte_ids[block_slice.start * BLOCK_SIZE :][: len(texts[i])] = _encode_text(
            texts[i]
        )
    return byte_ids.reshape(-1, blocks_per_lane * BLOCK_SIZE).T, block_slices


def _encode_text(text: bytes) -> np.ndarray:
    """Convert text to a byte array, lowercasing A-Z because case does not indicate the language."""
    return np.frombuffer(text.lower(), np.uint8)


def _safe_log(probs: np.ndarray) -> np.ndarray:
    return np.log(probs + 1e-30)
