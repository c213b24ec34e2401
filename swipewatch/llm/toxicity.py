"""Ordinal toxicity severity model, fitted by cumulative-link regression (McCullagh 1980).

A text's terms are its words and their stems. Feature hashing maps each term to a bucket of a fixed-size weight
vector, so there is no vocabulary limit. The weights score the text, and increasing thresholds map scores to grades::

    P(grade > k) = logistic(score - threshold[k])

Weights are sparse and non-negative, so surrounding benign text cannot mask abuse. Each weight is penalised in inverse
proportion to the evidence for its term, so a rare word that two toxic texts share by chance gets a near-zero weight.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import log2
from zlib import crc32

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, inline_outer, log, md5, when

from swipewatch.functions.draws import SEED, random_long
from swipewatch.llm.batches import map_bytes, to_utf8_bytes
from swipewatch.sources.scratch import materialize, scratch_scope

# Large enough that benign and toxic terms rarely collide. Only buckets with non-zero weights are stored.
N_HASH_BUCKETS = 1 << 24
# Lengths of the word prefixes used as stems to match inflected forms.
STEM_LENGTHS = (4, 5, 6, 7)
# Feature selection thresholds: the number of toxic texts containing a term, its lift over its rate in benign texts,
# and its evidence (the log-likelihood ratio of its observed split between the two classes against chance).
MIN_TOXIC_TEXTS = 2
MIN_LIFT = 2.0
MIN_EVIDENCE = 5.0
# When computing evidence, a stem counts once per distinct word in the text that starts with it, up to this cap.
MAX_TERM_COUNT = 3

_WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class SeverityModel:
    """A fitted model: the training grades in ascending order, their thresholds, and the non-zero bucket weights."""

    grades: tuple[int, ...]
    thresholds: tuple[float, ...]
    weights: Mapping[int, float]

    def predict(self, texts: Sequence[bytes]) -> list[tuple[float, int, float]]:
        """Return the expected severity, median grade and probability of a grade above 0 for each text."""
        text_features = _extract_features(texts, self.weights)
        scores = np.array(
            [
                sum(self.weights[bucket] * value for bucket, value in features)
                for features in text_features
            ]
        )
        grades = np.array(self.grades)
        cdf = _sigmoid(np.array([-np.inf, *self.thresholds, np.inf]) - scores[:, None])
        probs = np.diff(cdf, axis=1)
        medians = grades[(cdf[:, 1:] < 0.5).sum(axis=1)]
        expected = (probs * grades).sum(axis=1)
        toxic_probs = probs[:, grades > 0].sum(axis=1).clip(max=1)
        return list(zip(expected.tolist(), medians.tolist(), toxic_probs.tolist()))


def slot_of(term: str) -> int:
    """Return the hash bucket of a word or stem. Stems are marked with a trailing hyphen."""
    return crc32(term.encode()) % N_HASH_BUCKETS


def predict_severity(text: Column | str, model: SeverityModel) -> Column:
    """Score a text, returning a struct of ``expected_severity``, the median ``grade`` and ``toxic_probability``.

    Every word occurrence counts, and texts are never truncated. Null and empty texts score the same as any text
    without a weighted term. A tie for the median resolves to the lower grade.
    """
    return map_bytes(
        to_utf8_bytes(text),
        "expected_severity double, grade int, toxic_probability double",
        model.predict,
    )


def fit_severity_model(
    documents: DataFrame,
    grades: DataFrame,
    max_rows: int = 20_000,
    l1_strength: float = 1.0,
    l2_strength: float = 3.0,
    split_at: Sequence[int] = (),
    seed: int = SEED,
) -> SeverityModel:
    """Fit a model on ``documents`` (doc_id, text) and their ``grades`` (doc_id, grade), where 0 is benign.

    At most ``max_rows`` labelled documents are sampled and read in full, and every bucket that discriminates between
    grades becomes a feature. ``l1_strength`` and ``l2_strength`` scale the L1 and L2 penalties. L2 spreads weight
    across a word and its stems, which lets the model generalise to word forms not seen in training.

    Binary labels can be refined into more grades: an initial fit scores each text, and a toxic text moves up
    one grade for each multiple of the toxicity threshold in ``split_at`` that its score exceeds.

    Null ids, texts and grades are ignored, a document with several grades takes the highest, and texts are
    deduplicated. With only one grade the model always predicts that grade; with none, it predicts 0.
    """
    doc_grades = (
        grades.groupBy("doc_id").agg(F.max("grade").cast("int").alias("grade")).dropna()
    )
    sampled_grades = doc_grades.join(documents.select("doc_id"), "doc_id", "left_semi")
    sampled_grades = sampled_grades.orderBy(
        random_long(seed, "graded sample", "doc_id")
    ).limit(max_rows)
    texts = (
        documents.select("doc_id", "text")
        .dropna()
        .join(broadcast(sampled_grades), "doc_id")
    )
    with scratch_scope(documents.sparkSession):
        deduped_docs = texts.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))
        sample = materialize(
            deduped_docs.groupBy("text").agg(F.max("grade").alias("grade"))
        )
        grade_counts = dict(sample.groupBy("grade").count().collect())
        if len(grade_counts) < 2:
            return SeverityModel(tuple(grade_counts) or (0,), (), {})
        evidence = _select_informative_buckets(sample, grade_counts)
        labels, (rows, columns, values) = _build_sparse_matrix(sample, list(evidence))
    penalty_factors = 1 / np.array(list(evidence.values()))
    penalties = l1_strength * penalty_factors, l2_strength * penalty_factors

    if split_at and set(grade_counts) == {0, 1}:
        weights, (threshold,) = fit_cumulative_link(
            rows, columns, values, labels, *penalties
        )
        scores = np.bincount(rows, weights[columns] * values, len(labels))
        labels = labels * (
            1 + np.searchsorted(np.multiply(split_at, abs(threshold)), scores)
        )
    levels, ranks = np.unique(labels, return_inverse=True)
    weights, thresholds = fit_cumulative_link(rows, columns, values, ranks, *penalties)
    nonzero_weights = {
        bucket: weight for bucket, weight in zip(evidence, weights.tolist()) if weight
    }
    return SeverityModel(
        tuple(levels.tolist()), tuple(thresholds.tolist()), nonzero_weights
    )


def fit_cumulative_link(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    ranks: np.ndarray,
    l1: np.ndarray,
    l2: np.ndarray | float = 0.0,
    n_steps: int = 600,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that maximise the penalised likelihood, using projected Adam.

    The first three arrays are a sparse matrix in COO format. ``ranks`` is the zero-based dense rank of each row's
    grade, and ``l1`` and ``l2`` are per-weight penalties. Thresholds are parameterised as the first threshold plus
    positive increments, which keeps them ordered.
    """
    cdf = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    n_features, n_bounds = len(l1), len(cdf) + 2
    params = np.concatenate(
        [np.zeros(n_features), np.diff(np.log(cdf / (1 - cdf)), prepend=0)]
    )
    min_params = np.concatenate(
        [np.zeros(n_features), [-np.inf], np.full(len(cdf) - 1, 1e-3)]
    )
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, n_steps + 1):
        scores = np.bincount(rows, params[columns] * values, len(ranks))
        bounds = np.concatenate([[-np.inf], np.cumsum(params[n_features:]), [np.inf]])
        cdf_lower = _sigmoid(bounds[ranks] - scores)
        cdf_upper = _sigmoid(bounds[ranks + 1] - scores)
        # This form of the derivative stays finite when a row's likelihood, cdf_upper - cdf_lower, rounds to zero.
        gap_term = 1 / np.expm1(np.diff(bounds))[ranks]
        d_lower = cdf_lower + gap_term
        d_upper = cdf_upper - 1 - gap_term
        d_bounds = np.bincount(ranks, d_lower, n_bounds) + np.bincount(
            ranks + 1, d_upper, n_bounds
        )
        d_weights = (
            np.bincount(columns, (1 - cdf_upper - cdf_lower)[rows] * values, n_features)
            + l1
            + l2 * params[:n_features]
        )
        gradient = np.concatenate([d_weights, np.cumsum(d_bounds[-2:0:-1])[::-1]])
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        step_size = (
            0.3 * (1 - step / n_steps) * (1 - 0.95**step) ** 0.5 / (1 - 0.9**step)
        )
        params = np.maximum(
            params - step_size * first_moment / (np.sqrt(second_moment) + 1e-8),
            min_params,
        )
    return params[:n_features], np.cumsum(params[n_features:])


def _select_informative_buckets(
    sample: DataFrame, grade_counts: Mapping[int, int]
) -> dict[int, float]:
    """Return the buckets that distinguish higher grades from the lowest grade, mapped to their evidence."""
    n_texts = sum(grade_counts.values())
    n_mild = grade_counts[min(grade_counts)]
    n_severe = n_texts - n_mild
    term_counts = map_bytes(
        to_utf8_bytes("text"),
        "array<struct<slot: int, n: int>>",
        lambda texts: list(map(_capped_term_counts, texts)),
    )
    is_severe = col("grade") > min(grade_counts)
    severe = col("severe")
    mild = col("mild")
    counts = (
        sample.select("grade", inline_outer(term_counts))
        .groupBy("slot")
        .agg(
            count_if(is_severe).alias("severe_texts"),
            F.sum(when(is_severe, col("n")).otherwise(0)).alias("severe"),
            F.sum(when(~is_severe, col("n")).otherwise(0)).alias("mild"),
        )
    )

    def log_likelihood_ratio(observed: Column, class_size: int) -> Column:
        return when(
            observed > 0,
            observed * log(observed / (severe + mild) * n_texts / class_size),
        ).otherwise(0.0)

    lift = (severe / n_severe) / ((mild + 0.5) / (n_mild + 0.5))
    evidence = log_likelihood_ratio(severe, n_severe) + log_likelihood_ratio(
        mild, n_mild
    )
    is_informative = (
        (col("severe_texts") >= MIN_TOXIC_TEXTS)
        & (lift >= MIN_LIFT)
        & (evidence >= MIN_EVIDENCE)
    )
    return dict(
        sorted(counts.where(is_informative).dropna().select("slot", evidence).collect())
    )


def _build_sparse_matrix(
    sample: DataFrame, buckets: Sequence[int]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sample's grades and its feature matrix in COO format (rows, columns, values)."""
    columns = {bucket: column for column, bucket in enumerate(buckets)}
    features = map_bytes(
        to_utf8_bytes("text"),
        "array<struct<column: int, value: double>>",
        lambda texts: [
            [(columns[bucket], value) for bucket, value in row]
            for row in _extract_features(texts, columns)
        ],
    )
    table = (
        sample.select(md5("text").alias("order"), "grade", features.alias("features"))
        .toArrow()
        .sort_by("order")
    )
    feature_lists = table["features"].combine_chunks()
    coo_arrays = [
        pc.list_parent_indices(feature_lists),
        *feature_lists.flatten().flatten(),
    ]
    return table["grade"].to_numpy(), [array.to_numpy() for array in coo_arrays]


def _words(text: bytes) -> list[str]:
    return _WORD.findall(text.decode(errors="replace").lower())


def _slots(word: str) -> list[int]:
    return [
        slot_of(word),
        *[
            slot_of(f"{word[:length]}-")
            for length in STEM_LENGTHS
            if len(word) >= length
        ],
    ]


def _capped_term_counts(text: bytes) -> list[tuple[int, int]]:
    counts = Counter([bucket for word in set(_words(text)) for bucket in _slots(word)])
    return [(bucket, min(count, MAX_TERM_COUNT)) for bucket, count in counts.items()]


def _extract_features(
    texts: Sequence[bytes], buckets: Collection[int]
) -> Iterator[list[tuple[int, float]]]:
    """For each text, yield sorted ``(bucket, log2(1 + count))`` pairs for the ``buckets`` it contains."""
    bags, buckets = [Counter(_words(text)) for text in texts], frozenset(buckets)
    buckets_by_word = {
        word: matches
        for word in set().union(*bags)
        if (matches := buckets.intersection(_slots(word)))
    }
    for bag in bags:
        counts = Counter()
        for word in bag.keys() & buckets_by_word.keys():
            counts.update(dict.fromkeys(buckets_by_word[word], bag[word]))
        yield [(bucket, log2(1 + count)) for bucket, count in sorted(counts.items())]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)
