"""Test that ordinal regression recovers known parameters and predicts toxicity grades for unseen texts."""

import re
from collections import Counter

import numpy as np
import pytest

from swipewatch.llm import jobs, toxicity
from swipewatch.llm.toxicity import (
    SeverityModel,
    fit_cumulative_link,
    fit_severity_model,
    slot_of,
)
from tests.llm.samples import (
    TOXIC_WORDS,
    prose,
    read,
    table,
    to_sorted_tuples,
    write_corpus,
)


def fit(spark, documents, labels, **options):
    grades_df = table(spark, "labels", labels).toDF("doc_id", "grade")
    return fit_severity_model(
        table(spark, "documents", documents), grades_df, **options
    )


def reference_terms(text):
    words = re.findall(r"\w+", text.lower())
    return words + [
        f"{word[:size]}-"
        for word in words
        for size in (4, 5, 6, 7)
        if len(word) >= size
    ]


def test_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = [2.0, 0.0, 1.0]
    thresholds = [-0.5, 1.0, 2.5]
    features = rng.random((20_000, 3)) < 0.5
    ranks = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = fit_cumulative_link(
        *np.nonzero(features), np.ones(features.sum()), ranks, np.zeros(3)
    )
    assert np.concatenate(fitted_params) == pytest.approx(weights + thresholds, abs=0.1)


def test_expected_severity_matches_known_values():
    model = SeverityModel((0, 1, 3), (0.0, np.log(3)), {slot_of("blorp"): np.log(3)})
    assert model.predict([b"", b"BLORP!"]) == [
        pytest.approx((1.0, 0, 0.5)),
        pytest.approx((1.75, 1, 0.75)),
    ]


def test_grades_long_unseen_texts_ending_in_toxic_word(spark):
    words = ["", *TOXIC_WORDS]
    documents = [(n, f"{prose('ka', 20, n)} {words[n % 4]}", None) for n in range(200)]
    model = fit(spark, documents, [(n, n % 4) for n in range(200)])
    predictions = model.predict(
        [f"{prose('ka', 20_000, 'new')} {word.upper()}.".encode() for word in words]
    )
    assert [grade for _, grade, _ in predictions] == [0, 1, 2, 3]
    assert [severity for severity, *_ in predictions] == pytest.approx(
        [0, 1, 2, 3], abs=0.25
    )


def test_term_counts_accumulate_across_lines():
    model = SeverityModel((0, 1), (1.5,), {slot_of("blorp"): 1.0})
    single_occurrence, multiline, single_line = model.predict(
        [b"a blorp", b"a blorp\n" * 50, b"a blorp " * 50]
    )
    assert multiline == single_line and (single_occurrence[1], single_line[1]) == (0, 1)


def test_large_feature_set_is_not_truncated(spark, monkeypatch):
    toxic_text = " ".join(f"w{n}" for n in range(30_000))
    feature_indices = set()
    documents = [
        (n, f"{prose('ka', 5, n)} {toxic_text * (n < 3)}", None) for n in range(200)
    ]

    def spy(*args):
        feature_indices.update(args[1].tolist())
        return fit_cumulative_link(*args, n_steps=2)

    monkeypatch.setattr(toxicity, "fit_cumulative_link", spy)
    fit(spark, documents, [(n, int(n < 3)) for n in range(200)])
    assert (
        len(feature_indices)
        == len(set(map(slot_of, reference_terms(toxic_text))))
        > 50_000
    )


def test_derived_grades_increase_with_toxic_term_count(spark):
    term_counts = [0, 0, 0, 1, 5, 127] * 40
    documents = [
        (n, prose("ka", 20, n) + " blorp" * count, None)
        for n, count in enumerate(term_counts)
    ]
    labels = [(n, int(count > 0)) for n, count in enumerate(term_counts)]
    model = fit(spark, documents, labels, split_at=jobs.ABUSE_MULTIPLES)
    assert [
        grade
        for _, grade, _ in model.predict(
            [b"blorp " * count for count in (0, 1, 5, 127)]
        )
    ] == [0, 1, 2, 3]


def test_job_matches_reference_scoring(spark, medium_dir):
    model = jobs.fit_toxicity(spark, medium_dir)

    def reference_prediction(text):
        counts = Counter(map(slot_of, reference_terms(text)))
        score = sum(
            model.weights.get(bucket, 0) * np.log2(1 + n)
            for bucket, n in counts.items()
        )
        p_above = 1 / (1 + np.exp(np.array(model.thresholds) - score))
        return pytest.approx(
            (
                p_above @ np.diff(model.grades),
                model.grades[(p_above > 0.5).sum()],
                p_above[0],
            )
        )

    expected = {
        doc_id: reference_prediction(text)
        for doc_id, text, _ in read(medium_dir, "documents")
    }
    assert {
        row[0]: row[1:4]
        for row in to_sorted_tuples(jobs.grade_toxicity(spark, medium_dir))
    } == expected


def test_generalizes_from_prefixes_and_ignores_spurious_terms(spark):
    toxic_phrases = [
        f"blorp{prose('ol', 1, n)} blorp{prose('ol', 1, -n)}" + " teapot" * (n < 2)
        for n in range(12)
    ]
    documents = [
        (n, f"{prose('ka', 20, n)} {phrase}", None)
        for n, phrase in enumerate(toxic_phrases + [""] * 100)
    ]
    model = fit(
        spark,
        documents,
        [(n, int(n < len(toxic_phrases))) for n in range(len(documents))],
    )
    assert [
        grade for _, grade, _ in model.predict([b"blorpish blorpers", b"teapot " * 9])
    ] == [1, 0]
    assert slot_of("teapot") not in model.weights


def test_held_out_accuracy(spark, medium_dir):
    documents = read(medium_dir, "documents")
    labels = dict(read(medium_dir, "labels"))
    model = fit(
        spark,
        documents,
        [item for item in labels.items() if item[0] % 3],
        split_at=jobs.ABUSE_MULTIPLES,
    )
    held_out = [
        (text.encode(), labels[n])
        for n, text, _ in documents
        if n in labels and n % 3 == 0
    ]
    flagged = np.array(
        [grade > 0 for _, grade, _ in model.predict([text for text, _ in held_out])]
    )
    is_toxic = np.array([label == 1 for _, label in held_out])
    assert (
        len(model.thresholds) > 1
        and flagged[is_toxic].mean() > 0.6
        and flagged[~is_toxic].mean() < 0.02
    )


def test_fit_handles_degenerate_labels_and_uninformative_terms(spark):
    documents = [(1, "one", None), (2, "other", None), (3, "third", None)]
    assert fit(spark, documents, [(1, 2)]).predict([b"any"]) == [(2.0, 2, 1.0)]
    assert fit(spark, documents, [(1, None), (9, 1)]).predict([b"any"]) == [
        (0.0, 0, 0.0)
    ]
    base_rate_model = fit(spark, documents, [(1, 0), (2, 0), (3, 1)], split_at=[3])
    assert base_rate_model.predict([b"any"]) == [
        pytest.approx((1 / 3, 0, 1 / 3), abs=0.01)
    ]


def test_job_handles_null_empty_and_duplicate_rows(spark, tmp_path):
    documents = [(n, prose("ol", 20, n) + " blorp" * (n % 2), None) for n in range(60)]
    labels = [(n, n % 2) for n in range(60)] + [(1, 0), (None, 1), (2, None), (100, 1)]
    edge_cases = [
        (None, "blorp", None),
        (100, None, None),
        (101, "", None),
        *[(102, "Blorp, blorp!", None)] * 2,
    ]
    actual = to_sorted_tuples(
        jobs.grade_toxicity(
            spark,
            write_corpus(tmp_path, documents=documents + edge_cases, labels=labels),
        )
    )
    expected = [(n, "blorp" in (text or "")) for n, text, _ in documents + edge_cases]
    assert [(row[0], row[-1]) for row in actual] == to_sorted_tuples(expected)
