"""Modelling tables, training, tuning and scoring. Most tests train a few shallow trees to keep runtime low."""

from dataclasses import replace
from functools import partial
from math import ceil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from swipewatch.model import vectors
from swipewatch.model.boosting import BoostedTrees, TrainingSet, TreeSettings
from swipewatch.model.preprocessing import MODEL_FEATURES, FeatureSet, ModelingTable
from swipewatch.model.vectors import Vectorizer
from swipewatch.operators.splits import chronological_split
from swipewatch.plans.features import EXTRACT_FEATURES_SQL
from swipewatch.plans.inputs import load_featured
from swipewatch.sources.scratch import materialize
from swipewatch.sources.tables import create_local_table
from tests.compare import (
    assert_frames_equal,
    collect_by_event_id,
    frame,
    run_sql,
    run_concurrently,
)
from tests.samples import at

FAST_TREE_SETTINGS = TreeSettings(trees=6, learning_rate=0.2, depth=4)
NUMERIC_FEATURES = ("transaction_hour", "transaction_amount", "is_new_merchant")


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


@pytest.fixture(scope="module")
def features(medium_dir):
    return run_sql(medium_dir, EXTRACT_FEATURES_SQL)


@pytest.fixture(scope="module")
def featured(spark, medium_dir):
    return materialize(load_featured(spark, medium_dir))


def assert_valid_scores(scores):
    assert scores["event_id"].is_unique and scores["fraud_score"].between(0, 1).all()
    assert (scores["predicted_label"] == (scores["fraud_score"] > 0.5)).all()


def macro_f1(n_rows, n_frauds, tp, fp):
    errors = fp + n_frauds - tp
    tn = n_rows - n_frauds - fp
    return (2 * tp / (2 * tp + errors) + 2 * tn / (2 * tn + errors)) / 2


def test_model_is_independent_of_test_split_and_partitioning(featured):
    df = chronological_split(featured)
    is_dev = col("split") == "dev"
    tampered_df = df.repartition(5).withColumns(
        {
            name: when(is_dev, col(name)).otherwise(1 - col(name))
            for name in ("is_fraud", "transaction_amount")
        }
    )
    feature_set = FeatureSet((*MODEL_FEATURES, "merchant_risk_score"))

    def score_dev_split(input_df):
        table = ModelingTable.build(input_df, feature_set, learn_from=is_dev)
        return frame(
            TrainingSet(table.part("dev"), feature_set)
            .fit(FAST_TREE_SETTINGS)
            .predict(table.part("dev"))
        )

    scores = run_concurrently(
        {
            "given": partial(score_dev_split, df),
            "tampered": partial(score_dev_split, tampered_df),
        }
    )
    assert_frames_equal(scores["tampered"].result(), scores["given"].result())


@pytest.mark.parametrize("max_broadcast_bytes", [vectors.MAX_BROADCAST_BYTES, 0])
def test_known_categories_get_distinct_encodings(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(vectors, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    levels = [None, "", *map(str, range(25_000)), "unseen", "unseen too"]
    df = create_local_table(spark, enumerate(levels), "event_id int, mcc string")
    vectorizer = Vectorizer.fit(
        df.where(col("event_id") < len(levels) - 2), FeatureSet(["mcc"])
    )
    encodings = [
        tuple(vector)
        for _, vector in sorted(
            collect_by_event_id(vectorizer.encode(df), "numbers").items()
        )
    ]
    assert len(set(encodings)) == len(levels) - 1 and encodings[-1] == encodings[
        -2
    ] == (0, 0, 0)


def test_learns_interaction_when_categories_have_equal_fraud_rates(spark):
    def make_record(n):
        mcc, amount_bucket = n % 6, n // 6 % 3
        return (
            str(n),
            f"mcc{mcc}",
            100.0 * amount_bucket,
            int(amount_bucket == (2 if mcc in (0, 2, 3, 5) else 0)),
        )

    schema = "event_id string, mcc string, transaction_amount double, is_fraud int"
    df = create_local_table(spark, map(make_record, range(360)), schema)
    feature_set = FeatureSet(["mcc", "transaction_amount"])
    scored = frame(
        TrainingSet(df, feature_set)
        .fit(TreeSettings(trees=3, depth=3, split_share=1.0))
        .predict(df)
    )
    assert scored.groupby("mcc")["is_fraud"].mean().nunique() == 1
    assert (scored["predicted_label"] == scored["is_fraud"]).all()


def test_large_ensemble_survives_checkpointing_and_reload(spark, store):
    records = [(str(n), n % 24, int(n % 24 in (3, 17))) for n in range(96)]
    df = create_local_table(
        spark, records, "event_id string, transaction_hour int, is_fraud int"
    )
    model = TrainingSet(df, FeatureSet(["transaction_hour"])).fit(
        TreeSettings(trees=52, depth=8)
    )
    with store.change() as txn:
        model.save(txn)
    reloaded = BoostedTrees.load(store)
    assert reloaded.ensemble.getNumTrees == 52
    assert collect_by_event_id(
        reloaded.predict(df), "predicted_label"
    ) == collect_by_event_id(df, "is_fraud")


def test_feature_set_rejects_label_column():
    with pytest.raises(ValueError, match="is_fraud"):
        FeatureSet(("mcc", "is_fraud"))
