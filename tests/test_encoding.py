"""Tests for feature scaling and categorical encoding."""

from collections import Counter

import numpy as np
import pytest
from swipewatch.operators import encoding
from swipewatch.operators.scaling import Scaler
from swipewatch.plans.encoding import HASHED_COLUMNS, hash_features, one_hot_encode
from swipewatch.plans.features import EXTRACT_FEATURES_SQL
from swipewatch.sources.store import Store
from swipewatch.sources.tables import create_local_table
from tests.compare import assert_frames_equal, frame, run_sql
from tests.samples import make_payment, write_tables


def numbers(spark, values):
    return create_local_table(spark, [(value,) for value in values], "x double")


@pytest.mark.parametrize(
    ("method", "spread"), [("minmax", (0, 1)), ("standard", (-1, 1))]
)
def test_scaler_preserves_nulls_and_maps_constant_column_to_zero(spark, method, spread):
    records = [(1, 0.1, None), (3, 0.1, None), (None, 0.1, None)]
    df = create_local_table(
        spark, records, "spread int, constant double, unknown double"
    )
    scaled_df = Scaler.fit(df, df.columns, method).apply(df)
    assert list(zip(*scaled_df.collect())) == [
        (*spread, None),
        (0, 0, 0),
        (None, None, None),
    ]


def test_unknown_scaling_method_raises(spark):
    with pytest.raises(ValueError, match="scaling method"):
        Scaler.fit(numbers(spark, [1.0]), ["x"], "robust")


def test_one_hot_tables_contain_all_categories_except_first(
    spark, tmp_path, store, monkeypatch
):
    monkeypatch.setattr(encoding, "INDICATORS_PER_TABLE", 3)
    values = [("ab", 100), ("0", 9), ("AB", 81), (None, 9), ("c.d", 9)]
    payments = [
        make_payment(f"e{n}", mcc=mcc, pos_entry_mode=mode)
        for n, (mcc, mode) in enumerate(values)
    ]
    one_hot_encode(
        spark, write_tables(tmp_path / "data", card_transactions=payments), store.path
    )

    indicator_locations = {
        row.indicator: row[1:]
        for row in Store(spark, store.path).read("one_hot_columns").collect()
    }
    assert {table for table, _ in indicator_locations.values()} == {
        "one_hot",
        "one_hot_2",
    }
    tables = {
        name: frame(Store(spark, store.path).read(name)).set_index("event_id")
        for name, _ in indicator_locations.values()
    }
    assert {
        name: list(tables[table].index[tables[table][column]])
        for name, (table, column) in indicator_locations.items()
    } == {
        "pos_entry_mode_81": ["e2"],
        "pos_entry_mode_100": ["e0"],
        "mcc_AB": ["e2"],
        "mcc_ab": ["e0"],
        "mcc_c.d": ["e4"],
    }
    assert "transaction_amount" in tables["one_hot"] and not {
        "mcc",
        "pos_entry_mode",
    } & set(tables["one_hot"])


def test_hashing_distributes_values_evenly_over_buckets_and_signs(spark):
    vectors = frame(
        encoding.add_hashed_features(spark.range(4000), ["id"], 5).drop("id")
    ).to_numpy()
    assert (np.abs(vectors).sum(axis=1) == 1).all()
    vector_counts = Counter(map(tuple, vectors))
    assert len(vector_counts) == 10 and all(
        330 < count < 470 for count in vector_counts.values()
    )


def test_hashed_vector_equals_sum_of_per_column_vectors(spark, awkward_dir):
    hashed_df = hash_features(spark, awkward_dir)
    bucket_columns = [f"hashed_{bucket}" for bucket in range(20)]
    hashed_pdf = frame(hashed_df.orderBy("event_id"))
    input_columns = ["event_id", *HASHED_COLUMNS]
    assert_frames_equal(
        hashed_pdf[input_columns],
        run_sql(awkward_dir, EXTRACT_FEATURES_SQL)[input_columns],
    )

    vector_sum = 0
    for column in HASHED_COLUMNS:
        column_pdf = frame(
            encoding.add_hashed_features(
                hashed_df.select("event_id", column), [column]
            ).orderBy("event_id")
        )
        assert (
            column_pdf[bucket_columns].abs().sum(axis=1) == column_pdf[column].notna()
        ).all()
        vector_sum += column_pdf[bucket_columns]
    assert hashed_pdf[bucket_columns].equals(vector_sum)
