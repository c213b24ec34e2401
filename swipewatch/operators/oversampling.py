"""Class balancing with SMOTE-NC (Chawla et al., 2002) and edited nearest neighbours (ENN) cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    get,
    least,
    lit,
    lpad,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
)

from swipewatch.functions.arithmetic import number_or_zero
from swipewatch.functions.draws import SEED, random_below, random_fraction
from swipewatch.functions.metrics import is_fraud
from swipewatch.operators.neighbours import N_NEIGHBOURS, nearest_neighbours
from swipewatch.operators.skew import Groups, salted_left_join
from swipewatch.operators.splits import Ranking
from swipewatch.sources.scratch import materialize

N_ENN_NEIGHBOURS = 3
SYNTHETIC_ROWS_PER_BATCH = 1_000
SYNTHETIC_ROWS_PER_TASK = 50_000


def oversample(
    labelled: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str] = (),
    k: int = N_NEIGHBOURS,
    seed: int = SEED,
    slack: float = 0.0,
) -> DataFrame:
    """Return the original rows plus enough synthetic minority rows to balance the two classes.

    Each synthetic row is interpolated by a random fraction ``gap`` from its parent towards ``neighbour_id``, one
    of the parent's ``k`` nearest minority neighbours. Categorical features take the mode of those neighbours.
    Synthetic rows keep their parent's ``event_id`` and are numbered from 1 in ``child_no``; original rows have 0.
    Numeric features are cast to double, with nulls replaced by 0.
    """
    numeric_exprs = [number_or_zero(name).alias(name) for name in numeric]
    original = labelled.select("event_id", "is_fraud", *numeric_exprs, *categorical)
    n_legitimate, n_frauds = original.agg(
        count_if(~is_fraud()), count_if(is_fraud())
    ).first()
    if min(n_legitimate, n_frauds) <= k:
        raise ValueError(
            f"oversampling needs at least {k + 1} minority rows, found {min(n_legitimate, n_frauds)}"
        )
    minority = materialize(
        original.where(col("is_fraud") == int(n_frauds <= n_legitimate))
    )
    neighbours = materialize(
        nearest_neighbours(minority, numeric, categorical, k, slack)
    )
    parents = minority.drop(*categorical).join(
        _collect_neighbour_features(neighbours, minority, categorical), "event_id"
    )

    row_key = ("event_id", "child_no")
    gap, neighbour = col("gap"), col("_neighbour")
    synthetic = (
        _explode_synthetic_rows(
            parents,
            Ranking(minority.select("event_id"), lit(0)),
            abs(n_legitimate - n_frauds),
        )
        .withColumn("gap", random_fraction(seed, "gap", *row_key))
        .withColumn(
            "_neighbour",
            get(
                "_neighbours", random_below(k, seed, "neighbour", *row_key).cast("int")
            ),
        )
        .select(
            *row_key,
            neighbour.neighbour_id.alias("neighbour_id"),
            gap,
            "is_fraud",
            *(
                (col(name) + gap * (neighbour[name] - col(name))).alias(name)
                for name in numeric
            ),
            *categorical,
        )
    )
    return synthetic.unionByName(
        original.withColumn("child_no", lit(0)), allowMissingColumns=True
    )


def add_enn_flags(
    balanced: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str] = (),
    k: int = N_ENN_NEIGHBOURS,
) -> DataFrame:
    """Add ``n_other_class`` and ``is_removed`` to a stored result of :func:`oversample` (Batista et al., 2004).

    Every row, original or synthetic and of either class, is compared once with its exact ``k`` nearest neighbours
    in the unedited dataset and flagged if any belongs to the other class. The distance metric is the same as for
    oversampling. Ties are broken by the smallest ``event_id``, then ``child_no``.
    """
    is_original = col("child_no") == 0
    minority_label = (
        balanced.where(is_original)
        .agg(count_if(is_fraud()) <= count_if(~is_fraud()))
        .first()[0]
    )
    # The composite key sorts like (event_id, child_no) and ends with the label, avoiding a join for neighbour labels.
    row_key = concat_ws(
        " ",
        F.hex("event_id"),
        lpad(col("child_no").cast("string"), 19, "0"),
        "is_fraud",
    )
    keyed = balanced.withColumn("event_id", row_key)
    pairs = nearest_neighbours(
        keyed,
        numeric,
        categorical,
        k,
        scale_rows=is_original & (is_fraud() == minority_label),
    )
    labels_differ = substring("event_id", -1, 1) != substring("neighbour_id", -1, 1)
    mismatch_counts = (
        pairs.where(labels_differ).groupBy(col("event_id").alias("_name")).count()
    )
    n_mismatches = coalesce("count", lit(0)).cast("int")
    joined = balanced.join(mismatch_counts, row_key == col("_name"), "left")
    return joined.select(
        *balanced.columns,
        n_mismatches.alias("n_other_class"),
        (n_mismatches > 0).alias("is_removed"),
    )


def _array_mode(values: Column) -> Column:
    """Return the mode of a short array. Ties are broken by the smallest value, with nulls first."""

    def build_sort_key(value: Column) -> Column:
        frequency = size(F.filter(values, lambda other: other.eqNullSafe(value)))
        return struct((-frequency).alias("rarity"), value.alias("value"))

    return array_min(transform(values, build_sort_key))["value"]


def _collect_neighbour_features(
    neighbours: DataFrame, minority: DataFrame, categorical: Sequence[str]
) -> DataFrame:
    """Return each minority row's neighbour features in rank order (``_neighbours``) and their categorical modes."""
    features = minority.drop("is_fraud").withColumnRenamed("event_id", "neighbour_id")
    enriched = salted_left_join(
        neighbours, features, Groups.of(neighbours, "neighbour_id")
    )
    sorted_neighbours = sort_array(
        collect_list(struct("neighbour_rank", *features.columns))
    )
    grouped = enriched.groupBy("event_id").agg(sorted_neighbours.alias("_neighbours"))
    return grouped.withColumns(
        {name: _array_mode(col("_neighbours")[name]) for name in categorical}
    )


def _explode_synthetic_rows(
    parents: DataFrame, id_ranking: Ranking, n_synthetic: int
) -> DataFrame:
    """Explode the parents evenly into ``n_synthetic`` rows, assigning the remainder to the smallest ids.

    Rows are batched and repartitioned so that a parent with many synthetic rows is spread across tasks.
    """
    n_per_parent, remainder = divmod(n_synthetic, id_ranking.size)
    last, first = col("_last"), col("_first")
    batches = (
        parents.withColumn(
            "_last", lit(n_per_parent) + id_ranking.among_first(remainder).cast("long")
        )
        .where(last > 0)
        .withColumn(
            "_first", explode(sequence(lit(1), last, lit(SYNTHETIC_ROWS_PER_BATCH)))
        )
        .repartition(1 + n_synthetic // SYNTHETIC_ROWS_PER_TASK, "event_id", "_first")
    )
    return batches.withColumn(
        "child_no",
        explode(sequence(first, least(first + SYNTHETIC_ROWS_PER_BATCH - 1, last))),
    )
