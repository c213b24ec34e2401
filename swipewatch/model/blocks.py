"""Optional feature blocks, computed by the same code in training and scoring.

A model's blocks are inferred from the feature names saved with it. The timelines from :mod:`.past` are saved too,
so new payments get the same feature values as if they were processed in one table with the full history.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from swipewatch.model.past import (
    ACCOUNT_STOPS,
    MERCHANT_ZIPS,
    PAYMENTS_OF,
    RISK_COUNTS,
    TIMELINE_BUILDERS,
    WINDOWED_COLUMNS,
)
from swipewatch.operators import behaviour
from swipewatch.operators.behaviour import ONE_DAY, ONE_WEEK
from swipewatch.operators.encoding import (
    HASHED_COLUMNS,
    N_HASH_BUCKETS,
    add_hashed_features,
)
from swipewatch.operators.risk import (
    RISK_KEYS,
    unpivot_risk_keys,
    compute_point_in_time_risk,
)
from swipewatch.operators.timelines import Timeline
from swipewatch.session import job_count, map_concurrently
from swipewatch.sources.scratch import materialize
from swipewatch.sources.store import StoreTransaction, Store

KNOWN_RISK_COLUMNS = {key: f"known_{name}" for key, name in RISK_KEYS.items()}


@dataclass(frozen=True)
class BlockInputs:
    """Inputs to a feature block: the payments, the zip centroids, and an optional store of historical timelines."""

    payments: DataFrame
    centroids: DataFrame | None
    saved: Store | None

    def reaching_back(self, key: str, lookback: timedelta) -> DataFrame:
        """Return the payments plus any saved payments with the same key within the lookback window."""
        current = self.payments.select(*WINDOWED_COLUMNS)
        if self.saved is None:
            return current
        return current.union(
            PAYMENTS_OF[key]
            .as_of(self.saved, current, lookback)
            .select(*WINDOWED_COLUMNS)
        )


@dataclass(frozen=True)
class FeatureBlock:
    """A group of features, the function that computes them as tables keyed by ``event_id``, and the timelines it reads.

    A ``row_wise`` block does not depend on other payments. It returns one table: the payments with its features added.
    """

    columns: Sequence[str]
    compute: Callable[[BlockInputs], list[DataFrame]]
    timelines: Sequence[Timeline] = ()
    row_wise: bool = False


def _compute_velocity_features(inputs: BlockInputs) -> list[DataFrame]:
    def compute_velocity(entity: str, key: str) -> DataFrame:
        velocity = behaviour.add_velocity(inputs.reaching_back(key, ONE_DAY), key)
        return velocity.withColumnsRenamed(
            {name: f"{entity}_{name}" for name in ("count_24h", "mean_amount_24h")}
        )

    return [
        compute_velocity("account", "account_number"),
        compute_velocity("merchant", "merchant_id"),
    ]


def _compute_spread_features(inputs: BlockInputs) -> list[DataFrame]:
    payments = inputs.reaching_back("account_number", ONE_DAY)
    return [
        behaviour.recent_merchant_counts(payments),
        behaviour.add_amount_volatility(payments),
    ]


def _distance(inputs: BlockInputs) -> list[DataFrame]:
    """Compute travel distances. Zips of saved stops are re-imputed, as a late-arriving payment may supply one."""
    payments = inputs.payments.drop("merchant_zip_imputed")
    if inputs.saved is not None:
        stops, zips = (
            timeline.as_of(inputs.saved, payments)
            for timeline in (ACCOUNT_STOPS, MERCHANT_ZIPS)
        )
        for history in (
            stops,
            zips,
            stops.select("merchant_id", "sighting.*").dropna(),
        ):
            payments = payments.unionByName(history, allowMissingColumns=True)
    return [
        behaviour.add_travel_distances(
            behaviour.geocode_transactions(payments, inputs.centroids).dropna(
                subset="account_number"
            )
        )
    ]


def _compute_frequency_features(inputs: BlockInputs) -> list[DataFrame]:
    weekly = behaviour.add_velocity(
        inputs.reaching_back("account_number", ONE_WEEK), "account_number", ONE_WEEK
    )
    return [weekly.withColumn("frequency_7d", col("count_168h") / ONE_WEEK.days)]


def _compute_hashed_features(inputs: BlockInputs) -> list[DataFrame]:
    return [add_hashed_features(inputs.payments, HASHED_COLUMNS)]


def _compute_known_risk_features(inputs: BlockInputs) -> list[DataFrame]:
    lookup_keys = unpivot_risk_keys(inputs.payments, RISK_KEYS, ["transaction_time"])
    prior_counts = (
        None if inputs.saved is None else RISK_COUNTS.as_of(inputs.saved, lookup_keys)
    )
    return [
        compute_point_in_time_risk(inputs.payments, KNOWN_RISK_COLUMNS, prior_counts)
    ]


_VELOCITY_COLUMNS = (
    "account_count_24h",
    "account_mean_amount_24h",
    "merchant_count_24h",
    "merchant_mean_amount_24h",
)
FEATURE_BLOCKS = {
    "velocity": FeatureBlock(
        _VELOCITY_COLUMNS, _compute_velocity_features, list(PAYMENTS_OF.values())
    ),
    "spread": FeatureBlock(
        ("distinct_merchants_24h", "std_amount_24h"),
        _compute_spread_features,
        [PAYMENTS_OF["account_number"]],
    ),
    "distance": FeatureBlock(
        ("distance_km", "moving_avg_km"), _distance, [ACCOUNT_STOPS, MERCHANT_ZIPS]
    ),
    "frequency": FeatureBlock(
        ("frequency_7d",), _compute_frequency_features, [PAYMENTS_OF["account_number"]]
    ),
    "hashed": FeatureBlock(
        tuple(f"hashed_{bucket}" for bucket in range(N_HASH_BUCKETS)),
        _compute_hashed_features,
        row_wise=True,
    ),
    "risk": FeatureBlock(
        tuple(KNOWN_RISK_COLUMNS.values()), _compute_known_risk_features, [RISK_COUNTS]
    ),
}
BEHAVIOUR_BLOCKS = ("velocity", "spread", "distance", "frequency")


def block_columns(blocks: Iterable[str]) -> list[str]:
    """Return the feature columns of the named blocks."""
    if unknown := sorted(set(blocks) - set(FEATURE_BLOCKS)):
        raise ValueError(
            f"unknown feature blocks {unknown}; there are {list(FEATURE_BLOCKS)}"
        )
    return [name for block in blocks for name in FEATURE_BLOCKS[block].columns]


def behaviour_columns(blocks: Sequence[str]) -> list[str]:
    """Return the behavioural feature columns of ``blocks``, which are useful to display alongside a score."""
    return block_columns([block for block in BEHAVIOUR_BLOCKS if block in blocks])


def get_required_blocks(features: Iterable[str]) -> list[str]:
    """Return the names of the blocks needed to compute ``features``."""
    return [
        name
        for name, block in FEATURE_BLOCKS.items()
        if not set(block.columns).isdisjoint(features)
    ]


def add_feature_blocks(
    payments: DataFrame,
    blocks: Sequence[str],
    centroids: DataFrame | None,
    history_store: Store | None = None,
) -> DataFrame:
    """Add the blocks' features to ``payments``, which must already have payment features and be cheap to scan.

    A window shuffles several times more data than it returns, so each result is materialized before the joins.
    """
    spark = payments.sparkSession
    selected_blocks = [FEATURE_BLOCKS[name] for name in blocks]

    def materialize_block(block: FeatureBlock) -> list[DataFrame]:
        return [
            materialize(
                table.select(
                    "event_id",
                    *(name for name in block.columns if name in table.columns),
                )
            )
            for table in block.compute(BlockInputs(payments, centroids, history_store))
        ]

    enriched = payments
    if blocks_to_join := [block for block in selected_blocks if not block.row_wise]:
        for tables in map_concurrently(
            spark, materialize_block, blocks_to_join, job_count(spark, payments.count())
        ):
            for table in tables:
                enriched = enriched.join(table, "event_id", "left")
    for block in selected_blocks:
        if block.row_wise:
            (enriched,) = block.compute(BlockInputs(enriched, centroids, history_store))
    return enriched.select(*payments.columns, *block_columns(blocks))


def save_history(
    txn: StoreTransaction,
    payments: DataFrame,
    blocks: Sequence[str],
    centroids: DataFrame | None,
) -> None:
    """Save the timelines and centroids that the blocks need to compute features for later payments."""
    timelines = {
        timeline for name in blocks for timeline in FEATURE_BLOCKS[name].timelines
    }
    map_concurrently(
        payments.sparkSession,
        lambda timeline: timeline.save(txn, TIMELINE_BUILDERS[timeline](payments)),
        timelines,
    )
    if centroids is not None:
        txn.replace("zip_centroids", centroids)


def add_feature_blocks_from_history(
    payments: DataFrame, blocks: Sequence[str], store: Store
) -> DataFrame:
    """Apply :func:`add_feature_blocks` to new payments, using the data :func:`save_history` wrote to ``store``."""
    return add_feature_blocks(
        payments,
        blocks,
        store.read("zip_centroids") if "distance" in blocks else None,
        store,
    )
