"""Traversal of saved trees to compute per-feature and per-tree log-odds, which MLlib does not expose."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

# This module runs on executors. Pickle it by value so that they do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class TreePaths:
    """The nodes of an ensemble as arrays. A node's value is the mean log-odds assigned to its training rows."""

    def __init__(self, nodes_df: DataFrame, tree_weights: Sequence[float]) -> None:
        """``nodes_df`` is the ``data`` table that MLlib writes for boosted trees; it is only as large as the model."""
        nodes = nodes_df.select("treeID", "nodeData.*").toArrow().to_pylist()
        node_index = {(node["treeID"], node["id"]): i for i, node in enumerate(nodes)}
        splits = [node["split"] for node in nodes]
        self._roots = [node_index[tree, 0] for tree in range(len(tree_weights))]
        # MLlib's margin is half the log-odds.
        self._values = np.array(
            [2 * tree_weights[node["treeID"]] * node["prediction"] for node in nodes]
        )
        # A leaf's child indices point to the leaf itself.
        self._left, self._right = (
            np.array(
                [
                    node_index.get((node["treeID"], node[side]), i)
                    for i, node in enumerate(nodes)
                ]
            )
            for side in ("leftChild", "rightChild")
        )
        self._slots = np.array([max(0, split["featureIndex"]) for split in splits])
        self._thresholds = np.full(len(nodes), np.nan)
        self._left_levels = np.zeros(
            (len(nodes), max(1, *(split["numCategories"] for split in splits))), bool
        )
        for i, split in enumerate(splits):
            if split["numCategories"] > 0:
                self._left_levels[i, np.int64(split["leftCategoriesOrThreshold"])] = (
                    True
                )
            elif split["featureIndex"] >= 0:
                (self._thresholds[i],) = split["leftCategoriesOrThreshold"]
        self.base_log_odds = float(self._values[self._roots].sum())

    def by_feature(
        self, array_col: Column | str, slot_to_feature: Sequence[int]
    ) -> Column:
        """Return an array column of per-feature contributions relative to the base log-odds (Saabas 2014)."""
        feature_indices = np.array(slot_to_feature)

        def compute_contributions(matrix: np.ndarray) -> np.ndarray:
            contributions = np.zeros((len(matrix), feature_indices.max() + 1))
            for _, slots, delta in self._steps(matrix):
                contributions[np.arange(len(matrix)), feature_indices[slots]] += delta
            return contributions

        return _map_matrix(array_col, compute_contributions)

    def loss_sums(
        self, examples_df: DataFrame, min_loss: float, max_loss: float
    ) -> DataFrame:
        """Return, per batch and ``tree``, the total ``weight`` and weighted log ``loss`` of the trees up to that one.

        ``examples_df`` needs ``numbers``, ``is_fraud`` and ``weight``. Each row's loss is clipped to
        ``[min_loss, max_loss]``.
        """

        def sum_batch_losses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                matrix = batch["numbers"].flatten().to_numpy().reshape(len(batch), -1)
                labels, weights = (
                    batch[name].to_numpy(zero_copy_only=False)
                    for name in ("is_fraud", "weight")
                )
                tree_log_odds = np.repeat(
                    self._values[self._roots, None], len(matrix), axis=1
                )
                for tree, _, delta in self._steps(matrix):
                    tree_log_odds[tree] += delta
                losses = np.logaddexp(
                    0, np.where(labels == 1, -1, 1) * tree_log_odds.cumsum(axis=0)
                ).clip(min_loss, max_loss)
                sums = {
                    "weight": np.full(len(tree_log_odds), weights.sum()),
                    "loss": (losses * weights).sum(axis=1),
                }
                yield pa.record_batch({"tree": np.arange(len(tree_log_odds)), **sums})

        return examples_df.mapInArrow(
            sum_batch_losses, "tree bigint, weight double, loss double"
        )

    def _steps(
        self, matrix: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the tree index, each row's split slot and its log-odds delta at every depth of every tree."""
        for tree, root in enumerate(self._roots):
            nodes = np.full(len(matrix), root)
            while (self._left[nodes] != nodes).any():
                value = matrix[np.arange(len(matrix)), self._slots[nodes]]
                level = value.clip(0, self._left_levels.shape[1] - 1).astype(int)
                goes_left = (value <= self._thresholds[nodes]) | self._left_levels[
                    nodes, level
                ]
                children = np.where(goes_left, self._left[nodes], self._right[nodes])
                yield tree, self._slots[nodes], self._values[children] - self._values[
                    nodes
                ]
                nodes = children


def _map_matrix(
    array_col: Column | str, func: Callable[[np.ndarray], np.ndarray]
) -> Column:
    @arrow_udf("array<double>")
    def map_batch(batch: pa.Array) -> pa.Array:
        result = func(batch.flatten().to_numpy().reshape(len(batch), -1))
        return pa.ListArray.from_arrays(
            np.arange(0, result.size + 1, result.shape[1]), result.ravel()
        )

    return map_batch(array_col)
