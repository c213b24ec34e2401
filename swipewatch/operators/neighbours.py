"""A k-nearest-neighbour self-join over mixed numeric and categorical features that avoids a cross join.

The feature space is partitioned into cells with roughly equal point counts, and Spark groups the points by cell.
Each query point first searches its own cell for a radius guaranteed to contain enough neighbours. It is then
replicated only to the cells within that radius, and the nearest candidates are kept (after Lu et al., VLDB 2012).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil, isqrt
from statistics import median

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    explode,
    inline,
    md5,
    posexplode,
    rint,
    size,
    sort_array,
    stddev_pop,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from swipewatch.functions.arithmetic import number_or_zero
from swipewatch.functions.draws import SEED, sample_one_in, random_below
from swipewatch.operators import cells
from swipewatch.operators.cells import TIE_SCALE, Cells, Points, find_k_nearest
from swipewatch.operators.skew import Groups, salted_left_join, salt_heavy_keys
from swipewatch.sources.scratch import materialize, materialize_with_metrics

# Serialize these modules with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(cells)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_NEIGHBOURS = 5
# With this slack, each neighbour is at most twice as far as the true one, and nearly all are exact.
APPROXIMATE_SLACK = 1.0
MIN_CELL_POINTS = 256
# Together these bound the size of the sample used to build the cells.
MAX_CELLS = 16_384
SAMPLES_PER_CELL = 32
# Cross-cell queries are shuffled in passes of about this many per core to limit disk usage.
PASS_VISITS_PER_CORE = 2_000_000


@dataclass(frozen=True)
class _NeighbourSearch:
    """Search steps that run on executors. ``count`` includes the query point itself."""

    numeric: list[str]
    categorical: list[str]
    penalty: float
    count: int
    slack: float

    def points(self, pdf: pd.DataFrame) -> Points:
        numbers = pdf[self.numeric].to_numpy(np.float64)
        categories = pdf[self.categorical].to_numpy(np.int64)
        return Points(numbers, categories, self.penalty)

    def settle(self, pdf: pd.DataFrame, spatial_index: Cells) -> pd.DataFrame:
        """Assign each row to the ``cell`` that contains it."""
        cell_ids, cell_rows = zip(
            *spatial_index.within_reach(self.points(pdf)), strict=True
        )
        return pdf.iloc[np.concatenate(cell_rows)].assign(
            cell=np.repeat(cell_ids, list(map(len, cell_rows)))
        )

    def plan_visits(self, queries: pd.DataFrame, spatial_index: Cells) -> pd.DataFrame:
        """Add ``visits``, a list of the other cells within each query point's ``radius``."""
        cells_in_range = spatial_index.within_reach(
            self.points(queries), queries["radius"].to_numpy(), self.slack
        )
        cell_ids, cell_rows = zip(*cells_in_range, strict=True)
        query_indices = np.concatenate(cell_rows)
        target_cells = np.repeat(cell_ids, list(map(len, cell_rows)))
        is_other_cell = target_cells != queries["cell"].to_numpy()[query_indices]
        query_indices = query_indices[is_other_cell]
        target_cells = target_cells[is_other_cell]
        end_offsets = np.bincount(query_indices, minlength=len(queries)).cumsum()
        targets_per_query = np.split(
            target_cells[np.argsort(query_indices, kind="stable")], end_offsets[:-1]
        )
        return queries.assign(
            visits=[targets.tolist() for targets in targets_per_query]
        )

    def look_around(
        self, queries: pd.DataFrame, candidates: pd.DataFrame
    ) -> pd.DataFrame:
        """Add lists of each query point's nearest candidates within its ``radius``, and tighten that radius."""
        candidates = candidates.sort_values("event_id")
        radius = queries["radius"].to_numpy()
        indices, distances, radius = find_k_nearest(
            self.points(candidates),
            self.points(queries),
            radius,
            self.count,
            self.slack,
        )
        lengths = (np.isfinite(distances) & (distances <= radius[:, None])).sum(axis=1)

        def trim_rows(rows: np.ndarray) -> list[list]:
            return [
                row[:length] for row, length in zip(rows.tolist(), lengths, strict=True)
            ]

        ids = candidates["event_id"].to_numpy()[indices]
        return queries.assign(
            radius=radius,
            neighbour_id=trim_rows(ids),
            squared_distance=trim_rows(distances),
        )


def nearest_neighbours(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str] = (),
    k: int = N_NEIGHBOURS,
    slack: float = 0.0,
    scale_rows: Column | None = None,
) -> DataFrame:
    """Return each row's ``k`` nearest neighbours, excluding the row itself.

    The output columns are ``event_id``, ``neighbour_rank``, ``neighbour_id`` and ``squared_distance``.
    Uses the SMOTE-NC distance: squared numeric differences, with nulls treated as 0, plus a penalty for each
    categorical mismatch. The penalty is the squared median standard deviation of the numeric columns, computed
    over the rows matching ``scale_rows`` (all rows by default). Ties are broken by the smallest id.
    The result is exact unless ``slack`` is positive; then fewer cells are searched, and a neighbour may be
    up to ``1 + slack`` times as far as the true one.
    """
    if not numeric:
        raise ValueError("the distance between rows needs at least one numeric feature")
    numeric_exprs = {f"_number_{name}": number_or_zero(name) for name in numeric}
    scale_exprs = [
        expr if scale_rows is None else when(scale_rows, expr)
        for expr in numeric_exprs.values()
    ]
    n_points, *stddevs = df.agg(F.count("*"), *map(stddev_pop, scale_exprs)).first()
    penalty = median(stddev or 0.0 for stddev in stddevs) ** 2
    categories = {
        f"_category_{name}": xxhash64(col(name).isNull(), name)
        for name in categorical
        if penalty > 0
    }
    search = _NeighbourSearch(
        list(numeric_exprs), list(categories), penalty, k + 1, slack
    )

    # Rows with identical features share a site (feature hash). Each site is queried once, and only its
    # smallest ids can be neighbours.
    features = {**numeric_exprs, **categories}
    points = df.withColumns(features).select("event_id", *features)
    points = materialize(points.withColumn("site", md5(to_json(struct(*features)))))
    candidates = _top_k_per_site(points, ["event_id"], search.count)
    matches = _search_cells(candidates, n_points, search)

    rounded = matches.withColumn("_distance", rint(col("squared_distance") * TIE_SCALE))
    sorted_matches = sort_array(
        collect_list(struct("_distance", "neighbour_id", "squared_distance"))
    )
    top_matches = _top_k_per_site(rounded, ["_distance", "neighbour_id"], search.count)
    site_matches = top_matches.groupBy("site").agg(sorted_matches.alias("_nearest"))
    neighbours = F.slice(
        F.filter("_nearest", lambda other: other.neighbour_id != col("event_id")), 1, k
    )
    return (
        salted_left_join(
            points.select("event_id", "site"), site_matches, Groups.of(points, "site")
        )
        .select("event_id", posexplode(neighbours).alias("_index", "_other"))
        .select(
            "event_id",
            (col("_index") + 1).alias("neighbour_rank"),
            "_other.neighbour_id",
            "_other.squared_distance",
        )
    )


def _top_k_per_site(df: DataFrame, order_by: Sequence[str], k: int) -> DataFrame:
    """Return the first ``k`` rows per site, ranked by ``order_by``.

    Spark also applies the limit before the shuffle, so a skewed site does not overload a single task.
    """
    row_number = F.row_number().over(Window.partitionBy("site").orderBy(*order_by))
    return df.withColumn("_place", row_number).where(col("_place") <= k).drop("_place")


def _search_cells(
    candidates: DataFrame, n_points: int, search: _NeighbourSearch
) -> DataFrame:
    """Return ``site``, ``neighbour_id`` and ``squared_distance`` for the nearest candidates in each cell in range."""
    points_per_cell = max(
        MIN_CELL_POINTS, 4 * isqrt(n_points), ceil(n_points / MAX_CELLS)
    )
    sample_df = candidates.where(
        sample_one_in(points_per_cell // SAMPLES_PER_CELL, "site")
    )
    sample_pdf = (
        sample_df.select(*search.numeric, *search.categorical).toArrow().to_pandas()
    )
    spatial_index = Cells(search.points(sample_pdf), search.count, SAMPLES_PER_CELL)

    def assign_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            search.settle(batch, spatial_index) for batch in batches if not batch.empty
        )

    def search_own_cell(cell: pd.DataFrame) -> pd.DataFrame:
        sites = cell.drop_duplicates("site").drop(columns="event_id")
        return search.plan_visits(
            search.look_around(sites.assign(radius=np.inf), cell), spatial_index
        )

    def search_other_cell(
        cell_queries: pd.DataFrame, cell: pd.DataFrame
    ) -> pd.DataFrame:
        if cell_queries.empty or cell.empty:
            return pd.DataFrame()
        return search.look_around(cell_queries, cell)[["site", *match_schema.names]]

    match_schema = StructType.fromDDL(
        "neighbour_id array<string>, squared_distance array<double>"
    )
    indexed = materialize(
        candidates.mapInPandas(
            assign_cells, StructType(list(candidates.schema)).add("cell", "long")
        )
    )
    plan_schema = StructType.fromDDL("radius double, visits array<bigint>")
    query_schema = StructType(
        [*indexed.drop("event_id").schema, *match_schema, *plan_schema]
    )
    queries, (n_probes,) = materialize_with_metrics(
        indexed.groupBy("cell").applyInPandas(search_own_cell, query_schema),
        F.sum(size("visits")),
    )
    local_matches = queries.select("site", *match_schema.names)
    probes = queries.withColumn("cell", explode("visits")).drop(
        "visits", *match_schema.names
    )
    cell_groups = Groups.of(probes, "cell", identity=["site"])
    n_passes = ceil(
        (n_probes or 0)
        / (PASS_VISITS_PER_CORE * queries.sparkSession.sparkContext.defaultParallelism)
    )

    def run_pass(pass_index: int) -> DataFrame:
        in_pass = random_below(n_passes, SEED, "pass", "cell") == pass_index
        lhs, rhs, keys = salt_heavy_keys(
            probes.where(in_pass), indexed.where(in_pass), cell_groups
        )
        matches = (
            lhs.groupBy(*keys)
            .cogroup(rhs.groupBy(*keys))
            .applyInPandas(search_other_cell, local_matches.schema)
        )
        return materialize(matches.where(size("neighbour_id") > 0))

    all_matches = reduce(DataFrame.union, map(run_pass, range(n_passes)), local_matches)
    return all_matches.select("site", inline(arrays_zip(*match_schema.names)))
