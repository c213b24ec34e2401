"""Cogroup query rows with their candidate rows, keeping each cogroup bounded in size.

An index assigns every row a ``group``, such as a posting list or a bucket. Most groups form a single cogroup. An
oversized group is split into blocks on both sides, and each query block is paired with each candidate block once.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swipewatch.operators.skew import Groups, salted_left_join
from swipewatch.sources.scratch import materialize_with_metrics

COGROUP_KEYS = ("group", "part")


def arrange_meetings(
    rows: DataFrame, identity: str, weight: Column, block_weight: int
) -> DataFrame:
    """Add a ``part`` column that identifies the block pair, replicating rows where a group is split.

    ``rows`` must have a ``group`` column and a ``seeks`` flag marking query rows, and should be cheap to scan.
    The total weight on each side of a cogroup is limited to roughly ``block_weight``.
    """
    is_query = col("seeks")

    def count_blocks(side_filter: Column) -> Column:
        return greatest(ceil(F.sum(when(side_filter, weight)) / block_weight), lit(1))

    block_counts = rows.groupBy("group").agg(
        count_blocks(is_query).alias("_seeking"),
        count_blocks(~is_query).alias("_sought"),
    )
    oversized_groups, (n_oversized,) = materialize_with_metrics(
        block_counts.where(col("_seeking") * col("_sought") > 1), count("*")
    )
    if not n_oversized:
        return rows.withColumn("part", lit(0).cast("long"))
    n_query_blocks, n_candidate_blocks = (
        coalesce(name, lit(1)) for name in ("_seeking", "_sought")
    )
    block_id = pmod(
        xxhash64(identity), when(is_query, n_query_blocks).otherwise(n_candidate_blocks)
    )
    paired_block_id = col("_other")
    return (
        salted_left_join(
            rows, oversized_groups, Groups.of(rows, "group", identity=[identity])
        )
        .withColumn(
            "_other",
            explode(
                sequence(
                    lit(0),
                    when(is_query, n_candidate_blocks).otherwise(n_query_blocks) - 1,
                )
            ),
        )
        .select(
            *rows.columns,
            when(is_query, block_id * n_candidate_blocks + paired_block_id)
            .otherwise(paired_block_id * n_candidate_blocks + block_id)
            .alias("part"),
        )
    )


def hold_meetings(
    arranged: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``search`` to the query and candidate rows of each cogroup, skipping cogroups with an empty side."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def search_cogroup(cogroup):
        queries = cogroup.filter(cogroup["seeks"])
        candidates = cogroup.filter(pc.invert(cogroup["seeks"]))
        if not len(queries) or not len(candidates):
            return arrow_schema.empty_table()
        return search(queries, candidates).select(arrow_schema.names).cast(arrow_schema)

    return arranged.groupBy(*COGROUP_KEYS).applyInArrow(search_cogroup, schema)
