"""Connected components of accounts and merchants linked by fraudulent transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
)

from swipewatch.functions.metrics import is_fraud
from swipewatch.operators.skew import Groups, salted_left_join
from swipewatch.operators.windows import Frame, Min, add_running_aggregates
from swipewatch.sources.scratch import materialize, materialize_with_metrics

_EDGE = ("node", "other")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with ``root``, the smallest node in its connected component.

    ``edges`` holds undirected (``node``, ``other``) pairs. The algorithm alternates the large-star and
    small-star steps of Kiveris et al. (2014). The edge count never increases, and the number of iterations
    grows with the logarithm of a component's size rather than with its diameter.
    """
    node = col("node")
    other = col("other")
    min_neighbour = col("least")
    oriented_edges = edges.select(
        greatest(*_EDGE).alias("node"), least(*_EDGE).alias("other")
    )
    stars, n_edges, n_changed = oriented_edges.where(node != other), None, None
    while n_changed != 0:
        by_other, by_node = (
            Groups.of(stars, key, identity=_EDGE, n_rows=n_edges)
            for key in ("other", "node")
        )
        # Large-star: connect each node's larger neighbours to the smallest node in its neighbourhood.
        min_neighbours = (
            stars.groupBy("node").agg(F.min("other")).toDF("other", "least")
        )
        large_star = salted_left_join(stars, min_neighbours, by_other).select(
            node,
            coalesce(min_neighbour, other).alias("other"),
            min_neighbour.isNotNull().alias("moved"),
        )
        # Small-star: connect each node and its smaller neighbours to the smallest of them.
        small_star = add_running_aggregates(
            large_star, by_node, ["other"], least=Min("other", Frame.WHOLE)
        ).select(
            when(other == min_neighbour, node).otherwise(other).alias("node"),
            min_neighbour.alias("other"),
            (col("moved") | (other != min_neighbour)).alias("moved"),
        )
        distinct_edges = small_star.groupBy(*_EDGE).agg(F.max("moved").alias("moved"))
        stars, (n_edges, n_changed) = materialize_with_metrics(
            distinct_edges, count("*"), count_if("moved")
        )
    members = (
        stars.select(*_EDGE)
        .union(stars.select(other, other))
        .union(oriented_edges.where(node == other))
    )
    return members.groupBy("node").agg(F.min("other").alias("root"))


def find_fraud_groups(labelled: DataFrame) -> DataFrame:
    """Return each account and merchant involved in fraud, with its group's id (smallest account) and size."""

    def build_node(entity_type: str, id_column: str) -> Column:
        return struct(
            lit(entity_type).alias("entity_type"), col(id_column).alias("entity_id")
        )

    # Accounts sort before merchants, so the root of a group is always its smallest account.
    edge = [
        build_node("account", "account_number").alias("node"),
        build_node("merchant", "merchant_id").alias("other"),
    ]
    fraud_edges = materialize(
        labelled.where(is_fraud()).groupBy(*edge).agg(count("*").alias("frauds"))
    )
    account_frauds = fraud_edges.groupBy("node").agg(F.sum("frauds").alias("frauds"))
    members = materialize(
        connected_components(fraud_edges).join(account_frauds, "node", "left")
    )
    is_account = col("node.entity_type") == "account"
    group_sizes = members.groupBy("root").agg(
        count_if(is_account).alias("group_accounts"),
        count_if(~is_account).alias("group_merchants"),
        F.sum("frauds").alias("group_frauds"),
    )
    return salted_left_join(
        members, group_sizes, Groups.of(members, "root", identity=["node"])
    ).select(
        "node.*", col("root.entity_id").alias("group_id"), *group_sizes.columns[1:]
    )
