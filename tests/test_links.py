"""Tests for connected components on graphs with a known structure."""

import random

from swipewatch.operators.links import connected_components
from swipewatch.sources.tables import create_local_table


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (999, 500),
        (2000, 2000),
    ]
    roots = dict(
        connected_components(
            create_local_table(spark, edges, "node int, other int")
        ).collect()
    )
    assert roots == {
        **dict.fromkeys(chain, 0),
        **dict.fromkeys([*range(500, 700), 999], 500),
        2000: 2000,
    }
