"""Tests for connected components on graphs with known results."""

import random
from itertools import pairwise

import pytest

from rollbook.operators.components import connected_components
from tests.support.frames import bag, make_df


@pytest.mark.parametrize("remainder_links", [0, 100_000])
def test_finds_components_in_chain_star_and_ring_graphs(spark, remainder_links):
    nodes = list(range(-50, 1000))
    random.Random(3).shuffle(nodes)
    chain = nodes[:600]
    star = nodes[600:1000]
    ring = nodes[1000:1048]
    pair = nodes[1048:]
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star[1:]),
        *pairwise(ring + ring[:1]),
    ]
    edges += [tuple(pair), tuple(reversed(pair))]
    result_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges), remainder_links
    )
    expected = [
        (node, min(comp), len(comp))
        for comp in (chain, star, ring, pair)
        for node in comp
    ]
    assert bag(result_df.select("node", "component", "size")) == bag(expected)
