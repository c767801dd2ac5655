from itertools import pairwise
from random import Random

from tests.support import create_df, collect_sorted_rows
from topicworks.operators.components import connected_components


def test_finds_components_in_chain_star_and_random_graphs(spark):
    rng = Random(7)
    chain_nodes = rng.sample(range(200), 200)
    star_edges = [(350, leaf) for leaf in range(300, 400)]
    random_edges = [
        (rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(70)
    ]
    edges = [
        *pairwise(chain_nodes),
        *star_edges,
        *random_edges,
        *random_edges,
        (999, 999),
    ]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))

    result_df = connected_components(create_df(spark, "a int, b int", edges), "a", "b")
    assert collect_sorted_rows(result_df) == sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
