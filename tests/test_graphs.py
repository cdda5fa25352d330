from itertools import pairwise
from random import Random

from tests.builders import collect_sorted_rows
from voucherflow.operators.graphs import connected_components, resolve_pointer_chains


def test_resolves_long_pointer_chain_and_returns_null_for_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 301)]
    cycles = [(1000, 1000), (1001, 1002), (1002, 1003), (1003, 1001), (1004, 1001)]
    resolved_df = resolve_pointer_chains(
        spark.createDataFrame(chain + cycles, "node long, target long")
    )
    assert collect_sorted_rows(resolved_df, "node", "target", "hops") == [
        *[(node, 0, node) for node, _ in chain],
        *[(node, None, None) for node, _ in cycles],
    ]


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    nodes = Random(0).sample(range(1000), 260)
    groups = [nodes[:150], nodes[150:152], nodes[152:]]
    hub = max(groups[2])
    edges = [
        *pairwise(groups[0]),
        *pairwise(groups[1]),
        *[(hub, node) for node in groups[2]],
    ]
    components_df = connected_components(
        spark.createDataFrame(edges + [(-1, -1)], "a long, b long")
    )
    expected = sorted((node, min(group)) for group in groups for node in group)
    assert collect_sorted_rows(components_df, "node", "component") == expected
