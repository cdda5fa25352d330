from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from tests.builders import collect_sorted_rows
from voucherflow.llm.link_groups import MAX_CROSS_EDGES_PER_TASK, merge_link_components
from voucherflow.llm.runtime import ship_library

LINK_SCHEMA = "set_id long, root long, n_links long"


@pytest.fixture(autouse=True)
def library_on_executors(spark):
    ship_library(spark.sparkContext)


@pytest.mark.parametrize("max_bridges_in_task", [0, MAX_CROSS_EDGES_PER_TASK])
def test_merges_chained_components_above_and_below_cross_edge_limit(
    spark, max_bridges_in_task
):
    set_ids = Random(0).sample(range(1000), 20)
    chains = [set_ids[:12], set_ids[12:14], set_ids[14:]]
    edges = [edge for chain in chains for edge in pairwise(chain)]
    links = [(set_id, min(edge), 1) for edge in edges for set_id in edge]
    n_links = Counter(set_id for set_id, _, _ in links)
    components_df = merge_link_components(
        spark.createDataFrame(links, LINK_SCHEMA), max_bridges_in_task
    )
    assert collect_sorted_rows(
        components_df, "set_id", "component", "n_links"
    ) == sorted(
        (set_id, min(chain), n_links[set_id]) for chain in chains for set_id in chain
    )


def test_empty_input_returns_no_components(spark):
    assert merge_link_components(spark.createDataFrame([], LINK_SCHEMA)).isEmpty()
