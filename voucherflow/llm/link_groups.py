"""Build connected components of sets from the per-tile star graphs of the similarity join.

The join has already merged the components within each tile. Assigning each set to its lowest root
merges most of the rest in one shuffle, leaving only the cross edges (*bridges*) between roots.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voucherflow.llm.set_filters import union_roots
from voucherflow.operators.graphs import connected_components
from voucherflow.operators.joins import skew_join
from voucherflow.sources.scratch import stage

# Up to this many cross edges (16 MB) are merged in a single task. More require iterative joins.
MAX_CROSS_EDGES_PER_TASK = 1_000_000


def merge_link_components(
    links: DataFrame, max_cross_edges_per_task: int = MAX_CROSS_EDGES_PER_TASK
) -> DataFrame:
    """Reduce ``links`` (set_id, root, n_links) to one row (set_id, component, n_links) per set.

    Every root must also appear as a set with itself as root. ``component`` is the lowest root that
    the set is connected to, and ``n_links`` is summed per set. ``max_cross_edges_per_task`` only
    selects the algorithm and does not affect the result.
    """
    set_window = Window.partitionBy("set_id").orderBy("root")
    unbounded_window = set_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_min_root = stage(
        links.select(
            "set_id",
            "root",
            F.min("root").over(unbounded_window).alias("home"),
            F.sum("n_links").over(unbounded_window).alias("n_links"),
            (F.row_number().over(set_window) == 1).alias("is_first"),
        )
    )
    bridges = with_min_root.filter("root != home").selectExpr("root AS a", "home AS b")
    if bridges.count() <= max_cross_edges_per_task:
        components = bridges.repartition(1).mapInArrow(
            _merge_components, "node long, component long"
        )
    else:
        components = connected_components(bridges)
    components = stage(components.withColumnRenamed("node", "home"))
    return skew_join(
        with_min_root.filter("is_first"), components, ["home"], "left"
    ).select("set_id", F.coalesce("component", "home").alias("component"), "n_links")


def _merge_components(bridges: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in bridges
    ]
    if endpoints:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = union_roots(np.arange(len(nodes)), *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
