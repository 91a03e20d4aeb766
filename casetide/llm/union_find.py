"""Connected components using local union-find on partitions of bounded size."""

from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.llm.arrays import Batches
from casetide.operators.graphs import with_component
from casetide.operators.groups import look_up
from casetide.workspace import materialise

EDGES_PER_TASK = 1_000_000


def components(edges: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Return each ``node`` in ``edges`` (``a``, ``b``) with its ``component``, identified by a member node.

    Each task builds a union-find forest from its partition of the edges. A node that appears in several
    partitions connects its local roots, and that much smaller graph is contracted in a logarithmic
    number of passes.
    """
    edges = materialise(edges)
    num_partitions = max(ceil(edges.count() / edges_per_task), 1)
    local_roots = materialise(
        edges.repartitionByRange(num_partitions, "a", "b").mapInArrow(
            _local_union_find, "node BIGINT, root BIGINT"
        )
    )
    min_roots = materialise(
        local_roots.groupBy("node").agg(F.min("root").alias("lowest"))
    )
    root_edges = look_up(local_roots, min_roots, ["node"]).select(
        F.col("root").alias("a"), F.col("lowest").alias("b")
    )
    return materialise(
        with_component(min_roots, "lowest", root_edges).select("node", "component")
    )


def _local_union_find(batches: Batches) -> Batches:
    parents: dict[int, int] = {}

    def find(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[parent]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            min_root, max_root = sorted((find(a), find(b)))
            parents[max_root] = min_root
    if parents:
        yield pa.record_batch(
            {"node": list(parents), "root": [find(node) for node in parents]}
        )
