"""Approximate nearest neighbour search that scales linearly with the number of points.

A forest of random projection trees (Dasgupta and Freund, 2008) partitions the space into fixed-size
leaves, with different splits per tree. Distances are computed exactly, but only within a leaf, so each
point is compared with about ``trees * leaf_size`` others regardless of dataset size. A final refinement
pass over two-hop neighbours recovers most of the true neighbours that the splits separated.
"""

import math
from collections.abc import Iterator
from functools import partial
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.operators.groups import look_up, spread, top_n_per_key
from casetide.operators.matrices import with_computed
from casetide.workspace import materialise

TREES = 16
LEAF_SIZE = 400
# The trees are built from a sample of at most this many points, which also bounds their size.
MAX_SAMPLE = 50_000


def nearest_neighbours(
    points: DataFrame, k: int, trees: int = TREES, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Find the ``k`` nearest points by ``vector`` for each string ``id``: ``neighbour``, ``distance``, ``place`` (rank).

    A true neighbour is missed only if it shares no leaf with the point and is not one of its two-hop
    neighbours. The next nearest candidate is then returned instead.
    """
    points = materialise(points.select("id", "vector"))
    leaf_neighbours = materialise(
        _select_top_k(
            _search_blocks(build_leaf_blocks(points, trees, leaf_size), 2 * k), 2 * k
        ).drop("place")
    )
    edges = leaf_neighbours.drop("distance")
    squared_diffs = F.zip_with("vector", "other", lambda x, y: (x - y) ** 2)
    two_hop_neighbours = (
        edges.toDF("id", "via")
        .join(edges.toDF("via", "neighbour"), "via")
        .where("id <> neighbour")
        .select("id", "neighbour")
        .distinct()
        .join(points, "id")
        .join(points.toDF("neighbour", "other"), "neighbour")
        .select(
            "id",
            "neighbour",
            F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), add)).alias("distance"),
        )
    )
    return _select_top_k(leaf_neighbours.unionByName(two_hop_neighbours), k)


def build_leaf_blocks(
    points: DataFrame, trees: int = TREES, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Collect the ``points`` in each leaf of each tree. Oversized leaves (e.g. from duplicates) span several rows."""
    sample = np.array(
        [
            row.vector
            for row in points.orderBy(F.xxhash64("id"), "id")
            .limit(MAX_SAMPLE)
            .collect()
        ]
    )
    forest = _ProjectionForest(
        np.unique(sample, axis=0), trees, leaves=math.ceil(points.count() / leaf_size)
    )
    points_with_leaves = with_computed(
        points, forest.leaves, "leaves ARRAY<INT>", "vector"
    )
    leaf_points = materialise(points_with_leaves).select(
        "id", "vector", F.explode("leaves").alias("leaf")
    )
    block_counts = leaf_points.groupBy("leaf").agg(
        F.ceil(F.count("*") / (2 * leaf_size)).alias("blocks")
    )
    block_points = look_up(leaf_points, block_counts, ["leaf"]).withColumn(
        "block", F.pmod(F.xxhash64("id", "leaf"), "blocks")
    )
    members = F.collect_list(F.struct("id", "vector"))
    return (
        spread(block_points, "leaf", "block")
        .groupBy("leaf", "block")
        .agg(F.sort_array(members).alias("points"))
    )


class _ProjectionForest:
    """Random projection trees stored as flat node arrays. Points above a node's hyperplane go to its right child."""

    def __init__(self, sample: np.ndarray, trees: int, leaves: int):
        rng = np.random.default_rng(0)
        nodes, planes = [(sample, leaves)] * trees, []
        while (node_id := len(planes)) < len(nodes):
            (members, num_leaves), nodes[node_id] = nodes[node_id], None
            if num_leaves <= 1 or len(members) < 2:
                planes.append((np.zeros(sample.shape[1:]), np.inf, node_id))
                continue
            direction = np.subtract(*rng.choice(members, 2, replace=False))
            offset = np.quantile(members @ direction, num_leaves // 2 / num_leaves)
            is_right = members @ direction > offset
            planes.append((direction, offset, len(nodes)))
            nodes += [
                (members[~is_right], num_leaves // 2),
                (members[is_right], num_leaves - num_leaves // 2),
            ]
        self._trees = trees
        self._directions, self._offsets, self._first_child = map(np.array, zip(*planes))

    def leaves(self, vectors: np.ndarray) -> dict[str, np.ndarray]:
        nodes = np.tile(np.arange(self._trees), (len(vectors), 1))
        while (self._first_child[nodes] != nodes).any():
            is_right = (self._directions[nodes] * vectors[:, None]).sum(
                axis=2
            ) > self._offsets[nodes]
            nodes = self._first_child[nodes] + is_right
        return {"leaves": nodes}


def _select_top_k(pairs: DataFrame, k: int) -> DataFrame:
    distinct_pairs = pairs.groupBy("id", "neighbour").agg(
        F.min("distance").alias("distance")
    )
    return top_n_per_key(distinct_pairs, ["id"], ["distance", "neighbour"], k, "place")


def _search_blocks(blocks: DataFrame, k: int) -> DataFrame:
    """Find each point's ``k`` nearest neighbours within its block."""

    def search_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from map(partial(_brute_force_knn, k), batch["id"], batch["vector"])

    arrays = blocks.select("points.id", "points.vector")
    return arrays.mapInPandas(
        search_batches, "id STRING, neighbour STRING, distance DOUBLE"
    )


def _brute_force_knn(k: int, ids: np.ndarray, vectors: np.ndarray) -> pd.DataFrame:
    vectors = np.stack(vectors)
    distance_scores = (vectors**2).sum(axis=1) - 2 * vectors @ vectors.T
    np.fill_diagonal(distance_scores, np.inf)
    num_neighbours = min(k, len(ids) - 1)
    query_idx = np.repeat(np.arange(len(ids)), num_neighbours)
    neighbour_idx = np.argpartition(distance_scores, num_neighbours, axis=1)[
        :, :num_neighbours
    ].ravel()
    distance = np.linalg.norm(vectors[query_idx] - vectors[neighbour_idx], axis=1)
    return pd.DataFrame(
        {"id": ids[query_idx], "neighbour": ids[neighbour_idx], "distance": distance}
    )
