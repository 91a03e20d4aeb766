"""Transitive alias resolution and connected components, in a logarithmic number of iterations."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.operators.names import apply_aliases
from casetide.workspace import materialise


def follow_chains(aliases: DataFrame) -> DataFrame:
    """Resolve each ``raw_name`` transitively through the alias table.

    Returns the ``resolved`` name and the number of ``hops``, or nulls with ``looped`` set if the chain
    reaches a cycle. Each iteration self-joins the chains, doubling the length covered (pointer jumping).
    """
    chains = aliases.filter(F.col("raw_name") != F.col("canonical_name")).select(
        "raw_name",
        F.col("canonical_name").alias("resolved"),
        F.lit(1).cast("long").alias("hops"),
        F.lit(True).alias("looped"),
    )
    # Each iteration resolves at least one acyclic chain, so once progress stops only cyclic chains remain.
    prev_unresolved, num_unresolved = None, -1
    while num_unresolved not in (0, prev_unresolved):
        next_hops = chains.select(
            F.col("raw_name").alias("resolved"), F.struct("*").alias("onward")
        )
        extended = chains.join(next_hops, "resolved", "left").select(
            "raw_name",
            F.coalesce("onward.resolved", "resolved").alias("resolved"),
            (F.col("hops") + F.zeroifnull("onward.hops")).alias("hops"),
            F.coalesce("onward.looped", F.lit(False)).alias("looped"),
        )
        chains = materialise(extended)
        prev_unresolved = num_unresolved
        num_unresolved = chains.filter("looped").count()
    return chains.withColumns(
        {name: F.when(~F.col("looped"), F.col(name)) for name in ("resolved", "hops")}
    )


def with_component(nodes: DataFrame, column: str, edges: DataFrame) -> DataFrame:
    """Label each node with its connected ``component`` in the graph defined by ``edges`` (``a``, ``b``).

    Each iteration contracts every node into the lowest-hash node among itself and its neighbours. With
    a new hash seed per iteration, the graph shrinks by a constant factor on average, even if it is one
    long path (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    labelled = nodes.withColumn("component", F.col(column))
    for seed in count():
        edges = materialise(edges.filter(F.col("a") != F.col("b")).distinct())
        if not edges.count():
            return labelled
        min_endpoint = F.least(
            *(
                F.struct(
                    F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("node")
                )
                for endpoint in "ab"
            )
        )
        representatives = materialise(
            edges.select(
                F.explode(F.array("a", "b")).alias("raw_name"),
                min_endpoint.alias("lowest"),
            )
            .groupBy("raw_name")
            .agg(F.min("lowest")["node"].alias("canonical_name"))
        )
        edges = apply_aliases(
            apply_aliases(edges, "a", representatives), "b", representatives
        )
        labelled = apply_aliases(labelled, "component", representatives)
