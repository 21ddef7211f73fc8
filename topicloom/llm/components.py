"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

The iteration count grows logarithmically with component size, and the edge count never increases.
Each step is a partial aggregation and a join that can split skewed keys, so no task has to hold an
entire component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.plans.layout import prepare_for_skew_join
from topicloom.plans.storage import ScratchSpace


def connected_components(input_edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Args:
        input_edges: Two non-null node columns. Direction, duplicates and self-loops are ignored.
        scratch: Stores the edges after each iteration, including the final result.
    """
    edges = scratch.store(_orient_edges(input_edges))
    while not _is_star_forest(edges):
        edges = scratch.store(_small_star(_large_star(edges)))
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias(
        "root"
    )
    return edges.select(*endpoints).filter("node > root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    nodes = edges.select(F.posexplode(F.array("node", "root")).alias("end", "node"))
    flagged = nodes.groupBy("node").agg(
        F.expr("min(end) = 0 AND count(*) > 1").alias("tangled")
    )
    return flagged.filter("tangled").count() == 0


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy("node").agg(F.min("root").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(
        _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges), "node")
    return _orient_edges(
        joined.select(F.expr("if(root = lowest, node, root)").alias("node"), "lowest")
    )
