"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

No step increases the edge count, and the number of steps is logarithmic in the component size. Adjacency
lists are never collected: each step is a partial aggregation and a join whose skewed partitions can be split.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from daybreak.llm.workspace import Workspace
from daybreak.operators.joins import lookup_join


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's smallest node.

    Edges must point from ``high`` to a smaller ``low``. The smallest node of each component is omitted.
    The result is only valid for the lifetime of ``workspace``.
    """
    edges = edges.select("high", "low")
    while not _is_star_forest(edges):
        edges = workspace.stage(
            _small_star(workspace.stage(_large_star(edges))).distinct()
        )
    return edges.selectExpr("high AS node", "low AS component")


def _min_neighbours(edges: DataFrame, key_column: str) -> DataFrame:
    return edges.groupBy(col("high").alias(key_column)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, itself included."""
    joined = lookup_join(edges, _min_neighbours(edges, "low"), ["low"])
    return joined.selectExpr("high", "coalesce(smallest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges, "high"), ["high"], "inner")
    return joined.selectExpr("IF(low = smallest, high, low) AS high", "smallest AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(is_high) AND count(*) > 1 AS inner"))
        .filter("inner")
        .isEmpty()
    )
