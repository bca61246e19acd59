"""Connected components using only joins and aggregations.

The algorithm alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014), shortening paths by a constant factor per iteration. Adjacency lists are never collected: a node's
neighbours are only processed by a partially aggregated minimum and by a join that salts hot keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from orderlens.llm.staging import Stage, staged
from orderlens.operators.joins import join_lookup_tables


def connected_components(edges: DataFrame, stage: Stage = staged) -> DataFrame:
    """Return ``node, component`` for a two-column undirected edge list. A component's id is its smallest node.

    These root nodes are omitted, so a node with no row is its own component id. Self-loops, duplicate edges and
    edges with a null endpoint are ignored. ``stage`` materialises each step's output, including the result.
    """
    valid_edges = edges.toDF("a", "b").filter(col("a") != col("b"))
    parent_edges = stage(
        valid_edges.select(
            greatest("a", "b").alias("node"), least("a", "b").alias("parent")
        ).distinct()
    )
    while not _is_star_forest(parent_edges):
        parent_edges = stage(_small_star(stage(_large_star(parent_edges))))
    return parent_edges.withColumnRenamed("parent", "component")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_lookup_tables(edges, {"parent": grandparents}, "left")
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its parents to the smallest of those parents."""
    joined = join_lookup_tables(edges, {"node": _min_parents(edges)})
    new_edges = joined.select(
        explode(array("node", "parent")).alias("node"), col("least").alias("parent")
    )
    return new_edges.filter(col("node") != col("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that has a parent has degree 1."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("has_parent", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("has_parent").alias("has_parent"), count("*").alias("degree")
    )
    return degrees.filter("has_parent = 1 AND degree > 1").count() == 0
