"""Connected components using alternating large-star and small-star operations.

See Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond" (SoCC 2014). The number of iterations is logarithmic in the length of a path, the edge count
never increases, and no step collects a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    when,
)

from nearkin.operators.joins import skew_aware_join
from nearkin.workspace import materialize


def find_component_roots(pairs: DataFrame) -> DataFrame:
    """Return a materialized mapping from each non-root ``id`` to ``group_id``, the minimum id in its component."""
    edges = pairs.select(
        greatest("id_a", "id_b").alias("high"), least("id_a", "id_b").alias("low")
    )
    edges = materialize(edges.filter(col("high") != col("low")))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("id", "group_id")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``group_id`` (the minimum id reachable via ``edges``) and ``group_size`` to the distinct ``nodes``."""
    node_roots = find_component_roots(edges)
    labelled_nodes = nodes.join(node_roots, "id", "left").withColumn(
        "group_id", coalesce("group_id", "id")
    )
    component_sizes = node_roots.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    return skew_aware_join(labelled_nodes, component_sizes, "group_id", "left").select(
        *nodes.columns, "group_id", coalesce("group_size", lit(1)).alias("group_size")
    )


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    edges_with_min = skew_aware_join(
        edges, _lowest_neighbours(edges).withColumnRenamed("high", "low"), "low", "left"
    )
    return edges_with_min.select(
        "high", coalesce("lowest", "low").alias("low")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    edges_with_min = skew_aware_join(edges, _lowest_neighbours(edges), "high")
    return edges_with_min.select(
        new_high.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or has exactly one edge, pointing to a root."""
    endpoints = edges.select(
        stack(lit(2), "high", lit(True), "low", lit(False)).alias("node", "is_high")
    )
    nodes = endpoints.groupBy("node").agg(
        (bool_or("is_high") & (count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
