"""Join-based connected components (Kiveris et al. 2014, large-star and small-star)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from reachcast.llm.corpus import with_group_aggregates
from reachcast.llm.workspace import Save


def connected_components(pairs: DataFrame, checkpoint: Save) -> DataFrame:
    """Return ``(node, root)`` for every non-root node in the graph with edges ``(a, b)``.

    ``root`` is the smallest node of the component. Each iteration reconnects nodes to smaller
    neighbours until every component is a star. The edge count never grows, and neighbours are only
    ever aggregated, so a component of any size or shape stays distributed across the cluster.
    """
    endpoints = (greatest("a", "b").alias("node"), least("a", "b").alias("root"))
    edges = checkpoint(pairs.where("a <> b").select(*endpoints).distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    pairs = (("node", "root"), ("root", "node"))
    directed = (
        struct(col(a).alias("centre"), col(b).alias("neighbour")) for a, b in pairs
    )
    return edges.select(inline(array(*directed)))


def _is_star_forest(edges: DataFrame) -> bool:
    nodes = _symmetrize_edges(edges).groupBy("centre")
    nodes = nodes.agg(F.min("neighbour").alias("least"), count("*").alias("degree"))
    return nodes.where("least < centre AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    adjacency = with_group_aggregates(
        _symmetrize_edges(edges), ["centre"], least=F.min("neighbour")
    )
    return adjacency.where("neighbour > centre").select(
        col("neighbour").alias("node"), least("least", "centre").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    adjacency = with_group_aggregates(edges, ["node"], least=F.min("root"))
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return adjacency.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()
