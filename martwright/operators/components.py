"""Compute connected components by iterative graph contraction.

In each pass, every node is assigned to the neighbour that ranks first in a pseudo-random order, and edges are
remapped to those leaders. The graph shrinks by a constant factor per pass in expectation, so even a
chain of n nodes takes O(log n) passes, each cheaper than the last. The algorithm follows Bögeholz,
Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import skew_aware_lookup
from martwright.operators.skew import HotKeys, find_crowd
from martwright.workspace import materialize_narrow, run_concurrently


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` with an edge to another node to its ``component``, identified by one of its members.

    ``edges`` must have two non-null columns of the same type. The first pass ranks nodes by value, so
    making high-degree nodes sort first saves several passes.
    """
    pairs = edges.toDF("one", "other")
    graph = _materialize_edges(
        pairs.selectExpr("stack(2, one, other, other, one) as (node, neighbour)")
    )

    passes = []
    while not graph.isEmpty():
        leaders, hot_nodes = run_concurrently(
            graph.sparkSession,
            partial(materialize_narrow, _select_leaders(graph, len(passes))),
            partial(find_crowd, graph, ["node"]),
        )
        passes.append((leaders, hot_nodes))
        graph = _materialize_edges(_contract_graph(graph, leaders, hot_nodes))

    if not passes:
        return graph.toDF("node", "component")
    components, _ = passes.pop()
    # Only a high-degree node can lead many nodes, so a pass's hot nodes are also its hot component keys.
    for leaders, hot_nodes in reversed(passes):
        merged = skew_aware_lookup(
            leaders,
            components.toDF("component", "merged_into"),
            ["component"],
            "left",
            hot_nodes,
        )
        components = merged.selectExpr(
            "node", "coalesce(merged_into, component) as component"
        )
        if hot_nodes:
            # The lookup reads the later passes twice, so truncate the lineage to keep the plan from doubling each pass.
            components = materialize_narrow(components)
    return components


def _materialize_edges(graph: DataFrame) -> DataFrame:
    return materialize_narrow(graph.where("node != neighbour").distinct())


def _select_leaders(graph: DataFrame, pass_index: int) -> DataFrame:
    def rank_key(column: str) -> Column:
        rank = F.xxhash64(F.lit(pass_index), column) if pass_index else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(column).alias("node"))

    return graph.groupBy("node").agg(
        F.least(F.min(rank_key("neighbour")), rank_key("node"))["node"].alias(
            "component"
        )
    )


def _contract_graph(
    graph: DataFrame, leaders: DataFrame, hot_nodes: HotKeys
) -> DataFrame:
    """Replace each edge's endpoints with their leaders, one at a time, by reversing the edge. The graph is symmetric."""
    for _ in range(2):
        graph = skew_aware_lookup(graph, leaders, ["node"], crowd=hot_nodes).selectExpr(
            "neighbour as node", "component as neighbour"
        )
    return graph
