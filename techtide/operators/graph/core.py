"""The 2-core of the graph: the maximal subgraph in which every node has degree 2 or more."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from techtide.operators.graph.components import connected_components
from techtide.operators.graph.contraction import symmetrize_edges
from techtide.operators.graph.network import Network
from techtide.operators.joins import skew_aware_join
from techtide.sources.scratch import materialize, temporary_folder

# Peeling shortens a dangling chain by two edges per iteration. At this interval, any remaining
# chains are pruned entirely, which costs more but does not depend on their length.
_CHAIN_PRUNE_INTERVAL = 16


def _degrees(edges: DataFrame) -> DataFrame:
    return symmetrize_edges(edges).groupBy("node").agg(F.count("*").alias("degree"))


def _filter_by_endpoints(edges: DataFrame, nodes: DataFrame, how: str) -> DataFrame:
    """Keep the edges with both endpoints (``"semi"``) or neither (``"anti"``) in ``nodes``."""
    for endpoint in edges.columns:
        edges = skew_aware_join(
            edges, nodes.select("node").toDF(endpoint), endpoint, how
        )
    return edges


def _peel(edges: DataFrame) -> DataFrame:
    # Avoid an anti join: Spark eliminates it if the right side is empty, losing the skew handling.
    for endpoint in edges.columns:
        non_leaf_nodes = (
            edges.groupBy(endpoint).count().where(col("count") > 1).select(endpoint)
        )
        edges = skew_aware_join(edges, non_leaf_nodes, endpoint, "semi")
    return edges


def _prune_dangling_chains(edges: DataFrame, scratch_dir: str) -> DataFrame:
    chain_nodes = materialize(_degrees(edges).where(col("degree") <= 2), scratch_dir)
    chain_edges = materialize(
        _filter_by_endpoints(edges, chain_nodes, "semi"), scratch_dir
    )
    chains = materialize(
        connected_components(chain_nodes, chain_edges, scratch_dir), scratch_dir
    )
    dangling_groups = chains.where(col("degree") == 1).select("group")
    return _filter_by_endpoints(
        edges, chains.join(dangling_groups, "group", "semi"), "anti"
    )


def core_members(network: Network) -> DataFrame:
    """Return the nodes of the 2-core, with their degree within it as ``core_links``."""
    edges = network.links
    edge_count = network.links.count()
    with temporary_folder(edges.sparkSession, "core") as scratch_dir:
        for iteration in count(1):
            prune_chains = iteration % _CHAIN_PRUNE_INTERVAL == 0
            remaining = (
                _prune_dangling_chains(edges, scratch_dir)
                if prune_chains
                else _peel(edges)
            )
            edges = materialize(remaining.select(network.links.columns), scratch_dir)
            edge_count, previous_count = edges.count(), edge_count
            if edge_count == previous_count:
                break
        members = network.nodes.join(_degrees(edges), "node")
        return materialize(
            members.select("kind", "node_name", col("degree").alias("core_links"))
        )
