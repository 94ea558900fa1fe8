"""Connected components of the graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from techtide.operators.graph.contraction import (
    symmetrize_edges,
    resolve_groups,
    relabel,
)
from techtide.operators.graph.network import REPOSITORY, Network
from techtide.operators.joins import skew_aware_join
from techtide.sources.scratch import materialize, temporary_folder


def _group_by_two_hop_min(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its lowest-hash neighbour or that neighbour's own, whichever hashes lower.

    Looking two hops ahead contracts a star in one iteration, regardless of its centre's hash.
    """

    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    min_neighbours = (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(min_by("neighbour", hash_node("neighbour")).alias("near"))
    )
    group = when(hash_node("near") < hash_node("far"), col("near")).otherwise(
        col("far")
    )
    return skew_aware_join(
        min_neighbours, min_neighbours.toDF("near", "far"), "near"
    ).select("node", group.alias("group"))


def connected_components(
    nodes: DataFrame, edges: DataFrame, scratch_dir: str
) -> DataFrame:
    """Add a ``group`` column identifying the connected component of each numeric ``node`` id.

    Each iteration contracts the graph to about half its nodes or fewer, even along chains
    (randomised contraction; Bögeholz, Brand and Todor 2020). The result lazily reads tables in
    ``scratch_dir``.
    """
    mappings: list[DataFrame] = []
    while not edges.isEmpty():
        mappings.append(
            materialize(_group_by_two_hop_min(edges, seed=len(mappings)), scratch_dir)
        )
        endpoints = edges.columns
        contracted = relabel(edges, mappings[-1], *endpoints).select(
            least(*endpoints).alias("low"), greatest(*endpoints).alias("high")
        )
        edges = materialize(contracted.where("low < high").distinct(), scratch_dir)
    return resolve_groups(nodes, mappings)


def repo_networks(network: Network) -> DataFrame:
    """Label each repository with its ``network``: the lowest repository name in its component."""
    is_repo = col("kind") == REPOSITORY
    with temporary_folder(network.nodes.sparkSession, "components") as scratch_dir:
        members = materialize(
            connected_components(network.nodes, network.links, scratch_dir)
        )
    components = members.groupBy("group").agg(
        F.min(when(is_repo, col("node_name"))).alias("network"),
        count_if(is_repo).alias("network_repos"),
        count_if(~is_repo).alias("network_accounts"),
    )
    repos = members.where(is_repo).select("group", col("node_name").alias("repo_name"))
    return skew_aware_join(repos, components, "group").drop("group")
