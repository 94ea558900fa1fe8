"""Shortest-path distances between repositories. Two that share an account are one hop apart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from techtide.operators.graph.network import ACCOUNT, REPOSITORY, Network
from techtide.operators.joins import skew_aware_join
from techtide.sources.scratch import (
    materialize,
    scratch_folder,
    temporary_folder,
    write_table,
)


def _next_frontier(
    edges: DataFrame, frontier: DataFrame, prev_frontier: DataFrame
) -> DataFrame:
    """Return the next BFS frontier, counting the edges into each repository as ``reached_by``.

    The graph is undirected, so only the last two frontiers need to be checked for visited nodes.
    """
    accounts = edges.join(frontier, REPOSITORY, "semi").select(ACCOUNT).distinct()
    reached = (
        skew_aware_join(edges, accounts, ACCOUNT, "semi")
        .groupBy(REPOSITORY)
        .agg(count("*").alias("reached_by"))
    )
    return reached.join(frontier.union(prev_frontier), REPOSITORY, "anti")


def hops_from_top_repo(network: Network) -> DataFrame:
    """Return each repository's minimum ``hops`` from the highest-degree one; null if unreachable.

    Runs a breadth-first search that writes one frontier per hop. Each time it has traversed more
    than a quarter of the remaining edges, it prunes the edges of repositories in earlier frontiers.
    """
    spark = network.nodes.sparkSession
    repos = network.side(REPOSITORY)
    frontier_dir = scratch_folder(spark, "hops")

    def read_visited() -> DataFrame:
        return spark.read.schema(f"{REPOSITORY} BIGINT, hops INT").parquet(frontier_dir)

    source = (
        repos.orderBy(desc("links"), desc("node_name")).limit(1).select("node", "links")
    )
    frontier = prev_frontier = write_table(
        source.toDF(REPOSITORY, "reached_by"), f"{frontier_dir}/hops=0"
    )
    edges = network.links
    hops = 0
    edges_until_prune = network.links.count() / 4
    with temporary_folder(spark, "links") as scratch_dir:
        while traversed_count := frontier.agg(F.sum("reached_by")).first()[0]:
            if edges_until_prune < 0:
                expanded_repos = read_visited().where(col("hops") < hops)
                edges = materialize(
                    edges.join(expanded_repos, REPOSITORY, "anti"), scratch_dir
                )
                edges_until_prune = edges.count() / 4
            hops, edges_until_prune = hops + 1, edges_until_prune - traversed_count
            reached = _next_frontier(edges, frontier, prev_frontier)
            frontier, prev_frontier = (
                write_table(reached, f"{frontier_dir}/hops={hops}"),
                frontier,
            )
    return repos.join(read_visited().toDF("node", "hops"), "node", "left").select(
        col("node_name").alias("repo_name"), "hops"
    )
