"""Build the account-repository graph from mentions."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id, stack

from techtide.settings import BOT_SUFFIX
from techtide.sources.scratch import materialize, temporary_folder

ACCOUNT = "account"
REPOSITORY = "repository"
OPPOSITE_NODE_TYPE = {ACCOUNT: REPOSITORY, REPOSITORY: ACCOUNT}


class Network(NamedTuple):
    """A bipartite graph with numeric node ids, which keep repeated shuffles small."""

    nodes: DataFrame  # node, kind, node_name, links
    links: DataFrame  # account, repository: node ids

    def side(self, kind: str) -> DataFrame:
        """Return the nodes of one kind: accounts or repositories."""
        return self.nodes.where(col("kind") == kind)


def find_links(mentions: DataFrame) -> DataFrame:
    """Return the distinct ``account`` and ``repository`` name pairs in mentions, excluding bots."""
    login = col("actor_login")
    repo_name = col("repo_name")
    return (
        mentions.where((login != "") & (repo_name != "") & ~login.endswith(BOT_SUFFIX))
        .select(login.alias(ACCOUNT), repo_name.alias(REPOSITORY))
        .distinct()
    )


def build_network(named_edges: DataFrame) -> Network:
    """Build a graph from distinct edges by assigning a numeric id to each endpoint.

    An account and a repository with the same name get different ids.
    """
    with temporary_folder(named_edges.sparkSession, "links") as scratch_dir:
        edges = materialize(named_edges, scratch_dir)
        endpoints = stack(lit(2), lit(ACCOUNT), ACCOUNT, lit(REPOSITORY), REPOSITORY)
        nodes = materialize(
            edges.select(endpoints.alias("kind", "node_name"))
            .groupBy("kind", "node_name")
            .agg(count("*").alias("links"))
            .withColumn("node", monotonically_increasing_id())
        )
        for kind, other_kind in OPPOSITE_NODE_TYPE.items():
            node_ids = nodes.where(col("kind") == kind).select("node_name", "node")
            edges = edges.join(node_ids.toDF(kind, "node"), kind).select(
                other_kind, col("node").alias(kind)
            )
        return Network(nodes, materialize(edges.select(ACCOUNT, REPOSITORY)))
