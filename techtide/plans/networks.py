"""Graph queries over AI repositories and the accounts that connect them."""

from pyspark.sql import DataFrame, SparkSession

from techtide.operators.graph import (
    communities,
    components,
    core,
    hops,
    influence,
    similarity,
)
from techtide.operators.graph.network import Network, build_network, find_links
from techtide.plans.inputs import stored_mentions
from techtide.sources.scratch import materialize


def _network(spark: SparkSession, data_dir: str) -> Network:
    return build_network(find_links(stored_mentions(spark, data_dir)))


def related_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each AI repository's five most similar repositories by shared accounts."""
    return similarity.related_repositories(find_links(stored_mentions(spark, data_dir)))


def repo_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group AI repositories into connected components linked by shared accounts."""
    return components.repo_networks(_network(spark, data_dir))


def repo_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score repositories and accounts by PageRank rather than raw counts."""
    return influence.compute_pagerank(_network(spark, data_dir))


def hops_from_leading_repository(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each AI repository's hop distance from the one with the most accounts."""
    return hops.hops_from_top_repo(_network(spark, data_dir))


def core_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graph's k-core, excluding one-off accounts and single-account repositories."""
    return core.core_members(_network(spark, data_dir))


def repo_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign repositories and accounts to communities and list each community's top keywords."""
    columns = ["actor_login", "repo_name", "keyword"]
    mentions = materialize(stored_mentions(spark, data_dir).select(columns).distinct())
    members = communities.find_communities(build_network(find_links(mentions)))
    return communities.describe_communities(members, mentions)
