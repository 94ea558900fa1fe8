"""Community detection by modularity optimization."""

from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count_if,
    greatest,
    least,
    lit,
    max_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from techtide.operators.graph.contraction import (
    symmetrize_edges,
    resolve_groups,
    relabel,
)
from techtide.operators.graph.network import (
    ACCOUNT,
    OPPOSITE_NODE_TYPE,
    REPOSITORY,
    Network,
)
from techtide.operators.joins import skew_aware_join
from techtide.operators.ordering import top_per_group
from techtide.sources.scratch import materialize, temporary_folder


def _modularity(edges: DataFrame, total_weight: int) -> float:
    internal_weight = F.sum(
        when(col("node") == col("neighbour"), col("weight")).otherwise(0)
    )
    term = internal_weight / total_weight - (F.sum("weight") / total_weight) ** 2
    return (
        edges.groupBy("node").agg(term.alias("term")).agg(F.sum("term")).first()[0]
        or 0.0
    )


def _best_merges(edges: DataFrame, total_weight: int) -> DataFrame:
    """Map each community to its highest-gain neighbour, if that is larger and not itself moving."""
    volumes = edges.groupBy("node").agg(F.sum("weight").alias("volume"))
    candidates = skew_aware_join(edges.where("node != neighbour"), volumes, "node")
    candidates = skew_aware_join(
        candidates, volumes.toDF("neighbour", "other_volume"), "neighbour"
    )
    scored_merge = struct(
        (
            col("weight") - col("volume") * 1.0 * col("other_volume") / total_weight
        ).alias("gain"),
        xxhash64(least("node", "neighbour"), greatest("node", "neighbour")).alias(
            "lot"
        ),
        (array("other_volume", "neighbour") > array("volume", "node")).alias(
            "is_larger"
        ),
        col("neighbour").alias("group"),
    )
    proposals = (
        candidates.groupBy("node")
        .agg(F.max(scored_merge).alias("best"))
        .where((col("best.gain") > 0) & col("best.is_larger"))
        .select("node", "best.group")
    )
    return skew_aware_join(
        proposals, proposals.select("node").toDF("group"), "group", "anti"
    )


def _merge_levels(
    network: Network, edge_count: int, min_gain: float, scratch_dir: str
) -> DataFrame:
    total_weight = 2 * edge_count
    edges = symmetrize_edges(network.links).withColumn("weight", lit(1).cast("long"))
    mappings = []
    modularity = _modularity(edges, total_weight)
    gain = inf
    while gain > min_gain:
        mapping = materialize(_best_merges(edges, total_weight), scratch_dir)
        grouped_edges = relabel(edges, mapping, "node", "neighbour").groupBy(
            "node", "neighbour"
        )
        edges = materialize(
            grouped_edges.agg(F.sum("weight").alias("weight")), scratch_dir
        )
        gain = _modularity(edges, total_weight) - modularity
        if gain > 0:
            mappings.append(mapping)
            modularity += gain
    return materialize(resolve_groups(network.nodes, mappings), scratch_dir)


def _reassign_communities(
    network: Network, kind: str, fixed_nodes: DataFrame, edge_count: int
) -> DataFrame:
    """Assign each node of one kind to its highest-gain community, holding the other kind fixed.

    The graph is bipartite, so all nodes of one kind can be reassigned in parallel (Barber 2007).
    """
    other_kind = OPPOSITE_NODE_TYPE[kind]
    volumes = fixed_nodes.groupBy("group").agg(F.sum("links").alias("volume"))
    candidates = (
        network.links.join(
            fixed_nodes.select("node", "group").toDF(other_kind, "group"), other_kind
        )
        .groupBy(col(kind).alias("node"), "group")
        .count()
        .join(network.side(kind).select("node", "links"), "node")
    )
    gain = col("count") - col("links") / edge_count * col("volume")
    assignments = (
        skew_aware_join(candidates, volumes, "group")
        .groupBy("node")
        .agg(max_by("group", struct(gain, "group")).alias("group"))
    )
    return network.side(kind).join(assignments, "node")


def find_communities(network: Network, min_gain: float = 0.0) -> DataFrame:
    """Return the nodes with their community id in ``group``.

    Communities are merged and the graph is contracted level by level while modularity improves by
    more than ``min_gain``. A refinement pass then reassigns nodes misplaced by an early merge.
    Accounts are reassigned after repositories so that no account ends up in a singleton community.
    """
    edge_count = network.links.count()
    with temporary_folder(network.nodes.sparkSession, "communities") as scratch_dir:
        merged = _merge_levels(network, edge_count, min_gain, scratch_dir)
        accounts = merged.where(col("kind") == ACCOUNT)
        repos = materialize(
            _reassign_communities(network, REPOSITORY, accounts, edge_count),
            scratch_dir,
        )
        return materialize(
            repos.unionByName(
                _reassign_communities(network, ACCOUNT, repos, edge_count)
            )
        )


def describe_communities(
    members: DataFrame, mentions: DataFrame, top_n: int = 3
) -> DataFrame:
    """Label each member with its ``community``, named after the highest-degree repository in it.

    ``leading_technologies`` lists the keywords mentioned by the most repositories in the community.
    """
    is_repo = col("kind") == REPOSITORY
    repos = members.where(is_repo).select("group", col("node_name").alias("repo_name"))
    keyword_counts = (
        mentions.select("repo_name", "keyword")
        .distinct()
        .join(repos, "repo_name")
        .groupBy("group", "keyword")
        .count()
    )
    ranked_keywords = sort_array(collect_list(struct("place", "keyword")))["keyword"]
    technologies = (
        top_per_group(keyword_counts, ["group"], ["count", "keyword"], top_n)
        .groupBy("group")
        .agg(array_join(ranked_keywords, ",").alias("leading_technologies"))
    )
    communities = members.groupBy("group").agg(
        max_by("node_name", struct(is_repo, "links", "node_name")).alias("community"),
        count_if(is_repo).alias("community_repos"),
        count_if(~is_repo).alias("community_accounts"),
    )
    member_names = members.select("group", "kind", "node_name")
    return skew_aware_join(
        member_names, communities.join(technologies, "group"), "group"
    ).drop("group")
