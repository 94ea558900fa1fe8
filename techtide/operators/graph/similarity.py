"""Find the top-N most similar repositories by the Jaccard similarity of their account sets.

The result is exact, but avoids an all-pairs comparison of a high-degree account's repositories.
Among partners that share the same accounts with a repository, those with the fewest accounts are
the most similar. So of all repositories that share a set of accounts, only a *shortlist* of the
smallest can reach the top N on those accounts alone. Every top-N pair is therefore a candidate:

* with one shared account, through that account's shortlist;
* with two, through the shortlist of the repositories that have both;
* with more, through the shortlist of the repositories that have all of them, or of those with the
  same account set (the ``company`` column).

When a repository's degree is at least that of one of its accounts, enumerating account combinations
would cost more, so it is compared directly with that account's repositories.

Single-account shortlists are cheap, so they are scored first. The Nth-best match sets a threshold
(the ``bar`` field), and other partners become candidates only if their overlap could exceed it.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    getbit,
    greatest,
    least,
    lit,
    log2,
    size,
    sort_array,
    stack,
    struct,
)

from techtide.operators.graph.network import ACCOUNT, REPOSITORY
from techtide.operators.joins import skew_aware_join
from techtide.operators.ordering import top_per_group
from techtide.sources.scratch import materialize

_ACCOUNT_PAIR_KEY = [ACCOUNT, "busier"]


def links_with_degrees(edges: DataFrame) -> DataFrame:
    """Return edges as ``account``, its degree (``reach``) and a ``repo`` struct of size and name.

    Accounts linked to only one repository are dropped.
    """
    edges = materialize(edges)
    account_degrees = edges.groupBy(ACCOUNT).agg(count("*").alias("reach"))
    repo_degrees = edges.groupBy(REPOSITORY).agg(count("*").alias("size"))
    shared_edges = skew_aware_join(
        edges, account_degrees.where(col("reach") > 1), ACCOUNT
    )
    repo = struct("size", col(REPOSITORY).alias("name")).alias("repo")
    return materialize(
        skew_aware_join(shared_edges, repo_degrees, REPOSITORY).select(
            ACCOUNT, "reach", repo
        )
    )


def _build_shortlists(
    df: DataFrame, group_cols: list[str], shortlist_size: int
) -> DataFrame:
    with_sort_keys = df.withColumns(
        {"smallness": -col("repo.size"), "name": col("repo.name")}
    )
    shortlists = top_per_group(
        with_sort_keys, group_cols, ["smallness", "name"], shortlist_size
    )
    return shortlists.select(*group_cols, col("repo").alias("partner"))


def _join_shortlist(
    df: DataFrame, group_cols: list[str], shortlist_size: int
) -> DataFrame:
    """Join each row to every ``partner`` on its group's shortlist."""
    return skew_aware_join(
        df, _build_shortlists(df, group_cols, shortlist_size), group_cols
    )


def _jaccard(overlap: Column, left_col: str, right_col: str) -> Column:
    return overlap / (col(f"{left_col}.size") + col(f"{right_col}.size") - overlap)


def _exceeds_threshold(
    overlap: Column, repo: str = "repo", partner: str = "partner"
) -> Column:
    """Check whether a partner sharing ``overlap`` accounts ranks above the repository's threshold."""
    sort_keys = _jaccard(overlap, repo, partner).alias("similarity"), col(
        f"{partner}.name"
    )
    return struct(*sort_keys) > col(f"{repo}.bar")


def _build_account_pairs(edges: DataFrame, shortlist_size: int) -> DataFrame:
    """Pair each edge with every higher-degree (``busier``) account of the same repository.

    ``is_crowded`` flags account pairs with more repositories than fit on a shortlist.
    """
    sort_key = struct("reach", ACCOUNT)
    other_accounts = edges.select("repo", sort_key.alias("busier"))
    account_pairs = (
        edges.join(other_accounts, "repo")
        .where(col("busier") > sort_key)
        .select("repo", ACCOUNT, col("busier")[ACCOUNT].alias("busier"))
    )
    overflow_flags = account_pairs.groupBy(_ACCOUNT_PAIR_KEY).agg(
        (count("*") > shortlist_size).alias("is_crowded")
    )
    return skew_aware_join(account_pairs, overflow_flags, _ACCOUNT_PAIR_KEY)


def _build_account_sets(account_pairs: DataFrame) -> DataFrame:
    """Collect the ``busier`` accounts of each edge's ``is_crowded`` pairs into a set, ``company``.

    A set ``is_small`` if its subset count is at most the account's number of distinct sets.
    """
    # Each account in a set has more repositories than the set has accounts, so the set size is
    # bounded by the square root of the edge count.
    account_sets = (
        account_pairs.where("is_crowded")
        .groupBy(ACCOUNT, "repo")
        .agg(sort_array(collect_list("busier")).alias("company"))
        .where(size("company") >= 2)
    )
    set_counts = account_sets.groupBy(ACCOUNT).agg(
        count_distinct("company").alias("companies")
    )
    is_small = (size("company") <= log2("companies")).alias("is_small")
    return materialize(
        skew_aware_join(account_sets, set_counts, ACCOUNT).select(
            *account_sets.columns, is_small
        )
    )


def _explode_subsets(account_sets: DataFrame) -> DataFrame:
    """Explode each account set into one row per ``subset`` of two or more accounts."""
    bitmasks = explode(expr("sequence(1L, shiftleft(1L, size(company)) - 1)"))
    subset = F.filter("company", lambda _, index: getbit("choice", index) == 1)
    return (
        account_sets.withColumn("choice", bitmasks)
        .where(bit_count("choice") >= 2)
        .select(ACCOUNT, "repo", subset.alias("subset"))
    )


def _candidates_from_account_sets(
    account_sets: DataFrame, shortlist_size: int
) -> list[DataFrame]:
    """Generate candidate pairs that share three or more accounts.

    Small account sets are joined on their common subsets. Large sets are compared directly with
    the account's other sets, which is cheaper than enumerating their subsets.
    """

    def compare_sets(left: DataFrame, right: DataFrame) -> DataFrame:
        shortlists = _build_shortlists(right, [ACCOUNT, "company"], shortlist_size)
        # Prefix filter: skip rows with too few accounts after this one to reach the threshold.
        max_similarity = (size("company") + 1) / col("repo.size")
        eligible = left.where(max_similarity >= col("repo.bar.similarity"))
        pairs = skew_aware_join(
            eligible, shortlists.withColumnRenamed("company", "theirs"), ACCOUNT
        )
        max_overlap = least(size("company"), size("theirs")) + 1
        overlap = size(array_intersect("company", "theirs")) + 1
        return pairs.where(
            _exceeds_threshold(max_overlap)
            & _exceeds_threshold(overlap)
            & (overlap >= 3)
        )

    small_sets = account_sets.where("is_small")
    large_sets = account_sets.where("NOT is_small")
    subset_matches = _join_shortlist(
        _explode_subsets(small_sets), [ACCOUNT, "subset"], shortlist_size
    )
    return [
        subset_matches.where(_exceeds_threshold(size("subset") + 1)),
        compare_sets(small_sets, large_sets),
        compare_sets(large_sets, account_sets),
    ]


def _distinct_pairs(*candidates: DataFrame) -> DataFrame:
    repo_structs = [
        struct(f"{side}.size", f"{side}.name") for side in ("repo", "partner")
    ]
    ordered_pair = [
        least(*repo_structs).alias("small"),
        greatest(*repo_structs).alias("large"),
    ]
    pairs = reduce(DataFrame.union, (df.select(ordered_pair) for df in candidates))
    return pairs.where("small != large").distinct()


def _select_top_matches(pairs: DataFrame, edges: DataFrame, top_n: int) -> DataFrame:
    """Compute each pair's exact similarity and keep the ``top_n`` partners per ``repo``."""
    accounts = edges.select(ACCOUNT, "repo")
    both_directions = stack(lit(2), "small", "large", "large", "small").alias(
        "repo", "partner"
    )
    similarity = _jaccard(col("shared"), "repo", "partner").alias("similarity")
    scored = (
        pairs.join(accounts.toDF(ACCOUNT, "small"), "small")
        .join(accounts.toDF(ACCOUNT, "large"), [ACCOUNT, "large"], "semi")
        .groupBy("small", "large")
        .agg(count("*").alias("shared"))
        .select(both_directions, "shared")
        .select("*", similarity, "partner.name")
    )
    return top_per_group(scored, ["repo"], ["similarity", "name"], top_n)


def candidate_pairs(edges: DataFrame, shortlist_size: int) -> DataFrame:
    """Return distinct (``small``, ``large``) repository pairs that include every top-N match.

    ``shortlist_size`` must be N + 1, since a repository can appear on its own shortlist.
    """
    initial_pairs = _distinct_pairs(_join_shortlist(edges, [ACCOUNT], shortlist_size))
    initial_matches = materialize(
        _select_top_matches(initial_pairs, edges, shortlist_size - 1)
    )
    # A high-degree account fills its shortlist, so each of its repositories has an Nth-best match.
    thresholds = initial_matches.where(col("place") == shortlist_size - 1).select(
        "repo", "similarity", "name"
    )
    repo_with_threshold = (
        col("repo").withField("bar", struct("similarity", "name")).alias("repo")
    )
    hub_edges = skew_aware_join(
        edges.where(col("reach") > shortlist_size), thresholds, "repo"
    )
    hub_edges = materialize(hub_edges.select(ACCOUNT, "reach", repo_with_threshold))

    is_large = col("repo.size") >= col("reach")
    account_pairs = materialize(
        _build_account_pairs(hub_edges.where(~is_large), shortlist_size)
    )
    direct_pairs = hub_edges.where(is_large).join(
        hub_edges.selectExpr(ACCOUNT, "repo AS partner"), ACCOUNT
    )
    max_overlap = least("repo.size", "partner.size")
    return _distinct_pairs(
        initial_matches,
        _join_shortlist(account_pairs, _ACCOUNT_PAIR_KEY, shortlist_size).where(
            ~col("is_crowded") | _exceeds_threshold(lit(2))
        ),
        *_candidates_from_account_sets(
            _build_account_sets(account_pairs), shortlist_size
        ),
        direct_pairs.where(
            _exceeds_threshold(max_overlap)
            | _exceeds_threshold(max_overlap, "partner", "repo")
        ),
    )


def related_repositories(named_edges: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each repository's ``top_n`` matches by ``similarity``, then name, both descending."""
    edges = links_with_degrees(named_edges)
    return _select_top_matches(candidate_pairs(edges, top_n + 1), edges, top_n).select(
        col("repo.name").alias("repo_name"),
        "place",
        col("name").alias("related_repo"),
        col("shared").alias("shared_accounts"),
        "similarity",
    )
