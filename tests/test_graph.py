"""Compare the distributed graph algorithms with single-machine reference implementations."""

from collections import Counter, defaultdict, deque
from itertools import product
from random import Random
from unittest.mock import patch

import pytest

from techtide.operators.graph import (
    communities,
    components,
    core,
    hops,
    influence,
    similarity,
)
from techtide.operators.graph.network import ACCOUNT, REPOSITORY, build_network
from techtide.sources.scratch import materialize, write_table
from tests.builders import make_dataframe
from tests.comparison import rows, run_sql

Links = set[tuple[str, str]]


def random_links(
    seed: int, num_accounts: int, num_repos: int, density: float, prefix: str = ""
) -> Links:
    rng = Random(seed)
    pairs = product(range(num_accounts), range(num_repos))
    return {
        (f"{prefix}{a}", f"{prefix}{r}") for a, r in pairs if rng.random() < density
    }


def path_graph(prefix: str, length: int) -> Links:
    return {
        (f"{prefix}{n}", f"{prefix}{n + step}")
        for n in range(length)
        for step in (0, 1)
    }


def cycle_graph(prefix: str, length: int) -> Links:
    return path_graph(prefix, length) | {
        (f"{prefix}end", f"{prefix}{n}") for n in (0, length)
    }


def star_graph(account: str, num_repos: int) -> Links:
    return {(account, str(i)) for i in range(num_repos)}


# Two cycles joined by a bridge, a long dangling path, a disconnected path and a star.
HIGH_DIAMETER_GRAPH = (
    cycle_graph("a", 150)
    | cycle_graph("b", 3)
    | path_graph("bridge", 40)
    | {("left", "a0"), ("left", "bridge0"), ("right", "bridge40"), ("right", "b0")}
    | path_graph("tail", 300)
    | {("a7", "tail0")}
    | path_graph("loose", 200)
    | star_graph("star", 100)
)


def table(spark, links: Links):
    records = [{ACCOUNT: account, REPOSITORY: repo} for account, repo in sorted(links)]
    return make_dataframe(spark, records, f"{ACCOUNT} STRING, {REPOSITORY} STRING")


def read_links(data_dir: str) -> Links:
    return set(rows(run_sql(data_dir, "WITH ${links} SELECT * FROM links")))


def build_adjacency(links: Links) -> dict[tuple, set]:
    graph = defaultdict(set)
    for account, repo in links:
        graph[ACCOUNT, account].add((REPOSITORY, repo))
        graph[REPOSITORY, repo].add((ACCOUNT, account))
    return graph


def shortest_path_lengths(graph: dict, source: tuple) -> dict[tuple, int]:
    distances, queue = {source: 0}, deque([source])
    while queue:
        node = queue.popleft()
        for neighbor in graph[node] - distances.keys():
            distances[neighbor] = distances[node] + 1
            queue.append(neighbor)
    return distances


def reference_k_core(links: Links) -> list[tuple]:
    graph = build_adjacency(links)
    while pruned := {node for node in graph if len(graph[node]) < 2}:
        graph = {
            node: neighbors - pruned
            for node, neighbors in graph.items()
            if node not in pruned
        }
    return sorted((*node, len(neighbors)) for node, neighbors in graph.items())


def reference_influence(links: Links) -> list[tuple]:
    graph = build_adjacency(links)
    ranks = dict.fromkeys(graph, 1.0)
    for _ in range(120):
        ranks = {
            u: 0.15 + 0.85 * sum(ranks[v] / len(graph[v]) for v in graph[u])
            for u in graph
        }
    return [
        (*u, len(graph[u]), pytest.approx(ranks[u], rel=0.001)) for u in sorted(graph)
    ]


def reference_related_repos(links: Links) -> list[tuple]:
    accounts_by_repo = {
        name: accounts
        for (kind, name), accounts in build_adjacency(links).items()
        if kind == REPOSITORY
    }
    related = []
    for repo, accounts in accounts_by_repo.items():
        candidates = [
            (
                len(accounts & other_accounts) / len(accounts | other_accounts),
                other_repo,
                len(accounts & other_accounts),
            )
            for other_repo, other_accounts in accounts_by_repo.items()
            if other_repo != repo and accounts & other_accounts
        ]
        for rank, (jaccard, other_repo, shared_count) in enumerate(
            sorted(candidates, reverse=True)[:5], start=1
        ):
            related.append((repo, rank, other_repo, shared_count, jaccard))
    return sorted(related)


def modularity(links: Links, community: dict) -> float:
    graph = build_adjacency(links)
    volumes = Counter(community[node] for node in graph for _ in graph[node])
    internal_edges = sum(
        community[ACCOUNT, a] == community[REPOSITORY, r] for a, r in links
    )
    return internal_edges / len(links) - sum(
        (volume / 2 / len(links)) ** 2 for volume in volumes.values()
    )


@pytest.fixture(scope="module")
def stringy_network(spark):
    return build_network(table(spark, HIGH_DIAMETER_GRAPH))


def test_connected_components_handle_long_paths(stringy_network):
    graph = build_adjacency(HIGH_DIAMETER_GRAPH)
    expected = []
    for source in ("a0", "loose0", "0"):
        members = shortest_path_lengths(graph, (REPOSITORY, source))
        repos = [name for kind, name in members if kind == REPOSITORY]
        expected += [
            (name, min(repos), len(repos), len(members) - len(repos)) for name in repos
        ]
    assert rows(components.repo_networks(stringy_network)) == sorted(expected)


def test_k_core_keeps_bridges_and_prunes_dangling_paths(stringy_network):
    assert rows(core.core_members(stringy_network)) == reference_k_core(
        HIGH_DIAMETER_GRAPH
    )


def test_pagerank_converges_on_paths_and_stars(stringy_network):
    assert rows(influence.compute_pagerank(stringy_network)) == reference_influence(
        HIGH_DIAMETER_GRAPH
    )


def test_hop_counts_match_shortest_paths(spark):
    links = (
        cycle_graph("r", 10)
        | {("extra", "r4"), ("extra", "r2")}
        | path_graph("apart", 2)
    )
    distances = shortest_path_lengths(build_adjacency(links), (REPOSITORY, "r4"))
    expected = {repo: distances.get((REPOSITORY, repo)) for _, repo in links}
    actual = dict(rows(hops.hops_from_top_repo(build_network(table(spark, links)))))
    assert actual == {
        repo: distance and distance // 2 for repo, distance in expected.items()
    }


@pytest.mark.parametrize(
    "links",
    [
        pytest.param(
            cycle_graph("a", 40)
            | star_graph("a20", 9)
            | {(account, "a3") for account in "xyz"},
            id="ring",
        ),
        pytest.param(random_links(7, 300, 300, 0.006), id="sparse"),
    ],
)
def test_bfs_writes_only_frontiers_and_prunes_traversed_edges(spark, links):
    graph = build_adjacency(links)
    repos = [node for node in graph if node[0] == REPOSITORY]
    distances = shortest_path_lengths(
        graph, max(repos, key=lambda repo: (len(graph[repo]), repo))
    )
    network = build_network(table(spark, links))
    with (
        patch.object(hops, "write_table", wraps=write_table) as write_spy,
        patch.object(hops, "materialize", wraps=materialize) as materialize_spy,
    ):
        actual = dict(rows(hops.hops_from_top_repo(network)))
    assert actual == {
        repo[1]: distances[repo] // 2 if repo in distances else None for repo in repos
    }
    rows_written = spark.read.parquet(
        *(call.args[1] for call in write_spy.mock_calls)
    ).count()
    assert rows_written == len(distances.keys() & repos)
    assert 0 < materialize_spy.call_count <= len(links).bit_length()


@pytest.mark.parametrize(
    "links",
    [
        pytest.param(random_links(1, 12, 150, 0.5), id="dense"),
        pytest.param(random_links(9, 14, 900, 0.3), id="mixed teams"),
        pytest.param(random_links(2, 5, 300, 0.7), id="few accounts"),
        pytest.param(random_links(3, 80, 25, 0.4), id="large repositories"),
        pytest.param(
            random_links(4, 200, 300, 0.01)
            | star_graph("x", 300)
            | star_graph("y", 200),
            id="hubs",
        ),
        pytest.param(
            random_links(5, 60, 200, 0.04)
            | star_graph("x", 200)
            | star_graph("y", 200)
            | star_graph("z", 200),
            id="team",
        ),
    ],
)
def test_related_repositories_match_reference(spark, links):
    assert rows(
        similarity.related_repositories(table(spark, links))
    ) == reference_related_repos(links)


def test_candidate_pairs_are_bounded_for_high_degree_accounts(spark):
    links = (
        random_links(6, 500, 3000, 0.001)
        | star_graph("x", 3000)
        | star_graph("y", 3000)
        | star_graph("z", 2000)
    )
    candidates = similarity.candidate_pairs(
        similarity.links_with_degrees(table(spark, links)), 6
    )
    assert candidates.count() < 6 * len(links)


def test_candidate_pairs_are_bounded_for_varied_sets_of_high_degree_accounts(spark):
    rng, num_repos = Random(8), 20_000
    links = {
        (str(account), str(repo))
        for repo in range(num_repos)
        for account in rng.sample(range(25), 4)
    }
    candidates = similarity.candidate_pairs(
        similarity.links_with_degrees(table(spark, links)), 6
    )
    assert candidates.count() < 6 * 2**4 * num_repos


def test_candidate_pairs_are_bounded_for_large_distinct_account_sets(spark):
    rng, num_repos = Random(9), 2000
    links = {
        (str(account), str(repo))
        for repo in range(num_repos)
        for account in rng.sample(range(100), 12)
    }
    candidates = similarity.candidate_pairs(
        similarity.links_with_degrees(table(spark, links)), 6
    )
    assert candidates.count() < 50 * num_repos


def test_detects_planted_communities(spark):
    groups = "abcd"
    links = {(f"{src}0", f"{dst}1") for src, dst in product(groups, groups)}
    for seed, prefix in enumerate(groups):
        links |= random_links(seed, 12, 12, 0.5, prefix)
    members = communities.find_communities(build_network(table(spark, links)))
    assignments = {
        (name[0], group) for name, group in rows(members.select("node_name", "group"))
    }
    assert len(assignments) == len({group for _, group in assignments}) == len(groups)
