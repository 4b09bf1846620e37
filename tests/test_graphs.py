"""Test graph algorithms against brute force on hubs, chains, cycles and disconnected components."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from feedtally.graph import suggestions
from feedtally.graph.communities import communities
from feedtally.graph.components import components
from feedtally.graph.follows import reach_of_most_followed
from feedtally.graph.pagerank import pagerank
from feedtally.graph.suggestions import follow_suggestions
from feedtally.graph.threads import threads
from feedtally.sources.scratch import Scratch
from tests.support import make_df, rows

NAMES = [f"n{i:02}" for i in range(60)]


def make_edge_case_graph() -> set[tuple[str, str]]:
    rng = random.Random(6)
    edges = {tuple(rng.sample(NAMES, 2)) for _ in range(70)}
    edges |= {(name, "hub") for name in NAMES[:45]} | {
        ("hub", name) for name in NAMES[25:]
    }
    edges |= {(name, "star") for name in NAMES[::2]} | {
        ("star", name) for name in NAMES[::3]
    }
    edges |= {("fan", name) for name in ["hub", *NAMES[25:57]]}
    edges |= set(pairwise([*(f"chain{i}" for i in range(6)), "n00"]))
    return edges | {("", "é"), ("é", "𠀀"), ("𠀀", ""), ("lone", "sink")}


EDGES = make_edge_case_graph()
ACCOUNTS = sorted({node for edge in EDGES for node in edge})


def make_edges_df(spark, edges=EDGES):
    return make_df(spark, "follower STRING, followed STRING", edges)


def compute_hop_distances(edges, origin) -> dict[str, int]:
    hops = {origin: 0}
    for step in range(len(edges)):
        hops |= {
            dst: step + 1
            for src, dst in edges
            if hops.get(src) == step and dst not in hops
        }
    return hops


@pytest.fixture(params=["small", "split"])
def either_size(request):
    if request.param == "split":
        request.getfixturevalue("low_limits")


def test_pagerank_matches_exact_solution(spark, either_size):
    size = len(ACCOUNTS)
    out_degree = Counter(follower for follower, _ in EDGES)
    transition = np.full((size, size), 1 / size)
    for column, account in enumerate(ACCOUNTS):
        if out_degree[account]:
            transition[:, column] = [
                ((account, dst) in EDGES) / out_degree[account] for dst in ACCOUNTS
            ]
    expected = np.linalg.solve(
        np.eye(size) - 0.85 * transition, np.full(size, 0.15 / size)
    )
    scores = dict(rows(pagerank(make_edges_df(spark))))
    assert scores == pytest.approx(dict(zip(ACCOUNTS, expected, strict=True)), rel=1e-8)


def test_connected_components_handle_long_paths(spark, either_size):
    edges = EDGES | set(pairwise(f"long{i * 37 % 101}" for i in range(101)))
    undirected = edges | {edge[::-1] for edge in edges}
    expected = []
    unvisited = {node for node, _ in undirected}
    while unvisited:
        component = set(compute_hop_distances(undirected, min(unvisited)))
        expected += [(account, min(component), len(component)) for account in component]
        unvisited -= component
    assert sorted(rows(components(make_edges_df(spark, edges)))) == sorted(expected)


def test_reach_uses_shortest_paths_on_reversed_edges(spark, either_size):
    expected = compute_hop_distances({edge[::-1] for edge in EDGES}, "hub")
    assert sorted(rows(reach_of_most_followed(make_edges_df(spark)))) == sorted(
        (account, "hub", hops) for account, hops in expected.items()
    )


def test_long_chain_creates_far_fewer_scratch_tables_than_hops(spark, monkeypatch):
    calls, original_table = [], Scratch.table
    monkeypatch.setattr(
        Scratch,
        "table",
        lambda *args, **kwargs: calls.append(1) or original_table(*args, **kwargs),
    )
    chain = [f"c{i:03}" for i in range(150)]
    result_df = reach_of_most_followed(make_edges_df(spark, pairwise(reversed(chain))))
    assert sorted(rows(result_df, "hops", "account")) == list(enumerate(chain))
    assert len(calls) < 40


def reference_suggestions(edges, limit=3) -> list[tuple]:
    follows = defaultdict(set)
    for follower, followed in edges:
        follows[follower].add(followed)
    expected = []
    for account in sorted(follows):
        path_counts = Counter(
            dst for intermediate in follows[account] for dst in follows[intermediate]
        )
        candidates = sorted(
            path_counts.keys() - follows[account] - {account},
            key=lambda dst: (-path_counts[dst], dst),
        )
        expected += [
            (account, rank, dst, path_counts[dst])
            for rank, dst in enumerate(candidates[:limit], 1)
        ]
    return expected


@pytest.mark.parametrize("hub_degree", [1, 10, 1000])
def test_suggestions_are_independent_of_hub_threshold(spark, hub_degree, low_limits):
    result_df = follow_suggestions(make_edges_df(spark), limit=3, hub_degree=hub_degree)
    assert sorted(rows(result_df)) == reference_suggestions(EDGES)


def test_suggestions_do_not_enumerate_paths_through_hubs(spark, monkeypatch):
    rng = random.Random(9)
    hubs = [f"hub{i}" for i in range(50)]
    edges = {(f"fan{i}", hub) for i in range(1000) for hub in rng.sample(hubs, 3)}
    edges |= {(hub, f"star{i}") for i in range(1000) for hub in rng.sample(hubs, 3)}
    edges |= {("fan0", "friend"), ("friend", "star999")}
    path_counts = []
    original_paths = suggestions._paths

    def paths_spy(*args):
        path_counts.append(original_paths(*args).count())
        return original_paths(*args)

    monkeypatch.setattr(suggestions, "_paths", paths_spy)
    result_df = follow_suggestions(make_edges_df(spark, edges), limit=3, hub_degree=20)
    assert sorted(rows(result_df)) == reference_suggestions(edges) and path_counts == [
        1
    ]


def test_threads_handle_deep_chains_missing_parents_and_cycles(spark, either_size):
    parents = {f"deep{i}": f"deep{i - 1}" for i in range(1, 70)}
    parents |= {f"reply{i}": "deep40" for i in range(30)}
    parents |= {"deep0": None, "alone": None, "orphan": "gone", "sibling": "gone"}
    parents |= {
        "self": "self",
        "a": "b",
        "b": "c",
        "c": "a",
        "tail": "a",
        "tip": "tail",
    }

    def find_root_and_depth(post):
        for depth in range(len(parents) + 1):
            if parents.get(post) is None:
                return post, depth
            post = parents[post]
        return None, None

    sizes = Counter(root for root, _ in map(find_root_and_depth, parents) if root)
    result_df = threads(
        make_df(spark, "post_uri STRING, parent STRING", parents.items())
    )
    assert sorted(rows(result_df)) == sorted(
        (post, *find_root_and_depth(post), sizes.get(find_root_and_depth(post)[0]))
        for post in parents
    )


def test_communities_match_reference_label_propagation(spark, either_size):
    rng = random.Random(7)
    edge_weights = {tuple(sorted(edge)): rng.randrange(2, 6) for edge in sorted(EDGES)}
    edge_weights |= dict.fromkeys(pairwise(f"row{i:02}" for i in range(30)), 2)
    neighbours = defaultdict(dict)
    for (a, b), weight in edge_weights.items():
        neighbours[a][b] = neighbours[b][a] = weight

    def choose_label(node, labels):
        votes = Counter({labels[node]: max(neighbours[node].values())})
        for neighbour, weight in neighbours[node].items():
            votes[labels[neighbour]] += weight
        return min(votes, key=lambda label: (-votes[label], label))

    labels = {node: node for node in neighbours}
    for _ in range(10):
        labels = {node: choose_label(node, labels) for node in labels}
    sizes = Counter(labels.values())
    edges_df = make_df(
        spark,
        "a STRING, b STRING, weight BIGINT",
        [(*edge, weight) for edge, weight in edge_weights.items()],
    )
    assert sorted(rows(communities(edges_df))) == sorted(
        (node, label, sizes[label]) for node, label in labels.items()
    )


@pytest.mark.parametrize(
    "job", [pagerank, components, reach_of_most_followed, follow_suggestions]
)
def test_empty_graph_returns_no_rows(spark, job):
    assert rows(job(make_edges_df(spark, []))) == []
