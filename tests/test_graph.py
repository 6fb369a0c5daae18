"""Compare graph jobs with brute-force results. The "odd" dataset covers author list factoring."""

from collections import Counter, defaultdict
from math import inf

import numpy as np
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from colophon.graph import betweenness, cores, network, queries
from colophon.operators import joins, ties
from colophon.sources.tables import read_corpus
from tests import brute_force
from tests.compare import assert_rows, executed_plan, collect_rows, settings
from tests.samples import parametrize_datasets, write_author_lists

parametrize_all_datasets = parametrize_datasets("small", "odd", "empty")


def build_graph(data_dir):
    return brute_force.links(brute_force.papers(data_dir))


@parametrize_all_datasets
def test_components(spark, data_dir):
    components = brute_force.connected_components(build_graph(data_dir))
    expected = [
        (name, min(members), len(members)) for members in components for name in members
    ]
    assert_rows(queries.coauthor_components(spark, data_dir), expected)


def test_long_chain_forms_single_component(spark, tmp_path):
    data_dir = write_author_lists(
        tmp_path, [[f"{n:04}", f"{n + 1:04}"] for n in range(3000)]
    )
    actual_df = queries.coauthor_components(spark, data_dir)
    assert_rows(actual_df, [(f"{n:04}", "0000", 3001) for n in range(3001)])


@parametrize_all_datasets
def test_network_growth(spark, data_dir):
    papers = brute_force.papers(data_dir)
    expected = []
    for decade in range(1950, 2030, 10):
        graph = brute_force.links(brute_force.between(papers, -inf, decade + 9))
        sizes = [
            len(component) for component in brute_force.connected_components(graph)
        ]
        n_edges = sum(map(len, graph.values())) // 2
        expected.append(
            (decade, len(graph), n_edges, len(sizes), max(sizes, default=0))
        )
    assert_rows(queries.network_growth(spark, data_dir), expected)


@parametrize_all_datasets
def test_collaboration_distance(spark, data_dir):
    papers = brute_force.papers(data_dir)
    graph = brute_force.links(papers)
    counts = Counter(name for p in papers if p.area == "Database" for name in p.authors)
    depth = (
        brute_force.shortest_path_lengths(graph, brute_force.most_frequent(counts))
        if counts
        else {}
    )

    def get_predecessor(name):
        predecessors = [
            neighbour
            for neighbour in graph[name]
            if depth.get(neighbour, inf) < depth.get(name, inf)
        ]
        return min(predecessors, default=None)

    expected = [(name, depth.get(name), get_predecessor(name)) for name in graph]
    assert_rows(queries.collaboration_distance(spark, data_dir), expected)


@parametrize_all_datasets
def test_area_propagation(spark, data_dir):
    papers, votes = brute_force.papers(data_dir), defaultdict(Counter)
    graph = brute_force.links(papers)
    for paper in papers:
        for name in paper.authors if paper.area not in (None, "UNKNOWN") else ():
            votes[name][paper.area] += 1
    labels, step = {}, 0
    while any(votes.values()):
        labels |= {
            name: (brute_force.most_frequent(counts), step)
            for name, counts in votes.items()
            if counts
        }
        votes = {
            name: Counter(
                labels[neighbour][0] for neighbour in graph[name] if neighbour in labels
            )
            for name in graph.keys() - labels.keys()
        }
        step += 1
    expected = [(name, *labels.get(name, (None, None))) for name in graph]
    assert_rows(queries.area_propagation(spark, data_dir), expected)


@parametrize_all_datasets
def test_pagerank_is_within_its_tolerance_of_the_exact_solution(spark, data_dir):
    graph = {
        name: neighbours
        for name, neighbours in build_graph(data_dir).items()
        if neighbours
    }
    weights = np.reshape(
        [graph[a][b] for a in graph for b in graph], (len(graph), len(graph))
    )
    coefficients = np.eye(len(graph)) - 0.85 * weights / weights.sum(axis=0)
    exact = np.linalg.solve(coefficients, np.full(len(graph), 0.15))
    actual = dict(collect_rows(queries.author_pagerank(spark, data_dir)))
    assert actual == pytest.approx(dict(zip(graph, exact)), rel=1e-3)


@parametrize_all_datasets
def test_core_numbers(spark, data_dir):
    graph = build_graph(data_dir)
    expected = [
        (name, len(graph[name]), k)
        for name, k in brute_force.core_numbers(graph).items()
    ]
    assert_rows(queries.author_core_numbers(spark, data_dir), expected)


def test_core_numbers_of_long_chain_converge_in_two_passes(
    spark, tmp_path, monkeypatch
):
    author_lists = [
        [f"{n * 7 % 1000}", f"{(n + 1) * 7 % 1000}"] for n in range(999)
    ] + [["x", "y", "z"]]
    author_lists.append(["p", "q", "r", "s"])
    edge_counts, original_fall = [], cores._fall

    def record_edge_count(authors, histograms, edges, n_blocks):
        edge_counts.append(edges.count())
        return original_fall(authors, histograms, edges, n_blocks)

    monkeypatch.setattr(cores, "_fall", record_edge_count)
    actual = collect_rows(
        queries.author_core_numbers(spark, write_author_lists(tmp_path, author_lists))
    )
    assert Counter(core for *_, core in actual) == {1: 1000, 2: 3, 3: 4}
    assert edge_counts == [2 * 999 + 6 + 12, 6]


def test_core_numbers_of_multi_block_chain_converge_within_ten_passes(
    spark, tmp_path, monkeypatch
):
    author_lists = [[f"{n * 7 % 300}", f"{(n + 1) * 7 % 300}"] for n in range(299)]
    block_counts, original_fall = [], cores._fall

    def record_block_count(authors, histograms, edges, n_blocks):
        block_counts.append(n_blocks)
        assert len(block_counts) <= 10
        return original_fall(authors, histograms, edges, n_blocks)

    monkeypatch.setattr(cores, "_fall", record_block_count)
    papers_df = read_corpus(spark, write_author_lists(tmp_path, author_lists))
    actual = collect_rows(cores.author_core_numbers(papers_df, links_per_block=250))
    assert Counter(core for *_, core in actual) == {1: 300}
    assert block_counts[0] == 4


def test_core_numbers_are_computed_across_multiple_tasks(spark, tmp_path, monkeypatch):
    author_lists = [[f"{paper_id}-{n}" for n in range(5)] for paper_id in range(1600)]
    task_counts, original_fall = [], cores._fall

    def record_task_count(*args):
        updated_df = original_fall(*args)
        task_counts.append(updated_df.select(spark_partition_id()).distinct().count())
        return updated_df

    monkeypatch.setattr(cores, "_fall", record_task_count)
    actual = collect_rows(
        queries.author_core_numbers(spark, write_author_lists(tmp_path, author_lists))
    )
    assert Counter(core for *_, core in actual) == {4: 8000}
    assert task_counts == [4]


@parametrize_datasets("odd")
def test_core_numbers_over_many_blocks(spark, data_dir):
    actual_df = cores.author_core_numbers(
        read_corpus(spark, data_dir), links_per_block=100
    )
    assert_rows(
        actual_df.drop("n_collaborators"),
        brute_force.core_numbers(build_graph(data_dir)).items(),
    )


@parametrize_all_datasets
def test_separation(spark, data_dir):
    graph = build_graph(data_dir)
    distance_counts = Counter(
        d
        for name in graph
        for d in brute_force.shortest_path_lengths(graph, name).values()
    )
    exact = {
        limit: sum(distance_counts[d] for d in range(limit + 1))
        for limit in range(1, 9)
    }
    actual = dict(sorted(collect_rows(queries.approx_separation(spark, data_dir))))
    assert actual == pytest.approx(exact, rel=0.15)
    assert list(actual.values()) == sorted(actual.values())


def check_betweenness(spark, data_dir):
    exact = brute_force.betweenness(build_graph(data_dir))
    actual = dict(collect_rows(queries.bridge_authors(spark, data_dir)))
    assert actual == pytest.approx(exact, abs=0.05)
    assert all(actual[name] == 0 for name in exact if exact[name] == 0)
    assert sum(actual.values()) == pytest.approx(sum(exact.values()), rel=0.05)


@parametrize_all_datasets
def test_betweenness(spark, data_dir):
    check_betweenness(spark, data_dir)


def test_frontier_intersection_probing_preserves_betweenness(
    spark, odd_dir, monkeypatch
):
    expected = collect_rows(queries.bridge_authors(spark, odd_dir))
    monkeypatch.setattr(betweenness, "is_few", lambda n_edges: False)
    assert_rows(queries.bridge_authors(spark, odd_dir), expected)


def test_betweenness_is_weighted_by_shortest_path_count(spark, tmp_path):
    author_lists = [
        [endpoint, f"many {n}"] for n in range(4) for endpoint in ("start", "gate")
    ]
    author_lists += [
        ["start", "lone"],
        ["lone", "door"],
        ["gate", "goal"],
        ["door", "goal"],
    ]
    author_lists += [
        [endpoint, f"{endpoint} {n}"]
        for n in range(6)
        for endpoint in ("start", "goal")
    ]
    check_betweenness(spark, write_author_lists(tmp_path, author_lists))


def test_betweenness_finds_only_bridge_author_in_disconnected_graph(spark, tmp_path):
    isolated_pairs = [[f"{n} a", f"{n} b"] for n in range(2000)]
    check_betweenness(
        spark, write_author_lists(tmp_path, isolated_pairs + [["x", "y"], ["y", "z"]])
    )


@pytest.fixture(scope="module")
def hub_dir(small_dir, tmp_path_factory):
    """Write a dataset with one hub author who appears on every third paper."""
    author_lists = [paper.authors for paper in brute_force.papers(small_dir)]
    author_lists = [
        authors + ["Hub"] * (n % 3 == 0) for n, authors in enumerate(author_lists)
    ]
    return write_author_lists(tmp_path_factory.mktemp("hub"), author_lists)


@pytest.fixture(scope="module")
def ring_dir(tmp_path_factory):
    """Write a ring graph, where only tie-breaking decides between an author's two neighbours."""
    author_lists = [[f"{n:03}", f"{(n + 1) % 300:03}"] for n in range(300)]
    return write_author_lists(tmp_path_factory.mktemp("ring"), author_lists)


@parametrize_datasets("small", "medium", "odd", "hub", "ring")
def test_communities_come_close_to_sequential_louvain(spark, data_dir):
    graph = build_graph(data_dir)
    rows = collect_rows(queries.research_communities(spark, data_dir))
    members = defaultdict(set)
    for name, community, _ in rows:
        members[community].add(name)
    assert_rows(
        rows, [(n, min(group), len(group)) for group in members.values() for n in group]
    )
    components = brute_force.connected_components(graph)
    assert all(
        any(group <= component for component in components)
        for group in members.values()
    )
    modularity = brute_force.modularity(
        graph, {name: community for name, community, _ in rows}
    )
    assert modularity >= 0.9 * brute_force.modularity(graph, brute_force.louvain(graph))


def test_communities_are_independent_of_partitioning_and_pair_budget(spark, small_dir):
    expected = collect_rows(queries.research_communities(spark, small_dir))
    conf_overrides = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        ties.PAIR_BUDGET_SETTING: 0,
    }
    with settings(spark, conf_overrides):
        assert_rows(queries.research_communities(spark, small_dir), expected)


def test_isolated_authors_form_singleton_communities(spark, tmp_path):
    data_dir = write_author_lists(tmp_path, [["Ann"], ["Bob", ""]])
    assert_rows(
        queries.research_communities(spark, data_dir),
        [("Ann", "Ann", 1), ("Bob", "Bob", 1)],
    )


def test_large_graph_avoids_edge_shuffle_and_salts_hubs(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(joins, "FEW_ROWS", 0)
    monkeypatch.setattr(network, "LINKS_PER_LANE", 10)
    no_broadcasts = settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    with network.coauthor_graph(read_corpus(spark, odd_dir)) as graph, no_broadcasts:
        assert (
            graph.links.groupBy("peer", "lane").count().filter("count > 20").isEmpty()
        )
        degrees_df = graph.for_every_author(graph.degrees()).fillna(0)
        assert_rows(
            degrees_df,
            [
                (name, len(neighbours))
                for name, neighbours in build_graph(odd_dir).items()
            ],
        )
        plan = executed_plan(graph.degrees())
    assert "Exchange" not in plan[plan.index("Join") : plan.index("InMemoryTableScan")]


def test_later_bfs_layers_read_only_remaining_edges(spark, tmp_path):
    star = [["Hub", f"Spoke {n}"] for n in range(200)]
    tail = [["Hub", "Tail 0"], *([f"Tail {n}", f"Tail {n + 1}"] for n in range(3))]
    edge_counts = []

    def expand_frontier(subgraph, frontier_df):
        edge_counts.append(subgraph.links.count())
        return subgraph.gather(
            frontier_df.selectExpr("id", "id AS via"), expr("min(via) AS via")
        )

    with network.coauthor_graph(
        read_corpus(spark, write_author_lists(tmp_path, star + tail))
    ) as graph:
        hub_df = graph.authors.filter("author = 'Hub'").selectExpr("id", "id AS via")
        layer_sizes_df = graph.flood(hub_df, expand_frontier).groupBy("hops").count()
    assert_rows(layer_sizes_df, [(0, 1), (1, 201), (2, 1), (3, 1), (4, 1)])
    assert edge_counts == [408, 5, 5, 1]
