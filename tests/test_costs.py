"""Test that jobs stay within their resource budgets and remain correct as the data grows."""

import numpy as np
import pytest

from colophon import session
from colophon.analyses import queries as analyses
from colophon.graph import communities, cores, network
from colophon.graph import queries as graph
from colophon.learning import queries as learning
from colophon.learning import topics
from colophon.operators import joins
from colophon.plans import queries as plans
from colophon.sources.tables import read_corpus
from tests import test_graph, test_learning
from tests.compare import collect_rows
from tests.costs import costs_of, random_author_lists
from tests.samples import NEW_YEAR, write_tables, write_author_lists


@pytest.fixture
def dense_dir(tmp_path, monkeypatch):
    """Write a graph of 300 authors and about 45,000 edges, treated as too large to broadcast."""
    monkeypatch.setattr(joins, "FEW_ROWS", 0)
    return write_author_lists(tmp_path, random_author_lists(300, 70, 30))


def test_separation_does_not_shuffle_sketches_per_edge(spark, dense_dir, monkeypatch):
    monkeypatch.delattr(network.CoauthorGraph, "gather")
    with costs_of(spark) as metrics:
        test_graph.test_separation(spark, dense_dir)
    assert metrics.shuffled_bytes < 4_000_000


def test_core_numbers_do_not_broadcast_authors_of_large_graph(
    spark, tmp_path, monkeypatch
):
    chain = [[f"{n}", f"{n + 1}"] for n in range(100)]
    data_dir = write_author_lists(tmp_path, random_author_lists(1000, 150, 30) + chain)
    monkeypatch.delattr(cores, "broadcast_if_few")
    test_graph.test_core_numbers(spark, data_dir)


def test_venue_recommendation_tasks_scale_with_candidates(
    spark, small_dir, monkeypatch
):
    expected = sorted(collect_rows(learning.venue_recommendations(spark, small_dir)))
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    with costs_of(spark) as metrics:
        assert (
            sorted(collect_rows(learning.venue_recommendations(spark, small_dir)))
            == expected
        )
    assert metrics.most_tasks >= 3 * len(expected) / 50


def test_pagerank_does_not_join_scores_to_edges(spark, dense_dir, monkeypatch):
    monkeypatch.delattr(network.CoauthorGraph, "gather")
    with costs_of(spark) as metrics:
        test_graph.test_pagerank_is_within_its_tolerance_of_the_exact_solution(
            spark, dense_dir
        )
    assert metrics.shuffled_bytes < 3_000_000


def test_disambiguation_limits_shuffles_of_mention_keys(spark, tmp_path, alone):
    (keys,) = random_author_lists(500, 1, 500, name_length=4000)
    papers = [(key, None, ["Ann"], "J", "2000") for key in keys]
    data_dir = write_tables(tmp_path, articles=papers)
    with costs_of(spark) as metrics:
        actual = collect_rows(learning.author_disambiguation(spark, data_dir))
    assert [row[3:] for row in actual] == [(f"ann|article|{min(keys)}", "Ann")] * 500
    assert metrics.shuffled_bytes < 3.5 * 500 * 4000


@pytest.fixture
def alone(monkeypatch):
    """Run the test in isolation, like any test that requests monkeypatch."""


def test_batched_topic_inference_matches_per_title_inference():
    affinities = (
        np.random.default_rng(0).dirichlet([0.05] * 12, (200, 6)).T.astype(np.float32)
    )
    batched = topics._infer_topic_mixtures(affinities)
    per_title = np.hstack(
        [topics._infer_topic_mixtures(affinities[..., [n]]) for n in range(200)]
    )
    assert batched.sum(axis=0) == pytest.approx(
        6 + 12 * topics.TITLE_CONCENTRATION, rel=1e-4
    )
    assert batched == pytest.approx(per_title, abs=0.05)
    expected_digamma = [-20.497845, -0.577216, 2.251753]
    assert topics._digamma(np.array([0.05, 1, 10])) == pytest.approx(
        expected_digamma, abs=1e-4
    )


def test_large_corpus_topics_are_fitted_in_batches(
    spark, tmp_path, medium_dir, monkeypatch
):
    monkeypatch.setattr(joins, "FEW_ROWS", 0)
    monkeypatch.delattr(topics, "LDA")
    test_learning.test_topics_follow_a_planted_change_of_subject(spark, tmp_path)
    test_learning.test_topics_count_all_titles_and_are_not_about_fillers(
        spark, medium_dir
    )


def test_suggestions_do_not_shuffle_names_per_candidate(spark, tmp_path, monkeypatch):
    data_dir = write_author_lists(
        tmp_path, random_author_lists(100, 30, 8, name_length=2000)
    )
    expected = sorted(collect_rows(learning.collaborator_suggestions(spark, data_dir)))
    monkeypatch.setattr(session, "ROWS_PER_TASK", 300)
    with costs_of(spark) as metrics:
        assert (
            sorted(collect_rows(learning.collaborator_suggestions(spark, data_dir)))
            == expected
        )
    assert metrics.shuffled_bytes < 8_000_000 and metrics.most_tasks > 50


def test_similar_authors_do_not_shuffle_names_per_edge(spark, tmp_path, alone):
    (authors,) = random_author_lists(30, 1, 30, name_length=40_000)
    data_dir = write_author_lists(tmp_path, [authors[1:], authors[:-1]])
    with costs_of(spark) as metrics:
        actual = collect_rows(graph.similar_authors(spark, data_dir))
    assert actual == [(*sorted([authors[0], authors[-1]]), 28, 1.0)]
    assert metrics.shuffled_bytes < 12 * 30 * 40_000


def test_community_candidate_join_reuses_aggregation_partitioning(spark, dense_dir):
    with network.coauthor_graph(read_corpus(spark, dense_dir)) as coauthors:
        labels_df = coauthors.authors.selectExpr("id", "id AS option")
        candidates_df = communities._aggregate_over_coauthors(coauthors, labels_df)
        with costs_of(spark) as metrics:
            n_candidates = len(
                collect_rows(
                    candidates_df.join(labels_df.toDF("node", "community"), "node")
                )
            )
    assert metrics.shuffled_rows < 1.2 * n_candidates


@pytest.mark.parametrize("rows_per_task", [2_000_000, 300])
def test_unmatched_title_signatures_are_not_shuffled(
    spark, tmp_path, monkeypatch, rows_per_task
):
    titles = [" ".join(words) for words in random_author_lists(1000, 200, 20)]
    names = [f"Name {n}" for n in range(3)]
    papers = [(str(n), title, names, "J", "2000") for n, title in enumerate(titles)]
    data_dir = write_tables(tmp_path, articles=papers, inproceedings=papers[:1])
    monkeypatch.setattr(session, "ROWS_PER_TASK", rows_per_task)
    with costs_of(spark) as metrics:
        assert collect_rows(analyses.journal_versions(spark, data_dir)) == [
            ("0", "0", 0, 1.0)
        ]
    n_signatures = 200 * len(names) * 28
    assert metrics.shuffled_rows < 0.6 * n_signatures


def test_title_signatures_are_skipped_for_authors_with_few_papers(
    spark, tmp_path, alone
):
    titles = [" ".join(words) for words in random_author_lists(5000, 3000, 20)]
    author_lists = random_author_lists(5000, 3000, 10)
    papers = [
        (str(n), titles[n], authors, "J", "2000")
        for n, authors in enumerate(author_lists)
    ]
    data_dir = write_tables(
        tmp_path, articles=papers[:1501], inproceedings=papers[1500:]
    )
    with costs_of(spark) as metrics:
        assert collect_rows(analyses.journal_versions(spark, data_dir)) == [
            ("1500", "1500", 0, 1.0)
        ]
    n_signatures = 3000 * 10 * 28
    assert metrics.most_stage_memory < 60 * n_signatures


def test_initial_refresh_generates_author_pairs_once_per_paper(spark, tmp_path, alone):
    papers = [
        (str(n), None, [f"{n}/{k}" for k in range(20)], "J", "2000") for n in range(200)
    ]
    changes = [
        (1, "article", "0", "delete", None, None, None, None, NEW_YEAR, NEW_YEAR)
    ]
    data_dir = write_tables(tmp_path, articles=papers, paper_changes=changes)
    with costs_of(spark) as metrics:
        changed_rows = collect_rows(plans.refresh_collaborators(spark, data_dir))
    assert sorted(changed_rows) == [
        (name, 2000, 19, 0) for name in sorted(papers[0][2])
    ]
    assert metrics.shuffled_rows < 1.3 * 200 * 190


def test_initial_refresh_scans_papers_at_most_twice(spark, tmp_path, alone):
    data_dir = write_author_lists(tmp_path, [["Ann", "Bob"]] * 1000)
    with costs_of(spark) as metrics:
        assert collect_rows(plans.refresh_collaborators(spark, data_dir)) == []
    assert metrics.read_rows < 2.1 * 1000


def test_network_growth_does_not_shuffle_names_per_edge(spark, tmp_path, alone):
    data_dir = write_author_lists(
        tmp_path, random_author_lists(30, 1, 30, name_length=40_000)
    )
    with costs_of(spark) as metrics:
        test_graph.test_network_growth(spark, data_dir)
    assert metrics.shuffled_bytes < 8 * 30 * 40_000


def test_triangles_do_not_shuffle_names_per_edge(spark, tmp_path, alone):
    data_dir = write_author_lists(
        tmp_path, random_author_lists(12, 1, 12, name_length=40_000)
    )
    with costs_of(spark) as metrics:
        actual = collect_rows(graph.coauthor_triangles(spark, data_dir))
    assert [row[1:] for row in actual] == [(11, 55, 1.0)] * 12
    assert metrics.shuffled_bytes < 8 * 12 * 40_000


def test_curation_scans_papers_at_most_nine_times(spark, tmp_path, alone):
    papers = [(str(n), f"Title {n}", ["Ann"], "V", "2000") for n in range(1000)]
    data_dir = write_tables(tmp_path, articles=papers, inproceedings=papers)
    with costs_of(spark) as metrics:
        assert len(collect_rows(plans.curate_collection(spark, data_dir))) == 2000
    assert metrics.read_rows < 9.5 * 2000


def test_journal_versions_shuffle_names_only_for_candidates(spark, tmp_path, alone):
    author_lists = random_author_lists(200, 100, 3, name_length=20_000)
    papers = [
        (str(n), f"a{n} b{n} c{n} d{n}", authors, "J", "2000")
        for n, authors in enumerate(author_lists)
    ]
    data_dir = write_tables(tmp_path, articles=papers[:51], inproceedings=papers[50:])
    with costs_of(spark) as metrics:
        assert collect_rows(analyses.journal_versions(spark, data_dir)) == [
            ("50", "50", 0, 1.0)
        ]
    assert metrics.shuffled_bytes < 0.2 * 100 * 3 * 20_000
