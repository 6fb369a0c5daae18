"""Test that approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations, product
from statistics import mean

import pytest

from colophon.analyses import estimates, queries
from colophon.plans.queries import approx_active_authors
from colophon.sources.tables import read_labelled_corpus
from tests import brute_force
from tests.compare import collect_rows
from tests.samples import parametrize_datasets

parametrize_all_datasets = parametrize_datasets("large", "odd", "empty")


def iter_dated_authorships(data_dir):
    for paper in brute_force.papers(data_dir):
        for name in paper.authors if paper.year is not None else ():
            yield name, int(paper.year / 10) * 10, paper


def collaborator_counts(data_dir):
    coauthors = defaultdict(set)
    for name, decade, paper in iter_dated_authorships(data_dir):
        coauthors[name, decade].update(paper.authors)
    return {key: len(names) - 1 for key, names in coauthors.items() if len(names) > 1}


def count_authorships_per_area(data_dir):
    counts = defaultdict(Counter)
    for paper in brute_force.papers(data_dir):
        if paper.area and paper.authors:
            counts[paper.area].update(paper.authors)
    return counts


def collect_by_key_pair(df):
    return {row[:2]: row[2] for row in collect_rows(df)}


@parametrize_all_datasets
def test_active_authors(spark, data_dir):
    authors_by_group = defaultdict(set)
    for name, decade, paper in iter_dated_authorships(data_dir):
        for group in (
            product([paper.area, "ALL"], [str(decade), "ALL"]) if paper.area else ()
        ):
            authors_by_group[group].add(name)
    exact = {group: len(names) for group, names in authors_by_group.items()}
    actual = collect_by_key_pair(approx_active_authors(spark, data_dir))
    assert actual == pytest.approx(exact, rel=0.03, abs=1)


def test_merged_batch_sketches_match_full_dataset(spark, small_dir):
    papers_df = read_labelled_corpus(spark, small_dir)
    early_df = estimates.author_sketches(papers_df.filter("year < 2016"))
    late_df = estimates.author_sketches(papers_df.filter("year > 2012"))
    expected = collect_by_key_pair(approx_active_authors(spark, small_dir))
    assert (
        collect_by_key_pair(estimates.active_authors(early_df.union(late_df)))
        == expected
    )


@parametrize_all_datasets
def test_avg_collaborators(spark, data_dir):
    counts = collaborator_counts(data_dir)
    members = defaultdict(set)
    for name, decade, paper in iter_dated_authorships(data_dir):
        if paper.area not in (None, "UNKNOWN") and (name, decade) in counts:
            members[decade, paper.area].add((name, decade))
    exact = {
        group: mean(counts[key] for key in keys) for group, keys in members.items()
    }
    actual = collect_by_key_pair(queries.approx_avg_collaborators(spark, data_dir))
    assert actual == pytest.approx(exact, rel=0.03)


@parametrize_all_datasets
def test_collaborator_quantiles(spark, data_dir):
    counts_by_decade = defaultdict(list)
    for (_, decade), count in collaborator_counts(data_dir).items():
        counts_by_decade[decade].append(count)
    rows = collect_rows(queries.approx_collaborator_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in rows} == {
        d: len(counts) for d, counts in counts_by_decade.items()
    }
    for decade, n_authors, *quantiles in rows:
        counts = sorted(counts_by_decade[decade])
        for estimate, probability in zip(quantiles, (0.5, 0.9, 0.99)):
            assert estimate in counts
            assert bisect_left(counts, estimate) / n_authors <= probability + 0.005
            assert bisect_right(counts, estimate) / n_authors >= probability - 0.005


@parametrize_all_datasets
def test_frequent_authors(spark, data_dir):
    exact = count_authorships_per_area(data_dir)
    exact.pop("UNKNOWN", None)
    rows = collect_rows(queries.approx_frequent_authors(spark, data_dir))
    for area, name, estimate, n_authorships in rows:
        assert n_authorships == exact[area].total()
        assert (
            exact[area][name]
            >= n_authorships / 1000
            >= abs(estimate - exact[area][name])
        )
    for area, counts in exact.items():
        threshold = counts.total() / 500
        heavy_hitters = {
            (area, name) for name, count in counts.items() if count >= threshold
        }
        assert heavy_hitters <= {row[:2] for row in rows}


@parametrize_all_datasets
def test_area_overlap(spark, data_dir):
    authors = {
        area: set(counts)
        for area, counts in count_authorships_per_area(data_dir).items()
    }
    rows = sorted(collect_rows(queries.approx_area_overlap(spark, data_dir)))
    assert [row[:2] for row in rows] == list(combinations(sorted(authors), 2))
    for area_a, area_b, union_size, intersection_size in rows:
        exact = len(authors[area_a] | authors[area_b]), len(
            authors[area_a] & authors[area_b]
        )
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=0.03 * exact[0]
        )
        assert 0 <= intersection_size <= union_size
