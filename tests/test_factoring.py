"""Test that factoring preserves results, even when nearly all author lists are treated as long."""

import random

import pytest

from colophon.analyses import queries as analyses
from colophon.graph import queries as graph
from colophon.operators import ties
from colophon.statements import load_sql
from tests.compare import assert_matches_sql, settings
from tests.samples import write_tables

QUERIES = [
    analyses.collaborators_per_author_decade,
    analyses.closest_collaborators,
    analyses.new_collaborations,
    analyses.cross_area_collaboration,
    graph.coauthor_triangles,
    graph.similar_authors,
]


def make_overlapping_papers(seed: int) -> list[tuple]:
    """Generate papers from overlapping author ranges, giving coauthor groups of many sizes."""
    rng, papers = random.Random(seed), []
    for index, n_authors in enumerate([2, 3] * 90 + [4, 6, 9] * 9):
        start = rng.randrange(150)
        authors = [f"Name {n}" for n in rng.sample(range(start, start + 11), n_authors)]
        venue = rng.choice(["VLDB", "STOC", "Days"])
        year = str(rng.randint(2007, 2012))
        papers.append((f"c/{index}", None, authors, venue, year))
    return papers


@pytest.mark.parametrize("query", QUERIES)
def test_results_match_sql_with_low_factoring_threshold(
    spark, tmp_path, monkeypatch, query
):
    data_dir = write_tables(tmp_path, inproceedings=make_overlapping_papers(seed=0))
    monkeypatch.setattr(ties, "LONG_LIST", 3)
    with settings(spark, {ties.PAIR_BUDGET_SETTING: 0}):
        actual_df = query(spark, data_dir)
    assert not actual_df.isEmpty()
    assert_matches_sql(actual_df, load_sql(query), data_dir)
