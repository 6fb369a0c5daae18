"""Test which results reflect stored manual label corrections and which must ignore them."""

import pytest

from colophon.analyses import queries as analyses
from colophon.learning import queries as learning
from colophon.plans import queries as plans
from tests.compare import assert_rows, collect_rows
from tests.samples import NEW_YEAR, edge_case_tables, write_tables


@pytest.fixture(scope="module")
def corrected_dir(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("corrected"), **edge_case_tables())
    plans.keyed_update(spark, data_dir, data_dir)
    return data_dir


@pytest.mark.parametrize(
    "query",
    [
        analyses.corrected_area_sizes,
        analyses.unknown_venue_areas,
        analyses.publication_cube,
        learning.title_area_classifier,
        learning.venue_clusters,
    ],
)
def test_venue_analyses_ignore_stored_corrections(spark, odd_dir, corrected_dir, query):
    before_df, after_df = (
        query(spark, data_dir).drop("cluster_no")
        for data_dir in (odd_dir, corrected_dir)
    )
    assert_rows(after_df, collect_rows(before_df))


def test_full_report_with_cleared_labels(spark, tmp_path, output):
    conference_papers = [
        ("c1", None, ["Ann", "Bob"], "VLDB", "2001"),
        ("c2", None, ["Ann", "Cy"], "VLDB", "2002"),
        ("c3", None, ["Bob"], "STOC", "1995"),
        ("c4", None, ["Cy", "Dee"], "Days", "2003"),
        ("c5", None, ["Eve"], "ICML", "2004"),
    ]
    changes = [
        (
            1,
            "inproceedings",
            "c5",
            "delete",
            None,
            None,
            None,
            None,
            NEW_YEAR,
            NEW_YEAR,
        ),
        (2, "article", "j2", "put", None, ["Fay"], "JACM", "1960", NEW_YEAR, NEW_YEAR),
    ]
    data_dir = write_tables(
        tmp_path,
        articles=[("j1", None, ["Ann", "Dee", "Fay"], "TODS", "2005")],
        inproceedings=conference_papers,
        paper_changes=changes,
        area_updates=[(1, "c2", None, NEW_YEAR), (2, "c4", "", NEW_YEAR)],
    )
    expected = {
        "publication_counts": {"article": 2, "inproceedings": 4},
        "papers_per_area": {"Database": 1, "Theory": 1, "(cleared)": 1, "": 1},
        "top_authors_in_area": {"Ann": 1, "Bob": 1},
        "authors_in_n_areas": {"all": 3},
        "journal_heavy_authors": {"all": 1},
        "top_recent_authors_in_cohort": {"Ann": 3, "Bob": 1},
        "papers_per_decade": {
            "1960/article": 1,
            "2000/article": 1,
            "1990/inproceedings": 1,
            "2000/inproceedings": 3,
        },
        "avg_collaborators": {"2000/Database": 2.5, "2000/(cleared)": 3, "2000/": 2.5},
    }
    assert_rows(
        plans.report_after_feeds(spark, data_dir, output.folder.path),
        [
            (name, item, float(n))
            for name, answer in expected.items()
            for item, n in answer.items()
        ],
    )
    assert_rows(analyses.authors_in_n_areas(spark, output.folder.path), [(3,)])
