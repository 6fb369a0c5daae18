"""Test the standard analytical queries on a bibliography small enough to verify by hand."""

import unicodedata
from collections import Counter, defaultdict

import pytest

from colophon.analyses import queries, questions
from colophon.operators.labels import MissingLabelsError
from colophon.sources.tables import read_corpus, read_labelled_corpus
from tests import brute_force
from tests.compare import assert_rows, collect_rows
from tests.samples import parametrize_datasets, write_tables

CONFERENCE_PAPERS = [
    ("VLDB", "2001", "Ann Bob"),
    ("SIGMOD Conference", "2005", "Ann Bob Cy"),
    ("STOC", "2003", "Ann Dee"),
    ("ICDE", "1995", "Eve"),
    ("ICML", "2010", "Bob Cy"),
    ("ISCA", "2016", "Bob"),
    ("vldb", "2004", "Ann Fay"),
    (None, "1949", "Gus"),
    ("PODS", "2000", ""),
    ("FOCS", "1999", ""),
    ("SODA", "2002", "Ivy"),
]
JOURNAL_PAPERS = [
    ("TODS", "2000", "Ann Hal"),
    ("JACM", "1999", "Dee"),
    ("JACM", None, "Dee Hal"),
    ("VLDB", "1950", "Gus"),
    (None, "2011", ""),
]


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    def make_rows(papers):
        return [
            (f"p{i}", None, names.split(), venue, year)
            for i, (venue, year, names) in enumerate(papers)
        ]

    data_dir = tmp_path_factory.mktemp("tiny")
    return write_tables(
        data_dir,
        articles=make_rows(JOURNAL_PAPERS),
        inproceedings=make_rows(CONFERENCE_PAPERS),
    )


@pytest.fixture(scope="module")
def papers(spark, tiny_dir):
    return read_labelled_corpus(spark, tiny_dir)


def test_publication_counts(papers):
    assert_rows(
        questions.publication_counts(papers), [("article", 5), ("inproceedings", 11)]
    )


def test_case_mismatched_and_null_venues_map_to_unknown(papers):
    assert_rows(
        questions.papers_per_area(papers),
        [("Database", 4), ("Theory", 3), ("Systems", 1), ("ML-AI", 1), ("UNKNOWN", 2)],
    )


def test_top_authors_are_sorted_by_count_then_name(papers):
    expected = [("Ann", 2), ("Bob", 2), ("Cy", 1), ("Eve", 1)]
    assert collect_rows(questions.top_authors_in_area(papers)) == expected
    assert collect_rows(questions.top_authors_in_area(papers, "Theory", k=2)) == [
        ("Ann", 1),
        ("Dee", 1),
    ]


def test_authors_in_n_areas_ignores_papers_without_authors(papers):
    assert_rows(questions.authors_in_n_areas(papers), [(2,)])
    assert_rows(questions.authors_in_n_areas(papers, n=3), [(1,)])


def test_equal_counts_are_not_journal_heavy(papers):
    assert_rows(questions.journal_heavy_authors(papers), [(2,)])


def test_cohort_keeps_members_without_recent_papers(papers):
    expected = [("Ann", 5), ("Bob", 4), ("Cy", 2), ("Eve", 0)]
    assert collect_rows(questions.top_recent_authors_in_cohort(papers)) == expected


def test_decade_limit_applies_per_publication_kind(papers):
    earliest = [("article", 1950, 1), ("article", 1990, 1)]
    earliest += [("inproceedings", 1990, 2), ("inproceedings", 2000, 6)]
    later = [("article", 2000, 1), ("article", 2010, 1), ("inproceedings", 2010, 2)]
    assert_rows(questions.papers_per_decade(papers, limit=2), earliest)
    assert_rows(questions.papers_per_decade(papers, limit=None), earliest + later)


def test_collaborator_counts_include_all_kinds_and_venues(papers):
    counts = {"Ann": 5, "Bob": 2, "Cy": 2, "Dee": 1, "Fay": 1, "Hal": 1}
    assert_rows(
        questions.collaborators_per_author_decade(papers),
        [(name, 2000, n) for name, n in counts.items()]
        + [("Bob", 2010, 1), ("Cy", 2010, 1)],
    )


def test_average_excludes_authors_without_collaborators(papers):
    assert collect_rows(questions.avg_collaborators(papers)) == [
        (2000, "Database", 3.0),
        (2000, "Theory", 3.0),
        (2010, "ML-AI", 1.0),
        (2010, "Systems", 1.0),
    ]


@pytest.mark.parametrize(
    "question",
    [
        questions.papers_per_area,
        questions.top_authors_in_area,
        questions.authors_in_n_areas,
        questions.top_recent_authors_in_cohort,
        questions.avg_collaborators,
    ],
)
def test_area_queries_require_labels(spark, tiny_dir, question):
    with pytest.raises(MissingLabelsError):
        question(read_corpus(spark, tiny_dir))


@parametrize_datasets("small", "odd", "empty")
def test_name_variants(spark, data_dir):
    groups = defaultdict(Counter)
    for paper in brute_force.papers(data_dir):
        for name in paper.authors:
            lowered = unicodedata.normalize("NFD", name).lower()
            groups["".join(c for c in lowered if c.isalpha() or c.isdecimal())][
                name
            ] += 1
    expected = [
        (name, normalized_name, n_papers, brute_force.most_frequent(group))
        for normalized_name, group in groups.items()
        for name, n_papers in group.items()
        if normalized_name and len(group) > 1
    ]
    assert_rows(queries.author_name_variants(spark, data_dir), expected)
