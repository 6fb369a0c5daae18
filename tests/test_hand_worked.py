"""Test jobs against hand-computed results on small synthetic bibliographies."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5

from colophon.analyses import queries
from colophon.plans.queries import curate_collection
from colophon.sources.tables import read_with_stored_labels
from tests.compare import assert_rows, collect_rows
from tests.samples import parametrize_datasets, write_tables


def write_conference_dataset(folder, papers: list[tuple]) -> str:
    rows = [
        (f"c{n}", None, names.split(), *rest) for n, (names, *rest) in enumerate(papers)
    ]
    return write_tables(folder, inproceedings=rows)


def test_productivity_concentration(spark, tmp_path):
    papers = [("Ann", "VLDB", "2001")] * 3 + [("Ann Bob Cy", "PODS", "2009")]
    papers += [
        ("Ann Bob", "STOC", "2001"),
        ("Dee", "Days", "2001"),
        ("Dee", "VLDB", None),
    ]
    assert_rows(
        queries.productivity_concentration(
            spark, write_conference_dataset(tmp_path, papers)
        ),
        [("Database", 2000, 3, 6, 12 / 36, 4 / 6), ("Theory", 2000, 2, 2, 0.0, 0.5)],
    )


def test_area_migration(spark, tmp_path):
    papers = [
        ("Ann Bob Cy", "VLDB", "1991"),
        ("Ann", "STOC", "1992"),
        ("Ann Bob", "STOC", "2001"),
    ]
    papers += [("Cy", "Days", "2001"), ("Cy", "ICML", "2011")]
    assert_rows(
        queries.area_migration(spark, write_conference_dataset(tmp_path, papers)),
        [
            (1990, "Database", "Theory", 2),
            (1990, "Database", "NONE", 1),
            (2000, "Theory", "NONE", 2),
            (2010, "ML-AI", "NONE", 1),
        ],
    )


def test_venue_growth_fit(spark, tmp_path):
    doubling = [
        ("", "Days", str(2000 + n)) for n in (0, 1, 2, 3, 5) for _ in range(2**n)
    ]
    too_few_years = [("", "VLDB", str(year)) for year in (1949, 2000, 2001, 2002, 2003)]
    assert_rows(
        queries.venue_growth_fit(
            spark, write_conference_dataset(tmp_path, doubling + too_few_years)
        ),
        [("inproceedings", "Days", 5, 2005, 2.0, 64.0)],
    )


def test_journal_versions(spark, tmp_path):
    base_title = "a b c d e f g"
    articles = [
        *[
            (f"lag {lag}", base_title.upper(), ["Ann"], "J", str(2003 + lag))
            for lag in range(-1, 7)
        ],
        ("ten words", f"{base_title} h i j", ["Bob", "Ann"], "J", "2004"),
        ("eleven words", f"{base_title} h i j k", ["Ann"], "J", "2004"),
        ("stranger", base_title, ["Cy"], "J", "2004"),
    ]
    conference_papers = [("c", base_title, ["Ann", "Bob"], "VLDB", "2003")]
    data_dir = write_tables(
        tmp_path, articles=articles, inproceedings=conference_papers
    )
    assert_rows(
        queries.journal_versions(spark, data_dir),
        [
            ("c", "ten words", 1, 0.7),
            *[("c", f"lag {lag}", lag, 1.0) for lag in range(6)],
        ],
    )


@pytest.mark.parametrize("n_unrelated", [0, 60])
def test_journal_versions_handle_edge_cases_regardless_of_paper_count(
    spark, tmp_path, n_unrelated
):
    def make_unrelated_papers(prefix):
        titles = [
            " ".join(f"{prefix}{n}{suffix}" for suffix in "abcd")
            for n in range(n_unrelated)
        ]
        return [(title, title, ["Ann"], "V", "2003") for title in titles]

    long_title_words = [f"w{n}" for n in range(40)]
    conference_papers = [
        *[("twice", "a b c d", ["Ann", "Bob", "Ann"], "V", "2003")] * 2,
        (None, "d c b a", ["", None, "Ann"], None, " 2004"),
        ("long", " ".join(long_title_words[:30]), ["Ann"], "V", "2003"),
        ("untitled", None, ["Ann"], "V", "2003"),
        ("short", "a b c", ["Ann"], "V", "2003"),
        ("undated", "a b c d", ["Ann"], "V", "n/a"),
        ("nameless", "a b c d", ["", None], "V", "2003"),
        ("no list", "a b c d", None, "V", "2003"),
    ]
    articles = [
        ("j", "a b c d", ["Bob", "Ann", "", None], "J", "2005"),
        ("j", "a b c d e", ["Ann"], "J", "2009"),
        (None, " ".join(long_title_words), ["Ann"], "J", "2008"),
    ]
    data_dir = write_tables(
        tmp_path,
        articles=articles + make_unrelated_papers("j"),
        inproceedings=conference_papers + make_unrelated_papers("c"),
    )
    assert_rows(
        queries.journal_versions(spark, data_dir),
        [
            ("twice", "j", 2, 1.0),
            (None, "j", 1, 1.0),
            (None, "j", 5, 0.8),
            ("long", None, 5, 0.75),
        ],
    )


def test_journal_versions_handle_word_hash_collisions(spark, tmp_path):
    words_df = spark.range(300_000).select(md5(col("id").cast("string")).alias("word"))
    buckets_df = words_df.groupBy(F.hash("word")).agg(
        F.min("word").alias("a"), F.max("word").alias("b")
    )
    _, word_a, word_b = buckets_df.filter("a != b").first()
    conference_papers = [("c1", f"{word_a} {word_b} a b"), ("c2", f"{word_a} x y z")]
    articles = [("j1", f"{word_a} {word_b} a b"), ("j2", f"{word_b} x y z")]
    data_dir = write_tables(
        tmp_path,
        articles=[(*paper, ["Ann"], "J", "2000") for paper in articles],
        inproceedings=[(*paper, ["Ann"], "V", "2000") for paper in conference_papers],
    )
    assert_rows(queries.journal_versions(spark, data_dir), [("c1", "j1", 0, 1.0)])


def test_curation(spark, tmp_path, output):
    conference_papers = [
        ("c1", "Fast Joins", ["René", "Bob"], "vldb", "2001"),
        ("c2", "Fast joins.", ["Bob", "RENE", "", None, "René"], "vldb", " 2001"),
        ("c3", None, ["René"], "--", None),
    ]
    journals = ["Vldb", "vldb ", "Tods", "tods", "tods", None]
    articles = [
        (f"j{n}", None, [], journal, None) for n, journal in enumerate(journals)
    ]
    data_dir = write_tables(
        tmp_path, articles=articles, inproceedings=conference_papers
    )
    canonical_names = ["Vldb", "Vldb", "tods", "tods", "tods", None]
    assert_rows(
        curate_collection(spark, data_dir, output.folder.path),
        [
            (
                "inproceedings",
                "c1",
                "Fast Joins",
                ["René", "Bob"],
                "VLDB",
                "2001",
                "Database",
                1,
            ),
            ("inproceedings", "c3", None, ["René"], "--", None, "UNKNOWN", 0),
            *[
                ("article", *row[:3], name, None, None, 0)
                for row, name in zip(articles, canonical_names)
            ],
        ],
    )
    assert_rows(
        read_with_stored_labels(output).select("area"), [("Database",), ("UNKNOWN",)]
    )
    assert_rows(
        output.read("dropped_papers").select("pub_key", "kept_key"), [("c2", "c1")]
    )
    assert_rows(
        output.read("curation_log").drop("kind"),
        [
            ("c1", ["René", "Bob"], ["René", "Bob"], "vldb", "VLDB"),
            ("c2", conference_papers[1][2], ["Bob", "René"], "vldb", "VLDB"),
            ("j1", [], [], "vldb ", "Vldb"),
            ("j2", [], [], "Tods", "tods"),
        ],
    )


@parametrize_datasets("dirty", "odd", "empty")
def test_curation_is_idempotent(spark, data_dir, output):
    output_dir = output.folder.path
    expected = collect_rows(
        curate_collection(spark, data_dir, output_dir).drop("n_merged")
    )
    assert_rows(
        curate_collection(spark, output_dir, output_dir).drop("n_merged"), expected
    )
    assert (
        output.read("curation_log").isEmpty()
        and output.read("dropped_papers").isEmpty()
    )
