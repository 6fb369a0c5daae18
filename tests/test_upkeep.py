"""Tests for the persisted output and idempotency of table maintenance jobs."""

from collections import Counter
from datetime import timedelta
from itertools import permutations

import pytest

from colophon.analyses.queries import papers_per_area
from colophon.analyses.questions import collaborators_per_author_decade
from colophon.operators.history import labels_as_of
from colophon.operators.keyed import update_by_key
from colophon.operators.labels import (
    MissingLabelsError,
    assign_area,
    apply_area_corrections,
)
from colophon.operators.papers import normalize_papers
from colophon.plans import queries, reporting, upkeep
from colophon.sources import tables
from colophon.sources.catalog import Catalog
from colophon.statements import load_sql
from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows, collect_rows, run_sql
from tests.samples import (
    NEW_YEAR,
    VENUE_AREAS,
    make_df,
    parametrize_datasets,
    write_tables,
)


def test_update_by_key_applies_nulls_and_ignores_unmatched_keys(spark):
    schema = "pub_key string, area string"
    target_df = make_df(
        spark, schema, [("a", None), ("b", "Theory"), ("c", "Theory"), ("d", "Theory")]
    )
    updates_df = make_df(
        spark, schema, [("a", "Database"), ("b", "Systems"), ("d", None), ("z", "ML")]
    )
    expected = [("a", "Database", True), ("b", "Systems", True), ("d", None, True)]
    updated_df = update_by_key(target_df, updates_df, "pub_key", "area")
    assert_rows(updated_df, expected + [("c", "Theory", False)])
    assert_rows(
        update_by_key(updated_df, updates_df, "pub_key", "area"),
        collect_rows(updated_df),
    )
    added_column_df = update_by_key(
        target_df.drop("area"), updates_df, "pub_key", "area"
    )
    assert_rows(added_column_df, expected + [("c", None, False)])


def test_assign_area_overwrites_existing_labels(spark, odd_dir):
    catalog = Catalog(spark, odd_dir)
    revised_df = assign_area(
        catalog.read("inproceedings"), catalog.read("revised_areas")
    )
    relabelled_df = assign_area(revised_df, catalog.read("venue_areas"))
    assert_rows(relabelled_df, collect_rows(tables.read_with_venue_labels(catalog)))


def test_read_venue_areas_falls_back_to_defaults_when_table_is_missing(output):
    assert_rows(tables.read_venue_areas(output), VENUE_AREAS)


def test_report_from_stored_labels_raises_when_labels_are_missing(spark, odd_dir):
    with pytest.raises(MissingLabelsError):
        reporting.report_from_stored_labels(Catalog(spark, odd_dir))


@parametrize_datasets("odd", "empty")
def test_append_rejects_existing_keys_and_is_idempotent(spark, data_dir, output):
    stored = brute_force.stored_papers(data_dir)
    incoming = brute_force.accepted_papers(brute_force.read_delivery(data_dir))
    expected = [
        (*key, *fields, "stored" if key in stored else "appended")
        for key, fields in (incoming | stored).items()
    ]
    for rejected_keys in (incoming.keys() & stored.keys(), incoming.keys()):
        assert_rows(
            queries.collection_append(spark, data_dir, output.folder.path), expected
        )
        assert_rows(output.read("refused").select("kind", "pub_key"), rejected_keys)


def test_in_place_jobs_preserve_labels_from_previous_jobs(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        inproceedings=[("a", None, [], "VLDB", None), ("b", None, [], "VLDB", None)],
        area_updates=[(1, "b", "Systems", NEW_YEAR)],
        dump_records=[
            (1, '<inproceedings key="c"><booktitle>STOC</booktitle></inproceedings>')
        ],
    )
    queries.keyed_update(spark, data_dir, data_dir)
    queries.collection_append(spark, data_dir, data_dir)
    assert_rows(
        papers_per_area(spark, data_dir),
        [("Database", 1), ("Systems", 1), ("Theory", 1)],
    )


def test_invalid_changes_are_quarantined(spark, odd_dir, output):
    queries.merge_paper_changes(spark, odd_dir, output.folder.path)
    assert_rows(
        output.read("quarantine").select("change_id", "reason"),
        [
            (row["change_id"], "other_kind" if row["kind"] == "book" else "missing_key")
            for row in brute_force.table(odd_dir, "paper_changes")
            if row["kind"] == "book" or row["pub_key"] is None
        ],
    )


def test_report_after_feeds_reflects_changes_and_corrections(spark, odd_dir):
    updates = brute_force.table(odd_dir, "area_updates")
    updates.sort(key=lambda row: (row["updated_at"], row["update_id"]))
    corrections = {row["pub_key"]: row["area"] for row in updates}
    area_counts = Counter(
        corrections.get(
            paper["pub_key"], brute_force.area_of(paper["kind"], paper["venue"])
        )
        for paper in run_sql(load_sql(queries.merge_paper_changes), odd_dir).to_pylist()
        if paper["kind"] == "inproceedings"
    )
    report_df = queries.report_after_feeds(spark, odd_dir)
    actual_df = report_df.filter("question = 'papers_per_area'").drop("question")
    area_counts["(cleared)"] = area_counts.pop(None)
    assert_rows(
        actual_df, [(area, float(n_papers)) for area, n_papers in area_counts.items()]
    )


def test_relabelling_writes_all_papers_with_only_revised_labels(spark, odd_dir, output):
    catalog = Catalog(spark, odd_dir)
    queries.relabel_revised_areas(spark, odd_dir, output.folder.path)
    expected_df = assign_area(
        catalog.read("inproceedings"), catalog.read("revised_areas")
    )
    assert_rows(output.read_whole("inproceedings"), collect_rows(expected_df))


def test_labels_as_of_returns_point_in_time_labels(spark, odd_dir):
    catalog = Catalog(spark, odd_dir)
    history_df = queries.area_label_history(spark, odd_dir)
    updates_df = catalog.read("area_updates")
    for hours in (-1, 24, 1000):
        as_of = NEW_YEAR + timedelta(hours=hours)
        updates_as_of_df = updates_df.filter(updates_df["updated_at"] <= as_of)
        expected_df = apply_area_corrections(
            tables.read_with_venue_labels(catalog), updates_as_of_df
        ).select("pub_key", "area")
        assert_rows(labels_as_of(history_df, as_of), collect_rows(expected_df))


@pytest.mark.parametrize("small_feed", [0.0, 1.0])
def test_refresh_matches_full_recompute_and_is_idempotent(
    spark, small_dir, output, small_feed
):
    merged_df = normalize_papers(queries.merge_paper_changes(spark, small_dir))
    expected_counts = collect_rows(collaborators_per_author_decade(merged_df))
    catalog = Catalog(spark, small_dir)

    def refresh_counts():
        papers_df = tables.read_papers(catalog)
        changes_df = catalog.read("paper_changes")
        return upkeep.refresh_collaborator_counts(
            papers_df, changes_df, output, small_feed
        )

    assert_matches_sql(
        refresh_counts(), load_sql(queries.refresh_collaborators), small_dir
    )
    assert_rows(output.read("collaborator_counts"), expected_counts)
    assert refresh_counts().count() == 0
    assert_rows(output.read("collaborator_counts"), expected_counts)


@pytest.mark.parametrize("small_feed", [0.0, 1.0])
def test_refresh_updates_existing_counts(spark, small_dir, output, small_feed):
    catalog = Catalog(spark, small_dir)
    papers_df = tables.read_papers(catalog)
    changes_df = catalog.read("paper_changes")
    output.write(
        "collaborator_counts",
        collaborators_per_author_decade(normalize_papers(papers_df)),
    )
    changed_counts_df = upkeep.refresh_collaborator_counts(
        papers_df, changes_df, output, small_feed
    )
    assert_matches_sql(
        changed_counts_df, load_sql(queries.refresh_collaborators), small_dir
    )
    merged_df = normalize_papers(queries.merge_paper_changes(spark, small_dir))
    expected_counts = collect_rows(collaborators_per_author_decade(merged_df))
    assert_rows(output.read("collaborator_counts"), expected_counts)


@pytest.mark.parametrize("n_names", [12, 120])
def test_initial_refresh_writes_before_and_after_counts_for_edge_cases(
    spark, tmp_path, output, n_names
):
    names = [f"Name {n}" for n in range(2 * n_names)]
    old_authors = names[:n_names]
    new_authors = names[n_names // 2 :]
    unchanged_papers = [
        (None, ["Ann", "Bob", "", None, "Ann"], "2001"),
        ("no list", None, "2001"),
        ("undated", ["Ann", "Cy"], None),
        ("short", [names[0], names[1], names[n_names - 1], names[-1]], "2001"),
        ("long", names[::3], "2002"),
    ]
    old_papers = [
        ("twice", ["Ann", "Dee"], "2001"),
        ("twice", ["Ann", "Bob", names[-2], names[-3]], "2001"),
        ("edited", old_authors, "2003"),
        ("redated", ["Cy", "Dee"], "1999"),
    ]
    upserted_papers = [
        ("edited", new_authors, "2003"),
        ("redated", ["Cy", "Dee"], "2000"),
        ("added", [names[1], names[2]], "2004"),
    ]

    def make_article_rows(papers):
        return [(key, None, authors, None, year) for key, authors, year in papers]

    def count_collaborators(papers):
        coauthor_edges = {
            (author, int(year) // 10 * 10, coauthor)
            for _, authors, year in papers
            if year and authors
            for author, coauthor in permutations(set(filter(None, authors)), 2)
        }
        return Counter(edge[:2] for edge in coauthor_edges)

    changes = [
        (key, "put", *fields)
        for key, *fields in make_article_rows(
            [*upserted_papers, (None, ["Eve", "Ann"], "2001")]
        )
    ]
    changes += [("twice", "delete", None, None, None, None)]
    changes = [
        (change_id, "article", *change, NEW_YEAR, NEW_YEAR)
        for change_id, change in enumerate(changes)
    ]
    data_dir = write_tables(
        tmp_path,
        articles=make_article_rows(unchanged_papers + old_papers),
        paper_changes=changes * 2,
    )
    before = count_collaborators(unchanged_papers + old_papers)
    after = count_collaborators(unchanged_papers + upserted_papers)
    assert_rows(
        queries.refresh_collaborators(spark, data_dir, output.folder.path),
        [
            (*key, before[key], after[key])
            for key in before | after
            if before[key] != after[key]
        ],
    )
    for version, expected in enumerate([before, after], 1):
        stored_df = spark.read.parquet(
            f"{output.folder.path}/collaborator_counts/version={version}"
        )
        assert stored_df.columns == ["author", "decade", "n_collaborators"]
        assert_rows(stored_df, [(*key, count) for key, count in expected.items()])
