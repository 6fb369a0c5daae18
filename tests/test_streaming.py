"""Test that streaming results are independent of batching, arrival order and restarts."""

import os
import random
from collections import defaultdict
from collections.abc import Iterator
from datetime import timedelta
from functools import reduce
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from colophon.operators.labels import apply_area_corrections, default_venue_areas
from colophon.plans.queries import merge_paper_changes
from colophon.schema import TABLE_SCHEMAS
from colophon.sources.catalog import Catalog
from colophon.sources.folders import Folder
from colophon.sources.tables import (
    read_with_venue_labels,
    read_corpus,
    read_papers,
    read_with_stored_labels,
)
from colophon.statements import load_sql
from colophon.streaming import queries
from colophon.streaming.ledger import BUCKETS_SETTING, StateTable
from colophon.streaming.monitors import (
    CorrectionsAfterChange,
    DailyChanges,
    NewCoauthors,
)
from colophon.streaming.tallies import TopAuthors
from colophon.streaming.upserts import AreaCorrector, ChangeApplier, RecordLoader
from tests import brute_force
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    executed_plan,
    parquet_file_mtimes,
    collect_rows,
    settings,
)
from tests.samples import (
    NEW_YEAR,
    make_arrow_table,
    make_df,
    edge_case_tables,
    write_author_lists,
)
from tests.test_plans import LARGE_SCALE_CONF

FEEDS = ("paper_changes", "area_updates", "dump_records")


class FeedSimulator:
    """Write the edge-case tables, delivering each feed incrementally as files of shuffled rows."""

    def __init__(self, folder: Path, n_parts: int = 3):
        self.folder = folder
        self.path = str(folder)
        self.n_parts = n_parts
        self.tables = edge_case_tables()
        for name, rows in self.tables.items():
            if name in FEEDS:
                random.Random(2).shuffle(rows)
                (folder / f"{name}.parquet").mkdir()
            else:
                pq.write_table(
                    make_arrow_table(TABLE_SCHEMAS[name], rows),
                    folder / f"{name}.parquet",
                )

    def send(self, name: str, part: int, rows: list[tuple]) -> None:
        path = self.folder / f"{name}.parquet" / f"{part}.parquet"
        pq.write_table(make_arrow_table(TABLE_SCHEMAS[name], rows), path)

    def deliver(self, *parts: int) -> None:
        for name in FEEDS:
            for part in parts:
                self.send(name, part, self.tables[name][part :: self.n_parts])


@pytest.fixture(scope="module")
def doomed() -> Iterator[set[str]]:
    """Yield a mutable set of output paths where a failure is injected right after each commit."""
    failing_paths = set()
    original_publish = Folder.publish

    def publish_and_crash(folder, write):
        version = original_publish(folder, write)
        if folder.path.startswith(tuple(failing_paths)):
            raise OSError("made-up crash")
        return version

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish", publish_and_crash)
        yield failing_paths


@pytest.mark.parametrize(
    "query",
    [
        queries.stream_apply_changes,
        queries.stream_keyed_update,
        queries.stream_area_decade_counts,
        queries.stream_top_authors,
        queries.stream_new_coauthors,
        queries.stream_daily_changes,
        queries.stream_corrections_after_change,
    ],
)
def test_exactly_once_processing_after_mid_batch_crash(
    spark, tmp_path, output, doomed, query
):
    feeds = FeedSimulator(tmp_path)
    feeds.deliver(0)
    query(spark, feeds.path, output.folder.path)

    feeds.deliver(1)
    doomed.add(output.folder.path)
    with pytest.raises(StreamingQueryException, match="made-up"):
        query(spark, feeds.path, output.folder.path)
    doomed.remove(output.folder.path)

    feeds.deliver(2)
    assert_matches_sql(
        query(spark, feeds.path, output.folder.path), load_sql(query), feeds.path
    )


def test_stream_stream_join_matches_across_restarts(spark, tmp_path, output):
    feeds = FeedSimulator(tmp_path)
    query = queries.stream_corrections_after_change
    for part in range(feeds.n_parts):
        feeds.deliver(part)
        matches_df = query(spark, feeds.path, output.folder.path)
        assert_matches_sql(matches_df, load_sql(query), feeds.path)


@pytest.mark.parametrize(
    "query",
    [
        queries.stream_load_dump,
        queries.stream_daily_changes,
        queries.stream_corrections_after_change,
    ],
)
def test_empty_source_directory_returns_no_rows(spark, tmp_path, query):
    feeds = FeedSimulator(tmp_path)
    assert query(spark, feeds.path).count() == 0


def test_deduplication_keeps_lowest_record_number_regardless_of_arrival_order(
    spark, tmp_path, output
):
    feeds = FeedSimulator(tmp_path)
    feeds.deliver(0, 1, 2)
    catalog = Catalog(spark, feeds.path)
    stream_df = catalog.read_stream("dump_records", bytes_per_batch=1)
    job = RecordLoader(stream_df, catalog.read("venue_areas"), output)
    records = brute_force.read_delivery(feeds.path)
    assert_rows(
        job.catch_up(),
        [
            (*key, *fields, brute_force.area_of(key[0], fields[2]))
            for key, fields in brute_force.accepted_papers(records).items()
        ],
    )
    assert_rows(
        job.quarantine.read().select("record_no", "reason"),
        [
            (r.place, r.status)
            for r in records
            if r.status in ("malformed", "missing_key")
        ],
    )
    job.snapshot(output)
    assert_rows(read_papers(output), collect_rows(job.result().drop("area")))


def test_streaming_corrections_match_batch_job(spark, odd_dir, output):
    catalog = Catalog(spark, odd_dir)
    job = AreaCorrector(
        catalog.read_stream("area_updates"), read_with_venue_labels(catalog), output
    )
    job.catch_up()
    expected_df = apply_area_corrections(
        read_with_venue_labels(catalog), catalog.read("area_updates")
    ).drop("updated")
    assert_rows(job.table(), collect_rows(expected_df))
    job.snapshot(output)
    assert_rows(read_with_stored_labels(output), collect_rows(expected_df))


def test_streaming_changes_to_existing_papers_match_batch_merge(
    spark, tmp_path, output
):
    feeds = FeedSimulator(tmp_path)
    catalog = Catalog(spark, feeds.path)
    changes_df = catalog.read_stream("paper_changes")
    venues_df = catalog.read("venue_areas")
    for parts in [(0,), (1, 2)]:
        feeds.deliver(*parts)
        job = ChangeApplier(changes_df, venues_df, output, stored=read_papers(catalog))
        job.catch_up()
        job.snapshot(output)
    assert_matches_sql(read_papers(output), load_sql(merge_paper_changes), feeds.path)
    assert_rows(
        read_with_stored_labels(output), collect_rows(read_with_venue_labels(output))
    )


@pytest.fixture
def files_read(monkeypatch) -> dict[str, set[str]]:
    """Track the files read from each state table during the test."""
    files_by_table = defaultdict(set)
    original_entries = StateTable.entries

    def spy_entries(state_table, *args, **kwargs):
        df = original_entries(state_table, *args, **kwargs)
        files_by_table[Path(state_table.folder.path).name].update(df.inputFiles())
        return df

    monkeypatch.setattr(StateTable, "entries", spy_entries)
    return files_by_table


def make_puts(spark, ids, event_time=NEW_YEAR):
    rows = [
        (
            n,
            "inproceedings",
            f"c/{n}",
            "put",
            None,
            ["A0", "New"],
            "VLDB",
            "2014",
            event_time,
            event_time,
        )
        for n in ids
    ]
    return make_df(spark, TABLE_SCHEMAS["paper_changes"], rows)


def make_corrections(spark, ids, event_time=NEW_YEAR):
    return make_df(
        spark,
        TABLE_SCHEMAS["area_updates"],
        [(n, f"c/{n}", "Theory", event_time) for n in ids],
    )


def test_small_batch_reads_small_fraction_of_state_files(spark, tmp_path, files_read):
    author_lists = [["A0", f"B{n // 10}"] for n in range(3000)]
    catalog = Catalog(spark, write_author_lists(tmp_path, author_lists))
    changes_df = make_puts(spark, range(10))
    updates_df = make_corrections(spark, range(10))
    output = Catalog(spark, str(tmp_path / "live"))
    existing_df = catalog.read("inproceedings")
    with settings(spark, {BUCKETS_SETTING: 50}):
        ranking_job = TopAuthors(
            changes_df, existing_df, catalog.read("venue_areas"), output
        )
        correction_job = AreaCorrector(
            updates_df, read_with_venue_labels(catalog), output
        )
        coauthor_job = NewCoauthors(
            changes_df, read_corpus(spark, catalog.folder.path), output
        )
    ranking_job.result()
    files_read.clear()
    ranking_job.store(ranking_job.changes, 0)
    correction_job.store(updates_df, 0)
    coauthor_job.store(coauthor_job.sightings, 0)
    for name in "paper_groups", "counts", "assigned_areas", "known_pairs":
        n_files = len(list(Path(output.folder.path, name).rglob("*.parquet")))
        assert 0 < len(files_read[name]) <= n_files / 5, name
    top_authors_df = (
        ranking_job.result().filter("place <= 2").select("author", "n_papers")
    )
    assert_rows(top_authors_df, [("A0", 3000), ("B1", 10)])

    mtimes_before = parquet_file_mtimes(output)
    restarted_job = NewCoauthors(changes_df, None, output)
    assert parquet_file_mtimes(output) == mtimes_before
    assert_rows(restarted_job.result().select("author_a", "author_b"), [("A0", "New")])


def test_batch_reads_only_affected_time_partitions(spark, output, files_read):
    venues_df = default_venue_areas(spark)
    for batch_id, days in enumerate([range(0, 200, 20), [40]]):
        event_times = [(day, NEW_YEAR + timedelta(days=day)) for day in days]
        changes_df = reduce(
            DataFrame.union, [make_puts(spark, [day], ts) for day, ts in event_times]
        )
        updates_df = reduce(
            DataFrame.union,
            [make_corrections(spark, [day], ts) for day, ts in event_times],
        )
        daily_job = DailyChanges(changes_df, output)
        join_job = CorrectionsAfterChange(changes_df, updates_df, venues_df, output)
        daily_job.store(daily_job.facts, batch_id)
        join_job.store(join_job.events, batch_id)
    assert (len(files_read["facts"]), len(files_read["events"])) == (1, 2)
    assert (
        join_job.result().count()
        == daily_job.result().filter("n_puts = 1").count()
        == 10
    )


def test_correction_matching_uses_skew_join_for_hot_key(spark, output):
    venues_df = default_venue_areas(spark)
    job = CorrectionsAfterChange(
        make_puts(spark, []), make_corrections(spark, []), venues_df, output
    )
    events_df = spark.range(30_000, numPartitions=8).selectExpr(
        "string(greatest(id, 25000)) AS pub_key",
        "id % 1 AS period",
        "id > 0 AND id < 29000 AS is_put",
        "id AS number",
        "'Theory' AS area",
        "-id AS moment",
        "true AS is_new",
    )
    with settings(spark, LARGE_SCALE_CONF):
        assert "skew=true" in executed_plan(job.match(events_df))


def test_join_window_is_168_hours_across_dst_transition(spark, tmp_path):
    feeds = FeedSimulator(tmp_path)
    event_time = NEW_YEAR.replace(month=3, day=5)
    week = timedelta(hours=168)
    feeds.send(
        "paper_changes",
        0,
        [(1, "inproceedings", "c", "put", *[None] * 4, event_time, event_time)],
    )
    offsets = [-timedelta.resolution, timedelta(0), week, week + timedelta.resolution]
    feeds.send(
        "area_updates",
        0,
        [(n, "c", None, event_time + offset) for n, offset in enumerate(offsets)],
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        matches_df = queries.stream_corrections_after_change(spark, feeds.path)
    assert_rows(matches_df.select("update_id"), [(1,), (2,)])


def test_file_with_old_mtime_is_still_processed(spark, tmp_path, output):
    feeds = FeedSimulator(tmp_path)
    query = queries.stream_apply_changes
    feeds.deliver(0, 1)
    query(spark, feeds.path, output.folder.path)
    feeds.deliver(2)
    os.utime(feeds.folder / "paper_changes.parquet" / "2.parquet", (1e9, 1e9))
    assert_matches_sql(
        query(spark, feeds.path, output.folder.path), load_sql(query), feeds.path
    )


def test_state_table_compacts_and_ignores_replayed_batches(spark, output):
    def sum_ids(df):
        return df.agg(F.sum("id").alias("id"))

    state_table = StateTable(
        output, "total", spark.range(0).schema, sum_ids, compact_every=2
    )
    state_table.open_with(spark.range(100, 101))
    for batch_id in (0, 1, 1, 2, 2, 3):
        state_table.add(batch_id, spark.range(batch_id, batch_id + 1))
    assert_rows(state_table.read(), [(106,)])
    assert_rows(state_table.entries(), [(103,), (3,)])
    assert_rows(state_table.entries(before=2), [(100,), (0,), (1,)])


def test_state_table_compacts_only_hot_buckets(spark, output):
    state_table = StateTable(
        output, "ids", "id long", DataFrame.distinct, col("id") % 2, compact_every=1
    )
    state_table.open_with(spark.range(2))
    for batch_id in range(2):
        state_table.add(batch_id, spark.range(3, 4))
    assert_rows(state_table.entries(), [(0,), (1,), (3,)])
    assert all(
        "batch=-1" in path for path in state_table.entries(buckets=[0]).inputFiles()
    )
