"""Entry points that run the streaming jobs on a directory of tables.

Each one streams all available files from its feed and returns the result. When called again with
the same output directory, it processes only the files that arrived since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from colophon.sources.tables import (
    open_catalogs,
    read_corpus,
    read_venue_areas,
    read_with_current_labels,
)
from colophon.streaming.monitors import (
    CorrectionsAfterChange,
    DailyChanges,
    NewCoauthors,
)
from colophon.streaming.tallies import AreaDecadeCounts, TopAuthors
from colophon.streaming.upserts import AreaCorrector, ChangeApplier, RecordLoader


def stream_load_dump(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and label records from ``dump_records`` as they arrive."""
    source, output = open_catalogs(spark, data_dir, output_dir)
    return RecordLoader(
        source.read_stream("dump_records"), read_venue_areas(source), output
    ).catch_up()


def stream_apply_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a labelled table of current papers from the ``paper_changes`` feed."""
    source, output = open_catalogs(spark, data_dir, output_dir)
    return ChangeApplier(
        source.read_stream("paper_changes"), read_venue_areas(source), output
    ).catch_up()


def stream_keyed_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply incoming corrections from ``area_updates`` to the conference papers."""
    source, output = open_catalogs(spark, data_dir, output_dir)
    updates = source.read_stream("area_updates")
    return AreaCorrector(updates, read_with_current_labels(source), output).catch_up()


def stream_area_decade_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update conference paper counts per area and decade from the change feed."""
    source, output = open_catalogs(spark, data_dir, output_dir)
    changes = source.read_stream("paper_changes")
    initial_papers = source.read("inproceedings")
    return AreaDecadeCounts(
        changes, initial_papers, read_venue_areas(source), output
    ).catch_up()


def stream_top_authors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each known area's top 20 authors from the change feed."""
    source, output = open_catalogs(spark, data_dir, output_dir)
    changes = source.read_stream("paper_changes")
    initial_papers = source.read("inproceedings")
    return TopAuthors(
        changes, initial_papers, read_venue_areas(source), output
    ).catch_up()


def stream_new_coauthors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report first-time coauthor pairs in the change feed."""
    source, output = open_catalogs(spark, data_dir, output_dir)
    changes = source.read_stream("paper_changes")
    return NewCoauthors(changes, read_corpus(spark, data_dir), output).catch_up()


def stream_daily_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count changes, distinct changed papers and late arrivals per day in the change feed."""
    source, output = open_catalogs(spark, data_dir, output_dir)
    return DailyChanges(source.read_stream("paper_changes"), output).catch_up()


def stream_corrections_after_change(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join both feeds to find area corrections made within a week after a paper changed."""
    source, output = open_catalogs(spark, data_dir, output_dir)
    changes = source.read_stream("paper_changes")
    updates = source.read_stream("area_updates")
    return CorrectionsAfterChange(
        changes, updates, read_venue_areas(source), output
    ).catch_up()
