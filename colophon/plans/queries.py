"""Entry points for the jobs that write tables.

Each takes an input directory and an output directory, and returns its result. If no output
directory is given, it writes to a new one under the cluster's shared checkpoint directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.analyses import authors, collaboration, estimates
from colophon.operators import labels
from colophon.operators.history import build_label_history
from colophon.plans import curation, reporting, upkeep
from colophon.schema import ARTICLE, INPROCEEDINGS, PAPER_KEY
from colophon.sources import tables
from colophon.sources.catalog import Catalog


def curate_collection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Canonicalize author and venue names, deduplicate papers, relabel, and log the changes."""
    source, output = tables.open_catalogs(spark, data_dir, output_dir)
    return curation.curate(
        tables.read_papers(source), tables.read_venue_areas(source), output
    )


def collection_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the delivery to copies of both paper tables, rejecting keys that already exist."""
    source, output = tables.open_catalogs(spark, data_dir, output_dir)
    return upkeep.append_delivery(source.read("dump_records"), source, output)


def assign_area(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label every conference paper with its research area, and write the labelled table."""
    source, output = tables.open_catalogs(spark, data_dir, output_dir)
    return output.write("inproceedings", tables.read_with_venue_labels(source))


def keyed_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the manual corrections in ``area_updates`` to the labelled table, and write it."""
    source, output = tables.open_catalogs(spark, data_dir, output_dir)
    corrected = labels.apply_area_corrections(
        tables.read_with_current_labels(source), source.read("area_updates")
    )
    return output.write("inproceedings", corrected)


def analysis_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label and write the conference papers, then answer the eight standard questions."""
    source, output = tables.open_catalogs(spark, data_dir, output_dir)
    return reporting.label_and_report(
        source.read("articles"),
        source.read("inproceedings"),
        tables.read_venue_areas(source),
        output,
    )


def merge_paper_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed in ``paper_changes`` into both paper tables."""
    source, output = tables.open_catalogs(spark, data_dir, output_dir)
    return upkeep.merge_changes(
        tables.read_papers(source), source.read("paper_changes"), output
    )


def report_after_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply ``paper_changes`` and ``area_updates`` to the paper tables, and rebuild the report."""
    return reporting.report_after_feeds(
        *tables.open_catalogs(spark, data_dir, output_dir)
    )


def relabel_revised_areas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write labels from ``venue_areas``, relabel from ``revised_areas``, and return the changes."""
    source, output = tables.open_catalogs(spark, data_dir, output_dir)
    output.write("inproceedings", tables.read_with_venue_labels(source))
    return upkeep.relabel(output, source.read("revised_areas"))


def area_label_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each conference paper's area, with its validity interval."""
    source, output = tables.open_catalogs(spark, data_dir, output_dir)
    history = build_label_history(
        tables.read_with_venue_labels(source), source.read("area_updates")
    )
    return output.write("area_history", history)


def refresh_collaborators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored collaborator counts from the change feed, and return those that changed."""
    source, output = tables.open_catalogs(spark, data_dir, output_dir)
    papers = tables.read_papers(source)
    changes = source.read("paper_changes")
    return upkeep.refresh_collaborator_counts(papers, changes, output)


def explode_authorship(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the authorship table: one row per paper and author."""
    authorship = authors.authorship_table(tables.read_corpus_by_venue(spark, data_dir))
    return Catalog.for_output(spark, output_dir).write("authorship", authorship)


def coauthor_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the co-author edge list for each decade, weighted by the number of shared papers."""
    edges = collaboration.coauthor_edges(tables.read_corpus(spark, data_dir))
    return Catalog.for_output(spark, output_dir).write("coauthor_edges", edges)


def approx_active_authors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an author sketch per area and decade, and estimate all distinct counts from them."""
    sketches = estimates.author_sketches(tables.read_corpus_by_venue(spark, data_dir))
    stored_sketches = Catalog.for_output(spark, output_dir).write(
        "author_sketches", sketches
    )
    return estimates.active_authors(stored_sketches)
