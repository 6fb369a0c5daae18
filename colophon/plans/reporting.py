"""The main application: label the conference papers and answer the eight standard questions."""

from pyspark.sql import DataFrame

from colophon.analyses.report import build_report
from colophon.operators.labels import assign_area, apply_area_corrections
from colophon.operators.papers import corpus, extract_paper_table
from colophon.plans.loading import LoadOptions, load_dump
from colophon.plans.upkeep import merge_changes
from colophon.schema import INPROCEEDINGS
from colophon.sources.catalog import Catalog
from colophon.sources.tables import (
    has_stored_labels,
    read_papers,
    read_venue_areas,
    read_with_stored_labels,
)

REPORT_TABLE = "report"


def label_and_report(
    articles: DataFrame,
    inproceedings: DataFrame,
    venue_areas: DataFrame,
    output: Catalog,
) -> DataFrame:
    """Write the labelled conference table, then write the ``report`` from the stored labels."""
    labelled = output.write("inproceedings", assign_area(inproceedings, venue_areas))
    return output.write(REPORT_TABLE, build_report(corpus(articles, labelled)))


def report_from_stored_labels(catalog: Catalog) -> DataFrame:
    """Write the ``report`` from the catalog's stored labels, including manual corrections."""
    papers = corpus(catalog.read("articles"), read_with_stored_labels(catalog))
    return catalog.write(REPORT_TABLE, build_report(papers))


def report_after_feeds(source: Catalog, output: Catalog) -> DataFrame:
    """Merge the change feed, label the result, apply manual corrections, and write the report."""
    merged = merge_changes(read_papers(source), source.read("paper_changes"), output)
    labelled = assign_area(
        extract_paper_table(merged, INPROCEEDINGS), read_venue_areas(source)
    )
    output.write(
        "inproceedings", apply_area_corrections(labelled, source.read("area_updates"))
    )
    return report_from_stored_labels(output)


def load_and_report(
    blocks: DataFrame,
    venue_areas: DataFrame,
    output: Catalog,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Run the pipeline from raw dump files to the ``report``. A restart skips completed stages."""
    load_dump(blocks, output, options)
    if not has_stored_labels(output):
        inproceedings = output.read_whole("inproceedings")
        output.write("inproceedings", assign_area(inproceedings, venue_areas))
    return (
        output.read(REPORT_TABLE)
        if output.has_written(REPORT_TABLE)
        else report_from_stored_labels(output)
    )
