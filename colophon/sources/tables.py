"""Read and write a catalog's paper tables in the schemas that jobs use."""

from pyspark.sql import DataFrame, SparkSession

from colophon.operators.labels import (
    MissingLabelsError,
    assign_area,
    default_venue_areas,
)
from colophon.operators.papers import corpus, union_paper_tables, extract_paper_table
from colophon.schema import LABELLED_INPROCEEDINGS_SCHEMA, TABLE_BY_KIND
from colophon.sources.catalog import Catalog


def open_catalogs(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[Catalog, Catalog]:
    """Return a job's input and output catalogs."""
    return Catalog(spark, data_dir), Catalog.for_output(spark, output_dir)


def read_venue_areas(catalog: Catalog) -> DataFrame:
    """Read the ``venue_areas`` lookup table, falling back to the built-in mapping."""
    if catalog.has("venue_areas"):
        return catalog.read("venue_areas")
    return default_venue_areas(catalog.spark)


def read_with_venue_labels(catalog: Catalog) -> DataFrame:
    """Read the conference table and assign area labels from the venue lookup."""
    return assign_area(catalog.read("inproceedings"), read_venue_areas(catalog))


def has_stored_labels(catalog: Catalog) -> bool:
    if not catalog.has_written("inproceedings"):
        return False
    return "area" in catalog.read_whole("inproceedings").columns


def read_with_stored_labels(catalog: Catalog) -> DataFrame:
    """Read the conference table with the area labels stored by an earlier job."""
    if not has_stored_labels(catalog):
        raise MissingLabelsError()
    return catalog.read("inproceedings", LABELLED_INPROCEEDINGS_SCHEMA)


def read_with_current_labels(catalog: Catalog) -> DataFrame:
    """Read the conference table with its stored labels, falling back to the venue lookup."""
    if has_stored_labels(catalog):
        return catalog.read("inproceedings", LABELLED_INPROCEEDINGS_SCHEMA)
    return read_with_venue_labels(catalog)


def read_papers(catalog: Catalog) -> DataFrame:
    """Read and union both paper tables."""
    return union_paper_tables(catalog.read("articles"), catalog.read("inproceedings"))


def write_papers(catalog: Catalog, papers: DataFrame) -> DataFrame:
    """Write unioned papers as new versions of both tables and read them back."""
    return union_paper_tables(
        *[
            catalog.write(table, extract_paper_table(papers, kind))
            for kind, table in TABLE_BY_KIND.items()
        ]
    )


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus from ``data_dir`` without area labels."""
    catalog = Catalog(spark, data_dir)
    return corpus(catalog.read("articles"), catalog.read("inproceedings"))


def read_corpus_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus with area labels from the venue lookup, ignoring any stored labels."""
    catalog = Catalog(spark, data_dir)
    return corpus(catalog.read("articles"), read_with_venue_labels(catalog))


def read_labelled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus with its stored area labels, falling back to the venue lookup."""
    catalog = Catalog(spark, data_dir)
    return corpus(catalog.read("articles"), read_with_current_labels(catalog))
