"""Paper schemas and the transformations that jobs share.

*Stored* papers are kept as delivered, in one table per kind. *Combined* papers are the union of
both tables, with ``kind`` and ``venue`` columns. The *corpus* is the input to analyses: combined
papers with normalized author lists and parsed years.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    posexplode_outer,
)

from colophon.functions.fields import credited_authors, decade_of, parse_year
from colophon.operators.labels import filter_known_area
from colophon.operators.ranking import most_frequent
from colophon.schema import ARTICLE, INPROCEEDINGS, VENUE_COLUMN_BY_KIND


def with_kind(table: DataFrame, kind: str) -> DataFrame:
    """Add ``kind`` to a stored table and rename its venue column to ``venue``."""
    return table.withColumnRenamed(VENUE_COLUMN_BY_KIND[kind], "venue").select(
        lit(kind).alias("kind"), "*"
    )


def union_paper_tables(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """Union both stored tables, filling columns missing from either one with nulls."""
    return with_kind(articles, ARTICLE).unionByName(
        with_kind(inproceedings, INPROCEEDINGS), allowMissingColumns=True
    )


def extract_paper_table(papers: DataFrame, kind: str) -> DataFrame:
    """Extract one kind's stored table from combined papers. The journal table has no area."""
    table = (
        filter_by_kind(papers, kind)
        .drop("kind")
        .withColumnRenamed("venue", VENUE_COLUMN_BY_KIND[kind])
    )
    return table.drop("area") if kind == ARTICLE else table


def normalize_papers(papers: DataFrame) -> DataFrame:
    """Reduce ``authors`` to the credited names, parse ``year`` and add ``decade``."""
    return papers.withColumns(
        {"authors": credited_authors(col("authors")), "year": parse_year(col("year"))}
    ).withColumn("decade", decade_of(col("year")))


def corpus(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """Build the input to every analysis: kind, pub_key, title, authors, venue, year and decade.

    Also includes ``area`` if the conference table is labelled. Year and decade are null for
    undated papers. Filtering on kind or area lets Spark prune the scan of the other table.
    """
    return normalize_papers(union_paper_tables(articles, inproceedings))


def filter_by_kind(papers: DataFrame, kind: str) -> DataFrame:
    return papers.filter(col("kind") == kind)


def filter_conference_papers(papers: DataFrame) -> DataFrame:
    return filter_by_kind(papers, INPROCEEDINGS)


def filter_has_year(papers: DataFrame) -> DataFrame:
    return papers.filter(col("year").isNotNull())


def filter_has_venue(papers: DataFrame) -> DataFrame:
    return papers.filter(col("venue").isNotNull())


def authorship(papers: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return one row per paper and ``author``, with the paper columns in ``extra_cols``."""
    return papers.select(explode("authors").alias("author"), *extra_cols)


def authorship_outer(papers: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Explode authors like ``authorship``, for counting papers and authors in one pass.

    A paper without authors gets a row with a null author, and ``is_first`` marks one row per paper.
    """
    exploded = papers.select(
        posexplode_outer("authors").alias("is_first", "author"), *extra_cols
    )
    return exploded.withColumn("is_first", coalesce(col("is_first") == 0, lit(True)))


def count_papers_per_author(papers: DataFrame, *group_cols: str) -> DataFrame:
    """Count papers as ``n_papers``, grouped by author and ``group_cols``."""
    return (
        authorship(papers, *group_cols)
        .groupBy(*group_cols, "author")
        .agg(count("*").alias("n_papers"))
    )


def get_main_areas(papers: DataFrame, *group_cols: str) -> DataFrame:
    """Return each author's most frequent known area as ``main_area``, breaking ties by name."""
    return (
        count_papers_per_author(filter_known_area(papers), *group_cols, "area")
        .groupBy("author", *group_cols)
        .agg(most_frequent("area", "n_papers").alias("main_area"))
    )


def counts_by_kind() -> list[Column]:
    """Return aggregates that count a group's rows as ``n_journal`` and ``n_conference``."""
    return [
        count_if(col("kind") == ARTICLE).alias("n_journal"),
        count_if(col("kind") == INPROCEEDINGS).alias("n_conference"),
    ]


def year_span() -> list[Column]:
    """Return aggregates for the ``first_year`` and ``last_year`` of a group's dated papers."""
    return [F.min("year").alias("first_year"), F.max("year").alias("last_year")]


def merged_year_span() -> list[Column]:
    """Return aggregates that merge partial ``year_span`` results."""
    return [
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    ]
