"""Author analyses: publication counts, career profiles, retention and name variants."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, posexplode, size

from colophon.functions.text import normalize_name
from colophon.operators.joins import skew_safe_join
from colophon.operators.labels import require_labels
from colophon.operators.papers import (
    authorship,
    counts_by_kind,
    filter_has_year,
    merged_year_span,
    count_papers_per_author,
    year_span,
)
from colophon.operators.ranking import most_frequent
from colophon.operators.ties import build_coauthor_edges
from colophon.schema import PAPER_KEY, UNKNOWN
from colophon.sources.scratch import materialize


def authorship_table(papers: DataFrame) -> DataFrame:
    """Return one row per paper and author, with the author's 1-based position in the list."""
    with_author_count = require_labels(papers).withColumn("n_authors", size("authors"))
    return with_author_count.select(
        "*", posexplode("authors").alias("position", "author")
    ).select(
        *PAPER_KEY,
        "author",
        (col("position") + 1).alias("author_no"),
        "n_authors",
        "area",
        "year",
        "decade",
    )


def author_kind_counts(papers: DataFrame, since: int = 2000) -> DataFrame:
    """Count each author's journal, conference and total papers from ``since`` onward."""
    return (
        authorship(papers.filter(col("year") >= since), "kind")
        .groupBy("author")
        .agg(*counts_by_kind(), count("*").alias("n_papers"))
    )


def author_profiles(papers: DataFrame) -> DataFrame:
    """Build one profile row per author.

    Includes paper counts, fractional credit, career span, main area and collaborator count.
    """
    known_area = nullif("area", lit(UNKNOWN)).alias("area")
    with_author_count = require_labels(papers).withColumn("n_authors", size("authors"))
    author_area_stats = (
        authorship(with_author_count, "kind", "year", "n_authors", known_area)
        .groupBy("author", "area")
        .agg(
            *counts_by_kind(), F.sum(1 / col("n_authors")).alias("credit"), *year_span()
        )
    )
    return (
        author_area_stats.groupBy("author")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("n_journal", "n_conference", "credit")
            ],
            *merged_year_span(),
            most_frequent("area", "n_conference").alias("main_area"),
        )
        .join(build_coauthor_edges(papers).collaborator_counts(), "author", "left")
        .fillna({"n_collaborators": 0})
    )


def author_retention(papers: DataFrame) -> DataFrame:
    """Compute author retention per decade, with cohorts defined by first publication decade."""
    first_decade = F.min("decade").over(Window.partitionBy("author"))
    cohort_size = F.max("n_authors").over(Window.partitionBy("first_decade"))
    return (
        authorship(filter_has_year(papers), "decade")
        .distinct()
        .withColumn("first_decade", first_decade)
        .groupBy("first_decade", "decade")
        .agg(count("*").alias("n_authors"))
        .withColumn("retention", col("n_authors") / cohort_size)
    )


def author_name_variants(papers: DataFrame) -> DataFrame:
    """Find author names that differ only in case, accents, whitespace or punctuation.

    The most frequent spelling in each group is returned as ``preferred_name``.
    """
    normalized_names = materialize(
        count_papers_per_author(papers).withColumn(
            "folded", normalize_name(col("author"))
        )
    ).filter(col("folded") != "")
    variant_groups = (
        normalized_names.groupBy("folded")
        .agg(
            most_frequent("author", "n_papers").alias("preferred_name"),
            count("*").alias("n_spellings"),
        )
        .filter(col("n_spellings") > 1)
    )
    variants = skew_safe_join(normalized_names, variant_groups, "folded")
    return variants.select("author", "folded", "n_papers", "preferred_name")
