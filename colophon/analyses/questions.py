"""Queries for the eight standard questions, plus the intermediate tables for the last one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, bool_or, col, count, count_if, desc, lit

from colophon.operators.labels import (
    count_known_areas,
    filter_known_area,
    require_labels,
)
from colophon.operators.papers import (
    authorship,
    filter_conference_papers,
    counts_by_kind,
    filter_has_year,
    filter_by_kind,
    count_papers_per_author,
)
from colophon.operators.ranking import top_k, top_k_per_group
from colophon.operators.ties import build_coauthor_edges
from colophon.schema import KINDS

# Default parameters for the standard questions.
AREA, N_AREAS = "Database", 2
FIRST_YEAR, RECENT_YEAR = 1950, 2000
N_TOP_AUTHORS = 20
N_RECENT_AUTHORS = 5
N_DECADES = 7
N_MEANS = 22


def publication_counts(papers: DataFrame) -> DataFrame:
    """Count papers per kind, returning 0 for a kind with no papers."""
    journal_count, conference_count = (
        filter_by_kind(papers, kind).select(
            lit(kind).alias("kind"), count("*").alias("n_papers")
        )
        for kind in KINDS
    )
    return journal_count.unionByName(conference_count)


def papers_per_area(papers: DataFrame) -> DataFrame:
    """Count conference papers per area, including UNKNOWN."""
    conference_papers = filter_conference_papers(require_labels(papers))
    return conference_papers.groupBy("area").agg(count("*").alias("n_papers"))


def top_authors_in_area(
    papers: DataFrame, area: str = AREA, k: int = N_TOP_AUTHORS
) -> DataFrame:
    """Return an area's top ``k`` authors by conference paper count, breaking ties by name."""
    counts = count_papers_per_author(require_labels(papers).filter(col("area") == area))
    return top_k(counts, k, desc("n_papers"), "author")


def areas_per_author(papers: DataFrame) -> DataFrame:
    """Count each author's distinct known areas as ``n_areas``, omitting authors with none."""
    return (
        authorship(filter_known_area(papers), "kind", "area")
        .groupBy("author")
        .agg(count_known_areas().alias("n_areas"))
    )


def authors_in_n_areas(papers: DataFrame, n: int = N_AREAS) -> DataFrame:
    """Count the authors who published in exactly ``n`` known areas."""
    authors = areas_per_author(papers).filter(col("n_areas") == n)
    return authors.agg(count("*").alias("n_authors"))


def journal_heavy_authors(papers: DataFrame) -> DataFrame:
    """Count the authors with more journal papers than conference papers."""
    return (
        authorship(papers, "kind")
        .groupBy("author")
        .agg(*counts_by_kind())
        .agg(count_if(col("n_journal") > col("n_conference")).alias("n_authors"))
    )


def cohort_output(
    papers: DataFrame, area: str = AREA, since: int = RECENT_YEAR
) -> DataFrame:
    """Count papers of any kind since a given year for each author who ever published in an area."""
    is_recent = col("year") >= since
    in_area = col("area") == area
    relevant_papers = require_labels(papers).filter(is_recent | in_area)
    return (
        authorship(relevant_papers, "year", "area")
        .groupBy("author")
        .agg(count_if(is_recent).alias("n_papers"), bool_or(in_area).alias("member"))
        .filter("member")
        .drop("member")
    )


def top_recent_authors_in_cohort(
    papers: DataFrame,
    area: str = AREA,
    since: int = RECENT_YEAR,
    k: int = N_RECENT_AUTHORS,
) -> DataFrame:
    """Return the ``k`` authors in an area's cohort with the most papers since a given year."""
    return top_k(cohort_output(papers, area, since), k, desc("n_papers"), "author")


def papers_per_decade(
    papers: DataFrame, since: int = FIRST_YEAR, limit: int | None = N_DECADES
) -> DataFrame:
    """Count papers per kind and decade, for each kind's first ``limit`` decades (None for all)."""
    counts = (
        papers.filter(col("year") >= since)
        .groupBy("kind", "decade")
        .agg(count("*").alias("n_papers"))
    )
    if limit is None:
        return counts
    return top_k_per_group(counts, ["kind"], limit, "decade").drop("place")


def collaborators_per_author_decade(
    papers: DataFrame, flags: Sequence[str] = ()
) -> DataFrame:
    """Count distinct co-authors per author and decade, omitting decades with only solo papers.

    ``flags`` names boolean columns that mark possibly overlapping subsets of papers. If given, a
    single pass computes ``n_<flag>`` for each subset instead of ``n_collaborators``.
    """
    flag_aggs = [bool_or(flag).alias(flag) for flag in flags]
    return build_coauthor_edges(
        filter_has_year(papers), ["decade"], using=flags, facts=flag_aggs
    ).collaborator_counts(flags)


def area_authors_per_decade(papers: DataFrame) -> DataFrame:
    """Return the distinct authors per known area and decade."""
    return authorship(
        filter_has_year(filter_known_area(papers)), "decade", "area"
    ).distinct()


def area_member_collaborators(papers: DataFrame) -> DataFrame:
    """Join collaborator counts to each known area's authors by decade, dropping those with none."""
    counts = collaborators_per_author_decade(papers)
    return area_authors_per_decade(papers).join(counts, ["author", "decade"])


def avg_collaborators(papers: DataFrame, limit: int | None = N_MEANS) -> DataFrame:
    """Return the mean collaborator count per decade and area, for the first ``limit`` groups.

    Collaborators are counted across all kinds and venues. Authors with no collaborators are
    excluded from the mean, and an author in two areas contributes their full count to both.
    """
    means = (
        area_member_collaborators(papers)
        .groupBy("decade", "area")
        .agg(avg("n_collaborators").alias("avg_collaborators"))
    )
    return top_k(means, limit, "decade", "area")
