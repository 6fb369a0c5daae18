"""Drill-down queries that list the papers, authors and counts behind the standard report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, desc

from colophon.analyses import questions
from colophon.functions import fields
from colophon.operators.labels import apply_area_corrections
from colophon.operators.pairs import symmetrize_pairs, explode_list_pairs
from colophon.operators.papers import (
    authorship,
    filter_has_year,
    filter_by_kind,
    count_papers_per_author,
    filter_has_venue,
)
from colophon.operators.ranking import top_k
from colophon.schema import (
    AREA_VENUES,
    ARTICLE,
    INPROCEEDINGS,
    KINDS,
    PAPER_KEY,
    UNKNOWN,
)
from colophon.sources.catalog import Catalog
from colophon.sources.dump_records import parse_records
from colophon.sources.tables import (
    read_corpus,
    read_labelled_corpus,
    read_papers,
    read_with_current_labels,
)

_BUILT_IN_VENUES = [venue for venues in AREA_VENUES.values() for venue in venues]


def all_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of both paper tables, as stored."""
    return read_papers(Catalog(spark, data_dir))


def paper_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the papers across both paper tables."""
    return all_papers(spark, data_dir).agg(count("*").alias("n_papers"))


def paper_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key, venue, area and year of each paper."""
    return read_labelled_corpus(spark, data_dir).select(
        *PAPER_KEY, "venue", "area", "year"
    )


def parsed_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paper's raw year string alongside its parsed value."""
    return all_papers(spark, data_dir).select(
        *PAPER_KEY,
        col("year").alias("year_text"),
        fields.parse_year(col("year")).alias("year")
    )


def paper_decades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year and decade of each paper with a valid year."""
    return filter_has_year(read_corpus(spark, data_dir)).select(
        *PAPER_KEY, "year", "decade"
    )


def papers_with_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return papers with a non-null raw year, including non-numeric values."""
    return (
        all_papers(spark, data_dir)
        .filter(col("year").isNotNull())
        .select(*PAPER_KEY, "year")
    )


def recent_papers(spark: SparkSession, data_dir: str, since: int = 2000) -> DataFrame:
    """Return papers published from ``since`` onward."""
    papers = read_corpus(spark, data_dir)
    return papers.filter(col("year") >= since).select(*PAPER_KEY, "venue", "year")


def papers_in_area(
    spark: SparkSession, data_dir: str, area: str = "Database"
) -> DataFrame:
    """Return the conference papers in the given area."""
    return read_with_current_labels(Catalog(spark, data_dir)).filter(
        col("area") == area
    )


def papers_not_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conference papers not labelled UNKNOWN after manual corrections, keeping nulls."""
    catalog = Catalog(spark, data_dir)
    return (
        apply_area_corrections(
            read_with_current_labels(catalog), catalog.read("area_updates")
        )
        .filter(fields.null_safe_not_equal(col("area"), UNKNOWN))
        .select("pub_key", "booktitle", "area")
    )


def papers_at_listed_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conference papers whose venue is in the built-in list."""
    papers = (
        Catalog(spark, data_dir).read("inproceedings").select("pub_key", "booktitle")
    )
    return papers.filter(col("booktitle").isin(_BUILT_IN_VENUES))


def papers_at_other_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conference papers whose venue is null or not in the built-in list."""
    papers = (
        Catalog(spark, data_dir).read("inproceedings").select("pub_key", "booktitle")
    )
    return papers.filter(fields.not_in(col("booktitle"), _BUILT_IN_VENUES))


def earliest_papers(
    spark: SparkSession, data_dir: str, since: int = 1950, k: int = 22
) -> DataFrame:
    """Return the ``k`` earliest papers from ``since`` onward, where the decade trend starts."""
    return top_k(recent_papers(spark, data_dir, since), k, "year", *PAPER_KEY)


def printed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per raw author name on each paper, including empty names."""
    return authorship(all_papers(spark, data_dir))


def paper_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per paper and author, excluding empty and duplicate names."""
    return authorship(read_corpus(spark, data_dir), *PAPER_KEY)


def author_paper_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count papers per author."""
    return count_papers_per_author(read_corpus(spark, data_dir))


def most_prolific_authors(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` authors by total paper count."""
    return top_k(author_paper_counts(spark, data_dir), k, desc("n_papers"), "author")


def venue_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct authors of each journal and conference."""
    return authorship(
        filter_has_venue(read_corpus(spark, data_dir)), "kind", "venue"
    ).distinct()


def areas_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the known areas in which each author has published."""
    return questions.areas_per_author(read_labelled_corpus(spark, data_dir))


def multi_area_authors(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Return authors who published in exactly ``n`` known areas."""
    return areas_per_author(spark, data_dir).filter(col("n_areas") == n)


def cohort_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each Database author's papers since 2000, with 0 for inactive authors."""
    return questions.cohort_output(read_labelled_corpus(spark, data_dir))


def _join_counts_by_kind(papers: DataFrame, how: str) -> DataFrame:
    journal_counts = count_papers_per_author(filter_by_kind(papers, ARTICLE)).toDF(
        "author", "n_journal"
    )
    conference_counts = count_papers_per_author(
        filter_by_kind(papers, INPROCEEDINGS)
    ).toDF("author", "n_conference")
    return journal_counts.join(conference_counts, "author", how)


def journal_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count journal and conference papers for each author with at least one journal paper."""
    return _join_counts_by_kind(read_corpus(spark, data_dir), "left").fillna(0)


def journal_heavy_author_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return authors with more journal papers than conference papers."""
    return journal_authors(spark, data_dir).filter(
        col("n_journal") > col("n_conference")
    )


def authors_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each author's papers per table, with null where the author is absent from a table."""
    return _join_counts_by_kind(read_corpus(spark, data_dir), "full")


def recent_author_totals(
    spark: SparkSession, data_dir: str, since: int = 2000
) -> DataFrame:
    """Count each author's papers across both tables from ``since`` onward."""
    recent = read_corpus(spark, data_dir).filter(col("year") >= since)
    total = fields.zero_fill_sum(col("n_journal"), col("n_conference"))
    return _join_counts_by_kind(recent, "full").select(
        "author", total.alias("n_papers")
    )


def coauthors_per_paper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-author pairs of each paper with a valid year, in both directions."""
    author_lists = filter_has_year(read_corpus(spark, data_dir)).select(
        *PAPER_KEY, "decade", "authors"
    )
    return symmetrize_pairs(explode_list_pairs(author_lists)).withColumnsRenamed(
        {"a": "author", "b": "coauthor"}
    )


def area_member_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-author collaborator counts used in the mean for each area and decade."""
    return questions.area_member_collaborators(read_labelled_corpus(spark, data_dir))


def mean_collaborators_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall mean collaborator count per decade, as a baseline for the area means."""
    return (
        questions.collaborators_per_author_decade(read_corpus(spark, data_dir))
        .groupBy("decade")
        .agg(avg("n_collaborators").alias("avg_collaborators"))
    )


def cleaned_change_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change feed row's title, venue and year, with empty strings set to null."""
    cleaned_cols = [
        fields.empty_to_null(col(name)).alias(name)
        for name in ("title", "venue", "year")
    ]
    return (
        Catalog(spark, data_dir)
        .read("paper_changes")
        .select("change_id", *cleaned_cols)
    )


def cleaned_change_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change feed row's author list, with nulls and duplicates removed."""
    deduped_authors = fields.dedupe_authors(col("authors")).alias("authors")
    return (
        Catalog(spark, data_dir)
        .read("paper_changes")
        .select("change_id", deduped_authors)
    )


def delivered_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse title, venue and year from well-formed paper records, concatenating repeated tags."""
    return (
        parse_records(Catalog(spark, data_dir).read("dump_records"))
        .filter(col("kind").isin(*KINDS))
        .select("record_no", "title", "venue", "year")
    )
