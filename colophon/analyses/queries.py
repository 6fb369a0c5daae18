"""Entry points that run each analysis with default parameters on a directory of tables.

The standard questions use the stored area labels, including manual corrections. All other analyses
define an area as a set of venues, so they derive labels from the venue-to-area mapping.
"""

from pyspark.sql import DataFrame, SparkSession

from colophon.analyses import (
    areas,
    authors,
    collaboration,
    estimates,
    quality,
    questions,
    titles,
    venues,
)
from colophon.sources.catalog import Catalog
from colophon.sources.exports import split_author_lists
from colophon.sources.tables import (
    read_corpus,
    read_corpus_by_venue,
    read_labelled_corpus,
    read_venue_areas,
)


def publication_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the papers in the journal and conference tables."""
    return questions.publication_counts(read_corpus(spark, data_dir))


def papers_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conference papers per research area, including UNKNOWN."""
    return questions.papers_per_area(read_labelled_corpus(spark, data_dir))


def top_authors_in_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 authors with the most Database conference papers."""
    return questions.top_authors_in_area(read_labelled_corpus(spark, data_dir))


def authors_in_n_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the authors who published in exactly two known areas."""
    return questions.authors_in_n_areas(read_labelled_corpus(spark, data_dir))


def journal_heavy_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the authors with more journal papers than conference papers."""
    return questions.journal_heavy_authors(read_corpus(spark, data_dir))


def top_recent_authors_in_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five Database authors with the most papers of either kind since 2000."""
    return questions.top_recent_authors_in_cohort(read_labelled_corpus(spark, data_dir))


def papers_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count journal and conference papers for each kind's first seven decades since 1950."""
    return questions.papers_per_decade(read_corpus(spark, data_dir))


def collaborators_per_author_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct co-authors per author and decade."""
    return questions.collaborators_per_author_decade(read_corpus(spark, data_dir))


def area_authors_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct authors per known area and decade."""
    return questions.area_authors_per_decade(read_labelled_corpus(spark, data_dir))


def avg_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean collaborator count per decade and known area, for the first 22 groups."""
    return questions.avg_collaborators(read_labelled_corpus(spark, data_dir))


def top_authors_per_area_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 authors per known area and decade."""
    return areas.top_authors_per_area_decade(read_corpus_by_venue(spark, data_dir))


def cohort_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all authors in each known area by their papers of either kind since 2000."""
    return areas.cohort_rankings(read_corpus_by_venue(spark, data_dir))


def area_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count authors per exact combination of known areas."""
    return areas.area_combinations(read_corpus_by_venue(spark, data_dir))


def area_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conference papers per area for every year from 1950 to 2024."""
    venue_areas = read_venue_areas(Catalog(spark, data_dir))
    return areas.area_yearly_trend(read_corpus_by_venue(spark, data_dir), venue_areas)


def publication_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count papers and distinct authors by kind, area and decade, with all subtotals."""
    return areas.publication_cube(read_corpus_by_venue(spark, data_dir))


def area_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track authors who keep, change or leave their main area between consecutive decades."""
    return areas.area_migration(read_corpus_by_venue(spark, data_dir))


def productivity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how unevenly papers are distributed across authors, per area and decade."""
    return areas.productivity_concentration(read_corpus_by_venue(spark, data_dir))


def corrected_area_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each area after applying the manual corrections in ``area_updates``."""
    updates = Catalog(spark, data_dir).read("area_updates")
    return areas.corrected_area_sizes(read_corpus_by_venue(spark, data_dir), updates)


def author_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each author's journal and conference papers since 2000, in separate columns."""
    return authors.author_kind_counts(read_corpus(spark, data_dir))


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per author with paper counts, credit, career span, main area and reach."""
    return authors.author_profiles(read_corpus_by_venue(spark, data_dir))


def author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each decade's new authors still publish in later decades."""
    return authors.author_retention(read_corpus(spark, data_dir))


def author_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group spelling variants of an author's name and pick a canonical name for each group."""
    return authors.author_name_variants(read_corpus(spark, data_dir))


def split_author_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the author strings in ``author_lists`` into one row per name."""
    return split_author_lists(Catalog(spark, data_dir).read("author_lists"))


def team_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the number of authors per paper, by kind and decade."""
    return collaboration.team_sizes(read_corpus(spark, data_dir))


def closest_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's three closest co-authors."""
    return collaboration.closest_collaborators(read_corpus(spark, data_dir))


def new_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each year's co-author pairs into new, continued and resumed."""
    return collaboration.new_collaborations(read_corpus(spark, data_dir))


def cross_area_collaboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-author pairs within and between research areas per decade."""
    return collaboration.cross_area_collaboration(read_corpus_by_venue(spark, data_dir))


def venue_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paper count, year range, author counts and top author of each venue."""
    return venues.venue_profiles(read_corpus(spark, data_dir))


def related_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of conferences with overlapping author sets."""
    return venues.related_venues(read_corpus(spark, data_dir))


def unknown_venue_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an area for each unmapped conference, based on where else its authors publish."""
    return venues.unknown_venue_areas(read_corpus_by_venue(spark, data_dir))


def missed_venue_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find booktitles that contain a mapped venue's name but stay UNKNOWN under exact matching."""
    venue_areas = read_venue_areas(Catalog(spark, data_dir))
    return venues.missed_venue_spellings(read_corpus(spark, data_dir), venue_areas)


def venue_growth_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exponential growth curve per venue and forecast its next year's paper count."""
    return venues.venue_growth_fit(read_corpus(spark, data_dir))


def title_terms_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten title words by TF-IDF score per known area and decade."""
    return titles.title_terms_by_area(read_corpus_by_venue(spark, data_dir))


def journal_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match conference papers to their later journal versions."""
    return titles.journal_versions(read_corpus(spark, data_dir))


def collection_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored papers with each type of missing or invalid field."""
    catalog = Catalog(spark, data_dir)
    return quality.collection_quality(
        catalog.read("articles"), catalog.read("inproceedings")
    )


def duplicate_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find papers stored under more than one key, along with the canonical key."""
    return quality.duplicate_papers(read_corpus(spark, data_dir))


def approx_avg_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean collaborator count per decade and known area."""
    return estimates.approx_avg_collaborators(read_corpus_by_venue(spark, data_dir))


def approx_collaborator_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of collaborator counts per decade."""
    return estimates.approx_collaborator_quantiles(read_corpus(spark, data_dir))


def approx_frequent_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each known area's most prolific authors without computing a count for every author."""
    return estimates.approx_frequent_authors(read_corpus_by_venue(spark, data_dir))


def approx_area_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of authors shared by each pair of areas."""
    return estimates.approx_area_overlap(read_corpus_by_venue(spark, data_dir))
