"""Journal and conference analyses: profiles, similarity, area suggestions and growth."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exp,
    explode,
    get,
    lit,
    log,
    regr_slope,
    try_divide,
    when,
)

from colophon.analyses.areas import known_areas_per_author
from colophon.functions.text import word_set, words
from colophon.operators.joins import skew_safe_join
from colophon.operators.labels import require_labels
from colophon.operators.overlaps import find_similar_sets
from colophon.operators.papers import (
    authorship,
    authorship_outer,
    filter_conference_papers,
    merged_year_span,
    filter_has_venue,
    year_span,
)
from colophon.operators.ranking import most_frequent
from colophon.schema import UNKNOWN


def venue_profiles(papers: DataFrame) -> DataFrame:
    """Return the paper count, year range, author counts and top author of each venue."""
    is_returning_author = col("author").isNotNull() & (
        col("first_year") < col("last_year")
    )
    return (
        authorship_outer(filter_has_venue(papers), "kind", "venue", "year")
        .groupBy("kind", "venue", "author")
        .agg(
            count_if("is_first").alias("n_first"),
            count("*").alias("n_own"),
            *year_span(),
        )
        .groupBy("kind", "venue")
        .agg(
            F.sum("n_first").alias("n_papers"),
            *merged_year_span(),
            count("author").alias("n_authors"),
            count_if(is_returning_author).alias("n_regulars"),
            most_frequent("author", "n_own").alias("top_author"),
        )
    )


def related_venues(
    papers: DataFrame, min_shared: int = 5, threshold: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Find conference pairs whose author sets meet the minimum overlap and Jaccard similarity."""
    venue_authors = authorship(
        filter_has_venue(filter_conference_papers(papers)), "venue"
    ).distinct()
    pairs = find_similar_sets(
        venue_authors.toDF("element", "owner"), threshold, min_shared
    )
    return pairs.withColumnsRenamed({"a": "venue_a", "b": "venue_b"})


def unknown_venue_areas(papers: DataFrame) -> DataFrame:
    """Suggest an area for each unmapped conference: the most common known area of its authors."""
    unmapped_papers = filter_has_venue(
        require_labels(papers).filter(col("area") == UNKNOWN)
    )
    venue_authors = (
        authorship_outer(unmapped_papers, "venue")
        .groupBy("venue", "author")
        .agg(count_if("is_first").alias("n_first"))
    )
    # Count each author once per area, and once under a null area to compute the venue totals.
    areas_with_total = array_append(
        coalesce("areas", array()), lit(None).cast("string")
    )
    area_votes = when(col("area").isNotNull(), col("n_votes")).otherwise(0)
    return (
        skew_safe_join(venue_authors, known_areas_per_author(papers), "author", "left")
        .withColumn("area", explode(areas_with_total))
        .groupBy("venue", "area")
        .agg(F.sum("n_first").alias("n_papers"), count("author").alias("n_votes"))
        .groupBy(col("venue").alias("booktitle"))
        .agg(
            F.max("n_papers").alias("n_papers"),
            F.max("n_votes").alias("n_authors"),
            most_frequent("area", "n_votes").alias("suggested_area"),
            F.max(area_votes).alias("n_supporting"),
        )
        .withColumn("support", try_divide("n_supporting", "n_authors"))
    )


def missed_venue_spellings(papers: DataFrame, venue_areas: DataFrame) -> DataFrame:
    """Find booktitles that contain a mapped venue's name as a phrase but have no exact match."""
    unmatched_booktitles = (
        filter_has_venue(filter_conference_papers(papers))
        .groupBy(col("venue").alias("booktitle"))
        .agg(count("*").alias("n_papers"))
        .join(venue_areas, col("booktitle") == col("venue"), "left_anti")
        .withColumn("word", explode(word_set(col("booktitle"))))
    )
    venues_by_first_word = venue_areas.withColumn("word", get(words(col("venue")), 0))
    return (
        unmatched_booktitles.join(venues_by_first_word, "word")
        .filter(_padded_phrase("booktitle").contains(_padded_phrase("venue")))
        .select("booktitle", "venue", "area", "n_papers")
    )


def _padded_phrase(col_name: str) -> Column:
    """Join a column's words with spaces and pad both ends, so that only whole words match."""
    return concat_ws(" ", lit(""), words(col(col_name)), lit(""))


def venue_growth_fit(
    papers: DataFrame, first_year: int = 1950, last_year: int = 2024, min_years: int = 5
) -> DataFrame:
    """Fit an exponential curve to each venue's yearly paper counts and forecast its next year."""
    log_count = log("n_papers")
    years_from_mean = col("last_year") + 1 - col("mean_year")
    return (
        filter_has_venue(papers)
        .filter(col("year").between(first_year, last_year))
        .groupBy("kind", "venue", "year")
        .agg(count("*").alias("n_papers"))
        .groupBy("kind", "venue")
        .agg(
            count("*").cast("int").alias("n_years"),
            F.max("year").alias("last_year"),
            regr_slope(log_count, "year").alias("slope"),
            avg("year").alias("mean_year"),
            avg(log_count).alias("mean_log_count"),
        )
        .filter(col("n_years") >= min_years)
        .select(
            "kind",
            "venue",
            "n_years",
            "last_year",
            exp("slope").alias("yearly_factor"),
            exp(col("mean_log_count") + col("slope") * years_from_mean).alias(
                "next_papers"
            ),
        )
    )
