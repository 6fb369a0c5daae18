"""Research area labels for conference papers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_distinct, inline, lit, struct, when

from colophon.operators.keyed import latest_per_key, update_by_key
from colophon.schema import AREA_VENUES, INPROCEEDINGS, TABLE_SCHEMAS, UNKNOWN
from colophon.session import single_row_df


class MissingLabelsError(ValueError):
    """Raised when an operation requires area labels but the papers have not been labelled."""

    def __init__(self):
        super().__init__(
            "the conference papers have no area column; run assign_area on them first"
        )


def default_venue_areas(spark: SparkSession) -> DataFrame:
    """Return the built-in lookup table from ``venue`` to ``area``."""
    entries = [
        struct(lit(venue), lit(area))
        for area, venues in AREA_VENUES.items()
        for venue in venues
    ]
    entries_array = array(*entries).cast(
        f"array<struct<{TABLE_SCHEMAS['venue_areas']}>>"
    )
    return single_row_df(spark).select(inline(entries_array))


def assign_area(
    papers: DataFrame,
    venue_areas: DataFrame,
    venue_column: str = "booktitle",
    output_column: str = "area",
) -> DataFrame:
    """Assign each paper's area by exact venue match, or UNKNOWN, overwriting any existing label.

    No broadcast hint is needed: Spark broadcasts the lookup table based on its size statistics.
    """
    venue_lookup = venue_areas.select(
        col("venue").alias("listed_venue"), col("area").alias(output_column)
    )
    return (
        papers.drop(output_column)
        .join(venue_lookup, col(venue_column) == col("listed_venue"), "left")
        .drop("listed_venue")
        .fillna({output_column: UNKNOWN})
    )


def assign_area_by_kind(papers: DataFrame, venue_areas: DataFrame) -> DataFrame:
    """Label papers of both kinds. Journal papers get a null area, regardless of journal name."""
    return assign_area(papers, venue_areas, "venue").withColumn(
        "area", when(col("kind") == INPROCEEDINGS, col("area"))
    )


def get_latest_corrections(area_updates: DataFrame) -> DataFrame:
    """Return the latest correction for each paper, breaking ties by the highest ``update_id``."""
    return latest_per_key(area_updates, ["pub_key"], ["updated_at", "update_id"])


def apply_area_corrections(
    labelled_papers: DataFrame, area_updates: DataFrame
) -> DataFrame:
    """Apply each paper's latest manual correction, and flag corrected papers as ``updated``."""
    return update_by_key(
        labelled_papers, get_latest_corrections(area_updates), "pub_key", "area"
    )


def require_labels(papers: DataFrame) -> DataFrame:
    if "area" not in papers.columns:
        raise MissingLabelsError()
    return papers


def has_known_area() -> Column:
    """Match conference papers in the combined papers table whose area is not UNKNOWN.

    A label set to null by a correction is not UNKNOWN, so null counts as a distinct area.
    """
    return (col("kind") == INPROCEEDINGS) & ~col("area").eqNullSafe(UNKNOWN)


def count_known_areas() -> Column:
    """Return an aggregate expression that counts the distinct known areas in a group."""
    return count_distinct(when(has_known_area(), struct("area")))


def filter_known_area(papers: DataFrame) -> DataFrame:
    return require_labels(papers).filter(has_known_area())
