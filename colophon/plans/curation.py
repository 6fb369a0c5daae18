"""Clean the stored papers: canonicalize author and venue names, and deduplicate papers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    map_from_entries,
    min_by,
    struct,
    transform,
    try_element_at,
)

from colophon.analyses.authors import author_name_variants
from colophon.analyses.quality import duplicate_papers, with_digest
from colophon.functions.fields import credited_authors
from colophon.functions.text import normalize_name
from colophon.operators.joins import skew_safe_join
from colophon.operators.labels import assign_area_by_kind
from colophon.operators.papers import authorship, normalize_papers, filter_has_venue
from colophon.schema import INPROCEEDINGS, PAPER_FIELDS, PAPER_KEY
from colophon.sources.catalog import Catalog
from colophon.sources.scratch import materialize
from colophon.sources.tables import write_papers


def curate(papers: DataFrame, venue_areas: DataFrame, output: Catalog) -> DataFrame:
    """Clean, deduplicate, label, write and return combined papers. A rerun changes no paper.

    ``n_merged`` counts the duplicates that were dropped in favour of a paper. The table
    ``dropped_papers`` maps each duplicate's key to its ``kept_key``. ``curation_log`` records every
    paper whose authors or venue changed, with the old and new values of both.
    """
    with_canonical_authors = _with_canonical_names(
        papers.withColumn("old_authors", col("authors"))
    )
    canonicalized = (
        with_canonical_authors.join(
            _canonical_venues(papers, venue_areas), ["kind", "venue"], "left"
        )
        .withColumns(
            {"old_venue": col("venue"), "venue": coalesce("preferred", "venue")}
        )
        .withColumn("given_year", col("year"))
    )
    cleaned = materialize(
        with_digest(normalize_papers(canonicalized))
        .withColumn("year", col("given_year"))
        .select(*PAPER_KEY, *PAPER_FIELDS, "old_authors", "old_venue", "digest"),
        partition_by="kind",
    )
    changed = cleaned.filter("NOT (authors <=> old_authors AND venue <=> old_venue)")
    log_exprs = (
        "old_authors",
        "authors AS new_authors",
        "old_venue",
        "venue AS new_venue",
    )
    output.write("curation_log", changed.selectExpr(*PAPER_KEY, *log_exprs))
    duplicates = output.write(
        "dropped_papers", duplicate_papers(cleaned, digest_stored=True)
    )

    duplicate_counts = (
        duplicates.groupBy("kind", "kept_key").count().toDF(*PAPER_KEY, "n_merged")
    )
    deduplicated = cleaned.join(duplicates, PAPER_KEY, "left_anti").join(
        duplicate_counts, PAPER_KEY, "left"
    )
    labelled = assign_area_by_kind(deduplicated.fillna({"n_merged": 0}), venue_areas)
    columns = [*PAPER_KEY, *PAPER_FIELDS, "area", "n_merged"]
    return write_papers(output, labelled.select(columns)).select(columns)


def _with_canonical_names(papers: DataFrame) -> DataFrame:
    normalized = normalize_papers(papers)
    variants = author_name_variants(normalized).filter("author != preferred_name")
    name_mappings = (
        skew_safe_join(authorship(normalized, *PAPER_KEY), variants, "author")
        .groupBy(*PAPER_KEY)
        .agg(
            map_from_entries(collect_set(struct("author", "preferred_name"))).alias(
                "names"
            )
        )
    )
    canonical_names = transform(
        "authors", lambda name: coalesce(try_element_at("names", name), name)
    )
    return papers.join(name_mappings, PAPER_KEY, "left").withColumn(
        "authors", credited_authors(canonical_names)
    )


def _canonical_venues(papers: DataFrame, venue_areas: DataFrame) -> DataFrame:
    """Map each non-canonical venue name to its ``preferred`` spelling.

    A spelling in ``venue_areas`` takes precedence; otherwise the most frequent one is used.
    """
    observed_venues = (
        filter_has_venue(papers)
        .groupBy("kind", "venue")
        .count()
        .selectExpr("*", "false AS listed")
    )
    reference_venues = venue_areas.select(
        lit(INPROCEEDINGS), "venue", lit(0), lit(True)
    )
    spellings = materialize(
        observed_venues.union(reference_venues).withColumn(
            "folded", normalize_name(col("venue"))
        )
    )
    preferred = min_by("venue", struct(~col("listed"), -col("count"), "venue"))
    canonical_names = (
        spellings.filter("folded != ''")
        .groupBy("kind", "folded")
        .agg(preferred.alias("preferred"))
    )
    return materialize(
        skew_safe_join(
            spellings.filter("NOT listed"), canonical_names, ["kind", "folded"]
        )
        .filter("venue != preferred")
        .select("kind", "venue", "preferred")
    )
