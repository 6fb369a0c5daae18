"""Approximate analyses using mergeable sketches, for when exact counts are too expensive."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_union,
    avg,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    md5,
    nullif,
    percentile_approx,
    size,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    to_json,
)

from colophon.analyses.questions import collaborators_per_author_decade
from colophon.operators.labels import filter_known_area, require_labels
from colophon.operators.pairs import explode_short_list_pairs
from colophon.operators.papers import (
    authorship,
    filter_conference_papers,
    filter_has_year,
)
from colophon.operators.ties import LONG_LIST
from colophon.schema import ALL, UNKNOWN

# Sketches have 2 ** LG_K buckets, for a standard error below 1%.
LG_K = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def author_sketches(papers: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the authors in each area and decade."""
    return (
        authorship(
            filter_has_year(filter_conference_papers(require_labels(papers))),
            "area",
            "decade",
        )
        .groupBy("area", "decade")
        .agg(hll_sketch_agg("author", LG_K).alias("sketch"))
    )


def active_authors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors by area and decade, with all subtotals.

    ``sketches`` may be a union of any number of ``author_sketches`` results.
    """
    return (
        sketches.withColumn("decade", col("decade").cast("string"))
        .cube("area", "decade")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_authors"))
        .fillna(ALL, ["area", "decade"])
    )


def approx_avg_collaborators(papers: DataFrame) -> DataFrame:
    """Estimate the mean collaborator count by decade and known area, without shuffling pairs.

    Builds one sketch per author and decade of all names on their papers, including their own.
    Each long author list is sketched once and then merged into the sketch of each of its authors.
    """
    author_lists = filter_has_year(require_labels(papers)).select(
        "decade", "authors", nullif("area", lit(UNKNOWN)).alias("area")
    )
    is_long = size("authors") > LONG_LIST
    areas = collect_set("area").alias("areas")
    name_sketch = hll_sketch_agg("name", LG_K).alias("sketch")
    short_list_sketches = (
        authorship(author_lists.filter(~is_long), *author_lists.columns)
        .withColumn("name", explode("authors"))
        .groupBy("author", "decade")
        .agg(name_sketch, areas)
    )
    long_lists = (
        author_lists.filter(is_long)
        .withColumn("list_id", md5(to_json("authors")))
        .withColumn("name", explode("authors"))
        .groupBy("list_id", "decade", "area")
        .agg(name_sketch, collect_set("name").alias("authors"))
    )
    long_list_sketches = (
        authorship(long_lists, "decade", "area", "sketch")
        .groupBy("author", "decade")
        .agg(hll_union_agg("sketch").alias("sketch"), areas)
    )
    sketch_cols = ("short.sketch", "long.sketch")
    area_cols = ("short.areas", "long.areas")
    n_names = hll_sketch_estimate(coalesce(hll_union(*sketch_cols), *sketch_cols))
    return (
        short_list_sketches.alias("short")
        .join(long_list_sketches.alias("long"), ["author", "decade"], "full")
        .withColumn("n_collaborators", n_names - 1)
        .withColumn("area", explode(coalesce(array_union(*area_cols), *area_cols)))
        .groupBy("decade", "area")
        .agg(avg(nullif("n_collaborators", lit(0))).alias("approx_avg_collaborators"))
        .dropna()
    )


def approx_collaborator_quantiles(papers: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate collaborator count quantiles per decade, with a rank error of ``1 / accuracy``."""
    percentiles = percentile_approx(
        "n_collaborators", list(QUANTILES.values()), accuracy
    )
    return (
        collaborators_per_author_decade(papers)
        .groupBy("decade")
        .agg(
            count("*").alias("n_authors"),
            *[percentiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def approx_frequent_authors(papers: DataFrame, share: float = 1 / 500) -> DataFrame:
    """Find the heavy-hitter authors of each known area.

    Includes every author with at least ``share`` of the area's authorships, and none with less
    than half of that. The fixed-size frequent-items sketch has an error below ``share / 4``, so
    the threshold is set at ``0.75 * share``.
    """
    top_authors = call_function(
        "approx_top_k", col("author"), lit(ceil(2 / share)), lit(ceil(16 / share))
    )
    return (
        authorship(filter_known_area(papers), "area")
        .groupBy("area")
        .agg(top_authors.alias("leaders"), count("*").alias("n_credits"))
        .select("area", inline("leaders").alias("author", "approx_papers"), "n_credits")
        .filter(col("approx_papers") >= 0.75 * share * col("n_credits"))
    )


def approx_area_overlap(papers: DataFrame) -> DataFrame:
    """Estimate author union and intersection sizes for each pair of areas using theta sketches."""
    area_sketches = (
        authorship(filter_conference_papers(require_labels(papers)), "area")
        .groupBy("area")
        .agg(theta_sketch_agg("author", LG_K).alias("sketch"))
        .agg(collect_list(struct("area", "sketch")).alias("areas"))
    )
    union_size = theta_sketch_estimate(theta_union("a.sketch", "b.sketch", LG_K))
    intersection_size = theta_sketch_estimate(
        theta_intersection("a.sketch", "b.sketch")
    )
    return explode_short_list_pairs(area_sketches, "areas").select(
        col("a.area").alias("area_a"),
        col("b.area").alias("area_b"),
        union_size.alias("approx_either"),
        least(intersection_size, union_size).alias("approx_both"),
    )
