"""Set-similarity join for authors who have similar co-author sets but no shared paper."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, isnull, least, struct

from colophon.functions.fields import zero_fill_sum
from colophon.graph.crowds import common_neighbours, crowd_neighbours
from colophon.operators.joins import skew_safe_join
from colophon.operators.numbering import encode_authors
from colophon.operators.overlaps import (
    find_prefix_candidates,
    filter_by_similarity,
    min_required_overlap,
    with_prefix_bounds,
)
from colophon.operators.pairs import symmetrize_pairs
from colophon.operators.ties import Ties, build_coauthor_edges
from colophon.sources.scratch import materialize

_PAIR = ["a", "b", "size_a", "size_b"]


def similar_authors(
    papers: DataFrame, threshold: Fraction = Fraction(1, 2), min_degree: int = 5
) -> DataFrame:
    """Return non-adjacent pairs that meet ``min_degree`` and the Jaccard similarity ``threshold``.

    Prefix filtering matches pairs on their lowest-degree shared co-authors, so hubs do not
    generate candidates.
    """
    encoded = encode_authors(papers)
    edges = build_coauthor_edges(encoded.papers, always_factor=True).settled()
    neighbour_sets = materialize(_neighbour_sets(edges, min_degree))
    sets_with_bounds = materialize(
        with_prefix_bounds(neighbour_sets, threshold, weight=col("weight"))
    )
    author_elements = sets_with_bounds.filter(col("element").isNotNull())

    candidates = find_prefix_candidates(author_elements, threshold).select(*_PAIR)
    if edges.factored:
        candidates = candidates.union(
            _candidates_through_crowds(edges, sets_with_bounds, threshold)
        )
    ordered_pairs = candidates.selectExpr(
        "least(a, b)",
        "greatest(a, b)",
        "if(a < b, size_a, size_b)",
        "if(a < b, size_b, size_a)",
    )
    candidates = materialize(edges.untied(ordered_pairs.toDF(*_PAIR).distinct()))

    shared = _join_shared_keys(
        candidates, author_elements.select("owner", "element", "weight"), "element"
    )
    if edges.factored:
        shared = shared.union(_overlap_through_crowds(candidates, sets_with_bounds))
    overlaps = shared.groupBy(*_PAIR).agg(F.sum("weight").alias("n_shared"))
    similar_pairs = encoded.named(filter_by_similarity(overlaps, threshold), "a", "b")
    return similar_pairs.withColumnsRenamed({"a": "author_a", "b": "author_b"})


def _neighbour_sets(edges: Ties, min_degree: int) -> DataFrame:
    """Return each ``owner``'s co-authors, one row per ``element`` or, if null, per whole ``crowd``.

    ``weight`` is the number of authors the row represents. Individual co-authors also carry their
    crowd, if any, and all members of a crowd share the same ``popularity``, their maximum degree.
    """
    degrees = materialize(edges.collaborator_counts()).toDF("element", "popularity")
    owners = degrees.filter(col("popularity") >= min_degree).selectExpr(
        "element AS owner"
    )
    neighbours = symmetrize_pairs(edges.loose()).selectExpr(
        "a AS owner", "b AS element", "1L AS weight"
    )
    if not edges.factored:
        return neighbours.join(degrees, "element").join(owners, "owner")

    members = edges.crowds.selectExpr("author AS element", "crowd").join(
        degrees, "element"
    )
    crowd_popularity = F.max("popularity").over(Window.partitionBy("crowd"))
    members = materialize(members.withColumn("popularity", crowd_popularity))
    authors = members.unionByName(
        degrees.join(members, "element", "left_anti"), allowMissingColumns=True
    )
    whole_crowds = (
        edges.members("a")
        .join(edges.blocks, "crowd_a")
        .selectExpr(
            "a AS owner",
            "crowd_b AS crowd",
            "size_b - int(crowd_a = crowd_b) AS weight",
        )
        .filter("weight > 0")
        .join(members.filter("element = crowd").drop("element"), "crowd")
    )
    neighbours = neighbours.join(authors, "element").unionByName(
        whole_crowds, allowMissingColumns=True
    )
    return neighbours.join(owners, "owner")


def _candidates_through_crowds(
    edges: Ties, sets_with_bounds: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find candidate pairs where one prefix contains a whole crowd and the other any member of it.

    Owners with the same home crowd and set size are matched as one group. Two groups are expanded
    into pairs only if they are not adjacent and their common crowds plus all their loose edges
    could reach the required overlap.
    """
    block_degrees = edges.blocks.groupBy("crowd_a").agg(
        (F.sum("size_b") - 1).alias("reach")
    )
    owner_crowds = (
        edges.members("a")
        .join(block_degrees, "crowd_a")
        .selectExpr("a AS owner", "crowd_a", "reach")
    )
    group_keys = ["crowd", "home", "size"]
    group_members = materialize(
        sets_with_bounds.filter("crowd IS NOT NULL AND popularity <= as_larger.cut")
        .join(owner_crowds, "owner", "left")
        .withColumn("home", coalesce("crowd_a", "owner"))
        .groupBy(*group_keys, "owner", expr("size - coalesce(reach, 0) AS n_loose"))
        .agg(bool_or(isnull("element")).alias("whole"))
    )
    groups = group_members.drop("owner").distinct()
    min_overlap = min_required_overlap(col("size_a"), col("size_b"), threshold)
    pair_keys = ["crowd_a", "crowd_b"]
    matches = materialize(
        groups.toDF("crowd", "crowd_a", "size_a", "n_loose_a", "whole_a")
        .join(
            groups.toDF("crowd", "crowd_b", "size_b", "n_loose_b", "whole_b"), "crowd"
        )
        .filter("whole_b AND crowd_a != crowd_b")
        .filter(least("size_a", "size_b") >= min_overlap)
        .join(edges.blocks, pair_keys, "left_anti")
    )
    crowd_pairs = matches.select(
        *pair_keys, struct(*pair_keys).alias("asked")
    ).distinct()
    common_counts = (
        common_neighbours(crowd_pairs, crowd_neighbours(edges))
        .groupBy("asked.crowd_a", "asked.crowd_b")
        .agg(F.sum("size_a").alias("n_common"))
    )
    max_overlap = zero_fill_sum(col("n_common"), col("n_loose_a"), col("n_loose_b"))
    matches = skew_safe_join(matches, common_counts, pair_keys, "left").filter(
        max_overlap >= min_overlap
    )
    for side in "ab":
        join_keys = ["crowd", f"crowd_{side}", f"size_{side}"]
        matches = matches.join(
            group_members.select(*group_keys, "owner").toDF(*join_keys, side), join_keys
        )
    return matches.select(*_PAIR)


def _overlap_through_crowds(
    candidates: DataFrame, sets_with_bounds: DataFrame
) -> DataFrame:
    """Count the overlap within each crowd that at least one author of a pair has as a whole."""
    crowd_weights = (
        sets_with_bounds.filter(col("crowd").isNotNull())
        .groupBy("owner", "crowd", col("element").isNull().alias("whole"))
        .agg(F.sum("weight").alias("weight"))
    )
    return _join_shared_keys(
        candidates, crowd_weights, "crowd", "of_a.whole OR of_b.whole"
    )


def _join_shared_keys(
    candidates: DataFrame, neighbours: DataFrame, key: str, condition: str = "true"
) -> DataFrame:
    """Return one row per candidate and ``key`` shared by both owners, with the smaller ``weight``."""
    return (
        candidates.join(neighbours.withColumnRenamed("owner", "a").alias("of_a"), "a")
        .join(neighbours.withColumnRenamed("owner", "b").alias("of_b"), ["b", key])
        .filter(condition)
        .select(*_PAIR, least("of_a.weight", "of_b.weight").alias("weight"))
    )
