"""Exact triangle counts.

Only triangles of three loose edges (those outside long author lists) are enumerated. The rest are
counted arithmetically on crowds, so a list of k authors does not generate its k^3/6 triangles.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from colophon.graph.crowds import common_neighbours, crowd_neighbours
from colophon.operators.joins import skew_safe_join
from colophon.operators.numbering import encode_authors
from colophon.operators.pairs import symmetrize_pairs
from colophon.operators.ties import Ties, build_coauthor_edges, pairs_in_block
from colophon.sources.scratch import materialize

_CROWD_PAIR_COLUMNS = ["crowd_a", "crowd_b"]


def coauthor_triangles(papers: DataFrame) -> DataFrame:
    """Compute each author's triangle count and local clustering coefficient."""
    encoded = encode_authors(papers)
    edges = build_coauthor_edges(encoded.papers, always_factor=True).settled()
    degrees = materialize(edges.collaborator_counts())
    partial_counts = _triangles_with_three_loose_edges(edges.loose(), degrees)
    if edges.factored:
        partial_counts = partial_counts.union(
            _triangles_with_two_loose_edges(edges)
        ).union(_triangles_with_two_block_edges(edges))
    triangles = (
        partial_counts.toDF("author", "n")
        .groupBy("author")
        .agg(F.sum("n").alias("n_triangles"))
    )
    degree = col("n_collaborators")
    return (
        encoded.authors.join(degrees.withColumnRenamed("author", "id"), "id", "left")
        .join(triangles.withColumnRenamed("author", "id"), "id", "left")
        .drop("id")
        .fillna(0)
        .withColumn(
            "clustering",
            when(degree >= 2, col("n_triangles") / (degree * (degree - 1.0) / 2)),
        )
    )


def _triangles_with_three_loose_edges(
    loose_edges: DataFrame, degrees: DataFrame
) -> DataFrame:
    """Orient each edge towards its higher-degree end and intersect its endpoints' adjacency lists.

    With m edges, no out-degree exceeds about sqrt(2m).
    """
    for side in "ab":
        loose_edges = loose_edges.join(degrees.toDF(side, f"degree_{side}"), side)
    a, b = (
        struct(col(f"degree_{side}").alias("n"), col(side).alias("name"))
        for side in "ab"
    )
    oriented_edges = loose_edges.select(least(a, b)["name"], greatest(a, b)).toDF(
        "a", "b"
    )
    out_neighbours = sort_array(collect_list("b"))["name"].alias("above_a")
    adjacency = materialize(
        oriented_edges.repartition("a").groupBy("a").agg(out_neighbours)
    )
    # The third vertex sorts after the second by degree, so only the tail of each list is shuffled.
    return (
        adjacency.select("*", posexplode("above_a").alias("at", "b"))
        .withColumn("above_a", F.slice("above_a", col("at") + 2, size("above_a")))
        .filter(size("above_a") > 0)
        .join(adjacency.toDF("b", "above_b").hint("shuffle_hash"), "b")
        .withColumn("c", explode(array_intersect("above_a", "above_b")))
        .select(explode(array("a", "b", "c")), lit(1))
    )


def _triangles_with_two_loose_edges(edges: Ties) -> DataFrame:
    """Count triangles where an author has loose edges to two authors who share a long list."""
    member_edges = symmetrize_pairs(edges.loose()).join(edges.members("b"), "b")
    member_edges = materialize(
        member_edges.selectExpr("crowd_b AS crowd", "a AS via", "b AS member")
    )
    neighbour_counts = member_edges.groupBy("crowd", "via").agg(
        count("*").alias("size")
    )
    blocks = edges.blocks.filter("crowd_a <= crowd_b").select(*_CROWD_PAIR_COLUMNS)
    closed_wedges = materialize(common_neighbours(blocks, neighbour_counts))

    same_crowd = col("crowd_a") == col("crowd_b")
    per_member = (
        closed_wedges.filter(~same_crowd)
        .selectExpr("via", "stack(2, crowd_a, size_b, crowd_b, size_a) AS (crowd, n)")
        .union(
            closed_wedges.filter(same_crowd).selectExpr("via", "crowd_a", "size_a - 1")
        )
        .groupBy("via", "crowd")
        .agg(F.sum("n").alias("n"))
    )
    member_counts = skew_safe_join(member_edges, per_member, ["via", "crowd"]).select(
        "member", "n"
    )
    return closed_wedges.select("via", pairs_in_block()).union(member_counts)


def _triangles_with_two_block_edges(edges: Ties) -> DataFrame:
    """Count triangles where an author shares long lists with both ends of a loose or block edge."""
    loose_edges = materialize(
        edges.with_crowds(edges.loose()).withColumns(
            {
                "crowd_a": least(*_CROWD_PAIR_COLUMNS),
                "crowd_b": greatest(*_CROWD_PAIR_COLUMNS),
            }
        )
    )
    edge_counts = (
        edges.blocks.filter("crowd_a <= crowd_b")
        .select(*_CROWD_PAIR_COLUMNS, pairs_in_block().alias("n_ties"))
        .union(loose_edges.groupBy(*_CROWD_PAIR_COLUMNS).count())
    )
    closed_wedges = materialize(common_neighbours(edge_counts, crowd_neighbours(edges)))

    # Subtract each member's own edges: the crowd's totals include them, but they close no triangle
    # for that member.
    own_edge_correction = edges.blocks.selectExpr(
        "crowd_a", "int(crowd_a = crowd_b) - size_b"
    )
    per_crowd = (
        closed_wedges.select("via", "n_ties")
        .union(own_edge_correction)
        .toDF("crowd", "n")
    )
    member_counts = edges.crowds.join(
        per_crowd.groupBy("crowd").agg(F.sum("n").alias("n")), "crowd"
    )
    per_edge = closed_wedges.groupBy(
        least(*_CROWD_PAIR_COLUMNS), greatest(*_CROWD_PAIR_COLUMNS)
    ).sum("size_a")
    endpoint_counts = skew_safe_join(
        loose_edges, per_edge.toDF(*_CROWD_PAIR_COLUMNS, "n"), _CROWD_PAIR_COLUMNS
    )
    return member_counts.select("author", "n").union(
        endpoint_counts.selectExpr("explode(array(a, b))", "n")
    )
