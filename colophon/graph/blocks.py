"""Partition a graph into load-balanced blocks that keep neighbours together."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    least,
    max_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from colophon.graph.components import contract_graph
from colophon.operators.joins import skew_safe_join
from colophon.operators.pairs import symmetrize_pairs
from colophon.sources.scratch import delete_materialized, materialize, temporarily

# Running totals are computed within ranges of this many authors, and then across the ranges.
AUTHORS_PER_RANGE = 4096


def neighbourhood_order(authors: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each ``id`` a sort key, ``place``, keeping authors merged by contraction adjacent."""
    edges = links.filter("peer > id AND n_links > 0").selectExpr("id AS a", "peer AS b")
    merges = contract_graph(edges)
    paths = merges[-1].select("node", array("component").alias("path"))
    for earlier in reversed(merges[:-1]):
        paths = earlier.join(
            paths.toDF("component", "above"), "component", "left"
        ).selectExpr(
            "node", "array_append(coalesce(above, array()), component) AS path"
        )
    ordered = authors.join(paths.toDF("id", "path"), "id", "left").orderBy("path", "id")
    positions = materialize(
        ordered.select("id", monotonically_increasing_id().alias("place"))
    )
    delete_materialized(*merges)
    return positions


def closeness_order(authors: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each ``id`` a sort key, ``place``, that keeps most linked authors close together.

    Authors are clustered along their heaviest edges (``team``), and those clusters are clustered
    the same way (``circle``). This preserves locality even when hubs connect all clusters.
    """
    edges = links.filter("peer > id AND n_links > 0").select("id", "peer", "n_papers")
    edges = edges.toDF("a", "b", "weight")
    clusters = _follow_heaviest_edges(edges)
    for endpoint in "ab":
        edges = edges.join(
            clusters.toDF(endpoint, f"team_{endpoint}").hint("shuffle_hash"), endpoint
        )
    cluster_pair = least("team_a", "team_b"), greatest("team_a", "team_b")
    cluster_edges = (
        edges.filter("team_a != team_b").groupBy(*cluster_pair).sum("weight")
    )
    superclusters = _follow_heaviest_edges(cluster_edges.toDF("a", "b", "weight"))
    ordered = (
        authors.join(clusters.toDF("id", "team").hint("shuffle_hash"), "id", "left")
        .withColumn("team", coalesce("team", "id"))
        .join(superclusters.toDF("team", "circle").hint("shuffle_hash"), "team", "left")
        .orderBy("circle", "team", "id")
    )
    positions = materialize(
        ordered.select("id", monotonically_increasing_id().alias("place"))
    )
    delete_materialized(clusters, superclusters)
    return positions


def _follow_heaviest_edges(edges: DataFrame) -> DataFrame:
    """Follow the heaviest edge four times from each node; return the last one's smaller endpoint."""
    edge_rank = struct("weight", xxhash64(least("a", "b"), greatest("a", "b")))
    symmetric_edges = symmetrize_pairs(edges).repartition("a")
    with temporarily(
        symmetric_edges.groupBy("a").agg(max_by("b", edge_rank).alias("b"))
    ) as one_hop:
        two_hops = one_hop.join(
            one_hop.toDF("b", "c").hint("shuffle_hash"), "b"
        ).select("a", "b", "c")
        four_hops = two_hops.join(
            two_hops.toDF("c", "d", "e").hint("shuffle_hash"), "c"
        )
        return materialize(four_hops.select("a", least("d", "e").alias("end")))


def assign_blocks(
    authors: DataFrame, links: DataFrame, positions: DataFrame, block_size: int
) -> DataFrame:
    """Assign each ``id`` a ``block``, starting a new one every ``block_size`` authors and links."""
    loads = (
        authors.select("id")
        .union(links.select("id"))
        .groupBy("id")
        .count()
        .join(positions, "id")
    )
    loads = loads.withColumn("stretch", expr(f"place div {AUTHORS_PER_RANGE}"))
    range_loads = loads.groupBy("stretch").agg(F.sum("count").alias("count"))
    # This unpartitioned window only processes one row per range.
    offset = F.sum("count").over(Window.orderBy("stretch")) - col("count")
    local_offset = F.sum("count").over(
        Window.partitionBy("stretch").orderBy("place")
    ) - col("count")
    block = floor((col("offset") + local_offset) / block_size).cast("int")
    offsets = range_loads.select("stretch", offset.alias("offset"))
    return skew_safe_join(loads, offsets, "stretch").select("id", block.alias("block"))
