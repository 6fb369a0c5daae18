"""Connected components of the co-author graph."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    when,
    xxhash64,
)

from colophon.analyses.collaboration import new_collaborations
from colophon.operators.joins import skew_safe_join
from colophon.operators.numbering import encode_authors
from colophon.operators.pairs import symmetrize_pairs
from colophon.session import single_row_df
from colophon.sources.scratch import (
    delete_materialized,
    materialize,
    materialize_and_count,
)


def connected_components(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` of the edges ``a``, ``b`` with a representative of its ``component``.

    Each value of ``scope`` is treated as a separate graph, and a self-loop declares an isolated
    node. Every pass merges each node into the one with the lowest hash within two hops, so the
    graph shrinks geometrically and a chain of n nodes takes about log n passes (Łącki et al.,
    "Connected Components at Scale via Local Contractions", 2018).
    """
    return compose_merges(contract_graph(edges, scope), scope)


def contract_graph(edges: DataFrame, scope: Sequence[str] = ()) -> list[DataFrame]:
    """Contract until no edges remain, returning one ``node`` to ``component`` mapping per pass."""
    edges, merges = materialize(edges), []
    while True:
        merges.append(
            materialize(_min_label_within_two_hops(edges, scope, seed=len(merges)))
        )
        contracted, n_edges = materialize_and_count(
            _contract_edges(edges, merges[-1], scope)
        )
        delete_materialized(edges)
        edges = contracted
        if n_edges == 0:
            return merges


def compose_merges(merges: list[DataFrame], scope: Sequence[str] = ()) -> DataFrame:
    """Compose ``node`` to ``component`` mappings, each applied to the previous one's components."""
    composed = merges[-1]
    for earlier in reversed(merges[:-1]):
        later = composed.select(*scope, "node", "component").toDF(
            *scope, "component", "merged"
        )
        composed = earlier.join(later, [*scope, "component"], "left").select(
            *scope, "node", coalesce("merged", "component").alias("component")
        )
    return composed


def _min_label_within_two_hops(
    edges: DataFrame, scope: Sequence[str], seed: int
) -> DataFrame:
    def priority(node: Column | str) -> Column:
        return xxhash64(node, lit(seed))

    def min_by_priority(node: Column) -> Column:
        return min_by(node, priority(node)).alias("component")

    symmetric_edges = symmetrize_pairs(edges)
    min_endpoint = when(priority("a") <= priority("b"), col("a")).otherwise(col("b"))
    one_hop_labels = symmetric_edges.groupBy(*scope, "b").agg(
        min_by_priority(min_endpoint)
    )
    return (
        skew_safe_join(symmetric_edges, one_hop_labels, [*scope, "b"])
        .groupBy(*scope, col("a").alias("node"))
        .agg(min_by_priority(col("component")))
    )


def _contract_edges(
    edges: DataFrame, merge: DataFrame, scope: Sequence[str]
) -> DataFrame:
    for endpoint in "ab":
        edges = edges.join(
            merge.toDF(*scope, endpoint, f"new_{endpoint}"), [*scope, endpoint]
        )
    endpoints = "new_a", "new_b"
    return (
        edges.filter("new_a != new_b")
        .select(*scope, least(*endpoints).alias("a"), greatest(*endpoints).alias("b"))
        .distinct()
    )


def _star_edges(papers: DataFrame, *extra_cols: str) -> DataFrame:
    """Link each author only to the paper's minimum author.

    These k edges give the same connectivity as all k² pairs.
    """
    with_centre = papers.withColumn("a", array_min("authors"))
    return with_centre.select("a", explode("authors").alias("b"), *extra_cols)


def label_groups(members: DataFrame, group: str) -> DataFrame:
    """Relabel each ``group`` with its minimum ``author``, and add its size as ``<group>_size``."""
    members = materialize(members.select("author", col(group).alias("label")))
    groups = members.groupBy("label").agg(
        F.min("author").alias(group), count("*").alias(f"{group}_size")
    )
    return skew_safe_join(members, groups, "label").drop("label")


def coauthor_components(papers: DataFrame) -> DataFrame:
    """Return each author's connected component, labelled by its minimum author, and its size."""
    components = connected_components(_star_edges(papers).distinct())
    return label_groups(components.withColumnRenamed("node", "author"), "component")


def network_growth(
    papers: DataFrame, first_decade: int = 1950, last_decade: int = 2020
) -> DataFrame:
    """Compute the size and connectivity of the cumulative graph at the end of each decade.

    The graphs of all decades are contracted together, so they share the same passes.
    """
    papers = encode_authors(
        papers.filter(col("year") < last_decade + 10), "year"
    ).papers
    decades = sequence(lit(first_decade), lit(last_decade), lit(10))

    def explode_cumulative_decades(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("decade", explode(decades))
        return exploded.filter(col("year") < col("decade") + 10).drop("year")

    edges = (
        _star_edges(papers, "year").groupBy("a", "b").agg(F.min("year").alias("year"))
    )
    components = (
        connected_components(explode_cumulative_decades(edges), ["decade"])
        .groupBy("decade", "component")
        .agg(count("*").alias("size"))
    )
    all_decades = single_row_df(papers.sparkSession).select(
        explode(decades).alias("decade")
    )
    links = explode_cumulative_decades(
        new_collaborations(papers).select("year", "n_new")
    )
    return (
        components.unionByName(links, allowMissingColumns=True)
        .unionByName(all_decades, allowMissingColumns=True)
        .groupBy("decade")
        .agg(
            F.sum("size").alias("n_authors"),
            F.sum("n_new").alias("n_links"),
            count("size").alias("n_components"),
            F.max("size").alias("largest_size"),
        )
        .fillna(0)
    )
