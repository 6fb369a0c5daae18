"""Collaboration analyses: team sizes and the co-author graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    percentile,
    when,
)

from colophon.operators.pairs import symmetrize_pairs, explode_list_pairs
from colophon.operators.papers import (
    filter_has_year,
    get_main_areas,
    merged_year_span,
    year_span,
)
from colophon.operators.ranking import top_k_per_group
from colophon.operators.ties import Ties, build_coauthor_edges, pairs_in_block
from colophon.sources.scratch import materialize


def team_sizes(papers: DataFrame) -> DataFrame:
    """Compute the mean, exact median and maximum authors per paper, by kind and decade."""
    size, n_papers = col("size"), col("n_papers")
    return (
        filter_has_year(papers)
        .groupBy("kind", "decade", F.size("authors").alias("size"))
        .agg(count("*").alias("n_papers"))
        .filter(size > 0)
        .groupBy("kind", "decade")
        .agg(
            F.sum(n_papers).alias("n_papers"),
            F.sum(when(size == 1, n_papers).otherwise(0)).alias("n_solo"),
            (F.sum(size * n_papers) / F.sum(n_papers)).alias("avg_size"),
            percentile(size, 0.5, n_papers).alias("median_size"),
            F.max(size).alias("max_size"),
        )
    )


def coauthor_edges(papers: DataFrame) -> DataFrame:
    """Return co-author edges per decade in both directions, weighted by shared paper count."""
    edges = (
        explode_list_pairs(filter_has_year(papers).select("decade", "authors"))
        .groupBy("a", "b", "decade")
        .agg(count("*").alias("n_papers"))
    )
    return symmetrize_pairs(edges).withColumnsRenamed({"a": "author", "b": "coauthor"})


def closest_collaborators(papers: DataFrame, k: int = 3) -> DataFrame:
    """Return each author's top ``k`` co-authors, with shared paper count and year range."""
    graph = build_coauthor_edges(papers, using=["year"], facts=year_span())
    candidates = symmetrize_pairs(graph.listed)
    if graph.factored:
        candidates = (
            candidates.unionByName(_block_top_k_candidates(graph, k))
            .groupBy("a", "b")
            .agg(F.sum("n_papers").alias("n_papers"), *merged_year_span())
        )
    return (
        top_k_per_group(candidates, ["a"], k, desc("n_papers"), "b")
        .withColumnsRenamed({"a": "author", "b": "coauthor"})
        .select("author", "place", "coauthor", "n_papers", "first_year", "last_year")
    )


def _block_top_k_candidates(graph: Ties, k: int) -> DataFrame:
    """Return the contribution of long author lists to each pair that could rank in the top ``k``.

    The candidates are an author's explicit edges, plus the ``k + 1`` authors who share the most
    papers with that author's group (``crowd``). The extra one is needed because the author may be
    among them. Any other co-author is outranked by at least ``k`` of those authors.
    """
    block_keys = ["crowd_a", "crowd_b"]
    overlap_edges = symmetrize_pairs(
        graph.doubled.select("a", "b", *block_keys).join(graph.blocks, block_keys)
    )
    first_members = top_k_per_group(graph.members("b"), ["crowd_b"], k + 1, "b")
    top_per_group = top_k_per_group(
        graph.blocks.join(first_members, "crowd_b"),
        ["crowd_a"],
        k + 1,
        desc("n_papers"),
        "b",
    )
    block_edges = (
        graph.members("a").join(top_per_group, "crowd_a").filter(col("a") != col("b"))
    )
    columns = graph.listed.columns
    return overlap_edges.select(*columns).union(block_edges.select(*columns)).distinct()


def new_collaborations(papers: DataFrame) -> DataFrame:
    """Count co-author pairs per year, broken down into new, continued and resumed."""
    graph = build_coauthor_edges(
        filter_has_year(papers),
        using=["year"],
        facts=[collect_set("year").alias("years")],
    )
    active_years = graph.listed.select("years", lit(1).alias("n_pairs"))
    if graph.factored:
        active_years = active_years.unionByName(_block_pair_active_years(graph))

    year = col("year")
    is_new = year == array_min("years")
    is_continued = array_contains(
        col("years").cast("array<long>"), year.cast("long") - 1
    )
    conditions = {
        "n_new": is_new,
        "n_continued": is_continued,
        "n_resumed": ~is_new & ~is_continued,
    }
    return (
        active_years.withColumn("year", explode("years"))
        .groupBy("year")
        .agg(
            F.sum("n_pairs").alias("n_pairs"),
            *[
                F.sum(when(condition, col("n_pairs")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ],
        )
    )


def _block_pair_active_years(graph: Ties) -> DataFrame:
    """Return the active ``years`` of the pairs in each block, weighted by ``n_pairs``.

    A pair that is also an explicit edge has two partial sets of years. To avoid double counting,
    both are cancelled with a weight of -1 and replaced by their union.
    """
    blocks = graph.blocks.filter(col("crowd_a") <= col("crowd_b"))
    overlap_edges = graph.doubled.join(
        graph.blocks.select("crowd_a", "crowd_b", col("years").alias("block_years")),
        ["crowd_a", "crowd_b"],
    )
    weighted_exprs = [
        ("years", -1),
        ("block_years", -1),
        ("array_union(years, block_years)", 1),
    ]
    corrections = overlap_edges.select(
        inline(
            array(
                [
                    expr(f"struct({years} AS years, {n} AS n)")
                    for years, n in weighted_exprs
                ]
            )
        )
    )
    return blocks.select("years", pairs_in_block().alias("n_pairs")).union(corrections)


def cross_area_collaboration(papers: DataFrame) -> DataFrame:
    """Count co-author pairs by decade and the main areas of the two authors."""
    main_areas = materialize(get_main_areas(papers))
    graph = build_coauthor_edges(filter_has_year(papers), ["decade"])
    pairs = graph.loose()
    for side in "ab":
        pairs = pairs.join(main_areas.toDF(side, f"area_{side}"), side)
    pairs = pairs.select("decade", "area_a", "area_b", lit(1).alias("n_pairs"))
    if graph.factored:
        pairs = pairs.unionByName(_block_pairs_by_area(graph, main_areas))
    return (
        pairs.groupBy(
            "decade",
            least("area_a", "area_b").alias("area_a"),
            greatest("area_a", "area_b").alias("area_b"),
        )
        .agg(F.sum("n_pairs").alias("n_pairs"))
        .filter(col("n_pairs") > 0)
    )


def _block_pairs_by_area(graph: Ties, main_areas: DataFrame) -> DataFrame:
    """Split each author group (``crowd``) by main area and count the pairs in each sub-block."""
    subgroup_sizes = (
        graph.crowds.join(main_areas, "author")
        .groupBy("decade", "crowd", "main_area")
        .count()
    )
    blocks = graph.blocks.select("decade", "crowd_a", "crowd_b")
    for side in "ab":
        group_col = f"crowd_{side}"
        area_col = f"area_{side}"
        blocks = blocks.join(
            subgroup_sizes.toDF("decade", group_col, area_col, f"size_{side}"),
            ["decade", group_col],
        )
        blocks = blocks.withColumn(group_col, array(group_col, area_col))
    return blocks.filter(col("crowd_a") <= col("crowd_b")).select(
        "decade", "area_a", "area_b", pairs_in_block().alias("n_pairs")
    )
