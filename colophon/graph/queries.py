"""Entry points that run the graph analyses on a data directory with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from colophon.graph import (
    betweenness,
    centrality,
    communities,
    components,
    cores,
    distances,
    similarity,
    triangles,
)
from colophon.sources.tables import read_corpus, read_corpus_by_venue


def coauthor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-author graph."""
    return components.coauthor_components(read_corpus(spark, data_dir))


def network_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the connectivity of the co-author graph from the 1950s to the 2020s."""
    return components.network_growth(read_corpus(spark, data_dir))


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's distance from the top Database author and the next hop on that path."""
    return distances.collaboration_distance(read_corpus_by_venue(spark, data_dir))


def area_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer areas from co-authors for authors without a paper at a listed venue."""
    return distances.area_propagation(read_corpus_by_venue(spark, data_dir))


def approx_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many pairs of authors are within one to eight hops of each other."""
    return distances.approx_separation(read_corpus(spark, data_dir))


def author_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of every non-isolated author in the weighted co-author graph."""
    return centrality.author_pagerank(read_corpus(spark, data_dir))


def author_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's k-core number."""
    return cores.author_core_numbers(read_corpus(spark, data_dir))


def bridge_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each author's betweenness centrality."""
    return betweenness.bridge_authors(read_corpus(spark, data_dir))


def research_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities from co-authorship alone, as a counterpart to the predefined areas."""
    return communities.research_communities(read_corpus(spark, data_dir))


def coauthor_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's triangle count and local clustering coefficient."""
    return triangles.coauthor_triangles(read_corpus(spark, data_dir))


def similar_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of authors who have similar co-author sets but no shared paper."""
    return similarity.similar_authors(read_corpus(spark, data_dir))
