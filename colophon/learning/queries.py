"""Entry points that run each model with its default parameters on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from colophon.learning import forecasts, people, suggestions, titles, topics
from colophon.sources.tables import read_corpus, read_corpus_by_venue


def title_area_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the area from the title for all conference papers outside the training set."""
    return titles.title_area_classifier(read_corpus_by_venue(spark, data_dir))


def venue_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group conferences into twelve clusters by title words, as candidates for new areas."""
    return titles.venue_clusters(read_corpus_by_venue(spark, data_dir))


def title_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model to all titles and return each topic's share per decade."""
    return topics.title_topics(read_corpus(spark, data_dir))


def collaboration_renewal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each 2011-2015 co-author pair collaborates again by 2020."""
    return forecasts.collaboration_renewal(read_corpus(spark, data_dir))


def author_output_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast how many papers each author active from 2011 to 2015 will publish by 2020."""
    return forecasts.author_output_forecast(read_corpus(spark, data_dir))


def collaborator_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new co-authors for each author active from 2011 to 2015."""
    return suggestions.collaborator_suggestions(read_corpus(spark, data_dir))


def venue_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new conferences for each author with a conference paper up to 2015."""
    return suggestions.venue_recommendations(read_corpus(spark, data_dir))


def author_disambiguation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each author name on each paper to a person."""
    return people.author_disambiguation(read_corpus(spark, data_dir))
