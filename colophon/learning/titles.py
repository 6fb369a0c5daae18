"""Models trained on title words: area classification and venue clustering."""

from math import log

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    exp,
    explode_outer,
    flatten,
    get,
    lit,
    log1p,
    nullif,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from colophon.functions.text import word_set
from colophon.learning import CUTOFF_YEAR
from colophon.operators.joins import skew_safe_join
from colophon.operators.labels import require_labels
from colophon.operators.papers import filter_conference_papers, filter_has_venue
from colophon.schema import UNKNOWN
from colophon.sources.scratch import materialize, materialize_and_count

# Logs are summed as integer multiples of this, so the result does not depend on summation order.
LOG_UNIT = 1e-9


def title_area_classifier(papers: DataFrame, cutoff: int = CUTOFF_YEAR) -> DataFrame:
    """Train on titles from labelled venues up to ``cutoff``, and predict the area of all others.

    The model is multinomial naive Bayes. It is stored as a table with one row per training word, so
    the vocabulary size is unbounded, and titles are scored by joining against it.
    """
    # Upper-casing first normalizes "ß" and "SS" to one token. Every title also gets an empty
    # token, whose count is the number of training examples in an area.
    words = array_append(word_set(upper("title")), "")
    tokens = filter_conference_papers(require_labels(papers)).withColumn(
        "word", explode_outer(words)
    )
    is_training = ((col("area") != UNKNOWN) & (col("year") <= cutoff)).eqNullSafe(True)
    word_counts = materialize(
        tokens.filter(is_training).groupBy("word", "area").count()
    )
    tokens_to_score = tokens.filter(~is_training).select("pub_key", "area", "word")
    area_aggs = F.sum("count"), F.max(when(col("word") == "", col("count")))
    area_stats = sorted(word_counts.groupBy("area").agg(*area_aggs).collect())
    if not area_stats:
        return tokens_to_score.filter("word = ''").selectExpr(
            "pub_key",
            "area",
            "string(NULL) AS predicted_area",
            "double(NULL) AS confidence",
        )

    log_count = F.round(log1p("count") / LOG_UNIT).cast("long")
    log_counts_by_area = [
        F.sum(when(col("area") == area, log_count).otherwise(0))
        for area, *_ in area_stats
    ]
    model, vocab_size = materialize_and_count(
        word_counts.groupBy("word").agg(array(*log_counts_by_area).alias("evidence"))
    )
    log_odds = [
        log(n_titles)
        + F.sum(col("evidence")[i]) * LOG_UNIT
        - count("*") * log(n_tokens + vocab_size)
        for i, (_, n_tokens, n_titles) in enumerate(area_stats)
    ]
    max_log_odds = array_max("log_odds")
    best_position = array_position("log_odds", max_log_odds).cast("int")
    softmax_denominator = aggregate(
        "log_odds", lit(0.0), lambda acc, x: acc + exp(x - max_log_odds)
    )
    return (
        tokens_to_score.join(model, "word")
        .groupBy("pub_key", "area")
        .agg(array(*log_odds).alias("log_odds"))
        .select(
            "pub_key",
            "area",
            element_at(lit([area for area, *_ in area_stats]), best_position).alias(
                "predicted_area"
            ),
            (1 / softmax_denominator).alias("confidence"),
        )
    )


def venue_clusters(
    papers: DataFrame, k: int = 12, dimensions: int = 1024, n_init: int = 3
) -> DataFrame:
    """Group the conferences into at most ``k`` clusters by the TF-IDF vectors of their titles.

    Runs k-means ``n_init`` times and keeps the lowest-cost model. All venues are included, weighted
    by paper count, because a venue with only one or two titles is mostly noise. A venue's papers
    must all have the same area.
    """
    venues, n_venues = materialize_and_count(_venue_vectors(papers, dimensions))
    if n_venues > 1:
        kmeans = KMeans(k=k, distanceMeasure="cosine", weightCol="n_papers")
        models = [kmeans.setSeed(seed).fit(venues) for seed in range(n_init)]
        clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
            venues
        )
    else:
        clustered = venues.withColumn("prediction", lit(0))
    return clustered.select(
        col("venue").alias("booktitle"),
        "n_papers",
        nullif("area", lit(UNKNOWN)).alias("listed_area"),
        col("prediction").alias("cluster_no"),
    )


def _venue_vectors(papers: DataFrame, dimensions: int) -> DataFrame:
    """Return each conference's hashed TF-IDF ``features`` and its ``n_papers`` with a title word."""
    conference_papers = filter_has_venue(
        filter_conference_papers(require_labels(papers))
    )
    word_counts = materialize(
        conference_papers.select(
            "venue", "area", posexplode(word_set(col("title"))).alias("at", "word")
        )
        .groupBy("venue", "area", "word")
        .agg(count("*").alias("n_titles"), count_if(col("at") == 0).alias("n_first"))
    )
    n_venues = word_counts.select("venue").distinct().count()
    idf = word_counts.groupBy("word").agg(
        F.log((n_venues + 1) / count("*")).alias("rarity")
    )
    return (
        skew_safe_join(word_counts, idf, "word")
        .groupBy("venue", "area", pmod(F.hash("word"), lit(dimensions)).alias("index"))
        .agg(
            F.sum(col("n_titles") * col("rarity")).alias("value"),
            F.sum("n_first").alias("n_first"),
        )
        .groupBy("venue", "area")
        .agg(
            F.sum("n_first").alias("n_papers"),
            sort_array(collect_list(struct("index", "value"))).alias("features"),
        )
        .withColumn("features", _dense_vector(col("features"), dimensions))
    )


def _dense_vector(entries: Column, size: int) -> Column:
    """Convert sorted sparse entries of ``index`` and ``value`` to a zero-filled dense vector."""

    def pad_with_zeros(entry: Column, position: Column) -> Column:
        previous_index = coalesce(get(entries, position - 1)["index"], lit(-1))
        zeros = array_repeat(lit(0.0), entry["index"] - previous_index - 1)
        return array_append(zeros, entry["value"])

    padded = concat(
        flatten(transform(entries, pad_with_zeros)), array_repeat(lit(0.0), size)
    )
    return array_to_vector(F.slice(padded, 1, size))
