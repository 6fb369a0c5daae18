"""Topic modelling of paper titles, with topic shares by decade."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    arrow_udf,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    log,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from colophon.functions.text import word_set
from colophon.operators.joins import is_few, skew_safe_join
from colophon.operators.ranking import top_k_per_group
from colophon.session import task_count
from colophon.sources.scratch import materialize, materialize_with_metrics

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The Dirichlet priors are sparse because a title is short and usually about one topic,
# and a topic uses few of the hashed words.
TITLE_CONCENTRATION = 0.05
TOPIC_CONCENTRATION = 0.001

# The learning rate for pass n is (LEARNING_OFFSET + n) ** -LEARNING_DECAY.
LEARNING_OFFSET = 0.01
LEARNING_DECAY = 0.51

# A title's topic mixture has converged once the mean absolute change in its weights is at most this.
CONVERGENCE_TOLERANCE = 1e-3


def title_topics(
    papers: DataFrame,
    k: int = 12,
    n_words: int = 8,
    stop_words: Sequence[str] | None = None,
    dimensions: int = 1 << 15,
    passes: int = 12,
) -> DataFrame:
    """Fit ``k`` topics to all titles by latent Dirichlet allocation, and report shares by decade.

    Each of the training ``passes`` reads every title. Words are hashed into ``dimensions`` buckets,
    so only ``stop_words`` (by default Spark's English list) are dropped. Spark ML infers one title
    at a time, so large inputs are fitted in batches instead, with a different random initialization.

    Each title is assigned to its dominant topic, or to the null topic if it has only stop words.
    Returns one row per topic and decade (null for undated papers) with the topic's ``top_words``,
    its ``n_papers`` and its ``share`` of the decade's titles.
    """
    stop_words = (
        StopWordsRemover.loadDefaultStopWords("english")
        if stop_words is None
        else stop_words
    )
    words = F.filter(word_set(col("title")), lambda word: ~word.isin(list(stop_words)))
    tokenized = papers.filter(col("title").isNotNull()).select(
        "decade", words.alias("words")
    )
    word_ids = transform("words", lambda word: pmod(F.hash(word), lit(dimensions)))
    titles, metrics = materialize_with_metrics(
        tokenized.repartition(task_count(papers.sparkSession)).withColumn(
            "codes", word_ids
        ),
        n_uses=F.sum(size("words")),
    )
    if metrics["n_uses"]:
        fit = _fit_topics_mllib if is_few(metrics["n_uses"]) else _fit_topics_batched
        titles = materialize(fit(titles, k, dimensions, passes))
    else:
        titles = titles.withColumn("topic_no", lit(None).cast("int"))
    decade_total = F.sum("n_papers").over(Window.partitionBy("decade"))
    return (
        titles.groupBy("decade", "topic_no")
        .agg(count("*").alias("n_papers"))
        .join(_top_words(titles, n_words), "topic_no", "left")
        .select("topic_no", "top_words", "decade", "n_papers")
        .withColumn("share", col("n_papers") / decade_total)
    )


def _fit_topics_mllib(
    titles: DataFrame, k: int, dimensions: int, passes: int
) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=dimensions
    )
    vectors = hashing_tf.transform(titles)
    model = LDA(
        k=k,
        seed=1,
        maxIter=passes,
        subsamplingRate=1.0,
        learningOffset=LEARNING_OFFSET,
        learningDecay=LEARNING_DECAY,
        docConcentration=[TITLE_CONCENTRATION],
        topicConcentration=TOPIC_CONCENTRATION,
        optimizeDocConcentration=False,
    ).fit(vectors)
    dominant_topic = (array_position("mixture", array_max("mixture")) - 1).cast("int")
    return (
        model.transform(vectors)
        .withColumn("mixture", vector_to_array(col("topicDistribution")))
        .select(
            "decade", "words", when(size("words") > 0, dominant_topic).alias("topic_no")
        )
    )


def _fit_topics_batched(
    titles: DataFrame, k: int, dimensions: int, passes: int
) -> DataFrame:
    """Fit and assign topics by variational Bayes (Hoffman et al., "Online Learning for LDA", 2010)."""
    topics = np.random.default_rng(1).gamma(100, 1 / 100, (k, dimensions))
    for iteration in range(1, passes + 1):
        counts = _expected_counts(titles, _topic_word_affinities(topics))
        learning_rate = (LEARNING_OFFSET + iteration) ** -LEARNING_DECAY
        topics += learning_rate * (TOPIC_CONCENTRATION + counts - topics)
    affinities = _topic_word_affinities(topics)

    @arrow_udf("int")
    def predict_topic(title_word_ids: pa.Array) -> pa.Array:
        topic_ids = np.full(len(title_word_ids), -1, np.int32)
        for row_indices, word_ids in _group_by_length(title_word_ids):
            topic_ids[row_indices] = _infer_topic_mixtures(
                affinities.take(word_ids, axis=1)
            ).argmax(axis=0)
        return pa.array(topic_ids, mask=topic_ids < 0)

    return titles.select("decade", "words", predict_topic("codes").alias("topic_no"))


def _expected_counts(titles: DataFrame, affinities: np.ndarray) -> np.ndarray:
    """Compute the expected count of each hashed word per topic over all titles (the E-step)."""
    k, dimensions = affinities.shape

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((k, dimensions))
        for batch in batches:
            for _, word_ids in _group_by_length(batch["codes"]):
                responsibilities = affinities.take(word_ids, axis=1)
                responsibilities *= np.exp(
                    _digamma(_infer_topic_mixtures(responsibilities))
                )[:, None]
                responsibilities /= responsibilities.sum(axis=0)
                for total, responsibility in zip(totals, responsibilities):
                    total += np.bincount(
                        word_ids.ravel(), responsibility.ravel(), dimensions
                    )
        flat_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": flat_indices, "count": totals.ravel()[flat_indices]}
        )

    partial_counts = titles.select("codes").mapInArrow(
        count_partition, "cell long, count double"
    )
    flat_indices, counts = (
        column.to_numpy()
        for column in partial_counts.groupBy("cell").sum("count").toArrow()
    )
    return np.bincount(flat_indices, counts, k * dimensions).reshape(k, dimensions)


def _group_by_length(
    title_word_ids: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each nonzero title length, yield the row indices and word IDs (one column per title)."""
    lengths = title_word_ids.value_lengths().to_numpy()
    word_ids = title_word_ids.flatten().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]):
        row_indices = np.flatnonzero(lengths == length)
        yield row_indices, word_ids[offsets[row_indices] + np.arange(length)[:, None]]


def _infer_topic_mixtures(affinities: np.ndarray) -> np.ndarray:
    """Infer converged weights of shape (topic, title) from affinities of shape (topic, word, title)."""
    k, length, n_titles = affinities.shape
    mixtures = np.ones((k, n_titles), np.float32)
    active_indices, weights = np.arange(n_titles), mixtures.copy()
    # Floating-point precision limits convergence for titles with thousands of words.
    tolerance = max(CONVERGENCE_TOLERANCE, length * 1e-6)
    while len(active_indices):
        exp_digamma = np.exp(_digamma(weights))
        previous_weights = weights
        inverse_norms = 1 / np.einsum("kwt,kt->wt", affinities, exp_digamma)
        weights = TITLE_CONCENTRATION + exp_digamma * np.einsum(
            "kwt,wt->kt", affinities, inverse_norms
        )
        unconverged = np.abs(weights - previous_weights).sum(axis=0) > k * tolerance
        # Removing converged titles requires a copy, so wait until a quarter of them have converged.
        if unconverged.mean() <= 0.75:
            mixtures[:, active_indices[~unconverged]] = weights[:, ~unconverged]
            remaining = np.flatnonzero(unconverged)
            active_indices, weights, affinities = (
                array.take(remaining, axis=-1)
                for array in (active_indices, weights, affinities)
            )
    return mixtures


def _topic_word_affinities(topics: np.ndarray) -> np.ndarray:
    """Return each word's likelihood per topic, relative to its likeliest topic and clipped above 0."""
    log_probs = _digamma(topics) - _digamma(topics.sum(axis=1, keepdims=True))
    return np.exp(np.maximum(log_probs - log_probs.max(axis=0), -50)).astype(np.float32)


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate the digamma function to about four decimal places."""
    shifted = x + 2.5
    return (
        np.log(shifted + 1 / (24 * shifted + 3.7 / shifted))
        - 1 / x
        - 1 / (x + 1)
        - 1 / (x + 2)
    )


def _top_words(titles: DataFrame, n_words: int) -> DataFrame:
    """For each topic, return the words that are frequent in its titles and rare in other topics."""
    topic_words = titles.select("topic_no", explode("words").alias("word"))
    topic_words, metrics = materialize_with_metrics(
        topic_words.groupBy(topic_words.columns).count(), total=F.sum("count")
    )
    with_totals = topic_words
    for key in "word", "topic_no":
        with_totals = skew_safe_join(
            with_totals,
            topic_words.groupBy(key).agg(F.sum("count").alias(f"of_{key}")),
            key,
        )
    lift = col("count") / col("of_word") * metrics["total"] / col("of_topic_no")
    relevance_order = desc(col("count") * log(lift))
    ranked_words = sort_array(collect_list(struct("place", "word")))["word"]
    top_words = top_k_per_group(
        with_totals, ["topic_no"], n_words, relevance_order, "word"
    )
    return top_words.groupBy("topic_no").agg(
        array_join(ranked_words, " ").alias("top_words")
    )
