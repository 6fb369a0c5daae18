"""Score document quality with co-training (Blum and Mitchell, 1998).

One logistic regression model uses only the document text, the other only the page metadata. In each
round, both score all unlabelled documents and pass a sample of high-confidence predictions to the
other as pseudo-labels. Each model is calibrated on held-out true labels, so an uninformative view
makes no confident predictions, produces no pseudo-labels and does not affect the final score.

Well-formed text can still be toxic. Toxicity shows in a few cue words rather than in document-level
features, so a second pair of models is trained the same way, using a view of those words.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    exp,
    expr,
    floor,
    lit,
    log2,
    posexplode_outer,
    signum,
    when,
)

from colophon.functions.chance import hash_uniform
from colophon.llm.cues import CueFeaturizer, learn_cues
from colophon.llm.documents import (
    WORD_PATTERN,
    freeing_shuffles,
    document_key,
    text_or_empty,
    drop_rejected,
)
from colophon.llm.url_rules import url_tokens
from colophon.llm.views import ContentView, MetadataView, View
from colophon.operators.joins import broadcast_if_few, skew_safe_join
from colophon.sources.scratch import materialize_with_metrics

CONTENT, METADATA = ContentView(), MetadataView()

N_FOLDS = 3
PSEUDO_LABEL_WEIGHT = 0.5


class TrainingConfig(NamedTuple):
    """Co-training settings. Training uses a uniform sample of up to ``max_labelled`` labelled rows.

    Each of the ``n_exchanges`` rounds adds about ``growth`` times that many pseudo-labels. They are
    sampled from all rows that the other view classifies with a probability of at least
    ``confidence``.
    """

    max_labelled: int = 10_000
    n_exchanges: int = 3
    growth: float = 0.25
    confidence: float = 0.95


class Model(NamedTuple):
    """A calibrated single-view model of the log-odds of label 1. The intercept is stored last."""

    view: View
    weights: np.ndarray

    def log_odds(self) -> Column:
        return self.view.weighted_sum(self.weights[:-1]) + float(self.weights[-1])


class CoTrainedClassifier(NamedTuple):
    """A two-view ensemble for one label. Predicts only the ``prior`` unless ``trained``."""

    models: list[Model]
    prior: float
    trained: bool = True

    def probability(self) -> Column:
        # Log-odds add up for independent views. Both include the prior, so subtract it once.
        return _sigmoid(sum(model.log_odds() for model in self.models) - self.prior)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    urls: DataFrame | None = None,
    training: TrainingConfig = TrainingConfig(),
    threshold: float = 0.5,
    max_toxicity: float = 0.5,
) -> DataFrame:
    """Return one row per input row, where ``score`` is the probability that it is high quality.

    ``labels`` maps a subset of ``doc_id`` values to a binary ``quality`` and, optionally, a binary
    ``toxic`` label. ``urls`` maps a subset to a ``url``. Metadata features come from that URL and
    the documents' ``source``, ``lang`` and ``n_chars``. The output also includes ``doc_id``, the
    ``toxicity`` probability, ``kept`` (score at least ``threshold`` and toxicity at most
    ``max_toxicity``), the per-view ``content_score`` and ``metadata_score``, and the row key
    ``doc``.

    Text is never truncated; null text or text with no words gets a score and toxicity of 0. Null
    metadata is treated as a regular value, and null labels are ignored. Conflicting labels resolve
    to the worse one, and multiple URLs to the first in sort order. Unless both quality classes are
    labelled, all rows with words get the smoothed positive rate, or 0.5 if there are no labels.
    Unless both toxicity classes are labelled, toxicity is always 0. Rows with null or duplicate ids
    are scored normally, other columns are ignored, and empty input returns no rows.
    """
    normalized_labels = _normalize_labels(labels)
    with freeing_shuffles(docs.sparkSession):
        cues = learn_cues(
            _sample_toxicity_examples(docs, normalized_labels, training.max_labelled)
        )
        featurized, label_counts = materialize_with_metrics(
            _describe(docs, normalized_labels, urls, cues),
            good=count("good"),
            toxic=count("toxic"),
        )
    non_empty = featurized.filter("has_words")
    quality_clf = _train_classifier(
        non_empty, "good", label_counts["good"], (CONTENT, METADATA), training
    )
    toxicity_clf = _train_classifier(
        non_empty, "toxic", label_counts["toxic"], (cues, METADATA), training
    )

    has_words = col("has_words")
    scored = featurized.select(
        "doc",
        when(has_words, quality_clf.probability()).otherwise(0.0).alias("score"),
        when(has_words & toxicity_clf.trained, toxicity_clf.probability())
        .otherwise(0.0)
        .alias("toxicity"),
        *[
            _sigmoid(model.log_odds()).alias(f"{model.view.name}_score")
            for model in quality_clf.models
        ],
    )
    passes_thresholds = (col("score") >= threshold) & (col("toxicity") <= max_toxicity)
    detail_cols = "toxicity", "content_score", "metadata_score", "doc"
    return scored.select(
        "doc.doc_id", "score", passes_thresholds.alias("kept"), *detail_cols
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, urls: DataFrame | None = None
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, preserving all columns."""
    return drop_rejected(docs, score_quality(docs, labels, urls).filter("NOT kept"))


def co_train(
    views: Sequence[View],
    labelled: pa.Table,
    unlabelled: DataFrame,
    training: TrainingConfig,
) -> list[Model]:
    """Fit a calibrated model per view on the true labels and the other view's pseudo-labels."""
    labels = labelled["label"].to_numpy()
    models = [
        _fit_calibrated_model(view, labelled, labelled.slice(0, 0)) for view in views
    ]
    for iteration in range(1, training.n_exchanges + 1):
        quotas = np.bincount(labels) * training.growth * iteration
        pseudo_label_sets = _select_pseudo_labels(
            unlabelled, models, quotas.tolist(), training.confidence
        )
        models = [
            _fit_calibrated_model(view, labelled, pseudo_labelled)
            for view, pseudo_labelled in zip(views, reversed(pseudo_label_sets))
        ]
    return models


def _train_classifier(
    featurized: DataFrame,
    label_col: str,
    n_labelled: int,
    views: Sequence[View],
    training: TrainingConfig,
) -> CoTrainedClassifier:
    """Co-train two views on ``label_col``, which is non-null in at most ``n_labelled`` rows."""
    examples = featurized.select(
        col(label_col).alias("label"), "draw", *[view.name for view in views]
    )
    labelled = (
        examples.filter(col("label").isNotNull())
        .filter(col("draw") * n_labelled <= training.max_labelled)
        .orderBy("draw")
        .limit(training.max_labelled)
        .toArrow()
    )
    is_positive = labelled["label"].to_numpy() == 1
    prior = float(np.log((is_positive.sum() + 1) / ((~is_positive).sum() + 1)))
    if is_positive.all() or not is_positive.any():
        models = [
            Model(view, np.append(np.zeros(view.n_features), prior)) for view in views
        ]
        return CoTrainedClassifier(models, prior, trained=False)
    return CoTrainedClassifier(
        co_train(views, labelled, examples.filter(col("label").isNull()), training),
        prior,
    )


def _normalize_labels(labels: DataFrame) -> DataFrame:
    """Convert the labels to ``good`` and ``toxic`` columns, each 0, 1 or null."""

    def binarize(column: Column) -> Column:
        return (column.cast("int") > 0).cast("int")

    toxic = col("toxic") if "toxic" in labels.columns else lit(None)
    return labels.select(
        "doc_id", binarize(col("quality")).alias("good"), binarize(toxic).alias("toxic")
    )


def _sample_toxicity_examples(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    """Uniformly sample up to ``max_docs`` labelled documents, with ``text`` and a ``bad`` flag."""
    toxicity_labels = labels.dropna(subset=["doc_id", "toxic"])
    toxicity_labels = toxicity_labels.groupBy("doc_id").agg(
        (F.max("toxic") == 1).alias("bad")
    )
    matched = toxicity_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled = matched.orderBy(hash_uniform("doc_id")).limit(max_docs)
    return docs.select("doc_id", "text").join(
        broadcast_if_few(sampled, max_docs), "doc_id"
    )


def _describe(
    docs: DataFrame, labels: DataFrame, urls: DataFrame | None, cues: CueFeaturizer
) -> DataFrame:
    """Return each row's features for all views, any labels and a stable sampling key ``draw``."""
    annotations = labels.withColumn("url", lit(None).cast("string"))
    if urls is not None:
        annotations = annotations.unionByName(
            urls.select("doc_id", "url"), allowMissingColumns=True
        )
    annotations = annotations.groupBy("doc_id").agg(
        F.min("good").alias("good"),
        F.max("toxic").alias("toxic"),
        F.min("url").alias("url"),
    )

    metadata_cols = {
        "source": col("source"),
        "lang": col("lang"),
        "size": floor(log2("n_chars")),
    }
    tags = [concat_ws(":", lit(name), value) for name, value in metadata_cols.items()]
    featurized = docs.select(
        "doc_id",
        document_key().alias("doc"),
        text_or_empty().rlike(WORD_PATTERN).alias("has_words"),
        CONTENT.features(col("text")).alias("content"),
        cues.features(col("text")).alias("cues"),
        array(*tags).alias("tags"),
    )
    return skew_safe_join(featurized, annotations, "doc_id", "left").select(
        "doc",
        "has_words",
        "content",
        "cues",
        METADATA.features(concat("tags", url_tokens(col("url")))).alias("metadata"),
        "good",
        "toxic",
        hash_uniform("doc").alias("draw"),
    )


def _select_pseudo_labels(
    unlabelled: DataFrame,
    models: Sequence[Model],
    quotas: Sequence[float],
    confidence: float,
) -> list[pa.Table]:
    """Sample about ``quotas[label]`` high-confidence predictions per model and ``label``.

    Rows for which the two models confidently predict opposite classes are excluded for both.
    """
    min_log_odds = float(np.log(confidence / (1 - confidence)))
    predictions = (
        unlabelled.withColumn("odds", array(*[model.log_odds() for model in models]))
        .select("*", posexplode_outer("odds").alias("teacher", "own"))
        .filter(
            (F.abs("own") >= min_log_odds)
            & (signum("own") * expr("odds[1 - teacher]") > -min_log_odds)
        )
        .withColumn("label", (col("own") > 0).cast("int"))
    )
    is_sampled = lit(False)
    for teacher, label, n_confident in (
        predictions.groupBy("teacher", "label").count().collect()
    ):
        in_class = (col("teacher") == teacher) & (col("label") == label)
        is_sampled |= in_class & (col("draw") * n_confident < quotas[label])
    sampled = (
        predictions.filter(is_sampled).select("teacher", *unlabelled.columns).distinct()
    )
    sampled = sampled.toArrow().sort_by("draw")
    return [
        sampled.filter(sampled["teacher"].to_numpy() == teacher)
        for teacher in range(len(models))
    ]


def _fit_calibrated_model(
    view: View, labelled: pa.Table, pseudo_labelled: pa.Table
) -> Model:
    """Fit on all rows, then apply Platt scaling using out-of-fold margins on the true labels."""
    n_labelled = len(labelled)
    features = np.vstack((view.matrix(labelled), view.matrix(pseudo_labelled)))
    features = np.column_stack((features, np.ones(len(features))))
    labels = np.concatenate(
        (labelled["label"].to_numpy(), pseudo_labelled["label"].to_numpy())
    )
    sample_weights = np.where(
        np.arange(len(labels)) < n_labelled, 1.0, PSEUDO_LABEL_WEIGHT
    )
    weights = _fit_logistic_regression(features, labels, sample_weights, view.penalty)

    is_positive = labels[:n_labelled] == 1
    oof_margins = np.empty(n_labelled)
    for fold in range(N_FOLDS):
        held_out = np.argsort(is_positive, kind="stable")[fold::N_FOLDS]
        fold_sample_weights = sample_weights.copy()
        fold_sample_weights[held_out] = 0
        fold_weights = _fit_logistic_regression(
            features, labels, fold_sample_weights, view.penalty
        )
        oof_margins[held_out] = features[held_out] @ fold_weights

    targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )
    margins = np.column_stack((oof_margins, np.ones(n_labelled)))
    slope, intercept = _fit_logistic_regression(
        margins, targets, sample_weights[:n_labelled], penalty=1.0
    )
    if slope <= 0:
        slope = 0.0
        intercept = np.log(targets.mean() / (1 - targets.mean()))
    return Model(view, np.append(slope * weights[:-1], slope * weights[-1] + intercept))


def _fit_logistic_regression(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit by Newton's method with an L2 ``penalty``. The intercept is only weakly regularized."""
    ridge = np.append(np.full(features.shape[1] - 1, penalty), 1e-3)

    def loss(weights: np.ndarray) -> float:
        margins = features @ weights
        return (
            sample_weights @ (np.logaddexp(0, margins) - targets * margins)
            + ridge @ weights**2 / 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        predicted = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = (
            features.T @ (sample_weights * (predicted - targets)) + ridge * weights
        )
        scaled = (
            features * np.sqrt(sample_weights * predicted * (1 - predicted))[:, None]
        )
        step = np.linalg.solve(scaled.T @ scaled + np.diag(ridge), gradient)
        if gradient @ step < 1e-4:
            return weights
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
