"""Forecasts of collaboration and author output over the next few years.

Each model is trained on features as of one horizon before the cutoff, whose labels are known by
the cutoff, and then scores features as of the cutoff. Papers after the cutoff are used only for
the ground-truth column.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    size,
    struct,
    when,
)

from colophon.learning import CUTOFF_YEAR, HORIZON_YEARS
from colophon.operators.pairs import explode_list_pairs
from colophon.operators.papers import authorship
from colophon.sources.scratch import (
    delete_materialized,
    materialize,
    materialize_with_metrics,
)

# Length of the feature lookback window, in horizons.
LOOKBACK_HORIZONS = 3


def collaboration_renewal(
    papers: DataFrame, cutoff: int = CUTOFF_YEAR, horizon: int = HORIZON_YEARS
) -> DataFrame:
    """Predict the probability that each recent pair of co-authors publishes together again."""
    author_lists = _author_lists(papers, cutoff, horizon)
    pairs = _build_activity_features(
        explode_list_pairs(author_lists), ["a", "b"], cutoff, horizon
    )
    authors = materialize(
        _build_activity_features(
            _explode_authors(author_lists), ["author"], cutoff, horizon
        )
    )
    for side in "ab":
        author_features = struct("n_recent", "n_latest", "idle_years").alias(
            f"of_{side}"
        )
        pairs = pairs.join(
            authors.select(col("author").alias(side), "as_of", author_features),
            [side, "as_of"],
        )
    features = [
        log1p("n_recent"),
        log1p("n_earlier"),
        col("idle_years"),
        log("smallest_team"),
        log(least("of_a.n_recent", "of_b.n_recent")),
        log(greatest("of_a.n_recent", "of_b.n_recent")),
        log1p(least("of_a.n_latest", "of_b.n_latest")),
        greatest("of_a.idle_years", "of_b.idle_years"),
    ]
    renewed = col("n_next") > 0
    return _fit_and_predict(
        materialize(pairs), cutoff, features, renewed, "binomial"
    ).select(
        col("a").alias("author_a"),
        col("b").alias("author_b"),
        renewed.alias("renewed"),
        coalesce("prediction", lit(0.5)).alias("probability"),
    )


def author_output_forecast(
    papers: DataFrame, cutoff: int = CUTOFF_YEAR, horizon: int = HORIZON_YEARS
) -> DataFrame:
    """Predict each recently active author's paper count over the forecast horizon."""
    authorships = _explode_authors(_author_lists(papers, cutoff, horizon))
    authors = materialize(
        _build_activity_features(authorships, ["author"], cutoff, horizon)
    )
    features = [
        log1p("n_recent"),
        log1p("n_latest"),
        log1p("n_earlier"),
        1 / col("n_recent"),
        col("idle_years"),
        log("smallest_team"),
    ]
    forecast = greatest(coalesce(expm1("prediction"), "n_recent"), lit(0.0))
    return _fit_and_predict(
        authors, cutoff, features, log1p("n_next"), "gaussian"
    ).select("author", "n_recent", "n_next", forecast.alias("predicted"))


def _author_lists(papers: DataFrame, cutoff: int, horizon: int) -> DataFrame:
    first_year = cutoff - (LOOKBACK_HORIZONS + 1) * horizon + 1
    papers_in_range = papers.filter(col("year").between(first_year, cutoff + horizon))
    return papers_in_range.select("year", "authors", size("authors").alias("team"))


def _explode_authors(author_lists: DataFrame) -> DataFrame:
    return authorship(author_lists, "year", "team")


def _build_activity_features(
    events: DataFrame, keys: list[str], cutoff: int, horizon: int
) -> DataFrame:
    """Compute features and the target ``n_next`` for recently active keys in both ``as_of`` years."""
    age = col("as_of") - col("year").cast("long")
    is_recent = age.between(0, horizon - 1)
    return (
        events.withColumn("as_of", explode(lit([cutoff - horizon, cutoff])))
        .filter(age.between(-horizon, LOOKBACK_HORIZONS * horizon - 1))
        .groupBy(*keys, "as_of")
        .agg(
            count_if(age < 0).alias("n_next"),
            count_if(age.between(0, 1)).alias("n_latest"),
            count_if(is_recent).alias("n_recent"),
            count_if(age >= horizon).alias("n_earlier"),
            F.min(when(is_recent, age)).alias("idle_years"),
            F.min(when(is_recent, col("team"))).alias("smallest_team"),
        )
        .filter(col("n_recent") > 0)
    )


def _fit_and_predict(
    records: DataFrame, cutoff: int, features: list[Column], label: Column, family: str
) -> DataFrame:
    """Fit a GLM on the records before the cutoff and add a ``prediction`` to those at the cutoff.

    Duplicate examples are merged into one weighted row, which keeps the training set small. If all
    labels are equal, that label is predicted. Without training examples, the prediction is null.
    """
    feature_columns = {f"feature_{i}": feature for i, feature in enumerate(features)}
    records = records.withColumns(feature_columns)
    scoring_df = records.filter(col("as_of") == cutoff)
    training_df, label_range = materialize_with_metrics(
        records.filter(col("as_of") < cutoff)
        .groupBy(*feature_columns, label.cast("double").alias("label"))
        .count(),
        lowest=F.min("label"),
        highest=F.max("label"),
    )
    if label_range["lowest"] == label_range["highest"]:
        return scoring_df.withColumn(
            "prediction", lit(label_range["lowest"]).cast("double")
        )

    assembler = VectorAssembler(inputCols=list(feature_columns), outputCol="features")
    estimator = GeneralizedLinearRegression(
        family=family, weightCol="count", regParam=0.01, tol=1e-4
    )
    model = estimator.fit(assembler.transform(training_df))
    delete_materialized(training_df)
    # Round for reproducibility: the last digits depend on the order in which task results are summed.
    predictions = model.transform(assembler.transform(scoring_df))
    return predictions.withColumn("prediction", F.round("prediction", 7))
