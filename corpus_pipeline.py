"""Five-stage pipeline that turns raw documents into an ordered training corpus.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All but the
last preserve their input columns, including any extra ones. See the operators for how null, empty,
very long and duplicate rows are handled. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from colophon.llm.curriculum import (
    plan_mix,
    assign_round_robin_schedules,
    training_order,
)
from colophon.llm.decontamination import drop_contaminated
from colophon.llm.documents import freeing_shuffles
from colophon.llm.near_duplicates import drop_near_duplicates
from colophon.llm.quality_classifier import drop_low_quality
from colophon.llm.repeated_lines import remove_repeated_lines
from colophon.llm.tables import read_document_urls, read_table
from colophon.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, abusive, null and empty texts using the co-trained classifier."""
    labels = read_table(spark, sf_dir, "labels")
    return drop_low_quality(docs, labels, read_document_urls(spark, sf_dir))


def dedupe_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute ``n_chars``. Rows are kept even if left empty."""
    return remove_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def dedupe_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row (lowest ID) per near-duplicate cluster. All texts without words are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document copy sampled by the curriculum, sorted by training ``position``.

    Adds ``size``, ``epoch`` and ``position``. Texts without words are excluded.
    """
    ordered_docs = training_order(plan_mix(docs, assign_round_robin_schedules(docs)))
    return ordered_docs.drop("source_size", "target", "positions")


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedupe_lines),
    ("near_dedup", dedupe_documents),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with freeing_shuffles(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
