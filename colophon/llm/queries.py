"""Queries that run each operator on a corpus directory and return one result row per input row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    greatest,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from colophon.llm import curriculum, quality_rules
from colophon.llm.decontamination import find_contamination, flag_contamination
from colophon.llm.documents import text_or_empty, words
from colophon.llm.license_templates import NOTICE_TEMPLATES, PHRASE_TEMPLATES
from colophon.llm.licenses import scan_licenses
from colophon.llm.minhash import MinHash
from colophon.llm.near_duplicates import near_duplicate_groups
from colophon.llm.personal_data import FORMAT_PATTERNS, find_personal_data
from colophon.llm.quality_classifier import score_quality
from colophon.llm.repeated_lines import split_lines, remove_repeated_lines
from colophon.llm.repeated_spans import remove_repeated_spans
from colophon.llm.tables import read_document_urls, read_table
from colophon.llm.url_rules import ALLOW, BLOCK, ListedRule, classify_urls, mine_rules
from colophon.sources.scratch import materialize

LISTED_URL_RULES = (
    ListedRule(BLOCK, "net", "/"),
    ListedRule(ALLOW, "example.net", "/en/"),
    ListedRule(BLOCK, "example.com", "/de/"),
    ListedRule(ALLOW, "org", "/fr/"),
)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _count(values: Column | str) -> Column:
    return size(values).cast("long")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and page metadata, and flag whether it passes."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(docs, labels, read_document_urls(spark, data_dir)).drop("doc")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over five-word shingles."""
    return near_duplicate_groups(
        _read_texts(spark, data_dir), MinHash(percent=85)
    ).drop("doc")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first position in the curriculum."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", curriculum.word_count().alias("size"))
    )
    schedules = curriculum.assign_round_robin_schedules(doc_sizes)
    plan = materialize(curriculum.plan_mix(doc_sizes, schedules, col("size")))
    first_epoch = curriculum.training_order(plan).filter("epoch = 0")
    unsampled = plan.filter(size("positions") == 0)
    return first_epoch.unionByName(unsampled, allowMissingColumns=True).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * size("positions")).alias("taken"),
        "source",
        col("position").alias("first_position"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and whether it passes the rules."""
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    metrics = quality_rules.text_metrics(col("words"))
    docs_with_metrics = (
        _read_texts(spark, data_dir)
        .withColumn("words", words(text_or_empty()))
        .withColumns({name: metrics[name] for name in metric_names})
    )
    metrics |= {name: col(name) for name in metric_names}
    too_short, too_repetitive = quality_rules.basic_rules(metrics)
    return quality_rules.apply_rules(
        docs_with_metrics, quality_rules.standard_rules(metrics)
    ).select(
        "doc_id",
        *metric_names,
        (too_short.rejects | too_repetitive.rejects).alias("base_failed"),
        col("rejected_by").isNull().alias("kept"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using static rules and rules mined from documents labelled bad."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", greatest(col("quality") == 0, col("toxic") == 1).alias("bad")
    )
    mined_rules = mine_rules(read_document_urls(spark, data_dir).join(labels, "doc_id"))
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, LISTED_URL_RULES, mined_rules).drop("url")


def span_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing 200-byte substrings that occur more than once."""
    docs = _read_texts(spark, data_dir).withColumn(
        "n_bytes", octet_length(text_or_empty()).cast("long")
    )
    return remove_repeated_spans(docs).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        _count("spans").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def line_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing long lines found in five or more documents."""
    docs = _read_texts(spark, data_dir).withColumn(
        "n_lines", _count(split_lines(text_or_empty()))
    )
    return remove_repeated_lines(docs, report_as="dropped").select(
        "doc_id",
        "n_lines",
        _count("dropped").alias("n_dropped"),
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license phrase positions and the licenses matched by any template."""

    def format_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{matches_col}.label")), ",")

    phrase_names = [phrase.name for phrase in PHRASE_TEMPLATES]
    return (
        scan_licenses(_read_texts(spark, data_dir), PHRASE_TEMPLATES + NOTICE_TEMPLATES)
        .withColumn(
            "plain",
            F.filter("licenses", lambda match: match.template.isin(phrase_names)),
        )
        .select(
            "doc_id",
            "n_words",
            _count("plain").alias("n_base"),
            array_min("plain.start").alias("first_word"),
            array_max("plain.start").alias("last_word"),
            format_labels("plain").alias("base_labels"),
            format_labels("licenses").alias("labels"),
            coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
        )
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the format-based matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    base_kinds = [pattern.name for pattern in FORMAT_PATTERNS]
    return find_personal_data(_read_texts(spark, data_dir)).select(
        "doc_id",
        *[_count(filter_spans(kind)).alias(f"n_{kind}") for kind in base_kinds],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the match count and similarity."""
    docs = _read_texts(spark, data_dir)
    matches = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return flag_contamination(docs, matches).drop("text")
