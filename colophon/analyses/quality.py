"""Data quality checks for issues in the stored tables that would break or bias the analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    forall,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from colophon.functions.fields import digest, parse_year
from colophon.functions.text import WORD_CHARACTERS, words
from colophon.operators.joins import skew_safe_join
from colophon.operators.papers import with_kind
from colophon.schema import ARTICLE, INPROCEEDINGS, PAPER_FIELDS
from colophon.sources.scratch import materialize


def collection_quality(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """Count papers with each data quality issue, per kind. Expects the raw stored tables."""
    return _issue_counts(articles, ARTICLE).unionByName(
        _issue_counts(inproceedings, INPROCEEDINGS)
    )


def with_digest(papers: DataFrame) -> DataFrame:
    """Add a ``digest`` hash for deduplication, null for papers without title words or authors."""
    return papers.withColumn("digest", when(_has_dedup_fields(), _content_digest()))


def duplicate_papers(papers: DataFrame, digest_stored: bool = False) -> DataFrame:
    """Find papers that duplicate another under a different key, with the ``kept_key`` of each.

    Two records are duplicates if their kind, venue, year, title words and author set all match.
    Records without title words or authors are skipped. The smallest key in each group is kept.
    If ``digest_stored`` is true, ``papers`` must be a stored result of ``with_digest`` and is not
    materialized again.
    """
    columns = ["kind", "pub_key", "digest"]
    if digest_stored:
        digests = papers.filter(col("digest").isNotNull()).select(columns)
    else:
        eligible = papers.filter(_has_dedup_fields())
        digests = materialize(
            eligible.withColumn("digest", _content_digest()).select(columns)
        )
    duplicate_groups = (
        digests.groupBy("kind", "digest")
        .agg(F.min("pub_key").alias("kept_key"), count("*").alias("n_entries"))
        .filter(col("n_entries") > 1)
    )
    return (
        skew_safe_join(digests, duplicate_groups, ["kind", "digest"])
        .filter(col("pub_key") != col("kept_key"))
        .drop("digest")
    )


def _has_dedup_fields() -> Column:
    return (size("authors") > 0) & col("title").rlike(f"[{WORD_CHARACTERS}]")


def _content_digest() -> Column:
    return digest(struct("venue", "year", words(col("title")), sort_array("authors")))


def _is_blank(text: Column) -> Column:
    return text.isNull() | (text == "")


def _is_padded(name: Column) -> Column:
    return name.isNotNull() & (name.startswith(" ") | name.endswith(" "))


def _issue_counts(table: DataFrame, kind: str) -> DataFrame:
    year = col("year")
    row_checks = {
        "no_title": _is_blank(col("title")),
        "no_venue": _is_blank(col("venue")),
        "no_year": _is_blank(year),
        "bad_year": ~_is_blank(year) & parse_year(year).isNull(),
        "no_authors": forall("authors", _is_blank),
        "empty_name": exists("authors", _is_blank),
        "padded_name": exists("authors", _is_padded),
    }
    content_hash = digest(struct(*PAPER_FIELDS))
    issues = [*row_checks, "double_entry"]
    return (
        with_kind(table, kind)
        .withColumns(
            {**row_checks, "digest": content_hash, "titled": col("title").isNotNull()}
        )
        .groupBy("digest", "titled", *row_checks)
        .agg(count("*").alias("n_copies"))
        .withColumn("double_entry", col("titled") & (col("n_copies") > 1))
        .select(
            *[F.sum(when(col(issue), col("n_copies"))).alias(issue) for issue in issues]
        )
        .fillna(0)
        .unpivot([lit(kind).alias("kind")], issues, "issue", "n_papers")
    )
