"""A combined report that answers all eight standard questions from shared aggregations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from colophon.analyses import questions
from colophon.operators.labels import count_known_areas, require_labels
from colophon.operators.papers import authorship, counts_by_kind
from colophon.operators.ranking import top_k_per_group
from colophon.schema import INPROCEEDINGS, KINDS
from colophon.session import single_row_df

# Placeholder area name for papers whose label was set to null by a correction.
CLEARED_AREA_LABEL = "(cleared)"


def build_report(papers: DataFrame) -> DataFrame:
    """Answer all eight questions on a labelled corpus as ``question``, ``item``, ``amount`` rows.

    One aggregation by kind, area and decade serves three questions, and one by author serves four.
    Their partial counts are unioned, summed and truncated to each question's row limit together.
    """
    metrics = (
        _paper_metrics(require_labels(papers))
        .union(_author_metrics(papers))
        .union(_default_zero_counts(papers))
    )
    totals = (
        metrics.filter("question IS NOT NULL")
        .groupBy(metrics.drop("amount").columns)
        .agg(F.sum("amount").alias("amount"))
    )
    max_limit = max(
        questions.N_TOP_AUTHORS, questions.N_RECENT_AUTHORS, questions.N_DECADES
    )
    order_by = "decade", desc("amount"), "item"
    ranked = top_k_per_group(totals, ["question", "series"], max_limit, *order_by)
    means = questions.avg_collaborators(papers).select(
        lit("avg_collaborators"),
        concat_ws("/", "decade", _area_name()),
        "avg_collaborators",
    )
    return (
        ranked.filter("place <= length")
        .select("question", "item", col("amount").cast("double"))
        .union(means)
    )


def _area_name() -> Column:
    return coalesce("area", lit(CLEARED_AREA_LABEL))


def _report_entry(
    question: str,
    item: Column,
    amount: Column | int,
    series: Column | str | None = None,
    limit: int = 1,
    decade: Column | int = 0,
) -> Column:
    """Build the struct for one item. The report keeps the first ``limit`` items per ``series``.

    Items are ordered by ``decade``, then by descending amount. Without a series, all are kept.
    """
    return struct(
        lit(question).alias("question"),
        item.alias("item"),
        lit(amount).cast("long").alias("amount"),
        lit(item if series is None else series).alias("series"),
        lit(limit).alias("length"),
        lit(decade).alias("decade"),
    )


def _paper_metrics(papers: DataFrame) -> DataFrame:
    kind = col("kind")
    decade = col("decade")
    n_papers = col("count")
    with_decade = papers.withColumn(
        "decade", when(col("year") >= questions.FIRST_YEAR, decade)
    )
    item_key = concat_ws("/", decade, kind)
    entries = array(
        _report_entry("publication_counts", kind, n_papers),
        when(
            kind == INPROCEEDINGS,
            _report_entry("papers_per_area", _area_name(), n_papers),
        ),
        when(
            decade.isNotNull(),
            _report_entry(
                "papers_per_decade",
                item_key,
                n_papers,
                kind,
                questions.N_DECADES,
                decade,
            ),
        ),
    )
    return with_decade.groupBy("kind", "area", "decade").count().select(inline(entries))


def _author_metrics(papers: DataFrame) -> DataFrame:
    def count_entry(question: str, condition: Column) -> Column:
        return when(condition, _report_entry(question, lit("all"), 1))

    def ranking_entry(question: str, amount_col: str, limit: int) -> Column:
        entry = _report_entry(
            question, col("author"), col(amount_col), questions.AREA, limit
        )
        return when(col("n_in_area") > 0, entry)

    entries = array(
        count_entry("authors_in_n_areas", col("n_areas") == questions.N_AREAS),
        count_entry("journal_heavy_authors", col("n_journal") > col("n_conference")),
        ranking_entry("top_authors_in_area", "n_in_area", questions.N_TOP_AUTHORS),
        ranking_entry(
            "top_recent_authors_in_cohort", "n_recent", questions.N_RECENT_AUTHORS
        ),
    )
    return (
        authorship(papers, "kind", "area", "year")
        .groupBy("author")
        .agg(
            *counts_by_kind(),
            count_known_areas().alias("n_areas"),
            count_if(col("area") == questions.AREA).alias("n_in_area"),
            count_if(col("year") >= questions.RECENT_YEAR).alias("n_recent"),
        )
        .select(inline(entries))
    )


def _default_zero_counts(papers: DataFrame) -> DataFrame:
    """Return zero-valued rows for the counts that must be reported even when no rows match."""
    items = [("publication_counts", kind) for kind in KINDS]
    items += [("authors_in_n_areas", "all"), ("journal_heavy_authors", "all")]
    entries = array(
        *[_report_entry(question, lit(item), 0) for question, item in items]
    )
    return single_row_df(papers.sparkSession).select(inline(entries))
