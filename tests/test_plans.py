"""Test the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql.functions import greatest, lit

from colophon.analyses import queries
from colophon.analyses.report import build_report
from colophon.operators.joins import skew_safe_join
from colophon.operators.ties import build_coauthor_edges
from colophon.sources.tables import read_corpus, read_labelled_corpus
from tests.compare import executed_plan, settings

# Thresholds low enough for a few thousand rows to count as large and skewed.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
}


def scanned_columns(plan: str, data_dir: str) -> set[str]:
    """Return the columns that the plan scans from Parquet tables under `data_dir`."""
    scans = re.findall(rf"FileScan parquet \[(.*?)\].*{re.escape(data_dir)}", plan)
    assert scans
    return set(re.findall(r"(\w+)#", " ".join(scans)))


@pytest.mark.parametrize(
    "query, columns",
    [
        (queries.publication_counts, set()),
        (queries.papers_per_decade, {"year"}),
        (queries.journal_heavy_authors, {"authors"}),
        (queries.papers_per_area, {"booktitle", "venue", "area"}),
        (queries.avg_collaborators, {"authors", "year", "booktitle", "venue", "area"}),
    ],
)
def test_queries_prune_columns_and_avoid_python_udfs_and_cross_joins(
    spark, small_dir, query, columns
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        plan = executed_plan(query(spark, small_dir))
    assert scanned_columns(plan, small_dir) == columns
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_area_query_skips_articles_table(spark, small_dir):
    files = queries.top_authors_in_area(spark, small_dir).inputFiles()
    assert not any(path.endswith("articles.parquet") for path in files)


def test_report_reuses_scans(spark, small_dir):
    report_df = build_report(read_labelled_corpus(spark, small_dir))
    plan = report_df._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation \[pub_key", plan)) == 7


def test_factored_edges_explode_short_lists_only_once(spark, odd_dir):
    counts_df = build_coauthor_edges(
        read_corpus(spark, odd_dir), always_factor=True
    ).collaborator_counts()
    assert not any(odd_dir in path for path in counts_df.inputFiles())


def test_window_group_limit_is_applied_before_shuffle(spark, small_dir):
    plan = executed_plan(queries.top_authors_per_area_decade(spark, small_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_skew_safe_join_splits_hot_key(spark):
    df = spark.range(30_000, numPartitions=8).withColumn(
        "key", greatest("id", lit(25_000))
    )
    with settings(spark, LARGE_SCALE_CONF):
        assert "skew=true" in executed_plan(
            skew_safe_join(df, df.groupBy("key").count(), "key")
        )
