"""Test invariants shared by all queries over a corpus directory."""

from concurrent.futures import ThreadPoolExecutor

from colophon.llm import queries
from colophon.llm.tables import read_table
from colophon.operators import joins
from tests.compare import assert_rows, collect_rows, settings

# Each query returns one row per row of the input table listed here.
TABLE_BY_QUERY = {
    queries.document_quality: "documents",
    queries.near_duplicates: "documents",
    queries.source_mix: "documents",
    queries.rule_verdicts: "documents",
    queries.url_verdicts: "pages",
    queries.span_removals: "documents",
    queries.line_removals: "documents",
    queries.license_findings: "documents",
    queries.personal_data_findings: "documents",
    queries.benchmark_leaks: "documents",
}

# Force shuffle joins and spread rows across multiple tasks and Arrow batches.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}


def test_results_are_unchanged_with_broadcast_joins_disabled(
    spark, dirty_dir, monkeypatch
):
    def run_all_queries() -> list[list[tuple]]:
        with ThreadPoolExecutor(len(TABLE_BY_QUERY)) as pool:
            return list(
                pool.map(
                    lambda query: collect_rows(query(spark, dirty_dir)), TABLE_BY_QUERY
                )
            )

    broadcast_results = run_all_queries()
    monkeypatch.setattr(joins, "FEW_ROWS", 0)
    with settings(spark, LARGE_SCALE_CONF):
        shuffle_results = run_all_queries()

    for table_name, expected, actual in zip(
        TABLE_BY_QUERY.values(), broadcast_results, shuffle_results
    ):
        input_df = read_table(spark, dirty_dir, table_name)
        assert_rows(input_df.select(input_df[0]), [row[:1] for row in actual])
        assert_rows(actual, expected)
