from collections import Counter

import pytest
from pyspark.sql.functions import col, size

from colophon.llm import queries
from colophon.llm.curriculum import (
    plan_mix,
    assign_round_robin_schedules,
    training_order,
)
from colophon.llm.tables import read_table
from tests.compare import assert_rows, collect_rows
from tests.llm import brute_force
from tests.llm.samples import (
    documents,
    prose,
    collect_dicts,
    table,
    with_conflicting_columns,
)


def assert_meets_targets(actual_rows: list[dict], input_rows: list[tuple]) -> None:
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for _, text, source in input_rows:
        sizes[source] += len(brute_force.tokenize(text))
        max_doc_sizes[source] = max(
            max_doc_sizes[source], len(brute_force.tokenize(text))
        )
    targets = brute_force.source_targets(sizes)
    assert len(actual_rows) == len(input_rows)
    for row in actual_rows:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert row["taken"] <= 3 * row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in targets
    )


def test_source_mix_meets_every_target(spark, medium_dir):
    input_rows = collect_rows(
        read_table(spark, medium_dir, "documents").select("doc_id", "text", "source")
    )
    assert_meets_targets(
        collect_dicts(queries.source_mix(spark, medium_dir)), input_rows
    )


def test_plan_mix_handles_edge_cases_and_exhausted_sources(spark):
    input_rows = [
        *[(n, prose(n, 50), "hot") for n in range(300)],
        *[
            (300 + n, prose(n, 20), source)
            for n, source in enumerate(["", "Z", "é", None] * 9)
        ],
        *[(400, prose(1, 30), "tied")] * 4,
        (None, prose(2, 30), "tied"),
        (401, None, "blank"),
        (402, "", "hot"),
        (403, prose(3, 30_000), "\U0001f600"),
        (404, prose(4, 900), "\uffee"),
    ]
    docs = with_conflicting_columns(documents(spark, input_rows), "size", "target")
    plan = plan_mix(docs, assign_round_robin_schedules(docs))
    sampled_size = col("size") * size("positions")
    assert_meets_targets(
        collect_dicts(plan.withColumn("taken", sampled_size), clashing=True), input_rows
    )

    repartitioned_plan = plan_mix(
        docs.repartition(5), assign_round_robin_schedules(docs)
    )
    assert_rows(
        repartitioned_plan.select("doc_id", "positions"),
        collect_rows(plan.select("doc_id", "positions")),
    )


def test_training_order_follows_schedules(spark):
    cases = {
        "fading": ([2.0, 0.0], lambda time: 2 * time - time**2),
        "late": ([0.0, 0.0, 4.0], lambda time: 4 * max(time - 0.5, 0) ** 2),
    }
    sources = ["fading", "late", "unscheduled"]
    docs = documents(spark, [(n, "two words", sources[n % 3]) for n in range(600)])
    schedules = [(source, schedule) for source, (schedule, _) in cases.items()]
    plan = plan_mix(
        docs, table(spark, schedules, "source string, schedule array<double>")
    )
    rows = collect_dicts(training_order(plan))
    assert len(rows) == 600 and rows == sorted(rows, key=lambda row: row["position"])
    for source, (_, cdf) in cases.items():
        source_rows = [row for row in rows if row["source"] == source]
        assert [row["epoch"] for row in source_rows] == [0] * 200 + [1] * 100
        midpoints = [(n + 0.5) / 300 for n in range(300)]
        assert [cdf(row["position"]) for row in source_rows] == pytest.approx(midpoints)
