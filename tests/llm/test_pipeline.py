import pytest

import corpus_pipeline
from colophon.llm.tables import read_table
from colophon.sources.scratch import materialize
from tests.compare import collect_rows
from tests.llm.samples import (
    documents,
    edited,
    prose,
    collect_dicts,
    table,
    with_conflicting_columns,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    footer = prose(900, 60)
    item = prose(901, 30)
    clean = [(n, prose(n), f"source{n % 2}", "en") for n in range(40)]
    # Synthetic spam.
    spam = [
        (n, prose(n).upper().replace(" ", "!! "), "source0", "en")
        for n in range(40, 60)
    ]
    with_footer = [(n, f"{prose(n)}\n{footer}", "source1", None) for n in range(60, 65)]
    # Becomes a near-duplicate of document 1 only after the footer is removed.
    near_duplicate = (-1, f"{edited(prose(1), 1, 1)}\n{footer}", None, "en")
    contaminated = (70, f"{prose(70)} {item}", "source0", "en")
    rows = [
        *clean,
        clean[2],
        *spam,
        *with_footer,
        near_duplicate,
        contaminated,
        (71, None),
        (72, ""),
    ]
    tables = {
        "labels": (
            [(n, int(n < 40)) for n in range(20, 55)],
            "doc_id long, quality int",
        ),
        "pages": (
            [(0, "https://example.org/en/3"), (1, None)],
            "page_id long, url string",
        ),
        "benchmark": ([(0, item)], "item_id long, text string"),
    }
    for name, (table_rows, schema) in tables.items():
        table(spark, table_rows, schema).write.parquet(f"{data_dir}/{name}.parquet")

    docs = input_df = with_conflicting_columns(
        documents(spark, rows), "kept", "score", "size"
    )
    ids = sorted([-1, 2, *range(40), *range(60, 65), 70])
    deduplicated_ids = sorted(set(ids) - {1})
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES, [ids, ids, deduplicated_ids, deduplicated_ids[:-1]]
    ):
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes
        assert (
            sorted(row["doc_id"] for row in collect_dicts(docs, clashing=True))
            == expected
        )
    assert collect_rows(docs.filter(docs.text.contains(footer)).select("doc_id")) == [
        (64,)
    ]

    mixed_rows = collect_dicts(
        corpus_pipeline.mix_sources(spark, docs, data_dir), clashing=True
    )
    assert mixed_rows == sorted(mixed_rows, key=lambda row: row["position"])
    assert all(row["n_chars"] == len(row["text"]) for row in mixed_rows)
    assert [row["epoch"] for row in mixed_rows if row["source"] is None] == [0, 1, 2]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_table(spark, small_dir, stage):
    assert (
        dict(corpus_pipeline.STAGES)[stage](
            spark, documents(spark, []), small_dir
        ).collect()
        == []
    )


def test_run_removes_low_quality_and_contaminated_documents(spark, small_dir):
    actual = collect_dicts(corpus_pipeline.run(spark, small_dir))
    labels = collect_rows(
        read_table(spark, small_dir, "labels").select("doc_id", "quality")
    )
    items = [
        text for _, text in collect_rows(read_table(spark, small_dir, "benchmark"))
    ]
    assert len(actual) > 100
    assert not any((row["doc_id"], 0) in labels for row in actual)
    assert not any(item in row["text"] for row in actual for item in items)
