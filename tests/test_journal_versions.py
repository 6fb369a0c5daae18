"""Test journal version matching on hashed author names. All papers are synthetic."""

import pytest
from pyspark.sql.functions import length

from colophon import session
from colophon.analyses import queries, titles
from tests.compare import assert_rows
from tests.samples import write_tables


@pytest.mark.parametrize("rows_per_task", [2_000_000, 100])
def test_journal_versions_handle_name_hash_collisions(
    spark, tmp_path, monkeypatch, rows_per_task
):
    monkeypatch.setattr(titles, "_name_hash", lambda name: length(name).cast("long"))
    monkeypatch.setattr(session, "ROWS_PER_TASK", rows_per_task)
    paper_authors = [
        ("ann", ["Ann", None]),
        ("ann", ["Ann"]),
        (None, ["Bob", ""]),
        ("nobody", None),
    ]
    papers = [(key, "a b c d", authors, "V", "2000") for key, authors in paper_authors]
    data_dir = write_tables(tmp_path, articles=papers, inproceedings=papers)
    assert_rows(
        queries.journal_versions(spark, data_dir),
        [("ann", "ann", 0, 1.0), (None, None, 0, 1.0)],
    )
