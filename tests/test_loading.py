"""Test XML ingestion of single records and whole files, and load restarts."""

import gzip

import pytest
from pyspark.errors import PySparkException
from colophon.plans import queries
from colophon.sources.dump_files import read_dump_files
from colophon.sources.scratch import materialize
from colophon.sources.tables import read_papers
from tests import brute_force
from tests.compare import collect_rows, settings
from tests.samples import EDGE_CASE_RECORDS


def paper_rows(records):
    return [
        (*key, *fields) for key, fields in brute_force.accepted_papers(records).items()
    ]


@pytest.mark.parametrize("split_bytes", [61, 1000])
def test_files_are_read_in_parallel_and_in_order(spark, tmp_path, split_bytes):
    content = "\r\n".join(EDGE_CASE_RECORDS).encode("ISO-8859-1")
    (tmp_path / "first part.xml").write_bytes(content)
    (tmp_path / "second.xml.gz").write_bytes(gzip.compress(content * 100))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        blocks = sorted(collect_rows(read_dump_files(spark, str(tmp_path))))
    for file_id, expected in [(1, content), (2, content * 100)]:
        payloads = [
            payload for block_file_id, _, payload in blocks if block_file_id == file_id
        ]
        assert len(payloads) > 1
        assert b"".join(payloads).removesuffix(b"</title>") == expected


@pytest.mark.parametrize("encoding", ["utf-16-le", "utf-16-be"])
@pytest.mark.parametrize("mark", ["", "\ufeff"])
def test_utf16_file_raises_instead_of_reading_as_empty(spark, tmp_path, encoding, mark):
    text = f'{mark}<?xml version="1.0"?><all><article key="a"><title>T</title></article></all>'
    (tmp_path / "wide.xml").write_bytes(text.encode(encoding))
    with pytest.raises(PySparkException, match="wide.xml is in UTF-16"):
        read_dump_files(spark, str(tmp_path / "wide.xml")).collect()
