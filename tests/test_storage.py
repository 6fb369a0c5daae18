"""Test atomic table writes and the lifecycle of scratch tables in the shared directory."""

from pathlib import Path
from threading import Event
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from colophon.sources import scratch
from colophon.sources.folders import COMMIT_MARKER
from tests.compare import assert_rows, parquet_file_mtimes


def test_table_can_be_overwritten_from_itself(spark, output):
    original_df = output.write("numbers", spark.range(3))
    output.write("numbers", original_df.filter("id > 0"))
    assert_rows(output.read("numbers"), [(1,), (2,)])
    assert_rows(original_df, [(0,), (1,), (2,)])


def test_failed_write_leaves_table_unchanged(spark, output):
    output.write("numbers", spark.range(2))
    mtimes_before = parquet_file_mtimes(output)
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('broken'), id) AS id"
    )
    with pytest.raises(Exception, match="broken"):
        output.write("numbers", failing_df.coalesce(1))
    assert parquet_file_mtimes(output) == mtimes_before
    assert_rows(output.read("numbers"), [(0,), (1,)])


def test_orphaned_version_is_ignored_but_not_deleted(spark, output):
    orphaned_dir = Path(output.folder.path) / "numbers" / "version=1"
    spark.range(5).write.parquet(str(orphaned_dir))
    (orphaned_dir / COMMIT_MARKER).unlink()
    assert not output.has("numbers")
    assert_rows(output.write_once("numbers", lambda: spark.range(1)), [(0,)])
    assert orphaned_dir.exists()


def test_readers_ignore_version_until_committed(spark, output):
    output.write("numbers", spark.range(1))

    def write_uncommitted(path):
        spark.range(5, 6).write.parquet(path)
        (Path(path) / COMMIT_MARKER).unlink()
        assert_rows(output.read("numbers"), [(0,)])

    assert (
        (output.folder / "numbers")
        .publish(write_uncommitted)
        .path.endswith("version=2")
    )
    assert_rows(output.read("numbers"), [(5,)])


def test_append_ignores_orphaned_temporary_files(spark, output):
    output.write("numbers", spark.range(1))
    version_dir = Path(output.folder.path) / "numbers" / "version=1"
    spark.range(100, 105).write.parquet(
        str(version_dir / "_temporary" / "0" / "task_0")
    )
    output.append("numbers", spark.range(1, 3))
    assert_rows(output.read("numbers"), [(0,), (1,), (2,)])
    assert not list(version_dir.glob("_pending*"))


def test_scratch_table_uses_shared_directory_and_is_deleted_on_exit(spark):
    with scratch.temporarily(spark.range(3)) as materialized_df:
        path = Path(urlparse(materialized_df.inputFiles()[0]).path)
        assert path.is_relative_to(urlparse(scratch.get_scratch_root(spark)).path)
        assert path.exists()
    assert not path.parent.exists()


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(2))
    with scratch.scratch_scope():
        inner_df = scratch.materialize(outer_df)
        path = Path(urlparse(inner_df.inputFiles()[0]).path)
        scratch.delete_materialized(scratch.materialize(inner_df))
    assert not path.parent.exists()
    assert outer_df.count() == 2


def test_metrics_fall_back_to_materialized_table_on_timeout(spark, monkeypatch):
    monkeypatch.setattr(
        scratch.Observation, "get", property(lambda observation: Event().wait())
    )
    monkeypatch.setattr(scratch, "METRICS_WAIT_SECONDS", 0.1)
    materialized_df, n_rows = scratch.materialize_and_count(spark.range(3))
    assert n_rows == materialized_df.count() == 3


def test_delete_materialized_rejects_non_scratch_tables(spark, output):
    with pytest.raises(KeyError):
        scratch.delete_materialized(output.write("numbers", spark.range(1)))
    assert output.read("numbers").count() == 1


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(mock_spark)
